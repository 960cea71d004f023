"""The operators applied to a folder of tables; each function takes (spark, data_dir).

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm import (decontamination, filter_audit, kd_shards, language, packing, phrases, quality, simhash_dedup,
                           substring_dedup, token_files, toxicity, url_filter)
from flowstats.llm.tables import new_folder, read
from flowstats.llm.tokens import tokenizer_file
from flowstats.llm.words import joined_words_digest


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and list the documents read back."""
    files = token_files.write_token_files(read(spark, data_dir, "documents"), new_folder(spark, "tokens"),
                                          tokenizer_file(), end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file(), capacity=2048, end_id=0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by SimHash: 3-word shingles, at most 3 differing bits."""
    return simhash_dedup.near_duplicates(read(spark, data_dir, "documents"), shingle=3, distance=3)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document has, and give the kept words' digest."""
    docs = substring_dedup.without_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    return docs.select("doc_id", "n_words", "n_removed", joined_words_digest("text").alias("kept_sha256"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes, by source, language and length."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source", "lang", F.length("text").alias("length"))
    placed = kd_shards.assign_shards(docs, ["source", "lang", "length"], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def held_out(parts: int = 4, kept: int = 2) -> Column:
    """Whether a document is kept from training: part ``kept`` of ``parts`` equal ones, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == kept, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the documents' languages from three quarters of them and predict all."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from the labels of three quarters of the documents and score all."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.where(~held_out()), read(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that documents hold, and where."""
    return decontamination.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


#: Hosts and paths that are always allowed or blocked.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the rules, and where none fits by trees trained on the others."""
    return url_filter.judge(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters keep and remove per source, at each step of all 120 orders."""
    docs = read(spark, data_dir, "documents")
    return filter_audit.audit_text_filters(docs, read(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality from the good labels and the texts of four fifths of the documents and score all."""
    docs, kept = read(spark, data_dir, "documents").select("doc_id", "text"), held_out(5, 0)
    scored = quality.score_quality(docs, quality.fit(docs.where(~kept), read(spark, data_dir, "labels")))
    return scored.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases per language whose words belong together most."""
    return phrases.collocations(read(spark, data_dir, "documents"), "lang", least=10, top=2000)
