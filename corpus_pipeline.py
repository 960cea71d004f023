"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it kept, as a stored table
with the columns of ``documents`` (doc_id, text, lang, source, n_chars), and
returns what it keeps.  The last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm import decontamination, language, packing, simhash_dedup, substring_dedup
from flowstats.llm.tables import bound_batches, read, written
from flowstats.llm.tokens import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language to that of its text, and drop those without text or without a letter.

    Where no language has half of the probability, a language that the table gives stays.
    """
    bound_batches(spark)
    found = language.identify(docs, language.fit(docs))
    own = F.when(F.col("score") >= 0.5, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))
    return found.where(~F.col("lang_pred").eqNullSafe(language.UNDETERMINED)).withColumn("lang", own).select(docs.columns)


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key``, which tells rows apart whose id occurs more than once."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    If that id occurs more than once in the group, all its rows stay.
    """
    keyed = with_text_key(docs)
    groups = simhash_dedup.near_duplicates(keyed, shingle=3, distance=3, keep=("text_key",))
    gone = groups.where("doc_id <> component_id").select("doc_id", "text_key")
    return keyed.join(gone, ["doc_id", "text_key"], "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; drop documents of which nothing is left."""
    cut = substring_dedup.without_repeats(docs, window=50)
    chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where("n_removed = 0 or n_removed < n_words").withColumn("n_chars", chars).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_text_key(docs)
    rows = keyed.withColumn("row_key", F.struct("doc_id", "text_key"))
    leaks = decontamination.find_items(rows, read(spark, data_dir, "benchmark"), "row_key")
    return keyed.join(leaks.select("row_key.*"), ["doc_id", "text_key"], "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048, end_id=0)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
