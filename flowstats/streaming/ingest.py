"""Streaming load of log files into the curated log table.

Each micro-batch quarantines its invalid rows, collapses its own re-delivered
copies to the earliest ``loaded_at``, drops rows already curated by earlier
batches (a null-safe join on all thirteen columns, so a copy arriving days
later is still recognised), and writes the rest as the batch's own partition.
Files need not arrive in the order of their stamps: a copy with an earlier
``loaded_at`` than those before it is stored as well, marked ``restamped``, and
readers take a visit's earliest stamp.  Retrying a batch rewrites the same partition and compares only
against earlier batches, so a stop at any point, followed by a restart from
the checkpoint, neither loses nor duplicates rows.  No watermark is used:
late rows are never dropped.

The curated table is partitioned by the visit's UTC start day and the batch.
Copies of a visit share its start day, so each batch reads back only the
days it contains (a few dozen dates, even with late rows), not the whole
curated history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowstats.functions.calendar import local_date
from flowstats.operators.keys import join_on_keys
from flowstats.schema import LOG_COLUMNS, RAW_LOG_SCHEMA
from flowstats.sources.ingest import collapse_redeliveries, with_reason
from flowstats.sources.sinks import read_if_exists
from flowstats.streaming.source import log_stream, replace_partitions, with_batch_id

CURATED_SCHEMA = T.StructType(RAW_LOG_SCHEMA.fields + [T.StructField("visit_day", T.DateType()),
                                                        T.StructField("restamped", T.BooleanType()),
                                                        T.StructField("batch_id", T.LongType())])
PARTITIONS = ["visit_day", "batch_id"]
QUARANTINE_SCHEMA = T.StructType(RAW_LOG_SCHEMA.fields + [T.StructField("reason", T.StringType()),
                                                          T.StructField("batch_id", T.LongType())])


def _in_day_ranges(rows: DataFrame) -> DataFrame:
    """Deal rows into even ranges of their start day.

    A task then writes files for a few days only, so there are about as many files as
    days and tasks together.  The hash of the visit splits a day that many visits share.
    """
    return rows.repartitionByRange("visit_day", F.xxhash64(*LOG_COLUMNS))


def ingest_batch(batch: DataFrame, batch_id: int, log_path: str, quarantine_path: str) -> None:
    """Curate one micro-batch; safe to run again for the same batch id."""
    spark = batch.sparkSession
    tagged = with_reason(batch)
    bad = with_batch_id(tagged.where(F.col("reason").isNotNull()), batch_id)
    replace_partitions(bad, quarantine_path, ["batch_id"])
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    visit_day = local_date(F.col("state_start_ms"))
    collapsed = collapse_redeliveries(valid).withColumn("visit_day", visit_day)
    fresh = collapsed.withColumn("restamped", F.lit(False))
    earlier = read_if_exists(spark, log_path, CURATED_SCHEMA)
    if earlier is not None:
        # The batch's distinct start days: a short list, used to prune partitions.
        days = [r["visit_day"] for r in valid.select(visit_day.alias("visit_day")).distinct().collect()]
        seen = (earlier.where(F.col("visit_day").isin(days) & (F.col("batch_id") < batch_id))
                .groupBy(*LOG_COLUMNS, "visit_day")
                .agg(F.min("loaded_at").alias("stamp"), F.lit(True).alias("restamped")))
        earlier_stamp = F.col("loaded_at").isNotNull() & (F.col("stamp").isNull() | (F.col("loaded_at") < F.col("stamp")))
        fresh = (join_on_keys(collapsed, seen, [*LOG_COLUMNS, "visit_day"], how="left")
                 .where(F.col("restamped").isNull() | earlier_stamp).drop("stamp")
                 .withColumn("restamped", F.col("restamped").isNotNull()))
    replace_partitions(with_batch_id(_in_day_ranges(fresh), batch_id), log_path, PARTITIONS)


def start_log_ingest(spark: SparkSession, source: str, log_path: str, quarantine_path: str,
                     checkpoint: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming ingest from ``source`` into the curated and quarantine tables."""
    stream = log_stream(spark, source, pattern, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, log_path, quarantine_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_curated(spark: SparkSession, log_path: str) -> DataFrame:
    """The curated log: every visit once, with its earliest ``loaded_at``."""
    return collapse_redeliveries(spark.read.schema(CURATED_SCHEMA).parquet(log_path))


def new_visits(spark: SparkSession, log_path: str, batch_id: int) -> DataFrame:
    """The visits that a batch was the first to deliver."""
    stored = read_if_exists(spark, log_path, CURATED_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], CURATED_SCHEMA)
    return stored.where((F.col("batch_id") == batch_id) & ~F.col("restamped"))
