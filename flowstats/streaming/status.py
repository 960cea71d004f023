"""Where every workflow instance stands, kept current as log files arrive.

Each micro-batch first joins the curated log, which recognises copies of visits
that arrived before.  The visits that are new are then summed up per instance
and stored as the batch's own partition, so a retried batch rewrites it.  All
sums merge in any order: readers combine an instance's partitions, and neither
the order of arrival nor the cut into batches shows in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowstats.streaming.ingest import ingest_batch, new_visits
from flowstats.streaming.source import log_stream, replace_partitions, with_batch_id

INSTANCE = ["flow_id", "instance_run_id"]
STATUS_SCHEMA = ("flow_id int, instance_run_id bigint, "
                 "latest struct<state_start_ms:bigint,open:boolean,state_end_ms:bigint,state_id:int>, "
                 "first_ms bigint, n_visits bigint, finished int, batch_id bigint")


def _combined(rows: DataFrame, latest: Column, first: Column, visits: Column, finished: Column) -> DataFrame:
    return rows.groupBy(*INSTANCE).agg(F.max(latest).alias("latest"), F.min(first).alias("first_ms"),
                                       F.sum(visits).alias("n_visits"), F.max(finished).alias("finished"))


def update_status(batch: DataFrame, batch_id: int, log_path: str, quarantine_path: str, status_path: str) -> None:
    """Curate one micro-batch and store what its new visits say about their instances."""
    ingest_batch(batch, batch_id, log_path, quarantine_path)
    # By start, then by end with open visits last, then by state.
    visit = F.struct("state_start_ms", F.col("state_end_ms").isNull().alias("open"), "state_end_ms", "state_id")
    summed = _combined(new_visits(batch.sparkSession, log_path, batch_id), visit, F.col("state_start_ms"),
                       F.lit(1).cast("long"), F.col("instance_end_ms").isNotNull().cast("int"))
    replace_partitions(with_batch_id(summed, batch_id), status_path, ["batch_id"])


def start_instance_status(spark: SparkSession, source: str, log_path: str, quarantine_path: str, status_path: str,
                          checkpoint: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``source`` into the curated log and the status table."""
    stream = log_stream(spark, source, pattern, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: update_status(df, bid, log_path, quarantine_path, status_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_instance_status(spark: SparkSession, status_path: str) -> DataFrame:
    """One row per instance: its latest state and since when, its first start, its visits and whether it has finished."""
    parts = spark.read.schema(STATUS_SCHEMA).parquet(status_path)
    merged = _combined(parts, *map(F.col, ("latest", "first_ms", "n_visits", "finished")))
    return merged.select(*INSTANCE, "latest.state_id", F.col("latest.state_start_ms").alias("since_ms"),
                         "first_ms", "n_visits", "finished")
