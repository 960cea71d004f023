"""Reading log files as a stream, and writing result tables from micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowstats.schema import RAW_LOG_SCHEMA


def log_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log files arriving in ``folder`` as a stream, with the declared schema.

    Files are taken oldest first, so rows arrive in delivery order.
    """
    reader = spark.readStream.schema(RAW_LOG_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing exactly the partitions it has rows for.

    Each partition is swapped in when the write commits, so a retried batch
    rewrites the same partitions instead of adding rows.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
