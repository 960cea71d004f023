"""Reading corpus tables, and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowstats.sources.storage import library_path, new_run_id


#: Most bytes of texts that a task hands to Python at a time.
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python by size; Spark's 10,000 long texts at a time take much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table ``<data_dir>/<table>.parquet``, a file or a folder of part files; also calls bound_batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the cluster's shared folder, unique to this call."""
    return library_path(spark, "llm", f"{name}-{new_run_id()}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Run ``df`` once into the shared folder and return the table read back.

    This cuts the lineage: a lost executor costs a read, not a recomputation,
    and the planner knows the size of what follows.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
