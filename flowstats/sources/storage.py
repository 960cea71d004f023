"""Where the library keeps the tables and files it writes by default.

Jobs that are given no explicit output location write below the shared folder
the cluster names in ``spark.checkpoint.dir``; that setting is read from the
session.  Each run gets its own sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the session's shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_id() -> str:
    """A sortable, unique name for one run: UTC time plus a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def library_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<shared folder>/flowstats``."""
    return "/".join([shared_dir(spark), "flowstats", *parts])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Run ``df`` once into the shared folder and return the table read back.

    The planner then knows its real size, and joins a small table to a large
    one without shuffling the large one.  A lost executor costs a read of the
    table, not a recomputation.  The folder stays for as long as results may read it.
    """
    path = library_path(df.sparkSession, "tables", f"{name}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
