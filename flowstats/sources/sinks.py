"""Writing results: CSV exports, appended results tables and merged results tables.

Result tables are small (one row per step, period and measure); exports are
as large as the log and are written in parallel by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from flowstats.operators.prepare import complete_rows, log_columns, order_by_instance
from flowstats.schema import LOG_SCHEMA

# CSV options that keep text exactly as stored: no trimming of leading or
# trailing spaces, so user codes keep their spaces.
EMPTY_CODE = "\x01empty\x01"
CSV_TEXT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path`` with ``schema``, or None if nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def base_export_rows(log: DataFrame) -> DataFrame:
    """The rows the base export writes: complete rows, all thirteen columns, sorted by instance."""
    return order_by_instance(log_columns(complete_rows(log, "full")))


def export_base_csv(log: DataFrame, path: str) -> None:
    """Write every complete row as CSV with a header, globally ordered by instance id.

    The sort is a range-partitioned shuffle, so part files follow each other in
    instance order.  Fails if ``path`` already exists.
    """
    (base_export_rows(log).write.mode("errorifexists").options(**CSV_TEXT, escape='"').csv(path))


def read_base_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a base export back with its declared types; user codes come back as they were.

    A quoted empty code is told from a missing one by a mark that no code
    holds, and a code may contain line breaks.
    """
    df = (spark.read.schema(LOG_SCHEMA).options(**CSV_TEXT, multiLine="true", escape='"', emptyValue=EMPTY_CODE).csv(path))
    code = F.when(F.col("user_code") == EMPTY_CODE, "").otherwise(F.col("user_code"))
    return order_by_instance(df.withColumn("user_code", code))


def append_results(report: DataFrame, target: str) -> None:
    """Append result rows to a catalog table or a Parquet folder.

    A rerun appends its rows again.  Callers skip empty results so that a run
    without results writes nothing.
    """
    writer = report.write.mode("append")
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def append_anova_results(report: DataFrame, target: str) -> None:
    """Append ANOVA records to their results table, writing nothing for an empty result."""
    if not report.isEmpty():
        append_results(report, target)


def read_results(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    if _is_path(target):
        return spark.read.schema(schema).parquet(target)
    return spark.table(target)


def write_trend_csv(report: DataFrame, path: str, run_id: str) -> None:
    """Write trend records as CSV with a header, one folder per run and step.

    The run id and the step ids move into the folder names
    (``run_id=.../flow_id=.../state_id=...``); a step without records gets no
    folder.
    """
    (report.withColumn("run_id", F.lit(run_id))
     .write.mode("append").options(**CSV_TEXT)
     .partitionBy("run_id", "flow_id", "state_id").csv(path))


def read_trend_csv(spark: SparkSession, path: str, run_id: str, schema: T.StructType) -> DataFrame:
    """Read back one run of trend CSV folders with the record's declared types."""
    data = T.StructType([f for f in schema.fields if f.name not in ("flow_id", "state_id")])
    df = spark.read.schema(data).options(**CSV_TEXT).csv(f"{path}/run_id={run_id}/flow_id=*/state_id=*")
    ids = F.regexp_extract(F.input_file_name(), r"flow_id=(-?\d+)/state_id=(-?\d+)/", 1)
    sids = F.regexp_extract(F.input_file_name(), r"flow_id=(-?\d+)/state_id=(-?\d+)/", 2)
    df = df.withColumn("flow_id", ids.cast("int")).withColumn("state_id", sids.cast("int"))
    return df.select(*schema.fieldNames())


def merge_results(rows: DataFrame, path: str, identity: list[str]) -> None:
    """Merge result rows into a Parquet table, replacing rows with the same identity.

    The table is partitioned by its identity columns and written with dynamic
    partition overwrite: each identity the run produced is replaced as a whole,
    every other identity is left untouched, and rerunning after a stop writes
    the same partitions again, so no duplicate can arise.
    """
    ordered = rows.select(*[c for c in rows.columns if c not in identity], *identity)
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*identity).parquet(path))


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
