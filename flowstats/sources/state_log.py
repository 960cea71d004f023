"""Reading the state log and its small companion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.schema import LOG_FIELDS, RAW_LOG_COLUMNS, RAW_LOG_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


# Other names under which logs commonly store the four epoch-millisecond
# columns (the state's start and end, the instance's start and end).
ALTERNATIVE_NAMES = {
    "state_start_ms": ["statestartdate"],
    "state_end_ms": ["stateenddate"],
    "instance_start_ms": ["startdate"],
    "instance_end_ms": ["enddate"],
}


def _resolve(df: DataFrame, wanted: str, aliases: dict[str, str] | None) -> str:
    """Find the column of ``df`` that holds ``wanted``, ignoring case and underscores."""
    by_key = {c.lower().replace("_", ""): c for c in df.columns}
    if aliases and wanted in aliases:
        candidates = [aliases[wanted]]
    else:
        candidates = [wanted, *ALTERNATIVE_NAMES.get(wanted, [])]
    for name in candidates:
        key = name.lower().replace("_", "")
        if key in by_key:
            return by_key[key]
    raise ValueError(
        f"state log has no column for {wanted!r} (looked for {candidates}); columns are {df.columns}"
    )


def read_state_log(
    source: DataFrame | str, columns: dict[str, str] | None = None, keep_loaded_at: bool = False
) -> DataFrame:
    """Project the thirteen analysis columns of a state log with their types.

    ``source`` is a DataFrame or the name of a catalog table.  Names resolve
    without regard to case or underscores, so ``instancerunid``,
    ``InstanceRunId`` and ``instance_run_id`` all match, and the time columns
    are also found under the names in ``ALTERNATIVE_NAMES``.  ``columns``
    maps a canonical name to a differently named source column.  A missing
    column raises ``ValueError`` naming it.  Rows and values pass through
    unchanged.
    """
    if isinstance(source, str):
        source = SparkSession.active().table(source)
    fields = LOG_FIELDS + ([("loaded_at", None)] if keep_loaded_at else [])
    exprs = []
    for name, dtype in fields:
        c = F.col(_resolve(source, name, columns))
        exprs.append((c.cast(dtype) if dtype is not None else c).alias(name))
    return source.select(*exprs)


def load_state_log(spark: SparkSession, folder: str, keep_loaded_at: bool = False) -> DataFrame:
    """The state log of a folder of tables, projected to the analysis columns."""
    return read_state_log(read_table(spark, folder, "state_log"), keep_loaded_at=keep_loaded_at)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log files with the declared schema, failing on a missing column.

    Parquet fills a declared but absent column with NULLs, so the files' own
    schema (read from their footers, no data scanned) is checked first.
    """
    present = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in RAW_LOG_COLUMNS if c.lower() not in present]
    if missing:
        raise ValueError(f"log files at {path} lack required columns {missing}")
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path)


def load_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "worklist").select(
        F.col("flow_id").cast("int"), F.col("state_id").cast("int")
    )


def load_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "periods").select(
        F.col("period").cast("string"),
        F.col("begin_date").cast("date"),
        F.col("end_date").cast("date"),
    )
