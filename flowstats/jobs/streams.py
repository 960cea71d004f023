"""Streaming jobs over the log files of a folder.

Each job streams the folder's ``state_log`` table with an available-now
trigger (all files present, then stop), keeps its checkpoint and tables in a
fresh run folder below the shared location, and returns the resulting table.
A long-running deployment starts the same queries from
:mod:`flowstats.streaming` with a processing-time trigger and a fixed
checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowstats.jobs.settings import STANDARD, RunSettings
from flowstats.plans.trend import trend_sweep
from flowstats.sources.state_log import load_periods, load_worklist
from flowstats.sources.storage import library_path, new_run_id
from flowstats.streaming import ingest, rollups, status, sweeps
from flowstats.streaming.source import log_stream, run

#: Every file of the log table counts.
LOG_FILES = "*"


def _log(data_dir: str) -> str:
    """The log table of a folder, as a path that a stream accepts for a file as well as for a folder of part files."""
    return f"{data_dir.rstrip('/')}/state_log.parque[t]"


def _root(spark: SparkSession, name: str) -> str:
    return library_path(spark, "streams", name, new_run_id())


def stream_state_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming load of the log files into a curated log table, restartable from its checkpoint."""
    root = _root(spark, "ingest")
    run(ingest.start_log_ingest(spark, _log(data_dir), f"{root}/state_log", f"{root}/quarantine",
                                f"{root}/checkpoint", LOG_FILES))
    return ingest.read_curated(spark, f"{root}/state_log")


def stream_instance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every workflow instance stands, since when, and whether it has finished, as log files arrive."""
    root = _root(spark, "instance_status")
    run(status.start_instance_status(spark, _log(data_dir), f"{root}/state_log", f"{root}/quarantine",
                                     f"{root}/status", f"{root}/checkpoint", LOG_FILES))
    return status.read_instance_status(spark, f"{root}/status")


MOMENTS_SCHEMA = T.StructType([
    T.StructField("flow_id", T.IntegerType()), T.StructField("state_id", T.IntegerType()),
    T.StructField("user_code", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("mean", T.DoubleType()),
    T.StructField("var_pop", T.DoubleType())])
VOLUME_SCHEMA = T.StructType([
    T.StructField("flow_id", T.IntegerType()), T.StructField("state_id", T.IntegerType()),
    T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("total_working", T.LongType()), T.StructField("total_state", T.LongType()),
    T.StructField("n_zero_working", T.LongType())])
FENCES_SCHEMA = T.StructType([
    T.StructField("flow_id", T.IntegerType()), T.StructField("state_id", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("q1", T.DoubleType()), T.StructField("q3", T.DoubleType()),
    T.StructField("iqr", T.DoubleType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType())])


def _rollup(spark: SparkSession, data_dir: str, name: str, aggregate, schema: T.StructType) -> DataFrame:
    root = _root(spark, name)
    run(rollups.start_rollup(aggregate(log_stream(spark, _log(data_dir), LOG_FILES)), f"{root}/table",
                             f"{root}/checkpoint", ["flow_id"]))
    return rollups.read_rollup(spark, f"{root}/table", schema.fieldNames(), schema)


def stream_step_user_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, total, mean and variance of working duration per step and user over the streamed log."""
    return _rollup(spark, data_dir, "step_user_moments", rollups.step_user_moments, MOMENTS_SCHEMA)


def stream_daily_step_volume(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Running daily visit counts and duration totals per step, by the day each visit started."""
    return _rollup(spark, data_dir, "daily_step_volume", lambda st: rollups.daily_step_volume(st, s.tz),
                   VOLUME_SCHEMA)


def stream_step_fences_approx(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Running approximate quartiles and fences of working duration per step over the streamed log."""
    return _rollup(spark, data_dir, "step_fences_approx",
                   lambda st: rollups.step_fences_approx(st, s.approx_error), FENCES_SCHEMA)


def stream_anova_sweep(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The per-step user ANOVA of the listed steps, refreshed as log files arrive."""
    root = _root(spark, "anova_sweep")
    begin, end = s.anova_window
    run(sweeps.start_anova_refresh(spark, _log(data_dir), f"{root}/results", f"{root}/checkpoint",
                                   load_worklist(spark, data_dir), begin, end, s.anova_measure, s.tz, LOG_FILES,
                                   computed_at=s.computed_at, alpha=s.alpha))
    return sweeps.read_anova_results(spark, f"{root}/results")


def stream_trend_sweep(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The per-step trend records in the active periods, refreshed as log files arrive."""
    root = _root(spark, "trend_sweep")
    periods = load_periods(spark, data_dir)

    def compute(log: DataFrame, steps: DataFrame) -> DataFrame:
        return trend_sweep(log, periods, steps, [s.trend_measure], list(s.active_periods), s.alpha, s.tz,
                           computed_at=s.computed_at)

    run(sweeps.start_refresh(spark, _log(data_dir), f"{root}/log", f"{root}/results", f"{root}/checkpoint",
                             load_worklist(spark, data_dir), compute, LOG_FILES))
    return sweeps.read_trend_results(spark, f"{root}/results")
