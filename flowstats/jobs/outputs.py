"""Batch jobs that write: results tables, CSV exports and the curated log.

Each job computes its result in one plan, materialises it once with a
reliable ``checkpoint()`` in the shared folder (results are one row per step,
period and measure), writes it, and returns exactly the rows it wrote.  When
no location is given, tables and files go below the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flowstats.jobs import analyses
from flowstats.jobs.settings import STANDARD, RunSettings
from flowstats.schema import ANOVA_RESULT_IDENTITY, TREND_RESULT_IDENTITY
from flowstats.sources import sinks
from flowstats.sources.ingest import ingest_state_log
from flowstats.sources.state_log import load_state_log, table_path
from flowstats.sources.storage import ensure_checkpoint_dir, library_path, new_run_id

log = logging.getLogger(__name__)


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def anova_sweep_job(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD,
                    table: str | None = None) -> DataFrame:
    """Test every listed step for differences between users and append the records.

    ``table`` is a catalog table name or a folder; by default a results folder
    in the shared location.  Nothing is written when no step yields a record.
    """
    report = _materialise(spark, analyses.anova_sweep(spark, data_dir, s))
    sinks.append_anova_results(report, table or library_path(spark, "tables", "anova_results"))
    return report


def trend_sweep_job(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD,
                    path: str | None = None) -> DataFrame:
    """Test every listed step for drift in the active periods; write CSV per run and step."""
    report = _materialise(spark, analyses.trend_sweep_active(spark, data_dir, s))
    run_id = new_run_id()
    if not report.isEmpty():
        sinks.write_trend_csv(report, path or library_path(spark, "exports", "trend"), run_id)
    return report


def base_export_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export every complete log row as CSV sorted by instance; returns the rows read back."""
    target = path or library_path(spark, "exports", "base", new_run_id())
    sinks.export_base_csv(load_state_log(spark, data_dir), target)
    return sinks.read_base_csv(spark, target)


def state_log_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw log files into a curated log table and a quarantine table."""
    root = target or library_path(spark, "ingest", new_run_id())
    report = ingest_state_log(spark, table_path(data_dir, "state_log"), f"{root}/state_log",
                              f"{root}/quarantine")
    log.info("state log ingest: read %d, quarantined %d, written %d",
             report.rows_read, report.rows_quarantined, report.rows_written)
    return report.curated


def anova_results_upsert(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD,
                         path: str | None = None) -> DataFrame:
    """Run the ANOVA sweep and merge its records by (step, measure, window)."""
    report = _materialise(spark, analyses.anova_sweep(spark, data_dir, s))
    sinks.merge_results(report, path or library_path(spark, "tables", "anova_results_merged"),
                        ANOVA_RESULT_IDENTITY)
    return report


def trend_results_upsert(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD,
                         path: str | None = None) -> DataFrame:
    """Run the trend sweep and merge its records by (step, period, measure, window)."""
    report = _materialise(spark, analyses.trend_sweep_active(spark, data_dir, s))
    sinks.merge_results(report, path or library_path(spark, "tables", "trend_results_merged"),
                        TREND_RESULT_IDENTITY)
    return report
