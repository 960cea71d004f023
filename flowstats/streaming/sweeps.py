"""Keeping the per-step ANOVA and trend results current while log rows stream in.

**User ANOVA.**  The test depends on a row only through its (step, user,
value, in-window) key, so the stream maintains row counts per key as a
stateful aggregation; the state grows with the number of distinct keys, not
with rows.  Every trigger hands the complete counts to a batch step that
computes exact fences, the gate and the test for every step, and replaces
the results.

**Trend.**  Numbering visits by instance id needs the rows themselves, and a
late row renumbers its step, so each micro-batch instead:

1. stores its rows in a log table partitioned by flow and batch (the batch's
   own partitions, so a retry rewrites them);
2. finds the listed steps the batch touched;
3. recomputes those steps, and only those, with the same grouped plan as the
   batch sweep, reading only the stored partitions of the touched flows;
4. replaces the touched steps' partitions of the results table; a touched
   step that no longer yields a record gets a tombstone row, which readers
   skip, so its old record disappears.

Steps the batch did not touch keep their partitions.  Every write replaces
whole partitions, so a batch retried after a stop leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowstats.functions.calendar import interval_label
from flowstats.operators.anova import anova_sums
from flowstats.operators.prepare import all_present, complete_rows, listed_steps
from flowstats.operators.reports import anova_report
from flowstats.plans.anova import measure_rows, qualifying_from_counts, step_fences_from_counts, user_value_counts
from flowstats.schema import (
    ANOVA_REPORT_SCHEMA,
    LOG_COLUMNS,
    RAW_LOG_COLUMNS,
    RAW_LOG_SCHEMA,
    STEP,
    TREND_REPORT_SCHEMA,
)
from flowstats.streaming.source import log_stream, replace_partitions, with_batch_id

STORE_SCHEMA = T.StructType(RAW_LOG_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

# compute(log, steps) -> records for exactly those steps that yield one.
Compute = Callable[[DataFrame, DataFrame], DataFrame]


def refresh_batch(batch: DataFrame, batch_id: int, store_path: str, results_path: str,
                  worklist: DataFrame, compute: Compute) -> None:
    spark = batch.sparkSession
    rows = batch.select(*RAW_LOG_COLUMNS).persist()
    try:
        replace_partitions(with_batch_id(rows, batch_id), store_path, ["flow_id", "batch_id"])
        touched = (rows.select(*STEP).where(all_present(STEP)).distinct()
                   .join(listed_steps(worklist), on=STEP, how="left_semi")).persist()
        # The flows the batch touched: a short list, used to read only their partitions.
        flows = [r["flow_id"] for r in touched.select("flow_id").distinct().collect()]
        log = (spark.read.schema(STORE_SCHEMA).parquet(store_path)
               .where(F.col("flow_id").isin(flows)).select(*LOG_COLUMNS))
        records = compute(log, touched).withColumn("live", F.lit(True))
        gone = (touched.join(records.select(*STEP), on=STEP, how="left_anti")
                .withColumn("live", F.lit(False)))
        out = records.unionByName(gone, allowMissingColumns=True)
        replace_partitions(out, results_path, STEP)
        touched.unpersist()
    finally:
        rows.unpersist()


def start_refresh(spark: SparkSession, source: str, store_path: str, results_path: str, checkpoint: str,
                  worklist: DataFrame, compute: Compute, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    stream = log_stream(spark, source, pattern, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: refresh_batch(df, bid, store_path, results_path, worklist, compute)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def anova_from_counts(counts: DataFrame, batch_id: int, results_path: str, label: str,
                      computed_at: str | None = None, alpha: float = 0.05) -> None:
    """Recompute every step's user ANOVA from the complete value counts and store it."""
    by = [*STEP, "measure"]
    counts = counts.persist()
    try:
        fences = step_fences_from_counts(counts, by)
        users = qualifying_from_counts(counts, fences, by)
        records = anova_report(anova_sums(users, by), F.col("measure"), label, computed_at, alpha=alpha)
        records = records.withColumn("live", F.lit(True))
        gone = (counts.select(*STEP).distinct().join(records.select(*STEP), on=STEP, how="left_anti")
                .withColumn("live", F.lit(False)))
        replace_partitions(records.unionByName(gone, allowMissingColumns=True), results_path, STEP)
    finally:
        counts.unpersist()


def start_anova_refresh(spark: SparkSession, source: str, results_path: str, checkpoint: str,
                        worklist: DataFrame, begin, end, measure: str = "working_duration", tz: str = "UTC",
                        pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None,
                        computed_at: str | None = None, alpha: float = 0.05) -> StreamingQuery:
    """Keep the user ANOVA of the listed steps current as log files arrive."""
    stream = log_stream(spark, source, pattern, max_files_per_trigger)
    cleaned = (complete_rows(stream, "anova").where((F.col("working_duration") > 0) & all_present(STEP))
               .join(listed_steps(worklist), on=STEP, how="left_semi"))
    rows = measure_rows(cleaned, [measure], [*STEP, "user_code", "state_start_ms"])
    counts = user_value_counts(rows, [*STEP, "measure"], begin, end, tz)
    label = interval_label(begin, end)
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: anova_from_counts(df, bid, results_path, label, computed_at, alpha)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_live(spark: SparkSession, results_path: str, schema: T.StructType) -> DataFrame:
    """The current records of a refreshed results table, tombstones skipped."""
    full = T.StructType(schema.fields + [T.StructField("live", T.BooleanType())])
    return spark.read.schema(full).parquet(results_path).where(F.col("live")).select(*schema.fieldNames())


def read_anova_results(spark: SparkSession, results_path: str) -> DataFrame:
    return read_live(spark, results_path, ANOVA_REPORT_SCHEMA)


def read_trend_results(spark: SparkSession, results_path: str) -> DataFrame:
    return read_live(spark, results_path, TREND_REPORT_SCHEMA)
