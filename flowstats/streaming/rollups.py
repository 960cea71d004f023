"""Continuously maintained aggregates over the streamed log.

Each is a stateful streaming aggregation without a watermark, so rows of any
lateness still update their group.  The state holds one aggregation buffer
per group (the groups are steps, users and days, not rows).  Every trigger
emits the complete result, which replaces the result table partition by
partition; after a restart the checkpoint resumes the state and the offsets,
so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowstats.functions.calendar import local_date
from flowstats.operators.outliers import sketch_accuracy
from flowstats.operators.prepare import complete_rows
from flowstats.schema import STEP
from flowstats.streaming.source import replace_partitions


def step_user_moments(stream: DataFrame) -> DataFrame:
    """Per (step, user): n, total, mean and population variance of working duration."""
    wd = F.col("working_duration")
    counted = complete_rows(stream, "anova").where(wd > 0)
    return counted.groupBy(*STEP, "user_code").agg(
        F.count("*").alias("n"), F.sum(wd).alias("total"),
        F.avg(wd.cast("double")).alias("mean"), F.var_pop(wd.cast("double")).alias("var_pop"))


def daily_step_volume(stream: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per (step, start day): visits, working and state duration totals, zero-working visits."""
    dated = stream.where(F.col("state_start_ms").isNotNull()).withColumn(
        "day", local_date(F.col("state_start_ms"), tz))
    return dated.groupBy(*STEP, "day").agg(
        F.count("*").alias("n"),
        F.sum("working_duration").alias("total_working"),
        F.sum("state_duration").alias("total_state"),
        F.count_if(F.col("working_duration") == 0).alias("n_zero_working"))


def step_fences_approx(stream: DataFrame, relative_error: float = 0.05, whisker: float = 1.5) -> DataFrame:
    """Per step: exact count and mergeable approximate quartiles with fences of working duration."""
    wd = F.col("working_duration")
    counted = complete_rows(stream, "anova").where(wd > 0)
    accuracy = sketch_accuracy(relative_error)
    q = F.percentile_approx(wd.cast("double"), [0.25, 0.75], accuracy)
    agg = counted.groupBy(*STEP).agg(F.count("*").alias("n"), q[0].alias("q1"), q[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return agg.select(*STEP, "n", "q1", "q3", iqr.alias("iqr"),
                      (F.col("q1") - whisker * iqr).alias("lower"),
                      (F.col("q3") + whisker * iqr).alias("upper"))


def start_rollup(aggregate: DataFrame, table: str, checkpoint: str, partition_by: list[str],
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Maintain ``aggregate`` in the Parquet table at ``table``."""
    writer = (aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _bid: replace_partitions(df, table, partition_by)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, table: str, columns: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table).select(*columns)
