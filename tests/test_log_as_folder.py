"""Logs stored as folders, bounded scans, near-exact lines and unusual user codes."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from flowstats.jobs import analyses, streams
from flowstats.operators.regression import ols_fit, slope_t_statistic, with_residual_squares
from flowstats.sources.sinks import export_base_csv, read_base_csv
from tests.test_plans import _plan


def test_streams_read_the_log_table_and_nothing_beside_it(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/state_log.parquet")
    log.repartition(3).write.parquet(f"{scratch}/state_log.parquet")
    shutil.copy(f"{sf0001}/state_log.parquet", os.path.join(scratch, "state_log_old.parquet"))
    from_folder = streams.stream_daily_step_volume(spark, scratch).agg(F.sum("n")).first()[0]
    from_file = streams.stream_daily_step_volume(spark, sf0001).agg(F.sum("n")).first()[0]
    assert from_folder == from_file == log.where("state_start_ms is not null").count()


@pytest.mark.parametrize("job", [analyses.duration_trend, analyses.trend_by_period, analyses.trend_sweep])
def test_period_bounds_reach_the_scan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "GreaterThanOrEqual(state_start_ms," in plan and "LessThan(state_start_ms," in plan


def test_a_nearly_exact_line_has_a_finite_t(spark):
    x = F.col("id") + 1
    points = spark.range(1000).select(F.lit(1).alias("series_id"), x.alias("x"), (x + F.when(x % 2 == 1, 0.001).otherwise(0)).alias("y"))
    exact = spark.range(1000).select(F.lit(2).alias("series_id"), x.alias("x"), (x * 0.1 + 3).alias("y"))
    both = points.union(exact)
    near, line = slope_t_statistic(with_residual_squares(ols_fit(both), both)).orderBy("series_id").collect()
    assert near.se == pytest.approx(5.48e-8, rel=1e-2) and near.t_value == pytest.approx(18_239_170, rel=1e-3)
    assert line.se == 0 and math.isinf(line.t_value)


def test_user_codes_come_back_as_they_were(spark, sf0001, scratch):
    codes = ["", "a\nb", 'say "x"', " padded ", "a,b", None, "back\\slash", "plain"]  # made up for this test
    log = spark.read.parquet(f"{sf0001}/state_log.parquet").dropna(
        subset=["instance_run_id", "state_duration", "working_duration", "pool_duration", "inbox_duration", "state_start_ms",
                "state_end_ms"]).limit(len(codes)).collect()
    rows = [{**row.asDict(), "user_code": code} for row, code in zip(log, codes)]
    export_base_csv(spark.createDataFrame(rows, spark.read.parquet(f"{sf0001}/state_log.parquet").schema), f"{scratch}/out")
    found = [row.user_code for row in read_base_csv(spark, f"{scratch}/out").collect()]
    assert sorted(found, key=str) == sorted(codes, key=str)
