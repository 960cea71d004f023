"""Physical plans: no Python in the hot path, no cross joins, filters at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from flowstats.jobs import analyses, log_views, samples

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [getattr(m, n) for m, names in [
    (analyses, ["user_anova", "pooled_user_anova", "pooled_anova_by_measure", "anova_sweep",
                "anova_sweep_all_steps", "anova_sweep_by_measure", "anova_sweep_rows_scope",
                "anova_sweep_approx", "duration_trend", "trend_by_period", "trend_sweep",
                "trend_sweep_all_measures", "trend_sweep_all_steps", "trend_sweep_approx", "flagged_steps"]),
    (log_views, ["iqr_fences", "remove_outliers", "outlier_rows", "step_outlier_summary", "eligible_users",
                 "keep_eligible_users", "user_step_profile", "eligible_steps", "keep_eligible_steps",
                 "sequence_index", "select_steps", "in_date_window"]),
    (samples, ["one_way_anova", "ols_residuals", "with_t_significance"]),
] for n in names]


def _plan(df) -> str:
    """The formatted physical plan, with scan metadata shown in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cross_join(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_window_bounds_reach_the_scan(spark, sf0001):
    plan = _plan(log_views.in_date_window(spark, sf0001))
    assert "GreaterThanOrEqual(state_start_ms,1753833600000)" in plan
    assert "LessThan(state_start_ms,1761868800000)" in plan


def test_step_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(analyses.user_anova(spark, sf0001))
    assert "EqualTo(flow_id,556)" in plan and "EqualTo(state_id,22)" in plan


def test_fences_read_only_the_needed_columns(spark, sf0001):
    plan = _plan(log_views.iqr_fences(spark, sf0001))
    for unused in ("pool_duration", "inbox_duration", "instance_end_ms", "loaded_at"):
        assert f"{unused}:" not in plan


def _final_plan(df) -> str:
    """The plan adaptive execution actually ran, after an action on the same DataFrame."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [analyses.anova_sweep, analyses.anova_sweep_all_steps, analyses.anova_sweep_rows_scope,
                                 analyses.user_anova, analyses.user_effects, analyses.anova_sweep_by_measure,
                                 analyses.pooled_user_anova, analyses.pooled_anova_by_measure,
                                 log_views.eligible_users, log_views.user_step_profile],
                         ids=lambda j: j.__name__)
def test_user_test_reads_the_log_once(spark, sf0001, job):
    plan = _final_plan(job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "user_code" in line]
    assert len(scans) == 1, plan
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("job,scans", [(log_views.eligible_steps, 1), (log_views.remove_outliers, 1), (log_views.outlier_rows, 1),
                                       (log_views.keep_eligible_users, 1), (log_views.keep_eligible_steps, 1)],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_rows_are_not_shuffled_to_meet_small_tables(spark, sf0001, job, scans):
    """Fences and gates are found in one read of the log and stored; the rows then take one more, without a shuffle."""
    df = job(spark, sf0001)
    plan = _final_plan(df)
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "instance_run_id" in line]) == scans, plan
    if job is not log_views.eligible_steps:
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan, plan


def test_a_large_step_is_split_by_user(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(analyses.anova_sweep_all_steps(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning") and "user_code" in line]
    assert any("value" not in line for line in dealt), plan
