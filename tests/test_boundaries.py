"""Boundary cases of the gates, fences, windows and verdicts, on made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowstats.functions.calendar import day_window_ms
from flowstats.operators import eligibility, prepare
from flowstats.plans import anova as anova_plans
from flowstats.plans import trend as trend_plans
from tests.logs import BEFORE_WINDOW_MS, DAY_MS, IN_WINDOW_MS, make_log, visit

BEGIN, END = dt.date(2025, 7, 30), dt.date(2025, 10, 30)


def _user_rows(user, n, base=10, start=IN_WINDOW_MS, instance0=0, **kw):
    return [visit(user_code=user, working=base + (i % 5), start=start + i * 60_000, instance=instance0 + i, **kw)
            for i in range(n)]


def _sweep(spark, rows, **kw):
    return anova_plans.step_user_anova(make_log(spark, rows), BEGIN, END, **kw).collect()


def test_more_than_thirty_in_window_rows_qualify(spark):
    rows = _user_rows("AA0001", 31) + _user_rows("AA0002", 30, base=12)
    q = eligibility.eligible_users(make_log(spark, rows), BEGIN, END).collect()
    assert [(r["user_code"], r["n_in_window"]) for r in q] == [("AA0001", 31)]


def test_one_qualifying_user_gives_a_failure_row(spark):
    rows = _user_rows("AA0001", 31) + _user_rows("AA0002", 30, base=12)
    (r,) = _sweep(spark, rows)
    assert r["result"] == "Anova calculation failed!"
    assert r["f_value"] is None and r["p_value"] is None and r["note"]
    assert (r["df_between"], r["df_within"]) == (0.0, 30.0)


def test_no_qualifying_user_gives_no_row(spark):
    assert _sweep(spark, _user_rows("AA0001", 30)) == []


def test_whole_history_of_qualifying_users_is_tested(spark):
    rows = _user_rows("AA0001", 31) + _user_rows("AA0002", 31, base=11)
    rows += _user_rows("AA0001", 4, start=BEFORE_WINDOW_MS, instance0=100)
    rows += [visit(user_code="AA0001", working=12, start=None, instance=200)]
    (r,) = _sweep(spark, rows)
    assert r["df_within"] == 31 + 31 + 5 - 2
    (rows_scope,) = _sweep(spark, rows, scope="rows")
    assert rows_scope["df_within"] == 31 + 31 - 2


def test_null_user_shapes_the_fences_but_is_not_tested(spark):
    rows = _user_rows("AA0001", 31) + _user_rows("AA0002", 31, base=11)
    rows += [visit(user_code=u, working=30, instance=500 + i) for i, u in enumerate(["AA0001", "AA0002"] * 2)]
    plain = _sweep(spark, rows)[0]
    assert plain["df_within"] == 62 - 2  # the four 30s lie above the upper fence
    # Many NULL-user rows at 30 lift Q3 to 30, so the users' 30s become inliers.
    shifted = _sweep(spark, rows + [visit(user_code=None, working=30, instance=600 + i) for i in range(100)])[0]
    assert shifted["df_between"] == 1.0
    assert shifted["df_within"] == 66 - 2


def test_constant_measure_keeps_every_row_and_has_no_statistic(spark):
    rows = [visit(user_code=u, working=10, instance=i) for u in ("AA0001", "AA0002") for i in range(31)]
    (r,) = _sweep(spark, rows)
    assert r["df_within"] == 60.0
    assert r["f_value"] is None and r["p_value"] is None and r["result"] == "0" and r["note"]


def test_zero_working_duration_is_dropped_per_step_but_kept_when_pooled(spark):
    rows = _user_rows("AA0001", 40, base=0) + _user_rows("AA0002", 40, base=0)
    log = make_log(spark, rows)
    per_step = anova_plans.step_user_anova(log, BEGIN, END).collect()
    pooled = anova_plans.pooled_user_anova(log, BEGIN, END).collect()
    assert per_step[0]["df_within"] == 2 * 32 - 2  # the eight zeros of each user drop out
    assert pooled[0]["df_within"] == 80 - 2
    assert (pooled[0]["flow_id"], pooled[0]["state_id"]) == (0, 0)


def test_repeated_worklist_entry_gives_one_result(spark):
    rows = _user_rows("AA0001", 31) + _user_rows("AA0002", 31, base=11)
    worklist = spark.createDataFrame([(1, 1), (1, 1), (9, 9)], "flow_id int, state_id int")
    out = anova_plans.step_user_anova(make_log(spark, rows), BEGIN, END, steps=worklist).collect()
    assert len(out) == 1


def test_window_bounds_in_utc_and_in_another_zone(spark):
    lo, hi = day_window_ms("2017-07-30", "2017-10-30", "UTC")
    assert hi == 1509408000000
    rows = [visit(start=1509407999999, instance=1), visit(start=1509408000000, instance=2)]
    kept = prepare.in_date_window(make_log(spark, rows), "2017-07-30", "2017-10-30").collect()
    assert [r["instance_run_id"] for r in kept] == [1]
    rows = [visit(start=1509397199999, instance=1), visit(start=1509397200000, instance=2)]
    kept = prepare.in_date_window(make_log(spark, rows), "2017-07-30", "2017-10-30", "Europe/Istanbul").collect()
    assert [r["instance_run_id"] for r in kept] == [1]


def test_calendar_columns_ignore_the_session_time_zone(spark):
    log = make_log(spark, [visit(start=1509397199999, end=1509408000000)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(prepare.with_calendar_columns(log, "Europe/Istanbul").first().asDict())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert (str(results[0]["start_date"]), results[0]["start_hour"]) == ("2017-10-30", 23)
    assert (str(results[0]["end_date"]), results[0]["end_hour"]) == ("2017-10-31", 3)


def _trend_rows(n, step=(1, 1), start=IN_WINDOW_MS):
    return [visit(*step, working=100 + i, pool=5, inbox=5, start=start + i * 3_600_000, instance=i)
            for i in range(n)]


def test_trend_gate_is_thirty_rows(spark):
    periods = spark.createDataFrame([("P", dt.date(2025, 8, 1), dt.date(2025, 10, 30))],
                                    "period string, begin_date date, end_date date")
    rows = _trend_rows(29, (1, 1)) + _trend_rows(30, (1, 2))
    out = trend_plans.trend_sweep(make_log(spark, rows), periods).collect()
    assert [(r["flow_id"], r["state_id"]) for r in out] == [(1, 2)]
    assert out[0]["t_value"] == float("inf") and out[0]["significant"] == 1


def test_overlapping_periods_each_fit_their_own_rows(spark):
    periods = spark.createDataFrame([("Short", dt.date(2025, 8, 15), dt.date(2025, 8, 16)),
                                     ("Long", dt.date(2025, 8, 1), dt.date(2025, 10, 30))],
                                    "period string, begin_date date, end_date date")
    rows = _trend_rows(40) + [visit(working=500 - i, pool=5, inbox=5, start=IN_WINDOW_MS + 3 * DAY_MS + i,
                                    instance=1000 + i) for i in range(40)]
    out = {r["period"]: r for r in trend_plans.trend_sweep(make_log(spark, rows), periods).collect()}
    assert set(out) == {"Short", "Long"}
    assert out["Short"]["slope"] == pytest.approx(1.0)


def test_p_equal_to_alpha_splits_the_two_verdicts(spark):
    from flowstats.operators.significance import with_f_significance, with_t_significance
    row = spark.createDataFrame([(2.0, 1.0, 10.0)], "t double, f double, dof double")
    p = with_t_significance(row, "t", "dof", 0.05).first()["p_value"]
    t = with_t_significance(row, "t", "dof", alpha=p).first()
    assert t["significant"] == 1
    f = with_f_significance(row.withColumn("f", F.col("t") * F.col("t")).withColumn("one", F.lit(1.0)),
                            "f", "one", "dof", alpha=p).first()
    assert f["p_value"] == pytest.approx(p) and f["significant"] == 0


def test_zero_id_runs_the_pooled_test(spark):
    rows = _user_rows("AA0001", 40, base=0) + _user_rows("AA0002", 40, base=0)
    out = anova_plans.user_anova(make_log(spark, rows), 0, 7, BEGIN, END).collect()
    assert [(r["flow_id"], r["state_id"], r["df_within"]) for r in out] == [(0, 0, 78.0)]


def test_periods_before_as_of_match_calendar_months(spark, sf001):
    built = {r["period"]: (r["begin_date"], r["end_date"]) for r in
             trend_plans.periods_before(spark, "2025-10-30").collect()}
    given = {r["period"]: (r["begin_date"], r["end_date"]) for r in
             spark.read.parquet(f"{sf001}/periods.parquet").collect()}
    assert built == given
    ends = {r["period"]: r["begin_date"] for r in trend_plans.periods_before(spark, "2025-05-31").collect()}
    assert ends["Last3Months"] == dt.date(2025, 2, 28)


def test_standard_windows_come_from_as_of():
    from flowstats.jobs.settings import STANDARD, RunSettings
    assert STANDARD.anova_window == (dt.date(2025, 7, 30), dt.date(2025, 10, 30))
    assert STANDARD.trend_window == (dt.date(2025, 9, 30), dt.date(2025, 10, 30))
    # Calendar months clamp to the end of a shorter month.
    assert RunSettings(as_of=dt.date(2025, 5, 31)).anova_window[0] == dt.date(2025, 2, 28)
