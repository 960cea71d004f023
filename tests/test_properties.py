"""Laws of the statistics, checked on generated tables (many groups per example)."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowstats.operators import anova, regression

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

values = st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, allow_infinity=False)
group = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "A", "a "]), values), min_size=2, max_size=25)
samples = st.lists(group, min_size=1, max_size=8)


def _sample_df(spark, tests, scale=1.0, shift=0.0):
    rows = [(tid, cat, v * scale + shift) for tid, g in enumerate(tests) for cat, v in g]
    return spark.createDataFrame(rows, "test_id long, category string, value double")


@SETTINGS
@given(samples)
def test_sums_of_squares_add_up(spark, tests):
    stats = anova.category_stats(_sample_df(spark, tests), ["test_id"])
    sums = {r["test_id"]: r for r in anova.anova_sums(stats, ["test_id"]).collect()}
    for tid, g in enumerate(tests):
        v = np.array([x for _, x in g])
        sst = float(((v - v.mean()) ** 2).sum())
        got = sums[tid]["ssb"] + sums[tid]["ssw"]
        assert math.isclose(got, sst, rel_tol=1e-7, abs_tol=1e-6)


@SETTINGS
@given(samples, st.floats(min_value=0.01, max_value=100), st.floats(min_value=-1e3, max_value=1e3))
def test_f_is_unchanged_by_shift_and_scale(spark, tests, scale, shift):
    a = {r["test_id"]: r for r in anova.one_way_anova(_sample_df(spark, tests), ["test_id"]).collect()}
    b = {r["test_id"]: r for r in anova.one_way_anova(_sample_df(spark, tests, scale, shift), ["test_id"]).collect()}
    for tid in a:
        fa, fb = a[tid]["f_value"], b[tid]["f_value"]
        # A within-spread that is zero only up to rounding can flip between NULL and huge.
        if fa is None or fb is None or min(a[tid]["ssw"], b[tid]["ssw"] / scale**2) < 1e-6:
            continue
        assert math.isclose(fa, fb, rel_tol=1e-5)


series = st.lists(st.lists(values, min_size=3, max_size=30), min_size=1, max_size=8)


def _points(spark, ss, sign=1.0):
    rows = [(sid, i + 1, sign * y) for sid, ys in enumerate(ss) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "series_id long, x int, y double")


@SETTINGS
@given(series)
def test_negating_y_negates_t(spark, ss):
    up = {r["series_id"]: r for r in regression.slope_t_statistic(regression.ols_fit(_points(spark, ss))).collect()}
    down = {r["series_id"]: r for r in
            regression.slope_t_statistic(regression.ols_fit(_points(spark, ss, -1.0))).collect()}
    for sid in up:
        tu, td = up[sid]["t_value"], down[sid]["t_value"]
        if tu is None or math.isinf(tu):
            assert td is None or td == -tu
        else:
            assert math.isclose(tu, -td, rel_tol=1e-6, abs_tol=1e-9)


@SETTINGS
@given(series)
def test_residuals_sum_to_zero_and_are_uncorrelated_with_x(spark, ss):
    res = regression.ols_residuals(_points(spark, ss)).toPandas()
    for sid, g in res.groupby("series_id"):
        scale = max(1.0, float(np.abs(g.y).max())) * len(g)
        assert abs(g.residual.sum()) <= 1e-8 * scale
        assert abs((g.residual * (g.x - g.x.mean())).sum()) <= 1e-7 * scale * len(g)


@SETTINGS
@given(samples)
def test_results_do_not_depend_on_partitioning(spark, tests):
    df = _sample_df(spark, tests)
    one = sorted(anova.one_way_anova(df.coalesce(1), ["test_id"]).collect())
    many = sorted(anova.one_way_anova(df.repartition(7), ["test_id"]).collect())
    for a, b in zip(one, many):
        for k in ("n", "k", "df_between", "df_within"):
            assert a[k] == b[k]
        for k in ("ssb", "ssw"):
            assert math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-6)
