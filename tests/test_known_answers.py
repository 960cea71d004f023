"""Hand-checkable answers for the statistics, on small tables built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowstats.operators import anova, outliers, regression
from flowstats.operators.significance import with_f_significance, with_t_significance


def _samples(spark):
    data = {"a": [6, 8, 4, 5, 3, 4], "b": [8, 12, 9, 11, 6, 8], "c": [13, 9, 11, 8, 7, 12]}
    rows = [(1, cat, float(v)) for cat, vs in data.items() for v in vs]
    return spark.createDataFrame(rows, "test_id long, category string, value double")


def test_one_way_anova_textbook(spark):
    out = anova.one_way_anova(_samples(spark), ["test_id"]).first()
    assert out["n"] == 18 and out["k"] == 3
    assert out["ssb"] == pytest.approx(84.0)
    assert out["ssw"] == pytest.approx(68.0)
    assert (out["df_between"], out["df_within"]) == (2.0, 15.0)
    assert out["f_value"] == pytest.approx(9.264706, abs=1e-6)
    assert out["p_value"] == pytest.approx(0.002399, abs=1e-6)
    assert out["significant"] == 1


def test_category_means(spark):
    stats = {r["category"]: r["mean"] for r in anova.category_stats(_samples(spark), ["test_id"]).collect()}
    assert stats == pytest.approx({"a": 5.0, "b": 9.0, "c": 10.0})


def _series(spark, ys):
    return spark.createDataFrame([(1, i + 1, float(y)) for i, y in enumerate(ys)], "series_id long, x int, y double")


def _t_test(df):
    fit = regression.ols_fit(df)
    return with_t_significance(regression.slope_t_statistic(fit)).first()


def test_regression_textbook(spark):
    r = _t_test(_series(spark, [2, 4, 5, 4, 5]))
    assert r["slope"] == pytest.approx(0.6)
    assert r["intercept"] == pytest.approx(2.2)
    assert r["sse"] == pytest.approx(2.4)
    assert r["se"] == pytest.approx(0.282843, abs=1e-6)
    assert r["t_value"] == pytest.approx(2.121320, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.124027, abs=1e-6)
    assert (r["significant"], r["stable"]) == (0, 1)


def test_falling_series_is_two_sided(spark):
    r = _t_test(_series(spark, [5, 4, 5, 4, 2]))
    assert r["slope"] == pytest.approx(-0.6)
    assert r["intercept"] == pytest.approx(5.8)
    assert r["t_value"] == pytest.approx(-2.121320, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.124027, abs=1e-6)


def test_exact_line_and_constant_series(spark):
    line = _t_test(_series(spark, [3 * x + 1 for x in range(1, 11)]))
    assert line["t_value"] == float("inf") and line["p_value"] == 0.0 and line["significant"] == 1
    down = _t_test(_series(spark, [-0.5 * x for x in range(1, 11)]))
    assert down["t_value"] == float("-inf") and down["p_value"] == 0.0
    flat = _t_test(_series(spark, [7.0] * 6))
    assert flat["t_value"] is None and flat["p_value"] is None
    assert (flat["significant"], flat["stable"]) == (0, 1)


def test_fences_are_data_values(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 5, 6, 12, 13]], "g int, v double")
    f = outliers.iqr_fences(df, "v", ["g"]).first()
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (2.0, 6.0, -4.0, 12.0)
    kept = sorted(r["v"] for r in outliers.remove_outliers(df, "v", ["g"]).collect())
    assert kept == [1, 2, 3, 4, 5, 6, 12]


def test_f_tail_keeps_tiny_p_values(spark):
    df = spark.createDataFrame([(200.0, 3.0, 500.0), (None, 3.0, 500.0), (1.0, 0.0, 10.0)], "f double, df1 double, df2 double")
    rows = with_f_significance(df, "f", "df1", "df2").collect()
    assert 0.0 < rows[0]["p_value"] < 1e-60
    assert rows[1]["p_value"] is None and rows[1]["significant"] == 0
    assert rows[2]["p_value"] is None


def test_numbering_in_parts_matches_one_window(spark):
    """Splitting groups into ranges of their order gives the same positions and fit as one sort."""
    rows = [(g, inst, start, float((inst * 37 + start) % 11)) for g in (1, 2) for inst in range(40)
            for start in (1, 2) if not (g == 2 and inst % 3 == 0)]
    rows += [(1, 5, 1, 3.0)] * 3  # repeated rows, interchangeable
    df = spark.createDataFrame(rows, "g int, instance_run_id long, state_start_ms long, value double")
    order = ["instance_run_id", "state_start_ms", "value"]
    small = regression.sequence_index(df, order, ["g"], parts=7)
    whole = regression.sequence_index(df, order, ["g"], parts=1)
    key = ["g", "x"]
    assert sorted(small.select(*key, *order).collect()) == sorted(whole.select(*key, *order).collect())
    odd = F.when(F.col("instance_run_id") % 2 == 1, F.col("value"))
    fits = regression.sequence_fit(regression.in_parts(df, ["g"], order, 7), {"all": F.col("value"), "odd": odd}, order, ["g"]).collect()
    for name, rows in (("all", df), ("odd", df.where("instance_run_id % 2 = 1"))):
        numbered = regression.sequence_index(rows, order, ["g"], parts=1).withColumnRenamed("g", "series_id")
        direct = regression.with_residual_squares(regression.ols_fit(numbered, "x", "value"), numbered, "x", "value")
        found = sorted((f for f in fits if f["sample"] == name), key=lambda f: f["g"])
        assert len(found) == 2
        for a, b in zip(found, direct.orderBy("series_id").collect()):
            for c in ("n", "mean_x", "mean_y", "sxx", "sxy", "syy", "slope", "intercept"):
                assert a[c] == pytest.approx(b[c], rel=1e-9, abs=1e-9), c
            assert a["sse"] == pytest.approx(b["residual_squares"], rel=1e-9)


def test_only_an_exact_line_has_no_residuals(spark):
    """Lines in several parts: exact ones that rise, stay level or fall, and one with a value off by a single unit."""
    n = 3001
    lines = {1: lambda i: 7 * i + 10**12, 2: lambda i: 5.0, 3: lambda i: 7 * i + 10**12 + (i == 1500), 4: lambda i: -3 * i}
    df = spark.createDataFrame([(g, i, float(f(i))) for g, f in lines.items() for i in range(n)], "g int, i long, value double")
    fits = regression.slope_t_statistic(regression.sequence_fit(
        regression.in_parts(df, ["g"], ["i"], 9), {"all": F.col("value")}, ["i"], ["g"]))
    found = {r["g"]: r for r in fits.collect()}
    assert [found[g]["sse"] for g in (1, 2, 4)] == [0.0, 0.0, 0.0]
    assert [found[g]["t_value"] for g in (1, 2, 4)] == [float("inf"), None, float("-inf")]
    x = np.arange(n, dtype=float) - (n - 1) / 2
    bump = (np.arange(n) == 1500) - 1 / n
    assert found[3]["sse"] == pytest.approx((bump ** 2).sum() - (bump * x).sum() ** 2 / (x ** 2).sum(), rel=1e-6)


@pytest.mark.parametrize("case", ["one id far off", "one instance with most rows"])
def test_parts_are_even_whatever_the_ids(spark, case):
    order = ["instance_run_id", "state_start_ms", "value"]
    far = case == "one id far off"
    rows = [(1, (10**15 if i == 0 else i) if far else (7 if i % 3 else i), i, float(i % 5)) for i in range(9000)]
    df = spark.createDataFrame(rows, "g int, instance_run_id long, state_start_ms long, value double")
    sizes = [r["count"] for r in regression.in_parts(df, ["g"], order, 6).groupBy("__part").count().collect()]
    assert len(sizes) == 6 and max(sizes) < 2 * 9000 / 6
    found = [r["x"] for r in regression.sequence_index(df, order, ["g"], 6).orderBy(*order).collect()]
    assert found == list(range(1, 9001))


def test_trend_fits_do_not_depend_on_parts(spark, sf001):
    """Splitting the rows into many ranges leaves every trend record unchanged."""
    from flowstats.plans.trend import trend_sweep
    from flowstats.sources.state_log import load_periods, load_state_log, load_worklist

    log, periods, worklist = load_state_log(spark, sf001), load_periods(spark, sf001), load_worklist(spark, sf001)
    key = ["flow_id", "state_id", "period"]
    split = {tuple(r[k] for k in key): r for r in
             trend_sweep(log, periods, worklist, parts=40, computed_at="x").collect()}
    whole = {tuple(r[k] for k in key): r for r in trend_sweep(log, periods, worklist, computed_at="x").collect()}
    assert split.keys() == whole.keys() and len(whole) > 100
    for k, row in whole.items():
        for c in ("intercept", "slope", "t_value", "p_value"):
            a, b = split[k][c], row[c]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12), (k, c)


def test_two_level_quartiles_match_one_ordering(spark, sf001):
    """Locating the quartile's value bucket first gives the same quartiles as one ordering."""
    from flowstats.operators.outliers import quartiles
    from flowstats.sources.state_log import load_state_log

    log = load_state_log(spark, sf001)
    key = ["flow_id", "state_id"]
    extra = {"id_min": F.col("instance_run_id"), "id_max": F.col("instance_run_id")}
    one = quartiles(log, "working_duration", key, extra=extra, split_values=False).collect()
    two = quartiles(log, "working_duration", key, extra=extra, split_values=True).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, two), key=str) and len(one) > 100
    signed = log.select(*key, (F.col("working_duration") - 3000).alias("v"))
    assert sorted(map(tuple, quartiles(signed, "v", key, split_values=False).collect()), key=str) == \
        sorted(map(tuple, quartiles(signed, "v", key, split_values=True).collect()), key=str)


def test_spread_quantiles_match_one_ordering(spark):
    """Looking for quantiles range by range gives what ordering whole groups gives, nulls and negative values included."""
    from flowstats.operators.quantiles import spread_quantiles, value_quantiles

    rows = [(g, None if i % 10 == g else (i * 7919 % 100_003) - 20_000 * (g or 0), i) for g in (0, 1, None) for i in range(2000) if g is not None or i % 3]
    rows += [(5, None, 1), (6, 3, 1), (7, 4, 2), (7, 4, 2), (7, 9, 2)]
    df = spark.createDataFrame(rows, "g int, v long, s long")
    asked = dict(by=["g"], quantiles={"median": (1, 2), "p90": (9, 10), "p10": (1, 10)}, sums={"total": F.col("s")})
    one, two = (sorted(map(tuple, f(df, F.col("v"), **asked).collect()), key=str) for f in (value_quantiles, spread_quantiles))
    assert len(one) == 6 and one == two
