"""Approximate fences stay within their rank-error bounds; checked by brute force."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from flowstats.jobs import log_views
from flowstats.operators.outliers import remove_outliers
from flowstats.sources.state_log import load_state_log


def _exact_quantile(values: list[float], p: float) -> float:
    """Smallest value with at least a fraction p of the values at or below it."""
    s = sorted(values)
    return s[max(0, math.ceil(p * len(s) - 1e-12) - 1)]


def _cleaned(spark, data_dir) -> pd.DataFrame:
    return log_views.anova_cleaned(load_state_log(spark, data_dir)).toPandas()


def test_fences_within_rank_error(spark, sf001):
    rows = _cleaned(spark, sf001)
    approx = log_views.iqr_fences_approx(spark, sf001).toPandas()
    assert len(approx) == rows.groupby(["flow_id", "state_id"], dropna=False).ngroups
    for rec in approx.itertuples():
        mask = (rows.flow_id == rec.flow_id) if not pd.isna(rec.flow_id) else rows.flow_id.isna()
        mask &= (rows.state_id == rec.state_id) if not pd.isna(rec.state_id) else rows.state_id.isna()
        vals = rows.loc[mask, "working_duration"].astype(float).tolist()
        assert _exact_quantile(vals, 0.20) <= rec.q1 <= _exact_quantile(vals, 0.30)
        assert _exact_quantile(vals, 0.70) <= rec.q3 <= _exact_quantile(vals, 0.80)
        assert rec.lower == rec.q1 - 1.5 * (rec.q3 - rec.q1)


def test_removal_within_narrowest_and_widest_fences(spark, sf001):
    cleaned = log_views.anova_cleaned(load_state_log(spark, sf001))
    kept = log_views.remove_outliers_approx(spark, sf001)
    fences = log_views.iqr_fences_approx(spark, sf001)
    again = remove_outliers(cleaned, "working_duration", fences=fences)
    assert kept.exceptAll(again).count() == 0 and again.exceptAll(kept).count() == 0


def test_streamed_fences_within_rank_error(spark, sf001):
    from flowstats.jobs import streams
    rows = _cleaned(spark, sf001).dropna(subset=["flow_id", "state_id"])
    out = streams.stream_step_fences_approx(spark, sf001).where(F.col("flow_id").isNotNull()
                                                               & F.col("state_id").isNotNull()).toPandas()
    groups = rows.groupby(["flow_id", "state_id"])
    assert len(out) == groups.ngroups
    for rec in out.itertuples():
        vals = groups.get_group((rec.flow_id, rec.state_id))["working_duration"].astype(float).tolist()
        assert rec.n == len(vals)
        assert _exact_quantile(vals, 0.20) <= rec.q1 <= _exact_quantile(vals, 0.30)
        assert _exact_quantile(vals, 0.70) <= rec.q3 <= _exact_quantile(vals, 0.80)
