"""Duration forecasts and the correction for multiple testing."""

from __future__ import annotations

import os

import numpy as np
import pytest
from flowstats.operators.significance import with_false_discovery_rate

CUT_MS = 1_759_276_800_000  # 2025-10-01 00:00 UTC


def test_q_values(spark):
    tests = spark.createDataFrame([("a", 0.01), ("a", 0.04), ("a", 0.03), ("a", 0.03), ("a", None), ("b", 0.04), ("c", None)],
                                  "family string, p_value double")
    found = sorted(map(tuple, with_false_discovery_rate(tests, ["family"]).collect()), key=str)
    expected = sorted([("a", 0.01, 0.04, 1), ("a", 0.04, 0.04, 1), ("a", 0.03, 0.04, 1), ("a", 0.03, 0.04, 1),
                       ("a", None, None, 0), ("b", 0.04, 0.04, 1), ("c", None, None, 0)], key=str)
    assert [(f, p, flag) for f, p, _, flag in found] == [(f, p, flag) for f, p, _, flag in expected]
    assert [q for *_, q, _ in found] == pytest.approx([q for *_, q, _ in expected])
