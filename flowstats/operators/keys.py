"""Joining on grouping keys where NULL keys must match each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                 null_safe: bool = True) -> DataFrame:
    """Equi-join on ``keys`` treating NULL as equal to NULL (``<=>``).

    Group-by treats NULL keys as one group; joining a per-group result back to
    its rows must do the same.  The right side's key columns are dropped.
    Callers whose keys cannot be NULL pass ``null_safe=False`` for a plain
    equi-join, whose output keeps a hash partitioning on the keys that later
    grouping can reuse.  With no keys (one global group) the right side must
    hold exactly one row; its values are attached as scalar subqueries,
    computed once and inlined into the plan, so there is no join at all.
    """
    if not keys:
        if how != "inner":
            raise ValueError("a join without keys supports only how='inner'")
        return left.select("*", *[right.select(c).scalar().alias(c) for c in right.columns])
    if not null_safe:
        return left.join(right, on=keys, how=how)
    r = right.select(*[right[k].alias(f"__key_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__key_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__key_{k}" for k in keys])
