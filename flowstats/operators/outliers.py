"""Quartiles, 1.5-IQR fences and the outlier filter, per group.

Exact quartiles are data values, never interpolated: Q1 is the smallest value
with at least 25% of the group's values at or below it, Q3 likewise at 75%.
They are computed without holding a group in one task: values are first
counted per (group, value), which combines map-side and spreads even a group
holding a third of all rows across the shuffle, and only the distinct values
of a group are then ordered to accumulate counts.  With ``relative_error > 0``
the mergeable ``percentile_approx`` sketch is used instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.operators.keys import join_on_keys
from flowstats.schema import STEP
from flowstats.sources.storage import stored

FENCE_COLUMNS = ["q1", "q3", "iqr", "lower", "upper"]

# percentile_approx treats 1/accuracy as a target: after partial sketches are
# merged, ranks can miss it slightly (measured: 1.04 times the target).  The
# sketch is therefore asked for four times the caller's precision, so the
# returned quartiles stay within the caller's rank error.
SKETCH_MARGIN = 4.0


def sketch_accuracy(relative_error: float) -> int:
    """The ``percentile_approx`` accuracy that keeps rank error within ``relative_error``."""
    return max(1, math.ceil(SKETCH_MARGIN / relative_error))


def _usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def value_bucket(v: Column, per_doubling: int = 8) -> Column:
    """An order-preserving coarse bucket of a value: about ``per_doubling`` buckets per doubling of |v|.

    Non-negative values get buckets 0, 1, 2, ...; negative values get -1, -2,
    ...  so that a smaller value never lands in a later bucket.  A double has
    about a thousand such buckets in all, whatever the data.
    """
    magnitude = F.floor(F.log2(F.abs(v) + 1) * per_doubling).cast("long")
    return F.when(v >= 0, magnitude).otherwise(-magnitude - 1)


def quartiles(df: DataFrame, column: str, by: list[str] = STEP, relative_error: float = 0.0,
              extra: dict[str, Column] | None = None, weight: str | None = None,
              split_values: bool | None = None) -> DataFrame:
    """Per group: ``n`` usable values and quartiles ``q1``, ``q3`` of ``column``.

    ``extra`` adds named aggregates over the group's rows, combined across
    the per-value counts by the suffix of their name: ``_min``, ``_max`` or
    ``_sum``.  ``weight`` names a column of row counts when ``df`` is already
    a table of (value, count) pairs; each row then stands for that many
    values.  Weighted input supports exact quartiles only.

    Exact quartiles order a group's distinct values (not its rows) in one
    task.  With ``split_values`` - by default for one global group, whose
    distinct values are those of the whole table - they are found in two
    levels instead, so that no task orders all of a group's distinct values:
    the value counts are summed per coarse, order-preserving value bucket
    (:func:`value_bucket`); running totals over a group's buckets locate the
    bucket holding each quartile; and only the values of those buckets are
    ordered, each bucket on its own.  That costs a few more, small, shuffles.
    """
    extra = extra or {}
    value = F.col(column).cast("double")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rows = (df.select(*by, value.alias("__v"), w.alias("__w"), *[c.alias(k) for k, c in extra.items()])
            .where(_usable(F.col("__v"))))
    if relative_error > 0:
        if weight:
            raise ValueError("approximate quartiles need one row per value, not weighted counts")
        accuracy = sketch_accuracy(relative_error)
        q = F.percentile_approx("__v", [0.25, 0.75], accuracy)
        return rows.groupBy(*by).agg(
            F.count("*").alias("n"), q[0].alias("q1"), q[1].alias("q3"),
            *[_combine(k) for k in extra],
        )
    if split_values is None:
        split_values = not by
    if not split_values:
        return _ordered_quartiles(rows, by, list(extra))
    counts = (rows.groupBy(*by, "__v").agg(F.sum("__w").alias("__c"), *[_combine(k) for k in extra])
              .withColumn("__b", value_bucket(F.col("__v"))))
    buckets = counts.groupBy(*by, "__b").agg(F.sum("__c").alias("__bc"), *[_combine(k) for k in extra])
    group = Window.partitionBy(*by)
    upto = group.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = buckets.select(*by, "__b", *extra.keys(),
                             (F.sum("__bc").over(upto) - F.col("__bc")).alias("__before"),
                             F.sum("__bc").over(upto).alias("__through"),
                             F.sum("__bc").over(group).alias("__n"))
    located = running.groupBy(*by).agg(
        F.max("__n").alias("n"),
        F.min(F.when(F.col("__through") * 4 >= F.col("__n"), F.col("__b"))).alias("__b1"),
        F.min(F.when(F.col("__through") * 4 >= F.col("__n") * 3, F.col("__b"))).alias("__b3"),
        *[_combine(k) for k in extra],
    )
    targets = (join_on_keys(running.select(*by, "__b", "__before"), located.select(*by, "n", "__b1", "__b3"), by)
               .where((F.col("__b") == F.col("__b1")) | (F.col("__b") == F.col("__b3")))
               .select(*by, "__b", "__before", "n"))
    values = join_on_keys(counts.select(*by, "__b", "__v", "__c"), targets, [*by, "__b"])
    within = Window.partitionBy(*by, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("__cum", F.col("__before") + F.sum("__c").over(within))
    picked = ranked.groupBy(*by).agg(
        F.min(F.when(F.col("__cum") * 4 >= F.col("n"), F.col("__v"))).alias("q1"),
        F.min(F.when(F.col("__cum") * 4 >= F.col("n") * 3, F.col("__v"))).alias("q3"),
    )
    return join_on_keys(located.select(*by, "n", *extra.keys()), picked, by).select(
        *by, "n", "q1", "q3", *extra.keys())


def _ordered_quartiles(rows: DataFrame, by: list[str], extra: list[str]) -> DataFrame:
    """Exact quartiles by ordering each group's distinct values in one window."""
    counts = rows.groupBy(*by, "__v").agg(F.sum("__w").alias("__c"), *[_combine(k) for k in extra])
    group = Window.partitionBy(*by)
    running = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(*by, "__v", *extra, F.sum("__c").over(running).alias("__cum"),
                        F.sum("__c").over(group).alias("__n"))
    return cum.groupBy(*by).agg(
        F.max("__n").alias("n"),
        F.min(F.when(F.col("__cum") * 4 >= F.col("__n"), F.col("__v"))).alias("q1"),
        F.min(F.when(F.col("__cum") * 4 >= F.col("__n") * 3, F.col("__v"))).alias("q3"),
        *[_combine(k) for k in extra],
    )


def _combine(name: str) -> Column:
    if name.endswith("_min"):
        return F.min(name).alias(name)
    if name.endswith("_max"):
        return F.max(name).alias(name)
    if name.endswith("_sum"):
        return F.sum(name).alias(name)
    raise ValueError(f"extra aggregate {name!r} must end in _min, _max or _sum")


def with_fences(quarts: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Add ``iqr``, ``lower`` and ``upper`` to a table with ``q1`` and ``q3``."""
    iqr = F.col("q3") - F.col("q1")
    return (quarts.withColumn("iqr", iqr)
            .withColumn("lower", F.col("q1") - F.lit(whisker) * F.col("iqr"))
            .withColumn("upper", F.col("q3") + F.lit(whisker) * F.col("iqr")))


def iqr_fences(df: DataFrame, column: str, by: list[str] = STEP, whisker: float = 1.5,
               relative_error: float = 0.0) -> DataFrame:
    """Per group: q1, q3, iqr and the fences q1 - w*iqr and q3 + w*iqr.

    NULL keys form their own group.  One row per group with a usable value.
    """
    q = quartiles(df, column, by, relative_error)
    return with_fences(q, whisker).select(*by, *FENCE_COLUMNS)


def inside(column: str) -> Column:
    c = F.col(column)
    return (c >= F.col("lower")) & (c <= F.col("upper"))


def _known_fences(df: DataFrame, column: str, by: list[str], whisker: float, relative_error: float) -> DataFrame:
    """The fences, computed now: a few groups' worth is then joined without shuffling the rows."""
    fences = iqr_fences(df, column, by, whisker, relative_error).select(*by, "lower", "upper")
    return stored(fences, "fences") if by else fences


def remove_outliers(df: DataFrame, column: str, by: list[str] = STEP, whisker: float = 1.5,
                    relative_error: float = 0.0, fences: DataFrame | None = None) -> DataFrame:
    """Keep rows within their group's fences, bounds included, with all columns.

    Rows with a NULL measure drop out, unless their whole group has no value and
    so no fences: such a group is kept.  ``df`` is read once for the fences, which
    are stored, and once for the rows.
    """
    if fences is None:
        fences = _known_fences(df, column, by, whisker, relative_error)
    joined = join_on_keys(df, fences.select(*by, "lower", "upper"), by, how="left" if by else "inner")
    return joined.where(F.col("lower").isNull() | inside(column)).select(*df.columns)


def outlier_rows(df: DataFrame, column: str, by: list[str] = STEP, whisker: float = 1.5,
                 relative_error: float = 0.0) -> DataFrame:
    """Rows outside their group's fences, with the fences and the side crossed."""
    joined = join_on_keys(df, _known_fences(df, column, by, whisker, relative_error), by)
    c = F.col(column)
    side = F.when(c < F.col("lower"), "low").when(c > F.col("upper"), "high")
    return joined.withColumn("side", side).where(F.col("side").isNotNull())


def outlier_summary(df: DataFrame, column: str, by: list[str] = STEP, whisker: float = 1.5) -> DataFrame:
    """Per group: input count, quartiles, fences and counts inside, below and above.

    Computed from value counts alone, in one scan: rows are counted per
    (group, value), each group's counts are ordered once to find the
    quartiles, and the counts are then tallied against the fences.  No row is
    joined back to its group.
    """
    value = F.col(column).cast("double")
    counts = (df.select(*by, value.alias("__v")).where(_usable(F.col("__v")))
              .groupBy(*by, "__v").agg(F.count("*").alias("__c")))
    group = Window.partitionBy(*by)
    running = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(*by, "__v", "__c", F.sum("__c").over(running).alias("__cum"),
                        F.sum("__c").over(group).alias("__n"))
    q1 = F.min(F.when(F.col("__cum") * 4 >= F.col("__n"), F.col("__v"))).over(group)
    q3 = F.min(F.when(F.col("__cum") * 4 >= F.col("__n") * 3, F.col("__v"))).over(group)
    fenced = with_fences(cum.select(*by, "__v", "__c", "__n", q1.alias("q1"), q3.alias("q3")), whisker)
    v, c = F.col("__v"), F.col("__c")
    return fenced.groupBy(*by).agg(
        F.max("__n").alias("n_input"),
        F.max("q1").alias("q1"),
        F.max("q3").alias("q3"),
        F.max("lower").alias("lower"),
        F.max("upper").alias("upper"),
        F.sum(F.when(inside("__v"), c).otherwise(0)).alias("n_kept"),
        F.sum(F.when(v < F.col("lower"), c).otherwise(0)).alias("n_low"),
        F.sum(F.when(v > F.col("upper"), c).otherwise(0)).alias("n_high"),
    )
