"""Exact quantiles that are data values, with sums taken along in the same pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.operators.keys import join_on_keys
from flowstats.operators.outliers import value_bucket


def value_quantiles(rows: DataFrame, value: Column, by: list[str], quantiles: dict[str, tuple[int, int]],
                    sums: dict[str, Column] | None = None) -> DataFrame:
    """Per group: its number of rows ``n``, quantiles of ``value`` and sums of other columns.

    A quantile is named with its share as a fraction, such as ``{"median": (1, 2)}``,
    and is the smallest value with at least that share of the group's values at or
    below it; NULLs are ignored, and a group without values has NULL.  Rows are first
    counted per distinct value, so a group with very many rows costs each task only
    its distinct values.
    """
    sums = sums or {}
    counts = rows.groupBy(*by, value.cast("double").alias("__v")).agg(
        F.count("*").alias("n"), *[F.sum(c).alias(name) for name, c in sums.items()])
    group = Window.partitionBy(*by)
    weight = F.when(F.col("__v").isNotNull(), F.col("n")).otherwise(0)
    upto = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"__upto": F.sum(weight).over(upto), "__all": F.sum(weight).over(group)})
    return ranked.groupBy(*by).agg(
        F.sum("n").alias("n"),
        *[F.min(F.when(F.col("__upto") * whole >= F.col("__all") * part, F.col("__v"))).alias(name)
          for name, (part, whole) in quantiles.items()],
        *[F.sum(name).alias(name) for name in sums])


def spread_quantiles(rows: DataFrame, value: Column, by: list[str], quantiles: dict[str, tuple[int, int]],
                     sums: dict[str, Column] | None = None) -> DataFrame:
    """:func:`value_quantiles` for values that are nearly all distinct, such as times in milliseconds.

    Values are first counted in coarse ranges, some hundreds per group.  Their
    running totals tell which range holds a quantile, and only that range's
    values are ordered, each range on its own: no task orders a whole group.
    ``rows`` is read twice: give a stored table.
    """
    sums = sums or {}
    v = value.cast("double")
    ranges = rows.groupBy(*by, value_bucket(v, per_doubling=64).alias("__b")).agg(
        F.count("*").alias("n"), F.count(v).alias("__c"), *[F.sum(c).alias(name) for name, c in sums.items()])
    group = Window.partitionBy(*by)
    upto = group.orderBy(F.col("__b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.withColumns({"__upto": F.sum("__c").over(upto), "__all": F.sum("__c").over(group)})
    reaches = lambda count, part, whole: F.col(count) * whole >= F.col("__all") * part
    holds = {q: reaches("__upto", *share) & ((F.col("__upto") - F.col("__c")) * share[1] < F.col("__all") * share[0])
             for q, share in quantiles.items()}
    wanted = (running.where(F.col("__b").isNotNull() & reduce(lambda a, b: a | b, holds.values()))
              .select(*by, "__b", (F.col("__upto") - F.col("__c")).alias("__before"), "__all"))
    inside = join_on_keys(rows.select(*by, v.alias("__v"), value_bucket(v, per_doubling=64).alias("__b")), wanted, [*by, "__b"])
    counts = inside.groupBy(*by, "__b", "__before", "__all", "__v").agg(F.count("*").alias("__n"))
    within = Window.partitionBy(*by, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("__rank", F.col("__before") + F.sum("__n").over(within))
    found = ranked.groupBy(*by).agg(*[F.min(F.when(reaches("__rank", *share), F.col("__v"))).alias(q) for q, share in quantiles.items()])
    totals = ranges.groupBy(*by).agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in sums])
    return join_on_keys(totals, found, by, how="left").select(*by, "n", *quantiles, *sums)
