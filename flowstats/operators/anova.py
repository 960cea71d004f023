"""One-way analysis of variance as grouped aggregations.

Everything is derived from per-category moments (n, mean, population
variance), which Spark aggregates partially on each map task, so a test of any
size costs one shuffle of per-category partial results:

* SSB = sum of n_i (m_i - m)^2, m the grand mean
* SSW = sum of n_i var_i, the within-category sum of squares
* F = (SSB / (k - 1)) / (SSW / (N - k))

No row is joined back to its category mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.operators.significance import with_f_significance


def usable_samples(df: DataFrame, category: str = "category", value: str = "value") -> DataFrame:
    """Drop rows with a NULL category or a NULL or NaN value."""
    v = F.col(value).cast("double")
    return df.where(F.col(category).isNotNull() & v.isNotNull() & ~F.isnan(v))


def category_stats(df: DataFrame, by: list[str], category: str = "category",
                   value: str = "value") -> DataFrame:
    """Per (group, category): n, mean and population variance of value."""
    v = F.col(value).cast("double")
    return (usable_samples(df, category, value)
            .groupBy(*by, category)
            .agg(F.count("*").alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("var_pop")))


def _with_grand_mean(stats: DataFrame, by: list[str]) -> DataFrame:
    group = Window.partitionBy(*by)
    total = F.sum("n").over(group)
    return stats.withColumn("__grand", F.sum(F.col("n") * F.col("mean")).over(group) / total)


def anova_sums(stats: DataFrame, by: list[str]) -> DataFrame:
    """Per group: n, k, grand_mean, ssb and ssw from per-category moments.

    The grand mean comes from a window over the group and the sums from an
    aggregate on the same partitioning, so they share one shuffle.
    """
    g = _with_grand_mean(stats, by)
    dev = F.col("mean") - F.col("__grand")
    return g.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("k"),
        F.max("__grand").alias("grand_mean"),
        F.sum(F.col("n") * dev * dev).alias("ssb"),
        F.sum(F.col("n") * F.col("var_pop")).alias("ssw"),
    )


def anova_totals(stats: DataFrame, by: list[str]) -> DataFrame:
    """Per group: total count, grand mean, number of categories and degrees of freedom."""
    t = stats.groupBy(*by).agg(
        F.sum("n").alias("n_total"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand_mean"),
        F.count("*").alias("k"),
    )
    return t.select(*by, "n_total", "grand_mean", "k",
                    (F.col("k") - 1).alias("df_between"),
                    (F.col("n_total") - F.col("k")).alias("df_within"))


def between_group_variance(stats: DataFrame, by: list[str]) -> DataFrame:
    """Per group: ssb and msb = ssb / (k - 1), NULL when k = 1."""
    s = anova_sums(stats, by)
    return s.select(*by, "ssb", F.try_divide(F.col("ssb"), (F.col("k") - 1).cast("double")).alias("msb"))


def within_group_variance(stats: DataFrame, by: list[str]) -> DataFrame:
    """Per group: ssw and msw = ssw / (n - k), NULL when n = k."""
    s = stats.groupBy(*by).agg(F.sum("n").alias("n"), F.count("*").alias("k"),
                               F.sum(F.col("n") * F.col("var_pop")).alias("ssw"))
    return s.select(*by, "ssw", F.try_divide(F.col("ssw"), (F.col("n") - F.col("k")).cast("double")).alias("msw"))


def f_statistic(sums: DataFrame) -> DataFrame:
    """Add df_between, df_within and f_value to a table with n, k, ssb and ssw.

    f_value is NULL when a degree of freedom is 0 or ssw is 0.
    """
    dfb = (F.col("k") - 1).cast("double")
    dfw = (F.col("n") - F.col("k")).cast("double")
    defined = (dfb > 0) & (dfw > 0) & (F.col("ssw") > 0)
    f = F.when(defined, (F.col("ssb") / dfb) / (F.col("ssw") / dfw))
    return sums.withColumn("df_between", dfb).withColumn("df_within", dfw).withColumn("f_value", f)


def one_way_anova(df: DataFrame, by: list[str], category: str = "category", value: str = "value",
                  alpha: float = 0.05) -> DataFrame:
    """The test for every group of ``by``: n, k, ssb, ssw, degrees of freedom, F, p and verdict.

    Categories compare exactly (case and spaces matter); NULL categories and
    NULL or NaN values are dropped first.  ``significant`` is 1 when p < alpha.
    """
    stats = category_stats(df, by, category, value)
    tests = f_statistic(anova_sums(stats, by))
    tests = with_f_significance(tests, "f_value", "df_between", "df_within", alpha)
    return tests.select(*by, "n", "k", "ssb", "ssw", "df_between", "df_within",
                        "f_value", "p_value", "significant")
