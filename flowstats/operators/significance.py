"""Attaching p-values and verdicts to tables of test statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.functions.distributions import f_upper_tail, t_two_sided


def with_f_significance(df: DataFrame, f: str = "f_value", df1: str = "df1", df2: str = "df2",
                        alpha: float = 0.05) -> DataFrame:
    """Add p_value = P(F(df1, df2) > f) and significant = 1 when p < alpha, else 0."""
    p = f_upper_tail(F.col(f), F.col(df1), F.col(df2))
    out = df.withColumn("p_value", p)
    sig = F.coalesce((F.col("p_value") < F.lit(alpha)).cast("int"), F.lit(0))
    return out.withColumn("significant", sig)


def with_t_significance(df: DataFrame, t: str = "t_value", dof: str = "dof",
                        alpha: float = 0.05) -> DataFrame:
    """Add the two-sided p_value, alpha, significant (p <= alpha) and stable = 1 - significant."""
    p = t_two_sided(F.col(t), F.col(dof))
    out = df.withColumn("p_value", p).withColumn("alpha", F.lit(float(alpha)))
    sig = F.coalesce((F.col("p_value") <= F.col("alpha")).cast("int"), F.lit(0))
    return out.withColumn("significant", sig).withColumn("stable", (1 - F.col("significant")).cast("int"))


def with_false_discovery_rate(df: DataFrame, family: list[str], p: str = "p_value", rate: float = 0.05) -> DataFrame:
    """Add ``q_value``, p corrected for the number of tests (Benjamini-Hochberg), and ``flagged``.

    A family's m non-NULL p-values are corrected together: q is the smallest
    m * p' / r over the p' at or above the row's own, where r counts the
    p-values at or below p'.  ``flagged`` is 1 when q is at most ``rate``, the
    expected share of chance findings among the flagged tests.  A NULL p has a
    NULL q and is not flagged.  A family is a table of results, one row per
    test, and is ordered in one task.
    """
    tests = Window.partitionBy(*family)
    m_by_rank = F.count(p).over(tests) / F.count(p).over(tests.orderBy(p))
    scaled = df.withColumn("__scaled", F.when(F.col(p).isNotNull(), F.col(p) * m_by_rank))
    q = F.when(F.col(p).isNotNull(), F.min("__scaled").over(tests.orderBy(F.col(p).desc_nulls_last())))
    return (scaled.withColumn("q_value", q).drop("__scaled")
            .withColumn("flagged", F.coalesce((F.col("q_value") <= rate).cast("int"), F.lit(0))))
