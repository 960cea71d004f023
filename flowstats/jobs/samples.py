"""Jobs over generic test tables: grouped samples and ordered series.

``category_samples`` holds (test_id, category, value) observations of many
one-way tests; ``trend_points`` holds (series_id, x, y) points of many series.
Every test or series is computed in the same grouped plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.jobs.settings import STANDARD, RunSettings
from flowstats.operators import anova, regression, significance
from flowstats.sources.state_log import read_table

TEST = ["test_id"]
SERIES = ["series_id"]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_samples")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trend_points")


def one_way_anova(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """One-way ANOVA of value by exact category for every test of the grouped-sample table."""
    return anova.one_way_anova(_samples(spark, data_dir), TEST, alpha=s.alpha)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and population variance of value per test and category."""
    return anova.category_stats(_samples(spark, data_dir), TEST)


def anova_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test: total count, grand mean, number of categories and the two degrees of freedom."""
    return anova.anova_totals(anova.category_stats(_samples(spark, data_dir), TEST), TEST)


def between_group_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test: the between-category sum of squares and mean square."""
    return anova.between_group_variance(anova.category_stats(_samples(spark, data_dir), TEST), TEST)


def within_group_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test: the within-category sum of squares and mean square."""
    return anova.within_group_variance(anova.category_stats(_samples(spark, data_dir), TEST), TEST)


def with_f_significance(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """F statistics of every test with their upper-tail p-value and verdict."""
    stats = anova.category_stats(_samples(spark, data_dir), TEST)
    tests = anova.f_statistic(anova.anova_sums(stats, TEST)).select(
        *TEST, "f_value", F.col("df_between").alias("df1"), F.col("df_within").alias("df2"))
    return significance.with_f_significance(tests, "f_value", "df1", "df2", s.alpha)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of y on x for every series of the point table."""
    return regression.ols_fit(_points(spark, data_dir), "x", "y", SERIES)


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every point under its series' line."""
    return regression.ols_residuals(_points(spark, data_dir), "x", "y", SERIES)


def _fit_with_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return regression.with_residual_squares(regression.ols_fit(points, "x", "y", SERIES), points, "x", "y", SERIES)


def slope_t_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error and t statistic of every series' slope against a slope of zero."""
    fit = _fit_with_residuals(spark, data_dir)
    return regression.slope_t_statistic(fit).select(*SERIES, "n", "dof", "slope", "se", "t_value")


def with_t_significance(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Two-sided p-value, significance and stability flags of every series' slope."""
    fit = _fit_with_residuals(spark, data_dir)
    t = regression.slope_t_statistic(fit).select(*SERIES, "t_value", "dof")
    return significance.with_t_significance(t, "t_value", "dof", s.alpha)
