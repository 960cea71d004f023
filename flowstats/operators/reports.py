"""Shaping test statistics into the fixed ANOVA and trend results records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.operators.anova import f_statistic
from flowstats.operators.significance import with_f_significance, with_t_significance
from flowstats.schema import ANOVA_REPORT_SCHEMA, TREND_REPORT_SCHEMA

FAILED = "Anova calculation failed!"


def run_time(computed_at: str | None = None) -> Column:
    """The run's time as 'yyyy-MM-dd HH:mm:ss'; one value for the whole query."""
    if computed_at is not None:
        return F.lit(computed_at)
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def anova_report(tests: DataFrame, measure, date_interval, computed_at: str | None = None,
                 factor_label: str = "UserCode", alpha: float = 0.05) -> DataFrame:
    """One results record per test from a table of n, k, ssb and ssw per step.

    ``measure`` and ``date_interval`` are strings or columns.  With one category
    (k = 1) or one row per category (n = k) the record says the calculation
    failed; with no spread inside categories F and p are NULL and the verdict
    is '0'.  Otherwise result is '1' when p < alpha.
    """
    t = f_statistic(tests)
    t = with_f_significance(t, "f_value", "df_between", "df_within", alpha)
    failed = (F.col("k") <= 1) | (F.col("n") <= F.col("k"))
    flat = F.col("ssw") <= 0
    result = (F.when(failed, F.lit(FAILED))
              .when(flat | F.col("p_value").isNull(), F.lit("0"))
              .otherwise(F.when(F.col("p_value") < F.lit(alpha), "1").otherwise("0")))
    note = (F.when(F.col("k") <= 1, F.lit("only one category qualifies"))
            .when(F.col("n") <= F.col("k"), F.lit("every category has a single row"))
            .when(flat, F.lit("no variation within categories")))
    out = t.select(
        F.col("flow_id").cast("int").alias("flow_id"),
        F.col("state_id").cast("int").alias("state_id"),
        F.lit(None).cast("string").alias("user_code"),
        _as_col(measure).cast("string").alias("dependent_variable"),
        F.lit(factor_label).alias("independent_variable"),
        F.col("df_between"),
        F.col("df_within"),
        F.when(~failed, F.col("f_value")).alias("f_value"),
        F.when(~failed, F.col("p_value")).alias("p_value"),
        result.alias("result"),
        _as_col(date_interval).cast("string").alias("date_interval"),
        run_time(computed_at).alias("computed_at"),
        note.alias("note"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in ANOVA_REPORT_SCHEMA.fields])


def trend_report(tests: DataFrame, alpha: float = 0.05, computed_at: str | None = None) -> DataFrame:
    """One trend record per fitted series.

    ``tests`` carries flow_id, state_id, period, date_interval, measure, n,
    slope, intercept and t_value; the two-sided p-value and the flags are
    added here.  significant is 1 when p <= alpha; stable is its complement.
    """
    t = with_t_significance(tests.withColumn("dof", (F.col("n") - 2).cast("long")), "t_value", "dof", alpha)
    out = t.select(
        "flow_id", "state_id", "period", "date_interval", "measure", "intercept", "slope",
        "t_value", "p_value", "alpha", "significant", "stable",
        run_time(computed_at).alias("computed_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TREND_REPORT_SCHEMA.fields])
