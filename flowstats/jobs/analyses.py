"""Jobs that run the user ANOVA and the duration trend over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.jobs.settings import STANDARD, RunSettings
from flowstats.functions.calendar import interval_label
from flowstats.operators.reports import anova_report as shape_anova_report
from flowstats.operators.significance import with_false_discovery_rate
from flowstats.plans import anova as anova_plans
from flowstats.plans import trend as trend_plans
from flowstats.schema import STEP
from flowstats.sources.state_log import load_periods, load_state_log, load_worklist


def _tables(spark: SparkSession, data_dir: str):
    return load_state_log(spark, data_dir), load_worklist(spark, data_dir), load_periods(spark, data_dir)


def user_anova(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """User ANOVA of the configured step over the user-test window (a zero id runs the whole-log test)."""
    begin, end = s.anova_window
    return anova_plans.user_anova(load_state_log(spark, data_dir), *s.step, begin, end, s.anova_measure,
                                  s.tz, computed_at=s.computed_at)


def pooled_user_anova(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """One user ANOVA over the whole log with global fences, labelled as step (0, 0)."""
    begin, end = s.anova_window
    return anova_plans.pooled_user_anova(load_state_log(spark, data_dir), begin, end, [s.anova_measure],
                                         s.tz, computed_at=s.computed_at)


def pooled_anova_by_measure(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The whole-log user ANOVA for working and for state duration."""
    begin, end = s.anova_window
    return anova_plans.pooled_user_anova(load_state_log(spark, data_dir), begin, end,
                                         list(s.anova_measures), s.tz, computed_at=s.computed_at)


def _sweep(spark: SparkSession, data_dir: str, s: RunSettings, listed: bool = True,
           measures: list[str] | None = None, scope: str = "eligibility", relative_error: float = 0.0) -> DataFrame:
    log, worklist, _ = _tables(spark, data_dir)
    begin, end = s.anova_window
    return anova_plans.step_user_anova(log, begin, end, measures or [s.anova_measure],
                                       worklist if listed else None, s.tz, scope, relative_error,
                                       computed_at=s.computed_at, alpha=s.alpha)


def anova_sweep(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """User ANOVA of every listed step over the months before as_of."""
    return _sweep(spark, data_dir, s)


def anova_sweep_all_steps(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """User ANOVA of every step present in the log, without a worklist."""
    return _sweep(spark, data_dir, s, listed=False)


def anova_sweep_by_measure(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """User ANOVA of every listed step for working and for state duration."""
    return _sweep(spark, data_dir, s, measures=list(s.anova_measures))


def anova_sweep_rows_scope(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """User ANOVA of every listed step where the window restricts the tested rows, not only who qualifies."""
    return _sweep(spark, data_dir, s, scope="rows")


def anova_sweep_approx(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """User ANOVA of every listed step with fences from approximate quartiles."""
    return _sweep(spark, data_dir, s, relative_error=s.approx_error)


def user_effects(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Per listed step and qualifying user: how far the user's mean lies from the others'."""
    log, worklist, _ = _tables(spark, data_dir)
    begin, end = s.anova_window
    return anova_plans.user_effects(log, begin, end, s.anova_measure, worklist, s.tz)


def anova_report(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The sweep's per-step sums shaped into results records, step by step.

    Identical to :func:`anova_sweep`; kept separate to show the two stages:
    the grouped sums, then the record.
    """
    log, worklist, _ = _tables(spark, data_dir)
    begin, end = s.anova_window
    sums = anova_plans.step_user_sums(log, begin, end, [s.anova_measure], worklist, s.tz)
    return shape_anova_report(sums, s.anova_measure, interval_label(begin, end), s.computed_at,
                              alpha=s.alpha)


def _trend(spark: SparkSession, data_dir: str, s: RunSettings, listed: bool = True,
           periods: list[str] | None = None, measures: list[str] | None = None,
           relative_error: float = 0.0) -> DataFrame:
    log, worklist, period_table = _tables(spark, data_dir)
    return trend_plans.trend_sweep(log, period_table, worklist if listed else None,
                                   measures or [s.trend_measure], periods, s.alpha, s.tz,
                                   relative_error=relative_error, computed_at=s.computed_at)


def duration_trend(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Trend test of the configured step in the configured period."""
    log, _, periods = _tables(spark, data_dir)
    return trend_plans.duration_trend(log, *s.step, periods, s.period, s.trend_measure, s.alpha, s.tz,
                                      s.computed_at)


def trend_by_period(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Trend tests of the configured step in every period, each with its own cleaning, gate and numbering."""
    log, _, periods = _tables(spark, data_dir)
    return trend_plans.trend_by_period(log, *s.step, periods, s.trend_measure, s.alpha, s.tz,
                                       s.computed_at)


def trend_sweep(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Trend records for every listed step and every period of the periods table."""
    return _trend(spark, data_dir, s)


def trend_report(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The trend records of :func:`trend_sweep`, all periods, as the fixed results record."""
    return _trend(spark, data_dir, s)


def trend_sweep_active(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Trend records for every listed step in the active periods."""
    return _trend(spark, data_dir, s, periods=list(s.active_periods))


def trend_sweep_all_measures(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Trend tests of every listed step in the active periods for each of the four durations."""
    return _trend(spark, data_dir, s, periods=list(s.active_periods), measures=list(s.trend_measures))


def trend_sweep_all_steps(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Trend tests in the active periods for every step present in the log, without a worklist."""
    return _trend(spark, data_dir, s, listed=False, periods=list(s.active_periods))


def trend_sweep_approx(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Trend tests of every listed step in the active periods with fences from approximate quartiles."""
    return _trend(spark, data_dir, s, periods=list(s.active_periods), relative_error=s.approx_error)


def flagged_steps(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """One overview row per listed step: the user-ANOVA verdict and the two trend verdicts."""
    anova = anova_sweep(spark, data_dir, s).select(*STEP, F.col("result").alias("anova_result"),
                                                   F.col("p_value").alias("anova_p_value"))
    trend = trend_sweep_active(spark, data_dir, s)
    short, long_ = s.active_periods[0], s.active_periods[1]
    wide = trend.groupBy(*STEP).agg(
        F.max(F.when(F.col("period") == short, F.col("slope"))).alias("slope_1m"),
        F.max(F.when(F.col("period") == short, F.col("significant"))).alias("significant_1m"),
        F.max(F.when(F.col("period") == long_, F.col("slope"))).alias("slope_3m"),
        F.max(F.when(F.col("period") == long_, F.col("significant"))).alias("significant_3m"),
    )
    both = anova.join(wide, on=STEP, how="full_outer")
    flag = ((F.coalesce(F.col("anova_result"), F.lit("")) == "1")
            | (F.coalesce(F.col("significant_1m"), F.lit(0)) == 1)
            | (F.coalesce(F.col("significant_3m"), F.lit(0)) == 1)).cast("int")
    return both.select(*STEP, "anova_result", "anova_p_value", "slope_1m", "significant_1m",
                       "slope_3m", "significant_3m", flag.alias("any_flag"))


def corrected_flags_job(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Every listed step's user test and trend tests, flagged only where chance is an unlikely cause.

    With over a hundred steps, some tests are significant by chance alone.  The
    user tests and each period's trend tests are corrected as families.
    """
    users = anova_sweep(spark, data_dir, s).select(
        *STEP, F.lit("anova").alias("test"), "p_value", F.coalesce((F.col("result") == "1").cast("int"), F.lit(0)).alias("significant"))
    trends = trend_sweep_active(spark, data_dir, s).select(*STEP, F.col("period").alias("test"), "p_value", "significant")
    return with_false_discovery_rate(users.unionByName(trends), ["test"], rate=s.alpha)
