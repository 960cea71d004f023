"""Jobs over the state log alone: projections, filters, fences and gates.

Each takes ``(spark, data_dir)`` and returns a lazy DataFrame over the whole
log of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.jobs.settings import STANDARD, RunSettings
from flowstats.operators import outliers, prepare, regression
from flowstats.plans.anova import MIN_USER_ROWS, qualifying, qualifying_user_fences, user_profiles
from flowstats.plans.trend import MIN_TREND_ROWS
from flowstats.schema import LOG_COLUMNS, STEP
from flowstats.sources.state_log import load_state_log, load_worklist
from flowstats.sources.storage import stored


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_state_log(spark, data_dir)


def anova_cleaned(log: DataFrame) -> DataFrame:
    """Rows the user test starts from: complete for the test, positive working duration."""
    return prepare.positive_duration(prepare.complete_rows(log, "anova"), "working_duration")


def trend_window_rows(log: DataFrame, s: RunSettings) -> DataFrame:
    """Rows the trend test starts from in the one-month window."""
    begin, end = s.trend_window
    full = prepare.complete_rows(log, "full").where(F.col(s.trend_measure) > 0)
    return prepare.in_date_window(full, begin, end, s.tz)


def read_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen analysis columns of the log, names resolved without regard to case."""
    return _log(spark, data_dir)


def complete_rows_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows complete enough for the user test: instance id, working and state duration present."""
    return prepare.complete_rows(_log(spark, data_dir), "anova")


def complete_rows_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows complete enough for trend tests and the export: instance, four durations, start and end present."""
    return prepare.complete_rows(_log(spark, data_dir), "full")


def positive_duration(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Log rows whose test measure (working duration) is strictly positive; zero durations mark automatic states."""
    return prepare.positive_duration(_log(spark, data_dir), s.anova_measure)


def select_step(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The log rows of the configured step."""
    return prepare.select_step(_log(spark, data_dir), *s.step)


def in_date_window(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Log rows whose visit started on a calendar day of the user-test window (bounds pushed to the scan)."""
    begin, end = s.anova_window
    return prepare.in_date_window(_log(spark, data_dir), begin, end, s.tz)


def select_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rows of the steps listed in the worklist, each row once however often its step is listed."""
    return prepare.select_steps(_log(spark, data_dir), load_worklist(spark, data_dir))


def category_values(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The log reduced to step keys, the user as category and the measure as a double, the user test's input shape."""
    return prepare.category_values(_log(spark, data_dir), "user_code", s.anova_measure)


def order_by_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log sorted by instance id, as the export writes it."""
    return prepare.order_by_instance(_log(spark, data_dir))


def with_calendar_columns(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Each visit with the calendar day and hour of its start and end in the configured time zone."""
    return prepare.with_calendar_columns(_log(spark, data_dir), s.tz)


def iqr_fences(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Exact per-step quartiles and 1.5-IQR fences of the test measure."""
    return outliers.iqr_fences(anova_cleaned(_log(spark, data_dir)), s.anova_measure, STEP)


def iqr_fences_approx(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Per-step fences from approximate quartiles with the configured rank error."""
    return outliers.iqr_fences(anova_cleaned(_log(spark, data_dir)), s.anova_measure, STEP,
                               relative_error=s.approx_error)


def remove_outliers(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Cleaned rows within their step's exact 1.5-IQR fences of working duration, bounds included."""
    cleaned = anova_cleaned(_log(spark, data_dir))
    return outliers.remove_outliers(cleaned, s.anova_measure, STEP).select(*LOG_COLUMNS)


def remove_outliers_approx(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Cleaned rows within their step's fences from approximate quartiles (configured rank error)."""
    cleaned = anova_cleaned(_log(spark, data_dir))
    return outliers.remove_outliers(cleaned, s.anova_measure, STEP,
                                    relative_error=s.approx_error).select(*LOG_COLUMNS)


def outlier_rows(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The rows the per-step fences remove, with the fence crossed."""
    cleaned = anova_cleaned(_log(spark, data_dir))
    out = outliers.outlier_rows(cleaned, s.anova_measure, STEP)
    return out.select(*STEP, "user_code", "instance_run_id", "state_start_ms",
                      F.col(s.anova_measure).alias("working_duration"), "lower", "upper", "side")


def step_outlier_summary(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Per step: the fences and how many cleaned rows fall inside, below and above them."""
    return outliers.outlier_summary(anova_cleaned(_log(spark, data_dir)), s.anova_measure, STEP)


def eligible_users(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Per step, the users with more than 30 kept visits starting in the user-test window."""
    begin, end = s.anova_window
    profiles = user_profiles(_log(spark, data_dir), begin, end, s.anova_measure, s.tz)
    return qualifying(profiles).select(*STEP, "user_code", "n_in_window")


def keep_eligible_users(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Every kept row of a qualifying (step, user), whatever its date."""
    log, (begin, end) = _log(spark, data_dir), s.anova_window
    users = stored(qualifying_user_fences(log, begin, end, s.anova_measure, s.tz), "eligible-users")
    rows = anova_cleaned(log).join(users, [*STEP, "user_code"])
    return rows.where(outliers.inside(s.anova_measure)).select(*LOG_COLUMNS)


def user_step_profile(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Per step and user: kept and in-window visit counts, mean and variance of working duration, eligibility."""
    begin, end = s.anova_window
    profiles = user_profiles(_log(spark, data_dir), begin, end, s.anova_measure, s.tz)
    eligible = (F.col("user_code").isNotNull() & (F.col("n_in_window") >= MIN_USER_ROWS)).cast("int")
    return profiles.withColumn("eligible", eligible)


def _step_gate(rows: DataFrame, s: RunSettings) -> DataFrame:
    """Fences and number of kept rows of the steps that may be tested, from value counts alone."""
    kept = outliers.outlier_summary(rows, s.trend_measure, STEP)
    return kept.where(prepare.all_present(STEP) & (F.col("n_kept") >= MIN_TREND_ROWS))


def eligible_steps(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Steps with at least 30 kept rows in the one-month trend window."""
    return _step_gate(trend_window_rows(_log(spark, data_dir), s), s).select(*STEP, F.col("n_kept").alias("n"))


def keep_eligible_steps(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """The kept one-month trend rows of the steps that pass the 30-row gate."""
    rows = trend_window_rows(_log(spark, data_dir), s)
    gate = stored(_step_gate(rows, s).select(*STEP, "lower", "upper"), "eligible-steps")
    return rows.join(gate, STEP).where(outliers.inside(s.trend_measure)).select(*LOG_COLUMNS)


def sequence_index(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Visits of each step numbered 1..n in instance order within the one-month window."""
    rows = trend_window_rows(_log(spark, data_dir), s)
    numbered = regression.sequence_index(
        rows, ["instance_run_id", "state_start_ms", s.trend_measure], STEP)
    return numbered.select(*STEP, "instance_run_id", "state_start_ms", "x",
                           F.col(s.trend_measure).cast("double").alias("y"))
