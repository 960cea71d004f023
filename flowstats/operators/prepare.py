"""Row filters and projections applied to the state log before any statistic.

All of them are narrow transformations (no shuffle) except ``select_steps``,
a semi-join to a list of steps, and ``order_by_instance``, a global sort.
Filters are plain column predicates so Catalyst pushes them to the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.functions.calendar import local_date, local_hour, starts_within
from flowstats.schema import ANOVA_REQUIRED, FULL_REQUIRED, LOG_COLUMNS, STEP

PROFILES = {"anova": ANOVA_REQUIRED, "full": FULL_REQUIRED}


def all_present(columns: list[str]) -> Column:
    """True when none of ``columns`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def complete_rows(log: DataFrame, profile: str = "anova") -> DataFrame:
    """Keep rows with no NULL in the profile's required columns.

    ``anova`` requires instance_run_id, working_duration and state_duration;
    ``full`` adds pool and inbox duration and the state's start and end.
    """
    return log.where(all_present(PROFILES[profile]))


def positive_duration(log: DataFrame, column: str = "working_duration") -> DataFrame:
    """Keep rows whose ``column`` is strictly positive; NULL drops out."""
    return log.where(F.col(column) > 0)


def select_step(log: DataFrame, flow_id: int, state_id: int) -> DataFrame:
    """Keep the rows of one step; 0 is an ordinary id here."""
    return log.where((F.col("flow_id") == F.lit(flow_id)) & (F.col("state_id") == F.lit(state_id)))


def in_date_window(log: DataFrame, begin, end, tz: str = "UTC", column: str = "state_start_ms") -> DataFrame:
    """Keep rows whose start falls on a calendar day from begin to end in ``tz``.

    Expressed as a half-open range on the raw milliseconds, so the bounds are
    pushed to the scan.  NULL starts drop out.
    """
    return log.where(starts_within(F.col(column), begin, end, tz))


def listed_steps(worklist: DataFrame) -> DataFrame:
    """The non-NULL steps of a worklist, for semi-joins.

    Repeated entries need no removal: a left semi-join keeps each log row
    once however many worklist rows match it, so a step listed twice is
    still analysed once, without an extra aggregation and shuffle.
    """
    return worklist.select(*STEP).where(all_present(STEP))


def select_steps(log: DataFrame, worklist: DataFrame) -> DataFrame:
    """Keep log rows whose step is listed; a step listed twice still counts once.

    The worklist is tiny, so the planner broadcasts it when its measured size
    is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    return log.join(listed_steps(worklist), on=STEP, how="left_semi")


def category_values(df: DataFrame, factor: str = "user_code", measure: str = "working_duration",
                    by: list[str] = STEP) -> DataFrame:
    """Reduce rows to the grouping keys, a category and the measure as a double."""
    return df.select(*by, F.col(factor).alias("category"), F.col(measure).cast("double").alias("value"))


def order_by_instance(log: DataFrame) -> DataFrame:
    """Globally sort by instance id, NULLs first (a range-partitioned sort).

    The order among rows of one instance is open, so the start time and then
    the row's position in the scan break ties.  Every sort key is then
    unique, and the range partitioner can split any run of equal instance
    ids, even a block of identical copies holding a large share of the log,
    across many tasks.
    """
    return log.orderBy(F.col("instance_run_id").asc_nulls_first(),
                       F.col("state_start_ms").asc_nulls_first(), F.monotonically_increasing_id())


def with_calendar_columns(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the local day and hour of each visit's start and end."""
    start, end = F.col("state_start_ms"), F.col("state_end_ms")
    return log.select(
        "flow_id", "state_id", "user_code", "instance_run_id", "state_start_ms", "state_end_ms",
        local_date(start, tz).alias("start_date"),
        local_date(end, tz).alias("end_date"),
        local_hour(start, tz).alias("start_hour"),
        local_hour(end, tz).alias("end_hour"),
    )


def log_columns(df: DataFrame) -> DataFrame:
    """Project the thirteen analysis columns in canonical order."""
    return df.select(*LOG_COLUMNS)
