"""Minimum-sample gates: which users of a step, and which steps, may be tested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.functions.calendar import starts_within
from flowstats.schema import STEP


def in_window_flag(begin, end, tz: str = "UTC") -> Column:
    return starts_within(F.col("state_start_ms"), begin, end, tz)


def eligible_users(cleaned: DataFrame, begin, end, tz: str = "UTC", by: list[str] = STEP,
                   min_rows: int = 31, factor: str = "user_code") -> DataFrame:
    """Per (group, user): cleaned rows starting in the window, kept if at least ``min_rows``.

    The default of 31 means "more than 30".  A NULL user never qualifies.
    """
    return (cleaned.where(F.col(factor).isNotNull())
            .groupBy(*by, factor)
            .agg(F.count_if(in_window_flag(begin, end, tz)).alias("n_in_window"))
            .where(F.col("n_in_window") >= min_rows))


def keep_eligible_users(cleaned: DataFrame, eligible: DataFrame, by: list[str] = STEP,
                        factor: str = "user_code") -> DataFrame:
    """Keep every cleaned row of a qualifying (group, user), whatever its date.

    A plain equi semi-join: rows with a NULL key never match.
    """
    return cleaned.join(eligible.select(*by, factor), on=[*by, factor], how="left_semi")


def eligible_steps(rows: DataFrame, by: list[str] = STEP, min_rows: int = 30) -> DataFrame:
    """Groups with at least ``min_rows`` rows; NULL keys never qualify."""
    present = F.lit(True)
    for k in by:
        present = present & F.col(k).isNotNull()
    return (rows.where(present).groupBy(*by).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_rows))


def keep_eligible_steps(rows: DataFrame, eligible: DataFrame, by: list[str] = STEP) -> DataFrame:
    """Keep the rows of qualifying groups."""
    return rows.join(eligible.select(*by), on=by, how="left_semi")


def user_step_profile(cleaned: DataFrame, begin, end, tz: str = "UTC", by: list[str] = STEP,
                      measure: str = "working_duration", min_rows: int = 31,
                      factor: str = "user_code") -> DataFrame:
    """Per (group, user): kept and in-window counts, mean, variance and eligibility."""
    n_in = F.count_if(in_window_flag(begin, end, tz))
    value = F.col(measure).cast("double")
    prof = cleaned.groupBy(*by, factor).agg(
        F.count("*").alias("n_kept"),
        n_in.alias("n_in_window"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("var_pop"),
    )
    eligible = (F.col(factor).isNotNull() & (F.col("n_in_window") >= min_rows)).cast("int")
    return prof.withColumn("eligible", eligible)
