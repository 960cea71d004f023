"""Is a step getting slower or faster?  A straight-line trend with a t-test.

For each (step, period, measure) the plan takes the complete rows with a
positive state duration that start inside the period, removes outliers with
fences computed over those rows only, requires at least 30 kept rows, numbers
the kept rows 1..n by instance id (then start, then value), and fits the value
against that position by least squares.  The slope is change per visit.

Periods overlap, so a row can belong to several.  It still travels and is
ordered only once: a row carries its value in each period, and the periods'
positions are counted side by side.  The fences are stored before the rows are
read for the fit, so the planner joins them by their real size.  Rows are dealt
into ranges of their full order that hold equally many rows, so no task sorts a
whole step, however many steps there are.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowstats.functions.calendar import add_months, interval_label, starts_within, to_date_value
from flowstats.operators.outliers import sketch_accuracy
from flowstats.operators.prepare import all_present, complete_rows, listed_steps
from flowstats.operators.regression import in_parts, sequence_fit, slope_t_statistic
from flowstats.operators.reports import trend_report
from flowstats.plans.anova import measure_rows
from flowstats.schema import STEP
from flowstats.sources.storage import stored

MIN_TREND_ROWS = 30
ORDER = ["instance_run_id", "state_start_ms", "value"]


def periods_before(spark: SparkSession, as_of, days: int = 10, months: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """Look-back periods ending on ``as_of``: the last ``days`` days and the last N calendar months.

    Labels are ``Last10Days``, ``Last1Month``, ``Last3Months`` and so on; each
    period runs from as_of minus its length to as_of, both days included.
    """
    end = to_date_value(as_of)
    rows = [(f"Last{days}Days", end - _dt.timedelta(days=days), end)]
    rows += [(f"Last{m}Month" + ("s" if m > 1 else ""), add_months(end, -m), end) for m in months]
    return spark.createDataFrame(rows, "period string, begin_date date, end_date date")


@dataclass(frozen=True)
class Period:
    """A look-back period, both days included."""

    name: str
    begin: _dt.date
    end: _dt.date

    def holds(self, start_ms: Column, tz: str) -> Column:
        return starts_within(start_ms, self.begin, self.end, tz)


def listed_periods(periods: DataFrame, names: list[str] | None = None) -> list[Period]:
    """The periods of a periods table, a few rows of configuration; one that ends before it begins has no days."""
    if names is not None:
        periods = periods.where(F.col("period").isin(names))
    rows = periods.where("begin_date <= end_date").select("period", "begin_date", "end_date").collect()
    return [Period(*row) for row in sorted(set(rows))]


def cleaned_trend_rows(log: DataFrame, measures: list[str], periods: list[Period], steps: DataFrame | None = None,
                       tz: str = "UTC", positive: str = "state_duration") -> DataFrame:
    """Cleaned rows that start in a period, one row per measure; ``in<i>`` says whether they start in period i.

    The row filters do not depend on the measure: all seven required columns
    present and ``positive`` > 0.  The periods' outer ends bound what is read of the log.
    """
    start = F.col("state_start_ms")
    base = complete_rows(log, "full").where((F.col(positive) > 0) & all_present(STEP))
    base = base.where(starts_within(start, min(p.begin for p in periods), max(p.end for p in periods), tz))
    if steps is not None:
        base = base.join(listed_steps(steps), on=STEP, how="left_semi")
    marks = {f"in{i}": p.holds(start, tz) for i, p in enumerate(periods)}
    return measure_rows(base.withColumns(marks), measures, [*STEP, *marks, "instance_run_id", "state_start_ms"])


SERIES = [*STEP, "measure"]


def trend_fences(rows: DataFrame, periods: list[Period], relative_error: float = 0.0) -> DataFrame:
    """Per (step, measure): fences of the value in each period i, as ``lower<i>`` and ``upper<i>``.

    Exact fences need only value counts, so rows are first counted per
    (step, measure, value) and set of periods, map-side.  A step's values are
    then ordered once, with running counts for all periods side by side.
    """
    numbers, value = range(len(periods)), F.col("value")
    usable = rows.where(value.isNotNull() & ~F.isnan("value"))
    if relative_error > 0:
        both = [F.percentile_approx(F.when(F.col(f"in{i}"), value), [0.25, 0.75], sketch_accuracy(relative_error)) for i in numbers]
        quarts = usable.groupBy(*SERIES).agg(*[q[k].alias(f"q{1 + 2 * k}_{i}") for i, q in enumerate(both) for k in (0, 1)])
    else:
        counts = usable.groupBy(*SERIES, *[f"in{i}" for i in numbers], "value").agg(F.count("*").alias("c"))
        series = Window.partitionBy(*SERIES)
        upto = series.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inside = [F.sum(F.when(F.col(f"in{i}"), F.col("c"))) for i in numbers]
        ranked = counts.select(*SERIES, "value", *[n.over(upto).alias(f"upto{i}") for i, n in enumerate(inside)],
                               *[n.over(series).alias(f"n{i}") for i, n in enumerate(inside)])
        quarts = ranked.groupBy(*SERIES).agg(*[
            F.min(F.when(F.col(f"upto{i}") * 4 >= F.col(f"n{i}") * q, value)).alias(f"q{q}_{i}") for i in numbers for q in (1, 3)])
    reach = lambda i: 1.5 * (F.col(f"q3_{i}") - F.col(f"q1_{i}"))
    return quarts.select(*SERIES, *[(F.col(f"q1_{i}") - reach(i)).alias(f"lower{i}") for i in numbers],
                         *[(F.col(f"q3_{i}") + reach(i)).alias(f"upper{i}") for i in numbers])


def trend_tests(rows: DataFrame, periods: list[Period], relative_error: float = 0.0, min_rows: int = MIN_TREND_ROWS,
                parts: int | None = None) -> DataFrame:
    """Fences, gate, numbering, fit and t statistic for each (step, period, measure).

    ``rows`` come from :func:`cleaned_trend_rows`.  ``parts`` fixes the number
    of ranges that they are ordered in.
    """
    fences = stored(trend_fences(rows, periods, relative_error), "trend-fences")
    kept = {p.name: F.when(F.col(f"in{i}") & F.col("value").between(F.col(f"lower{i}"), F.col(f"upper{i}")), F.col("value"))
            for i, p in enumerate(periods)}
    inliers = rows.join(fences, SERIES).where(F.coalesce(*kept.values()).isNotNull())
    fit = sequence_fit(in_parts(inliers, SERIES, ORDER, parts), kept, ORDER, SERIES, "period").where(F.col("n") >= min_rows)
    label = F.create_map(*[F.lit(x) for p in periods for x in (p.name, interval_label(p.begin, p.end))])
    return slope_t_statistic(fit.withColumn("date_interval", label[F.col("period")]))


def trend_sweep(log: DataFrame, periods: DataFrame, worklist: DataFrame | None = None,
                measures: list[str] | None = None, period_names: list[str] | None = None,
                alpha: float = 0.05, tz: str = "UTC", relative_error: float = 0.0,
                computed_at: str | None = None, parts: int | None = None) -> DataFrame:
    """Trend records for every listed step (all non-NULL steps if no worklist), period and measure.

    ``period_names`` selects periods by label; None keeps them all.
    """
    listed = listed_periods(periods, period_names)
    if not listed:  # no row starts in a period that has no days
        listed, log = [Period("", _dt.date(1970, 1, 1), _dt.date(1970, 1, 1))], log.where(F.lit(False))
    rows = cleaned_trend_rows(log, measures or ["state_duration"], listed, worklist, tz)
    return trend_report(trend_tests(rows, listed, relative_error, parts=parts), alpha, computed_at)


def duration_trend(log: DataFrame, flow_id: int, state_id: int, periods: DataFrame, period: str,
                   measure: str = "state_duration", alpha: float = 0.05, tz: str = "UTC",
                   computed_at: str | None = None) -> DataFrame:
    """The trend record of one step in one period (no row if fewer than 30 kept rows)."""
    one = log.where((F.col("flow_id") == flow_id) & (F.col("state_id") == state_id))
    return trend_sweep(one, periods, None, [measure], [period], alpha, tz, computed_at=computed_at)


def trend_by_period(log: DataFrame, flow_id: int, state_id: int, periods: DataFrame,
                    measure: str = "state_duration", alpha: float = 0.05, tz: str = "UTC",
                    computed_at: str | None = None) -> DataFrame:
    """The trend records of one step in every period, each with its own cleaning and gate."""
    one = log.where((F.col("flow_id") == flow_id) & (F.col("state_id") == state_id))
    return trend_sweep(one, periods, None, [measure], None, alpha, tz, computed_at=computed_at)
