"""Jobs that show where work has strayed or changed: unusual paths, new routes, and the day a step became slower."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowstats.functions.calendar import local_date, starts_within
from flowstats.functions.distributions import chi_square_upper_tail
from flowstats.jobs.settings import STANDARD, RunSettings
from flowstats.jobs.workflows import INSTANCE, log_visits, transitions
from flowstats.operators.keys import join_on_keys
from flowstats.operators.prepare import complete_rows, select_steps
from flowstats.operators.significance import with_false_discovery_rate
from flowstats.plans.trend import MIN_TREND_ROWS, listed_periods
from flowstats.schema import STEP
from flowstats.sources.state_log import load_periods, load_state_log, load_worklist
from flowstats.sources.storage import stored

ROUTE = ["flow_id", "from_state", "to_state"]


def path_conformance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each instance strayed from the usual course of its workflow, and at which transition.

    A transition's share is how often a state is left that way.  An instance's
    deviation is the mean of -ln(share) over its transitions: 0 if there was never
    another way.  Of several equally rare transitions, the first one is named.
    """
    moves = stored(transitions(log_visits(spark, data_dir)).select(*INSTANCE, "from_state", "to_state", "place", "finished"),
                   "transitions")
    left = Window.partitionBy("flow_id", "from_state")
    counts = moves.groupBy(*ROUTE).agg(F.count("*").alias("n"))
    shares = stored(counts.select(*ROUTE, (F.col("n") / F.sum("n").over(left)).alias("share")), "transition-shares")
    # Decimals add up to the same sum in any order, so equal paths get equal values.
    surprise = (-F.log("share")).cast("decimal(20,15)")
    rarest = F.min(F.struct("share", "place", "from_state", "to_state"))
    return join_on_keys(moves, shares, ROUTE).groupBy(*INSTANCE).agg(
        F.max(F.col("finished").cast("int")).alias("finished"), F.count("*").alias("n_transitions"),
        (F.sum(surprise).cast("double") / F.count("*")).alias("deviation"), rarest.alias("r")).select(
        *INSTANCE, "finished", "n_transitions", "deviation", F.col("r.share").alias("rarest_share"),
        F.col("r.from_state").alias("rarest_from"), F.col("r.to_state").alias("rarest_to"))


def routing_change_job(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD,
                       recent: str = "Last1Month", since: str = "Last3Months") -> DataFrame:
    """The states after which instances go on differently in the recent period than before it.

    A transition counts on the day on which the visit that it leaves started.
    A chi-square test compares both parts per state, and the p-values of all
    states are corrected together.
    """
    periods = {p.name: p for p in listed_periods(load_periods(spark, data_dir), [recent, since])}
    start = F.col("left_ms")
    within = {name: starts_within(start, periods[name].begin, periods[name].end, s.tz) for name in (recent, since)}
    part = F.when(within[recent], "n_recent").when(within[since], "n_earlier")
    counted = (transitions(log_visits(spark, data_dir)).where("from_state is not null").withColumn("part", part)
               .where("part is not null").groupBy(*ROUTE)
               .agg(*[F.count_if(F.col("part") == n).alias(n) for n in ("n_earlier", "n_recent")]))
    state = Window.partitionBy("flow_id", "from_state")
    totals = {n: F.sum(n).over(state) for n in ("n_earlier", "n_recent")}
    shared = counted.select(*ROUTE, *totals, *[t.alias(f"all_{n}") for n, t in totals.items()], F.count("*").over(state).alias("ways"))
    # Pearson's statistic: squared distance from the expected count, relative to it.
    both = F.col("n_earlier") + F.col("n_recent")
    expected = {n: both * F.col(f"all_{n}") / (F.col("all_n_earlier") + F.col("all_n_recent")) for n in totals}
    distance = sum(F.try_divide((F.col(n) - e) * (F.col(n) - e), e) for n, e in expected.items())
    testable = (F.col("ways") > 1) & (F.col("all_n_earlier") > 0) & (F.col("all_n_recent") > 0)
    tested = (shared.groupBy("flow_id", "from_state").agg(F.sum(F.when(testable, distance)).alias("chi2"), F.max("ways").alias("ways"))
              .withColumn("p_value", chi_square_upper_tail(F.col("chi2"), F.col("ways") - 1)).withColumn("family", F.lit(0)))
    corrected = with_false_discovery_rate(tested, ["family"], rate=s.alpha)
    share = lambda n: F.try_divide(F.col(n), F.col(f"all_{n}"))
    return shared.join(corrected.drop("ways"), ["flow_id", "from_state"]).select(
        *ROUTE, "n_earlier", "n_recent", share("n_earlier").alias("share_earlier"), share("n_recent").alias("share_recent"),
        "chi2", "p_value", "q_value", F.col("flagged").alias("changed"))


def duration_shift_job(spark: SparkSession, data_dir: str, s: RunSettings = STANDARD) -> DataFrame:
    """Per listed step, the day since which its visits have most clearly taken longer or shorter.

    Durations are compared by their logarithm.  The day splits a step's visits
    into two parts of at least 30, as near as possible to their own means; of equally good days the
    first counts.  All of it follows from each day's count, mean and spread.
    """
    rows = complete_rows(select_steps(load_state_log(spark, data_dir), load_worklist(spark, data_dir)), "full")
    y = F.log(F.col(s.trend_measure).cast("double"))
    days = (rows.where(F.col(s.trend_measure) > 0).groupBy(*STEP, local_date(F.col("state_start_ms"), s.tz).alias("shift_day"))
            .agg(F.count("*").alias("n"), F.avg(y).alias("mean"), (F.var_pop(y) * F.count("*")).alias("spread"),
                 F.min(s.trend_measure).alias("least"), F.max(s.trend_measure).alias("most")))
    step = Window.partitionBy(*STEP)
    before = step.orderBy("shift_day").rowsBetween(Window.unboundedPreceding, -1)
    centred = days.withColumns({"all": F.sum("n").over(step), "centre": F.sum(F.col("n") * F.col("mean")).over(step) / F.sum("n").over(step)})
    off = F.col("mean") - F.col("centre")
    split = centred.select(
        *STEP, "shift_day", "all", F.sum("n").over(before).alias("n_before"), F.sum(F.col("n") * off).over(before).alias("sum_before"),
        F.sum(F.col("spread") + F.col("n") * off * off).over(step).alias("squares"),
        (F.min("least").over(step) < F.max("most").over(step)).alias("varies")).withColumn("n_after", F.col("all") - F.col("n_before"))
    apart = F.col("sum_before") / F.col("n_before") + F.col("sum_before") / F.col("n_after")
    found = split.where((F.col("n_before") >= MIN_TREND_ROWS) & (F.col("n_after") >= MIN_TREND_ROWS)).select(
        *STEP, "shift_day", "n_before", "n_after", F.exp(-apart).alias("factor"),
        F.when(F.col("varies"), F.col("sum_before") * apart / F.col("squares")).alias("explained"))
    # Rounding keeps equally good days equal.
    best = step.orderBy(F.round("explained", 12).desc(), "shift_day")
    return found.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
