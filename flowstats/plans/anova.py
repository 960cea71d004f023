"""Do users differ in how long they take on a step?  One-way ANOVA by user.

Every variant is one lazy plan over all requested steps at once; nothing is
collected to the driver.

Stages, in this order:

1. cleaned rows: instance, working and state duration present, working
   duration > 0 (the pooled test skips the positivity filter);
2. 1.5-IQR fences per step over the step's whole cleaned history;
3. per (step, user): kept-row moments and the count of kept rows starting in
   the window; users with more than 30 such rows qualify;
4. one-way ANOVA over the qualifying users' kept rows, whatever their date.

A row matters to stages 2 to 4 only through its (step, measure, user,
value, in-window) key, so the log is first reduced, map-side, to row counts
per key (:func:`user_value_counts`).  The fences and the moments both read
those counts, and the plan scans the log once, whatever the number of steps
and measures.

With ``scope="rows"`` the window instead restricts the rows before the
fences, so only in-window rows are fenced, gated and tested.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.functions.calendar import add_months, interval_label, starts_within, to_date_value
from flowstats.operators.anova import anova_sums
from flowstats.operators.keys import join_on_keys
from flowstats.operators.outliers import inside, iqr_fences, quartiles, with_fences
from flowstats.operators.prepare import all_present, complete_rows, listed_steps, in_date_window
from flowstats.operators.reports import anova_report
from flowstats.schema import STEP

MIN_USER_ROWS = 31  # more than 30 in-window rows


def measure_rows(df: DataFrame, measures: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, measure) with the measure's name and value as double."""
    if len(measures) == 1:
        m = measures[0]
        return df.select(*keep, F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
    # Exploding an array keeps the key columns as they are, with what the
    # optimizer knows about them (for example that they are not NULL).
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(*keep, F.explode(pairs).alias("__m")).select(*keep, "__m.measure", "__m.value")


def user_value_counts(rows: DataFrame, by: list[str], begin, end, tz: str = "UTC",
                      require_keys: bool = True) -> DataFrame:
    """The log reduced to row counts ``c`` per (group, user, value, in-window flag).

    Every later stage of the user test depends on a row only through these
    keys, so this table carries all the test needs; it is aggregated
    map-side before the shuffle.  Both the fences and the per-user moments
    read it.  The flag is a grouping key rather than a second count so that
    the optimizer cannot prune it from one of the two readers: the readers
    then stay identical and Spark computes the counts once, from one scan of
    the log.  For the same reason the filters on usable values and present
    keys are stated here rather than inferred separately on each side.
    ``require_keys=False`` keeps rows whose group keys are NULL.
    """
    in_window = starts_within(F.col("state_start_ms"), begin, end, tz)
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    if require_keys:
        usable = usable & all_present(by)
    return (rows.where(usable).withColumn("in_window", in_window)
            .groupBy(*by, "user_code", "value", "in_window").agg(F.count("*").alias("c")))


def moments_from_counts(counts: DataFrame, by: list[str], countable: Column | None = None,
                        count_null_users: bool = False) -> DataFrame:
    """Per (group, user): n, mean, population variance and in-window count.

    Exact: the mean comes first (a window over the user's distinct values),
    then the squared deviations, so no sum-of-squares cancellation occurs.
    A NULL user (unless ``count_null_users``), or a row failing
    ``countable``, adds nothing to the in-window count, so no eligibility
    gate passes it.  That is deliberately
    not a filter: a filter would be pushed below the value counts on this
    branch only, and the plan could no longer share one scan between the
    fences and the moments.

    The counts are dealt by group and user: a join with per-group fences may
    have left all of a large group in one task.
    """
    counts = counts.repartition(*by, "user_code")
    user = Window.partitionBy(*by, "user_code")
    n = F.sum("c").over(user)
    mean = F.try_divide(F.sum(F.col("c") * F.col("value")).over(user), n)
    dev = counts.select(*by, "user_code", "c", "in_window", (F.col("value") - mean).alias("__d"),
                        mean.alias("__mean"))
    counted = F.col("in_window") if count_null_users else F.col("user_code").isNotNull() & F.col("in_window")
    if countable is not None:
        counted = counted & countable
    return dev.groupBy(*by, "user_code").agg(
        F.sum("c").alias("n"),
        F.max("__mean").alias("mean"),
        F.try_divide(F.sum(F.col("c") * F.col("__d") * F.col("__d")), F.sum("c")).alias("var_pop"),
        F.sum(F.when(counted, F.col("c")).otherwise(0)).alias("n_in_window"),
    )


def qualifying_user_moments(log: DataFrame, begin, end, measures: list[str] | None = None,
                            steps: DataFrame | None = None, tz: str = "UTC", scope: str = "eligibility",
                            relative_error: float = 0.0, min_user_rows: int = MIN_USER_ROWS) -> DataFrame:
    """Per (step, measure, qualifying user): n, mean and population variance of the kept rows.

    Steps come from ``steps`` (all non-NULL steps if None).  With exact
    fences the whole computation runs on :func:`user_value_counts`; the
    approximate sketch needs the rows themselves for the fences.
    """
    measures = measures or ["working_duration"]
    cleaned = complete_rows(log, "anova").where((F.col("working_duration") > 0) & all_present(STEP))
    if steps is not None:
        cleaned = cleaned.join(listed_steps(steps), on=STEP, how="left_semi")
    if scope == "rows":
        cleaned = in_date_window(cleaned, begin, end, tz)
    elif scope != "eligibility":
        raise ValueError(f"scope must be 'eligibility' or 'rows', not {scope!r}")
    rows = measure_rows(cleaned, measures, [*STEP, "user_code", "state_start_ms"])
    by = [*STEP, "measure"]
    counts = user_value_counts(rows, by, begin, end, tz)
    if relative_error > 0:
        fences = iqr_fences(rows, "value", by, relative_error=relative_error)
    else:
        fences = step_fences_from_counts(counts, by)
    return qualifying_from_counts(counts, fences, by, min_user_rows)


def step_fences_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Exact per-group fences from :func:`user_value_counts`."""
    return with_fences(quartiles(counts, "value", by, weight="c"))


def qualifying_from_counts(counts: DataFrame, fences: DataFrame, by: list[str],
                           min_user_rows: int = MIN_USER_ROWS) -> DataFrame:
    """Moments of the users with at least ``min_user_rows`` kept in-window rows."""
    kept = join_on_keys(counts, fences.select(*by, "lower", "upper"), by, null_safe=False).where(inside("value"))
    return moments_from_counts(kept, by).where(F.col("n_in_window") >= min_user_rows)


def _counts_and_fences(log: DataFrame, begin, end, measure: str, tz: str) -> tuple[DataFrame, DataFrame]:
    """Value counts of every step and user, NULL ids included, and the steps' fences from them."""
    cleaned = complete_rows(log, "anova").where(F.col("working_duration") > 0)
    rows = cleaned.select(*STEP, "user_code", "state_start_ms", F.col(measure).cast("double").alias("value"))
    counts = user_value_counts(rows, STEP, begin, end, tz, require_keys=False)
    return counts, with_fences(quartiles(counts, "value", STEP, weight="c")).select(*STEP, "lower", "upper")


def _profiles(counts: DataFrame, fences: DataFrame) -> DataFrame:
    kept = join_on_keys(counts, fences, STEP).where(inside("value"))
    return moments_from_counts(kept, STEP, count_null_users=True).select(
        *STEP, "user_code", F.col("n").alias("n_kept"), "n_in_window", "mean", "var_pop")


def user_profiles(log: DataFrame, begin, end, measure: str = "working_duration", tz: str = "UTC") -> DataFrame:
    """Per (step, user) over the cleaned, fenced log: n_kept, n_in_window, mean and var_pop.

    Every step and user present counts, NULL ids and NULL users as their own
    groups.  Computed from value counts in one scan of the log, like the
    user test itself.
    """
    return _profiles(*_counts_and_fences(log, begin, end, measure, tz))


def qualifying(profiles: DataFrame, min_user_rows: int = MIN_USER_ROWS) -> DataFrame:
    """The profiles of users with at least ``min_user_rows`` kept in-window rows; a NULL user never qualifies.

    One predicate on the aggregated count: a separate test of the user would be
    pushed below the counts and cost a second scan of the log.
    """
    return profiles.where(F.when(F.col("user_code").isNotNull(), F.col("n_in_window")) >= min_user_rows)


def qualifying_user_fences(log: DataFrame, begin, end, measure: str = "working_duration", tz: str = "UTC") -> DataFrame:
    """Each qualifying (step, user) with its step's fences: all it takes to find the user's kept rows in the log."""
    counts, fences = _counts_and_fences(log, begin, end, measure, tz)
    return qualifying(_profiles(counts, fences)).select(*STEP, "user_code").join(fences, STEP)


def step_user_sums(log: DataFrame, begin, end, measures: list[str] | None = None,
                   steps: DataFrame | None = None, tz: str = "UTC", scope: str = "eligibility",
                   relative_error: float = 0.0, min_user_rows: int = MIN_USER_ROWS) -> DataFrame:
    """Per (step, measure): n, k, grand mean, ssb and ssw over the qualifying users' kept rows.

    Only steps with at least one qualifying user appear.
    """
    users = qualifying_user_moments(log, begin, end, measures, steps, tz, scope, relative_error, min_user_rows)
    return anova_sums(users, [*STEP, "measure"])


def user_effects(log: DataFrame, begin, end, measure: str = "working_duration",
                 steps: DataFrame | None = None, tz: str = "UTC", scope: str = "eligibility",
                 relative_error: float = 0.0, min_user_rows: int = MIN_USER_ROWS) -> DataFrame:
    """Which users make a step slow: each qualifying user against the step's other users.

    Over the same sample as the user ANOVA, per (step, user): n and mean of
    the measure, the mean of the step's other qualifying users, the pooled
    within-user standard deviation sqrt(SSW / (N - k)), the effect
    (mean - others' mean) / pooled SD, and slowness_rank, 1 for the highest
    mean.  Effect is NULL when the step has one user or no within-user spread.
    The per-user moments are small, so the per-step totals come from windows
    over them rather than from the rows.
    """
    users = qualifying_user_moments(log, begin, end, [measure], steps, tz, scope, relative_error, min_user_rows)
    step = Window.partitionBy(*STEP)
    total_n = F.sum("n").over(step)
    total = F.sum(F.col("n") * F.col("mean")).over(step)
    ssw = F.sum(F.col("n") * F.col("var_pop")).over(step)
    k = F.count("*").over(step)
    with_totals = users.select(
        *STEP, "user_code", "n", "mean", total_n.alias("__n"), total.alias("__sum"), ssw.alias("__ssw"),
        k.alias("__k"), F.row_number().over(step.orderBy(F.col("mean").desc(), "user_code")).alias("slowness_rank"))
    others = F.try_divide(F.col("__sum") - F.col("n") * F.col("mean"), (F.col("__n") - F.col("n")).cast("double"))
    pooled_sd = F.when(F.col("__n") > F.col("__k"), F.sqrt(F.col("__ssw") / (F.col("__n") - F.col("__k"))))
    out = with_totals.withColumn("others_mean", others).withColumn("pooled_sd", pooled_sd)
    effect = F.when((F.col("pooled_sd") > 0) & F.col("others_mean").isNotNull(),
                    (F.col("mean") - F.col("others_mean")) / F.col("pooled_sd"))
    return out.select(F.col("flow_id").cast("int"), F.col("state_id").cast("int"), "user_code", "n", "mean",
                      "others_mean", "pooled_sd", effect.alias("effect"), F.col("slowness_rank").cast("int"))


def step_user_anova(log: DataFrame, begin, end, measures: list[str] | None = None,
                    steps: DataFrame | None = None, tz: str = "UTC", scope: str = "eligibility",
                    relative_error: float = 0.0, min_user_rows: int = MIN_USER_ROWS,
                    computed_at: str | None = None, alpha: float = 0.05) -> DataFrame:
    """The per-step user ANOVA record for every step of ``steps`` (all non-NULL steps if None).

    One record per (step, measure) with at least one qualifying user.
    """
    sums = step_user_sums(log, begin, end, measures, steps, tz, scope, relative_error, min_user_rows)
    return anova_report(sums, F.col("measure"), interval_label(begin, end), computed_at, alpha=alpha)


def user_anova(log: DataFrame, flow_id: int, state_id: int, begin, end,
               measure: str = "working_duration", tz: str = "UTC", scope: str = "eligibility",
               relative_error: float = 0.0, computed_at: str | None = None) -> DataFrame:
    """The user ANOVA of one step; the step filter reaches the scan.

    A 0 in either id asks for the whole-log test instead: no step or
    positivity filter, global fences, labelled as step (0, 0).
    """
    if flow_id == 0 or state_id == 0:
        return pooled_user_anova(log, begin, end, [measure], tz, relative_error, computed_at=computed_at)
    one = log.where((F.col("flow_id") == flow_id) & (F.col("state_id") == state_id))
    return step_user_anova(one, begin, end, [measure], None, tz, scope, relative_error,
                           computed_at=computed_at)


def anova_window(as_of, months: int = 3) -> tuple[_dt.date, _dt.date]:
    """The window from ``months`` calendar months before as_of to as_of."""
    end = to_date_value(as_of)
    return add_months(end, -months), end


def anova_sweep(log: DataFrame, as_of, worklist: DataFrame | None = None, months: int = 3,
                measure: str = "working_duration", tz: str = "UTC", scope: str = "eligibility",
                relative_error: float = 0.0, computed_at: str | None = None,
                measures: list[str] | None = None) -> DataFrame:
    """The per-step user ANOVA for every listed step over the months before as_of."""
    begin, end = anova_window(as_of, months)
    return step_user_anova(log, begin, end, measures or [measure], worklist, tz, scope,
                           relative_error, computed_at=computed_at)


def pooled_user_anova(log: DataFrame, begin, end, measures: list[str] | None = None,
                      tz: str = "UTC", relative_error: float = 0.0,
                      min_user_rows: int = MIN_USER_ROWS, computed_at: str | None = None) -> DataFrame:
    """One ANOVA by user over the whole log, labelled as step (0, 0), per measure.

    No step or positivity filter; one pair of fences per measure over all
    cleaned rows; a (step, user) pair qualifies with more than 30 kept in-window
    rows; the qualifying pairs' kept rows are pooled by user.  All measures'
    fences and moments come from one set of value counts, so the log is read
    once.  Per-pair moments are merged into per-user moments exactly (Chan's
    formula), so no row is joined back to its qualifying pair.
    """
    measures = measures or ["working_duration"]
    by = [*STEP, "measure"]
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    rows = (complete_rows(log, "anova").select(*STEP, "user_code", "state_start_ms", F.explode(pairs).alias("m"))
            .select(*STEP, "user_code", "state_start_ms", "m.*"))
    counts = user_value_counts(rows, by, begin, end, tz, require_keys=False)
    if relative_error > 0:
        fences = iqr_fences(rows, "value", ["measure"], relative_error=relative_error)
    else:
        fences = with_fences(quartiles(counts, "value", ["measure"], weight="c", split_values=True))
    # One row of fences per measure, so few that they go to every task.  Rows
    # outside them get a count of 0 rather than being filtered: a filter on the
    # value would be pushed below the counts, and the fences and the moments
    # could no longer share them.
    bounded = counts.join(F.broadcast(fences.select("measure", "lower", "upper")), "measure")
    kept = bounded.withColumn("c", F.when(inside("value"), F.col("c")).otherwise(F.lit(0).cast("long")))
    found = (moments_from_counts(kept, by, countable=all_present(STEP))
             .where((F.col("n") > 0) & (F.col("n_in_window") >= min_user_rows)))
    user = Window.partitionBy("measure", "user_code")
    merged = found.select("measure", "user_code", "n", "mean", "var_pop",
                          (F.sum(F.col("n") * F.col("mean")).over(user) / F.sum("n").over(user)).alias("mean_u"))
    dev = F.col("mean") - F.col("mean_u")
    users = merged.groupBy("measure", "user_code").agg(
        F.sum("n").alias("n"),
        F.max("mean_u").alias("mean"),
        (F.sum(F.col("n") * F.col("var_pop") + F.col("n") * dev * dev) / F.sum("n")).alias("var_pop"))
    sums = anova_sums(users, ["measure"]).withColumns({"flow_id": F.lit(0), "state_id": F.lit(0)})
    return anova_report(sums, F.col("measure"), interval_label(begin, end), computed_at)
