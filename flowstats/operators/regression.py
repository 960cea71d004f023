"""Least-squares lines, their t statistics, and numbering of visits.

The fit uses Spark's mergeable ``regr_*`` aggregates (co-moments combined
across map tasks), never the cancellation-prone sum-of-squares shortcut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.operators.keys import join_on_keys
from flowstats.sources.storage import stored

# Rounding noise.  Of summed squared residuals, as a fraction of the values' sum
# of squares (each residual is off by some units in the value's last place);
# and of the difference of two sums of squares, as a fraction of the larger one.
RESIDUAL_NOISE, DIFFERENCE_NOISE = 1e-28, 1e-14


def usable_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    yv = F.col(y).cast("double")
    return df.where(F.col(x).isNotNull() & yv.isNotNull() & ~F.isnan(yv))


def with_line(fit: DataFrame) -> DataFrame:
    """Add slope = sxy / sxx and intercept = mean_y - slope * mean_x (NULL when sxx = 0)."""
    ok = F.col("sxx") > 0
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return (fit.withColumn("slope", slope)
            .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x")))


def ols_fit(df: DataFrame, x: str = "x", y: str = "y", by: list[str] = ["series_id"]) -> DataFrame:
    """Per group: n, mean_x, mean_y, sxx, sxy, syy, slope and intercept of y on x.

    Rows with a NULL x or a NULL or NaN y are dropped; repeated rows count.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    fit = usable_points(df, x, y).groupBy(*by).agg(
        F.regr_count(yv, xv).alias("n"),
        F.regr_avgx(yv, xv).alias("mean_x"),
        F.regr_avgy(yv, xv).alias("mean_y"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_syy(yv, xv).alias("syy"),
    )
    return with_line(fit)


def ols_residuals(df: DataFrame, x: str = "x", y: str = "y", by: list[str] = ["series_id"]) -> DataFrame:
    """Every usable point with its fitted value and residual under its group's line.

    The per-group fit is joined back on the keys (one row per group), which
    keeps a large group spread over many tasks.  Groups without a slope give
    no rows.
    """
    points = usable_points(df, x, y)
    fit = ols_fit(points, x, y, by).where(F.col("slope").isNotNull()).select(*by, "slope", "intercept")
    joined = join_on_keys(points, fit, by)
    fitted = F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    return joined.select(*by, x, F.col(y).cast("double").alias(y), fitted.alias("fitted"),
                         (F.col(y).cast("double") - fitted).alias("residual"))


def with_residual_squares(fit: DataFrame, df: DataFrame, x: str = "x", y: str = "y",
                          by: list[str] = ["series_id"]) -> DataFrame:
    """Add ``residual_squares`` to a fit: the squared residuals of its points, summed one by one.

    This reads the points again, and tells a line with very small residuals
    from an exact one.
    """
    squares = ols_residuals(df, x, y, by).groupBy(*by).agg(F.sum(F.pow("residual", F.lit(2.0))).alias("residual_squares"))
    return join_on_keys(fit, squares, by, how="left")


def slope_t_statistic(fit: DataFrame) -> DataFrame:
    """Add dof = n - 2, sse, se = sqrt(sse / dof / sxx) and t_value = slope / se.

    A fit from :func:`sequence_fit` brings its exact ``sse``.  Otherwise summed
    or subtracted squares that are no more than rounding noise count as 0.
    se and t are NULL when dof < 1 or sxx = 0.  An exact line (sse 0) with a
    nonzero slope has se 0 and an infinite t with the slope's sign; with a zero
    slope t is NULL.
    """
    dof = (F.col("n") - 2).cast("long")
    if "sse" in fit.columns:
        raw, noise = F.col("sse"), F.lit(0.0)
    elif "residual_squares" in fit.columns:
        raw = F.col("residual_squares")
        noise = RESIDUAL_NOISE * (F.col("syy") + F.col("n") * F.col("mean_y") * F.col("mean_y"))
    else:
        raw = F.col("syy") - F.col("slope") * F.col("sxy")
        noise = DIFFERENCE_NOISE * F.col("syy")
    exact = raw <= noise
    sse = F.when(exact, F.lit(0.0)).otherwise(raw)
    valid = (dof >= 1) & (F.col("sxx") > 0) & F.col("slope").isNotNull()
    out = fit.withColumn("dof", dof).withColumn("sse", F.when(valid, sse))
    se = F.when(valid, F.sqrt(F.col("sse") / F.col("dof") / F.col("sxx")))
    out = out.withColumn("se", se)
    inf = float("inf")
    t = (F.when(~valid, F.lit(None).cast("double"))
         .when(F.col("se") > 0, F.col("slope") / F.col("se"))
         .when(F.col("slope") > 0, F.lit(inf))
         .when(F.col("slope") < 0, F.lit(-inf)))
    return out.withColumn("t_value", t)


def in_parts(df: DataFrame, by: list[str], order: list[str], parts: int | None = None) -> DataFrame:
    """Deal rows into ranges of their full order and add ``__part``, which counts up with it.

    Spark cuts the ranges where a sample says that they hold equally many rows,
    whatever the groups' sizes and the columns' widths: a group with a third of all
    rows, or one value far off, leaves them even.  ``parts`` fixes their number.
    """
    ranges = [F.col(c).asc_nulls_first() for c in [*by, *order]]
    dealt = df.repartitionByRange(parts, *ranges) if parts else df.repartitionByRange(*ranges)
    return dealt.withColumn("__part", F.spark_partition_id())


def sequence_index(df: DataFrame, order: list[str], by: list[str], parts: int | None = None) -> DataFrame:
    """Add x = 1..n numbering each group's rows in ``order`` (ties are interchangeable).

    Rows are numbered within the ranges of :func:`in_parts` and stored; the
    rows of a group's earlier ranges are then counted and added.
    """
    local = Window.partitionBy(*by, "__part").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = stored(in_parts(df, by, order, parts).withColumn("__rank", F.row_number().over(local)), "numbered-rows")
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranked.groupBy(*by, "__part").agg(F.count("*").alias("__c"))
    offsets = counts.select(*by, "__part", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__offset"))
    joined = join_on_keys(ranked, offsets, [*by, "__part"])
    return joined.withColumn("x", (F.col("__offset") + F.col("__rank")).cast("int")).drop("__part", "__rank", "__offset")


def sequence_fit(df: DataFrame, samples: dict[str, Column], order: list[str], by: list[str], sample: str = "sample") -> DataFrame:
    """Least-squares fits of values on their position 1..n in ``order``, per group and sample.

    ``df`` comes from :func:`in_parts` with the same groups and order.  Each of
    ``samples`` is a name and the value that a row has in it, NULL for a row
    outside of it.  Rows are ordered once for all samples, and no task orders
    more than a part.

    Each part is measured against the line through its own first and last
    value, and the parts together against the first one's line.  On an exact line all
    of these deviations are 0, and so is ``sse``, the sum of squared residuals: no
    tolerance is needed to tell it from a very good fit.  Returns n, mean_x,
    mean_y, sxx, sxy, syy, slope, intercept and sse, and the sample's name as ``sample``.
    """
    part = Window.partitionBy(*by, "__part")
    upto = part.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    whole, running = (upto.rowsBetween(Window.unboundedPreceding, end) for end in (Window.unboundedFollowing, Window.currentRow))
    values = df.select(*by, "__part", *order, *[v.cast("double").alias(f"__y{i}") for i, v in enumerate(samples.values())])
    each = []
    for i, name in enumerate(samples):
        y = F.col(f"__y{i}")
        steps = F.nullif(F.count(y).over(whole) - 1, F.lit(0))
        start = F.first(y, ignorenulls=True).over(whole)
        rise = (F.last(y, ignorenulls=True).over(whole) - start) / steps
        each.append(F.struct(F.lit(name).alias(sample), y.alias("y"), F.count(y).over(running).cast("double").alias("r"),
                             start.alias("start"), F.coalesce(rise, F.lit(0.0)).alias("rise")))
    ranked = (values.select(*by, "__part", F.array(*each).alias("__s")).select(*by, "__part", F.explode("__s").alias("__s"))
              .select(*by, "__part", "__s.*").where("y is not null"))
    z = F.col("y") - F.col("start") - F.col("rise") * (F.col("r") - 1)
    parts = ranked.groupBy(*by, sample, "__part").agg(
        F.count("*").alias("c"), F.avg(z).alias("mz"), F.avg("r").alias("mr"), F.first("start").alias("start"),
        F.first("rise").alias("rise"), (F.var_pop(z) * F.count("*")).alias("szz"), F.regr_sxy(z, F.col("r")).alias("srz"))

    keys = [*by, sample]
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("__part")
    before, every = (ordered.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    # The line that all parts are compared with: from the group's first value, as steep as its first part of several rows.
    placed = parts.select(
        "*", F.sum("c").over(every).alias("n"), F.first("start").over(every).alias("level"),
        F.coalesce(F.first(F.when(F.col("c") > 1, F.col("rise")), ignorenulls=True).over(every), F.lit(0.0)).alias("line"),
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset"))
    turn = F.when(F.col("c") > 1, F.col("rise") - F.col("line")).otherwise(0.0)
    off = F.col("start") - F.col("level") - F.col("line") * F.col("offset") + turn * (F.col("mr") - 1) + F.col("mz")
    placed = placed.withColumn("off", off).withColumn("mean_off", F.sum(F.col("c") * F.col("off")).over(every) / F.col("n"))
    c = F.col("c").cast("double")
    srr = c * (c * c - 1) / 12.0
    dx, dz = F.col("offset") + F.col("mr") - (F.col("n") + 1) / 2.0, F.col("off") - F.col("mean_off")
    sums = placed.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("line").alias("line"), F.first("level").alias("level"), F.first("mean_off").alias("off"),
        F.sum(F.col("srz") + turn * srr + c * dx * dz).alias("sxz"),
        F.sum(F.col("szz") + 2 * turn * F.col("srz") + turn * turn * srr + c * dz * dz).alias("szz"))
    n, line = F.col("n").cast("double"), F.col("line")
    fit = sums.withColumns({"mean_x": (n + 1) / 2.0, "sxx": n * (n * n - 1) / 12.0})
    return fit.select(
        *keys, "n", "mean_x", (F.col("level") + line * (F.col("mean_x") - 1) + F.col("off")).alias("mean_y"), "sxx",
        (F.col("sxz") + line * F.col("sxx")).alias("sxy"),
        (F.col("szz") + 2 * line * F.col("sxz") + line * line * F.col("sxx")).alias("syy"),
        (line + F.col("sxz") / F.nullif("sxx", F.lit(0.0))).alias("slope"),
        F.greatest(F.lit(0.0), F.col("szz") - F.coalesce(F.col("sxz") * F.col("sxz") / F.nullif("sxx", F.lit(0.0)), F.lit(0.0))).alias("sse"),
    ).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
