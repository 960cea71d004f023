"""Tail probabilities of the F and t distributions as column expressions.

Spark SQL has no F or t distribution, but both tails reduce to the regularised
incomplete beta function I(x; a, b):

* F upper tail:      P(F(d1, d2) > f) = I(d2 / (d2 + d1 f); d2 / 2, d1 / 2)
* t, two-sided:      P(|T(v)| >= |t|) = I(v / (v + t^2); v / 2, 1 / 2)

I is evaluated on the executors by the Commons Math ``Beta.regularizedBeta``
routine that ships with Spark, called through ``try_reflect`` once per result
row.  Taking the tail directly keeps p-values near 0 at full precision instead
of rounding them to 0 through ``1 - cdf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b) for double columns; NULL when any input is NULL."""
    call = F.call_function(
        "try_reflect",
        F.lit(_BETA_CLASS),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    )
    return F.when(x.isNull() | a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(
        call.cast("double")
    )


def f_upper_tail(f: Column, df1: Column, df2: Column) -> Column:
    """P(F(df1, df2) > f); NULL when f is NULL or a degree of freedom is not positive."""
    d1 = df1.cast("double")
    d2 = df2.cast("double")
    fv = f.cast("double")
    x = d2 / (d2 + d1 * fv)
    p = regularized_beta(x, d2 / 2.0, d1 / 2.0)
    valid = fv.isNotNull() & (d1 > 0) & (d2 > 0) & ~F.isnan(fv)
    # An infinite F has x = 0 and tail 0; the beta routine gives that directly.
    return F.when(valid, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def chi_square_upper_tail(x: Column, df: Column) -> Column:
    """P(chi-square(df) > x), by the regularised incomplete gamma function; NULL when x is NULL or df is not positive."""
    call = F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                           df.cast("double") / 2.0, x.cast("double") / 2.0)
    return F.when(x.isNotNull() & (df > 0), call.cast("double"))


def t_two_sided(t: Column, dof: Column) -> Column:
    """P(|T(dof)| >= |t|); NULL when t is NULL or dof < 1.  Infinite t gives 0."""
    v = dof.cast("double")
    tv = t.cast("double")
    x = F.when(F.abs(tv) == float("inf"), F.lit(0.0)).otherwise(v / (v + tv * tv))
    p = regularized_beta(x, v / 2.0, F.lit(0.5))
    valid = tv.isNotNull() & (v >= 1) & ~F.isnan(tv)
    return F.when(valid, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
