"""Tail probabilities evaluated inside the JVM.

Spark SQL has neither a Student t distribution nor ``erfc``; Apache Commons
Math, which ships with Spark, has both.  They are called through
``try_reflect`` on already aggregated rows (one row per test), never per
event, and guarded so that NULL or degenerate inputs give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom.

    Equals the regularised incomplete beta ``I(df / (df + t^2); df/2, 1/2)``.
    """
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    x = df / (df + t * t)
    p = _reflect_double(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5))
    return F.when(ok, F.least(F.lit(1.0), p))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal p for a statistic folded to the upper side: ``erfc(z / sqrt 2)``.

    A rank statistic with continuity correction can fall just below 0; its p
    is then capped at 1.
    """
    ok = z.isNotNull() & ~F.isnan(z)
    p = _reflect_double(_ERF, "erfc", z / F.sqrt(F.lit(2.0)))
    return F.when(ok, F.least(F.lit(1.0), p))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function, ``erfc(-x / sqrt 2) / 2``."""
    return F.when(x.isNotNull(),
                  _reflect_double(_ERF, "erfc", -x / F.sqrt(F.lit(2.0))) / 2.0)
