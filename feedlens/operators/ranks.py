"""Exact ranks and quantiles without a global sort in one task.

A window ordered over a whole group runs in a single task, and Spark's exact
``percentile`` buffers every distinct value of a group in one task.  With a
group that may hold a third of all users, neither is acceptable.  Instead:

1. collapse the values to distinct values with their counts (one shuffle);
2. cut each group's distinct values into ``n_ranges`` value ranges at shared
   approximate quantiles, so equal values always share a range;
3. take running sums inside each (group, range) window, which are balanced;
4. add each range's offset, a running sum over at most ``n_ranges`` range
   totals per group.

The result is exact: every distinct value gets the exact number of values
below it, whatever the quality of the approximate range bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                 broadcast: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other."""
    if not keys:
        raise ValueError("keys must not be empty")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def _attach_group_scalars(df: DataFrame, scalars: DataFrame, by: list[str]) -> DataFrame:
    """Attach one row of per-group values to every row of its group."""
    if by:
        return join_on_keys(df, scalars, by)
    cols = [c for c in scalars.columns]
    packed = scalars.select(F.struct(*cols).alias("_s")).scalar()
    out = df.withColumn("_s", packed)
    return out.select(*df.columns, *[F.col("_s")[c].alias(c) for c in cols])


def distinct_values_below(df: DataFrame, value: str, by: list[str] | tuple = (),
                          counts: dict[str, Column] | None = None,
                          n_ranges: int = 64) -> DataFrame:
    """Distinct non-NULL values per group with counts and counts strictly below.

    ``counts`` maps output names to per-row weights (default ``c`` = 1 per
    row).  For every name ``x`` the result has ``x`` (weight at the value) and
    ``x_below`` (weight at strictly smaller values of the same group).
    """
    by = list(by)
    counts = counts or {"c": F.lit(1)}
    names = list(counts)
    distinct = (df.where(F.col(value).isNotNull())
                .groupBy(*by, value)
                .agg(*[F.sum(w).cast("bigint").alias(n) for n, w in counts.items()]))
    qs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = distinct.groupBy(*by).agg(
        F.percentile_approx(value, qs, 10 * n_ranges * n_ranges).alias("_bounds"))
    ranged = _attach_group_scalars(distinct, bounds, by)
    ranged = (ranged.withColumn(RANGE, F.size(F.filter("_bounds", lambda b: b < F.col(value))))
              .drop("_bounds"))
    inside = Window.partitionBy(*by, RANGE).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranged = ranged.select(*ranged.columns, *[
        F.coalesce(F.sum(n).over(inside), F.lit(0)).alias(f"{n}_in") for n in names])
    totals = ranged.groupBy(*by, RANGE).agg(*[F.sum(n).alias(f"{n}_tot") for n in names])
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, RANGE, *[
        F.coalesce(F.sum(f"{n}_tot").over(earlier), F.lit(0)).alias(f"{n}_off") for n in names])
    out = join_on_keys(ranged, offsets, by + [RANGE])
    return out.select(*by, value, *names,
                      *[(F.col(f"{n}_off") + F.col(f"{n}_in")).cast("bigint").alias(f"{n}_below")
                        for n in names])


def exact_quantiles(df: DataFrame, value: str, qs: list[float], by: list[str] | tuple = (),
                    n_ranges: int = 64) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between order statistics.

    Quantile ``q`` of ``n`` values sits at 0-based position ``q * (n - 1)``,
    as NumPy's default and DuckDB's ``quantile_cont``.  Returns one row per
    group with columns ``q0, q1, ...`` in the order of ``qs`` and ``n``.
    Groups without values are absent.
    """
    by = list(by)
    ranked = distinct_values_below(df, value, by, n_ranges=n_ranges)
    sizes = ranked.groupBy(*by).agg(F.sum("c").alias("n"))
    ranked = _attach_group_scalars(ranked, sizes, by)
    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("c_below") <= rank) & (rank < F.col("c_below") + F.col("c"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{side}{i}"))
    grouped = ranked.groupBy(*by).agg(F.first("n").alias("n"), *aggs)
    outs = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append((lo + (hi - lo) * frac).alias(f"q{i}"))
    return grouped.select(*by, "n", *outs)
