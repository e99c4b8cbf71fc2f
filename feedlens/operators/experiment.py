"""A/B experiment analysis of click-through rate (likes per view).

Units are users (or hash buckets of users) in experiment groups.  The
event scan happens once, in ``user_ctr``; every test after it is a small
aggregate over user-level rows, grouped by optional ``by`` columns so one
plan can test several metrics or segments at once.

Statistics follow their textbook definitions:

* Welch's unequal-variance t-test, two-sided p from Student's t;
* Mann-Whitney U with mid-ranks, tie correction and continuity correction,
  normal approximation at every sample size;
* Poisson bootstrap of a pooled ratio, weights drawn from a hash of
  (seed, group, user, replicate) so results do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.hashing import user_bucket
from feedlens.functions.stats import normal_two_sided_p, t_two_sided_p
from feedlens.functions.time import on_days
from feedlens.operators.ranks import distinct_values_below, exact_quantiles, join_on_keys

GROUP = "exp_group"


def user_ctr(feed: DataFrame, start_day, end_day, groups=(1, 2),
             extra_keys: list[Column] | tuple = ()) -> DataFrame:
    """Likes, views and CTR per (exp_group, user_id) over a window of days.

    Only actions spelled exactly ``like`` and ``view`` count; a user with
    rows but no views has CTR NULL.  ``extra_keys`` add grouping columns (an
    audience segment, for example) placed before ``exp_group``.
    """
    rows = feed.where(on_days("time", start_day, end_day) & F.col(GROUP).isin(*groups))
    return (rows.groupBy(*extra_keys, GROUP, "user_id")
            .agg(F.count_if(F.col("action") == "like").alias("likes"),
                 F.count_if(F.col("action") == "view").alias("views"))
            .withColumn("ctr", F.try_divide(F.col("likes"), F.col("views")).cast("double")))


def group_summary(units: DataFrame, value: str, count_name: str = "users",
                  group: str = GROUP) -> DataFrame:
    """Units, non-NULL values, mean and exact median per group."""
    base = units.groupBy(group).agg(F.count(F.lit(1)).alias(count_name),
                                    F.count(value).alias("n_ctr"),
                                    F.avg(value).alias("mean_ctr"))
    medians = exact_quantiles(units, value, [0.5], by=[group]).select(
        group, F.col("q0").alias("median_ctr"))
    return (base.join(medians, group, "left")
            .select(group, count_name, "n_ctr", "mean_ctr", "median_ctr"))


def welch_test(units: DataFrame, value: str, a=1, b=2, group: str = GROUP,
               by: list[str] | tuple = ()) -> DataFrame:
    """Welch's t-test of ``value`` between groups ``a`` and ``b``, per ``by``.

    Columns: ``by``, n_a, n_b, mean_a, mean_b, t, df, p_value.  t, df and p
    are NULL when a group has fewer than 2 values or both variances are 0.
    """
    by = list(by)
    v = F.col(value)
    in_a, in_b = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    stats = (units.where(v.isNotNull() & (in_a | in_b))
             .groupBy(*by)
             .agg(F.count(F.when(in_a, v)).alias("n_a"),
                  F.count(F.when(in_b, v)).alias("n_b"),
                  F.avg(F.when(in_a, v)).alias("mean_a"),
                  F.avg(F.when(in_b, v)).alias("mean_b"),
                  F.var_samp(F.when(in_a, v)).alias("_var_a"),
                  F.var_samp(F.when(in_b, v)).alias("_var_b")))
    va = F.col("_var_a") / F.col("n_a")
    vb = F.col("_var_b") / F.col("n_b")
    ok = ((F.col("n_a") >= 2) & (F.col("n_b") >= 2)
          & ~((F.col("_var_a") == 0) & (F.col("_var_b") == 0)))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb))
    dof = F.when(ok, (va + vb) * (va + vb)
                 / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    out = stats.withColumn("t", t).withColumn("df", dof)
    return out.select(*by, "n_a", "n_b", "mean_a", "mean_b", "t", "df",
                      t_two_sided_p(F.col("t"), F.col("df")).alias("p_value"))


def mann_whitney_test(units: DataFrame, value: str, a=1, b=2, group: str = GROUP,
                      by: list[str] | tuple = (), n_ranges: int = 64) -> DataFrame:
    """Mann-Whitney U test of ``value`` between groups ``a`` and ``b``, per ``by``.

    ``u`` is the U statistic of sample ``a`` (pairs where a's value is larger,
    ties counting one half).  Columns: ``by``, n_a, n_b, u, z, p_value.
    """
    by = list(by)
    in_a, in_b = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    ranked = distinct_values_below(
        units.where(in_a | in_b), value, by,
        counts={"ca": F.when(in_a, 1).otherwise(0), "cb": F.when(in_b, 1).otherwise(0)},
        n_ranges=n_ranges)
    c = (F.col("ca") + F.col("cb")).cast("double")
    stats = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("ca"), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum("cb"), F.lit(0)).cast("bigint").alias("n_b"),
        F.coalesce(F.sum(F.col("ca") * (F.col("cb_below") + F.col("cb") / 2.0)),
                   F.lit(0.0)).alias("u"),
        F.coalesce(F.sum(c * c * c - c), F.lit(0.0)).alias("_ties"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    var = na * nb / 12.0 * (n + 1 - F.try_divide(F.col("_ties"), n * (n - 1)))
    sigma = F.when((na > 0) & (nb > 0) & (var > 0), F.sqrt(var))
    z = (F.greatest(F.col("u"), na * nb - F.col("u")) - na * nb / 2.0 - 0.5) / sigma
    out = stats.withColumn("z", z)
    return out.select(*by, "n_a", "n_b", "u", "z", normal_two_sided_p(F.col("z")).alias("p_value"))


def poisson_thresholds(bits: int = 32) -> list[int]:
    """Inverse-CDF thresholds for Poisson(1) weights from a uniform ``bits``-bit draw.

    A weight is the number of thresholds ``floor(2^bits * CDF(k))``,
    k = 0, 1, ..., at or below the draw; the list stops once the CDF rounds
    to the full range.
    """
    full = 1 << bits
    out, cdf, term, k = [], 0.0, math.exp(-1.0), 0
    while True:
        cdf += term
        t = math.floor(full * cdf)
        if t >= full:
            return out
        out.append(t)
        k += 1
        term /= k


def poisson_weight(seed: int, *keys: Column) -> Column:
    """A Poisson(1) draw that depends only on the seed and the keys."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 32))
    return sum((F.when(draw >= F.lit(t), 1).otherwise(0) for t in poisson_thresholds()),
               F.lit(0))


def poisson_bootstrap(units: DataFrame, num: str = "likes", den: str = "views",
                      replicates: int = 2000, seed: int = 0, group: str = GROUP,
                      unit: str = "user_id", partitions: int | None = None,
                      by: list[str] | tuple = (), with_sample: bool = False) -> DataFrame:
    """Pooled ratio ``sum(w*num) / sum(w*den)`` per (by..., group, replicate).

    Each (group, unit, replicate) draws one Poisson(1) weight shared by the
    numerator and denominator; the ``by`` columns do not enter the draw, so a
    segment's replicates equal those of the segment's units bootstrapped on
    their own.  Units are spread over ``partitions`` tasks before the
    replicate fan-out, and each task pre-aggregates to at most
    segments x groups x replicates rows, so the shuffle stays small at any
    unit count.  ``with_sample`` adds replicate 0 with every weight 1: the
    plain pooled ratio, computed in the same pass.
    """
    spark = units.sparkSession
    keys = [*by, group]
    parts = partitions or spark.sparkContext.defaultParallelism
    spread = units.select(*keys, unit, num, den).repartition(parts, unit)
    first = 0 if with_sample else 1
    exploded = spread.withColumn("replicate",
                                 F.explode(F.sequence(F.lit(first), F.lit(replicates))))
    w = poisson_weight(seed, F.col(group), F.col(unit), F.col("replicate"))
    if with_sample:
        w = F.when(F.col("replicate") == 0, F.lit(1)).otherwise(w)
    weighted = exploded.select(*keys, "replicate", (w * F.col(num)).alias("_wn"),
                               (w * F.col(den)).alias("_wd"))
    return (weighted.groupBy(*keys, "replicate")
            .agg(F.sum("_wn").alias("_n"), F.sum("_wd").alias("_d"))
            .select(*by, F.col(group).cast("int").alias(group), F.col("replicate").cast("int"),
                    F.try_divide(F.col("_n"), F.col("_d")).cast("double").alias("ctr")))


def bootstrap_difference(reps: DataFrame, a=1, b=2, group: str = GROUP,
                         by: list[str] | tuple = ()) -> DataFrame:
    """Per (by..., replicate): ctr of ``a``, ctr of ``b`` and ``a - b``."""
    return (reps.groupBy(*by, "replicate")
            .agg(F.max(F.when(F.col(group) == a, F.col("ctr"))).alias("ctr_a"),
                 F.max(F.when(F.col(group) == b, F.col("ctr"))).alias("ctr_b"))
            .withColumn("diff", F.col("ctr_a") - F.col("ctr_b")))


def bootstrap_interval(units: DataFrame, diffs: DataFrame, a=1, b=2, level: float = 0.95,
                       group: str = GROUP) -> DataFrame:
    """Exact pooled CTRs, their difference and the bootstrap percentile interval."""
    def pooled_ctr(g):
        return F.try_divide(F.sum(F.when(F.col(group) == g, F.col("likes"))),
                            F.sum(F.when(F.col(group) == g, F.col("views")))).cast("double")

    quantiles, positive = _interval_aggs(level)
    pooled = units.agg(pooled_ctr(a).alias("ctr_a"), pooled_ctr(b).alias("ctr_b"))
    spread = diffs.agg(quantiles.alias("_p"), positive.alias("share_positive"))
    ctr = pooled.select(F.struct("ctr_a", "ctr_b").alias("s")).scalar()
    return spread.select(ctr["ctr_a"].alias("ctr_a"), ctr["ctr_b"].alias("ctr_b"),
                         (ctr["ctr_a"] - ctr["ctr_b"]).alias("diff"),
                         F.col("_p")[0].alias("lower"), F.col("_p")[1].alias("upper"),
                         "share_positive")


def _interval_aggs(level: float):
    """Percentile interval of ``diff`` and the share of positive replicates
    (NULL when no replicate has a difference)."""
    tail = (1.0 - level) / 2.0
    quantiles = F.percentile(F.col("diff"), F.array(F.lit(tail), F.lit(1.0 - tail)))
    positive = F.when(F.count("diff") > 0,
                      F.count_if(F.col("diff") > 0) / F.count(F.lit(1)))
    return quantiles, positive


def segment_intervals(diffs: DataFrame, by: list[str], level: float = 0.95) -> DataFrame:
    """Per segment: pooled CTRs of the sample, their difference, the bootstrap
    percentile interval and the share of positive replicates.

    ``diffs`` comes from a bootstrap run ``with_sample``: replicate 0 holds
    the plain pooled CTRs, so the events are scanned once for both.  One
    aggregation keyed by the segment gives every column, so NULL segments
    keep their row.
    """
    quantiles, _ = _interval_aggs(level)
    sample = F.col("replicate") == 0
    resampled = diffs.select(*by, "replicate", "ctr_a", "ctr_b",
                             F.when(~sample, F.col("diff")).alias("diff"))
    out = resampled.groupBy(*by).agg(
        F.max(F.when(sample, F.col("ctr_a"))).alias("ctr_a"),
        F.max(F.when(sample, F.col("ctr_b"))).alias("ctr_b"),
        quantiles.alias("_p"),
        F.when(F.count("diff") > 0,
               F.count_if(F.col("diff") > 0) / F.count_if(~sample)).alias("share_positive"))
    return out.select(*by, "ctr_a", "ctr_b", (F.col("ctr_a") - F.col("ctr_b")).alias("diff"),
                      F.col("_p")[0].alias("lower"), F.col("_p")[1].alias("upper"),
                      "share_positive")


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, group: str = GROUP) -> DataFrame:
    """CTR smoothed toward the group's mean user CTR: ``(likes + a*g) / (views + a)``.

    ``g`` is the mean of the group's non-NULL user CTRs (a mean of ratios).
    The per-group means are one row per group and are broadcast.
    """
    means = units.groupBy(group).agg(F.avg("ctr").alias("global_ctr"))
    joined = units.join(F.broadcast(means), group)
    smoothed = ((F.col("likes") + F.lit(alpha) * F.col("global_ctr"))
                / (F.col("views") + F.lit(alpha)))
    return joined.select(group, "user_id", "likes", "views", "global_ctr",
                         smoothed.alias("smoothed_ctr"))


def bucket_ctr(units: DataFrame, n_buckets: int = 50, group: str = GROUP) -> DataFrame:
    """Users hashed into buckets; pooled ``sum(likes) / sum(views)`` per bucket."""
    return (units.withColumn("bucket", user_bucket("user_id", n_buckets))
            .groupBy(group, "bucket")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("likes").cast("bigint").alias("likes"),
                 F.sum("views").cast("bigint").alias("views"))
            .withColumn("bucket_ctr", F.try_divide(F.col("likes"), F.col("views")).cast("double")))


def histogram(values: DataFrame, value: str, bins="auto", groups=(1, 2),
              count_name: str = "users", group: str = GROUP) -> DataFrame:
    """Counts per (group, bin) on equal-width bins shared by the groups.

    Edges span the pooled minimum to maximum; the last bin is closed.  With
    ``bins="auto"`` the width is ``min(max(FD, sqrt/2), Sturges)``: FD is
    ``2 * IQR * n^(-1/3)``, sqrt is ``range / sqrt(n)`` and Sturges is
    ``range / (log2 n + 1)``.  Every bin of every group appears, empty ones
    with count 0.
    """
    pooled = values.where(F.col(value).isNotNull() & F.col(group).isin(*groups))
    span = F.col("hi") - F.col("lo")
    if bins == "auto":
        # One exact pass gives the extremes, the quartiles and the count.
        stats = exact_quantiles(pooled, value, [0.0, 0.25, 0.75, 1.0]).select(
            F.col("q0").alias("lo"), F.col("q3").alias("hi"), "n",
            (F.col("q2") - F.col("q1")).alias("iqr"))
        n = F.col("n").cast("double")
        sturges = span / (F.log2(n) + 1.0)
        sqrt_rule = span / F.sqrt(n)
        fd = 2.0 * F.col("iqr") * F.pow(n, -1.0 / 3.0)
        width = F.least(F.greatest(fd, sqrt_rule / 2.0), sturges)
        k = F.when((width == 0) | (span == 0), F.lit(1)).otherwise(
            F.ceil(span / width).cast("int"))
    else:
        stats = pooled.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
        k = F.when(span == 0, F.lit(1)).otherwise(F.lit(int(bins)))
    # The edges are one row; each branch attaches them once as a column.
    edges = stats.select(F.struct("lo", "hi", k.alias("k")).alias("e")).scalar()
    lo, hi, kk = F.col("_e.lo"), F.col("_e.hi"), F.col("_e.k")
    raw_bin = F.floor((F.col(value) - lo) / (hi - lo) * kk).cast("int")
    binned = pooled.select(group, value, edges.alias("_e")).select(
        group, F.when(hi == lo, F.lit(0)).otherwise(F.least(raw_bin, kk - 1)).alias("bin"))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias(count_name))
    spark = values.sparkSession
    grid = spark.range(1, numPartitions=1).select(edges.alias("_e")).select(
        "_e", F.explode(F.array(*[F.lit(g) for g in groups])).alias(group)).select(
        "_e", group, F.explode(F.sequence(F.lit(0), kk - 1)).alias("bin"))
    width_col = (hi - lo) / kk
    return (grid.join(counts, [group, "bin"], "left")
            .select(F.col(group).cast("int").alias(group), F.col("bin").cast("int"),
                    (lo + F.col("bin") * width_col).alias("lower"),
                    (lo + (F.col("bin") + 1) * width_col).alias("upper"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def approx_quantiles(units: DataFrame, value: str, qs=None, accuracy: int = 10000,
                     group: str = GROUP) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch, one row per q."""
    qs = qs or [round(i / 10, 1) for i in range(1, 10)]
    sketch = (units.where(F.col(value).isNotNull()).groupBy(group)
              .agg(F.percentile_approx(value, qs, accuracy).alias("_v")))
    return sketch.select(group, F.posexplode("_v").alias("_i", "value")).select(
        group, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        "value")


def tests_long(units: DataFrame, value: str, a=1, b=2, by: list[str] | tuple = (),
               group: str = GROUP) -> DataFrame:
    """Welch and Mann-Whitney side by side: one row per (``by``, test).

    Columns: ``by``, test, n_a, n_b, statistic (t or z), df (NULL for the
    rank test), p_value.
    """
    by = list(by)
    welch = welch_test(units, value, a, b, group, by).select(
        *by, F.lit("welch").alias("test"), "n_a", "n_b", F.col("t").alias("statistic"),
        "df", "p_value")
    mw = mann_whitney_test(units, value, a, b, group, by).select(
        *by, F.lit("mann_whitney").alias("test"), "n_a", "n_b", F.col("z").alias("statistic"),
        F.lit(None).cast("double").alias("df"), "p_value")
    return welch.unionByName(mw)


def complete_tests(tests: DataFrame, units: DataFrame, by: list[str]) -> DataFrame:
    """Give every group of ``by`` seen in ``units`` both test rows, zero counts if empty."""
    seen = units.select(*by).distinct()
    kinds = seen.select(*by, F.explode(F.array(F.lit("welch"), F.lit("mann_whitney")))
                        .alias("test"))
    full = join_on_keys(kinds, tests, by + ["test"], how="left")
    return full.select(*by, "test",
                       F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                       F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
                       *[c for c in tests.columns if c not in set(by) | {"test", "n_a", "n_b"}])
