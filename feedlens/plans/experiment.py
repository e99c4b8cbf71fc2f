"""A/B experiment jobs: control group 1 against treatment group 2.

Every job starts from the same user-level sample (``ab_user_ctr``) over an
inclusive window of event days.  The defaults cover three weeks of the
sample tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.literals import literal_rows
from feedlens.operators import experiment as ex
from feedlens.operators.aa_splits import TRANSFORMS, false_alarms, random_split_tests
from feedlens.session import new_work_path
from feedlens.sources.store import write_and_read
from feedlens.sources.tables import read_feed

START_DAY = "2025-03-10"
END_DAY = "2025-03-30"
CONTROL, TREATMENT = 1, 2
REPLICATES = 2000
SEED = 20250310
ALPHA = 5.0
BUCKETS = 50
LEVEL = 0.05
SPLITS = 1000


def ab_user_ctr(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY,
                groups=(CONTROL, TREATMENT)) -> DataFrame:
    """Likes, views and CTR per experiment user over the window."""
    return ex.user_ctr(read_feed(spark, tables_dir), start_day, end_day, groups)


def ab_group_summary(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """Users, non-NULL CTRs, mean and median user CTR per group."""
    return ex.group_summary(ab_user_ctr(spark, tables_dir, **window), "ctr")


def ab_welch(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """Welch t-test of user CTR, control against treatment."""
    return ex.welch_test(ab_user_ctr(spark, tables_dir, **window), "ctr", CONTROL, TREATMENT)


def ab_mann_whitney(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """Mann-Whitney test of user CTR, control against treatment."""
    return ex.mann_whitney_test(ab_user_ctr(spark, tables_dir, **window), "ctr",
                                CONTROL, TREATMENT)


def ab_bootstrap(spark: SparkSession, tables_dir: str, replicates: int = REPLICATES,
                 seed: int = SEED, **window) -> DataFrame:
    """Poisson bootstrap of each group's pooled CTR."""
    return ex.poisson_bootstrap(ab_user_ctr(spark, tables_dir, **window), replicates=replicates,
                                seed=seed)


def ab_bootstrap_diff(spark: SparkSession, tables_dir: str, replicates: int = REPLICATES,
                      seed: int = SEED, **window) -> DataFrame:
    """Control minus treatment pooled CTR per bootstrap replicate."""
    return ex.bootstrap_difference(ab_bootstrap(spark, tables_dir, replicates, seed, **window),
                                   CONTROL, TREATMENT)


def ab_bootstrap_interval(spark: SparkSession, tables_dir: str, replicates: int = REPLICATES,
                          seed: int = SEED, **window) -> DataFrame:
    """Pooled CTRs, their difference, its 95 % interval and share of positive replicates."""
    units = ab_user_ctr(spark, tables_dir, **window)
    diffs = ex.bootstrap_difference(ex.poisson_bootstrap(units, replicates=replicates, seed=seed),
                                    CONTROL, TREATMENT)
    return ex.bootstrap_interval(units, diffs, CONTROL, TREATMENT)


def ab_smoothed_ctr(spark: SparkSession, tables_dir: str, alpha: float = ALPHA,
                    **window) -> DataFrame:
    """User CTR smoothed toward the group's mean user CTR."""
    return ex.smoothed_ctr(ab_user_ctr(spark, tables_dir, **window), alpha)


def ab_smoothed_tests(spark: SparkSession, tables_dir: str, alpha: float = ALPHA,
                      **window) -> DataFrame:
    """Welch and Mann-Whitney tests of smoothed user CTR."""
    return ex.tests_long(ab_smoothed_ctr(spark, tables_dir, alpha, **window), "smoothed_ctr",
                         CONTROL, TREATMENT)


def ab_bucket_ctr(spark: SparkSession, tables_dir: str, n_buckets: int = BUCKETS,
                  **window) -> DataFrame:
    """Pooled CTR per (group, hash bucket of users)."""
    return ex.bucket_ctr(ab_user_ctr(spark, tables_dir, **window), n_buckets)


def ab_bucket_summary(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """Buckets, non-NULL bucket CTRs, mean and median bucket CTR per group."""
    return ex.group_summary(ab_bucket_ctr(spark, tables_dir, **window), "bucket_ctr",
                            count_name="buckets")


def ab_bucket_welch(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """Welch t-test of bucket CTR."""
    return ex.welch_test(ab_bucket_ctr(spark, tables_dir, **window), "bucket_ctr",
                         CONTROL, TREATMENT)


def ab_bucket_mann_whitney(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """Mann-Whitney test of bucket CTR."""
    return ex.mann_whitney_test(ab_bucket_ctr(spark, tables_dir, **window), "bucket_ctr",
                                CONTROL, TREATMENT)


def ab_ctr_histogram(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """User CTR histogram on shared, automatically sized bins."""
    return ex.histogram(ab_user_ctr(spark, tables_dir, **window), "ctr", "auto",
                        (CONTROL, TREATMENT), "users")


def ab_bucket_histogram(spark: SparkSession, tables_dir: str, bins: int = 20,
                        **window) -> DataFrame:
    """Bucket CTR histogram on 20 shared bins."""
    return ex.histogram(ab_bucket_ctr(spark, tables_dir, **window), "bucket_ctr", bins,
                        (CONTROL, TREATMENT), "buckets")


def ab_sample_histograms(spark: SparkSession, tables_dir: str, bins: int = 50, replicates: int = REPLICATES,
                         seed: int = SEED, alpha: float = ALPHA, **window) -> DataFrame:
    """Histograms of the samples behind the tests: bootstrapped group CTR, its difference and smoothed user CTR."""
    work = new_work_path(spark, "sample-histograms")
    # Both are read several times: for the edges and for the counts.
    units = write_and_read(ab_user_ctr(spark, tables_dir, **window), f"{work}/units")
    reps = write_and_read(ex.poisson_bootstrap(units, replicates=replicates, seed=seed), f"{work}/replicates")
    groups = (CONTROL, TREATMENT)
    diffs = ex.bootstrap_difference(reps, *groups).withColumn(ex.GROUP, F.lit(0))
    parts = [("bootstrap", ex.histogram(reps, "ctr", bins, groups, "n")),
             ("difference", ex.histogram(diffs, "diff", "auto", (0,), "n")),
             ("smoothed", ex.histogram(ex.smoothed_ctr(units, alpha), "smoothed_ctr", "auto", groups, "n"))]
    series = F.when(F.col(ex.GROUP) == 0, "diff").otherwise(F.col(ex.GROUP).cast("string")).alias("series")
    rows = [part.select(F.lit(name).alias("sample"), series, "bin", "lower", "upper", "n") for name, part in parts]
    # Without values there are no edges.
    return rows[0].union(rows[1]).union(rows[2]).where(F.col("lower").isNotNull())


def ab_ctr_quantiles_approx(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """Approximate deciles of user CTR per group."""
    return ex.approx_quantiles(ab_user_ctr(spark, tables_dir, **window), "ctr")


def ab_tests_by_segment(spark: SparkSession, tables_dir: str, dimension: str = "os",
                        start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Welch and Mann-Whitney tests of user CTR within each value of a dimension."""
    if dimension not in ("os", "gender", "source", "age"):
        raise ValueError("dimension must be one of os, gender, source, age")
    segment = F.col(dimension).cast("string").alias("segment")
    units = ex.user_ctr(read_feed(spark, tables_dir), start_day, end_day, (CONTROL, TREATMENT),
                        extra_keys=[segment])
    tests = ex.tests_long(units, "ctr", CONTROL, TREATMENT, by=["segment"])
    return ex.complete_tests(tests, units, ["segment"]).select(
        "segment", "test", "n_a", "n_b", "statistic", "p_value")


def ab_bootstrap_by_segment(spark: SparkSession, tables_dir: str, dimension: str = "os",
                            replicates: int = REPLICATES, seed: int = SEED,
                            start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Bootstrap interval of control minus treatment pooled CTR within each
    value of one audience dimension.

    Follows up a treatment group whose user CTR looks like a mixture: a
    segment whose interval lies away from zero, or on the other side of it
    than the rest, points at where the two humps come from.
    """
    if dimension not in ("os", "gender", "source", "age"):
        raise ValueError("dimension must be one of os, gender, source, age")
    segment = F.col(dimension).cast("string").alias("segment")
    units = ex.user_ctr(read_feed(spark, tables_dir), start_day, end_day, (CONTROL, TREATMENT),
                        extra_keys=[segment])
    reps = ex.poisson_bootstrap(units, replicates=replicates, seed=seed, by=["segment"],
                                with_sample=True)
    diffs = ex.bootstrap_difference(reps, CONTROL, TREATMENT, by=["segment"])
    return ex.segment_intervals(diffs, ["segment"])


def ab_report(spark: SparkSession, tables_dir: str, level: float = LEVEL, alpha: float = ALPHA,
              n_buckets: int = BUCKETS, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Both tests on raw, smoothed and bucket CTR with a verdict at ``level``."""
    units = ex.user_ctr(read_feed(spark, tables_dir), start_day, end_day, (CONTROL, TREATMENT))
    stacked = (units.select(F.lit("ctr").alias("transform"), ex.GROUP, F.col("ctr").alias("value"))
               .unionByName(ex.smoothed_ctr(units, alpha).select(
                   F.lit("smoothed_ctr").alias("transform"), ex.GROUP,
                   F.col("smoothed_ctr").alias("value")))
               .unionByName(ex.bucket_ctr(units, n_buckets).select(
                   F.lit("bucket_ctr").alias("transform"), ex.GROUP,
                   F.col("bucket_ctr").alias("value"))))
    tests = ex.tests_long(stacked, "value", CONTROL, TREATMENT, by=["transform"])
    transforms = literal_rows(spark, [("ctr",), ("smoothed_ctr",), ("bucket_ctr",)],
                              [("transform", "string")])
    tests = ex.complete_tests(tests, transforms, ["transform"])
    return tests.select("transform", "test", "n_a", "n_b", "statistic", "p_value",
                        F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(level))
                        .alias("significant"))


def ab_aa_check(spark: SparkSession, tables_dir: str, splits: int = SPLITS, seed: int = SEED, level: float = LEVEL,
                alpha: float = ALPHA, n_buckets: int = BUCKETS, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """How often each test of the report finds a difference between random halves of the control group.

    A sound test does so in a share of about ``level`` of all splits.
    """
    units = ex.user_ctr(read_feed(spark, tables_dir), start_day, end_day, (CONTROL,))
    found = false_alarms(random_split_tests(units, splits, seed, alpha, n_buckets), level)
    rows = literal_rows(spark, [(name, test) for name in TRANSFORMS for test in ("welch", "mann_whitney")],
                        [("transform", "string"), ("test", "string")])
    return rows.join(found, ["transform", "test"], "left").fillna(0, ["splits", "false_alarms"])


# Reference SQL (DuckDB) -------------------------------------------------------
# DuckDB has no t distribution or erfc, so the reference p-values integrate
# the densities with Simpson's rule on SIMPSON_STEPS intervals:
#   t test:  I_x(a, 1/2) = 2 / B(a, 1/2) * integral_0^w 2 s sin(s^2)^(df-1) ds,
#            with a = df / 2, x = df / (df + t^2) and w^2 = pi / 2 - asin(sqrt(1 - x));
#   normal:  erfc(z / sqrt 2) = 2 * integral_{z}^{z+12} phi(s) ds.

SIMPSON_STEPS = 20000

USER_CTR_SQL = """
SELECT exp_group, user_id,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= {start} AND time < {end_next} AND exp_group IN ({a}, {b})
GROUP BY 1, 2
"""

# XXH64 (seed 0) of the id's 8-byte little-endian two's-complement encoding,
# in 128-bit unsigned arithmetic masked to 64 bits.
XXH64_BUCKET_SQL = """
WITH x0 AS (
  SELECT *, CAST((CAST(user_id AS HUGEINT) + CAST('18446744073709551616' AS HUGEINT))
                 % CAST('18446744073709551616' AS HUGEINT) AS UHUGEINT) AS _lane
  FROM ({units}) s),
x1 AS (SELECT *, {mul_lane_p2} AS _k1 FROM x0),
x2 AS (SELECT *, {mul_rot_k1_p1} AS _k FROM x1),
x3 AS (SELECT *, xor(CAST({p5_plus_8} AS UHUGEINT), _k) AS _h FROM x2),
x4 AS (SELECT *, (({mul_rot_h_p1}) + {p4}) & {mask} AS _h2 FROM x3),
x5 AS (SELECT *, xor(_h2, _h2 >> 33) AS _h3 FROM x4),
x6 AS (SELECT *, {mul_h3_p2} AS _h4 FROM x5),
x7 AS (SELECT *, xor(_h4, _h4 >> 29) AS _h5 FROM x6),
x8 AS (SELECT *, {mul_h5_p3} AS _h6 FROM x7)
SELECT exp_group, user_id, likes, views, ctr,
       CAST(CAST(xor(_h6, _h6 >> 32) AS UBIGINT) % {n_buckets} AS INTEGER) AS bucket
FROM x8
"""

BUCKET_CTR_SQL = """
SELECT exp_group, bucket, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS bucket_ctr
FROM ({bucketed}) b GROUP BY 1, 2
"""

GROUP_SUMMARY_SQL = """
SELECT exp_group, CAST(count(*) AS BIGINT) AS {count_name},
       CAST(count({value}) AS BIGINT) AS n_ctr, avg({value}) AS mean_ctr,
       median({value}) AS median_ctr
FROM ({units}) u GROUP BY 1
"""

SMOOTHED_CTR_SQL = """
WITH u AS ({units}), g AS (SELECT exp_group, avg(ctr) AS global_ctr FROM u GROUP BY 1)
SELECT u.exp_group, u.user_id, u.likes, u.views, g.global_ctr,
       (u.likes + {alpha} * g.global_ctr) / (u.views + {alpha}) AS smoothed_ctr
FROM u JOIN g ON u.exp_group = g.exp_group
"""

# Units for the tests: columns k (test key), grp (group) and v (value).
WELCH_SQL = """
WITH units AS ({units}),
s AS (
  SELECT k,
         count(v) FILTER (WHERE grp = {a}) AS n_a, count(v) FILTER (WHERE grp = {b}) AS n_b,
         avg(v) FILTER (WHERE grp = {a}) AS mean_a, avg(v) FILTER (WHERE grp = {b}) AS mean_b,
         var_samp(v) FILTER (WHERE grp = {a}) AS var_a,
         var_samp(v) FILTER (WHERE grp = {b}) AS var_b
  FROM units WHERE v IS NOT NULL AND grp IN ({a}, {b}) GROUP BY k),
w AS (
  SELECT *, var_a / n_a AS va, var_b / n_b AS vb,
         (n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0)) AS ok
  FROM s),
t AS (
  SELECT k, n_a, n_b, mean_a, mean_b,
         CASE WHEN ok THEN (mean_a - mean_b) / sqrt(va + vb) END AS t,
         CASE WHEN ok THEN (va + vb) * (va + vb)
                           / (va * va / (n_a - 1) + vb * vb / (n_b - 1)) END AS df
  FROM w),
grid AS (
  SELECT i, CASE WHEN i = 0 OR i = {m} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS wt
  FROM range(0, {m} + 1) r(i)),
q AS (SELECT k, df / 2 AS a, sqrt(pi() / 2 - asin(abs(t) / sqrt(df + t * t))) AS w FROM t WHERE t IS NOT NULL),
pv AS (
  SELECT q.k,
         least(1.0, 2.0 / exp(lgamma(q.a) + lgamma(0.5) - lgamma(q.a + 0.5)) * q.w / {m} / 3
           * sum(g.wt * 2 * g.i * q.w / {m}
                 * pow(greatest(1e-300, sin(pow(g.i * q.w / {m}, 2))), 2 * q.a - 1))) AS p_value
  FROM q, grid g GROUP BY q.k, q.a, q.w)
SELECT t.k, CAST(t.n_a AS BIGINT) AS n_a, CAST(t.n_b AS BIGINT) AS n_b, t.mean_a, t.mean_b,
       t.t, t.df, pv.p_value
FROM t LEFT JOIN pv ON t.k IS NOT DISTINCT FROM pv.k
"""

MANN_WHITNEY_SQL = """
WITH units AS ({units}),
u AS (SELECT * FROM units WHERE v IS NOT NULL AND grp IN ({a}, {b})),
r AS (
  SELECT k, grp, rank() OVER (PARTITION BY k ORDER BY v)
                 + (count(*) OVER (PARTITION BY k, v) - 1) / 2.0 AS mr
  FROM u),
ties AS (
  SELECT k, sum(c * c * c - c) AS tie
  FROM (SELECT k, v, CAST(count(*) AS DOUBLE) AS c FROM u GROUP BY k, v) x GROUP BY k),
s AS (
  SELECT k, count(*) FILTER (WHERE grp = {a}) AS n_a, count(*) FILTER (WHERE grp = {b}) AS n_b,
         coalesce(sum(mr) FILTER (WHERE grp = {a}), 0) AS ra
  FROM r GROUP BY k),
z0 AS (
  SELECT s.k, s.n_a, s.n_b, s.ra - s.n_a * (s.n_a + 1) / 2.0 AS u,
         CAST(s.n_a AS DOUBLE) * s.n_b / 12.0
           * (s.n_a + s.n_b + 1 - ties.tie / ((s.n_a + s.n_b) * (s.n_a + s.n_b - 1.0))) AS var
  FROM s JOIN ties ON s.k IS NOT DISTINCT FROM ties.k),
z AS (
  SELECT *, CASE WHEN n_a > 0 AND n_b > 0 AND var > 0
                 THEN (greatest(u, n_a * n_b - u) - n_a * n_b / 2.0 - 0.5) / sqrt(var) END AS z
  FROM z0),
grid AS (
  SELECT i, CASE WHEN i = 0 OR i = {m} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS wt
  FROM range(0, {m} + 1) r(i)),
pv AS (
  SELECT z.k, least(1.0, 2.0 * (12.0 / {m}) / 3
           * sum(g.wt * exp(-0.5 * pow(z.z + g.i * 12.0 / {m}, 2))) / sqrt(2 * pi())) AS p_value
  FROM z, grid g WHERE z.z IS NOT NULL GROUP BY z.k, z.z)
SELECT z.k, CAST(z.n_a AS BIGINT) AS n_a, CAST(z.n_b AS BIGINT) AS n_b, z.u, z.z, pv.p_value
FROM z LEFT JOIN pv ON z.k IS NOT DISTINCT FROM pv.k
"""

HISTOGRAM_SQL = """
WITH vals AS (SELECT exp_group AS grp, {value} AS v FROM ({units}) u
              WHERE {value} IS NOT NULL AND exp_group IN ({a}, {b})),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n,
              quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals),
kk AS (SELECT lo, hi, {k_expr} AS k FROM st),
cnt AS (
  SELECT grp, CASE WHEN hi = lo THEN 0
                   ELSE least(CAST(floor((v - lo) / (hi - lo) * k) AS INTEGER), k - 1) END AS bin,
         count(*) AS c
  FROM vals, kk GROUP BY 1, 2),
grid AS (
  SELECT g.grp, unnest(generate_series(0, kk.k - 1)) AS bin, kk.lo, kk.hi, kk.k
  FROM kk, (VALUES ({a}), ({b})) g(grp))
SELECT CAST(grid.grp AS INTEGER) AS exp_group, CAST(grid.bin AS INTEGER) AS bin,
       lo + grid.bin * ((hi - lo) / k) AS lower, lo + (grid.bin + 1) * ((hi - lo) / k) AS upper,
       CAST(coalesce(cnt.c, 0) AS BIGINT) AS {count_name}
FROM grid LEFT JOIN cnt ON grid.grp = cnt.grp AND grid.bin = cnt.bin
"""

AUTO_BINS_SQL = """CASE WHEN least(greatest(2 * iqr * pow(n, -1.0 / 3.0), (hi - lo) / sqrt(n) / 2),
                   (hi - lo) / (log2(n) + 1)) = 0 OR hi = lo THEN 1
     ELSE CAST(ceil((hi - lo) / least(greatest(2 * iqr * pow(n, -1.0 / 3.0), (hi - lo) / sqrt(n) / 2),
                   (hi - lo) / (log2(n) + 1))) AS INTEGER) END"""


def _xxh64_parts() -> dict[str, str]:
    mask = "CAST(18446744073709551615 AS UHUGEINT)"

    def mul(x: str, prime: int) -> str:
        return f"((CAST({x} AS UHUGEINT) * CAST({prime} AS UHUGEINT)) & {mask})"

    def rotl(x: str, r: int) -> str:
        return (f"((((CAST({x} AS UHUGEINT) << {r}) & {mask}) "
                f"| (CAST({x} AS UHUGEINT) >> {64 - r})))")

    from feedlens.functions import hashing as h
    p1, p2, p3, p4, p5 = (int(h.PRIME64_1), int(h.PRIME64_2), int(h.PRIME64_3),
                          int(h.PRIME64_4), int(h.PRIME64_5))
    return {"mask": mask, "p4": str(p4), "p5_plus_8": str(p5 + 8),
            "mul_lane_p2": mul("_lane", p2), "mul_rot_k1_p1": mul(rotl("_k1", 31), p1),
            "mul_rot_h_p1": mul(rotl("_h", 27), p1), "mul_h3_p2": mul("_h3", p2),
            "mul_h5_p3": mul("_h5", p3)}


def _window(start_day, end_day):
    from feedlens.plans.sqltext import day_bounds
    return day_bounds(start_day, end_day)


def user_ctr_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return USER_CTR_SQL.format(a=CONTROL, b=TREATMENT, **_window(start_day, end_day))


def bucketed_users_sql(n_buckets: int = BUCKETS, **window) -> str:
    return XXH64_BUCKET_SQL.format(units=user_ctr_sql(**window), n_buckets=n_buckets,
                                   **_xxh64_parts())


def bucket_ctr_sql(n_buckets: int = BUCKETS, **window) -> str:
    return BUCKET_CTR_SQL.format(bucketed=bucketed_users_sql(n_buckets, **window))


def group_summary_sql(**window) -> str:
    return GROUP_SUMMARY_SQL.format(units=user_ctr_sql(**window), value="ctr",
                                    count_name="users")


def bucket_summary_sql(**window) -> str:
    return GROUP_SUMMARY_SQL.format(units=bucket_ctr_sql(**window), value="bucket_ctr",
                                    count_name="buckets")


def smoothed_ctr_sql(alpha: float = ALPHA, **window) -> str:
    return SMOOTHED_CTR_SQL.format(units=user_ctr_sql(**window), alpha=alpha)


def welch_sql(units: str, keyed: bool = False) -> str:
    """Welch test over units SQL with columns (k, grp, v); ``k`` kept when keyed."""
    sql = WELCH_SQL.format(units=units, a=CONTROL, b=TREATMENT, m=SIMPSON_STEPS)
    return sql if keyed else f"SELECT * EXCLUDE (k) FROM ({sql}) w"


def mann_whitney_sql(units: str, keyed: bool = False) -> str:
    sql = MANN_WHITNEY_SQL.format(units=units, a=CONTROL, b=TREATMENT, m=SIMPSON_STEPS)
    return sql if keyed else f"SELECT * EXCLUDE (k) FROM ({sql}) w"


def _units(sql: str, value: str, key: str = "'all'") -> str:
    return f"SELECT {key} AS k, exp_group AS grp, {value} AS v FROM ({sql}) x"


def ab_welch_sql(**window) -> str:
    return welch_sql(_units(user_ctr_sql(**window), "ctr"))


def ab_mann_whitney_sql(**window) -> str:
    return mann_whitney_sql(_units(user_ctr_sql(**window), "ctr"))


def bucket_welch_sql(**window) -> str:
    return welch_sql(_units(bucket_ctr_sql(**window), "bucket_ctr"))


def bucket_mann_whitney_sql(**window) -> str:
    return mann_whitney_sql(_units(bucket_ctr_sql(**window), "bucket_ctr"))


def _tests_long_sql(units: str) -> str:
    w = welch_sql(units, keyed=True)
    m = mann_whitney_sql(units, keyed=True)
    return (f"SELECT k, 'welch' AS test, n_a, n_b, t AS statistic, df, p_value FROM ({w}) w "
            f"UNION ALL SELECT k, 'mann_whitney', n_a, n_b, z, CAST(NULL AS DOUBLE), p_value "
            f"FROM ({m}) m")


def smoothed_tests_sql(alpha: float = ALPHA, **window) -> str:
    units = _units(smoothed_ctr_sql(alpha, **window), "smoothed_ctr")
    return f"SELECT * EXCLUDE (k) FROM ({_tests_long_sql(units)}) t"


def histogram_sql(units: str, value: str, count_name: str, bins="auto") -> str:
    k_expr = AUTO_BINS_SQL if bins == "auto" else f"CASE WHEN hi = lo THEN 1 ELSE {int(bins)} END"
    return HISTOGRAM_SQL.format(units=units, value=value, a=CONTROL, b=TREATMENT,
                                k_expr=k_expr, count_name=count_name)


def ctr_histogram_sql(**window) -> str:
    return histogram_sql(user_ctr_sql(**window), "ctr", "users")


def bucket_histogram_sql(bins: int = 20, **window) -> str:
    return histogram_sql(bucket_ctr_sql(**window), "bucket_ctr", "buckets", bins)


def tests_by_segment_sql(dimension: str = "os", start_day=START_DAY, end_day=END_DAY) -> str:
    b = _window(start_day, end_day)
    units = f"""
      SELECT CAST({dimension} AS VARCHAR) AS k, exp_group AS grp,
             CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
               / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS v
      FROM feed_actions
      WHERE time >= {b['start']} AND time < {b['end_next']} AND exp_group IN ({CONTROL}, {TREATMENT})
      GROUP BY 1, 2, user_id"""
    tests = _tests_long_sql(units)
    return f"""
      WITH seen AS (SELECT DISTINCT k FROM ({units}) u),
      kinds AS (SELECT k, test FROM seen, (VALUES ('welch'), ('mann_whitney')) t(test)),
      t AS ({tests})
      SELECT kinds.k AS segment, kinds.test, CAST(coalesce(t.n_a, 0) AS BIGINT) AS n_a,
             CAST(coalesce(t.n_b, 0) AS BIGINT) AS n_b, t.statistic, t.p_value
      FROM kinds LEFT JOIN t ON kinds.k IS NOT DISTINCT FROM t.k AND kinds.test = t.test"""


def tests_by_dimension_sql(dimension: str, start_day=START_DAY, end_day=END_DAY) -> str:
    """The tests by segment of one dimension, named in a column."""
    return (f"SELECT '{dimension}' AS dimension, segment, test, n_a, n_b, statistic, p_value "
            f"FROM ({tests_by_segment_sql(dimension, start_day, end_day)}) s")


def report_sql(level: float = LEVEL, alpha: float = ALPHA, n_buckets: int = BUCKETS,
               start_day=START_DAY, end_day=END_DAY) -> str:
    window = {"start_day": start_day, "end_day": end_day}
    units = " UNION ALL ".join([
        _units(user_ctr_sql(**window), "ctr", "'ctr'"),
        _units(smoothed_ctr_sql(alpha, **window), "smoothed_ctr", "'smoothed_ctr'"),
        _units(bucket_ctr_sql(n_buckets, **window), "bucket_ctr", "'bucket_ctr'")])
    return (f"SELECT k AS transform, test, n_a, n_b, statistic, p_value, "
            f"CASE WHEN p_value IS NULL THEN NULL ELSE p_value < {level} END AS significant "
            f"FROM ({_tests_long_sql(units)}) t")
