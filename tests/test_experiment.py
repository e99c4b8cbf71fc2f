"""Experiment analysis: reference SQL, hand goldens, brute force and properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiment as ex
from feedlens.operators.ranks import distinct_values_below, exact_quantiles
from feedlens.plans import experiment as plans
from tests.oracle import assert_same

SQL_CASES = [
    ("ab_user_ctr", plans.user_ctr_sql),
    ("ab_group_summary", plans.group_summary_sql),
    ("ab_welch", plans.ab_welch_sql),
    ("ab_mann_whitney", plans.ab_mann_whitney_sql),
    ("ab_smoothed_ctr", plans.smoothed_ctr_sql),
    ("ab_smoothed_tests", plans.smoothed_tests_sql),
    ("ab_bucket_ctr", plans.bucket_ctr_sql),
    ("ab_bucket_summary", plans.bucket_summary_sql),
    ("ab_bucket_welch", plans.bucket_welch_sql),
    ("ab_bucket_mann_whitney", plans.bucket_mann_whitney_sql),
    ("ab_ctr_histogram", plans.ctr_histogram_sql),
    ("ab_bucket_histogram", plans.bucket_histogram_sql),
    ("ab_tests_by_segment", plans.tests_by_segment_sql),
    ("ab_report", plans.report_sql),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_experiment_queries_match_sql(spark, sf001, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), sql(), sf001, rel_tol=1e-7)


@pytest.mark.parametrize("name,sql", [SQL_CASES[i] for i in (0, 2, 3, 12, 13)],
                         ids=[SQL_CASES[i][0] for i in (0, 2, 3, 12, 13)])
def test_experiment_queries_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(plans, name)(spark, odd_dir), sql(), odd_dir, rel_tol=1e-7)


def _two_samples(spark, a, b, extra=()):
    rows = [(1, float(x)) for x in a] + [(2, float(x)) for x in b] + list(extra)
    return spark.createDataFrame(rows, "exp_group int, v double")


A = [0.1, 0.2, 0.2, 0.4, 0.5]
B = [0.2, 0.3, 0.5, 0.6, 0.7, 0.9]


def test_welch_golden_and_swap(spark):
    r = ex.welch_test(_two_samples(spark, A, B), "v").collect()[0]
    assert r.t == pytest.approx(-1.971534, abs=1e-6)
    assert r.df == pytest.approx(8.524241, abs=1e-6)
    assert r.p_value == pytest.approx(0.081930, abs=1e-6)
    s = ex.welch_test(_two_samples(spark, A, B), "v", a=2, b=1).collect()[0]
    assert s.t == pytest.approx(-r.t) and s.df == pytest.approx(r.df)
    assert s.p_value == pytest.approx(r.p_value)


def test_welch_null_rules(spark):
    one = ex.welch_test(_two_samples(spark, [0.5], B), "v").collect()[0]
    assert one.t is None and one.df is None and one.p_value is None
    flat = ex.welch_test(_two_samples(spark, [0.3, 0.3], [0.4, 0.4]), "v").collect()[0]
    assert flat.t is None and flat.p_value is None


def test_t_tail_matches_known_quantile(spark):
    df = spark.createDataFrame([(2.228138852, 10.0)], "t double, df double")
    from feedlens.functions.stats import normal_two_sided_p, t_two_sided_p
    r = df.select(t_two_sided_p(F.col("t"), F.col("df")).alias("p"),
                  normal_two_sided_p(F.lit(1.959963985)).alias("z")).collect()[0]
    assert r.p == pytest.approx(0.05, abs=1e-8)
    assert r.z == pytest.approx(0.05, abs=1e-8)


def test_mann_whitney_golden(spark):
    r = ex.mann_whitney_test(_two_samples(spark, A, B, extra=[(1, None), (3, 0.1)]),
                             "v").collect()[0]
    assert (r.n_a, r.n_b) == (5, 6)
    assert r.u == pytest.approx(5.5)
    assert r.z == pytest.approx(1.662164, abs=1e-6)
    assert r.p_value == pytest.approx(0.096480, abs=1e-6)


def _brute_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)


def test_mann_whitney_ranges_are_exact(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 40, 700) / 7.0
    b = rng.integers(0, 45, 650) / 7.0
    df = _two_samples(spark, a, b).repartition(5)
    r = ex.mann_whitney_test(df, "v", n_ranges=6).collect()[0]
    assert r.u == pytest.approx(_brute_u(a, b))
    swapped = ex.mann_whitney_test(df, "v", a=2, b=1, n_ranges=3).collect()[0]
    assert r.u + swapped.u == pytest.approx(len(a) * len(b))
    assert r.z == pytest.approx(swapped.z) and r.p_value == pytest.approx(swapped.p_value)


def test_mann_whitney_all_tied_is_null(spark):
    r = ex.mann_whitney_test(_two_samples(spark, [0.5] * 3, [0.5] * 4), "v").collect()[0]
    assert r.u == pytest.approx(6.0) and r.z is None and r.p_value is None


def test_distinct_values_below_by_groups(spark):
    rows = [("x", float(v)) for v in [3, 1, 2, 2, 5]] + [(None, float(v)) for v in [1, 1, 9]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): (r.c, r.c_below)
           for r in distinct_values_below(df, "v", ["g"], n_ranges=2).collect()}
    assert got == {("x", 1.0): (1, 0), ("x", 2.0): (2, 1), ("x", 3.0): (1, 3),
                   ("x", 5.0): (1, 4), (None, 1.0): (2, 0), (None, 9.0): (1, 2)}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 0.2, 999), 3)
    df = spark.createDataFrame([(1, float(v)) for v in vals] + [(2, 1.0), (2, 3.0)],
                               "exp_group int, v double")
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    out = {r.exp_group: r for r in exact_quantiles(df, "v", qs, by=["exp_group"],
                                                   n_ranges=8).collect()}
    for i, q in enumerate(qs):
        assert out[1][f"q{i}"] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)
    assert out[2]["q2"] == pytest.approx(2.0)


def _users(spark, n, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for g in (1, 2):
        views = rng.integers(0, 60, n)
        likes = rng.binomial(views, 0.2 if g == 1 else 0.25)
        rows += [(g, int(1000 * g + i), int(lk), int(v)) for i, (lk, v) in
                 enumerate(zip(likes, views))]
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint")


def _pooled(units, g):
    rows = [(r.likes, r.views) for r in units.where(F.col("exp_group") == g).collect()]
    likes = np.array([x for x, _ in rows], float)
    views = np.array([y for _, y in rows], float)
    r = likes.sum() / views.sum()
    se = math.sqrt(((likes - r * views) ** 2).sum()) / views.sum()
    return r, se


def test_poisson_weights_have_poisson_moments(spark):
    df = spark.range(200000).select(ex.poisson_weight(5, F.col("id")).alias("w"))
    m = df.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).collect()[0]
    assert m.m == pytest.approx(1.0, abs=0.01) and m.v == pytest.approx(1.0, abs=0.02)


def test_bootstrap_distribution_and_determinism(spark):
    units = _users(spark, 300)
    reps = ex.poisson_bootstrap(units, replicates=2000, seed=11)
    stats = {r.exp_group: r for r in reps.groupBy("exp_group").agg(
        F.avg("ctr").alias("m"), F.stddev_samp("ctr").alias("sd"),
        F.count(F.lit(1)).alias("n")).collect()}
    for g in (1, 2):
        r, se = _pooled(units, g)
        assert stats[g].n == 2000
        assert abs(stats[g].m - r) <= 4 * stats[g].sd / math.sqrt(2000)
        assert abs(stats[g].sd - se) <= 0.15 * se
    again = ex.poisson_bootstrap(units.repartition(7).orderBy(F.rand(3)), replicates=2000,
                                 seed=11, partitions=3)
    left = sorted(tuple(r) for r in reps.collect())
    right = sorted(tuple(r) for r in again.collect())
    assert left == right


def test_bootstrap_interval_contract(spark):
    units = _users(spark, 300, seed=4)
    diffs = ex.bootstrap_difference(ex.poisson_bootstrap(units, replicates=2000, seed=2))
    out = ex.bootstrap_interval(units, diffs).collect()[0]
    ra, sa = _pooled(units, 1)
    rb, sb = _pooled(units, 2)
    se = math.sqrt(sa ** 2 + sb ** 2)
    assert out.diff == pytest.approx(ra - rb)
    assert abs(out.lower - (out.diff - 1.96 * se)) <= 0.25 * se
    assert abs(out.upper - (out.diff + 1.96 * se)) <= 0.25 * se
    phi = 0.5 * math.erfc(-(out.diff / se) / math.sqrt(2))
    assert abs(out.share_positive - phi) <= 0.05


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None
                                         and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15))


def test_segment_bootstrap_equals_each_segment_on_its_own(spark):
    base = _users(spark, 120, seed=6)
    seg = F.when(F.col("user_id") % 3 == 0, F.lit("Android")).when(
        F.col("user_id") % 3 == 1, F.lit("iOS"))
    units = base.select(seg.alias("segment"), "*")
    # Odd rows: user 1 also appears under a second segment, and one segment
    # has users of the treatment group only.
    extra = spark.createDataFrame(
        [("Android", 1, 1, 2, 9), ("web", 2, 500, 0, 4), ("web", 2, 501, 3, 3)],
        "segment string, exp_group int, user_id bigint, likes bigint, views bigint")
    units = units.unionByName(extra)
    by = ["segment"]
    reps = ex.poisson_bootstrap(units, replicates=300, seed=8, by=by, with_sample=True)
    diffs = ex.bootstrap_difference(reps, by=by)
    got = {r.segment: r for r in ex.segment_intervals(diffs, by).collect()}
    assert set(got) == {"Android", "iOS", "web", None}
    for name, row in got.items():
        alone = units.where(F.col("segment").eqNullSafe(F.lit(name)))
        d = ex.bootstrap_difference(ex.poisson_bootstrap(alone, replicates=300, seed=8))
        want = ex.bootstrap_interval(alone, d).collect()[0]
        for col in ("ctr_a", "ctr_b", "diff", "lower", "upper", "share_positive"):
            assert _close(row[col], want[col]), (name, col, row[col], want[col])
    assert got["web"].ctr_a is None and got["web"].lower is None


def test_segment_bootstrap_covers_every_segment(spark, sf0001):
    out = plans.ab_bootstrap_by_segment(spark, sf0001, replicates=200)
    assert out.columns == ["segment", "ctr_a", "ctr_b", "diff", "lower", "upper",
                           "share_positive"]
    feed = spark.read.parquet(f"{sf0001}/feed_actions.parquet")
    window = feed.where(F.to_date("time").between("2025-03-10", "2025-03-30")
                        & F.col("exp_group").isin(1, 2))
    want = {r[0] for r in window.select(F.col("os").cast("string")).distinct().collect()}
    rows = out.collect()
    assert {r.segment for r in rows} == want
    for r in rows:
        if r.lower is not None:
            assert r.lower <= r.upper


def test_histogram_fixed_bins_match_numpy(spark):
    rng = np.random.default_rng(9)
    a, b = rng.random(300), rng.random(200) * 1.3
    df = _two_samples(spark, a, b)
    out = ex.histogram(df, "v", 20, count_name="n").orderBy("exp_group", "bin").collect()
    edges = np.linspace(min(a.min(), b.min()), max(a.max(), b.max()), 21)
    assert [r.n for r in out if r.exp_group == 1] == list(np.histogram(a, edges)[0])
    assert [r.n for r in out if r.exp_group == 2] == list(np.histogram(b, edges)[0])


def test_histogram_auto_bins_match_numpy_rule(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(0.3, 0.1, 400), rng.normal(0.35, 0.12, 350)
    out = ex.histogram(_two_samples(spark, a, b), "v", "auto").collect()
    pooled = np.concatenate([a, b])
    span = pooled.max() - pooled.min()
    n = len(pooled)
    iqr = np.subtract(*np.percentile(pooled, [75, 25]))
    width = min(max(2 * iqr * n ** (-1 / 3), span / math.sqrt(n) / 2), span / (math.log2(n) + 1))
    k = math.ceil(span / width)
    assert len(out) == 2 * k
    assert sum(r.users for r in out) == n


def test_constant_values_give_one_bin(spark):
    out = ex.histogram(_two_samples(spark, [0.5, 0.5], [0.5]), "v", "auto").collect()
    assert sorted((r.exp_group, r.bin, r.users) for r in out) == [(1, 0, 2), (2, 0, 1)]


def test_approx_quantiles_rank_property(spark, sf001):
    units = plans.ab_user_ctr(spark, sf001)
    values = {}
    for r in units.where(F.col("ctr").isNotNull()).collect():
        values.setdefault(r.exp_group, []).append(r.ctr)
    out = plans.ab_ctr_quantiles_approx(spark, sf001).collect()
    assert len(out) == 9 * len(values)
    for r in out:
        vals = sorted(values[r.exp_group])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, "value must be one of the group's values"
        target = math.ceil(r.q * n)
        assert min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9


def test_smoothed_zero_view_user(spark):
    units = spark.createDataFrame([(1, 1, 2, 0), (1, 2, 1, 4)],
                                  "exp_group int, user_id bigint, likes bigint, views bigint")
    units = units.withColumn("ctr", F.try_divide("likes", "views").cast("double"))
    rows = {r.user_id: r for r in ex.smoothed_ctr(units, 5.0).collect()}
    assert rows[1].global_ctr == pytest.approx(0.25)
    assert rows[1].smoothed_ctr == pytest.approx(2 / 5 + 0.25)


def test_sample_histograms(spark, sf001, odd_dir):
    rows = plans.ab_sample_histograms(spark, sf001, replicates=300)
    smoothed = rows.where("sample = 'smoothed'").select(
        F.col("series").cast("int").alias("exp_group"), "bin", "lower", "upper", "n")
    assert_same(smoothed, plans.histogram_sql(plans.smoothed_ctr_sql(), "smoothed_ctr", "n"), sf001)
    for sample, series, bins in (("bootstrap", ["1", "2"], 50), ("difference", ["diff"], None)):
        found = rows.where(F.col("sample") == sample).collect()
        assert sorted({r.series for r in found}) == series
        for name in series:
            of = sorted((r for r in found if r.series == name), key=lambda r: r.bin)
            assert [r.bin for r in of] == list(range(bins or len(of))) and sum(r.n for r in of) == 300
    assert plans.ab_sample_histograms(spark, odd_dir, replicates=5, start_day="1999-01-01", end_day="1999-01-02").count() == 0
