"""Subgroups of users: the two-rate mixture, and tests corrected for their number."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators.mixture import fit_like_rates
from feedlens.plans import subgroups
from feedlens.plans.experiment import ab_user_ctr
from feedlens.sources.tables import FEED_ACTIONS, read_feed
from tests.oracle import assert_same
from tests.rows import frame


def log_likelihood(likes, views, low, high, share) -> float:
    def part(rate, weight):
        return math.log(weight) + likes * math.log(rate) - views * rate
    return float(np.logaddexp(part(low, 1 - share), part(high, share)).sum())


def brute_force(likes: np.ndarray, views: np.ndarray) -> tuple[float, float, float]:
    """Greatest likelihood by search on ever finer grids."""
    rate = likes.sum() / views.sum()
    centre, width = (math.log(rate) - 0.7, math.log(rate) + 0.7, 0.0), (1.5, 1.5, 3.0)
    def value(point):
        low, high = math.exp(point[0]), math.exp(point[1])
        return log_likelihood(likes, views, low, high, 1 / (1 + math.exp(-point[2])))
    for _ in range(90):
        steps = [np.linspace(c - w, c + w, 5) for c, w in zip(centre, width)]
        best = max(((a, b, c) for a in steps[0] for b in steps[1] for c in steps[2]), key=value)
        width = tuple(w * (0.75 if best == centre else 0.9) for w in width)
        centre = best
    low, high, share = math.exp(centre[0]), math.exp(centre[1]), 1 / (1 + math.exp(-centre[2]))
    return (low, high, share) if low <= high else (high, low, 1 - share)


@pytest.mark.parametrize("rates, share", [((0.1, 0.4), 0.5), ((0.15, 0.3), 0.2)])
def test_rates_match_a_search_of_the_likelihood(spark, rates, share):
    rng = np.random.default_rng(5)
    views = rng.integers(1, 60, 2000)
    likes = rng.poisson(views * np.where(rng.random(2000) < share, rates[1], rates[0]))
    units = spark.createDataFrame([(int(a), int(b)) for a, b in zip(likes, views)] + [(3, 0)], "likes long, views long")
    fitted = fit_like_rates(units)
    low, high, high_share = brute_force(likes, views)
    assert fitted.log_likelihood >= log_likelihood(likes, views, low, high, high_share) - 1e-3
    assert (fitted.low_rate, fitted.high_rate, fitted.high_share) == pytest.approx((low, high, high_share), abs=0.01)


def test_rates_of_odd_groups(spark):
    schema = "likes long, views long"
    assert fit_like_rates(spark.createDataFrame([(1, 0)], schema)) is None
    for rows in ([(0, 5)] * 3, [(2, 4)], [(5, 10), (10, 20)]):
        fitted = fit_like_rates(spark.createDataFrame(rows, schema))
        assert 0 <= fitted.low_rate <= fitted.high_rate and 0 <= fitted.high_share <= 1


def test_treatment_subgroups_and_what_they_store(spark, sf001, tmp_path):
    rows = subgroups.ab_treatment_subgroups(spark, sf001, str(tmp_path / "out")).collect()
    users = spark.read.parquet(str(tmp_path / "out" / "users"))
    rates = spark.read.parquet(str(tmp_path / "out" / "rates")).collect()
    expected = ab_user_ctr(spark, sf001, groups=(2,)).where("views > 0")
    assert users.count() == expected.join(users, ["user_id", "likes", "views"]).count() == expected.count()
    p_high = {r.user_id: r.p_high for r in users.collect()}
    counts = [(r.likes, r.views) for r in users.collect()]
    low, high, share = brute_force(*np.array(counts, dtype=float).T)
    assert (rates[0].low_rate, rates[0].high_rate, rates[0].high_share) == pytest.approx((low, high, share), abs=0.01)
    assert sum(p_high.values()) / len(p_high) == pytest.approx(share, abs=0.01)
    feed = read_feed(spark, sf001).where("exp_group = 2 and time >= '2025-03-10' and time < '2025-03-31'")
    segments: dict[tuple, set] = {}
    for r in feed.select("user_id", "os", "gender", "source", F.col("age").cast("string")).distinct().collect():
        for dimension in subgroups.DIMENSIONS:
            if r.user_id in p_high:
                segments.setdefault((dimension, r[dimension]), set()).add(r.user_id)
    assert {(r.dimension, r.segment): r.users for r in rows} == {key: len(ids) for key, ids in segments.items()}
    for r in rows:
        ids = segments[r.dimension, r.segment]
        assert r.high_share == pytest.approx(sum(p_high[i] for i in ids) / len(ids), abs=1e-9)


def test_treatment_subgroups_without_rows(spark, tmp_path):
    folder = str(tmp_path)
    t = dt.datetime(2025, 3, 12)
    row = dict(user_id=1, post_id=1, action="like", time=t, gender=None, age=1, os=None, source="ads", exp_group=2, received_at=t)
    frame(spark, FEED_ACTIONS, [row]).write.parquet(f"{folder}/feed_actions.parquet")
    assert subgroups.ab_treatment_subgroups(spark, folder, f"{folder}/out").collect() == []


def test_holm_correction_with_ties_and_nulls(spark):
    rows = [("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None), ("e", 0.03), ("f", 0.9)]
    got = {r.k: r.p_adjusted for r in subgroups.holm_adjusted(spark.createDataFrame(rows, "k string, p_value double")).collect()}
    # Five tests: 5 * 0.01, 4 * 0.03 for both ties, then 2 * 0.04 raised to 0.12, then 0.9.
    assert got == {"a": pytest.approx(0.05), "c": pytest.approx(0.12), "e": pytest.approx(0.12),
                   "b": pytest.approx(0.12), "f": pytest.approx(0.9), "d": None}


def test_subgroup_study_matches_sql(spark, sf0001):
    assert_same(subgroups.ab_subgroup_study(spark, sf0001), subgroups.subgroup_study_sql(), sf0001, rel_tol=1e-6)
