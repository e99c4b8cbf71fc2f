"""Checks of an experiment's split, its viewed posts and its spillover, against SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.plans import experiment_checks as checks
from feedlens.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from tests.oracle import assert_same
from tests.rows import frame

T = dt.datetime(2025, 3, 12)
ROW = dict(user_id=1, post_id=1, action="view", time=T, source="ads", exp_group=1, received_at=T)


@pytest.mark.parametrize("job, sql", [(checks.ab_assignment_check, checks.assignment_sql),
                                      (checks.ab_post_exposure, checks.post_exposure_sql),
                                      (checks.ab_spillover_check, checks.spillover_sql)])
def test_jobs_match_sql(spark, sf0001, odd_dir, job, sql):
    for folder in (sf0001, odd_dir):
        assert_same(job(spark, folder), sql(), folder, rel_tol=1e-6)


def test_an_uneven_split(spark, tmp_path):
    rows = [ROW | {"user_id": i, "exp_group": 1 if i < 51 else 2} for i in range(100)] + [ROW | {"user_id": 0, "exp_group": 2}]
    frame(spark, FEED_ACTIONS, rows * 2).write.parquet(f"{tmp_path}/feed_actions.parquet")
    got = {(r.dimension, r.segment): r for r in checks.ab_assignment_check(spark, str(tmp_path)).collect()}
    assert set(got) == {("all", "all"), ("source", "ads"), ("os", None), ("gender", None), ("age", None)}
    whole = got["all", "all"]
    assert (whole.users_a, whole.users_b, whole.users_both) == (51, 50, 1)
    assert whole.statistic == pytest.approx(1 / 101) and whole.p_value == pytest.approx(0.920739, abs=1e-6)


def test_one_view_has_no_pair(spark, tmp_path):
    first = ROW | {"time": T - dt.timedelta(days=30), "action": "like", "exp_group": 4}
    frame(spark, FEED_ACTIONS, [ROW, first]).write.parquet(f"{tmp_path}/feed_actions.parquet")
    assert [tuple(r) for r in checks.ab_post_exposure(spark, str(tmp_path)).collect()] == [(1, 1, 1, None, 0.0, 720.0)]


def test_spillover_of_a_perfect_line_and_of_equal_exposures(spark, tmp_path):
    # Users 1 to 3 know none, one of two and both of the treated users 8 and 9; like rates rise with that.
    likes = {1: 1, 2: 2, 3: 3}
    feed = [ROW | {"user_id": u} for u in likes for _ in range(4)]
    feed += [ROW | {"user_id": u, "action": "like"} for u, n in likes.items() for _ in range(n)]
    feed += [ROW | {"user_id": u, "exp_group": 2} for u in (8, 9)] + [ROW | {"user_id": u, "exp_group": 0} for u in (6, 7)]
    pairs = [(1, 6), (7, 1), (2, 6), (2, 8), (8, 2), (3, 8), (3, 9), (3, 3), (3, 55), (3, None)]
    frame(spark, FEED_ACTIONS, feed).write.parquet(f"{tmp_path}/feed_actions.parquet")
    frame(spark, MESSAGE_ACTIONS, [dict(user_id=a, receiver_id=b, time=T, received_at=T) for a, b in pairs]
          ).write.parquet(f"{tmp_path}/message_actions.parquet")
    got = {r.exp_group: tuple(r)[1:] for r in checks.ab_spillover_check(spark, str(tmp_path)).collect()}
    assert got[1] == (3, pytest.approx(0.5), pytest.approx(0.5), 0.0, None)
    assert got[2] == (2, 0.0, None, None, None)
