"""Retention of new users against SQL and hand-made histories."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.operators.retention import cohort_retention
from feedlens.plans import reporting
from feedlens.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from tests.oracle import assert_same
from tests.rows import frame


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_retention_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(reporting.user_retention(spark, tables), reporting.retention_sql(), tables)


def test_made_up_users(spark):
    def at(day: int) -> dt.datetime:
        return dt.datetime(2025, 3, day, 23, 59)

    # Made-up users: 1 returns by message only and joins twice, 2 never returns, 3 only receives.
    feed = [dict(user_id=1, source="ads", action="View", time=at(1)), dict(user_id=1, source="organic", action="like", time=at(3)),
            dict(user_id=1, source="organic", action="like", time=at(3)), dict(user_id=2, source="ads", action="view", time=at(1)),
            dict(user_id=2, source="ads", action="view", time=at(5)), dict(user_id=4, source=None, action="view", time=at(4))]
    sent = [dict(user_id=1, receiver_id=3, time=at(2)), dict(user_id=9, receiver_id=2, time=at(2))]
    rows = cohort_retention(frame(spark, FEED_ACTIONS, feed), frame(spark, MESSAGE_ACTIONS, sent), "2025-03-05").collect()
    got = {(r.cohort_day.day, r.source): [] for r in rows}
    for r in sorted(rows, key=lambda r: r.day_offset):
        assert r.day_offset == len(got[r.cohort_day.day, r.source]) and r.retention == r.active_users / r.cohort_users
        got[r.cohort_day.day, r.source].append((r.active_users, r.cohort_users))
    assert got == {(1, "ads"): [(2, 2), (1, 2), (1, 2), (0, 2)], (3, "organic"): [(1, 1), (0, 1)], (4, None): [(1, 1)]}


def test_no_events(spark):
    assert cohort_retention(frame(spark, FEED_ACTIONS, []), frame(spark, MESSAGE_ACTIONS, []), "2025-03-05").collect() == []
