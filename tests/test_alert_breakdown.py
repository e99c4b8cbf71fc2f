"""Segments behind alerts, against SQL and on made-up alerts off the clock."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from feedlens.operators import alert_breakdown
from feedlens.plans import monitoring
from feedlens.sources.tables import FEED_ACTIONS
from tests.oracle import assert_same
from tests.rows import frame


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_breakdown_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(monitoring.alert_breakdown(spark, tables), monitoring.breakdown_sql(), tables)


def test_changes_add_up_to_the_same_total_in_every_dimension(spark, sf001):
    totals = defaultdict(lambda: defaultdict(float))
    for r in monitoring.alert_breakdown(spark, sf001).where("metric in ('views', 'likes')").collect():
        totals[r.metric, r.ts][r.dimension] += r.change
    assert totals
    for by_dimension in totals.values():
        assert len(by_dimension) == 5 and max(by_dimension.values()) - min(by_dimension.values()) < 1e-6


@pytest.mark.parametrize("broadcast", [0, 100])
def test_alert_between_quarter_hours(spark, monkeypatch, broadcast):
    monkeypatch.setattr(alert_breakdown, "BROADCAST_WINDOWS", broadcast)
    at = dt.datetime(2025, 3, 20, 10, 7)
    # Made-up events: three in the alert's quarter hour, one just before and one just after it.
    seconds = [0, 480, 899, -1, 900]
    events = [dict(user_id=i % 2, action="view", os="a", time=at + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    events += [dict(user_id=7, action="view", os="b", time=at - dt.timedelta(days=d, seconds=-60)) for d in (1, 7, 7)]
    events += [dict(user_id=7, action="like", os="b", time=at - dt.timedelta(days=8))]
    alerts = spark.createDataFrame([("views", at), ("users", at), ("ctr", at), ("views", at - dt.timedelta(days=2))],
                                   "metric string, ts timestamp_ntz")
    rows = alert_breakdown.explain_alerts(alerts, frame(spark, FEED_ACTIONS, events)).where("dimension = 'os'").collect()
    assert sorted((r.metric, r.segment, r.value, round(r.expected * 7, 9) if r.expected is not None else None) for r in rows) == [
        ("ctr", "a", 0.0, None), ("ctr", "b", None, 0.0), ("users", "a", 2.0, 0.0), ("users", "b", 0.0, 2.0),
        ("views", "a", 3.0, 0.0), ("views", "b", 0.0, 3.0)]
