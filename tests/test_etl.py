"""Daily ETL: extracts, rollup and history check against reference SQL,
plus the hand-sized case where the one-sided joins lose data on purpose."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import etl
from feedlens.plans import etl as etl_plans
from feedlens.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, SEGMENT_DAILY
from tests.oracle import assert_same
from tests.rows import frame


def test_daily_feed_matches_sql(spark, sf001):
    assert_same(etl_plans.etl_feed(spark, sf001), etl_plans.daily_feed_sql(), sf001)


def test_daily_messages_matches_sql(spark, sf001):
    assert_same(etl_plans.etl_messages(spark, sf001), etl_plans.daily_messages_sql(), sf001)


def test_user_activity_matches_sql(spark, sf001):
    assert_same(etl_plans.etl_user_activity(spark, sf001), etl_plans.user_activity_sql(), sf001)


def test_segment_rollup_matches_sql(spark, sf001):
    assert_same(etl_plans.etl_segment_rollup(spark, sf001), etl_plans.segment_rollup_sql(), sf001)


def test_segment_rollup_on_odd_rows(spark, odd_dir):
    assert_same(etl_plans.etl_segment_rollup(spark, odd_dir, "2025-03-20", "2025-03-24"),
                etl_plans.segment_rollup_sql("2025-03-20", "2025-03-24"), odd_dir)


def test_segment_history_matches_sql(spark, sf001):
    assert_same(etl_plans.segment_history_check(spark, sf001), etl_plans.segment_history_sql(),
                sf001)


def _feed(spark, rows):
    return frame(spark, FEED_ACTIONS, rows)


def _messages(spark, rows):
    return frame(spark, MESSAGE_ACTIONS, rows)


def test_join_losses_small_case(spark):
    t = dt.datetime(2025, 3, 5, 10, 0)
    base = dict(post_id=1, gender="male", age=30, os="iOS", source="ads", exp_group=1,
                received_at=t)
    feed = _feed(spark, [
        dict(base, user_id=1, action="view", time=t),
        dict(base, user_id=1, action="view", time=t),
        dict(base, user_id=1, action="like", time=t),
        dict(base, user_id=2, action="view", time=t),
        dict(base, user_id=3, action="view", time=t),
        dict(base, user_id=3, action="LIKE", time=t),
    ])
    msgs = _messages(spark, [
        dict(user_id=s, receiver_id=r, time=t, received_at=t)
        for s, r in [(1, 2), (1, 2), (1, 3), (2, 1), (4, 1)]])
    out = etl.daily_segments(feed, msgs, "2025-03-05", "2025-03-05").collect()
    assert len(out) == 1
    row = out[0].asDict()
    assert (row["views"], row["likes"]) == (4, 1)
    assert (row["messages_sent"], row["users_sent"]) == (4, 3)
    assert (row["messages_received"], row["users_received"]) == (4, 3)


def test_null_dimension_is_its_own_segment(spark):
    t = dt.datetime(2025, 3, 5, 10, 0)
    feed = _feed(spark, [
        dict(user_id=1, post_id=1, action="view", time=t, gender=None, age=None, os=None,
             source="ads", exp_group=1, received_at=t),
        dict(user_id=1, post_id=1, action="view", time=t, gender="male", age=None, os="iOS",
             source="ads", exp_group=1, received_at=t),
    ])
    msgs = _messages(spark, [dict(user_id=1, receiver_id=None, time=t, received_at=t)])
    out = sorted(etl.daily_segments(feed, msgs, "2025-03-05", "2025-03-05").collect(),
                 key=lambda r: (r.gender is None, r.gender or ""))
    assert [r.gender for r in out] == ["male", None]
    assert all(r.messages_sent == 0 for r in out)


def test_stale_days_matches_sql(spark, sf001):
    assert_same(etl_plans.segment_stale_days(spark, sf001), etl_plans.segment_stale_sql(), sf001)


def test_stale_days_range_on_odd_rows(spark, odd_dir):
    assert_same(etl_plans.segment_stale_days(spark, odd_dir, "2025-03-01", "2025-03-06"),
                etl_plans.segment_stale_sql("2025-03-01", "2025-03-06"), odd_dir)


def test_stale_days_small_case(spark):
    day1, day2, day3 = dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5)
    measures = dict(views=4, likes=1, messages_received=0, messages_sent=2,
                    users_received=0, users_sent=1)

    def seg(day, gender, os, age, **over):
        return dict(event_date=day, gender=gender, os=os, age=age, **{**measures, **over})

    stored = frame(spark, SEGMENT_DAILY, [
        # day 1: one segment with a NULL gender, stored once and equal
        {**seg(dt.datetime(2025, 3, 3), None, "iOS", 20)},
        # day 2: appended twice, so its sums are doubled
        {**seg(dt.datetime(2025, 3, 4), "male", "iOS", 20)},
        {**seg(dt.datetime(2025, 3, 4), "male", "iOS", 20)},
        # day 0: stored, no events any more
        {**seg(dt.datetime(2025, 3, 2), "male", "iOS", 20)},
    ])
    fresh = spark.createDataFrame(
        [seg(day1, None, "iOS", 20), seg(day2, "male", "iOS", 20),
         seg(day3, "female", "Android", 30, views=7)],
        "event_date date, gender string, os string, age int, views long, likes long, "
        "messages_received long, messages_sent long, users_received long, users_sent long")
    got = {r.event_date: r for r in etl.stale_days(stored, fresh).collect()}
    assert got[day1].status == "match"
    assert got[day2].status == "differ"
    assert (got[day2].stored_rows, got[day2].differing_segments) == (2, 1)
    assert (got[day2].stored_views, got[day2].fresh_views) == (8, 4)
    assert got[day3].status == "not_loaded"
    assert (got[day3].missing_segments, got[day3].fresh_views) == (1, 7)
    assert got[dt.date(2025, 3, 2)].status == "no_events"
    assert got[dt.date(2025, 3, 2)].extra_segments == 1
    assert len(got) == 4
