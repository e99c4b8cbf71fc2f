"""Visits and the audit of delivered events, against SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt

from feedlens.operators.visits import visits
from feedlens.plans import usage
from feedlens.sources.store import read_days
from feedlens.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS
from tests.oracle import assert_same
from tests.rows import frame

NIGHT = dt.datetime(2025, 3, 12, 23, 50)


def write_tables(spark, folder: str, feed: list[dict], messages: list[dict]) -> None:
    frame(spark, FEED_ACTIONS, feed).write.parquet(f"{folder}/feed_actions.parquet")
    frame(spark, MESSAGE_ACTIONS, messages).write.parquet(f"{folder}/message_actions.parquet")


def test_visit_report_matches_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same(usage.visit_report(spark, folder), usage.visit_report_sql(), folder)


def test_collector_audit_matches_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same(usage.collector_audit(spark, folder), usage.collector_audit_sql(), folder)


def test_a_pause_of_exactly_the_gap_continues_a_visit(spark):
    steps = [0, 30 * 60, 60 * 60 + 1]
    events = spark.createDataFrame([(1, NIGHT + dt.timedelta(seconds=s), 1, 0) for s in steps + [0]],
                                   "user_id long, time timestamp_ntz, feed_rows int, messages int")
    got = sorted((r.day, r.started, r.ended, r.feed_rows) for r in visits(events).collect())
    second, third = (NIGHT + dt.timedelta(seconds=s) for s in steps[1:])
    assert got == [(NIGHT.date(), NIGHT, second, 3), (third.date(), third, third, 1)]


def test_a_rerun_leaves_no_visit_twice(spark, tmp_path):
    store, row = str(tmp_path / "store"), dict(user_id=1, action="view", source="ads", exp_group=1, received_at=NIGHT)
    later = NIGHT + dt.timedelta(days=2)
    write_tables(spark, str(tmp_path / "a"), [row | {"time": NIGHT}, row | {"time": later}], [])
    write_tables(spark, str(tmp_path / "b"), [row | {"time": NIGHT}], [dict(user_id=1, time=NIGHT, received_at=NIGHT)])
    assert usage.visit_report(spark, str(tmp_path / "a"), store).count() == 2
    for _ in range(2):
        report = usage.visit_report(spark, str(tmp_path / "b"), store).collect()
        assert [tuple(r) for r in report] == [(NIGHT.date(), 1, 1, 2, 1, 0.0)]
    assert read_days(spark, store, usage.VISITS, "day").count() == 1


def test_more_events_are_dealt_over_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(usage, "EVENTS_PER_TASK", 2)
    row = dict(time=NIGHT, action="view", source="ads", exp_group=1, received_at=NIGHT)
    write_tables(spark, str(tmp_path), [row | {"user_id": i} for i in range(100)], [])
    report = usage.visit_report(spark, str(tmp_path), str(tmp_path / "store")).collect()
    assert [tuple(r) for r in report] == [(NIGHT.date(), 100, 100, 100, 0, 0.0)]
    assert len(list((tmp_path / "store").rglob("day=2025-03-12/*.parquet"))) > 20


def test_days_without_rows_are_silent(spark, tmp_path):
    row = dict(user_id=1, action="View", source="ads", exp_group=1)
    late = dt.datetime(2025, 3, 13, 5, 0, 1)
    write_tables(spark, str(tmp_path), [row | {"time": NIGHT, "received_at": dt.datetime(2025, 3, 13)},
                                        row | {"time": NIGHT, "received_at": late}, row | {"time": NIGHT, "received_at": late},
                                        row | {"time": NIGHT + dt.timedelta(days=2), "received_at": NIGHT}], [])
    got = sorted(tuple(r)[1:] for r in usage.collector_audit(spark, str(tmp_path)).collect())
    day = NIGHT.date()
    assert got == [(day, 3, 1, 2, 2, 3, 95), (day + dt.timedelta(days=1), 0, 0, 0, 0, 0, 96),
                   (day + dt.timedelta(days=2), 1, 0, 0, 0, 1, 95)]
