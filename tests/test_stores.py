"""Day stores: validated ingest, quarantine, reruns and replacing days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import etl
from feedlens.plans import etl as etl_plans
from feedlens.plans import ingest as ingest_plans
from feedlens.sources import ingest as ig
from feedlens.sources import store
from feedlens.sources.tables import FEED_ACTIONS, SEGMENT_DAILY, read_feed
from tests.oracle import assert_same
from tests.rows import frame


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_feed_ingest_matches_sql_on_odd_rows(spark, odd_dir, tmp_path):
    got = ingest_plans.feed_ingest(spark, odd_dir, str(tmp_path / "store"))
    assert_same(got, ingest_plans.feed_ingest_sql(), odd_dir)


def test_message_ingest_matches_sql_on_odd_rows(spark, odd_dir, tmp_path):
    got = ingest_plans.message_ingest(spark, odd_dir, str(tmp_path / "store"))
    assert_same(got, ingest_plans.message_ingest_sql(), odd_dir)


def test_quarantine_reasons_and_rerun(spark, tmp_path):
    t = dt.datetime(2025, 3, 5, 9)
    base = dict(post_id=None, gender=None, age=None, os=None, source="ads", exp_group=1,
                received_at=t)
    rows = [dict(base, user_id=1, action="view", time=t),
            dict(base, user_id=1, action="view", time=t),
            dict(base, user_id=2, action=" like", time=t),
            dict(base, user_id=None, action="like", time=t),
            dict(base, user_id=3, action="LIKE", time=t + dt.timedelta(days=1)),
            dict(base, user_id=4, action="like", time=None)]
    raw = str(tmp_path / "raw")
    frame(spark, FEED_ACTIONS, rows).write.parquet(raw)
    store = str(tmp_path / "store")
    first = _sorted(ig.ingest_feed(spark, raw, store, "2025-03-05", "2025-03-06"))
    assert len(first) == 2 and all(r[0] == 1 for r in first)
    reasons = sorted(r.reason for r in ig.read_quarantine(spark, store, FEED_ACTIONS).collect())
    assert reasons == ["missing_time", "missing_user_id", "unknown_action", "unknown_action"]
    # Reloading one day, then both in another order, leaves the same store.
    ig.ingest_feed(spark, raw, store, "2025-03-06", "2025-03-06")
    ig.ingest_feed(spark, raw, store, "2025-03-05", "2025-03-06")
    assert _sorted(ig.read_accepted(spark, store, FEED_ACTIONS)) == first
    assert ig.read_quarantine(spark, store, FEED_ACTIONS).count() == 4


def test_reloading_a_day_replaces_only_that_day(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    raw_all = ingest_plans.feed_ingest(spark, sf0001, store)
    total = raw_all.count()
    one_day = ig.ingest_feed(spark, f"{sf0001}/feed_actions.parquet", store, "2025-03-10",
                             "2025-03-10")
    assert one_day.count() == read_feed(spark, sf0001).where(
        (F.to_date("time") == F.lit("2025-03-10").cast("date"))
        & F.col("action").isin("view", "like")).count()
    assert ig.read_accepted(spark, store, FEED_ACTIONS).count() == total


def _seed(spark, tmp_path, rows):
    target = str(tmp_path / "segments")
    (frame(spark, SEGMENT_DAILY, rows)
     .withColumn("event_day", F.to_date("event_date"))
     .withColumn("is_day_marker", F.lit(False))
     .write.partitionBy("event_day").parquet(target))
    return target


def test_segment_load_replaces_days_and_is_idempotent(spark, sf0001, tmp_path):
    old = dict(gender="x", os="y", age=1, views=1, likes=1, messages_received=0,
               messages_sent=0, users_received=0, users_sent=0)
    stored = [dict(old, event_date=dt.datetime(2025, 3, 2)),
              dict(old, event_date=dt.datetime(2025, 3, 2)),
              dict(old, event_date=dt.datetime(2025, 3, 10)),
              dict(old, event_date=dt.datetime(2025, 2, 1))]
    target = _seed(spark, tmp_path, stored)
    once = _sorted(etl_plans.load_daily_segments(spark, sf0001, target, "2025-02-28",
                                                 "2025-03-11"))
    twice = _sorted(etl_plans.load_daily_segments(spark, sf0001, target, "2025-03-05",
                                                  "2025-03-11"))
    assert once == twice
    kept = [r for r in once if r[0] < dt.datetime(2025, 2, 28)]
    assert len(kept) == 1
    assert not [r for r in once if r[0] == dt.datetime(2025, 3, 2)]
    fresh = etl.daily_segments(read_feed(spark, sf0001),
                               spark.read.parquet(f"{sf0001}/message_actions.parquet"),
                               "2025-03-03", "2025-03-11")
    assert len(once) == 1 + fresh.count()


def test_a_load_keeps_files_open_instead_of_sorting(spark, tmp_path, monkeypatch):
    days = store.days_between("2025-03-01", "2025-03-05")
    rows = spark.createDataFrame([(i, days[i % 5]) for i in range(50)], "n long, day date")
    seen, write = [], type(rows.write).parquet

    def parquet(self, path, *args, **options):
        seen.append(spark.conf.get(store.WRITERS))
        return write(self, path, *args, **options)

    monkeypatch.setattr(type(rows.write), "parquet", parquet)
    before = spark.conf.get(store.WRITERS)
    store.write_days(rows, str(tmp_path / "days"), "day", days)
    assert int(seen[0]) >= len(days) and spark.conf.get(store.WRITERS) == before
    assert sorted(tuple(r) for r in store.read_days(spark, str(tmp_path / "days"), rows.schema, "day").collect()) == [
        (i, days[i % 5]) for i in range(50)]
