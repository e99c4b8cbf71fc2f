"""The streaming metric series equals batch for closed buckets and survives restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import timeseries as tsm
from feedlens.sources.tables import FEED_ACTIONS
from feedlens.streaming import metric_stream as ms
from tests.rows import frame


def _rows(start, hours, users=5):
    """Made-up feed rows: each minute, a few users view and some like."""
    out = []
    for m in range(hours * 60):
        t = start + dt.timedelta(minutes=m, seconds=7)
        for u in range(m % users + 1):
            action = "like" if (m + u) % 4 == 0 else "view"
            out.append(dict(user_id=u, post_id=1, action=action, time=t, gender=None, age=None,
                            os=None, source="ads", exp_group=1, received_at=t))
    return out


def _batch(spark, rows, max_time, watermark_minutes=60):
    feed = frame(spark, FEED_ACTIONS, rows)
    end = max_time - dt.timedelta(minutes=watermark_minutes)
    counts = tsm.bucket_counts(feed, dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1))
    return {r.ts: (r.users, r.views, r.likes) for r in counts.collect()
            if r.ts + dt.timedelta(minutes=15) <= end}


def test_stream_equals_batch_and_resumes(spark, tmp_path):
    src, work = tmp_path / "landing", tmp_path / "work"
    start = dt.datetime(2025, 3, 30, 10, 0)
    first, second = _rows(start, 3), _rows(start + dt.timedelta(hours=3), 2)
    frame(spark, FEED_ACTIONS, first).coalesce(1).write.parquet(str(src / "part1"))
    events = ms.read_feed_stream(spark, str(src), max_files_per_trigger=1, recursive=True)
    stream = ms.closed_bucket_counts(events, "1 hour")
    ms.run_available(stream, str(work / "out"), str(work / "ck"))
    after_first = {r.ts: (r.users, r.views, r.likes)
                   for r in ms.read_series_sink(spark, str(work / "out")).collect()}
    assert after_first == _batch(spark, first, max(r["time"] for r in first))

    # A restart with more landed files picks up where the checkpoint left off.
    frame(spark, FEED_ACTIONS, second).coalesce(1).write.parquet(str(src / "part2"))
    events = ms.read_feed_stream(spark, str(src), max_files_per_trigger=1, recursive=True)
    ms.run_available(ms.closed_bucket_counts(events, "1 hour"), str(work / "out"),
                     str(work / "ck"))
    out = ms.read_series_sink(spark, str(work / "out"))
    assert out.count() == out.select("ts").distinct().count()
    got = {r.ts: (r.users, r.views, r.likes) for r in out.collect()}
    assert got == _batch(spark, first + second, max(r["time"] for r in second))
    ctr = out.where(F.col("views") > 0).select(
        (F.abs(F.col("ctr") - F.col("likes") / F.col("views") * 100) < 1e-9).alias("ok"))
    assert all(r.ok for r in ctr.collect())


def test_rows_behind_watermark_may_be_dropped_never_double_counted(spark, tmp_path):
    src, work = tmp_path / "landing", tmp_path / "work"
    start = dt.datetime(2025, 3, 30, 10, 0)
    on_time = _rows(start, 4)
    late = [dict(r, received_at=r["time"] + dt.timedelta(hours=5)) for r in _rows(start, 1)]
    frame(spark, FEED_ACTIONS, on_time).coalesce(1).write.parquet(str(src / "a"))
    frame(spark, FEED_ACTIONS, late).coalesce(1).write.parquet(str(src / "b"))
    events = ms.read_feed_stream(spark, str(src), max_files_per_trigger=1, recursive=True)
    ms.run_available(ms.closed_bucket_counts(events, "1 hour"), str(work / "out"),
                     str(work / "ck"))
    got = {r.ts: r for r in ms.read_series_sink(spark, str(work / "out")).collect()}
    low = _batch(spark, on_time, max(r["time"] for r in on_time))
    high = _batch(spark, on_time + late, max(r["time"] for r in on_time))
    assert set(got) == set(low)
    for ts, row in got.items():
        assert low[ts][1] <= row.views <= high[ts][1]
        assert low[ts][0] <= row.users <= high[ts][0]


def test_event_time_mapping_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 0, 123456),)],
                                   "t timestamp_ntz")
        back = df.select(ms.wall_clock_of(ms.instant_of(F.col("t"))).alias("b")).collect()[0].b
        assert back == dt.datetime(2025, 3, 9, 2, 30, 0, 123456)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Etc/UTC")
