"""The alert stream scores buckets as they close and delivers each alert once."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from feedlens.operators import timeseries as tsm
from feedlens.sources.tables import CHAT_OUTBOX, FEED_ACTIONS
from feedlens.streaming import alert_stream as als
from feedlens.streaming import metric_stream as ms
from tests.rows import frame

START = dt.datetime(2025, 3, 1)


def _day_rows(day: int, spike_bucket: int | None = None, seed: int = 0):
    """Made-up feed rows for one day: a daily pattern with noise, optional like spike."""
    rng = np.random.default_rng(seed + day)
    rows = []
    for b in range(96):
        t = START + dt.timedelta(days=day, minutes=15 * b, seconds=20)
        views = int(10 + b // 8 + rng.integers(0, 4))
        likes = int(rng.integers(1, 4)) if b != spike_bucket else 60
        for u in range(views):
            rows.append(dict(user_id=u, post_id=1, action="view", time=t, gender=None,
                             age=None, os=None, source="ads", exp_group=1, received_at=t))
        for u in range(likes):
            rows.append(dict(user_id=u % views, post_id=1, action="like", time=t, gender=None,
                             age=None, os=None, source="ads", exp_group=1, received_at=t))
    return rows


def test_alert_stream_delivers_once_and_resumes(spark, tmp_path):
    src, work, outbox = tmp_path / "landing", str(tmp_path / "work"), str(tmp_path / "outbox")
    frame(spark, CHAT_OUTBOX, []).write.parquet(outbox)
    history = [r for d in range(3) for r in _day_rows(d)]
    frame(spark, FEED_ACTIONS, history).coalesce(1).write.parquet(str(src / "d0"))
    spike_day = _day_rows(3, spike_bucket=40)
    frame(spark, FEED_ACTIONS, spike_day).coalesce(1).write.parquet(str(src / "d3"))

    def run():
        events = ms.read_feed_stream(spark, str(src), max_files_per_trigger=1, recursive=True)
        return als.run_stream_alerts(spark, events, work, outbox, "ops",
                                     score_from=START + dt.timedelta(days=3))

    delivered = run().collect()
    spike_ts = START + dt.timedelta(days=3, minutes=15 * 40)
    spike = [r for r in delivered if r.subject == "likes" and r.ts == spike_ts]
    assert len(spike) == 1
    assert spike[0].body.startswith("Metric likes:\nCurrent value: 60\n")

    # The same rows as a batch replay of each check give the same alerts.
    feed = frame(spark, FEED_ACTIONS, history + spike_day)
    max_time = max(r["time"] for r in spike_day)
    closed_end = max_time - dt.timedelta(hours=1)
    checks = [START + dt.timedelta(days=3, minutes=15 * (b + 1)) for b in range(96)
              if START + dt.timedelta(days=3, minutes=15 * (b + 1)) <= closed_end]
    batch = tsm.Fit(feed, checks, level_fallback=True).alerts.where(F.col("alert"))
    assert sorted((r.metric, r.ts) for r in batch.collect()) == sorted(
        (r.subject, r.ts) for r in delivered)

    # A rerun with nothing new appends nothing; the outbox holds each alert once.
    assert run().count() == len(delivered)
    logged = spark.read.schema(CHAT_OUTBOX).parquet(outbox)
    assert logged.count() == len(delivered)
    assert logged.select("channel", "kind", "subject", "ts").distinct().count() == len(delivered)

    # A restart picks up a newly landed day and scores its buckets.
    frame(spark, FEED_ACTIONS, _day_rows(4, spike_bucket=50)).coalesce(1).write.parquet(
        str(src / "d4"))
    after = run().collect()
    assert START + dt.timedelta(days=4, minutes=15 * 50) in [
        r.ts for r in after if r.subject == "likes"]
