"""Streaming jobs over the feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import new_work_path
from feedlens.sources.tables import table_path
from feedlens.streaming import alert_stream as als
from feedlens.streaming import metric_stream as ms

WATERMARK = "1 hour"
ALERT_CHANNEL = "stream-alerts"


def stream_metric_series(spark: SparkSession, tables_dir: str, work_path: str | None = None,
                         watermark: str = WATERMARK,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed table into closed 15-minute buckets and return the sink.

    ``work_path`` holds the checkpoint and the sink; rerunning with the same
    path resumes from the checkpoint and only adds buckets closed since.
    ``max_files_per_trigger`` works off a backlog in steps, which bounds the
    state that is held at once.  Use it only where files hold events in order of
    arrival: rows that lie more than the watermark behind an earlier step's are
    dropped as late.
    """
    work = work_path or new_work_path(spark, "stream_metric_series")
    events = ms.read_feed_stream(spark, table_path(tables_dir, "feed_actions"),
                                 max_files_per_trigger=max_files_per_trigger, recursive=True)
    ms.run_available(ms.closed_bucket_counts(events, watermark), f"{work}/series",
                     f"{work}/checkpoint")
    return ms.read_series_sink(spark, f"{work}/series")


def stream_alerts(spark: SparkSession, tables_dir: str, outbox_path: str,
                  work_path: str | None = None, channel: str = ALERT_CHANNEL,
                  watermark: str = WATERMARK, score_from=None, score_until=None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed, score each bucket when it closes and deliver new alerts
    to the outbox; return the delivered rows.

    ``score_from`` and ``score_until`` narrow the buckets that are scored, for
    a stream that starts on a backlog; all are scored by default.
    """
    work = work_path or new_work_path(spark, "stream_alerts")
    events = ms.read_feed_stream(spark, table_path(tables_dir, "feed_actions"),
                                 max_files_per_trigger=max_files_per_trigger, recursive=True)
    return als.run_stream_alerts(spark, events, work, outbox_path, channel, watermark,
                                 score_from, score_until)


# Reference SQL (DuckDB): with every row on time, the stream's final output is
# the batch series of the buckets that closed before the final watermark.
STREAM_SERIES_SQL = """
WITH b AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1)
SELECT ts, CAST(users AS BIGINT) AS users, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, CAST(likes AS DOUBLE) / nullif(views, 0) * 100.0 AS ctr
FROM b
WHERE ts + INTERVAL 15 MINUTE <= (SELECT max(time) FROM feed_actions) - INTERVAL {watermark}
"""


def stream_series_sql(watermark: str = WATERMARK) -> str:
    return STREAM_SERIES_SQL.format(watermark=watermark)


def stream_alerts_sql(score_from, score_until, channel: str = ALERT_CHANNEL) -> str:
    """Batch equivalent of the alert stream for buckets that close before the
    final watermark: the day's replayed checks with the level fallback,
    delivered unless already in the outbox."""
    import datetime as dt

    from feedlens.functions.time import as_timestamp
    from feedlens.plans import monitoring
    start, end = as_timestamp(score_from), as_timestamp(score_until)
    checks, t = [], start
    while t < end:
        t += dt.timedelta(minutes=monitoring.GRAIN)
        checks.append(t)
    messages = monitoring.monitoring_sql("mon_messages", checks, level_fallback=True)
    return monitoring.ALERT_RUN_SQL.format(channel=channel, messages=messages)
