"""Jobs on how the app is used and how completely its events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.collector import delivered_days
from feedlens.operators.visits import events_of_both, visits, visits_per_day
from feedlens.session import new_work_path
from feedlens.sources.store import days_between, published_days, read_days, write_days
from feedlens.sources.tables import read_feed, read_messages

GAP_MINUTES = 30
EVENTS_PER_TASK = 1_000_000
VISITS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("started", T.TimestampNTZType()),
    T.StructField("ended", T.TimestampNTZType()), T.StructField("feed_rows", T.LongType()),
    T.StructField("messages", T.LongType()), T.StructField("day", T.DateType())])


def visit_report(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                 gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Store every visit to feed and messenger, and report their number and length per day.

    The store under ``store_path`` (by default a new folder of the shared work
    folder) holds one row per visit.  Each run replaces all of its days at
    once, so a rerun leaves no visit twice.
    """
    store = store_path or new_work_path(spark, "visits")
    events = events_of_both(read_feed(spark, tables_dir), read_messages(spark, tables_dir))
    first, last, rows = events.agg(F.min("time"), F.max("time"), F.count("*")).first()
    days = set(days_between(first, last) if first else []) | set(published_days(spark, store))
    write_days(visits(events, gap_minutes, rows // EVENTS_PER_TASK + 1), store, "day", sorted(days))
    return visits_per_day(read_days(spark, store, VISITS, "day"))


def collector_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, late and malformed rows and silent quarter hours of every day, for both event tables."""
    feed = delivered_days(read_feed(spark, tables_dir), ~F.coalesce(F.col("action").isin("view", "like"), F.lit(False)))
    messages = delivered_days(read_messages(spark, tables_dir))
    return (feed.select(F.lit("feed_actions").alias("source_table"), "*")
            .unionByName(messages.select(F.lit("message_actions").alias("source_table"), "*")))


# Reference SQL (DuckDB) -------------------------------------------------------

VISIT_REPORT_SQL = """
WITH e AS (
  SELECT user_id, time, 1 AS feed_row FROM feed_actions UNION ALL SELECT user_id, time, 0 FROM message_actions),
f AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL {gap} MINUTE
                 THEN 0 ELSE 1 END AS begins FROM e),
n AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS number FROM f),
v AS (
  SELECT user_id, min(time) AS started, max(time) AS ended, count(*) AS events,
         min(feed_row) <> max(feed_row) AS mixed
  FROM n GROUP BY user_id, number)
SELECT CAST(started AS DATE) AS day, count(*) AS visits, count(DISTINCT user_id) AS users,
       CAST(sum(events) AS BIGINT) AS events, count(*) FILTER (WHERE mixed) AS mixed_visits,
       avg(epoch_us(ended) - epoch_us(started)) / 1e6 AS mean_seconds
FROM v GROUP BY 1
"""

COLLECTOR_AUDIT_SQL = """
SELECT '{table}' AS source_table, CAST(d.day AS DATE) AS day, count(time) AS rows,
       count(time) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x WHERE CAST(x.time AS DATE) = d.day) u)
         AS repeated_rows,
       count(*) FILTER (WHERE received_at > time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE) AS late_for_alert,
       count(*) FILTER (WHERE received_at > CAST(time AS DATE) + INTERVAL 29 HOUR) AS late_for_load,
       {unknown} AS unknown_actions,
       CAST(96 - count(DISTINCT time_bucket(INTERVAL 15 MINUTE, time)) AS INTEGER) AS silent_quarters
FROM (SELECT unnest(generate_series(min(CAST(time AS DATE)), max(CAST(time AS DATE)), INTERVAL 1 DAY)) AS day
      FROM {table}) d
LEFT JOIN {table} t ON CAST(t.time AS DATE) = d.day
GROUP BY d.day
"""


def visit_report_sql(gap_minutes: int = GAP_MINUTES) -> str:
    return VISIT_REPORT_SQL.format(gap=gap_minutes)


def collector_audit_sql() -> str:
    unknown = "count(*) FILTER (WHERE time IS NOT NULL AND coalesce(action NOT IN ('view', 'like'), true))"
    return (COLLECTOR_AUDIT_SQL.format(table="feed_actions", unknown=unknown) + "UNION ALL"
            + COLLECTOR_AUDIT_SQL.format(table="message_actions", unknown="CAST(NULL AS BIGINT)"))
