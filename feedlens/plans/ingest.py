"""Ingest jobs: validate raw feed and message files into day stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.sqltext import day_bounds
from feedlens.session import new_work_path
from feedlens.sources import ingest as ig
from feedlens.sources.tables import table_path

START_DAY = "2025-03-03"
END_DAY = "2025-04-06"


def feed_ingest(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Validate and store the feed rows of a range of days; return the accepted rows."""
    store = store_path or new_work_path(spark, "feed_store")
    return ig.ingest_feed(spark, table_path(tables_dir, "feed_actions"), store, start_day,
                          end_day)


def message_ingest(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                   start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Validate and store the message rows of a range of days; return the accepted rows."""
    store = store_path or new_work_path(spark, "message_store")
    return ig.ingest_messages(spark, table_path(tables_dir, "message_actions"), store,
                              start_day, end_day)


FEED_INGEST_SQL = """
SELECT user_id, post_id, action, time, gender, age, os, source, exp_group, received_at,
       CAST(time AS DATE) AS event_date
FROM feed_actions
WHERE time >= {start} AND time < {end_next} AND user_id IS NOT NULL
  AND action IN ('view', 'like')
"""

MESSAGE_INGEST_SQL = """
SELECT user_id, receiver_id, time, received_at, CAST(time AS DATE) AS event_date
FROM message_actions
WHERE time >= {start} AND time < {end_next} AND user_id IS NOT NULL
"""


def feed_ingest_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return FEED_INGEST_SQL.format(**day_bounds(start_day, end_day))


def message_ingest_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return MESSAGE_INGEST_SQL.format(**day_bounds(start_day, end_day))
