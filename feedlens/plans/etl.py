"""Daily ETL jobs: per-user extracts, the segment rollup and its store.

The scheduled run processes yesterday; any inclusive range of days can be
given for backfills.  The defaults process the first week of the sample
tables, which overlaps two stale days of the stored rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.time import as_timestamp, ntz_lit, on_days
from feedlens.operators import etl
from feedlens.plans.sqltext import day_bounds, ts_literal
from feedlens.sources.store import days_between, read_days, write_days
from feedlens.sources.tables import SEGMENT_DAILY, read_feed, read_messages

START_DAY = "2025-03-03"
END_DAY = "2025-03-09"
SINCE, UNTIL = "2025-03-30 05:00:00", "2025-03-31 05:00:00"


def etl_feed(spark: SparkSession, tables_dir: str, start_day=START_DAY,
             end_day=END_DAY) -> DataFrame:
    """Daily likes and views per user and audience tuple."""
    return etl.daily_feed(read_feed(spark, tables_dir), start_day, end_day)


def etl_messages(spark: SparkSession, tables_dir: str, start_day=START_DAY,
                 end_day=END_DAY) -> DataFrame:
    """Daily messenger counts per sender."""
    return etl.daily_messages(read_messages(spark, tables_dir), start_day, end_day)


def etl_user_activity(spark: SparkSession, tables_dir: str, start_day=START_DAY,
                      end_day=END_DAY) -> DataFrame:
    """Feed users of each day joined with their messenger counts."""
    return etl.user_activity(etl_feed(spark, tables_dir, start_day, end_day),
                             etl_messages(spark, tables_dir, start_day, end_day))


def etl_segment_rollup(spark: SparkSession, tables_dir: str, start_day=START_DAY,
                       end_day=END_DAY) -> DataFrame:
    """Six activity measures summed per (event_date, gender, os, age)."""
    return etl.segment_rollup(etl_user_activity(spark, tables_dir, start_day, end_day))


# Stored layout of the segment table: the contract columns plus the
# ``event_day`` partition column.
SEGMENT_STORE = T.StructType(list(SEGMENT_DAILY.fields)
                             + [T.StructField("event_day", T.DateType())])


def to_stored_segments(rollup: DataFrame) -> DataFrame:
    """Rollup rows in the stored types: midnight timestamps and int measures."""
    return rollup.select(
        F.col("event_date").cast("timestamp_ntz").alias("event_date"),
        "gender", "os", "age",
        *[F.col(m).cast("int").alias(m) for m in etl.MEASURES],
        F.col("event_date").cast("date").alias("event_day"))


def load_daily_segments(spark: SparkSession, tables_dir: str, target_path: str,
                        start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Roll up the given days and store them, replacing those days only.

    The target is created on first use.  Days outside the range keep their
    stored rows exactly, repeated rows included.  Returns the whole stored
    table after the load.
    """
    rollup = etl.daily_segments(read_feed(spark, tables_dir), read_messages(spark, tables_dir),
                                start_day, end_day)
    write_days(to_stored_segments(rollup), target_path, "event_day", days_between(start_day, end_day))
    return read_segment_store(spark, target_path)


def refresh_late_segments(spark: SparkSession, tables_dir: str, target_path: str, since=SINCE,
                          until=UNTIL) -> DataFrame:
    """Roll up again every complete day that gained events since the previous run, and replace it.

    ``since`` and ``until`` are the times of the previous run and this one;
    events received after ``until`` do not exist yet.  Days that ended since
    the previous run are due in any case.  One scan of what arrived or
    happened since then finds the due days, and only their events are read
    again.  Returns the whole stored table after the run.
    """
    feed, messages = (rows.where(F.col("received_at") <= ntz_lit(until))
                      for rows in (read_feed(spark, tables_dir), read_messages(spark, tables_dir)))
    days = etl.changed_days(feed, messages, since, as_timestamp(until).date())
    rollup = etl.segment_rollup(etl.user_activity(
        etl.daily_feed(etl.on_any_day(feed, days), None, None),
        etl.daily_messages(etl.on_any_day(messages, days), None, None)))
    write_days(to_stored_segments(rollup), target_path, "event_day", days)
    return read_segment_store(spark, target_path)


def read_segment_store(spark: SparkSession, target_path: str) -> DataFrame:
    """The stored segment table, in its contract columns."""
    return read_days(spark, target_path, SEGMENT_STORE, "event_day").select(*SEGMENT_DAILY.fieldNames())


def segment_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day: rows, segments, repeated rows and duplicated segments."""
    from feedlens.sources.tables import read_segment_daily
    return etl.segment_history_check(read_segment_daily(spark, tables_dir))


def segment_stale_days(spark: SparkSession, tables_dir: str, start_day=None,
                       end_day=None) -> DataFrame:
    """Audit the stored segment table against a fresh rollup of the events.

    One row per day held by either side, with segment counts, the segments
    that are missing, extra or differ, stored and fresh totals, and a status.
    Without days the whole of both sides is audited; with days, only that
    inclusive range.
    """
    from feedlens.sources.tables import read_segment_daily
    stored = read_segment_daily(spark, tables_dir)
    if start_day is not None or end_day is not None:
        stored = stored.where(on_days("event_date", start_day, end_day))
    fresh = etl.daily_segments(read_feed(spark, tables_dir), read_messages(spark, tables_dir),
                               start_day, end_day)
    return etl.stale_days(stored, fresh)


DAILY_FEED_SQL = """
SELECT CAST(time AS DATE) AS event_date, user_id, gender, age, os,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
FROM feed_actions
WHERE time >= {start} AND time < {end_next}
GROUP BY 1, 2, 3, 4, 5
"""

DAILY_MESSAGES_SQL = """
WITH m AS (
  SELECT CAST(time AS DATE) AS event_date, user_id, receiver_id
  FROM message_actions WHERE time >= {start} AND time < {end_next}),
sent AS (
  SELECT event_date, user_id, count(receiver_id) AS messages_sent,
         count(DISTINCT receiver_id) AS users_sent
  FROM m GROUP BY 1, 2),
recv AS (
  SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
         count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
SELECT s.event_date, s.user_id,
       CAST(s.messages_sent AS BIGINT) AS messages_sent,
       CAST(s.users_sent AS BIGINT) AS users_sent,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received
FROM sent s LEFT JOIN recv r ON s.event_date = r.event_date AND s.user_id = r.user_id
"""

USER_ACTIVITY_SQL = """
WITH f AS ({feed}), m AS ({messages})
SELECT f.event_date, f.user_id, f.gender, f.age, f.os, f.likes, f.views,
       coalesce(m.messages_sent, 0) AS messages_sent,
       coalesce(m.users_sent, 0) AS users_sent,
       coalesce(m.messages_received, 0) AS messages_received,
       coalesce(m.users_received, 0) AS users_received
FROM f LEFT JOIN m ON f.event_date = m.event_date AND f.user_id = m.user_id
"""

SEGMENT_ROLLUP_SQL = """
SELECT event_date, gender, os, age,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM ({activity}) a
GROUP BY 1, 2, 3, 4
"""

SEGMENT_LOAD_SQL = """
SELECT event_date, gender, os, age, views, likes, messages_received, messages_sent,
       users_received, users_sent
FROM segment_daily
WHERE NOT (CAST(event_date AS DATE) BETWEEN {start_date} AND {end_date})
UNION ALL
SELECT CAST(event_date AS TIMESTAMP) AS event_date, gender, os, age,
       CAST(views AS INTEGER), CAST(likes AS INTEGER),
       CAST(messages_received AS INTEGER), CAST(messages_sent AS INTEGER),
       CAST(users_received AS INTEGER), CAST(users_sent AS INTEGER)
FROM ({rollup}) r
"""

SEGMENT_HISTORY_SQL = """
WITH whole AS (
  SELECT event_date, gender, os, age, views, likes, messages_received, messages_sent,
         users_received, users_sent, count(*) AS copies
  FROM segment_daily GROUP BY ALL),
seg AS (
  SELECT CAST(event_date AS DATE) AS event_date, gender, os, age,
         sum(copies) AS seg_rows, count(*) AS distinct_rows,
         sum(views) AS views, sum(likes) AS likes
  FROM whole GROUP BY 1, 2, 3, 4)
SELECT event_date, CAST(sum(seg_rows) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS segments,
       CAST(sum(seg_rows) - sum(distinct_rows) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE seg_rows > 1) AS BIGINT) AS duplicated_segments,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes
FROM seg GROUP BY 1
"""


def daily_feed_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return DAILY_FEED_SQL.format(**day_bounds(start_day, end_day))


def daily_messages_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return DAILY_MESSAGES_SQL.format(**day_bounds(start_day, end_day))


def user_activity_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return USER_ACTIVITY_SQL.format(feed=daily_feed_sql(start_day, end_day),
                                    messages=daily_messages_sql(start_day, end_day))


def segment_rollup_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return SEGMENT_ROLLUP_SQL.format(activity=user_activity_sql(start_day, end_day))


def segment_load_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return SEGMENT_LOAD_SQL.format(rollup=segment_rollup_sql(start_day, end_day),
                                   **day_bounds(start_day, end_day))


def segment_history_sql() -> str:
    return SEGMENT_HISTORY_SQL


SEGMENT_STALE_SQL = """
WITH fresh AS ({rollup}),
stored AS (
  SELECT CAST(event_date AS DATE) AS event_date, gender, os, age, count(*) AS stored_rows,
         sum(views) AS views, sum(likes) AS likes,
         sum(messages_received) AS messages_received, sum(messages_sent) AS messages_sent,
         sum(users_received) AS users_received, sum(users_sent) AS users_sent
  FROM segment_daily {stored_where} GROUP BY 1, 2, 3, 4),
seg AS (
  SELECT coalesce(s.event_date, f.event_date) AS event_date,
         s.stored_rows, s.event_date IS NOT NULL AS in_stored, f.event_date IS NOT NULL AS in_fresh,
         s.views AS s_views, f.views AS f_views, s.likes AS s_likes, f.likes AS f_likes,
         s.messages_sent AS s_messages_sent, f.messages_sent AS f_messages_sent,
         (s.views IS DISTINCT FROM f.views OR s.likes IS DISTINCT FROM f.likes
          OR s.messages_received IS DISTINCT FROM f.messages_received
          OR s.messages_sent IS DISTINCT FROM f.messages_sent
          OR s.users_received IS DISTINCT FROM f.users_received
          OR s.users_sent IS DISTINCT FROM f.users_sent) AS differs
  FROM stored s FULL OUTER JOIN fresh f
    ON s.event_date = f.event_date AND s.gender IS NOT DISTINCT FROM f.gender
   AND s.os IS NOT DISTINCT FROM f.os AND s.age IS NOT DISTINCT FROM f.age),
days AS (
  SELECT event_date,
         CAST(coalesce(sum(stored_rows), 0) AS BIGINT) AS stored_rows,
         count(*) FILTER (WHERE in_stored) AS stored_segments,
         count(*) FILTER (WHERE in_fresh) AS fresh_segments,
         count(*) FILTER (WHERE in_fresh AND NOT in_stored) AS missing_segments,
         count(*) FILTER (WHERE in_stored AND NOT in_fresh) AS extra_segments,
         count(*) FILTER (WHERE in_stored AND in_fresh AND differs) AS differing_segments,
         CAST(coalesce(sum(s_views), 0) AS BIGINT) AS stored_views,
         CAST(coalesce(sum(f_views), 0) AS BIGINT) AS fresh_views,
         CAST(coalesce(sum(s_likes), 0) AS BIGINT) AS stored_likes,
         CAST(coalesce(sum(f_likes), 0) AS BIGINT) AS fresh_likes,
         CAST(coalesce(sum(s_messages_sent), 0) AS BIGINT) AS stored_messages_sent,
         CAST(coalesce(sum(f_messages_sent), 0) AS BIGINT) AS fresh_messages_sent
  FROM seg GROUP BY 1)
SELECT event_date,
       CASE WHEN stored_segments = 0 THEN 'not_loaded'
            WHEN fresh_segments = 0 THEN 'no_events'
            WHEN missing_segments + extra_segments + differing_segments = 0 THEN 'match'
            ELSE 'differ' END AS status,
       stored_rows, stored_segments, fresh_segments, missing_segments, extra_segments,
       differing_segments, stored_views, fresh_views, stored_likes, fresh_likes,
       stored_messages_sent, fresh_messages_sent
FROM days
"""


def _all_days(sql: str) -> str:
    """The extract SQL without its day window."""
    window = "WHERE time >= {start} AND time < {end_next}"
    assert window in sql
    return sql.replace(window, "")


def segment_stale_sql(start_day=None, end_day=None) -> str:
    if start_day is None and end_day is None:
        rollup = SEGMENT_ROLLUP_SQL.format(activity=USER_ACTIVITY_SQL.format(
            feed=_all_days(DAILY_FEED_SQL), messages=_all_days(DAILY_MESSAGES_SQL)))
        return SEGMENT_STALE_SQL.format(rollup=rollup, stored_where="")
    bounds = day_bounds(start_day, end_day)
    where = "WHERE event_date >= {start} AND event_date < {end_next}".format(**bounds)
    return SEGMENT_STALE_SQL.format(rollup=segment_rollup_sql(start_day, end_day),
                                    stored_where=where)


LATE_REFRESH_SQL = """
WITH f AS (SELECT * FROM feed_actions WHERE received_at <= {until}),
m AS (SELECT * FROM message_actions WHERE received_at <= {until}),
due AS (
  SELECT day FROM (SELECT CAST(time AS DATE) AS day, received_at FROM f
                   UNION ALL SELECT CAST(time AS DATE), received_at FROM m) e
  WHERE day < CAST({until} AS DATE)
  GROUP BY day HAVING day >= CAST({since} AS DATE) OR max(received_at) > {since}),
fresh AS ({rollup})
SELECT * FROM segment_daily WHERE CAST(event_date AS DATE) NOT IN (SELECT day FROM due)
UNION ALL
SELECT CAST(event_date AS TIMESTAMP) AS event_date, gender, os, age,
       CAST(views AS INTEGER) AS views, CAST(likes AS INTEGER) AS likes,
       CAST(messages_received AS INTEGER) AS messages_received, CAST(messages_sent AS INTEGER) AS messages_sent,
       CAST(users_received AS INTEGER) AS users_received, CAST(users_sent AS INTEGER) AS users_sent
FROM fresh WHERE CAST(event_date AS DATE) IN (SELECT day FROM due)
"""


def late_refresh_sql(since=SINCE, until=UNTIL) -> str:
    rollup = segment_rollup_sql("1900-01-01", "2900-01-01").replace("feed_actions", "f").replace("message_actions", "m")
    return LATE_REFRESH_SQL.format(since=ts_literal(since), until=ts_literal(until), rollup=rollup)
