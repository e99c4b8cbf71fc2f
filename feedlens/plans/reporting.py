"""Daily KPI report jobs for a run day ``as_of``.

The report day is ``as_of - 1``; the panels cover ``as_of - 7 .. as_of - 1``.
The default run day is the Monday after the last full week of March 2025 in
the sample tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import midnight
from feedlens.operators import reporting as rpt
from feedlens.operators.retention import cohort_retention
from feedlens.plans.sqltext import date_literal, day_bounds
from feedlens.sources import outbox as ob
from feedlens.sources.tables import read_feed, read_messages, read_outbox

AS_OF = "2025-03-31"
CHANNEL = "kpi-digest"
RETENTION_AS_OF = "2025-04-07"


def rpt_new_users(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """New (user, source) pairs per first day over the seven days before as_of."""
    return rpt.new_users_by_source(read_feed(spark, tables_dir), as_of)


def rpt_new_posts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Posts per day of their first feed event over the seven days before as_of."""
    return rpt.new_posts(read_feed(spark, tables_dir), as_of)


def rpt_user_day(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Views, likes and messages per (day, user) across both products."""
    return rpt.user_day_activity(read_feed(spark, tables_dir), read_messages(spark, tables_dir),
                                 as_of)


def _activity(spark, tables_dir, as_of):
    return rpt.daily_activity(rpt_user_day(spark, tables_dir, as_of))


def rpt_active_users(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Users per day who viewed, liked and sent a message."""
    return rpt.active_users(_activity(spark, tables_dir, as_of))


def rpt_actions_per_user(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Views, likes and messages per user active in either product, per day."""
    return rpt.actions_per_user(_activity(spark, tables_dir, as_of))


def rpt_long(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Active users and actions per user as (day, measure, action, value)."""
    return rpt.to_long(_activity(spark, tables_dir, as_of))


def _kpis(spark, tables_dir, as_of):
    feed = read_feed(spark, tables_dir)
    activity = rpt.daily_activity(rpt.user_day_activity(feed, read_messages(spark, tables_dir),
                                                        as_of))
    return rpt.kpi_values(rpt.new_users_by_source(feed, as_of), rpt.new_posts(feed, as_of),
                          activity)


def user_retention(spark: SparkSession, tables_dir: str, as_of=RETENTION_AS_OF) -> DataFrame:
    """Share of each day's newcomers, by acquisition source, who are active on every later day."""
    return cohort_retention(read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of)


def rpt_day_over_day(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Nine KPIs on the report day with the previous day and the change."""
    return rpt.day_over_day(_kpis(spark, tables_dir, as_of), as_of)


def rpt_digest(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The dated report text."""
    return rpt.digest(rpt_day_over_day(spark, tables_dir, as_of), as_of)


def rpt_panels(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The four seven-day chart panels as one long table."""
    feed = read_feed(spark, tables_dir)
    activity = rpt.daily_activity(rpt.user_day_activity(feed, read_messages(spark, tables_dir),
                                                        as_of))
    return rpt.panels(rpt.new_users_by_source(feed, as_of), rpt.new_posts(feed, as_of), activity)


def report_candidate(spark: SparkSession, tables_dir: str, as_of, channel: str) -> DataFrame:
    """The digest as an outbox message keyed by the report day's midnight."""
    return rpt_digest(spark, tables_dir, as_of).select(
        F.lit(channel).alias("channel"), F.lit("report").alias("kind"),
        F.lit("daily_kpi").alias("subject"),
        F.col("report_day").cast("timestamp_ntz").alias("ts"), "body")


def kpi_report_run(spark: SparkSession, tables_dir: str, outbox_path: str, panels_path: str,
                   staging_path: str, as_of=AS_OF, channel: str = CHANNEL) -> DataFrame:
    """Store the panels for the run day and deliver the digest once.

    Returns the outbox rows this run appended: none when the outbox already
    holds the day's report for the channel.
    """
    (rpt_panels(spark, tables_dir, as_of)
     .withColumn("run_day", midnight(as_of).cast("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_day").parquet(panels_path))
    outbox = ob.read_outbox_store(spark, outbox_path)
    fresh = ob.not_yet_delivered(report_candidate(spark, tables_dir, as_of, channel), outbox)
    return ob.deliver(spark, fresh, outbox_path, staging_path)


def outbox_first_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered alert or report with its first delivery."""
    return ob.first_deliveries(read_outbox(spark, tables_dir))


# Reference SQL (DuckDB) -------------------------------------------------------

NEW_USERS_SQL = """
WITH first AS (
  SELECT user_id, source, CAST(min(time) AS DATE) AS day FROM feed_actions GROUP BY 1, 2)
SELECT day, source, CAST(count(*) AS BIGINT) AS users FROM first
WHERE day >= {as_of} - 7 AND day < {as_of}
GROUP BY 1, 2
"""

NEW_POSTS_SQL = """
WITH first AS (
  SELECT post_id, CAST(min(time) AS DATE) AS day FROM feed_actions
  WHERE post_id IS NOT NULL GROUP BY 1)
SELECT day, CAST(count(*) AS BIGINT) AS posts FROM first
WHERE day >= {as_of} - 7 AND day < {as_of}
GROUP BY 1
"""

USER_DAY_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS day, user_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE time >= {start} AND time < {end_next} GROUP BY 1, 2),
m AS (
  SELECT CAST(time AS DATE) AS day, user_id, count(*) AS messages
  FROM message_actions WHERE time >= {start} AND time < {end_next} GROUP BY 1, 2)
SELECT coalesce(f.day, m.day) AS day, coalesce(f.user_id, m.user_id) AS user_id,
       CAST(coalesce(f.views, 0) AS BIGINT) AS views,
       CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(m.messages, 0) AS BIGINT) AS messages
FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id
"""

ACTIVITY_SQL = """
SELECT day,
       CAST(count(*) FILTER (WHERE views > 0) AS BIGINT) AS view_users,
       CAST(count(*) FILTER (WHERE likes > 0) AS BIGINT) AS like_users,
       CAST(count(*) FILTER (WHERE messages > 0) AS BIGINT) AS message_users,
       sum(views) / count(*) AS views_per_user,
       sum(likes) / count(*) AS likes_per_user,
       sum(messages) / count(*) AS messages_per_user
FROM ({user_day}) u GROUP BY 1
"""

LONG_SQL = """
WITH a AS ({activity})
SELECT day, 'users' AS measure, 'view' AS action, CAST(view_users AS DOUBLE) AS value FROM a
UNION ALL SELECT day, 'rate', 'view', views_per_user FROM a
UNION ALL SELECT day, 'users', 'like', CAST(like_users AS DOUBLE) FROM a
UNION ALL SELECT day, 'rate', 'like', likes_per_user FROM a
UNION ALL SELECT day, 'users', 'message', CAST(message_users AS DOUBLE) FROM a
UNION ALL SELECT day, 'rate', 'message', messages_per_user FROM a
"""

# Percent change text: rounded half to even on two decimals, one trailing
# zero dropped, '+' before positives, 'n/a' for a NULL or zero base.
DAY_OVER_DAY_SQL = """
WITH nu AS ({new_users}), np AS ({new_posts}), a AS ({activity}),
long AS (
  SELECT 'new_users_' || source AS kpi, day, CAST(users AS DOUBLE) AS value FROM nu
  UNION ALL SELECT 'new_posts', day, CAST(posts AS DOUBLE) FROM np
  UNION ALL SELECT 'view_users', day, CAST(view_users AS DOUBLE) FROM a
  UNION ALL SELECT 'like_users', day, CAST(like_users AS DOUBLE) FROM a
  UNION ALL SELECT 'message_users', day, CAST(message_users AS DOUBLE) FROM a
  UNION ALL SELECT 'views_per_user', day, views_per_user FROM a
  UNION ALL SELECT 'likes_per_user', day, likes_per_user FROM a
  UNION ALL SELECT 'messages_per_user', day, messages_per_user FROM a),
k AS (SELECT * FROM (VALUES
  (1, 'new_users_ads', true), (2, 'new_users_organic', true), (3, 'new_posts', true),
  (4, 'view_users', true), (5, 'like_users', true), (6, 'message_users', true),
  (7, 'views_per_user', false), (8, 'likes_per_user', false),
  (9, 'messages_per_user', false)) t(pos, kpi, is_count)),
vp AS (
  SELECT k.pos, k.kpi,
         CASE WHEN k.is_count THEN coalesce(max(l.value) FILTER (WHERE l.day = {as_of} - 1), 0)
              ELSE max(l.value) FILTER (WHERE l.day = {as_of} - 1) END AS value,
         CASE WHEN k.is_count THEN coalesce(max(l.value) FILTER (WHERE l.day = {as_of} - 2), 0)
              ELSE max(l.value) FILTER (WHERE l.day = {as_of} - 2) END AS previous
  FROM k LEFT JOIN long l ON l.kpi = k.kpi GROUP BY k.pos, k.kpi, k.is_count),
pc AS (
  SELECT *, round_even(((value / nullif(previous, 0) - 1) * 100) * 100, 0) / 100 AS pct,
         CAST(CAST(round_even(((value / nullif(previous, 0) - 1) * 100) * 100, 0) / 100 AS DECIMAL(38, 2))
              AS VARCHAR) AS txt
  FROM vp)
SELECT CAST(pos AS INTEGER) AS pos, kpi, CAST({as_of} - 1 AS DATE) AS day,
       CAST(value AS DOUBLE) AS value, CAST(previous AS DOUBLE) AS previous,
       CASE WHEN value IS NULL OR previous IS NULL OR previous = 0 THEN 'n/a'
            ELSE (CASE WHEN pct > 0 THEN '+' ELSE '' END)
                 || regexp_replace(txt, '0$', '')
                 || '%' END AS change
FROM pc
"""

DIGEST_SQL = """
WITH d AS ({day_over_day}),
fmt AS (
  SELECT kpi, change,
         CASE WHEN pos <= 6 THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
              WHEN value IS NULL THEN 'n/a'
              ELSE regexp_replace(CAST(CAST(round_even(value * 100, 0) / 100 AS DECIMAL(38, 2))
                                       AS VARCHAR), '0$', '') END AS v
  FROM d),
layout AS (SELECT * FROM (VALUES
  (2, 'new_users_ads', 'New users from ads'), (3, 'new_users_organic', 'New users from organic'),
  (4, 'new_posts', 'New posts'), (5, NULL, 'Users who'), (6, 'view_users', '- view posts'),
  (7, 'like_users', '- like posts'), (8, 'message_users', '- send messages'),
  (9, NULL, 'Actions per user'), (10, 'views_per_user', '- views'),
  (11, 'likes_per_user', '- likes'), (12, 'messages_per_user', '- messages'))
  t(line, kpi, label)),
lines AS (
  SELECT 1 AS line, 'Report for ' || strftime({as_of} - 1, '%-d/%-m/%Y') AS text
  UNION ALL
  SELECT l.line, CASE WHEN l.kpi IS NULL THEN l.label
                      ELSE l.label || ': ' || f.v || ' (' || f.change || ')' END
  FROM layout l LEFT JOIN fmt f ON f.kpi = l.kpi)
SELECT CAST({as_of} - 1 AS DATE) AS report_day, string_agg(text, chr(10) ORDER BY line) AS body
FROM lines
"""

PANELS_SQL = """
WITH nu AS ({new_users}), np AS ({new_posts}), lg AS ({long})
SELECT 'new_users' AS panel, source AS series, day, CAST(users AS DOUBLE) AS value FROM nu
UNION ALL SELECT 'new_posts', 'posts', day, CAST(posts AS DOUBLE) FROM np
UNION ALL SELECT CASE WHEN measure = 'users' THEN 'active_users' ELSE 'actions_per_user' END,
                 action, day, value FROM lg
"""

KPI_REPORT_RUN_SQL = """
WITH c AS (
  SELECT '{channel}' AS channel, 'report' AS kind, 'daily_kpi' AS subject,
         CAST(report_day AS TIMESTAMP) AS ts, body FROM ({digest}) g)
SELECT * FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM chat_outbox o
  WHERE o.channel IS NOT DISTINCT FROM c.channel AND o.kind IS NOT DISTINCT FROM c.kind
    AND o.subject IS NOT DISTINCT FROM c.subject AND o.ts IS NOT DISTINCT FROM c.ts)
"""

FIRST_DELIVERY_SQL = """
SELECT channel, kind, subject, ts, CAST(count(*) AS BIGINT) AS deliveries,
       min(sent_at) AS first_sent_at, arg_min(body, (sent_at, body)) AS body
FROM chat_outbox GROUP BY 1, 2, 3, 4
"""


def _window_bounds(as_of):
    first, last = rpt.report_window(as_of)
    return day_bounds(first, last)


def new_users_sql(as_of=AS_OF) -> str:
    return NEW_USERS_SQL.format(as_of=date_literal(as_of))


def new_posts_sql(as_of=AS_OF) -> str:
    return NEW_POSTS_SQL.format(as_of=date_literal(as_of))


def user_day_sql(as_of=AS_OF) -> str:
    return USER_DAY_SQL.format(**_window_bounds(as_of))


def activity_sql(as_of=AS_OF) -> str:
    return ACTIVITY_SQL.format(user_day=user_day_sql(as_of))


def active_users_sql(as_of=AS_OF) -> str:
    return (f"SELECT day, view_users, like_users, message_users FROM ({activity_sql(as_of)}) a")


def actions_per_user_sql(as_of=AS_OF) -> str:
    return ("SELECT day, views_per_user, likes_per_user, messages_per_user "
            f"FROM ({activity_sql(as_of)}) a")


def long_sql(as_of=AS_OF) -> str:
    return LONG_SQL.format(activity=activity_sql(as_of))


def day_over_day_sql(as_of=AS_OF) -> str:
    return DAY_OVER_DAY_SQL.format(new_users=new_users_sql(as_of), new_posts=new_posts_sql(as_of),
                                   activity=activity_sql(as_of), as_of=date_literal(as_of))


def digest_sql(as_of=AS_OF) -> str:
    return DIGEST_SQL.format(day_over_day=day_over_day_sql(as_of), as_of=date_literal(as_of))


def panels_sql(as_of=AS_OF) -> str:
    return PANELS_SQL.format(new_users=new_users_sql(as_of), new_posts=new_posts_sql(as_of),
                             long=long_sql(as_of))


def kpi_report_run_sql(as_of=AS_OF, channel: str = CHANNEL) -> str:
    return KPI_REPORT_RUN_SQL.format(channel=channel, digest=digest_sql(as_of))


def first_delivery_sql() -> str:
    return FIRST_DELIVERY_SQL


RETENTION_SQL = """
WITH joins AS (
  SELECT user_id, source, CAST(min(time) AS DATE) AS cohort_day
  FROM feed_actions WHERE time < {as_of} GROUP BY 1, 2),
days AS (
  SELECT user_id, CAST(time AS DATE) AS day FROM feed_actions WHERE time < {as_of}
  UNION SELECT user_id, CAST(time AS DATE) FROM message_actions WHERE time < {as_of}),
cohorts AS (SELECT cohort_day, source, count(*) AS cohort_users FROM joins GROUP BY 1, 2),
grid AS (
  SELECT *, unnest(range(0, {as_of} - cohort_day)) AS day_offset FROM cohorts),
active AS (
  SELECT cohort_day, source, day - cohort_day AS day_offset, count(*) AS n
  FROM joins JOIN days USING (user_id) WHERE day >= cohort_day GROUP BY 1, 2, 3)
SELECT g.cohort_day, g.source, CAST(g.day_offset AS INTEGER) AS day_offset, g.cohort_users,
       coalesce(a.n, 0) AS active_users, coalesce(a.n, 0) / CAST(g.cohort_users AS DOUBLE) AS retention
FROM grid g LEFT JOIN active a
  ON g.cohort_day = a.cohort_day AND g.source IS NOT DISTINCT FROM a.source AND g.day_offset = a.day_offset
"""


def retention_sql(as_of=RETENTION_AS_OF) -> str:
    return RETENTION_SQL.format(as_of=date_literal(as_of))
