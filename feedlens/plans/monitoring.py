"""Metric monitoring jobs: the 15-minute series, its seasonal fit and alerts.

``as_of`` replaces the wall clock: the check sees buckets that closed before
it.  The default check runs at 19:30 on 2025-03-30, right after the 19:15
bucket of that evening closed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import as_date, as_timestamp
from feedlens.operators import timeseries as tsm
from feedlens.operators.alert_breakdown import DIMENSIONS, explain_alerts
from feedlens.sources import outbox as ob
from feedlens.sources.store import read_if_present
from feedlens.sources.tables import read_feed, read_outbox

AS_OF = "2025-03-30 19:30:00"
HISTORY_DAY = "2025-03-30"
AUDIT_START_DAY = "2025-03-24"
GRAIN = 15
LOOKBACK = 30
CHANNEL = "metric-alerts"

CHART_SCHEMA = ("channel string, metric string, ts timestamp_ntz, hm string, prediction double, pred_low double, "
                "pred_high double, actual double")
ALERT_COLUMNS = ["metric", "ts", "value", "prediction", "pred_low", "pred_high",
                 "outlier_last", "outlier_prev", "alert", "status", "deviation"]


def fit(spark: SparkSession, tables_dir: str, as_of=AS_OF, level_fallback: bool = False,
        approx_users: bool = False) -> tsm.Fit:
    return tsm.Fit(read_feed(spark, tables_dir), [as_of], GRAIN, LOOKBACK, level_fallback,
                   approx_users)


def mon_series(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Closed 15-minute buckets of the last 30 days, gaps filled with zeros."""
    return fit(spark, tables_dir, as_of).series.drop(tsm.CHECK)


def mon_series_approx(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The same series with distinct users estimated by a sketch."""
    return fit(spark, tables_dir, as_of, approx_users=True).series.drop(tsm.CHECK)


def mon_decompose(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Trend, seasonal factor and residual per metric and bucket."""
    return fit(spark, tables_dir, as_of).parts.select(
        "metric", "ts", "hm", "value", "trend", "seasonal", "resid")


def mon_profile(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Median seasonal factor per metric and time-of-day slot."""
    return fit(spark, tables_dir, as_of).profile.drop(tsm.CHECK)


def mon_forecast(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                 level_fallback: bool = False) -> DataFrame:
    """Forecast per slot: factor x today's mean trend."""
    return fit(spark, tables_dir, as_of, level_fallback).forecast.drop(tsm.CHECK)


def mon_band(spark: SparkSession, tables_dir: str, as_of=AS_OF,
             level_fallback: bool = False) -> DataFrame:
    """Forecast band per slot."""
    return fit(spark, tables_dir, as_of, level_fallback).band.drop(tsm.CHECK)


def mon_outliers(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                 level_fallback: bool = False) -> DataFrame:
    """Today's buckets flagged against the band of their slot."""
    f = fit(spark, tables_dir, as_of, level_fallback)
    return tsm.flag_outliers(f.long, f.band).drop(tsm.CHECK)


def mon_alerts(spark: SparkSession, tables_dir: str, as_of=AS_OF,
               level_fallback: bool = False) -> DataFrame:
    """Alert decision for the last closed bucket of each metric."""
    return fit(spark, tables_dir, as_of, level_fallback).alerts.select(*ALERT_COLUMNS)


def mon_monitor(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                level_fallback: bool = False) -> DataFrame:
    """The metrics whose alert fires."""
    return mon_alerts(spark, tables_dir, as_of, level_fallback).where(F.col("alert"))


def _messages(spark, tables_dir, as_of, level_fallback):
    alerts = fit(spark, tables_dir, as_of, level_fallback).alerts.where(F.col("alert"))
    return tsm.alert_messages(alerts).drop(tsm.CHECK)


def mon_messages(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                 level_fallback: bool = False) -> DataFrame:
    """Alert text for each firing metric."""
    return _messages(spark, tables_dir, as_of, level_fallback)


def mon_chart_data(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                   level_fallback: bool = False) -> DataFrame:
    """Forecast, band and today's actual value per slot."""
    f = fit(spark, tables_dir, as_of, level_fallback)
    return tsm.chart_data(f.long, f.band).drop(tsm.CHECK)


def day_checks(day, grain_minutes: int = GRAIN) -> list[dt.datetime]:
    """The check times that close each bucket of a day."""
    start = dt.datetime.combine(as_date(day), dt.time())
    return [start + dt.timedelta(minutes=grain_minutes * (i + 1))
            for i in range(1440 // grain_minutes)]


def mon_alert_history(spark: SparkSession, tables_dir: str, day=HISTORY_DAY,
                      level_fallback: bool = False) -> DataFrame:
    """Replay the check at the close of every bucket of ``day``, in one plan.

    Each check sees only rows timed before its own end, as if every row had
    arrived on time.
    """
    f = tsm.Fit(read_feed(spark, tables_dir), day_checks(day), GRAIN, LOOKBACK, level_fallback)
    return f.alerts.select(*ALERT_COLUMNS)


def range_checks(start_day, end_day, grain_minutes: int = GRAIN) -> list[dt.datetime]:
    """The check times that close each bucket of an inclusive range of days."""
    first, last = as_date(start_day), as_date(end_day)
    return [c for i in range((last - first).days + 1)
            for c in day_checks(first + dt.timedelta(days=i), grain_minutes)]


def mon_alert_days(spark: SparkSession, tables_dir: str, start_day=AUDIT_START_DAY,
                   end_day=HISTORY_DAY, level_fallback: bool = False) -> DataFrame:
    """Replay every check of a range of days and count, per day and metric,
    the checks, those without a band, those outside it and the alerts fired.

    Made for auditing alert noise over weeks: each check keeps its own
    lookback, and all checks of the range form one plan keyed by check.
    """
    f = tsm.Fit(read_feed(spark, tables_dir), range_checks(start_day, end_day), GRAIN,
                LOOKBACK, level_fallback)
    return tsm.alert_summary(f.alerts)


def _as_outbox_rows(messages: DataFrame, channel: str) -> DataFrame:
    return messages.select(F.lit(channel).alias("channel"), F.lit("alert").alias("kind"),
                           F.col("metric").alias("subject"), "ts", "body")


def alert_candidates(spark: SparkSession, tables_dir: str, as_of, channel: str,
                     level_fallback: bool = False) -> DataFrame:
    return _as_outbox_rows(_messages(spark, tables_dir, as_of, level_fallback), channel)


def delivered_alerts(outbox: DataFrame) -> DataFrame:
    """Distinct (metric, ts) of the alerts in an outbox."""
    return (outbox.where((F.col("kind") == "alert") & F.col("subject").isin(tsm.METRICS) & F.col("ts").isNotNull())
            .select(F.col("subject").alias("metric"), "ts").distinct())


def alert_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which audience segments and experiment groups moved the metric of every delivered alert."""
    return explain_alerts(delivered_alerts(read_outbox(spark, tables_dir)), read_feed(spark, tables_dir), GRAIN)


def anomaly_alert_run(spark: SparkSession, tables_dir: str, outbox_path: str,
                      staging_path: str, as_of=AS_OF, channel: str = CHANNEL) -> DataFrame:
    """Deliver each new alert of the check once to the outbox; return what was appended."""
    outbox = ob.read_outbox_store(spark, outbox_path)
    fresh = ob.not_yet_delivered(alert_candidates(spark, tables_dir, as_of, channel), outbox)
    return ob.deliver(spark, fresh, outbox_path, staging_path)


def anomaly_alert_charts(spark: SparkSession, tables_dir: str, outbox_path: str, chart_path: str, staging_path: str,
                         as_of=AS_OF, channel: str = CHANNEL) -> DataFrame:
    """Deliver each new alert of the check once, together with its chart; return the charts of this run's alerts.

    Charts are stored before the alerts are delivered, in one file that
    appears when it is complete.  So a run that stops in between leaves charts
    without their alert but never an alert without its chart, and the rerun
    delivers the alert with the chart already stored.
    """
    keys = ["channel", "metric", "ts"]
    check = fit(spark, tables_dir, as_of)
    messages = tsm.alert_messages(check.alerts.where(F.col("alert")))
    fresh = ob.not_yet_delivered(_as_outbox_rows(messages, channel), ob.read_outbox_store(spark, outbox_path))
    alerts = fresh.select("channel", F.col("subject").alias("metric"), "ts")
    stored = read_if_present(spark, chart_path, CHART_SCHEMA)
    new = alerts.join(stored.select(*keys).distinct(), keys, "left_anti")
    charts = new.join(tsm.chart_data(check.long, check.band), "metric").select(
        *[F.col(column.split()[0]) for column in CHART_SCHEMA.split(", ")])
    charts.coalesce(1).write.mode("append").parquet(chart_path)
    delivered = ob.deliver(spark, fresh, outbox_path, staging_path).select(
        "channel", F.col("subject").alias("metric"), "ts")
    return read_if_present(spark, chart_path, CHART_SCHEMA).join(delivered, keys, "left_semi")


# Reference SQL (DuckDB) -------------------------------------------------------
# Written over a ``checks`` CTE of as_of times, so one text covers a single
# check and the replay of a whole day.

FIT_SQL = """
WITH checks AS (SELECT CAST(x AS TIMESTAMP) AS as_of FROM (VALUES {checks}) t(x)),
cb AS (
  SELECT as_of, CAST(CAST(as_of AS DATE) - {lookback} AS TIMESTAMP) AS start,
         time_bucket(INTERVAL {grain} MINUTE, as_of) AS open_start FROM checks),
b AS (
  SELECT time_bucket(INTERVAL {grain} MINUTE, time) AS ts, count(*) AS nrows,
         count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions
  WHERE time >= (SELECT min(start) FROM cb) AND time < (SELECT max(open_start) FROM cb)
  GROUP BY 1),
g AS (
  SELECT as_of, unnest(generate_series(start, open_start - INTERVAL {grain} MINUTE,
                                       INTERVAL {grain} MINUTE)) AS ts
  FROM cb WHERE open_start > start),
series AS (
  SELECT g.as_of, g.ts, CAST(g.ts AS DATE) AS date, strftime(g.ts, '%H:%M') AS hm,
         CAST(coalesce(b.users, 0) AS BIGINT) AS users,
         CAST(coalesce(b.views, 0) AS BIGINT) AS views,
         CAST(coalesce(b.likes, 0) AS BIGINT) AS likes,
         CAST(coalesce(b.likes, 0) AS DOUBLE) / nullif(coalesce(b.views, 0), 0) * 100.0 AS ctr
  FROM g LEFT JOIN b ON g.ts = b.ts
  QUALIFY g.ts >= min(CASE WHEN b.nrows > 0 THEN g.ts END) OVER (PARTITION BY g.as_of)),
long AS (
  SELECT as_of, 'users' AS metric, ts, date, hm, CAST(users AS DOUBLE) AS value FROM series
  UNION ALL SELECT as_of, 'views', ts, date, hm, CAST(views AS DOUBLE) FROM series
  UNION ALL SELECT as_of, 'likes', ts, date, hm, CAST(likes AS DOUBLE) FROM series
  UNION ALL SELECT as_of, 'ctr', ts, date, hm, ctr FROM series),
w AS (
  SELECT *,
    row_number() OVER o AS pos, count(*) OVER (PARTITION BY as_of, metric) AS n,
    coalesce(sum(value) OVER (o ROWS BETWEEN {half} PRECEDING AND {half} FOLLOWING), 0)
      - 0.5 * (coalesce(lag(value, {half}) OVER o, 0) + coalesce(lead(value, {half}) OVER o, 0))
      AS sm,
    count(value) OVER (o ROWS BETWEEN {half} PRECEDING AND {half} FOLLOWING)
      - 0.5 * (CAST(lag(value, {half}) OVER o IS NOT NULL AS INTEGER)
               + CAST(lead(value, {half}) OVER o IS NOT NULL AS INTEGER)) AS wt
  FROM long WINDOW o AS (PARTITION BY as_of, metric ORDER BY ts)),
t AS (
  SELECT as_of, metric, ts, date, hm, value,
         CASE WHEN pos > {half} AND pos <= n - {half} AND n >= 2 * {period} AND wt > 0
              THEN sm / wt END AS trend
  FROM w),
slots AS (
  SELECT as_of, metric, hm,
         avg(CASE WHEN value IS NOT NULL AND trend IS NOT NULL AND trend <> 0
                  THEN value / trend END) AS m
  FROM t GROUP BY 1, 2, 3),
seas AS (SELECT as_of, metric, hm, m / avg(m) OVER (PARTITION BY as_of, metric) AS seasonal
         FROM slots),
parts AS (
  SELECT t.*, seas.seasonal, t.value / nullif(t.trend * seas.seasonal, 0) AS resid
  FROM t LEFT JOIN seas ON t.as_of = seas.as_of AND t.metric = seas.metric AND t.hm = seas.hm),
profile AS (SELECT as_of, metric, hm, median(seasonal) AS factor FROM parts GROUP BY 1, 2, 3),
levels AS (
  SELECT as_of, metric,
         {level_expr} AS level,
         (quantile_cont(resid, 0.9) - quantile_cont(resid, 0.1))
           * avg(trend) FILTER (WHERE date = CAST(as_of AS DATE) - 1) AS half_width
  FROM parts GROUP BY 1, 2),
fc AS (
  SELECT p.as_of, p.metric, p.hm, p.factor, l.level, p.factor * l.level AS prediction,
         CASE WHEN p.factor * l.level IS NULL THEN 'no_forecast' ELSE 'ok' END AS status,
         l.half_width
  FROM profile p LEFT JOIN levels l ON p.as_of = l.as_of AND p.metric = l.metric),
band AS (
  SELECT as_of, metric, hm, prediction, half_width, prediction - half_width AS pred_low,
         prediction + half_width AS pred_high FROM fc),
judged AS (
  SELECT parts.as_of, parts.metric, parts.ts, parts.date, parts.hm, parts.value, band.prediction,
         band.pred_low, band.pred_high,
         CASE WHEN parts.value IS NULL OR band.pred_low IS NULL OR band.pred_high IS NULL THEN NULL
              ELSE parts.value < band.pred_low OR parts.value > band.pred_high END AS outlier,
         row_number() OVER (PARTITION BY parts.as_of, parts.metric ORDER BY parts.ts DESC) AS rk
  FROM parts LEFT JOIN band
    ON parts.as_of = band.as_of AND parts.metric = band.metric AND parts.hm = band.hm),
pct AS (
  SELECT *, round_even(((value / nullif(prediction, 0) - 1) * 100) * 100, 0) / 100 AS p,
         CAST(CAST(round_even(((value / nullif(prediction, 0) - 1) * 100) * 100, 0) / 100
                   AS DECIMAL(38, 2)) AS VARCHAR) AS ptxt
  FROM judged WHERE rk = 1),
alerts AS (
  SELECT l.as_of, l.metric, l.ts, l.value, l.prediction, l.pred_low, l.pred_high,
         l.outlier AS outlier_last, pr.outlier AS outlier_prev,
         coalesce(l.outlier, false) AND NOT coalesce(pr.outlier, false) AS alert,
         CASE WHEN l.pred_low IS NULL OR l.pred_high IS NULL THEN 'no_forecast'
              WHEN coalesce(l.outlier, false) AND NOT coalesce(pr.outlier, false) THEN 'alert'
              ELSE 'ok' END AS status,
         CASE WHEN l.value IS NULL OR l.prediction IS NULL OR l.prediction = 0 THEN 'n/a'
              ELSE (CASE WHEN l.p > 0 THEN '+' ELSE '' END) || regexp_replace(l.ptxt, '0$', '')
                   || '%' END AS deviation
  FROM pct l LEFT JOIN judged pr ON pr.as_of = l.as_of AND pr.metric = l.metric AND pr.rk = 2),
messages AS (
  SELECT as_of, metric, ts,
         'Metric ' || metric || ':' || chr(10) || 'Current value: '
         || CASE WHEN metric = 'ctr'
                 THEN regexp_replace(CAST(CAST(round_even(value * 100, 0) / 100 AS DECIMAL(38, 2))
                                          AS VARCHAR), '0$', '')
                 ELSE CAST(CAST(value AS BIGINT) AS VARCHAR) END
         || chr(10) || 'Deviation from forecast ' || deviation AS body
  FROM alerts WHERE alert)
{select}
"""

_ALERT_SELECT = ("SELECT metric, ts, value, prediction, pred_low, pred_high, outlier_last, "
                 "outlier_prev, alert, status, deviation FROM alerts")

SELECTS = {
    "mon_series": "SELECT ts, date, hm, users, views, likes, ctr FROM series",
    "mon_decompose": "SELECT metric, ts, hm, value, trend, seasonal, resid FROM parts",
    "mon_profile": "SELECT metric, hm, factor FROM profile",
    "mon_forecast": "SELECT metric, hm, factor, level, prediction, status FROM fc",
    "mon_band": "SELECT metric, hm, prediction, half_width, pred_low, pred_high FROM band",
    "mon_outliers": ("SELECT metric, ts, value, pred_low, pred_high, outlier FROM judged "
                     "WHERE date = CAST(as_of AS DATE)"),
    "mon_alerts": _ALERT_SELECT,
    "mon_monitor": _ALERT_SELECT + " WHERE alert",
    "mon_messages": "SELECT metric, ts, body FROM messages",
    "mon_chart_data": (
        "SELECT band.metric, band.hm, band.prediction, band.pred_low, band.pred_high, "
        "a.value AS actual FROM band LEFT JOIN (SELECT * FROM parts WHERE date = "
        "CAST(as_of AS DATE)) a ON a.as_of = band.as_of AND a.metric = band.metric "
        "AND a.hm = band.hm"),
    "mon_alert_history": _ALERT_SELECT,
    "mon_alert_days": (
        "SELECT CAST(ts AS DATE) AS event_date, metric, count(*) AS checks, "
        "count(*) FILTER (WHERE status = 'no_forecast') AS no_forecast, "
        "count(*) FILTER (WHERE outlier_last) AS outside_band, "
        "count(*) FILTER (WHERE alert) AS alerts, "
        "min(ts) FILTER (WHERE alert) AS first_alert_ts, "
        "max(ts) FILTER (WHERE alert) AS last_alert_ts "
        "FROM alerts GROUP BY 1, 2"),
}

ALERT_RUN_SQL = """
SELECT '{channel}' AS channel, 'alert' AS kind, m.metric AS subject, m.ts, m.body
FROM ({messages}) m
WHERE NOT EXISTS (
  SELECT 1 FROM chat_outbox o
  WHERE o.channel IS NOT DISTINCT FROM '{channel}' AND o.kind IS NOT DISTINCT FROM 'alert'
    AND o.subject IS NOT DISTINCT FROM m.metric AND o.ts IS NOT DISTINCT FROM m.ts)
"""


def monitoring_sql(name: str, checks=None, level_fallback: bool = False,
                   grain: int = GRAIN, lookback: int = LOOKBACK) -> str:
    """Reference SQL of one monitoring query for the given checks."""
    if checks is None:
        checks = {"mon_alert_history": lambda: day_checks(HISTORY_DAY, grain),
                  "mon_alert_days": lambda: range_checks(AUDIT_START_DAY, HISTORY_DAY, grain),
                  }.get(name, lambda: [AS_OF])()
    values = ", ".join(f"('{as_timestamp(c).isoformat(sep=' ')}')" for c in checks)
    period = 1440 // grain
    today = "avg(trend) FILTER (WHERE date = CAST(as_of AS DATE))"
    level = (f"coalesce({today}, arg_max(trend, ts) FILTER (WHERE trend IS NOT NULL))"
             if level_fallback else today)
    return FIT_SQL.format(checks=values, grain=grain, lookback=lookback, half=period // 2,
                          period=period, level_expr=level, select=SELECTS[name])


def alert_run_sql(as_of=AS_OF, channel: str = CHANNEL) -> str:
    messages = monitoring_sql("mon_messages", [as_of])
    return ALERT_RUN_SQL.format(channel=channel, messages=messages)


ALERT_CHARTS_SQL = """
SELECT a.channel, a.subject AS metric, a.ts, c.hm, c.prediction, c.pred_low, c.pred_high, c.actual
FROM ({alerts}) a JOIN ({charts}) c ON a.subject = c.metric
"""


def alert_charts_sql(as_of=AS_OF, channel: str = CHANNEL) -> str:
    return ALERT_CHARTS_SQL.format(alerts=alert_run_sql(as_of, channel), charts=monitoring_sql("mon_chart_data", [as_of]))


BREAKDOWN_SQL = """
WITH alerts AS (
  SELECT DISTINCT subject AS metric, ts FROM chat_outbox
  WHERE kind = 'alert' AND subject IN ('users', 'views', 'likes', 'ctr')
    AND ts - INTERVAL 7 DAY >= (SELECT min(time) FROM feed_actions)),
windows AS (SELECT ts, unnest(range(0, 8)) AS days_back FROM (SELECT DISTINCT ts FROM alerts)),
e AS (
  SELECT w.ts, w.days_back, f.*
  FROM windows w JOIN feed_actions f
    ON f.time >= w.ts - to_days(CAST(w.days_back AS INTEGER))
   AND f.time < w.ts - to_days(CAST(w.days_back AS INTEGER)) + INTERVAL 15 MINUTE),
long AS ({segments}),
s AS (
  SELECT ts, dimension, segment, days_back = 0 AS now, count(DISTINCT (user_id, days_back)) AS users,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM long GROUP BY 1, 2, 3, 4),
p AS (
  SELECT ts, dimension, segment,
         coalesce(sum(users) FILTER (WHERE now), 0) AS u1, coalesce(sum(users) FILTER (WHERE NOT now), 0) / 7.0 AS u0,
         coalesce(sum(views) FILTER (WHERE now), 0) AS v1, coalesce(sum(views) FILTER (WHERE NOT now), 0) / 7.0 AS v0,
         coalesce(sum(likes) FILTER (WHERE now), 0) AS l1, coalesce(sum(likes) FILTER (WHERE NOT now), 0) / 7.0 AS l0
  FROM s GROUP BY 1, 2, 3),
m AS (
  SELECT a.metric, p.ts, dimension, segment,
         CAST(CASE a.metric WHEN 'users' THEN u1 WHEN 'views' THEN v1 WHEN 'likes' THEN l1
              ELSE l1 / nullif(v1, 0) * 100.0 END AS DOUBLE) AS value,
         CAST(CASE a.metric WHEN 'users' THEN u0 WHEN 'views' THEN v0 WHEN 'likes' THEN l0
              ELSE l0 / nullif(v0, 0) * 100.0 END AS DOUBLE) AS expected
  FROM p JOIN alerts a ON a.ts = p.ts)
SELECT *, value - expected AS change FROM m
"""


def breakdown_sql() -> str:
    segments = " UNION ALL ".join(
        f"SELECT ts, days_back, user_id, action, '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment FROM e"
        for d in DIMENSIONS)
    return BREAKDOWN_SQL.format(segments=segments)
