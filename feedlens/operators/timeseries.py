"""Seasonal anomaly detection on 15-minute feed metrics.

The event scan reduces the feed to one row per closed time bucket; every
later step works on these bucket series, which are bounded by the lookback
(30 days x 96 buckets) whatever the size of the feed.  All operators carry a
``check`` key (the ``as_of`` time of a check) next to the metric name, so one
plan can evaluate many checks, for example every bucket of a day, with
windows partitioned by (metric, as_of).

Model, per metric and check (a multiplicative seasonal decomposition with a
period of one day):

* trend: centred moving average over one period, half weight at both ends,
  over non-NULL values; NULL for the first and last half period;
* seasonal factor per time-of-day slot: mean of value / trend in the slot,
  scaled so the factors average 1;
* residual: value / (trend * seasonal);
* forecast for a slot: seasonal factor x mean trend of the check's day;
* band: forecast +/- (P90 - P10 of residuals) x mean trend of the day before.

A bucket is an outlier outside its slot's closed band; an alert fires when
the last closed bucket is an outlier and the one before it is not.

Empty buckets are filled with zeros so that positions follow the clock, and
the phase always comes from the time-of-day label, never from row counts.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.literals import literal_rows
from feedlens.functions.text import count_text, decimal_text, percent_change_text
from feedlens.functions.time import as_timestamp, floor_to_minutes, hm_label, ntz_lit

METRICS = ["users", "views", "likes", "ctr"]
CHECK = "as_of"


def _grain_interval(minutes: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def check_bounds(as_of, grain_minutes: int = 15, lookback_days: int = 30):
    """(first included time, start of the open bucket) of one check."""
    ts = as_timestamp(as_of)
    start = dt.datetime.combine(ts.date() - dt.timedelta(days=lookback_days), dt.time())
    minute = (ts.hour * 60 + ts.minute) // grain_minutes * grain_minutes
    open_start = dt.datetime.combine(ts.date(), dt.time()) + dt.timedelta(minutes=minute)
    return start, open_start


def checks_frame(spark: SparkSession, checks: list) -> DataFrame:
    """One row per check time, as ``timestamp_ntz``."""
    rows = [(as_timestamp(c).isoformat(sep=" "),) for c in checks]
    return literal_rows(spark, rows, [(CHECK, "timestamp_ntz")])


def bucket_counts(feed: DataFrame, start, end, grain_minutes: int = 15,
                  approx_users: bool = False) -> DataFrame:
    """Rows, distinct users, views and likes per bucket of ``[start, end)``.

    Exact users take two aggregation steps, (bucket, user) then bucket, so the
    shuffle carries one row per active user and bucket whatever the skew of
    single users.  ``approx_users`` replaces them with a HyperLogLog sketch
    (1 % relative standard deviation) and one step.
    """
    rows = feed.where((F.col("time") >= ntz_lit(start)) & (F.col("time") < ntz_lit(end)))
    bucket = floor_to_minutes("time", grain_minutes).alias("ts")
    is_view = (F.col("action") == "view").cast("bigint")
    is_like = (F.col("action") == "like").cast("bigint")
    if approx_users:
        return rows.groupBy(bucket).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("user_id", 0.01).alias("users"),
            F.sum(is_view).alias("views"), F.sum(is_like).alias("likes"))
    per_user = rows.groupBy(bucket, "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(is_view).alias("views"),
        F.sum(is_like).alias("likes"))
    return per_user.groupBy("ts").agg(
        F.sum("rows").alias("rows"), F.count("user_id").alias("users"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"))


def metric_series(feed: DataFrame, checks: list, grain_minutes: int = 15,
                  lookback_days: int = 30, approx_users: bool = False) -> DataFrame:
    """Closed buckets of each check's lookback, gap-filled with zeros.

    One row per (as_of, ts) from the first bucket holding a row to the last
    closed bucket before ``as_of``: ts, date, hm, users, views, likes, and
    ``ctr = likes / views * 100`` (NULL without views).  Late rows count by
    event time.
    """
    bounds = [check_bounds(c, grain_minutes, lookback_days) for c in checks]
    first = min(b[0] for b in bounds)
    last = max(b[1] for b in bounds)
    buckets = bucket_counts(feed, first, last, grain_minutes, approx_users)
    spread = min(len(checks), shuffle_partitions(feed.sparkSession))
    return series_from_buckets(buckets, checks_frame(feed.sparkSession, checks),
                               grain_minutes, lookback_days, spread)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def series_from_buckets(buckets: DataFrame, checks: DataFrame, grain_minutes: int = 15,
                        lookback_days: int = 30, partitions: int | None = None) -> DataFrame:
    """Gap-filled series per check from per-bucket counts.

    ``buckets`` holds (ts, rows, users, views, likes) for non-empty buckets
    and ``checks`` one ``as_of`` per check.  The bucket table is bounded by
    the span of the checks' lookbacks over the grain, so it is broadcast.

    The checks are hashed over ``partitions`` tasks (default: the shuffle
    partitions) before each expands into its lookback grid.  A fixed count
    keeps adaptive execution from merging the tiny check table into one
    task, and every later window and aggregate keyed by the check reuses
    this partitioning instead of running the whole grid in one place.
    """
    checks = checks.repartition(partitions or shuffle_partitions(checks.sparkSession), CHECK)
    day = F.to_date(CHECK)
    start = F.date_sub(day, lookback_days).cast("timestamp_ntz")
    minute = F.floor((F.hour(CHECK) * 60 + F.minute(CHECK)) / grain_minutes) * grain_minutes
    open_start = F.timestamp_add("MINUTE", minute, day.cast("timestamp_ntz"))
    step = _grain_interval(grain_minutes)
    grid = (checks.select(CHECK, start.alias("_start"), open_start.alias("_open"))
            .where(F.col("_open") > F.col("_start"))
            .select(CHECK, F.explode(F.sequence("_start", F.col("_open") - step, step)).alias("ts")))
    joined = grid.join(F.broadcast(buckets.select("ts", "rows", "users", "views", "likes")),
                       "ts", "left")
    first_row = Window.partitionBy(CHECK)
    trimmed = (joined.withColumn("_first", F.min(F.when(F.col("rows") > 0, F.col("ts")))
                                 .over(first_row))
               .where(F.col("ts") >= F.col("_first")))
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("users", "views", "likes")}
    return trimmed.select(
        CHECK, "ts", F.to_date("ts").alias("date"), hm_label("ts").alias("hm"),
        counts["users"].alias("users"), counts["views"].alias("views"),
        counts["likes"].alias("likes"),
        (F.try_divide(counts["likes"], counts["views"]) * 100.0).alias("ctr"))


def to_metric_rows(series: DataFrame, metrics=METRICS) -> DataFrame:
    """Series in long form: one row per (as_of, metric, ts) with a double value."""
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
               for m in metrics]
    return series.select(CHECK, "ts", "date", "hm", F.inline(F.array(*entries))).select(
        CHECK, "metric", "ts", "date", "hm", "value")


def with_trend(long: DataFrame, period: int = 96) -> DataFrame:
    """Rows with the centred moving-average trend of their series."""
    keys = [CHECK, "metric"]
    half = period // 2
    ordered = Window.partitionBy(*keys).orderBy("ts")
    whole = Window.partitionBy(*keys)
    span = ordered.rowsBetween(-half, half)
    v = F.col("value")
    pos = F.row_number().over(ordered)
    n = F.count(F.lit(1)).over(whole)
    total = F.coalesce(F.sum(v).over(span), F.lit(0.0))
    weight = F.count(v).over(span).cast("double")
    if period % 2 == 0:
        lo, hi = F.lag(v, half).over(ordered), F.lead(v, half).over(ordered)
        total = total - 0.5 * (F.coalesce(lo, F.lit(0.0)) + F.coalesce(hi, F.lit(0.0)))
        weight = weight - 0.5 * (lo.isNotNull().cast("double") + hi.isNotNull().cast("double"))
    staged = long.select(*long.columns, pos.alias("_pos"), n.alias("_n"),
                         total.alias("_sum"), weight.alias("_w"))
    inner = ((F.col("_pos") > half) & (F.col("_pos") <= F.col("_n") - half)
             & (F.col("_n") >= 2 * period) & (F.col("_w") > 0))
    return staged.select(*long.columns, F.when(inner, F.col("_sum") / F.col("_w")).alias("trend"))


def slot_factors(trended: DataFrame) -> DataFrame:
    """Seasonal factor per (as_of, metric, hm): mean ratio to trend, scaled to average 1."""
    keys = [CHECK, "metric"]
    v = F.col("value")
    ratio = F.when(v.isNotNull() & F.col("trend").isNotNull() & (F.col("trend") != 0),
                   v / F.col("trend"))
    slots = trended.groupBy(*keys, "hm").agg(F.avg(ratio).alias("_m"))
    usual = F.avg("_m").over(Window.partitionBy(*keys))
    return slots.select(*keys, "hm", F.try_divide(F.col("_m"), usual).alias("seasonal"))


def with_factors(trended: DataFrame, factors: DataFrame) -> DataFrame:
    """Trend, seasonal factor and residual per row."""
    keys = [CHECK, "metric"]
    out = trended.join(factors, keys + ["hm"], "left")
    return out.select(*keys, "ts", "date", "hm", "value", "trend", "seasonal",
                      F.try_divide(F.col("value"), F.col("trend") * F.col("seasonal"))
                      .alias("resid"))


def decompose(long: DataFrame, period: int = 96) -> DataFrame:
    """Trend, seasonal factor and residual per (as_of, metric, ts)."""
    trended = with_trend(long, period)
    return with_factors(trended, slot_factors(trended))


def seasonal_profile(parts: DataFrame) -> DataFrame:
    """Median seasonal factor per (as_of, metric, hm) slot."""
    return parts.groupBy(CHECK, "metric", "hm").agg(F.median("seasonal").alias("factor"))


def fit_levels(parts: DataFrame) -> DataFrame:
    """Per (as_of, metric): today's and the latest trend, yesterday's trend, residual spread.

    One aggregate serves both the forecast level and the band width.
    """
    keys = [CHECK, "metric"]
    today = F.col("date") == F.to_date(CHECK)
    yesterday = F.col("date") == F.date_sub(F.to_date(CHECK), 1)
    return parts.groupBy(*keys).agg(
        F.avg(F.when(today, F.col("trend"))).alias("today_level"),
        F.max_by(F.col("trend"), F.when(F.col("trend").isNotNull(), F.col("ts")))
        .alias("latest_level"),
        F.avg(F.when(yesterday, F.col("trend"))).alias("yesterday_level"),
        F.percentile(F.col("resid"), F.array(F.lit(0.1), F.lit(0.9))).alias("_p")
    ).select(*keys, "today_level", "latest_level", "yesterday_level",
             (F.col("_p")[1] - F.col("_p")[0]).alias("spread"))


def forecast(levels: DataFrame, profile: DataFrame, level_fallback: bool = False) -> DataFrame:
    """Factor x mean trend of the check's day, per slot.

    Without ``level_fallback`` there is no forecast until the check's day has
    a trend value (the trend lags half a period); with it, the latest trend
    value stands in.
    """
    keys = [CHECK, "metric"]
    level = (F.coalesce("today_level", "latest_level") if level_fallback
             else F.col("today_level"))
    out = profile.join(levels.select(*keys, level.alias("level")), keys, "left")
    prediction = F.col("factor") * F.col("level")
    return out.select(*keys, "hm", "factor", "level", prediction.alias("prediction"),
                      F.when(prediction.isNull(), F.lit("no_forecast")).otherwise(F.lit("ok"))
                      .alias("status"))


def forecast_band(levels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Prediction +/- (P90 - P10 of residuals) x mean trend of the day before."""
    keys = [CHECK, "metric"]
    half = levels.select(*keys, (F.col("spread") * F.col("yesterday_level")).alias("half_width"))
    out = predictions.join(half, keys, "left")
    return out.select(*keys, "hm", "prediction", "half_width",
                      (F.col("prediction") - F.col("half_width")).alias("pred_low"),
                      (F.col("prediction") + F.col("half_width")).alias("pred_high"))


def _outside(value: Column, low: Column, high: Column) -> Column:
    return F.when(value.isNotNull() & low.isNotNull() & high.isNotNull(),
                  (value < low) | (value > high))


def flag_outliers(long: DataFrame, band: DataFrame) -> DataFrame:
    """Buckets of the check's day against the band of their own slot."""
    keys = [CHECK, "metric"]
    today = long.where(F.col("date") == F.to_date(CHECK))
    out = today.join(band.select(*keys, "hm", "pred_low", "pred_high"), keys + ["hm"], "left")
    return out.select(*keys, "ts", "value", "pred_low", "pred_high",
                      _outside(F.col("value"), F.col("pred_low"), F.col("pred_high"))
                      .alias("outlier"))


def detect_alerts(long: DataFrame, band: DataFrame) -> DataFrame:
    """Per (as_of, metric): the last closed bucket, its band and the alert decision."""
    keys = [CHECK, "metric"]
    latest = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    last_two = (long.withColumn("_rank", F.row_number().over(latest))
                .where(F.col("_rank") <= 2))
    judged = last_two.join(band.select(*keys, "hm", "prediction", "pred_low", "pred_high"),
                           keys + ["hm"], "left")
    judged = judged.withColumn("_out", _outside(F.col("value"), F.col("pred_low"),
                                                F.col("pred_high")))
    last = F.col("_rank") == 1
    rows = judged.groupBy(*keys).agg(
        F.max(F.when(last, F.col("ts"))).alias("ts"),
        F.first(F.when(last, F.struct("value", "prediction", "pred_low", "pred_high", "_out")),
                ignorenulls=True).alias("_last"),
        F.first(F.when(F.col("_rank") == 2, F.struct(F.col("_out").alias("o"))),
                ignorenulls=True).alias("_prev"))
    outlier_last = F.col("_last._out")
    outlier_prev = F.col("_prev.o")
    alert = F.coalesce(outlier_last, F.lit(False)) & ~F.coalesce(outlier_prev, F.lit(False))
    no_band = F.col("_last.pred_low").isNull() | F.col("_last.pred_high").isNull()
    return rows.select(
        *keys, "ts", F.col("_last.value").alias("value"),
        F.col("_last.prediction").alias("prediction"),
        F.col("_last.pred_low").alias("pred_low"), F.col("_last.pred_high").alias("pred_high"),
        outlier_last.alias("outlier_last"), outlier_prev.alias("outlier_prev"),
        alert.alias("alert"),
        F.when(no_band, F.lit("no_forecast")).when(alert, F.lit("alert")).otherwise(F.lit("ok"))
        .alias("status"),
        percent_change_text(F.col("_last.value"), F.col("_last.prediction")).alias("deviation"))


def complete_alerts(alerts: DataFrame, checks: DataFrame, grain_minutes: int = 15,
                    metrics=METRICS) -> DataFrame:
    """One row for every check and metric: ``no_forecast`` where there is no series yet."""
    minute = F.floor((F.hour(CHECK) * 60 + F.minute(CHECK)) / grain_minutes) * grain_minutes
    last_closed = F.timestamp_add("MINUTE", minute - grain_minutes,
                                  F.to_date(CHECK).cast("timestamp_ntz"))
    expected = checks.select(CHECK, last_closed.alias("_ts"),
                             F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    defaults = {"ts": F.col("_ts"), "alert": F.lit(False), "status": F.lit("no_forecast"),
                "deviation": F.lit("n/a")}
    return expected.join(alerts, [CHECK, "metric"], "left").select(
        *[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
          for c in alerts.columns])


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Per day of the judged bucket and metric: how noisy the checks were.

    ``checks`` counts replayed checks, ``no_forecast`` those without a band,
    ``outside_band`` those whose bucket lay outside it and ``alerts`` those
    that fired, with the first and last bucket that fired.
    """
    fired = F.col("alert")
    return (alerts.groupBy(F.to_date("ts").alias("event_date"), "metric")
            .agg(F.count(F.lit(1)).alias("checks"),
                 F.count_if(F.col("status") == "no_forecast").alias("no_forecast"),
                 F.count_if(F.col("outlier_last")).alias("outside_band"),
                 F.count_if(fired).alias("alerts"),
                 F.min(F.when(fired, F.col("ts"))).alias("first_alert_ts"),
                 F.max(F.when(fired, F.col("ts"))).alias("last_alert_ts")))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alert text: metric, current value and signed deviation from the forecast."""
    value_text = F.when(F.col("metric") == "ctr", decimal_text("value", 2)).otherwise(
        count_text("value"))
    body = F.concat(F.lit("Metric "), F.col("metric"), F.lit(":\nCurrent value: "), value_text,
                    F.lit("\nDeviation from forecast "), F.col("deviation"))
    return alerts.select(CHECK, "metric", "ts", body.alias("body"))


def chart_data(long: DataFrame, band: DataFrame) -> DataFrame:
    """Forecast, band and the check day's actual value for every slot."""
    keys = [CHECK, "metric"]
    actual = (long.where(F.col("date") == F.to_date(CHECK))
              .select(*keys, "hm", F.col("value").alias("actual")))
    return (band.join(actual, keys + ["hm"], "left")
            .select(*keys, "hm", "prediction", "pred_low", "pred_high", "actual"))


class Fit:
    """All stages of one monitoring run, sharing one bucket scan.

    Stages are built on first use, so a job that needs only the series does
    not pay for analysing the whole model.
    """

    def __init__(self, feed: DataFrame | None, checks, grain_minutes: int = 15,
                 lookback_days: int = 30, level_fallback: bool = False,
                 approx_users: bool = False, buckets: DataFrame | None = None):
        """Fit from the raw ``feed`` and a list of check times, or from stored
        per-bucket counts ``buckets`` and a DataFrame of checks."""
        if 1440 % grain_minutes:
            raise ValueError("grain must divide a day")
        self.feed, self.checks, self.buckets = feed, checks, buckets
        self.grain, self.lookback = grain_minutes, lookback_days
        self.level_fallback, self.approx_users = level_fallback, approx_users
        self.period = 1440 // grain_minutes

    @cached_property
    def series(self) -> DataFrame:
        if self.buckets is not None:
            return series_from_buckets(self.buckets, self.checks, self.grain, self.lookback)
        return metric_series(self.feed, list(self.checks), self.grain, self.lookback,
                             self.approx_users)

    @cached_property
    def long(self) -> DataFrame:
        return to_metric_rows(self.series)

    @cached_property
    def trended(self) -> DataFrame:
        return with_trend(self.long, self.period)

    @cached_property
    def factors(self) -> DataFrame:
        return slot_factors(self.trended)

    @cached_property
    def parts(self) -> DataFrame:
        return with_factors(self.trended, self.factors)

    @cached_property
    def profile(self) -> DataFrame:
        """The slot factor is constant within a slot, so it is its own median."""
        return self.factors.withColumnRenamed("seasonal", "factor")

    @cached_property
    def levels(self) -> DataFrame:
        return fit_levels(self.parts)

    @cached_property
    def forecast(self) -> DataFrame:
        return forecast(self.levels, self.profile, self.level_fallback)

    @cached_property
    def band(self) -> DataFrame:
        return forecast_band(self.levels, self.forecast)

    @cached_property
    def alerts(self) -> DataFrame:
        checks = (self.checks if self.buckets is not None
                  else checks_frame(self.feed.sparkSession, list(self.checks)))
        return complete_alerts(detect_alerts(self.long, self.band), checks, self.grain)
