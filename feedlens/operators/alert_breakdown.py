"""Which segments moved a metric in the quarter hour of an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import floor_to_minutes
from feedlens.operators.timeseries import METRICS

DIMENSIONS = ["os", "gender", "source", "age", "exp_group"]
BASELINE_DAYS = 7
BROADCAST_WINDOWS = 100_000


def alert_windows(alerts: DataFrame, grain_minutes: int = 15) -> DataFrame:
    """The bucket of each alerted time (``days_back`` 0) and its baselines, one per day before.

    ``slot`` is a clock interval that the window touches: one if the window
    starts with it, else two.  Events find their windows by it.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grain_minutes))
    days = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))).alias("days_back")
    windows = (alerts.select("ts").distinct().select("ts", days)
               .withColumn("start", F.col("ts") - F.make_dt_interval(F.col("days_back")))
               .withColumn("end", F.col("start") + span))
    first = floor_to_minutes("start", grain_minutes)
    return windows.withColumn("slot", F.explode(F.filter(F.array(first, first + span), lambda s: s < F.col("end"))))


def explain_alerts(alerts: DataFrame, feed: DataFrame, grain_minutes: int = 15) -> DataFrame:
    """Value, expected value and change of every segment of an alerted metric.

    ``alerts`` holds distinct (metric, ts).  A metric's expected value is its
    mean in the same quarter hour of the seven days before, for ``ctr`` the
    ratio over all of them.  Alerts whose first baseline starts before the
    feed have no rows.  Events are matched to all windows in one scan and
    reduced to users before they are counted for each dimension; up to
    ``BROADCAST_WINDOWS`` windows are sent to every task, more are joined by a
    shuffle.
    """
    begin = feed.agg(F.min("time").alias("t")).scalar()
    known = alerts.where(F.col("ts") - F.make_dt_interval(F.lit(BASELINE_DAYS)) >= begin)
    windows = alert_windows(known, grain_minutes)
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    in_window = (feed.withColumn("slot", floor_to_minutes("time", grain_minutes)).join(windows, "slot")
                 .where("time >= start and time < end"))
    current = F.col("days_back") == 0
    views, likes = (F.count_if(F.col("action") == action).alias(f"{action}s") for action in ("view", "like"))
    per_user = in_window.groupBy("ts", "days_back", "user_id", *DIMENSIONS).agg(views, likes)
    segment = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                                 for d in DIMENSIONS]))
    keys = ["ts", "dimension", "segment"]
    per_segment = (per_user.select("ts", "days_back", "user_id", "views", "likes", segment)
                   .groupBy(*keys, "days_back", "user_id").agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
                   .groupBy(*keys).agg(*[F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(f"{c}_{name}")
                                         for c in ("views", "likes") for name, when in (("now", current), ("before", ~current))],
                                       F.count(F.when(current, F.col("user_id"))).alias("users_now"),
                                       F.count(F.when(~current, F.col("user_id"))).alias("users_before")))
    ctr = [F.struct(F.lit("ctr").alias("metric"), *[(F.try_divide(F.col(f"likes_{t}"), F.col(f"views_{t}")) * 100.0)
                                                    .cast("double").alias(name) for t, name in (("now", "value"), ("before", "expected"))])]
    counts = [F.struct(F.lit(m).alias("metric"), F.col(f"{m}_now").cast("double").alias("value"),
                       (F.col(f"{m}_before") / float(BASELINE_DAYS)).alias("expected")) for m in METRICS if m != "ctr"]
    values = per_segment.select(*keys, F.inline(F.array(*counts, *ctr)))
    return values.join(known, ["metric", "ts"]).select(
        "metric", *keys, "value", "expected", (F.col("value") - F.col("expected")).alias("change"))
