"""Visits: runs of one user's events without a long pause.

Events are first reduced to one row per user and clock interval as long as the
allowed pause.  Two events of such an interval always belong to one visit, so
nothing is lost, and a user with very many events has at most 48 rows a day
when runs are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import floor_to_minutes


def events_of_both(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every feed action and every sent message as an event of its user."""
    return (feed.select("user_id", "time", F.lit(1).alias("feed_rows"), F.lit(0).alias("messages"))
            .unionByName(messages.select("user_id", "time", F.lit(0).alias("feed_rows"), F.lit(1).alias("messages"))))


def visits(events: DataFrame, gap_minutes: int = 30, tasks: int | None = None) -> DataFrame:
    """One row per visit: ``day, user_id, started, ended, feed_rows, messages``.

    A visit goes on as long as the next event comes at most ``gap_minutes``
    after the one before, over midnight too; ``day`` is that of its first
    event.  ``gap_minutes`` must divide a day.  Events without a user or time
    belong to no visit.  Users are dealt over ``tasks`` tasks, if given; a number
    that grows with the events bounds what each task holds.
    """
    slots = (events.where("user_id is not null and time is not null")
             .groupBy("user_id", floor_to_minutes("time", gap_minutes).alias("slot"))
             .agg(F.min("time").alias("started"), F.max("time").alias("ended"),
                  F.sum("feed_rows").alias("feed_rows"), F.sum("messages").alias("messages")))
    if tasks:
        slots = slots.repartition(tasks, "user_id")
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("ended").over(in_time), F.col("started"))
    begins = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True))
    return (slots.withColumn("begins", begins.cast("int"))
            .withColumn("number", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "number")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("feed_rows").alias("feed_rows"), F.sum("messages").alias("messages"))
            .select(F.to_date("started").alias("day"), "user_id", "started", "ended", "feed_rows", "messages"))


def visits_per_day(stored: DataFrame) -> DataFrame:
    """Number, users, events and mean length of each day's visits."""
    length = F.timestamp_diff("MICROSECOND", F.col("started"), F.col("ended"))
    per_user = stored.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(F.col("feed_rows") + F.col("messages")).alias("events"),
        F.count_if((F.col("feed_rows") > 0) & (F.col("messages") > 0)).alias("mixed_visits"),
        F.sum(length).alias("length"))
    return per_user.groupBy("day").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("users"), F.sum("events").alias("events"),
        F.sum("mixed_visits").alias("mixed_visits"),
        (F.sum("length") / F.sum("visits") / 1e6).alias("mean_seconds"))
