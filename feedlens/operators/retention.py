"""Retention of new users: who comes back on which day after joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import as_date, date_lit, midnight


def active_days(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Per user: ``joins``, an array of (source, first feed day), and ``days``, all days with any activity.

    Each event table is first reduced to distinct (user, source, day) rows,
    so the step that gathers a user's days holds at most a few per day.
    """
    day = F.to_date("time").alias("day")
    before = F.col("time") < midnight(as_of)
    rows = (feed.where(before).select("user_id", day, F.struct("source").alias("joined"))
            .unionByName(messages.where(before).select("user_id", day), allowMissingColumns=True).distinct())
    first = rows.groupBy("user_id", "joined").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
    return first.groupBy("user_id").agg(
        F.collect_list(F.when(F.col("joined").isNotNull(), F.struct("joined.source", "first"))).alias("joins"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"))


def cohort_retention(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Share of each day's new users per source who are active on every later day before ``as_of``.

    A user joins once under every source, on the day of the first feed row
    with it; activity is a feed row under any source or a sent message.
    Returns ``cohort_day, source, day_offset, cohort_users, active_users,
    retention`` for every offset up to the last complete day, zeros included.
    """
    joined = active_days(feed, messages, as_of).select("days", F.inline("joins"))
    since = F.datediff("day", F.col("cohort_day"))
    active = (joined.select(F.col("first").alias("cohort_day"), "source", F.explode("days").alias("day"))
              .where("day >= cohort_day")
              .groupBy("cohort_day", "source", since.alias("day_offset")).agg(F.count(F.lit(1)).alias("n")))
    # One row per cohort holds its counts by offset; everybody is active on the day of joining.
    cohorts = active.groupBy("cohort_day", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("day_offset", "n"))).alias("by_offset"))
    last = F.datediff(date_lit(as_date(as_of)), F.col("cohort_day")) - 1
    users = F.col("by_offset")[0]
    return (cohorts.select("cohort_day", "source", users.alias("cohort_users"), "by_offset",
                           F.explode(F.sequence(F.lit(0), last)).alias("day_offset"))
            .withColumn("active_users", F.coalesce(F.try_element_at("by_offset", "day_offset"), F.lit(0)).cast("bigint"))
            .select("cohort_day", "source", "day_offset", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))
