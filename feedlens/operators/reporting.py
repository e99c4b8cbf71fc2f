"""Daily KPI report: seven-day panels and the day-over-day digest.

All panels cover the seven complete days before the run day ``as_of``.  New
users and new posts need a first-seen day over the *whole* history, so those
aggregates read all rows and filter after the ``min``; filtering first would
make old users look new.  The per-user activity joins feed and messenger on
(day, user) with a full outer join; the seven-day filter is applied to both
inputs before the join, because Catalyst cannot push it through the
coalesced join keys.

KPIs are matched by name and day, never by row position, so a missing row
shows as 0 (counts) or NULL (rates) instead of shifting every comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.literals import literal_rows
from feedlens.functions.text import count_text, decimal_text, percent_change_text
from feedlens.functions.time import as_date, date_lit, on_days

# The nine KPIs of the digest, in report order: (position, name, is a count).
KPIS = [
    (1, "new_users_ads", True),
    (2, "new_users_organic", True),
    (3, "new_posts", True),
    (4, "view_users", True),
    (5, "like_users", True),
    (6, "message_users", True),
    (7, "views_per_user", False),
    (8, "likes_per_user", False),
    (9, "messages_per_user", False),
]

# Digest lines: (line number, KPI name or None for a fixed line, label).
DIGEST_LINES = [
    (2, "new_users_ads", "New users from ads"),
    (3, "new_users_organic", "New users from organic"),
    (4, "new_posts", "New posts"),
    (5, None, "Users who"),
    (6, "view_users", "- view posts"),
    (7, "like_users", "- like posts"),
    (8, "message_users", "- send messages"),
    (9, None, "Actions per user"),
    (10, "views_per_user", "- views"),
    (11, "likes_per_user", "- likes"),
    (12, "messages_per_user", "- messages"),
]

ACTIONS = [("view", "view_users", "views_per_user"),
           ("like", "like_users", "likes_per_user"),
           ("message", "message_users", "messages_per_user")]


def report_window(as_of, days: int = 7) -> tuple[dt.date, dt.date]:
    """The ``days`` complete days before the run day, inclusive."""
    run_day = as_date(as_of)
    return run_day - dt.timedelta(days=days), run_day - dt.timedelta(days=1)


def _in_window(day_col: str, as_of, days: int):
    first, last = report_window(as_of, days)
    return F.col(day_col).between(date_lit(first), date_lit(last))


def new_users_by_source(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Users per (first day, source) for pairs first seen inside the window.

    A user seen under two sources is new under each.
    """
    first = feed.groupBy("user_id", "source").agg(F.to_date(F.min("time")).alias("day"))
    return (first.where(_in_window("day", as_of, days))
            .groupBy("day", "source").agg(F.count(F.lit(1)).alias("users")))


def new_posts(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Posts per day of their first feed event, for days inside the window."""
    first = (feed.where(F.col("post_id").isNotNull())
             .groupBy("post_id").agg(F.to_date(F.min("time")).alias("day")))
    return (first.where(_in_window("day", as_of, days))
            .groupBy("day").agg(F.count(F.lit(1)).alias("posts")))


def user_day_activity(feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Views, likes and messages sent per (day, user) across both products."""
    first, last = report_window(as_of, days)
    feed_days = (feed.where(on_days("time", first, last))
                 .groupBy(F.to_date("time").alias("day"), "user_id")
                 .agg(F.count_if(F.col("action") == "view").alias("views"),
                      F.count_if(F.col("action") == "like").alias("likes")))
    sent_days = (messages.where(on_days("time", first, last))
                 .groupBy(F.to_date("time").alias("day"), "user_id")
                 .agg(F.count(F.lit(1)).alias("messages")))
    return (feed_days.join(sent_days, ["day", "user_id"], "full")
            .fillna(0, subset=["views", "likes", "messages"])
            .select("day", "user_id", "views", "likes", "messages"))


def daily_activity(user_day: DataFrame) -> DataFrame:
    """Active users per action and actions per active user, per day.

    One aggregate feeds both panels so the user-day join is computed once.
    """
    n = F.count(F.lit(1))
    return user_day.groupBy("day").agg(
        F.count_if(F.col("views") > 0).alias("view_users"),
        F.count_if(F.col("likes") > 0).alias("like_users"),
        F.count_if(F.col("messages") > 0).alias("message_users"),
        (F.sum("views") / n).alias("views_per_user"),
        (F.sum("likes") / n).alias("likes_per_user"),
        (F.sum("messages") / n).alias("messages_per_user"))


def active_users(activity: DataFrame) -> DataFrame:
    return activity.select("day", "view_users", "like_users", "message_users")


def actions_per_user(activity: DataFrame) -> DataFrame:
    return activity.select("day", "views_per_user", "likes_per_user", "messages_per_user")


def to_long(activity: DataFrame) -> DataFrame:
    """Six rows per day: measure ``users`` or ``rate`` for each action."""
    entries = []
    for action, users_col, rate_col in ACTIONS:
        entries.append(F.struct(F.lit("users").alias("measure"), F.lit(action).alias("action"),
                                F.col(users_col).cast("double").alias("value")))
        entries.append(F.struct(F.lit("rate").alias("measure"), F.lit(action).alias("action"),
                                F.col(rate_col).cast("double").alias("value")))
    return activity.select("day", F.inline(F.array(*entries)))


def kpi_values(new_users: DataFrame, posts: DataFrame, activity: DataFrame) -> DataFrame:
    """All nine KPIs in long form: (kpi, day, value)."""
    users = new_users.select(
        F.concat(F.lit("new_users_"), F.col("source")).alias("kpi"), "day",
        F.col("users").cast("double").alias("value"))
    post_rows = posts.select(F.lit("new_posts").alias("kpi"), "day",
                             F.col("posts").cast("double").alias("value"))
    wide = [name for _, name, _ in KPIS[3:]]
    act = activity.select("day", F.inline(F.array(*[
        F.struct(F.lit(name).alias("kpi"), F.col(name).cast("double").alias("value"))
        for name in wide])))
    return users.unionByName(post_rows).unionByName(act.select("kpi", "day", "value"))


def day_over_day(kpis_long: DataFrame, as_of) -> DataFrame:
    """Value on the report day, the day before, and the signed percent change."""
    spark = kpis_long.sparkSession
    report_day = as_date(as_of) - dt.timedelta(days=1)
    previous_day = report_day - dt.timedelta(days=1)
    catalogue = literal_rows(spark, KPIS, [("pos", "int"), ("kpi", "string"),
                                           ("is_count", "boolean")])
    pair = (kpis_long.where(F.col("day").isin(report_day, previous_day))
            .groupBy("kpi")
            .agg(F.max(F.when(F.col("day") == date_lit(report_day), F.col("value"))).alias("v"),
                 F.max(F.when(F.col("day") == date_lit(previous_day), F.col("value"))).alias("p")))
    joined = catalogue.join(F.broadcast(pair), "kpi", "left")
    value = F.when(F.col("is_count"), F.coalesce("v", F.lit(0.0))).otherwise(F.col("v"))
    previous = F.when(F.col("is_count"), F.coalesce("p", F.lit(0.0))).otherwise(F.col("p"))
    return (joined.select("pos", "kpi", date_lit(report_day).alias("day"),
                          value.alias("value"), previous.alias("previous"), "is_count")
            .withColumn("change", percent_change_text("value", "previous"))
            .select("pos", "kpi", "day", "value", "previous", "change"))


def digest(changes: DataFrame, as_of) -> DataFrame:
    """One row: the report day and the eleven-line report text."""
    spark = changes.sparkSession
    report_day = as_date(as_of) - dt.timedelta(days=1)
    layout = literal_rows(spark, DIGEST_LINES, [("line", "int"), ("kpi", "string"),
                                                ("label", "string")])
    counts = {name for _, name, is_count in KPIS if is_count}
    value_text = (F.when(F.col("kpi").isin(*counts), count_text("value"))
                  .when(F.col("value").isNull(), F.lit("n/a"))
                  .otherwise(decimal_text("value", 2)))
    kpi_lines = (changes.select("kpi", F.concat(value_text, F.lit(" ("), F.col("change"),
                                                F.lit(")")).alias("figure")))
    body_lines = (layout.join(F.broadcast(kpi_lines), "kpi", "left")
                  .select("line", F.when(F.col("kpi").isNull(), F.col("label"))
                          .otherwise(F.concat_ws(": ", "label", "figure")).alias("text")))
    header = spark.range(1).select(
        F.lit(1).alias("line"),
        F.concat(F.lit("Report for "), F.date_format(date_lit(report_day), "d/M/yyyy")).alias("text"))
    lines = header.unionByName(body_lines)
    ordered = F.array_sort(F.collect_list(F.struct("line", "text")))
    return lines.groupBy().agg(
        F.array_join(F.transform(ordered, lambda x: x["text"]), "\n").alias("body")
    ).select(date_lit(report_day).alias("report_day"), "body")


def panels(new_users: DataFrame, posts: DataFrame, activity: DataFrame) -> DataFrame:
    """The four seven-day chart panels as (panel, series, day, value)."""
    long = to_long(activity)
    return (new_users.select(F.lit("new_users").alias("panel"), F.col("source").alias("series"),
                             "day", F.col("users").cast("double").alias("value"))
            .unionByName(posts.select(F.lit("new_posts").alias("panel"),
                                      F.lit("posts").alias("series"), "day",
                                      F.col("posts").cast("double").alias("value")))
            .unionByName(long.select(
                F.when(F.col("measure") == "users", F.lit("active_users"))
                .otherwise(F.lit("actions_per_user")).alias("panel"),
                F.col("action").alias("series"), "day", "value")))
