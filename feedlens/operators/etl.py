"""Daily ETL: what each audience segment did on each day.

The job reduces both event tables to one row per (day, user) before any join,
so the joins and the final rollup work on user-day grain rather than event
grain.  Every step is a plain aggregate or an equi-join; adaptive execution
chooses broadcast or sort-merge from the real sizes.

Two joins keep only one side, on purpose, because the stored rollup has
always been defined that way:

* messages received are attached to *senders* only, so a user who only
  received on a day has no messenger row;
* messenger counts are attached to *feed* users only, so a user without feed
  activity that day is absent from the rollup.

``users_sent`` and ``users_received`` are sums of per-user distinct counts, so
at segment level they count sender-receiver pairs, and a user with two
(gender, age, os) tuples on a day adds their messages to both segments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import as_timestamp, midnight, ntz_lit, on_days

MEASURES = ["views", "likes", "messages_received", "messages_sent",
            "users_received", "users_sent"]
MESSAGE_MEASURES = ["messages_sent", "users_sent", "messages_received", "users_received"]
SEGMENT_KEYS = ["event_date", "gender", "os", "age"]


def _on_days(events: DataFrame, start_day, end_day) -> DataFrame:
    """Events of ``[start_day, end_day]``, or all events when both are None."""
    if start_day is None and end_day is None:
        return events
    return events.where(on_days("time", start_day, end_day))


def changed_days(feed: DataFrame, messages: DataFrame, since, before: dt.date) -> list[dt.date]:
    """Days before ``before`` that ended, or gained events, since a time; ascending."""
    recent = (F.col("received_at") > ntz_lit(since)) | (F.col("time") >= midnight(as_timestamp(since)))
    days = [rows.where(recent & (F.col("time") < midnight(before))).select(F.to_date("time").alias("day")).distinct()
            for rows in (feed, messages)]
    return sorted(row.day for row in days[0].union(days[1]).distinct().collect())


def on_any_day(events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Events of the given days, as few ranges of time that reach the Parquet scan."""
    runs: list[list[dt.date]] = []
    for day in days:
        if runs and day - runs[-1][1] == dt.timedelta(days=1):
            runs[-1][1] = day
        else:
            runs.append([day, day])
    wanted = F.lit(False)
    for first, last in runs:
        wanted = wanted | on_days("time", first, last)
    return events.where(wanted)


def daily_feed(feed: DataFrame, start_day, end_day) -> DataFrame:
    """Likes and views per (event_date, user_id, gender, age, os).

    Actions count only when spelled exactly ``like`` or ``view``; a tuple
    holding only other spellings still appears with zeros.  NULL dimensions
    form their own tuple.
    """
    return (_on_days(feed, start_day, end_day)
            .groupBy(F.to_date("time").alias("event_date"), "user_id", "gender", "age", "os")
            .agg(F.count_if(F.col("action") == "like").alias("likes"),
                 F.count_if(F.col("action") == "view").alias("views")))


def daily_messages(messages: DataFrame, start_day, end_day) -> DataFrame:
    """Messenger counts per (event_date, sender).

    ``messages_sent`` counts the sender's rows with a receiver and
    ``users_sent`` their distinct receivers; ``messages_received`` and
    ``users_received`` count rows addressed to the user and their distinct
    senders, 0 when none.  A message to oneself is both sent and received.
    """
    day = _on_days(messages, start_day, end_day).select(
        F.to_date("time").alias("event_date"), "user_id", "receiver_id")
    sent = day.groupBy("event_date", "user_id").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"))
    received = (day.where(F.col("receiver_id").isNotNull())
                .groupBy("event_date", F.col("receiver_id").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("messages_received"),
                     F.count_distinct("user_id").alias("users_received")))
    return (sent.join(received, ["event_date", "user_id"], "left")
            .fillna(0, subset=["messages_received", "users_received"])
            .select("event_date", "user_id", *MESSAGE_MEASURES))


def user_activity(feed_day: DataFrame, messages_day: DataFrame) -> DataFrame:
    """Feed users of each day with their messenger counts, zero-filled.

    Only measures are filled; a NULL dimension stays NULL and is its own
    segment later on.
    """
    return (feed_day.join(messages_day, ["event_date", "user_id"], "left")
            .fillna(0, subset=MESSAGE_MEASURES)
            .select("event_date", "user_id", "gender", "age", "os", "likes", "views",
                    *MESSAGE_MEASURES))


def segment_rollup(activity: DataFrame) -> DataFrame:
    """Six measures summed per (event_date, gender, os, age)."""
    return (activity.groupBy(*SEGMENT_KEYS)
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES]))


def daily_segments(feed: DataFrame, messages: DataFrame, start_day, end_day) -> DataFrame:
    """The whole daily ETL for a range of days, as one plan."""
    return segment_rollup(user_activity(daily_feed(feed, start_day, end_day),
                                        daily_messages(messages, start_day, end_day)))


def segment_history_check(stored: DataFrame) -> DataFrame:
    """Day-by-day health of a stored segment table.

    ``repeated_rows`` counts rows beyond the first copy of a whole row (a day
    appended twice), ``duplicated_segments`` counts segments held by more than
    one row, and ``views`` / ``likes`` are summed over distinct whole rows so a
    doubled day counts once.
    """
    cols = stored.columns
    whole = stored.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_segment = (whole.groupBy(F.to_date("event_date").alias("event_date"), "gender", "os", "age")
                   .agg(F.sum("copies").alias("seg_rows"),
                        F.count(F.lit(1)).alias("distinct_rows"),
                        F.sum("views").alias("views"),
                        F.sum("likes").alias("likes")))
    return (per_segment.groupBy("event_date")
            .agg(F.sum("seg_rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("segments"),
                 (F.sum("seg_rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
                 F.count_if(F.col("seg_rows") > 1).alias("duplicated_segments"),
                 F.sum("views").cast("bigint").alias("views"),
                 F.sum("likes").cast("bigint").alias("likes")))


STALE_COMPARED = ["views", "likes", "messages_sent"]


def stale_days(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare a stored segment table with a fresh rollup, day by day.

    Both sides are tagged and grouped together by segment, which matches NULL
    dimensions as equal and lets the sums combine map-side; no join is
    needed.  A stored segment held by several rows is summed, so a day
    appended twice shows up as differing.  Per day:

    * ``missing_segments``: in the fresh rollup, not stored;
    * ``extra_segments``: stored, not in the fresh rollup;
    * ``differing_segments``: on both sides with any of the six measures
      different;
    * ``status``: ``match``, ``differ``, ``not_loaded`` (events but no stored
      rows) or ``no_events`` (stored rows but no events, such as days past
      the events' retention).
    """
    stored_side = stored.select(
        F.to_date("event_date").alias("event_date"), "gender", "os", "age",
        F.lit(True).alias("stored"), F.lit(1).alias("n"),
        *[F.col(m).cast("bigint").alias(m) for m in MEASURES])
    fresh_side = fresh.select(
        F.col("event_date").cast("date").alias("event_date"), "gender", "os", "age",
        F.lit(False).alias("stored"), F.lit(1).alias("n"),
        *[F.col(m).cast("bigint").alias(m) for m in MEASURES])
    is_stored = F.col("stored")
    per_segment = (stored_side.unionByName(fresh_side)
                   .groupBy(*SEGMENT_KEYS)
                   .agg(F.sum(F.when(is_stored, F.col("n"))).alias("stored_rows"),
                        F.count_if(~is_stored).alias("fresh_rows"),
                        *[F.sum(F.when(is_stored, F.col(m))).alias(f"s_{m}") for m in MEASURES],
                        *[F.sum(F.when(~is_stored, F.col(m))).alias(f"f_{m}") for m in MEASURES]))
    in_stored = F.col("stored_rows").isNotNull()
    in_fresh = F.col("fresh_rows") > 0
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"s_{m}").eqNullSafe(F.col(f"f_{m}"))
    days = (per_segment.groupBy("event_date")
            .agg(F.coalesce(F.sum("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
                 F.count_if(in_stored).alias("stored_segments"),
                 F.count_if(in_fresh).alias("fresh_segments"),
                 F.count_if(in_fresh & ~in_stored).alias("missing_segments"),
                 F.count_if(in_stored & ~in_fresh).alias("extra_segments"),
                 F.count_if(in_stored & in_fresh & differs).alias("differing_segments"),
                 *[c for m in STALE_COMPARED for c in (
                     F.coalesce(F.sum(f"s_{m}"), F.lit(0)).cast("bigint").alias(f"stored_{m}"),
                     F.coalesce(F.sum(f"f_{m}"), F.lit(0)).cast("bigint").alias(f"fresh_{m}"))]))
    status = (F.when(F.col("stored_segments") == 0, "not_loaded")
              .when(F.col("fresh_segments") == 0, "no_events")
              .when((F.col("missing_segments") + F.col("extra_segments")
                     + F.col("differing_segments")) == 0, "match")
              .otherwise("differ"))
    return days.select("event_date", status.alias("status"),
                       *[c for c in days.columns if c != "event_date"])
