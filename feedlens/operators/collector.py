"""What the collector delivered on each day: repeats, delays, odd values and silence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import floor_to_minutes

GRAIN_MINUTES = 15
LOAD_HOUR = 5
QUARTERS = 24 * 60 // GRAIN_MINUTES


def delivered_days(events: DataFrame, unknown: Column | None = None) -> DataFrame:
    """One row per day from the table's first to its last, days without rows included.

    ``repeated_rows`` counts rows beyond the first copy of a whole row,
    ``late_for_alert`` those received after their quarter hour had ended,
    ``late_for_load`` those received after 05:00 of the next day and
    ``unknown_actions`` those for which ``unknown`` holds (NULL without it).
    Rows without a time belong to no day and are left out.
    """
    quarter = floor_to_minutes("time", GRAIN_MINUTES)
    next_load = F.timestamp_add("HOUR", F.lit(24 + LOAD_HOUR), F.to_date("time").cast("timestamp_ntz"))
    whole = events.where("time is not null").groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    quarters = whole.groupBy(F.to_date("time").alias("found_day"), quarter.alias("quarter")).agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
        rows_where(F.col("received_at") > F.timestamp_add("MINUTE", F.lit(GRAIN_MINUTES), quarter)).alias("late_for_alert"),
        rows_where(F.col("received_at") > next_load).alias("late_for_load"),
        (F.lit(None).cast("long") if unknown is None else rows_where(unknown)).alias("unknown_actions"))
    counts = ["rows", "repeated_rows", "late_for_alert", "late_for_load", "unknown_actions"]
    days = quarters.groupBy("found_day").agg(*[F.sum(c).alias(c) for c in counts],
                                             (QUARTERS - F.count(F.lit(1))).cast("int").alias("silent_quarters"))
    # One row per calendar day by now, so ordering them all is cheap.
    following = F.lead("found_day").over(Window.orderBy("found_day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("found_day"))
    has_rows = F.col("day") == F.col("found_day")
    return (days.withColumn("until", until).withColumn("day", F.explode(F.sequence("found_day", "until")))
            .select("day", *[F.when(has_rows | F.col(c).isNull(), F.col(c)).otherwise(0).alias(c) for c in counts],
                    F.when(has_rows, F.col("silent_quarters")).otherwise(QUARTERS).alias("silent_quarters")))
