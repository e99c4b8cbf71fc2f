"""Validated ingest of raw event files into day-partitioned stores.

Raw files are read with the declared schema, each row is checked against
the table's rules, and one write stores accepted and rejected rows side by
side, partitioned by ``status`` and ``event_date``: one scan of the raw
range, one commit.  Rejected rows carry the first rule they broke in
``reason`` and never reach the accepted partitions.  Reloading a range of
days replaces exactly those days (see ``feedlens.sources.store``).

Rows are kept as they are: repeated identical rows stay, NULL dimensions
stay NULL, and lateness plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.time import on_days
from feedlens.sources.store import days_between, read_days, write_days
from feedlens.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS

ACCEPTED, REJECTED = "accepted", "rejected"



def feed_rules() -> list[tuple[str, Column]]:
    """Feed validation rules, checked in order: (reason, row is bad).

    Only ``view`` and ``like`` spelled exactly are actions; other spellings
    are rejected rather than guessed.
    """
    return [
        ("missing_user_id", F.col("user_id").isNull()),
        ("missing_time", F.col("time").isNull()),
        ("unknown_action", F.col("action").isNull() | ~F.col("action").isin("view", "like")),
    ]


def message_rules() -> list[tuple[str, Column]]:
    """Message validation rules; a NULL receiver or a self-message is kept."""
    return [
        ("missing_user_id", F.col("user_id").isNull()),
        ("missing_time", F.col("time").isNull()),
    ]


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, bad in reversed(rules):
        reason = F.when(bad, F.lit(name)).otherwise(reason)
    return reason


def validate(raw: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Raw rows with ``reason`` (NULL when accepted), ``status`` and ``event_date``."""
    reason = first_failed_rule(rules)
    return raw.select(*raw.columns, reason.alias("reason"),
                      F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
                      .alias("status"),
                      F.to_date("time").alias("event_date"))


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def ingest(spark: SparkSession, raw_path: str, schema: T.StructType,
           rules: list[tuple[str, Column]], store_path: str, start_day, end_day) -> DataFrame:
    """Validate the raw rows of ``[start_day, end_day]`` and store them by day.

    Rows without an event time cannot belong to a day; they are quarantined
    under an empty day by every load, replacing those of earlier loads.
    Returns the accepted rows of the range as stored.
    """
    raw = read_raw(spark, raw_path, schema)
    selected = raw.where(on_days("time", start_day, end_day) | F.col("time").isNull())
    checked = validate(selected, rules)
    write_days(checked, store_path, "event_date", [*days_between(start_day, end_day), None],
               partition_cols=["status"])
    return read_accepted(spark, store_path, schema, start_day, end_day)


def _store_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [
        T.StructField("reason", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("event_date", T.DateType())])


def read_store(spark: SparkSession, store_path: str, schema: T.StructType) -> DataFrame:
    return read_days(spark, store_path, _store_schema(schema), "event_date")


def read_accepted(spark: SparkSession, store_path: str, schema: T.StructType,
                  start_day=None, end_day=None) -> DataFrame:
    rows = read_store(spark, store_path, schema).where(F.col("status") == ACCEPTED)
    if start_day is not None:
        rows = rows.where(F.col("event_date").between(F.lit(start_day).cast("date"),
                                                      F.lit(end_day).cast("date")))
    return rows.select(*schema.fieldNames(), "event_date")


def read_quarantine(spark: SparkSession, store_path: str, schema: T.StructType) -> DataFrame:
    return (read_store(spark, store_path, schema).where(F.col("status") == REJECTED)
            .select(*schema.fieldNames(), "reason", "event_date"))


def ingest_feed(spark, raw_path, store_path, start_day, end_day) -> DataFrame:
    return ingest(spark, raw_path, FEED_ACTIONS, feed_rules(), store_path, start_day, end_day)


def ingest_messages(spark, raw_path, store_path, start_day, end_day) -> DataFrame:
    return ingest(spark, raw_path, MESSAGE_ACTIONS, message_rules(), store_path, start_day,
                  end_day)
