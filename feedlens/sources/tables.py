"""Declared schemas of the event tables and the two tables the jobs write.

Tables are read with these schemas rather than inferred ones, so a file with
a drifted type fails loudly at the scan instead of deep inside a job.  A
tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SEGMENT_DAILY = T.StructType([
    T.StructField("event_date", T.TimestampNTZType()),
    T.StructField("gender", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("messages_received", T.IntegerType()),
    T.StructField("messages_sent", T.IntegerType()),
    T.StructField("users_received", T.IntegerType()),
    T.StructField("users_sent", T.IntegerType()),
])

CHAT_OUTBOX = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "segment_daily": SEGMENT_DAILY,
    "chat_outbox": CHAT_OUTBOX,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_actions")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_actions")


def read_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_outbox")


def read_segment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_daily")
