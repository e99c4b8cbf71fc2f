"""The chat outbox: the log of messages already delivered to chats.

Delivery is modelled as appending a row ``(channel, kind, subject, ts, body,
sent_at)``.  A message is new unless the outbox already holds its key
``(channel, kind, subject, ts)``, whatever the body, so reruns and retries
never deliver twice.  The log itself may hold retried deliveries;
``first_deliveries`` collapses them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import CHAT_OUTBOX

KEYS = ["channel", "kind", "subject", "ts"]
MESSAGE_COLUMNS = KEYS + ["body"]


def not_yet_delivered(candidates: DataFrame, outbox: DataFrame) -> DataFrame:
    """Candidates whose key is not in the outbox (NULL keys compare equal)."""
    logged = outbox.select(*KEYS).dropDuplicates()
    cond = reduce(lambda a, b: a & b,
                  [candidates[k].eqNullSafe(logged[k]) for k in KEYS])
    return candidates.join(logged, cond, "left_anti").select(*MESSAGE_COLUMNS)


def deliver(spark: SparkSession, new_messages: DataFrame, outbox_path: str,
            staging_path: str) -> DataFrame:
    """Append new messages to the outbox at ``outbox_path`` and return them.

    The batch is first written under ``staging_path`` so the returned rows are
    exactly the ones appended, not a recomputation against the grown outbox.
    Every call stages in a folder of its own, so a run can be repeated with
    the same arguments.
    """
    attempt = f"{staging_path}/attempt={uuid.uuid4().hex}"
    (new_messages.select(*MESSAGE_COLUMNS)
     .withColumn("sent_at", F.localtimestamp())
     .write.parquet(attempt))
    batch = spark.read.schema(CHAT_OUTBOX).parquet(attempt)
    batch.write.mode("append").parquet(outbox_path)
    return batch.select(*MESSAGE_COLUMNS)


def read_outbox_store(spark: SparkSession, outbox_path: str) -> DataFrame:
    return spark.read.schema(CHAT_OUTBOX).parquet(outbox_path)


def first_deliveries(outbox: DataFrame) -> DataFrame:
    """One row per message key: deliveries, first ``sent_at`` and its body.

    Ties on the first ``sent_at`` go to the smallest body in binary order.
    """
    first = F.min(F.struct("sent_at", "body"))
    return (outbox.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 first.alias("first"))
            .select(*KEYS, "deliveries", F.col("first.sent_at").alias("first_sent_at"),
                    F.col("first.body").alias("body")))
