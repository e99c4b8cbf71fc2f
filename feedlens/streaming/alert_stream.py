"""Streaming anomaly alerts: score each bucket as soon as it closes.

The feed stream is reduced to closed 15-minute buckets (see
``metric_stream``).  Each micro-batch, in ``foreachBatch``:

1. stores its newly closed buckets in a bucket table, one folder per batch
   id, overwritten on replay, so the table never holds a bucket twice;
2. fits the seasonal model for every slot that closed, empty ones included,
   with the check time (the slot's end) as a key column, over the stored history;
3. appends the alerts that fire and are not yet in the outbox.

Because the trend lags half a day, the forecast level falls back to the
latest trend value, so a bucket can be judged the moment it closes.  The
outbox key makes delivery idempotent across replays and restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.time import ntz_lit
from feedlens.operators import timeseries as tsm
from feedlens.sources import outbox as ob
from feedlens.sources.tables import CHAT_OUTBOX
from feedlens.streaming.metric_stream import closed_bucket_counts

BUCKET_SCHEMA = "ts timestamp_ntz, users bigint, views bigint, likes bigint, ctr double"


def read_buckets(spark: SparkSession, bucket_path: str) -> DataFrame:
    """Stored closed buckets as (ts, rows, users, views, likes)."""
    stored = spark.read.schema(BUCKET_SCHEMA + ", batch_id bigint").parquet(bucket_path)
    return stored.select("ts", F.col("users").alias("rows"), "users", "views", "likes")


def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, bucket_path: str,
                outbox_path: str, delivered_path: str, channel: str,
                score_from=None, score_until=None, grain_minutes: int = 15,
                lookback_days: int = 30) -> None:
    """Store one micro-batch of closed buckets and deliver the alerts they raise.

    The batch holds only the buckets closed by this trigger, so it is small
    and is kept for its two uses instead of being recomputed.
    """
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(bucket_path))
        _score(spark, closed_slots(spark, bucket_path, batch_id, grain_minutes), batch_id, bucket_path, outbox_path, delivered_path,
               channel, score_from, score_until, grain_minutes, lookback_days)
    finally:
        batch.unpersist()


def closed_slots(spark: SparkSession, bucket_path: str, batch_id: int,
                 grain_minutes: int = 15) -> DataFrame:
    """Every slot that closed with a batch, those without any event included.

    They run from the slot after the newest one of earlier batches, or from
    the first stored slot, to the newest slot of the batch.
    """
    stored = spark.read.schema(BUCKET_SCHEMA + ", batch_id bigint").parquet(bucket_path)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grain_minutes))
    ends = stored.agg(
        F.max(F.when(F.col("batch_id") < batch_id, F.col("ts"))).alias("_before"),
        F.min(F.when(F.col("batch_id") == batch_id, F.col("ts"))).alias("_first"),
        F.max(F.when(F.col("batch_id") == batch_id, F.col("ts"))).alias("_last"))
    start = F.coalesce(F.col("_before") + step, F.col("_first"))
    return (ends.select(start.alias("_start"), "_last").where(F.col("_start") <= F.col("_last"))
            .select(F.explode(F.sequence("_start", "_last", step)).alias("ts")))


def _score(spark, fresh, batch_id, bucket_path, outbox_path, delivered_path, channel,
           score_from, score_until, grain_minutes, lookback_days) -> None:
    if score_from is not None:
        fresh = fresh.where(F.col("ts") >= ntz_lit(score_from))
    if score_until is not None:
        fresh = fresh.where(F.col("ts") < ntz_lit(score_until))
    checks = fresh.select(F.timestamp_add("MINUTE", F.lit(grain_minutes), F.col("ts"))
                          .alias(tsm.CHECK))
    fit = tsm.Fit(None, checks, grain_minutes, lookback_days, level_fallback=True,
                  buckets=read_buckets(spark, bucket_path))
    messages = tsm.alert_messages(fit.alerts.where(F.col("alert")))
    candidates = messages.select(F.lit(channel).alias("channel"), F.lit("alert").alias("kind"),
                                 F.col("metric").alias("subject"), "ts", "body")
    outbox = ob.read_outbox_store(spark, outbox_path)
    ob.deliver(spark, ob.not_yet_delivered(candidates, outbox), outbox_path,
               f"{delivered_path}/batch_id={batch_id}")


def run_stream_alerts(spark: SparkSession, events: DataFrame, work_path: str, outbox_path: str,
                      channel: str, watermark: str = "1 hour", score_from=None,
                      score_until=None) -> DataFrame:
    """Run the alert stream over everything available now; return what it delivered.

    ``work_path`` holds the checkpoint, the bucket table and the delivered
    batches; rerunning with the same path resumes.  Only buckets starting in
    ``[score_from, score_until)`` are scored (either end may be open); the
    others are stored as history, as when a stream is started on a backlog.
    """
    buckets = closed_bucket_counts(events, watermark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        score_batch(spark, batch, batch_id, f"{work_path}/buckets", outbox_path,
                    f"{work_path}/delivered", channel, score_from, score_until)

    query = (buckets.writeStream.outputMode("append")
             .option("checkpointLocation", f"{work_path}/checkpoint")
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_delivered(spark, work_path)


def read_delivered(spark: SparkSession, work_path: str) -> DataFrame:
    """All outbox rows the stream has appended, across its batches."""
    schema = T.StructType(list(CHAT_OUTBOX.fields) + [T.StructField("batch_id", T.LongType()),
                                                      T.StructField("attempt", T.StringType())])
    try:
        rows = spark.read.schema(schema).parquet(f"{work_path}/delivered")
    except AnalysisException:
        rows = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in schema.fields])
    # A batch that was stopped before it reached the outbox is staged again when it is replayed.
    return rows.dropDuplicates(ob.KEYS).select(*ob.MESSAGE_COLUMNS)
