"""The 15-minute metric series as a Structured Streaming query.

Feed files are read as they land, with a declared schema.  Each closed
bucket is emitted once, when the watermark (the greatest event time seen,
minus ``watermark``) passes its end; rows arriving behind the watermark may
be dropped.  Distinct users need two chained aggregations, because streaming
aggregations cannot count distinct values: (bucket, user) first, then
bucket.  Both run in append mode, so state is dropped as buckets close.

Progress lives in the checkpoint and the output in a file sink with its own
commit log, so a stopped query resumes where it left off and neither loses
nor repeats a bucket.

Watermarks need zoned timestamps, while event times are zone-less.  Event
time is therefore mapped to the instant whose UTC wall clock equals it,
using only date and clock arithmetic, and mapped back for the output; the
session time zone never enters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.tables import FEED_ACTIONS

_EPOCH_NTZ = "1970-01-01 00:00:00"


def instant_of(ntz: Column) -> Column:
    """The zoned instant whose UTC wall clock equals a ``timestamp_ntz``."""
    micros = (F.unix_date(F.to_date(ntz)).cast("long") * 86400000000
              + (F.hour(ntz) * 3600 + F.minute(ntz) * 60).cast("long") * 1000000
              + (F.date_part(F.lit("SECOND"), ntz) * 1000000).cast("long") % 60000000)
    return F.timestamp_micros(micros)


def wall_clock_of(instant: Column) -> Column:
    """The ``timestamp_ntz`` wall clock (in UTC) of a zoned instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def read_feed_stream(spark: SparkSession, source_dir: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None,
                     recursive: bool = False) -> DataFrame:
    """Feed action files under ``source_dir`` as a stream, oldest files first.

    ``recursive`` also picks up files in sub-folders, for landing folders
    that receive one folder per delivery.
    """
    reader = spark.readStream.schema(FEED_ACTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def closed_bucket_counts(events: DataFrame, watermark: str = "1 hour",
                         grain: str = "15 minutes") -> DataFrame:
    """Streaming (ts, users, views, likes, ctr) per closed bucket of event time."""
    timed = events.withColumn("_et", instant_of(F.col("time"))).withWatermark("_et", watermark)
    per_user = (timed.groupBy(F.window("_et", grain).alias("_w"), "user_id")
                .agg(F.count_if(F.col("action") == "view").alias("views"),
                     F.count_if(F.col("action") == "like").alias("likes")))
    per_bucket = (per_user.groupBy(F.window(F.window_time("_w"), grain).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"),
                       F.sum("likes").alias("likes")))
    return per_bucket.select(
        wall_clock_of(F.col("_b.start")).alias("ts"), "users", "views", "likes",
        (F.try_divide(F.col("likes"), F.col("views")) * 100.0).alias("ctr"))


def run_available(stream: DataFrame, sink_path: str, checkpoint_path: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now into a Parquet sink, then stop."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start(sink_path)
    query.awaitTermination()
    return query


SERIES_SCHEMA = "ts timestamp_ntz, users bigint, views bigint, likes bigint, ctr double"


def read_series_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Committed output of the stream (the sink's log hides partial batches)."""
    return spark.read.schema(SERIES_SCHEMA).parquet(sink_path)
