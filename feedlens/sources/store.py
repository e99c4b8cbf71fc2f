"""Day-partitioned Parquet stores that can be reloaded day by day.

A store is a folder of Hive-style partitions, one per day.  A load adds its
files beside the ones already there, under an id of its own, and then
publishes its days by adding one small file to the store's record of loads.
Readers take each day from the load that published it last.  So all days of a
load change at once, and a run that stops at any point before that changes
nothing that readers see.

Rows written by other means carry no load id; they count until a load
publishes their day.  Files of replaced days stay on disk, so that running
readers keep their snapshot, until whoever owns the storage removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.literals import literal_rows
from feedlens.functions.time import as_date

LOAD = "load_id"
LOADS = "_loads"
LOADS_SCHEMA = "day date, load_id string, number long"
OPEN_FILES = 200
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table with its declared schema, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a table that several steps use, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def days_between(start_day, end_day) -> list[dt.date]:
    """All days of an inclusive range."""
    first, last = as_date(start_day), as_date(end_day)
    if last < first:
        raise ValueError("end_day is before start_day")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def stage_days(df: DataFrame, path: str, day_col: str, partition_cols: list[str] | tuple = (),
               files_per_day: int | None = None) -> str:
    """Add the rows of some days to a store, unseen by readers; return the id to publish them with.

    ``files_per_day`` spreads each day over that many hashed shuffle
    partitions; by default rows are written where they are, so a large day is
    written by many tasks and never funnelled into one.  A task keeps a file open
    for each of its days instead of sorting all its rows by day in memory; only
    rows of days beyond ``OPEN_FILES`` are sorted.
    """
    load = uuid.uuid4().hex
    columns = [*partition_cols, day_col]
    if files_per_day:
        df = df.repartition(*columns, F.pmod(F.xxhash64(*df.columns), F.lit(files_per_day)))
    conf = df.sparkSession.conf
    before = conf.get(WRITERS)
    conf.set(WRITERS, str(OPEN_FILES))
    try:
        df.withColumn(LOAD, F.lit(load)).write.mode("append").partitionBy(*columns).parquet(path)
    finally:
        conf.set(WRITERS, before)
    return load


def publish_days(spark: SparkSession, path: str, load: str, days: list[dt.date | None]) -> None:
    """Switch the given days of a store to a staged load, in one step.

    A day for which the load has no rows is empty from then on.  None stands
    for the rows that belong to no day.
    """
    earlier = read_if_present(spark, f"{path}/{LOADS}", LOADS_SCHEMA)
    number = (earlier.agg(F.max("number")).first()[0] or 0) + 1
    rows = literal_rows(spark, [(day, load, number) for day in days],
                        [("day", "date"), (LOAD, "string"), ("number", "long")])
    # One file, which appears under its final name when it is complete.
    rows.coalesce(1).write.mode("append").parquet(f"{path}/{LOADS}")


def published_days(spark: SparkSession, path: str) -> list[dt.date]:
    """The days that loads have published in a store so far."""
    record = read_if_present(spark, f"{path}/{LOADS}", LOADS_SCHEMA)
    return [row.day for row in record.where("day is not null").select("day").distinct().collect()]


def write_days(df: DataFrame, path: str, day_col: str, days: list[dt.date | None],
               partition_cols: list[str] | tuple = (), files_per_day: int | None = None) -> None:
    """Replace the given days of the store at ``path`` by the rows of ``df``.

    ``df`` must hold a ``date`` column ``day_col`` with values among the days.
    ``partition_cols`` are extra leading partition columns.  The store is
    created on first use, and other days are not touched.
    """
    if days:
        load = stage_days(df, path, day_col, partition_cols, files_per_day)
        publish_days(df.sparkSession, path, load, days)


def read_days(spark: SparkSession, path: str, schema: T.StructType, day_col: str) -> DataFrame:
    """Read a day store with its declared schema (partition columns included)."""
    # The record comes first: files of the loads it names are then certain to be listed.
    current = (read_if_present(spark, f"{path}/{LOADS}", LOADS_SCHEMA).groupBy(F.col("day").alias("_day"))
               .agg(F.max_by(LOAD, F.struct("number", LOAD)).alias("_current")))
    full = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    rows = read_if_present(spark, path, full)
    return (rows.join(F.broadcast(current), rows[day_col].eqNullSafe(current["_day"]), "left")
            .where(F.col(LOAD).eqNullSafe(F.col("_current"))).select(*schema.fieldNames()))
