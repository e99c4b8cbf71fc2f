"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_step(frame: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back.

    Executors drop the shuffle files of the write as soon as it is complete.
    Otherwise these stay until the driver happens to collect its garbage, and
    a job of many steps holds the files of all of them.
    """
    spark = frame.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
