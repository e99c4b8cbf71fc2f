"""Documents in doc_id order, dealt over the cluster as runs of neighbours.

A run is a range of doc_id that one task reads in order.  The cuts come from
approximate quantiles of doc_id, a scan of that column alone, so the texts are
shuffled once and no task needs a global sort.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.steps import write_step


RUNS_PER_PARTITION = 4


def order_key(doc_id: Column) -> Column:
    """doc_id as the sort key of these jobs: NULL comes before every number."""
    return F.coalesce(doc_id.cast("long"), F.lit(-(2 ** 63)))


def has_repeated_ids(docs: DataFrame) -> bool:
    """Whether two rows share a doc_id, NULL included."""
    ids = docs.select(order_key(F.col("doc_id")).alias("key"))
    return not ids.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").isEmpty()


def number_rows(docs: DataFrame, path: str) -> DataFrame:
    """Add ``row_order``: numbers of the distinct rows by doc_id, then by a hash of their text.

    ``path`` takes the table of numbers.
    """
    # Sorted rows lie in ascending partitions, and so do these numbers.
    numbers = write_step(docs.select(order_key(F.col("doc_id")).alias("at_id"), F.xxhash64("text").alias("at_text")).distinct()
                         .orderBy("at_id", "at_text").withColumn("row_order", F.monotonically_increasing_id()), path)
    same = (order_key(docs["doc_id"]) == numbers["at_id"]) & (F.xxhash64(docs["text"]) == numbers["at_text"])
    return docs.join(numbers, same).drop("at_id", "at_text")


def run_bounds(docs: DataFrame) -> np.ndarray:
    """Last doc_id of every run but the final one, a few runs for each shuffle partition."""
    runs = RUNS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(
        order_key(F.col("doc_id")), [i / runs for i in range(1, runs)], 20 * runs)).first()[0]
    return np.unique(np.array(cuts or [], dtype=np.int64))


def run_of(bounds: np.ndarray, key: Column) -> Column:
    """Number of the run that holds a key."""
    @F.pandas_udf("int")
    def run(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(dtype=np.int64), side="left").astype(np.int32))

    return run(key)
