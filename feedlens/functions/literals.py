"""Small constant tables built inside the JVM.

``createDataFrame`` on a Python list ships the rows through Python workers;
for a handful of constant rows (a KPI catalogue, a text layout, check times)
an inline array of structs on a one-row range is planned as a local scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession, rows: list[tuple], columns: list[tuple[str, str]]) -> DataFrame:
    """A DataFrame of ``rows`` with ``columns`` given as (name, Spark SQL type)."""
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, columns)])
               for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
