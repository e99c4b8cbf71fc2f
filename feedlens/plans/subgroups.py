"""For whom does the experiment work: subgroups of users and their audience traits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.literals import literal_rows
from feedlens.functions.time import on_days
from feedlens.operators import experiment as ex
from feedlens.operators.mixture import fit_like_rates
from feedlens.operators.ranks import join_on_keys
from feedlens.plans.experiment import CONTROL, END_DAY, LEVEL, START_DAY, TREATMENT, tests_by_dimension_sql
from feedlens.session import new_work_path
from feedlens.sources.store import write_and_read
from feedlens.sources.tables import read_feed

DIMENSIONS = ["os", "gender", "source", "age"]


def by_dimension(rows: DataFrame, *columns: str, overall: bool = False) -> DataFrame:
    """Every row once for each audience dimension, with its value there as text in ``segment``.

    ``overall`` adds the dimension ``all`` with its one segment ``all``.
    """
    values = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment"))] if overall else []
    values += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in DIMENSIONS]
    return rows.select(*columns, F.inline(F.array(*values)))


def ab_treatment_subgroups(spark: SparkSession, tables_dir: str, output_path: str | None = None, group: int = TREATMENT,
                           start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Which audience segments hold the users of a group who like posts at the higher of two rates.

    Splits the group's users into two subgroups with a like rate each and
    stores, under ``output_path`` (by default a new folder of the shared work
    folder), ``rates`` (``low_rate, high_rate, low_share, high_share``) and
    ``users`` (``user_id, likes, views, p_high``).  Returns per dimension and
    segment the number of users and their mean ``p_high``; a user seen with
    two values counts under both.
    """
    output = output_path or new_work_path(spark, "treatment-subgroups")
    rows = read_feed(spark, tables_dir).where(on_days("time", start_day, end_day) & (F.col(ex.GROUP) == group))
    # The only scan: a user's counts under each combination of traits.
    traits = write_and_read(rows.groupBy("user_id", *DIMENSIONS).agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views")), f"{output}/traits")
    units = traits.groupBy("user_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")).where("views > 0")
    fitted = fit_like_rates(units)
    rates = [(fitted.low_rate, fitted.high_rate, 1 - fitted.high_share, fitted.high_share)] if fitted else []
    columns = [(c, "double") for c in ("low_rate", "high_rate", "low_share", "high_share")]
    literal_rows(spark, rates or [(None,) * 4], columns).where("low_rate is not null").write.parquet(f"{output}/rates")
    p_high = fitted.p_high(F.col("likes"), F.col("views")) if fitted else F.lit(None).cast("double")
    users = write_and_read(units.withColumn("p_high", p_high), f"{output}/users").select("user_id", "p_high")
    return (by_dimension(traits, "user_id").distinct().join(users, "user_id")
            .groupBy("dimension", "segment")
            .agg(F.count(F.lit(1)).alias("users"), F.avg("p_high").alias("high_share")))


def holm_adjusted(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Add ``p_adjusted``: p-values corrected for all the tests of the table (Holm), NULL ones left out.

    The table holds one row per test, so ordering it is cheap.
    """
    ordered = Window.partitionBy(F.col(p_value).isNull()).orderBy(p_value)
    # Equal p-values share the largest factor of their group, that of its first row.
    left = F.count(F.lit(1)).over(Window.partitionBy(F.col(p_value).isNull())) - F.rank().over(ordered) + 1
    scaled = tests.withColumn("_scaled", left * F.col(p_value))
    return scaled.withColumn("p_adjusted", F.when(
        F.col(p_value).isNotNull(), F.least(F.lit(1.0), F.max("_scaled").over(ordered)))).drop("_scaled")


def ab_subgroup_study(spark: SparkSession, tables_dir: str, level: float = LEVEL, start_day=START_DAY,
                      end_day=END_DAY) -> DataFrame:
    """Tests of user CTR within every segment of every audience dimension, corrected for their number."""
    keys = ["dimension", "segment"]
    rows = read_feed(spark, tables_dir).where(on_days("time", start_day, end_day) & F.col(ex.GROUP).isin(CONTROL, TREATMENT))
    traits = (rows.groupBy(ex.GROUP, "user_id", *DIMENSIONS)
              .agg(F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views")))
    units = (by_dimension(traits, ex.GROUP, "user_id", "likes", "views").groupBy(*keys, ex.GROUP, "user_id")
             .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
             .withColumn("ctr", F.try_divide("likes", "views").cast("double")))
    units = write_and_read(units, new_work_path(spark, "subgroup-study"))
    means = units.groupBy(*keys).agg(*[F.avg(F.when(F.col(ex.GROUP) == g, F.col("ctr"))).alias(name)
                                       for g, name in ((CONTROL, "mean_a"), (TREATMENT, "mean_b"))])
    tests = ex.complete_tests(ex.tests_long(units, "ctr", CONTROL, TREATMENT, by=keys), units, keys)
    joined = join_on_keys(tests, means, keys)
    return holm_adjusted(joined).select(
        *keys, "test", "n_a", "n_b", "mean_a", "mean_b", "statistic", "p_value", "p_adjusted",
        (F.col("p_adjusted") < level).alias("significant"))


# Reference SQL (DuckDB) -------------------------------------------------------

SUBGROUP_STUDY_SQL = """
WITH t AS ({tests}),
means AS ({means}),
m AS (
  SELECT t.*, means.mean_a, means.mean_b,
         CASE WHEN p_value IS NOT NULL
              THEN (count(p_value) OVER () - row_number() OVER (ORDER BY p_value NULLS LAST) + 1) * p_value END AS scaled
  FROM t JOIN means ON t.dimension = means.dimension AND t.segment IS NOT DISTINCT FROM means.segment),
a AS (SELECT *, CASE WHEN p_value IS NOT NULL
                     THEN least(1.0, max(scaled) OVER (ORDER BY p_value NULLS LAST)) END AS p_adjusted FROM m)
SELECT dimension, segment, test, n_a, n_b, mean_a, mean_b, statistic, p_value, p_adjusted,
       p_adjusted < {level} AS significant
FROM a
"""

SEGMENT_MEANS_SQL = """
SELECT '{d}' AS dimension, segment, avg(ctr) FILTER (WHERE exp_group = {a}) AS mean_a,
       avg(ctr) FILTER (WHERE exp_group = {b}) AS mean_b
FROM (SELECT CAST({d} AS VARCHAR) AS segment, exp_group, user_id,
             CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
               / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
      FROM feed_actions WHERE time >= {start} AND time < {end_next} AND exp_group IN ({a}, {b})
      GROUP BY 1, 2, 3) u
GROUP BY 2
"""


def subgroup_study_sql(level: float = LEVEL, start_day=START_DAY, end_day=END_DAY) -> str:
    from feedlens.plans.sqltext import day_bounds
    bounds = day_bounds(start_day, end_day)
    return SUBGROUP_STUDY_SQL.format(
        level=level,
        tests=" UNION ALL ".join(tests_by_dimension_sql(d, start_day, end_day) for d in DIMENSIONS),
        means=" UNION ALL ".join(SEGMENT_MEANS_SQL.format(d=d, a=CONTROL, b=TREATMENT, **bounds) for d in DIMENSIONS))
