"""Jobs that ask whether an experiment can be trusted and what lies behind its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_two_sided_p, t_two_sided_p
from feedlens.functions.time import on_days
from feedlens.operators.experiment import GROUP, user_ctr
from feedlens.operators.ranks import exact_quantiles
from feedlens.plans.experiment import CONTROL, END_DAY, START_DAY, TREATMENT, user_ctr_sql
from feedlens.plans.sqltext import day_bounds
from feedlens.plans.subgroups import DIMENSIONS, by_dimension
from feedlens.session import new_work_path
from feedlens.sources.store import write_and_read
from feedlens.sources.tables import read_feed, read_messages

MICROS_PER_HOUR = 3.6e9
# Residuals below this share of the variation are rounding errors of a perfect line.
PERFECT_FIT = 1e-13


def ab_assignment_check(spark: SparkSession, tables_dir: str, control: int = CONTROL, treatment: int = TREATMENT,
                        start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Whether users were split evenly between two groups, overall and in every audience segment.

    ``statistic`` and ``p_value`` test for groups of equal size (chi-square,
    one degree of freedom).  ``users_both`` counts users seen in both groups.
    A user with two values of a dimension counts under each.
    """
    rows = read_feed(spark, tables_dir).where(
        on_days("time", start_day, end_day) & F.col(GROUP).isin(control, treatment))
    traits = rows.select(GROUP, "user_id", *DIMENSIONS).distinct()
    users = (by_dimension(traits, GROUP, "user_id", overall=True).groupBy("dimension", "segment", "user_id")
             .agg(F.max(F.col(GROUP) == control).alias("in_a"), F.max(F.col(GROUP) == treatment).alias("in_b")))
    counts = users.groupBy("dimension", "segment").agg(
        F.count_if("in_a").alias("users_a"), F.count_if("in_b").alias("users_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("users_both"))
    difference = (F.col("users_a") - F.col("users_b")).cast("double")
    # The square of a standard normal variable has this chi-square distribution.
    return (counts.withColumn("statistic", difference * difference / (F.col("users_a") + F.col("users_b")))
            .withColumn("p_value", normal_two_sided_p(F.sqrt("statistic"))))


def ab_post_exposure(spark: SparkSession, tables_dir: str, groups=(CONTROL, TREATMENT), start_day=START_DAY,
                     end_day=END_DAY) -> DataFrame:
    """How concentrated, repetitive and fresh the posts were that each experiment group viewed.

    ``same_post_share`` is the chance that two views of a group show one post,
    ``repeat_share`` the share of views by users who had seen the post before,
    and ``median_age_hours`` the median time since the post's first event.
    """
    work = new_work_path(spark, "post-exposure")
    feed = read_feed(spark, tables_dir).where("post_id is not null")
    # Written first, so that the join knows its size and can split the views of a popular post.
    first = write_and_read(feed.groupBy("post_id").agg(F.min("time").alias("first_seen")), f"{work}/first")
    views = feed.where(on_days("time", start_day, end_day) & F.col(GROUP).isin(*groups) & (F.col("action") == "view"))
    aged = write_and_read(views.join(first, "post_id").select(
        GROUP, "post_id", "user_id", F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("time")).alias("age")),
        f"{work}/views")
    posts = (aged.groupBy(GROUP, "post_id", "user_id").agg(F.count(F.lit(1)).alias("views"))
             .groupBy(GROUP, "post_id").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers")))
    n, same = F.col("views").cast("double"), F.col("views").cast("double") * (F.col("views") - 1)
    totals = posts.groupBy(GROUP).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("posts"),
                                      F.sum("viewers").alias("pairs"), F.sum(same).alias("same"))
    medians = exact_quantiles(aged, "age", [0.5], by=[GROUP])
    return totals.join(medians, GROUP).select(
        GROUP, "views", "posts", F.try_divide(F.col("same"), n * (n - 1)).alias("same_post_share"),
        (1 - F.col("pairs") / n).alias("repeat_share"), (F.col("q0") / MICROS_PER_HOUR).alias("median_age_hours"))


def ab_spillover_check(spark: SparkSession, tables_dir: str, treatment: int = TREATMENT, groups=(CONTROL, TREATMENT),
                       start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """How user CTR changes with the share of a user's messenger contacts who are in treatment.

    Fits a least-squares line per experiment group and tests its slope.  Only
    contacts seen in the feed count; users without any are left out.
    """
    in_window = on_days("time", start_day, end_day)
    feed = read_feed(spark, tables_dir)
    sent = (read_messages(spark, tables_dir).where(in_window & (F.col("user_id") != F.col("receiver_id")))
            .select("user_id", "receiver_id").distinct())
    ends = [F.struct(F.col(a).alias("user_id"), F.col(b).alias("contact"))
            for a, b in (("user_id", "receiver_id"), ("receiver_id", "user_id"))]
    contacts = sent.select(F.inline(F.array(*ends))).distinct()
    seen = feed.where(in_window).groupBy(F.col("user_id").alias("contact")).agg(
        F.max((F.col(GROUP) == treatment).cast("int")).alias("treated"))
    exposure = contacts.join(seen, "contact").groupBy("user_id").agg(F.avg("treated").alias("exposure"))
    units = user_ctr(feed, start_day, end_day, groups).where("ctr is not null").join(exposure, "user_id")
    fits = units.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("users"), F.avg("exposure").alias("mean_exposure"),
        (F.min("exposure") < F.max("exposure")).alias("varies"), F.regr_slope("ctr", "exposure").alias("line"),
        F.regr_sxx("ctr", "exposure").alias("sxx"), F.regr_sxy("ctr", "exposure").alias("sxy"),
        F.regr_syy("ctr", "exposure").alias("syy"))
    left = F.col("syy") - F.col("line") * F.col("sxy")
    left = F.when(left > PERFECT_FIT * F.col("syy"), left).otherwise(0.0)
    error = F.when(F.col("varies") & (F.col("users") > 2), F.sqrt(left / (F.col("users") - 2) / F.col("sxx")))
    return (fits.select(GROUP, "users", "mean_exposure", F.when(F.col("varies"), F.col("line")).alias("slope"),
                        error.alias("std_error"))
            .withColumn("p_value", t_two_sided_p(F.try_divide("slope", "std_error"), F.col("users") - 2)))


# Reference SQL (DuckDB) -------------------------------------------------------
# Tail probabilities are one minus the density's integral by Simpson's rule on {m} intervals.

STEPS = 4000

ASSIGNMENT_SQL = """
WITH r AS (SELECT * FROM feed_actions WHERE time >= {start} AND time < {end_next} AND exp_group IN ({a}, {b})),
s AS ({segments}),
u AS (SELECT dimension, segment, user_id, bool_or(exp_group = {a}) AS in_a, bool_or(exp_group = {b}) AS in_b
      FROM s GROUP BY ALL),
c AS (SELECT dimension, segment, count(*) FILTER (WHERE in_a) AS users_a, count(*) FILTER (WHERE in_b) AS users_b,
             count(*) FILTER (WHERE in_a AND in_b) AS users_both FROM u GROUP BY ALL),
t AS (SELECT *, pow(users_a - users_b, 2) / (users_a + users_b) AS statistic FROM c),
g AS (SELECT i, CASE WHEN i = 0 OR i = {m} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w FROM range(0, {m} + 1) x(i))
SELECT t.*, 1 - 2 * sqrt(statistic) / {m} / 3 * (SELECT sum(w * exp(-statistic * pow(i / {m}, 2) / 2)) FROM g)
              / sqrt(2 * pi()) AS p_value
FROM t
"""

POST_EXPOSURE_SQL = """
WITH f AS (SELECT post_id, min(time) AS first_seen FROM feed_actions GROUP BY post_id),
v AS (SELECT exp_group, user_id, post_id, epoch_us(time) - epoch_us(first_seen) AS age
      FROM feed_actions JOIN f USING (post_id)
      WHERE time >= {start} AND time < {end_next} AND exp_group IN ({a}, {b}) AND action = 'view'),
p AS (SELECT exp_group, sum(c * (c - 1)) AS same FROM (SELECT exp_group, post_id, count(*) AS c FROM v GROUP BY ALL) x
      GROUP BY ALL)
SELECT exp_group, count(*) AS views, count(DISTINCT post_id) AS posts,
       CAST(any_value(same) AS DOUBLE) / nullif(count(*) * (count(*) - 1), 0) AS same_post_share,
       1 - count(DISTINCT (user_id, post_id)) / count(*) AS repeat_share,
       quantile_cont(age, 0.5) / 3.6e9 AS median_age_hours
FROM v JOIN p USING (exp_group) GROUP BY exp_group
"""

SPILLOVER_SQL = """
WITH m AS (SELECT user_id AS a, receiver_id AS b FROM message_actions
           WHERE time >= {start} AND time < {end_next} AND user_id <> receiver_id),
pairs AS (SELECT a AS user_id, b AS contact FROM m UNION SELECT b, a FROM m),
seen AS (SELECT user_id AS contact, max(CASE WHEN exp_group = {b} THEN 1 ELSE 0 END) AS treated
         FROM feed_actions WHERE time >= {start} AND time < {end_next} GROUP BY 1),
x AS (SELECT user_id, avg(treated) AS exposure FROM pairs JOIN seen USING (contact) GROUP BY 1),
u AS (SELECT exp_group, ctr, exposure FROM ({ctr}) c JOIN x USING (user_id) WHERE ctr IS NOT NULL),
l AS (SELECT exp_group, count(*) AS n, avg(exposure) AS mx, avg(ctr) AS my, covar_pop(ctr, exposure) / nullif(
             CASE WHEN min(exposure) < max(exposure) THEN var_pop(exposure) END, 0) AS slope FROM u GROUP BY 1),
e AS (SELECT exp_group, any_value(n) AS n, any_value(mx) AS mean_exposure, any_value(slope) AS slope,
             CASE WHEN any_value(n) > 2 THEN sqrt(sum(pow(ctr - my - slope * (exposure - mx), 2)) / (any_value(n) - 2)
                                                  / sum(pow(exposure - mx, 2))) END AS std_error
      FROM u JOIN l USING (exp_group) GROUP BY 1),
t AS (SELECT *, abs(slope / nullif(std_error, 0)) AS t, n - 2 AS df FROM e),
g AS (SELECT i, CASE WHEN i = 0 OR i = {m} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w FROM range(0, {m} + 1) y(i))
SELECT exp_group, n AS users, mean_exposure, slope, CASE WHEN slope IS NOT NULL THEN std_error END AS std_error,
       1 - 2 * t / {m} / 3 * (SELECT sum(w * pow(1 + pow(t * i / {m}, 2) / df, -(df + 1) / 2)) FROM g)
         * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi()) AS p_value
FROM t
"""


def _window(start_day, end_day) -> dict:
    return {"a": CONTROL, "b": TREATMENT, "m": STEPS, **day_bounds(start_day, end_day)}


def assignment_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    segments = ["SELECT 'all' AS dimension, 'all' AS segment, user_id, exp_group FROM r"]
    segments += [f"SELECT '{d}', CAST({d} AS VARCHAR), user_id, exp_group FROM r" for d in DIMENSIONS]
    return ASSIGNMENT_SQL.format(segments=" UNION ALL ".join(segments), **_window(start_day, end_day))


def post_exposure_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return POST_EXPOSURE_SQL.format(**_window(start_day, end_day))


def spillover_sql(start_day=START_DAY, end_day=END_DAY) -> str:
    return SPILLOVER_SQL.format(ctr=user_ctr_sql(start_day, end_day), **_window(start_day, end_day))
