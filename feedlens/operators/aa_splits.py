"""Many random splits of one group, each tested like a real experiment.

Users with equal (bucket, likes, views) are alike to every test, so a split only
decides how many of each kind fall into half ``a``: a binomial draw.  The table
of kinds is far smaller than that of users and goes to every task; each task
draws and tests its own share of the splits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.hashing import user_bucket
from feedlens.functions.stats import normal_two_sided_p, t_two_sided_p

TRANSFORMS = ["ctr", "smoothed_ctr", "bucket_ctr"]
KIND = ["bucket", "likes", "views"]


def draw_half(n: np.ndarray, seed: int, split: int) -> np.ndarray:
    """How many of the ``n`` users of each kind, in the order of ``KIND``, fall into half ``a``."""
    return np.random.default_rng([seed, split]).binomial(n, 0.5)


def _welch(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> tuple[float, float]:
    """t and degrees of freedom of two samples given as values with counts; NaN where undefined."""
    sizes = na.sum(), nb.sum()
    if min(sizes) < 2:
        return np.nan, np.nan
    means = (a @ na) / sizes[0], (b @ nb) / sizes[1]
    va = ((a - means[0]) ** 2 @ na) / (sizes[0] - 1) / sizes[0]
    vb = ((b - means[1]) ** 2 @ nb) / (sizes[1] - 1) / sizes[1]
    if va + vb == 0:
        return np.nan, np.nan
    return (means[0] - means[1]) / np.sqrt(va + vb), (va + vb) ** 2 / (va ** 2 / (sizes[0] - 1) + vb ** 2 / (sizes[1] - 1))


def _mann_whitney(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> float:
    """z of the rank test with ties and continuity correction; NaN where undefined."""
    _, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    ca = np.bincount(place[:len(a)], na, minlength=place.max(initial=-1) + 1)
    cb = np.bincount(place[len(a):], nb, minlength=len(ca))
    size_a, size_b = ca.sum(), cb.sum()
    n, c = size_a + size_b, ca + cb
    if min(size_a, size_b) == 0:
        return np.nan
    u = ca @ (np.cumsum(cb) - cb / 2)
    variance = size_a * size_b / 12 * (n + 1 - (c ** 3 - c).sum() / (n * (n - 1)))
    if variance <= 0:
        return np.nan
    return (max(u, size_a * size_b - u) - size_a * size_b / 2 - 0.5) / np.sqrt(variance)


def split_statistics(kinds: pd.DataFrame, in_a: np.ndarray, alpha: float) -> list[tuple]:
    """(transform, t, degrees of freedom, z) of one split for the three forms of CTR."""
    likes, views = kinds.likes.to_numpy(np.float64), kinds.views.to_numpy(np.float64)
    halves = [in_a.astype(np.float64), (kinds.n.to_numpy() - in_a).astype(np.float64)]
    seen = views > 0
    ctr = likes[seen] / views[seen]
    samples = {"ctr": [(ctr, n[seen]) for n in halves], "smoothed_ctr": [], "bucket_ctr": []}
    for n in halves:
        with_ctr = n[seen].sum()
        if with_ctr:
            smoothed = (likes + alpha * (ctr @ n[seen]) / with_ctr) / (views + alpha)
            samples["smoothed_ctr"].append((smoothed, n))
        else:
            samples["smoothed_ctr"].append((np.zeros(0), np.zeros(0)))
        pooled_likes, pooled_views = (np.bincount(kinds.bucket, n * x) for x in (likes, views))
        full = pooled_views > 0
        samples["bucket_ctr"].append((pooled_likes[full] / pooled_views[full], np.ones(full.sum())))
    out = []
    for name, ((a, na), (b, nb)) in samples.items():
        out.append((name, *_welch(a, na, b, nb), _mann_whitney(a, na, b, nb)))
    return out


def user_kinds(units: DataFrame, n_buckets: int) -> DataFrame:
    """``bucket, likes, views, n``: number of users of each kind."""
    return (units.select(user_bucket("user_id", n_buckets).alias("bucket"), "likes", "views")
            .groupBy(*KIND).agg(F.count(F.lit(1)).alias("n")))


def random_split_tests(units: DataFrame, splits: int, seed: int, alpha: float, n_buckets: int,
                       tasks: int | None = None) -> DataFrame:
    """p-values of both tests on each form of CTR between random halves of the users.

    Returns ``split, transform, test, p_value`` for splits 1 to ``splits``.
    Draws depend on the seed and the split alone, not on how rows are dealt.
    """
    tasks = min(splits, tasks or 4 * units.sparkSession.sparkContext.defaultParallelism)

    def run(key: tuple, kinds: pd.DataFrame) -> pd.DataFrame:
        kinds = kinds.sort_values(KIND, ignore_index=True)
        rows = [(split, *row) for split in range(key[0] + 1, splits + 1, tasks)
                for row in split_statistics(kinds, draw_half(kinds.n.to_numpy(), seed, split), alpha)]
        return pd.DataFrame(rows, columns=["split", "transform", "t", "df", "z"])

    dealt = user_kinds(units, n_buckets).withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    tested = dealt.groupBy("task").applyInPandas(run, "split int, transform string, t double, df double, z double")
    number = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("t", "df", "z")}
    return tested.select("split", "transform", F.inline(F.array(
        F.struct(F.lit("welch").alias("test"), t_two_sided_p(number["t"], number["df"]).alias("p_value")),
        F.struct(F.lit("mann_whitney").alias("test"), normal_two_sided_p(number["z"]).alias("p_value")))))


def false_alarms(tests: DataFrame, level: float) -> DataFrame:
    """Per transform and test: splits with a p-value, those below ``level`` and their share."""
    counts = tests.groupBy("transform", "test").agg(F.count("p_value").alias("splits"),
                                                   F.count_if(F.col("p_value") < level).alias("false_alarms"))
    return counts.withColumn("share", F.try_divide("false_alarms", "splits").cast("double"))
