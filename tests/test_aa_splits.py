"""Random splits of the control group against the report run on the same halves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import aa_splits
from feedlens.operators import experiment as ex
from feedlens.plans import experiment as plans

SEED, ALPHA, BUCKETS = 11, 5.0, 50


@pytest.fixture(scope="module")
def control(spark, sf001):
    """Control users, with made-up ones without views and without actions added."""
    units = plans.ab_user_ctr(spark, sf001, groups=(1,)).select("exp_group", "user_id", "likes", "views", "ctr")
    odd = spark.createDataFrame([(1, 10_000_001, 3, 0, None), (1, 10_000_002, 0, 0, None)], units.schema)
    return spark.createDataFrame(units.union(odd).collect(), units.schema)


def report(units, transform: str):
    if transform == "ctr":
        return ex.tests_long(units, "ctr")
    if transform == "smoothed_ctr":
        return ex.tests_long(ex.smoothed_ctr(units, ALPHA), "smoothed_ctr")
    return ex.tests_long(ex.bucket_ctr(units, BUCKETS), "bucket_ctr")


def test_splits_equal_the_report_on_the_same_halves(spark, control):
    tests = {(r.split, r.transform, r.test): r.p_value
             for r in aa_splits.random_split_tests(control, 3, SEED, ALPHA, BUCKETS, tasks=2).collect()}
    assert len(tests) == 18
    kinds = aa_splits.user_kinds(control, BUCKETS).toPandas().sort_values(aa_splits.KIND, ignore_index=True)
    users = control.withColumn("bucket", aa_splits.user_bucket("user_id", BUCKETS)).toPandas()
    for split in (1, 3):
        left = {tuple(kind): n for kind, n in zip(kinds[aa_splits.KIND].itertuples(index=False),
                                                  aa_splits.draw_half(kinds.n.to_numpy(), SEED, split))}
        halves = []
        for kind in users[aa_splits.KIND].itertuples(index=False):
            left[tuple(kind)] -= 1
            halves.append(1 if left[tuple(kind)] >= 0 else 2)
        members = spark.createDataFrame(list(zip(users.user_id.tolist(), halves)), "user_id long, half int")
        units = control.join(members, "user_id").withColumn("exp_group", F.col("half")).drop("half")
        for transform in aa_splits.TRANSFORMS:
            for r in report(units, transform).collect():
                assert tests[split, transform, r.test] == pytest.approx(r.p_value, rel=1e-6), (split, transform, r)


def test_result_does_not_depend_on_how_rows_are_dealt(control):
    one, two = (sorted(map(tuple, aa_splits.random_split_tests(units, 40, SEED, ALPHA, BUCKETS, tasks=tasks).collect()))
                for units, tasks in ((control, 3), (control.repartition(7, "likes").orderBy(F.desc("views")), 40)))
    assert one == two and len(one) == 240


def test_halves_are_even():
    n = np.array([1] * 500 + [1000])
    drawn = np.array([aa_splits.draw_half(n, SEED, split) for split in range(400)])
    assert abs(drawn[:, :500].mean() - 0.5) < 0.01 and abs(drawn[:, 500].mean() - 500) < 4
    assert 13 < drawn[:, 500].std() < 19


def test_shares_of_the_job(spark, sf001, odd_dir):
    rows = plans.ab_aa_check(spark, sf001, splits=200).collect()
    assert {(r.transform, r.test) for r in rows} == {(a, b) for a in aa_splits.TRANSFORMS for b in ("welch", "mann_whitney")}
    assert all(r.splits == 200 and 0 <= r.false_alarms <= 40 and r.share == r.false_alarms / 200 for r in rows)
    nobody = plans.ab_aa_check(spark, odd_dir, splits=5, start_day="2001-01-01", end_day="2001-01-02").collect()
    assert sorted((r.splits, r.false_alarms, r.share) for r in nobody) == [(0, 0, None)] * 6
