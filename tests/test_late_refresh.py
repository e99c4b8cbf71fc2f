"""Refreshing days with late events, and publishing days in one step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.etl import changed_days
from feedlens.plans import etl
from feedlens.sources import store
from feedlens.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, read_segment_daily
from tests.oracle import assert_same
from tests.rows import frame

DAY_SCHEMA = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("day", T.DateType())])


def _seed(spark, tables: str, path: str) -> str:
    (read_segment_daily(spark, tables).withColumn("event_day", F.to_date("event_date"))
     .write.partitionBy("event_day").parquet(path))
    return path


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_refresh_matches_sql(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    assert_same(etl.refresh_late_segments(spark, tables, _seed(spark, tables, str(tmp_path / "s"))), etl.late_refresh_sql(), tables)


def test_two_runs_equal_one_over_both_spans(spark, sf0001, tmp_path):
    times = ["2025-03-10 05:00:00", "2025-03-12 05:00:00", "2025-03-14 17:30:00"]
    once, twice = _seed(spark, sf0001, str(tmp_path / "a")), _seed(spark, sf0001, str(tmp_path / "b"))
    expected = etl.refresh_late_segments(spark, sf0001, once, times[0], times[2])
    etl.refresh_late_segments(spark, sf0001, twice, times[0], times[1])
    for _ in range(2):
        got = etl.refresh_late_segments(spark, sf0001, twice, times[1], times[2])
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_refresh_creates_the_store(spark, sf0001, tmp_path):
    rows = etl.refresh_late_segments(spark, sf0001, str(tmp_path / "new"))
    assert rows.count() > 0 and rows.select("event_date").distinct().count() >= 1
    nothing = etl.refresh_late_segments(spark, sf0001, str(tmp_path / "none"), "1999-01-01 00:00:00", "1999-01-02 00:00:00")
    assert nothing.count() == 0


def test_due_days(spark):
    def event(day: int, received: tuple[int, int]) -> dict:
        return dict(user_id=1, time=dt.datetime(2025, 3, day, 12), received_at=dt.datetime(2025, 3, *received))

    # Made-up events: on time, late by days, received exactly at the last run, and of the unfinished day.
    feed = [event(3, (3, 13)), event(5, (10, 6)), event(6, (10, 5)), event(11, (11, 12))]
    messages = [event(10, (10, 2)), event(1, (12, 1))]
    days = changed_days(frame(spark, FEED_ACTIONS, feed), frame(spark, MESSAGE_ACTIONS, messages),
                        "2025-03-10 05:00:00", dt.date(2025, 3, 11))
    assert [day.day for day in days] == [1, 5, 10]


def test_stopped_loads_leave_every_day_old_or_new(spark, tmp_path, monkeypatch):
    path, days = str(tmp_path / "store"), [dt.date(2025, 3, d) for d in (1, 2, 3)]

    def rows(x: int):
        return spark.createDataFrame([(x, day) for day in days[:2]] * 2, DAY_SCHEMA)

    def stored() -> list[tuple]:
        return sorted(map(tuple, store.read_days(spark, path, DAY_SCHEMA, "day").collect()))

    store.write_days(rows(1), path, "day", days)
    old = stored()
    assert old == sorted((1, day) for day in days[:2] * 2)
    # Stopped while rows are written, after some files are in place, and before the load is published.
    broken = rows(2).withColumn("x", F.when(F.col("day") == days[1], F.raise_error(F.lit("stopped")).cast("int")).otherwise(2))
    with pytest.raises(Exception, match="stopped"):
        store.write_days(broken, path, "day", days)
    assert stored() == old
    rows(3).where("day = '2025-03-01'").withColumn("load_id", F.lit("half")).write.mode("append").partitionBy("day").parquet(path)
    assert stored() == old
    load = store.stage_days(rows(4), path, "day")
    assert stored() == old
    monkeypatch.setattr(store, "literal_rows", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        store.publish_days(spark, path, load, days)
    assert stored() == old
    monkeypatch.undo()
    # The rerun publishes all days at once, the one that is empty now included.
    store.write_days(rows(5).where("day = '2025-03-02'"), path, "day", days)
    assert stored() == [(5, days[1])] * 2


def test_readers_keep_their_snapshot(spark, tmp_path):
    path, day = str(tmp_path / "store"), dt.date(2025, 3, 1)
    store.write_days(spark.createDataFrame([(1, day)], DAY_SCHEMA), path, "day", [day])
    before = store.read_days(spark, path, DAY_SCHEMA, "day")
    store.write_days(spark.createDataFrame([(2, day), (3, None)], DAY_SCHEMA), path, "day", [day, None])
    assert [r.x for r in before.collect()] == [1]
    assert sorted(r.x for r in store.read_days(spark, path, DAY_SCHEMA, "day").collect()) == [2, 3]
    store.write_days(spark.createDataFrame([], DAY_SCHEMA), path, "day", [None])
    assert [r.x for r in store.read_days(spark, path, DAY_SCHEMA, "day").collect()] == [2]
