"""Tables in folders, outages, missing series, empty windows and repeated runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import timeseries as tsm
from feedlens.plans import etl, experiment, monitoring, reporting, streaming
from feedlens.sources.tables import CHAT_OUTBOX, FEED_ACTIONS, SEGMENT_DAILY, read_feed, read_segment_daily
from feedlens.streaming import alert_stream as als
from tests.rows import frame
from tests.test_alert_stream import START, _day_rows


def test_stream_reads_a_file_and_a_folder_alike(spark, sf0001, tmp_path):
    read_feed(spark, sf0001).repartition(3).write.parquet(str(tmp_path / "feed_actions.parquet"))
    single = streaming.stream_metric_series(spark, sf0001).collect()
    folder = streaming.stream_metric_series(spark, str(tmp_path)).collect()
    assert single and sorted(single) == sorted(folder)


def test_stream_scores_slots_without_events(spark, tmp_path):
    outbox = str(tmp_path / "outbox")
    frame(spark, CHAT_OUTBOX, []).write.parquet(outbox)
    # Made-up days; the fourth has an outage of two hours.
    gap = START + dt.timedelta(days=3, hours=12), START + dt.timedelta(days=3, hours=14)
    rows = [r for d in range(4) for r in _day_rows(d) if not gap[0] <= r["time"] < gap[1]]
    frame(spark, FEED_ACTIONS, rows).coalesce(1).write.parquet(str(tmp_path / "t" / "feed_actions.parquet"))
    delivered = streaming.stream_alerts(spark, str(tmp_path / "t"), outbox, str(tmp_path / "work"),
                                        score_from=START + dt.timedelta(days=3))
    assert gap[0] in [r.ts for r in delivered.where("subject = 'views'").collect()]


def test_replayed_batch_keeps_its_result(spark, tmp_path):
    outbox, buckets, delivered = (str(tmp_path / n) for n in ("outbox", "work/buckets", "work/delivered"))
    frame(spark, CHAT_OUTBOX, []).write.parquet(outbox)
    feed = frame(spark, FEED_ACTIONS, [r for d in range(4) for r in _day_rows(d, 40 if d == 3 else None)])
    batch = tsm.bucket_counts(feed, START, START + dt.timedelta(days=4)).select(
        "ts", "users", "views", "likes", F.lit(0.0).alias("ctr"))
    for _ in range(2):
        als.score_batch(spark, batch, 0, buckets, outbox, delivered, "ops", START + dt.timedelta(days=3))
        rows = als.read_delivered(spark, str(tmp_path / "work")).count()
        assert rows > 0
        assert spark.read.schema(CHAT_OUTBOX).parquet(outbox).count() == rows


def test_metric_that_starts_late_does_not_stop_the_others(spark):
    day = START + dt.timedelta(days=3)
    rows = [r for d in range(4) for r in _day_rows(d) if r["action"] == "view" or r["time"] >= day + dt.timedelta(hours=20)]
    alerts = tsm.Fit(frame(spark, FEED_ACTIONS, rows), [day + dt.timedelta(hours=22)]).alerts.collect()
    assert {r.metric for r in alerts} == set(tsm.METRICS)


def test_history_of_the_first_day_has_every_check(spark, sf0001):
    rows = monitoring.mon_alert_history(spark, sf0001, day="2025-03-03")
    assert rows.count() == 384
    assert rows.where("status != 'no_forecast' or ts is null").count() == 0


def test_report_of_an_empty_window_has_six_rows(spark, sf0001):
    rows = experiment.ab_report(spark, sf0001, start_day="1999-01-01", end_day="1999-01-02").collect()
    assert len(rows) == 6
    assert all(r.n_a == r.n_b == 0 and r.p_value is None and r.significant is None for r in rows)


def test_report_run_can_be_repeated(spark, sf0001, tmp_path):
    outbox, panels, staging = (str(tmp_path / n) for n in ("outbox", "panels", "staging"))
    frame(spark, CHAT_OUTBOX, []).write.parquet(outbox)
    runs = [reporting.kpi_report_run(spark, sf0001, outbox, panels, staging).count() for _ in range(2)]
    assert runs == [1, 0]


def test_load_keeps_rows_of_a_store_without_markers(spark, sf0001, tmp_path):
    found = read_segment_daily(spark, sf0001)
    path = str(tmp_path / "store")
    found.withColumn("event_day", F.to_date("event_date")).write.partitionBy("event_day").parquet(path)
    after = etl.load_daily_segments(spark, sf0001, path, "2025-03-03", "2025-03-03")
    other = F.to_date("event_date") != F.lit("2025-03-03").cast("date")
    assert after.where(other).exceptAll(found.where(other)).count() == 0
    assert after.where(other).count() == found.where(other).count()
    assert after.columns == SEGMENT_DAILY.fieldNames()
