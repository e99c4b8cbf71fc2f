"""Monitoring: reference SQL, the decomposition golden and alert edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import timeseries as tsm
from feedlens.plans import monitoring as plans
from feedlens.sources.tables import FEED_ACTIONS
from tests.oracle import assert_same
from tests.rows import frame

NAMES = ["mon_series", "mon_decompose", "mon_profile", "mon_forecast", "mon_band",
         "mon_outliers", "mon_alerts", "mon_monitor", "mon_messages", "mon_chart_data"]


@pytest.mark.parametrize("name", NAMES)
def test_monitoring_matches_sql(spark, sf001, name):
    assert_same(getattr(plans, name)(spark, sf001), plans.monitoring_sql(name), sf001,
                rel_tol=1e-7)


def test_alert_history_matches_sql(spark, sf0001):
    assert_same(plans.mon_alert_history(spark, sf0001), plans.monitoring_sql("mon_alert_history"),
                sf0001, rel_tol=1e-7)


def test_alert_days_match_sql_and_history(spark, sf0001):
    start, end = "2025-03-29", plans.HISTORY_DAY
    days = plans.mon_alert_days(spark, sf0001, start, end)
    assert_same(days, plans.monitoring_sql("mon_alert_days", plans.range_checks(start, end)),
                sf0001, rel_tol=1e-7)
    history = plans.mon_alert_history(spark, sf0001, end)
    fired = {r["metric"]: r["n"] for r in history.where(F.col("alert"))
             .groupBy("metric").agg(F.count(F.lit(1)).alias("n")).collect()}
    last_day = {r["metric"]: r for r in days.where(F.col("event_date") == dt.date(2025, 3, 30))
                .collect()}
    assert {m: r["checks"] for m, r in last_day.items()} == {m: 96 for m in tsm.METRICS}
    assert {m: r["alerts"] for m, r in last_day.items() if r["alerts"]} == fired


@pytest.mark.parametrize("as_of", ["2025-03-23 04:00:00", "2025-03-30 12:00:00",
                                   "2025-03-30 12:15:00", "2025-04-07 00:00:00"])
def test_alerts_at_edges_match_sql(spark, odd_dir, as_of):
    assert_same(plans.mon_alerts(spark, odd_dir, as_of),
                plans.monitoring_sql("mon_alerts", [as_of]), odd_dir, rel_tol=1e-7)


def test_fallback_level_matches_sql(spark, sf001):
    as_of = "2025-03-30 10:00:00"
    got = plans.mon_forecast(spark, sf001, as_of, level_fallback=True)
    assert_same(got, plans.monitoring_sql("mon_forecast", [as_of], level_fallback=True), sf001,
                rel_tol=1e-7)
    assert got.where(F.col("status") == "ok").count() == 384
    plain = plans.mon_forecast(spark, sf001, as_of)
    assert plain.where(F.col("status") == "no_forecast").count() == 384


def _long(spark, values, grain_hours=6):
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i, v in enumerate(values):
        ts = start + dt.timedelta(hours=grain_hours * i)
        rows.append((dt.datetime(2025, 2, 1), "x", ts, ts.date(), ts.strftime("%H:%M"), v))
    return spark.createDataFrame(
        rows, "as_of timestamp_ntz, metric string, ts timestamp_ntz, date date, hm string, "
              "value double")


def test_decomposition_golden(spark):
    x = [10, 20, 30, 20, 12, 24, 36, 24, 14, 28, 42, 28]
    parts = tsm.decompose(_long(spark, [float(v) for v in x]), period=4).orderBy("ts").collect()
    trend = [r.trend for r in parts]
    expect = [None, None, 20.25, 21, 22.25, 23.5, 24.25, 25, 26.25, 27.5, None, None]
    for got, exp in zip(trend, expect):
        assert (got is None and exp is None) or got == pytest.approx(exp)
    seasonal = [parts[i].seasonal for i in range(4)]
    assert seasonal == pytest.approx([0.536966, 1.020940, 1.484769, 0.957325], abs=1e-6)
    assert sum(seasonal) / 4 == pytest.approx(1.0)
    resid = np.array([r.resid for r in parts if r.resid is not None])
    spread = np.percentile(resid, 90) - np.percentile(resid, 10)
    assert spread == pytest.approx(0.008919, abs=1e-6)


def test_trend_matches_convolution(spark):
    rng = np.random.default_rng(0)
    x = rng.random(40) * 10
    parts = tsm.decompose(_long(spark, list(map(float, x)), grain_hours=3), period=8)
    trend = np.array([r.trend for r in parts.orderBy("ts").collect()][4:-4], dtype=float)
    weights = np.array([0.5] + [1.0] * 7 + [0.5]) / 8
    assert trend == pytest.approx(np.convolve(x, weights, mode="valid"))


def test_short_series_has_no_fit(spark):
    parts = tsm.decompose(_long(spark, [1.0] * 7), period=4).collect()
    assert all(r.trend is None and r.seasonal is None and r.resid is None for r in parts)


def _feed_rows(spark, counts_by_bucket, likes_by_bucket=None):
    """Made-up feed: ``counts_by_bucket[i]`` views from distinct users in bucket i."""
    start = dt.datetime(2025, 3, 1)
    likes_by_bucket = likes_by_bucket or {}
    rows = []
    for i, n in enumerate(counts_by_bucket):
        t = start + dt.timedelta(minutes=15 * i, seconds=30)
        for u in range(n):
            rows.append(dict(user_id=u, post_id=1, action="view", time=t, gender="male", age=30,
                             os="iOS", source="ads", exp_group=1, received_at=t))
        for u in range(likes_by_bucket.get(i, 0)):
            rows.append(dict(user_id=u % max(n, 1), post_id=1, action="like", time=t, gender="male", age=30,
                             os="iOS", source="ads", exp_group=1, received_at=t))
    return frame(spark, FEED_ACTIONS, rows)


def _pattern(days, seed=0):
    noise = np.random.default_rng(seed).integers(0, 4, 96 * days)
    return [int(10 + (i % 96) // 8 + noise[i]) for i in range(96 * days)]


def test_spike_in_likes_alone_alerts_likes_only(spark):
    counts = _pattern(3)
    last = len(counts) - 1
    rng = np.random.default_rng(1)
    likes = {i: int(rng.integers(1, 4)) for i in range(len(counts))}
    likes[last] = 60
    feed = _feed_rows(spark, counts, likes)
    as_of = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=15 * len(counts))
    fit = tsm.Fit(feed, [as_of], level_fallback=True)
    rows = {r.metric: r for r in fit.alerts.collect()}
    assert rows["likes"].alert and rows["ctr"].alert
    assert not rows["users"].alert and not rows["views"].alert


def test_empty_last_bucket_is_zero_not_missing(spark):
    counts = _pattern(3)
    counts[-1] = 0
    feed = _feed_rows(spark, counts)
    as_of = dt.datetime(2025, 3, 4)
    series = tsm.metric_series(feed, [as_of]).orderBy("ts").collect()
    assert series[-1].ts == dt.datetime(2025, 3, 3, 23, 45)
    assert (series[-1].users, series[-1].views, series[-1].ctr) == (0, 0, None)
    assert len(series) == 96 * 3


def test_second_outlier_in_a_row_does_not_alert(spark):
    counts = _pattern(3)
    counts[-2] = counts[-1] = 200
    feed = _feed_rows(spark, counts)
    as_of = dt.datetime(2025, 3, 4)
    rows = {r.metric: r for r in tsm.Fit(feed, [as_of], level_fallback=True).alerts.collect()}
    assert rows["views"].outlier_last and rows["views"].outlier_prev
    assert not rows["views"].alert and rows["views"].status == "ok"


def test_band_is_closed(spark):
    band = spark.createDataFrame([(dt.datetime(2025, 1, 1), "x", "00:00", 5.0, 1.0, 4.0, 6.0)],
                                 "as_of timestamp_ntz, metric string, hm string, prediction double, "
                                 "half_width double, pred_low double, pred_high double")
    long = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1), "x", dt.datetime(2025, 1, 1), dt.date(2025, 1, 1), "00:00", v)
         for v in (4.0, 6.0, 6.0000001)],
        "as_of timestamp_ntz, metric string, ts timestamp_ntz, date date, hm string, value double")
    flags = [r.outlier for r in tsm.flag_outliers(long, band).orderBy("value").collect()]
    assert flags == [False, False, True]


def test_approx_series_within_tolerance(spark, sf001):
    exact = {r.ts: r for r in plans.mon_series(spark, sf001).collect()}
    approx = plans.mon_series_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    close = 0
    for r in approx:
        e = exact[r.ts]
        assert (r.views, r.likes, r.date, r.hm) == (e.views, e.likes, e.date, e.hm)
        if e.users == 0:
            assert r.users == 0
            close += 1
            continue
        err = abs(r.users - e.users) / e.users
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(approx)


def test_messages_text(spark, sf001):
    rows = {r.metric: r.body for r in plans.mon_messages(spark, sf001).collect()}
    for metric, body in rows.items():
        lines = body.split("\n")
        assert lines[0] == f"Metric {metric}:"
        assert lines[1].startswith("Current value: ")
        assert lines[2].startswith("Deviation from forecast ")
        if metric != "ctr":
            assert lines[1].split(": ")[1].isdigit()
