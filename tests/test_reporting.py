"""KPI report jobs against reference SQL, plus the text rules of the digest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.text import decimal_text, percent_change_text
from feedlens.operators import reporting as rpt
from feedlens.plans import reporting as plans
from feedlens.sources import outbox as ob
from feedlens.sources.tables import CHAT_OUTBOX, FEED_ACTIONS, MESSAGE_ACTIONS
from tests.oracle import assert_same
from tests.rows import frame

CASES = [
    ("rpt_new_users", plans.new_users_sql),
    ("rpt_new_posts", plans.new_posts_sql),
    ("rpt_user_day", plans.user_day_sql),
    ("rpt_active_users", plans.active_users_sql),
    ("rpt_actions_per_user", plans.actions_per_user_sql),
    ("rpt_long", plans.long_sql),
    ("rpt_day_over_day", plans.day_over_day_sql),
    ("rpt_digest", plans.digest_sql),
    ("rpt_panels", plans.panels_sql),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_queries_match_sql(spark, sf001, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), sql(), sf001)


@pytest.mark.parametrize("as_of", ["2025-03-05", "2025-04-07"])
def test_report_edges_match_sql(spark, sf0001, as_of):
    assert_same(plans.rpt_digest(spark, sf0001, as_of), plans.digest_sql(as_of), sf0001)
    assert_same(plans.rpt_panels(spark, sf0001, as_of), plans.panels_sql(as_of), sf0001)


def test_report_on_odd_rows(spark, odd_dir):
    assert_same(plans.rpt_day_over_day(spark, odd_dir), plans.day_over_day_sql(), odd_dir)


def test_first_delivery_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(plans.outbox_first_delivery(spark, d), plans.first_delivery_sql(), d)


def test_percent_and_decimal_text(spark):
    pairs = [(110.0, 100.0), (90.0, 100.0), (100.0, 100.0), (1.0, 3.0), (5.0, 0.0),
             (None, 1.0), (100.0005, 100.0), (12345678.0, 1.0)]
    df = spark.createDataFrame(pairs, "v double, b double")
    got = [r.t for r in df.select(percent_change_text("v", "b").alias("t")).collect()]
    assert got == ["+10.0%", "-10.0%", "0.0%", "-66.67%", "n/a", "n/a", "0.0%",
                   "+1234567700.0%"]
    # Rounding scales by 100 first and then rounds half to even, as NumPy does:
    # 2.675 * 100 is exactly 267.5 in binary, so it rounds to 2.68.
    vals = spark.createDataFrame([(69.565217,), (10.0,), (0.125,), (1e7,), (2.675,)], "x double")
    assert [r.t for r in vals.select(decimal_text("x").alias("t")).collect()] == [
        "69.57", "10.0", "0.12", "10000000.0", "2.68"]


def test_missing_day_is_zero_not_shift(spark):
    t = dt.datetime(2025, 3, 9, 10)
    base = dict(post_id=1, action="view", gender="male", age=30, os="iOS", exp_group=1)
    feed = frame(spark, FEED_ACTIONS, [
        dict(base, user_id=1, source="ads", time=t, received_at=t),
        dict(base, user_id=2, source="organic", post_id=2, time=t - dt.timedelta(days=1),
             received_at=t),
    ])
    msgs = frame(spark, MESSAGE_ACTIONS, [])
    kpis = rpt.kpi_values(rpt.new_users_by_source(feed, "2025-03-10"),
                          rpt.new_posts(feed, "2025-03-10"),
                          rpt.daily_activity(rpt.user_day_activity(feed, msgs, "2025-03-10")))
    rows = {r.kpi: r for r in rpt.day_over_day(kpis, "2025-03-10").collect()}
    assert (rows["new_users_ads"].value, rows["new_users_ads"].previous) == (1.0, 0.0)
    assert rows["new_users_ads"].change == "n/a"
    assert (rows["new_users_organic"].value, rows["new_users_organic"].previous) == (0.0, 1.0)
    assert rows["new_users_organic"].change == "-100.0%"
    assert rows["messages_per_user"].value == 0.0


def test_outbox_delivers_once(spark, tmp_path):
    t = dt.datetime(2025, 3, 30)
    logged = frame(spark, CHAT_OUTBOX, [dict(channel="c", kind="report", subject="daily_kpi",
                                             ts=t, body="old", sent_at=t)])
    path = str(tmp_path / "outbox")
    logged.write.parquet(path)
    cand = spark.createDataFrame(
        [("c", "report", "daily_kpi", t, "new"), ("c", "report", "daily_kpi",
                                                 t + dt.timedelta(days=1), "next")],
        "channel string, kind string, subject string, ts timestamp_ntz, body string")
    fresh = ob.not_yet_delivered(cand, ob.read_outbox_store(spark, path))
    out = ob.deliver(spark, fresh, path, str(tmp_path / "stage1")).collect()
    assert [r.body for r in out] == ["next"]
    again = ob.not_yet_delivered(cand, ob.read_outbox_store(spark, path))
    assert ob.deliver(spark, again, path, str(tmp_path / "stage2")).count() == 0
    assert ob.read_outbox_store(spark, path).count() == 2


def test_first_delivery_tie_takes_smallest_body(spark):
    t = dt.datetime(2025, 3, 30)
    rows = [dict(channel="c", kind="alert", subject="likes", ts=t, body=b, sent_at=s)
            for b, s in [("zeta", t), ("alpha", t), ("early", t - dt.timedelta(minutes=1))]]
    out = ob.first_deliveries(frame(spark, CHAT_OUTBOX, rows)).collect()
    assert len(out) == 1 and out[0].deliveries == 3 and out[0].body == "early"
    rows2 = rows[:2]
    out2 = ob.first_deliveries(frame(spark, CHAT_OUTBOX, rows2)).select(F.col("body")).collect()
    assert out2[0].body == "alpha"
