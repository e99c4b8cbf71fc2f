"""Alerts delivered with their charts, through stops and reruns."""

from __future__ import annotations

import pytest

from feedlens.plans import monitoring
from feedlens.sources import outbox as ob
from feedlens.sources.tables import CHAT_OUTBOX, read_outbox
from tests.oracle import assert_same
from tests.rows import frame


def test_charts_match_sql_and_a_rerun_adds_nothing(spark, sf001, tmp_path):
    outbox, charts, staging = (str(tmp_path / name) for name in ("outbox", "charts", "staging"))
    read_outbox(spark, sf001).write.parquet(outbox)
    assert_same(monitoring.anomaly_alert_charts(spark, sf001, outbox, charts, staging), monitoring.alert_charts_sql(), sf001)
    stored = spark.read.parquet(charts).count()
    assert stored > 0 and monitoring.anomaly_alert_charts(spark, sf001, outbox, charts, staging).count() == 0
    assert spark.read.parquet(charts).count() == stored


def test_no_alert_without_chart_after_a_stop(spark, sf001, tmp_path, monkeypatch):
    outbox, charts, staging = (str(tmp_path / name) for name in ("outbox", "charts", "staging"))
    frame(spark, CHAT_OUTBOX, []).write.parquet(outbox)
    with monkeypatch.context() as patched:
        patched.setattr(ob, "deliver", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            monitoring.anomaly_alert_charts(spark, sf001, outbox, charts, staging)
    assert spark.read.parquet(outbox).count() == 0
    first = sorted(map(str, spark.read.parquet(charts).collect()))
    rows = monitoring.anomaly_alert_charts(spark, sf001, outbox, charts, staging).collect()
    alerts = {(r.subject, r.ts) for r in spark.read.parquet(outbox).collect()}
    assert alerts and {(r.metric, r.ts) for r in rows} == alerts
    assert sorted(map(str, rows)) == first == sorted(map(str, spark.read.parquet(charts).collect()))
