"""Plan checks: date filters reach the Parquet scan, scans read only the
columns a job needs, and no job evaluates Python row by row."""

from __future__ import annotations

import pytest

from feedlens.plans import etl, experiment, monitoring, reporting


def _explain(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


JOBS = {
    "etl_feed": etl.etl_feed,
    "etl_messages": etl.etl_messages,
    "ab_user_ctr": experiment.ab_user_ctr,
    "rpt_user_day": reporting.rpt_user_day,
    "mon_series": monitoring.mon_series,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_date_range_reaches_the_scan(spark, sf001, capsys, name):
    plan = _explain(JOBS[name](spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "LessThan(time," in plan


def test_experiment_groups_reach_the_scan(spark, sf001, capsys):
    plan = _explain(experiment.ab_user_ctr(spark, sf001), capsys)
    assert "In(exp_group, [1,2])" in plan


def test_scans_read_only_needed_columns(spark, sf001, capsys):
    plan = _explain(etl.etl_feed(spark, sf001), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and all("post_id" not in s and "received_at" not in s and "source" not in s
                           for s in schemas)
    plan = _explain(monitoring.mon_series(spark, sf001), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and all(s.strip().endswith(
        "struct<user_id:bigint,action:string,time:timestamp_ntz>") for s in schemas)


@pytest.mark.parametrize("job", [experiment.ab_report, experiment.ab_bootstrap,
                                 monitoring.mon_alerts, reporting.rpt_digest,
                                 etl.etl_segment_rollup])
def test_no_row_at_a_time_python(spark, sf001, capsys, job):
    plan = _explain(job(spark, sf001), capsys)
    assert "BatchEvalPython" not in plan


def test_only_bucketing_uses_arrow_python(spark, sf001, capsys):
    assert "ArrowEvalPython" in _explain(experiment.ab_bucket_ctr(spark, sf001), capsys)
    for job in (experiment.ab_welch, experiment.ab_mann_whitney, monitoring.mon_alerts):
        assert "EvalPython" not in _explain(job(spark, sf001), capsys)
