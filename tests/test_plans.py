"""Plan shape: no nested-loop or cartesian joins, Python only for text repair, pruned scans."""

from __future__ import annotations

from encore.plans import metrics, pipeline, reports, warehouse
from encore.sources import topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_wide_have_no_nested_loop_joins(spark, sf001):
    for df in (warehouse.fact_streams_job(spark, sf001), warehouse.wide_from_dir(spark, sf001)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_python_runs_only_for_text_repair(spark, sf001):
    for df in (warehouse.wide_from_dir(spark, sf001), pipeline.ingest_latency_job(spark, sf001),
               metrics.consumption_rate_job(spark, sf001), reports.active_users_job(spark, sf001),
               topics.parse_listen_events_job(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan
    assert "ArrowEvalPython" in _plan(topics.repair_text_job(spark, sf001))


def test_metric_filter_reaches_the_scan(spark, sf001):
    plan = _plan(metrics.running_jobs_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,flink_jobmanager_numRunningJobs)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.auth_success_rate_job(spark, sf001))
    assert "ReadSchema: struct<success:boolean>" in plan


def test_literal_options_reproduce_known_quirks(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from encore.functions.columns import epoch_millis_to_timestamp
    df = spark.createDataFrame([(1743128631698,)], "ts long")
    got = df.select(epoch_millis_to_timestamp("ts", literal=True).alias("t")).first().t
    assert got.year == 1970 and got.month == 1 and got.day == 21
    cal = warehouse.dim_datetime(spark, dt.datetime(2025, 3, 1), 24 * 7, literal_weekend=True)
    flagged = {r.dayOfWeek for r in cal.where(F.col("weekendFlag")).collect()}
    assert flagged == {1}
