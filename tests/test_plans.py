"""Physical-plan properties that matter at scale, and the quality report's counts."""

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from tokenpulse.jobs import analytics, events, reports, windows as window_jobs
from tokenpulse.operators import dedupe
from tokenpulse.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("job", [reports.conversion_funnel, reports.top_sites_24h,
                                 window_jobs.site_window_summary, analytics.traffic_spikes,
                                 analytics.sessionize_visits, analytics.metrics_rollup,
                                 analytics.user_profiles, events.validate_clickstream],
                         ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm(spark, job):
    plan = plan_text(job(spark, sf_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    df = reports.traffic_by_country(spark, sf_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scan)
    assert "country" in text
    for unused in ("page_url", "user_agent", "referrer", "city", "browser"):
        assert unused not in text


def test_dedupe_aggregates_before_the_shuffle(spark):
    plan = plan_text(dedupe.dedupe_clickstream(tables.clickstream(spark, sf_dir("sf0.01"))))
    # A partial aggregate below the exchange and a final one above it.
    assert plan.count("Aggregate") >= 2
    assert "Window" not in plan


def test_recent_reports_filter_the_scan(spark):
    scans = plan_text(reports.traffic_by_country(spark, sf_dir("sf0.01"))).split("FileScan")[1:]
    assert any("GreaterThanOrEqual(timestamp" in scan for scan in scans)


def test_recent_rows_keep_earlier_arrivals(spark):
    """An id seen in the period is judged by all its rows, also older ones (made-up rows)."""
    landed = spark.createDataFrame(
        [("A", 1, 100, 0, 0), ("a", 50, 200, 0, 1), ("b", 60, 300, 0, 2), ("c", 2, 400, 0, 3), (None, 70, 500, 0, 4)],
        "event_id string, t long, c long, kafka_partition int, kafka_offset long") \
        .selectExpr("event_id", "timestamp_seconds(t) AS timestamp", "timestamp_seconds(c) AS created_at", "kafka_partition", "kafka_offset")
    recent = dedupe.rows_seen_since(landed, F.lower("event_id"), F.timestamp_seconds(F.lit(40)))
    assert {r.event_id for r in recent.collect()} == {"A", "a", "b"}
    stored = dedupe.dedupe_clickstream(recent, ["event_id", "timestamp"])
    assert [r.event_id for r in stored.where("timestamp >= timestamp_seconds(40)").collect()] == ["b"]
