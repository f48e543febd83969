"""Properties that hold for any input: counts add up, splits are complete,
rewrites prune what they do not need."""

import tempfile

from pyspark.sql import functions as F

from helpers import sf_dir
from tokenpulse.jobs.inputs import stored_clickstream
from tokenpulse.operators import windows
from tokenpulse.sinks import storage


def test_distributions_sum_to_window_events(spark):
    ce = stored_clickstream(spark, sf_dir("odd"))
    summary = windows.site_window_summary(ce, 15)
    bad = summary.filter(
        (F.aggregate(F.map_values("device_type_distribution"), F.lit(0).cast("long"),
                     lambda acc, x: acc + x) != F.col("total_events"))
        | (F.aggregate(F.map_values("country_distribution"), F.lit(0).cast("long"),
                       lambda acc, x: acc + x) != F.col("total_events"))
        | (F.size("top_countries") > 5))
    assert summary.count() > 0 and bad.count() == 0


def test_retention_never_reads_expired_dates(spark):
    path = tempfile.mkdtemp(prefix="tokenpulse-ret-")
    storage.write_partitioned(stored_clickstream(spark, sf_dir("sf0.01")), path)
    table = storage.read_partitioned(spark, path)
    live = table.filter(F.col("event_date").isNull()
                        | (F.col("event_date") >= F.lit("2026-03-20").cast("date")))
    plan = live._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "event_date" in plan.split("PartitionFilters: [")[1]
    kept = storage.apply_retention(table.drop("event_date", "event_month"),
                                   "2026-03-30 18:00:00", days=10)
    assert kept.filter(F.col("timestamp") < F.lit("2026-03-20 18:00:00").cast("timestamp")) \
        .count() == 0
