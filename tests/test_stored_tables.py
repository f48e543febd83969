"""Stored tables stay right when batches are empty, keys are missing, or a load is repeated."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from helpers import sf_dir
from tokenpulse import schemas as S
from tokenpulse.jobs import events, reports, windows as window_jobs
from tokenpulse.jobs.storage import append_sites
from tokenpulse.operators import windows
from tokenpulse.plans import funnels
from tokenpulse.session import checkpoint_root
from tokenpulse.sinks import storage

WINDOW = dt.datetime(2026, 3, 1)
SEGMENT = ("window_start timestamp, ico_website_id int, country string, device_type string, total_events long, "
           "unique_sessions long, unique_users long, page_views long, avg_page_load_time double")


def segments(spark, rows):
    return spark.createDataFrame([(WINDOW, site, country, "mobile", n, n, n, n, 1.0) for site, country, n in rows], SEGMENT)


def stored_metrics(spark, tmp_path):
    path = str(tmp_path / "metrics")
    empty = storage.upsert_segment_metrics(
        segments(spark, [(1, "France", 1)]).withColumns(
            {c: F.lit(None) for c in S.METRICS_TABLE_COLUMNS if c not in SEGMENT}).limit(0), segments(spark, [(1, "France", 1)]))
    storage.write_metrics_table(empty, path)
    return path


def test_upsert_measures_null_and_empty_country_together(spark, tmp_path):
    path = stored_metrics(spark, tmp_path)
    visits = [("s1", 2, None), ("s1", 2, ""), ("s2", 2, ""), ("s3", 3, ""), ("s4", None, "Chad"), ("s5", 1, "France")]
    events = spark.createDataFrame([(WINDOW, s, s, "page_view", site, country, "mobile", 1.0) for s, site, country in visits],
                                   "timestamp timestamp, session_id string, user_id string, event_type string, ico_website_id int, "
                                   "country string, device_type string, page_load_time double")
    for _ in range(2):
        storage.upsert_metrics_table(spark, path, windows.segment_metrics(events, merge_blank=True))
    rows = storage.read_metrics_table(spark, path).collect()
    assert sorted((str(r.ico_website_id), str(r.country), r.total_events, r.unique_sessions) for r in rows) == \
        [("1", "France", 1, 1), ("2", "None", 3, 2), ("3", "", 1, 1), ("None", "Chad", 1, 1)]


def test_upsert_without_incoming_rows(spark, tmp_path):
    path = stored_metrics(spark, tmp_path)
    storage.upsert_metrics_table(spark, path, segments(spark, [(1, "France", 3)]).limit(0))
    assert storage.read_metrics_table(spark, path).count() == 1


def test_site_catalogue_loads_once(spark, tmp_path):
    columns = {c: None for c in S.SITE_FIELDS}
    seed = spark.createDataFrame([(i, f"s{i}", f"{i}.example", WINDOW) for i in range(5)], "id int, name string, domain string, created_at timestamp")
    seed = seed.select(*[F.col(c) if c in seed.columns else F.lit(None).cast("string").alias(c) for c in columns])
    path = f"file://{tmp_path}/sites"
    assert append_sites(spark, seed, path).count() == append_sites(spark, seed, path).count() == 5
    unnamed = seed.limit(2).withColumn("domain", F.lit(None).cast("string")).union(seed.limit(1).withColumn("id", F.lit(None).cast("int")))
    assert append_sites(spark, unnamed, path).count() == 5


def test_runs_share_the_stored_warehouse(spark, tmp_path):
    """A second run adds nothing, and a later delivery only what is new."""
    spark.conf.set("spark.tokenpulse.storedWarehouse", str(tmp_path))
    try:
        for job in (events.dedupe_clickstream, events.dedupe_registrations, events.dedupe_conversions, window_jobs.events_per_minute):
            first = job(spark, sf_dir("odd")).count()
            assert first == job(spark, sf_dir("odd")).count() > 0
        assert events.dedupe_clickstream(spark, sf_dir("sf0.001")).count() > reports.table_counts(spark, "").count()
    finally:
        spark.conf.unset("spark.tokenpulse.storedWarehouse")


def test_retention_drops_dates_and_rewrites_one(spark, tmp_path):
    path = str(tmp_path / "clicks")
    times = [None, *(dt.datetime(2026, 3, day, hour) for day in (1, 9, 10, 11) for hour in (5, 18, 19))]
    storage.write_partitioned(spark.createDataFrame(list(enumerate(times)), "event_id int, timestamp timestamp"), path)
    before = {f: os.path.getmtime(f) for f in glob.glob(path + "/*/*/*.parquet")}
    storage.register_partitioned(spark, path, "clicks_kept")
    storage.drop_expired(spark, "clicks_kept", "2026-03-20 18:00:00", 10)
    assert {r.event_id for r in spark.table("clicks_kept").collect()} == {0, 8, 9, 10, 11, 12}
    assert len(spark.sql("SHOW PARTITIONS clicks_kept").collect()) == 3
    read = {f.removeprefix("file://").removeprefix("file:") for f in spark.table("clicks_kept").inputFiles()}
    # Later dates and rows without a time are still the same files, and no file was removed.
    assert sum(f in before for f in read) == len(read) - 1 and before == {f: os.path.getmtime(f) for f in before}


def test_sites_without_sessions_stay_in_funnels(spark):
    events = spark.createDataFrame([(None, None, None, 1, "one", WINDOW)], "session_id string, event_type string, page_type string, "
                                   "ico_website_id int, ico_website_name string, timestamp timestamp")
    users = spark.createDataFrame([], "user_id string, ico_website_id int")
    buys = spark.createDataFrame([], "user_id string, amount_usd decimal(15,2), conversion_type string")
    for funnel in (funnels.traffic_funnel, funnels.session_funnel):
        assert [(r.ico_website_id, r.visitors) for r in funnel(events, users, buys, "2026-03-01 01:00:00").collect()] == [(1, 0)]


def test_appending_the_same_rows_again_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("A", 1), ("b", None), (None, 3)], "id string, n int")
    again = rows.selectExpr("lower(id) AS id", "n").union(spark.createDataFrame([("c", 4)], rows.schema))
    for batch, total in ((rows.limit(0), 0), (rows, 3), (again, 4)):
        assert storage.append_new(batch, str(tmp_path / "t"), ["lower(id)"]).count() == total


def written(spark, name):
    """The newest output of that name below the shared folder."""
    folders = glob.glob(checkpoint_root(spark).removeprefix("file:") + f"/{name}-*")
    return spark.read.parquet(max(folders, key=os.path.getmtime))


def test_jobs_leave_messages_and_quarantined_rows(spark):
    base = sf_dir("odd")
    enriched = events.enrich_conversions(spark, base)
    assert written(spark, "processed-conversions-messages").count() == enriched.count() > 0
    refused = events.validate_registrations(spark, base).where("not valid").count()
    quarantined = written(spark, "user_registrations-quarantine")
    assert quarantined.count() == refused > 0 and quarantined.where("size(broken) = 0").count() == 0
