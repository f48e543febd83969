"""Table-upkeep jobs. Each writes below a fresh folder of the session's shared
checkpoint root, reads the written table back and returns it."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.time import DEFAULT_AS_OF, DEFAULT_UPSERT_AS_OF, instant
from tokenpulse.jobs.events import REGISTRATION_COLUMNS
from tokenpulse.jobs.inputs import stored_clickstream, stored_conversions, stored_registrations
from tokenpulse.operators import dedupe, windows
from tokenpulse.plans import funnels
from tokenpulse.session import checkpoint_root, work_dir
from tokenpulse.streaming.sources import table_exists
from tokenpulse.sinks import storage
from tokenpulse.sources import tables

CE_COLUMNS = S.CLICKSTREAM_FIELDS + ["created_at"]


def write_partitioned_clickstream(spark: SparkSession, base: str) -> DataFrame:
    path = work_dir(spark, "clickstream-partitioned")
    storage.write_partitioned(stored_clickstream(spark, base), path)
    return storage.read_partitioned(spark, path).select(*CE_COLUMNS, "event_date", "event_month")


def apply_retention(spark: SparkSession, base: str) -> DataFrame:
    """Drop the expired dates of the partitioned clickstream table; returns what remains."""
    path = work_dir(spark, "clickstream_current")
    storage.write_partitioned(stored_clickstream(spark, base), path)
    table = path.rpartition("/")[2].replace("-", "_")
    storage.register_partitioned(spark, path, table)
    storage.drop_expired(spark, table)
    return spark.table(table).select(*CE_COLUMNS)


def append_sites(spark: SparkSession, seed: DataFrame, path: str) -> DataFrame:
    """Append the seed's new sites to the catalogue stored at ``path``."""
    checkpoint_root(spark)
    existing = spark.read.parquet(path) if table_exists(spark, path) else None
    new = storage.load_sites(seed, existing)
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*S.SITE_FIELDS)


def load_site_catalog(spark: SparkSession, base: str) -> DataFrame:
    return append_sites(spark, tables.websites(spark, base), work_dir(spark, "site-catalog"))


def upsert_segment_metrics(spark: SparkSession, base: str) -> DataFrame:
    path = work_dir(spark, "metrics-5min")
    storage.write_metrics_table(tables.metrics_5min(spark, base), path)
    ce = stored_clickstream(spark, base, ["session_id", "user_id", "timestamp", "event_type",
                                          "ico_website_id", "country", "device_type",
                                          "page_load_time"])
    incoming = windows.segment_metrics_5min(ce, DEFAULT_UPSERT_AS_OF, merge_blank=True)
    storage.upsert_metrics_table(spark, path, incoming, DEFAULT_UPSERT_AS_OF)
    return storage.read_metrics_table(spark, path)


def write_events_to_database(spark: SparkSession, base: str) -> DataFrame:
    """Batches bound for the database: stored events and window metrics.

    With ``spark.tokenpulse.jdbc.url`` set, each batch is appended to its table
    over JDBC; the result lists each target table and its row count.
    """
    batches = {
        "raw_data.clickstream_events": stored_clickstream(spark, base),
        "raw_data.user_registrations": stored_registrations(spark, base),
        "raw_data.conversion_events": stored_conversions(spark, base),
        "analytics.metrics_5min": tables.metrics_5min(spark, base),
    }
    url = spark.conf.get("spark.tokenpulse.jdbc.url", None)
    if url:
        for table, df in batches.items():
            storage.write_jdbc(df, url, table)
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(table).alias("target_table"), "rows")
             for table, df in batches.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_dashboard_views(spark: SparkSession, base: str) -> DataFrame:
    """Recompute and store the active-sessions, top-pages and funnel snapshots."""
    root = work_dir(spark, "analytics")
    ce = stored_clickstream(spark, base)
    views = {
        "current_active_sessions": funnels.current_active_sessions(ce, DEFAULT_AS_OF),
        "top_pages_today": funnels.top_pages_today(ce, DEFAULT_AS_OF),
        "conversion_funnel": funnels.conversion_funnel(
            tables.websites(spark, base), ce, stored_registrations(spark, base),
            stored_conversions(spark, base), DEFAULT_AS_OF),
    }
    parts = []
    for name, df in views.items():
        storage.write_snapshot(df, f"{root}/{name}")
        parts.append(spark.read.parquet(f"{root}/{name}")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("view_name"), "rows",
                             instant(DEFAULT_AS_OF).alias("last_updated")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_stored_tables(spark: SparkSession, base: str, warehouse: str) -> DataFrame:
    """Write the stored (deduplicated) event tables below ``warehouse``.

    The clickstream is partitioned by UTC event date and sorted by time within
    each date, so the time-range filters of the reports skip row groups.
    Point ``spark.tokenpulse.storedWarehouse`` at ``warehouse`` to have
    reports read these tables instead of deduplicating landed rows.
    """
    ce = storage.with_event_partitions(dedupe.dedupe_clickstream(tables.clickstream(spark, base)))
    # Ranges split a busy day over several tasks.
    (ce.drop("event_month").repartitionByRange("event_date", "timestamp").sortWithinPartitions("event_date", "timestamp")
     .write.mode("overwrite").partitionBy("event_date").parquet(f"{warehouse}/clickstream_events"))
    dedupe.dedupe_registrations(tables.registrations(spark, base), REGISTRATION_COLUMNS) \
        .write.mode("overwrite").parquet(f"{warehouse}/user_registrations")
    dedupe.dedupe_conversions(tables.conversions(spark, base)) \
        .write.mode("overwrite").parquet(f"{warehouse}/conversion_events")
    parts = [spark.read.parquet(f"{warehouse}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows")
             for name in ("clickstream_events", "user_registrations", "conversion_events")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
