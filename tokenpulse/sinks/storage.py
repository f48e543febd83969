"""Table upkeep: partitioned writes, retention, the site catalogue, the rollup
upsert, database appends and view snapshots.

Parquet tables have no MERGE or DELETE, so every rewrite is staged: the new
content of the affected partitions is written to a fresh folder first and
only then replaces those partitions through dynamic partition overwrite.
Nothing here deletes a path it was given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tokenpulse import schemas as S
from tokenpulse.functions.time import (DEFAULT_AS_OF, DEFAULT_UPSERT_AS_OF, instant, to_instant,
                                       utc_date)
from tokenpulse.session import work_dir
from tokenpulse.stored_sql import STORED_CLICKSTREAM_CTE
from tokenpulse.streaming.sources import table_exists

SITE = "ico_website_id"


# ---------------------------------------------------------------- partitioned clickstream

def with_event_partitions(ce: DataFrame) -> DataFrame:
    """Add ``event_date`` (UTC date of the timestamp) and ``event_month`` ('YYYY_MM')."""
    day = utc_date(F.col("timestamp"))
    return ce.withColumn("event_date", day).withColumn("event_month",
                                                       F.date_format(day, "yyyy_MM"))


def write_partitioned(ce: DataFrame, path: str) -> None:
    """Write rows below ``path`` partitioned by month and date, replacing only
    the partitions present in ``ce``. Rows are rebalanced per partition first,
    so each date is written by a few tasks and a busy date is split."""
    rows = with_event_partitions(ce).hint("rebalance", "event_month", "event_date")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_month", "event_date").parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_partitioned`` with its partition columns."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in df.columns if c not in ("event_date", "event_month")],
                     F.col("event_date").cast("date"), F.col("event_month").cast("string"))


# ---------------------------------------------------------------- retention

def apply_retention(ce: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Rows with ``timestamp >= as_of - days`` (a row exactly that old is kept), and
    rows without a timestamp."""
    cutoff = instant(to_instant(as_of) - dt.timedelta(days=days))
    return ce.filter(F.col("timestamp").isNull() | (F.col("timestamp") >= cutoff))


def register_partitioned(spark: SparkSession, path: str, table: str) -> None:
    """Register the table that ``write_partitioned`` wrote to ``path`` in the catalogue.

    The files stay outside the catalogue's own folder, so dropping the table or
    its partitions removes no data.
    """
    rows = read_partitioned(spark, path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (event_month, event_date) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {table}")


def drop_expired(spark: SparkSession, table: str, as_of=DEFAULT_AS_OF, days: int = 90) -> None:
    """Apply the retention period to a table of the catalogue, partition by partition.

    Expired dates leave the table without being read. Only the boundary date is
    rewritten: its remaining rows go to a new folder, which then takes the
    partition's place. All other partitions, and rows without a timestamp, are not
    touched. The files of what was dropped are left to the storage's own clean-up.
    """
    cutoff = to_instant(as_of) - dt.timedelta(days=days)
    boundary = cutoff.date().isoformat()
    found = [dict(part.split("=", 1) for part in r.partition.split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    spec = lambda p: f"PARTITION (event_month = '{p['event_month']}', event_date = DATE'{p['event_date']}')"
    dated = [p for p in found if p["event_date"] not in ("null", "__HIVE_DEFAULT_PARTITION__")]
    expired = [spec(p) for p in dated if p["event_date"] < boundary]
    if expired:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(expired)}")
    for p in (p for p in dated if p["event_date"] == boundary):
        folder = work_dir(spark, f"{table}-{boundary}")
        rows = spark.table(table).filter(F.col("event_date") == F.lit(cutoff.date())).drop("event_month", "event_date")
        apply_retention(rows, as_of, days).write.parquet(folder)
        spark.sql(f"ALTER TABLE {table} {spec(p)} SET LOCATION '{folder}'")


# ---------------------------------------------------------------- site catalogue

def load_sites(seed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Sites added to a catalogue from ``seed`` in ``(created_at, id)`` order
    (rows tied on both are taken by domain, then name).

    A row is added unless its id or its domain is already loaded. Rounds of set
    operations reproduce the sequential rule: a remaining row with no earlier
    remaining row sharing its id or domain is loaded; rows sharing an id or a
    domain with it are then dropped; repeat until no row remains. Sites without
    an id or a domain cannot be told apart and are left out.
    """
    order = F.struct("created_at", "id", "domain", "name")
    rows = seed.select(*S.SITE_FIELDS).filter("id IS NOT NULL AND domain IS NOT NULL").withColumn("_ord", order)
    loaded = None
    if existing is not None:
        known_ids = existing.select("id").distinct()
        known_domains = existing.select("domain").distinct()
        rows = rows.join(known_ids, "id", "left_anti").join(known_domains, "domain", "left_anti")
    while True:
        first_id = rows.groupBy("id").agg(F.min("_ord").alias("_ord"))
        first_domain = rows.groupBy("domain").agg(F.min("_ord").alias("_ord"))
        accepted = (rows.join(first_id, ["id", "_ord"], "left_semi")
                    .join(first_domain, ["domain", "_ord"], "left_semi").dropDuplicates(["id"]))
        loaded = accepted if loaded is None else loaded.unionByName(accepted)
        rows = (rows.join(accepted.select("id"), "id", "left_anti")
                .join(accepted.select("domain"), "domain", "left_anti"))
        rows = rows.checkpoint()
        if rows.isEmpty():
            break
    return loaded.select(*S.SITE_FIELDS)


# ---------------------------------------------------------------- rollup upsert

MEASURES_REPLACED = ["total_events", "unique_sessions", "unique_users", "page_views",
                     "avg_page_load_time"]


def _match_key(df: DataFrame) -> DataFrame:
    return (df.withColumn("_mc", F.coalesce(F.col("country"), F.lit("")))
            .withColumn("_md", F.coalesce(F.col("device_type"), F.lit("")))
            .withColumn("_ms", F.coalesce(F.col(SITE).cast("string"), F.lit(""))))


def upsert_segment_metrics(stored: DataFrame, incoming: DataFrame, as_of=DEFAULT_UPSERT_AS_OF) -> DataFrame:
    """The rollup table after merging ``incoming`` five-minute segment metrics.

    ``incoming`` has one row per match key: (window_start, site, country or '',
    device or ''), as ``windows.segment_metrics`` gives with ``merge_blank``. A matched
    stored row takes the five incoming measures and keeps its other columns;
    an unmatched incoming row is added with the other measures 0 and
    ``created_at = as_of``; unmatched stored rows stay as they are.
    """
    key = ["window_start", "_ms", "_mc", "_md"]
    inc = _match_key(incoming)
    cur = _match_key(stored)
    updates = inc.select(*key, F.lit(True).alias("_matched"),
                         *[F.col(m).alias(f"_new_{m}") for m in MEASURES_REPLACED])
    merged = cur.join(updates, key, "left")
    kept = merged.select(*[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c))
                           .alias(c) if c in MEASURES_REPLACED else F.col(c)
                           for c in S.METRICS_TABLE_COLUMNS])
    zero = {"registrations": F.lit(0).cast("long"), "conversions": F.lit(0).cast("long"),
            "total_revenue_usd": F.lit(0).cast("decimal(15,2)"),
            "avg_session_duration": F.lit(0.0), "bounce_rate": F.lit(0.0),
            "conversion_rate": F.lit(0.0)}
    added = (inc.join(cur.select(*key).distinct(), key, "left_anti")
             .select("window_start",
                     (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                     SITE, "country", "device_type",
                     *[F.col(c) for c in ("total_events", "unique_sessions", "unique_users",
                                          "page_views")],
                     zero["registrations"].alias("registrations"),
                     zero["conversions"].alias("conversions"),
                     zero["total_revenue_usd"].alias("total_revenue_usd"),
                     zero["avg_session_duration"].alias("avg_session_duration"),
                     F.col("avg_page_load_time"),
                     zero["bounce_rate"].alias("bounce_rate"),
                     zero["conversion_rate"].alias("conversion_rate"),
                     instant(as_of).alias("created_at")))
    return kept.unionByName(added)


def upsert_metrics_table(spark: SparkSession, path: str, incoming: DataFrame,
                         as_of=DEFAULT_UPSERT_AS_OF) -> None:
    """Merge ``incoming`` into the rollup table at ``path``, partitioned by
    ``metric_date`` (UTC date of ``window_start``).

    Only the dates the incoming rows touch are read and rewritten; the merged
    rows are staged in a fresh folder before they replace those partitions.
    """
    if incoming.isEmpty():
        return
    dates = incoming.select(utc_date(F.col("window_start")).alias("metric_date")).distinct()
    stored = spark.read.parquet(path).join(dates, "metric_date", "left_semi")
    merged = upsert_segment_metrics(stored.drop("metric_date"), incoming, as_of) \
        .withColumn("metric_date", utc_date(F.col("window_start")))
    staging = work_dir(spark, "metrics-upsert-staging")
    merged.write.mode("overwrite").partitionBy("metric_date").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("metric_date").parquet(path))


def write_metrics_table(metrics: DataFrame, path: str) -> None:
    """Store a rollup DataFrame as a table partitioned by ``metric_date``."""
    (metrics.withColumn("metric_date", utc_date(F.col("window_start")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric_date").parquet(path))


def read_metrics_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*S.METRICS_TABLE_COLUMNS)


# ---------------------------------------------------------------- database and snapshots

def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Append ``df`` to a database table over JDBC, ``batch_size`` rows per insert batch.

    Databases have no map type, so maps are stored as JSON text. Inside a stream's ``foreachBatch`` this gives at-least-once appends.
    """
    maps = {f.name: F.to_json(f.name) for f in df.schema if isinstance(f.dataType, MapType)}
    (df.withColumns(maps).write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def append_new(rows: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> DataFrame:
    """Append the rows whose ``keys`` (SQL expressions) the table at ``path`` lacks; return the table.

    Null keys equal each other. Appending the same rows again adds nothing. The
    column ``partition_by``, if given, splits the table into folders.
    """
    spark = rows.sparkSession
    table = spark.read.schema(rows.schema)
    if table_exists(spark, path):
        stored = table.parquet(path).selectExpr(*[f"{key} AS _key{i}" for i, key in enumerate(keys)])
        same = [F.expr(key).eqNullSafe(F.col(f"_key{i}")) for i, key in enumerate(keys)]
        rows = rows.join(stored, same, "left_anti")
    if partition_by:
        rows.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        rows.write.mode("append").parquet(path)
    return table.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot stored at ``path`` (a folder owned by the snapshot job)."""
    df.write.mode("overwrite").parquet(path)


_CE_COLS = ", ".join(S.CLICKSTREAM_FIELDS + ["created_at"])

WRITE_PARTITIONED_CLICKSTREAM_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT {_CE_COLS}, CAST(timestamp AS DATE) AS event_date,
       strftime(CAST(timestamp AS DATE), '%Y_%m') AS event_month
FROM ce
"""

APPLY_RETENTION_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT {_CE_COLS} FROM ce
WHERE timestamp IS NULL OR timestamp >= TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 90 DAY
"""

UPSERT_SEGMENT_METRICS_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
i AS (
  SELECT make_timestamp(epoch_us(timestamp) // 300000000 * 300000000) AS window_start,
         ico_website_id, CASE WHEN count(country) = count(*) THEN max(country) END AS country,
         CASE WHEN count(device_type) = count(*) THEN max(device_type) END AS device_type,
         count(*) AS total_events,
         count(DISTINCT session_id) AS unique_sessions, count(DISTINCT user_id) AS unique_users,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         avg(page_load_time) AS avg_page_load_time
  FROM ce
  WHERE timestamp > TIMESTAMPTZ '2026-03-05 11:00:00+00'
    AND timestamp <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
  GROUP BY make_timestamp(epoch_us(timestamp) // 300000000 * 300000000), ico_website_id,
           coalesce(country, ''), coalesce(device_type, ''))
SELECT s.window_start, s.window_end, s.ico_website_id, s.country, s.device_type,
       CASE WHEN i.window_start IS NULL THEN s.total_events ELSE i.total_events END AS total_events,
       CASE WHEN i.window_start IS NULL THEN s.unique_sessions ELSE i.unique_sessions END
         AS unique_sessions,
       CASE WHEN i.window_start IS NULL THEN s.unique_users ELSE i.unique_users END AS unique_users,
       CASE WHEN i.window_start IS NULL THEN s.page_views ELSE i.page_views END AS page_views,
       s.registrations, s.conversions, s.total_revenue_usd, s.avg_session_duration,
       CASE WHEN i.window_start IS NULL THEN s.avg_page_load_time ELSE i.avg_page_load_time END
         AS avg_page_load_time,
       s.bounce_rate, s.conversion_rate, s.created_at
FROM metrics_5min s
LEFT JOIN i ON i.window_start = s.window_start AND i.ico_website_id = s.ico_website_id
  AND coalesce(i.country, '') = coalesce(s.country, '')
  AND coalesce(i.device_type, '') = coalesce(s.device_type, '')
UNION ALL
SELECT i.window_start, i.window_start + INTERVAL 5 MINUTE, i.ico_website_id, i.country,
       i.device_type, i.total_events, i.unique_sessions, i.unique_users, i.page_views, 0, 0,
       CAST(0 AS DECIMAL(15,2)), 0.0, i.avg_page_load_time, 0.0, 0.0,
       TIMESTAMPTZ '2026-03-05 12:00:00+00'
FROM i
WHERE NOT EXISTS (SELECT 1 FROM metrics_5min s
                  WHERE i.window_start = s.window_start AND i.ico_website_id = s.ico_website_id
                    AND coalesce(i.country, '') = coalesce(s.country, '')
                    AND coalesce(i.device_type, '') = coalesce(s.device_type, ''))
"""
