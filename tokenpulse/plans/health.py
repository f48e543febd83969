"""Data-health queries: table sizes, freshness, ingest rate, newest events and
the quarantine."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.time import DEFAULT_AS_OF, floor_to, instant, to_instant
from tokenpulse.operators.ingest import ingest_topic
from tokenpulse.stored_sql import ALL_STORED_CTES, STORED_CLICKSTREAM_CTE

STORED_TABLE_NAMES = ["clickstream_events", "user_registrations", "conversion_events"]


def table_counts(named_tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row per table: its row count and latest landing time."""
    parts = [df.agg(F.count(F.lit(1)).alias("record_count"),
                    F.max("created_at").alias("latest_created_at"))
             .select(F.lit(name).alias("table_name"), "record_count", "latest_created_at")
             for name, df in named_tables.items()]
    return reduce(DataFrame.unionByName, parts)


def freshness_check(named_tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                    recent: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per table: total rows, rows landed recently, and ok / warn / fail."""
    end = to_instant(as_of)
    is_recent = F.col("created_at").between(instant(end - recent), instant(end))
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(is_recent).alias("recent_rows"))
             .select(F.lit(name).alias("table_name"), "total_rows", "recent_rows")
             for name, df in named_tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("total_rows") == 0, "fail")
                          .when(F.col("recent_rows") == 0, "warn").otherwise("ok"))


def ingest_rate(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored rows per minute of landing time over the last 10 minutes, newest first."""
    end = to_instant(as_of)
    return (ce.filter(F.col("created_at").between(instant(end - dt.timedelta(minutes=10)),
                                                  instant(end)))
            .groupBy(floor_to(F.col("created_at"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("minute")))


def recent_events(ce: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest events with type, catalogue site name and country."""
    newest = (ce.filter(F.col("timestamp").isNotNull())
              .orderBy(F.desc("timestamp"), "event_id").limit(k))
    names = sites.select(F.col("id").alias("ico_website_id"), F.col("name").alias("site_name"))
    return (newest.join(names, "ico_website_id", "left")
            .select("event_id", "timestamp", "event_type", "site_name", "country")
            .orderBy(F.desc("timestamp"), "event_id"))


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Messages the ingest would set aside, per topic, reason and UTC day of arrival."""
    parts = [ingest_topic(messages, kind)[1] for kind in ("clickstream", "registrations",
                                                          "conversions")]
    quarantined = reduce(DataFrame.unionByName, parts)
    return (quarantined.select("topic", F.explode("reasons").alias("reason"),
                               floor_to(F.col("kafka_timestamp"), 86_400).alias("day"))
            .groupBy("topic", "reason", "day").agg(F.count(F.lit(1)).alias("messages"))
            .orderBy("day", "topic", "reason"))


TABLE_COUNTS_SQL = f"""
WITH {ALL_STORED_CTES}
SELECT 'clickstream_events' AS table_name, count(*) AS record_count,
       max(created_at) AS latest_created_at FROM ce
UNION ALL
SELECT 'user_registrations', count(*), max(created_at) FROM reg
UNION ALL
SELECT 'conversion_events', count(*), max(created_at) FROM conv
"""

_RECENT = ("created_at BETWEEN TIMESTAMPTZ '2026-03-30 17:55:00+00' "
           "AND TIMESTAMPTZ '2026-03-30 18:00:00+00'")

FRESHNESS_CHECK_SQL = f"""
WITH {ALL_STORED_CTES},
c AS (
  SELECT 'clickstream_events' AS table_name, count(*) AS total_rows,
         count(*) FILTER (WHERE {_RECENT}) AS recent_rows FROM ce
  UNION ALL
  SELECT 'user_registrations', count(*), count(*) FILTER (WHERE {_RECENT}) FROM reg
  UNION ALL
  SELECT 'conversion_events', count(*), count(*) FILTER (WHERE {_RECENT}) FROM conv)
SELECT *, CASE WHEN total_rows = 0 THEN 'fail' WHEN recent_rows = 0 THEN 'warn' ELSE 'ok' END
          AS status
FROM c
"""

INGEST_RATE_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT date_trunc('minute', created_at) AS minute, count(*) AS rows FROM ce
WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-30 17:50:00+00' AND TIMESTAMPTZ '2026-03-30 18:00:00+00'
GROUP BY 1 ORDER BY 1 DESC
"""

RECENT_EVENTS_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT ce.event_id, ce.timestamp, ce.event_type, w.name AS site_name, ce.country
FROM ce LEFT JOIN websites w ON w.id = ce.ico_website_id
WHERE ce.timestamp IS NOT NULL
ORDER BY ce.timestamp DESC, ce.event_id LIMIT 10
"""
