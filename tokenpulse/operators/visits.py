"""Session visits: bursts of a session's events separated by more than a gap.

Within one session, events sorted by time belong to the same visit while
each follows the previous one by at most ``gap``.

Two events in the same ``gap``-wide time bucket are less than ``gap`` apart,
so a visit can only start at the first event of a bucket. The job therefore
first reduces each (session, bucket) to its first and last instant and its
counts — a partial aggregation that absorbs crawler sessions of any size —
and only then orders each session's buckets, of which there are at most
(time span / gap), to find where visits start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.time import MICROS
from tokenpulse.stored_sql import STORED_CLICKSTREAM_CTE


def sessionize_visits(ce: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per visit: session, start, end (last event plus gap), events, page views."""
    gap_us = int(gap.total_seconds() * MICROS)
    ev = (ce.filter(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull()
                    & (F.col("session_id") != ""))
          .select("session_id", F.unix_micros("timestamp").alias("_us"),
                  F.coalesce(F.col("event_type") == "page_view", F.lit(False)).cast("int")
                  .alias("_pv")))
    buckets = (ev.groupBy("session_id", F.floor(F.col("_us") / F.lit(gap_us)).alias("_b"))
               .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                    F.count(F.lit(1)).alias("_n"), F.sum("_pv").alias("_pv")))
    order = Window.partitionBy("session_id").orderBy("_b")
    starts = buckets.withColumn(
        "_start", F.coalesce(F.col("_first") - F.lag("_last").over(order) > F.lit(gap_us),
                             F.lit(True)).cast("int"))
    numbered = starts.withColumn(
        "_visit", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)))
    return (numbered.groupBy("session_id", "_visit")
            .agg(F.min("_first").alias("_s"), F.max("_last").alias("_e"),
                 F.sum("_n").alias("events"), F.sum("_pv").alias("page_views"))
            .select("session_id", F.timestamp_micros("_s").alias("session_start"),
                    F.timestamp_micros(F.col("_e") + F.lit(gap_us)).alias("session_end"),
                    F.col("events").cast("long"), F.col("page_views").cast("long")))


SESSIONIZE_VISITS_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
e AS (SELECT session_id, timestamp, event_type FROM ce
      WHERE timestamp IS NOT NULL AND session_id IS NOT NULL AND session_id <> ''),
g AS (SELECT *, CASE WHEN lag(timestamp) OVER (PARTITION BY session_id ORDER BY timestamp)
                          >= timestamp - INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_visit
      FROM e),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY session_id ORDER BY timestamp
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
      FROM g)
SELECT session_id, min(timestamp) AS session_start,
       max(timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views
FROM v GROUP BY session_id, visit
"""
