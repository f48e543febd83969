"""Real-time dashboard panels over the stored clickstream and the rollup table.

Each panel is a small aggregate over a recent time range; the range filter
sits directly above the scan so Parquet statistics skip old row groups, and
top-k panels compile to a single ``TakeOrderedAndProject``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.numeric import mean_half_up, percent_half_up
from tokenpulse.functions.time import DEFAULT_AS_OF, DEFAULT_UPSERT_AS_OF, MICROS, within_last
from tokenpulse.plans.funnels import active_users, current_active_session_groups
from tokenpulse.stored_sql import STORED_CLICKSTREAM_CTE, mean_half_up_sql

SITE = "ico_website_id"


def active_users_panel(ce: DataFrame, as_of=DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Active users of the last 30 minutes, each session counted once (with
    ``compat``, the number of site/country/device groups)."""
    if compat:
        return current_active_session_groups(ce, as_of)
    return active_users(ce, as_of)


def events_per_second(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events of the last 5 minutes over the span between the first and last of them."""
    recent = ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(minutes=5)))
    us = F.unix_micros("timestamp")
    span = (F.max(us) - F.min(us)).cast("double") / F.lit(float(MICROS))
    return recent.agg(F.when(span > 0, F.count(F.lit(1)) / span).alias("events_per_second"))


def avg_load_time_ms(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean page load time of the last 5 minutes, in milliseconds."""
    recent = ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(minutes=5)))
    return recent.agg((F.avg("page_load_time") * F.lit(1000.0)).alias("avg_load_time_ms"))


def bounce_rate_1h(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of sessions with exactly one page view in the last hour, across sites."""
    views = (ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(hours=1))
                       & (F.col("event_type") == "page_view") & F.col("session_id").isNotNull())
             .groupBy("session_id").agg(F.count(F.lit(1)).alias("_views")))
    return views.agg(percent_half_up(F.count_if(F.col("_views") == 1), F.count(F.lit(1)))
                     .alias("bounce_rate"))


def events_by_site_5min(metrics: DataFrame, as_of=DEFAULT_UPSERT_AS_OF) -> DataFrame:
    """Stored five-minute totals per site for windows starting in the last two hours."""
    return (metrics.filter(within_last(F.col("window_start"), as_of, dt.timedelta(hours=2)))
            .select(F.col("window_start").alias("time"),
                    F.col(SITE).cast("string").alias("metric"),
                    F.col("total_events").alias("value"))
            .orderBy("time", "metric", "value"))


def top_sites_24h(sites: DataFrame, ce: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10,
                  compat: bool = False) -> DataFrame:
    """The ``k`` catalogue sites with most events in the last 24 hours; every
    catalogue site is a candidate (with ``compat``, a site whose events are all
    older than 24 hours is dropped)."""
    recent = ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(hours=24)))
    if compat:
        stale = (ce.select(SITE).distinct()
                 .join(recent.select(SITE).distinct(), SITE, "left_anti"))
        sites = sites.join(stale.withColumnRenamed(SITE, "id"), "id", "left_anti")
    per_site = (recent.groupBy(SITE)
                .agg(F.count(F.lit(1)).alias("total_events"),
                     F.count_distinct("session_id").alias("sessions"),
                     F.count_distinct("user_id").alias("users"),
                     mean_half_up(F.col("page_load_time")).alias("avg_load_time")))
    return (sites.select(F.col("id").alias(SITE), "name", "token_symbol")
            .join(per_site, SITE, "left")
            .select(SITE, "name", "token_symbol",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ["total_events", "sessions", "users"]],
                    "avg_load_time")
            .orderBy(F.desc("total_events"), SITE).limit(k))


def traffic_by_country(ce: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` countries with most events in the last 24 hours."""
    return (ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(hours=24))
                      & F.col("country").isNotNull())
            .groupBy("country").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), "country").limit(k))


def traffic_by_device(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events per device type in the last 24 hours, most first."""
    return (ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(hours=24))
                      & F.col("device_type").isNotNull())
            .groupBy("device_type").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), "device_type"))


_AS_OF_SQL = "TIMESTAMPTZ '2026-03-30 18:00:00+00'"
_LAST = "timestamp BETWEEN {a} - INTERVAL {n} AND {a}"

EVENTS_PER_SECOND_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
r AS (SELECT count(*) AS n,
             (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS span
      FROM ce WHERE {_LAST.format(a=_AS_OF_SQL, n="5 MINUTE")})
SELECT CASE WHEN span > 0 THEN n / span END AS events_per_second FROM r
"""

AVG_LOAD_TIME_MS_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT avg(page_load_time) * 1000.0 AS avg_load_time_ms
FROM ce WHERE {_LAST.format(a=_AS_OF_SQL, n="5 MINUTE")}
"""

BOUNCE_RATE_1H_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
s AS (SELECT session_id, count(*) AS views FROM ce
      WHERE {_LAST.format(a=_AS_OF_SQL, n="1 HOUR")} AND event_type = 'page_view'
        AND session_id IS NOT NULL
      GROUP BY session_id),
c AS (SELECT count(*) FILTER (WHERE views = 1) AS one, count(*) AS total FROM s)
SELECT CASE WHEN total > 0 THEN ((one * 20000 + total) // (2 * total)) / 100.0 END AS bounce_rate
FROM c
"""

EVENTS_BY_SITE_5MIN_SQL = """
SELECT window_start AS time, CAST(ico_website_id AS VARCHAR) AS metric, total_events AS value
FROM metrics_5min
WHERE window_start BETWEEN TIMESTAMPTZ '2026-03-05 10:00:00+00' AND TIMESTAMPTZ '2026-03-05 12:00:00+00'
ORDER BY time
"""

TOP_SITES_24H_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
e AS (SELECT * FROM ce WHERE {_LAST.format(a=_AS_OF_SQL, n="24 HOUR")}),
p AS (SELECT ico_website_id, count(*) AS total_events, count(DISTINCT session_id) AS sessions,
             count(DISTINCT user_id) AS users,
             CAST({mean_half_up_sql("page_load_time")} AS DOUBLE) AS avg_load_time
      FROM e GROUP BY ico_website_id)
SELECT w.id AS ico_website_id, w.name, w.token_symbol,
       coalesce(p.total_events, 0) AS total_events, coalesce(p.sessions, 0) AS sessions,
       coalesce(p.users, 0) AS users, p.avg_load_time
FROM websites w LEFT JOIN p ON p.ico_website_id = w.id
ORDER BY total_events DESC, ico_website_id LIMIT 10
"""

TRAFFIC_BY_COUNTRY_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT country, count(*) AS events FROM ce
WHERE {_LAST.format(a=_AS_OF_SQL, n="24 HOUR")} AND country IS NOT NULL
GROUP BY country ORDER BY events DESC, country LIMIT 10
"""

TRAFFIC_BY_DEVICE_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT device_type, count(*) AS events FROM ce
WHERE {_LAST.format(a=_AS_OF_SQL, n="24 HOUR")} AND device_type IS NOT NULL
GROUP BY device_type ORDER BY events DESC, device_type
"""
