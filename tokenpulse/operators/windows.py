"""Tumbling-window traffic metrics per site.

Windows are aligned to 00:00 UTC on the event timestamp; rows without a
timestamp are ignored and a missing site id counts as site 0. Only windows
with events appear. Every metric is a grouped aggregate on
``(window_start, site)`` or a finer key, so a busy site is spread over many
windows and sessions before the last, small aggregation step.

The same functions run on each micro-batch of the streaming jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions.numeric import percent_half_up
from tokenpulse.functions.time import DEFAULT_AS_OF, floor_to, instant, to_instant
from tokenpulse.stored_sql import STORED_CLICKSTREAM_CTE, mean_half_up_sql

SITE = "ico_website_id"
WINDOW_KEY = ["window_start", SITE]
UNKNOWN = "unknown"


def windowed(ce: DataFrame, size_minutes: int) -> DataFrame:
    """Events with a timestamp, tagged with their window and site (null site as 0)."""
    start = floor_to(F.col("timestamp"), size_minutes * 60)
    return (ce.filter(F.col("timestamp").isNotNull())
            .withColumn("window_start", start)
            .withColumn(SITE, F.coalesce(F.col(SITE), F.lit(0))))


def _with_end(df: DataFrame, size_minutes: int) -> DataFrame:
    end = F.col("window_start") + F.expr(f"INTERVAL {int(size_minutes)} MINUTES")
    cols = [c for c in df.columns if c not in ("window_start", SITE)]
    return df.select("window_start", end.alias("window_end"), SITE, *cols)


def _present(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def events_per_minute(ce: DataFrame) -> DataFrame:
    """Events per site and minute, as a metric series stamped with the window end."""
    w = windowed(ce, 1)
    return (w.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("n"))
            .select((F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("timestamp"),
                    F.lit("events_per_minute").alias("metric_name"),
                    F.col("n").cast("double").alias("metric_value"), SITE))


def arrival_window_gap(ce: DataFrame, size_minutes: int = 5) -> DataFrame:
    """Events that arrived in each site's window, against those that happened in it.

    A job that counts by arrival time reports the first, although late events
    belong to earlier windows. Every event is counted in one pass, in the one or
    two windows that it touches; without a timestamp it only arrives.
    """
    arrived, happened = (floor_to(F.col(c), size_minutes * 60) for c in ("created_at", "timestamp"))
    touched = F.explode(F.expr(
        "if(arrived <=> happened, array(struct(arrived AS window_start, 1 AS a, 1 AS h)), "
        "filter(array(struct(arrived AS window_start, 1 AS a, 0 AS h), struct(happened AS window_start, 0 AS a, 1 AS h)), w -> w.window_start IS NOT NULL))"))
    counts = (ce.select(F.coalesce(F.col(SITE), F.lit(0)).alias(SITE), arrived.alias("arrived"), happened.alias("happened"))
              .select(SITE, touched.alias("w")).groupBy("w.window_start", SITE)
              .agg(F.sum("w.a").alias("arrived_events"), F.sum("w.h").alias("happened_events"),
                   F.sum(F.col("w.a") * F.col("w.h")).alias("on_time_events")))
    return _with_end(counts, size_minutes)


def site_window_metrics(ce: DataFrame, size_minutes: int = 5) -> DataFrame:
    """Events, distinct sessions and users, page views and mean non-zero load time."""
    w = windowed(ce, size_minutes)
    load = F.when(F.col("page_load_time") != 0, F.col("page_load_time")).cast("decimal(28,9)")
    out = (w.groupBy(*WINDOW_KEY)
           .agg(F.count(F.lit(1)).alias("total_events"),
                F.count_distinct(_present("session_id")).alias("unique_sessions"),
                F.count_distinct(_present("user_id")).alias("unique_users"),
                F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                F.coalesce(F.round(F.avg(load), 2), F.lit(0)).cast("double")
                .alias("avg_page_load_time")))
    return _with_end(out, size_minutes)


def window_bounce_rate(ce: DataFrame, size_minutes: int = 5) -> DataFrame:
    """Share of sessions with exactly one page view among sessions with any, per window."""
    w = windowed(ce, size_minutes)
    per_session = (w.groupBy(*WINDOW_KEY, "session_id")
                   .agg(F.count_if(F.col("event_type") == "page_view").alias("_views")))
    valid = F.col("session_id").isNotNull() & (F.col("session_id") != "")
    out = (per_session.groupBy(*WINDOW_KEY)
           .agg(F.coalesce(percent_half_up(F.count_if(valid & (F.col("_views") == 1)),
                                           F.count_if(valid & (F.col("_views") >= 1))),
                           F.lit(0.0)).alias("bounce_rate")))
    return _with_end(out, size_minutes)


def _value_counts(w: DataFrame, c: str) -> DataFrame:
    return (w.groupBy(*WINDOW_KEY, F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("_key"))
            .agg(F.count(F.lit(1)).alias("_n")))


def window_distributions(ce: DataFrame, size_minutes: int = 5) -> DataFrame:
    """Event counts per device type and per country as maps (null as 'unknown')."""
    w = windowed(ce, size_minutes)

    def as_map(c: str, name: str) -> DataFrame:
        return (_value_counts(w, c).groupBy(*WINDOW_KEY)
                .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("_key", "_n"))))
                     .alias(name)))

    out = as_map("device_type", "device_type_distribution") \
        .join(as_map("country", "country_distribution"), WINDOW_KEY)
    return _with_end(out, size_minutes)


def window_top_countries(ce: DataFrame, size_minutes: int = 5, k: int = 5) -> DataFrame:
    """The ``k`` countries with most events per window, ties by country (binary order)."""
    w = windowed(ce, size_minutes)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("_neg"), "_key")))
    top = F.transform(F.slice(ranked, 1, k),
                      lambda e: F.struct(e["_key"].alias("country"), (-e["_neg"]).alias("count")))
    out = _value_counts(w, "country").groupBy(*WINDOW_KEY).agg(top.alias("top_countries"))
    return _with_end(out, size_minutes)


def site_window_summary(ce: DataFrame, size_minutes: int = 5, as_of=DEFAULT_AS_OF,
                        k: int = 5) -> DataFrame:
    """The per-site window record: counts, load time, bounce rate, maps and top countries.

    The four parts share the one windowed input; their results are joined at
    (window, site) grain, which holds one row per window and site.
    """
    parts = [site_window_metrics(ce, size_minutes), window_bounce_rate(ce, size_minutes),
             window_distributions(ce, size_minutes), window_top_countries(ce, size_minutes, k)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p.drop("window_end"), WINDOW_KEY)
    return out.select("window_start", "window_end", SITE, "total_events", "unique_sessions",
                      "unique_users", "page_views", "avg_page_load_time", "bounce_rate",
                      "device_type_distribution", "country_distribution", "top_countries",
                      instant(as_of).alias("processed_at"))


def segment_metrics_5min(ce: DataFrame, as_of=DEFAULT_AS_OF,
                         lookback: dt.timedelta = dt.timedelta(hours=1),
                         merge_blank: bool = False) -> DataFrame:
    """Five-minute metrics per site, country and device over the hour before ``as_of``.

    The lower bound is strict. Nulls form their own groups; distinct counts
    count the empty string as a value; the load-time mean includes zeros.
    """
    end = to_instant(as_of)
    recent = ce.filter((F.col("timestamp") > instant(end - lookback))
                       & (F.col("timestamp") <= instant(end)))
    return segment_metrics(recent, merge_blank)


def segment_metrics(ce: DataFrame, merge_blank: bool = False) -> DataFrame:
    """Five-minute metrics per (window, site, country, device) over all given events.

    With ``merge_blank``, events with a null and with an empty country (or device)
    are measured together, as rollup tables match them; the row then has null if
    any of them has.
    """
    ev = (ce.filter(F.col("timestamp").isNotNull())
          .withColumn("window_start", floor_to(F.col("timestamp"), 300)))
    segments = ["country", "device_type"]
    measures = [F.count(F.lit(1)).alias("total_events"),
                F.count_distinct("session_id").alias("unique_sessions"),
                F.count_distinct("user_id").alias("unique_users"),
                F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                F.avg("page_load_time").alias("avg_page_load_time")]
    if merge_blank:
        named = [F.when(F.count(c) == F.count(F.lit(1)), F.max(c)).alias(c) for c in segments]
        out = (ev.groupBy("window_start", SITE, *[F.coalesce(c, F.lit("")).alias(f"_{c}") for c in segments])
               .agg(*named, *measures))
    else:
        out = ev.groupBy("window_start", SITE, *segments).agg(*measures)
    return out.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                      SITE, "country", "device_type", "total_events", "unique_sessions",
                      "unique_users", "page_views", "avg_page_load_time")


def _windowed_sql(size_minutes: int) -> str:
    us = size_minutes * 60_000_000
    return f"""
w AS (
  SELECT *, make_timestamp(epoch_us(timestamp) // {us} * {us}) AS window_start,
         make_timestamp(epoch_us(timestamp) // {us} * {us} + {us}) AS window_end,
         coalesce(ico_website_id, 0) AS site
  FROM ce WHERE timestamp IS NOT NULL)"""


def _metrics_sql(size: int) -> str:
    return f"""
SELECT window_start, window_end, site AS ico_website_id, count(*) AS total_events,
       count(DISTINCT nullif(session_id, '')) AS unique_sessions,
       count(DISTINCT nullif(user_id, '')) AS unique_users,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       CAST(coalesce({mean_half_up_sql("page_load_time", when="page_load_time <> 0")}, 0)
            AS DOUBLE) AS avg_page_load_time
FROM w GROUP BY window_start, window_end, site"""


def _bounce_sql(size: int) -> str:
    return f"""
SELECT window_start, window_end, site AS ico_website_id,
       CASE WHEN count(*) FILTER (WHERE ok AND views >= 1) = 0 THEN 0.0
            ELSE ((count(*) FILTER (WHERE ok AND views = 1) * 20000
                   + count(*) FILTER (WHERE ok AND views >= 1))
                  // (2 * count(*) FILTER (WHERE ok AND views >= 1))) / 100.0 END AS bounce_rate
FROM (SELECT window_start, window_end, site, session_id,
             coalesce(session_id <> '', false) AS ok,
             count(*) FILTER (WHERE event_type = 'page_view') AS views
      FROM w GROUP BY ALL)
GROUP BY window_start, window_end, site"""


def _distributions_sql(size: int) -> str:
    return """
SELECT d.window_start, d.window_end, d.site AS ico_website_id,
       d.m AS device_type_distribution, c.m AS country_distribution
FROM (SELECT window_start, window_end, site, map(list(k), list(n)) AS m
      FROM (SELECT window_start, window_end, site, coalesce(device_type, 'unknown') AS k,
                   count(*) AS n FROM w GROUP BY ALL)
      GROUP BY ALL) d
JOIN (SELECT window_start, site, map(list(k), list(n)) AS m
      FROM (SELECT window_start, site, coalesce(country, 'unknown') AS k, count(*) AS n
            FROM w GROUP BY ALL)
      GROUP BY ALL) c ON c.window_start = d.window_start AND c.site = d.site"""


def _top_countries_sql(size: int, k: int = 5) -> str:
    return f"""
SELECT window_start, window_end, site AS ico_website_id,
       list(struct_pack(country := k, count := n) ORDER BY n DESC, k)[1:{k}] AS top_countries
FROM (SELECT window_start, window_end, site, coalesce(country, 'unknown') AS k, count(*) AS n
      FROM w GROUP BY ALL)
GROUP BY window_start, window_end, site"""


def _with_windows(size: int, body: str) -> str:
    return f"WITH {STORED_CLICKSTREAM_CTE}, {_windowed_sql(size)}\n{body}"


ARRIVAL_WINDOW_GAP_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
w AS (SELECT coalesce(ico_website_id, 0) AS site, time_bucket(INTERVAL 5 MINUTES, created_at, TIMESTAMP '2000-01-01') AS a,
             time_bucket(INTERVAL 5 MINUTES, timestamp, TIMESTAMP '2000-01-01') AS h FROM ce),
b AS (SELECT a AS window_start, site, 1 AS arrived, 0 AS happened, CAST(a IS NOT DISTINCT FROM h AS INT) AS on_time FROM w WHERE a IS NOT NULL
      UNION ALL SELECT h, site, 0, 1, 0 FROM w WHERE h IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, site AS ico_website_id, CAST(sum(arrived) AS BIGINT) AS arrived_events,
       CAST(sum(happened) AS BIGINT) AS happened_events, CAST(sum(on_time) AS BIGINT) AS on_time_events
FROM b GROUP BY window_start, site
"""

EVENTS_PER_MINUTE_SQL = _with_windows(1, """
SELECT window_end AS timestamp, 'events_per_minute' AS metric_name,
       CAST(count(*) AS DOUBLE) AS metric_value, site AS ico_website_id
FROM w GROUP BY window_end, site""")

SITE_WINDOW_METRICS_SQL = _with_windows(5, _metrics_sql(5))
WINDOW_BOUNCE_RATE_SQL = _with_windows(5, _bounce_sql(5))
WINDOW_DISTRIBUTIONS_SQL = _with_windows(5, _distributions_sql(5))
WINDOW_TOP_COUNTRIES_SQL = _with_windows(5, _top_countries_sql(5))


def site_window_summary_sql(size: int = 5) -> str:
    """Reference SQL of the window summary for one window size."""
    return _with_windows(size, f"""
, m AS ({_metrics_sql(size)}), b AS ({_bounce_sql(size)}),
  d AS ({_distributions_sql(size)}), t AS ({_top_countries_sql(size)})
SELECT m.*, b.bounce_rate, d.device_type_distribution, d.country_distribution,
       t.top_countries, TIMESTAMPTZ '2026-03-30 18:00:00+00' AS processed_at
FROM m JOIN b USING (window_start, ico_website_id) JOIN d USING (window_start, ico_website_id)
JOIN t USING (window_start, ico_website_id)""").replace("\n, m AS", ", m AS", 1)


SITE_WINDOW_SUMMARY_SQL = site_window_summary_sql(5)

SEGMENT_METRICS_5MIN_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT make_timestamp(epoch_us(timestamp) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(timestamp) // 300000000 * 300000000 + 300000000) AS window_end,
       ico_website_id, country, device_type, count(*) AS total_events,
       count(DISTINCT session_id) AS unique_sessions, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       avg(page_load_time) AS avg_page_load_time
FROM ce
WHERE timestamp > TIMESTAMPTZ '2026-03-30 17:00:00+00'
  AND timestamp <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
GROUP BY ALL
"""
