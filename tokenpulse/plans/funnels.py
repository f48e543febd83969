"""Active sessions, top pages and the registration/conversion funnels.

Inputs are the stored (deduplicated) tables: ``ce`` clickstream, ``reg``
registrations, ``conv`` conversions and ``sites`` the catalogue.

Funnels never join facts to facts on the site key (that multiplies revenue
by the site's event count). Each fact is aggregated on its own first —
clickstream per (site, session), conversions per user — and only site-grain
results are joined. The joins at site grain are tiny, so adaptive execution
broadcasts them from runtime sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.numeric import percent, percent_half_up
from tokenpulse.functions.time import (DEFAULT_AS_OF, instant, utc_midnight,
                                       within_last)
from tokenpulse.stored_sql import ALL_STORED_CTES, STORED_CLICKSTREAM_CTE

SITE = "ico_website_id"


def _session_flags(ce: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, session): whether it viewed a page and the register page.

    Pre-aggregating per session replaces several distinct counts per site
    with plain counts, and spreads a busy site over many session keys.
    """
    return (ce.groupBy(*keys, "session_id")
            .agg(F.max((F.col("event_type") == "page_view").cast("int")).alias("_viewed"),
                 F.max((F.col("page_type") == "register").cast("int")).alias("_register")))


def _traffic(ce: DataFrame, keys: list[str], visitors_any_event: bool = False) -> DataFrame:
    flags = _session_flags(ce, keys)
    visitor = F.lit(1) if visitors_any_event else F.col("_viewed")
    # Events without a session keep their group but count as no visitor.
    count = lambda flag: F.coalesce(F.sum(F.when(F.col("session_id").isNotNull(), flag)), F.lit(0)).cast("long")
    return (flags.groupBy(*keys)
            .agg(count(visitor).alias("visitors"), count(F.col("_register")).alias("register_views")))


def registered_outcomes(reg: DataFrame, conv: DataFrame, presale_only: bool = False) -> DataFrame:
    """Per registration site: registered users, how many converted, and their revenue.

    Conversions are first reduced to one row per user (partial aggregation
    absorbs users with very many conversions), then joined to the one row per
    registered user. Orphan conversions fall away in the join.
    """
    c = conv.filter(F.col("user_id").isNotNull())
    if presale_only:
        c = c.filter(F.col("conversion_type") == S.PRESALE)
    per_user = c.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"),
                                        F.sum("amount_usd").alias("_amount"))
    return (reg.select("user_id", SITE)
            .join(per_user, "user_id", "left")
            .groupBy(SITE)
            .agg(F.count("user_id").alias("registrations"),
                 F.count("_n").alias("conversions"),
                 F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(25,2)").alias("revenue")))


def current_active_sessions(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct sessions of the last 30 minutes per site, country and device type."""
    return (ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(minutes=30)))
            .groupBy(SITE, "country", "device_type")
            .agg(F.count_distinct("session_id").alias("active_sessions"))
            .withColumn("last_updated", instant(as_of)))


def top_pages_today(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Page views since midnight UTC per page type and site, most viewed first."""
    start = instant(utc_midnight(as_of))
    return (ce.filter((F.col("event_type") == "page_view")
                      & F.col("timestamp").between(start, instant(as_of)))
            .groupBy("page_type", SITE, "ico_website_name")
            .agg(F.count(F.lit(1)).alias("page_views"),
                 F.count_distinct("session_id").alias("unique_sessions"),
                 F.avg("page_load_time").alias("avg_load_time"))
            .withColumn("last_updated", instant(as_of))
            .orderBy(F.desc("page_views"), "page_type", SITE, "ico_website_name"))


def conversion_funnel(sites: DataFrame, ce: DataFrame, reg: DataFrame, conv: DataFrame,
                      as_of=DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Per catalogue site: visitors since midnight seven days back, all-time
    registrations and converting users, their revenue and the two rates.

    With ``compat`` the literal join's result is returned: joining events to
    registrations on the site multiplies revenue by the site's events in the
    window (by 1 for a site without any event), and a site whose events are
    all older than the window is dropped.
    """
    start = instant(utc_midnight(as_of, days_back=7))
    recent = ce.filter(F.col("timestamp").between(start, instant(as_of)))
    traffic = _traffic(recent, [SITE])
    outcomes = registered_outcomes(reg, conv)
    counts = ["visitors", "register_views", "registrations", "conversions"]
    catalogue = sites.select(F.col("id").alias(SITE), F.col("name").alias("ico_website_name"),
                             "token_symbol")
    if compat:
        in_window = recent.groupBy(SITE).agg(F.count(F.lit(1)).alias("_events"))
        ever = ce.select(SITE).distinct().withColumn("_ever", F.lit(True))
        catalogue = (catalogue.join(in_window, SITE, "left").join(ever, SITE, "left")
                     .filter(F.col("_events").isNotNull() | F.col("_ever").isNull()))
        outcomes = outcomes.withColumnRenamed("revenue", "_revenue")
    out = catalogue.join(traffic, SITE, "left").join(outcomes, SITE, "left")
    if compat:
        out = out.withColumn("revenue", F.col("_revenue") * F.coalesce("_events", F.lit(1)))
    return (out
            .select(SITE, "ico_website_name", "token_symbol",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("total_revenue"))
            .withColumn("registration_rate", percent(F.col("registrations"), F.col("visitors"), 0.0))
            .withColumn("conversion_rate", percent(F.col("conversions"), F.col("registrations"), 0.0))
            .withColumn("last_updated", instant(as_of)))


def funnel_top_sites(funnel: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` funnel rows with most visitors, rates rounded half up to 2 places."""
    return (funnel.orderBy(F.desc("visitors"), SITE).limit(k)
            .select("visitors", "registrations", "conversions",
                    F.coalesce(percent_half_up(F.col("registrations"), F.col("visitors")),
                               F.lit(0.0)).alias("registration_rate"),
                    F.coalesce(percent_half_up(F.col("conversions"), F.col("registrations")),
                               F.lit(0.0)).alias("conversion_rate")))


def traffic_funnel(ce: DataFrame, reg: DataFrame, conv: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The funnel for sites with traffic since midnight seven days back, named as in the events."""
    start = instant(utc_midnight(as_of, days_back=7))
    recent = ce.filter(F.col("timestamp").between(start, instant(as_of)))
    traffic = _traffic(recent, [SITE, "ico_website_name"])
    outcomes = registered_outcomes(reg, conv).drop("revenue")
    return (traffic.join(outcomes, SITE, "left")
            .select(SITE, "ico_website_name", "visitors", "register_views",
                    F.coalesce("registrations", F.lit(0)).alias("registrations"),
                    F.coalesce("conversions", F.lit(0)).alias("conversions"))
            .withColumn("registration_rate", percent(F.col("registrations"), F.col("visitors"), 0.0))
            .withColumn("conversion_rate", percent(F.col("conversions"), F.col("registrations"), 0.0))
            .withColumn("last_updated", instant(as_of)))


def session_funnel(ce: DataFrame, reg: DataFrame, conv: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rolling seven-day funnel counting every session as a visitor, busiest sites first."""
    recent = ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(days=7)))
    traffic = _traffic(recent, [SITE], visitors_any_event=True)
    outcomes = registered_outcomes(reg, conv).drop("revenue")
    return (traffic.join(outcomes, SITE, "left")
            .select(SITE, "visitors", "register_views",
                    F.coalesce("registrations", F.lit(0)).alias("registrations"),
                    F.coalesce("conversions", F.lit(0)).alias("conversions"))
            .withColumn("registration_rate", percent_half_up(F.col("registrations"), F.col("visitors")))
            .withColumn("conversion_rate", percent_half_up(F.col("conversions"), F.col("registrations")))
            .orderBy(F.desc("visitors"), SITE))


def current_active_session_groups(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The number of (site, country, device) groups with activity in the last 30
    minutes (each group counted once, whatever its sessions)."""
    return current_active_sessions(ce, as_of).agg(F.count(F.lit(1)).alias("active_users"))


def top_projects(sites: DataFrame, ce: DataFrame, reg: DataFrame, conv: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Catalogue sites with traffic in the last seven days, ranked by their users' revenue."""
    recent = ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(days=7)))
    sessions = recent.groupBy(SITE).agg(F.count_distinct("session_id").alias("sessions"))
    outcomes = registered_outcomes(reg, conv)
    return (sites.select(F.col("id").alias(SITE), F.col("name").alias("project_name"))
            .join(sessions, SITE, "inner")
            .join(outcomes, SITE, "left")
            .select(SITE, "project_name", "sessions",
                    F.coalesce("registrations", F.lit(0)).alias("registrations"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"))
            .orderBy(F.desc("revenue"), SITE))


def session_activity(ce: DataFrame, as_of=DEFAULT_AS_OF, by_site: bool = True) -> DataFrame:
    """Sessions active in the last 30 minutes with their event count and last activity."""
    recent = ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(minutes=30)))
    site = F.col(SITE) if by_site else F.lit(None).cast("int")
    return (recent.groupBy("session_id", site.alias(SITE))
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.max("timestamp").alias("last_activity")))


def active_users(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct sessions active in the last 30 minutes, across all sites."""
    recent = ce.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(minutes=30)))
    return recent.agg(F.count_distinct("session_id").alias("active_users"))


_AS_OF_SQL = "TIMESTAMPTZ '2026-03-30 18:00:00+00'"

CURRENT_ACTIVE_SESSIONS_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT ico_website_id, country, device_type, count(DISTINCT session_id) AS active_sessions,
       {_AS_OF_SQL} AS last_updated
FROM ce
WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 30 MINUTE AND {_AS_OF_SQL}
GROUP BY ALL
"""

TOP_PAGES_TODAY_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT page_type, ico_website_id, ico_website_name, count(*) AS page_views,
       count(DISTINCT session_id) AS unique_sessions, avg(page_load_time) AS avg_load_time,
       {_AS_OF_SQL} AS last_updated
FROM ce
WHERE event_type = 'page_view'
  AND timestamp BETWEEN TIMESTAMPTZ '2026-03-30 00:00:00+00' AND {_AS_OF_SQL}
GROUP BY ALL
ORDER BY page_views DESC
"""

# The literal funnel: every registration left-joined to its users' conversions,
# counted per site; conversions counted once each through their own id.
CONVERSION_FUNNEL_SQL = f"""
WITH {ALL_STORED_CTES},
recent AS (
  SELECT * FROM ce
  WHERE timestamp BETWEEN TIMESTAMPTZ '2026-03-23 00:00:00+00' AND {_AS_OF_SQL}),
t AS (
  SELECT ico_website_id,
         count(DISTINCT CASE WHEN event_type = 'page_view' THEN session_id END) AS visitors,
         count(DISTINCT CASE WHEN page_type = 'register' THEN session_id END) AS register_views
  FROM recent GROUP BY ico_website_id),
r AS (
  SELECT reg.ico_website_id, count(DISTINCT reg.user_id) AS registrations,
         count(DISTINCT conv.user_id) AS conversions,
         coalesce(sum(conv.amount_usd), 0) AS total_revenue
  FROM reg LEFT JOIN conv ON conv.user_id = reg.user_id
  GROUP BY reg.ico_website_id)
SELECT w.id AS ico_website_id, w.name AS ico_website_name, w.token_symbol,
       coalesce(t.visitors, 0) AS visitors, coalesce(t.register_views, 0) AS register_views,
       coalesce(r.registrations, 0) AS registrations, coalesce(r.conversions, 0) AS conversions,
       CAST(coalesce(r.total_revenue, 0) AS DECIMAL(25,2)) AS total_revenue,
       CASE WHEN coalesce(t.visitors, 0) = 0 THEN 0.0
            ELSE 100.0 * coalesce(r.registrations, 0) / t.visitors END AS registration_rate,
       CASE WHEN coalesce(r.registrations, 0) = 0 THEN 0.0
            ELSE 100.0 * coalesce(r.conversions, 0) / r.registrations END AS conversion_rate,
       {_AS_OF_SQL} AS last_updated
FROM websites w
LEFT JOIN t ON t.ico_website_id = w.id
LEFT JOIN r ON r.ico_website_id = w.id
"""

FUNNEL_TOP_SITES_SQL = f"""
WITH f AS ({CONVERSION_FUNNEL_SQL})
SELECT visitors, registrations, conversions,
       CASE WHEN visitors = 0 THEN 0.0
            ELSE ((registrations * 20000 + visitors) // (2 * visitors)) / 100.0 END
         AS registration_rate,
       CASE WHEN registrations = 0 THEN 0.0
            ELSE ((conversions * 20000 + registrations) // (2 * registrations)) / 100.0 END
         AS conversion_rate
FROM f ORDER BY visitors DESC, ico_website_id LIMIT 5
"""

TRAFFIC_FUNNEL_SQL = f"""
WITH {ALL_STORED_CTES},
recent AS (
  SELECT * FROM ce
  WHERE timestamp >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND timestamp <= {_AS_OF_SQL}),
t AS (
  SELECT ico_website_id, ico_website_name,
         count(DISTINCT CASE WHEN event_type = 'page_view' THEN session_id END) AS visitors,
         count(DISTINCT CASE WHEN page_type = 'register' THEN session_id END) AS register_views
  FROM recent GROUP BY ALL),
r AS (
  SELECT reg.ico_website_id, count(DISTINCT reg.user_id) AS registrations,
         count(DISTINCT conv.user_id) AS conversions
  FROM reg LEFT JOIN conv ON conv.user_id = reg.user_id
  GROUP BY reg.ico_website_id)
SELECT t.ico_website_id, t.ico_website_name, t.visitors, t.register_views,
       coalesce(r.registrations, 0) AS registrations, coalesce(r.conversions, 0) AS conversions,
       CASE WHEN t.visitors = 0 THEN 0.0 ELSE 100.0 * coalesce(r.registrations, 0) / t.visitors END
         AS registration_rate,
       CASE WHEN coalesce(r.registrations, 0) = 0 THEN 0.0
            ELSE 100.0 * r.conversions / r.registrations END AS conversion_rate,
       {_AS_OF_SQL} AS last_updated
FROM t LEFT JOIN r ON r.ico_website_id = t.ico_website_id
"""

SESSION_FUNNEL_SQL = f"""
WITH {ALL_STORED_CTES},
recent AS (
  SELECT * FROM ce
  WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 7 DAY AND {_AS_OF_SQL}),
t AS (
  SELECT ico_website_id, count(DISTINCT session_id) AS visitors,
         count(DISTINCT CASE WHEN page_type = 'register' THEN session_id END) AS register_views
  FROM recent GROUP BY ALL),
r AS (
  SELECT reg.ico_website_id, count(DISTINCT reg.user_id) AS registrations,
         count(DISTINCT conv.user_id) AS conversions
  FROM reg LEFT JOIN conv ON conv.user_id = reg.user_id
  GROUP BY reg.ico_website_id),
j AS (
  SELECT t.ico_website_id, t.visitors, t.register_views,
         coalesce(r.registrations, 0) AS registrations, coalesce(r.conversions, 0) AS conversions
  FROM t LEFT JOIN r ON r.ico_website_id = t.ico_website_id)
SELECT *,
       CASE WHEN visitors > 0
            THEN ((registrations * 20000 + visitors) // (2 * visitors)) / 100.0 END
         AS registration_rate,
       CASE WHEN registrations > 0
            THEN ((conversions * 20000 + registrations) // (2 * registrations)) / 100.0 END
         AS conversion_rate
FROM j ORDER BY visitors DESC
"""

TOP_PROJECTS_SQL = f"""
WITH {ALL_STORED_CTES},
s AS (
  SELECT ico_website_id, count(DISTINCT session_id) AS sessions FROM ce
  WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 7 DAY AND {_AS_OF_SQL}
  GROUP BY ALL),
r AS (
  SELECT reg.ico_website_id, count(DISTINCT reg.user_id) AS registrations,
         coalesce(sum(conv.amount_usd), 0) AS revenue
  FROM reg LEFT JOIN conv ON conv.user_id = reg.user_id
  GROUP BY reg.ico_website_id)
SELECT w.id AS ico_website_id, w.name AS project_name, s.sessions,
       coalesce(r.registrations, 0) AS registrations,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(25,2)) AS revenue
FROM websites w JOIN s ON s.ico_website_id = w.id LEFT JOIN r ON r.ico_website_id = w.id
ORDER BY revenue DESC, ico_website_id
"""

SESSION_ACTIVITY_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT session_id, ico_website_id, count(*) AS event_count, max(timestamp) AS last_activity
FROM ce WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 30 MINUTE AND {_AS_OF_SQL}
GROUP BY ALL
"""

ACTIVE_USERS_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE}
SELECT count(DISTINCT session_id) AS active_users
FROM ce WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 30 MINUTE AND {_AS_OF_SQL}
"""
