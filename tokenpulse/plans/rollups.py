"""Rollup tables and user profiles.

``write_rollups`` fills one rollup table per grain. Events are read once and
summed per window, session and user. These slices can be merged: those of an
hour follow from those of its quarters, and distinct sessions and users stay
exact, which counts alone would not.

Each fact is aggregated at the rollup key on its own; the parts are stacked with
``unionByName`` and merged with one more ``groupBy``, which (unlike a join) puts
null countries and devices of different facts into the same row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.numeric import percent, percent_half_up
from tokenpulse.functions.time import DEFAULT_AS_OF, floor_to, instant, utc_date
from tokenpulse.stored_sql import ALL_STORED_CTES, STORED_CLICKSTREAM_CTE

SITE = "ico_website_id"
KEYS = ["window_start", SITE, "country", "device_type"]
GRAINS = {"5 minutes": 300, "15 minutes": 900, "hour": 3600, "day": 86400}
ROLLUP_TABLES = {"5 minutes": "metrics_5min", "15 minutes": "metrics_15min", "hour": "metrics_hourly",
                 "day": "metrics_daily"}

ROLLUP_COLUMNS = ["window_start", "window_end", SITE, "country", "device_type", "total_events",
                  "unique_sessions", "unique_users", "page_views", "registrations", "conversions",
                  "total_revenue_usd", "avg_session_duration", "avg_page_load_time",
                  "bounce_rate", "conversion_rate"]


def grain_seconds(grain) -> int:
    return grain if isinstance(grain, int) else GRAINS[grain]


SLICE = [*KEYS, "session_id", "user_id"]
SLICE_SUMS = ["events", "page_views", "duration", "durations", "load_time", "load_times"]


def session_slices(ce: DataFrame, seconds: int) -> DataFrame:
    """Sums per window, site, country, device, session and user."""
    return (ce.filter(F.col("timestamp").isNotNull())
            .withColumn("window_start", floor_to(F.col("timestamp"), seconds)).groupBy(*SLICE)
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                 F.sum("session_duration").alias("duration"), F.count("session_duration").alias("durations"),
                 F.sum("page_load_time").alias("load_time"), F.count("page_load_time").alias("load_times")))


def merge_slices(slices: DataFrame, seconds: int) -> DataFrame:
    """The slices of a coarser grain, whose windows hold whole windows of the finer one."""
    return (slices.withColumn("window_start", floor_to(F.col("window_start"), seconds)).groupBy(*SLICE)
            .agg(*[F.sum(c).alias(c) for c in SLICE_SUMS]))


def _rollup(slices: DataFrame, reg: DataFrame, converted: DataFrame, seconds: int) -> DataFrame:
    mean = lambda total, n: (F.sum(total) / F.nullif(F.sum(n), F.lit(0))).cast("double")
    measures = (slices.groupBy(*KEYS)
                .agg(F.sum("events").alias("total_events"),
                     F.count_distinct("user_id").alias("unique_users"),
                     F.sum("page_views").alias("page_views"),
                     mean("duration", "durations").alias("avg_session_duration"),
                     mean("load_time", "load_times").alias("avg_page_load_time")))
    valid = F.col("session_id").isNotNull() & (F.col("session_id") != "")
    sessions = (slices.groupBy(*KEYS, "session_id").agg(F.sum("page_views").alias("_views"))
                .groupBy(*KEYS)
                .agg(F.count("session_id").alias("unique_sessions"),
                     percent_half_up(F.count_if(valid & (F.col("_views") == 1)),
                                     F.count_if(valid & (F.col("_views") >= 1))).alias("bounce_rate")))
    regs = (reg.filter(F.col("timestamp").isNotNull())
            .groupBy(floor_to(F.col("timestamp"), seconds).alias("window_start"), SITE, "country",
                     F.lit(None).cast("string").alias("device_type"))
            .agg(F.count(F.lit(1)).alias("registrations")))
    convs = (converted.groupBy(floor_to(F.col("timestamp"), seconds).alias("window_start"), SITE, "country",
                               F.lit(None).cast("string").alias("device_type"))
             .agg(F.count_distinct("user_id").alias("conversions"),
                  F.sum(F.when(F.col("conversion_type") == S.PRESALE, F.col("amount_usd")))
                  .alias("total_revenue_usd")))
    stacked = measures
    for part in (sessions, regs, convs):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    counts = ["total_events", "unique_sessions", "unique_users", "page_views", "registrations",
              "conversions"]
    doubles = ["avg_session_duration", "avg_page_load_time", "bounce_rate"]
    merged = stacked.groupBy(*KEYS).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.max("total_revenue_usd"), F.lit(0)).cast("decimal(25,2)")
        .alias("total_revenue_usd"),
        *[F.coalesce(F.max(c), F.lit(0.0)).cast("double").alias(c) for c in doubles])
    end = F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")
    return (merged.withColumn("window_end", end)
            .withColumn("conversion_rate",
                        percent(F.col("conversions"), F.col("registrations"), 0.0))
            .select(*ROLLUP_COLUMNS))


def _at_home(reg: DataFrame, conv: DataFrame) -> DataFrame:
    """Conversions of registered users, at the site and country where they registered."""
    home = reg.select("user_id", SITE, "country")
    return (conv.filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "timestamp", "conversion_type", "amount_usd").join(home, "user_id"))


def metrics_rollup(ce: DataFrame, reg: DataFrame, conv: DataFrame,
                   grain="5 minutes") -> DataFrame:
    """One row per (window, site, country, device) with any event, registration or conversion.

    Registrations count at their site and country with no device; conversions
    (distinct converting users, presale revenue) land at the user's
    registration site and country, so unregistered users' conversions drop out.
    """
    seconds = grain_seconds(grain)
    return _rollup(session_slices(ce, seconds), reg, _at_home(reg, conv), seconds)


def write_rollups(ce: DataFrame, reg: DataFrame, conv: DataFrame, warehouse: str) -> None:
    """Write the rollup table of every grain below ``warehouse``, partitioned by date.

    A rerun replaces the rows of the dates it covers. Each grain is merged from
    the slices of the one before.
    """
    reg, converted = reg.persist(), _at_home(reg, conv).persist()
    slices, finer = {}, None
    for grain, seconds in GRAINS.items():
        finer = slices[grain] = (session_slices(ce, seconds) if finer is None else merge_slices(finer, seconds)).persist()

    def write(grain: str) -> None:
        rows = _rollup(slices[grain], reg, converted, GRAINS[grain]).withColumn("metric_date", utc_date(F.col("window_start")))
        (rows.hint("rebalance", "metric_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("metric_date").parquet(f"{warehouse}/{ROLLUP_TABLES[grain]}"))

    # The tables are independent, so their stages share the cluster.
    with ThreadPoolExecutor(len(GRAINS)) as pool:
        list(pool.map(write, GRAINS))
    for rows in (reg, converted, *slices.values()):
        rows.unpersist()


def read_rollup(spark: SparkSession, warehouse: str, grain: str = "5 minutes") -> DataFrame:
    return spark.read.parquet(f"{warehouse}/{ROLLUP_TABLES[grain]}").select(*ROLLUP_COLUMNS)


def hourly_trend(ce: DataFrame, k: int = 5) -> DataFrame:
    """Distinct sessions and users summed over (site, country, device) groups,
    for the ``k`` latest hours with traffic, newest first."""
    ev = ce.filter(F.col("timestamp").isNotNull())
    groups = (ev.groupBy(floor_to(F.col("timestamp"), 3600).alias("hour"), SITE, "country",
                         "device_type")
              .agg(F.count_distinct("session_id").alias("_s"),
                   F.count_distinct("user_id").alias("_u")))
    return (groups.groupBy("hour")
            .agg(F.sum("_s").cast("long").alias("unique_sessions"),
                 F.sum("_u").cast("long").alias("visitors"))
            .orderBy(F.desc("hour")).limit(k))


def user_profiles(reg: DataFrame, ce: DataFrame, conv: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One profile per registered user from their events and conversions.

    Events and conversions are reduced to one row per user (and per user and
    site, per user and session) before the join with registrations, so the
    joins are one-to-one on ``user_id``.
    """
    ev = ce.filter(F.col("user_id").isNotNull())
    activity = (ev.groupBy("user_id")
                .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                     F.count_distinct("session_id").alias("total_sessions"),
                     F.count_if(F.col("event_type") == "page_view").alias("total_page_views"),
                     F.array_sort(F.collect_set("device_type")).alias("device_types")))
    spent = (ev.filter(F.col("session_id").isNotNull())
             .groupBy("user_id", "session_id").agg(F.max("session_duration").alias("_d"))
             .groupBy("user_id").agg(F.sum("_d").alias("total_time_spent")))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("_neg"), F.col(SITE))))
    sites = (ev.filter(F.col(SITE).isNotNull())
             .groupBy("user_id", SITE).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("user_id")
             .agg(F.transform(ranked, lambda e: e[SITE]).alias("preferred_ico_websites")))
    money = (conv.filter(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("conversion_count"),
                  F.sum(F.when(F.col("conversion_type") == S.PRESALE, F.col("amount_usd")))
                  .alias("_spent")))
    out = (reg.join(activity, "user_id", "left").join(spent, "user_id", "left")
           .join(sites, "user_id", "left").join(money, "user_id", "left"))
    empty_ints = F.array().cast("array<int>")
    empty_strs = F.array().cast("array<string>")
    return out.select(
        "user_id", "email", "wallet_address", "country",
        F.col("timestamp").alias("registration_date"), "first_seen", "last_seen",
        F.coalesce("total_sessions", F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce("total_page_views", F.lit(0)).cast("long").alias("total_page_views"),
        F.coalesce("total_time_spent", F.lit(0)).cast("long").alias("total_time_spent"),
        F.coalesce("conversion_count", F.lit(0)).cast("long").alias("conversion_count"),
        F.coalesce("_spent", F.lit(0)).cast("decimal(25,2)").alias("total_spent_usd"),
        F.coalesce("preferred_ico_websites", empty_ints).alias("preferred_ico_websites"),
        F.coalesce("device_types", empty_strs).alias("device_types"),
        F.col("consent_marketing").alias("marketing_consent"),
        F.when(F.col("kyc_completed"), "completed").otherwise("pending").alias("kyc_status"),
        F.lit(0.5).alias("risk_score"),
        instant(as_of).alias("created_at"), instant(as_of).alias("updated_at"))


def metrics_rollup_sql(seconds: int = 300) -> str:
    """Reference SQL (DuckDB) of the rollup at one grain, with literal joins."""
    us = seconds * 1_000_000
    win = f"make_timestamp(epoch_us(timestamp) // {us} * {us})"
    conv_win = f"make_timestamp(epoch_us(conv.timestamp) // {us} * {us})"
    return f"""
WITH {ALL_STORED_CTES},
e AS (SELECT *, {win} AS ws FROM ce WHERE timestamp IS NOT NULL),
m AS (SELECT ws, ico_website_id, country, device_type, count(*) AS total_events,
             count(DISTINCT session_id) AS unique_sessions, count(DISTINCT user_id) AS unique_users,
             count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
             avg(session_duration) AS avg_session_duration,
             avg(page_load_time) AS avg_page_load_time
      FROM e GROUP BY ALL),
s AS (SELECT ws, ico_website_id, country, device_type, session_id,
             coalesce(session_id <> '', false) AS ok,
             count(*) FILTER (WHERE event_type = 'page_view') AS v
      FROM e GROUP BY ALL),
b AS (SELECT ws, ico_website_id, country, device_type,
             count(*) FILTER (WHERE ok AND v = 1) AS one, count(*) FILTER (WHERE ok AND v >= 1) AS anyv
      FROM s GROUP BY ALL),
r AS (SELECT {win} AS ws, ico_website_id, country, NULL::VARCHAR AS device_type,
             count(*) AS registrations
      FROM reg WHERE timestamp IS NOT NULL GROUP BY ALL),
c AS (SELECT {conv_win} AS ws, reg.ico_website_id, reg.country,
             NULL::VARCHAR AS device_type, count(DISTINCT conv.user_id) AS conversions,
             sum(CASE WHEN conv.conversion_type = 'presale_participate' THEN conv.amount_usd END)
               AS revenue
      FROM conv JOIN reg ON reg.user_id = conv.user_id
      WHERE conv.timestamp IS NOT NULL GROUP BY ALL),
k AS (SELECT ws, ico_website_id, country, device_type FROM m
      UNION SELECT ws, ico_website_id, country, device_type FROM r
      UNION SELECT ws, ico_website_id, country, device_type FROM c)
SELECT k.ws AS window_start, k.ws + INTERVAL {seconds} SECOND AS window_end, k.ico_website_id,
       k.country, k.device_type,
       coalesce(m.total_events, 0) AS total_events, coalesce(m.unique_sessions, 0) AS unique_sessions,
       coalesce(m.unique_users, 0) AS unique_users, coalesce(m.page_views, 0) AS page_views,
       coalesce(r.registrations, 0) AS registrations, coalesce(c.conversions, 0) AS conversions,
       CAST(coalesce(c.revenue, 0) AS DECIMAL(25,2)) AS total_revenue_usd,
       coalesce(m.avg_session_duration, 0) AS avg_session_duration,
       coalesce(m.avg_page_load_time, 0) AS avg_page_load_time,
       CASE WHEN coalesce(b.anyv, 0) = 0 THEN 0.0
            ELSE ((b.one * 20000 + b.anyv) // (2 * b.anyv)) / 100.0 END AS bounce_rate,
       CASE WHEN coalesce(r.registrations, 0) = 0 THEN 0.0
            ELSE 100.0 * coalesce(c.conversions, 0) / r.registrations END AS conversion_rate
FROM k
LEFT JOIN m ON m.ws = k.ws AND m.ico_website_id IS NOT DISTINCT FROM k.ico_website_id
  AND m.country IS NOT DISTINCT FROM k.country AND m.device_type IS NOT DISTINCT FROM k.device_type
LEFT JOIN b ON b.ws = k.ws AND b.ico_website_id IS NOT DISTINCT FROM k.ico_website_id
  AND b.country IS NOT DISTINCT FROM k.country AND b.device_type IS NOT DISTINCT FROM k.device_type
LEFT JOIN r ON r.ws = k.ws AND r.ico_website_id IS NOT DISTINCT FROM k.ico_website_id
  AND r.country IS NOT DISTINCT FROM k.country AND k.device_type IS NULL
LEFT JOIN c ON c.ws = k.ws AND c.ico_website_id IS NOT DISTINCT FROM k.ico_website_id
  AND c.country IS NOT DISTINCT FROM k.country AND k.device_type IS NULL
"""


METRICS_ROLLUP_SQL = metrics_rollup_sql(300)

HOURLY_TREND_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
g AS (SELECT date_trunc('hour', timestamp) AS hour, ico_website_id, country, device_type,
             count(DISTINCT session_id) AS s, count(DISTINCT user_id) AS u
      FROM ce WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT hour, sum(s)::BIGINT AS unique_sessions, sum(u)::BIGINT AS visitors
FROM g GROUP BY hour ORDER BY hour DESC LIMIT 5
"""

USER_PROFILES_SQL = f"""
WITH {ALL_STORED_CTES},
a AS (SELECT user_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
             count(DISTINCT session_id) AS total_sessions,
             count(*) FILTER (WHERE event_type = 'page_view') AS total_page_views,
             list_sort(list(DISTINCT device_type) FILTER (WHERE device_type IS NOT NULL))
               AS device_types
      FROM ce WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, sum(d) AS total_time_spent
      FROM (SELECT user_id, session_id, max(session_duration) AS d FROM ce
            WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL)
      GROUP BY user_id),
p AS (SELECT user_id, list(ico_website_id ORDER BY n DESC, ico_website_id) AS sites
      FROM (SELECT user_id, ico_website_id, count(*) AS n FROM ce
            WHERE user_id IS NOT NULL AND ico_website_id IS NOT NULL GROUP BY ALL)
      GROUP BY user_id),
m AS (SELECT user_id, count(*) AS conversion_count,
             sum(amount_usd) FILTER (WHERE conversion_type = 'presale_participate') AS spent
      FROM conv WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT reg.user_id, reg.email, reg.wallet_address, reg.country,
       reg.timestamp AS registration_date, a.first_seen, a.last_seen,
       coalesce(a.total_sessions, 0) AS total_sessions,
       coalesce(a.total_page_views, 0) AS total_page_views,
       CAST(coalesce(t.total_time_spent, 0) AS BIGINT) AS total_time_spent,
       coalesce(m.conversion_count, 0) AS conversion_count,
       CAST(coalesce(m.spent, 0) AS DECIMAL(25,2)) AS total_spent_usd,
       coalesce(p.sites, []::INTEGER[]) AS preferred_ico_websites,
       coalesce(a.device_types, []::VARCHAR[]) AS device_types,
       reg.consent_marketing AS marketing_consent,
       CASE WHEN reg.kyc_completed THEN 'completed' ELSE 'pending' END AS kyc_status,
       0.5 AS risk_score, TIMESTAMPTZ '2026-03-30 18:00:00+00' AS created_at,
       TIMESTAMPTZ '2026-03-30 18:00:00+00' AS updated_at
FROM reg LEFT JOIN a USING (user_id) LEFT JOIN t USING (user_id) LEFT JOIN p USING (user_id)
LEFT JOIN m USING (user_id)
"""
