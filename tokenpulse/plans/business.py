"""Business dashboard panels: registrations, presale revenue and conversion.

"Presale" means ``conversion_type = 'presale_participate'``. Revenue is summed
in decimal; rates of users are one vote per user, rounded half up exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.numeric import divide_half_up, percent_half_up
from tokenpulse.functions.time import DEFAULT_AS_OF, floor_to, within_last
from tokenpulse.plans.funnels import registered_outcomes
from tokenpulse.stored_sql import STORED_CONVERSIONS_CTE, STORED_REGISTRATIONS_CTE

SITE = "ico_website_id"


def _presale(conv: DataFrame) -> DataFrame:
    return conv.filter(F.col("conversion_type") == S.PRESALE)


def amount_tier(amount: Column) -> Column:
    """Transaction-size tier of a presale amount; a null amount falls through to 'large'."""
    return (F.when(amount < 100, "micro").when(amount < 1000, "small")
            .when(amount < 10000, "medium").otherwise("large"))


def daily_registrations(reg: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registrations per UTC day over the last 30 days, as a series."""
    return (reg.filter(within_last(F.col("timestamp"), as_of, dt.timedelta(days=30)))
            .groupBy(floor_to(F.col("timestamp"), 86_400).alias("time"))
            .agg(F.count(F.lit(1)).alias("value"))
            .select("time", F.lit("registrations").alias("metric"), "value")
            .orderBy("time"))


def daily_revenue(conv: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Presale revenue per UTC day over the last 30 days, as a series."""
    return (_presale(conv).filter(within_last(F.col("timestamp"), as_of, dt.timedelta(days=30)))
            .groupBy(floor_to(F.col("timestamp"), 86_400).alias("time"))
            .agg(F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(25,2)").alias("value"))
            .select("time", F.lit("revenue").alias("metric"), "value")
            .orderBy("time"))


def total_users(reg: DataFrame) -> DataFrame:
    """All-time number of stored registrations (one per user)."""
    return reg.agg(F.count(F.lit(1)).alias("total_users"))


def total_revenue(conv: DataFrame) -> DataFrame:
    """All-time presale revenue; 0 when there is none."""
    return _presale(conv).agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(25,2)").alias("total_revenue"))


def avg_revenue_per_user(conv: DataFrame) -> DataFrame:
    """Presale revenue over distinct presale buyers, rounded half up; null with no buyers."""
    p = _presale(conv)
    return p.agg(divide_half_up(F.coalesce(F.sum("amount_usd"), F.lit(0)),
                                F.count_distinct("user_id"))
                 .cast("decimal(25,2)").alias("avg_revenue_per_user"))


def user_conversion_rate(reg: DataFrame, conv: DataFrame, compat: bool = False) -> DataFrame:
    """Percentage of registered users with at least one presale purchase.

    With ``compat`` the share of matched rows of registrations left-joined to
    presale purchases is returned, so a buyer weighs as many purchases.
    """
    if compat:
        per_user = (_presale(conv).filter(F.col("user_id").isNotNull())
                    .groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")))
        joined = reg.select("user_id").join(per_user, "user_id", "left")
        return joined.agg(percent_half_up(F.sum(F.coalesce("_n", F.lit(0))),
                                          F.sum(F.coalesce("_n", F.lit(1))))
                          .alias("conversion_rate"))
    buyers = _presale(conv).filter(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("_bought", F.lit(1))
    joined = reg.select("user_id").join(buyers, "user_id", "left")
    return joined.agg(percent_half_up(F.count("_bought"), F.count(F.lit(1)))
                      .alias("conversion_rate"))


def site_revenue_ranking(sites: DataFrame, reg: DataFrame, conv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue sites with most presale revenue from their registered users."""
    outcomes = registered_outcomes(reg, conv, presale_only=True)
    return (sites.select(F.col("id").alias(SITE), "name")
            .join(outcomes, SITE, "left")
            .select(SITE, "name",
                    F.coalesce("registrations", F.lit(0)).alias("registrations"),
                    F.coalesce("conversions", F.lit(0)).alias("conversions"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"))
            .withColumn("conversion_rate",
                        F.coalesce(percent_half_up(F.col("conversions"), F.col("registrations")),
                                   F.lit(0.0)))
            .orderBy(F.desc("revenue"), SITE).limit(k))


def revenue_by_size(conv: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Presale revenue per UTC hour and size tier over the last 7 days."""
    recent = _presale(conv).filter(within_last(F.col("timestamp"), as_of, dt.timedelta(days=7)))
    return (recent.groupBy(floor_to(F.col("timestamp"), 3600).alias("time"),
                           amount_tier(F.col("amount_usd")).alias("metric"))
            .agg(F.sum("amount_usd").cast("decimal(25,2)").alias("value"))
            .orderBy("time", "metric"))


def revenue_metrics(conv: DataFrame, view_name: str | None = "revenue_metrics") -> DataFrame:
    """Presale revenue per UTC day and site: purchases, buyers, revenue, mean order
    value (rounded half up to cents) and the largest purchase; also registered
    as a temporary view for SQL."""
    out = (_presale(conv).filter(F.col("timestamp").isNotNull())
           .groupBy(floor_to(F.col("timestamp"), 86_400).alias("day"), SITE)
           .agg(F.count(F.lit(1)).alias("purchases"),
                F.count_distinct("user_id").alias("buyers"),
                F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(25,2)").alias("revenue"),
                divide_half_up(F.coalesce(F.sum("amount_usd"), F.lit(0)), F.count("amount_usd"))
                .cast("decimal(25,2)").alias("avg_order_value"),
                F.max("amount_usd").alias("largest_purchase")))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def _user_purchases(conv: DataFrame) -> DataFrame:
    """Presale revenue per buying user (one row per user)."""
    return (_presale(conv).filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.coalesce(F.sum("amount_usd"), F.lit(0)).alias("_spent")))


def _group_outcomes(reg: DataFrame, conv: DataFrame, group: list[Column]) -> DataFrame:
    joined = reg.join(_user_purchases(conv), "user_id", "left")
    return (joined.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_if(F.col("kyc_completed")).alias("kyc_completed"),
                 F.count("_spent").alias("buyers"),
                 F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(25,2)").alias("revenue"))
            .withColumn("conversion_rate",
                        percent_half_up(F.col("buyers"), F.col("registrations"))))


def campaign_performance(reg: DataFrame, conv: DataFrame) -> DataFrame:
    """Registrations, KYC completions, presale buyers, revenue and conversion rate
    per marketing campaign (utm source and campaign of the sign-up), most revenue first."""
    return (_group_outcomes(reg, conv, [F.col("utm_source"), F.col("utm_campaign")])
            .orderBy(F.desc("revenue"), "utm_source", "utm_campaign"))


def referral_funnel(reg: DataFrame, conv: DataFrame) -> DataFrame:
    """The same outcomes per referral source, normalised for case and blanks
    (missing as 'unknown'), most registrations first."""
    source = F.coalesce(F.nullif(F.lower(F.trim(F.col("referral_source"))), F.lit("")),
                        F.lit("unknown")).alias("referral_source")
    return (_group_outcomes(reg, conv, [source])
            .orderBy(F.desc("registrations"), "referral_source"))


_AS_OF_SQL = "TIMESTAMPTZ '2026-03-30 18:00:00+00'"

DAILY_REGISTRATIONS_SQL = f"""
WITH {STORED_REGISTRATIONS_CTE}
SELECT date_trunc('day', timestamp) AS time, 'registrations' AS metric, count(*) AS value
FROM reg WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 30 DAY AND {_AS_OF_SQL}
GROUP BY 1 ORDER BY 1
"""

DAILY_REVENUE_SQL = f"""
WITH {STORED_CONVERSIONS_CTE}
SELECT date_trunc('day', timestamp) AS time, 'revenue' AS metric,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(25,2)) AS value
FROM conv WHERE conversion_type = 'presale_participate'
  AND timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 30 DAY AND {_AS_OF_SQL}
GROUP BY 1 ORDER BY 1
"""

TOTAL_USERS_SQL = f"""
WITH {STORED_REGISTRATIONS_CTE}
SELECT count(*) AS total_users FROM reg
"""

TOTAL_REVENUE_SQL = f"""
WITH {STORED_CONVERSIONS_CTE}
SELECT CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(25,2)) AS total_revenue
FROM conv WHERE conversion_type = 'presale_participate'
"""

AVG_REVENUE_PER_USER_SQL = f"""
WITH {STORED_CONVERSIONS_CTE},
p AS (SELECT CAST(coalesce(sum(amount_usd), 0) * 100 AS HUGEINT) AS cents,
             count(DISTINCT user_id) AS buyers
      FROM conv WHERE conversion_type = 'presale_participate')
SELECT CASE WHEN buyers > 0 THEN
         CAST(sign(cents) * ((abs(cents) * 2 + buyers) // (2 * buyers)) AS DECIMAL(38,0)) / 100
       END::DECIMAL(25,2) AS avg_revenue_per_user
FROM p
"""

USER_CONVERSION_RATE_SQL = f"""
WITH {STORED_REGISTRATIONS_CTE}, {STORED_CONVERSIONS_CTE},
u AS (SELECT reg.user_id,
             EXISTS (SELECT 1 FROM conv WHERE conv.user_id = reg.user_id
                     AND conv.conversion_type = 'presale_participate') AS bought
      FROM reg),
c AS (SELECT count(*) FILTER (WHERE bought) AS b, count(*) AS n FROM u)
SELECT CASE WHEN n > 0 THEN ((b * 20000 + n) // (2 * n)) / 100.0 END AS conversion_rate FROM c
"""

SITE_REVENUE_RANKING_SQL = f"""
WITH {STORED_REGISTRATIONS_CTE}, {STORED_CONVERSIONS_CTE},
r AS (SELECT reg.ico_website_id, count(DISTINCT reg.user_id) AS registrations,
             count(DISTINCT conv.user_id) AS conversions,
             coalesce(sum(conv.amount_usd), 0) AS revenue
      FROM reg LEFT JOIN conv ON conv.user_id = reg.user_id
                              AND conv.conversion_type = 'presale_participate'
      GROUP BY reg.ico_website_id),
j AS (SELECT w.id AS ico_website_id, w.name, coalesce(r.registrations, 0) AS registrations,
             coalesce(r.conversions, 0) AS conversions,
             CAST(coalesce(r.revenue, 0) AS DECIMAL(25,2)) AS revenue
      FROM websites w LEFT JOIN r ON r.ico_website_id = w.id)
SELECT *, CASE WHEN registrations = 0 THEN 0.0
               ELSE ((conversions * 20000 + registrations) // (2 * registrations)) / 100.0 END
          AS conversion_rate
FROM j ORDER BY revenue DESC, ico_website_id LIMIT 10
"""

REVENUE_BY_SIZE_SQL = f"""
WITH {STORED_CONVERSIONS_CTE}
SELECT date_trunc('hour', timestamp) AS time,
       CASE WHEN amount_usd < 100 THEN 'micro' WHEN amount_usd < 1000 THEN 'small'
            WHEN amount_usd < 10000 THEN 'medium' ELSE 'large' END AS metric,
       CAST(sum(amount_usd) AS DECIMAL(25,2)) AS value
FROM conv WHERE conversion_type = 'presale_participate'
  AND timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 7 DAY AND {_AS_OF_SQL}
GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_METRICS_VIEW_SQL = f"""
WITH {STORED_CONVERSIONS_CTE},
p AS (SELECT date_trunc('day', timestamp) AS day, ico_website_id, count(*) AS purchases,
             count(DISTINCT user_id) AS buyers, coalesce(sum(amount_usd), 0) AS revenue,
             CAST(coalesce(sum(amount_usd), 0) * 100 AS HUGEINT) AS cents,
             count(amount_usd) AS priced, max(amount_usd) AS largest_purchase
      FROM conv WHERE conversion_type = 'presale_participate' AND timestamp IS NOT NULL
      GROUP BY ALL)
SELECT day, ico_website_id, purchases, buyers, CAST(revenue AS DECIMAL(25,2)) AS revenue,
       CASE WHEN priced > 0 THEN
         CAST(sign(cents) * ((abs(cents) * 2 + priced) // (2 * priced)) AS DECIMAL(38,0)) / 100
       END::DECIMAL(25,2) AS avg_order_value,
       largest_purchase
FROM p
"""


def _group_outcomes_sql(group: str) -> str:
    return f"""
WITH {STORED_REGISTRATIONS_CTE}, {STORED_CONVERSIONS_CTE},
u AS (SELECT user_id, coalesce(sum(amount_usd), 0) AS spent FROM conv
      WHERE conversion_type = 'presale_participate' AND user_id IS NOT NULL GROUP BY user_id),
j AS (SELECT {group}, count(*) AS registrations,
             count(*) FILTER (WHERE reg.kyc_completed) AS kyc_completed,
             count(u.user_id) AS buyers,
             CAST(coalesce(sum(u.spent), 0) AS DECIMAL(25,2)) AS revenue
      FROM reg LEFT JOIN u ON u.user_id = reg.user_id GROUP BY ALL)
SELECT *, ((buyers * 20000 + registrations) // (2 * registrations)) / 100.0 AS conversion_rate
FROM j
"""


CAMPAIGN_PERFORMANCE_SQL = _group_outcomes_sql("reg.utm_source, reg.utm_campaign")
REFERRAL_FUNNEL_SQL = _group_outcomes_sql(
    "coalesce(nullif(lower(trim(reg.referral_source)), ''), 'unknown') AS referral_source")
