"""Figures per site or experiment that decide what to do next: daily results, and which variant sells more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.time import utc_date
from tokenpulse.operators.enrich import assign_variant
from tokenpulse.stored_sql import ALL_STORED_CTES, STORED_CONVERSIONS_CTE, STORED_REGISTRATIONS_CTE

SITE = "ico_website_id"
DAILY = ["visitors", "registrations", "buyers", "revenue"]
# A difference this many standard errors wide occurs by chance in 5% of the experiments.
SIGNIFICANT = 1.96


def presale_spending(conv: DataFrame, *keys: str) -> DataFrame:
    """Presale revenue per user and ``keys``, of users with an id."""
    return (conv.filter((F.col("conversion_type") == S.PRESALE) & F.col("user_id").isNotNull())
            .groupBy("user_id", *keys).agg(F.coalesce(F.sum("amount_usd"), F.lit(0)).alias("revenue")))


def ab_test_results(reg: DataFrame, conv: DataFrame, experiment_id: str = "presale_cta") -> DataFrame:
    """Presale buyers and revenue of each variant, and whether their conversion rates differ significantly.

    The two-proportion z-test is the same in both rows. It is null, and the
    difference not significant, if a variant has no users, or all or no users buy.
    """
    totals = (assign_variant(reg, experiment_id).join(presale_spending(conv), "user_id", "left")
              .groupBy("variant").agg(F.count(F.lit(1)).alias("users"), F.count("revenue").alias("buyers"),
                                      F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(25,2)").alias("revenue")))
    both = Window.partitionBy(F.lit(1))  # two rows at most
    of = lambda variant, c: F.sum(F.when(F.col("variant") == variant, F.col(c))).over(both)
    totals = totals.withColumns({f"{c}_{v}": of(v, c) for v in "AB" for c in ("users", "buyers")}) \
        .withColumn("p", F.expr("(buyers_A + buyers_B) / (users_A + users_B)")) \
        .withColumn("error", F.expr("sqrt(p * (1 - p) * (1 / users_A + 1 / users_B))")) \
        .withColumn("z_score", F.expr("if(error > 0, (buyers_B / users_B - buyers_A / users_A) / error, NULL)"))
    return totals.select("variant", "users", "buyers", F.expr("100D * buyers / users").alias("conversion_rate"), "revenue", "z_score",
                         F.coalesce(F.abs("z_score") > SIGNIFICANT, F.lit(False)).alias("significant"))


def site_daily_kpis(ce: DataFrame, reg: DataFrame, conv: DataFrame) -> DataFrame:
    """Visitors, registrations, presale buyers and revenue per UTC day and site.

    Purchases count for the site where their user registered. Events are first
    reduced to sessions and purchases to users, so a busy site is spread over these.
    """
    dated = lambda df: df.filter(F.col("timestamp").isNotNull()).withColumn("date", utc_date(F.col("timestamp")))
    viewed = (F.col("event_type") == "page_view") & F.col("session_id").isNotNull()
    sessions = dated(ce).groupBy("date", SITE, "session_id").agg(F.coalesce(F.max(viewed.cast("int")), F.lit(0)).alias("visitors"))
    bought = presale_spending(dated(conv), "date").join(reg.select("user_id", SITE), "user_id")
    parts = [sessions.select("date", SITE, "visitors"),
             dated(reg).select("date", SITE, F.lit(1).alias("registrations")),
             bought.select("date", SITE, F.lit(1).alias("buyers"), "revenue")]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    kinds = dict.fromkeys(DAILY, "bigint") | {"revenue": "decimal(25,2)"}
    return rows.groupBy("date", SITE).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(kinds[c]).alias(c) for c in DAILY))


AB_TEST_RESULTS_SQL = f"""
WITH {STORED_REGISTRATIONS_CTE},{STORED_CONVERSIONS_CTE},
u AS (SELECT user_id, CASE WHEN substr(md5(user_id || ':presale_cta'), 8, 1) IN ('0', '2', '4', '6', '8', 'a', 'c', 'e')
                           THEN 'A' ELSE 'B' END AS variant FROM reg),
p AS (SELECT * FROM conv WHERE conversion_type = 'presale_participate'),
v AS (SELECT variant, count(DISTINCT u.user_id) AS users, count(DISTINCT p.user_id) AS buyers,
             CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(25,2)) AS revenue FROM u LEFT JOIN p USING (user_id) GROUP BY variant),
z AS (SELECT a.users AS na, b.users AS nb, a.buyers / a.users AS pa, b.buyers / b.users AS pb,
             (a.buyers + b.buyers) / (a.users + b.users) AS p FROM v a, v b WHERE a.variant = 'A' AND b.variant = 'B'),
s AS (SELECT (pb - pa) / nullif(sqrt(p * (1 - p) * (1 / na + 1 / nb)), 0) AS z_score FROM z)
SELECT variant, users, buyers, 100.0 * buyers / users AS conversion_rate, revenue, z_score, coalesce(abs(z_score) > 1.96, FALSE) AS significant
FROM v LEFT JOIN s ON TRUE
"""

SITE_DAILY_KPIS_SQL = f"""
WITH {ALL_STORED_CTES},
e AS (SELECT CAST(timestamp AS DATE) AS date, ico_website_id AS site, 'e' AS kind, CASE WHEN event_type = 'page_view' THEN session_id END AS who, NULL AS usd
      FROM ce WHERE timestamp IS NOT NULL
      UNION ALL SELECT CAST(timestamp AS DATE), ico_website_id, 'r', user_id, NULL FROM reg WHERE timestamp IS NOT NULL
      UNION ALL SELECT CAST(conv.timestamp AS DATE), reg.ico_website_id, 'c', conv.user_id, conv.amount_usd FROM conv JOIN reg USING (user_id)
      WHERE conv.timestamp IS NOT NULL AND conversion_type = 'presale_participate')
SELECT date, site AS ico_website_id, count(DISTINCT who) FILTER (WHERE kind = 'e') AS visitors, count(*) FILTER (WHERE kind = 'r') AS registrations,
       count(DISTINCT who) FILTER (WHERE kind = 'c') AS buyers, CAST(coalesce(sum(usd), 0) AS DECIMAL(25,2)) AS revenue
FROM e GROUP BY date, site
"""
