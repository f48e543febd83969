"""What users did over time: who sent buyers, who came back, and how long events take to be stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.time import MICROS, floor_to, utc_date
from tokenpulse.stored_sql import ALL_STORED_CTES

TOUCH = ["touch_at", "touch_order", "touch_event_id", "source"]


def outside_touches(ce: DataFrame, sites: DataFrame) -> DataFrame:
    """Events of known users that came from a page outside the catalogue's domains."""
    host = F.lower(F.regexp_extract("referrer", r"\A(?s).*?://([^/?#]*)", 1))
    own = sites.select(F.lower("domain").alias("source"))
    return (ce.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", F.col("timestamp").alias("touch_at"), F.lower("event_id").alias("touch_order"),
                    F.col("event_id").alias("touch_event_id"), host.alias("source"))
            .filter("source <> ''").join(own, "source", "left_anti"))


def attribute_purchases(ce: DataFrame, conv: DataFrame, sites: DataFrame) -> DataFrame:
    """Each presale purchase with the last outside page that brought its buyer to any site before.

    Touches and purchases are compared inside one user and day. For purchases
    without a touch that day, the last touch of each earlier day is enough. So the
    events of a very busy user are never sorted together, only their days are.
    Purchases without a touch stay, with nulls.
    """
    keys = ["user_id", "day"]
    touches = outside_touches(ce, sites).withColumn("day", utc_date(F.col("touch_at")))
    touches = touches.select(*keys, F.col("touch_at").alias("at"), F.struct(*TOUCH).alias("touch"))
    bought = (conv.filter((F.col("conversion_type") == S.PRESALE) & F.col("timestamp").isNotNull())
              .select("conversion_id", "user_id", "timestamp", "amount_usd"))
    purchases = bought.filter(F.col("user_id").isNotNull()) \
        .select("user_id", utc_date(F.col("timestamp")).alias("day"), F.col("timestamp").alias("at"),
                F.struct("conversion_id", "timestamp", "amount_usd").alias("purchase"))
    # Events at the purchase's own instant count, so the frame goes by time and not by row.
    so_far = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = touches.unionByName(purchases, allowMissingColumns=True) \
        .withColumn("touch", F.max("touch").over(so_far)).filter("purchase IS NOT NULL")
    days = touches.groupBy(*keys).agg(F.max("touch").alias("last")) \
        .unionByName(purchases.select(*keys).distinct(), allowMissingColumns=True).groupBy(*keys).agg(F.max("last").alias("last"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, F.max("last").over(before).alias("earlier"))
    found = same_day.join(days, keys).withColumn("touch", F.coalesce("touch", "earlier"))
    columns = ["conversion_id", "user_id", "timestamp", "amount_usd", "touch_event_id", "touch_at", "source"]
    return found.select("user_id", "purchase.*", "touch.*").select(*columns) \
        .unionByName(bought.filter(F.col("user_id").isNull()), allowMissingColumns=True)


def signup_cohort_retention(reg: DataFrame, ce: DataFrame) -> DataFrame:
    """Users of each weekly sign-up cohort who came back, per week since.

    Events are reduced to the last one per user and week first: a user was active
    in a week after the sign-up if that one is not before it.
    """
    monday = lambda ts: F.date_sub(utc_date(ts), F.weekday(utc_date(ts)))
    users = reg.filter(F.col("timestamp").isNotNull()) \
        .select("user_id", F.col("timestamp").alias("joined"), monday(F.col("timestamp")).alias("cohort_week"))
    weeks = (ce.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("user_id", monday(F.col("timestamp")).alias("week")).agg(F.max("timestamp").alias("last")))
    active = (weeks.join(users, "user_id").filter(F.col("last") >= F.col("joined"))
              .groupBy("cohort_week", F.expr("CAST(datediff(week, cohort_week) / 7 AS INT)").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "week_number", "cohort_users", "active_users",
        (F.lit(100.0) * F.col("active_users") / F.col("cohort_users")).alias("retention_rate"))


def landing_delay(stored: dict[str, DataFrame], target_seconds: float = 5.0) -> DataFrame:
    """Per table and hour of arrival, the delay that 95% of the events do not exceed, and the largest.

    The percentile is exact. Delays are counted per second first; running sums over
    the seconds show in which one the wanted rank lies, and only that second's own
    delays are ordered. No hour's events come together in one task.
    """
    group = ["table_name", "hour"]
    counted = reduce(DataFrame.unionByName, [
        df.filter(F.col("timestamp").isNotNull()).select(
            F.lit(name).alias("table_name"), floor_to(F.col("created_at"), 3600).alias("hour"),
            (F.unix_micros("created_at") - F.unix_micros("timestamp")).alias("delay")) for name, df in stored.items()]) \
        .groupBy(*group, "delay").agg(F.count(F.lit(1)).alias("n")).withColumn("second", F.floor(F.col("delay") / MICROS))
    seconds = counted.groupBy(*group, "second").agg(F.sum("n").alias("n"), F.max("delay").alias("most"))
    ordered, whole = Window.partitionBy(*group).orderBy("second"), Window.partitionBy(*group)
    seconds = (seconds.withColumns({"upto": F.sum("n").over(ordered), "events": F.sum("n").over(whole), "most": F.max("most").over(whole)})
               .withColumn("rank", F.expr("(95 * events + 99) DIV 100"))
               .filter("rank <= upto AND rank > upto - n")
               .select(*group, "second", "events", "most", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
    inside = Window.partitionBy(*group, "second").orderBy("delay")
    p95 = (counted.join(seconds, [*group, "second"]).withColumn("upto", F.sum("n").over(inside))
           .filter("upto >= rank AND upto - n < rank"))
    return p95.select(*group, "events", (F.col("delay") / MICROS).alias("p95_seconds"), (F.col("most") / MICROS).alias("max_seconds"),
                      (F.col("delay") < target_seconds * MICROS).alias("on_target"))


ATTRIBUTE_PURCHASES_SQL = f"""
WITH {ALL_STORED_CTES},
t AS (SELECT user_id, timestamp, event_id, lower(regexp_extract(referrer, '^(?s:.*?)://([^/?#]*)', 1)) AS source
      FROM ce WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
o AS (SELECT * FROM t WHERE source <> '' AND source NOT IN (SELECT lower(domain) FROM websites)),
p AS (SELECT * FROM conv WHERE conversion_type = 'presale_participate' AND timestamp IS NOT NULL)
SELECT p.conversion_id, p.user_id, p.timestamp, p.amount_usd, o.event_id AS touch_event_id, o.timestamp AS touch_at, o.source
FROM p LEFT JOIN o ON o.user_id = p.user_id AND o.timestamp <= p.timestamp
QUALIFY row_number() OVER (PARTITION BY p.conversion_id ORDER BY o.timestamp DESC NULLS LAST, lower(o.event_id) DESC) = 1
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH {ALL_STORED_CTES},
u AS (SELECT user_id, timestamp AS joined, CAST(date_trunc('week', timestamp) AS DATE) AS cohort_week
      FROM reg WHERE timestamp IS NOT NULL),
a AS (SELECT DISTINCT cohort_week, u.user_id, date_diff('day', cohort_week, CAST(date_trunc('week', ce.timestamp) AS DATE)) // 7 AS week_number
      FROM u JOIN ce ON ce.user_id = u.user_id AND ce.timestamp >= joined)
SELECT cohort_week, CAST(week_number AS INTEGER) AS week_number, c.n AS cohort_users, count(*) AS active_users,
       100.0 * count(*) / c.n AS retention_rate
FROM a JOIN (SELECT cohort_week, count(*) AS n FROM u GROUP BY 1) c USING (cohort_week)
GROUP BY cohort_week, week_number, c.n
"""

LANDING_DELAY_SQL = f"""
WITH {ALL_STORED_CTES},
d AS (SELECT 'clickstream_events' AS table_name, created_at, timestamp FROM ce
      UNION ALL SELECT 'user_registrations', created_at, timestamp FROM reg
      UNION ALL SELECT 'conversion_events', created_at, timestamp FROM conv),
r AS (SELECT table_name, date_trunc('hour', created_at) AS hour, (epoch_us(created_at) - epoch_us(timestamp)) / 1000000.0 AS delay,
             row_number() OVER (PARTITION BY table_name, date_trunc('hour', created_at) ORDER BY epoch_us(created_at) - epoch_us(timestamp)) AS i,
             count(*) OVER (PARTITION BY table_name, date_trunc('hour', created_at)) AS n
      FROM d WHERE timestamp IS NOT NULL)
SELECT table_name, hour, max(n) AS events, min(delay) FILTER (WHERE 100 * i >= 95 * n) AS p95_seconds, max(delay) AS max_seconds,
       min(delay) FILTER (WHERE 100 * i >= 95 * n) < 5 AS on_target
FROM r GROUP BY table_name, hour
"""
