"""Anomaly alerts over the stored events.

All alerts first reduce events to small time series (site x minute, site x
hour, site x day x country) with partial aggregation; windows over those
series are partitioned by site and ordered by time, so a partition holds at
most the number of time steps in the span, whatever the traffic volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.time import (DEFAULT_AS_OF, MICROS, floor_to, instant, to_instant,
                                       utc_date)
from tokenpulse.stored_sql import STORED_CLICKSTREAM_CTE, STORED_CONVERSIONS_CTE

SITE = "ico_website_id"


def _per_step_counts(ce: DataFrame, step_seconds: int) -> DataFrame:
    """Events per (site, step start); null site as 0, null timestamps ignored."""
    return (ce.filter(F.col("timestamp").isNotNull())
            .groupBy(F.coalesce(F.col(SITE), F.lit(0)).alias(SITE),
                     floor_to(F.col("timestamp"), step_seconds).alias("_t"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def _zero_filled(counts: DataFrame, step_seconds: int, lead_steps: int,
                 last: Column | None = None) -> DataFrame:
    """Every step of each site from ``lead_steps`` before its first count to its last, or to ``last``."""
    step = F.expr(f"INTERVAL {step_seconds} SECONDS")
    span = (counts.groupBy(SITE)
            .agg(F.min("_t").alias("_lo"), (F.max("_t") if last is None else last).alias("_hi"))
            .select(SITE, F.explode(F.sequence(
                F.col("_lo") - F.expr(f"INTERVAL {step_seconds * lead_steps} SECONDS"),
                F.col("_hi"), step)).alias("_t")))
    return (span.join(counts, [SITE, "_t"], "left")
            .withColumn("event_count", F.coalesce(F.col("event_count"), F.lit(0)).cast("long")))


def sigma_anomalies(ce: DataFrame, history: int = 60, k: float = 3.0) -> DataFrame:
    """Site-minutes whose count exceeds the mean plus ``k`` sample standard deviations
    of the site's previous ``history`` minutes (empty minutes count 0).

    The zero-filled series starts ``history`` minutes before a site's first
    event, so every minute with events has a full history, and a minute
    without events can never exceed its threshold. So only minutes with
    events are kept: a range frame over the minute number sums the counts and
    squared counts of the previous ``history`` minutes (empty ones add 0), and
    mean and variance follow from those exact integer sums.
    """
    counts = _per_step_counts(ce, 60).withColumn("_m", F.unix_micros("_t") / F.lit(60 * MICROS))
    past = Window.partitionBy(SITE).orderBy(F.col("_m").cast("long")).rangeBetween(-history, -1)
    n = float(history)
    s1 = F.coalesce(F.sum("event_count").over(past), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("event_count") * F.col("event_count")).over(past), F.lit(0))
    exact = "decimal(38,0)"
    spread = (F.col("_s2").cast(exact) * F.lit(history) - F.col("_s1").cast(exact)
              * F.col("_s1").cast(exact))
    scored = (counts.withColumn("_s1", s1).withColumn("_s2", s2)
              .withColumn("history_mean", F.col("_s1") / F.lit(n))
              .withColumn("history_std", F.sqrt(spread.cast("double") / F.lit(n * (n - 1)))))
    return (scored.filter(F.col("event_count") > F.col("history_mean")
                          + F.lit(k) * F.col("history_std"))
            .select(SITE, F.col("_t").alias("minute_start"), "event_count", "history_mean",
                    "history_std"))


def revenue_drop_alert(conv: DataFrame, as_of=DEFAULT_AS_OF, ratio: float = 0.8,
                       baseline_days: int = 7, hold_minutes: int = 15) -> DataFrame:
    """Whether 24-hour presale revenue stayed below ``ratio`` of its baseline for
    ``hold_minutes`` whole minutes up to ``as_of``.

    revenue_24h(m) sums presale amounts with ``m - 24h < timestamp <= m``;
    baseline(m) is the mean of revenue_24h(m - j days), j = 1..baseline_days.
    All ``hold_minutes x (baseline_days + 1)`` spans are conditional sums of
    one aggregation over the conversions of the covered period.
    """
    end = to_instant(as_of)
    day = dt.timedelta(days=1)
    first = end - dt.timedelta(minutes=hold_minutes - 1) - baseline_days * day - day
    presale = (conv.filter((F.col("conversion_type") == S.PRESALE)
                           & (F.col("timestamp") > instant(first))
                           & (F.col("timestamp") <= instant(end)))
               .select("timestamp", F.coalesce("amount_usd", F.lit(0)).alias("_a")))
    sums = []
    for i in range(hold_minutes):
        for j in range(baseline_days + 1):
            hi = end - dt.timedelta(minutes=i) - j * day
            inside = (F.col("timestamp") > instant(hi - day)) & (F.col("timestamp") <= instant(hi))
            sums.append(F.coalesce(F.sum(F.when(inside, F.col("_a"))), F.lit(0))
                        .cast("decimal(25,2)").alias(f"r_{i}_{j}"))
    wide = presale.agg(*sums)
    below = []
    for i in range(hold_minutes):
        base_sum = sum((F.col(f"r_{i}_{j}") for j in range(1, baseline_days + 1)), F.lit(0))
        # revenue < ratio * base_sum / days, compared exactly in decimal.
        below.append(F.col(f"r_{i}_0") * F.lit(baseline_days)
                     < F.lit(ratio).cast("decimal(10,4)") * base_sum)
    alert = below[0]
    for b in below[1:]:
        alert = alert & b
    baseline = sum((F.col(f"r_0_{j}") for j in range(1, baseline_days + 1)), F.lit(0))
    return wide.select(instant(end).alias("as_of"), F.col("r_0_0").alias("revenue_24h"),
                       (baseline.cast("double") / F.lit(float(baseline_days))).alias("baseline"),
                       alert.alias("alert"))


def traffic_drop_alert(ce: DataFrame, baseline_days: int = 7, ratio: float = 0.5,
                       z_threshold: float = 3.0, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Site-hours whose event count falls below ``ratio`` of the site's mean for the
    same hour of the previous ``baseline_days`` days (empty hours count 0), and is
    improbably low for a Poisson count with that mean:
    ``(count - mean) / sqrt(mean) < -z``. Comparing like hours keeps the daily
    traffic cycle from raising alerts every night. Every site is judged up to the
    last full hour before ``as_of``, so one that went dark raises alerts too."""
    end = floor_to(instant(as_of), 3600)
    series = _zero_filled(_per_step_counts(ce.filter(F.col("timestamp") < end), 3600), 3600, 0,
                          end - F.expr("INTERVAL 1 HOUR")) \
        .withColumn("_hour", F.pmod(F.unix_micros("_t"), F.lit(86_400 * MICROS))
                    / F.lit(3600 * MICROS))
    past = Window.partitionBy(SITE, "_hour").orderBy("_t").rowsBetween(-baseline_days, -1)
    scored = (series.withColumn("baseline_mean", F.avg("event_count").over(past))
              .withColumn("_steps", F.count(F.lit(1)).over(past)))
    z = (F.col("event_count") - F.col("baseline_mean")) / F.sqrt("baseline_mean")
    return (scored.filter((F.col("_steps") == baseline_days) & (F.col("baseline_mean") > 0)
                          & (F.col("event_count") < F.lit(ratio) * F.col("baseline_mean"))
                          & (z < -z_threshold))
            .select(SITE, F.col("_t").alias("hour_start"), "event_count", "baseline_mean",
                    (F.lit(1.0) - F.try_divide(F.col("event_count"), F.col("baseline_mean")))
                    .alias("drop_fraction"), z.alias("z_score")))


def conversion_rate_shift_alert(ce: DataFrame, reg: DataFrame, conv: DataFrame,
                                baseline_days: int = 7, z_threshold: float = 3.0) -> DataFrame:
    """Site-days whose conversion rate deviates from the pooled rate of the site's
    previous ``baseline_days`` days by more than ``z_threshold`` standard errors.

    The rate is the share of the registered users seen on the site that day, by
    an event or a conversion, who converted there, so it lies between 0 and 1.
    The two rates are compared by their arcsines, whose spread depends only on
    the number of users: small sites and rates of 0 or 1 need no limits of
    their own."""
    def seen(df: DataFrame, converted: int) -> DataFrame:
        return (df.filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
                .select(F.coalesce(F.col(SITE), F.lit(0)).alias(SITE),
                        utc_date(F.col("timestamp")).alias("day"), "user_id",
                        F.lit(converted).alias("converted")))

    users = (seen(ce, 0).unionByName(seen(conv, 1))
             .groupBy(SITE, "day", "user_id").agg(F.max("converted").alias("converted"))
             .join(reg.select("user_id"), "user_id", "left_semi"))
    daily = users.groupBy(SITE, "day").agg(F.count(F.lit(1)).alias("active_users"),
                                           F.sum("converted").alias("converters"))
    past = Window.partitionBy(SITE).orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    scored = (daily.withColumn("_users", F.sum("active_users").over(past))
              .withColumn("_converters", F.sum("converters").over(past))
              .filter(F.col("_users") > 0))

    def angle(hits: str, n: str):
        return F.asin(F.sqrt((F.col(hits) + 0.375) / (F.col(n) + 0.75)))

    spread = F.sqrt(F.lit(1.0) / (F.col("active_users") + 0.5) + F.lit(1.0) / (F.col("_users") + 0.5))
    z = 2 * (angle("converters", "active_users") - angle("_converters", "_users")) / spread
    return (scored.withColumn("z_score", z).filter(F.abs("z_score") > z_threshold)
            .select(SITE, "day", "active_users", "converters",
                    (F.col("converters") / F.col("active_users")).alias("conversion_rate"),
                    (F.col("_converters") / F.col("_users")).alias("baseline_rate"), "z_score",
                    F.when(F.col("z_score") > 0, "up").otherwise("down").alias("direction")))


def geographic_shift_alert(ce: DataFrame, baseline_days: int = 7, z_threshold: float = 3.09,
                           min_events: int = 50) -> DataFrame:
    """Site-days whose visiting sessions by country differ markedly from the
    previous ``baseline_days`` days. Sessions, not events, are counted: the
    events of one session share a country, so they are not independent draws.

    ``distance`` is the total variation distance between the day's country
    shares and the baseline's. The alert needs the difference to be
    significant too: a chi-square test of the day's counts against the
    baseline shares (add-one smoothed over the countries of both), turned into
    a normal score with the Wilson-Hilferty approximation.
    """
    counts = (ce.filter(F.col("timestamp").isNotNull())
              .groupBy(F.coalesce(F.col(SITE), F.lit(0)).alias(SITE),
                       utc_date(F.col("timestamp")).alias("day"),
                       F.coalesce(F.col("country"), F.lit("unknown")).alias("country"))
              .agg(F.count_distinct("session_id").alias("n")))
    # Each day's counts feed the baselines of the following days.
    carried = (counts.select(SITE, "country", "n",
                             F.explode(F.sequence(F.date_add("day", 1),
                                                  F.date_add("day", baseline_days))).alias("day"))
               .groupBy(SITE, "day", "country").agg(F.sum("n").alias("b")))
    both = (counts.join(carried, [SITE, "day", "country"], "full")
            .fillna(0, subset=["n", "b"]))
    per_day = Window.partitionBy(SITE, "day")
    shares = (both.withColumn("events", F.sum("n").over(per_day))
              .withColumn("baseline_events", F.sum("b").over(per_day))
              .withColumn("_k", F.count(F.lit(1)).over(per_day)))
    shares = shares.filter((F.col("events") > 0) & (F.col("baseline_events") > 0))
    diff = F.abs(F.try_divide(F.col("n"), F.col("events"))
                 - F.try_divide(F.col("b"), F.col("baseline_events")))
    expected = F.col("events") * (F.col("b") + 1) / (F.col("baseline_events") + F.col("_k"))
    dist = (shares.groupBy(SITE, "day")
            .agg(F.max("events").alias("events"),
                 F.max("baseline_events").alias("baseline_events"),
                 (F.sum(diff) / 2).alias("distance"),
                 F.sum((F.col("n") - expected) ** 2 / expected).alias("chi_square"),
                 (F.max("_k") - 1).alias("_df"),
                 F.max_by("country", diff).alias("most_shifted_country")))
    df_ = F.col("_df").cast("double")
    z = ((F.col("chi_square") / df_) ** (1.0 / 3) - (F.lit(1.0) - F.lit(2.0) / (9 * df_))) \
        / F.sqrt(F.lit(2.0) / (9 * df_))
    return (dist.withColumn("z_score", F.when(F.col("_df") > 0, z))
            .filter((F.col("z_score") > z_threshold) & (F.col("events") >= min_events))
            .drop("_df"))


SIGMA_ANOMALIES_SQL = f"""
WITH {STORED_CLICKSTREAM_CTE},
c AS (SELECT coalesce(ico_website_id, 0) AS site,
             make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) AS m, count(*) AS n
      FROM ce WHERE timestamp IS NOT NULL GROUP BY ALL),
r AS (SELECT site, min(m) AS lo, max(m) AS hi FROM c GROUP BY site),
s AS (SELECT r.site, g.m
      FROM r, LATERAL (SELECT unnest(generate_series(r.lo - INTERVAL 60 MINUTE, r.hi,
                                                     INTERVAL 1 MINUTE)) AS m) g),
f AS (SELECT s.site, s.m, coalesce(c.n, 0) AS n
      FROM s LEFT JOIN c ON c.site = s.site AND c.m = s.m),
h AS (SELECT *, avg(n) OVER w AS mean, stddev_samp(n) OVER w AS sd
      FROM f WINDOW w AS (PARTITION BY site ORDER BY m ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT site AS ico_website_id, m AS minute_start, n AS event_count, mean AS history_mean,
       sd AS history_std
FROM h WHERE n > mean + 3 * sd
"""

REVENUE_DROP_ALERT_SQL = f"""
WITH {STORED_CONVERSIONS_CTE},
p AS (SELECT timestamp, coalesce(amount_usd, 0) AS a FROM conv
      WHERE conversion_type = 'presale_participate'),
ij AS (SELECT i, j, TIMESTAMPTZ '2026-03-30 18:00:00+00' - i * INTERVAL 1 MINUTE
                    - j * INTERVAL 1 DAY AS hi
       FROM range(15) t(i), range(8) u(j)),
r AS (SELECT ij.i, ij.j, coalesce(sum(p.a), 0) AS rev
      FROM ij LEFT JOIN p ON p.timestamp > ij.hi - INTERVAL 1 DAY AND p.timestamp <= ij.hi
      GROUP BY ij.i, ij.j),
b AS (SELECT i, sum(rev) FILTER (WHERE j = 0) AS rev0,
             sum(rev) FILTER (WHERE j > 0) AS base_sum
      FROM r GROUP BY i)
SELECT TIMESTAMPTZ '2026-03-30 18:00:00+00' AS as_of,
       CAST((SELECT rev0 FROM b WHERE i = 0) AS DECIMAL(25,2)) AS revenue_24h,
       CAST((SELECT base_sum FROM b WHERE i = 0) AS DOUBLE) / 7 AS baseline,
       (SELECT bool_and(rev0 * 7 < 0.8 * base_sum) FROM b) AS alert
"""
