"""Fraud-pattern scoring of users from their events, sign-up and conversions.

The model is learned from the streams themselves: for every behavioural
feature it keeps the population median and the median absolute deviation
(approximate quantile sketches, so fitting is one bounded-memory aggregation
however many users there are). A user's score is the largest robust z-score
``(x - median) / (1.4826 * MAD)`` over the features, with the mean absolute
deviation standing in where most users share one value and the MAD is 0.
Counts and amounts are heavy-tailed, so features are scored on a
``log(1 + x)`` scale. Users above the threshold are flagged with the
features that drove the score. Fitting collects only
the parameters (two numbers per feature); scoring is a projection with them
as literals, so it runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.classify import is_bot
from tokenpulse.functions.rules import WALLET_PATTERN

# Behavioural measures scored by how far they lie above typical users, all
# "higher is more suspicious"; and indicator counts that are suspicious by
# themselves (reported as rules).
SCORED = ["events", "events_per_session", "bot_share", "distinct_ips", "distinct_sites",
          "conversions", "presale_usd", "payment_methods"]
RULES = ["negative_time_to_convert", "large_purchases", "unregistered_conversions",
         "invalid_wallet"]
FEATURES = SCORED + RULES


def user_features(ce: DataFrame, reg: DataFrame, conv: DataFrame) -> DataFrame:
    """One row per user seen in any stream, with the behavioural features
    (counts and amounts as ``log(1 + x)``)."""
    clicks = (ce.filter(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct("session_id").alias("_sessions"),
                   F.avg(is_bot(F.col("user_agent")).cast("double")).alias("bot_share"),
                   F.count_distinct("ip_address").alias("distinct_ips"),
                   F.count_distinct("ico_website_id").alias("distinct_sites")))
    money = (conv.filter(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("conversions"),
                  F.coalesce(F.sum(F.when(F.col("conversion_type") == S.PRESALE,
                                          F.col("amount_usd"))), F.lit(0))
                  .cast("double").alias("presale_usd"),
                  F.count_if(F.col("time_to_convert") < 0).alias("negative_time_to_convert"),
                  F.count_if(F.col("amount_usd") > 10000).alias("large_purchases"),
                  F.count_distinct("payment_method").alias("payment_methods")))
    signup = reg.select("user_id", F.lit(1).alias("_registered"),
                        (F.col("wallet_address").isNotNull()
                         & ~F.col("wallet_address").rlike(WALLET_PATTERN)).cast("int")
                        .alias("invalid_wallet"))
    users = (clicks.join(money, "user_id", "full").join(signup, "user_id", "full"))
    counts = [f for f in FEATURES if f not in ("events_per_session", "bot_share",
                                               "unregistered_conversions")]
    return users.select(
        "user_id",
        *[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0))).alias(c)
          for c in counts],
        F.log1p(F.coalesce(F.try_divide(F.col("events"), F.col("_sessions")), F.lit(0.0)))
        .alias("events_per_session"),
        F.coalesce("bot_share", F.lit(0.0)).alias("bot_share"),
        F.when(F.col("_registered").isNull() & (F.coalesce("conversions", F.lit(0)) > 0), 1.0)
        .otherwise(0.0).alias("unregistered_conversions"))


def fit(features: DataFrame, accuracy: int = 10000) -> dict[str, tuple[float, float]]:
    """Median and robust spread of every scored feature among users for whom it
    is non-zero (most users never buy, so the whole population would make any
    buyer an outlier)."""
    active = {f: F.when(F.col(f) > 0, F.col(f)) for f in SCORED}
    medians = features.agg(*[F.percentile_approx(active[f], 0.5, accuracy).alias(f)
                             for f in SCORED]).first().asDict()
    medians = {f: float(v or 0.0) for f, v in medians.items()}
    dev = {f: F.abs(active[f] - F.lit(medians[f])) for f in SCORED}
    spread = features.agg(*[F.percentile_approx(dev[f], 0.5, accuracy).alias(f"m_{f}")
                            for f in SCORED],
                          *[F.avg(dev[f]).alias(f"a_{f}") for f in SCORED]).first()
    model = {}
    for f in SCORED:
        mad, mean_ad = float(spread[f"m_{f}"] or 0.0), float(spread[f"a_{f}"] or 0.0)
        scale = 1.4826 * mad if mad > 0 else (1.2533 * mean_ad if mean_ad > 0 else 1.0)
        model[f] = (medians[f], scale)
    return model


def score(features: DataFrame, model: dict[str, tuple[float, float]],
          threshold: float = 3.5, min_rules: int = 2) -> DataFrame:
    """Robust z-scores of the scored features, the overall score, and the
    reasons: features above the threshold and the indicator rules that fired.
    A user is flagged by the score or by ``min_rules`` rules together."""
    z = {f: F.greatest(F.lit(0.0), (F.col(f) - F.lit(median)) / F.lit(scale))
         for f, (median, scale) in model.items()}
    fraud_score = F.greatest(*z.values())
    rules = [F.when(F.col(f) > 0, F.lit(f"rule:{f}")) for f in RULES]
    reasons = F.array_compact(F.array(*[F.when(z[f] > threshold, F.lit(f)) for f in SCORED],
                                      *rules))
    fired = sum((F.col(f) > 0).cast("int") for f in RULES)
    return features.select("user_id", *FEATURES, fraud_score.alias("fraud_score"),
                           ((fraud_score > threshold) | (fired >= min_rules)).alias("flagged"),
                           reasons.alias("reasons"))


def fraud_pattern_detection(ce: DataFrame, reg: DataFrame, conv: DataFrame,
                            threshold: float = 3.5) -> DataFrame:
    """Score every user; the model is fitted on the same users first."""
    features = user_features(ce, reg, conv).persist()
    return score(features, fit(features), threshold)
