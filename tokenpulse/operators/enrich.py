"""Stateless cleaning and enrichment of the event streams.

Every function adds columns or drops rows with plain expressions, so it
serves a batch DataFrame and a streaming one alike, and keeps input rows'
repeats (deduplication is a separate step).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.functions import classify as C
from tokenpulse.functions.time import DEFAULT_AS_OF, instant
from tokenpulse.stored_sql import STORED_REGISTRATIONS_CTE


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def clean_clickstream(ce: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Drop events without an event id or session id; stamp ``processed_at``."""
    return ce.filter(_present("event_id") & _present("session_id")) \
        .withColumn("processed_at", instant(as_of))


def clean_registrations(reg: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Drop registrations without a user id or email; stamp ``processed_at``."""
    return reg.filter(_present("user_id") & _present("email")) \
        .withColumn("processed_at", instant(as_of))


def flag_bots(ce: DataFrame) -> DataFrame:
    """Add ``is_bot``; bots stay in the data."""
    return ce.withColumn("is_bot", C.is_bot(F.col("user_agent")))


def bucket_session_length(ce: DataFrame) -> DataFrame:
    """Add ``session_length_category`` from ``session_duration``."""
    return ce.withColumn("session_length_category",
                         C.session_length_category(F.col("session_duration")))


def classify_email(reg: DataFrame) -> DataFrame:
    """Add ``email_domain`` and ``is_corporate_email``."""
    return (reg.withColumn("email_domain", C.email_domain(F.col("email")))
            .withColumn("is_corporate_email", C.is_corporate_email(F.col("email"))))


def tier_conversions(conv: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add the amount tier, the review flag and ``processed_at``."""
    return (conv.withColumn("conversion_category", C.conversion_category(F.col("amount_usd")))
            .withColumn("requires_review", C.requires_review(F.col("amount_usd")))
            .withColumn("processed_at", instant(as_of)))


def classify_user_agent(ce: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``device_class`` and ``browser_class`` derived from the agent text."""
    return (ce.withColumn("device_class", C.device_class(F.col("user_agent"), compat))
            .withColumn("browser_class", C.browser_class(F.col("user_agent"))))


def assign_variant(reg: DataFrame, experiment_id: str = "presale_cta") -> DataFrame:
    """One stable A/B variant per user for ``experiment_id``."""
    exp = F.lit(experiment_id)
    return reg.select("user_id", exp.alias("experiment_id"),
                      C.ab_variant(F.col("user_id"), exp).alias("variant"))


def enrich_clickstream(ce: DataFrame, as_of=DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Clean, flag bots and class session length, as the stream job does.

    A null duration counts as 0 and the row is kept; with ``compat`` rows with
    an explicit null ``session_duration`` or ``user_agent`` are dropped.
    """
    if compat:
        ce = ce.filter(F.col("session_duration").isNotNull() & F.col("user_agent").isNotNull())
    return bucket_session_length(flag_bots(clean_clickstream(ce, as_of)))


def enrich_registrations(reg: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean and classify the email domain, as the stream job does."""
    return classify_email(clean_registrations(reg, as_of))


def enrich_conversions(conv: DataFrame, as_of=DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
    """Tier every conversion, as the stream job does; no row is dropped (with
    ``compat``, rows with a null amount are)."""
    if compat:
        conv = conv.filter(F.col("amount_usd").isNotNull())
    return tier_conversions(conv, as_of)


_AS_OF_SQL = "TIMESTAMPTZ '2026-03-30 18:00:00+00'"

CLEAN_CLICKSTREAM_SQL = f"""
SELECT kafka_partition, kafka_offset, event_id, session_id, {_AS_OF_SQL} AS processed_at
FROM clickstream_events
WHERE event_id IS NOT NULL AND event_id <> '' AND session_id IS NOT NULL AND session_id <> ''
"""

CLEAN_REGISTRATIONS_SQL = f"""
SELECT kafka_partition, kafka_offset, user_id, email, {_AS_OF_SQL} AS processed_at
FROM user_registrations
WHERE user_id IS NOT NULL AND user_id <> '' AND email IS NOT NULL AND email <> ''
"""

FLAG_BOT_TRAFFIC_SQL = """
SELECT kafka_partition, kafka_offset, event_id, user_agent,
       coalesce(regexp_matches(lower(user_agent), 'bot|spider|crawler|scraper'), false) AS is_bot
FROM clickstream_events
"""

BUCKET_SESSION_LENGTH_SQL = """
SELECT kafka_partition, kafka_offset, event_id, session_duration,
       CASE WHEN coalesce(session_duration, 0) < 30 THEN 'quick_visit'
            WHEN session_duration < 300 THEN 'short_session'
            WHEN session_duration < 1800 THEN 'medium_session'
            ELSE 'long_session' END AS session_length_category
FROM clickstream_events
"""

CLASSIFY_EMAIL_DOMAIN_SQL = """
WITH d AS (
  SELECT kafka_partition, kafka_offset, user_id, email,
         CASE WHEN email IS NULL THEN NULL
              WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '@([^@]*)$', 1)
              ELSE '' END AS email_domain
  FROM user_registrations)
SELECT *, CASE WHEN email IS NULL THEN NULL
               ELSE lower(email_domain) NOT IN ('gmail.com', 'yahoo.com', 'hotmail.com',
                                                'outlook.com') END AS is_corporate_email
FROM d
"""

TIER_CONVERSIONS_SQL = f"""
SELECT kafka_partition, kafka_offset, conversion_id, amount_usd,
       CASE WHEN coalesce(amount_usd, 0) < 100 THEN 'micro'
            WHEN amount_usd < 1000 THEN 'small'
            WHEN amount_usd < 10000 THEN 'medium' ELSE 'large' END AS conversion_category,
       coalesce(amount_usd, 0) > 10000 AS requires_review,
       {_AS_OF_SQL} AS processed_at
FROM conversion_events
"""

CLASSIFY_USER_AGENT_SQL = """
SELECT kafka_partition, kafka_offset, event_id, user_agent,
       CASE WHEN contains(coalesce(user_agent, ''), 'iPad') THEN 'tablet'
            WHEN contains(coalesce(user_agent, ''), 'Mobile')
              OR contains(coalesce(user_agent, ''), 'iPhone') THEN 'mobile'
            ELSE 'desktop' END AS device_class,
       CASE WHEN contains(coalesce(user_agent, ''), 'Chrome') THEN 'Chrome'
            WHEN contains(coalesce(user_agent, ''), 'Firefox') THEN 'Firefox'
            ELSE 'Safari' END AS browser_class
FROM clickstream_events
"""

ENRICH_CLICKSTREAM_SQL = f"""
SELECT kafka_partition, kafka_offset, event_id, session_id,
       coalesce(regexp_matches(lower(user_agent), 'bot|spider|crawler|scraper'), false) AS is_bot,
       CASE WHEN coalesce(session_duration, 0) < 30 THEN 'quick_visit'
            WHEN session_duration < 300 THEN 'short_session'
            WHEN session_duration < 1800 THEN 'medium_session'
            ELSE 'long_session' END AS session_length_category,
       {_AS_OF_SQL} AS processed_at
FROM clickstream_events
WHERE event_id IS NOT NULL AND event_id <> '' AND session_id IS NOT NULL AND session_id <> ''
"""

ENRICH_REGISTRATIONS_SQL = f"""
WITH d AS (
  SELECT kafka_partition, kafka_offset, user_id, email,
         CASE WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '@([^@]*)$', 1)
              ELSE '' END AS email_domain
  FROM user_registrations
  WHERE user_id IS NOT NULL AND user_id <> '' AND email IS NOT NULL AND email <> '')
SELECT *, lower(email_domain) NOT IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com')
          AS is_corporate_email,
       {_AS_OF_SQL} AS processed_at
FROM d
"""

ENRICH_CONVERSIONS_SQL = f"""
SELECT kafka_partition, kafka_offset, conversion_id,
       CASE WHEN coalesce(amount_usd, 0) < 100 THEN 'micro'
            WHEN amount_usd < 1000 THEN 'small'
            WHEN amount_usd < 10000 THEN 'medium' ELSE 'large' END AS conversion_category,
       coalesce(amount_usd, 0) > 10000 AS requires_review,
       {_AS_OF_SQL} AS processed_at
FROM conversion_events
"""

# The parity of a hexadecimal number is the parity of its last digit.
ASSIGN_AB_VARIANT_SQL = """
WITH {reg}
SELECT user_id, 'presale_cta' AS experiment_id,
       CASE WHEN substr(md5(user_id || ':presale_cta'), 8, 1) IN ('0', '2', '4', '6', '8', 'a',
                                                                 'c', 'e')
            THEN 'A' ELSE 'B' END AS variant
FROM reg
""".format(reg=STORED_REGISTRATIONS_CTE)
