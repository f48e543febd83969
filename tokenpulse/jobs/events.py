"""Per-event jobs over the landed tables: deduplication, cleaning, enrichment,
classification and validation. Each takes ``(spark, base)`` and returns the
job's output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenpulse import schemas as S
from tokenpulse.jobs import outputs
from tokenpulse.jobs.inputs import stored_registrations
from tokenpulse.operators import dedupe, enrich, validate
from tokenpulse.sinks import storage
from tokenpulse.sources import tables

POS = ["kafka_partition", "kafka_offset"]
# Campaign reports need two columns beside the stored fields.
REGISTRATION_COLUMNS = S.REGISTRATION_FIELDS + ["created_at", "utm_source", "utm_campaign"]


def dedupe_clickstream(spark: SparkSession, base: str) -> DataFrame:
    """Append the events not yet stored to the stored clickstream, which is partitioned by date."""
    rows = storage.with_event_partitions(dedupe.dedupe_clickstream(tables.clickstream(spark, base))).drop("event_month")
    return storage.append_new(rows, outputs.stored_table(spark, "clickstream_events"), ["lower(event_id)"], "event_date") \
        .drop("event_date")


def dedupe_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Append the users not yet stored; sign-ups that reuse a registration id are quarantined."""
    kept, conflicts = dedupe.split_registrations(tables.registrations(spark, base), REGISTRATION_COLUMNS)
    outputs.quarantine(conflicts, "user_registrations")
    return storage.append_new(kept, outputs.stored_table(spark, "user_registrations"), ["user_id"]) \
        .select(*S.REGISTRATION_FIELDS, "created_at")


def dedupe_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Append the conversions not yet stored to the stored conversions."""
    return storage.append_new(dedupe.dedupe_conversions(tables.conversions(spark, base)),
                              outputs.stored_table(spark, "conversion_events"), ["lower(conversion_id)"])


def clean_clickstream(spark: SparkSession, base: str) -> DataFrame:
    return enrich.clean_clickstream(tables.clickstream(spark, base)) \
        .select(*POS, "event_id", "session_id", "processed_at")


def clean_registrations(spark: SparkSession, base: str) -> DataFrame:
    return enrich.clean_registrations(tables.registrations(spark, base)) \
        .select(*POS, "user_id", "email", "processed_at")


def flag_bot_traffic(spark: SparkSession, base: str) -> DataFrame:
    return enrich.flag_bots(tables.clickstream(spark, base)) \
        .select(*POS, "event_id", "user_agent", "is_bot")


def bucket_session_length(spark: SparkSession, base: str) -> DataFrame:
    return enrich.bucket_session_length(tables.clickstream(spark, base)) \
        .select(*POS, "event_id", "session_duration", "session_length_category")


def classify_email_domain(spark: SparkSession, base: str) -> DataFrame:
    return enrich.classify_email(tables.registrations(spark, base)) \
        .select(*POS, "user_id", "email", "email_domain", "is_corporate_email")


def tier_conversions(spark: SparkSession, base: str) -> DataFrame:
    return enrich.tier_conversions(tables.conversions(spark, base)) \
        .select(*POS, "conversion_id", "amount_usd", "conversion_category", "requires_review",
                "processed_at")


def classify_user_agent(spark: SparkSession, base: str) -> DataFrame:
    return enrich.classify_user_agent(tables.clickstream(spark, base)) \
        .select(*POS, "event_id", "user_agent", "device_class", "browser_class")


def assign_ab_variant(spark: SparkSession, base: str) -> DataFrame:
    return enrich.assign_variant(stored_registrations(spark, base, ["user_id"]))


def enrich_clickstream(spark: SparkSession, base: str) -> DataFrame:
    rows = enrich.enrich_clickstream(tables.clickstream(spark, base))
    return outputs.published(rows, S.TOPIC_PROCESSED["clickstream"]) \
        .select(*POS, "event_id", "session_id", "is_bot", "session_length_category",
                "processed_at")


def enrich_registrations(spark: SparkSession, base: str) -> DataFrame:
    rows = enrich.enrich_registrations(tables.registrations(spark, base))
    return outputs.published(rows, S.TOPIC_PROCESSED["registrations"]) \
        .select(*POS, "user_id", "email", "email_domain", "is_corporate_email", "processed_at")


def enrich_conversions(spark: SparkSession, base: str) -> DataFrame:
    rows = enrich.enrich_conversions(tables.conversions(spark, base))
    return outputs.published(rows, S.TOPIC_PROCESSED["conversions"]) \
        .select(*POS, "conversion_id", "conversion_category", "requires_review", "processed_at")


def _validate(landed: DataFrame, kind: str, table: str, key: str) -> DataFrame:
    """Check every message; the rejected rows go to quarantine with the rules they break."""
    outputs.quarantine(validate.validate_events(landed, kind)[1], table)
    return validate.validation_report(landed, kind, key)


def validate_clickstream(spark: SparkSession, base: str) -> DataFrame:
    return _validate(tables.clickstream(spark, base), "clickstream", "clickstream_events", "event_id")


def validate_registrations(spark: SparkSession, base: str) -> DataFrame:
    return _validate(tables.registrations(spark, base), "registrations", "user_registrations",
                     "registration_id")


def validate_conversions(spark: SparkSession, base: str) -> DataFrame:
    return _validate(tables.conversions(spark, base), "conversions", "conversion_events",
                     "conversion_id")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return validate.quality_report({
        "clickstream_events": (tables.clickstream(spark, base), "clickstream"),
        "user_registrations": (tables.registrations(spark, base), "registrations"),
        "conversion_events": (tables.conversions(spark, base), "conversions"),
    })


KINDS = S.KINDS
