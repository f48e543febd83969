"""Jobs about users: what brought them, whether they come back, who belongs together, and data that may be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenpulse.jobs import outputs
from tokenpulse.jobs.inputs import sites, stored_clickstream, stored_conversions, stored_registrations
from tokenpulse.operators import accounts
from tokenpulse.plans import journeys
from tokenpulse.session import checkpoint_root
from tokenpulse.sources import tables

# For tests and trial runs only; a deployment passes its own secret.
SAMPLE_KEY = b"0123456789abcdef0123456789abcdef"


def attribute_purchases(spark: SparkSession, base: str) -> DataFrame:
    return journeys.attribute_purchases(
        stored_clickstream(spark, base, ["event_id", "user_id", "timestamp", "referrer"]),
        stored_conversions(spark, base, ["conversion_id", "user_id", "timestamp", "conversion_type", "amount_usd"]), sites(spark, base))


def signup_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return journeys.signup_cohort_retention(stored_registrations(spark, base, ["user_id", "timestamp"]),
                                            stored_clickstream(spark, base, ["user_id", "timestamp"]))


def landing_delay(spark: SparkSession, base: str) -> DataFrame:
    columns = ["timestamp", "created_at"]
    return journeys.landing_delay({"clickstream_events": stored_clickstream(spark, base, columns),
                                   "user_registrations": stored_registrations(spark, base, columns),
                                   "conversion_events": stored_conversions(spark, base, columns)})


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    checkpoint_root(spark)
    return accounts.linked_accounts(tables.registrations(spark, base))


def encrypt_personal_data(spark: SparkSession, base: str, key: bytes = SAMPLE_KEY) -> DataFrame:
    """Store copies of registrations and clickstream for analysts; returns the registrations."""
    outputs.snapshot(accounts.encrypt_columns(stored_clickstream(spark, base), ["ip_address"], key), "clickstream_shared")
    return outputs.snapshot(accounts.encrypt_columns(stored_registrations(spark, base), ["email", "ip_address"], key), "registrations_shared")
