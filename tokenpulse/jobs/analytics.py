"""Alert, sessionization, rollup and profile jobs with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenpulse import schemas as S
from tokenpulse.jobs import outputs
from tokenpulse.jobs.inputs import stored_clickstream, stored_conversions, stored_registrations
from tokenpulse.operators import alerts, fraud, spikes, visits
from tokenpulse.plans import business, rollups, site_figures
from tokenpulse.session import work_dir

CE_ROLLUP = ["event_id", "session_id", "user_id", "timestamp", "event_type", "ico_website_id",
             "country", "device_type", "page_load_time", "session_duration"]
REG_ROLLUP = ["user_id", "timestamp", "ico_website_id", "country"]
CONV_ROLLUP = ["user_id", "timestamp", "conversion_type", "amount_usd", "ico_website_id"]
REG_PROFILE = ["user_id", "email", "wallet_address", "country", "timestamp", "consent_marketing",
               "kyc_completed"]


def traffic_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Spike alerts, published to the anomalies topic."""
    alerts_found = spikes.traffic_spikes(
        stored_clickstream(spark, base, ["event_id", "timestamp", "ico_website_id"]))
    return outputs.published(alerts_found, S.TOPIC_ANOMALIES)


def sessionize_visits(spark: SparkSession, base: str) -> DataFrame:
    return visits.sessionize_visits(
        stored_clickstream(spark, base, ["session_id", "timestamp", "event_type"]))


def sigma_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return alerts.sigma_anomalies(stored_clickstream(spark, base, ["timestamp", "ico_website_id"]))


def revenue_drop_alert(spark: SparkSession, base: str) -> DataFrame:
    return alerts.revenue_drop_alert(stored_conversions(spark, base, CONV_ROLLUP))


def traffic_drop_alert(spark: SparkSession, base: str) -> DataFrame:
    return alerts.traffic_drop_alert(stored_clickstream(spark, base, ["timestamp", "ico_website_id"]))


def conversion_rate_shift_alert(spark: SparkSession, base: str) -> DataFrame:
    return alerts.conversion_rate_shift_alert(
        stored_clickstream(spark, base, ["timestamp", "ico_website_id", "user_id"]),
        stored_registrations(spark, base, REG_ROLLUP), stored_conversions(spark, base, CONV_ROLLUP))


def geographic_shift_alert(spark: SparkSession, base: str) -> DataFrame:
    return alerts.geographic_shift_alert(
        stored_clickstream(spark, base, ["timestamp", "ico_website_id", "country", "session_id"]))


def metrics_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Write the rollup tables of all grains; returns the five-minute one."""
    warehouse = work_dir(spark, "rollups")
    rollups.write_rollups(stored_clickstream(spark, base, CE_ROLLUP), stored_registrations(spark, base, REG_ROLLUP),
                          stored_conversions(spark, base, CONV_ROLLUP), warehouse)
    return rollups.read_rollup(spark, warehouse)


def hourly_trend(spark: SparkSession, base: str) -> DataFrame:
    return rollups.hourly_trend(stored_clickstream(spark, base, CE_ROLLUP))


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return rollups.user_profiles(stored_registrations(spark, base, REG_PROFILE),
                                 stored_clickstream(spark, base, CE_ROLLUP),
                                 stored_conversions(spark, base, CONV_ROLLUP))


def fraud_pattern_detection(spark: SparkSession, base: str) -> DataFrame:
    return fraud.fraud_pattern_detection(
        stored_clickstream(spark, base, ["user_id", "session_id", "user_agent", "ip_address",
                                         "ico_website_id"]),
        stored_registrations(spark, base, ["user_id", "wallet_address"]),
        stored_conversions(spark, base, ["user_id", "conversion_type", "amount_usd",
                                         "time_to_convert", "payment_method"]))


def revenue_metrics_view(spark: SparkSession, base: str) -> DataFrame:
    business.revenue_metrics(stored_conversions(spark, base, CONV_ROLLUP))
    return spark.sql("SELECT * FROM revenue_metrics")


def ab_test_results(spark: SparkSession, base: str) -> DataFrame:
    return site_figures.ab_test_results(stored_registrations(spark, base, ["user_id"]),
                                        stored_conversions(spark, base, ["user_id", "conversion_type", "amount_usd"]))


def site_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Store the daily table; a rerun replaces the days that it covers."""
    rows = site_figures.site_daily_kpis(
        stored_clickstream(spark, base, ["session_id", "timestamp", "event_type", "ico_website_id"]),
        stored_registrations(spark, base, ["user_id", "timestamp", "ico_website_id"]),
        stored_conversions(spark, base, ["user_id", "timestamp", "conversion_type", "amount_usd"]))
    table = outputs.stored_table(spark, "site_daily_kpis")
    rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table)
    return spark.read.schema(rows.schema).parquet(table).select(*rows.columns)
