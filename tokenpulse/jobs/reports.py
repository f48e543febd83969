"""Batch report jobs: each takes ``(spark, base)``, where ``base`` is the
warehouse folder holding the landed tables, and returns a lazy DataFrame
with the report's default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tokenpulse.functions.time import DEFAULT_AS_OF, to_instant, utc_midnight
from tokenpulse.jobs import outputs
from tokenpulse.jobs.inputs import sites, stored_clickstream, stored_conversions, stored_registrations
from tokenpulse.plans import business, funnels, health, realtime
from tokenpulse.sources import tables

# Columns each family of reports reads from the stored tables.
CE_TRAFFIC = ["session_id", "user_id", "timestamp", "event_type", "page_type", "ico_website_id",
              "ico_website_name", "country", "device_type", "page_load_time"]
CE_LANDING = ["event_id", "timestamp", "event_type", "ico_website_id", "country", "created_at"]
REG_SITE = ["user_id", "ico_website_id"]
REG_TIME = ["user_id", "timestamp", "created_at"]
CONV_VALUE = ["user_id", "conversion_type", "amount_usd"]
CONV_TIME = ["user_id", "conversion_type", "amount_usd", "timestamp", "created_at"]


def _last(**span) -> dt.datetime:
    """The start of a span that ends at the report time."""
    return to_instant(DEFAULT_AS_OF) - dt.timedelta(**span)


def current_active_sessions(spark: SparkSession, base: str) -> DataFrame:
    return funnels.current_active_sessions(stored_clickstream(spark, base, CE_TRAFFIC, _last(minutes=30)))


def top_pages_today(spark: SparkSession, base: str) -> DataFrame:
    return funnels.top_pages_today(stored_clickstream(spark, base, CE_TRAFFIC, utc_midnight(DEFAULT_AS_OF)))


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnels.conversion_funnel(sites(spark, base), stored_clickstream(spark, base, CE_TRAFFIC, utc_midnight(DEFAULT_AS_OF, days_back=7)),
                                     stored_registrations(spark, base, REG_SITE),
                                     stored_conversions(spark, base, CONV_VALUE))


def funnel_top_sites(spark: SparkSession, base: str) -> DataFrame:
    return funnels.funnel_top_sites(conversion_funnel(spark, base))


def traffic_funnel(spark: SparkSession, base: str) -> DataFrame:
    rows = funnels.traffic_funnel(stored_clickstream(spark, base, CE_TRAFFIC, utc_midnight(DEFAULT_AS_OF, days_back=7)),
                                  stored_registrations(spark, base, REG_SITE),
                                  stored_conversions(spark, base, CONV_VALUE))
    return outputs.snapshot(rows, "traffic_funnel")


def session_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnels.session_funnel(stored_clickstream(spark, base, CE_TRAFFIC, _last(days=7)),
                                  stored_registrations(spark, base, REG_SITE),
                                  stored_conversions(spark, base, CONV_VALUE))


def top_projects(spark: SparkSession, base: str) -> DataFrame:
    return funnels.top_projects(sites(spark, base), stored_clickstream(spark, base, CE_TRAFFIC, _last(days=7)),
                                stored_registrations(spark, base, REG_SITE),
                                stored_conversions(spark, base, CONV_VALUE))


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    rows = funnels.session_activity(stored_clickstream(spark, base, CE_TRAFFIC, _last(minutes=30)))
    return outputs.snapshot(rows, "session_activity")


def active_users(spark: SparkSession, base: str) -> DataFrame:
    return funnels.active_users(stored_clickstream(spark, base, CE_TRAFFIC, _last(minutes=30)))


def active_users_panel(spark: SparkSession, base: str) -> DataFrame:
    return realtime.active_users_panel(stored_clickstream(spark, base, CE_TRAFFIC, _last(minutes=30)))


def events_per_second(spark: SparkSession, base: str) -> DataFrame:
    return realtime.events_per_second(stored_clickstream(spark, base, ["timestamp"], _last(minutes=5)))


def avg_load_time_ms(spark: SparkSession, base: str) -> DataFrame:
    return realtime.avg_load_time_ms(stored_clickstream(spark, base, ["timestamp", "page_load_time"], _last(minutes=5)))


def bounce_rate_1h(spark: SparkSession, base: str) -> DataFrame:
    return realtime.bounce_rate_1h(
        stored_clickstream(spark, base, ["timestamp", "event_type", "session_id"], _last(hours=1)))


def events_by_site_5min(spark: SparkSession, base: str) -> DataFrame:
    return realtime.events_by_site_5min(tables.metrics_5min(spark, base))


def top_sites_24h(spark: SparkSession, base: str) -> DataFrame:
    return realtime.top_sites_24h(sites(spark, base), stored_clickstream(spark, base, CE_TRAFFIC, _last(hours=24)))


def traffic_by_country(spark: SparkSession, base: str) -> DataFrame:
    return realtime.traffic_by_country(stored_clickstream(spark, base, ["timestamp", "country"], _last(hours=24)))


def traffic_by_device(spark: SparkSession, base: str) -> DataFrame:
    return realtime.traffic_by_device(stored_clickstream(spark, base, ["timestamp", "device_type"], _last(hours=24)))


def daily_registrations(spark: SparkSession, base: str) -> DataFrame:
    return business.daily_registrations(stored_registrations(spark, base, REG_TIME))


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return business.daily_revenue(stored_conversions(spark, base, CONV_TIME, _last(days=30)))


def total_users(spark: SparkSession, base: str) -> DataFrame:
    return business.total_users(stored_registrations(spark, base, ["user_id"]))


def total_revenue(spark: SparkSession, base: str) -> DataFrame:
    return business.total_revenue(stored_conversions(spark, base, CONV_VALUE))


def avg_revenue_per_user(spark: SparkSession, base: str) -> DataFrame:
    return business.avg_revenue_per_user(stored_conversions(spark, base, CONV_VALUE))


def user_conversion_rate(spark: SparkSession, base: str) -> DataFrame:
    return business.user_conversion_rate(stored_registrations(spark, base, ["user_id"]),
                                         stored_conversions(spark, base, CONV_VALUE))


def site_revenue_ranking(spark: SparkSession, base: str) -> DataFrame:
    return business.site_revenue_ranking(sites(spark, base),
                                         stored_registrations(spark, base, REG_SITE),
                                         stored_conversions(spark, base, CONV_VALUE))


def revenue_by_size(spark: SparkSession, base: str) -> DataFrame:
    return business.revenue_by_size(stored_conversions(spark, base, CONV_TIME, _last(days=7)))


def _stored_tables(spark: SparkSession, base: str, columns: list[str]) -> dict[str, DataFrame]:
    return {
        "clickstream_events": stored_clickstream(spark, base, columns),
        "user_registrations": stored_registrations(spark, base, ["user_id"] + columns),
        "conversion_events": stored_conversions(spark, base, columns),
    }


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return health.table_counts(_stored_tables(spark, base, ["created_at"]))


def freshness_check(spark: SparkSession, base: str) -> DataFrame:
    return health.freshness_check(_stored_tables(spark, base, ["created_at"]))


def ingest_rate(spark: SparkSession, base: str) -> DataFrame:
    return health.ingest_rate(stored_clickstream(spark, base, ["created_at"], _last(minutes=10), "created_at"))


def recent_events(spark: SparkSession, base: str) -> DataFrame:
    return health.recent_events(stored_clickstream(spark, base, CE_LANDING), sites(spark, base))


REG_CAMPAIGN = ["user_id", "utm_source", "utm_campaign", "kyc_completed"]
REG_REFERRAL = ["user_id", "referral_source", "kyc_completed"]


def campaign_performance(spark: SparkSession, base: str) -> DataFrame:
    return business.campaign_performance(stored_registrations(spark, base, REG_CAMPAIGN),
                                         stored_conversions(spark, base, CONV_VALUE))


def referral_funnel(spark: SparkSession, base: str) -> DataFrame:
    return business.referral_funnel(stored_registrations(spark, base, REG_REFERRAL),
                                    stored_conversions(spark, base, CONV_VALUE))


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    return health.quarantine_report(tables.topic_messages(spark, base))
