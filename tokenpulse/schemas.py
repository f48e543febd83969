"""Field lists, types and symbol sets of the three event kinds and the site catalogue.

Column names follow the landed tables. The symbol sets are the accepted values
of the message schemas; they are data, checked by the validation rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the three event streams.
TOPIC_CLICKSTREAM = "clickstream-events"
TOPIC_REGISTRATIONS = "user-registrations"
TOPIC_CONVERSIONS = "conversions"

# Topics the enriched events and window records are published to.
TOPIC_PROCESSED = {
    "clickstream": "processed-clickstream",
    "registrations": "processed-registrations",
    "conversions": "processed-conversions",
}
TOPIC_METRICS = {5: "metrics-5min", 15: "metrics-15min", 60: "metrics-hourly"}
TOPIC_ANOMALIES = "anomalies"

# Arrival order of a landed row: landing time, then topic position.
ARRIVAL = ["created_at", "kafka_partition", "kafka_offset"]

CLICKSTREAM_TYPES = [
    ("event_id", T.StringType()),
    ("session_id", T.StringType()),
    ("user_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("event_type", T.StringType()),
    ("page_type", T.StringType()),
    ("page_url", T.StringType()),
    ("referrer", T.StringType()),
    ("user_agent", T.StringType()),
    ("ip_address", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("device_type", T.StringType()),
    ("browser", T.StringType()),
    ("session_duration", T.IntegerType()),
    ("page_load_time", T.DoubleType()),
    ("ico_website_id", T.IntegerType()),
    ("ico_website_name", T.StringType()),
    ("button_clicked", T.StringType()),
    ("form_filled", T.StringType()),
    ("scroll_depth", T.DoubleType()),
    ("bounce", T.BooleanType()),
]

REGISTRATION_TYPES = [
    ("registration_id", T.StringType()),
    ("user_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("email", T.StringType()),
    ("wallet_address", T.StringType()),
    ("social_handles", T.MapType(T.StringType(), T.StringType())),
    ("consent_marketing", T.BooleanType()),
    ("consent_data", T.BooleanType()),
    ("country", T.StringType()),
    ("ip_address", T.StringType()),
    ("ico_website_id", T.IntegerType()),
    ("referral_source", T.StringType()),
    ("kyc_completed", T.BooleanType()),
    ("verification_tier", T.StringType()),
]

CONVERSION_TYPES = [
    ("conversion_id", T.StringType()),
    ("user_id", T.StringType()),
    ("session_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("conversion_type", T.StringType()),
    ("ico_website_id", T.IntegerType()),
    ("amount_usd", T.DecimalType(15, 2)),
    ("token_amount", T.DecimalType(20, 6)),
    ("payment_method", T.StringType()),
    ("funnel_stage", T.StringType()),
    ("time_to_convert", T.IntegerType()),
    ("previous_visits", T.IntegerType()),
]

CLICKSTREAM_FIELDS = [name for name, _ in CLICKSTREAM_TYPES]
REGISTRATION_FIELDS = [name for name, _ in REGISTRATION_TYPES]
CONVERSION_FIELDS = [name for name, _ in CONVERSION_TYPES]

# Event kind -> (stored fields with types, key column, topic).
KINDS = {
    "clickstream": (CLICKSTREAM_TYPES, "event_id", TOPIC_CLICKSTREAM),
    "registrations": (REGISTRATION_TYPES, "user_id", TOPIC_REGISTRATIONS),
    "conversions": (CONVERSION_TYPES, "conversion_id", TOPIC_CONVERSIONS),
}

SITE_FIELDS = ["id", "name", "domain", "token_symbol", "category", "target_raise",
               "launch_date", "created_at"]

# Accepted symbols of the message schemas.
EVENT_TYPES = ["page_view", "click", "scroll", "form_interaction", "download", "video_play"]
PAGE_TYPES = ["homepage", "whitepaper", "team", "roadmap", "tokenomics", "presale", "register",
              "kyc", "dashboard", "faq", "contact", "blog", "news", "community"]
DEVICE_TYPES = ["desktop", "mobile", "tablet"]
CONVERSION_KINDS = ["presale_participate", "wallet_connect", "newsletter_signup",
                    "whitepaper_download", "kyc_complete", "referral_signup", "social_follow",
                    "community_join"]
PAYMENT_METHODS = ["ETH", "BTC", "USDT", "USDC", "BNB", "MATIC", "credit_card", "bank_transfer"]
VERIFICATION_TIERS = ["basic", "advanced", "premium", "institutional"]

PRESALE = "presale_participate"

# Rollup table columns (5-minute, 15-minute, hourly and daily grains).
ROLLUP_MEASURES = [
    ("total_events", T.LongType()),
    ("unique_sessions", T.LongType()),
    ("unique_users", T.LongType()),
    ("page_views", T.LongType()),
    ("registrations", T.LongType()),
    ("conversions", T.LongType()),
    ("total_revenue_usd", T.DecimalType(15, 2)),
    ("avg_session_duration", T.DoubleType()),
    ("avg_page_load_time", T.DoubleType()),
    ("bounce_rate", T.DoubleType()),
    ("conversion_rate", T.DoubleType()),
]
METRICS_TABLE_COLUMNS = (["window_start", "window_end", "ico_website_id", "country", "device_type"]
                         + [name for name, _ in ROLLUP_MEASURES] + ["created_at"])
