"""Windowed metric jobs over the stored clickstream, with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenpulse import schemas as S
from tokenpulse.jobs import outputs
from tokenpulse.jobs.inputs import stored_clickstream
from tokenpulse.operators import windows
from tokenpulse.sinks import storage

# Columns the window metrics read from the stored clickstream.
CE_WINDOW = ["event_id", "session_id", "user_id", "timestamp", "event_type", "ico_website_id",
             "country", "device_type", "page_load_time"]


def events_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Append the minutes not yet stored to the realtime metrics table."""
    series = windows.events_per_minute(stored_clickstream(spark, base, ["timestamp", "ico_website_id"]))
    return storage.append_new(series, outputs.stored_table(spark, "realtime_metrics"),
                              ["timestamp", "metric_name", "ico_website_id"])


def site_window_metrics(spark: SparkSession, base: str) -> DataFrame:
    return windows.site_window_metrics(stored_clickstream(spark, base, CE_WINDOW))


def window_bounce_rate(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_bounce_rate(stored_clickstream(spark, base, CE_WINDOW))


def window_distributions(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_distributions(stored_clickstream(spark, base, CE_WINDOW))


def window_top_countries(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_top_countries(stored_clickstream(spark, base, CE_WINDOW))


def site_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute records per site, published to the metrics topic of their size."""
    rows = windows.site_window_summary(stored_clickstream(spark, base, CE_WINDOW))
    return outputs.published(rows, S.TOPIC_METRICS[5])


def segment_metrics_5min(spark: SparkSession, base: str) -> DataFrame:
    return windows.segment_metrics_5min(stored_clickstream(spark, base, CE_WINDOW))


def arrival_window_gap(spark: SparkSession, base: str) -> DataFrame:
    return windows.arrival_window_gap(stored_clickstream(spark, base, ["timestamp", "created_at", "ico_website_id"]))
