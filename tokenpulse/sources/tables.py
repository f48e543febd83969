"""Readers for the landed tables.

Each landed table is one Parquet dataset below a warehouse folder. Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into
the scan of whatever query is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["websites", "clickstream_events", "user_registrations", "conversion_events",
          "topic_messages", "metrics_5min"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` stored below ``base``."""
    return spark.read.parquet(table_path(base, name))


def websites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "websites")


def clickstream(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "clickstream_events")


def registrations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_registrations")


def conversions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "conversion_events")


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_messages")


def metrics_5min(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metrics_5min")


def register_views(spark: SparkSession, base: str, names=None) -> None:
    """Register the landed tables as temporary views under their names, for SQL."""
    for name in names or TABLES:
        read_table(spark, base, name).createOrReplaceTempView(name)
