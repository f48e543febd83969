"""Inputs of the batch jobs: the stored (deduplicated) event tables.

With ``spark.tokenpulse.storedWarehouse`` set to the warehouse the ingest
streams maintain, reports read the stored tables there directly. Without it
they derive the stored rows from the landed tables below ``base`` (first
arrival per key), carrying only the columns a report needs so the scan reads
nothing more.

A report on a recent period passes ``since``: stored tables then skip older
dates, and landed rows of keys that were not seen since are never grouped. Rows
from before ``since`` may still come along; the report's own filter decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.functions.time import instant
from tokenpulse.operators import dedupe
from tokenpulse.sources import tables

STORED_WAREHOUSE_CONF = "spark.tokenpulse.storedWarehouse"


def _stored(spark: SparkSession, name: str, columns: list[str] | None, default: list[str],
            since: dt.datetime | None = None, time_col: str = "timestamp") -> DataFrame | None:
    root = spark.conf.get(STORED_WAREHOUSE_CONF, None)
    if not root:
        return None
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    if since is not None:
        table = table.filter(F.col(time_col) >= instant(since))
        if "event_date" in table.columns and time_col == "timestamp":
            table = table.filter(F.col("event_date") >= F.lit(since.date()))
    return table.select(*(columns or default))


def stored_clickstream(spark: SparkSession, base: str, columns: list[str] | None = None,
                       since: dt.datetime | None = None, time_col: str = "timestamp") -> DataFrame:
    kept = _stored(spark, "clickstream_events", columns, S.CLICKSTREAM_FIELDS + ["created_at"], since, time_col)
    if kept is not None:
        return kept
    landed = tables.clickstream(spark, base)
    if since is not None:
        landed = dedupe.rows_seen_since(landed, F.lower("event_id"), instant(since), time_col)
    return dedupe.dedupe_clickstream(landed, columns)


def stored_registrations(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    kept = _stored(spark, "user_registrations", columns, S.REGISTRATION_FIELDS + ["created_at"])
    return kept if kept is not None else dedupe.dedupe_registrations(
        tables.registrations(spark, base), columns)


def stored_conversions(spark: SparkSession, base: str, columns: list[str] | None = None,
                       since: dt.datetime | None = None) -> DataFrame:
    kept = _stored(spark, "conversion_events", columns, S.CONVERSION_FIELDS + ["created_at"], since)
    if kept is not None:
        return kept
    landed = tables.conversions(spark, base)
    if since is not None:
        landed = dedupe.rows_seen_since(landed, F.lower("conversion_id"), instant(since))
    return dedupe.dedupe_conversions(landed, columns)


def sites(spark: SparkSession, base: str) -> DataFrame:
    return tables.websites(spark, base)
