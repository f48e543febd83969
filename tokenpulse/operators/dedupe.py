"""First-arrival deduplication of landed events (insert-if-absent semantics).

A landed row can be a redelivery (same content, later position), a replay
(same position) or a different event reusing a known id. The stored table
keeps the earliest arrival per key, arrival meaning
``(created_at, kafka_partition, kafka_offset)``.

The winner per key is picked with a grouped ``min`` over
``(arrival, row)`` structs rather than a window ``row_number``: the aggregate
runs a partial (map-side) step, so a key replayed millions of times
collapses to one row per input partition before the shuffle instead of
landing whole in one task. Arrival positions are unique (a replay repeats
the whole row), so the minimum is the first arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenpulse import schemas as S
from tokenpulse.stored_sql import (STORED_CLICKSTREAM_CTE, STORED_CONVERSIONS_CTE,
                                   STORED_REGISTRATIONS_CTE)


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in S.ARRIVAL])


def _non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _orderable(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.MapType):
        return False
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    return True


def first_arrival(df: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """One row per ``key`` value: ``columns`` of its earliest-arriving row."""
    row = F.struct(*[F.col(c) for c in columns])
    if all(_orderable(df.schema[c].dataType) for c in columns):
        first = F.min(F.struct(_arrival().alias("_at"), row.alias("_row")))["_row"]
    else:
        # Maps cannot be ordered; pick the row by its arrival alone.
        first = F.min_by(row, _arrival())
    return df.groupBy(key.alias("_key")).agg(first.alias("_first")).select("_first.*")


def rows_seen_since(df: DataFrame, key: Column, since: Column, time_col: str = "timestamp") -> DataFrame:
    """All rows of the keys that have a row with ``time_col >= since``.

    A stored row can only lie in a period if one of its key's rows does. So a
    report on the period needs these keys alone, yet all of their rows, since an
    earlier arrival may lie outside. The time filter reaches the scan that finds
    the keys; all other rows are dropped before the grouping.
    """
    seen = df.filter(F.col(time_col) >= since).select(key.alias("_seen"))
    return df.join(seen, key == F.col("_seen"), "left_semi")


def dedupe_clickstream(ce: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored clickstream: one row per event id (case-insensitive), first arrival wins.

    ``columns`` narrows the carried columns for queries that need only a few;
    by default all 22 event fields and ``created_at`` are kept.
    """
    cols = columns or (S.CLICKSTREAM_FIELDS + ["created_at"])
    return first_arrival(ce.filter(_non_empty("event_id")), F.lower("event_id"), cols)


def dedupe_conversions(conv: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored conversions: one row per conversion id (case-insensitive), first arrival wins."""
    cols = columns or (S.CONVERSION_FIELDS + ["created_at"])
    return first_arrival(conv.filter(_non_empty("conversion_id")), F.lower("conversion_id"), cols)


def split_registrations(reg: DataFrame, columns: list[str] | None = None):
    """Stored registrations and the conflicting ones, as ``(kept, quarantined)``.

    The earliest row per ``user_id`` (exact text) is the user's registration.
    It is quarantined instead when the earliest-arriving row carrying its
    ``registration_id`` belongs to another user: an id may not be reused.
    """
    cols = columns or (S.REGISTRATION_FIELDS + ["created_at"])
    need = list(dict.fromkeys(cols + ["user_id", "registration_id"]))
    valid = reg.filter(_non_empty("user_id"))
    per_user = first_arrival(valid, F.col("user_id"), need)
    id_owner = (valid.filter(F.col("registration_id").isNotNull())
                .groupBy("registration_id")
                .agg(F.min_by("user_id", _arrival()).alias("_owner")))
    joined = per_user.join(id_owner, "registration_id", "left")
    conflict = F.col("_owner").isNotNull() & (F.col("_owner") != F.col("user_id"))
    kept = joined.filter(~conflict).select(*cols)
    quarantined = joined.filter(conflict).select(*cols, F.col("_owner").alias("registration_owner"))
    return kept, quarantined


def dedupe_registrations(reg: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored registrations: first sign-up per user, minus reused registration ids."""
    return split_registrations(reg, columns)[0]


def new_rows_only(batch: DataFrame, stored: DataFrame, key: str,
                  case_insensitive: bool = True) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``stored`` (the insert-if-absent step)."""
    norm = F.lower if case_insensitive else (lambda c: F.col(c))
    stored_keys = stored.select(norm(key).alias("_stored_key")).distinct()
    return (batch.join(stored_keys, norm(key) == F.col("_stored_key"), "left_anti"))


_CE_COLS = ", ".join(S.CLICKSTREAM_FIELDS + ["created_at"])
_REG_COLS = ", ".join(S.REGISTRATION_FIELDS + ["created_at"])
_CONV_COLS = ", ".join(S.CONVERSION_FIELDS + ["created_at"])

DEDUPE_CLICKSTREAM_SQL = f"WITH {STORED_CLICKSTREAM_CTE}\nSELECT {_CE_COLS} FROM ce"
DEDUPE_REGISTRATIONS_SQL = f"WITH {STORED_REGISTRATIONS_CTE}\nSELECT {_REG_COLS} FROM reg"
DEDUPE_CONVERSIONS_SQL = f"WITH {STORED_CONVERSIONS_CTE}\nSELECT {_CONV_COLS} FROM conv"
