"""Training rows for classifiers: a bounded, repeatable choice by hashed id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % folds


def training_rows(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows, chosen by hashed id; all of them if there are no more."""
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(17), F.col(id_col)), F.lit(1_000_000)) < int(1_000_000 * limit / total))
