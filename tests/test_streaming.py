"""Streams equal their batch form: several micro-batches, a restart in the
middle, and late or repeated deliveries spread across batches.

Inputs are the sf0.01 landed tables split by the tests into files in
arrival order, one file per micro-batch.
"""

import datetime as dt
import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import sf_dir
from tokenpulse.jobs.inputs import stored_clickstream
from tokenpulse.operators import dedupe
from tokenpulse.sources import tables

TO_END = {"availableNow": True}


def split_table(name, order, parts, first_parts=None):
    """Copy a landed table into ``parts`` files in ``order``; return (base, folder).

    With ``first_parts`` only that many files are written now; the rest is
    returned as a callable that writes them later.
    """
    base = tempfile.mkdtemp(prefix="tokenpulse-split-")
    folder = os.path.join(base, f"{name}.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(sf_dir("sf0.01"), f"{name}.parquet"))
    table = table.sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]

    def write(idx):
        for i in idx:
            pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))

    n = first_parts if first_parts is not None else parts
    write(range(n))
    return base, (lambda: write(range(n, parts)))


def _value(v):
    if isinstance(v, dict):
        return sorted(v.items())
    if isinstance(v, list):
        return tuple(tuple(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(df, drop=()):
    """Sorted rows, floats rounded: sums may add up in another order."""
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_value(v) for v in r) for r in df.select(*cols).collect()), key=repr)


ARRIVAL = ["created_at", "kafka_partition", "kafka_offset"]


def test_dedupe_is_idempotent_over_its_own_output(spark):
    ce = tables.clickstream(spark, sf_dir("odd"))
    stored = dedupe.dedupe_clickstream(ce)
    again = dedupe.new_rows_only(dedupe.dedupe_clickstream(ce.unionByName(ce)), stored, "event_id")
    assert again.count() == 0


def test_reports_read_a_stored_warehouse_when_configured(spark):
    from tokenpulse.jobs import reports
    from tokenpulse.jobs.storage import materialize_stored_tables

    base = sf_dir("sf0.01")
    derived = rows(reports.conversion_funnel(spark, base))
    campaigns = rows(reports.campaign_performance(spark, base))
    warehouse = tempfile.mkdtemp(prefix="tokenpulse-stored-")
    materialize_stored_tables(spark, base, warehouse).collect()
    spark.conf.set("spark.tokenpulse.storedWarehouse", warehouse)
    try:
        stored = reports.conversion_funnel(spark, base)
        assert "Aggregate" in stored._jdf.queryExecution().executedPlan().toString()
        assert rows(stored) == derived
        assert rows(reports.campaign_performance(spark, base)) == campaigns
    finally:
        spark.conf.unset("spark.tokenpulse.storedWarehouse")
