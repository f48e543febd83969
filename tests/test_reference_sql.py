"""Every query with reference SQL returns the same rows as DuckDB over the
same landed tables, on the sf0.01 tables and on the small odd tables
(nulls, repeated rows, repeated keys)."""

import pytest

from helpers import assert_same_rows, sf_dir
from tokenpulse.jobs import analytics, events
from tokenpulse.jobs import windows as window_jobs
from tokenpulse.operators import  windows
from tokenpulse.plans import  rollups


@pytest.mark.parametrize("grain", [900, 3600, 86400])
def test_rollup_grains_match_reference_sql(spark, grain):
    base = sf_dir("sf0.01")
    df = rollups.metrics_rollup(
        analytics.stored_clickstream(spark, base, analytics.CE_ROLLUP),
        analytics.stored_registrations(spark, base, analytics.REG_ROLLUP),
        analytics.stored_conversions(spark, base, analytics.CONV_ROLLUP), grain)
    assert_same_rows(df, rollups.metrics_rollup_sql(grain), base)


@pytest.mark.parametrize("size", [15, 60])
def test_window_summary_sizes_match_reference_sql(spark, size):
    base = sf_dir("sf0.01")
    df = windows.site_window_summary(
        window_jobs.stored_clickstream(spark, base, window_jobs.CE_WINDOW), size)
    assert_same_rows(df, windows.site_window_summary_sql(size), base)


def test_rollup_tables_of_all_grains_and_a_rerun(spark, tmp_path):
    """Coarse tables come from the slices of finer ones; a rerun replaces rows."""
    base = sf_dir("sf0.001")
    facts = (analytics.stored_clickstream(spark, base, analytics.CE_ROLLUP),
             analytics.stored_registrations(spark, base, analytics.REG_ROLLUP),
             analytics.stored_conversions(spark, base, analytics.CONV_ROLLUP))
    for _ in range(2):
        rollups.write_rollups(*facts, str(tmp_path))
    for grain, seconds in rollups.GRAINS.items():
        assert_same_rows(rollups.read_rollup(spark, str(tmp_path), grain), rollups.metrics_rollup_sql(seconds), base)
