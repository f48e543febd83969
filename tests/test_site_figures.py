"""Daily site figures, experiment results and arrival windows, on the test tables and on made-up rows."""

import math

import pytest

from helpers import assert_same_rows, sf_dir
from tokenpulse.jobs import analytics, windows as window_jobs
from tokenpulse.operators import windows
from tokenpulse.plans import site_figures


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(analytics.ab_test_results, site_figures.AB_TEST_RESULTS_SQL),
                                     (analytics.site_daily_kpis, site_figures.SITE_DAILY_KPIS_SQL),
                                     (window_jobs.arrival_window_gap, windows.ARRIVAL_WINDOW_GAP_SQL)], ids=["experiment", "daily", "arrival"])
def test_equal_reference_sql(spark, job, sql, base):
    assert assert_same_rows(job(spark, sf_dir(base)), sql, sf_dir(base)) > 0


def test_experiment_significance(spark):
    reg = spark.createDataFrame([(f"u{i}",) for i in range(400)], "user_id string")
    variant = {r.user_id: r.variant for r in site_figures.assign_variant(reg).collect()}
    in_b = [u for u, v in variant.items() if v == "B"]
    conv = spark.createDataFrame([(u, "presale_participate", 2.5) for u in in_b[:60] + in_b[:1]] + [(None, "presale_participate", 1.0)],
                                 "user_id string, conversion_type string, amount_usd double") \
        .selectExpr("user_id", "conversion_type", "CAST(amount_usd AS DECIMAL(15,2)) AS amount_usd")
    rows = {r.variant: r for r in site_figures.ab_test_results(reg, conv).collect()}
    a, b, p = 400 - len(in_b), len(in_b), 60 / 400
    assert (rows["A"].buyers, rows["B"].buyers, float(rows["B"].revenue)) == (0, 60, 152.5)
    assert math.isclose(rows["A"].z_score, 60 / b / math.sqrt(p * (1 - p) * (1 / a + 1 / b))) and rows["B"].significant
    alone = site_figures.ab_test_results(reg.filter(reg.user_id == in_b[0]), conv).collect()
    assert [(r.variant, r.z_score, r.significant) for r in alone] == [("B", None, False)]
    assert site_figures.ab_test_results(reg.limit(0), conv).count() == 0
