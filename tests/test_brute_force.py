"""Randomised checks against plain-Python brute force on small inputs.

The events are generated by the tests (random ids, sites and times); ties,
exact window boundaries and repeated keys are drawn on purpose.
"""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tokenpulse.functions.numeric import divide_half_up, percent_half_up
from tokenpulse.operators import dedupe, visits

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 10, tzinfo=UTC)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_up(value: decimal.Decimal, places: int = 2) -> decimal.Decimal:
    return value.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=40))
def test_percent_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select(percent_half_up(F.col("num"), F.col("den")).alias("p")).collect()
    for (num, den), row in zip(pairs, got):
        want = None if den == 0 else float(half_up(decimal.Decimal(100 * num) / decimal.Decimal(den)))
        assert row.p == want


@SLOW
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**6)),
                min_size=1, max_size=40))
def test_divide_half_up_is_exact(spark, pairs):
    rows = [(decimal.Decimal(cents).scaleb(-2), den) for cents, den in pairs]
    df = spark.createDataFrame(rows, "amount decimal(25,2), n long")
    got = df.select(divide_half_up(F.col("amount"), F.col("n")).alias("q")).collect()
    for (amount, den), row in zip(rows, got):
        if den == 0:
            assert row.q is None
            continue
        exact = abs(amount) / decimal.Decimal(den)
        want = half_up(exact) * (1 if amount >= 0 else -1)
        assert row.q == want


events = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40 * 60)), min_size=1, max_size=60)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]),
                          st.sampled_from([0, 60, 1799, 1800, 1801, 3600, 5400, 9000])),
                min_size=1, max_size=30))
def test_visits_match_brute_force(spark, raw):
    rows = [(f"e{i}", sess, T0 + dt.timedelta(seconds=sec), "page_view" if i % 2 else "click")
            for i, (sess, sec) in enumerate(raw)]
    df = spark.createDataFrame(rows, "event_id string, session_id string, timestamp timestamp, "
                                     "event_type string")
    got = sorted((r.session_id, r.session_start.replace(tzinfo=None), r.events, r.page_views)
                 for r in visits.sessionize_visits(df).collect())
    want = []
    for sess in sorted({s for _, s, _, _ in rows}):
        evs = sorted((t, kind) for _, s, t, kind in rows if s == sess)
        start, last, n, pv = None, None, 0, 0
        for t, kind in evs:
            if last is not None and t - last > dt.timedelta(minutes=30):
                want.append((sess, start.replace(tzinfo=None), n, pv))
                start, n, pv = None, 0, 0
            start = start or t
            last, n, pv = t, n + 1, pv + (kind == "page_view")
        want.append((sess, start.replace(tzinfo=None), n, pv))
    assert got == sorted(want)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["A1", "a1", "b2", "B2", "c3", ""]),
                          st.integers(0, 5), st.integers(0, 3), st.integers(0, 9)),
                min_size=1, max_size=30))
def test_first_arrival_matches_brute_force(spark, raw):
    rows = [(key, T0 + dt.timedelta(minutes=m), part, off, f"row{i}")
            for i, (key, m, part, off) in enumerate(raw)]
    df = spark.createDataFrame(rows, "event_id string, created_at timestamp, kafka_partition int, "
                                     "kafka_offset bigint, page_url string")
    got = {r.page_url for r in dedupe.first_arrival(
        df.filter(F.col("event_id") != ""), F.lower("event_id"),
        ["event_id", "created_at", "kafka_partition", "kafka_offset", "page_url"]).collect()}
    firsts = {}
    for key, at, part, off, label in rows:
        if key and (key.lower() not in firsts or (at, part, off) < firsts[key.lower()][0]):
            firsts[key.lower()] = ((at, part, off), label)
    # Rows tied on arrival are copies of one message in real data; here the
    # labels differ, so accept any label among the tied earliest rows.
    for key, ((at, part, off), _) in firsts.items():
        tied = {label for k, a, p, o, label in rows
                if k.lower() == key and (a, p, o) == (at, part, off)}
        assert len(got & tied) == 1
    assert len(got) == len(firsts)
