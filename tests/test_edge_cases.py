"""Hand-computed edge cases on small rows built by the tests.

All ids, agents, emails and amounts below are made up for the tests.
"""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tokenpulse import schemas as S
from tokenpulse.operators import dedupe, enrich, visits, windows
from tokenpulse.plans import business, funnels, realtime
from tokenpulse.sinks import storage

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 10, 10, 0, tzinfo=UTC)
CE_SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in S.CLICKSTREAM_TYPES) + \
    ", created_at timestamp, kafka_partition int, kafka_offset bigint"


def clicks(spark, rows):
    """Clickstream rows from partial dicts; missing fields are null."""
    names = [n for n, _ in S.CLICKSTREAM_TYPES] + S.ARRIVAL
    full = []
    for i, r in enumerate(rows):
        base = {"created_at": T0, "kafka_partition": 0, "kafka_offset": i}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, CE_SCHEMA)


def test_bot_flags(spark):
    df = clicks(spark, [{"event_id": "a", "user_agent": "GoogleBOT"},
                        {"event_id": "b", "user_agent": "Robotics"},
                        {"event_id": "c", "user_agent": "Firefox"},
                        {"event_id": "d", "user_agent": None}])
    got = {r.event_id: r.is_bot for r in enrich.flag_bots(df).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False}


def test_session_length_bounds(spark):
    durations = [29, 30, 299, 300, 1799, 1800, None, -5]
    df = clicks(spark, [{"event_id": str(i), "session_duration": d} for i, d in enumerate(durations)])
    got = [r.session_length_category
           for r in enrich.bucket_session_length(df).orderBy("kafka_offset").collect()]
    assert got == ["quick_visit", "short_session", "short_session", "medium_session",
                   "medium_session", "long_session", "quick_visit", "quick_visit"]


def test_email_domains(spark):
    df = spark.createDataFrame([("a@GMAIL.com",), ("a@b@example.com",), ("nobody",), (None,),
                                ("x@gmail.com ",)], "email string")
    got = [(r.email_domain, r.is_corporate_email) for r in enrich.classify_email(df).collect()]
    assert got == [("GMAIL.com", False), ("example.com", True), ("", True), (None, None),
                   ("gmail.com ", True)]


def test_amount_tiers(spark):
    amounts = ["99.99", "100", "1000", "10000", "10000.01", None, "-5"]
    df = spark.createDataFrame([(decimal.Decimal(a) if a else None,) for a in amounts],
                               "amount_usd decimal(15,2)")
    got = [(r.conversion_category, r.requires_review)
           for r in enrich.tier_conversions(df).collect()]
    assert got == [("micro", False), ("small", False), ("medium", False), ("large", False),
                   ("large", True), ("micro", False), ("micro", False)]


def test_user_agent_classes(spark):
    df = clicks(spark, [{"event_id": "a", "user_agent": "iPad Mobile Safari"},
                        {"event_id": "b", "user_agent": "iPhone Chrome"},
                        {"event_id": "c", "user_agent": None}])
    got = [(r.device_class, r.browser_class)
           for r in enrich.classify_user_agent(df).orderBy("event_id").collect()]
    assert got == [("tablet", "Safari"), ("mobile", "Chrome"), ("desktop", "Safari")]


def test_ab_variant_example(spark):
    df = spark.createDataFrame([("user_1",)], "user_id string")
    row = enrich.assign_variant(df, "exp").collect()[0]
    assert row.variant == "B"
    prefix = spark.range(1).select(F.conv(F.substring(F.md5(F.lit("user_1:exp")), 1, 8), 16, 10)
                                   .cast("long")).collect()[0][0]
    assert prefix == 3764770181


def test_event_per_minute_reports_window_end(spark):
    df = clicks(spark, [{"event_id": "a", "timestamp": T0, "ico_website_id": 3}])
    row = windows.events_per_minute(df).collect()[0]
    assert row.timestamp.replace(tzinfo=None) == dt.datetime(2026, 3, 10, 10, 1)
    assert row.metric_value == 1.0


def test_load_time_means(spark):
    rows = [{"event_id": str(i), "timestamp": T0, "ico_website_id": 1, "page_load_time": v}
            for i, v in enumerate([0.0, None, 2.0, 4.0])]
    df = clicks(spark, rows)
    assert windows.site_window_metrics(df).collect()[0].avg_page_load_time == 3.0
    assert windows.segment_metrics(df).collect()[0].avg_page_load_time == 2.0


def test_window_bounce_rate_example(spark):
    rows = [{"event_id": "1", "session_id": "s1", "event_type": "page_view"},
            {"event_id": "2", "session_id": "s2", "event_type": "page_view"},
            {"event_id": "3", "session_id": "s2", "event_type": "page_view"},
            {"event_id": "4", "session_id": "s3", "event_type": "click"}]
    df = clicks(spark, [dict(r, timestamp=T0, ico_website_id=1) for r in rows])
    assert windows.window_bounce_rate(df).collect()[0].bounce_rate == 50.0


def test_distributions_and_top_countries(spark):
    df = clicks(spark, [{"event_id": str(i), "timestamp": T0, "ico_website_id": 1, "country": c}
                        for i, c in enumerate(["b", "a", None])])
    top = windows.window_top_countries(df).collect()[0].top_countries
    assert [(t.country, t["count"]) for t in top] == [("a", 1), ("b", 1), ("unknown", 1)]
    dist = windows.window_distributions(df).collect()[0]
    assert dist.country_distribution == {"a": 1, "b": 1, "unknown": 1}
    assert dist.device_type_distribution == {"unknown": 3}


def test_visits_split_on_gaps_over_30_minutes(spark):
    times = [dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(hours=1, seconds=1)]
    df = clicks(spark, [{"event_id": str(i), "session_id": "s", "timestamp": T0 + d,
                         "event_type": "page_view"} for i, d in enumerate(times)])
    got = sorted((r.events, r.page_views) for r in visits.sessionize_visits(df).collect())
    assert got == [(1, 1), (2, 2)]


def test_first_arrival_wins_and_stored_keys_are_skipped(spark):
    later = T0 + dt.timedelta(minutes=1)
    batch1 = clicks(spark, [{"event_id": "E1", "page_url": "first", "created_at": T0},
                            {"event_id": "e1", "page_url": "second", "created_at": later},
                            {"event_id": "", "page_url": "empty"}])
    stored = dedupe.dedupe_clickstream(batch1)
    assert [r.page_url for r in stored.collect()] == ["first"]
    batch2 = clicks(spark, [{"event_id": "e1", "page_url": "third",
                             "created_at": later + dt.timedelta(hours=1)}])
    assert dedupe.new_rows_only(dedupe.dedupe_clickstream(batch2), stored, "event_id").count() == 0


def test_registration_reused_id_is_quarantined(spark):
    schema = "registration_id string, user_id string, created_at timestamp, " \
             "kafka_partition int, kafka_offset bigint"
    rows = [("r1", "u1", T0, 0, 1), ("r1", "u2", T0, 0, 2), ("r2", "u2", T0, 0, 3),
            ("r3", "u1", T0, 0, 4)]
    kept, quarantined = dedupe.split_registrations(spark.createDataFrame(rows, schema),
                                                   ["registration_id", "user_id"])
    assert [tuple(r) for r in kept.collect()] == [("r1", "u1")]
    assert [tuple(r)[:2] for r in quarantined.collect()] == [("r1", "u2")]


def test_upsert_matches_null_and_empty_country(spark):
    cols = S.METRICS_TABLE_COLUMNS
    w = dt.datetime(2026, 3, 5, 11, 0, tzinfo=UTC)
    stored_row = dict(window_start=w, window_end=w + dt.timedelta(minutes=5), ico_website_id=1,
                      country=None, device_type="mobile", total_events=1, unique_sessions=1,
                      unique_users=1, page_views=1, registrations=4, conversions=2,
                      total_revenue_usd=decimal.Decimal("5.00"), avg_session_duration=1.0,
                      avg_page_load_time=1.0, bounce_rate=0.0, conversion_rate=0.0, created_at=w)
    schema = ("window_start timestamp, window_end timestamp, ico_website_id int, country string, "
              "device_type string, total_events long, unique_sessions long, unique_users long, "
              "page_views long, registrations long, conversions long, "
              "total_revenue_usd decimal(15,2), avg_session_duration double, "
              "avg_page_load_time double, bounce_rate double, conversion_rate double, "
              "created_at timestamp")
    stored = spark.createDataFrame([tuple(stored_row[c] for c in cols)], schema)
    incoming = spark.createDataFrame(
        [(w, w + dt.timedelta(minutes=5), 1, "", "mobile", 9, 8, 7, 6, None)],
        "window_start timestamp, window_end timestamp, ico_website_id int, country string, "
        "device_type string, total_events long, unique_sessions long, unique_users long, "
        "page_views long, avg_page_load_time double")
    out = storage.upsert_segment_metrics(stored, incoming).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.country, r.total_events, r.page_views, r.avg_page_load_time, r.registrations) == \
        (None, 9, 6, None, 4)


def test_retention_keeps_row_exactly_at_cutoff(spark):
    as_of = dt.datetime(2026, 3, 30, 18, 0, tzinfo=UTC)
    rows = [{"event_id": "keep", "timestamp": as_of - dt.timedelta(days=90)},
            {"event_id": "drop", "timestamp": as_of - dt.timedelta(days=90, microseconds=1)},
            {"event_id": "null", "timestamp": None}]
    kept = {r.event_id for r in storage.apply_retention(clicks(spark, rows), as_of).collect()}
    assert kept == {"keep", "null"}


def test_site_catalogue_sequential_rule(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(1, "A", "a.example", t), (2, "B", "a.example", t + dt.timedelta(hours=1)),
            (2, "C", "c.example", t + dt.timedelta(hours=2)), (1, "D", "d.example", t)]
    seed = spark.createDataFrame(
        [(i, n, d, None, None, None, None, c) for i, n, d, c in rows],
        "id int, name string, domain string, token_symbol string, category string, "
        "target_raise long, launch_date date, created_at timestamp")
    loaded = sorted((r.id, r.name) for r in storage.load_sites(seed).collect())
    # Row B loses to A's domain, so C is the first loadable row with id 2.
    assert loaded == [(1, "A"), (2, "C")]
    again = storage.load_sites(seed, existing=storage.load_sites(seed))
    assert again.count() == 0


def test_null_results_on_empty_denominators(spark):
    one = clicks(spark, [{"event_id": "a", "session_id": "s", "timestamp": T0,
                          "event_type": "click"}])
    assert realtime.events_per_second(one, T0).collect()[0][0] is None
    assert realtime.bounce_rate_1h(one, T0).collect()[0][0] is None
    conv = spark.createDataFrame([], "user_id string, conversion_type string, "
                                     "amount_usd decimal(15,2)")
    assert business.avg_revenue_per_user(conv).collect()[0][0] is None


def test_user_conversion_rate_one_vote_per_user(spark):
    reg = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    conv = spark.createDataFrame([("u1", S.PRESALE, decimal.Decimal("1.00"))] * 3,
                                 "user_id string, conversion_type string, amount_usd decimal(15,2)")
    assert business.user_conversion_rate(reg, conv).collect()[0][0] == 50.0


def test_funnel_revenue_is_not_multiplied_by_events(spark):
    as_of = dt.datetime(2026, 3, 30, 18, 0, tzinfo=UTC)
    sites = spark.createDataFrame([(1, "Site", "S", 20)], "id int, name string, token_symbol string, x int")
    ce = clicks(spark, [{"event_id": str(i), "session_id": "s", "event_type": "page_view",
                         "timestamp": as_of - dt.timedelta(hours=1), "ico_website_id": 1}
                        for i in range(3)])
    reg = spark.createDataFrame([("u1", 1), ("u2", 1)], "user_id string, ico_website_id int")
    conv = spark.createDataFrame([("u1", S.PRESALE, decimal.Decimal("100.00"))],
                                 "user_id string, conversion_type string, amount_usd decimal(15,2)")
    row = funnels.conversion_funnel(sites, ce, reg, conv, as_of).collect()[0]
    assert row.total_revenue == decimal.Decimal("100.00")
    assert (row.visitors, row.registrations, row.conversions) == (1, 2, 1)
    assert row.registration_rate == 200.0 and row.conversion_rate == 50.0


def test_compat_paths_give_the_literal_values(spark):
    as_of = dt.datetime(2026, 3, 30, 18, 0, tzinfo=UTC)
    ipad = clicks(spark, [{"event_id": "a", "user_agent": "iPad Mobile Safari"}])
    assert enrich.classify_user_agent(ipad, compat=True).collect()[0].device_class == "mobile"
    sites = spark.createDataFrame([(1, "One", "A"), (2, "Two", "B"), (3, "Three", "C")],
                                  "id int, name string, token_symbol string")
    ce = clicks(spark, [{"event_id": str(i), "session_id": "s", "event_type": "page_view",
                         "timestamp": as_of - dt.timedelta(hours=1), "ico_website_id": 1}
                        for i in range(3)]
                + [{"event_id": "old", "session_id": "t", "event_type": "page_view",
                    "timestamp": as_of - dt.timedelta(days=20), "ico_website_id": 2}])
    reg = spark.createDataFrame([("u1", 1)], "user_id string, ico_website_id int")
    conv = spark.createDataFrame([("u1", S.PRESALE, decimal.Decimal("100.00"))],
                                 "user_id string, conversion_type string, amount_usd decimal(15,2)")
    fixed = {r.ico_website_id: r.total_revenue
             for r in funnels.conversion_funnel(sites, ce, reg, conv, as_of).collect()}
    literal = {r.ico_website_id: r.total_revenue
               for r in funnels.conversion_funnel(sites, ce, reg, conv, as_of, True).collect()}
    assert fixed == {1: decimal.Decimal("100.00"), 2: 0, 3: 0}
    assert literal == {1: decimal.Decimal("300.00"), 3: 0}
    sessions = clicks(spark, [{"event_id": str(i), "session_id": f"s{i}", "ico_website_id": 1,
                               "country": "x", "device_type": "mobile",
                               "timestamp": as_of - dt.timedelta(minutes=5)} for i in range(2)])
    assert realtime.active_users_panel(sessions, as_of).collect()[0][0] == 2
    assert realtime.active_users_panel(sessions, as_of, compat=True).collect()[0][0] == 1
    users = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    buys = spark.createDataFrame([("u1", S.PRESALE, decimal.Decimal("1.00"))] * 3,
                                 "user_id string, conversion_type string, amount_usd decimal(15,2)")
    assert business.user_conversion_rate(users, buys, compat=True).collect()[0][0] == 75.0
    top = {r.ico_website_id for r in realtime.top_sites_24h(sites, ce, as_of, compat=True).collect()}
    assert top == {1, 3}


def test_catalogue_append_is_idempotent(spark):
    import os
    import tempfile

    from tokenpulse.jobs.storage import append_sites

    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    seed = spark.createDataFrame(
        [(1, "One", "one.example", None, None, None, None, t),
         (2, "Two", "two.example", None, None, None, None, t)],
        "id int, name string, domain string, token_symbol string, category string, "
        "target_raise long, launch_date date, created_at timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="tokenpulse-sites-"), "catalogue")
    assert append_sites(spark, seed, path).count() == 2
    assert append_sites(spark, seed, path).count() == 2
