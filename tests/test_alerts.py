"""Alerts on traffic that the test makes up."""

import datetime as dt

from tokenpulse.operators import alerts


def test_a_site_that_goes_dark_raises_alerts(spark):
    end = dt.datetime(2026, 3, 20, 12)
    hours = [end - dt.timedelta(hours=h) for h in range(1, 24 * 9)]
    dark_since = end - dt.timedelta(hours=5)
    events = [(t, site) for t in hours for site in (1, 2) for _ in range(20) if site == 2 or t < dark_since]
    ce = spark.createDataFrame(events, "timestamp timestamp, ico_website_id int")
    found = alerts.traffic_drop_alert(ce, as_of="2026-03-20 12:10:00").collect()
    assert sorted((r.ico_website_id, r.hour_start, r.event_count) for r in found) == [
        (1, dark_since + dt.timedelta(hours=h), 0) for h in range(5)]


def test_conversion_rate_alerts_on_shifts_only(spark):
    start = dt.datetime(2026, 3, 1, 9)
    # Site 1 always converts all of its users, site 2 falls from 40% to none, site 3 has two users a day.
    converting = {1: lambda d: 30, 2: lambda d: 0 if d == 9 else 24, 3: lambda d: d % 3}
    active = {1: 30, 2: 60, 3: 2}
    days = [(site, d, start + dt.timedelta(days=d)) for site in active for d in range(10)]
    seen = [(t, site, f"u{u}") for site, d, t in days for u in range(active[site])]
    # Visitors who never signed up do not count.
    seen += [(t, site, f"guest{u}") for site, d, t in days for u in range(d * 20)]
    converted = [(t, site, f"u{u}") for site, d, t in days for u in range(converting[site](d)) for _ in range(2)]
    columns = "timestamp timestamp, ico_website_id int, user_id string"
    users = spark.createDataFrame([(f"u{u}",) for u in range(60)] * 2, "user_id string")
    found = alerts.conversion_rate_shift_alert(
        spark.createDataFrame(seen + [(None, 1, "u1"), (start, None, None)], columns), users,
        spark.createDataFrame(converted, columns)).collect()
    assert [(r.ico_website_id, r.day, r.active_users, r.converters, r.direction) for r in found] == [
        (2, dt.date(2026, 3, 10), 60, 0, "down")]
