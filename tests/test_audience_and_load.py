"""Visitors, lost traffic, filled-in locations and the load forecast."""

import datetime as dt
import os
from itertools import count

import pytest
from pyspark.sql import functions as F

from linkpulse import jobs, schemas
from linkpulse.operators import audience, forecast, lost_traffic
from linkpulse.session import new_work_dir
from linkpulse.sources import stores

from .compare import assert_same, rows_of

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 1, 5, 10, tzinfo=UTC)


@pytest.mark.parametrize("name, sql", [
    ("audience_report", audience.AUDIENCE_REPORT_SQL),
    ("lost_traffic", lost_traffic.LOST_TRAFFIC_SQL),
    ("backfill_locations", stores.BACKFILL_LOCATIONS_SQL),
])
def test_jobs_equal_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)


def facts(spark, rows):
    """Click facts with the given columns, all others filled."""
    usual = {"short_code": "a", "ip_address": "192.0.2.1", "user_agent": "x", "clicked_at": DAY, "device_type": "desktop", "lat": 0.0, "lon": 0.0,
             "country": "", "city": "", "cache_hit": 0, "region_id": "r", "original_url": "", "referrer": "", "node_id": ""}
    full = [usual | row for row in rows]
    for row in full:
        row["click_month"] = row["clicked_at"].year * 100 + row["clicked_at"].month
    names = schemas.CLICK_FACTS.fieldNames()
    return spark.createDataFrame([tuple(row[n] for n in names) for row in full], schemas.CLICK_FACTS)


def test_audience_counts_people(spark):
    links = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "a")], "id bigint, short_code string")
    later = DAY + dt.timedelta(days=1)
    rows = [
        {"short_code": "a"}, {"short_code": "b"},  # the same moment: new for both
        {"short_code": "a", "clicked_at": later},
        {"short_code": "a", "user_agent": "y", "clicked_at": later},
        {"short_code": "gone", "user_agent": "y"},  # came first through a link no longer registered
        {"short_code": "b", "user_agent": "", "device_type": "bot"}, {"short_code": "b", "user_agent": "", "device_type": "Bot"},
    ]
    expected = {(1, "a", 3, 2, 1, 1), (2, "b", 2, 2, 0, 2), (3, "c", 0, 0, 0, 0), (4, "a", 3, 2, 1, 1)}
    assert {tuple(r) for r in audience.audience_report(links, facts(spark, rows)).collect()} == expected
    again = {tuple(r) for r in audience.audience_report(links, facts(spark, rows + rows[2:3])).collect()}
    assert again == {(i, c, n + (c == "a"), *rest) for i, c, n, *rest in expected}


def test_active_visitors_follow_exact_counts(spark, sf001):
    found = {(r.country, r.day): tuple(r)[2:] for r in jobs.active_visitors(spark, sf001).collect()}
    clicks = spark.read.parquet(f"{sf001}/click_facts.parquet").where("device_type <> 'bot'")
    people, n = {}, {}
    for country, day, *who in clicks.select("country", F.to_date("clicked_at"), "ip_address", "user_agent").collect():
        people.setdefault(country, {}).setdefault(day, set()).add(tuple(who))
        n[country, day] = n.get((country, day), 0) + 1
    last, expected = max(day for _, day in n), {}
    for country, days in people.items():
        day = min(days)
        while day <= last:
            spans = [len(set().union(*(days.get(day - dt.timedelta(days=a), ()) for a in range(span)))) for span in (1, 7, 28)]
            if spans[2]:
                expected[country, day] = (n.get((country, day), 0), *spans)
            day += dt.timedelta(days=1)
    assert found.keys() == expected.keys()
    for key, (total, *spans) in expected.items():
        assert found[key][0] == total
        assert all(abs(got - exact) <= (max(1, 0.05 * exact) if exact else 0) for got, exact in zip(found[key][1:], spans))


def test_a_new_visitor_day_reads_no_old_clicks(spark):
    store = new_work_dir(spark, "visitor-days-test")
    later = DAY + dt.timedelta(days=1)
    audience.store_visitor_days(facts(spark, [{}, {}]), store)
    # What is no longer among the old clicks stays counted.
    audience.store_visitor_days(facts(spark, [{"user_agent": "late"}, {"clicked_at": later}]), store)
    found = audience.active_visitors(spark.read.parquet(store)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 1, 1, 1), (1, 1, 1, 1)]
    audience.store_visitor_days(facts(spark, []), new_work_dir(spark, "visitor-days-test"))


def test_reasons_referers_and_suggestions_of_lost_traffic(spark):
    past, future = DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=1)
    links = spark.createDataFrame(
        [("Spring", True, None), ("sprinG", True, None), ("off", False, None), ("old", True, past), ("now", True, DAY), ("twice", True, past),
         ("twice", True, future), ("Ünit", True, None), ("OFF", False, None)],
        "short_code string, is_active boolean, expires_at timestamp",
    )
    asked = [(" SPRING ", "b"), (" SPRING ", "a"), (" SPRING ", ""), (" SPRING ", None), (None, None), ("off", "z"), ("Off", None), ("old", None),
             ("now", None), ("twice", None), ("ünit", None), ("Spring", None)]
    requests = spark.createDataFrame([("redirect", c, r, DAY) for c, r in asked] + [("link_get", "no", None, DAY)],
                                     "route string, short_code string, referer string, requested_at timestamp")
    found = {tuple(r)[:3] + tuple(r)[4:] for r in lost_traffic.lost_traffic(requests, links).collect()}
    assert found == {
        (" SPRING ", "unknown", 4, "a", "Spring"), ("", "unknown", 1, None, None), ("off", "inactive", 1, "z", None), ("Off", "unknown", 1, None, None),
        ("old", "expired", 1, None, None), ("ünit", "unknown", 1, None, None),
    }


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names}


def test_forecast_beats_the_regional_mean(spark, data_root):
    clicks = spark.read.parquet(f"{data_root}/sf0.1/click_facts.parquet")
    found = forecast.forecast_region_load(clicks).toPandas()
    hours = clicks.agg(F.min("clicked_at"), F.max("clicked_at")).first()
    as_of = hours[1].astimezone(UTC).replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=168)
    first = hours[0].astimezone(UTC).replace(minute=0, second=0, microsecond=0)
    literal = F.timestamp_seconds(F.lit(int(as_of.timestamp())))
    past = {r.region_id: r["count"] for r in clicks.where(F.col("clicked_at") < literal).groupBy("region_id").count().collect()}
    mean = found.region_id.map(past) / ((as_of - first).total_seconds() / 3600)
    assert len(found) == 168 * len(past) and found.clicks.notna().all() and (found.expected_clicks >= 0).all()
    assert ((found.expected_clicks - found.clicks) ** 2).sum() < 0.8 * ((mean - found.clicks) ** 2).sum()


def test_forecast_ignores_later_clicks(spark):
    hours = count()
    rows = [{"clicked_at": DAY + dt.timedelta(hours=h), "region_id": r} for h in range(0, 400, 3) for r in ("r", "")]
    as_of = DAY + dt.timedelta(hours=300)
    late = [{"clicked_at": as_of + dt.timedelta(hours=next(hours) % 7), "region_id": r} for r in ("r", "r", "new") for _ in range(5)]
    before = forecast.forecast_region_load(facts(spark, rows), as_of)
    after = forecast.forecast_region_load(facts(spark, rows + late), as_of)
    columns = ["region_id", "hour", "expected_clicks"]
    assert rows_of(before.select(columns)) == rows_of(after.select(columns))
    assert {r.clicks is None for r in before.where("hour > '2026-01-22 01:00:00'").collect()} == {True}
    assert forecast.forecast_region_load(facts(spark, [])).count() == 0
