"""Leaked API keys and clicks lost on their way, against plain versions."""

import datetime as dt
import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from linkpulse import jobs, schemas
from linkpulse.operators import key_use
from linkpulse.plans import redirect_path

START = dt.datetime(2026, 3, 2, 10, 50, tzinfo=dt.timezone.utc)


def distance_km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * 6371 * math.asin(math.sqrt(min(h, 1))) + 0.5)


def plain_leaks(users, rows, min_km, max_kmh):
    """``rows``: (api_key, requested_at, request_id, ip, lat, lon)."""
    found = {}
    for key in {r[0] for r in rows}:
        used = sorted((r[1:] for r in rows if r[0] == key), key=lambda r: (r[0], r[1]))
        jumps = []
        for a, b in zip(used, used[1:]):
            km = distance_km(a[3:], b[3:])
            if km >= min_km and km > max_kmh * (b[0] - a[0]).total_seconds() / 3600:
                jumps.append((b[0], km))
        if jumps:
            found[key] = (len(used), len({r[2] for r in used}), len(jumps), max(km for _, km in jumps), jumps[0][0])
    return {(i, *found[key]) for i, key in users if key in found}


def test_leaked_keys_on_hand_written_requests(spark):
    # Keys and addresses are made up for the test.
    places = {"198.51.100.1": (52.0, 4.0), "198.51.100.2": (-33.0, 151.0), "198.51.100.3": (48.8, 2.3), "198.51.100.4": (0.0, 9.0)}
    geo = spark.createDataFrame([(ip, "", "NL", "", "", *place, "") for ip, place in places.items()], schemas.TABLES["geo_ips"])
    one, two, three, four = places
    minute = dt.timedelta(minutes=1)
    asked = [("k1", 0, one), ("k1", 20, two), ("k1", 21, four), ("k1", 300, two), ("k2", 0, one), ("k2", 1, three), ("K1", 0, one), ("k3", 5, two), ("k3", 5, one), ("", 0, one), ("", 1, two), ("who", 0, one), ("who", 1, two)]
    names = schemas.TABLES["requests"].fieldNames()
    rows = [{"request_id": i, "requested_at": START + m * minute, "route": "shorten", "api_key": k, "x_forwarded_for": ip} for i, (k, m, ip) in enumerate(asked)]
    requests = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.TABLES["requests"])
    accounts = [(1, "k1"), (2, "k2"), (3, "K1"), (4, "k3"), (5, "k3"), (6, "")]
    users = spark.createDataFrame(accounts, "id bigint, api_key string")
    found = {tuple(r)[:4] for r in key_use.find_leaked_keys(users, requests, geo).collect()}
    assert found == {(1, 3, 2, 1), (4, 2, 2, 1), (5, 2, 2, 1)}


def test_leaked_keys_equal_plain_version(spark, sf001):
    table = lambda n: spark.read.parquet(f"{sf001}/{n}.parquet")
    located = jobs.geolocate_requests(spark, sf001).where("lat <> 0 AND lon <> 0").join(table("requests"), "request_id").where("api_key <> ''")
    rows = [tuple(r) for r in located.select("api_key", "requested_at", "request_id", "ip", "lat", "lon").collect()]
    users = [tuple(r) for r in table("users").select("id", "api_key").collect()]
    for limits in ((500, 1000.0), (50, 100.0)):
        assert {tuple(r) for r in jobs.find_leaked_keys(spark, sf001, *limits).collect()} == plain_leaks(users, rows, *limits)


def test_reconciled_clicks_equal_plain_counts(spark, sf001):
    served = jobs.process_redirect_log(spark, sf001).where("status = 301").join(spark.read.parquet(f"{sf001}/requests.parquet"), "request_id")
    topic = jobs.enrich_clicks(spark, sf001).where("region_id = 'us-east'")
    hours = [Counter(tuple(r) for r in df.select("short_code", F.date_trunc("hour", at)).collect()) for df, at in ((served, "requested_at"), (topic, "clicked_at"))]
    first, last = spark.read.parquet(f"{sf001}/requests.parquet").agg(*[F.date_trunc("hour", f("requested_at")) for f in (F.min, F.max)]).first()
    expected = {
        (*k, hours[0][k], hours[1][k], max(hours[0][k] - hours[1][k], 0), max(hours[1][k] - hours[0][k], 0))
        for k in hours[0] | hours[1] if hours[0][k] != hours[1][k] and first <= k[1] <= last
    }
    found = [tuple(r) for r in jobs.reconcile_clicks(spark, sf001).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0


def test_a_repeated_record_adds_to_its_hour_only(spark):
    hour = START.replace(minute=0)
    outcomes = spark.createDataFrame([(301, "a", START), (301, "a", START), (301, "A", START), (404, "x", START)], "status int, shortCode string, requested_at timestamp")
    requests = outcomes.select("requested_at")
    clicks = [("a", START, "us-east"), ("a", START, "eu-west"), ("b", START, "us-east"), ("b", START + dt.timedelta(hours=2), "us-east"), ("A", START, "us-east")]

    def compared(rows):
        published = spark.createDataFrame(rows, "short_code string, clicked_at timestamp, region_id string")
        found = redirect_path.reconcile_clicks(outcomes, requests, published).toPandas()
        assert set(pd.to_datetime(found.hour)) <= {pd.Timestamp(hour).tz_localize(None)}
        return set(found.drop(columns="hour").itertuples(index=False, name=None))

    assert compared(clicks) == {("a", 2, 1, 1, 0), ("b", 0, 1, 0, 1)}
    assert compared(clicks + clicks[:1]) == {("b", 0, 1, 0, 1)}
