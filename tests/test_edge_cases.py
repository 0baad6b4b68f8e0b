"""Worked examples of the service's rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse import schemas
from linkpulse.functions import base62, netaddr
from linkpulse.functions import useragent as ua
from linkpulse.operators import analytics, codes, quota, registry, shards, traffic

UTC = dt.timezone.utc

# User agents with their expected device, producer device, browser and OS.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36", "desktop", "desktop", "Chrome", "Windows"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 Edg/120.0", "desktop", "desktop", "Edge", "Windows"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 14_0) Safari/605.1", "desktop", "desktop", "Safari", "macOS"),
    ("Mozilla/5.0 (X11; Linux x86_64) Firefox/121.0", "desktop", "desktop", "Firefox", "Linux"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) Mobile Safari/604.1", "mobile", "mobile", "Safari", "macOS"),
    ("Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36", "mobile", "mobile", "Chrome", "Linux"),
    ("Mozilla/5.0 (Android 14; Mobile) Firefox/121.0", "mobile", "mobile", "Firefox", "Android"),
    ("ExampleApp/2.0 (iPhone; iOS 17)", "mobile", "mobile", "Other", "iOS"),
    ("ExampleBot/1.0 (Mobile)", "bot", "bot", "Other", "Other"),
    ("python-requests/2.31", "bot", "desktop", "Other", "Other"),
    ("", "desktop", "desktop", "Other", "Other"),
]


def test_user_agent_rules(spark):
    df = spark.createDataFrame([(a[0],) for a in AGENTS], "ua string")
    got = df.select(
        "ua",
        ua.device_type(F.col("ua")),
        ua.producer_device_type(F.col("ua")),
        ua.browser(F.col("ua")),
        ua.operating_system(F.col("ua")),
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(AGENTS)


BASE62 = [
    (0, "0"), (1, "1"), (10, "a"), (36, "A"), (61, "Z"), (62, "10"), (3843, "ZZ"), (3844, "100"),
    (39134, "abc"), (1000000, "4c92"), (2**53 + 1, "FfGNdXsE9"), (2**63 - 1, "aZl8N0y58M7"),
]


def test_base62_encode_decode(spark):
    df = spark.createDataFrame(BASE62, "id long, code string")
    rows = df.select(base62.encode(F.col("id")).alias("enc"), base62.decode(F.col("code")).alias("dec"), "id", "code").collect()
    for r in rows:
        assert r["enc"] == r["code"] and r["dec"] == r["id"]
    odd = spark.createDataFrame([("007",), ("",), ("a-b",), ("aZl8N0y58M8",), ("é",), ("a b",)], "code string")
    got = {r["code"]: r["v"] for r in odd.select("code", base62.decode(F.col("code")).alias("v")).collect()}
    assert got == {"007": 7, "": 0, "a-b": None, "aZl8N0y58M8": None, "é": None, "a b": None}


def test_base62_round_trip_property(spark):
    ids = spark.range(0, 200_000, 7).union(spark.range(2**62, 2**62 + 1000)).union(spark.range(2**63 - 1000, 2**63 - 1))
    bad = ids.where(base62.decode(base62.encode(F.col("id"))) != F.col("id")).count()
    assert bad == 0


def _nodes(spark, rows):
    return spark.createDataFrame(rows, schemas.NODES)


def test_ring_owners_and_movement(spark):
    nodes = _nodes(spark, [(f"node-{i}", "x", "active") for i in (1, 2, 3)])
    keys = spark.createDataFrame(
        [(1, "harbour7"), (2, "4c92"), (3, "node-1:vnode:0"), (4, "k11")], "id long, short_code string"
    )
    owners = {r["short_code"]: (r["key_hash"], r["node_id"]) for r in shards.assign_shards(keys, nodes).collect()}
    assert owners == {
        "harbour7": (3890245510, "node-3"),
        "4c92": (25808159, "node-1"),
        "node-1:vnode:0": (3547857235, "node-1"),
        "k11": (4284361790, "node-1"),
    }
    reps = shards.assign_replicas(keys, nodes, 3).orderBy("id", "rank").collect()
    by_key = {}
    for r in reps:
        by_key.setdefault(r["short_code"], []).append(r["node_id"])
    assert by_key["harbour7"] == ["node-3", "node-2", "node-1"]
    assert by_key["4c92"] == ["node-1", "node-2", "node-3"]
    assert by_key["k11"] == ["node-1", "node-2", "node-3"]
    # More replicas than nodes returns every node once.
    assert shards.assign_replicas(keys, nodes, 5).where("short_code = 'k11'").count() == 3

    many = spark.range(10_000).select(F.col("id"), F.concat(F.lit("k"), F.col("id").cast("string")).alias("short_code"))
    split = {r["node_id"]: r["count"] for r in shards.assign_shards(many, nodes).groupBy("node_id").count().collect()}
    assert split == {"node-1": 3406, "node-2": 3307, "node-3": 3287}
    leaving = _nodes(spark, [("node-1", "x", "active"), ("node-2", "x", "active"), ("node-3", "x", "leaving")])
    moves = shards.shard_moves(many, leaving)
    assert moves.count() == 3287
    assert moves.where("old_node <> 'node-3'").count() == 0
    joining = _nodes(spark, [(f"node-{i}", "x", "active") for i in (1, 2, 3)] + [("node-4", "x", "joining")])
    moved = shards.shard_moves(many, joining)
    assert moved.count() == 2518
    assert moved.where("new_node <> 'node-4'").count() == 0


def test_empty_ring_gives_null_owner(spark):
    nodes = _nodes(spark, [("node-9", "x", "joining")])
    keys = spark.createDataFrame([(1, "abc")], "id long, short_code string")
    assert shards.assign_shards(keys, nodes).collect()[0]["node_id"] is None


# The three default serving regions of the service.
DEFAULT_REGIONS = [
    (0, "us-east", "US East", 38.9072, -77.0369, "https://us.example", "x"),
    (1, "eu-west", "EU West", 53.3498, -6.2603, "https://eu.example", "x"),
    (2, "ap-south", "AP South", 19.0760, 72.8777, "https://ap.example", "x"),
]


def test_region_distances(spark):
    regions = spark.createDataFrame(DEFAULT_REGIONS, schemas.REGIONS)
    points = spark.createDataFrame(
        [("IN", 10.527, 76.214), ("BR", -23.55, -46.63), ("ZA", -26.20, 28.05), ("EG", 30.04, 31.24), ("XX", 0.0, 0.0)],
        "ip string, lat double, lon double",
    )
    got = {
        r["ip"]: {e["region_id"]: e["distance_km"] for e in r["ranking"]}
        for r in traffic.nearest_region(points, regions).collect()
    }
    assert got["IN"] == {"us-east": 13860, "eu-west": 8572, "ap-south": 1016}
    assert got["BR"] == {"us-east": 7632, "eu-west": 9393, "ap-south": 13774}
    assert got["ZA"] == {"us-east": 13046, "eu-west": 9445, "ap-south": 6983}
    assert got["EG"] == {"us-east": 9349, "eu-west": 3975, "ap-south": 4358}
    assert got["XX"] == {"us-east": 8890, "eu-west": 5960, "ap-south": 8211}


def test_sliding_log_example(spark):
    times = [0, 1000, 2000, 9999, 10000, 10500, 11000]
    df = spark.createDataFrame(
        [(i, dt.datetime.fromtimestamp(t / 1000, UTC), "k") for i, t in enumerate(times)],
        "request_id long, requested_at timestamp, key string",
    )
    got = quota.sliding_log(df, "key", 2, 10_000).orderBy("request_id").collect()
    assert [(r["allowed"], r["remaining"], r["reset_at"], r["retry_after"]) for r in got] == [
        (True, 1, 10000, None), (True, 0, 10000, None), (False, 0, 10000, 8), (False, 0, 10000, 1),
        (True, 0, 11000, None), (False, 0, 11000, 1), (True, 0, 20000, None),
    ]


def _requests(spark, rows):
    base = {f: None for f in schemas.REQUESTS.fieldNames()}
    full = []
    for i, r in enumerate(rows):
        d = dict(base, request_id=i, requested_at=dt.datetime(2026, 3, 1, tzinfo=UTC), route="redirect")
        d.update(r)
        full.append(tuple(d[f] for f in schemas.REQUESTS.fieldNames()))
    return spark.createDataFrame(full, schemas.REQUESTS)


def test_client_ip_profiles_and_private_patterns(spark):
    reqs = _requests(spark, [
        {"x_forwarded_for": " 1.2.3.4 , 5.6.7.8"},
        {"x_forwarded_for": "", "x_real_ip": "9.9.9.9"},
        {"cf_connecting_ip": "7.7.7.7"},
    ])
    got = [tuple(r)[1:] for r in traffic.resolve_client_ip(reqs).orderBy("request_id").collect()]
    assert got == [
        ("1.2.3.4", "1.2.3.4", "1.2.3.4"),
        ("", "", ""),
        ("127.0.0.1", "7.7.7.7", "unknown"),
    ]
    ips = ["172.16.0.1", "172.31.0.1", "::1", "fc00::1", "UNKNOWN", "172.15.0.1", "172.32.0.1", "FC00::1", "fd00::1", "169.254.0.1", ""]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    flags = {r["ip"]: r["p"] for r in df.select("ip", netaddr.is_private(F.col("ip")).alias("p")).collect()}
    assert [flags[i] for i in ips] == [True] * 5 + [False] * 6


def _messages(spark, values):
    rows = [
        (None, None if v is None else v.encode(), "click-events", 0, i, dt.datetime(2026, 3, 1, tzinfo=UTC), 0, [])
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.CLICK_MESSAGES)


def _event(**over):
    import json

    base = {
        "shortCode": "abc", "originalUrl": "https://e.example/", "ipAddress": "1.1.1.1", "userAgent": "curl/8",
        "referrer": None, "deviceType": "bot", "country": None, "city": None, "lat": None, "lon": None,
        "clickedAt": "2024-01-15T14:32:11.999Z", "cacheHit": True, "nodeId": "node-1", "regionId": "us-east",
    }
    base.update(over)
    return json.dumps({k: v for k, v in base.items() if v != "__drop__"})


def test_link_request_validation(spark):
    # Made-up creation bodies covering each rule.
    bodies = [
        '{"url": "https://a.example/x"}',
        '{"url": "https://a.example/x", "customCode": "gh"}',
        '{"url": "https://a.example/x", "customCode": "my-code"}',
        '{"url": "https://a.example/x", "customCode": "abcdefghijklm"}',
        '{"url": "https://a.example/x", "customCode": null}',
        '{"url": "mailto:someone@example.com", "customCode": "Abc123"}',
        '{"url": "https:///nohost"}',
        '{"url": "https://a.example/a b"}',
        '{"url": 5}',
        '{"url": "https://a.example/", "expiresAt": "2020-01-01T00:00:00Z"}',
        '{"url": "https://a.example/", "expiresAt": "2020-01-01T00:00:00"}',
        "not json",
        '{"url": "nope", "customCode": "x", "expiresAt": 3}',
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 1, tzinfo=UTC), b) for i, b in enumerate(bodies)], schemas.LINK_REQUESTS
    )
    got = [r["errors"] for r in codes.validate_link_requests(df).orderBy("request_id").collect()]
    assert got == [
        [], ["customCode"], ["customCode"], ["customCode"], ["customCode"], [], ["url"], ["url"], ["url"],
        [], ["expiresAt"], ["body"], ["url", "customCode", "expiresAt"],
    ]


def _links(spark, rows):
    return spark.createDataFrame(rows, schemas.LINKS)


def test_redirect_outcomes(spark):
    t = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    links = _links(spark, [
        (1, "same", "https://t.example/1", None, True, t, t),
        (2, "early", "https://t.example/2", None, True, t - dt.timedelta(milliseconds=1), t),
        (3, "off", "https://t.example/3", None, False, t - dt.timedelta(days=1), t),
    ])
    regions = spark.createDataFrame(DEFAULT_REGIONS, schemas.REGIONS)
    cmap = spark.createDataFrame([("US", "us-east"), ("IN", "ap-south")], schemas.COUNTRY_REGIONS)
    geo = spark.createDataFrame([("8.8.8.8", "India", "IN", "r", "c", 10.0, 76.0, "isp")], schemas.GEO_IPS)
    reqs = _requests(spark, [
        {"short_code": "same", "requested_at": t, "x_real_ip": "10.0.0.1"},
        {"short_code": "early", "requested_at": t, "x_real_ip": "10.0.0.1"},
        {"short_code": "off", "requested_at": t, "x_real_ip": "10.0.0.1"},
        {"short_code": "missing", "requested_at": t, "x_real_ip": "8.8.8.8"},
        {"short_code": "missing", "requested_at": t, "x_real_ip": "10.0.0.1"},
    ])
    got = [(r["status"], r["location"], r["link_id"]) for r in traffic.resolve_redirects(reqs, links, geo, regions, cmap).orderBy("request_id").collect()]
    assert got == [
        (301, "https://t.example/1", 1),
        (410, None, 2),
        (404, None, 3),
        (302, "https://ap.example/missing", None),
        (404, None, None),
    ]


def _facts(spark, rows):
    out = []
    for r in rows:
        d = {
            "short_code": "a", "original_url": "", "ip_address": "", "user_agent": "", "referrer": "",
            "device_type": "desktop", "country": "", "city": "", "lat": 0.0, "lon": 0.0,
            "clicked_at": dt.datetime(2026, 3, 1, 12, tzinfo=UTC), "cache_hit": 1, "node_id": "", "region_id": "",
        }
        d.update(r)
        d["click_month"] = d["clicked_at"].year * 100 + d["clicked_at"].month
        out.append(tuple(d[f] for f in schemas.CLICK_FACTS.fieldNames()))
    return spark.createDataFrame(out, schemas.CLICK_FACTS)


def test_time_bounds(spark):
    facts = _facts(spark, [
        {"clicked_at": dt.datetime(2026, 3, 1, 12, 0, 45, tzinfo=UTC)},
        {"clicked_at": dt.datetime(2026, 3, 1, 12, 1, 5, tzinfo=UTC)},
    ])
    as_of = dt.datetime(2026, 3, 1, 13, 0, 30, tzinfo=UTC)
    series = analytics.clicks_over_time(analytics.minute_rollup(facts), as_of, hours=1).collect()
    assert [r["minute_label"] for r in series] == ["2026-03-01 12:01:00"]
    links = _links(spark, [(1, "a", "u", None, True, None, as_of)])
    last = analytics.clicks_last_minute(links, facts, dt.datetime(2026, 3, 1, 12, 1, 45, tzinfo=UTC)).collect()
    # The click exactly 60 s before as_of counts, and so does the later one.
    assert last[0]["clicks"] == 2
    assert analytics.clicks_last_minute(links, facts, dt.datetime(2026, 3, 1, 12, 2, 5, tzinfo=UTC)).collect()[0]["clicks"] == 1


def test_rounding_relabel_and_location_rules(spark):
    rows = [{"device_type": "bot"}] + [{"device_type": "desktop"}] * 31
    dev = {r["device_type"]: r["percentage"] for r in analytics.device_breakdown(_facts(spark, rows)).collect()}
    assert dev == {"bot": 3.12, "desktop": 96.88}
    refs = _facts(spark, [{"referrer": ""}, {"referrer": "Direct"}, {"referrer": ""}])
    top = analytics.top_referrers(refs).collect()
    assert [(r["referrer"], r["clicks"]) for r in top] == [("Direct", 3)]
    geo = _facts(spark, [{"lat": 51.48, "lon": 0.0, "city": "Greenwich"}, {"lat": 1.0, "lon": 2.0, "city": ""}])
    pts = analytics.recent_geo_points(geo).collect()
    assert [(r["lat"], r["lon"]) for r in pts] == [(1.0, 2.0)]
    share = _facts(spark, [{"lat": 1.0, "lon": 1.0, "city": "A"}] * 1 + [{"lat": 1.0, "lon": 1.0, "city": "B"}] * 15)
    got = {r["label"]: r["share"] for r in analytics.top_locations(share).collect()}
    assert got == {"A": 6.3, "B": 93.8}


def test_paging_clamps(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    links = _links(spark, [(i, f"c{i}", "u", None, True, None, t + dt.timedelta(seconds=i)) for i in range(250)])
    summary = registry.link_page_summary(links, page=0, limit=500).collect()[0]
    assert (summary["total"], summary["page"], summary["limit"], summary["pages"]) == (250, 1, 100, 3)
    page = registry.list_links(links, _facts(spark, []).limit(0), page=3, limit=100).collect()
    assert [r["position"] for r in page] == list(range(201, 251))
    assert page[0]["id"] == 49
    with pytest.raises(ValueError):
        registry.list_links(links, _facts(spark, []), page=1, limit=0)


def test_duplicate_codes_resolve_once(spark):
    t = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    # A made-up registry snapshot that breaks code uniqueness.
    links = _links(spark, [
        (7, "dup", "https://t.example/7", None, True, None, t),
        (3, "dup", "https://t.example/3", None, True, None, t),
    ])
    regions = spark.createDataFrame(DEFAULT_REGIONS, schemas.REGIONS)
    cmap = spark.createDataFrame([("US", "us-east")], schemas.COUNTRY_REGIONS)
    geo = spark.createDataFrame([], schemas.GEO_IPS)
    reqs = _requests(spark, [{"short_code": "dup", "requested_at": t}])
    got = traffic.resolve_redirects(reqs, links, geo, regions, cmap).collect()
    assert [(r["status"], r["link_id"]) for r in got] == [(301, 3)]
    assert registry.audit_constraints(spark.createDataFrame([], schemas.USERS), links).where(
        "rule = 'links_short_code_duplicate'"
    ).count() == 2
