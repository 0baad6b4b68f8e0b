"""Reports on campaigns, accounts and service levels, and the routing test."""

import math

import pytest
from pyspark.sql import functions as F

from linkpulse import jobs
from linkpulse.operators import traffic
from linkpulse.plans import usage
from linkpulse.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize(
    "name, sql",
    [
        ("campaign_report", usage.CAMPAIGN_REPORT_SQL),
        ("account_report", usage.ACCOUNT_REPORT_SQL),
        ("probe_routing", traffic.PROBE_ROUTING_SQL),
        ("route_regions", traffic.ROUTE_REGIONS_SQL),
    ],
)
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)


def test_campaigns_and_hosts_are_read_as_written(spark):
    urls = {
        "https://a.example/?utm_campaign=Spring+Sale%21&utm_campaign=x": "Spring Sale!",
        "https://a.example/?q=1&utm_campaign=caf%C3%A9#utm_campaign=y": "café",
        "https://a.example/?utm_campaign=50%": "50%",
        "https://a.example/?utm_campaign=&utm_campaign=x": None,
        "https://a.example/?xutm_campaign=x&utm_campaigns=y": None,
        "https://a.example/#?utm_campaign=x": None,
    }
    rows = spark.createDataFrame(list(urls.items()), "url string, want string")
    assert rows.where(~usage.campaign_of(F.col("url")).eqNullSafe(F.col("want"))).collect() == []
    hosts = {
        "": "Direct",
        "Direct": "Direct",
        "https://me:pw@News.example:8080/a@b": "news.example",
        "http://[2001:DB8::1]:80/": "[2001:db8::1]",
        "android-app://com.example.reader": "com.example.reader",
        "no address": None,
    }
    rows = spark.createDataFrame(list(hosts.items()), "referrer string, want string")
    assert rows.where(~usage.referrer_host(F.col("referrer")).eqNullSafe(F.col("want"))).collect() == []


def test_service_levels_match_brute_force(spark, sf001):
    answers = {r["request_id"]: r for r in read_table(spark, sf001, "responses").collect()}
    groups = {}
    hour = F.date_trunc("hour", "requested_at").alias("hour")
    for r in read_table(spark, sf001, "requests").select("request_id", hour, "route", "source").collect():
        groups.setdefault((r["hour"], r["route"], r["source"] or ""), []).append(answers.get(r["request_id"]))
    got = jobs.service_level_report(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        found = groups[r["hour"], r["route"], r["source"]]
        errors = sum(1 for a in found if a and a["server_error"])
        assert (r["requests"], r["unanswered"], r["errors"]) == (len(found), found.count(None), errors)
        assert math.isclose(r["burn_rate"], errors / len(found) / 0.001, abs_tol=1e-9)
        times = sorted(a["duration_us"] / 1000 for a in found if a and a["duration_us"] is not None)
        assert r["max_ms"] == (times[-1] if times else None)
        for q, value in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            ranks = [i for i, t in enumerate(times, 1) if t == value]
            assert not times or min(abs(i - math.ceil(q * len(times))) for i in ranks) <= max(1, len(times) / 1000)


def test_country_map_may_be_large(spark, sf001):
    statics = [read_table(spark, sf001, n) for n in ("requests", "geo_ips", "regions", "country_regions")]
    # Made-up countries beside the real ones.
    more = spark.range(20_000).select(F.concat(F.lit("Z"), "id").alias("country_code"), F.lit("us-east").alias("region_id"))
    routed = traffic.route_regions(*statics[:3], statics[3].unionByName(more))
    assert_same(routed, sf001, traffic.ROUTE_REGIONS_SQL)
