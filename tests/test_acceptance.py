"""What counts as a valid JSON object or URL, reports without clicks, and splittable hot codes."""

import datetime as dt

import pytest

from linkpulse import schemas
from linkpulse.operators import codes, registry, traffic
from linkpulse.session import configure
from linkpulse.sources.tables import read_table

# Click events and request bodies made up for the tests.
EVENT = '{"shortCode":"a1","userAgent":"x","clickedAt":"2026-01-02T03:04:05.000Z"}'
BODY = '{"url":"https://a.example/p"}'


@pytest.fixture
def session(spark):
    return configure(spark)


def test_link_requests_need_one_object_and_a_host(session):
    bodies = {
        BODY: [],
        BODY.replace("{", '{"url":1,', 1): [],
        f"{BODY} xyz": ["body"],
        BODY + BODY: ["body"],
        '{"url":"https://user@/p"}': ["url"],
        '{"url":"https://user@host.example"}': [],
        '{"url":"https:///p"}': ["url"],
        '{"url":"https://h"}': [],
    }
    rows = [(i, dt.datetime(2026, 1, 2), b) for i, b in enumerate(bodies)]
    found = codes.validate_link_requests(session.createDataFrame(rows, schemas.TABLES["link_requests"])).orderBy("request_id").collect()
    assert [list(r.errors or []) for r in found] == list(bodies.values())


def test_hot_codes_can_be_split(session, sf001):
    """Both sides of the large joins are exchanges made for the join alone."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = {n: read_table(session, sf001, n) for n in ("links", "users", "click_facts", "requests", "geo_ips", "regions", "country_regions")}
        _, facts = registry.propagate_deletes(t["links"], t["users"], t["click_facts"])
        redirects = traffic.resolve(t["requests"], t["links"], t["geo_ips"], t["regions"], t["country_regions"])
        for df in (facts, redirects):
            lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
            at = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line and "short_code" in line)
            depth = lines[at].index("SortMergeJoin")
            sides = [i for i in range(at + 1, len(lines)) if lines[i][depth : depth + 3] in (":- ", "+- ")][:2]
            assert all("Sort " in lines[i] and "Exchange" in lines[i + 1] for i in sides), "\n".join(lines)
    finally:
        session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
