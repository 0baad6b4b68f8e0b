"""Composite jobs checked against their parts or a brute-force computation."""

import datetime as dt

from pyspark.sql import functions as F

from linkpulse import jobs
from linkpulse.operators import analytics, codes, quota, registry, traffic
from linkpulse.plans import redirect_path
from linkpulse.sources.tables import read_table
from tests.compare import rows_of

ALPHABET = set("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def test_click_rate_history_brute_force(spark, sf001):
    facts = read_table(spark, sf001, "click_facts")
    as_of = facts.agg(F.unix_micros(F.max("clicked_at"))).first()[0]
    got = analytics.click_rate_history(facts, as_of).collect()
    last, first = as_of // 3_000_000, (as_of - 3_600_000_000) // 3_000_000 + 1
    clicks_by_code = {}
    for r in facts.select("short_code", F.unix_micros("clicked_at").alias("us")).collect():
        if (first * 3_000_000 - 60_000_000) <= r["us"] < as_of:
            clicks_by_code.setdefault(r["short_code"], []).append(r["us"])
    assert {r["short_code"] for r in got} == set(clicks_by_code)
    assert len(got) == len(clicks_by_code) * (last - first + 1)

    def sample(code, k):
        if k < first:
            return 0
        lo, hi = k * 3_000_000 - 60_000_000, k * 3_000_000
        return sum(1 for us in clicks_by_code[code] if lo <= us < hi)

    for r in got:
        k = int(r["tick"].timestamp()) // 3
        hist = [sample(r["short_code"], j) for j in range(k - 19, k + 1)]
        assert r["history"] == hist and r["clicks_per_minute"] == hist[-1]
        assert r["bars"] == [v / max(max(hist), 1) for v in hist]


def test_random_codes_are_free_distinct_and_stable(spark, sf001):
    a = rows_of(jobs.assign_random_codes(spark, sf001))
    b = rows_of(jobs.assign_random_codes(spark, sf001))
    assert a == b and a
    codes_ = [c for _, c in a]
    assert len(set(codes_)) == len(codes_)
    assert all(len(c) == 7 and set(c) <= ALPHABET for c in codes_)
    taken = {r["short_code"] for r in read_table(spark, sf001, "links").collect()}
    assert not (set(codes_) & taken)
    # Collisions are redrawn: a taken table holding every first draw forces retries.
    wanted = codes.validate_link_requests(read_table(spark, sf001, "link_requests")).where("valid AND custom_code IS NULL")
    forced = spark.createDataFrame([(c,) for c in codes_], "code string")
    redrawn = rows_of(codes.assign_random_codes(wanted, forced))
    assert not ({c for _, c in redrawn} & set(codes_))


def test_create_links_snapshot_has_no_violations(spark, sf001):
    links = read_table(spark, sf001, "links")
    outcomes, nxt = codes.create_links(links, read_table(spark, sf001, "link_requests"))
    out = outcomes.collect()
    created = [r for r in out if r["status"] == 201]
    max_id = links.agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in created) == list(range(max_id + 1, max_id + 1 + len(created)))
    order = sorted(created, key=lambda r: r["request_id"])
    assert all(r["short_url"] == "http://localhost:3000/" + r["short_code"] for r in created)
    assert len(order) == len(created)
    assert nxt.count() == links.count() + len(created)
    assert nxt.groupBy("short_code").count().where("count > 1").count() == 0
    assert nxt.groupBy("id").count().where("count > 1").count() == 0
    before = registry.audit_constraints(read_table(spark, sf001, "users"), links).count()
    after = registry.audit_constraints(read_table(spark, sf001, "users"), nxt).count()
    assert after == before
    statuses = {r["status"] for r in out}
    assert statuses <= {201, 400, 409} and len(out) == read_table(spark, sf001, "link_requests").count()


def test_redirect_log_combines_quota_and_outcome(spark, sf001):
    outcomes = jobs.process_redirect_log(spark, sf001)
    policy = quota.apply_quota_policy(read_table(spark, sf001, "requests")).select("request_id", "status", "retry_after")
    resolved = jobs.resolve_redirects(spark, sf001)
    want = resolved.join(policy.withColumnRenamed("status", "q"), "request_id").select(
        "request_id",
        F.when(F.col("q") == 429, 429).otherwise(F.col("status")).alias("status"),
        F.when(F.col("q").isNull(), F.col("location")).alias("location"),
        F.when(F.col("q") == 429, F.col("retry_after")).alias("retry_after"),
    )
    assert rows_of(outcomes) == rows_of(want)
    counts = jobs.redirect_status_counts(spark, sf001)
    assert counts.agg(F.sum("requests")).first()[0] == resolved.count()


def test_request_log_report_totals_equal_served(spark, sf001):
    rep = {r["short_code"]: r["total_clicks"] for r in jobs.request_log_report(spark, sf001).collect()}
    served = jobs.process_redirect_log(spark, sf001).where("status = 301").join(
        read_table(spark, sf001, "requests").select("request_id", "short_code"), "request_id"
    ).groupBy("short_code").count().collect()
    for r in served:
        if r["short_code"] in rep:
            assert rep[r["short_code"]] == r["count"]
    assert sum(rep.values()) <= sum(r["count"] for r in served)


def test_create_then_resolve_serves_new_links(spark, sf001):
    got = jobs.create_and_resolve_links(spark, sf001)
    assert got.count() == read_table(spark, sf001, "requests").where("route = 'redirect'").count()


def test_stream_redirect_events_are_admitted_served_redirects(spark, sf001):
    records = jobs.stream_redirect_events(spark, sf001)
    policy = jobs.stream_quota_policy(spark, sf001).where("NOT late AND allowed")
    resolved = traffic.resolve_redirects(*[read_table(spark, sf001, n) for n in ("requests", "links", "geo_ips", "regions", "country_regions")])
    served = resolved.where("status = 301").join(policy, "request_id", "left_semi")
    assert records.count() == served.count()


def test_deactivate_marks_only_matched(spark, sf001):
    links = read_table(spark, sf001, "links")
    outcomes, nxt = registry.deactivate_links(links, read_table(spark, sf001, "requests"))
    hit = {r["short_code"] for r in outcomes.where("status = 200").collect()}
    changed = nxt.join(links.select("id", F.col("is_active").alias("was")), "id").where("is_active <> was")
    assert {r["short_code"] for r in changed.collect()} <= hit
    assert nxt.where(F.col("short_code").isin(list(hit)) & F.col("is_active")).count() == 0
    assert nxt.count() == links.count()


def test_propagate_deletes_drops_only_unknown_codes(spark, sf001):
    links, users, facts = (read_table(spark, sf001, n) for n in ("links", "users", "click_facts"))
    nxt_links, nxt_facts = registry.propagate_deletes(links, users, facts)
    known = {r["short_code"] for r in links.collect()}
    assert nxt_facts.count() == facts.where(F.col("short_code").isin(list(known))).count()
    assert nxt_links.join(users, nxt_links.user_id == users.id, "left_anti").where("user_id IS NOT NULL").count() == 0


def test_redirect_log_sql(spark, sf001):
    from tests.compare import assert_same

    assert_same(jobs.process_redirect_log(spark, sf001), sf001, redirect_path.PROCESS_REDIRECT_LOG_SQL)
    assert_same(jobs.redirect_status_counts(spark, sf001), sf001, redirect_path.REDIRECT_STATUS_COUNTS_SQL)
