"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the service's tables from ``root`` (one Parquet file per
table, named after it) with declared schemas and returns the result
DataFrame lazily, except where its purpose is to write a store, which it
then reads back. Written stores go under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.operators import analytics, audience, clicks, codes, forecast, key_use, lost_traffic as lost, quota, registry, shards, traffic
from linkpulse.plans import redirect_path, reports, usage
from linkpulse.session import configure, new_work_dir
from linkpulse.sources import stores, tables
from linkpulse.sources.tables import read_table
from linkpulse.streaming import alerts, ingest, redirects
from linkpulse.streaming import quota as stream_quota
from linkpulse.streaming.sources import read_click_stream as _click_stream_view
from linkpulse.streaming.sources import table_stream
from linkpulse.timeutil import MICROS_PER_HOUR, month_of, resolve_as_of, ts_literal


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(configure(spark), root, name)


# ---------------------------------------------------------------- analytics


def minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and cache hits per link per minute of the stored history."""
    return analytics.minute_rollup(_t(spark, root, "click_facts"))


def clicks_over_time(spark: SparkSession, root: str, hours: int = 24, as_of=None) -> DataFrame:
    """Per-minute clicks of every link over the last ``hours`` before ``as_of``."""
    facts = _t(spark, root, "click_facts")
    as_of_us = resolve_as_of(as_of, facts)
    source = analytics.recent_minutes_source(facts, as_of_us, hours)
    return analytics.clicks_over_time(analytics.minute_rollup(source), as_of_us, hours)


def total_clicks(spark: SparkSession, root: str) -> DataFrame:
    """All-time clicks of every registered link, 0 when never clicked."""
    return analytics.total_clicks(_t(spark, root, "links"), _t(spark, root, "click_facts"))


def clicks_last_minute(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Clicks of every registered link in the minute up to ``as_of``."""
    facts = _t(spark, root, "click_facts")
    return analytics.clicks_last_minute(_t(spark, root, "links"), facts, resolve_as_of(as_of, facts))


def clicks_by_country(spark: SparkSession, root: str) -> DataFrame:
    """All-time clicks per link and stored country code, with shares."""
    return analytics.clicks_by_country(_t(spark, root, "click_facts"))


def device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and two-decimal percentage per device type of every link."""
    return analytics.device_breakdown(_t(spark, root, "click_facts"), 2)


def top_referrers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent referrers of every link (``''`` shown as Direct)."""
    return analytics.top_referrers(_t(spark, root, "click_facts"), k)


def recent_geo_points(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """The latest ``k`` located clicks of every link."""
    return analytics.recent_geo_points(_t(spark, root, "click_facts"), k)


def top_locations(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The ``k`` places with most located clicks per link, with shares."""
    return analytics.top_locations(_t(spark, root, "click_facts"), k)


def filter_clicks(spark: SparkSession, root: str, codes=None, hours=24, located=True, as_of=None) -> DataFrame:
    """Stored clicks sliced by codes, look-back and location."""
    facts = _t(spark, root, "click_facts")
    return analytics.filter_clicks(facts, resolve_as_of(as_of, facts), codes, hours, located)


def click_rate_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Sliding-minute click samples every 3 s over the last hour, with history bars."""
    facts = _t(spark, root, "click_facts")
    return analytics.click_rate_history(facts, resolve_as_of(as_of, facts))


# ------------------------------------------------------------------ reports


def link_report(spark: SparkSession, root: str, hours: int = 24, as_of=None) -> DataFrame:
    """One nested analytics report per registered link."""
    return reports.link_report(_t(spark, root, "links"), _t(spark, root, "click_facts"), hours, as_of)


def dashboard_report(spark: SparkSession, root: str, hours: int = 24, as_of=None) -> DataFrame:
    """The link report with one-decimal device shares and the latest located clicks."""
    return reports.dashboard_report(_t(spark, root, "links"), _t(spark, root, "click_facts"), hours, as_of)


def realtime_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per link: all-time total, the last hour per minute, and the report instant."""
    return reports.realtime_report(_t(spark, root, "links"), _t(spark, root, "click_facts"), as_of)


# ------------------------------------------------------------ click records


def decode_click_events(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record as a typed click event or a reject with its reason."""
    return clicks.decode_click_events(_t(spark, root, "click_messages"))


def enrich_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every valid topic record as a stored fact row."""
    return clicks.enrich_clicks(clicks.decode_click_events(_t(spark, root, "click_messages")))


def classify_user_agents(spark: SparkSession, root: str) -> DataFrame:
    """Device, browser and OS labels of every distinct user agent, with clicks."""
    return clicks.classify_user_agents(_t(spark, root, "click_facts"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected topic records per produce hour and reason, with their share."""
    return clicks.reject_summary(_t(spark, root, "click_messages"))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per produce hour: how far click times trail arrival (approximate quantiles)."""
    return clicks.ingest_lag_quantiles(_t(spark, root, "click_messages"))


# ----------------------------------------------------------------- registry



def link_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every link with all its columns and all-time click count."""
    return registry.link_click_counts(_t(spark, root, "links"), _t(spark, root, "click_facts"))


def link_details(spark: SparkSession, root: str) -> DataFrame:
    """Each looked-up code with its link and click count, or not found."""
    return registry.link_details(
        _t(spark, root, "requests"), _t(spark, root, "links"), _t(spark, root, "click_facts")
    )


def list_links(spark: SparkSession, root: str, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of links with click counts, newest first."""
    return registry.list_links(_t(spark, root, "links"), _t(spark, root, "click_facts"), page, limit)


def link_page_summary(spark: SparkSession, root: str, page: int = 1, limit: int = 20) -> DataFrame:
    """Total registered links and how many pages they fill."""
    return registry.link_page_summary(_t(spark, root, "links"), page, limit)


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows breaking key, uniqueness, not-null, length or reference rules."""
    return registry.audit_constraints(_t(spark, root, "users"), _t(spark, root, "links"))


def assign_short_codes(spark: SparkSession, root: str) -> DataFrame:
    """The Base62 code of every link id and whether the stored code is that form."""
    return codes.assign_short_codes(_t(spark, root, "links"))


def decode_short_codes(spark: SparkSession, root: str) -> DataFrame:
    """The id behind every code seen in the registry and request log."""
    return codes.decode_short_codes(_t(spark, root, "links"), _t(spark, root, "requests"))


def validate_link_requests(spark: SparkSession, root: str) -> DataFrame:
    """Link-creation bodies split into valid typed requests and rejects."""
    return codes.validate_link_requests(_t(spark, root, "link_requests")).drop("requested_at")


def find_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Requested custom codes already taken in the registry or earlier in the batch."""
    validated = codes.validate_link_requests(_t(spark, root, "link_requests"))
    return codes.find_code_conflicts(validated, _t(spark, root, "links"))


def assign_random_codes(spark: SparkSession, root: str, length: int = 7, seed: int = 0) -> DataFrame:
    """A free, reproducible 7-digit Base62 code for each request without a custom code."""
    requests = _t(spark, root, "link_requests")
    validated = codes.validate_link_requests(requests).where("valid")
    wanted = validated.where(F.col("custom_code").isNull())
    taken = _t(spark, root, "links").select(F.col("short_code").alias("code")).unionByName(
        codes.requested_custom_codes(requests)
    )
    return codes.assign_random_codes(wanted, taken, length, seed)


# ------------------------------------------------------------------ traffic


def _redirect_inputs(spark: SparkSession, root: str):
    return [_t(spark, root, n) for n in ("requests", "links", "geo_ips", "regions", "country_regions")]


def resolve_client_ip(spark: SparkSession, root: str) -> DataFrame:
    """Client IP of every request under the click, geo and quota profiles."""
    return traffic.resolve_client_ip(_t(spark, root, "requests"))


def flag_private_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client addresses with their request counts and internal flag."""
    return traffic.flag_private_ips(_t(spark, root, "requests"))


def geolocate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Location of every request by client IP, with fixed private and unknown values."""
    return traffic.geolocate_requests(_t(spark, root, "requests"), _t(spark, root, "geo_ips"))


def nearest_region(spark: SparkSession, root: str) -> DataFrame:
    """All serving regions ranked by distance from every geolocated address."""
    return traffic.nearest_region(_t(spark, root, "geo_ips"), _t(spark, root, "regions"))


def route_regions(spark: SparkSession, root: str, current_region: str = "us-east") -> DataFrame:
    """The serving region chosen for every request and how it was chosen."""
    return traffic.route_regions(
        _t(spark, root, "requests"), _t(spark, root, "geo_ips"), _t(spark, root, "regions"),
        _t(spark, root, "country_regions"), current_region,
    )


def resolve_redirects(spark: SparkSession, root: str, current_region: str = "us-east") -> DataFrame:
    """Outcome and target of every redirect request."""
    return traffic.resolve_redirects(*_redirect_inputs(spark, root), current_region)


def build_click_events(spark: SparkSession, root: str) -> DataFrame:
    """The click event of every served redirect."""
    return traffic.build_click_events(*_redirect_inputs(spark, root))


def region_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """How traffic splits across regions and decision kinds."""
    return traffic.region_traffic_share(
        _t(spark, root, "requests"), _t(spark, root, "geo_ips"), _t(spark, root, "regions"),
        _t(spark, root, "country_regions"),
    )


def unresolved_ips(spark: SparkSession, root: str) -> DataFrame:
    """Public client addresses without geolocation, with first and last sighting."""
    return traffic.unresolved_ips(_t(spark, root, "requests"), _t(spark, root, "geo_ips"))


# ------------------------------------------------------------------- shards


def assign_shards(spark: SparkSession, root: str) -> DataFrame:
    """Owner node of every link code on the current ring."""
    return shards.assign_shards(_t(spark, root, "links"), _t(spark, root, "nodes"))


def assign_replicas(spark: SparkSession, root: str, count: int = 3) -> DataFrame:
    """The first ``count`` distinct nodes clockwise from every link code."""
    return shards.assign_replicas(_t(spark, root, "links"), _t(spark, root, "nodes"), count)


def shard_moves(spark: SparkSession, root: str) -> DataFrame:
    """Link codes whose owner changes when nodes leave or join."""
    return shards.shard_moves(_t(spark, root, "links"), _t(spark, root, "nodes"))


def shard_load(spark: SparkSession, root: str) -> DataFrame:
    """Ring positions and owned codes per node of the current ring."""
    return shards.shard_load(_t(spark, root, "links"), _t(spark, root, "nodes"))


# ------------------------------------------------------------------- quotas


def rate_limit(spark: SparkSession, root: str, limit: int = 100, window_ms: int = 60_000) -> DataFrame:
    """Sliding-log quota decision for every logged request, per client IP."""
    return quota.rate_limit(_t(spark, root, "requests"), limit, window_ms)


def apply_quota_policy(spark: SparkSession, root: str) -> DataFrame:
    """The two-tier request quota and the create quota for every request."""
    return quota.apply_quota_policy(_t(spark, root, "requests")).select(*quota.POLICY_COLUMNS)


def quota_denials(spark: SparkSession, root: str) -> DataFrame:
    """Per quota key with denials: requests, denials, first denial, busiest minute."""
    return quota.quota_denials(quota.apply_quota_policy(_t(spark, root, "requests")))


# ------------------------------------------------------------ stores & paths




def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the stores; the rollup store has not been written yet and counts 0."""
    rollup_path = new_work_dir(spark, "minute_rollup_store")
    return tables.scan_tables(configure(spark), root, rollup_path)


def write_click_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact store after one append of the history, read back."""
    store = new_work_dir(spark, "click_facts_store")
    stores.write_click_facts(_t(spark, root, "click_facts"), store)
    return stores.read_click_facts(spark, store)


def export_click_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """The history as newline-delimited JSON lines."""
    out = new_work_dir(spark, "click_facts_ndjson")
    stores.export_click_ndjson(_t(spark, root, "click_facts"), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def _topic_facts(spark: SparkSession, root: str) -> DataFrame:
    return clicks.enrich_clicks(clicks.decode_click_events(_t(spark, root, "click_messages")))


def replay_clicks(spark: SparkSession, root: str, months=(202603,)) -> DataFrame:
    """The fact store after rebuilding chosen months from the retained topic."""
    store = new_work_dir(spark, "replay")
    stores.write_click_facts(_t(spark, root, "click_facts"), store)
    stores.replay_clicks(spark, _topic_facts(spark, root), store, months)
    return stores.read_click_facts(spark, store)


def compact_closed_months(spark: SparkSession, root: str, open_month=None) -> DataFrame:
    """The fact store after rewriting closed months, loaded in two parts, as one sorted version each."""
    facts = _t(spark, root, "click_facts")
    if open_month is None:
        open_month = month_of(resolve_as_of(None, facts))
    store = new_work_dir(spark, "compact")
    cached = F.col("cache_hit") == 1
    stores.write_click_facts(facts.where(cached), store)
    stores.write_click_facts(facts.where(~cached), store)
    stores.compact_closed_months(spark, store, int(open_month))
    return stores.read_click_facts(spark, store)


def maintain_fact_store(spark: SparkSession, root: str, open_month: int = 202603, months=(202603,)) -> DataFrame:
    """One fact store through its whole life, read back at the end.

    The history is loaded and compacted, the topic is ingested into the same
    store by a stream that stops and starts again, chosen months are replayed
    from the retained topic, and what arrived late in closed months is compacted.
    """
    store = new_work_dir(spark, "fact_store")
    stores.write_click_facts(_t(spark, root, "click_facts"), store)
    stores.compact_closed_months(spark, store, open_month)
    for _ in range(2):
        ingest.run_ingest_until_caught_up(table_stream(configure(spark), root, "click_messages"), ingest.IngestPaths(store))
    stores.replay_clicks(spark, _topic_facts(spark, root), store, months)
    stores.compact_closed_months(spark, store, open_month)
    return stores.read_click_facts(spark, store)


def merge_rollups(spark: SparkSession, root: str) -> DataFrame:
    """History rollup plus per-topic-partition partials of the topic clicks, merged and written.

    Each topic partition's clicks are rolled up on their own, as separate
    consumers would, so the same (link, minute) appears in several partials.
    """
    old = analytics.minute_rollup(_t(spark, root, "click_facts"))
    topic = clicks.enrich_clicks(clicks.decode_click_events(_t(spark, root, "click_messages")), keep=("partition",))
    per_partition = topic.groupBy("partition", "short_code", F.date_trunc("minute", "clicked_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("click_count"), F.sum("cache_hit").cast("bigint").alias("cache_hits")
    )
    out = new_work_dir(spark, "merged_rollup")
    analytics.merge_rollups(old, per_partition.drop("partition")).write.parquet(out)
    return tables.read_store(spark, out, schemas.MINUTE_ROLLUP)


def _snapshot_path(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name)


def create_links(spark: SparkSession, root: str, base_url: str = "http://localhost:3000") -> DataFrame:
    """Outcome of every creation request; the next registry snapshot is written."""
    outcomes, next_links = codes.create_links(_t(spark, root, "links"), _t(spark, root, "link_requests"), base_url)
    next_links.write.parquet(_snapshot_path(spark, "links_next"))
    return outcomes


def deactivate_links(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every delete request; the next registry snapshot is written."""
    outcomes, next_links = registry.deactivate_links(_t(spark, root, "links"), _t(spark, root, "requests"))
    next_links.write.parquet(_snapshot_path(spark, "links_next"))
    return outcomes


def propagate_deletes(spark: SparkSession, root: str) -> DataFrame:
    """The next registry snapshot with removals carried into dependent rows."""
    links_next, facts_next = registry.propagate_deletes(
        _t(spark, root, "links"), _t(spark, root, "users"), _t(spark, root, "click_facts")
    )
    links_path = _snapshot_path(spark, "links_next")
    links_next.write.parquet(links_path)
    stores.write_click_facts(facts_next, new_work_dir(spark, "click_facts_next"))
    return tables.read_store(spark, links_path, schemas.LINKS)


def create_and_resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Redirect outcomes against the registry after a bulk create."""
    _, next_links = codes.create_links(_t(spark, root, "links"), _t(spark, root, "link_requests"))
    path = _snapshot_path(spark, "links_next")
    next_links.write.parquet(path)
    snapshot = tables.read_store(spark, path, schemas.LINKS)
    return traffic.resolve_redirects(
        _t(spark, root, "requests"), snapshot, _t(spark, root, "geo_ips"), _t(spark, root, "regions"),
        _t(spark, root, "country_regions"),
    )


def _redirect_log(spark: SparkSession, root: str):
    work = new_work_dir(spark, "redirect_log")
    outcomes = redirect_path.process_redirect_log(f"{work}/outcomes", f"{work}/events", *_redirect_inputs(spark, root))
    return outcomes, f"{work}/events"


def process_redirect_log(spark: SparkSession, root: str) -> DataFrame:
    """Quota plus redirect outcome of every redirect request; click records written."""
    outcomes, _ = _redirect_log(spark, root)
    return outcomes.select(*redirect_path.OUTCOME_COLUMNS)


def redirect_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly redirect outcomes and their shares."""
    outcomes, _ = _redirect_log(spark, root)
    return redirect_path.redirect_status_counts(outcomes)


def request_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-link reports over the clicks the request log produced."""
    _, events = _redirect_log(spark, root)
    facts = new_work_dir(spark, "request_log_facts")
    return redirect_path.request_log_report(spark, events, facts, _t(spark, root, "links"))


def publish_click_events(spark: SparkSession, root: str) -> DataFrame:
    """Topic records of served redirects, written and read back."""
    served = traffic.resolve(*_redirect_inputs(spark, root)).where(F.col("status") == 301)
    events = served.select("request_id", "requested_at", *traffic.click_event_columns(served))
    out = new_work_dir(spark, "click_records")
    stores.write_click_records(stores.click_records(events, ["requested_at", "request_id"]), out, ["requested_at", "request_id"])
    return stores.read_published_records(spark, out)


# ---------------------------------------------------------------- streaming


def read_click_stream(spark: SparkSession, root: str) -> DataFrame:
    """The topic read as a stream from the earliest records, landed and read back."""
    work = new_work_dir(spark, "click_stream")
    view = _click_stream_view(table_stream(configure(spark), root, "click_messages"))
    q = (
        view.writeStream.format("parquet").option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return tables.read_store(spark, f"{work}/records", view.schema)


def _ingest(spark: SparkSession, root: str, *outputs: str) -> ingest.IngestPaths:
    paths = ingest.IngestPaths(new_work_dir(spark, "ingest"))
    ingest.run_ingest_until_caught_up(table_stream(configure(spark), root, "click_messages"), paths, outputs=outputs)
    return paths


def ingest_click_stream(spark: SparkSession, root: str) -> DataFrame:
    """The fact store after consuming the whole topic as a stream."""
    return ingest.ingested_facts(spark, _ingest(spark, root, "facts", "rollup", "rejects"))


def stream_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The minute rollup kept by the ingest stream, partials merged."""
    return ingest.merged_rollup(spark, _ingest(spark, root, "rollup"))


def live_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 60 s click counts every 3 s, from the ingest stream."""
    return ingest.live_click_rate(spark, _ingest(spark, root, "rates"))


def live_link_report(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Every link's report over history plus the streamed topic."""
    paths = ingest.IngestPaths(new_work_dir(spark, "live_report"))
    stream = table_stream(configure(spark), root, "click_messages")
    q = ingest.start_live_report(
        stream, _t(spark, root, "links"), _t(spark, root, "click_facts"), paths, hours, {"availableNow": True}
    )
    q.awaitTermination()
    return ingest.latest_report(spark, paths)


def stream_redirect_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Redirect outcomes decided by a stream over the request log."""
    work = new_work_dir(spark, "redirect_stream")
    live = table_stream(configure(spark), root, "requests")
    statics = [_t(spark, root, n) for n in ("links", "geo_ips", "regions", "country_regions")]
    outcomes = redirects.redirect_outcome_stream(live, *statics)
    q = redirects.start_redirect_outcomes(outcomes, f"{work}/outcomes", f"{work}/_checkpoint", {"availableNow": True})
    q.awaitTermination()
    return tables.read_store(spark, f"{work}/outcomes", outcomes.schema)


def _quota_stream(spark: SparkSession, root: str, policy: bool):
    paths = stream_quota.QuotaPaths(new_work_dir(spark, "quota_stream"))
    q = stream_quota.start_quota_stream(
        table_stream(configure(spark), root, "requests"), paths, policy, {"availableNow": True}
    )
    q.awaitTermination()
    stream_quota.finish(spark, paths, policy)
    return stream_quota, paths


def stream_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """The per-IP sliding-log quota decided by a stream, with late requests flagged."""
    mod, paths = _quota_stream(spark, root, policy=False)
    return mod.general_decisions(spark, paths).select(
        "request_id", "quota_key", "late", "allowed", "remaining", "reset_at", "retry_after"
    )


def stream_quota_policy(spark: SparkSession, root: str) -> DataFrame:
    """The two-tier plus create quota decided by a stream."""
    mod, paths = _quota_stream(spark, root, policy=True)
    return mod.policy_decisions(spark, paths).select("request_id", "late", "allowed", "status", "retry_after")


def stream_redirect_events(spark: SparkSession, root: str) -> DataFrame:
    """Click records of admitted, served redirects published by a stream."""
    paths = stream_quota.QuotaPaths(new_work_dir(spark, "redirect_events"))
    statics = [_t(spark, root, n) for n in ("links", "geo_ips", "regions", "country_regions")]
    publish = redirects.click_record_publisher(paths.store("events"), *statics)
    q = stream_quota.start_quota_stream(
        table_stream(configure(spark), root, "requests"), paths, True, {"availableNow": True}, publish=publish
    )
    q.awaitTermination()
    stream_quota.finish(spark, paths, True, publish=publish)
    return stores.read_published_records(spark, paths.store("events"))


def probe_routing(spark: SparkSession, root: str, ip: str | None = None, current_region: str = "us-east") -> DataFrame:
    """The routing test's answer for every logged request."""
    statics = [_t(spark, root, n) for n in ("geo_ips", "regions", "country_regions")]
    return traffic.probe_routing(_t(spark, root, "requests"), *statics, ip, current_region)


def campaign_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Links, clicks and top referrer hosts per campaign."""
    return usage.campaign_report(_t(spark, root, "links"), _t(spark, root, "click_facts"), k)


def account_report(spark: SparkSession, root: str) -> DataFrame:
    """Links, clicks, requests and refused requests of every account."""
    return usage.account_report(*[_t(spark, root, n) for n in ("users", "links", "click_facts", "requests")])


def service_level_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and latency per hour, route and lookup source."""
    return usage.service_level_report(_t(spark, root, "requests"), _t(spark, root, "responses"))


def cache_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly clicks, cache hits and hit rate of the link cache."""
    return analytics.cache_hit_rate(_t(spark, root, "click_facts"))


def shard_move_summary(spark: SparkSession, root: str) -> DataFrame:
    """Moved codes per (old node, new node) pair of a ring change."""
    return shards.shard_move_summary(_t(spark, root, "links"), _t(spark, root, "nodes"))


def referrer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """All-time clicks per link and referrer host, with shares."""
    return analytics.referrer_hosts(_t(spark, root, "click_facts"))


def device_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per link and day, clicks per device type and the day's bot share."""
    return analytics.device_trend(_t(spark, root, "click_facts"))


def audience_report(spark: SparkSession, root: str) -> DataFrame:
    """People instead of clicks: visitors, returning and newly brought ones of every link."""
    return audience.audience_report(_t(spark, root, "links"), _t(spark, root, "click_facts"))


def lost_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Dead links that still draw visitors, with reason, main referer and likely meant code."""
    return lost.lost_traffic(_t(spark, root, "requests"), _t(spark, root, "links"))


def backfill_locations(spark: SparkSession, root: str) -> DataFrame:
    """The fact store after clicks without a location took that of their address."""
    store = new_work_dir(spark, "backfill")
    stores.write_click_facts(_t(spark, root, "click_facts"), store)
    stores.backfill_locations(spark, store, _t(spark, root, "geo_ips"))
    return stores.read_click_facts(spark, store)


def forecast_region_load(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each region's expected clicks per hour for a week, beside what happened."""
    return forecast.forecast_region_load(_t(spark, root, "click_facts"), as_of)


def find_leaked_keys(spark: SparkSession, root: str, min_km: int = 500, max_kmh: float = 1000.0) -> DataFrame:
    """Accounts whose API key was used from places too far apart for the time between."""
    return key_use.find_leaked_keys(*[_t(spark, root, n) for n in ("users", "requests", "geo_ips")], min_km, max_kmh)


def reconcile_clicks(spark: SparkSession, root: str, current_region: str = "us-east") -> DataFrame:
    """Per link and hour, served redirects whose click is missing on the topic, and surplus clicks."""
    outcomes = redirect_path.redirect_outcomes(*_redirect_inputs(spark, root), current_region=current_region)
    return redirect_path.reconcile_clicks(outcomes, _t(spark, root, "requests"), _topic_facts(spark, root), current_region)


def active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per country over the last day, week and four weeks, day by day.

    The history is summarised first, then its last day as a new one.
    """
    facts = _t(spark, root, "click_facts")
    store = new_work_dir(spark, "visitor_days")
    last_day = resolve_as_of(None, facts) // (24 * MICROS_PER_HOUR) * (24 * MICROS_PER_HOUR)
    audience.store_visitor_days(facts.where(F.col("clicked_at") < ts_literal(last_day)), store)
    audience.store_visitor_days(facts, store)
    return audience.active_visitors(tables.read_store(spark, store, audience.VISITOR_DAYS))


def burn_rate_alerts(spark: SparkSession, root: str, threshold: float = 14.4) -> DataFrame:
    """Alerts for the times when the error budget burnt too fast, from both logs read as streams."""
    work = new_work_dir(spark, "burn_alerts")
    logs = [table_stream(configure(spark), root, name) for name in ("requests", "responses")]
    alerts.start_burn_alerts(*logs, work, threshold, {"availableNow": True}).awaitTermination()
    return alerts.latest_alerts(spark, work)
