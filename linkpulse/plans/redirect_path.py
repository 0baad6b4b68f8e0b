"""The whole redirect path over a request log, and the jobs built on it.

Quota, location, region choice, lookup and outcome are decided for every
request in one plan; served requests become click records that can be read
back through the same decoder and enricher as the live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.operators import quota, traffic
from linkpulse.operators.clicks import decode_click_events, enrich_clicks
from linkpulse.plans import reports
from linkpulse.sources import stores
from linkpulse.sources.tables import read_store

OUTCOME_COLUMNS = ["request_id", "status", "location", "retry_after"]


def redirect_outcomes(requests, links, geo_ips, regions, country_regions, current_region=traffic.DEFAULT_REGION, node_id=traffic.DEFAULT_NODE) -> DataFrame:
    """Per redirect request: status (429 from the quota first), location, retry delay,
    and the click event fields for served requests (null otherwise)."""
    policy = quota.apply_quota_policy(requests).select(
        "request_id", F.col("status").alias("_quota_status"), F.col("retry_after").alias("_quota_retry")
    )
    resolved = traffic.resolve(requests, links, geo_ips, regions, country_regions, current_region)
    joined = resolved.join(policy, "request_id", "left")
    throttled = F.coalesce(F.col("_quota_status") == 429, F.lit(False))
    status = F.when(throttled, F.lit(429)).otherwise(F.col("status"))
    served = status == 301
    events = traffic.click_event_columns(joined, node_id, current_region)
    return joined.select(
        "request_id",
        "requested_at",
        status.alias("status"),
        F.when(~throttled, F.col("location")).alias("location"),
        F.when(throttled, F.col("_quota_retry")).alias("retry_after"),
        *[F.when(served, e).alias(name) for e, name in zip(events, schemas.CLICK_EVENT_FIELDS)],
    )


def process_redirect_log(outcomes_path: str, events_path: str, requests, links, geo_ips, regions, country_regions) -> DataFrame:
    """Write the per-request outcome table and click records for served requests.

    The outcome table is written once and the records are derived from it, so
    the quota fold and the joins run a single time. Returns the outcome table
    read back.
    """
    spark = requests.sparkSession
    outcomes = redirect_outcomes(requests, links, geo_ips, regions, country_regions)
    outcomes.write.mode("errorifexists").parquet(outcomes_path)
    stored = spark.read.parquet(outcomes_path)
    served = stored.where(F.col("status") == 301)
    records = stores.click_records(served, ["requested_at", "request_id"])
    stores.write_click_records(records, events_path, ["requested_at", "request_id"])
    return stored


def redirect_status_counts(outcomes: DataFrame) -> DataFrame:
    """Hourly count of redirect outcomes and each outcome's share of the hour."""
    counted = outcomes.groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = F.sum("requests").over(Window.partitionBy("hour"))
    return counted.select("hour", "status", "requests", (F.col("requests") / total).cast("double").alias("share"))


def reconcile_clicks(outcomes: DataFrame, requests: DataFrame, published: DataFrame, region: str = traffic.DEFAULT_REGION) -> DataFrame:
    """Links and hours in which served redirects and the clicks on the topic differ in number.

    ``outcomes`` are those of ``redirect_outcomes``, ``published`` the topic's enriched
    clicks, of which those of ``region`` count. Only the hours that ``requests`` covers are
    compared. Both sides are counted before they meet.
    """

    def counted(rows: DataFrame, code: str, at: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(code).alias("short_code"), F.date_trunc("hour", at).alias("hour")).agg(F.count(F.lit(1)).alias(name))

    served = counted(outcomes.where("status = 301"), "shortCode", "requested_at", "served")
    found = counted(published.where(F.col("region_id") == region), "short_code", "clicked_at", "published")
    first, last = requests.agg(*[F.unix_micros(F.date_trunc("hour", f("requested_at"))) for f in (F.min, F.max)]).first()
    both = served.join(found, ["short_code", "hour"], "full").fillna(0, ["served", "published"])
    lost = F.col("served") - F.col("published")
    return both.where((lost != 0) & F.unix_micros("hour").between(first, last)).select(
        "short_code", "hour", "served", "published", F.greatest(lost, F.lit(0)).alias("missing"), F.greatest(-lost, F.lit(0)).alias("surplus")
    )


def records_as_messages(records: DataFrame) -> DataFrame:
    """Click records shaped like topic messages, so the topic decoder can read them."""
    produced = F.get(F.filter("headers", lambda h: h["key"] == "produced-at"), 0)["value"].cast("string")
    return records.select(
        "key",
        "value",
        F.lit("click-events").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.timestamp_millis(produced.cast("bigint")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "headers",
    )


def request_log_report(spark: SparkSession, events_path: str, facts_path: str, links: DataFrame, hours: int = 24) -> DataFrame:
    """Per-link reports over the clicks a request log produced.

    The published records are consumed like the live topic: decoded, enriched
    and appended to a fact store at ``facts_path``; the report reads that store.
    """
    # Reports do not depend on the order of clicks.
    records = read_store(spark, events_path, stores.PUBLISHED_RECORDS).select("key", "value", "headers")
    stores.write_click_facts(enrich_clicks(decode_click_events(records_as_messages(records))), facts_path)
    return reports.link_report(links, stores.read_click_facts(spark, facts_path), hours)


# Reference SQL (DuckDB, tables registered as views under their names).


def _outcomes_sql() -> str:
    from linkpulse.operators.quota import _POLICY
    from linkpulse.operators.traffic import _RESOLVED

    return f"""{_POLICY},
resolved AS ({_RESOLVED}),
outcomes AS (
  SELECT r.request_id, r.requested_at,
         CASE WHEN p.status = 429 THEN 429 ELSE r.status END AS status,
         CASE WHEN p.status = 429 THEN NULL ELSE r.location END AS location,
         CASE WHEN p.status = 429 THEN p.retry_after END AS retry_after
  FROM resolved r JOIN policy p USING (request_id)
)"""


PROCESS_REDIRECT_LOG_SQL = f"""{_outcomes_sql()}
SELECT request_id, status, location, retry_after FROM outcomes
"""

REDIRECT_STATUS_COUNTS_SQL = f"""{_outcomes_sql()}
SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour, status, count(*)::BIGINT AS requests,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY date_trunc('hour', requested_at AT TIME ZONE 'UTC')) AS share
FROM outcomes GROUP BY 1, 2
"""
