"""Reports on how campaigns, accounts and the service itself are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators import quota

ERROR_BUDGET = 0.001  # the share of requests that may fail


def campaign_of(url: Column) -> Column:
    """The decoded ``utm_campaign`` value of a URL, null if it is missing or empty."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    raw = F.regexp_extract(query, r"(?:^|&)utm_campaign(?:=([^&]*))?(?=&|\z)", 1)
    # A percent sign that starts no escape stands for itself.
    escaped = F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.when(raw != "", F.url_decode(escaped))


def referrer_host(referrer: Column) -> Column:
    """Lower-cased host of a referrer, ``Direct`` for none, null where there is no host."""
    authority = F.regexp_extract(referrer, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.regexp_extract(authority, r"(?s)^(?:.*@)?(\[[^\]]*\]|[^:@]*)", 1)
    return F.when(referrer.isin("", "Direct"), "Direct").when(host != "", F.lower(host))


def campaign_report(links: DataFrame, facts: DataFrame, k: int = 10) -> DataFrame:
    """Links, clicks and the ``k`` top referrer hosts of every campaign named in target URLs.

    Clicks are counted per code and host before they meet the campaigns, so a
    link with very many clicks is a few rows by then.
    """
    tagged = links.select("short_code", campaign_of(F.col("original_url")).alias("campaign")).where("campaign IS NOT NULL")
    hosts = facts.groupBy("short_code", referrer_host(F.col("referrer")).alias("host")).agg(F.count(F.lit(1)).alias("n"))
    counted = tagged.distinct().join(hosts, "short_code").groupBy("campaign", "host").agg(F.sum("n").alias("clicks"))
    best = Window.partitionBy("campaign").orderBy(F.desc("clicks"), "host")
    top = (
        counted.where("host IS NOT NULL")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .groupBy("campaign")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "host", "clicks"))).alias("ranked"))
        .select("campaign", F.transform("ranked", lambda r: F.struct(r["host"].alias("host"), r["clicks"].alias("clicks"))).alias("hosts"))
    )
    sizes = tagged.groupBy("campaign").agg(F.count(F.lit(1)).alias("links"))
    totals = counted.groupBy("campaign").agg(F.sum("clicks").alias("clicks"))
    return (
        sizes.join(totals, "campaign", "left")
        .join(top, "campaign", "left")
        .select(
            "campaign",
            "links",
            F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
            F.coalesce("hosts", F.array().cast("array<struct<host:string,clicks:bigint>>")).alias("referrer_hosts"),
        )
    )


def account_report(users: DataFrame, links: DataFrame, facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per account: its links, their clicks, and the requests made and refused with its API key."""
    owned = links.groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("links"), F.count_if("is_active").alias("active_links")
    )
    per_code = facts.groupBy("short_code").agg(F.count(F.lit(1)).alias("n"))
    clicked = (
        links.select(F.col("user_id").alias("id"), "short_code").distinct().join(per_code, "short_code").groupBy("id").agg(F.sum("n").alias("clicks"))
    )
    keyed = requests.where("api_key <> ''").select("request_id", "api_key", "requested_at")
    decisions = quota.apply_quota_policy(requests).select("request_id", "allowed")
    used = (
        keyed.join(decisions, "request_id")
        .groupBy("api_key")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("allowed")).alias("denied"), F.max("requested_at").alias("last_request_at"))
    )
    counts = ["links", "active_links", "clicks", "requests", "denied"]
    return (
        users.join(owned, "id", "left")
        .join(clicked, "id", "left")
        .join(used, "api_key", "left")
        .select("id", "email", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts], "last_request_at")
    )


def service_level_report(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per hour, route and lookup source: requests, errors, error budget burn and latency in milliseconds.

    Percentiles are values of the group within a ten-thousandth of its ranks.
    """
    answers = responses.select("request_id", "duration_us", "server_error", F.lit(True).alias("answered"))
    latency = F.col("duration_us") / 1000
    grouped = (
        requests.join(answers, "request_id", "left")
        .groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "route", F.coalesce("source", F.lit("")).alias("source"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("answered").isNull()).alias("unanswered"),
            F.count_if("server_error").alias("errors"),
            F.percentile_approx(latency, [0.5, 0.9, 0.99], 10_000).alias("p"),
            F.max(latency).alias("max_ms"),
        )
    )
    ratio = F.col("errors") / F.col("requests")
    return grouped.select(
        "hour", "route", "source", "requests", "unanswered", "errors",
        ratio.alias("error_ratio"), (ratio / F.lit(ERROR_BUDGET)).alias("burn_rate"),
        *[F.col("p")[i].alias(name) for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])], "max_ms",
    )


# Reference SQL (DuckDB, tables registered as views under their names).

CAMPAIGN_REPORT_SQL = r"""
WITH query AS (
  SELECT short_code, regexp_extract(split_part(original_url, '#', 1), '^[^?]*\?(.*)$', 1, 's') AS q FROM links
), first_value AS (
  SELECT short_code, list_filter(string_split(q, '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1] AS p FROM query
), tagged AS (
  SELECT short_code, url_decode(replace(substr(p, 14), '+', ' ')) AS campaign FROM first_value WHERE length(p) > 13
), clicked AS (
  SELECT campaign, CASE WHEN referrer IN ('', 'Direct') THEN 'Direct'
    ELSE lower(regexp_extract(referrer, '^.*?://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:@]*)', 1)) END AS host
  FROM (SELECT DISTINCT * FROM tagged) JOIN click_facts USING (short_code)
), ranked AS (
  SELECT campaign, host, count(*)::BIGINT AS clicks,
         row_number() OVER (PARTITION BY campaign ORDER BY count(*) DESC, host) AS rank
  FROM clicked WHERE host <> '' GROUP BY campaign, host
), totals AS (
  SELECT campaign, count(*)::BIGINT AS clicks FROM clicked GROUP BY 1
), tops AS (
  SELECT campaign, list({'host': host, 'clicks': clicks} ORDER BY rank) AS hosts FROM ranked WHERE rank <= 10 GROUP BY 1
), sizes AS (
  SELECT campaign, count(*)::BIGINT AS links FROM tagged GROUP BY 1
)
SELECT campaign, links, coalesce(clicks, 0)::BIGINT AS clicks, coalesce(hosts, []) AS referrer_hosts
FROM sizes LEFT JOIN totals USING (campaign) LEFT JOIN tops USING (campaign)
"""

ACCOUNT_REPORT_SQL = f"""
WITH decision AS ({quota.APPLY_QUOTA_POLICY_SQL}),
made AS (
  SELECT api_key, count(*) AS requests, count(*) FILTER (NOT allowed) AS denied, max(requested_at) AT TIME ZONE 'UTC' AS last_request_at
  FROM requests JOIN decision USING (request_id) WHERE api_key <> '' GROUP BY 1
), clicked AS (
  SELECT user_id, count(*) AS clicks
  FROM (SELECT DISTINCT user_id, short_code FROM links) JOIN click_facts USING (short_code) GROUP BY 1
), owned AS (
  SELECT user_id, count(*) AS links, count(*) FILTER (is_active) AS active_links FROM links GROUP BY 1
)
SELECT u.id, email, coalesce(links, 0)::BIGINT AS links, coalesce(active_links, 0)::BIGINT AS active_links,
  coalesce(clicks, 0)::BIGINT AS clicks, coalesce(requests, 0)::BIGINT AS requests, coalesce(denied, 0)::BIGINT AS denied, last_request_at
FROM users u LEFT JOIN owned o ON o.user_id = u.id LEFT JOIN clicked c ON c.user_id = u.id LEFT JOIN made m ON m.api_key = u.api_key
"""
