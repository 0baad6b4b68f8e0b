"""Per-link click analytics over the fact store and the minute rollup.

Every operator answers for all links at once: ``short_code`` is a grouping
key, and one link is just a filter. Aggregation always happens before any
window or join, so a very hot link is reduced map-side to a handful of rows
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import second_text
from linkpulse.timeutil import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    ceil_to,
    month_of,
    to_micros,
    ts_literal,
)


def _count() -> Column:
    return F.count(F.lit(1))


def located(df: DataFrame) -> DataFrame:
    """Rows with both coordinates non-zero."""
    return df.where((F.col("lat") != 0) & (F.col("lon") != 0))


def clicks_since(facts: DataFrame, since_micros: int) -> DataFrame:
    """Facts with ``clicked_at >= since``, also bounded on the month partition.

    Catalyst does not derive a ``click_month`` bound from a ``clicked_at``
    predicate, so both are stated: the month prunes partitions, the instant
    prunes row groups.
    """
    return facts.where(
        (F.col("click_month") >= F.lit(month_of(since_micros)))
        & (F.col("clicked_at") >= ts_literal(since_micros))
    )


def minute_rollup(facts: DataFrame) -> DataFrame:
    """Clicks and cache hits per link per minute; empty minutes have no row."""
    return facts.groupBy(
        "short_code", F.date_trunc("minute", "clicked_at").alias("minute")
    ).agg(
        _count().alias("click_count"),
        F.sum("cache_hit").cast("bigint").alias("cache_hits"),
    )


def merge_rollups(*partials: DataFrame) -> DataFrame:
    """Fold partial rollups into one row per (link, minute) by summing."""
    merged = partials[0].select("short_code", "minute", "click_count", "cache_hits")
    for part in partials[1:]:
        merged = merged.unionByName(part.select("short_code", "minute", "click_count", "cache_hits"))
    return merged.groupBy("short_code", "minute").agg(
        F.sum("click_count").cast("bigint").alias("click_count"),
        F.sum("cache_hits").cast("bigint").alias("cache_hits"),
    )


def series_cutoff(as_of, hours: int) -> int:
    if hours is None or hours <= 0:
        raise ValueError("hours must be a positive number")
    return to_micros(as_of) - int(hours) * MICROS_PER_HOUR


def recent_minutes_source(facts: DataFrame, as_of, hours: int) -> DataFrame:
    """Only the facts whose minute can reach the look-back window.

    ``date_trunc('minute', t) >= cutoff`` holds exactly when ``t`` is at or after
    the cutoff rounded up to a whole minute, so this filter is exact.
    """
    first_minute = ceil_to(series_cutoff(as_of, hours), MICROS_PER_MINUTE)
    return clicks_since(facts, first_minute)


def clicks_over_time(rollup: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Per-minute clicks of every link with ``minute >= as_of - hours``, numbered in time order."""
    cutoff = series_cutoff(as_of, hours)
    recent = rollup.where(F.col("minute") >= ts_literal(cutoff))
    merged = recent.groupBy("short_code", "minute").agg(
        F.sum("click_count").cast("bigint").alias("click_count"),
        F.sum("cache_hits").cast("bigint").alias("cache_hits"),
    )
    order = Window.partitionBy("short_code").orderBy("minute")
    return merged.select(
        "short_code",
        "minute",
        second_text(F.col("minute")).alias("minute_label"),
        F.row_number().over(order).alias("position"),
        "click_count",
        "cache_hits",
    )


def click_totals(facts: DataFrame) -> DataFrame:
    """All-time clicks per stored code (codes absent from the registry included)."""
    return facts.groupBy("short_code").agg(_count().alias("total_clicks"))


def total_clicks(links: DataFrame, facts: DataFrame) -> DataFrame:
    """All-time clicks of every registered link, 0 for links never clicked."""
    totals = click_totals(facts)
    return links.select("id", "short_code").join(totals, "short_code", "left").select(
        "id", "short_code", F.coalesce("total_clicks", F.lit(0)).cast("bigint").alias("total_clicks")
    )


def clicks_last_minute(links: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Clicks of every registered link at or after ``as_of - 60 s`` (no upper bound)."""
    since = to_micros(as_of) - 60 * MICROS_PER_SECOND
    counts = clicks_since(facts, since).groupBy("short_code").agg(_count().alias("clicks"))
    return links.select("id", "short_code").join(counts, "short_code", "left").select(
        "id", "short_code", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks")
    )


def clicks_by_country(facts: DataFrame) -> DataFrame:
    """Clicks per link and stored country code, with the share of the link's clicks."""
    counts = facts.groupBy("short_code", "country").agg(_count().alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("short_code"))
    return counts.select(
        "short_code", "country", "clicks", (F.col("clicks") / total).cast("double").alias("share")
    )


def percent_half_even(part: Column, whole: Column, decimals: int) -> Column:
    """``part * 100 / whole`` rounded to ``decimals`` places, ties to even on the scaled value."""
    scale = float(10**decimals)
    return F.rint(part.cast("double") * 100.0 / whole * scale) / scale


def device_counts(facts: DataFrame) -> DataFrame:
    """Clicks per (link, device type); additive, so partial counts can be summed."""
    return facts.groupBy("short_code", "device_type").agg(_count().alias("clicks"))


def rank_devices(counts: DataFrame, decimals: int = 2) -> DataFrame:
    """Percentage and rank of each device type per link from (possibly partial) counts."""
    merged = counts.groupBy("short_code", "device_type").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("short_code"))
    rank = F.row_number().over(
        Window.partitionBy("short_code").orderBy(F.desc("clicks"), F.asc("device_type"))
    )
    return merged.select(
        "short_code",
        "device_type",
        "clicks",
        percent_half_even(F.col("clicks"), total, decimals).alias("percentage"),
        rank.alias("rank"),
    )


def device_breakdown(facts: DataFrame, decimals: int = 2) -> DataFrame:
    """Clicks and percentage per device type of every link, ranked largest first."""
    return rank_devices(device_counts(facts), decimals)


def referrer_label(referrer: Column, width: int = 30) -> Column:
    """The referrer cut to ``width`` characters plus an ellipsis when longer."""
    return F.when(F.length(referrer) <= width, referrer).otherwise(
        F.concat(F.substring(referrer, 1, width), F.lit("…"))
    )


def referrer_counts(facts: DataFrame) -> DataFrame:
    """Clicks per (link, referrer) with ``''`` relabelled ``Direct``; additive."""
    ref = F.when(F.col("referrer") == "", F.lit("Direct")).otherwise(F.col("referrer"))
    return facts.groupBy("short_code", ref.alias("referrer")).agg(_count().alias("clicks"))


def rank_referrers(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent referrers per link from (possibly partial) counts.

    The rank filter sits right on top of ``row_number``, so Spark inserts a
    per-partition group limit before the shuffle.
    """
    merged = counts.groupBy("short_code", "referrer").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    rank = F.row_number().over(
        Window.partitionBy("short_code").orderBy(F.desc("clicks"), F.asc("referrer"))
    )
    return (
        merged.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(
            "short_code",
            "rank",
            "referrer",
            referrer_label(F.col("referrer")).alias("label"),
            "clicks",
        )
    )


def top_referrers(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent referrers of every link; ``''`` counts as ``Direct``."""
    return rank_referrers(referrer_counts(facts), k)


# Tasks that share the first cut of a link's latest clicks.
_CUTS = 256


def recent_geo_points(facts: DataFrame, k: int = 500) -> DataFrame:
    """The latest ``k`` located clicks of every link, newest first.

    Every scan task sends up to ``k`` clicks of a hot link. They are cut to ``k``
    in several tasks, by the scan task they come from, before one task ranks the rest.
    """
    newest = [F.desc("clicked_at"), "lat", "lon", "country", "city"]
    points = located(facts).select(
        "short_code", "lat", "lon", "country", "city", "clicked_at", (F.spark_partition_id() % _CUTS).alias("_cut")
    )
    for keys in (["short_code", "_cut"], ["short_code"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest))
        points = points.withColumn("rank", rank).where(F.col("rank") <= k)
    return points.select("short_code", "rank", "lat", "lon", "country", "city", "clicked_at")


def share_half_up(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` at one decimal, halves rounded up."""
    return F.floor(part.cast("double") * 1000.0 / whole + 0.5) / 10.0


def top_locations(facts: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` places with most located clicks per link, share taken before the cut."""
    counts = located(facts).groupBy("short_code", "country", "city").agg(_count().alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("short_code"))
    rank = F.row_number().over(
        Window.partitionBy("short_code").orderBy(F.desc("clicks"), "country", "city")
    )
    label = (
        F.when(F.col("city") != "", F.col("city"))
        .when(F.col("country") != "", F.col("country"))
        .otherwise(F.lit("Unknown"))
    )
    return (
        counts.select("short_code", "country", "city", "clicks", total.alias("located"), rank.alias("rank"))
        .where(F.col("rank") <= k)
        .select(
            "short_code",
            "rank",
            "country",
            "city",
            label.alias("label"),
            "clicks",
            share_half_up(F.col("clicks"), F.col("located")).alias("share"),
        )
    )


def filter_clicks(
    facts: DataFrame, as_of, codes=None, hours=24, located_only: bool = True
) -> DataFrame:
    """Facts of the given codes, within an inclusive look-back, optionally located only."""
    out = facts
    if codes is not None:
        out = out.where(F.col("short_code").isin(list(codes)))
    if hours is not None:
        out = clicks_since(out, series_cutoff(as_of, hours))
    if located_only:
        out = located(out)
    return out


TICK_SECONDS = 3
SAMPLE_TICKS = 20  # 60 s of 3 s ticks


def click_rate_history(facts: DataFrame, as_of, span_seconds: int = 3600) -> DataFrame:
    """Sliding-minute click samples every 3 s over the last hour, with a 20-tick history.

    Clicks are counted once into 3 s buckets; a tick's sample is the sum of the
    20 buckets before it, so no click is fanned out to 20 windows. The tick grid
    is generated only for links active in the period.
    """
    tick_us = TICK_SECONDS * MICROS_PER_SECOND
    as_of_us = to_micros(as_of)
    last_tick = as_of_us // tick_us
    first_tick = (as_of_us - span_seconds * MICROS_PER_SECOND) // tick_us + 1
    lower_us = first_tick * tick_us - 60 * MICROS_PER_SECOND

    window = clicks_since(facts, lower_us).where(F.col("clicked_at") < ts_literal(as_of_us))
    bucket = F.floor(F.unix_micros("clicked_at") / F.lit(tick_us)).cast("bigint")
    buckets = window.groupBy("short_code", bucket.alias("bucket")).agg(_count().alias("n"))

    # Each bucket b counts toward the 20 ticks b+1 .. b+20 of the hour.
    contributions = buckets.select(
        "short_code",
        F.explode(F.sequence(F.col("bucket") + 1, F.col("bucket") + SAMPLE_TICKS)).alias("tick_no"),
        "n",
    ).where((F.col("tick_no") >= first_tick) & (F.col("tick_no") <= last_tick))
    samples = contributions.groupBy("short_code", "tick_no").agg(F.sum("n").alias("sample"))

    grid = (
        buckets.select("short_code")
        .distinct()
        .select("short_code", F.explode(F.sequence(F.lit(first_tick).cast("bigint"), F.lit(last_tick).cast("bigint"))).alias("tick_no"))
    )
    filled = grid.join(samples, ["short_code", "tick_no"], "left").select(
        "short_code", "tick_no", F.coalesce("sample", F.lit(0)).cast("bigint").alias("sample")
    )
    w = Window.partitionBy("short_code").orderBy("tick_no").rowsBetween(-(SAMPLE_TICKS - 1), 0)
    seen = F.collect_list("sample").over(w)
    pad = F.array_repeat(F.lit(0).cast("bigint"), F.greatest(F.lit(SAMPLE_TICKS) - F.size(seen), F.lit(0)))
    history = F.concat(pad, seen)
    return filled.select(
        "short_code",
        F.timestamp_micros(F.col("tick_no") * F.lit(tick_us).cast("bigint")).alias("tick"),
        F.col("sample").alias("clicks_per_minute"),
        history.alias("history"),
    ).select(
        "short_code",
        "tick",
        "clicks_per_minute",
        "history",
        F.transform("history", lambda v: v / F.greatest(F.array_max("history"), F.lit(1)).cast("double")).alias("bars"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the default-parameter jobs return; the test suite compares against it.

MINUTE_ROLLUP_SQL = """
SELECT short_code,
       date_trunc('minute', clicked_at AT TIME ZONE 'UTC') AS minute,
       count(*)::BIGINT AS click_count,
       sum(cache_hit)::BIGINT AS cache_hits
FROM click_facts
GROUP BY 1, 2
"""

CLICKS_OVER_TIME_SQL = """
WITH bound AS (
  SELECT max(clicked_at AT TIME ZONE 'UTC') - INTERVAL 24 HOUR AS cutoff FROM click_facts
), rollup AS (
  SELECT short_code, date_trunc('minute', clicked_at AT TIME ZONE 'UTC') AS minute,
         count(*)::BIGINT AS click_count, sum(cache_hit)::BIGINT AS cache_hits
  FROM click_facts GROUP BY 1, 2
)
SELECT short_code, minute, strftime(minute, '%Y-%m-%d %H:%M:%S') AS minute_label,
       (row_number() OVER (PARTITION BY short_code ORDER BY minute))::INTEGER AS position,
       click_count, cache_hits
FROM rollup, bound
WHERE minute >= bound.cutoff
"""

TOTAL_CLICKS_SQL = """
SELECT l.id, l.short_code, coalesce(c.n, 0)::BIGINT AS total_clicks
FROM links l
LEFT JOIN (SELECT short_code, count(*) AS n FROM click_facts GROUP BY 1) c ON c.short_code = l.short_code
"""

CLICKS_LAST_MINUTE_SQL = """
WITH bound AS (SELECT max(clicked_at) - INTERVAL 60 SECOND AS since FROM click_facts)
SELECT l.id, l.short_code, coalesce(c.n, 0)::BIGINT AS clicks
FROM links l
LEFT JOIN (
  SELECT short_code, count(*) AS n FROM click_facts, bound WHERE clicked_at >= bound.since GROUP BY 1
) c ON c.short_code = l.short_code
"""

CLICKS_BY_COUNTRY_SQL = """
SELECT short_code, country, clicks,
       clicks::DOUBLE / sum(clicks) OVER (PARTITION BY short_code) AS share
FROM (SELECT short_code, country, count(*)::BIGINT AS clicks FROM click_facts GROUP BY 1, 2)
"""

DEVICE_BREAKDOWN_SQL = """
SELECT short_code, device_type, clicks,
       round_even(clicks::DOUBLE * 100.0 / sum(clicks) OVER (PARTITION BY short_code) * 100.0, 0) / 100.0 AS percentage,
       (row_number() OVER (PARTITION BY short_code ORDER BY clicks DESC, device_type))::INTEGER AS rank
FROM (SELECT short_code, device_type, count(*)::BIGINT AS clicks FROM click_facts GROUP BY 1, 2)
"""

TOP_REFERRERS_SQL = """
WITH counted AS (
  SELECT short_code, CASE WHEN referrer = '' THEN 'Direct' ELSE referrer END AS referrer, count(*)::BIGINT AS clicks
  FROM click_facts GROUP BY 1, 2
), ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY short_code ORDER BY clicks DESC, referrer))::INTEGER AS rank FROM counted
)
SELECT short_code, rank, referrer,
       CASE WHEN length(referrer) <= 30 THEN referrer ELSE substr(referrer, 1, 30) || '…' END AS label,
       clicks
FROM ranked WHERE rank <= 10
"""

RECENT_GEO_POINTS_SQL = """
SELECT short_code, rank, lat, lon, country, city, clicked_at FROM (
  SELECT short_code, lat, lon, country, city, clicked_at AT TIME ZONE 'UTC' AS clicked_at,
         (row_number() OVER (PARTITION BY short_code ORDER BY clicked_at DESC, lat, lon, country, city))::INTEGER AS rank
  FROM click_facts WHERE lat <> 0 AND lon <> 0
) WHERE rank <= 500
"""

TOP_LOCATIONS_SQL = """
WITH counted AS (
  SELECT short_code, country, city, count(*)::BIGINT AS clicks
  FROM click_facts WHERE lat <> 0 AND lon <> 0 GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, sum(clicks) OVER (PARTITION BY short_code) AS located,
         (row_number() OVER (PARTITION BY short_code ORDER BY clicks DESC, country, city))::INTEGER AS rank
  FROM counted
)
SELECT short_code, rank, country, city,
       CASE WHEN city <> '' THEN city WHEN country <> '' THEN country ELSE 'Unknown' END AS label,
       clicks, floor(clicks::DOUBLE * 1000.0 / located + 0.5) / 10.0 AS share
FROM ranked WHERE rank <= 8
"""

FILTER_CLICKS_SQL = """
WITH bound AS (SELECT max(clicked_at) - INTERVAL 24 HOUR AS since FROM click_facts)
SELECT short_code, original_url, ip_address, user_agent, referrer, device_type, country, city, lat, lon,
       clicked_at AT TIME ZONE 'UTC' AS clicked_at, cache_hit, node_id, region_id, click_month
FROM click_facts, bound
WHERE clicked_at >= bound.since AND lat <> 0 AND lon <> 0
"""


def cache_hit_rate(facts: DataFrame) -> DataFrame:
    """Per hour of click time: clicks, cache hits and the hit rate of the link cache."""
    hourly = facts.groupBy(F.date_trunc("hour", "clicked_at").alias("hour")).agg(
        _count().alias("clicks"), F.sum("cache_hit").cast("bigint").alias("cache_hits")
    )
    return hourly.select("hour", "clicks", "cache_hits", (F.col("cache_hits") / F.col("clicks")).cast("double").alias("hit_rate"))


CACHE_HIT_RATE_SQL = """
SELECT date_trunc('hour', clicked_at AT TIME ZONE 'UTC') AS hour, count(*)::BIGINT AS clicks,
       sum(cache_hit)::BIGINT AS cache_hits, sum(cache_hit)::DOUBLE / count(*) AS hit_rate
FROM click_facts GROUP BY 1
"""


# Host part of a referrer URL: text after 'scheme://' and any user info, up to
# the first '/', '?', '#' or ':'.
REFERRER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]+)"


def referrer_hosts(facts: DataFrame) -> DataFrame:
    """All-time clicks per link and referrer host (lower-cased), with the share of the link.

    ``''`` and ``Direct`` count as ``Direct``; a referrer without a parsable
    host is ``(other)``.
    """
    ref = F.col("referrer")
    host = F.lower(F.regexp_extract(ref, REFERRER_HOST_PATTERN, 1))
    label = (
        F.when((ref == "") | (ref == "Direct"), F.lit("Direct"))
        .when(host != "", host)
        .otherwise(F.lit("(other)"))
    )
    counts = facts.groupBy("short_code", label.alias("host")).agg(_count().alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("short_code"))
    return counts.select("short_code", "host", "clicks", (F.col("clicks") / total).cast("double").alias("share"))


REFERRER_HOSTS_SQL = r"""
WITH c AS (
  SELECT short_code,
         CASE WHEN referrer = '' OR referrer = 'Direct' THEN 'Direct'
              WHEN lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]+)', 1)) <> ''
                THEN lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]+)', 1))
              ELSE '(other)' END AS host,
         count(*)::BIGINT AS clicks
  FROM click_facts GROUP BY 1, 2
)
SELECT short_code, host, clicks, clicks::DOUBLE / sum(clicks) OVER (PARTITION BY short_code) AS share FROM c
"""


def device_trend(facts: DataFrame) -> DataFrame:
    """Per link and UTC day, clicks per device type and the day's bot share, to watch bot traffic."""
    daily = facts.groupBy("short_code", F.to_date("clicked_at").alias("day"), "device_type").agg(
        _count().alias("clicks")
    )
    per_day = Window.partitionBy("short_code", "day")
    bots = F.sum(F.when(F.col("device_type") == "bot", F.col("clicks")).otherwise(F.lit(0))).over(per_day)
    return daily.select(
        "short_code", "day", "device_type", "clicks",
        (bots / F.sum("clicks").over(per_day)).cast("double").alias("bot_share"),
    )


DEVICE_TREND_SQL = """
WITH d AS (
  SELECT short_code, CAST(clicked_at AT TIME ZONE 'UTC' AS DATE) AS day, device_type, count(*)::BIGINT AS clicks
  FROM click_facts GROUP BY 1, 2, 3
)
SELECT short_code, day, device_type, clicks,
       sum(CASE WHEN device_type = 'bot' THEN clicks ELSE 0 END) OVER (PARTITION BY short_code, day)::DOUBLE
         / sum(clicks) OVER (PARTITION BY short_code, day) AS bot_share
FROM d
"""
