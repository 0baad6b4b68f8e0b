"""People behind the clicks: who clicked, who came back, and what brought them.

A visitor is a distinct pair of address and user agent. Clicks of bots do not count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkpulse.sources.tables import read_store
from linkpulse.timeutil import to_micros, ts_literal

VISITOR = ["ip_address", "user_agent"]
VISITOR_DAYS = StructType().add("country", "string").add("day", "date").add("clicks", "long").add("visitors", "binary")
SKETCH_BITS = 14


def audience_report(links: DataFrame, facts: DataFrame) -> DataFrame:
    """Per link: clicks, distinct visitors, those who returned on another day, and those it brought first.

    A visitor whose earliest click is on several links at once counts as new for each
    of them. Clicks are first summed per link and visitor, so a hot link and a busy
    visitor are spread over many tasks, and repeated rows only add clicks.
    """
    seen = (
        facts.where(F.col("device_type") != "bot")
        .groupBy("short_code", *VISITOR)
        .agg(F.count(F.lit(1)).alias("n"), F.min("clicked_at").alias("first"), F.max("clicked_at").alias("last"))
    )
    # Aggregated and joined rather than ranked in a window: one visitor may have clicked very many links.
    earliest = seen.groupBy(*[F.col(c).alias(f"_{c}") for c in VISITOR]).agg(F.min("first").alias("_earliest"))
    visitor = [F.col(c) == F.col(f"_{c}") for c in VISITOR]
    per_code = (
        seen.join(earliest, visitor)
        .groupBy("short_code")
        .agg(
            F.sum("n").alias("clicks"),
            F.count(F.lit(1)).alias("visitors"),
            F.count_if(F.to_date("first") != F.to_date("last")).alias("returning_visitors"),
            F.count_if(F.col("first") == F.col("_earliest")).alias("new_visitors"),
        )
    )
    counts = ["clicks", "visitors", "returning_visitors", "new_visitors"]
    none = F.lit(0).cast("bigint")
    return links.select("id", "short_code").join(per_code, "short_code", "left").select("id", "short_code", *[F.coalesce(c, none).alias(c) for c in counts])


def store_visitor_days(facts: DataFrame, path: str) -> None:
    """Add a summary of each day after the latest stored one: clicks and a sketch of the visitors per country.

    Only clicks of the new days are read. Call it once a day is over.
    """
    spark = facts.sparkSession
    last = read_store(spark, path, VISITOR_DAYS).agg(F.max("day")).first()[0]
    new = facts.where(F.col("device_type") != "bot")
    if last is not None:
        start = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
        new = new.where((F.col("clicked_at") >= ts_literal(to_micros(start))) & (F.col("click_month") >= start.year * 100 + start.month))
    visitor = F.concat(F.length("ip_address"), F.lit(":"), "ip_address", "user_agent")
    summary = new.groupBy("country", F.to_date("clicked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.hll_sketch_agg(visitor, F.lit(SKETCH_BITS)).alias("visitors")
    )
    summary.write.mode("append").parquet(path)


def active_visitors(days: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct visitors per country in the last 1, 7 and 28 days before the end of each day.

    ``days`` are the summaries of ``store_visitor_days``. Small numbers are exact, large
    ones within about two percent. A day has a row as long as the longest span before it
    holds a click, up to the latest day of any country.
    """
    longest = max(spans)
    last = days.agg(F.max("day")).first()[0]
    # Each summary counts for its own day and for those whose spans reach back to it.
    reached = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age")).withColumn("day", F.date_add("day", F.col("age")))
    merged = reached.where(F.col("day") <= F.lit(last)).groupBy("country", "day").agg(
        F.coalesce(F.sum(F.when(F.col("age") == 0, F.col("clicks"))), F.lit(0)).alias("clicks"),
        *[F.hll_union_agg(F.when(F.col("age") < n, F.col("visitors"))).alias(f"visitors_{n}d") for n in spans],
    )
    return merged.select("country", "day", "clicks", *[F.coalesce(F.hll_sketch_estimate(f"visitors_{n}d"), F.lit(0)).alias(f"visitors_{n}d") for n in spans])


# Reference SQL (DuckDB, tables registered as views under their names).

AUDIENCE_REPORT_SQL = """
WITH people AS (
  SELECT short_code, {'ip': ip_address, 'agent': user_agent} AS visitor, clicked_at FROM click_facts WHERE device_type <> 'bot'
), first_touch AS (
  SELECT DISTINCT visitor, short_code
  FROM (SELECT *, rank() OVER (PARTITION BY visitor ORDER BY clicked_at) AS r FROM people) WHERE r = 1
), returned AS (
  SELECT short_code, visitor FROM people GROUP BY ALL HAVING count(DISTINCT date_trunc('day', clicked_at AT TIME ZONE 'UTC')) > 1
)
SELECT id, short_code,
       (SELECT count(*) FROM people p WHERE p.short_code = l.short_code)::BIGINT AS clicks,
       (SELECT count(DISTINCT visitor) FROM people p WHERE p.short_code = l.short_code)::BIGINT AS visitors,
       (SELECT count(*) FROM returned p WHERE p.short_code = l.short_code)::BIGINT AS returning_visitors,
       (SELECT count(*) FROM first_touch p WHERE p.short_code = l.short_code)::BIGINT AS new_visitors
FROM links l
"""
