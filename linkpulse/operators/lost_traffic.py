"""Redirect requests that lead nowhere: why, who sends them, and what was probably meant."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(code: Column) -> Column:
    """A short code without the spaces around it and with A-Z in small letters."""
    return F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase)


def lost_traffic(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Failed redirects per requested code and reason.

    ``reason`` is ``unknown`` (no such code), ``inactive`` or ``expired`` (before the
    request). ``top_referer`` is the page that sends most of them. An unknown code that
    differs from an active one only in case or outer spaces gets that as ``suggestion``.
    """
    active = F.col("is_active")
    known = links.groupBy("short_code").agg(
        F.max(active).alias("active"),
        F.max(F.when(active, F.col("expires_at"))).alias("last_expiry"),
        F.max(active & F.col("expires_at").isNull()).alias("lasting"),
    )
    # A key computed anew gives this side an exchange of its own, so that adaptive
    # execution can split a hot code.
    known = known.select(F.concat("short_code", F.lit("")).alias("known_code"), "active", "last_expiry", "lasting")
    asked = requests.where("route = 'redirect'").select("short_code", "requested_at", F.nullif("referer", F.lit("")).alias("referer"))
    reason = (
        F.when(F.col("known_code").isNull(), "unknown")
        .when(~F.col("active"), "inactive")
        .when(~F.col("lasting") & (F.col("last_expiry") < F.col("requested_at")), "expired")
    )
    failed = asked.join(known, F.col("short_code") == F.col("known_code"), "left").withColumn("reason", reason).where("reason IS NOT NULL")
    by_referer = failed.groupBy(F.coalesce("short_code", F.lit("")).alias("short_code"), "reason", "referer").agg(
        F.count(F.lit(1)).alias("n"), F.max("requested_at").alias("last")
    )
    # The least of (-n, referer) is the most frequent one, and of those the first by text.
    best = F.min(F.when(F.col("referer").isNotNull(), F.struct((-F.col("n")).alias("n"), "referer")))
    lost = by_referer.groupBy("short_code", "reason").agg(
        F.sum("n").alias("requests"), F.max("last").alias("last_requested_at"), best["referer"].alias("top_referer")
    )
    similar = links.where(active).groupBy(folded(F.col("short_code")).alias("_folded")).agg(F.min("short_code").alias("suggestion"))
    unknown = F.when(F.col("reason") == "unknown", folded(F.col("short_code")))
    return lost.join(similar, unknown == F.col("_folded"), "left").select(
        "short_code", "reason", "requests", "last_requested_at", "top_referer", "suggestion"
    )


# Reference SQL (DuckDB, tables registered as views under their names).

LOST_TRAFFIC_SQL = """
WITH asked AS (
  SELECT coalesce(short_code, '') AS short_code, requested_at AT TIME ZONE 'UTC' AS requested_at, nullif(referer, '') AS referer,
    CASE WHEN NOT EXISTS (FROM links l WHERE l.short_code = r.short_code) THEN 'unknown'
         WHEN NOT EXISTS (FROM links l WHERE l.short_code = r.short_code AND is_active) THEN 'inactive'
         WHEN NOT EXISTS (FROM links l WHERE l.short_code = r.short_code AND is_active
                          AND (expires_at IS NULL OR expires_at >= requested_at)) THEN 'expired' END AS reason
  FROM requests r WHERE route = 'redirect'
), referers AS (
  SELECT short_code, reason, referer, row_number() OVER (PARTITION BY short_code, reason ORDER BY count(*) DESC, referer) AS r
  FROM asked WHERE referer IS NOT NULL GROUP BY short_code, reason, referer
), near_codes AS (
  SELECT translate(trim(short_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, min(short_code) AS suggestion
  FROM links WHERE is_active GROUP BY 1
)
SELECT a.short_code, a.reason, count(*)::BIGINT AS requests, max(requested_at) AS last_requested_at, any_value(b.referer) AS top_referer,
       any_value(CASE WHEN a.reason = 'unknown' THEN suggestion END) AS suggestion
FROM asked a
LEFT JOIN referers b ON b.short_code = a.short_code AND b.reason = a.reason AND b.r = 1
LEFT JOIN near_codes s ON s.folded = translate(trim(a.short_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE a.reason IS NOT NULL GROUP BY a.short_code, a.reason
"""
