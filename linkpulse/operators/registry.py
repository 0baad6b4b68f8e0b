"""Set-based jobs over the link registry: counts, lookups, paging, audits and deletes.

Row-level writes of the service become jobs that take a snapshot and return
the next one; the snapshot being read is never overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators import analytics
from linkpulse.operators.traffic import one_link_per_code
from linkpulse.timeutil import MICROS_PER_HOUR, ts_literal

LINK_COLUMNS = ["id", "short_code", "original_url", "user_id", "is_active", "expires_at", "created_at"]

DEFAULT_PAGE_LIMIT = 20
MAX_PAGE_LIMIT = 100


def link_click_counts(links: DataFrame, facts: DataFrame, key: str = "short_code") -> DataFrame:
    """Every link with all its columns and its all-time click count (0 if none).

    ``key`` names how a click points at its link: ``short_code`` for the fact
    store, or ``url_id`` for a relational clicks table keyed by link id.
    Clicks are counted per key before the join, so a hot link joins as one row.
    """
    if key == "url_id":
        counts = facts.groupBy(F.col("url_id").alias("id")).agg(F.count(F.lit(1)).alias("click_count"))
        joined = links.join(counts, "id", "left")
    else:
        counts = analytics.click_totals(facts).withColumnRenamed("total_clicks", "click_count")
        joined = links.join(counts, "short_code", "left")
    return joined.select(
        *LINK_COLUMNS, F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count")
    )


def _counts_for(codes: DataFrame, facts: DataFrame) -> DataFrame:
    """All-time clicks of just the given codes: facts are semi-joined to them before counting.

    ``codes`` may repeat. They are not made distinct first, since adaptive
    execution splits a hot code only where both sides are plain exchanges.
    """
    return (
        facts.join(codes.select("short_code"), "short_code", "left_semi")
        .groupBy("short_code")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def link_details(requests: DataFrame, links: DataFrame, facts: DataFrame) -> DataFrame:
    """Answer each distinct code looked up in the request log with the link or not found.

    Only the looked-up codes are counted, so the fact scan feeds a semi-join
    instead of a count over every link.
    """
    lookups = requests.where((F.col("route") == "link_get") & F.col("short_code").isNotNull()).select("short_code")
    asked = lookups.distinct()
    found = one_link_per_code(links.join(asked, "short_code", "left_semi"))
    counted = found.join(_counts_for(lookups, facts), "short_code", "left").withColumn("_found", F.lit(True))
    joined = asked.join(counted, "short_code", "left")
    return joined.select(
        "short_code",
        F.coalesce("_found", F.lit(False)).alias("found"),
        "id",
        "original_url",
        "user_id",
        "is_active",
        "expires_at",
        "created_at",
        F.when(F.col("_found"), F.coalesce("click_count", F.lit(0))).cast("bigint").alias("click_count"),
    )


def clamp_paging(page=1, limit=DEFAULT_PAGE_LIMIT):
    """Page is at least 1; limit defaults to 20, is capped at 100 and must be positive."""
    page = 1 if page is None else max(1, int(page))
    limit = DEFAULT_PAGE_LIMIT if limit is None else int(limit)
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return page, min(limit, MAX_PAGE_LIMIT)


def _hours_of_page(links: DataFrame, offset: int, limit: int):
    """The links created in the hours that hold a page, and how many links are newer than those."""
    hour = F.date_trunc("hour", "created_at")
    per_hour = links.where(F.col("created_at").isNotNull()).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.desc("hour")))
    touched = per_hour.withColumn("upto", upto).where((F.col("upto") > offset) & (F.col("upto") - F.col("n") < offset + limit))
    found = touched.agg(
        F.unix_micros(F.min("hour")).alias("first"),
        F.unix_micros(F.max("hour")).alias("last"),
        F.min(F.col("upto") - F.col("n")).alias("newer"),
        F.max("upto").alias("upto"),
    ).first()
    if found["upto"] is None or found["upto"] < offset + limit:
        # The page reaches the oldest links; those without a time follow them.
        newer = found["newer"]
        if newer is None:
            newer = per_hour.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            return links.where(F.col("created_at").isNull()), newer
        return links.where((F.col("created_at") < ts_literal(found["last"] + MICROS_PER_HOUR)) | F.col("created_at").isNull()), newer
    created = F.col("created_at")
    return links.where((created >= ts_literal(found["first"])) & (created < ts_literal(found["last"] + MICROS_PER_HOUR))), found["newer"]


def list_links(links: DataFrame, facts: DataFrame, page=1, limit=DEFAULT_PAGE_LIMIT) -> DataFrame:
    """One page of links with click counts, newest first (ties: larger id first).

    Links are first counted per hour of creation, so that only the hours which the
    page touches are sorted, however deep it lies. Then only its links' clicks are counted.
    """
    page, limit = clamp_paging(page, limit)
    offset = (page - 1) * limit
    order = [F.desc("created_at"), F.desc("id")]
    near, newer = _hours_of_page(links, offset, limit)
    rows = near.orderBy(*order).offset(offset - newer).limit(limit)
    place = F.row_number().over(Window.orderBy(*order)) + F.lit(offset).cast("bigint")
    rows = rows.withColumn("position", place)
    # A page holds at most MAX_PAGE_LIMIT links, so it is broadcast.
    counts = _counts_for(F.broadcast(rows), facts)
    rows = rows.join(F.broadcast(counts), "short_code", "left")
    return rows.select(
        "position", "id", "short_code", "original_url", "is_active", "expires_at", "created_at",
        F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count"),
    )


def link_page_summary(links: DataFrame, page=1, limit=DEFAULT_PAGE_LIMIT) -> DataFrame:
    """Total registered links and how many pages of ``limit`` they fill."""
    page, limit = clamp_paging(page, limit)
    total = links.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        "total",
        F.lit(page).alias("page"),
        F.lit(limit).alias("limit"),
        F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("pages"),
    )


# Length limits of the registry columns, in characters.
EMAIL_MAX = 255
API_KEY_MAX = 64
SHORT_CODE_MAX = 12


def _duplicates(df: DataFrame, column: str, table: str, rule: str) -> DataFrame:
    """Every row whose ``column`` value is shared with another row (nulls never clash).

    Values are counted with a partial aggregate, and only rows holding a shared
    value are joined back.
    """
    shared = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(column)
    )
    return df.join(shared, column, "left_semi").select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.col("id").cast("bigint").alias("id"),
        F.col(column).cast("string").alias("detail"),
    )


def _row_rules(df: DataFrame, table: str, rules: list) -> DataFrame:
    """All per-row rules of a table in one scan: each row yields one output row per broken rule."""
    checks = F.array(
        *[F.when(cond, F.struct(F.lit(name).alias("rule"), detail.cast("string").alias("detail"))) for name, cond, detail in rules]
    )
    broken = df.select(F.col("id").cast("bigint").alias("id"), F.explode(F.array_compact(checks)).alias("_r"))
    return broken.select(F.lit(table).alias("table_name"), F.col("_r")["rule"].alias("rule"), "id", F.col("_r")["detail"].alias("detail"))


def audit_constraints(users: DataFrame, links: DataFrame) -> DataFrame:
    """One row per (rule, offending row) of the registry's key, unique, not-null, length and reference rules."""
    u, l = users, links
    known = u.select(F.col("id").alias("user_id"))
    unknown_user = l.where(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti").select(
        F.lit("links").alias("table_name"),
        F.lit("links_user_unknown").alias("rule"),
        F.col("id").cast("bigint").alias("id"),
        F.col("user_id").cast("string").alias("detail"),
    )
    none = F.lit(None).cast("string")
    parts = [
        _duplicates(u, "id", "users", "users_id_duplicate"),
        _duplicates(u, "email", "users", "users_email_duplicate"),
        _duplicates(u, "api_key", "users", "users_api_key_duplicate"),
        _row_rules(u, "users", [
            ("users_email_too_long", F.length("email") > EMAIL_MAX, F.col("email")),
            ("users_api_key_missing_or_too_long",
             F.col("api_key").isNull() | (F.length("api_key") > API_KEY_MAX), F.col("api_key")),
        ]),
        _duplicates(l, "id", "links", "links_id_duplicate"),
        _duplicates(l, "short_code", "links", "links_short_code_duplicate"),
        _row_rules(l, "links", [
            ("links_short_code_missing_or_too_long",
             F.col("short_code").isNull() | (F.length("short_code") > SHORT_CODE_MAX), F.col("short_code")),
            ("links_original_url_missing", F.col("original_url").isNull(), none),
            ("links_is_active_missing", F.col("is_active").isNull(), none),
            ("links_created_at_missing", F.col("created_at").isNull(), none),
        ]),
        unknown_user,
    ]
    return reduce(DataFrame.unionByName, parts)


def propagate_deletes(links: DataFrame, users: DataFrame, facts: DataFrame):
    """Carry removals into dependent rows; returns ``(next_links, next_facts)``.

    Links naming a user absent from ``users`` lose their owner (set null), and
    clicks of codes absent from ``links`` go. Identical fact rows are all kept.
    """
    known_users = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_known")).distinct()
    next_links = links.join(known_users, F.col("user_id") == F.col("_uid"), "left").select(
        "id",
        "short_code",
        "original_url",
        F.when(F.col("_known"), F.col("user_id")).cast("bigint").alias("user_id"),
        "is_active",
        "expires_at",
        "created_at",
    )
    # Repeats do no harm in a semi-join, and without a distinct a hot code can be split.
    codes = links.select("short_code").where(F.col("short_code").isNotNull())
    next_facts = facts.join(codes, "short_code", "left_semi")
    return next_links, next_facts


def deactivate_links(links: DataFrame, requests: DataFrame):
    """Soft-delete the codes named by delete requests; returns ``(outcomes, next_links)``.

    Outcomes: 200 with the link id for a known code (active or not), 404 with a
    null id otherwise. The next snapshot only flips ``is_active`` of matched links.
    """
    asked = (
        requests.where((F.col("route") == "link_delete") & F.col("short_code").isNotNull())
        .select("short_code")
        .distinct()
    )
    matched = one_link_per_code(links.select("short_code", "id").join(asked, "short_code", "left_semi"))
    outcomes = asked.join(matched, "short_code", "left").select(
        "short_code",
        F.when(F.col("id").isNotNull(), 200).otherwise(404).alias("status"),
        "id",
    )
    hit = asked.select("short_code", F.lit(True).alias("_hit"))
    next_links = links.join(hit, "short_code", "left").select(
        "id",
        "short_code",
        "original_url",
        "user_id",
        F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        "expires_at",
        "created_at",
    )
    return outcomes, next_links


# Reference SQL (DuckDB, tables registered as views under their names).

_LINK_COUNTS = """
SELECT l.id, l.short_code, l.original_url, l.user_id, l.is_active,
       l.expires_at AT TIME ZONE 'UTC' AS expires_at, l.created_at AT TIME ZONE 'UTC' AS created_at,
       coalesce(c.n, 0)::BIGINT AS click_count
FROM links l LEFT JOIN (SELECT short_code, count(*) AS n FROM click_facts GROUP BY 1) c ON c.short_code = l.short_code
"""

LINK_CLICK_COUNTS_SQL = _LINK_COUNTS

LINK_DETAILS_SQL = f"""
WITH asked AS (SELECT DISTINCT short_code FROM requests WHERE route = 'link_get' AND short_code IS NOT NULL),
counted AS (SELECT * FROM ({_LINK_COUNTS}) QUALIFY row_number() OVER (PARTITION BY short_code ORDER BY id) = 1)
SELECT a.short_code, c.id IS NOT NULL AS found, c.id, c.original_url, c.user_id, c.is_active,
       c.expires_at, c.created_at, c.click_count
FROM asked a LEFT JOIN counted c ON c.short_code = a.short_code
"""

LIST_LINKS_SQL = f"""
SELECT position, id, short_code, original_url, is_active, expires_at, created_at, click_count FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC)::BIGINT AS position FROM ({_LINK_COUNTS})
) WHERE position BETWEEN 1 AND 20
"""

LINK_PAGE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total, 1 AS page, 20 AS "limit", ceil(count(*) / 20.0)::BIGINT AS pages FROM links
"""

AUDIT_CONSTRAINTS_SQL = """
SELECT 'users' AS table_name, 'users_id_duplicate' AS rule, id, id::VARCHAR AS detail FROM users
  WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'users', 'users_email_duplicate', id, email FROM users
  WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'users', 'users_email_too_long', id, email FROM users WHERE length(email) > 255
UNION ALL SELECT 'users', 'users_api_key_duplicate', id, api_key FROM users
  WHERE api_key IN (SELECT api_key FROM users WHERE api_key IS NOT NULL GROUP BY api_key HAVING count(*) > 1)
UNION ALL SELECT 'users', 'users_api_key_missing_or_too_long', id, api_key FROM users
  WHERE api_key IS NULL OR length(api_key) > 64
UNION ALL SELECT 'links', 'links_id_duplicate', id, id::VARCHAR FROM links
  WHERE id IN (SELECT id FROM links GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'links', 'links_short_code_duplicate', id, short_code FROM links
  WHERE short_code IN (SELECT short_code FROM links WHERE short_code IS NOT NULL GROUP BY short_code HAVING count(*) > 1)
UNION ALL SELECT 'links', 'links_short_code_missing_or_too_long', id, short_code FROM links
  WHERE short_code IS NULL OR length(short_code) > 12
UNION ALL SELECT 'links', 'links_original_url_missing', id, NULL FROM links WHERE original_url IS NULL
UNION ALL SELECT 'links', 'links_user_unknown', id, user_id::VARCHAR FROM links
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'links', 'links_is_active_missing', id, NULL FROM links WHERE is_active IS NULL
UNION ALL SELECT 'links', 'links_created_at_missing', id, NULL FROM links WHERE created_at IS NULL
"""

PROPAGATE_DELETES_SQL = """
SELECT l.id, l.short_code, l.original_url,
       CASE WHEN l.user_id IN (SELECT id FROM users WHERE id IS NOT NULL) THEN l.user_id END AS user_id,
       l.is_active, l.expires_at AT TIME ZONE 'UTC' AS expires_at, l.created_at AT TIME ZONE 'UTC' AS created_at
FROM links l
"""

DEACTIVATE_LINKS_SQL = """
WITH asked AS (SELECT DISTINCT short_code FROM requests WHERE route = 'link_delete' AND short_code IS NOT NULL)
SELECT a.short_code, CASE WHEN l.id IS NOT NULL THEN 200 ELSE 404 END AS status, l.id
FROM asked a LEFT JOIN (SELECT * FROM links QUALIFY row_number() OVER (PARTITION BY short_code ORDER BY id) = 1) l
  ON l.short_code = a.short_code
"""
