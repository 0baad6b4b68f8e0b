"""Short codes and bulk link creation.

Validation, conflict checks, id allocation and code assignment all run as
DataFrame jobs, so a batch of a million creates is one set of shuffles, not a
million round trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions import base62, jsontext
from linkpulse.operators.numbering import number_rows

# A URL: scheme, ':', then at least one character; no white space or control
# characters anywhere, those outside ASCII included.
URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:[^\p{IsWhite_Space}\p{Cc}\x{FEFF}]+\z"
# Schemes whose rest must be '//' and a non-empty host (after optional user info).
HIER_SCHEMES = ["http", "https", "ftp", "ws", "wss"]
HOST_PATTERN = r"^//([^/?#]*@[^/?#@:]|[^/?#@:][^/?#@]*([/?#]|$))"
CUSTOM_CODE_PATTERN = r"^[A-Za-z0-9]{3,12}\z"
EXPIRES_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"

RANDOM_CODE_LENGTH = 7


def assign_short_codes(links: DataFrame) -> DataFrame:
    """The Base62 code of every link id, and whether the stored code is that form."""
    code = base62.encode(F.col("id"))
    return links.select(
        "id",
        "short_code",
        code.alias("code"),
        F.coalesce(F.col("short_code") == code, F.lit(False)).alias("is_generated"),
    )


def decode_short_codes(links: DataFrame, requests: DataFrame) -> DataFrame:
    """The id behind every distinct code of the registry and the request log."""
    codes = (
        links.select(F.col("short_code").alias("code"))
        .unionByName(requests.select(F.col("short_code").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    decoded = base62.decode(F.col("code"))
    return codes.select("code", decoded.alias("decoded_id"), decoded.isNotNull().alias("valid"))


def _kind(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))


def validate_link_requests(link_requests: DataFrame) -> DataFrame:
    """Split creation bodies into valid typed requests and rejects with failing fields.

    ``errors`` lists ``url``, ``customCode`` and ``expiresAt`` in that order, or
    ``['body']`` when the body is not one JSON object.
    """
    body = F.col("body")
    doc = jsontext.one_object(body)
    staged = link_requests.select(
        "request_id",
        "requested_at",
        doc.isNotNull().alias("_object"),
        F.variant_get(doc, "$.url", "string").alias("url_text"),
        doc.alias("_doc"),
    )
    doc = F.col("_doc")
    url = F.col("url_text")
    rest = url.substr(F.instr(url, ":") + 1, F.lit(1 << 30))
    url_kind = _kind(doc, "url")
    scheme = F.lower(F.substring_index(url, ":", 1))
    url_ok = (
        F.coalesce(url_kind == "STRING", F.lit(False))
        & F.coalesce(url.rlike(URL_PATTERN), F.lit(False))
        & (~scheme.isin(HIER_SCHEMES) | F.coalesce(rest.rlike(HOST_PATTERN), F.lit(False)))
    )
    code_kind = _kind(doc, "customCode")
    code = F.variant_get(doc, "$.customCode", "string")
    code_ok = code_kind.isNull() | (
        (code_kind == "STRING") & F.coalesce(code.rlike(CUSTOM_CODE_PATTERN), F.lit(False))
    )
    exp_kind = _kind(doc, "expiresAt")
    exp_text = F.variant_get(doc, "$.expiresAt", "string")
    expires = F.try_to_timestamp(exp_text)
    exp_ok = exp_kind.isNull() | (
        (exp_kind == "STRING")
        & F.coalesce(exp_text.rlike(EXPIRES_PATTERN), F.lit(False))
        & expires.isNotNull()
    )
    errors = F.when(~F.col("_object"), F.array(F.lit("body"))).otherwise(
        F.array_compact(
            F.array(
                F.when(~url_ok, F.lit("url")),
                F.when(~code_ok, F.lit("customCode")),
                F.when(~exp_ok, F.lit("expiresAt")),
            )
        )
    )
    checked = staged.select(
        "request_id",
        "requested_at",
        errors.alias("errors"),
        url.alias("_url"),
        F.when(code_kind == "STRING", code).alias("_code"),
        expires.alias("_expires"),
    )
    valid = F.size("errors") == 0
    return checked.select(
        "request_id",
        "requested_at",
        valid.alias("valid"),
        F.when(valid, F.col("_url")).alias("url"),
        F.when(valid, F.col("_code")).alias("custom_code"),
        F.when(valid, F.col("_expires")).alias("expires_at"),
        "errors",
    )


def find_code_conflicts(validated: DataFrame, links: DataFrame) -> DataFrame:
    """Mark requested custom codes taken in the registry, or earlier in the same batch.

    The first claim per code is found with an aggregate (partial per task), not
    a window, so a code claimed by very many requests never lands in one sort.
    """
    wanted = validated.where(F.col("valid") & F.col("custom_code").isNotNull()).select(
        "request_id", "requested_at", "custom_code"
    )
    taken = (
        wanted.join(links.select(F.col("short_code").alias("custom_code")), "custom_code", "left_semi")
        .select("request_id", F.lit(True).alias("_taken"))
    )
    first = wanted.groupBy("custom_code").agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias("_first_id")
    )
    flagged = wanted.join(taken, "request_id", "left").join(first, "custom_code", "left")
    conflict = F.when(F.col("_taken"), F.lit("registry")).when(
        F.col("request_id") != F.col("_first_id"), F.lit("batch")
    )
    return flagged.select("request_id", "custom_code", conflict.alias("conflict"))


def requested_custom_codes(link_requests: DataFrame) -> DataFrame:
    """Every custom code text asked for in a batch, valid request or not (column ``code``)."""
    doc = F.try_parse_json(F.col("body"))
    return link_requests.select(F.variant_get(doc, "$.customCode", "string").alias("code")).where(
        F.col("code").isNotNull()
    )


def _draw(seed: int, attempt: Column, length: int) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("request_id").cast("string"), attempt.cast("string")))
    return base62.encode_fixed(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), length)


def assign_random_codes(
    requests: DataFrame,
    taken_codes: DataFrame,
    length: int = RANDOM_CODE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Give each request a random-looking code of ``length`` Base62 digits that collides with nothing.

    ``requests`` needs ``request_id``; ``taken_codes`` has one column ``code``
    with every code that must not be used. Codes derive from
    ``md5(seed:request_id:attempt)``, so reruns and task retries agree. Rows
    whose code is taken, or shared with a smaller request id, are redrawn with
    the next attempt until none is left; each round is one distributed check.
    ``length`` must leave enough free codes for all requests.
    """
    taken = taken_codes.select("code").where(F.col("code").isNotNull())
    pending = requests.select("request_id").withColumn("_attempt", F.lit(0))
    settled = None
    while True:
        drawn = pending.withColumn("code", _draw(seed, F.col("_attempt"), length))
        pool = drawn if settled is None else drawn.unionByName(settled)
        first_claim = pool.groupBy("code").agg(F.min("request_id").alias("_winner"))
        # A semi-join flags taken codes without de-duplicating the (large) taken set.
        hits = pool.join(taken, "code", "left_semi").select("request_id", F.lit(True).alias("_taken"))
        judged = (
            pool.join(hits, "request_id", "left")
            .join(first_claim, "code", "left")
            .withColumn(
                "_ok", F.col("_taken").isNull() & (F.col("request_id") == F.col("_winner"))
            )
            .drop("_taken", "_winner")
            .checkpoint(eager=True)
        )
        losers = judged.where(~F.col("_ok"))
        if losers.isEmpty():
            return judged.select("request_id", "code")
        settled = judged.where(F.col("_ok")).drop("_ok")
        pending = losers.select("request_id", (F.col("_attempt") + 1).alias("_attempt"))


def create_links(links: DataFrame, link_requests: DataFrame, base_url: str = "http://localhost:3000", seed: int = 0):
    """Create links in bulk; returns ``(outcomes, next_links)``.

    Status 400 for an invalid request, 409 for a taken custom code, else 201.
    Accepted rows, in ``(requested_at, request_id)`` order, take ids after the
    registry's largest; the code is the custom code, else Base62 of the id, else
    (only if that is taken) a free random 7-digit code.
    """
    validated = validate_link_requests(link_requests)
    conflicts = find_code_conflicts(validated, links).select("request_id", "conflict")
    judged = validated.join(conflicts, "request_id", "left").withColumn(
        "status",
        F.when(~F.col("valid"), 400).when(F.col("conflict").isNotNull(), 409).otherwise(201),
    )
    accepted = judged.where(F.col("status") == 201)
    max_id = links.agg(F.max("id").alias("m")).first()["m"] or 0
    numbered = number_rows(
        accepted.select("request_id", "requested_at", "url", "custom_code", "expires_at"),
        [F.col("requested_at").asc(), F.col("request_id").asc()],
        "_n",
    ).withColumn("id", (F.lit(int(max_id)) + F.col("_n")).cast("bigint"))

    registry_codes = links.select(F.col("short_code").alias("code"))
    batch_custom = numbered.where(F.col("custom_code").isNotNull()).select(F.col("custom_code").alias("code"))
    generated = numbered.where(F.col("custom_code").isNull()).withColumn("_gen", base62.encode(F.col("id")))
    clash = generated.join(
        registry_codes.unionByName(batch_custom).withColumnRenamed("code", "_gen"), "_gen", "left_semi"
    )
    reserved = registry_codes.unionByName(batch_custom).unionByName(
        generated.select(F.col("_gen").alias("code"))
    )
    redrawn = assign_random_codes(clash.select("request_id"), reserved, RANDOM_CODE_LENGTH, seed)
    coded = (
        numbered.join(generated.select("request_id", "_gen"), "request_id", "left")
        .join(redrawn.withColumnRenamed("code", "_random"), "request_id", "left")
        .withColumn("short_code", F.coalesce("custom_code", "_random", "_gen"))
    )
    created = coded.select(
        "request_id",
        "id",
        "short_code",
        F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("short_code")).alias("short_url"),
        F.col("url").alias("original_url"),
        "expires_at",
        "requested_at",
    )
    outcomes = judged.select("request_id", "status").join(
        created.drop("requested_at"), "request_id", "left"
    ).select("request_id", "status", "id", "short_code", "short_url", "original_url", "expires_at")
    new_rows = created.select(
        "id",
        "short_code",
        "original_url",
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(True).alias("is_active"),
        "expires_at",
        F.col("requested_at").alias("created_at"),
    )
    next_links = links.select(
        "id", "short_code", "original_url", "user_id", "is_active", "expires_at", "created_at"
    ).unionByName(new_rows)
    return outcomes, next_links


# Reference SQL (DuckDB, tables registered as views under their names).

ASSIGN_SHORT_CODES_SQL = """
WITH digits AS (
  SELECT id, short_code,
         list_reduce(list_transform(range(10, -1, -1), lambda p:
           substr('0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ',
                  ((id // (62::HUGEINT ** p)::BIGINT) % 62)::INTEGER + 1, 1)), lambda a, b: a || b) AS padded
  FROM links
)
SELECT id, short_code,
       CASE WHEN id < 0 THEN NULL WHEN ltrim(padded, '0') = '' THEN '0' ELSE ltrim(padded, '0') END AS code,
       coalesce(short_code = CASE WHEN ltrim(padded, '0') = '' THEN '0' ELSE ltrim(padded, '0') END, false) AS is_generated
FROM digits
"""

_VALIDATED = r"""
WITH b AS (
  SELECT request_id, requested_at, body,
         coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false) AS is_obj
  FROM link_requests
), f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(body, '$.url') END AS k_url,
    CASE WHEN is_obj THEN json_extract_string(body, '$.url') END AS url,
    CASE WHEN is_obj THEN json_type(body, '$.customCode') END AS k_code,
    CASE WHEN is_obj THEN json_extract_string(body, '$.customCode') END AS code,
    CASE WHEN is_obj THEN json_type(body, '$.expiresAt') END AS k_exp,
    CASE WHEN is_obj THEN json_extract_string(body, '$.expiresAt') END AS exp
  FROM b
), c AS (
  SELECT *,
    coalesce(k_url = 'VARCHAR' AND regexp_full_match(url, '[A-Za-z][A-Za-z0-9+.\-]*:[^\s\x00-\x1f\x7f-\x{9f}\pZ\x{feff}]+')
      AND (lower(split_part(url, ':', 1)) NOT IN ('http', 'https', 'ftp', 'ws', 'wss')
           OR regexp_matches(substr(url, strpos(url, ':') + 1), '^//([^/?#]*@[^/?#@:]|[^/?#@:][^/?#@]*([/?#]|$))')), false) AS url_ok,
    (k_code IS NULL OR coalesce(k_code = 'VARCHAR' AND regexp_full_match(code, '[A-Za-z0-9]{3,12}'), false)) AS code_ok,
    (k_exp IS NULL OR coalesce(k_exp = 'VARCHAR' AND regexp_full_match(exp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
                               AND TRY_CAST(exp AS TIMESTAMPTZ) IS NOT NULL, false)) AS exp_ok
  FROM f
), e AS (
  SELECT *, CASE WHEN NOT is_obj THEN ['body']
                 ELSE list_filter([CASE WHEN NOT url_ok THEN 'url' END, CASE WHEN NOT code_ok THEN 'customCode' END,
                                   CASE WHEN NOT exp_ok THEN 'expiresAt' END], lambda x: x IS NOT NULL) END AS errors
  FROM c
)
SELECT request_id, requested_at, len(errors) = 0 AS valid,
       CASE WHEN len(errors) = 0 THEN url END AS url,
       CASE WHEN len(errors) = 0 AND k_code = 'VARCHAR' THEN code END AS custom_code,
       CASE WHEN len(errors) = 0 THEN TRY_CAST(exp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS expires_at,
       errors
FROM e
"""

VALIDATE_LINK_REQUESTS_SQL = f"SELECT * EXCLUDE (requested_at) FROM ({_VALIDATED})"

FIND_CODE_CONFLICTS_SQL = f"""
WITH v AS ({_VALIDATED}), w AS (SELECT * FROM v WHERE valid AND custom_code IS NOT NULL)
SELECT request_id, custom_code,
  CASE WHEN custom_code IN (SELECT short_code FROM links WHERE short_code IS NOT NULL) THEN 'registry'
       WHEN row_number() OVER (PARTITION BY custom_code ORDER BY requested_at, request_id) > 1 THEN 'batch' END AS conflict
FROM w
"""
