"""Sliding-log request quotas, decided exactly in request order per key.

Each decision depends on earlier decisions (a denied request is not
remembered), so a windowed count is wrong. Keys are cut into stretches that can be
decided on their own (``cut_keys``), also where a key never pauses. Each stretch is
sorted by ``(requested_at, request_id)``; a pass over each partition's Arrow batches
decides stretches that stay within their limit all at once and walks only the others,
keeping at most ``limit`` admitted timestamps as state. No key ever has to fit in memory.
"""

from __future__ import annotations

import sys
from collections import deque

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from linkpulse.operators.traffic import with_client_ips
from linkpulse.session import checkpoint_root

# The fold runs in Python workers; shipping this module by value means executors
# need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_WINDOW_MS = 60_000
BLOCK_WINDOWS = 16  # keys are cut at multiples of this many windows
IP_LIMIT = 100
USER_LIMIT = 1000
CREATE_LIMIT = 20

DECISION_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("quota_key", StringType()),
        StructField("allowed", BooleanType()),
        StructField("remaining", IntegerType()),
        StructField("limit", IntegerType()),
        StructField("reset_at", LongType()),
        StructField("reset", LongType()),
        StructField("retry_after", LongType()),
    ]
)


FOLD_SCHEMA = StructType(list(DECISION_SCHEMA.fields) + [StructField("admitted_t", LongType())])


def _walk(t, asks, limit, window_ms: int):
    """Decide one key's rows one by one: admitted, earlier admitted ones in the window, oldest of the log."""
    log: deque = deque()
    out = []
    for time, asked, most in zip(t.tolist(), asks.tolist(), limit.tolist()):
        if asked:
            while log and log[0] <= time - window_ms:
                log.popleft()
        earlier = len(log)
        admitted = not asked or earlier < most
        if admitted:
            log.append(time)
        out.append((admitted, earlier, log[0] if log else time))
    return zip(*out)


def decide_rows(group, t, asks, limit, window_ms: int):
    """Decide rows sorted by group and time.

    A request that follows fewer than ``limit`` others within the window is
    admitted whatever became of those. Where that holds for all requests of a
    group, its log is simply its rows, and counts follow from their positions.
    Only the other groups are walked row by row. Returns whether each row is
    admitted, how many admitted ones its window held before it, the oldest
    time in the log after it, and whether it belongs to the last group.
    """
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(t))))
    low = t.min()
    # Times of different groups lie further apart than one window.
    at = t - low + number * (t.max() - low + window_ms + 1)
    first = np.searchsorted(at, at - window_ms, side="right")
    admitted, earlier = np.ones(len(t), dtype=bool), np.arange(len(t)) - first
    oldest = t[np.minimum(first, len(t) - 1)]
    exceeded = number[asks & (earlier >= limit)]
    unordered = number[1:][np.diff(at) < 0]
    for one in np.unique(np.concatenate([exceeded, unordered])):
        rows = slice(starts[one], starts[one + 1] if one + 1 < len(starts) else len(t))
        admitted[rows], earlier[rows], oldest[rows] = _walk(t[rows], asks[rows], limit[rows], window_ms)
    return admitted, earlier, oldest, number == number[-1]


def fold_sliding_log(batches, window_ms: int, keep_after=None):
    """Decide sorted rows one key at a time.

    Input rows: ``_group, quota_key, kind, t, request_id, limit``, each group
    contiguous and in time order. ``kind`` 0 rows are admitted times carried in
    from earlier micro-batches; ``kind`` 1 rows are requests to decide; ``kind`` 2
    rows are admitted requests that another group decides. With ``keep_after`` set, each key's
    admitted times later than it are emitted again as state rows
    (``request_id`` null) for the next micro-batch; older ones can no longer
    matter and are dropped, so idle keys expire.
    """

    def state(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[(rows["t"] > keep_after) & (rows["kind"] != 2)]
        return pd.DataFrame({"quota_key": rows["quota_key"], "admitted_t": rows["t"]}).reindex(columns=FOLD_SCHEMA.fieldNames())

    held = None  # what the last group of a batch has admitted in its last window
    for pdf in batches:
        if pdf.empty:
            continue
        rows = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
        rows = rows.assign(limit=rows["limit"].fillna(0).astype("int64"))
        t, limit, asks = rows["t"].to_numpy(), rows["limit"].to_numpy(), rows["kind"].to_numpy() == 1
        group = rows["_group"].to_numpy()
        admitted, earlier, oldest, last = decide_rows(group, t, asks, limit, window_ms)
        reset_at = oldest + window_ms
        decided = pd.DataFrame(
            {
                "request_id": rows["request_id"].astype("Int64"),
                "quota_key": rows["quota_key"],
                "allowed": admitted,
                "remaining": np.maximum(limit - earlier - admitted, 0),
                "limit": limit,
                "reset_at": reset_at,
                "reset": -(-reset_at // 1000),
                "retry_after": pd.Series(-((t - reset_at) // 1000), dtype="Int64").mask(admitted),
                "admitted_t": pd.Series(pd.NA, index=rows.index, dtype="Int64"),
            }
        )
        yield decided[asks]
        if keep_after is not None:
            yield state(rows[admitted & ~last])
        held = rows[admitted & last & (t > t[-1] - window_ms)].assign(request_id=None)
        held["kind"] = held["kind"].replace(1, 0)
    if keep_after is not None and held is not None:
        yield state(held)


def cut_keys(rows: DataFrame, window_ms: int) -> DataFrame:
    """Add ``_group``: stretches of each key's requests that can be decided on their own.

    Time is cut into blocks. A request that follows fewer than its limit of others
    within the window is admitted whatever became of those. Where that holds for all
    requests in the last window of a block, they are all that the next block has to
    know, and they are copied into it as rows of ``kind`` 2. Only a key that exceeds
    its limit at the end of a block goes on in the same stretch. A request without a
    time counts as made in 1970.
    """
    length = BLOCK_WINDOWS * window_ms
    rows = rows.withColumn("t", F.coalesce("t", F.lit(0).cast("bigint")))
    in_block = F.pmod("t", F.lit(length).cast("bigint"))
    rows = rows.withColumn("_block", F.col("t") - in_block)
    last_window = in_block >= length - window_ms

    recent = Window.partitionBy("quota_key", "_block").orderBy("t").rangeBetween(1 - window_ms, 0)
    over = (
        rows.where(in_block >= length - 2 * window_ms)
        .withColumn("_recent", F.count(F.lit(1)).over(recent))
        .where(last_window & (F.col("_recent") > F.col("limit")))
        .select("quota_key", (F.col("_block") + length).alias("_block"))
        .distinct()
    )
    # Blocks that follow one another without a cut share the block before the first of them.
    place = F.row_number().over(Window.partitionBy("quota_key").orderBy("_block"))
    runs = over.withColumn("_run", F.col("_block") - place * length)
    start = F.min("_block").over(Window.partitionBy("quota_key", "_run")) - length

    def group(block):
        return F.concat_ws(" ", block, "quota_key")

    joined = runs.select(group(F.col("_block")).alias("_group"), group(start).alias("_start"))
    own = F.struct(F.col("_block").alias("block"), F.col("kind").alias("kind"))
    copy = F.struct((F.col("_block") + length).alias("block"), F.lit(2).alias("kind"))
    placed = rows.withColumn("_at", F.explode(F.when(last_window, F.array(own, copy)).otherwise(F.array(own))))
    return (
        placed.withColumns({"_group": group(F.col("_at.block")), "kind": F.col("_at.kind")})
        .join(joined, "_group", "left")
        .where(F.col("_start").isNull() | (F.col("kind") != 2))
        .withColumn("_group", F.coalesce("_start", "_group"))
        .drop("_start", "_at", "_block")
    )


def _fold(rows: DataFrame, window_ms: int, keep_after=None) -> DataFrame:
    """Cut keys, shuffle and sort, and fold; ``rows`` has quota_key, kind, t, requested_at, request_id, limit."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut_keys(rows, window_ms).repartition(n, "_group").sortWithinPartitions("_group", "t", "kind", "requested_at", "request_id")
    return ordered.select("_group", "quota_key", "kind", "t", "request_id", "limit").mapInPandas(
        lambda it: fold_sliding_log(it, window_ms, keep_after), FOLD_SCHEMA
    )


def decide_with_state(requests: DataFrame, state: DataFrame, window_ms: int, keep_after: int):
    """Decide ``requests`` (request_id, requested_at, quota_key, limit) on top of carried state.

    Returns ``(decisions, next_state)``; ``next_state`` keeps only admitted
    times later than ``keep_after``.
    """
    req = requests.select(
        "quota_key", F.lit(1).alias("kind"), F.unix_millis("requested_at").alias("t"), "requested_at",
        "request_id", F.col("limit").cast("int").alias("limit"),
    )
    carried = state.select(
        "quota_key", F.lit(0).alias("kind"), F.col("admitted_t").alias("t"),
        F.lit(None).cast("timestamp").alias("requested_at"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("int").alias("limit"),
    )
    folded = _fold(req.unionByName(carried), window_ms, keep_after)
    decisions = folded.where(F.col("request_id").isNotNull()).drop("admitted_t")
    next_state = folded.where(F.col("request_id").isNull()).select("quota_key", "admitted_t")
    return decisions, next_state


def sliding_log(df: DataFrame, key: str, limit, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Decisions for rows with ``request_id``, ``requested_at`` and a quota key column.

    ``limit`` is an int or a column name holding each row's limit (the same for
    all rows of a key).
    """
    limit_col = F.lit(int(limit)) if isinstance(limit, int) else F.col(limit)
    rows = df.select(
        F.col(key).alias("quota_key"),
        F.lit(1).alias("kind"),
        F.unix_millis("requested_at").alias("t"),
        "requested_at",
        "request_id",
        limit_col.cast("int").alias("limit"),
    )
    return _fold(rows, window_ms).drop("admitted_t")


def rate_limit(requests: DataFrame, limit: int = IP_LIMIT, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Sliding-log decision for every request, keyed by ``ip:`` + the quota-profile client IP."""
    keyed = with_client_ips(requests).withColumn("_key", F.concat(F.lit("ip:"), F.col("quota_ip")))
    return sliding_log(keyed, "_key", limit, window_ms)


def general_keys(requests: DataFrame, user_limit: int = USER_LIMIT, ip_limit: int = IP_LIMIT) -> DataFrame:
    """Quota key and tier per request: a non-empty API key, else the client IP."""
    with_ip = with_client_ips(requests)
    has_key = F.coalesce(F.col("api_key") != "", F.lit(False))
    return with_ip.withColumns(
        {
            "general_key": F.when(has_key, F.concat(F.lit("user:"), F.col("api_key"))).otherwise(
                F.concat(F.lit("ip:"), F.col("quota_ip"))
            ),
            "_tier": F.when(has_key, F.lit(user_limit)).otherwise(F.lit(ip_limit)),
        }
    )


def apply_quota_policy(
    requests: DataFrame,
    user_limit: int = USER_LIMIT,
    ip_limit: int = IP_LIMIT,
    create_limit: int = CREATE_LIMIT,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """The two-tier request quota, then the create quota for admitted creates.

    A create denied by the create quota has still used general quota. The
    reported numbers come from the pass that denied, else from the last pass.
    """
    keyed = general_keys(requests, user_limit, ip_limit)
    general = sliding_log(keyed, "general_key", "_tier", window_ms)
    decided = keyed.select("request_id", "requested_at", "route", "quota_ip", "general_key").join(
        general.select(
            "request_id",
            F.col("allowed").alias("g_allowed"),
            F.col("remaining").alias("g_remaining"),
            F.col("limit").alias("g_limit"),
            F.col("reset").alias("g_reset"),
            F.col("retry_after").alias("g_retry"),
        ),
        "request_id",
    )
    # Used twice below: written once, so that the general fold runs once.
    checkpoint_root(requests.sparkSession)
    decided = decided.checkpoint()
    creates = decided.where((F.col("route") == "shorten") & F.col("g_allowed")).withColumn(
        "create_key", F.concat(F.lit("shorten:"), F.col("quota_ip"))
    )
    create = sliding_log(creates, "create_key", create_limit, window_ms).select(
        "request_id",
        F.col("quota_key").alias("create_key"),
        F.col("allowed").alias("c_allowed"),
        F.col("remaining").alias("c_remaining"),
        F.col("limit").alias("c_limit"),
        F.col("reset").alias("c_reset"),
        F.col("retry_after").alias("c_retry"),
    )
    both = decided.join(create, "request_id", "left")
    ran_create = F.col("c_allowed").isNotNull()
    from_create = ran_create & (F.col("g_allowed"))
    allowed = F.col("g_allowed") & F.coalesce(F.col("c_allowed"), F.lit(True))

    def pick(c: str, g: str):
        return F.when(from_create, F.col(c)).otherwise(F.col(g))

    return both.select(
        "request_id",
        "requested_at",
        "general_key",
        "create_key",
        allowed.alias("allowed"),
        F.when(~allowed, F.lit(429)).alias("status"),
        pick("c_remaining", "g_remaining").alias("remaining"),
        pick("c_limit", "g_limit").alias("limit"),
        pick("c_reset", "g_reset").alias("reset"),
        pick("c_retry", "g_retry").alias("retry_after"),
    )


POLICY_COLUMNS = ["request_id", "general_key", "create_key", "allowed", "status", "remaining", "limit", "reset", "retry_after"]


def quota_denials(policy: DataFrame) -> DataFrame:
    """Per general key with any denial: requests, denials, first denial and busiest minute."""
    per_minute = policy.groupBy("general_key", F.date_trunc("minute", "requested_at").alias("_m")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    peak = per_minute.groupBy("general_key").agg(F.max("_n").alias("peak_minute_requests"))
    denied = F.col("status") == 429
    totals = policy.groupBy("general_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(denied, F.lit(1))).alias("denied"),
        F.min(F.when(denied, F.col("requested_at"))).alias("first_denied_at"),
    )
    return (
        totals.where(F.col("denied") > 0)
        .join(peak, "general_key")
        .select("general_key", "requests", "denied", "first_denied_at", F.col("peak_minute_requests").cast("bigint"))
    )


# Reference SQL (DuckDB, tables registered as views under their names). The
# sliding log is a recursive walk per key that carries the admitted times.


def _sliding_log_sql(base: str, window_ms: int) -> str:
    """Recursive walk over ``base`` rows (request_id, quota_key, t, lim, requested_at)."""
    kept = f"list_filter(w.log, lambda x: x > b.t - {window_ms})"
    return f"""
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY quota_key ORDER BY requested_at, request_id) AS rn FROM ({base})
), walk AS (
  SELECT request_id, quota_key, rn, t, lim, 0 < lim AS allowed,
         CASE WHEN 0 < lim THEN [t] ELSE []::BIGINT[] END AS log, 0 AS n
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT b.request_id, b.quota_key, b.rn, b.t, b.lim, len({kept}) < b.lim,
         CASE WHEN len({kept}) < b.lim THEN list_append({kept}, b.t) ELSE {kept} END,
         len({kept})
  FROM walk w JOIN ordered b ON b.quota_key = w.quota_key AND b.rn = w.rn + 1
), decided AS (
  SELECT request_id, quota_key, allowed,
         greatest(0, lim - n - CASE WHEN allowed THEN 1 ELSE 0 END)::INTEGER AS remaining,
         lim::INTEGER AS "limit",
         (CASE WHEN len(log) > 0 THEN log[1] ELSE t END + {window_ms})::BIGINT AS reset_at, t
  FROM walk
)"""


def _ips_sql() -> str:
    from linkpulse.operators.traffic import _IPS

    return _IPS


RATE_LIMIT_SQL = f"""
WITH RECURSIVE {_sliding_log_sql(
    f"SELECT request_id, requested_at, 'ip:' || quota_ip AS quota_key, epoch_ms(requested_at) AS t, 100 AS lim FROM ({_ips_sql()})",
    DEFAULT_WINDOW_MS)}
SELECT request_id, quota_key, allowed, remaining, "limit", reset_at, ceil(reset_at / 1000.0)::BIGINT AS reset,
       CASE WHEN NOT allowed THEN ceil((reset_at - t) / 1000.0)::BIGINT END AS retry_after
FROM decided
"""

_GENERAL_BASE = f"""
SELECT request_id, requested_at, route, quota_ip,
       CASE WHEN coalesce(api_key <> '', false) THEN 'user:' || api_key ELSE 'ip:' || quota_ip END AS quota_key,
       epoch_ms(requested_at) AS t,
       CASE WHEN coalesce(api_key <> '', false) THEN 1000 ELSE 100 END AS lim
FROM ({_ips_sql()})
"""

_POLICY = f"""
WITH RECURSIVE {_sliding_log_sql(_GENERAL_BASE, DEFAULT_WINDOW_MS)},
general AS (
  SELECT g.*, d.allowed, d.remaining, d."limit", ceil(d.reset_at / 1000.0)::BIGINT AS reset,
         CASE WHEN NOT d.allowed THEN ceil((d.reset_at - d.t) / 1000.0)::BIGINT END AS retry_after
  FROM ({_GENERAL_BASE}) g JOIN decided d USING (request_id)
), cbase AS (
  SELECT request_id, requested_at, 'shorten:' || quota_ip AS quota_key, t, 20 AS lim
  FROM general WHERE route = 'shorten' AND allowed
), cordered AS (
  SELECT *, row_number() OVER (PARTITION BY quota_key ORDER BY requested_at, request_id) AS rn FROM cbase
), cwalk AS (
  SELECT request_id, quota_key, rn, t, lim, 0 < lim AS allowed,
         CASE WHEN 0 < lim THEN [t] ELSE []::BIGINT[] END AS log, 0 AS n
  FROM cordered WHERE rn = 1
  UNION ALL
  SELECT b.request_id, b.quota_key, b.rn, b.t, b.lim, len(list_filter(w.log, lambda x: x > b.t - {DEFAULT_WINDOW_MS})) < b.lim,
         CASE WHEN len(list_filter(w.log, lambda x: x > b.t - {DEFAULT_WINDOW_MS})) < b.lim
              THEN list_append(list_filter(w.log, lambda x: x > b.t - {DEFAULT_WINDOW_MS}), b.t)
              ELSE list_filter(w.log, lambda x: x > b.t - {DEFAULT_WINDOW_MS}) END,
         len(list_filter(w.log, lambda x: x > b.t - {DEFAULT_WINDOW_MS}))
  FROM cwalk w JOIN cordered b ON b.quota_key = w.quota_key AND b.rn = w.rn + 1
), created AS (
  SELECT request_id, quota_key AS create_key, allowed AS c_allowed,
         greatest(0, lim - n - CASE WHEN allowed THEN 1 ELSE 0 END)::INTEGER AS c_remaining, lim::INTEGER AS c_limit,
         ((CASE WHEN len(log) > 0 THEN log[1] ELSE t END + {DEFAULT_WINDOW_MS}) / 1000.0) AS c_reset_s,
         CASE WHEN NOT allowed THEN ceil(((CASE WHEN len(log) > 0 THEN log[1] ELSE t END + {DEFAULT_WINDOW_MS}) - t) / 1000.0)::BIGINT END AS c_retry
  FROM cwalk
), policy AS (
  SELECT g.request_id, g.requested_at, g.quota_key AS general_key, c.create_key,
         g.allowed AND coalesce(c.c_allowed, true) AS allowed,
         CASE WHEN NOT (g.allowed AND coalesce(c.c_allowed, true)) THEN 429 END AS status,
         CASE WHEN c.create_key IS NOT NULL THEN c.c_remaining ELSE g.remaining END AS remaining,
         CASE WHEN c.create_key IS NOT NULL THEN c.c_limit ELSE g."limit" END AS "limit",
         CASE WHEN c.create_key IS NOT NULL THEN ceil(c.c_reset_s)::BIGINT ELSE g.reset END AS reset,
         CASE WHEN c.create_key IS NOT NULL THEN c.c_retry ELSE g.retry_after END AS retry_after
  FROM general g LEFT JOIN created c USING (request_id)
)"""

APPLY_QUOTA_POLICY_SQL = f"""{_POLICY}
SELECT request_id, general_key, create_key, allowed, status, remaining, "limit", reset, retry_after FROM policy
"""

QUOTA_DENIALS_SQL = f"""{_POLICY},
peak AS (
  SELECT general_key, max(n)::BIGINT AS peak_minute_requests FROM (
    SELECT general_key, date_trunc('minute', requested_at AT TIME ZONE 'UTC') AS m, count(*) AS n FROM policy GROUP BY 1, 2
  ) GROUP BY 1
)
SELECT p.general_key, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status = 429)::BIGINT AS denied,
       min(requested_at) FILTER (WHERE status = 429) AT TIME ZONE 'UTC' AS first_denied_at,
       any_value(k.peak_minute_requests) AS peak_minute_requests
FROM policy p JOIN peak k USING (general_key)
GROUP BY p.general_key HAVING count(*) FILTER (WHERE status = 429) > 0
"""
