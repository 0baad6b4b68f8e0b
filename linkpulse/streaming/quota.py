"""Sliding-log quotas decided continuously over the request stream.

A request is late when its time is more than ``lateness`` before the latest
time of any earlier-arriving request; late requests get no decision and never
enter the state. Every other request is decided exactly as the batch fold
would decide it over all non-late requests, which needs two things:

- a time horizon: requests are buffered until no future non-late request can
  precede them (``requested_at <= clock - lateness``), then decided in
  ``(requested_at, request_id)`` order;
- carried state: each key's admitted times after the horizon minus the
  window. Older times can never matter again, so idle keys expire.

Each micro-batch reads the state its predecessor wrote and writes decisions,
buffered requests, key state and the clock to its own ``batch_id`` folders,
so a retried batch replaces its own output and
a restart from the checkpoint neither loses nor re-decides requests. The
create quota runs in the same micro-batch on the general decisions it has just
written and read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkpulse import schemas
from linkpulse.operators import quota
from linkpulse.operators.traffic import with_client_ips
from linkpulse.sources.tables import read_store

DEFAULT_LATENESS_MS = 120_000
# Smallest id range per bucket when computing the running maximum of earlier
# arrivals, and the most buckets one micro-batch is split into (the prefix over
# bucket maxima runs in one task, so it stays this small even for a backfill).
ID_BUCKET = 4096
MAX_BUCKETS = 20_000


@dataclass(frozen=True)
class QuotaPaths:
    root: str

    def store(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


PENDING_STORE = StructType(list(schemas.REQUESTS.fields) + [StructField("batch_id", LongType())])
STATE_STORE = StructType(
    [StructField("pass", schemas.StringType()), StructField("quota_key", schemas.StringType()),
     StructField("admitted_t", LongType()), StructField("batch_id", LongType())]
)
CLOCK_STORE = StructType([StructField("clock_ms", LongType()), StructField("batch_id", LongType())])
DECISION_STORE = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", schemas.TimestampType()),
        StructField("route", schemas.StringType()),
        StructField("quota_ip", schemas.StringType()),
        StructField("late", schemas.BooleanType()),
        StructField("quota_key", schemas.StringType()),
        StructField("allowed", schemas.BooleanType()),
        StructField("remaining", schemas.IntegerType()),
        StructField("limit", schemas.IntegerType()),
        StructField("reset_at", LongType()),
        StructField("reset", LongType()),
        StructField("retry_after", LongType()),
        StructField("batch_id", LongType()),
    ]
)


def mark_late(batch: DataFrame, carried_clock_ms, lateness_ms: int) -> DataFrame:
    """Flag requests more than ``lateness`` before the latest earlier arrival.

    The running maximum over arrival order is computed per bucket of request
    ids (bounded windows) plus an exclusive prefix over bucket maxima, so no
    single task sees the whole micro-batch.
    """
    t = F.unix_millis("requested_at")
    lo, hi = batch.agg(F.min("request_id"), F.max("request_id")).first()
    width = ID_BUCKET if lo is None else max(ID_BUCKET, -(-(hi - lo + 1) // MAX_BUCKETS))
    bucketed = batch.withColumn("_b", F.floor(F.col("request_id") / F.lit(width))).withColumn("_t", t)
    bucket_max = bucketed.groupBy("_b").agg(F.max("_t").alias("_bmax"))
    prefix = bucket_max.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix")
    )
    within = F.max("_t").over(Window.partitionBy("_b").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1))
    carried = F.lit(carried_clock_ms).cast("bigint")
    flagged = bucketed.join(F.broadcast(prefix), "_b").withColumn(
        "_before", F.greatest(carried, F.col("_prefix"), within)
    )
    return flagged.withColumn(
        "late", F.coalesce(F.col("_t") < F.col("_before") - F.lit(lateness_ms), F.lit(False))
    ).drop("_b", "_t", "_prefix", "_before")


def _without_batch(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != "batch_id"])


def _read_batch(spark: SparkSession, path: str, schema: StructType, batch_id) -> DataFrame:
    """One batch's folder of a per-batch store, read directly (no listing of older batches)."""
    if batch_id is None:
        return spark.createDataFrame([], _without_batch(schema))
    return read_store(spark, f"{path}/batch_id={int(batch_id)}", _without_batch(schema))


def _previous(spark: SparkSession, paths: QuotaPaths, batch_id: int):
    """The committed step before ``batch_id`` and its clock.

    Micro-batch ids run consecutively, and a step runs only after the one
    before it committed, so the predecessor is ``batch_id - 1``.
    """
    prev = batch_id - 1
    if prev < 0:
        return None, None
    row = _read_batch(spark, paths.store("clock"), CLOCK_STORE, prev).collect()
    return (None, None) if not row else (prev, row[0]["clock_ms"])


def _last_step(spark: SparkSession, paths: QuotaPaths):
    """The newest step written so far (read once, when the stream has ended)."""
    row = read_store(spark, paths.store("clock"), CLOCK_STORE).agg(F.max("batch_id")).first()
    return None if row is None else row[0]


def _overwrite(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's own folder; no rows also replace what an earlier attempt left there."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def _general_rows(df: DataFrame, policy: bool, limit: int) -> DataFrame:
    if policy:
        keyed = quota.general_keys(df)
        return keyed.withColumns({"quota_key": F.col("general_key"), "limit": F.col("_tier")})
    return with_client_ips(df).withColumns(
        {"quota_key": F.concat(F.lit("ip:"), F.col("quota_ip")), "limit": F.lit(limit)}
    )


def quota_step(
    batch: DataFrame,
    batch_id: int,
    paths: QuotaPaths,
    policy: bool,
    limit: int = quota.IP_LIMIT,
    window_ms: int = quota.DEFAULT_WINDOW_MS,
    lateness_ms: int = DEFAULT_LATENESS_MS,
    final: bool = False,
    publish=None,
) -> None:
    """Process one micro-batch (or, with ``final``, decide everything still buffered).

    ``publish``, if given, is called with the requests decided in this step
    that every quota pass admitted, and the batch id.
    """
    spark = batch.sparkSession
    prev_id, prev_clock = _previous(spark, paths, batch_id)

    incoming = batch.select(*schemas.REQUESTS.fieldNames())
    flagged = mark_late(incoming, prev_clock, lateness_ms).persist()
    try:
        batch_max = flagged.agg(F.max(F.unix_millis("requested_at"))).first()[0]
        clock = max([c for c in (prev_clock, batch_max) if c is not None], default=None)
        late_rows = flagged.where("late")
        pending = _read_batch(spark, paths.store("pending"), PENDING_STORE, prev_id)
        candidates = flagged.where(~F.col("late")).drop("late").unionByName(pending)
        if final or clock is None:
            ready, waiting = candidates, candidates.limit(0)
            horizon = None
        else:
            horizon = clock - lateness_ms
            cutoff = F.unix_millis("requested_at") <= F.lit(horizon)
            ready, waiting = candidates.where(cutoff), candidates.where(~cutoff)
        keep_after = -(1 << 62) if horizon is None else horizon - window_ms

        state = _read_batch(spark, paths.store("state"), STATE_STORE, prev_id)
        rows = _general_rows(ready, policy, limit)
        decided, next_state = quota.decide_with_state(
            rows.select("request_id", "requested_at", "quota_key", "limit"),
            state.where(F.col("pass") == "general"), window_ms, keep_after,
        )
        general = rows.select("request_id", "requested_at", "route", "quota_ip").join(decided, "request_id")
        late_out = _general_rows(late_rows, policy, limit).select(
            "request_id", "requested_at", "route", "quota_ip", F.lit(True).alias("late"), "quota_key",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in DECISION_STORE.fields
              if f.name in ("allowed", "remaining", "limit", "reset_at", "reset", "retry_after")],
        )
        out = general.select(
            "request_id", "requested_at", "route", "quota_ip", F.lit(False).alias("late"), "quota_key",
            "allowed", "remaining", "limit", "reset_at", "reset", "retry_after",
        ).unionByName(late_out)
        _overwrite(out, paths.store("general"), batch_id)
        states = [next_state.select(F.lit("general").alias("pass"), "quota_key", "admitted_t")]

        if policy:
            written = _read_batch(spark, paths.store("general"), DECISION_STORE, batch_id)
            creates = written.where((F.col("route") == "shorten") & F.col("allowed")).select(
                "request_id", "requested_at",
                F.concat(F.lit("shorten:"), F.col("quota_ip")).alias("quota_key"),
                F.lit(quota.CREATE_LIMIT).alias("limit"),
            )
            c_decided, c_state = quota.decide_with_state(
                creates, state.where(F.col("pass") == "create"), window_ms, -(1 << 62) if horizon is None else keep_after
            )
            _overwrite(c_decided, paths.store("create"), batch_id)
            states.append(c_state.select(F.lit("create").alias("pass"), "quota_key", "admitted_t"))

        if publish is not None:
            admitted = _read_batch(spark, paths.store("general"), DECISION_STORE, batch_id).where(
                F.col("allowed")
            ).select("request_id")
            if policy:
                denied_create = _read_batch(
                    spark, paths.store("create"), quota.DECISION_SCHEMA, batch_id
                ).where(~F.col("allowed")).select("request_id")
                admitted = admitted.join(denied_create, "request_id", "left_anti")
            publish(ready.join(admitted, "request_id", "left_semi"), batch_id)
        _overwrite(waiting, paths.store("pending"), batch_id)
        state_rows = states[0] if len(states) == 1 else states[0].unionByName(states[1])
        _overwrite(state_rows, paths.store("state"), batch_id)
        _overwrite(spark.createDataFrame([(clock,)], _without_batch(CLOCK_STORE)), paths.store("clock"), batch_id)
    finally:
        flagged.unpersist()


def start_quota_stream(requests_stream: DataFrame, paths: QuotaPaths, policy: bool, trigger: dict | None = None, **params):
    trigger = trigger or {"processingTime": "5 seconds"}
    return (
        requests_stream.writeStream.foreachBatch(lambda df, bid: quota_step(df, bid, paths, policy, **params))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trigger)
        .start()
    )


def finish(spark: SparkSession, paths: QuotaPaths, policy: bool, **params) -> None:
    """Decide every request still buffered once the stream has ended (end of input)."""
    last_id = _last_step(spark, paths)
    if last_id is None:
        return
    empty = spark.createDataFrame([], schemas.REQUESTS)
    quota_step(empty, last_id + 1, paths, policy, final=True, **params)


def general_decisions(spark: SparkSession, paths: QuotaPaths) -> DataFrame:
    return read_store(spark, paths.store("general"), DECISION_STORE).drop("batch_id")


def policy_decisions(spark: SparkSession, paths: QuotaPaths) -> DataFrame:
    """Per request: late flag, allowed, status and retry delay under the two-tier policy."""
    general = general_decisions(spark, paths)
    create_schema = StructType(list(quota.DECISION_SCHEMA.fields) + [StructField("batch_id", LongType())])
    create = read_store(spark, paths.store("create"), create_schema).select(
        "request_id", F.col("allowed").alias("c_allowed"), F.col("retry_after").alias("c_retry")
    )
    both = general.join(create, "request_id", "left")
    allowed = F.when(~F.col("late"), F.col("allowed") & F.coalesce(F.col("c_allowed"), F.lit(True)))
    retry = F.when(F.col("c_allowed").isNotNull(), F.col("c_retry")).otherwise(F.col("retry_after"))
    return both.select(
        "request_id",
        "requested_at",
        "late",
        allowed.alias("allowed"),
        F.when(allowed == F.lit(False), F.lit(429)).alias("status"),
        F.when(~F.col("late"), retry).alias("retry_after"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).


def _late_sql() -> str:
    from linkpulse.operators.traffic import _IPS

    return f"""
SELECT *, coalesce(epoch_ms(requested_at) < max(epoch_ms(requested_at)) OVER (
         ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {DEFAULT_LATENESS_MS}, false) AS late
FROM ({_IPS})
"""


STREAM_RATE_LIMIT_SQL = f"""
WITH RECURSIVE {quota._sliding_log_sql(
    f"SELECT request_id, requested_at, 'ip:' || quota_ip AS quota_key, epoch_ms(requested_at) AS t, 100 AS lim FROM ({_late_sql()}) WHERE NOT late",
    quota.DEFAULT_WINDOW_MS)},
flagged AS ({_late_sql()})
SELECT f.request_id, 'ip:' || f.quota_ip AS quota_key, f.late, d.allowed, d.remaining, d.reset_at,
       CASE WHEN NOT d.allowed THEN ceil((d.reset_at - d.t) / 1000.0)::BIGINT END AS retry_after
FROM flagged f LEFT JOIN decided d USING (request_id)
"""

STREAM_QUOTA_POLICY_SQL = (
    quota.APPLY_QUOTA_POLICY_SQL.replace("FROM requests", f"FROM (SELECT * FROM ({_late_sql()}) WHERE NOT late)")
    .replace(
        'SELECT request_id, general_key, create_key, allowed, status, remaining, "limit", reset, retry_after FROM policy',
        f"""SELECT f.request_id, f.late, p.allowed, p.status, p.retry_after
FROM ({_late_sql()}) f LEFT JOIN policy p USING (request_id)""",
    )
)
