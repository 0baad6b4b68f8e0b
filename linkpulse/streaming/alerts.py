"""Alerts while the service burns its error budget too fast, from the live request and response logs.

A request and its response may arrive in any order and in different micro-batches. Each
micro-batch reads what its predecessor wrote and writes three folders of its own, so a
retried batch replaces its own output and a restart neither loses nor repeats anything:

- ``waiting``: requests without a response so far, and responses without a request;
- ``minutes``: requests and errors of every minute so far;
- ``alerts``: all alerts so far, those that still go on included.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkpulse.session import configure
from linkpulse.sources.tables import read_store

ERROR_BUDGET = 0.001  # one request in a thousand may fail
LONG_SPAN, SHORT_SPAN = 60, 5  # minutes

WAITING = StructType().add("request_id", "long").add("minute", "long").add("failed", "boolean")
MINUTES = StructType().add("minute", "long").add("requests", "long").add("errors", "long")
ALERTS = (
    StructType().add("started_at", "timestamp").add("ended_at", "timestamp")
    .add("requests", "long").add("errors", "long").add("peak_burn_rate", "double")
)


def request_log(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Both logs as one stream: a request has its minute, a response whether it failed."""
    minute = F.floor(F.unix_seconds("requested_at") / 60)
    asked = requests.select("request_id", minute.alias("minute"), F.lit(None).cast("boolean").alias("failed"))
    return asked.unionByName(responses.select("request_id", F.lit(None).cast("long").alias("minute"), F.col("server_error").alias("failed")))


def burn_alerts(minutes: DataFrame, threshold: float = 14.4) -> DataFrame:
    """Longest unbroken runs of minutes whose last hour and last five minutes both burn too fast.

    ``minutes`` has one row for each minute with requests. The windows run over minutes,
    whose number grows with time and not with traffic.
    """
    last = minutes.agg(F.max("minute")).first()[0]
    # A minute without requests can only be alarming within a short span of one with some.
    reached = minutes.select(F.explode(F.sequence(F.col("minute"), F.col("minute") + SHORT_SPAN - 1)).alias("minute")).distinct()
    every = reached.where(F.col("minute") <= F.lit(last)).join(minutes, "minute", "left").fillna(0)

    def burning(span: int, column: str):
        return F.sum(column).over(Window.orderBy("minute").rangeBetween(1 - span, 0))

    spans = every.select("*", *[burning(s, c).alias(f"{c}_{s}") for s in (LONG_SPAN, SHORT_SPAN) for c in ("requests", "errors")])
    most = F.lit(Decimal(str(threshold)) * Decimal(str(ERROR_BUDGET)))
    alarming = spans.where(
        (F.col(f"errors_{LONG_SPAN}") > F.col(f"requests_{LONG_SPAN}") * most)
        & (F.col(f"errors_{SHORT_SPAN}") > F.col(f"requests_{SHORT_SPAN}") * most)
    )
    run = F.col("minute") - F.row_number().over(Window.orderBy("minute"))
    return alarming.withColumn("run", run).groupBy("run").agg(
        F.timestamp_seconds(F.min("minute") * 60).alias("started_at"),
        F.timestamp_seconds(F.max("minute") * 60 + 60).alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.max(F.col(f"errors_{LONG_SPAN}") / F.col(f"requests_{LONG_SPAN}") / F.lit(ERROR_BUDGET)).alias("peak_burn_rate"),
    ).drop("run")


def alert_step(batch: DataFrame, batch_id: int, root: str, threshold: float = 14.4) -> None:
    """Take in one micro-batch of ``request_log`` and write the alerts as they stand after it."""
    spark = batch.sparkSession

    def before(name: str, schema: StructType) -> DataFrame:
        return read_store(spark, f"{root}/{name}/batch_id={batch_id - 1}", schema)

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")

    new = batch.where(F.col("minute").isNotNull()).groupBy("minute").agg(F.count(F.lit(1)).alias("requests"), F.lit(0).cast("long").alias("errors"))
    met = batch.unionByName(before("waiting", WAITING)).groupBy("request_id").agg(F.max("minute").alias("minute"), F.max("failed").alias("failed")).persist()
    try:
        write(met.where(F.col("minute").isNull() | F.col("failed").isNull()), "waiting")
        failed = met.where(F.col("minute").isNotNull() & F.col("failed")).groupBy("minute").agg(F.lit(0).cast("long").alias("requests"), F.count(F.lit(1)).alias("errors"))
        known = before("minutes", MINUTES).unionByName(new).unionByName(failed)
        write(known.groupBy("minute").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")), "minutes")
    finally:
        met.unpersist()
    write(burn_alerts(read_store(spark, f"{root}/minutes/batch_id={batch_id}", MINUTES), threshold), "alerts")


def start_burn_alerts(requests: DataFrame, responses: DataFrame, root: str, threshold: float = 14.4, trigger: dict | None = None):
    """Keep the alerts under ``root`` current; they are written anew every 10 seconds by default."""
    return (
        request_log(requests, responses).writeStream.foreachBatch(lambda df, number: alert_step(df, number, root, threshold))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts after the newest micro-batch."""
    steps = read_store(configure(spark), f"{root}/minutes", StructType([*MINUTES.fields]).add("batch_id", "long"))
    return read_store(spark, f"{root}/alerts/batch_id={steps.agg(F.max('batch_id')).first()[0]}", ALERTS)


# Reference SQL (DuckDB, tables registered as views under their names).

BURN_RATE_ALERTS_SQL = """
WITH counted AS (
  SELECT epoch_us(requested_at) // 60000000 AS minute, count(*) AS requests, count(*) FILTER (server_error) AS errors
  FROM requests LEFT JOIN responses USING (request_id) GROUP BY 1
), every AS (
  SELECT minute, coalesce(requests, 0) AS requests, coalesce(errors, 0) AS errors
  FROM (SELECT unnest(range(min(minute), max(minute) + 1)) AS minute FROM counted) LEFT JOIN counted USING (minute)
), spans AS (
  SELECT *, sum(requests) OVER hour AS r60, sum(errors) OVER hour AS e60, sum(requests) OVER five AS r5, sum(errors) OVER five AS e5
  FROM every WINDOW hour AS (ORDER BY minute ROWS 59 PRECEDING), five AS (ORDER BY minute ROWS 4 PRECEDING)
), alarming AS (
  SELECT *, minute - row_number() OVER (ORDER BY minute) AS run FROM spans WHERE e60 * 10000 > r60 * 144 AND e5 * 10000 > r5 * 144
)
SELECT make_timestamp(min(minute) * 60000000) AS started_at, make_timestamp((max(minute) + 1) * 60000000) AS ended_at,
       sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors, max(e60 / r60 / 0.001::DOUBLE) AS peak_burn_rate
FROM alarming GROUP BY run
"""
