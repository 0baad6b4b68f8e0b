"""The click fact store with its minute rollup, exports and topic records.

A fact store is one folder that streaming ingest, bulk loads, compaction and
replay share:

- ``facts`` and ``rollup_partials`` hold what the stream writes, one folder a
  micro-batch;
- ``months`` and ``rollups`` hold versions of whole months, written by loads,
  compaction and replay, each to new folders;
- ``published`` says for every month which versions count and up to which
  micro-batch the stream's rows are already in them.

A change becomes visible when its one small file appears in ``published``, so
readers see facts and rollup of all changed months switch together. Ingest never
publishes and may run during a compaction; loads, compactions and replays must
not overlap each other. Superseded versions stay for readers that still use them
and are left for the store's owner to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.functions.timefmt import SECOND_FORMAT
from linkpulse.operators import analytics
from linkpulse.sources.tables import read_store

FACT_ORDER = ["click_month", "short_code", "clicked_at"]
MAX_ROWS_PER_FILE = 2_000_000

_BATCH = schemas.StructField("batch_id", schemas.LongType())
STREAMED_FACTS = schemas.StructType([*schemas.CLICK_FACTS.fields, _BATCH])
STREAMED_ROLLUP = schemas.StructType([*schemas.MINUTE_ROLLUP.fields, _BATCH])
MONTH_ROLLUP = schemas.StructType([*schemas.MINUTE_ROLLUP.fields, schemas.StructField("click_month", schemas.IntegerType())])
PUBLISHED = "generation long, months array<struct<click_month: int, versions: array<string>, absorbed: long>>"

TOPIC_PARTITIONS = 12
PUBLISHED_RECORDS = schemas.StructType([*[schemas.CLICK_MESSAGES[c] for c in ("partition", "offset", "key", "value", "headers")], _BATCH])

# The versions of a month, and the last micro-batch whose rows are in them.
Month = tuple[list[str], int]
UNPUBLISHED: Month = ([], -1)


def sorted_for_store(facts: DataFrame) -> DataFrame:
    """Facts in store order; adaptive execution sets how many files they fill.

    A hot link is spread over several ordered files, and every file carries
    tight min/max statistics for per-link time scans.
    """
    return facts.select(*schemas.CLICK_FACTS.fieldNames()).repartitionByRange(*FACT_ORDER).sortWithinPartitions(*FACT_ORDER)


def _published(spark: SparkSession, root: str) -> tuple[int, dict[int, Month]]:
    """The latest generation and its months (a few entries a year)."""
    schema = schemas.StructType.fromDDL(PUBLISHED)
    row = read_store(spark, f"{root}/published", schema).orderBy(F.desc("generation")).first()
    if row is None:
        return 0, {}
    return row["generation"], {m["click_month"]: (list(m["versions"]), m["absorbed"]) for m in row["months"]}


def _publish(spark: SparkSession, root: str, changed: dict[int, Month]) -> None:
    """Make new versions of some months current, all at once."""
    generation, months = _published(spark, root)
    entries = [(month, versions, absorbed) for month, (versions, absorbed) in sorted((months | changed).items())]
    rows = spark.createDataFrame([(generation + 1, entries)], PUBLISHED)
    rows.coalesce(1).write.mode("append").parquet(f"{root}/published")


def _write_version(facts: DataFrame, root: str) -> tuple[str, list[int]]:
    """Write facts and their rollup as a new version; returns it and the months it has rows of."""
    spark, version = facts.sparkSession, f"v{uuid.uuid4().hex}"
    path = f"{root}/months/version={version}"
    sorted_for_store(facts).write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy("click_month").parquet(path)
    written = read_store(spark, path, schemas.CLICK_FACTS)
    order = ["click_month", "short_code", "minute"]
    (
        analytics.minute_rollup(written)
        .withColumn("click_month", _month("minute"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy("click_month")
        .parquet(f"{root}/rollups/version={version}")
    )
    return version, [r["click_month"] for r in written.select("click_month").distinct().collect()]


def _month(column: str) -> Column:
    return (F.year(column) * 100 + F.month(column)).cast("int")


def _not_absorbed(month: Column, months: dict[int, Month]) -> Column:
    """Whether a streamed row is not yet in a version of its month."""
    newer = F.col("batch_id") > UNPUBLISHED[1]
    for number, (_, absorbed) in months.items():
        newer &= (month != number) | (F.col("batch_id") > absorbed)
    return newer


def _versions(spark: SparkSession, base: str, schema: schemas.StructType, months: dict[int, Month]) -> DataFrame | None:
    """The current versions of ``months``, read by path; None if there are none."""
    folders = [f"{base}/version={v}/click_month={month}" for month, (versions, _) in months.items() for v in versions]
    if not folders:
        return None
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.fieldNames())


def _current_facts(streamed: DataFrame, root: str, months: dict[int, Month]) -> DataFrame:
    fresh = streamed.where(_not_absorbed(F.col("click_month"), months)).drop("batch_id")
    stored = _versions(streamed.sparkSession, f"{root}/months", schemas.CLICK_FACTS, months)
    return fresh if stored is None else stored.unionByName(fresh)


def read_click_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row of the store; a store not yet written is empty."""
    streamed = read_store(spark, f"{root}/facts", STREAMED_FACTS)
    return _current_facts(streamed, root, _published(spark, root)[1]).select(*schemas.CLICK_FACTS.fieldNames())


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The store's minute rollup: month versions and later micro-batches, summed per link and minute."""
    months = _published(spark, root)[1]
    streamed = read_store(spark, f"{root}/rollup_partials", STREAMED_ROLLUP)
    fresh = streamed.where(_not_absorbed(_month("minute"), months)).drop("batch_id")
    stored = _versions(spark, f"{root}/rollups", MONTH_ROLLUP, months)
    return analytics.merge_rollups(fresh) if stored is None else analytics.merge_rollups(stored.drop("click_month"), fresh)


def write_click_facts(facts: DataFrame, root: str) -> None:
    """Add facts to the store; months already stored are never rewritten.

    An empty input changes nothing.
    """
    spark = facts.sparkSession
    version, present = _write_version(facts, root)
    if present:
        months = _published(spark, root)[1]
        known = {month: months.get(month, UNPUBLISHED) for month in present}
        _publish(spark, root, {month: ([*versions, version], absorbed) for month, (versions, absorbed) in known.items()})


def _last_batches(streamed: DataFrame) -> dict[int, int]:
    """The latest micro-batch with rows of each month."""
    return {r["click_month"]: r["last"] for r in streamed.groupBy("click_month").agg(F.max("batch_id").alias("last")).collect()}


def replay_clicks(spark: SparkSession, decoded_facts: DataFrame, root: str, months) -> None:
    """Rebuild the chosen months of the store and its rollup from re-enriched raw records.

    ``decoded_facts`` are fact rows rebuilt from the retained topic records;
    only their rows in ``months`` are used. They replace all that the store holds
    of these months, so a month without any retained record ends up empty.
    Replay an open month while ingest is stopped.
    """
    months = sorted({int(m) for m in months})
    last = _last_batches(read_store(spark, f"{root}/facts", STREAMED_FACTS))
    # Sorting reads its input twice, first for the ranges; the records are decoded once.
    facts = decoded_facts.where(F.col("click_month").isin(months)).persist()
    try:
        version, present = _write_version(facts, root)
    finally:
        facts.unpersist()
    _publish(spark, root, {m: ([version] if m in present else [], last.get(m, UNPUBLISHED[1])) for m in months})


def compact_closed_months(spark: SparkSession, root: str, open_month: int) -> None:
    """Rewrite every month before ``open_month`` as one sorted version; later months are untouched.

    Months that are one version already, without later streamed rows, stay as they are.
    """
    closed = {m: entry for m, entry in _published(spark, root)[1].items() if m < open_month}
    # One listing of the folder serves both uses, so that a batch arriving meanwhile stays out.
    streamed = read_store(spark, f"{root}/facts", STREAMED_FACTS).where(F.col("click_month") < int(open_month))
    last = _last_batches(streamed.where(_not_absorbed(F.col("click_month"), closed)))
    loose = {m for m, (versions, _) in closed.items() if len(versions) > 1} | set(last)
    if loose:
        _rewrite_months(streamed, root, {m: closed.get(m, UNPUBLISHED) for m in loose}, last)


def _rewrite_months(
    streamed: DataFrame, root: str, months: dict[int, Month], last: dict[int, int], change: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Replace ``months`` by one version each, with their rows as ``change`` returns them.

    ``last`` has the latest micro-batch of ``streamed`` with rows of each month.
    """
    spark = streamed.sparkSession
    rows = _current_facts(streamed.where(F.col("click_month").isin(sorted(months))), root, months)
    version, _ = _write_version(change(rows) if change else rows, root)
    _publish(spark, root, {m: ([version], last.get(m, absorbed)) for m, (_, absorbed) in months.items()})


def backfill_locations(spark: SparkSession, root: str, geo_ips: DataFrame) -> list[int]:
    """Give stored clicks without a location the one their address has now; returns the months rewritten.

    Only months with such clicks are rewritten, each as a whole and all at once; the
    others keep their files. A second run finds nothing to change. Addresses are compared
    as text. Should the lookup name an address twice, its least country, city and place
    count. Run it while ingest does not write to these months.
    """
    located = (F.col("lat") != 0) & (F.col("lon") != 0)
    found = geo_ips.where(located).groupBy("ip").agg(F.min(F.struct(F.col("country_code").alias("country"), "city", "lat", "lon")).alias("_place"))
    # A key computed anew gives this side an exchange of its own, so that a busy address can be split.
    found = found.select(F.concat("ip", F.lit("")).alias("_ip"), "_place")
    matches = F.col("ip_address") == F.col("_ip")

    months = _published(spark, root)[1]
    streamed = read_store(spark, f"{root}/facts", STREAMED_FACTS)
    lost = _current_facts(streamed, root, months).where(~located)
    changed = [r["click_month"] for r in lost.join(found, matches, "left_semi").select("click_month").distinct().collect()]
    if not changed:
        return []

    def fill(rows: DataFrame) -> DataFrame:
        places = {c: F.coalesce(F.col("_place")[c], F.col(c)) for c in ("country", "city", "lat", "lon")}
        filled = rows.where(~located).join(found, matches, "left").withColumns(places).drop("_ip", "_place")
        return rows.where(located).unionByName(filled)

    _rewrite_months(streamed, root, {m: months.get(m, UNPUBLISHED) for m in changed}, _last_batches(streamed), fill)
    return sorted(changed)


def export_click_ndjson(facts: DataFrame, path: str, compression: str = "none") -> None:
    """Facts as newline-delimited JSON objects; timestamps as ``yyyy-MM-dd HH:mm:ss`` UTC."""
    (
        facts.select(*schemas.FACT_COLUMNS)
        .write.mode("errorifexists")
        .option("timestampFormat", SECOND_FORMAT)
        .option("ignoreNullFields", "false")
        .option("compression", compression)
        .json(path)
    )


def read_click_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Parse exported facts back with the fact schema, adding ``click_month``."""
    fields = [f for f in schemas.CLICK_FACTS.fields if f.name != "click_month"]
    df = (
        spark.read.schema(schemas.StructType(fields))
        .option("timestampFormat", SECOND_FORMAT)
        .json(path)
    )
    return df.withColumn("click_month", (F.year("clicked_at") * 100 + F.month("clicked_at")).cast("int"))


def click_records(events: DataFrame, order: list | None = None) -> DataFrame:
    """Topic records for click events: key = short code, JSON value, service headers.

    Null fields are written as JSON null, not left out. ``produced-at`` is the
    epoch milliseconds of the write.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in schemas.CLICK_EVENT_FIELDS]), {"ignoreNullFields": "false"})
    produced = F.unix_millis(F.current_timestamp()).cast("string")
    headers = F.array(
        F.struct(F.lit("event-type").alias("key"), F.encode(F.lit("click"), "UTF-8").alias("value")),
        F.struct(F.lit("schema-version").alias("key"), F.encode(F.lit("1"), "UTF-8").alias("value")),
        F.struct(F.lit("produced-at").alias("key"), F.encode(produced, "UTF-8").alias("value")),
    )
    extra = order or []
    return events.select(
        F.encode(F.col("shortCode"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        headers.alias("headers"),
        *extra,
    )


def write_click_records(records: DataFrame, path: str, order_cols: list, batch_id: int | None = None, compression: str = "zstd") -> None:
    """Write topic records to a compressed Parquet sink, each with its place in the topic.

    ``partition`` follows from the key, and ``offset`` grows with ``order_cols`` within
    it. The records of a hot key may thus fill several files and still be read in order
    (see ``read_published_records``). A stream gives its ``batch_id``: a retried batch
    replaces its own records.
    """
    order = ["partition", *order_cols]
    (
        records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(TOPIC_PARTITIONS)).cast("int"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("offset", F.monotonically_increasing_id())
        .select("partition", "offset", "key", "value", "headers")
        .write.mode("errorifexists" if batch_id is None else "overwrite")
        .option("compression", compression)
        .parquet(f"{path}/batch_id={batch_id or 0}")
    )


def read_published_records(spark: SparkSession, path: str) -> DataFrame:
    """Published topic records, each key's in the order in which they were produced."""
    return read_store(spark, path, PUBLISHED_RECORDS).orderBy("partition", "batch_id", "offset").select("key", "value", "headers")


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str = "click-events") -> None:
    """Publish records to a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    (
        records.select("key", "value", "headers")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.compression.type", "gzip")
        .option("topic", topic)
        .option("includeHeaders", "true")
        .save()
    )


# Reference SQL (DuckDB, tables registered as views under their names).

STORED_FACTS_SQL = """
SELECT short_code, original_url, ip_address, user_agent, referrer, device_type, country, city, lat, lon,
       clicked_at AT TIME ZONE 'UTC' AS clicked_at, cache_hit, node_id, region_id, click_month
FROM click_facts
"""


def _replay_sql() -> str:
    from linkpulse.operators.clicks import ENRICH_CLICKS_SQL

    return f"""
SELECT * FROM ({STORED_FACTS_SQL}) WHERE click_month <> 202603
UNION ALL
SELECT * FROM ({ENRICH_CLICKS_SQL}) WHERE click_month = 202603
"""


REPLAY_CLICKS_SQL = _replay_sql()


BACKFILL_LOCATIONS_SQL = """
SELECT short_code, original_url, ip_address, user_agent, referrer, device_type,
       coalesce(g.country_code, f.country) AS country, coalesce(g.city, f.city) AS city, coalesce(g.lat, f.lat) AS lat,
       coalesce(g.lon, f.lon) AS lon, clicked_at AT TIME ZONE 'UTC' AS clicked_at, cache_hit, node_id, region_id, click_month
FROM click_facts f
LEFT JOIN (FROM geo_ips WHERE lat <> 0 AND lon <> 0) g ON g.ip = f.ip_address AND (f.lat = 0 OR f.lon = 0)
"""
