"""Read stores with their declared schemas; a store not yet written reads as empty."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkpulse import schemas
from linkpulse.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the service's tables under ``root`` with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet store with a declared schema; a path with nothing written is empty.

    Partition columns that are part of ``schema`` (such as ``click_month``) are
    recovered from the folder names.
    """
    configure(spark)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema).limit(0)  # known to be empty when planned
        raise


def scan_tables(spark: SparkSession, root: str, rollup_path: str) -> DataFrame:
    """Row counts of the users, links, fact and minute-rollup stores.

    The rollup store at ``rollup_path`` may not exist yet and then counts 0.
    """
    from pyspark.sql import functions as F

    parts = [
        read_table(spark, root, "users").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit("users")),
        read_table(spark, root, "links").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit("links")),
        read_table(spark, root, "click_facts").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit("click_facts")),
        read_store(spark, rollup_path, schemas.MINUTE_ROLLUP)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit("minute_rollup")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count")


# Reference SQL (DuckDB, tables registered as views under their names).

SCAN_TABLES_SQL = """
SELECT 'users' AS table_name, count(*)::BIGINT AS row_count FROM users
UNION ALL SELECT 'links', count(*) FROM links
UNION ALL SELECT 'click_facts', count(*) FROM click_facts
UNION ALL SELECT 'minute_rollup', 0
"""


def read_registry_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "urls",
    properties: dict | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Read a live link registry over JDBC, split into ``partitions`` id ranges.

    The id bounds are read first so each task scans its own range of the
    primary key instead of one task pulling the whole table. The columns are
    cast to the declared link schema.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schemas.LINKS)
    raw = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=props,
    )
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schemas.LINKS.fields])
