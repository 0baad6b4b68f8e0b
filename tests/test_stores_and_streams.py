"""Store round trips, month replacement, and streams equal to their batch form."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from linkpulse import jobs, schemas
from linkpulse.operators import analytics
from linkpulse.sources import stores, tables
from linkpulse.sources.tables import read_table
from tests.compare import rows_of


def _same(a, b):
    assert rows_of(a) == rows_of(b)


def test_write_click_facts_round_trip_and_order(spark, sf001):
    facts = read_table(spark, sf001, "click_facts")
    store = tempfile.mkdtemp(prefix="facts-") + "/store"
    stores.write_click_facts(facts, store)
    back = stores.read_click_facts(spark, store)
    _same(back, facts)
    for month_dir in glob.glob(f"{store}/months/version=*/click_month=*"):
        files = sorted(glob.glob(f"{month_dir}/*.parquet"))
        keys = []
        for f in files:
            keys += [(r["short_code"], r["clicked_at"]) for r in spark.read.parquet(f).select("short_code", "clicked_at").collect()]
        assert keys == sorted(keys)
    _same(stores.read_rollup(spark, store), analytics.minute_rollup(facts))
    before = os.listdir(f"{store}/published")
    stores.write_click_facts(facts.limit(0), store)
    assert os.listdir(f"{store}/published") == before


def test_ndjson_export_round_trip(spark, sf001):
    facts = read_table(spark, sf001, "click_facts")
    out = tempfile.mkdtemp(prefix="ndjson-") + "/out"
    stores.export_click_ndjson(facts, out)
    lines = spark.read.text(out)
    assert lines.count() == facts.count()
    first = json.loads(lines.first()["value"])
    assert set(first) == set(schemas.FACT_COLUMNS)
    assert len(first["clicked_at"]) == 19
    _same(stores.read_click_ndjson(spark, out), facts)


def test_scan_tables_missing_store_is_empty(spark, sf001):
    got = {r["table_name"]: r["row_count"] for r in jobs.scan_tables(spark, sf001).collect()}
    assert got["minute_rollup"] == 0
    assert got["click_facts"] == read_table(spark, sf001, "click_facts").count()


def test_compaction_keeps_rows_and_open_month(spark, sf001):
    facts = read_table(spark, sf001, "click_facts")
    store = tempfile.mkdtemp(prefix="compact-") + "/store"
    for cached in (0, 1):
        stores.write_click_facts(facts.where(F.col("cache_hit") == cached), store)

    def files_by_month():
        files = [os.path.relpath(f.replace("file://", ""), store) for f in stores.read_click_facts(spark, store).inputFiles()]
        months = {f.split("click_month=")[1].split("/")[0] for f in files}
        return {m: sorted(f for f in files if f"click_month={m}/" in f) for m in months}

    before = files_by_month()
    *closed, open_month = sorted(before)
    assert closed and all(len(before[m]) > 1 for m in closed)
    stores.compact_closed_months(spark, store, int(open_month))
    after = files_by_month()
    _same(stores.read_click_facts(spark, store), facts)
    assert after[open_month] == before[open_month]
    assert all(len(after[m]) == 1 for m in closed)
    stores.compact_closed_months(spark, store, int(open_month))
    assert files_by_month() == after


def test_maintained_store_holds_history_and_topic(spark, sf001):
    facts = read_table(spark, sf001, "click_facts").where("click_month <> 202603")
    _same(jobs.maintain_fact_store(spark, sf001), facts.unionByName(jobs.enrich_clicks(spark, sf001)))


def test_merge_rollups_is_split_invariant(spark, sf001):
    facts = read_table(spark, sf001, "click_facts")
    parts = [analytics.minute_rollup(facts.where(F.abs(F.hash("short_code", "clicked_at", "referrer")) % 5 == i)) for i in range(5)]
    _same(analytics.merge_rollups(*parts), analytics.minute_rollup(facts))
    total = analytics.minute_rollup(facts).agg(F.sum("click_count")).first()[0]
    assert total == facts.count()


def _split_topic(spark, sf001, n_files=5):
    folder = tempfile.mkdtemp(prefix="topic-split-")
    messages = read_table(spark, sf001, "click_messages")
    for i in range(n_files):
        part = messages.where(F.pmod(F.col("offset"), F.lit(n_files)) == i)
        part.coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
        src = glob.glob(os.path.join(folder, f"p{i}", "*.parquet"))[0]
        dst = os.path.join(folder, f"click_messages-{i:02d}.parquet")
        os.rename(src, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    return folder


def test_read_click_stream_keeps_every_record(spark, sf001):
    got = jobs.read_click_stream(spark, sf001)
    messages = read_table(spark, sf001, "click_messages")
    assert got.count() == messages.count()
    assert got.where("header_schema_version IS NULL").count() == messages.where(
        "NOT exists(headers, h -> h.key = 'schema-version')"
    ).count()


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    messages = read_table(spark, sf001, "click_messages").limit(500)
    messages.repartition(3).write.parquet(f"{tmp_path}/click_messages.parquet")
    got = jobs.read_click_stream(spark, str(tmp_path))
    _same(got.select("partition", "offset"), read_table(spark, str(tmp_path), "click_messages").select("partition", "offset"))
    assert got.count() == 500


def test_read_click_stream_of_an_empty_topic(spark, tmp_path):
    assert jobs.read_click_stream(spark, str(tmp_path)).count() == 0


def test_stream_redirect_outcomes_of_requests_in_a_folder(spark, sf001, tmp_path):
    for name in ("links", "geo_ips", "regions", "country_regions"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    assert jobs.stream_redirect_outcomes(spark, str(tmp_path)).count() == 0
    read_table(spark, sf001, "requests").limit(500).repartition(3).write.parquet(f"{tmp_path}/requests.parquet")
    got = jobs.stream_redirect_outcomes(spark, str(tmp_path))
    assert not got.isEmpty()
    _same(got, jobs.resolve_redirects(spark, str(tmp_path)))


def test_replay_decodes_each_record_once(spark, sf001, tmp_path):
    decoded = spark.sparkContext.accumulator(0)

    def decode(code):
        decoded.add(1)
        return code

    records = read_table(spark, sf001, "click_facts").where("click_month = 202602")
    stores.replay_clicks(spark, records.withColumn("short_code", F.udf(decode)("short_code")), str(tmp_path), [202602])
    assert decoded.value == records.count() > 0
    _same(stores.read_click_facts(spark, str(tmp_path)), records)


def test_missing_store_reads_empty(spark):
    empty = tables.read_store(spark, tempfile.mkdtemp() + "/nothing", schemas.MINUTE_ROLLUP)
    assert empty.count() == 0 and empty.schema == schemas.MINUTE_ROLLUP


def test_link_counts_by_link_id(spark):
    import datetime as dt

    from linkpulse.operators import registry

    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    links = spark.createDataFrame([(1, "a", "u", None, True, None, t), (2, "b", "u", None, True, None, t)], schemas.LINKS)
    # A made-up relational clicks table keyed by link id.
    clicks_by_id = spark.createDataFrame([(10, 1), (11, 1), (12, 3)], "id long, url_id long")
    got = {r["id"]: r["click_count"] for r in registry.link_click_counts(links, clicks_by_id, key="url_id").collect()}
    assert got == {1: 2, 2: 0}
