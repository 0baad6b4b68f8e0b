"""Order of published records, region tables of any size, and white space in URLs."""

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from linkpulse import jobs
from linkpulse.operators import codes, traffic
from linkpulse.session import new_work_dir
from linkpulse.sources import stores

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def in_order(records):
    """Whether the times in the records of each key never step back, as read."""
    last = {}
    for r in records.select("key", F.get_json_object(F.col("value").cast("string"), "$.clickedAt").alias("at")).collect():
        if r["at"] < last.get(bytes(r["key"]), ""):
            return False
        last[bytes(r["key"])] = r["at"]
    return bool(last)


def test_a_hot_key_is_read_back_in_time_order(spark):
    records = spark.range(4000).select(
        F.encode(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(F.lpad(F.col("id") * 7919 % 4000, 5, "0").alias("clickedAt"))), "UTF-8").alias("value"),
        F.array(F.struct(F.lit("event-type").alias("key"), F.encode(F.lit("click"), "UTF-8").alias("value"))).alias("headers"),
        (F.col("id") * 7919 % 4000).alias("at"),
    )
    path = new_work_dir(spark, "records-test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for batch in range(2):
        part = records.where((F.col("at") >= 2000) == bool(batch))
        stores.write_click_records(part, path, ["at"], batch)
        stores.write_click_records(part, path, ["at"], batch)  # a retried batch replaces its records
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(path).where("CAST(key AS string) = 'hot'")
    assert len(glob.glob(f"{path.removeprefix('file:')}/*/*.parquet")) > 4 and stored.select(F.input_file_name()).distinct().count() > 2
    found = stores.read_published_records(spark, path)
    assert found.count() == 4000 and in_order(found)


def test_published_events_keep_their_order(spark, sf001):
    assert in_order(jobs.publish_click_events(spark, sf001))
    assert in_order(jobs.stream_redirect_events(spark, sf001))


def test_any_number_of_regions(spark, sf001):
    inputs = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("requests", "links", "geo_ips", "regions", "country_regions")}
    none = inputs["regions"].limit(0)
    ranked = traffic.nearest_region(inputs["geo_ips"], none).collect()
    assert len(ranked) == inputs["geo_ips"].count() and {(r.region_id, r.distance_km, len(r.ranking)) for r in ranked} == {(None, None, 0)}
    redirects = inputs["requests"].where("route = 'redirect'").count()
    assert traffic.resolve_redirects(inputs["requests"], inputs["links"], inputs["geo_ips"], none, inputs["country_regions"]).count() == redirects
    many = spark.range(12_000).select(
        F.col("id").cast("int").alias("position"), F.concat(F.lit("r"), "id").alias("id"), F.lit("").alias("name"),
        ((F.col("id") % 120) - 60.0).alias("lat"), (F.col("id") / 120.0).alias("lon"), F.lit("").alias("endpoint"), F.lit("").alias("flag"),
    )
    address = spark.createDataFrame([("192.0.2.1", -60.0, 99.0)], "ip string, lat double, lon double")
    row = traffic.nearest_region(address, many).first()
    assert (row.region_id, row.distance_km, len(row.ranking)) == ("r11880", 0, 12_000)


def test_urls_with_any_white_space_are_refused(spark):
    spaces = ["\u0085", " ", " ", " ", " ", " ", "　", "﻿", "\u009f", "\t", " "]
    bodies = [json.dumps({"url": f"https://shop.example/a{s}b"}) for s in spaces] + [json.dumps({"url": "https://shop.example/ü漢"})]
    requests = spark.createDataFrame([(i, START, b) for i, b in enumerate(bodies)], "request_id bigint, requested_at timestamp, body string")
    found = {r.request_id: r.valid for r in codes.validate_link_requests(requests).collect()}
    assert found == dict.fromkeys(range(len(spaces)), False) | {len(spaces): True}
