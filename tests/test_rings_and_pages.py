"""Replicas on rings of any size, and pages anywhere in the registry."""

import datetime as dt
import random

import pytest

from linkpulse.operators import registry, shards


@pytest.mark.parametrize("count", [1, 3, 5])
def test_replicas_are_the_next_distinct_nodes(spark, count):
    draw = random.Random(count)
    ring = [(p, draw.choice("abcd")) for p in draw.sample(range(1000), 60)]
    got = shards.ring_replicas(spark.createDataFrame(ring, "position long, node_id string").repartition(5), count)
    nodes = [n for _, n in sorted(ring)]
    want = {i: list(dict.fromkeys(nodes[i:] + nodes[:i]))[:count] for i in range(len(nodes))}
    assert {r["idx"]: r["replicas"] for r in got.collect()} == want


def test_an_empty_ring_has_no_replicas(spark):
    assert shards.ring_replicas(spark.createDataFrame([], "position long, node_id string"), 3).count() == 0


def test_every_page_equals_a_slice_of_the_sorted_registry(spark):
    """Links in few and many hours, at equal times and without a time."""
    draw = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    times = [start + dt.timedelta(minutes=draw.randrange(600)) for _ in range(40)] + [start + dt.timedelta(hours=2)] * 15 + [None] * 8
    rows = [(i, f"c{i}", "https://a.example", None, True, None, t) for i, t in enumerate(times)]
    links = spark.createDataFrame(
        rows, "id long, short_code string, original_url string, user_id long, is_active boolean, expires_at timestamp, created_at timestamp"
    )
    facts = spark.createDataFrame([("c1",), ("c1",)], "short_code string")
    order = sorted(rows, key=lambda r: (r[6] is not None, r[6] or start, r[0]), reverse=True)
    for page in (1, 3, 5, 6, 7, 8):
        got = registry.list_links(links, facts, page, 10).orderBy("position").collect()
        assert [(r["position"], r["id"]) for r in got] == [(i + 1, order[i][0]) for i in range((page - 1) * 10, min(page * 10, len(order)))]
    assert registry.list_links(links.limit(0), facts).count() == 0
