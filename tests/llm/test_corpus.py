"""Copies, near copies, mixing, quality and the pipeline against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkpulse.llm import exact_copies, jobs, mixing, quality, simhash
from linkpulse.llm.components import connected_components

# An extra column that shares its name with one the operators use.
SCHEMA = "doc_id bigint, text string, source string, row string, kept int"


@pytest.fixture
def small_digits(monkeypatch):
    monkeypatch.setattr(exact_copies, "FIRST_DIGIT", 2)
    monkeypatch.setattr(exact_copies, "_WIDER", 2)


def test_exact_copies_match_grouping_by_text(spark, small_digits):
    rng = random.Random(1)
    texts = ["", None, "aé", "long " * 40, "long " * 39 + "lang ", *("".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(120))]
    rows = [(i, rng.choice(texts), "s", "r", 1) for i in range(300)]
    rows += [(5, rows[5][1], "s", "r", 1), (None, "aé", None, None, None)]
    found = exact_copies.exact_copies(spark.createDataFrame(rows, SCHEMA), keep=["doc_id", "text", "row"]).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.row.text or ""]
        assert r.group_size == len(ids) and r.keep_id == max(i for i in ids if i is not None)
    kept = [r.row.text or "" for r in found if r.kept]
    assert sorted(kept) == sorted(groups)


def plain_components(codes, max_bits):
    root = list(range(len(codes)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(codes):
        for j in range(i):
            if ((a ^ codes[j]) & (1 << 64) - 1).bit_count() <= max_bits:
                root[find(i)] = find(j)
    return [find(i) for i in range(len(codes))]


def test_near_links_find_all_close_fingerprints(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(15)]
    codes = {0}
    for _ in range(400):
        code = rng.choice(centres)
        for _ in range(rng.randint(0, 5)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    codes = [simhash._signed(c) for c in codes]
    table = spark.createDataFrame([(c,) for c in codes], "fingerprint bigint")
    for max_bits in (0, 1, 3, 4):
        found = {tuple(sorted(r)) for r in simhash.near_links(table, max_bits).collect()}
        expected = {
            tuple(sorted((a, b))) for i, a in enumerate(codes) for b in codes[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits
        }
        assert found == expected


def test_near_copies_on_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(4, text, "s", "r", 1), (2, text.upper(), "s", "r", 1), (9, "one two", None, None, None), (6, "", "s", "r", 1), (5, None, "s", "r", 1)]
    rows += [(9, "one two", None, None, None), (None, text, "s", "r", 1)]
    found = simhash.near_copies(spark.createDataFrame(rows, SCHEMA), keep=["doc_id", "row", "kept"]).collect()
    assert len(found) == len(rows)
    assert {(r.row.doc_id, r.component_id) for r in found} == {(4, 2), (2, 2), (None, 2), (9, 9), (6, 5), (5, 5)}
    assert sorted(r.component_id for r in found if r.kept) == [2, 5, 9]
    assert simhash.near_copies(spark.createDataFrame([], SCHEMA), keep=["doc_id"]).count() == 0


def test_job_labels_match_all_pairs(spark, sf001):
    found = jobs.near_document_copies(spark, sf001).orderBy("doc_id").collect()
    roots = plain_components([int(r.fingerprint, 16) for r in found], 3)
    least = {}
    for r, root in zip(found, roots):
        least.setdefault(root, r.doc_id)
    assert [r.component_id for r in found] == [least[root] for root in roots]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_exponent_meets_the_repetition_limit(spark):
    sources = spark.createDataFrame([("a", 8000), ("b", 1000), ("c", 500), ("none", 0)], "source string, tokens bigint")
    exponent, size = mixing.mixing_exponent(sources, max_repeats=2.0)
    assert 16 ** (1 - exponent) == pytest.approx(2.0, rel=1e-3)  # the largest source is used once
    weights = np.array([8000, 1000, 500.0]) ** exponent
    assert size == pytest.approx(8000 / (weights / weights.sum())[0], rel=1e-6)
    assert mixing.mixing_exponent(sources, max_repeats=1e9)[0] == 0.0


def test_mixture_uses_every_document_and_meets_weights(spark):
    rows = [(i, f"w{i} some words", "big" if i % 10 else "small", "r", 1) for i in range(3000)] + [(5000, "alone here", None, "r", 1), (5001, None, "empty", "r", 1)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), jobs.unigram_scores(), max_entropy=1.0, max_repeats=1.5)
    found = mixed.select("row.doc_id", "row.source", "epoch").collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    assert len({(r.doc_id, r.epoch) for r in found}) == len(found)
    uses = {s: sum(r.source == s for r in found) for s in ("big", "small")}
    assert uses["big"] == 2700 and 300 < uses["small"] < 450
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), jobs.unigram_scores()).count() == 0


def test_kth_largest(spark):
    values = [random.Random(3).gauss(0, 50) for _ in range(500)] + [7.25] * 40
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 40, 300, 540):
        assert quality.kth_largest(df, "x", k) == sorted(values, reverse=True)[k - 1]


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality.select_quality(docs, labels.where("doc_id % 2 = 0"), keep=["doc_id"])
    held = found.select("row.doc_id", "kept").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    for quality_label, least in ((1, 0.97), (0, 0.9)):
        some = [r.kept == bool(quality_label) for r in held if r.quality == quality_label]
        assert sum(some) / len(some) >= least


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "r", 1), (None, None, None, None, None), (1, "a b", "s", "r", 1)], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.select_quality(docs, none, keep=["doc_id"]).where("kept").count() == 3
    assert quality.select_quality(docs.limit(0), none, keep=["doc_id"]).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("row", F.lit("extra"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns
        docs = out.checkpoint()
    assert 0.5 * before < docs.select("doc_id").distinct().count() < before
    assert docs.select("text").distinct().count() == docs.select("doc_id").distinct().count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
