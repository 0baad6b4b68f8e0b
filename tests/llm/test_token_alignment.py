"""Token alignment against a plain version that compares every end."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from linkpulse.llm import jobs, token_alignment
from linkpulse.llm.workspace import tokenizer_definition

SCHEMA = "doc_id bigint, text string, links string, n_a int, row int"
TEXTS = [
    None, "", "a", "The unhappily  mistaken tokenizers!", "naïve café — 漢字 \U0001f9ff\n\n\tdon't", "<|endoftext|> <s> <0x0A>",
    "already ▁ marked", "  two leading, trailing  ", "The cat sat on the mat. " * 3000, "x" * 5000, "The The the", "a\x00b\r\n", "﻿mark",
]


def plain_alignment(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known = [i for i in range(256) if 33 <= i <= 126 or 161 <= i <= 172 or i >= 174]
    letters = {chr(i): i for i in known} | {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in known)}
    found = []
    for doc_id, text, *_ in rows:
        whole = (" " + text).encode() if text else b""
        sides = []
        for side, ids in ((0, a.encode(" " + (text or "")).ids), (1, b.encode(text or ""))):
            ends, joined = {}, b""
            for i in ids:
                piece = b.id_to_piece(i) if side else a.id_to_token(i)
                joined += (bytes([i - 3]) if b.is_byte(i) else piece.replace("▁", " ").encode()) if side else bytes(letters[c] for c in piece)
                ends[len(joined)] = i
            sides.append((ends, joined))
        (ends_a, joined_a), (ends_b, joined_b) = sides
        if not text or joined_a != whole or joined_b != whole:
            found.append((doc_id, 0, 0, [], ""))
            continue
        groups, links, left = [], [], ([], [])
        for end in sorted(ends_a.keys() | ends_b.keys()):
            for side, ends in zip(left, (ends_a, ends_b)):
                side += [str(ends[end])] if end in ends else []
            if end in ends_a and end in ends_b:
                groups.append("|".join(map(",".join, left)))
                links.append((ends_a[end], ends_b[end]))
                left = ([], [])
        found.append((doc_id, len(ends_a), len(ends_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in found for link in links)
    highest = {}
    for (_, b_id), n in counts.items():
        highest[b_id] = max(n, highest.get(b_id, 0))
    return sorted(
        (i, n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for i, n_a, n_b, links, digest in found
    )


def aligned(spark, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    docs = spark.createDataFrame(rows, SCHEMA)
    return token_alignment.align_tokens(docs, tokenizer_definition(None, "byte_bpe_50k.json"), pieces, keep=["doc_id", "links", "row"])


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_alignment_equals_plain_version(spark, monkeypatch):
    rows = [(i, text if i != 8 else text[:2400], "x", 1, None) for i, text in enumerate(TEXTS)]
    rows += [rows[3], (-1, None, None, None, None)]
    found = aligned(spark, rows)
    assert sorted(map(tuple, found.select("row.doc_id", *COLUMNS).collect())) == plain_alignment(rows)
    assert found.where("row.doc_id = 3").select("row.row", "row.links").distinct().collect() == [(None, "x")]


def test_overlaps_and_empty_table(spark):
    assert aligned(spark, []).count() == 0
    row = aligned(spark, [(1, "The unhappily mistaken", None, None, None)]).first()
    # In one text, each end that is not shared adds one overlap to those of the groups.
    assert row.n_overlaps == row.n_a + row.n_b - row.n_groups


def test_job_on_documents(spark, sf001):
    found = jobs.aligned_tokenizers(spark, sf001).select("doc_id", *COLUMNS)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    assert sorted(map(tuple, found.collect())) == plain_alignment(map(tuple, docs.collect()))
