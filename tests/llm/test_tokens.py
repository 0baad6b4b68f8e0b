"""Encoding, counting, packing and token files against the tokenizers themselves."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from linkpulse.llm import jobs, packing, token_counts, token_file
from linkpulse.llm.encoder import TextEncoder
from linkpulse.llm.workspace import tokenizer_definition
from linkpulse.session import new_work_dir

SCHEMA = "doc_id bigint, text string, source string, ids string, _id int"
ROWS = [
    (3, "The cat sat on the mat. " * 400, "a", "x", 1),
    (1, None, "a", "x", 1),
    (2, "", None, None, None),
    (7, "naïve  café\n\n\tdon't 42 漢字 ʼ!", "b", "x", 1),
    (7, "naïve  café\n\n\tdon't 42 漢字 ʼ!", "b", "x", 1),
    (None, "no id", "b", "x", 1),
    (9, "x" * 30_000, "a", "x", 1),
    (11, "one <|endoftext|> two<|startoftext|>.", "a", "x", 1),
]


def whole_ids(name, text, end):
    t = Tokenizer.from_str(tokenizer_definition(None, name))
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4").tobytes()


def test_special_strings_can_be_plain_text():
    definition = tokenizer_definition(None, "byte_bpe_50k.json")
    special, plain = (np.frombuffer(TextEncoder(definition, plain_specials=p).encode("a <|endoftext|>"), "<u4") for p in (False, True))
    assert special[-1] == 50256 and 50256 not in plain


@pytest.mark.parametrize("plain", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_the_whole_text(name, plain):
    encoder = TextEncoder(tokenizer_definition(None, name), limit=500, plain_specials=plain)
    rng = random.Random(4)
    letters = "\n\n..,!Ab|&é \t\r\x1c\x85\xa0 ab'sS1É!́ſΣİ×漢<|>     "
    for _ in range(20_000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 11)))
        assert encoder.encode(text) == encoder.encode_whole(text), repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_marks_follow_it(name, monkeypatch):
    encoder = TextEncoder(tokenizer_definition(None, name), limit=1000)
    texts = ["so naïve, so naïve.", "", "(naïve) so naïve! " * 3, "naïve\n\nso;"]
    encoded, encode_words = [], encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: encoded.extend(words) or encode_words(words))
    assert [*encoder.encode_all(texts)] == [*map(encoder.encode_whole, texts)]
    assert sorted(encoded) == [" naïve", " so", "naïve", "so"]


def test_counts_are_those_of_the_best_split():
    scores = jobs.unigram_scores()
    pieces = [*scores.items(), ("<unk>", -1e6)]
    model = models.Unigram(pieces, len(scores), False)
    words = {"then", "them", "themselves", "a", "abaissement", "Straße", "x" * 500}
    trie = token_counts.WordTrie(scores)
    trie.insert(words)
    assert trie.counts == {w: len(model.tokenize(token_counts.WORD_START + w)) for w in words}
    trie.insert({"\U0001f9ff"})  # not in the vocabulary: the start mark and four bytes
    assert trie.counts["\U0001f9ff"] == 5


def test_count_tokens_on_odd_rows(spark):
    found = token_counts.count_tokens(spark.createDataFrame(ROWS, SCHEMA), jobs.unigram_scores(), keep=["doc_id", "ids"]).collect()
    assert len(found) == len(ROWS)
    assert {r.n_tokens for r in found if r.doc_id in (1, 2)} == {0}
    assert {r.n_words for r in found if r.doc_id == 3} == {2400}


def check_packing(pieces, rows, name, end, capacity):
    whole = {}
    for doc_id, text, *_ in rows:
        whole.setdefault(doc_id, []).append(whole_ids(name, text, end))
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_doc.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, texts in whole.items():
        found = b"".join(ids for _, ids in sorted(by_doc[doc_id]))
        assert len(found) == sum(map(len, texts))
        if len(texts) == 1:
            assert found == texts[0]
    used = padded = 0
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
        used += at
        padded += at if at & (at - 1) == 0 else capacity
    return 1 - used / padded


def test_packing_keeps_every_id_once(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    pieces = packing.pack_documents(docs, tokenizer_definition(None, "word_bpe_49k.json"), 1, capacity=256).collect()
    assert check_packing(pieces, ROWS, "word_bpe_49k.json", 1, 256) < 0.02


def test_cut_lengths_fill_their_classes():
    for length in range(1, 5000):
        pieces = packing.cut_lengths(length, 2048)
        assert sum(pieces) == length
        assert all(2048 - (2048 // p) * p <= 64 for p in pieces)


def test_token_file_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_file, "CHUNK_IDS", 1000)
    monkeypatch.setattr(token_file, "BLOCK_IDS", 256)
    path = new_work_dir(spark, "token-file-test")
    token_file.write_token_file(spark.createDataFrame(ROWS, SCHEMA), path, tokenizer_definition(None, "byte_bpe_50k.json"), 0)
    found = sorted(token_file.read_token_file(spark, path).collect(), key=lambda r: r.start)
    expected = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [r[0] for r in expected]
    at = 0
    for row, (_, text, *_) in zip(found, expected):
        assert row.start == at and bytes(row.ids) == whole_ids("byte_bpe_50k.json", text, 0)
        at += len(row.ids) // 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    definition = tokenizer_definition(None, "byte_bpe_50k.json")
    path = new_work_dir(spark, "token-file-test")
    token_file.write_token_file(docs, path, definition, 0)
    assert token_file.read_token_file(spark, path).count() == 0
    assert packing.pack_documents(docs, definition, 0).count() == 0
    assert token_counts.count_tokens(docs, jobs.unigram_scores()).count() == 0


def test_token_file_job_on_documents(spark, sf001):
    found = {r.doc_id: r for r in jobs.document_token_file(spark, sf001).collect()}
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).orderBy("doc_id").limit(50).collect()
    at = 0
    for d in docs:
        ids = whole_ids("byte_bpe_50k.json", d.text, 0)
        assert (found[d.doc_id].start, found[d.doc_id].n_tokens, found[d.doc_id].ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
