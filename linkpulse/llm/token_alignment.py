"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE and B a SentencePiece model that puts a space before
every text, so both encode the same bytes. Each token start is matched with the
other side's covering token by an as-of join; the matches of both directions are all
overlaps. Where tokens of both sides end together they are linked, and these places
cut a text into groups that mean the same in both vocabularies.

The bytes of two linked tokens end together, so those of the shorter one end those of
the longer. The possible links are thus known from the vocabularies alone: at most one
for each ending of each token, less than a million for vocabularies of 50,000 and 32,000
tokens. Their counts over a whole corpus fit into one array of that size, which is sent
to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.encoder import shared_encoder
from linkpulse.llm.workspace import staged

_TEXT_AT_ONCE = 1 << 18  # characters of text aligned in one join, if no text is longer
_HELD_WORDS = 400_000
_COUNTS = ["n_a", "n_b", "n_groups", "n_overlaps"]


class TokenPair:
    """Both tokenizers, the bytes of their tokens and a place for each possible link.

    If B's token is no longer than A's, the place is given by A's token, the length of
    B's and whether that is one of its single bytes, which may also have a piece of their
    own. Otherwise it is given by B's token and the length of A's.
    """

    def __init__(self, a_definition: str, b_model: bytes) -> None:
        import sentencepiece

        self.a = shared_encoder(a_definition, plain_specials=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.memo: dict[str, bytes] = {}
        byte_of = {letter: byte for byte, letter in self.a.letters.items()}
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = bytes(byte_of.get(c, ord(c) & 255) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.single = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        self.b_bytes = [bytes([int(p[3:5], 16)]) if single else p.replace("▁", " ").encode() for p, single in zip(pieces, self.single)]
        self.a_sizes, self.b_sizes = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        self.a_places = 2 * (np.cumsum(self.a_sizes) - self.a_sizes)
        self.b_places = 2 * self.a_sizes.sum() + np.cumsum(self.b_sizes) - self.b_sizes
        self.n_places = int(2 * self.a_sizes.sum() + self.b_sizes.sum())
        # The ids as text with the mark after them: A's own, A's last of a group, B's own, B's last.
        self.labels = [f"{i}{mark}" for size, last in ((len(self.a_bytes), "|"), (len(pieces), ";")) for mark in (",", last) for i in range(size)]

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where the links of A's tokens ``a`` with B's tokens ``b`` are counted."""
        a_size, b_size = self.a_sizes[a], self.b_sizes[b]
        return np.where(b_size <= a_size, self.a_places[a] + 2 * (b_size - 1) + self.single[b], self.b_places[b] + a_size - 1).astype(np.int32)

    def b_of_places(self) -> np.ndarray:
        """B's token at each place, -1 where there is none."""
        tokens = np.full(self.n_places, -1)
        by_bytes = {(token, bool(single)): i for i, (token, single) in enumerate(zip(self.b_bytes, self.single))}
        for token, place in zip(self.a_bytes, self.a_places.tolist()):
            for size in range(1, len(token) + 1):
                for single in (False, True):
                    tokens[place + 2 * (size - 1) + single] = by_bytes.get((token[-size:], single), -1)
        tokens[2 * self.a_sizes.sum() :] = np.repeat(np.arange(len(self.b_bytes)), self.b_sizes)
        return tokens

    def _encode_pieces(self, texts: list[str]) -> Iterator[bytes | None]:
        """B's ids of each text; None where they do not give its bytes back."""
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            same = b"".join(map(self.b_bytes.__getitem__, ids)) == (" " + text).encode()
            yield np.array(ids, dtype="<u4").tobytes() if same else None

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for each text; none where they do not give its bytes back.

        No piece of B has a space after another character, so a text can be cut before
        every space that follows a word, and each distinct word is encoded once.
        """
        if len(self.memo) > _HELD_WORDS:
            self.memo.clear()
        split = [text.split(" ") for text in texts]
        plain = [bool(text) and "" not in words and "▁" not in text for text, words in zip(texts, split)]
        new = list({word for words, simple in zip(split, plain) if simple for word in words} - self.memo.keys())
        self.memo.update(zip(new, self._encode_pieces(new)))
        others = self._encode_pieces([text for text, simple in zip(texts, plain) if not simple])
        known = ([*map(self.memo.__getitem__, words)] if simple else [next(others)] for words, simple in zip(split, plain))
        b_ids = [b"" if None in ids else b"".join(ids) for ids in known]
        # A has a token for every byte, so its tokens always give the text back.
        a_texts = (" " + text if text and pieces else "" for text, pieces in zip(texts, b_ids))
        for a_ids, pieces in zip(self.a.encode_all(a_texts), b_ids):
            yield tuple(np.frombuffer(ids or b"", "<u4").astype(np.int64) for ids in (a_ids, a_ids and pieces))


def _tokens(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """One row a token: its document and its place in the joined bytes of all documents."""
    size = sizes[np.concatenate(ids)]
    end = np.cumsum(size)
    doc = np.repeat(np.arange(len(ids)), [*map(len, ids)])
    return pd.DataFrame({"doc": doc, "start": end - size, "token": np.arange(len(size)), "end": end, "begun": end - size})


def align(ids: list[tuple[np.ndarray, np.ndarray]], pair: TokenPair) -> pd.DataFrame:
    """Counts, groups and links of some documents, one row each.

    ``groups`` is text as in ``a1,a2|b1;a3|b2,b3``; ``links`` are places in ``pair``.
    """
    a_ids, b_ids = map(list, zip(*ids))
    a, b = _tokens(a_ids, pair.a_sizes), _tokens(b_ids, pair.b_sizes)
    over_a = pd.merge_asof(a[["doc", "start"]], b, on="start", by="doc")
    over_b = pd.merge_asof(b[["doc", "start"]], a, on="start", by="doc")
    # All overlaps of both directions; tokens that start together are found from both sides.
    later = (over_b.begun != b.start).to_numpy()
    partner = np.full(len(a), -1)
    for a_token, b_token, linked in (
        (a.token, over_a.token, over_a.end.to_numpy() == a.end.to_numpy()),
        (over_b.token, b.token, later & (over_b.end.to_numpy() == b.end.to_numpy())),
    ):
        partner[a_token.to_numpy()[linked]] = b_token.to_numpy()[linked]
    a_last = np.flatnonzero(partner >= 0)
    b_last = partner[a_last]
    a_doc, b_doc = a.doc.to_numpy(), b.doc.to_numpy()
    counted = [a_doc, b_doc, a_doc[a_last]]
    out = pd.DataFrame({c: np.bincount(docs, minlength=len(ids)) for c, docs in zip(_COUNTS, counted)})
    out["n_overlaps"] = out.n_a + np.bincount(b_doc[later], minlength=len(ids))

    a_all, b_all = np.concatenate(a_ids), np.concatenate(b_ids)
    links = pair.places(a_all[a_last], b_all[b_last])
    # A group's tokens of A stand before its tokens of B, which come after all earlier groups.
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    a_at = np.arange(len(a_all)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
    b_at = np.arange(len(b_all)) + np.repeat(np.cumsum(a_sizes), b_sizes)
    a_label, b_label = a_all.copy(), b_all + 2 * len(pair.a_bytes)
    a_label[a_last] += len(pair.a_bytes)
    b_label[b_last] += len(pair.b_bytes)
    labels = np.empty(len(a_all) + len(b_all), dtype=np.int64)
    labels[a_at], labels[b_at] = a_label, b_label
    label_ends, link_ends = np.cumsum(out.n_a + out.n_b), np.cumsum(out.n_groups)
    out["groups"] = ["".join(map(pair.labels.__getitem__, labels[e - n : e].tolist()))[:-1] for e, n in zip(label_ends, out.n_a + out.n_b)]
    out["links"] = [links[e - n : e] for e, n in zip(link_ends, out.n_groups)]
    return out


@lru_cache(maxsize=1)
def _shared_pair(a_definition: str, b_model: bytes) -> TokenPair:
    return TokenPair(a_definition, b_model)


def align_tokens(docs: DataFrame, a_definition: str, b_model: bytes, keep: list[str], text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in every text, and how usual their links are.

    ``a_definition`` is the JSON text of a byte-level BPE tokenizer, ``b_model`` the bytes
    of a SentencePiece model. Returns the columns in ``keep`` as struct ``row``;
    ``n_a`` and ``n_b`` tokens; ``n_groups`` and as many ``n_links``; ``n_overlaps``;
    ``groups_sha256`` of the groups' ids; ``n_best``, the links that are their B token's most
    frequent in all texts, ties included; and ``count_sum`` of the links' frequencies.

    A text that is null, empty or not given back byte by byte by both tokenizers has no
    tokens: counts of 0 and an empty ``groups_sha256``. Repeated rows count each time. An
    empty table gives no rows. Memory grows with the longest text.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((a_definition, b_model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _shared_pair(*models.value)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            block = np.cumsum([*map(len, texts)]) // _TEXT_AT_ONCE
            cuts = [0, *np.flatnonzero(np.diff(block)) + 1, len(texts)] if texts else []
            for first, last in zip(cuts, cuts[1:]):
                found = align([*pair.encode(texts[first:last])], pair)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]
                columns = [batch.column("row")[first:last], *(pa.array(found[c], pa.int64()) for c in _COUNTS)]
                columns += [pa.array(digests, pa.string()), pa.array(found.links, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", *_COUNTS, "groups_sha256", "links"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in _COUNTS)}, groups_sha256 string, links array<int>"
    aligned = staged(rows.mapInArrow(encode, schema), "token-links")

    pair = _shared_pair(a_definition, b_model)
    counts = np.zeros(pair.n_places, dtype=np.int64)
    used = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas()
    counts[used["link"]] = used["count"]
    b_tokens = pair.b_of_places()
    highest = np.zeros(len(pair.b_bytes), dtype=np.int64)
    np.maximum.at(highest, b_tokens, counts)
    frequency = spark.sparkContext.broadcast((counts, counts == highest[b_tokens]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = frequency.value
        for batch in batches:
            links = batch.column("links")
            values, ends = links.flatten().to_numpy(), np.cumsum(links.value_lengths().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(of[values])])[np.concatenate([[0], ends])] for of in (best, counts)]
            columns = batch.columns[:-1] + [pa.array(np.diff(s), pa.int64()) for s in sums]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_best", "count_sum"])

    rated = aligned.mapInArrow(rate, schema.replace("links array<int>", "n_best bigint, count_sum bigint"))
    return rated.withColumn("n_links", F.col("n_groups"))
