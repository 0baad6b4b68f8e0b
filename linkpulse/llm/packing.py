"""Packing documents into training sequences by reciprocal-capacity classes.

A piece of a document whose length lies just under ``capacity / k`` belongs to
class k, and a sequence of that class takes exactly k such pieces. No search for
a fitting bin is needed, so every task packs the documents it reads by itself:
nothing is shuffled, and memory holds at most one open sequence a class.

A length far below its class's share would leave padding. Such a piece is cut:
its head takes the next smaller share exactly, its tail is classed again. The
pieces that remain when a task ends are joined and cut into full sequences, the
last of them into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.encoder import HELD_PIECES, shared_encoder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)
_TASK_SHIFT = 33  # sequence ids hold the task in the upper bits


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document, each close to a reciprocal share.

    A piece may fall short of its share by as much as leaves 1/64 of the
    sequence empty.
    """
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        count = capacity // rest
        if count * rest >= capacity - capacity // 64:
            pieces.append(rest)
            break
        share = capacity // (count + 1)
        pieces.append(share)
        rest -= share
    return pieces


class HarmonicPacker:
    """One task's open sequences, by class.

    A piece is (doc_id, start, doc_tokens, ids). Closed sequences are returned
    as lists of pieces.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        total, start = len(ids) // 4, 0
        for length in cut_lengths(total, self.capacity):
            count = self.capacity // length
            held = self.open[count]
            held.append((doc_id, start, total, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(held) == count:
                yield self.open.pop(count)

    def close(self) -> Iterator[list[tuple]]:
        """The pieces of unfilled sequences, joined and cut without padding."""
        rest = [piece for count in sorted(self.open) for piece in self.open[count]]
        left = sum(len(p[3]) for p in rest) // 4
        self.open.clear()
        sequence: list[tuple] = []
        room = 0
        for doc_id, start, total, ids in rest:
            while ids:
                if not room:
                    room = min(self.capacity, 1 << (left.bit_length() - 1))
                    left -= room
                part = ids[: 4 * room]
                sequence.append((doc_id, start, total, part))
                start, ids, room = start + len(part) // 4, ids[4 * room :], room - len(part) // 4
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    plain_specials: bool = False,
    held_pieces: int = HELD_PIECES,
) -> DataFrame:
    """Every document's ids, closed by ``end_id``, laid out in sequences.

    ``capacity`` must be a power of two. Returns one row a piece: ``doc_id``,
    ``start`` (the document's ids before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and the piece's ``ids``
    (little-endian uint32). A null text counts as empty and has only the end
    id. Strings of special tokens in a text become these tokens, or ordinary text with
    ``plain_specials``. Rows with a repeated or null id are packed like any others.
    Each worker remembers the ids of about ``held_pieces`` words, some 200 bytes each.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()
    tokenizer = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value, plain_specials, held_pieces)
        packer = HarmonicPacker(capacity)
        sequence_id = TaskContext.get().partitionId() << _TASK_SHIFT

        def rows(sequences: Iterator[list[tuple]]) -> Iterator[tuple]:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for doc_id, start, total, ids in sequence:
                    yield doc_id, start, len(ids) // 4, total, sequence_id, offset, ids
                    offset += len(ids) // 4
                sequence_id += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        found: list[tuple] = []
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(texts)):
                found += rows(packer.add(doc_id, ids + end))
                if len(found) >= 2000:
                    yield table(found)
                    found = []
        found += rows(packer.close())
        if found:
            yield table(found)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(pack, PIECE_SCHEMA)
