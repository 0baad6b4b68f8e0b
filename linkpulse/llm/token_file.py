"""Token ids of a corpus as compressed byte planes, in document order.

Ids are cut into blocks of a fixed size. Each block is transposed into four byte
planes (all lowest bytes, then all second bytes, and so on): the upper planes of
a vocabulary of some ten thousand ids are nearly constant, so every plane is
compressed on its own with zstandard. A chunk holds the blocks of whole
documents and is one row of a Parquet dataset. The columns beside its planes are
the chunk index: where the chunk begins and which documents lie in it. Parquet
serves as the container so that any file system Spark can write to will do, and
so that a retried task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.llm.encoder import HELD_PIECES, shared_encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20

FILE_SCHEMA = (
    "part int, first bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
    "planes array<binary>"
)


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of little-endian uint32 ids, four for each block."""
    compress = zstandard.ZstdCompressor(level=3).compress
    values = np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4)
    return [
        compress(values[at : at + BLOCK_IDS, byte].tobytes())
        for at in range(0, len(values), BLOCK_IDS)
        for byte in range(4)
    ]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(expand(p), dtype=np.uint8) for p in planes]
    return b"".join(np.stack(raw[i : i + 4], axis=1).tobytes() for i in range(0, len(raw), 4))


def write_token_file(
    docs: DataFrame,
    path: str,
    definition: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    plain_specials: bool = False,
    held_pieces: int = HELD_PIECES,
) -> None:
    """Encode every text, close it with ``end_id`` and write all ids to ``path``.

    ``definition`` is the JSON text of the tokenizer. Documents are written in
    ascending ``id_col`` order, null ids first and repeated ids ordered by text.
    A null text counts as empty and has only the end id. Strings of special tokens in a
    text become these tokens, or ordinary text with ``plain_specials``. Each worker
    remembers the ids of about ``held_pieces`` words, some 200 bytes each.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    tokenizer = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value, plain_specials, held_pieces)
        part = TaskContext.get().partitionId()
        first, n, held, ids, sizes = 0, 0, [], [], []

        def chunk() -> pa.RecordBatch:
            columns = [[part], [first], [n], [ids], [sizes], [to_planes(b"".join(held))]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            names = ["part", "first", "n_ids", "doc_ids", "doc_sizes", "planes"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode_all(texts)):
                held.append(found + end)
                ids.append(doc_id)
                sizes.append(len(held[-1]) // 4)
                n += sizes[-1]
                if n >= CHUNK_IDS:
                    yield chunk()
                    first, n, held, ids, sizes = first + n, 0, [], [], []
        if held:
            yield chunk()

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` and its ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian uint32 bytes, the end id included. Each chunk is decoded on
    its own. An empty file gives no rows.
    """
    chunks = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each task that wrote, however large the corpus.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(F.col("part").alias("of_part"), F.coalesce(before, F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in ("part", "first", "doc_ids", "doc_sizes", "planes")}
                ids = from_planes(row["planes"])
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first"] + starts, pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "ids"],
                )

    documents = chunks.drop("n_ids").mapInArrow(decode, "part int, doc_id bigint, start bigint, ids binary")
    return documents.join(F.broadcast(offsets), F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "ids"
    )
