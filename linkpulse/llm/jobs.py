"""Ready-to-run jobs over the text tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import (
    exact_copies,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    source_divergence,
    surrogates,
    token_alignment,
    token_counts,
    token_file,
    toxicity,
    vector_search,
)
from linkpulse.llm.workspace import read, tokenizer_definition
from linkpulse.session import new_work_dir

UNIGRAM_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END = 1  # the id that closes a document
HELD_PIECES = 1_500_000  # words whose ids a worker remembers where it does nothing else


def unigram_scores(tokenizer_dir: str | None = None) -> dict[str, float]:
    """Piece scores of the token counter, from a vocabulary in the tokenizer folder."""
    return token_counts.zipf_scores(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], UNIGRAM_VOCABULARY))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document, to budget a training run."""
    docs = read(spark, folder, "documents")
    return token_counts.count_tokens(docs, unigram_scores(tokenizer_dir), keep=["doc_id", "source"])


def source_mixture(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which documents a mixture with evened-out sources uses, how often and in what order."""
    mixed = mixing.mix_sources(read(spark, folder, "documents").select("doc_id", "source", "text"), unigram_scores(tokenizer_dir))
    return mixed.select("row.doc_id", "row.source", "epoch", "weight", "position.*")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row a piece."""
    definition = tokenizer_definition(tokenizer_dir, PACKING_TOKENIZER)
    pieces = packing.pack_documents(read(spark, folder, "documents"), definition, PACKING_END, held_pieces=HELD_PIECES)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_file(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to a token file and describe what it holds."""
    path = new_work_dir(spark, "token-file")
    definition = tokenizer_definition(tokenizer_dir, "byte_bpe_50k.json")
    token_file.write_token_file(read(spark, folder, "documents"), path, definition, end_id=0, held_pieces=HELD_PIECES)
    return token_file.read_token_file(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text and the one of each that stays."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    found = exact_copies.exact_copies(docs, keep=["doc_id", "text_sha256"])
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    found = simhash.near_copies(read(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])
    code = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("row.doc_id", code.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles those labelled good, and whether it is kept."""
    docs = read(spark, folder, "documents")
    found = quality.select_quality(docs, read(spark, folder, "labels"), keep=["doc_id"])
    return found.select("row.doc_id", "log_weight", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as spans ``kind:start:end``."""
    found = secret_scan.scan_secrets(read(spark, folder, "documents"), keep=["doc_id"])
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "row.doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def private_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    ``key``, by default the environment variable SURROGATE_KEY, is a secret of the
    owner: it gives the same surrogates in every run, and whoever has it can undo them.
    Without one, a random key is drawn and forgotten. Should two entities ever share a
    surrogate, the key is extended, a few times at most.
    """
    docs = read(spark, folder, "documents")
    key = key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    for _ in range(5):
        if surrogates.shared_surrogates(docs, key).isEmpty():
            return surrogates.replace_entities(docs, key, keep=["doc_id"])
        key += "+"
    raise RuntimeError("some entities share a surrogate under every key that was tried")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector."""
    return vector_search.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of its language's other sources."""
    return source_divergence.compare_sources(read(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    definition = tokenizer_definition(tokenizer_dir, "byte_bpe_50k.json")
    found = token_alignment.align_tokens(read(spark, folder, "documents"), definition, pieces, keep=["doc_id"])
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labels.

    The labels of the documents marked ``held_out`` are left for measuring.
    """
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    found = toxicity.score_toxicity(docs, model, keep=["doc_id"]).select("row.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
