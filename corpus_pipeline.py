"""From raw documents to packed training sequences.

Five stages, each of which writes its result before the next one reads it:
documents unlike good ones go, then exact copies, then near copies; what is left is
mixed so that no source dominates, and packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import exact_copies, jobs, mixing, packing, quality, simhash
from linkpulse.llm.workspace import read, staged, tokenizer_definition


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good in ``labels``."""
    found = quality.select_quality(docs, read(spark, sf_dir, "labels"), keep=docs.columns)
    return found.where("kept").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical text."""
    return exact_copies.exact_copies(docs, keep=docs.columns).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints."""
    return simhash.near_copies(docs, keep=docs.columns).where("kept").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mixture; those of small sources occur up to twice.

    Packing groups documents by length, so no order is given to them here: whoever
    trains on the sequences shuffles those.
    """
    return mixing.mix_sources(docs, jobs.unigram_scores()).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, one row for each piece of a document, with its token ids."""
    pieces = packing.pack_documents(docs, tokenizer_definition(None, jobs.PACKING_TOKENIZER), jobs.PACKING_END)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
