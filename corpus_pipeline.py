"""From raw documents to packed training sequences.

Each stage takes the documents the one before it kept and returns documents with the same
columns; the last returns token sequences.  `run` applies all stages to a corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from targetlake.llm import digests, mixing, packing, shingles, toxicity
from targetlake.llm.common import stored, without
from targetlake.llm.queries import learned_labels, vocabulary
from targetlake.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents with a toxic passage, by a tagger fitted to the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, learned_labels(spark, sf_dir)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return digests.drop_copies(docs, digests.DigestIndex(spark, new_workspace(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    found = shingles.link_texts(docs)
    return without(docs, stored(found.filter("not kept"), "near-copies"), "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins documents until the sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
