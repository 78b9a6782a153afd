"""Each corpus operator applied to a whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetlake.llm import credentials, digests, embeddings, mixing, packing, quality, sharding, shingles, substrings, toxicity, warc
from targetlake.session import new_workspace


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, reads the archives back and resolves their revisits."""
    path = new_workspace(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    found = warc.resolve_revisits(warc.read_archives(spark, path))
    return found.select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def learned_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels that may be learned from: one document in five is held out."""
    return _table(spark, root, "labels").filter(~held_out("doc_id"))


def held_out(doc_id: str):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a tagger that never saw the held-out ones."""
    docs = _table(spark, root, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, learned_labels(spark, root)))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out ones."""
    docs = _table(spark, root, "documents")
    scored = quality.score(docs, quality.fit(docs, learned_labels(spark, root)))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, root, "documents"), vocabulary()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and positions."""
    found = credentials.scan_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    strong = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))
    return found.select(
        F.col("id").alias("doc_id"), *map(count, credentials.STRONG), F.sha2(written(strong), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row counts and equal mixtures."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleave(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of each group of equal texts."""
    index = digests.DigestIndex(spark, new_workspace(spark, "digest-index"))
    found = digests.find_copies(_table(spark, root, "documents"), index)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixture takes."""
    planned = mixing.plan_copies(_table(spark, root, "documents"))
    return planned.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return embeddings.link_vectors(_table(spark, root, "embeddings"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents less the passages of 35 words or more that occur elsewhere too."""
    found = substrings.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share four fifths of their runs of five words."""
    found = shingles.link_texts(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", "kept")
