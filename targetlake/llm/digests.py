"""Exact de-duplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetlake.llm.common import stored, text_key, whole_row, without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: str) -> Column:
    """SHA-256 of the text with A-Z in lower case; NULL counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), 256))


class DigestIndex:
    """Digests of all texts accepted so far, with id and text key of the row that was kept.

    The table is bucketed and sorted by digest.  Looking up a batch therefore shuffles
    the batch only, never the index.  ``path`` must be shared storage; opening the same
    path again, in any session, continues the same index.  Entries written before there
    were text keys have none; their rows are known by id alone.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark = spark
        self.table = "digest_index_" + format(abs(hash_of(path)), "x")
        location = f"{path}/buckets-{buckets}".replace("'", "\\'")
        self.buckets = buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, keep_key BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        if "keep_key" not in self.rows().columns:
            spark.sql(f"ALTER TABLE {self.table} ADD COLUMNS (keep_key BIGINT)")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> None:
        """Adds the digests the index lacks: a sort-merge anti-join, then one file a bucket.

        Adding the same batch again adds nothing."""
        fresh = groups.hint("merge").join(self.rows(), "digest", "left_anti").select("digest", "keep_id", "keep_key")
        fresh = stored(fresh, "fresh-digests")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def hash_of(path: str) -> int:
    """A name for the index that is the same in every session."""
    import zlib

    return zlib.crc32(path.encode())


def find_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``key`` (see `text_key`), ``digest``, ``keep_id``,
    ``group_size`` (rows of this batch with the text) and ``kept``.

    Texts are equal when identical after lower-casing A-Z.  A text that the index holds
    keeps the row it was first accepted with; of the new ones, the largest id stays,
    and of several texts with that id, the one with the largest key.
    The batch's new digests are appended to the index.  Rows that repeat an id and its
    text are one document and share their result.  An empty table gives no rows.
    """
    prints = stored(docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key"), text_digest(text).alias("digest")), "digests")
    groups = prints.groupBy("digest").agg(F.max(F.struct("id", "key")).alias("keep"), F.count("*").alias("group_size"))
    groups = stored(groups.select("digest", F.col("keep.id").alias("keep_id"), F.col("keep.key").alias("keep_key"), "group_size"), "groups")
    index.append(groups)
    known = stored(groups.drop("keep_id", "keep_key").join(index.rows(), "digest"), "groups")
    same = F.col("id").eqNullSafe(F.col("keep_id")) & F.coalesce(F.col("key") == F.col("keep_key"), F.lit(True))
    return prints.join(known, "digest").withColumn("kept", same).drop("keep_key")


def drop_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each text that was not in the index, all columns kept.

    Rows that repeat an id and its text are reduced to one."""
    found = stored(find_copies(docs, index, doc_id, text), "copies")
    kept = without(docs, found.filter("not kept"), doc_id, text)
    twice = found.filter("kept").groupBy("id", "key").count().filter("count > 1")
    if twice.isEmpty():
        return kept
    twice = stored(twice, "repeated-rows")
    rows = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key"), whole_row(docs).alias("row"))
    same = rows.id.eqNullSafe(twice.id) & (rows.key == twice.key)
    once = rows.join(twice, same, "left_semi").groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*")
    return without(kept, twice, doc_id, text).unionByName(once)
