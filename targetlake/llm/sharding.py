"""Dealing a corpus into shards that all match its mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetlake.llm.common import stored, whole_row

ROWS_PER_CELL = 200_000
LEAST_CELLS = 256


def interleave(docs: DataFrame, shards: int, doc_id: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    Rows of a source are shuffled by a seeded hash and ranked; a row's fractional rank is
    its rank over the source's size.  In the order of fractional ranks every stretch holds
    the sources in proportion, and the order is cut into shards of equal row counts, at
    most one apart.  Input columns named ``shard`` or ``slot`` are replaced.  NULL is a
    source of its own.  Identical rows are interchangeable.

    No task sorts a whole source: hash values fall into cells of about ``ROWS_PER_CELL``
    rows, rows are ranked within a cell, and sums over the cells before it give the rest.
    """
    n = docs.count()
    cells = max(LEAST_CELLS, -(-n // ROWS_PER_CELL))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(f"`{source}`").alias("source"),
        F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`")).alias("draw"),
        F.xxhash64(*[F.col(f"`{c}`") for c in kept]).alias("tie"),
    ).withColumn("cell", F.pmod(F.xxhash64("draw", "tie"), F.lit(cells)))

    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("source", "cell").agg(F.count("*").alias("n"))
    counts = stored(
        counts.select(
            "source",
            "cell",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
            F.sum("n").over(Window.partitionBy("source")).alias("total"),
        ),
        "source-cells",
    )
    within = Window.partitionBy("source", "cell").orderBy("draw", "tie")
    ranked = rows.withColumn("rank", F.row_number().over(within)).alias("r").join(
        counts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.cell") == F.col("c.cell"))
    )
    # Twice the rank less one over twice the total: the middle of the row's share of its source.
    odd = (F.col("before") + F.col("rank")) * 2 - 1
    placed = ranked.select(
        "row",
        F.col("r.source").alias("source"),
        "tie",
        (odd / (F.col("total") * 2)).alias("fraction"),
        F.expr(f"((before + rank) * 2 - 1) * {cells}L div (total * 2)").alias("stretch"),
    )
    # How many rows lie before each stretch follows from the sources' sizes alone.
    totals = counts.select("source", "total").distinct()
    starts = totals.select("total", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("stretch")).groupBy("stretch").agg(
        F.sum(F.expr(f"((2L * stretch * total + {cells - 1}L) div {cells}L) div 2L")).alias("start")
    )
    starts = stored(starts, "stretch-starts")
    order = Window.partitionBy("stretch").orderBy("fraction", F.col("source").asc_nulls_last(), "tie")
    place = placed.withColumn("at", F.row_number().over(order)).join(starts, "stretch")
    place = place.withColumn("place", F.col("start") + F.col("at") - 1)
    shard = F.expr(f"place * {shards}L div {max(n, 1)}L")
    return place.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), F.expr(f"place - (shard * {n}L + {shards - 1}L) div {shards}L").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Writes the shards as Parquet below ``path``, one folder each, in slot order."""
    dealt = interleave(docs, shards, **options)
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
