"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetlake.llm.common import WORD, stored, whole_row


def word_count(text: str) -> Column:
    """Number of words; a NULL text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` -> the same with ``target``, in words.

    Sources in code-point order (NULL last) take the ``weights`` in turn.  Together they
    get ``share`` times all words, by weight, but none more than ``most`` times its own
    size; what a source cannot take goes to the others by weight.  Sources fill up in the
    order of size per weight, so one running sum finds those that are full.  The windows
    see one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(every)
    return (
        sizes.withColumn("weight", w)
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", (left - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("rest", left - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0.0)))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("rest") * F.col("weight") / F.col("open")).alias("target"))
    )


def plan_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``row`` (the document's columns), ``size``, ``source_size``, ``target``, ``copies``.

    A source's repetition rate is its target over its size.  Each document is taken
    ``floor(rate)`` times, and once more with probability equal to the fraction; the draw
    is a hash of ``seed``, id and size, so reruns agree.  Documents without words take
    part in the draw; a source without any words has rate 0.  An empty table gives no rows.
    """
    rows = docs.select(whole_row(docs).alias("row"), word_count(text).alias("size"))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(text)).alias("source_size"))
    # Written first, so that the join knows its size: one row per source.
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"row.{doc_id}"), F.col("size")), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return rows.join(targets, F.col(f"row.{source}").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: each document as often as `plan_copies` says, all columns kept."""
    planned = plan_copies(docs, **options).filter("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
