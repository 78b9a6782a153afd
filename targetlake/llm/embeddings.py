"""Near-duplicate vectors by cosine, compared tile by tile in the order of their principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetlake.llm.common import components, merge, stored

TILE = 4096  # vectors in a tile
BLOCK = 512  # rows of a tile compared at once
STEP = 16  # axes added at a time
SLACK = 1e-9  # rounding of the bounds


def _usable(vector: Column) -> Column:
    """A vector with a direction: not NULL, all components finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """In double precision and of length 1; scaled first, so that squares neither overflow nor vanish."""
    x = vectors / np.abs(vectors).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the vectors of one size, widest spread first, from the moments of all of them."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = _unit(batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size))
                total += x.T @ x
        i = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int64()), pa.array(total.ravel())], ["i", "v"])

    sums = vectors.select("embedding").mapInArrow(moments, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(size * size)
    total[sums.i] = sums.v
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose dot product reaches ``least``.

    Products are summed over the leading axes first.  What the other axes can still add is
    at most the product of the two remaining norms; pairs that cannot reach ``least`` are left."""
    rest = lambda x: np.sqrt(np.maximum(0, np.cumsum((x * x)[:, ::-1], 1)[:, ::-1]))
    rest_a, rest_b = (np.pad(rest(x), ((0, 0), (0, STEP))) for x in (a, b))
    dots = a[:, :STEP] @ b[:, :STEP].T
    i, j = np.nonzero(dots + rest_a[:, STEP][:, None] * rest_b[:, STEP] >= least - SLACK)
    if len(i) > dots.size // 16:  # dense: whole products are cheaper than picked ones
        return np.nonzero(a @ b.T >= least)
    sums = dots[i, j]
    for k in range(STEP, a.shape[1], STEP):
        sums = sums + np.einsum("ij,ij->i", a[i, k : k + STEP], b[j, k : k + STEP])
        near = sums + rest_a[i, k + STEP] * rest_b[j, k + STEP] >= least - SLACK if k + STEP < a.shape[1] else sums >= least
        i, j, sums = i[near], j[near], sums[near]
    return (i, j) if a.shape[1] > STEP else tuple(x[sums >= least] for x in (i, j))


def _compare(axes: np.ndarray, least: float):
    """Compares the two tiles of each row; gives each linked vector's number of links there
    and the first vector it is connected to, never the pairs themselves."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["tile"] == row["other"]
                tiles = []
                for ids, copies, data in (("ids", "copies", "data"), ("ids2", "copies2", "data2"))[: 1 if same else 2]:
                    x = np.frombuffer(row[data], np.float64).reshape(-1, len(axes))
                    tiles.append((np.frombuffer(row[ids], np.int64), np.frombuffer(row[copies], np.int64), _unit(x) @ axes))
                (ids, n, a), (ids2, n2, b) = tiles[0], tiles[-1]
                shift = 0 if same else len(ids)
                every = ids if same else np.concatenate((ids, ids2))
                order = np.argsort(every)
                rank = np.empty(len(every), np.int64)
                rank[order] = np.arange(len(every))
                label, links = np.arange(len(every)), np.zeros(len(every), np.int64)
                for at in range(0, len(a), BLOCK):
                    i, j = linked_pairs(a[at : at + BLOCK], b, least)
                    i = i + at
                    if same:
                        i, j = i[i != j], j[i != j]
                    links[: len(ids)] += np.bincount(i, n2[j], len(ids)).astype(np.int64)
                    if not same:
                        links[shift:] += np.bincount(j, n[i], len(ids2)).astype(np.int64)
                    label = merge(label, rank[i], rank[j + shift])
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[found]), pa.array(links[found]), pa.array(every[order][label[rank[found]]])], ["node", "links", "root"]
                )

    return compared


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row per vector: the id column, ``n_links`` (other vectors with cosine ``least`` or
    more), ``component_id`` (smallest id reachable by links) and ``kept`` (it is that one).

    Vectors that are NULL, zero, or hold NULL or non-finite components link with nothing,
    nor do vectors of different sizes.  Equal vectors are compared once and counted as often
    as they occur.  Ids must be integers; rows with a NULL id keep a NULL component.
    """
    v = F.col(embedding)
    rows = stored(
        vectors.select(
            F.col(vec_id).cast("long").alias("id"),
            F.when(_usable(v), v.cast("array<double>")).alias("embedding"),
            F.when(_usable(v), F.concat(F.hex(F.xxhash64(v)), F.hex(F.xxhash64(F.lit(1), v)), F.size(v).cast("string"))).alias("same"),
        ),
        "vectors",
    )
    usable = rows.filter("embedding is not null")
    distinct = usable.groupBy("same").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = stored(distinct.filter("node is not null"), "distinct-vectors")
    found = None
    for size, n in distinct.groupBy(F.size("embedding")).count().collect():
        part = _links_of_size(distinct.filter(F.size("embedding") == size), size, n, least)
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "node long, links long, root long")
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = components(found.filter("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = distinct.select("same", "node", "copies").join(links, "node", "left").join(labels, "node", "left")
    groups = stored(groups.select("same", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("label", "node").alias("label")), "vector-groups")
    return rows.select("id", "same").join(groups, "same", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("label", "id").alias("component_id"),
        F.coalesce(F.coalesce("label", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links_of_size(distinct: DataFrame, size: int, n: int, least: float) -> DataFrame:
    tiles = -(-n // TILE)

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        data = np.concatenate(group.embedding.to_list()).astype(np.float64)
        return pd.DataFrame(
            {"tile": [group.tile.iloc[0]], "ids": [group.node.to_numpy().tobytes()], "copies": [group["copies"].to_numpy().tobytes()], "data": [data.tobytes()]}
        )

    dealt = distinct.withColumn("tile", F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int")).select("tile", "node", "copies", "embedding")
    packed = stored(dealt.groupBy("tile").applyInPandas(gather, "tile int, ids binary, copies binary, data binary"), "vector-tiles")
    others = packed.select(F.col("tile").alias("other"), F.col("ids").alias("ids2"), F.col("copies").alias("copies2"), F.col("data").alias("data2"))
    # Each task reads the stored tiles it compares, so no tile is shuffled once for every other tile.
    pairs = packed.hint("shuffle_replicate_nl").join(others, _together("tile", "other"))
    return pairs.mapInArrow(_compare(principal_axes(distinct, size), least), "node long, links long, root long")


def _together(tile: str, other: str) -> Column:
    """True for one of the two orders of each pair of tiles, and for a tile with itself.  The order
    changes with the sum of the numbers, so every part of the grid has the same share of pairs."""
    even = (F.col(tile) + F.col(other)) % 2 == 0
    return F.when(even, F.col(tile) <= F.col(other)).otherwise(F.col(tile) > F.col(other))
