"""Near-duplicate texts by Jaccard similarity of word shingles, found with a chosen-path join.

Each text gets a signature of minimum hashes; two texts agree in a place with probability
equal to their similarity.  A path starts from all texts and is split again and again: at
each node a few places are chosen by a hash of the path, and the texts are dealt into
buckets by their values there.  Similar texts share a bucket with a probability that does
not fall with the depth; several independent runs bring it to the target recall.  Small
buckets are compared by brute force.  What looks similar is then compared exactly, on the
whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetlake.llm.common import components, maybe_among, merge, mixed, sliced, stored, text_key, window_hashes, word_hashes

PLACES = 64  # values in a signature
SHARED = 2.0  # chosen places at a node that a pair at the threshold shares, on average
BUCKET = 256  # texts a bucket may hold before it is split
DEPTH = 3  # splits; what is still large then is compared in tiles
TEXT_TILE = 1000  # texts in a tile
TILE_BYTES = 1 << 24  # and their size
SIGNATURE_TILE = 4000  # signatures in a tile, 1 MB
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted hashes of the different runs of ``size`` words of each text.

    A text with fewer words has one shingle, all its words; one without words has none."""
    words, bounds = word_hashes(texts)
    runs = window_hashes(words, size)
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(window_hashes(words[a:b], b - a) + _ODD * np.array([b - a], np.uint64) if b > a else runs[:0])
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(PLACES, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 4096):
        values = shingles[at : at + 4096]
        low = np.minimum(low, ((values ^ (values >> np.uint64(29))) * _FACTORS[:, None]).min(1))
    return (low >> np.uint64(32)).astype(np.uint32)


def split_paths(paths: np.ndarray, signatures: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row number and next path for each place chosen at a row's node."""
    share = min(1.0, SHARED / (least * PLACES))
    draw = mixed(paths[:, None] + _ODD * np.arange(1, PLACES + 1, dtype=np.uint64))
    row, place = np.nonzero((draw >> np.uint64(11)).astype(float) < share * 2.0**53)
    return row, mixed(draw[row, place] ^ mixed(signatures[row, place].astype(np.uint64) + np.uint64(1)))


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, however
    deep the split: one run succeeds with the survival probability of its branching."""
    met = 1.0
    for _ in range(100):
        met = 1 - math.exp(-SHARED * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first ``keys`` columns, from sorted batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        if not len(table):
            continue
        change = np.zeros(len(table) - 1, bool)
        for i in range(keys):
            k = table.column(i).to_numpy()
            change |= k[1:] != k[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1)]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1])
    if held is not None:
        yield held


def in_tiles(rows: DataFrame, group: str, size: int, text: str | None = None) -> DataFrame:
    """Each row with every pair of tiles of its group that its own tile is in: ``group``, ``i``,
    ``j``, ``tile`` and the row's other columns, sorted by pair.  A group of up to ``size``
    rows, whose ``text`` takes up to `TILE_BYTES`, is one tile; a larger one is compared by many
    tasks."""
    tiles = F.count("*") / size
    if text:
        tiles = F.greatest(tiles, F.sum(F.octet_length(text)) / TILE_BYTES)
    sizes = stored(rows.groupBy(group).agg(F.ceil(tiles).cast("int").alias("tiles")), "group-sizes")
    others = [c for c in rows.columns if c != group]
    dealt = rows.join(sizes, group).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = dealt.select(group, F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", *others)
    return pairs.repartition(group, "i", "j").sortWithinPartitions(group, "i", "j")


def _compare_tiles(similar, weigh: bool):
    """Applies ``similar(columns, a, b)``, which yields linked positions block by block, to each
    pair of tiles; gives each linked node its number of links and the first node it is
    connected to there."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        count = 0
        for table in groups(batches, 3):
            tile = table.column(3).to_numpy()
            i, j = table.column(1)[0].as_py(), table.column(2)[0].as_py()
            a, b = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
            if len(table) < 2 or not len(b):
                continue
            nodes = table.column(4).to_numpy()
            order = np.argsort(nodes)
            rank = np.empty(len(nodes), np.int64)
            rank[order] = np.arange(len(nodes))
            copies = table.column(5).to_numpy() if weigh else np.ones(len(nodes), np.int64)
            label, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
            for x, y in similar(table, a, b):
                apart = x != y
                x, y = x[apart], y[apart]
                links += np.bincount(x, copies[y], len(nodes)).astype(np.int64)
                if i != j:
                    links += np.bincount(y, copies[x], len(nodes)).astype(np.int64)
                label = merge(label, rank[x], rank[y])
            found = np.flatnonzero(links)
            out.append((nodes[found], links[found], nodes[order][label[rank[found]]]))
            count += len(found)
            if count > 50_000:
                yield _links(out)
                out, count = [], 0
        yield _links(out)

    return compared


def _links(parts: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "links", "root"])


def _alike(least: float):
    """Pairs whose signatures agree about as often as texts at the threshold do."""
    places = PLACES * (least - 5 * math.sqrt(least * (1 - least) / PLACES))

    def similar(table, a, b):
        signatures = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint32).reshape(-1, PLACES)
        for at in range(0, len(a), 64):
            rows = a[at : at + 64]
            same = (signatures[rows][:, None, :] == signatures[b][None]).sum(2)
            x, y = np.nonzero(same >= places)
            yield rows[x], b[y]

    return similar


def _jaccard(least: float, size: int):
    """Pairs whose shingle sets reach the threshold."""

    def similar(table, a, b):
        sets = [s for _, _, texts in sliced(table.column(6).combine_chunks()) for s in shingle_sets(texts, size)]
        counts = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), counts)
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, column = row[seen[column] > 1], column[seen[column] > 1]
        column = np.unique(column, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(a), len(b)), np.float32)
        step = 4096
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            lo, hi = np.searchsorted(column, (at, at + step))
            held = np.zeros((len(sets), min(step, int(column[-1]) + 1 - at)), np.float32)
            held[row[lo:hi], column[lo:hi] - at] = 1
            both += held[a] @ held[b].T
        x, y = np.nonzero(both / (counts[a][:, None] + counts[b] - both.astype(float)) >= least)
        yield a[x], b[y]

    return similar


def sketch(docs: DataFrame, doc_id: str, text: str, least: float, size: int, recall: float) -> DataFrame:
    """``id``, ``key`` (see `text_key`), ``node`` (hash of the shingle set, NULL without words),
    ``signature`` and the first ``paths`` of every run."""
    runs = mixed(np.arange(1, runs_for(recall) + 1, dtype=np.uint64))
    kind = docs.schema[doc_id].dataType.simpleString()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in sliced(batch.column(2)):
                nodes, signatures, paths = [], [], []
                for s in shingle_sets(texts, size):
                    if not len(s):
                        nodes.append(None)
                        signatures.append(None)
                        paths.append([])
                        continue
                    values = signature(s)
                    nodes.append(int(mixed(np.array([mixed(s + _ODD).sum() + np.uint64(len(s))], np.uint64)).view(np.int64)[0]))
                    signatures.append(values.tobytes())
                    paths.append(split_paths(runs, np.tile(values, (len(runs), 1)), least)[1].view(np.int64))
                columns = [batch.column(0)[a:b], batch.column(1)[a:b], pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(paths, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "node", "signature", "paths"])

    rows = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(sketched, f"id {kind}, key long, node long, signature binary, paths array<long>")


def buckets(nodes: DataFrame, least: float) -> DataFrame:
    """``path``, ``node`` of all buckets to compare, with their size ``n`` and ``members``, a
    hash of their texts that tells different buckets apart."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, PLACES)
            row, path = split_paths(batch.column(0).to_numpy().view(np.uint64), signatures, least)
            yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), batch.column(1).take(pa.array(row))], ["path", "node"])

    rows = nodes.select(F.explode("paths").alias("path"), "node").distinct()
    levels = []
    for depth in range(1, DEPTH + 1):
        held = rows.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
        held = stored(held.filter("n > 1"), "bucket-sizes")
        last = depth == DEPTH
        levels.append(stored(rows.join(held if last else held.filter(F.col("n") <= BUCKET), "path"), "buckets"))
        large = held.filter(F.col("n") > BUCKET)
        if last or large.isEmpty():
            break
        parts = rows.join(large, "path").join(nodes, "node").select("path", "node", "signature")
        rows = stored(parts.mapInArrow(split, "path long, node long").distinct(), "paths")
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def alike_groups(members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """``node``, ``label`` of texts connected by similar signatures in some bucket.

    First each text is compared in one of its buckets only, the one with the least path,
    which texts with most buckets in common share.  Then one text stands for each group
    found so far in each bucket, which joins the parts of a large group that the first step
    left apart.  Buckets whose texts are all connected by then have nothing to add, nor have
    those in which every text stood for itself; the others are compared in full.  Of buckets
    with the same texts, one is compared."""
    edges = _alike_edges(members.groupBy("node").agg(F.min("path").alias("path")), nodes, least)
    label = F.coalesce("label", "node")
    heads = members.join(components(edges), "node", "left").groupBy("path", label.alias("group"))
    heads = heads.agg(F.min("node").alias("node"), F.count("*").alias("texts"), F.first("n").alias("n"), F.first("members").alias("members"))
    heads = stored(heads, "bucket-groups")
    several = heads.groupBy("path").agg(F.count("*").alias("groups"), F.first("n").alias("n"), F.first("members").alias("members"))
    several = several.filter("groups > 1").groupBy("n", "members").agg(F.min("path").alias("path"))
    heads = stored(heads.join(stored(several.select("path"), "mixed-buckets"), "path", "left_semi"), "bucket-groups")
    edges = edges.union(_alike_edges(heads.select("path", "node"), nodes, least))

    joined = components(edges)
    apart = heads.join(joined, "node", "left").groupBy("path").agg(
        F.min(label).alias("low"), F.max(label).alias("high"), F.max("texts").alias("texts")
    )
    apart = stored(apart.filter("low <> high and texts > 1").select("path"), "open-buckets")
    if apart.isEmpty():
        return joined
    return components(edges.union(_alike_edges(members.join(apart, "path", "left_semi").select("path", "node"), nodes, least)))


def _alike_edges(members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    rows = stored(members.join(nodes, "node").select("path", "node", "signature"), "bucket-members")
    found = in_tiles(rows, "path", SIGNATURE_TILE).mapInArrow(_compare_tiles(_alike(least), False), "node long, links long, root long")
    return stored(found.filter("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct(), "alike")


def link_texts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8, size: int = 5, recall: float = 0.9999
) -> DataFrame:
    """One row per document: ``id``, ``key``, ``class_id`` (smallest id reachable by links),
    ``n_links`` (other documents with similarity ``least`` or more) and ``kept``.

    One text of each class is kept: of its smallest id, and there the one with the smallest
    key.  NULL ids come last.  Rows that repeat an id and its text are one document.

    Texts with the same shingles are compared once and counted as often as they occur.
    Texts without words, NULL ones included, link with nothing.  An empty table gives no rows.
    """
    rows = stored(sketch(docs, doc_id, text, least, size, recall), "sketches")
    nodes = rows.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first"),
        F.first("signature").alias("signature"), F.first("paths").alias("paths"),
    )
    nodes = stored(nodes, "texts")
    candidates = alike_groups(buckets(nodes.select("node", "signature", "paths"), least), nodes.select("node", "signature"), least)

    wanted = candidates.join(nodes, "node").select("node", "label", "copies", F.col("first.id").alias("id"), F.col("first.key").alias("key"))
    wanted = stored(wanted, "candidates")
    texts = docs.filter(maybe_among(wanted.select("key"), text_key(text))).select(F.col(doc_id).alias("id"), text_key(text).alias("key"), F.col(text).alias("text")).alias("t")
    same = F.col("t.id").eqNullSafe(F.col("w.id")) & (F.col("t.key") == F.col("w.key"))
    full = texts.join(wanted.alias("w"), same).select("label", "node", "copies", "text").dropDuplicates(["node"])
    exact = in_tiles(stored(full, "candidate-texts"), "label", TEXT_TILE, "text").mapInArrow(_compare_tiles(_jaccard(least, size), True), "node long, links long, root long")
    exact = stored(exact, "links")

    labels = components(exact.filter("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "copies", "first").join(links, "node", "left").join(labels, "node", "left")
    linked = stored(linked.withColumn("label", F.coalesce("label", "node")), "linked-texts")
    classes = linked.groupBy("label").agg(F.min("first").alias("stays"))
    linked = stored(linked.join(classes, "label").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "stays"), "classes")
    return rows.select("id", "key", "node").join(linked, "node", "left").select(
        "id", "key", F.coalesce("stays.id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.col("stays").isNull() | (F.col("id").eqNullSafe(F.col("stays.id")) & (F.col("key") == F.col("stays.key")))).alias("kept"),
    )
