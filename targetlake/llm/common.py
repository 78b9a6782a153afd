"""Helpers the corpus operators share: stored steps, word hashes, linked groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetlake.session import new_workspace

# A word is a maximal run of characters other than blank, tab, line feed,
# vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Cuts the lineage so that a lost executor costs no recomputation, and gives the
    planner the true size of what follows: small tables are then broadcast and large
    ones joined by sort-merge, whose skewed partitions adaptive execution splits.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that helper columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def text_key(text: str) -> Column:
    """With the document's id, tells rows apart that share an id but not a text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def without(docs: DataFrame, dropped: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` less the rows whose id and text key are in ``dropped`` (``id``, ``key``)."""
    rows = docs.select(whole_row(docs).alias("row"))
    same = F.col(f"row.{doc_id}").eqNullSafe(F.col("id")) & (text_key(f"row.{text}") == F.col("key"))
    return rows.join(dropped.select("id", "key"), same, "left_anti").select("row.*")


# --- word hashes ---------------------------------------------------------------

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd, so both have inverses
_SLICE = 1 << 18
_KEPT = 1 << 18  # powers a worker keeps for the next call
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if len(have) <= _KEPT:
            _powers[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _rolling(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each pair, from one prefix sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    return (sums[end] - sums[start]) * _power(pow(base, -1, 1 << 64), len(values) + 1)[start]


def _slice_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blank = np.concatenate(([True], _SEPARATOR[data], [True]))
    start = np.flatnonzero(blank[:-2] & ~blank[1:-1])
    end = np.flatnonzero(~blank[1:-1] & blank[2:]) + 1
    return mixed(_rolling(data.astype(np.uint64) + np.uint64(1), _BYTE_BASE, start, end)), start


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and where each text's words begin
    (one more bound than texts).  Long texts are hashed in slices cut between words."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(encoded) + b"\n"
    view, hashes, starts, at = np.frombuffer(data, np.uint8), [], [], 0
    while at < len(data):
        to = min(at + _SLICE, len(data))
        while to < len(data) and not _SEPARATOR[data[to]]:
            to += 1
        h, s = _slice_hashes(view[at:to])
        hashes.append(h)
        starts.append(s + at)
        at = to
    ends = np.cumsum([len(e) + 1 for e in encoded]) if encoded else np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(([0], np.searchsorted(np.concatenate(starts), ends))).astype(np.int64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, whatever text it starts in (the caller
    leaves out runs that cross from one text into the next)."""
    start = np.arange(max(0, len(words) - size + 1))
    return mixed(_rolling(words, _WORD_BASE, start, start + size))


def text_slices(lengths: Iterable[int], limit: int = 1 << 23) -> list[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``limit`` characters, to bound memory."""
    out, first, total, i = [], 0, 0, -1
    for i, n in enumerate(lengths):
        total += n
        if total >= limit:
            out.append((first, i + 1))
            first, total = i + 1, 0
    return out + [(first, i + 1)] * (first <= i)


def sliced(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, list[str]]]:
    """Range and strings of neighbouring texts of about ``limit`` bytes, NULL as an empty text."""
    for a, b in text_slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), limit):
        yield a, b, [t or "" for t in texts[a:b].to_pylist()]


def known_labels(labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    """``id`` and ``label`` (0 or 1).  Ids that are NULL or have both labels are left out."""
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("most"))
    return known.filter("label = most and id is not null").select("id", F.col("label").cast("int").alias("label"))


def labelled_sample(labels: DataFrame, doc_id: str, label: str, per_class: int, seed: int) -> DataFrame:
    """The ``per_class`` ids of each of the `known_labels` that come first by a seeded hash."""
    known = known_labels(labels, doc_id, label)
    order = F.xxhash64(F.lit(seed), "id")
    none, some = (known.filter(F.col("label") == value).orderBy(order, "id").limit(per_class) for value in (0, 1))
    return none.union(some)


# --- filters of a fixed size -------------------------------------------------------

FILTER_BITS = 27  # 16 MB, whatever the corpus
SEGMENT_BITS = 20  # slots one task gathers


def by_part(part: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """Part number and the values that belong to it."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    values = [np.split(v[order], cuts) for v in values]
    for i, number in enumerate(part[np.concatenate(([0], cuts))] if len(part) else []):
        yield int(number), *(v[i] for v in values)


def bitmap(found: DataFrame) -> np.ndarray:
    """Packed bits of the slots in ``found`` (``segment``, ``slots`` as 32-bit integers).

    Its size is fixed, so it can be sent to every task.  It never misses a slot that was
    set; the fuller it gets, the more others pass too."""
    size = 1 << SEGMENT_BITS

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, bool)
        for slots in group.slots:
            bits[np.frombuffer(slots, np.uint32) & np.uint32(size - 1)] = True
        return pd.DataFrame({"segment": [group.segment.iloc[0]], "bits": [np.packbits(bits).tobytes()]})

    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in found.groupBy("segment").applyInPandas(gather, "segment int, bits binary").collect():
        out[row.segment * size // 8 : (row.segment + 1) * size // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def in_bitmap(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def maybe_among(keys: DataFrame, key: Column) -> Column:
    """True for rows whose ``key``, a hash, may be in the only column of ``keys``; to apply
    before a join, so that most rows without a partner are not shuffled."""

    def slots_of(values: np.ndarray) -> np.ndarray:
        return values.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = slots_of(batch.column(0).to_numpy())
            found = [(s, v.astype(np.uint32).tobytes()) for s, v in by_part(slots >> np.uint64(SEGMENT_BITS), slots)]
            segments, values = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(values, pa.binary())], ["segment", "slots"])

    bits = keys.sparkSession.sparkContext.broadcast(bitmap(keys.mapInArrow(spread, "segment int, slots binary")))

    @F.pandas_udf("boolean")
    def among(values: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(bits.value, slots_of(values.to_numpy())))

    return among(key)


# --- linked groups --------------------------------------------------------------


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a[i]`` with ``b[i]``: each entry gets the smallest index
    it is connected to.  ``parent`` holds such labels already."""
    while True:
        la, lb = parent[a], parent[b]
        apart = la != lb
        if not apart.any():
            return parent
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(parent, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b``): ``node``, ``label``.

    Every pass takes the least label among the neighbours, then the label's own label,
    so chains shorten by halves.  Each pass is written to the shared folder; joins read
    stored tables, so adaptive execution can split the partition of a popular node.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = stored(labels.join(near, "node").select("node", F.least("label", "near").alias("next"), "label"), "labels")
        up = step.select(F.col("node").alias("next"), F.col("next").alias("top"))
        after = stored(step.join(up, "next").select("node", F.least("next", "top").alias("label"), F.col("label").alias("was")), "labels")
        labels = after.select("node", "label")
        if after.filter("label <> was").isEmpty():
            return labels
