"""Removal of passages that repeat word for word anywhere in a corpus.

A passage counts when ``length`` consecutive words start in two places.  Any such run of
words holds one whole block of a text cut into fixed blocks of half that length.  So the
blocks serve as anchors: the blocks of all texts are indexed, every rolling window of a
block's length probes the index, and only runs around an anchor that was hit are compared
in full.  Their union is the maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetlake.llm.common import FILTER_BITS, SEGMENT_BITS, bitmap, by_part, in_bitmap, mixed, sliced, stored, window_hashes, word_hashes

PART_BYTES = 1 << 25  # text whose hashes one task compares
SLICE_BYTES = 1 << 23  # text hashed at a time


def _starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Word positions where a run of ``size`` words of one text starts."""
    lengths = np.diff(bounds) - size + 1
    keep = lengths > 0
    first, lengths = bounds[:-1][keep], lengths[keep]
    if not len(first):
        return np.zeros(0, np.int64)
    shift = np.repeat(first - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(lengths.sum()) + shift


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Keys and texts in slices of bounded size."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for a, b, texts in sliced(batch.column(1), SLICE_BYTES):
            yield keys[a:b], texts


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _anchors(words: np.ndarray, bounds: np.ndarray, block: int, parts: int) -> tuple[np.ndarray, ...]:
    """Part and 32-bit rest of the hash of every rolling window, and whether it is a block."""
    at = _starts(bounds, block)
    h = window_hashes(words, block)[at] if len(at) else np.zeros(0, np.uint64)
    text = np.searchsorted(bounds, at, "right") - 1
    return at, h % np.uint64(parts), (h >> np.uint64(32)).astype(np.uint32), (at - bounds[text]) % block == 0


def _slot(part: np.ndarray | int, rest: np.ndarray) -> np.ndarray:
    """Place of an anchor in the filter."""
    return mixed((np.uint64(part) << np.uint64(32)) ^ rest.astype(np.uint64)) & np.uint64((1 << FILTER_BITS) - 1)


def anchors_hit(rows: DataFrame, block: int, parts: int) -> np.ndarray:
    """Filter of the indexed blocks that some other window equals, as a packed bitmap.

    The filter has a fixed size.  On a very large corpus it fills up and more runs are then
    compared in full; none is missed."""

    def probes(batches):
        for _, texts in _texts(batches):
            _, part, rest, indexed = _anchors(*word_hashes(texts), block, parts)
            out = []
            for number, probed, is_block in by_part(part, rest, indexed):
                values, counts = np.unique(probed, return_counts=True)
                # Twice is as good as any number of times.
                sent = np.concatenate((values, values[counts > 1]))
                out.append((number, np.unique(probed[is_block]).tobytes(), sent.tobytes()))
            yield _batch(out, ["part", "blocks", "probes"], [pa.int32(), pa.binary(), pa.binary()])

    def hits(group: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(np.frombuffer(b"".join(group.probes), np.uint32), return_counts=True)
        blocks = np.unique(np.frombuffer(b"".join(group.blocks), np.uint32))
        slots = _slot(int(group.part.iloc[0]), np.intersect1d(values[counts > 1], blocks, assume_unique=True))
        found = [(s, v.astype(np.uint32).tobytes()) for s, v in by_part(slots >> np.uint64(SEGMENT_BITS), slots)]
        return pd.DataFrame(found, columns=["segment", "slots"])

    probed = rows.mapInArrow(probes, "part int, blocks binary, probes binary")
    found = probed.groupBy("part").applyInPandas(hits, "segment int, slots binary")
    return bitmap(found)


def repeated_runs(rows: DataFrame, length: int, block: int, parts: int) -> DataFrame:
    """``key`` and ``starts`` (32-bit word positions) of the runs that also start elsewhere.

    Runs that start twice within a slice of texts are settled there.  For other slices to
    compare with, each slice sends a run once, however many of its texts share the passage."""
    hit = rows.sparkSession.sparkContext.broadcast(anchors_hit(rows, block, parts))

    def candidates(batches):
        for keys, texts in _texts(batches):
            words, bounds = word_hashes(texts)
            at, part, rest, indexed = _anchors(words, bounds, block, parts)
            slots = _slot(part[indexed], rest[indexed])
            anchored = np.zeros(len(words) + block, bool)
            anchored[at[indexed]] = in_bitmap(hit.value, slots)
            runs = _starts(bounds, length)
            text = np.searchsorted(bounds, runs, "right") - 1
            runs = runs[anchored[bounds[text] - (bounds[text] - runs) // block * block]]
            h = window_hashes(words, length)[runs] if len(runs) else np.zeros(0, np.uint64)
            # Which text and word a run is at stays here, under the name of this slice.
            name = int(mixed(np.array([keys.astype(np.uint64).sum() + np.uint64(len(keys))], np.uint64)).view(np.int64)[0])
            h, first, which, times = np.unique(h, return_index=True, return_inverse=True, return_counts=True)
            once = runs[first].astype(np.uint32)
            out = [(n, name, a.tobytes(), b.tobytes()) for n, a, b in by_part((h >> np.uint64(7)) % np.uint64(parts), h, once)]
            if out:
                own = -1 - abs(name) % parts
                out.append((own, name, keys.tobytes(), bounds.tobytes()))
                out.append((own, name, None, runs[times[which] > 1].astype(np.uint32).tobytes()))
            yield _batch(out, ["part", "slice", "a", "b"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if group.part.iloc[0] < 0:
            return group[["slice", "a", "b"]]
        h = np.frombuffer(b"".join(group.a), np.uint64)
        order = np.argsort(h, kind="stable")
        same = h[order][1:] == h[order][:-1]
        again = np.zeros(len(h), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        cuts = np.cumsum([len(a) // 8 for a in group.a])[:-1]
        found = [np.frombuffer(b, np.uint32)[x].tobytes() for b, x in zip(group.b, np.split(again, cuts))]
        return pd.DataFrame({"slice": group["slice"], "a": None, "b": found})

    def locate(group: pd.DataFrame) -> pd.DataFrame:
        named = group.a.notna()
        keys, bounds = (np.frombuffer(group[c][named].iloc[0], np.int64) for c in "ab")
        runs = np.unique(np.frombuffer(b"".join(group.b[~named]), np.uint32)).astype(np.int64)
        text = np.searchsorted(bounds, runs, "right") - 1
        found = [(keys[t], r.astype(np.uint32).tobytes()) for t, r in by_part(text, runs - bounds[text])]
        return pd.DataFrame(found, columns=["key", "starts"])

    sent = rows.mapInArrow(candidates, "part int, slice long, a binary, b binary")
    compared = sent.groupBy("part").applyInPandas(compare, "slice long, a binary, b binary")
    return compared.groupBy("slice").applyInPandas(locate, "key long, starts binary")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """One row per document: the id column, ``n_words``, ``n_removed`` and ``kept_text``.

    Every word covered by a run of ``length`` words that also starts elsewhere, in the same
    document or another, is removed; the rest is joined by single blanks.  Runs are judged
    on the input.  NULL and empty texts have no words; an empty table gives no rows.
    ``length`` must be at least 2.
    """
    block = (length + 1) // 2
    rows = docs.select(F.xxhash64(F.col(doc_id), F.col(text)).alias("key"), F.col(text).alias("text"), F.col(doc_id).alias("id"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    runs = stored(repeated_runs(rows.select("key", "text"), length, block, parts), "repeated-runs").dropDuplicates(["key"])

    def kept(batches):
        for batch in batches:
            numbers, texts = [], []
            for t, starts in zip(batch.column(1), batch.column(2)):
                words = (t.as_py() or "").encode("utf-8", "surrogatepass").split()
                n = len(words)
                if starts.is_valid:
                    at = np.frombuffer(starts.as_py(), np.uint32)
                    edge = np.bincount(at, minlength=n + 1) - np.bincount(at + length, minlength=n + 1)
                    words = [w for w, covered in zip(words, np.cumsum(edge)) if not covered]
                numbers.append((n, n - len(words)))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            out = [pa.array(c, pa.int64()) for c in zip(*numbers)] if numbers else [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *out, pa.array(texts, pa.string())], [doc_id, "n_words", "n_removed", "kept_text"])

    kind = docs.schema[doc_id].dataType.simpleString()
    joined = rows.join(runs, "key", "left").select("id", "text", "starts")
    return joined.mapInArrow(kept, f"`{doc_id}` {kind}, n_words long, n_removed long, kept_text string")
