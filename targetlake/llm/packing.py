"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from targetlake.session import new_workspace

# How the byte-level vocabulary splits a text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 2
REPACKED = 100_000  # pieces from part-filled sequences that one task packs once more


class OpenBins:
    """Online best-fit with a bounded number of open bins.

    Bit ``f`` of an integer says that some open bin has ``f`` free places, so the tightest
    bin that fits is the lowest bit from the item's length upward.  When a new bin is
    needed and the limit is reached, the fullest one closes.
    """

    def __init__(self, capacity: int, limit: int, first: int = 0):
        self.capacity, self.limit, self.next = capacity, limit, first
        self.free, self.open = 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.closed: list[int] = []  # for the caller to take away

    def _take(self, free: int) -> int:
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset for an item of ``length``, at most the capacity."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.limit:
                self.closed.append(self._take((self.free & -self.free).bit_length() - 1))
            room, number = self.capacity, self.next
            self.next += 1
        if left := room - length:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        else:
            self.closed.append(number)
        return number, self.capacity - room


def read_vocabulary(path: str) -> tuple[bytes, bytes]:
    """Contents of a ``.tiktoken`` file and of the ``.json`` file of the same vocabulary beside
    it, a few megabytes, to send to the tasks."""
    contents = []
    for name in (path, os.path.splitext(path)[0] + ".json"):
        with open(name, "rb") as f:
            contents.append(f.read())
    return contents[0], contents[1]


def encoder(vocabulary: tuple[bytes, bytes]):
    """A function from text to its token ids, as unsigned 32-bit integers.

    Texts with very long runs of blanks are more than the fast tokenizer can split; a slower
    one with the same vocabulary takes them."""
    import tiktoken
    from tokenizers import Tokenizer

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary[0].splitlines())}
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:
            slow = Tokenizer.from_buffer(vocabulary[1])
            return np.array(slow.encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of each piece: all as long as the capacity but the first, which may be shorter."""
    first = length % capacity or capacity
    bounds = [0, *range(first, length + 1, capacity)]
    return list(zip(bounds, bounds[1:]))


def pack(
    docs: DataFrame,
    vocabulary: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 1024,
    open_bins: int = 4096,
) -> DataFrame:
    """One row per piece: the id column, ``piece``, ``start``, ``length``, ``ids`` (unsigned
    little-endian 32-bit integers), ``sequence_id`` and ``offset``.

    A document is its token ids and `END_ID`; NULL texts are empty, so every document has
    a piece.  Only documents longer than ``capacity`` are cut.  Each task tokenizes its rows
    and places their pieces by best fit among at most ``open_bins`` open sequences, in one
    pass and without a shuffle; its sequences are numbered from its partition number, so a
    repeated task gives the same ones.  The pieces in sequences that a task leaves part-filled are
    then packed once more, the longest first and by fewer tasks; only they are shuffled.
    Repeated rows are packed as often as they occur.  An empty table gives no rows.
    """
    contents = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, sequence_id long, offset long, ids binary, loose boolean"
    target = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def packed(pieces: Iterator[tuple], sign: int) -> Iterator[pa.RecordBatch]:
        bins, rows, size = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40), [], 0
        for row in _placed(pieces, bins, capacity - capacity // 32):
            rows.append((*row[:4], sign * row[4] - (sign < 0), *row[5:]))
            size += len(row[6]) + 100
            if size > 1 << 22:
                yield _batch(rows, target)
                rows, size = [], 0
        if rows:
            yield _batch(rows, target)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(_pieces(batches, encoder(contents.value), capacity), 1)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence numbers below zero are free: the first packing uses the others.
        return packed((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), -1)

    path = new_workspace(docs.sparkSession, "token-pieces")
    placed = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(first, schema)
    placed.write.partitionBy("loose").option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.schema(schema).parquet(path)
    loose = stored.filter("loose")
    tasks = 1 + loose.count() // REPACKED
    longest = loose.repartition(tasks, "sequence_id", "offset").sortWithinPartitions(F.desc("length"), "sequence_id", "offset")
    again = longest.select("id", "piece", "start", "length", "ids").mapInArrow(second, schema)
    return stored.filter("not loose").select(*target.names).union(again).drop("loose").withColumnRenamed("id", doc_id)


def _pieces(batches: Iterator[pa.RecordBatch], encode, capacity: int) -> Iterator[tuple]:
    """Id, piece, start, length and token ids of each piece of each document."""
    for batch in batches:
        for name, text in zip(*batch.columns):
            tokens = np.append(encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4", copy=False)
            for piece, (start, end) in enumerate(cut(len(tokens), capacity)):
                yield name.as_py(), piece, start, end - start, tokens[start:end].tobytes()


def _placed(pieces: Iterator[tuple], bins: OpenBins, part_filled: int) -> Iterator[tuple]:
    """Each piece with its sequence and offset, once the sequence closes.  Sequences still open at
    the end are loose if no more than ``part_filled`` tokens are in them."""
    held: dict[int, list[tuple]] = {}
    for name, piece, start, length, ids in pieces:
        number, offset = bins.place(length)
        held.setdefault(number, []).append((name, piece, start, length, number, offset, ids))
        while bins.closed:
            yield from ((*row, False) for row in held.pop(bins.closed.pop()))
    for rows in held.values():
        loose = sum(row[3] for row in rows) <= part_filled
        yield from ((*row, loose) for row in rows)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for field, c in zip(schema, zip(*rows))], schema=schema)
