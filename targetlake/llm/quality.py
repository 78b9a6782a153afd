"""Document quality from pairwise preferences.

A Bradley-Terry model gives each document a strength; of two documents the one with the
greater strength is preferred, with a probability that is the logistic function of the
difference.  Strength is a weighted sum of features of the text, so the model is fitted by
logistic regression on differences of features, over pairs of a good and a poor document.
The strength below which a document counts as poor is a quantile: as large a share of
documents lies below it as is labelled poor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetlake.llm.common import known_labels, sliced, stored, word_hashes

ACCEPTED = 0.3  # score of a document at the quantile

# Classes of bytes; those of two- to four-byte characters count as letters.
_CLASSES = {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789", "blank": b" \t\x0b\x0c\r", "line": b"\n",
    "stop": b".!?", "comma": b",;:", "quote": b"'\"()-", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS[list(_members)] = _i
FEATURES = (
    *(f"{name} characters" for name in _CLASSES), "mean word length", "very long words", "repeated words", "words like the one before",
    "words ending in a symbol or two stops", "words in capitals", "different words", "words in a line", "exclamation marks", "length", "most frequent word",
)


def features(texts: list[str]) -> np.ndarray:
    """One row of `FEATURES` per text, all between 0 and about 3; zeros for a text without words."""
    out = np.zeros((len(texts), len(FEATURES)))
    hashes, bounds = word_hashes(texts)
    for i, text in enumerate(texts):
        n = int(bounds[i + 1] - bounds[i])
        if n:
            out[i] = _features(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), hashes[bounds[i] : bounds[i + 1]])
    return out


def _features(data: np.ndarray, words: np.ndarray) -> list[float]:
    kind = _CLASS[data]
    counts = np.bincount(kind, minlength=len(_CLASSES) + 1)[: len(_CLASSES)]
    number = {name: i for i, name in enumerate(_CLASSES)}
    inner = (kind != number["blank"]) & (kind != number["line"])
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inner, [False])).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    sizes, n = end - start, len(words)
    symbol, stop, upper = (kind == number[k] for k in ("symbol", "stop", "upper"))
    capitals = np.add.reduceat(np.concatenate((upper, [False])), edge)[::2]
    shouted = (capitals >= 2) & (capitals * 2 >= sizes)
    odd_end = symbol[end - 1] | (stop[end - 1] & stop[np.maximum(end - 2, start)] & (sizes > 1))
    _, often = np.unique(words, return_counts=True)
    share = lambda x: math.sqrt(x / n)
    return [
        *np.sqrt(counts / len(data)), sizes.mean() / 10, share((sizes > 30).sum()), share(n - len(often)), share((words[1:] == words[:-1]).sum()),
        share(odd_end.sum()), share(shouted.sum()), len(often) / n, min(3.0, math.log1p(n / (1 + counts[number["line"]])) / 3),
        share(min(n, (data == 33).sum())), min(3.0, math.log10(1 + n) / 2), share(often.max()),
    ]


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the scaled features; ``bar`` is the strength at the quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bar: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, greater for better texts, and `ACCEPTED` at the bar."""
        odds = np.clip(self.strength(x) - self.bar, -500, 500) + math.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-odds))


_FINE = np.linspace(-32, 32, 2049)  # strengths at which documents are summed up for the gradient
_COARSE = 129  # and for the curvature, which only guides the steps


def _summed(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all ``rows`` (``features``, ``label``) of the ``size`` numbers that ``sums`` gives for some of them."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
                total += sums(x, batch.column(1).to_numpy() == 1)
        i = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int64()), pa.array(total[i])], ["i", "v"])

    found = rows.select("features", "label").mapInArrow(of_task, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(size)
    total[found.i] = found.v
    return total


def _by_strength(x: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """For each strength of the grids: number of rows, sum of rows, and on the coarse one sum of squares.
    A row between two fine strengths is shared between them."""
    width, step = x.shape[1], _FINE[1] - _FINE[0]
    place = (np.clip(strength, _FINE[0], _FINE[-1]) - _FINE[0]) / step
    low = np.minimum(place.astype(int), len(_FINE) - 2)
    values = np.column_stack((np.ones(len(x)), x))
    fine, coarse = np.zeros((len(_FINE), 1 + width)), np.zeros((_COARSE, 1 + width, 1 + width))
    np.add.at(fine, low, values * (1 - place + low)[:, None])
    np.add.at(fine, low + 1, values * (place - low)[:, None])
    near = np.rint(place * (_COARSE - 1) / (len(_FINE) - 1)).astype(int)
    for i in np.unique(near):
        coarse[i] = values[near == i].T @ values[near == i]
    return np.concatenate((fine.ravel(), coarse.ravel()))


def _newton_step(good: np.ndarray, poor: np.ndarray, w: np.ndarray, decay: float) -> np.ndarray:
    """The step of Newton's method over all pairs of a good and a poor document, from their sums by strength."""
    width, cut = len(w), len(_FINE) * (1 + len(w))
    (a, a2), (b, b2) = ((x[:cut].reshape(-1, 1 + width), x[cut:].reshape(-1, 1 + width, 1 + width)) for x in (good, poor))
    coarse = np.linspace(_FINE[0], _FINE[-1], _COARSE)
    pairs = a[:, 0].sum() * b[:, 0].sum()
    p = 1 / (1 + np.exp(_FINE[:, None] - _FINE))  # of the poor one being preferred
    gradient = ((p @ b[:, 0]) @ a[:, 1:] - (a[:, 0] @ p) @ b[:, 1:]) / pairs - decay * w
    p = 1 / (1 + np.exp(coarse[:, None] - coarse))
    v = p * (1 - p)
    cross = a2[:, 0, 1:].T @ v @ b2[:, 0, 1:]
    squares = np.tensordot(v @ b2[:, 0, 0], a2[:, 1:, 1:], 1) + np.tensordot(a2[:, 0, 0] @ v, b2[:, 1:, 1:], 1)
    return np.linalg.solve((squares - cross - cross.T) / pairs + decay * np.eye(width), gradient)


def train(rows: DataFrame, decay: float = 1e-3, steps: int = 30) -> QualityModel:
    """Fits strengths to all pairs of a good and a poor row of ``rows`` (``features``, ``label``) by
    Newton's method, and sets the bar so that as many rows lie below as are poor.

    How likely a document is to lose depends only on its strength and on how many of the other kind
    have each strength.  So each step needs one pass over the rows, not over the pairs.
    Without both kinds there are no pairs, and every text is accepted."""
    width = len(FEATURES)
    first = _summed(rows, lambda x, good: np.concatenate(([len(x), (~good).sum()], x.sum(0), (x * x).sum(0))), 2 + 2 * width)
    n, poor = int(first[0]), int(first[1])
    if poor in (0, n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    # Rounded, so that the order of the rows does not matter.
    mean = np.round(first[2 : 2 + width] / n, 9)
    scale = np.round(np.sqrt(np.maximum(0, first[2 + width :] / n - mean * mean)), 9)
    model = QualityModel(mean, np.where(scale > 1e-6, scale, 1.0), np.zeros(width), 0.0)
    size = len(_FINE) * (1 + width) + _COARSE * (1 + width) ** 2
    for _ in range(steps):

        def sums(x: np.ndarray, good: np.ndarray, model: QualityModel = model) -> np.ndarray:
            z, strength = (x - model.mean) / model.scale, model.strength(x)
            return np.concatenate([_by_strength(z[kind], strength[kind]) for kind in (good, ~good)])

        both = _summed(rows, sums, 2 * size)
        step = _newton_step(both[:size], both[size:], model.weights, decay)
        model = replace(model, weights=model.weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12)))
        if np.abs(step).max() < 1e-4:
            break
    model = replace(model, weights=np.round(model.weights, 7))
    return replace(model, bar=_bar(rows, model, n, poor))


def _bar(rows: DataFrame, model: QualityModel, n: int, poor: int) -> float:
    """Halfway between the strengths of rank ``poor`` and the next of the ``n`` rows."""

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([pa.array(np.round(model.strength(x), 9))], ["s"])

    found = stored(rows.select("features").mapInArrow(strengths, "s double"), "quality-strengths")
    # Approximate quantiles on both sides of the two ranks; only what lies between is looked at one by one.
    around = [max(0.0, (poor - 1) / n - 5e-4), min(1.0, (poor + 2) / n + 5e-4)]
    low, high = found.agg(F.percentile_approx("s", around, 10000)).first()[0]
    rank, ends = found.filter(F.col("s") < low).count(), []
    for row in found.filter(F.col("s").between(low, high)).groupBy("s").count().orderBy("s").collect():
        ends += [row.s] * sum(rank < r <= rank + row["count"] for r in (poor, poor + 1))
        rank += row["count"]
    return float(np.mean(ends))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Trains on every document that has a label and a text.

    Ids labelled both good and poor are left out; rows that repeat an id and its text count once."""
    known = known_labels(labels, doc_id, label).withColumnRenamed("id", "known")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("id is not null and text is not null")
    # Features are far shorter than texts, so they are what is shuffled.
    found = _measured(rows, "id", "text").join(known, F.col("id") == F.col("known")).select("id", "label", "features").dropDuplicates()
    return train(stored(found, "quality-features"))


def _measured(docs: DataFrame, doc_id: str, text: str, others: tuple[str, ...] = (), model: QualityModel | None = None) -> DataFrame:
    """The id, ``others`` and either the features of each text or, with a model, its score."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in sliced(batch.columns[-1]):
                x = features(texts)
                value = pa.array(x.tolist(), pa.list_(pa.float64())) if model is None else pa.array(model.score(x), pa.float64())
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[:-1]), value], [*batch.schema.names[:-1], "features" if model is None else "score"])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (doc_id, *others))
    return docs.select(doc_id, *others, text).mapInArrow(measured, f"{kept}, " + ("features array<double>" if model is None else "score double"))


def score(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, greater for better texts) of every document, from its
    whole text only.  Texts that score `ACCEPTED` or more are as good as those labelled good.

    NULL texts score like empty ones.  An empty table gives no rows."""
    return _measured(docs, doc_id, text, model=model)
