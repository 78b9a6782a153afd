"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are given for documents, not for tokens.  Tokens are labelled first: a word, or
the beginning of a word, that occurs in many different places of toxic documents and
hardly ever in clean ones marks its tokens as toxic.  The field is trained on these
labelled tokens, and its marginals score whole texts.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetlake.llm.common import labelled_sample

PREFIXES = (3, 4, 5, 6)
CHUNK = 32  # tokens in a training sequence
CACHED_TOKENS = 100_000
_EDGES = string.punctuation + "\u00a1\u00bf\u00ab\u00bb\u2018\u2019\u201a\u201c\u201d\u201e\u2013\u2014\u2026"


def features(token: str) -> list[str]:
    """The word itself and how it begins, in lower case and without outer punctuation."""
    word = token.lower().strip(_EDGES)
    return ["=" + word, *[word[:n] for n in PREFIXES if len(word) > n]] if word else []


def toxic_features(texts: list[str], labels: list[int], least: float = 14.0, ratio: float = 20.0) -> set[str]:
    """Features that mark a token as toxic.

    A feature's support is the number of different neighbourhoods it is seen in, so that
    copied passages count once.  Its support in clean documents must be ``ratio`` times
    rarer than in toxic ones, and the imbalance improbable by chance (``exp(-least)``)."""
    places: tuple[set, set] = (set(), set())
    for text, label in zip(texts, labels):
        tokens = text.split()
        places[label].update(zip(["", *tokens], tokens, [*tokens[1:], ""]))
    total = [max(1, len(p)) for p in places]
    support = (Counter(), Counter())
    for label in (0, 1):
        for token, n in Counter(token for _, token, _ in places[label]).items():
            for f in features(token):
                support[label][f] += n
    share = total[1] / sum(total)
    found = set()
    for f, toxic in support[1].items():
        clean = support[0][f]
        n = toxic + clean
        if toxic / total[1] < ratio * clean / total[0]:
            continue
        chance = toxic * math.log(toxic / n / share) + (clean * math.log(clean / n / (1 - share)) if clean else 0)
        if chance >= least:
            found.add(f)
    return found


@dataclass(frozen=True)
class ToxicTagger:
    """Weights of a field with two states, clean (0) and toxic (1).

    ``weights`` hold what a feature adds to the toxic state; tokens without any of them are
    background and share ``bias``.  ``transitions[i][j]`` is the log-weight of j after i."""

    weights: dict[str, float]
    bias: float
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def evidence(self, token: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(token))

    def marginals(self, length: int, at: list[int], evidence: list[float]) -> list[float]:
        """Probability of the toxic state at the tokens ``at`` of a text of ``length`` tokens,
        by the forward-backward algorithm.  The other tokens are background, so a run of
        them is a power of one matrix, taken from its eigenvalues."""
        step = np.exp(np.array(self.transitions))
        plain = step * np.array([1.0, math.exp(self.bias)])
        values, vectors = np.linalg.eig(plain)
        values, vectors = np.real(values), np.real(vectors)
        inverse, top = np.linalg.inv(vectors), np.max(np.abs(values))
        run = lambda n: (vectors * (values / top) ** n) @ inverse
        gaps = np.diff([-1, *at, length]) - 1
        state, forward = np.array([1.0, 0.0]), []
        for gap, e in zip(gaps, evidence):
            state = state @ run(gap) @ (step * np.array([1.0, math.exp(min(self.bias + e, 500))]))
            state = state / state.sum()
            forward.append(state)
        state, out = run(gaps[-1]) @ np.ones(2), []
        for i in range(len(at) - 1, -1, -1):
            both = forward[i] * state
            out.append(float(min(1.0, max(0.0, both[1] / both.sum()))))
            state = run(gaps[i]) @ (step * np.array([1.0, math.exp(min(self.bias + evidence[i], 500))])) @ state
            state = state / state.sum()
        return out[::-1]


def train(texts: list[str], labels: list[int], rounds: int = 50, rate: float = 0.3, decay: float = 1e-3) -> ToxicTagger:
    """Fits the field by gradient ascent on the likelihood of the labelled tokens, all of them.
    Stretches that look alike, as most clean ones do, are computed once and count as often
    as they occur.

    Without toxic or without clean texts nothing can be told apart, and every score is 0."""
    names = sorted(toxic_features(texts, labels)) if len(set(labels)) == 2 else []
    number = {f: i for i, f in enumerate(names)}
    if not names:
        return ToxicTagger({}, -20.0, ((0.0, 0.0), (0.0, 0.0)))
    width = len(PREFIXES) + 1
    known: dict[str, list[int]] = {}
    chunks: Counter = Counter()
    for text, label in zip(texts, labels):
        tokens = text.split()
        rows = []
        for token in tokens:
            if token not in known:
                ids = [number[f] for f in features(token) if f in number]
                known[token] = ids + [len(names)] * (width - len(ids))
            rows.append(known[token])
        for i in range(0, len(rows), CHUNK):
            size = min(CHUNK, len(rows) - i)
            part = np.full((CHUNK, width), len(names), np.int32)  # a shorter last part is padded
            part[:size] = rows[i : i + CHUNK]
            chunks[part.tobytes(), size, bool(label) and bool((part[:, 0] < len(names)).any())] += 1
    x = np.stack([np.frombuffer(part, np.int32).reshape(CHUNK, width) for part, _, _ in chunks])
    y = ((x[:, :, 0] < len(names)) & np.array([toxic for _, _, toxic in chunks])[:, None]).astype(int)
    real = np.arange(CHUNK) < np.array([size for _, size, _ in chunks])[:, None]
    often = np.array(list(chunks.values()), float)
    each = np.repeat(np.repeat(often, CHUNK), width)
    tokens, toxic = often @ real.sum(1), often @ y.sum(1)
    w, bias, t = np.zeros(len(names) + 1), 0.0, np.zeros((2, 2))
    speed = [np.zeros_like(w), 0.0, np.zeros((2, 2))]
    observed = np.bincount(x.ravel(), np.repeat(y.ravel(), width) * each, len(names) + 1)
    seen = np.maximum(np.bincount(x.ravel(), each, len(names) + 1), 1)
    pairs = np.array([[often @ np.sum((y[:, :-1] == i) & (y[:, 1:] == j) & real[:, 1:], 1) for j in (0, 1)] for i in (0, 1)])
    for _ in range(rounds):
        node, joint = _expectations(w[x].sum(2) + bias, t, real, often)
        expected = np.bincount(x.ravel(), np.repeat(node.ravel(), width) * each, len(names) + 1)
        steps = [
            (observed - expected) / seen - decay * w,
            (toxic - often @ node.sum(1)) / max(toxic, 1e-6 * tokens),
            (pairs - joint) / np.maximum(np.maximum(pairs, joint).sum(1, keepdims=True), 1) - decay * t,
        ]
        steps[0][-1] = 0
        speed = [0.9 * v + s for v, s in zip(speed, steps)]
        w, bias, t = w + rate * speed[0], bias + rate * min(1.0, max(-1.0, speed[1])), t + rate * speed[2]
    return ToxicTagger({f: float(w[i]) for f, i in number.items()}, float(bias), tuple(map(tuple, t.tolist())))


def _expectations(toxic: np.ndarray, t: np.ndarray, real: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic state, for all sequences at once, and expected transitions, where
    each sequence counts as ``often`` as it occurs.

    A sequence ends where ``real`` does; the padding after it counts for nothing."""
    n, length = toxic.shape
    emit = np.stack([np.zeros_like(toxic), np.clip(toxic, -50, 50)], 2)
    emit = np.exp(emit - emit.max(2, keepdims=True))
    step = np.exp(t)
    ahead, back = np.empty((length, n, 2)), np.ones((length, n, 2))
    ahead[0] = emit[:, 0]
    for i in range(1, length):
        ahead[i] = ahead[i - 1] @ step * emit[:, i]
        ahead[i] /= ahead[i].sum(1, keepdims=True)
    for i in range(length - 2, -1, -1):
        back[i] = (back[i + 1] * emit[:, i + 1]) @ step.T
        back[i] /= back[i].sum(1, keepdims=True)
        back[i, ~real[:, i + 1]] = 1
    node = ahead * back
    node /= node.sum(2, keepdims=True)
    joint = np.zeros((2, 2))
    for i in range(length - 1):
        both = ahead[i][:, :, None] * step * (back[i + 1] * emit[:, i + 1])[:, None, :]
        joint += np.einsum("s,sij->ij", often * real[:, i + 1], both / both.sum((1, 2), keepdims=True))
    return node[:, :, 1].T * real, joint


def fit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 1000, seed: int = 17
) -> ToxicTagger:
    """Trains on a bounded sample: of each class the ``per_class`` labelled ids that come first
    by a seeded hash.  The sample is drawn from the labels, so only its texts are moved.
    Equal texts count once.  Ids without a label or a text are left out, and so are ids and
    texts that have both labels."""
    # At most twice per_class ids, small enough to send to every task.
    sample = F.broadcast(labelled_sample(labels, doc_id, label, per_class, seed))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("text is not null").join(sample, "id")
    labelled = rows.groupBy("text").agg(F.min("label").alias("label"), F.max("label").alias("most")).filter("label = most").collect()
    labelled = sorted((row.text, row.label) for row in labelled)
    return train([t for t, _ in labelled], [y for _, y in labelled])


class _Evidence(dict):
    """Evidence of each token seen, forgotten when there are too many."""

    def __init__(self, tagger: ToxicTagger):
        super().__init__()
        self.tagger = tagger
        # Most tokens begin like none of the features and need no further look.
        self.heads = {f.removeprefix("=")[: PREFIXES[0]] for f in tagger.weights}

    def __missing__(self, token: str) -> float:
        if len(self) >= CACHED_TOKENS:
            self.clear()
        near = token.lower().strip(_EDGES)[: PREFIXES[0]] in self.heads
        self[token] = found = self.tagger.evidence(token) if near else 0.0
        return found


def tag(tagger: ToxicTagger, text: str, evidence: dict[str, float] | None = None) -> tuple[float, list[tuple[int, int, float]]]:
    """Score of a text and its toxic spans (start, end, probability), in characters.

    The score is the highest marginal of the toxic state; a text without evidence has 0."""
    evidence = _Evidence(tagger) if evidence is None else evidence
    found = list(map(evidence.__getitem__, text.split()))
    if not any(found):
        return 0.0, []
    at = [i for i, e in enumerate(found) if e]
    p = tagger.marginals(len(found), at, [found[i] for i in at])
    toxic, spans = dict(zip(at, p)), []
    for i, token in enumerate(re.finditer(r"[^\s\x1c-\x1f\x85]+", text)):
        if toxic.get(i, 0.0) >= 0.5:
            spans.append((token.start(), token.end(), toxic[i]))
    return max(p), spans


def score(docs: DataFrame, tagger: ToxicTagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id column, ``score`` (0 to 1) and ``spans`` of every document, from its whole text only.

    NULL and empty texts score 0.  An empty table gives no rows."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = _Evidence(tagger)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
        for batch in batches:
            out = [tag(tagger, t.as_py() or "", evidence) for t in batch.column(1)]
            spans = [[dict(zip(("start", "end", "probability"), s)) for s in found] for _, found in out]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in out], pa.float64()), pa.array(spans, pa.list_(span))],
                [batch.schema.names[0], "score", "spans"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        scored, f"`{doc_id}` {kind}, score double, spans array<struct<start:int,end:int,probability:double>>"
    )


def drop_toxic(docs: DataFrame, tagger: ToxicTagger, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, all columns kept."""

    @F.pandas_udf("double")
    def toxicity(texts):
        evidence = _Evidence(tagger)
        return texts.map(lambda t: tag(tagger, t or "", evidence)[0])

    return docs.filter(toxicity(F.col(text)) < threshold)
