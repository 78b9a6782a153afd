"""Quality scores on labels that the model never saw."""

import os
import random

import numpy as np

from targetlake.llm import quality
from targetlake.llm.queries import rated_documents


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = rated_documents(spark, sf001)
    assert found.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    rows = found.where("held_out").join(labels, "doc_id").collect()
    good, poor = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in poor]) > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows_and_labels(spark):
    draw = random.Random(4)
    # Made-up sound and poor texts.
    sound = lambda: " ".join(f"{draw.choice('abcdefgh')}word{draw.randrange(99)}" for _ in range(30)) + "."
    texts = {i: sound() if i % 2 else "spam " * draw.randrange(20, 40) for i in range(60)}
    rows = [(i, t, 5, "clash") for i, t in texts.items()] + [(100, None, 1, ""), (101, "", 1, ""), (102, "x" * 1_000_000, 1, ""), (1, texts[1], 1, ""), (None, "a b.", 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, id string")
    known = [(i, i % 2) for i in range(40)] + [(1, 1), (3, 0), (None, 1), (50, None), (100, 1)]
    labels = spark.createDataFrame(known, "doc_id long, quality int")
    model = quality.fit(docs, labels)
    found = quality.score(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= quality.ACCEPTED) == r.doc_id % 2 for r in found if r.doc_id is not None and r.doc_id < 60)
    assert len({r.score for r in found if r.doc_id in (100, 101)}) == 1
    again = quality.fit(docs.orderBy("text"), labels.orderBy("quality"))
    assert np.allclose(model.weights, again.weights) and model.bar == again.bar
    alike = quality.fit(docs, labels.where("quality = 1"))
    assert np.allclose([r.score for r in quality.score(docs.limit(3), alike).collect()], quality.ACCEPTED)
    assert quality.score(docs.limit(0), model).count() == 0
    assert quality.fit(docs.limit(0), labels.limit(0)).bar == 0


def test_every_label_counts(spark):
    draw = np.random.default_rng(8)
    # Made-up texts whose digits hint at poor quality, with labels that often contradict them.
    words = lambda digits: " ".join("7" * 4 if x < digits else "word" for x in draw.random(20))
    rows = [(i, words(0.2 + 0.3 * (i % 3 == 0)), int((i % 3 > 0) != (draw.random() < 0.2))) for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs.drop("quality"), docs.drop("text"))
    x, good = quality.features([r[1] for r in rows]), np.array([r[2] == 1 for r in rows])
    strength = np.round(model.strength(x), 9)
    assert (strength < model.bar).sum() <= (~good).sum() <= (strength <= model.bar).sum()
    # At the best fit over all pairs the gradient vanishes.
    z = (x - model.mean) / model.scale
    p = 1 / (1 + np.exp(strength[good][:, None] - strength[~good]))
    gradient = (p.sum(1) @ z[good] - p.sum(0) @ z[~good]) / p.size - 1e-3 * model.weights
    assert np.abs(gradient).max() < 1e-4
