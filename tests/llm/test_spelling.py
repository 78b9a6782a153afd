"""Spelling variants against a comparison of all pairs of words."""

import collections
import random
import re

import pytest

from targetlake.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def variants(texts):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    count = collections.Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    others = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in others.items() if v and words[v[0]] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items())


def order(rows):
    return sorted(rows, key=lambda r: r[0])


def test_variants_match_all_pairs(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randrange(4, 9))) for _ in range(150)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "aaaab", "baaaa", "ÀAAAA"]
    long = "".join(draw.choice("abc") for _ in range(49))
    words += [long, long[:-1], "b" + long, long[:20] + "z" + long[21:], long[:30] + "z" + long[30:], long[:48], "x" * 5000, "x" * 5001, "x" * 2000 + "y" + "x" * 2999]
    texts = [" ".join(w for w in words for _ in range(draw.choice([0, 1, 2, 5, 11])) or [w]) for _ in range(4)]
    texts += [None, "", " 12 !", texts[0], "mmmmm " * 3 + "mmmmn " * 8 + "mmmnn " * 20]
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(texts)], "text string, n int, word string")
    found = spelling.group_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = variants(texts)
    assert order(map(tuple, found.collect())) == want
    assert any(len(w[0]) > 48 and w[4] for w in want) and any(w[2] not in (w[0], w[1]) for w in want)


def test_without_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "text string"), ratio=1)
