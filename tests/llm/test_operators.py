"""Corpus operators against brute force over small made-up rows, odd ones included."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from targetlake.llm import credentials, digests, embeddings, mixing, packing, sharding, shingles, substrings, toxicity, warc
from targetlake.session import new_workspace

SCHEMA = "doc_id long, text string, source string, kept string, shard string"


@pytest.fixture(scope="module")
def texts():
    """Random words, with copies, near copies, a shared passage, blank and NULL texts."""
    draw = random.Random(5)
    words = lambda n: [draw.choice("abcdefghij") + str(draw.randrange(900)) for _ in range(n)]
    passage = words(50)
    out = [" ".join(words(n)) for n in (1, 4, 5, 34, 35, 60, 120, 3000)]
    out += [" ".join(words(40) + passage + words(k)) for k in range(8)]
    base = words(150)
    out += [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 150, 10)]
    return out + [out[5]] * 4 + [out[6].upper(), "", "  \n ", None, "x x " * 60, "Ünï cödé\t\x0bwörds"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)  # the last row repeats another


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("tasks", [1, 8])
def test_repeated_passages(docs, texts, empty, tasks):
    all_texts = [*texts, texts[3]]
    count = collections.Counter(tuple(w[p : p + 35]) for w in map(split, all_texts) for p in range(len(w) - 34))
    for row in substrings.remove_repeats(docs.repartition(tasks)).collect():
        w = split(texts[row.doc_id])
        gone = {q for p in range(len(w) - 34) if count[tuple(w[p : p + 35])] > 1 for q in range(p, p + 35)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text.encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)
    assert substrings.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    def shingled(text):
        w = split(text)
        return {tuple(w[p : p + 5]) for p in range(max(1, len(w) - 4))} if w else set()

    ids = [*range(len(texts)), 3]
    sets = [shingled(texts[i]) for i in ids]
    linked = [[j for j in range(len(ids)) if j != i and s and len(s & sets[j]) / len(s | sets[j]) >= 0.8] for i, s in enumerate(sets)]
    label = ids[:]
    for _ in ids:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(ids))]
    want = sorted((i, c, len(n)) for i, c, n in zip(ids, label, linked))
    assert sorted((r.id, r.class_id, r.n_links) for r in shingles.link_texts(docs).collect()) == want
    assert shingles.link_texts(empty).count() == 0


def test_a_link_that_no_group_head_has_is_found(spark):
    first = np.zeros(shingles.PLACES, np.uint32)
    second, third, other = first.copy(), first.copy(), first + 9
    second[:24] = third[:24] = 1
    third[24:48] = 2  # like the second, unlike the first, which stands for both
    nodes = [(i, bytearray(x.tobytes())) for i, x in enumerate([first, second, third, other])]
    buckets = [(1, 0, 2, 5), (1, 1, 2, 5), *((2, i, 4, 6) for i in range(4)), *((3, i, 4, 6) for i in range(4))]
    found = shingles.alike_groups(
        spark.createDataFrame(buckets, "path long, node long, n long, members long"),
        spark.createDataFrame(nodes, "node long, signature binary"),
        0.8,
    )
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 0), (2, 0)]


def test_linked_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 24))
    x = np.concatenate([base, base[:20] + 0.2 * draw.normal(size=(20, 24)), base[:5], 3 * base[:2]])
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [], [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert all(found[100 + i].n_links == 0 and found[100 + i].kept for i in range(len(odd)))
    assert found[60].component_id == 0 and not found[60].kept


def test_vectors_over_many_tiles(spark, monkeypatch, capsys):
    monkeypatch.setattr(embeddings, "TILE", 8)
    draw = np.random.default_rng(11)
    base = draw.normal(size=(60, 24))
    x = np.concatenate([base, base[:30] + 0.2 * draw.normal(size=(30, 24))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {r.vec_id: r.n_links for r in embeddings.link_vectors(vectors).collect()}
    assert [found[i] for i in range(len(x))] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    # Tiles must not be shuffled once for every other tile.
    embeddings._links_of_size(vectors.selectExpr("vec_id as node", "1L as copies", "embedding"), 24, len(x), 0.9).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_exact_copies(spark, docs, texts):
    path = new_workspace(spark, "index")
    kept = digests.drop_copies(docs, digests.DigestIndex(spark, path, buckets=4))
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    last = {lower(t): i for i, t in enumerate(texts)}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values())
    later = docs.selectExpr("doc_id + 1000 as doc_id", "text")
    assert digests.drop_copies(later, digests.DigestIndex(spark, path, buckets=4)).count() == 0


@pytest.mark.parametrize("ids", [(None, None, None), (7, 7, 7), (None, 7, 7)])
def test_one_copy_stays_when_ids_do_not_tell_copies_apart(spark, ids):
    words = [f"w{i}" for i in range(100)]
    near = [" ".join([*words, *more]) for more in ([], ["x"], ["y"])]
    docs = spark.createDataFrame([*zip(ids, near), (None, "alone")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert len(kept) == 2 and {r.doc_id for r in kept if r.text != "alone"} == {ids[1]}

    cased = spark.createDataFrame([*zip(ids, ["Some text", "some text", "SOME TEXT"]), (None, "alone")], "doc_id long, text string")
    path = new_workspace(spark, "index")
    kept = digests.drop_copies(cased, digests.DigestIndex(spark, path, buckets=4)).collect()
    assert len(kept) == 2 and {r.doc_id for r in kept if r.text != "alone"} == {ids[1]}
    again = digests.drop_copies(cased, digests.DigestIndex(spark, path, buckets=4)).collect()
    assert sorted(r.text for r in again) == sorted(r.text for r in kept)


def test_an_index_without_text_keys_is_continued(spark):
    path = new_workspace(spark, "index")
    table = "digest_index_" + format(digests.hash_of(path), "x")
    spark.sql(
        f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO 4 BUCKETS LOCATION '{path}/buckets-4'"
    )
    docs = spark.createDataFrame([(1, "old"), (2, "OLD"), (3, "new")], "doc_id long, text string")
    docs.filter("doc_id = 1").select(digests.text_digest("text"), "doc_id").write.insertInto(table)
    kept = digests.drop_copies(docs, digests.DigestIndex(spark, path, buckets=4))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_archives_round_trip(spark):
    page = "<html>\r\n\r\nWARC/1.1\r\n" + "é" * 100
    rows = [(3, "http://a b", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None)]
    path = new_workspace(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {int(r.page_id): r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    for i, _, html in rows:
        body = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert [(i, r.refers_to) for i, r in found.items() if r.record_type == "revisit"] == [(3, "1")]


def test_toxic_spans_and_scores(spark):
    # Made-up insults among made-up words.
    draw = random.Random(1)
    text = lambda bad: " ".join(draw.choice(["blorgface!", "Zunkhead"]) if bad and i % 9 == 4 else f"w{draw.randrange(300)}" for i in range(40))
    rows = [(i, text(i % 2), i % 2) for i in range(200)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 100], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((found[i].score >= 0.5) == bool(y) for i, _, y in rows)
    assert all(rows[i][1][s.start : s.end] in ("blorgface!", "Zunkhead") for i in range(200) for s in found[i].spans)
    assert found[900].score == found[901].score == 0


def test_short_toxic_texts_beside_long_clean_ones():
    # Made-up insults among made-up words.
    draw = random.Random(2)
    words = lambda n: [f"w{draw.randrange(300)}" for _ in range(n)]
    clean = [" ".join(words(90)) for _ in range(40)]
    short = [" ".join([*words(3), "blorgface!", *words(k % 4)]) for k in range(60)]
    ends = [" ".join([*words(64 + k % 9), "zunkhead"]) for k in range(60)]
    tagger = toxicity.train([*clean, *short, *ends], [0] * 40 + [1] * 120)
    assert all(toxicity.tag(tagger, t)[0] >= 0.5 for t in [*short, *ends])
    assert all(toxicity.tag(tagger, t)[0] < 0.5 for t in clean)


def test_padding_counts_for_nothing():
    draw = np.random.default_rng(4)
    toxic, t = draw.normal(size=(1, 9)), draw.normal(size=(2, 2))
    node, joint = toxicity._expectations(toxic, t, np.arange(9)[None] < 5, np.ones(1))
    alone, pairs = toxicity._expectations(toxic[:, :5], t, np.ones((1, 5), bool), np.ones(1))
    assert np.allclose(node[:, :5], alone) and not node[:, 5:].any() and np.allclose(joint, pairs)


def test_marginals_match_enumeration():
    tagger = toxicity.ToxicTagger({"=bad": 3.0}, -1.5, ((0.3, -0.4), (-0.2, 0.9)))
    evidence, total, one = [0, 0, 3.0, 0, 3.0, 0], 0.0, np.zeros(6)
    for n in range(64):
        y = [n >> i & 1 for i in range(6)]
        p = np.exp(sum(tagger.transitions[a][b] for a, b in zip([0, *y], y)) + sum(v * (tagger.bias + e) for v, e in zip(y, evidence)))
        total, one = total + p, one + p * np.array(y)
    assert np.allclose(tagger.marginals(6, [2, 4], [3.0, 3.0]), (one / total)[[2, 4]])


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(docs.limit(len(texts)), os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=128, open_bins=4).collect()
    pieces, bins = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    for i, found in pieces.items():
        ids = b"".join(bytes(r.ids) for r in sorted(found, key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
    for items in bins.values():
        items.sort()
        assert [o for o, _ in items] == [sum(n for _, n in items[:k]) for k in range(len(items))]
        assert sum(n for _, n in items) <= 128


def test_linked_credentials(spark):
    # Made-up keys: an unlabelled secret counts only near an access identifier.
    secret, access = "aB3" + "xY7z" * 9 + "q", "AKIA" + "Z7" * 8
    rows = [(1, f"ü {access} then {secret}"), (2, secret), (3, access + " " * 500 + secret), (4, None), (5, "token: short secret=12345678")]
    found = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("access", 2, 22), ("material", 28, 68)], 2: [], 3: [("access", 0, 20)], 4: [], 5: [("assign", 13, 28)]}


def test_parts_are_linked_by_the_gap_between_them(spark):
    # Made-up credentials.
    token, user = "token=" + "x" * 300, "user: bob"
    url = "https://host/" + "x" * 400 + "?user=bob&" + "y" * 400
    rows = [
        (1, f"{token} {user}"), (2, f"{user} {token}"),
        (3, token + " " * 200 + user), (4, token + " " * 201 + user), (5, user + " " * 200 + token), (6, user + " " * 201 + token),
        (7, f"{url} {token}"), (8, f"{token} secret=12345678" + " " * 150 + user),
    ]
    found = {r.id: [s.kind for s in r.spans] for r in credentials.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {
        1: ["assign", "account"], 2: ["account", "assign"],
        3: ["assign", "account"], 4: ["assign"], 5: ["account", "assign"], 6: ["assign"],
        7: ["endpoint", "assign"], 8: ["assign", "assign", "account"],
    }


def test_linked_parts_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(6)
    spans = {(d, 0, draw.randrange(6), s, s + draw.choice([5, 40, 300, 900])) for d in range(40) for s in draw.sample(range(4000), 9)}
    part = [(credentials.STRONG | credentials.WEAK)[k][3] for k in credentials.KINDS]

    def stays(a):
        near = {part[b[2]] for b in spans if a[0] == b[0] and max(a[3], b[3]) - min(a[4], b[4]) <= 200}
        return near.issuperset(credentials.COMPLEMENTS.get(credentials.KINDS[a[2]], []))

    found = credentials.link_parts(spark.createDataFrame(sorted(spans), "id long, key long, kind int, start long, end long"))
    assert sorted(map(tuple, found.collect())) == sorted(filter(stays, spans))


def test_shards_and_mixture(docs, empty):
    rows = sharding.interleave(docs, 4).collect()
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    planned = mixing.plan_copies(docs).collect()
    size = {r.row.source: r.source_size for r in planned}
    target = {r.row.source: r.target for r in planned}
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(target[s] <= 2 * size[s] + 1e-9 for s in size) and all(0 <= r.copies <= 2 for r in planned)
    assert mixing.mix(docs).columns == docs.columns
    assert sharding.interleave(empty, 4).count() == mixing.mix(empty).count() == 0


def test_toxic_labels_that_disagree_are_left_out(spark):
    # Made-up insults among made-up words.
    rows = [(i, f"w{i % 7} w{i} " + ("blorgface" if i % 2 else "fine"), i % 2, 1) for i in range(80)]
    rows += [(100, "same blorgface text", 5, 0), (101, "same blorgface text", 6, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, sampled int")
    known = [(r[0], r[2]) for r in rows[:80]] + [(100, 0), (101, 1), (3, 0)]
    taggers = [toxicity.fit(docs.orderBy(o), spark.createDataFrame(k, "doc_id long, toxic int")) for o, k in (("doc_id", known), ("text", known[::-1]))]
    assert taggers[0] == taggers[1] and taggers[0].weights
    found = toxicity.score(docs, taggers[0]).collect()
    assert all((r.score >= 0.5) == r.doc_id % 2 for r in found if r.doc_id < 80)


def test_every_stretch_of_a_training_text_counts():
    # Made-up insult that clean texts hold now and then, far from their beginning.
    draw = random.Random(15)
    plain = lambda n: " ".join(f"w{draw.randrange(400)}" for _ in range(n))
    clean = [plain(3000 + i) + " blorgface " + plain(40) for i in range(2)] + [plain(50)] * 40
    toxic = [f"{plain(i + 3)} blorgface {plain(i % 9)}" for i in range(60)]
    tagger = toxicity.train([*clean, *toxic], [0] * len(clean) + [1] * len(toxic))
    assert max(abs(x) for row in tagger.transitions for x in row) < 20
    assert all(toxicity.tag(tagger, t)[0] >= 0.5 for t in toxic)


def test_best_fit_places_match_a_search_of_all_open_bins():
    draw = random.Random(9)
    bins, free = packing.OpenBins(100, 5), {}
    for _ in range(3000):
        n = draw.randrange(1, 101)
        number, offset = bins.place(n)
        fits = [room for room in free.values() if room >= n]
        if fits:
            assert free[number] == min(fits)
        else:
            if len(free) == 5:
                free.pop(next(k for k, room in free.items() if room == min(free.values()) and k not in {b for x in bins.bins for b in x}))
            free[number] = 100
        assert offset == 100 - free[number]
        free[number] -= n
        if not free[number]:
            del free[number]
        assert sorted(free) == sorted(b for x in bins.bins for b in x)


def test_packing_hardly_depends_on_the_number_of_tasks(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    draw = random.Random(10)
    rows = [(i, " ".join("ab" for _ in range(draw.randrange(1, 100)))) for i in range(600)] + [(999, "a" + " " * 1_000_000 + "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    used = []
    for tasks in (1, 64):
        found = packing.pack(docs.repartition(tasks, "doc_id"), vocabulary, capacity=128).select("sequence_id", "offset", "length").collect()
        places = collections.defaultdict(list)
        for r in found:
            places[r.sequence_id].append((r.offset, r.length))
        for items in places.values():
            items.sort()
            assert [o for o, _ in items] == [sum(n for _, n in items[:k]) for k in range(len(items))] and sum(n for _, n in items) <= 128
        used.append(len(places))
    assert used[1] <= 1.02 * used[0]
    assert packing.pack(docs.limit(0), vocabulary).count() == 0
    nameless = spark.createDataFrame([(None, "a"), (None, None), (None, "a")], "doc_id long, text string")
    assert sorted(r.length for r in packing.pack(nameless, vocabulary).collect()) == [1, 2, 2]


def test_base_secrets_match_the_patterns(spark):
    # Made-up credentials in random text.
    draw = random.Random(13)
    pieces = ["password", "PASSWD", "Token", "api_key", "apikey", "secret", "=", ":", ' "', "'", " ", "  ", "é", "AKIA" + "Z7" * 6, "AKIA" + "Z7" * 5, "deadbeef" * 4, "deadbeef" * 3, "abc12345", "x+/_.=-9", "short", "\n"]
    texts = ["".join(draw.choice(pieces) for _ in range(40)) for _ in range(300)]
    letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(letters(w) for w in ("password", "passwd", "secret", "token")) + "|[aA][pP][iI]_?[kK][eE][yY]"
    kinds = {
        "assign": (re.compile(f"({names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), lambda m: len(m[2]) >= 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in credentials.scan_secrets(docs).collect():
        want = {(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in p.finditer(texts[r.id]) if ok(m)}
        assert {(s.kind, s.start, s.end) for s in r.spans if s.kind in kinds} == want


def test_every_shard_matches_the_mixture(spark):
    rows = [(i, "s" * (1 + (i % 10 > 6) + (i % 10 > 8)) if i % 11 else None) for i in range(1000)]
    found = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string"), 8).collect()
    whole, each = collections.Counter(r.source for r in found), collections.Counter((r.source, r.shard) for r in found)
    assert all(abs(each[s, k] - n / 8) <= 2 for s, n in whole.items() for k in range(8))


def test_targets_and_copies_of_a_mixture(spark):
    draw = random.Random(14)
    rows = [(i, " ".join("w" * draw.randrange(1, 60)), s) for i, s in enumerate(draw.choices(["a", "b", "c", "d", None], [1, 20, 40, 30, 9], k=3000))]
    found = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = collections.Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, target, free = 1.5 * sum(size.values()), {}, set(size)
    while full := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * size[s]}:
        target |= {s: 2 * size[s] for s in full}
        left, free = left - sum(2 * size[s] for s in full), free - full
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = collections.Counter()
    for r in found:
        assert abs(r.target - target[r.row.source]) < 1e-6 * r.target and r.source_size == size[r.row.source]
        rate = target[r.row.source] / size[r.row.source]
        assert int(rate + 1e-9) <= r.copies <= math.ceil(rate - 1e-9)
        taken[r.row.source] += r.size * r.copies
    assert all(abs(taken[s] - t) < 0.1 * t for s, t in target.items())
