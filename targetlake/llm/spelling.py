"""Spelling variants: words one edit apart, each traced to its most frequent form.

All words of a corpus form two tries, one read from the first letter and one from the
last.  Each word walks both at once, level by level: a frontier of states (word, position,
node, edits) is joined with the table of trie edges, and states that end a word after one
edit are neighbours.  Of two words one edit apart, either the first or the second half is
the same.  So a walk starts at the node of its own first half and may only edit after it,
where few branches are left.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetlake.llm.common import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
LEVELS = 24  # levels of the tries below a word's middle; longer words are compared by halves


def lowered(text: Column) -> Column:
    """``text`` with A to Z, and no other letters, in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_counts(docs: DataFrame, text: str = "text", letters: int = 5, least: int = 3) -> DataFrame:
    """``word`` and how often it occurs (``n``): runs of letters of whole texts, A to Z in lower
    case, that have at least ``letters`` letters and occur ``least`` times."""
    words = docs.select(F.explode(F.regexp_extract_all(lowered(F.col(text)), F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.filter(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= least)


def _node(way: Column, path: Column, depth: Column) -> Column:
    return F.xxhash64(way, F.substring(path, F.lit(1), depth))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word as a ``path`` from its first letter (``way`` 0) and from its last (1)."""
    ways = F.posexplode(F.array("word", F.reverse("word"))).alias("way", "path")
    return words.select(ways, "n", F.char_length("word").alias("length"))


def trie_edges(paths: DataFrame) -> DataFrame:
    """``node``, ``letter``, ``child`` and whether a word ends there, from the level on that the
    walks of equally long and shorter words start at."""
    first = F.floor((F.col("length") - 1 + F.col("way")) / 2).cast("int")
    steps = paths.select("*", F.explode(F.sequence(first, F.col("length") - 1)).alias("depth"))
    way, path = F.col("way"), F.col("path")
    return steps.groupBy(
        _node(way, path, F.col("depth")).alias("node"),
        F.substring(path, F.col("depth") + 1, F.lit(1)).alias("letter"),
        _node(way, path, F.col("depth") + 1).alias("child"),
    ).agg(F.max(F.col("depth") + 1 == F.col("length")).alias("ends"))


def _advanced(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """States after one more edge.  An edge with the word's next letter is followed as it is.
    Any other takes the one edit: it replaces the next letter, or it is a letter more.

    Replacements go to later letters only, and no letter is taken away: the neighbour's own
    walk finds what is left out here."""
    letter, following = F.col("letter"), F.substring(F.col("path"), F.col("at") + 1, F.lit(1))
    move = lambda by, edits: F.struct((F.col("at") + by).alias("at"), edits.cast("int").alias("edits"))
    one = F.lit(1)
    moves = (
        F.when(letter == following, F.array(move(1, F.col("edits"))))
        .when((following != "") & (letter > following), F.array(move(1, one), move(0, one)))
        .otherwise(F.array(move(0, one)))
    )
    reached = frontier.join(edges, "node").filter((F.col("edits") == 0) | (letter == following))
    states = reached.select("way", "path", "n", "length", F.col("child").alias("node"), "ends", F.explode(moves).alias("to"))
    states = states.select("way", "path", "n", "length", "node", "to.at", "to.edits", ((F.col("to.edits") == 1) & (F.col("to.at") == F.col("length"))).alias("over"), "ends")
    return states.filter("not over or ends").drop("ends")


def _walked(words: DataFrame) -> DataFrame:
    """Pairs found in the tries: ``word``, ``n``, ``near``, ``near_n``, in one direction each."""
    paths = stored(_both_ways(words), "word-paths")
    edges = stored(trie_edges(paths), "trie-edges")
    half = F.floor((F.col("length") + F.col("way")) / 2).cast("int")
    frontier = paths.select("way", "path", "n", "length", _node(F.col("way"), F.col("path"), half).alias("node"), half.alias("at"), F.lit(0).alias("edits"))
    found = None
    while True:
        states = stored(_advanced(frontier, edges), "trie-frontier")
        over = states.filter("over").select("way", "path", "n", "node")
        found = over if found is None else found.union(over)
        frontier = states.filter("not over").drop("over")
        if frontier.isEmpty():
            break
    ends = paths.select(_node(F.col("way"), F.col("path"), F.col("length")).alias("node"), F.col("way").alias("its_way"), F.col("path").alias("near"), F.col("n").alias("near_n"))
    pairs = found.join(ends, "node").filter("way = its_way")
    forward = lambda path: F.when(F.col("way") == 0, F.col(path)).otherwise(F.reverse(path))
    return pairs.select(forward("path").alias("word"), "n", forward("near").alias("near"), "near_n")


def _halved(words: DataFrame) -> DataFrame:
    """Pairs of very long words that share a half, in one direction each."""
    size = F.char_length("word")

    def halves(length: Column) -> Column:
        middle = F.floor(length / 2).cast("int")
        head, tail = F.substring(F.col("word"), F.lit(1), middle), F.substring(F.col("word"), size - length + middle + 1, length - middle)
        return F.array(F.xxhash64(length, F.lit(0), head), F.xxhash64(length, F.lit(1), tail))

    short = words.select("word", "n", F.explode(halves(size)).alias("half"))
    keys = F.concat(halves(size), halves(size - 1))
    long = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(keys).alias("half"))
    return short.join(long, "half").filter("near <> word").select("word", "n", "near", "near_n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one letter inserted, deleted or
    replaced, in both directions: ``word``, ``n``, ``near``, ``near_n``."""
    longest = 2 * LEVELS
    pairs = _walked(words.filter(F.char_length("word") <= longest))
    long = words.filter(F.char_length("word") >= longest)
    if not long.isEmpty():
        pairs = pairs.union(_halved(long))
    # Nodes are known by a hash; comparing the words themselves makes the result exact.
    pairs = pairs.filter(F.levenshtein("word", "near", 1) == 1)
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def group_variants(docs: DataFrame, text: str = "text", letters: int = 5, least: int = 3, ratio: float = 2.0) -> DataFrame:
    """One row per word of the corpus (see `word_counts`): ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``.

    A word's form is the most frequent word one edit away (of equally frequent ones the
    first by code point), if that occurs ``ratio`` times as often; else NULL.  ``root`` is
    where following the forms ends, the word itself if it has none.  ``ratio`` must exceed 1,
    so that forms never go in circles.

    NULL and empty texts have no words, repeated rows count as often as they occur, and an
    empty table gives no rows.  Only the text column is read.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    words = stored(word_counts(docs, text, letters, least), "words")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "near-words")
    forms = words.join(near, "word", "left").join(_roots(near.filter("form is not null")), "word", "left")
    return forms.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Last form reachable from each word; every pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("top"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return roots
