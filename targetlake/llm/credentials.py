"""Secret scans that link the parts of a credential found near each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetlake.llm.common import text_key

# Kinds in the order of their spans: what each looks like, the least length that
# counts, the group that length is taken of, and the part of a credential it is.
STRONG = {
    "assign": (r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 16, 0, "identifier"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 32, 0, "secret"),
}
# Reported only next to their complements.
WEAK = {
    "account": (r"""(?:(?i)user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 3, 1, "identifier"),
    "material": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{40}(?![A-Za-z0-9+/_=-])", 40, 0, "secret"),
    "endpoint": (r"""https?://[^\s"'<>]+""", 12, 0, "endpoint"),
}
COMPLEMENTS = {"account": ["secret"], "material": ["identifier"], "endpoint": ["identifier", "secret"]}
KINDS = [*STRONG, *WEAK]


def _matches(text: Column, kind: str) -> Column:
    """Leftmost, non-overlapping matches as structs: order, text before the match, length,
    length of the value.  The pieces between matches give the positions."""
    pattern, _, group, _ = (STRONG | WEAK)[kind]
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"), F.split(text, pattern, -1).alias("s"))
    found = F.transform(
        pairs,
        lambda p, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("i"),
            F.length(p["s"]).cast("long").alias("gap"),
            F.length(p["m"]).cast("long").alias("length"),
            F.length(F.regexp_extract(p["m"], pattern, group) if group else p["m"]).alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["length"].isNotNull()))


def find_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All candidate spans, strong and weak: ``id``, ``key`` (see `text_key`), ``kind`` (its
    place in `KINDS`), ``start``, ``end`` in code points, end exclusive."""
    t = F.coalesce(F.col(text), F.lit(""))
    found = [F.coalesce(_matches(t, k), F.array().cast("array<struct<kind:int,i:int,gap:bigint,length:bigint,value:int>>")) for k in KINDS]
    hits = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key"), F.explode(F.concat(*found)).alias("m")).select("id", "key", "m.*")
    # Rows that repeat an id and its text are scanned once.
    hits = hits.dropDuplicates(["id", "key", "kind", "i"])
    so_far = Window.partitionBy("id", "key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit((STRONG | WEAK)[k][1]) for k in KINDS]), F.col("kind") + 1)
    return (
        hits.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .filter(F.col("value") >= least)
        .select("id", "key", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def link_parts(spans: DataFrame, scope: int = 200) -> DataFrame:
    """Strong spans, and the weak ones with at most ``scope`` code points between them and
    their complementary parts.  Spans that overlap have nothing between them.

    A text is read once from its start.  A part is near a weak span if, of the parts that
    start at most ``scope`` after its end, one ends at most ``scope`` before its start; the
    furthest end so far tells.  Nothing pairs up all spans of a dense text."""
    parts = F.array(*[F.lit((STRONG | WEAK)[k][3]) for k in KINDS])
    weak = F.col("kind") >= len(STRONG)
    # Each span is met at its start, a weak one once more where its scope ends.
    met = F.when(weak, F.array(F.col("start"), F.col("end") + scope)).otherwise(F.array("start"))
    events = spans.withColumn("part", F.element_at(parts, F.col("kind") + 1)).select("*", F.posexplode(met).alias("asks", "at"))
    so_far = Window.partitionBy("id", "key").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    furthest = lambda p: F.max(F.when((F.col("asks") == 0) & (F.col("part") == p), F.col("end"))).over(so_far)
    near = {p: F.coalesce(furthest(p) >= F.col("start") - scope, F.lit(False)) for p in ("identifier", "secret")}
    linked = events.select("*", *[c.alias(p) for p, c in near.items()])
    complete = F.lit(False)
    for kind, needs in COMPLEMENTS.items():
        together = F.lit(True)
        for part in needs:
            together = together & F.col(part)
        complete = complete | ((F.col("kind") == KINDS.index(kind)) & together)
    return linked.filter(~weak | ((F.col("asks") == 1) & complete)).select("id", "key", "kind", "start", "end")


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of (start, kind, end) in text order.

    NULL and empty texts have an empty array; so has an id without any hit.  Kinds are
    named as in `KINDS`; spans with one start follow that order."""
    linked = link_parts(find_spans(docs, doc_id, text), scope)
    names = F.array(*map(F.lit, KINDS))
    lists = linked.groupBy("id", "key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    rows = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key")).alias("d")
    both = rows.join(lists.alias("l"), F.col("d.id").eqNullSafe(F.col("l.id")) & (F.col("d.key") == F.col("l.key")), "left")
    named = F.transform("found", lambda s: F.struct(s["start"].alias("start"), F.element_at(names, s["kind"] + 1).alias("kind"), s["end"].alias("end")))
    return both.select(F.col("d.id").alias("id"), F.coalesce(named, F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")).alias("spans"))
