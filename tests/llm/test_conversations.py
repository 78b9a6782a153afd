"""Repairs of made-up conversations against a search over all repairs."""

import functools
import hashlib
import random

from targetlake.llm import conversations as C

STOPS, BLANKS = ".!?", " \t\n\x0b\x0c\r"


def faults(turns):
    seen, out = set(), []
    for turn in turns:
        core = turn[1].rstrip(BLANKS)
        out.append("blank" if not core else "duplicate" if turn in seen else None if core[-1] in STOPS else "truncated")
        seen.add(turn)
    return out


def best(turns):
    """Cost and audit of the cheapest repair, by trying every edit at every turn."""
    found = faults(turns)

    @functools.cache
    def go(i, role, inserted):
        options = [(0, "")] if i == len(turns) and role in ("", "a") else []
        then = "a" if role == "u" else "u"
        rest = lambda cost, letter, *state: options.append((cost + go(*state)[0], letter + go(*state)[1]))
        if inserted < 3:
            rest(3, "I", i, then, inserted + 1)
        if i < len(turns):
            rest(4, "D", i + 1, role, 0)
            if found[i] in (None, "truncated"):
                extra, initial = 3 * (found[i] is not None), turns[i][0][:1]
                rest(extra + 3, "R", i + 1, then, 0)
                if initial == then:
                    rest(extra, "K", i + 1, then, 0)
                elif role == "" and initial == "s":
                    rest(extra, "K", i + 1, "s", 0)
        return min(options) if options else (10**9, "")

    return go(0, "", 0)


def made_up(draw, n):
    regular = draw.random()
    role = lambda i: ["user", "assistant"][i % 2] if draw.random() < regular else draw.choice(["user", "assistant", "system", "tool", ""])
    return [(role(i), draw.choice([f"w{i}."] * 6 + ["w.", "  ", f"w{i}", "w"])) for i in range(n)]


def test_cheapest_repairs():
    draw = random.Random(11)
    for _ in range(4000):
        turns = made_up(draw, draw.randrange(13))
        conversation = C.Conversation()
        edits = [e for i, t in enumerate(turns) for e in conversation.add(i, *t)[1]] + conversation.finish()
        assert (conversation.cost, "".join(e.edit for e in edits)) == best(turns), turns


def test_long_conversations_are_repaired_piece_by_piece():
    conversation, most = C.Conversation(), 0
    for i in range(30_000):
        conversation.add(i, ["user", "assistant"][i % 2] if i % 50 else "user", f"turn {i}.")
        most = max(most, len(conversation.pending))
    assert most < 10


def test_audits(spark):
    draw = random.Random(12)
    talks = {i: made_up(draw, draw.randrange(1, 12)) for i in range(60)}
    rows = [(i, 2 * k, r or None, t, 0) for i, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "Hi.", 0), (900, None, "user", None, 0), (901, None, "assistant", "x" * 1_000_000 + ".", 0), (901, 7, "user", "b.", 0)]
    talks |= {None: [("user", "Hi.")], 900: [("user", "")], 901: [("assistant", "x" * 1_000_000 + "."), ("user", "b.")]}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int")
    ids = spark.createDataFrame([(i,) for i in [*talks, 999]], "conv_id long")
    found = {r.id: r for r in C.audit_conversations(turns, ids).collect()}
    steps = {}
    for r in sorted(C.repair_turns(turns).collect(), key=lambda r: r.step):
        steps.setdefault(r.id, []).append(r)
    assert found.keys() == {*talks, 999}
    for i, talk in talks.items():
        cost, audit = best(talk)
        r, roles = found[i], [t[0][:1] for t in talk]
        assert (r.cost, r.audit) == (cost, audit) and "".join(s.edit for s in steps[i]) == audit
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults(talk).count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert r.gaps == (0 if i is None or i >= 900 else len(talk) - 1)
        kept = [f"{s.role}:{s.text}" for s in steps[i] if s.edit != "D"]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        result = "".join(s.role[0] for s in steps[i] if s.edit != "D")
        assert result.removeprefix("s") == "ua" * (len(result) // 2)
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert C.audit_conversations(turns.limit(0)).count() == C.repair_turns(turns.limit(0)).count() == 0
