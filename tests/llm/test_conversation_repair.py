"""The repair of conversations against a search of all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from sparktally.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, id string, fault int"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def plain(turns):
    """The report of one conversation, trying every string of edits by cost and alphabet."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    faults, seen = [], set()
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None

    def search(i, cost, audit, lines, inserted):
        nonlocal best
        if cost > 3 * len(turns) or best and (cost, audit) > best[:2]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join((r or "?")[:1] or "?" for r, _ in lines)):
            best = min(best or (cost, audit, lines), (cost, audit, lines), key=lambda b: b[:2])
        if inserted < 2:
            for role in ("user", "assistant"):
                search(i, cost + 2, audit + "I", [*lines, (role, "")], inserted + 1)
        if i < len(turns):
            _, role, text = turns[i]
            search(i + 1, cost + 3, audit + "D", lines, 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                search(i + 1, cost + extra, audit + "K", [*lines, (role, text)], 0)
                for other in ("user", "assistant"):
                    search(i + 1, cost + 2 + extra, audit + "R", [*lines, (other, text)], 0)

    search(0, 0, "", [], 0)
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [(r or "?")[:1] or "?" for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), best[0], best[1],
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest())


def test_equals_a_search_of_all_edits(spark):
    rnd = random.Random(5)
    talks = {None: [(None, None, None), (3, "user", "Hi?")], -1: [(None, "user", "a."), (None, "assistant", "b.")], -2: [(1, "system", "be kind.")], -3: [(0, "", "x.")]}
    for c in range(150):
        talks[c] = [(rnd.choice([None, *range(6)]), rnd.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
                     rnd.choice(["yes.", "no!", "why?\n", "cut", " \t", "", None, f"line {rnd.random()}."])) for _ in range(rnd.randrange(1, 5))]
    rows = [(c, *t, "x", 1) for c, turns in talks.items() for t in turns]
    rnd.shuffle(rows)
    edits = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r[0]: tuple(r)[1:] for r in cr.repair_report(edits).collect()}
    assert got == {c: plain(turns) for c, turns in talks.items()}


def test_long_conversations_settle_as_they_go(spark):
    rnd = random.Random(1)
    turns = [(rnd.choice("uasu"), rnd.random() < 0.1, rnd.random() < 0.2) for _ in range(3000)]

    def edits(width):
        search, out, widest = cr.CheapestEdits(width), [], 0
        for t in turns:
            search.add(*t)
            out += search.settled()
            widest = max(widest, search.width)
        return out + search.finished(), widest

    assert edits(16)[0] == edits(20_000)[0] and edits(16)[1] < 600


def test_edits_and_empty_tables(spark):
    rows = [(7, 0, "user", "Hello."), (7, 1, "user", "Are you there?"), (7, 5, "assistant", "Yes")]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert [(r.turn, r.edit, r.role, r.text, r.cost) for r in cr.repair_conversations(df).collect()] == [
        (0, "keep", "user", "Hello.", 0), (None, "insert", "assistant", "", 2), (1, "keep", "user", "Are you there?", 0), (5, "keep", "assistant", "Yes", 1)]
    assert cr.repair_report(cr.repair_conversations(df.limit(0))).count() == 0
