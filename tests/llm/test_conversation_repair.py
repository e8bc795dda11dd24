"""The turns here are made up for the tests, most of them deliberately damaged."""

import hashlib
import itertools
import random
import re

import pytest

from category_affinity.llm.conversation_repair import Repair, repair_report

LEGAL = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit int"


def faults(rows):
    """First fault of each turn, the turns in order."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        role, text = role or "", text or ""
        solid = text.strip(" \t\n\v\f\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(turns):
    """Try every edit of every turn and every insertion."""
    best = 2 * len(turns), "D" * len(turns), []

    def extend(i, cost, audit, lines, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and LEGAL.fullmatch("".join(line[0] or "?" for line in lines)):
            best = min(best, (cost, audit, lines))
        if inserted < 2:
            for role in ("user", "assistant"):
                extend(i, cost + 5, audit + "I", [*lines, f"{role}:"], inserted + 1)
        if i < len(turns):
            role, text, fault = turns[i]
            extend(i + 1, cost + 2, audit + "D", lines, 0)
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                extend(i + 1, cost + more, audit + "K", [*lines, f"{role}:{text}"], 0)
                for other in ("user", "assistant"):
                    extend(i + 1, cost + more + 1, audit + "R", [*lines, f"{other}:{text}"], 0)

    extend(0, 0, "", [], 0)
    return best[0], best[1], hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


def expected(rows):
    turns = faults(rows)
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return (gaps, *counts, illegal, *cheapest(turns))


def test_same_repair_as_trying_every_edit(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "  \n", None, "", "Ends. ", "Is it… ok. "]
    talks = {
        i: [(rng.choice([t, t + 1, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Line {t}.") for t in range(rng.randrange(1, 6))]
        for i in range(150)
    }
    rows = [(i, *turn, "x", 1) for i, turns in talks.items() for turn in turns]
    found = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {i: expected(turns) for i, turns in talks.items()}


def test_final_edits_are_forgotten_and_change_nothing():
    rng = random.Random(8)
    turns = [(rng.choice(["user", "assistant", "assistant"]), f"{i}.", rng.choice([None, None, "truncated", "blank"])) for i in range(20_000)]
    stream, held, edits = Repair(), 0, []
    for turn in turns:
        edits += stream.read(*turn)
        held = max(held, len(stream.turns))
    edits += stream.finish()
    assert held < 600 and sum(e[0] != "I" for e in edits) == len(turns)
    assert LEGAL.fullmatch("".join(e[1][0] for e in edits if e[0] != "D"))
    whole = Repair()
    whole._settle = lambda: iter(())
    for turn in turns[:3000]:
        list(whole.read(*turn))
    whole._insert_missing()
    short = Repair()
    cut = [e for turn in turns[:3000] for e in short.read(*turn)] + list(short.finish())
    best = min(whole.tops[t] for t in ("start", "exchanges") if t in whole.tops)
    assert (sum(e[3] for e in cut), "".join(e[0] for e in cut)) == best[:2]


@pytest.mark.parametrize("turns", [[], [(5, 0, "user", "Hi.", None, 1)]])
def test_conversations_without_turns(spark, turns):
    named = spark.createDataFrame([(9,), (9,)], "conv_id long")
    rows = repair_report(spark.createDataFrame(turns, SCHEMA), named).collect()
    assert [tuple(r) for r in rows] == [(9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
