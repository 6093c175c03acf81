"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from fragline.llm import conversations
from fragline.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, fault string, position string"


def plain_report(turns):
    """``(blank, duplicate, truncated, illegal, cost, audit, checksum)`` by searching the cheapest edits."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        faults.append("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                      else "" if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, left = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [("I", 5, at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append(("D", 2, at + 1, None, ""))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] == "truncated")
                steps += [("K", more, at + 1, role, text), *(("R", 1 + more, at + 1, r, text) for r in ("user", "assistant"))]
        for edit, more, then, role, text in steps:
            new = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, audit + edit, then, new, left if role is None else (*left, f"{role}:{text}")))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


def made_up_conversations():
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "It was cut", "", " \n", None, "Fine. \t", "A longer answer.", "Another one.", "x\x1c"]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", "User"]
    for conv_id in range(400):
        turns = [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 9))]
        if conv_id % 3 == 0:
            turns += [(rng.choice([None, 2, 20]), *rng.choice(turns)[1:]), rng.choice(turns)]
        yield conv_id, turns


@pytest.fixture()
def small_chunks(monkeypatch):
    """Lets the way into each turn be read back in many parts."""
    monkeypatch.setattr(conversations, "CHUNK", 3)


def frame(spark, rows):
    return spark.createDataFrame([(c, *turn, "x", "y") for c, turns in rows for turn in turns], SCHEMA)


def test_repairs_are_the_cheapest(spark):
    rows = dict(made_up_conversations())
    got = {r["conv_id"]: r for r in repair_report(frame(spark, rows.items())).collect()}
    assert len(got) == len(rows)
    for conv_id, turns in rows.items():
        assert tuple(got[conv_id])[2:] == plain_report(turns), turns
        known = [t for t, *_ in turns if t is not None]
        assert got[conv_id]["gaps"] == max(known) - min(known) + 1 - len(set(known))


def test_repair_reads_ways_in_parts(small_chunks):
    for _, turns in made_up_conversations():
        turns = sorted({t[0]: t for t in turns if t[0] is not None and t[2]}.values())
        faults = [(t, r or "", x, "" if x.strip()[-1:] in list(".!?") else "blank" if not x.strip(" \n") else "truncated")
                  for t, r, x in turns]
        repair = conversations.Repair(iter(faults))
        steps = [step for step, *_ in repair.edited()]
        assert len([s for s in steps if s != "I"]) == len(turns)
        costs = dict(zip("KRDI", (0, 1, 2, 5)))
        cut = [f for (*_, f), s in zip(faults, [s for s in steps if s != "I"]) if f == "truncated" and s != "D"]
        assert repair.cost == sum(map(costs.get, steps)) + 5 * len(cut)


def test_repaired_turns_alternate(spark):
    rows = [(5, [(0, "system", "Be kind."), (1, "assistant", "Hello."), (2, "user", "Hi."), (2, "user", "Hi.")]),
            (None, [(None, "assistant", "Alone.")])]
    got = repaired_turns(frame(spark, rows)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in got] == [
        (None, 1, "D", "assistant", "Alone."), (5, 1, "K", "system", "Be kind."), (5, 2, "R", "user", "Hello."),
        (5, 3, "R", "assistant", "Hi."), (5, 4, "D", "user", "Hi.")]


def test_giant_conversation_and_no_conversation(spark, monkeypatch):
    turns = [(n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(200_000)]
    rows = spark.range(len(turns)).selectExpr(
        "7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    report = repair_report(rows).first()
    assert (report["cost"], report["audit"]) == (0, "K" * len(turns))
    assert report["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{x}" for _, r, x in turns).encode()).hexdigest()
    assert repair_report(rows.limit(0)).collect() == repaired_turns(rows.limit(0)).collect() == []
