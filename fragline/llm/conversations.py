"""Conversation structure repair: the cheapest edits that make turns alternate again.

Chat models are trained on an optional system turn and then pairs of a user and an assistant
turn.  Conversations are dealt over the cluster and sorted by turn, and each then streams
through a small dynamic programme over four states: nothing yet, or the role of the last
turn.  Only the cheapest way into each state lives in memory.  How every turn was reached
is two bytes a turn, kept with the turns beside the stream and on disk once a conversation
is large.  The conversation is then read once more, with its edits known.
"""

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Costs of edits, and of a truncated turn that is not deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The role that follows each state, by its initial; a system turn comes first or not at all.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
ENDS = ("", "a")
#: Ways that cost this much more than the cheapest are forgotten.  Two insertions and a deletion
#: turn the cheapest into one that can go on as they would.
BEHIND = 2 * INSERT + DELETE
#: Bytes that a conversation keeps in memory, turns read back at once, and rows handed on at once.
IN_MEMORY, CHUNK, ROWS = 1 << 24, 1 << 16, 4096
EDITS = "conv_id string, position long, edit string, role string, text string"
REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")

#: The cheapest way into each state so far: ``(state, cost)``, with the costs less their least,
#: in the alphabetical order of the ways' edits.
Front = tuple[tuple[str, int], ...]


def inserted(state: str) -> Iterator[tuple[str, str, int]]:
    """``(state, edits, cost)`` after no insertion, one or two; more would go round in a circle."""
    for n in range(3):
        yield state, "I" * n, n * INSERT
        state = NEXT[state]


def edits(state: str, role: str, fault: str) -> Iterator[tuple[str, str, int]]:
    """``(state, edits, cost)`` after a turn with a role's initial ``role`` and its ``fault``."""
    extra = TRUNCATED if fault == "truncated" else 0
    for before, steps, cost in inserted(state):
        yield before, steps + "D", cost + DELETE
        if fault in ("blank", "duplicate"):
            continue
        if role == NEXT[before] or role == "s" and before == "":
            yield role, steps + "K", cost + KEEP + extra
        yield NEXT[before], steps + "R", cost + REROLE + extra


@lru_cache(maxsize=None)
def advance(front: Front, role: str, fault: str) -> tuple[Front, int, dict[str, tuple[str, str]]]:
    """The front after one more turn, by how much its least cost grew, and the way into each state.

    No way is the beginning of another, since each ends in an edit of the same turn.  So the
    place of the way before decides the order, and then the edits of this turn.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for place, (before, cost) in enumerate(front):
        for after, steps, more in edits(before, role, fault):
            best[after] = min(best.get(after, (cost + more, place, steps)), (cost + more, place, steps))
    least = min(best.values())[0]
    order = sorted((state for state in best if best[state][0] <= least + BEHIND), key=lambda state: best[state][1:])
    return (tuple((state, best[state][0] - least) for state in order), least,
            {state: (front[place][0], steps) for state, (_, place, steps) in best.items()})


def finish(front: Front) -> tuple[int, int, str]:
    """``(cost, place, edits)``: how much more it costs to end, after which way, and with which edits."""
    return min((cost + more, place, steps) for place, (state, cost) in enumerate(front)
               for after, steps, more in inserted(state) if after in ENDS)


class Repair:
    """The repair of one conversation, whose turns are ``(turn, role, text, fault)`` in order."""

    def __init__(self, turns: Iterator[tuple]):
        self.turns = turns
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.cost = self.gaps = self.illegal = 0

    def edited(self) -> Iterator[tuple[str, str, str]]:
        """``(edit, role, text)`` of every edit; the figures are complete once the first is out."""
        with tempfile.SpooledTemporaryFile(IN_MEMORY) as ways, tempfile.SpooledTemporaryFile(IN_MEMORY) as kept:
            state, last, numbered = self._forward(ways, kept)
            steps = self._backward(ways, state, numbered)
            ways.seek(0)
            kept.seek(0)
            state = ""
            while chunk := array("H", ways.read(2 * CHUNK)):
                for step in chunk:
                    role, text = pickle.load(kept)
                    for edit in steps[step]:
                        if edit in "IR":
                            state = NEXT[state]
                            yield edit, ROLES[state], "" if edit == "I" else text
                        else:
                            state = role[:1] if edit == "K" else state
                            yield edit, role, text
            for edit in last:
                state = NEXT[state]
                yield edit, ROLES[state], ""

    def _forward(self, ways, kept) -> tuple[str, str, list[dict]]:
        """Reads the turns; returns the last state, the edits after it, and the ways by number."""
        front, numbers, lowest, highest, distinct, before = (("", 0),), {}, None, None, 0, None
        for turn, role, text, fault in self.turns:
            if turn is not None and turn != highest:
                lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
            if fault:
                self.faults[fault] += 1
            initial = role[:1]
            self.illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            key = front, initial if initial in NEXT else "?", fault
            front, more, _ = advance(*key)
            self.cost += more
            ways.write(array("H", [numbers.setdefault(key, len(numbers))]).tobytes())
            pickle.dump((role, text), kept)
        if distinct:
            self.gaps = highest - lowest + 1 - distinct
        more, place, last = finish(front)
        self.cost += more
        return front[place][0], last, [advance(*key)[2] for key in numbers]

    @staticmethod
    def _backward(ways, state: str, numbered: list[dict]) -> list[str]:
        """Puts the edits of each turn in the place of its ways, by their number in the returned list."""
        steps: dict[str, int] = {}
        for start in range((ways.tell() - 1) // (2 * CHUNK) * 2 * CHUNK, -1, -2 * CHUNK):
            ways.seek(start)
            chunk = array("H", ways.read(2 * CHUNK))
            for i in range(len(chunk) - 1, -1, -1):
                state, step = numbered[chunk[i]][state]
                chunk[i] = steps.setdefault(step, len(steps))
            ways.seek(start)
            ways.write(chunk.tobytes())
        return list(steps)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in one partition and in order, each with its first fault.

    Equal turn numbers are ordered by role and text, and turns without a number come first.
    """
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][ \t-\r]*+\z"), "truncated").otherwise(""))
    # Texts of one conversation need no shuffle of their own to be compared.
    turns = turns.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    # As text, since pandas turns whole numbers beside nulls into floating ones.
    return turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")


def repairs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Repair]]:
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        yield conv_id, Repair((None if turn is None else int(turn), *others) for _, turn, *others in turns)


def frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """``rows`` in frames of limited length."""
    columns, some = [c.split()[0] for c in schema.split(", ")], []
    for row in rows:
        some.append(row)
        if len(some) == ROWS:
            yield pd.DataFrame(some, columns=columns)
            some = []
    yield pd.DataFrame(some, columns=columns)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, position, edit, role, text)``: all edits of every conversation, in order.

    ``edit`` is K for a turn that is kept, R for one with a new role, I for an empty one that
    is inserted, and D for one that is deleted and here for the record only.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return frames(((conv_id, n, *edit) for conv_id, repair in repairs(batches) for n, edit in enumerate(repair.edited(), 1)), EDITS)

    return _as_before(ordered_turns(conversations).mapInPandas(run, EDITS), conversations)


def repair_report(conversations: DataFrame) -> DataFrame:
    """What each conversation's repair found and did, one row per ``conv_id``.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns
    by their first fault, and ``illegal`` neighbours whose roles may not follow each other.
    ``cost`` is that of all edits, ``audit`` their letters as in ``repaired_turns``, and
    ``repaired_sha256`` a checksum of what is left, written ``role:text`` line by line.  Among
    equally cheap repairs the first by ``audit`` counts.  Null roles and texts are empty, and
    turns with a null ``conv_id`` are one conversation.
    """
    def report(conv_id: str, repair: Repair) -> tuple:
        audit, left, mark = [], hashlib.sha256(), ""
        for edit, role, text in repair.edited():
            audit.append(edit)
            if edit != "D":
                left.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
        return (conv_id, repair.gaps, *repair.faults.values(), repair.illegal, repair.cost, "".join(audit), left.hexdigest())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return frames((report(*each) for each in repairs(batches)), REPORT)

    return _as_before(ordered_turns(conversations).mapInPandas(run, REPORT), conversations)


def _as_before(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    return rows.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))
