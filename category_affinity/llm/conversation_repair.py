"""Repair of conversations whose turns are missing, doubled, cut off or out of order.

A conversation should read: perhaps a system turn, then exchanges of a user turn
and an assistant turn.  A generalised LR parser reads the damaged turns and, at
every turn, tries all edits: keep it, give it another role, delete it, or insert
a missing turn before it.  Each edit has a cost.  The parser's stacks share
their lower parts, and stacks with equal tops are merged into the cheapest one,
since whatever follows one of them may follow the others.  So the work is
proportional to the number of turns, not to the number of possible repairs.

A conversation is read as a stream.  Edits that all remaining stacks agree on are
final: they are written and forgotten.  This keeps memory bounded even for one
conversation that holds a third of all turns.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from category_affinity.llm.storage import written

# The state on top of the stack after a role or a finished rule of this grammar:
#   conversation: opening exchanges, or nothing     opening: system, or nothing
#   exchanges: exchange, or exchanges exchange      exchange: user assistant
# Roles are told by their first letter.
NEXT_STATE = {
    ("start", "s"): "system",
    ("start", "opening"): "opened",
    ("opened", "u"): "user",
    ("opened", "exchange"): "first exchange",
    ("opened", "exchanges"): "exchanges",
    ("user", "a"): "assistant",
    ("exchanges", "u"): "user",
    ("exchanges", "exchange"): "next exchange",
}
# States in which a rule is finished: how many entries it takes off the stack, and what it is called.
FINISHED = {
    "system": (1, "opening"),
    "assistant": (2, "exchange"),
    "first exchange": (1, "exchanges"),
    "next exchange": (2, "exchanges"),
}
COMPLETE = ("start", "exchanges")
EMPTY_STACK = ("start", None)

ROLES = {"u": "user", "a": "assistant"}

# Turns read between two looks for edits that are final.
SETTLE_EVERY = 256


@dataclass(frozen=True)
class EditCosts:
    """What each edit costs; ``truncated`` is added for a turn that is cut off and not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


COSTS = EditCosts()


@lru_cache(maxsize=1024)
def push(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, finished rules applied; None where the role is out of order."""
    if stack[0] == "start" and role != "s":
        stack = ("opened", stack)
    state = NEXT_STATE.get((stack[0], role))
    while state in FINISHED:
        length, symbol = FINISHED[state]
        for _ in range(length - 1):
            stack = stack[1]
        state = NEXT_STATE[stack[0], symbol]
    return state and (state, stack)


class Repair:
    """Cheapest edits of one conversation; among equally cheap ones those whose initials sort first."""

    def __init__(self, costs: EditCosts = COSTS):
        self.costs = costs
        self.tops = {"start": (0, "", EMPTY_STACK)}
        self.turns: deque = deque()
        self.last = ""

    @staticmethod
    def _offer(tops: dict, cost: int, edits: str, stack: tuple | None) -> bool:
        """Merge a stack into ``tops``; true if it is the best with its top so far."""
        if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, edits)):
            return False
        tops[stack[0]] = (cost, edits, stack)
        return True

    def _insert_missing(self) -> None:
        waiting = list(self.tops.values())
        while waiting:
            cost, edits, stack = waiting.pop()
            for role in ROLES:
                longer = push(stack, role)
                if self._offer(self.tops, cost + self.costs.insert, edits + "I", longer):
                    waiting.append(self.tops[longer[0]])

    def read(self, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn; return edits that have become final."""
        self._insert_missing()
        self.turns.append((role, text, fault))
        extra = self.costs.truncated if fault == "truncated" else 0
        tops: dict = {}
        for cost, edits, stack in self.tops.values():
            self._offer(tops, cost + self.costs.delete, edits + "D", stack)
            if fault in (None, "truncated"):
                self._offer(tops, cost + extra, edits + "K", push(stack, role[:1]))
                for other in ROLES:
                    self._offer(tops, cost + extra + self.costs.rerole, edits + "R", push(stack, other))
        # All that may follow an unopened conversation may follow an exchange too, once a system turn is deleted.
        limit = tops["exchanges"][0] + self.costs.delete if "exchanges" in tops else None
        self.tops = {t: v for t, v in tops.items() if limit is None or t in ("user", "exchanges") or v[0] <= limit}
        return self._settle() if len(self.turns) >= SETTLE_EVERY else iter(())

    def _settle(self) -> Iterator[tuple]:
        final = commonprefix([edits for _, edits, _ in self.tops.values()])
        self.tops = {top: (cost, edits[len(final) :], stack) for top, (cost, edits, stack) in self.tops.items()}
        for edit in final:
            role, text, fault = ("", "", None) if edit == "I" else self.turns.popleft()
            if edit in "IR":
                role = ROLES["a" if self.last == "u" else "u"]
            price = {"K": 0, "R": self.costs.rerole, "D": self.costs.delete, "I": self.costs.insert}[edit]
            if edit != "D":
                self.last = role[:1]
                price += self.costs.truncated if fault == "truncated" else 0
            yield edit, role, text, price

    def finish(self) -> Iterator[tuple]:
        """Edits of the turns that are left."""
        self._insert_missing()
        best = min(self.tops[top] for top in COMPLETE if top in self.tops)
        self.tops = {best[2][0]: best}
        return self._settle()


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's rows, read from a stream in which they follow one another."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        columns = [pa.array(column, kind) for column, kind in zip(zip(*some), schema.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _streamed(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], **columns: str) -> DataFrame:
    """Rows that ``function`` makes of each conversation's rows, with ``conv_id`` and ``columns`` (name and type)."""
    key = df.select("conv_id").limit(0).toArrow().schema.field(0)
    arrow = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([key, *((name, arrow[kind]) for name, kind in columns.items())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ((conv_id, *row) for conv_id, rows in _by_conversation(batches) for row in function(rows))
        return _batched(made, schema)

    kinds = {"conv_id": df.schema["conv_id"].dataType.simpleString(), **columns}
    return df.mapInArrow(convert, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault, in_order`` of every turn, one conversation after another.

    Turns are ordered by turn (null first), then role, then text.  The first
    fault that holds counts: ``blank`` (white space only), ``duplicate`` (role
    and text were seen earlier), ``truncated`` (the last letter or sign ends no
    sentence).  ``in_order`` is false where a role may not follow the one before.
    Null roles and texts count as empty.
    """
    order = ["turn", "role", "text"]
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy(*order)), initial)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        rows.repartition("conv_id")
        .withColumn("fault", fault)
        .withColumn("in_order", F.coalesce(pair.isin("su", "ua", "au"), F.lit(True)))
        .sortWithinPartitions("conv_id", *order)
    )


def repair_conversations(faults: DataFrame, costs: EditCosts = COSTS) -> DataFrame:
    """The edits that repair each conversation of ``find_faults``: ``conv_id, edit, role, text, cost``.

    ``edit`` is K (kept), R (given the role shown), D (deleted; blank and
    repeated turns always are) or I (inserted, with empty text).  The edits of a
    conversation follow one another in its order, in one partition.
    """

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversation = Repair(costs)
        for _, role, text, fault in rows:
            yield from conversation.read(role, text, fault)
        yield from conversation.finish()

    turns = faults.select("conv_id", "role", "text", "fault")
    return _streamed(turns, repair, edit="string", role="string", text="string", cost="long")


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Total cost, the edits' initials, and the hash of the repaired ``role:text`` lines."""
    total, initials, said = 0, [], hashlib.sha256()
    between = ""
    for _, edit, role, text, cost in rows:
        total += cost
        initials.append(edit)
        if edit != "D":
            said.update(f"{between}{role}:{text}".encode())
            between = "\n"
    yield total, "".join(initials), said.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, costs: EditCosts = COSTS) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.  ``gaps`` counts the turn numbers missing between the
    smallest and the greatest, ``illegal`` the neighbours whose roles may not
    follow one another.  ``conversations`` may name (in ``conv_id``) more
    conversations to report: those without turns have no faults and nothing to
    repair.  Tables may be empty, and a null id is a conversation of its own.
    """
    faults = written(find_faults(turns), "turn_faults")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    found = faults.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(count.alias(name) for name, count in counts.items()),
        F.count_if(~F.col("in_order")).alias("illegal"),
    )
    ordered = faults.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    repaired = _streamed(repair_conversations(ordered, costs), _digest, cost="long", audit="string", repaired_sha256="string")
    known = turns if conversations is None else conversations
    report = known.select("conv_id").distinct()
    for part in (found, repaired):
        part = part.withColumnRenamed("conv_id", "_conv")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return report.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
