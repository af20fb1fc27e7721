"""Repairing the structure of conversations: at most one system turn first, then user and assistant in turns.

The repair is a lightest derivation. An item says that so many turns are dealt with and which role came
last; an edit of the next turn, or an inserted one, deduces another item at its cost. Items leave an agenda in order
of cost, turns dealt with and edits, and no deduction can put its result before its own item. So the
first item that covers all turns and ends the pattern is the best repair.

Conversations lie sorted over all partitions, also one that is too large for a single task. What a partition holds of such
a conversation becomes blocks: the best edits between every two states, which are then joined in order.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hydrolake.llm.subwords import slices
from hydrolake.session import stage

# State after a role, by the state before and the role's initial. State 0 is the start.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, COMPLETE = range(4), (0, 3)
REROLE, DELETE, INSERT, UNMENDED = 3, 4, 3, 3
WHITE = " \t\n\v\f\r"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None  # blank, duplicate or truncated


def expected(state: int) -> str:
    """The role that an edit can put after this state."""
    return "assistant" if state == 2 else "user"


def repairs(turns: list[Turn], start: int) -> Iterator[tuple[int, int, str]]:
    """End state, cost and edits of the best repair to each reachable state, the cheapest first.

    Edits are initials in order: Keep, Rerole, Delete, Insert. The ASCII-least of equally cheap ones counts.
    """
    agenda, final = [(0, 0, "", start)], set()
    while agenda:
        cost, done, edits, state = heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        role = expected(state)[0]
        heappush(agenda, (cost + INSERT, done, edits + "I", NEXT[state, role]))
        if done == len(turns):
            yield state, cost, edits
            continue
        turn = turns[done]
        heappush(agenda, (cost + DELETE, done + 1, edits + "D", state))
        if turn.fault not in ("blank", "duplicate"):
            kept = cost + UNMENDED * (turn.fault == "truncated")
            if (state, turn.role[:1]) in NEXT:
                heappush(agenda, (kept, done + 1, edits + "K", NEXT[state, turn.role[:1]]))
            heappush(agenda, (kept + REROLE, done + 1, edits + "R", NEXT[state, role]))


def repaired(turns: list[Turn], state: int, edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave or insert after this state."""
    rest = iter(turns)
    for edit in edits:
        role, text = (expected(state), "") if edit == "I" else next(rest)[1:3]
        if edit == "R":
            role = expected(state)
        if edit != "D":
            yield role, text
            state = NEXT[state, role[:1]]


class Conversation:
    """Faults and best repairs of one conversation, read block by block."""

    def __init__(self):
        self.faults, self.gaps, self.last, self.first_turn, self.turns = Counter(), 0, None, None, 0
        self.paths = {0: (0, "", hashlib.sha256())}

    def count(self, turns: list[Turn]) -> None:
        for turn in turns:
            before, self.last = self.last, turn
            self.faults[turn.fault] += 1
            self.faults["illegal"] += before is not None and before.role[:1] + turn.role[:1] not in ("su", "ua", "au")
            if turn.turn is not None:
                self.first_turn = turn.turn if self.first_turn is None else self.first_turn
                self.turns += before is None or before.turn != turn.turn

    def read(self, turns: list[Turn], last: bool, find=repairs) -> None:
        """Extend the best repairs by a block of turns. Those of the `last` block must complete the pattern."""
        self.count(turns)
        best = {}
        for start, (cost, edits, _) in self.paths.items():
            for end, more, own in find(turns, start):
                if not last or end in COMPLETE:
                    goal, path = (0 if last else end), (cost + more, edits + own, start, own)
                    best[goal] = min(best.get(goal, path), path)
                    if last:
                        break
        paths = {}
        for goal, (cost, edits, start, own) in best.items():
            digest = self.paths[start][2].copy()
            for n, (role, text) in enumerate(repaired(turns, start, own)):
                digest.update(("\n" * bool(n or start) + f"{role}:{text}").encode())
            paths[goal] = cost, edits, digest
        self.paths = paths

    def result(self) -> dict:
        """The columns of `RESULT`, once the last block was read."""
        cost, edits, digest = self.paths[0]
        gaps = self.last.turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **{k: self.faults[k] for k in ("blank", "duplicate", "truncated", "illegal")},
                "cost": cost, "audit": edits, "repaired_sha256": digest.hexdigest()}


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
BLOCK = ("place long, turns array<struct<turn: long, role: string, text: string, fault: string>>, "
         "spans array<struct<start: int, end: int, cost: long, edits: string>>")


def stored(row: dict, last: bool = False) -> tuple[list[Turn], bool, Callable]:
    """What `Conversation.read` takes, from a stored block."""
    spans = [(s["start"], (s["end"], s["cost"], s["edits"])) for s in row["spans"]]
    return [Turn(**turn) for turn in row["turns"]], last, lambda _, start: [span for begin, span in spans if begin == start]


def fault_of(role: str, text: str, copy: bool) -> str | None:
    text = text.rstrip(WHITE)
    return "blank" if not text else "duplicate" if copy else None if text[-1] in ".!?" else "truncated"


def read_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Turn]]:
    """Conversation and turn of every row, with its fault."""
    before = None
    for batch in slices(batches):
        for key, turn, role, text, seen in zip(*(column.to_pylist() for column in batch.columns)):
            now = key, turn, role, text
            yield key, Turn(turn, role, text, fault_of(role, text, seen or now == before))
            before = now


def blocks_of(rows: Iterator[tuple[object, Turn]], size: int) -> Iterator[tuple[object, list[Turn]]]:
    """Blocks of at most `size` turns of one conversation."""
    for key, own in groupby(rows, key=lambda row: row[0]):
        block = []
        for _, turn in own:
            if len(block) == size:
                yield key, block
                block = []
            block.append(turn)
        yield key, block


def repair_conversations(turns: DataFrame, block_turns: int = 500) -> DataFrame:
    """Faults and cheapest repair of each conversation of `turns` (conv_id, turn, role, text), one row each.

    Turns are taken by number (nulls first), then role and text. A turn's first fault counts: `blank` without any
    text, `duplicate` if role and text came before, `truncated` without `.`, `!` or `?` at its end. `illegal`
    counts neighbours whose roles can't follow each other, `gaps` the turn numbers missing in between. Blank and
    duplicate turns are deleted; `audit` holds the edits' initials in order (see `repairs`), and `repaired_sha256` is
    the checksum of the repaired `role:text` lines. A null role or text counts as one space, a null conv_id as
    a conversation; other columns are left out, and no turns give no rows.
    """
    spark, key = turns.sparkSession, turns.schema["conv_id"]
    turns = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role")]
    # Equal turns under one number are neighbours; only those that come back later need a look-up.
    number = F.coalesce("turn", F.lit(-1 << 63))
    back = (turns.groupBy(F.col("conv_id").alias("own"), F.col("role").alias("said"), F.sha2("text", 256).alias("digest"))
                 .agg(F.min(number).alias("first"), F.max(number).alias("last")).where("first < last").drop("last"))
    same = (F.col("conv_id").eqNullSafe(F.col("own")) & (F.col("role") == F.col("said"))
            & (F.sha2("text", 256) == F.col("digest")) & (number > F.col("first")))
    marked = turns.join(back, same, "left").select(*turns.columns, F.col("first").isNotNull().alias("seen"))

    def repair_or_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results of the conversations within the partition, and blocks of those that others may continue."""
        place, out, size = TaskContext.get().partitionId() << 32, [], 0
        held = None  # the block before, whether it began its conversation, and that conversation wasn't the first
        first = True
        for conv, block in blocks_of(read_turns(batches), block_turns):
            if held and held[0] == conv:
                out.append(cut(*held[:2], place := place + 1))
                held = conv, block, False
            else:
                if held:
                    out.append(whole(*held[:2]) if held[2] else cut(*held[:2], place := place + 1))
                held = conv, block, not first
            first = False
            size += sum(len(turn.text) for turn in block)
            if len(out) >= 2000 or size > 8 << 20:
                yield as_batch(out)
                out, size = [], 0
        if held:
            out.append(cut(*held[:2], place + 1))
        if out:
            yield as_batch(out)

    def whole(conv, block: list[Turn]) -> dict:
        found = Conversation()
        found.read(block, last=True)
        return {"conv_id": conv, **found.result()}

    def cut(conv, block: list[Turn], place: int) -> dict:
        spans = [dict(start=start, end=end, cost=cost, edits=edits) for start in STATES
                 for end, cost, edits in repairs(block, start)]
        return {"conv_id": conv, "place": place, "turns": [turn._asdict() for turn in block], "spans": spans}

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results of conversations whose blocks lie in order."""
        rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        for conv, blocks in groupby(rows, key=lambda row: row["conv_id"]):
            found, held = Conversation(), None
            for row in blocks:
                if held:
                    found.read(*stored(held))
                held = row
            found.read(*stored(held, last=True))
            yield as_batch([{"conv_id": conv, **found.result()}], joined)

    empty = spark.createDataFrame([], f"{RESULT}, {BLOCK}").schema
    layout = turns.limit(0).select("conv_id").schema
    for field in empty:
        layout = layout.add(field)
    arrow = to_arrow_schema(layout)
    joined = pa.schema(list(arrow)[:9])

    def as_batch(rows: list[dict], schema: pa.Schema = arrow) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema)

    parted = (marked.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
                    .mapInArrow(repair_or_cut, layout))
    parts = stage(parted, "conversation-parts")
    columns = [key.name, *layout.fieldNames()[1:9]]
    pending = parts.where("place is not null").select("conv_id", "place", "turns", "spans")
    rest = (pending.repartition("conv_id").sortWithinPartitions("conv_id", "place")
                   .mapInArrow(join_blocks, layout[:9]))
    return parts.where("place is null").select(*columns).unionByName(rest)
