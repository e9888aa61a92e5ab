"""Repairing the order of turns in damaged conversations with the fewest edits.

A sound conversation is a system turn, if any, and then user and assistant in turn, the
assistant last. Four states say where in that pattern a conversation stands. Turns
are kept, given to the other speaker, deleted or inserted, each at a cost, and the cheapest
edits are found by divide and conquer: costs from the start and costs from the end
meet in the middle, the best crossing splits the conversation in two, and both parts are
solved alike. So only two vectors of four costs are held at a time, not one per turn.

Conversations of any length are cut into blocks. A block of thousands of turns is to
its conversation what a single turn is to the block, a list of moves between
states with their costs, and the same search finds the states between blocks first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.llm.sharding import number_within

#: Turns of a conversation that one task repairs at a time.
BLOCK_TURNS = 4096
WHITE_SPACE = " \t\n\x0b\f\r"
INSERT, REROLE, DELETE, UNFINISHED = 2, 2, 3, 1

#: Where a conversation stands: at its start, after a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What ending in each state costs, and the edits for it.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: A move leads from a state to another at a cost; its edits, or their rank, tell equal costs apart.
Move = tuple[int, int, int, str | int]
#: Costs to reach states, each with the rank of its edits among those to the other states.
Front = dict[int, tuple[int, int]]


def answer_to(state: int) -> int:
    """The speaker, user or assistant, whose turn it is."""
    return ASSISTANT if state == USER else USER


def may_follow(state: int, speaker: int) -> bool:
    return speaker == answer_to(state) or (state, speaker) == (START, SYSTEM)


def turn_moves(speaker: int, fault: int) -> list[Move]:
    """All ways to deal with one turn: ``fault`` is 0, 1 if unfinished or 2 if it has to go.

    At most one turn is inserted before it. Two would lead back to where they began.
    """
    moves: list[Move] = []
    for state in range(4):
        moves.append((state, state, DELETE, "D"))
        for before, spent, edits in ((state, 0, ""), (answer_to(state), INSERT, "I")):
            if fault < 2:
                if speaker and may_follow(before, speaker):
                    moves.append((state, speaker, spent + fault * UNFINISHED, edits + "K"))
                moves.append((state, answer_to(before), spent + REROLE + fault * UNFINISHED, edits + "R"))
    return moves


#: By three times the speaker, 0 for any other role, plus the fault.
TURN_MOVES = [turn_moves(speaker, fault) for speaker in range(4) for fault in range(3)]


def advance(front: Front, moves: Sequence[Move]) -> Front:
    best: dict[int, tuple] = {}
    for begin, end, cost, edits in moves:
        if begin in front:
            reached = (front[begin][0] + cost, front[begin][1], edits)
            if end not in best or reached < best[end]:
                best[end] = reached
    ranked = sorted(best, key=lambda state: best[state][1:])
    return {state: (best[state][0], rank) for rank, state in enumerate(ranked)}


def retreat(costs: dict[int, int], moves: Sequence[Move]) -> dict[int, int]:
    before: dict[int, int] = {}
    for begin, end, cost, _ in moves:
        if end in costs:
            before[begin] = min(before.get(begin, cost + costs[end]), cost + costs[end])
    return before


def crossing(front: Front, costs: dict[int, int]) -> int:
    """The state that the cheapest edits pass, of equal ones those first in the alphabet."""
    return min((front[s][0] + costs[s], front[s][1], s) for s in front if s in costs)[2]


def path(steps: Sequence[Sequence[Move]], start: int, goal: int) -> Iterator[tuple[str | int, int]]:
    """The edits of each step and the state after it, from ``start`` to ``goal``."""
    if len(steps) == 1:
        yield min((cost, edits) for begin, end, cost, edits in steps[0] if (begin, end) == (start, goal))[1], goal
        return
    half = len(steps) // 2
    front, costs = {start: (0, 0)}, {goal: 0}
    for moves in steps[:half]:
        front = advance(front, moves)
    for moves in reversed(steps[half:]):
        costs = retreat(costs, moves)
    middle = crossing(front, costs)
    yield from path(steps[:half], start, middle)
    yield from path(steps[half:], middle, goal)


def last_state(steps: Sequence[Sequence[Move]]) -> int:
    """The state after the last step of the cheapest edits that end a conversation well."""
    front: Front = {START: (0, 0)}
    for moves in steps:
        front = advance(front, moves)
    return crossing(front, {state: cost for state, (cost, _) in ENDINGS.items()})


def block_moves(steps: Sequence[Sequence[Move]]) -> list[Move]:
    """A whole block as moves between the state before and the one after it."""
    moves: list[Move] = []
    for begin in range(4):
        front: Front = {begin: (0, 0)}
        for step in steps:
            front = advance(front, step)
        moves += [(begin, end, cost, rank) for end, (cost, rank) in front.items()]
    return moves


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation, their ``fault`` and a ``code`` for their moves."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("more")
    )
    rows = number_within(rows, "conv_id", ["turn", "role", "hash"], "place")
    same = ["conv_id", "role", "hash", "more"]
    rows = rows.join(rows.groupBy(same).agg(F.min("place").alias("first")), same)
    last = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    speaker = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in INITIALS.items() for x in pair]), F.left("role", F.lit(1))), F.lit(0))
    weight = F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0)
    return rows.withColumn("fault", fault).select("conv_id", "place", "turn", "role", "text", "fault", (speaker * 3 + weight).alias("code"))


def block_states(blocks: DataFrame) -> DataFrame:
    """For conversations of several blocks, the states ``begin`` and ``end`` around each."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = [block_moves([TURN_MOVES[c] for c in codes]) for codes in batch["codes"].to_pylist()]
            flat = [[x for move in found for x in move] for found in moves]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], pa.array(flat, pa.list_(pa.int64()))], names=["conv_id", "block", "moves"])

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        steps = [[tuple(flat[k : k + 4]) for k in range(0, len(flat), 4)] for flat in table["moves"].to_pylist()]
        ends = [state for _, state in path(steps, START, last_state(steps))]
        final = [k == len(ends) for k in range(1, len(ends) + 1)]
        columns = {"begin": pa.array([START, *ends[:-1]], pa.int32()), "end": pa.array(ends, pa.int32()), "final": final}
        return pa.table({"conv": table["conv_id"], "of": table["block"], **columns})

    long = blocks.groupBy("conv_id").agg(F.max("block").alias("last")).filter("last > 0").select("conv_id")
    moves = blocks.join(long, "conv_id").select("conv_id", "block", "codes").mapInArrow(sum_up, "conv_id BIGINT, block BIGINT, moves ARRAY<BIGINT>")
    return moves.groupBy("conv_id").applyInArrow(connect, "conv BIGINT, of BIGINT, begin INT, end INT, final BOOLEAN")


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The edits that make every conversation sound, one row per edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``step`` (the order
    of edits), ``edit`` (K keep, R other role, D delete, I insert), the repaired ``role`` and ``text``, and
    of turns that were there ``turn``, ``fault`` (blank, duplicate, truncated or null) and
    ``old_role``. Blank turns and those whose role and text came before have to go; unfinished ones cost
    one more unless deleted. Of equally cheap edits the first in the alphabet are taken.

    Turns are ordered by ``turn``, nulls first, then by role; repeated rows are duplicates.
    Null roles and texts count as empty. Rows without a ``conv_id`` belong to no conversation and
    are left out, other columns are ignored, and an empty table gives an empty result.
    """
    rows = numbered_turns(turns).checkpoint()
    block = F.floor(F.col("place") / block_turns)
    codes = F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda t: t["code"])
    blocks = rows.groupBy("conv_id", block.alias("block")).agg(codes.alias("codes")).checkpoint()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for conv, block, codes, begin, end, final in zip(*(batch[c].to_pylist() for c in ("conv_id", "block", "codes", "begin", "end", "final"))):
                steps = [TURN_MOVES[c] for c in codes]
                state, end = (START, last_state(steps)) if begin is None else (begin, end)
                place = block * block_turns
                for edits, after in path(steps, state, end):
                    for edit in edits:
                        state = answer_to(state) if edit in "IR" else after
                        out.append((conv, None if edit == "I" else place, 2 * place + (edit != "I"), edit, NAMES[state] if edit in "IR" else None))
                    place += 1
                for k, edit in enumerate(ENDINGS[end][1] if final in (None, True) else ""):
                    state = answer_to(state)
                    out.append((conv, None, 2 * place + k, edit, NAMES[state]))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv", "at", "step", "edit", "new_role"])

    around = block_states(blocks)
    placed = blocks.join(around, (F.col("conv_id") == F.col("conv")) & (F.col("block") == F.col("of")), "left")
    placed = placed.select("conv_id", "block", "codes", "begin", "end", "final")
    edits = placed.mapInArrow(repair, "conv BIGINT, at BIGINT, step BIGINT, edit STRING, new_role STRING")
    joined = edits.join(rows, (F.col("conv") == F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
    return joined.select(
        F.col("conv").alias("conv_id"),
        "step",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "turn",
        "fault",
        F.col("role").alias("old_role"),
    )


class Tally:
    """Faults, costs and the repaired text of one conversation, edit by edit."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns: tuple[int, int, int] | None = None
        self.illegal = self.cost = 0
        self.speaker: str | None = None
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, role: str, text: str, turn: int | None, fault: str | None, old_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += {"K": 0, "I": INSERT, "R": REROLE, "D": DELETE}[edit] + (fault == "truncated" and edit != "D") * UNFINISHED
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None:
                low, high, count = self.turns or (turn, turn, 1)
                self.turns = low, turn, count + (turn != high)
            speaker = (old_role or "")[:1]
            self.illegal += self.speaker is not None and self.speaker + speaker not in ("su", "ua", "au")
            self.speaker = speaker
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        low, high, count = self.turns or (0, -1, 0)
        return (self.conv_id, high - low + 1 - count, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


REPORT_SCHEMA = (
    "conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, audit STRING, repaired_sha256 STRING"
)


def repair_report(edits: DataFrame) -> DataFrame:
    """Sum up the edits of :func:`repair_conversations` per conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other,
    ``audit`` lists the edits and ``repaired_sha256`` is a digest of the lines ``role:text`` that
    are left. A conversation passes through its task turn by turn and is never held whole.
    """

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Tally | None = None
        for batch in batches:
            done = []
            for conv_id, _, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if tally is None or tally.conv_id != conv_id:
                    done += [tally.row()] if tally else []
                    tally = Tally(conv_id)
                tally.add(*edit)
            yield as_batch(done)
        yield as_batch([tally.row()] if tally else [])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 9
        types = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in REPORT_SCHEMA.split(", ")])

    ordered = edits.select("conv_id", "step", "edit", "role", "text", "turn", "fault", "old_role")
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(sum_up, REPORT_SCHEMA)
