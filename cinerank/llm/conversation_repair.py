"""Repair of damaged conversations by the cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in pairs, or no turn at all.  Turns without text and repeated turns have to
go.  The remaining turns may be kept, given another role or deleted, and empty
turns may be inserted; every such edit has a cost.

The cheapest edits are found by iterative-deepening A*: a depth-first search tries
the edits in alphabetical order (Delete, Insert, Keep, Rerole) and gives up where
the cost passes a bound; the bound then rises to the least cost that was refused.
States from which an allowance did not suffice are remembered, and the first path
that ends well is the answer.  So among equally cheap repairs, that with the
alphabetically first edits is taken.  Long conversations are searched from their
end in pieces; each piece knows what every way to leave it costs later on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.batches import slices
from cinerank.session import materialize

INSERTED, DELETED, RENAMED, CUT_SHORT = 3, 4, 3, 3
#: Where a role's initial leads.  States: 0 start, 1 after system, 2 after user, 3 after assistant.
LEADS_TO = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that can be inserted in each state, and the inserts that complete a conversation there.
WANTED = "uuau"
ENDINGS = ("", "II", "I", "")
ROLES = {"u": "user", "a": "assistant"}
#: Turns that are searched together.
PIECE_TURNS = 16
#: The mark of a turn that has to go.
DOOMED = "x"


@lru_cache(maxsize=100_000)
def cheapest_edits(marks: str, entry: int, later: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, edits and last state of the cheapest repair of a piece.

    ``marks`` has the initial of each turn's role, in upper case if the text is cut
    short.  ``later`` is the cost of what follows the piece, by the state it ends in.
    """
    # The least that the turns from each place on can cost.
    floor = [min(later)]
    for mark in reversed(marks):
        floor.append(floor[-1] + (CUT_SHORT if mark.isupper() else 0))
    floor.reverse()
    edits: list[str] = []

    def descend(place: int, state: int, spent: int) -> int | None:
        """The state in which the rest ends within the bound, or None."""
        nonlocal refused
        if place == len(marks):
            if spent + later[state] <= bound:
                return state
            refused = min(refused, spent + later[state])
            return None
        if failed.get((place, state), -1) >= bound - spent:
            return None
        mark, extra = marks[place].lower(), CUT_SHORT if marks[place].isupper() else 0
        fitting = LEADS_TO[state][WANTED[state]]
        moves = [("D", DELETED, 1, state), ("I", INSERTED, 0, fitting)]
        if mark in LEADS_TO[state]:
            moves.append(("K", extra, 1, LEADS_TO[state][mark]))
        moves.append(("R", RENAMED + extra, 1, fitting))
        for edit, cost, taken, then in moves:
            least = spent + cost + floor[place + taken]
            if least > bound:
                refused = min(refused, least)
                continue
            edits.append(edit)
            if (end := descend(place + taken, then, spent + cost)) is not None:
                return end
            edits.pop()
        failed[place, state] = bound - spent
        return None

    bound = floor[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        refused = 1 << 60
        if (end := descend(0, entry, 0)) is not None:
            return bound, "".join(edits), end
        bound = refused


def plan_edits(marks: str) -> str:
    """The cheapest edits of a whole conversation, one letter each.

    Turns marked as doomed are deleted where they stand, before anything is inserted.
    """
    kept = marks.replace(DOOMED, "")
    later = tuple(INSERTED * len(ending) for ending in ENDINGS)
    plans = []
    for start in reversed(range(0, len(kept), PIECE_TURNS)):
        least = min(later)
        rest = tuple(cost - least for cost in later)
        plans.append([cheapest_edits(kept[start:start + PIECE_TURNS], entry, rest)
                      for entry in (range(4) if start else [0])])
        later = tuple(cost for cost, _, _ in plans[-1])
    state, pieces = 0, []
    for plan in reversed(plans):
        _, edits, state = plan[state]
        pieces.append(edits)
    edits = "".join(pieces) + ENDINGS[state]
    if len(kept) == len(marks):
        return edits
    placed, chosen = [], iter(edits)
    for mark in marks:
        if mark == DOOMED:
            placed.append("D")
            continue
        while (edit := next(chosen)) == "I":
            placed.append(edit)
        placed.append(edit)
    return "".join(placed) + "".join(chosen)


def carry_out(marks: str) -> Iterator[tuple[str, int, int | None, str | None]]:
    """Each edit with its cost, the turn it concerns (from 1) and the role it gives."""
    state, place = 0, 0
    for edit in plan_edits(marks):
        wanted = WANTED[state]
        if edit == "I":
            state = LEADS_TO[state][wanted]
            yield edit, INSERTED, None, ROLES[wanted]
            continue
        mark = marks[place]
        place += 1
        extra = CUT_SHORT if mark.isupper() else 0
        if edit == "D":
            yield edit, DELETED, place, None
        elif edit == "K":
            state = LEADS_TO[state][mark.lower()]
            yield edit, extra, place, None
        else:
            state = LEADS_TO[state][wanted]
            yield edit, RENAMED + extra, place, ROLES[wanted]


def mark_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Turns in their order, with their first fault: conv_id, place, turn, role, text, fault, mark.

    The order is that of the turn numbers, nulls first, then of role and text.  Faults:
    ``blank`` (no text but white space), ``duplicate`` (role and text stood before) and
    ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).  Null roles and texts
    count as empty, rows without a conversation id form one conversation.  A conversation
    is put in order by one task, which may use its disk.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    spaces = r"[\x20\x09-\x0D]"
    numbered = rows.withColumn("place", F.row_number().over(in_order))
    fault = (F.when(F.col("text").rlike(rf"^{spaces}*\z"), "blank")
             .when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{spaces}*+\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    mark = (F.when(F.col("fault").isin("blank", "duplicate"), DOOMED)
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    return numbered.withColumn("fault", fault).withColumn("mark", mark)


def repair_marked(marked: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: conv_id, step, edit, cost, role, text.

    ``edit`` is Delete, Insert, Keep or Rerole (its initial), ``step`` its number from 1.
    Role and text are those of the repaired turn, or of the deleted one.  The repaired
    conversation is what remains without the deleted turns.  To plan the edits, a task
    holds one letter for each turn of a conversation, never its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, marks = None, []
        for batch in slices(batches, 8192):
            for conv, mark in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if marks and conv != current:
                    yield from planned(current, marks)
                    marks = []
                current = conv
                marks.append(mark)
        if marks:
            yield from planned(current, marks)

    def planned(conv: int | None, marks: list[str]) -> Iterator[pa.RecordBatch]:
        rows = []
        for step, edit in enumerate(carry_out("".join(marks)), 1):
            rows.append((conv, step, *edit))
            if len(rows) == 8192:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    names = ["conv_id", "step", "edit", "cost", "place", "given"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.string()]
    narrow = marked.select(F.col("conv_id").cast("long"), "place", "mark")
    edits = (narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .mapInArrow(run, "conv_id bigint, step bigint, edit string, cost bigint, place int, given string"))
    turns = marked.select(F.col("conv_id").alias("conv"), F.col("place").alias("at"), "role", "text")
    same = edits["conv_id"].eqNullSafe(turns["conv"]) & (edits["place"] == turns["at"])
    return edits.join(turns, same, "left").select(
        "conv_id", "step", "edit", "cost", F.coalesce("given", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns with the edits that led to them; see ``mark_turns`` and ``repair_marked``."""
    return repair_marked(materialize(mark_turns(turns), "marked_turns"))


def summarize(edits: DataFrame) -> DataFrame:
    """conv_id, cost, audit (all edits) and repaired_sha256 of repaired conversations.

    The digest is that of ``role:text`` of the repaired turns, joined by line breaks.
    Turns pass through one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in slices(batches):
            done = []
            for conv, edit, cost, said in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current[0] != conv:
                    if current:
                        done.append(current)
                    current = [conv, 0, [], hashlib.sha256(), b""]
                current[1] += cost
                current[2].append(edit)
                if edit != "D":
                    current[3].update(current[4] + said.encode("utf-8", "surrogatepass"))
                    current[4] = b"\n"
            if done:
                yield as_batch(done)
        if current:
            yield as_batch([current])

    def as_batch(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.int64()),
             pa.array(["".join(d[2]) for d in done], pa.string()),
             pa.array([d[3].hexdigest() for d in done], pa.string())],
            ["conv_id", "cost", "audit", "repaired_sha256"])

    said = F.concat_ws(":", "role", "text").alias("said")
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
            .select("conv_id", "edit", "cost", said)
            .mapInArrow(run, "conv_id bigint, cost bigint, audit string, repaired_sha256 string"))


def repair_report(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """What was wrong with every conversation and how it was repaired.

    Returns, for every conv_id in ``listed`` (also those without a turn): gaps (missing
    turn numbers), blank, duplicate, truncated (turns by first fault), illegal (neighbours
    whose roles may not follow each other), cost, audit and repaired_sha256.
    """
    marked = materialize(mark_turns(turns), "marked_turns")
    in_order = Window.partitionBy("conv_id").orderBy("place")
    initials = F.concat(F.lag(F.substring("role", 1, 1)).over(in_order), F.substring("role", 1, 1))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))
    faults = (marked.select("conv_id", "turn", "fault", initials.alias("initials"), new_turn.alias("new_turn"))
              .groupBy("conv_id").agg(
                  F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
                  *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
                  F.count_if(~F.col("initials").isin("su", "ua", "au")).alias("illegal")))
    repairs = summarize(repair_marked(marked)).withColumnRenamed("conv_id", "repaired")
    report = faults.join(repairs, faults["conv_id"].eqNullSafe(repairs["repaired"])).drop("repaired")
    every = listed.select(F.col("conv_id").alias("listed")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(report, every["listed"].eqNullSafe(report["conv_id"]), "left").select(
        F.col("listed").alias("conv_id"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
