"""Find faults in the structure of conversations and mend them at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  The cheapest list of edits is found by
depth-first branch and bound: an explicit stack of partial repairs, a lower
bound on what the remaining turns must cost, the best complete repair so far,
and a table of the least cost at which each point has been reached, which cuts
off every costlier way to the same point.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import staged

BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# What has been written so far: nothing, a system turn, a user's turn last, an assistant's turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
COMPLETE = (EMPTY, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# One letter a turn: the role's initial, upper case if the text is cut off, or UNUSABLE.
UNUSABLE, OTHER_ROLE = "x", "o"


def edits(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible before or at a turn, in ASCII order: name, cost, turns used, next state."""
    yield DELETE, DELETE_COST, 1, state
    yield INSERT, INSERT_COST, 0, NEXT_SPEAKER[state]
    if turn == UNUSABLE:
        return
    cut_off = TRUNCATED_COST if turn.isupper() else 0
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    if role == SYSTEM and state == EMPTY or role == NEXT_SPEAKER[state]:
        yield KEEP, cut_off, 1, role
    yield REROLE, REROLE_COST + cut_off, 1, NEXT_SPEAKER[state]


def suffix_bounds(turns: str) -> list[list[int]]:
    """Least cost of finishing from each turn and state, from the last turn backwards."""
    bounds = [[0 if s in COMPLETE else INSERT_COST * (2 if s == SYSTEM else 1) for s in range(4)]]
    for turn in reversed(turns):
        after = bounds[-1]
        here = [min(cost + after[to] for _, cost, used, to in edits(turn, state) if used) for state in range(4)]
        for _ in range(2):  # two insertions in a row are a whole pair
            here = [min(cost, INSERT_COST + here[NEXT_SPEAKER[s]]) for s, cost in enumerate(here)]
        bounds.append(here)
    return bounds[::-1]


@functools.lru_cache(maxsize=10_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the ASCII-least one among equals.

    Edits are tried in ASCII order, so of two ways to one point at equal cost
    the first gives the lesser list, and a later one must be cheaper to go on.
    """
    bounds = suffix_bounds(turns)
    best, audit = bounds[0][EMPTY] + 1, ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, 0, EMPTY, 0, "")]
    while stack:
        length, at, state, cost, edit = stack.pop()
        del path[max(0, length - 1):]
        path += edit
        if cost + bounds[at][state] >= best or reached.get((at, state), best) <= cost:
            continue
        reached[at, state] = cost
        if at == len(turns):
            if state in COMPLETE:
                best, audit = cost, "".join(path)
            else:
                stack.append((length + 1, at, NEXT_SPEAKER[state], cost + INSERT_COST, INSERT))
            continue
        options = [(length + 1, at + used, to, cost + more, name) for name, more, used, to in edits(turns[at], state)]
        stack += reversed(options)
    return best, audit


def repaired_order(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: each turn's old position (from 1; null if new) and new role (null if kept)."""
    out, at, state = [], 0, EMPTY
    for edit in audit:
        at += edit != INSERT
        if edit == DELETE:
            continue
        system = edit == KEEP and turns[at - 1].lower() == "s"
        state = SYSTEM if system else NEXT_SPEAKER[state]
        out.append((None if edit == INSERT else at, None if edit == KEEP else ROLE_NAMES[state]))
    return out


def repairs(conversations: DataFrame) -> DataFrame:
    """``conv_id, cost, audit, repaired`` for rows of ``conv_id, codes``."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    item = pa.list_(pa.struct([("position", pa.int32()), ("role", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(1).to_pylist()
            found = [cheapest_repair(c) for c in codes]
            turns = [[{"position": p, "role": r} for p, r in repaired_order(c, audit)] for c, (_, audit) in zip(codes, found)]
            yield pa.record_batch(
                [batch.column(0), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string()),
                 pa.array(turns, item)], ["conv_id", "cost", "audit", "repaired"])

    return conversations.mapInArrow(
        search, f"conv_id {kind}, cost bigint, audit string, repaired array<struct<position:int,role:string>>")


def initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with their ``position`` and first ``fault``, and whether they may follow the turn before."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    before = F.lag(initial(F.col("role"))).over(order)
    fault = (F.when(F.col("text").rlike(BLANK), "blank")
             .when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(FINISHED), "truncated"))
    return (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .withColumn("position", F.row_number().over(order))
        .withColumn("illegal", before.isNotNull() & ~F.concat(before, initial(F.col("role"))).isin("su", "ua", "au"))
        .withColumn("new_number", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
        .withColumn("fault", fault)
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Faults and repair of every conversation, and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; turns go by number (null
    first), then role and text.  ``conversations`` may name further
    ``conv_id``s, for conversations without any turn.  The first table has

    - ``gaps``: turn numbers missing between the smallest and the largest,
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault, in this order,
    - ``illegal``: neighbours whose roles may not follow each other,
    - ``cost``, ``audit``: the cheapest repair as one letter an edit, ``D``elete, ``I``nsert, ``K``eep, ``R``erole.

    The second has ``conv_id, position, role, text``.  Blank and repeated
    turns are always deleted; new turns have no text.  Null roles and texts
    count as one space, so such turns are blank or have no known role.  Rows without
    a ``conv_id`` belong to no conversation.  A task holds one letter for each turn of a conversation.
    """
    judged = staged(judged_turns(turns), "judged-turns")
    role = F.when(initial(F.col("role")).isin("s", "u", "a"), initial(F.col("role"))).otherwise(OTHER_ROLE)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE)
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    found = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_number"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", code.alias("code")))),
                                 lambda t: t["code"]), "").alias("codes"))
    mended = staged(repairs(found.select("conv_id", "codes")), "repairs")
    report = found.drop("codes").join(mended.drop("repaired"), "conv_id")
    if conversations is not None:
        report = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(
            report, "conv_id", "left").fillna(0).fillna("", ["audit"])
    lines = mended.select("conv_id", F.posexplode("repaired").alias("place", "edit")).select(
        "conv_id", F.col("place"), F.col("edit.position").alias("position"), F.col("edit.role").alias("new_role"))
    written = lines.join(judged.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", (F.col("place") + 1).alias("position"), F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, written
