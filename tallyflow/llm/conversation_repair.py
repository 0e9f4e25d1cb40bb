"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Each turn can be kept (K, free), given the other role (R,
3) or deleted (D, 4), and an empty turn can be inserted (I, 3). Blank turns
and repeated ones must go; keeping a turn that stops short costs 3 more. Among
the cheapest edits, those whose letters come first in ASCII order are taken.

The search is dynamic programming over four states. Only checkpoints keep
backward cost vectors: one at the end of each block of a conversation and,
inside a block, one for every square root of its length. The vectors between
two checkpoints are computed anew on the way forward, which picks the edits.
Blocks let many tasks share one long conversation: each block is reduced to
its costs between states, and later to its exit state for each entry state.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.stored import stored

#: Turns of one conversation that are searched together.
BLOCK = 1 << 16
FAR = 1 << 40
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
INITIALS = "sua"
#: State after a turn with an initial, where that turn may follow.
FOLLOWS = {(EMPTY, 0): AFTER_SYSTEM, (EMPTY, 1): AFTER_USER, (AFTER_SYSTEM, 1): AFTER_USER,
           (AFTER_USER, 2): AFTER_ASSISTANT, (AFTER_ASSISTANT, 1): AFTER_USER}
#: State after a new or changed turn, whose role is the one that fits.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
MUST_GO, CUT_SHORT = 4, 8
#: Cheapest way to end a conversation from each state: insert what is missing.
END = (0, 6, 3, 0)

SEARCHED = "struct<costs: array<array<long>>, illegal: long, first: int, last: int>"
SPANNED = "struct<cost: long, illegal: long, ends: array<struct<block: long, after: array<long>>>>"
WALKED = "array<struct<leaves: int, letters: array<string>, turns: array<struct<at: int, role: string>>>>"
ENTERED = "struct<last: int, entered: array<struct<block: long, state: int>>>"


def _choices(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that consume a turn: letter, cost and next state, in ASCII order of the letters."""
    yield "D", 4, state
    if not code & MUST_GO:
        extra = 3 if code & CUT_SHORT else 0
        if (state, code & 3) in FOLLOWS:
            yield "K", extra, FOLLOWS[state, code & 3]
        yield "R", 3 + extra, NEXT[state]


@functools.cache
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost to the end from each state before a turn, given those after it."""
    cost = [min(c + after[to] for _, c, to in _choices(code, state)) for state in range(4)]
    for _ in range(3):
        cost = [min(cost[s], 3 + cost[NEXT[s]]) for s in range(4)]
    return tuple(min(c, FAR) for c in cost)


def _back(codes: list[int], after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The cost vector before ``codes``, as its minimum and what each state adds to it."""
    base = 0
    for code in reversed(codes):
        after = _before(code, after)
        low = min(after)
        base, after = base + low, tuple(c - low if c < FAR else FAR for c in after)
    return base, after


@functools.cache
def _edits(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first of the cheapest edits in ASCII order, up to the one that consumes the turn."""
    left, letters = _before(code, after), ""
    while True:
        for letter, cost, to in sorted([*_choices(code, state), ("I", 3, NEXT[state])]):
            if cost + (left if letter == "I" else after)[to] == left[state]:
                break
        letters, state = letters + letter, to
        if letter != "I":
            return letters, state


def _walk(codes: list[int], after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """Edits for each turn of a block entered in ``state``, and the state at its end."""
    step = math.isqrt(len(codes)) + 1
    starts = range(0, len(codes), step)
    ends = [after]
    for start in reversed(starts[1:]):
        ends.append(_back(codes[start:start + step], ends[-1])[1])
    letters = []
    for start, end in zip(starts, reversed(ends)):
        part = codes[start:start + step]
        vectors = [end]
        for code in reversed(part[1:]):
            vectors.append(_back([code], vectors[-1])[1])
        for code, vector in zip(part, reversed(vectors)):
            edits, state = _edits(code, vector, state)
            letters.append(edits)
    return letters, state


def _new_turns(letters: list[str], codes: list[int], state: int) -> list[tuple[int | None, str | None]]:
    """What the edits leave: the place of each turn in the block (none: inserted) and its new role, if any."""
    turns = []
    for at, (edits, code) in enumerate(zip(letters, codes)):
        for letter in edits:
            if letter == "K":
                state = FOLLOWS[state, code & 3]
                turns.append((at, None))
            elif letter in "IR":
                state = NEXT[state]
                turns.append((None if letter == "I" else at, "user" if state == AFTER_USER else "assistant"))
    return turns


def _search(codes):
    """Costs of a block from every state to every state, and its neighbours that may not follow each other."""
    codes = [int(c) for c in codes]
    to = []
    for state in range(4):
        base, rest = _back(codes, tuple(0 if s == state else FAR for s in range(4)))
        to.append([min(base + c, FAR) for c in rest])
    pairs = sum(not _may_follow(a & 3, b & 3) for a, b in zip(codes, codes[1:]))
    return {"costs": [list(row) for row in zip(*to)], "illegal": pairs, "first": codes[0] & 3, "last": codes[-1] & 3}


def _may_follow(first: int, second: int) -> bool:
    return (first, second) in ((0, 1), (1, 2), (2, 1))


def _checkpoints(blocks):
    """Cost vectors at the end of each block, from the last to the first, and the cost of the whole."""
    after, ends = list(END), []
    for block in reversed(blocks):
        low = min(after)
        ends.append({"block": block["block"], "after": [min(c - low, FAR) for c in after]})
        after = [min(FAR, *(c + a for c, a in zip(row, after))) for row in block["found"]["costs"]]
    found = [b["found"] for b in blocks]
    return {"cost": after[EMPTY], "ends": ends, "illegal": sum(f["illegal"] for f in found) + sum(
        not _may_follow(a["last"], b["first"]) for a, b in zip(found, found[1:]))}


def _walks(codes, after):
    """The edits of a block for each state it may be entered in."""
    codes, out = [int(c) for c in codes], []
    for state in range(4):
        letters, leaves = _walk(codes, tuple(int(a) for a in after), state)
        out.append({"leaves": leaves, "letters": letters,
                    "turns": [{"at": at, "role": role} for at, role in _new_turns(letters, codes, state)]})
    return out


def _entries(blocks):
    """The state in which each block is entered, and the one after the last."""
    state, entered = EMPTY, []
    for block in blocks:
        entered.append({"block": block["block"], "state": state})
        state = int(block["leaves"][state])
    return {"last": state, "entered": entered}


def _identity(*fields: str) -> Column:
    """Sixteen bytes that differ where any field does; nulls differ from all texts."""
    told = [F.coalesce(F.concat(F.length(F.col(f).cast("string")), F.lit(":"), F.col(f).cast("string")), F.lit("-"))
            for f in fields]
    return F.unhex(F.md5(F.concat(*told).cast("binary")))


def _collected(df: DataFrame, *columns: str) -> DataFrame:
    """The blocks of each conversation in order: conv_id and blocks."""
    return df.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", *columns))).alias("blocks"))


class RepairedConversations:
    """What ``repair_conversations`` found: ``report`` and ``turns``."""

    def __init__(self, report: DataFrame, turns: DataFrame):
        self.report = report
        self.turns = turns


def repair_conversations(turns: DataFrame) -> RepairedConversations:
    """Find faults in conversations and the cheapest edits that mend them.

    turns: conv_id, turn (a number), role and text. Turns are taken in order
    of turn, nulls first; turns with one number by role, then by a hash of the
    row. A null role or text counts as one space, a null conv_id as a
    conversation of its own. Other columns are ignored.

    ``report`` has one row per conversation: gaps (missing turn numbers),
    blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit (a
    letter for each edit). ``turns`` has the repaired turns: conv_id, place
    (block and number, which order a conversation), role and text. An empty
    table gives empty results.
    """
    whole = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    whole = whole.withColumn("id", _identity("conv_id", "turn", "role", "text"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    slim = (whole.select("conv_id", "turn", "role", "id", _identity("conv_id", "role", "text").alias("said"),
                         last.alias("last"))
            .groupBy("conv_id", "turn", "role", "id", "said", "last").agg(F.count("*").alias("copies")))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("id")]
    placed = stored(slim.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("pos", F.monotonically_increasing_id()), "ordered-turns")

    first = placed.groupBy("said").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("new"))
    known = (placed.join(first, "pos", "left").withColumn("new", F.coalesce("new", F.lit(False)))
             .withColumn("blank", F.col("last") == "")
             .withColumn("cut", F.col("new") & ~F.col("blank") & ~F.col("last").isin(".", "!", "?")))
    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.substring("role", 1, 1)) - 1
    code = (F.when(initial < 0, 3).otherwise(initial)
            + F.when(F.col("blank") | ~F.col("new"), MUST_GO).otherwise(0) + F.when(F.col("cut"), CUT_SHORT).otherwise(0))
    row = F.struct("pos", code.alias("code"), "id", "copies")
    blocks = stored(
        known.groupBy("conv_id", F.floor(F.col("pos") / BLOCK).alias("part"))
        .agg(F.sort_array(F.collect_list(row)).alias("rows"),
             F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
             F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - F.col("new").cast("int"))).alias("duplicate"),
             F.sum(F.col("cut").cast("long")).alias("truncated"),
             F.sum(F.when(F.col("copies") > 1, F.col("copies") - 1).otherwise(0)).alias("again"))
        .withColumn("block", F.col("rows")[0]["pos"]), "turn-blocks")

    search, checkpoints, walks, entries = (F.udf(function, schema, useArrow=True) for function, schema in (
        (_search, SEARCHED), (_checkpoints, SPANNED), (_walks, WALKED), (_entries, ENTERED)))
    searched = _collected(blocks.withColumn("found", search("rows.code")), "found")
    searched = stored(searched.select("conv_id", checkpoints("blocks").alias("found")), "turn-checkpoints")
    ends = searched.select(F.explode("found.ends").alias("end")).select("end.*")
    walked = stored(blocks.join(ends, "block").select("conv_id", "block", "rows",
                                                      walks("rows.code", "after").alias("walks")), "turn-walks")
    entered = _collected(walked.withColumn("leaves", F.col("walks.leaves")), "leaves")
    entered = stored(entered.select("conv_id", entries("blocks").alias("found")), "turn-entries")
    states = entered.select(F.explode("found.entered").alias("entry")).select("entry.*")
    chosen = walked.join(states, "block").select("conv_id", "block", "rows", F.col("walks")[F.col("state")].alias("walk"))

    return RepairedConversations(_report(placed, blocks, searched, entered, chosen),
                                 _repaired(whole, entered, chosen))


def _tail(state: Column) -> Column:
    """The roles that a conversation lacks at its end."""
    return (F.when(state == AFTER_SYSTEM, F.array(F.lit("user"), F.lit("assistant")))
            .when(state == AFTER_USER, F.array(F.lit("assistant"))).otherwise(F.array().cast("array<string>")))


def _report(placed: DataFrame, blocks: DataFrame, searched: DataFrame, entered: DataFrame, chosen: DataFrame) -> DataFrame:
    turns = placed.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    faults = blocks.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "again")))
    with_copies = F.zip_with("walk.letters", "rows", lambda edits, row: F.concat(
        edits, F.repeat(F.lit("D"), (row["copies"] - 1).cast("int"))))
    audits = _collected(chosen.withColumn("letters", F.array_join(with_copies, "")), "letters").select(
        "conv_id", F.array_join("blocks.letters", "").alias("letters"))
    # Null-safe, so that turns without a conv_id keep their row.
    report = turns.alias("t")
    for name, other in (("f", faults), ("s", searched), ("e", entered), ("a", audits)):
        report = report.join(other.alias(name), F.col("t.conv_id").eqNullSafe(F.col(f"{name}.conv_id")))
    return report.select(
        "t.conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("s.found.illegal") + F.col("again")).alias("illegal"),
        (F.col("s.found.cost") + 4 * F.col("again")).alias("cost"),
        F.concat("letters", F.repeat(F.lit("I"), F.size(_tail(F.col("e.found.last"))))).alias("audit"))


def _repaired(whole: DataFrame, entered: DataFrame, chosen: DataFrame) -> DataFrame:
    left = chosen.select("conv_id", "block", "rows", F.posexplode("walk.turns").alias("number", "new")).select(
        "conv_id", F.struct("block", "number").alias("place"), F.col("new.role").alias("new_role"),
        F.col("rows")[F.col("new.at")]["id"].alias("id"))
    texts = whole.groupBy("id").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    old = left.where("id IS NOT NULL").join(texts, "id").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = left.where("id IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    tail = entered.select("conv_id", F.posexplode(_tail(F.col("found.last"))).alias("number", "role")).select(
        "conv_id", F.struct(F.lit((1 << 63) - 1).alias("block"), "number").alias("place"), "role", F.lit("").alias("text"))
    return old.unionByName(inserted).unionByName(tail)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines.

    turns: conv_id, place, role and text, as ``repair_conversations`` returns
    them. Returns conv_id and sha256, in lowercase hex. A task reads a
    conversation in order and holds one batch of its turns at a time.
    """
    def named(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], conv_type),
                                           pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, conv_type = None, None, None
        for batch in batches:
            done, conv_type = [], batch["conv_id"].type
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest and conv == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(line.encode())
            yield named(done, conv_type)
        if digest:
            yield named([(current, digest.hexdigest())], conv_type)

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
            .mapInArrow(digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"))
