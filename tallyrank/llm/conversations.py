"""Repair of conversations: the cheapest edits that give every conversation a legal order of roles.

A legal conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns can be kept, given another role, deleted,
or inserted without text. Blank turns and repeats must go.

What matters of a turn is one letter, its class. The order of roles is a small
automaton, so a run of turns is summed up by its cheapest edits from each of
four states to each other. Hirschberg's method finds the edits: costs forward
from the start and backward from the end meet in the middle of a
conversation, the best state to cross there is chosen, and both halves are
solved alike. Long conversations are divided into blocks in the same way, so
that no task has to hold one whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.components import splittable
from tallyrank.sources.scratch import store

# Costs of the edits. A truncated turn that stays costs more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Rows in a block, each with up to so many equal turns. Most conversations are one block.
_BLOCK = 1024
_COPIES = 256

# States: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_INSERTED = (USER, USER, ASSISTANT, USER)
# Where a conversation may end; its end is a turn of its own class, which leads back to the start.
_ENDS = (START, ASSISTANT)
END, MUST_GO = "E", "D"

# From each state to each other: (cost, place among the edits from the same state, in ASCII order), or None.
Summary = tuple[tuple[tuple[int, int] | None, ...], ...]


@cache
def edits_of(turn: str) -> tuple[dict[int, tuple[int, str]], ...]:
    """For each state before a turn: the cheapest edits that lead to each state after it.

    ``turn`` is a class: the first letter of the role (``x`` if it is none of
    s, u, a), in upper case for a truncated text, or MUST_GO or END. Edits are
    K(eep), R(erole), D(elete), after as many I(nserts) as it takes.
    """
    found = []
    for before in _STATES:
        ways: dict[int, list[tuple[int, str]]] = {}
        state = before
        for n in range(3):
            spent, inserts = n * INSERT, "I" * n
            if turn == END:
                if state in _ENDS:
                    ways.setdefault(START, []).append((spent, inserts))
            else:
                ways.setdefault(state, []).append((spent + DELETE, inserts + "D"))
                if turn != MUST_GO:
                    stays = spent + TRUNCATED * turn.isupper()
                    for role, after in _NEXT[state].items():
                        if role == turn.lower():
                            ways.setdefault(after, []).append((stays, inserts + "K"))
                        elif role != "s":
                            ways.setdefault(after, []).append((stays + REROLE, inserts + "R"))
            state = _INSERTED[state]
        found.append({after: min(own) for after, own in ways.items()})
    return tuple(found)


@cache
def turn_summary(turn: str) -> Summary:
    rows = []
    for ways in edits_of(turn):
        order = sorted(letters for _, letters in ways.values())
        rows.append(tuple((ways[q][0], order.index(ways[q][1])) if q in ways else None for q in _STATES))
    return tuple(rows)


def _forward(items: Sequence[Summary], start: int) -> list[tuple[int, int] | None]:
    """Cost and ASCII place of the best edits from ``start`` to each state after the items.

    Edits that end in different states never begin with one another, so the
    order of two of them is that of their first parts, and only then that of
    the last item's edits.
    """
    reached: list[tuple[int, int] | None] = [None] * 4
    reached[start] = (0, 0)
    for item in items:
        best: list[tuple[int, int, int] | None] = [None] * 4
        for state, known in enumerate(reached):
            if known:
                for after, step in enumerate(item[state]):
                    if step:
                        way = (known[0] + step[0], known[1], step[1])
                        if best[after] is None or way < best[after]:
                            best[after] = way
        places = sorted(way[1:] for way in best if way)
        reached = [(way[0], places.index(way[1:])) if way else None for way in best]
    return reached


def _backward(items: Sequence[Summary], end: int) -> list[float]:
    """Cost of the cheapest edits from each state before the items to ``end``."""
    left = [float("inf")] * 4
    left[end] = 0
    for item in reversed(items):
        left = [min(s[0] + c for s, c in zip(row, left, strict=True) if s) for row in item]
    return left


@lru_cache(maxsize=100_000)
def summary(turns: str) -> Summary:
    """Cheapest edits of a run of turns, from each state to each other."""
    items = [turn_summary(t) for t in turns]
    return tuple(tuple(_forward(items, start)) for start in _STATES)


def crossings(items: Sequence[Summary], start: int, end: int) -> list[int]:
    """State after each item on the cheapest, and of these the ASCII-least, way from ``start`` to ``end``."""
    if len(items) < 2:
        return [end] * len(items)
    middle = len(items) // 2
    left, right = items[:middle], items[middle:]
    here, there = _forward(left, start), _backward(right, end)
    state = min((s for s in _STATES if here[s]), key=lambda s: (here[s][0] + there[s], here[s][1]))
    return crossings(left, start, state) + crossings(right, state, end)


@lru_cache(maxsize=100_000)
def edits(turns: str, start: int = START, end: int = START) -> tuple[int, tuple[str, ...]]:
    """Cost and edits, one string for each turn, of the best way through ``turns``."""
    cost, found, state = 0, [], start
    for turn, after in zip(turns, crossings([turn_summary(t) for t in turns], start, end), strict=True):
        spent, letters = edits_of(turn)[state][after]
        cost, state = cost + spent, after
        found.append(letters)
    return cost, tuple(found)


def _faults(turns: DataFrame) -> DataFrame:
    """conv_id, key (turn, role, digest of the text), n, blank, first, truncated of all equal turns."""
    end = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    equal = turns.groupBy("conv_id", "key").agg(
        F.count("*").alias("n"),
        F.max(end == "").alias("blank"),
        F.max(~F.right(end, F.lit(1)).isin(*".!?")).alias("truncated"),
    )
    # The first of all turns with this role and text; a struct sorts a null turn first.
    first = (
        equal.groupBy("conv_id", "key.role", "key.digest")
        .agg(F.min(F.struct("key.turn")).alias("at"))
        .select("conv_id", F.struct("at.turn", "role", "digest").alias("key"), F.lit(True).alias("first"))
    )
    return equal.join(splittable(first), ["conv_id", "key"], "left").withColumn(
        "first", F.coalesce("first", F.lit(False))
    )


def _blocks(faults: DataFrame) -> DataFrame:
    """conv_id, block, initials, classes, keys: runs of successive turns.

    ``initials`` has the first letter of each turn's role, ``classes`` its
    class, and ``keys`` the keys by position of the turns that may stay.
    """
    initial = F.left("key.role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    stays = F.col("first") & ~F.col("blank") & (F.col("part") == 0)
    class_ = F.when(~stays, MUST_GO).when(F.col("truncated"), F.upper(initial)).otherwise(initial)
    parts = faults.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / _COPIES))))
    size = F.least(F.lit(_COPIES), F.col("n") - F.col("part") * _COPIES).cast("int")
    order = ["conv_id", "key", "part"]
    ordered = store(
        parts.select(
            *order,
            F.repeat(initial, size).alias("initials"),
            F.concat(class_, F.repeat(F.lit(MUST_GO), size - 1)).alias("classes"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()),
        "turns",
    ).df
    rows = F.array_sort(F.collect_list(F.struct("at", "initials", "classes", "key")))
    return (
        ordered.groupBy("conv_id", F.floor(F.col("at") / _BLOCK).alias("block"))
        .agg(rows.alias("rows"))
        .select(
            "conv_id",
            "block",
            F.array_join("rows.initials", "").alias("initials"),
            F.array_join("rows.classes", "").alias("classes"),
            F.flatten(
                F.transform("rows", lambda r: F.array_repeat(r["key"], F.length(r["classes"])))
            ).alias("keys"),
        )
    )


def _summaries(classes: pa.Array) -> pa.Array:
    """Cost and place from each state to each other, row by row; -1 where there is no way."""
    return pa.array(
        [[n for row in summary(c.as_py()) for way in row for n in way or (-1, -1)] for c in classes],
        pa.list_(pa.int32()),
    )


_WAYS = "array<struct<block: bigint, start: int, end: int, last: boolean>>"


def _ways(conversations: pa.Array) -> pa.Array:
    """States in which the best way through a conversation enters and leaves each block."""
    found = []
    for blocks in conversations.to_pylist():
        items = []
        for block in blocks:
            flat = [None if way[0] < 0 else way for way in zip(*[iter(block["summary"])] * 2, strict=True)]
            items.append([flat[i : i + 4] for i in range(0, 16, 4)])
        ends = crossings([*items, turn_summary(END)], START, START)
        found.append(
            [
                {"block": b["block"], "start": start, "end": end, "last": b is blocks[-1]}
                for b, start, end in zip(blocks, [START, *ends], ends, strict=False)
            ]
        )
    fields = [("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())]
    return pa.array(found, pa.list_(pa.struct(fields)))


_SOLVED = "struct<cost: bigint, audit: string, illegal: bigint, repaired: array<struct<edit: string, role: string, turn: int>>>"
_ROLES = {USER: "user", ASSISTANT: "assistant"}


def _solved(initials: pa.Array, classes: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
    """Edits of a block, and the turns they leave: role, and position in the block unless inserted."""
    found = []
    for letters, turns, state, to, final in zip(*(c.to_pylist() for c in (initials, classes, start, end, last)), strict=True):
        cost, steps = edits(turns + END, state, START) if final else edits(turns, state, to)
        repaired = []
        for at, step in enumerate(steps):
            for edit in step:
                if edit != "D":
                    state = SYSTEM if edit == "K" and letters[at] == "s" else _INSERTED[state]
                    repaired.append({"edit": edit, "role": _ROLES.get(state), "turn": None if edit == "I" else at})
        pairs = [a + b for a, b in zip(letters, letters[1:], strict=False)]
        illegal = sum(p not in LEGAL_PAIRS for p in pairs)
        found.append({"cost": cost, "audit": "".join(steps), "illegal": illegal, "repaired": repaired})
    turn = pa.struct([("edit", pa.string()), ("role", pa.string()), ("turn", pa.int32())])
    fields = [("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("repaired", pa.list_(turn))]
    return pa.array(found, pa.struct(fields))


class Repair:
    """The repair of a table of conversations (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first; those that share a
    number by role and then by a digest of their texts, so equal turns stand
    together. Null roles and texts count as empty. Rows without conv_id belong
    to no conversation and are left out, as are other columns.
    """

    def __init__(self, conversations: DataFrame):
        empty = F.lit("")
        turns = conversations.where("conv_id is not null").select(
            "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
        )
        self.turns = turns.select(
            "conv_id", F.struct("turn", "role", F.unhex(F.sha2("text", 256)).alias("digest")).alias("key"), "text"
        )
        self.faults = store(_faults(self.turns), "faults").df
        blocks = store(_blocks(self.faults).withColumn("summary", F.arrow_udf(_summaries, "array<int>")("classes")), "blocks").df
        ways = (
            blocks.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("block", "summary"))).alias("blocks"))
            .select("conv_id", F.inline(F.arrow_udf(_ways, _WAYS)("blocks")))
        )
        solved = F.arrow_udf(_solved, _SOLVED)("initials", "classes", "start", "end", "last").alias("solved")
        self.blocks = store(
            blocks.join(ways, ["conv_id", "block"]).select("conv_id", "block", "initials", "keys", solved), "edits"
        ).df

    def report(self) -> DataFrame:
        """One row for each conversation: its faults, and the cost and letters of its edits.

        ``gaps`` counts the numbers missing between the first and the last
        turn. The first fault of a turn counts: ``blank``, ``duplicate``
        (role and text seen earlier) or ``truncated`` (no full stop, question
        or exclamation mark at the end). ``illegal`` counts neighbours in a
        wrong order of roles.
        """
        blank, first, n = F.col("blank"), F.col("first"), F.col("n")
        by_turn = self.faults.groupBy("conv_id", F.col("key.turn").alias("turn")).agg(
            F.sum(F.when(blank, n).otherwise(0)).alias("blank"),
            F.sum(F.when(~blank, n - first.cast("long")).otherwise(0)).alias("duplicate"),
            F.count_if(~blank & first & F.col("truncated")).alias("truncated"),
        )
        faults = by_turn.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
            *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        )
        solved = self.blocks.groupBy("conv_id").agg(
            F.sum("solved.illegal").alias("illegal"),
            F.sum("solved.cost").alias("cost"),
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "block", "solved.audit", F.left("initials", F.lit(1)).alias("first"), F.right("initials", F.lit(1)).alias("last")
                    )
                )
            ).alias("blocks"),
        )
        return faults.join(solved, "conv_id").select(
            "conv_id", "gaps", "blank", "duplicate", "truncated",
            (F.col("illegal") + _illegal_between("blocks")).alias("illegal"),
            "cost", F.array_join("blocks.audit", "").alias("audit"),
        )

    def repaired(self) -> DataFrame:
        """conv_id, place (block, number), edit, role, text: the turns of the repaired conversations in order.

        ``edit`` is K for a kept turn, R for one with another role, and I for
        one that was inserted, without text.
        """
        left = self.blocks.select(
            "conv_id",
            "block",
            F.posexplode(
                F.transform(
                    "solved.repaired",
                    lambda r: F.struct(r["edit"], r["role"], F.get("keys", r["turn"]).alias("key")),
                )
            ).alias("number", "turn"),
        ).select("conv_id", F.struct("block", "number").alias("place"), "turn.*")
        texts = self.turns.groupBy("conv_id", "key").agg(F.first("text").alias("text"))
        return left.join(texts, ["conv_id", "key"], "left").select(
            "conv_id",
            "place",
            "edit",
            F.when(F.col("edit") == "K", F.col("key.role")).otherwise(F.col("role")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )


LEGAL_PAIRS = ("su", "ua", "au")


def _illegal_between(blocks: str) -> Column:
    """Number of wrong neighbours on the borders of successive blocks."""
    count = F.aggregate(
        blocks,
        F.struct(F.lit("").alias("last"), F.lit(0).alias("n")),
        lambda done, block: F.struct(
            block["last"].alias("last"),
            (
                done["n"]
                + ((done["last"] != "") & ~F.concat(done["last"], block["first"]).isin(*LEGAL_PAIRS)).cast("int")
            ).alias("n"),
        ),
    )
    return count["n"]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id, sha256 of the lines ``role:text`` of each conversation, from ``Repair.repaired``.

    A digest runs over its whole text in order, so one task reads a
    conversation, row by row, and holds none of it.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = running = None
        done: list[tuple] = []
        kind = pa.null()
        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if running is not None and conv == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, sha256()
                running.update(line)
            if done:
                ids, found = zip(*done, strict=True)
                yield pa.record_batch({"conv_id": pa.array(ids, kind), "sha256": pa.array(found)})
                done = []
        if running is not None:
            yield pa.record_batch({"conv_id": pa.array([current], kind), "sha256": pa.array([running.hexdigest()])})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .select("conv_id", "line")
        .mapInArrow(digest, f"conv_id {kind}, sha256 string")
    )
