"""Removal of passages that occur more than once, from sorted samples of the texts' suffixes.

Every window of ``length`` bytes is assigned to one suffix that starts inside
it: the one whose first ``GRAM`` bytes have the least hash in the window.
Equal windows have equal such suffixes at the same place, so only about one
suffix in 75 is sampled, and the rest is induced from these:

1. The samples are dealt out and sorted by their first bytes; those that no
   other sample shares are dropped, with all windows assigned to them.
2. The others are sorted with the bytes after and before them, and neighbours
   get their common-prefix values in both directions. From these follows, for
   every window around a sample, whether another text has the same.

Spark's external sort carries the samples between the steps, so memory is
bounded by its batches, whatever the size of the collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.texts import utf8
from tallyrank.operators.components import splittable
from tallyrank.sources.scratch import store

GRAM = 50
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK = 1 << 22  # bytes of a text that are sampled at a time
_PLACE = np.uint64((1 << 24) - 1)


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, in a few passes over the text."""
    n = len(data)
    if len(_POWERS[0]) < n:
        _POWERS[:] = [_powers(f, 2 * n) for f in (_FACTOR, pow(_FACTOR, -1, 2**64))]
    up, down = _POWERS
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:n], out=sums[1:])
    value = (sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1]
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


_POWERS = [_powers(f, 1 << 16) for f in (_FACTOR, pow(_FACTOR, -1, 2**64))]


def samples(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """key, first, at, last of the sampled suffixes of a text, in blocks.

    The suffix at ``at`` stands for the windows that start at ``first`` to
    ``last``; ``key`` is the hash of its first bytes.
    """
    grams = length - GRAM + 1
    for start in range(0, max(0, len(text) - length + 1), _BLOCK):
        data = np.frombuffer(text, np.uint8, min(_BLOCK + length - 1, len(text) - start), start)
        hashes = _gram_hashes(data)
        # The place in the last bits makes the first of equal hashes the least.
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= grams:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < grams:
            least = np.minimum(least[: width - grams], least[grams - width :])
        new = np.flatnonzero(least[1:] != least[:-1]) + 1
        first = np.concatenate([[0], new])
        last = np.concatenate([new, [len(least)]]) - 1
        at = (least[first] & _PLACE).astype(np.int64)
        yield hashes[at].view(np.int64), first + start, at + start, last + start


def _common(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of byte rows, and how many bytes each shares with the one before it."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), kind="stable")
    ordered = rows[order]
    differ = np.ones((len(rows), rows.shape[1] + 1), bool)
    differ[1:, :-1] = ordered[1:] != ordered[:-1]
    shared = differ.argmax(axis=1)
    shared[:1] = 0
    return order, shared


def repeated_windows(
    keys: np.ndarray, texts: list[bytes], lefts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each text that another text of the same key has too; -1 if none.

    A text holds all windows around one sample, which starts after ``left``
    bytes. Two windows are equal if their bytes from the sample on are, and
    those before it. Sorted by either, equal ones lie side by side, with
    common-prefix values of at least their length.
    """
    n, reach = len(texts), length - GRAM
    head = keys.astype(">i8").view(np.uint8).reshape(n, 8)
    after, before = np.zeros((n, length), np.uint8), np.zeros((n, reach), np.uint8)
    for i, (text, left) in enumerate(zip(texts, lefts.tolist(), strict=True)):
        data = np.frombuffer(text, np.uint8)
        right = data[left : left + length]
        after[i, : len(right)] = right
        before[i, :left] = data[:left][::-1]
    orders = [_common(np.hstack([head, side])) for side in (after, before)]
    windows = np.array([len(t) for t in texts]) - length
    first, last = np.full(n, -1), np.full(n, -1)
    names = np.zeros((2, n), np.int64)
    for offset in range(reach + 1):
        active = np.flatnonzero((lefts >= offset) & (lefts - windows <= offset))
        if not len(active):
            continue
        for name, (order, shared), depth in zip(names, orders, (length - offset, offset), strict=True):
            name[order] = np.cumsum(shared < 8 + depth)
        _, group, size = np.unique(
            names[0, active] * (n + 1) + names[1, active], return_inverse=True, return_counts=True
        )
        again = active[size[group] > 1]
        first[again] = lefts[again] - offset
        last[again] = np.where(last[again] < 0, lefts[again] - offset, last[again])
    return first, last


def _compare(batches: Iterator[pa.RecordBatch], length: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """``repeated_windows`` over rows sorted by key, some whole keys at a time."""

    def result(rows: pa.Table) -> pa.RecordBatch:
        first, last = repeated_windows(
            rows["key"].to_numpy(), rows["around"].to_pylist(), rows["left"].to_numpy(), length
        )
        found = np.flatnonzero(first >= 0)
        names = {c: rows[c].to_numpy()[found] for c in ("key", "context")}
        return pa.record_batch(names | {"from": first[found], "to": last[found]})

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if len(held) >= at_once:
            keys = held["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield result(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and len(held):
        yield result(held)


def _crowded(contexts: DataFrame, length: int) -> DataFrame:
    """The same result for keys with too many texts for one task: their windows are dealt out."""
    windows = contexts.select(
        "key",
        "context",
        "around",
        F.explode(F.sequence(F.lit(0), F.length("around") - length)).alias("start"),
    ).select("key", "context", "start", F.substring("around", F.col("start") + 1, F.lit(length)).alias("w"))
    windows = windows.select("key", "context", "start", F.sha2("w", 256).alias("w"))
    again = windows.groupBy("w").count().where("count > 1").select("w")
    return (
        windows.join(splittable(again), "w")
        .groupBy("key", "context")
        .agg(F.min("start").cast("long").alias("from"), F.max("start").cast("long").alias("to"))
    )


def repeated_ranges(texts: DataFrame, length: int = 200, task_texts: int = 20_000) -> DataFrame:
    """id, ranges: where each text of ``texts`` (id, text as bytes) repeats what occurs elsewhere.

    ``ranges`` is an array of (start, end) in bytes; they may overlap. Every
    ``id`` must be unique or stand for equal texts. Texts without a repeated
    window have no row.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("id"), batch.column("text"), strict=True):
                data = text.as_py()
                for key, first, at, last in samples(data, length):
                    ends = zip(first.tolist(), last.tolist(), strict=True)
                    context = [xxhash.xxh3_64_intdigest(data[a : b + length]) for a, b in ends]
                    yield pa.record_batch(
                        {
                            "id": pa.repeat(name, len(key)),
                            "key": key,
                            "context": np.array(context, np.uint64).view(np.int64),
                            "first": first,
                            "left": at - first,
                            "last": last,
                        }
                    )

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins the short batches of single texts."""
        held, rows = [], 0
        for batch in sample(batches):
            held.append(batch)
            rows += len(batch)
            if rows >= 20_000:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, rows = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    kind = texts.schema["id"].dataType.simpleString()
    sampled = texts.mapInArrow(
        batched, f"id {kind}, key long, context long, first long, left long, last long"
    )
    # All samples of a key alike: their windows repeat. Else their texts must be compared.
    keys = (
        sampled.groupBy("key")
        .agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed"))
        .where("n > 1")
        .drop("n")
    )
    shared = store(sampled.join(splittable(keys), "key"), "samples")
    mixed = shared.df.where("mixed")
    contexts = store(
        texts.join(
            splittable(
                mixed.groupBy("id").agg(
                    F.collect_set(F.struct("key", "context", "first", "left", "last")).alias("found")
                )
            ),
            "id",
        )
        .select("text", F.explode("found").alias("found"))
        .select(
            "found.key",
            "found.context",
            "found.left",
            F.substring(
                "text",
                (F.col("found.first") + 1).cast("int"),
                (F.col("found.last") - F.col("found.first") + length).cast("int"),
            ).alias("around"),
        )
        .distinct(),
        "contexts",
    )
    crowds = store(
        contexts.df.groupBy("key").count().where(F.col("count") > task_texts).select("key"), "crowds"
    )
    compared = (
        contexts.df.join(crowds.df, "key", "left_anti")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda b: _compare(b, length, task_texts), "key long, context long, from long, to long")
        .union(_crowded(contexts.df.join(crowds.df, "key", "left_semi"), length))
    )
    # Texts around a sample that occur twice as a whole repeat from end to end.
    copies = mixed.groupBy("key", "context").agg(
        F.count("*").alias("n"), F.max(F.col("last") - F.col("first")).alias("to")
    )
    found = (
        compared.union(copies.where("n > 1").select("key", "context", F.lit(0).cast("long"), "to"))
        .groupBy("key", "context")
        .agg(F.min("from").alias("from"), F.max("to").alias("to"))
    )
    start, end = F.col("first") + F.col("from"), F.col("first") + F.col("to") + length
    return (
        mixed.join(splittable(found), ["key", "context"])
        .select("id", start.alias("start"), end.alias("end"))
        .union(shared.df.where("not mixed").select("id", "first", F.col("last") + length))
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )


def without_ranges(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without all bytes in ``ranges``, and the number of gaps that this leaves."""
    kept, at, gaps = [], 0, 0
    end = None
    for start, stop in sorted(ranges):
        if end is None or start > end:
            gaps += 1
            kept.append(text[at:start])
        end = stop if end is None else max(end, stop)
        at = end
    kept.append(text[at:])
    return b"".join(kept), gaps


def without_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept of every row of ``docs`` (doc_id, text).

    Every byte goes that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same text or another; ``kept`` has the other
    bytes (a character may be cut). Null and empty texts stay empty. Repeated
    rows are copies of each other, so their texts go. Other columns are
    ignored.
    """
    texts = docs.select("doc_id", utf8(docs["text"]).alias("text")).withColumn(
        "id", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    ranges = repeated_ranges(texts.select("id", "text"), length)

    @F.arrow_udf("struct<kept: binary, n_spans: bigint>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        found = []
        for text, some in zip(texts, ranges, strict=True):
            some = [(r["start"], r["end"]) for r in some.as_py() or []]
            found.append(without_ranges(text.as_py(), some))
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int64())],
            ["kept", "n_spans"],
        )

    n_bytes = F.length("text").cast("long")
    return (
        texts.join(splittable(ranges), "id", "left")
        .select("doc_id", n_bytes.alias("n_bytes"), cut("text", "ranges").alias("cut"))
        .select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.length("cut.kept")).alias("n_removed"),
            "cut.n_spans",
            "cut.kept",
        )
    )
