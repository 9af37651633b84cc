"""SimHash near-duplicates: fingerprints, links at few differing bits, and their groups.

Fingerprints are linked through an embedding of per-segment bit counts. A
64-bit fingerprint is cut into 32 segments of two bits, and each segment is
replaced by its number of set bits, written in unary (0 -> 00, 1 -> 01,
2 -> 11). The Manhattan distance of two count vectors is then the number of
differing bits of their embeddings, and never exceeds the distance of the
fingerprints. Vectors within distance ``k`` agree in all but ``k`` of their
bands, so every pair in range meets in a grid cell made of the other bands.
Pairs of a cell are tested by Manhattan distance first, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.texts import utf8
from tallyrank.operators.components import connected_components, splittable
from tallyrank.sources.scratch import store

_LOW_BITS = 0x5555555555555555
_SEGMENTS = 32
# Shingles hashed at a time, so that a very long text needs little memory.
_SHINGLES_AT_ONCE = 200_000


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text: bit b is set if over half of its shingles' hashes have bit b.

    Words are runs without white space, A-Z lower-cased. A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        part = words[start : start + _SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(s, seed) for s in shingles), np.dtype("<u8")
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """``simhash`` of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words, seed) for t in texts], pa.int64())

    return fingerprints(utf8(text))


def unary_counts(fingerprint: Column) -> Column:
    """Per-segment bit counts in unary: low bit = any bit set, high bit = both set."""
    high = F.shiftrightunsigned(fingerprint, 1)
    either = fingerprint.bitwiseOR(high).bitwiseAND(F.lit(_LOW_BITS))
    both = fingerprint.bitwiseAND(high).bitwiseAND(F.lit(_LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_distance: int) -> list[int]:
    """One mask for every choice of the bands on which a pair in range can agree.

    There are twice as many bands as differences allowed, at least ``max_distance + 1``.
    """
    n = max(2 * max_distance, max_distance + 1)
    edges = [round(i * _SEGMENTS / n) * 2 for i in range(n + 1)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(bands, n - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(fingerprints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """A spanning forest of the links within one cell, found breadth first."""
    left = np.arange(len(fingerprints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(fingerprints[left] ^ fingerprints[node]) <= max_distance
            if near.any():
                yield node, left[near]
                queue.extend(left[near])
                left = left[~near]


def _cell_links(cols: list[np.ndarray], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside whole cells; rows of a cell are adjacent."""
    *cell, fingerprint, counts, node = cols
    fingerprint, counts = fingerprint.view(np.uint64), counts.view(np.uint64)
    new = np.ones(len(node), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in cell], axis=0)
    run = np.cumsum(new) - 1
    sizes = np.bincount(run)
    ones, twos = [], []
    # Small cells are compared all at once, row by row at growing offsets.
    small = sizes <= 8
    for lag in range(1, int(sizes[small].max(initial=1))):
        i = np.flatnonzero((run[lag:] == run[:-lag]) & small[run[lag:]])
        i = i[np.bitwise_count(counts[i] ^ counts[i + lag]) <= max_distance]
        i = i[np.bitwise_count(fingerprint[i] ^ fingerprint[i + lag]) <= max_distance]
        ones.append(node[i])
        twos.append(node[i + lag])
    first = np.flatnonzero(new)
    for r in np.flatnonzero(~small):
        rows = slice(first[r], first[r] + sizes[r])
        for one, others in _forest(fingerprint[rows], max_distance):
            twos.append(node[rows][others])
            ones.append(np.full(len(others), node[rows][one]))
    if ones:
        yield pa.record_batch({"one": np.concatenate(ones), "two": np.concatenate(twos)})


def fingerprint_links(nodes: DataFrame, max_distance: int = 3, cell_rows: int = 20_000) -> DataFrame:
    """one, two: links that connect all ``node``s within ``max_distance`` differing bits.

    ``nodes`` has ``node`` (long) and ``fingerprint`` (long), each fingerprint
    once. A cell yields a spanning forest of its links, never all its pairs.
    A cell with more than ``cell_rows`` rows is dealt into blocks, and every
    pair of blocks is compared by a task of its own, so nothing is left out
    and no task holds more than ``cell_rows`` rows of a cell.
    """
    cells = nodes.select(
        "node", "fingerprint", unary_counts(F.col("fingerprint")).alias("counts")
    ).select(
        "*",
        F.posexplode(
            F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in grid_masks(max_distance)))
        ).alias("band", "cell"),
    )
    crowded = store(
        cells.groupBy("band", "cell").count().where(F.col("count") > cell_rows), "crowded"
    )
    blocks = F.coalesce(F.ceil(2 * F.col("count") / cell_rows), F.lit(1)).cast("int")
    dealt = (
        cells.join(crowded.df, ["band", "cell"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block", F.least("own", "other"))
        .withColumn("block2", F.greatest("own", "other"))
    )
    key = ["band", "cell", "block", "block2"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(cols[0]):
                continue
            if held is not None:
                cols = [np.concatenate(pair) for pair in zip(held, cols, strict=True)]
            # The last cell may go on in the next batch.
            last = np.all([c == c[-1] for c in cols[: len(key)]], axis=0)
            cut = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
            held = [c[cut:] for c in cols]
            if cut:
                yield from _cell_links([c[:cut] for c in cols], max_distance)
        if held is not None:
            yield from _cell_links(held, max_distance)

    return (
        dealt.select(*key, "fingerprint", "counts", "node")
        .repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(compare, "one long, two long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, seed: int = 42
) -> DataFrame:
    """doc_id, fingerprint, component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_distance`` differing bits. Null and empty texts have
    fingerprint 0 and link like any other. Equal fingerprints are one node,
    so copies cost one row. Rows without a doc_id get the group of the other
    documents with their fingerprint, else null. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    prints = store(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            fingerprint_column(docs["text"], shingle_words, seed).alias("fingerprint"),
        ),
        "fingerprints",
    )
    nodes = store(prints.df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    links = fingerprint_links(nodes.df.where("node is not null"), max_distance)
    groups = nodes.df.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.df.join(splittable(groups), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    ``settings`` are those of ``near_duplicate_groups``. All columns are
    kept. Rows that share a doc_id stay or go together, and rows without one
    stay.
    """
    groups = near_duplicate_groups(docs, **settings)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")
