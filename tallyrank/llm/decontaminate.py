"""Benchmark decontamination: find windows of test items inside training texts.

Words are those of ``texts.letter_digit_words``. Every run of ``window``
consecutive words of an item is a window; an item with fewer words is one
window. The windows' hashes form a set that every task gets. Texts are
scanned word by word against it, and each hit is verified word for word.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.texts import letter_digit_words, utf8

HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>>"


_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - 22)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring runs of words as one."""
    value = left[: len(right)] * _MIX + right[: len(left)]
    return value ^ (value >> np.uint64(29))


class WindowIndex:
    """The windows of all test items in flat arrays.

    ``ids`` holds the word numbers of all items end to end. For each length of
    a window there are the hashes in order, the place in ``ids`` where each
    begins, and a table that marks the first bits of all hashes. That takes
    about 16 bytes for a word, besides the distinct words themselves.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int = 10):
        self.numbers: dict[bytes, int] = {}
        self.items, parts = [], [np.zeros(0, np.int32)]
        for item, text in items:
            words = letter_digit_words(text)
            if words:
                self.items.append(item)
                found = (self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
                parts.append(np.fromiter(found, np.int32, len(words)))
        self.ids = np.concatenate(parts)
        lengths = np.array([len(p) for p in parts[1:]], np.int64)
        ends = np.cumsum(lengths)
        self.first = ends - lengths
        # How many words of the item are left from each place on.
        left = np.repeat(ends, lengths) - np.arange(len(self.ids))
        widths = np.repeat(np.minimum(lengths, window), lengths)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(widths).tolist():
            places = np.flatnonzero((widths == n) & (left >= n))
            hashes = self._hashes(self.ids, n)[places]
            order = np.argsort(hashes)
            marks = np.zeros(2**22, bool)
            marks[hashes >> _SHIFT] = True
            self.windows[n] = hashes[order], places[order].astype(np.int32), marks

    @staticmethod
    def _hashes(ids: np.ndarray, n: int) -> np.ndarray:
        """Hash of the ``n`` ids from each position on, joined from hashes of 1, 2, 4, ... ids."""
        part, width, total, done = ids.astype(np.uint64) * _MIX, 1, None, 0
        while True:
            if n & width:
                total = part if total is None else _joined(total, part[done:])
                done += width
            if done == n:
                return total[: len(ids) - n + 1]
            part, width = _joined(part, part[width:]), 2 * width

    def scan(self, text: bytes) -> tuple[int, int, set[str]]:
        """Number of words, number of words inside windows, and the items that occur."""
        words = letter_digit_words(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        edges = np.zeros(len(ids) + 1, np.int64)
        items: set[str] = set()
        for n, (known, places, marks) in self.windows.items():
            if len(ids) < n:
                continue
            hashes = self._hashes(ids, n)
            maybe = np.flatnonzero(marks[hashes >> _SHIFT] & (ids[: len(hashes)] > 0))
            first, last = (np.searchsorted(known, hashes[maybe], side) for side in ("left", "right"))
            alike = np.flatnonzero(first < last)
            for at, a, b in zip(*(x[alike].tolist() for x in (maybe, first, last)), strict=True):
                equal = [p for p in places[a:b].tolist() if np.array_equal(self.ids[p : p + n], ids[at : at + n])]
                if equal:
                    items.update(self.items[i] for i in np.searchsorted(self.first, equal, "right") - 1)
                    edges[at] += 1
                    edges[at + n] -= 1
        return len(ids), int(np.count_nonzero(np.cumsum(edges))), items


def benchmark_index(items: DataFrame, window: int = 10, max_bytes: int = 64_000_000) -> WindowIndex:
    """The window index of ``items`` (item_id, text).

    Test sets are small and do not grow with the training data; a set of over
    ``max_bytes`` of text is refused before anything is gathered, and can be
    scanned for in parts. Rows without item_id or text are ignored.
    """
    items = items.where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"{size} bytes of test items; scan for at most {max_bytes} at a time")
    rows = items.select(F.col("item_id").cast("string"), utf8(items["text"])).collect()
    return WindowIndex([(item, bytes(text)) for item, text in rows], window)


def benchmark_hits(text: Column | str, index: WindowIndex, spark) -> Column:
    """n_words, n_hit and the sorted ``items`` of each text, as a struct; null has no words."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        index = shared.value
        found = [index.scan(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([f[1] for f in found], pa.int64()),
                pa.array([sorted(f[2]) for f in found], pa.list_(pa.string())),
            ],
            ["n_words", "n_hit", "items"],
        )

    return hits(utf8(text))


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that contain a window of a test item.

    Documents without text, and all columns, are kept as they are.
    """
    index = benchmark_index(items, window)
    found = benchmark_hits(docs["text"], index, docs.sparkSession)
    return docs.where(found["n_hit"] == 0)
