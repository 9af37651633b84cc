"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Documents longer than a sequence are cut into pieces. Pieces are dealt into
groups of equal number, and each group is packed by itself: every piece goes
to the fullest sequence that has room for it, longest pieces first. A local
search then empties the sequences that are left underfull: it moves a piece,
or exchanges one for one or two for one, whenever that makes full sequences
fuller and the emptiest one emptier.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tallyrank.llm.token_store import BYTE_LETTERS, MARKS
from tallyrank.sources.scratch import store

# Pieces packed together; a group leaves one sequence underfull at most, if short pieces are common.
_GROUP = 16_384
# The local search ends once so many sequences in a row could not be emptied.
_PATIENCE = 40
# Texts are encoded together up to this size.
_BYTES_AT_ONCE = 32_000_000

# How a lower-casing tokenizer tells words apart. White space separates them and gives no token.
_WORDS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class SpacedEncoder(dict):
    """Token ids of texts, encoding each run of characters without white space once.

    For tokenizers that drop white space; others get whole texts. As a
    mapping it holds the ids, as bytes, of up to ``remembered`` runs.
    """

    def __init__(self, tokenizer: str, remembered: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model, self.remembered = self.tokenizer.model, remembered
        spec = json.loads(tokenizer)
        split = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.spaced = (
            split.get("pattern") == {"Regex": _WORDS_APART}
            and split["invert"]
            and steps == ["NFC", "Replace", "Lowercase"]
        )

    def __missing__(self, run: str) -> bytes:
        if len(self) > self.remembered:
            self.clear()
        letters = run.rstrip(MARKS)
        if letters.isalpha() and max(letters) < "\u0250" and "\u0130" not in letters:
            # Latin letters are one unit for the model, in any case, and marks after them another.
            word = letters.lower()
            if word != run:
                ids = self[word] + (self[run[len(word) :]] if len(word) < len(run) else b"")
            else:
                units = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = array("I", [u.id for u in self.model.tokenize(units)]).tobytes()
        else:
            ids = self.whole(run)
        self[run] = ids
        return ids

    def whole(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found[0].ids).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if not self.spaced:
            return [self.whole(t.as_py()) for t in texts]
        runs = pc.ascii_split_whitespace(texts)
        coded = runs.flatten().dictionary_encode()
        known = [self[run] for run in coded.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids = np.frombuffer(b"".join(known), "<u4")
        run = coded.indices.to_numpy()
        # Lay the ids of all runs end to end, in the order of the texts.
        length = sizes[run]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
        shift = (np.cumsum(sizes) - sizes)[run] - ends[:-1]
        ids = ids[np.arange(ends[-1]) + np.repeat(shift, length)]
        bounds = ends[runs.offsets.to_numpy()]
        return [ids[a:b].tobytes() for a, b in pairwise(bounds.tolist())]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``_BYTES_AT_ONCE`` bytes, or of one text."""
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, done + _BYTES_AT_ONCE, "right")))
        yield texts.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, remembered: int) -> SpacedEncoder:
    """The encoder that all tasks of a Python worker share."""
    return SpacedEncoder(tokenizer, remembered)


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, remembered: int = 200_000
) -> DataFrame:
    """doc_id, piece, start, length, ids: the token ids of ``docs`` (doc_id, text) in pieces.

    ``end_id`` follows every document, so a null or empty text is one piece of
    length 1. Only documents of over ``capacity`` ids are cut; all pieces but
    their last are full. ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_file`` is read by the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, remembered)
        for batch in batches:
            at = 0
            for texts in _slices(batch.column("text")):
                docs = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                rows = []
                for i, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start : start + 4 * capacity]
                        rows.append((i, number, start // 4, len(piece) // 4, piece))
                doc, number, start, length, piece = zip(*rows, strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": docs.take(pa.array(doc)),
                        "piece": pa.array(number, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array(length, pa.int64()),
                        "ids": pa.array(piece, pa.binary()),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of the lengths can go below.

    For every length x up to half the capacity: longer pieces than half take a
    sequence each, and those of x and more share what room these leave.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    x = np.arange(half + 1)
    below = np.maximum(x - 1, 0)
    short = total[half] - np.where(x > 0, total[below], 0)
    # Long pieces with room for x or more.
    roomy = number[capacity - x] - number[half]
    room = roomy * capacity - (total[capacity - x] - total[half])
    return int(number[-1] - number[half] + np.max(np.maximum(0, -((room - short) // capacity))))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence of each piece: the fullest one with room for it, longest pieces first."""
    home = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = sequences = 0  # bit r of ``rooms``: some sequence has room for r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            home[i] = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, home[i] = capacity, sequences
            sequences += 1
        if left := room - length:
            with_room[left].append(int(home[i]))
            rooms |= 1 << left
    return home


class LocalSearch:
    """Exchanges between underfull sequences that empty one after the other.

    Every exchange raises the sum of squared fills, so the search ends.
    """

    def __init__(self, lengths: np.ndarray, home: np.ndarray, capacity: int):
        self.lengths, self.home, self.capacity = lengths.tolist(), home, capacity
        self.fill = np.bincount(home, weights=lengths).astype(np.int64)
        self.pieces: dict[int, list[int]] = {}
        for piece in np.flatnonzero(self.fill[home] < capacity).tolist():
            self.pieces.setdefault(int(home[piece]), []).append(piece)
        # Up to two pieces of one sequence: their sum, the sequence, and both pieces or -1.
        self.sets = np.concatenate([np.zeros((0, 4), np.int64), *map(self._sets_of, self.pieces)])

    def _sets_of(self, sequence: int) -> np.ndarray:
        alike: dict[int, list[int]] = {}
        for piece in self.pieces[sequence]:
            alike.setdefault(self.lengths[piece], []).append(piece)
        one = [(n, sequence, own[0], -1) for n, own in alike.items()]
        two = [(a[0] + b[0], sequence, a[2], b[2]) for a, b in combinations(one, 2)]
        two += [(2 * n, sequence, *own[:2]) for n, own in alike.items() if len(own) > 1]
        return np.array([(0, sequence, -1, -1), *one, *two], np.int64)

    def run(self, least: int) -> np.ndarray:
        """Sequence of each piece once only ``least`` are left, or no more can be emptied."""
        left, failures = len(self.fill), 0
        tried: set[int] = set()
        while left > least and failures < _PATIENCE and len(tried) < len(self.pieces):
            source = min(self.pieces.keys() - tried, key=self.fill.__getitem__)
            while self._exchange(source):
                pass
            if source in self.pieces:
                tried.add(source)
                failures += 1
            else:
                left -= 1
                failures = 0
                tried.clear()
        return self.home

    def _exchange(self, source: int) -> bool:
        """Make the exchange with ``source`` that raises the squared fills most; False if none does."""
        if source not in self.pieces:
            return False
        mine = self.sets[:, 1] == source
        own, others = self.sets[mine][1:], self.sets[~mine]
        best, chosen = 0, None
        # One piece for none, one or two; two pieces for one.
        for give, take in ((own[own[:, 3] < 0], others), (own[own[:, 3] >= 0], others[others[:, 3] < 0])):
            if not len(give) or not len(take):
                continue
            give = give[np.argsort(give[:, 0], kind="stable")]
            fill = self.fill[take[:, 1]]
            at = np.searchsorted(give[:, 0], take[:, 0] + self.capacity - fill, "right") - 1
            moved = np.where(at >= 0, give[at, 0] - take[:, 0], 0)
            gain = np.where(moved > 0, moved * (fill - self.fill[source] + moved), 0)
            top = int(np.argmax(gain))
            if gain[top] > best:
                best, chosen = gain[top], (give[at[top]].tolist(), take[top].tolist())
        if chosen is None:
            return False
        (given, _, *gives), (taken, target, *takes) = chosen
        for pieces, start, end in ((gives, source, target), (takes, target, source)):
            for piece in pieces:
                if piece >= 0:
                    self.pieces[start].remove(piece)
                    self.pieces[end].append(piece)
                    self.home[piece] = end
        self.fill[target] += given - taken
        self.fill[source] -= given - taken
        kept = [self.sets[(self.sets[:, 1] != source) & (self.sets[:, 1] != target)]]
        for sequence in (source, target):
            if 0 < self.fill[sequence] < self.capacity:
                kept.append(self._sets_of(sequence))
            else:
                del self.pieces[sequence]
        self.sets = np.concatenate(kept)
        return True


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (any number) and offset of each piece, in as few sequences as the search finds."""
    home = best_fit(lengths, capacity)
    least = least_sequences(lengths, capacity)
    if len(home) and home.max() + 1 > least:
        home = LocalSearch(lengths, home, capacity).run(least)
    order = np.argsort(home, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    first = np.flatnonzero(np.diff(home[order], prepend=-1))
    offsets = np.empty_like(starts)
    offsets[order] = starts - np.repeat(starts[first], np.diff(first, append=len(home)))
    return home, offsets


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence each goes to, and where it begins there.

    ``pieces`` has a column ``length``, from 1 to ``capacity``; all other
    columns are kept. Sequences have no gaps. Pieces are dealt out by turns,
    whatever they hold, so a task packs about as many as any other.
    """
    pieces = store(pieces, "pieces").df
    groups = max(1, -(-pieces.count() // _GROUP))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        home, offset = pack_lengths(np.concatenate([b.column("length").to_numpy() for b in batches]), capacity)
        home += TaskContext.get().partitionId() << 32
        at = 0
        for batch in batches:
            here = slice(at, at := at + len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home[here]), pa.array(offset[here])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    kinds = T.StructType(
        [*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    return pieces.repartition(groups).mapInArrow(place, kinds)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """sequence_id, length, ids: the token ids of each sequence, from pieces with ``ids`` that were packed."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"),
        )
    )
