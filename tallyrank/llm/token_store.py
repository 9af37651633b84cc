"""Token ids of documents as flat binary shards with constant-time access by key.

A store is a folder of shards in ascending key order. A shard has two files:

* ``*.ids``: the raw little-endian token ids of its documents, end to end;
* ``*.index``: a minimal perfect hash of its keys. The slot of a key holds a
  fingerprint, which rejects keys that are not stored, and the rows of the
  key; ``bounds`` holds where the ids of each row begin and end.

The table ``shards`` lists the files with their key ranges. It names only
files of tasks that Spark committed, so a task that ran twice or died on a
lost executor leaves nothing that a reader would see.
"""

from __future__ import annotations

import io
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Documents without a key are stored under the smallest integer, before all others.
NO_KEY = -(2**63)
# Longer white space is cut at its end only; two line breaks, or a break and a space, are two units.
_RUN = re.compile(r"\s\s+")
# Byte-level tokenizers write bytes without a visible character as letters from U+0100 on.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder that all machines share.

    ``s3a`` and ``s3n`` are Hadoop's names of the scheme ``s3``.
    """
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        path = "/" + rest.lstrip("/")
    elif scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    return fs.FileSystem.from_uri(path)


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """A well-mixed 64-bit value of each integer key; different keys never share one."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash: distinct integer keys to 0 .. n - 1.

    Keys that fall alone on a place of a bit array are settled there; the
    others go on to the next, smaller array. The slot of a key is the number
    of settled places before its own, over all arrays.
    """

    SPARE = 2

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []
        settled = 0
        for words in levels:
            counts = np.bitwise_count(words).astype(np.int64)
            self.before.append(settled + np.cumsum(counts) - counts)
            settled += int(counts.sum())

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 64 * -(-cls.SPARE * len(keys) // 64)
            place = mixed(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; keys that were not hashed get any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before, strict=True)):
            place = mixed(keys[open_], level) % np.uint64(64 * len(words))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            value = words[word]
            hit = (value >> bit) & np.uint64(1) == 1
            below = value & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[hit]] = (before[word] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1_000_003) >> np.uint64(32)).astype(np.uint32)


class _Words(dict):
    """Token ids, as bytes, of the words met so far that stand after ``space`` (or after none)."""

    def __init__(self, tokenizer: Tokenizer, code: str, space: str, remembered: int):
        self.remembered = remembered
        self.tokenizer, self.model, self.code, self.space = tokenizer, tokenizer.model, code, space
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.remembered:
            # Frequent words come back from the older half when they are met again.
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            letters = word.rstrip(MARKS)
            if not letters.isalpha() or not letters.isascii() and max(letters) >= "\u0250":
                ids = self.whole(self.space + word)
            elif len(letters) < len(word):
                # Marks after letters are a unit of their own.
                ids = self[letters] + self.whole(word[len(letters) :])
            else:
                # One run of Latin letters is one unit of the tokenizer's model.
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
                units = self.model.tokenize("\u0120" + letters if self.space else letters)
                ids = array(self.code, [u.id for u in units]).tobytes()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array(self.code, found[0].ids).tobytes()


class CachedEncoder:
    """Token ids of texts, as bytes, encoding each distinct word once.

    For byte-level tokenizers that split words together with one leading
    space: a text can be cut before a space or around a line break without
    changing its ids, unless more white space (or the end of the text) stands
    there. Texts with such white space, and tokenizers of other kinds, are
    encoded whole.
    """

    def __init__(self, tokenizer: str, dtype: str, remembered: int = 500_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        code = {"<u2": "H", "<u4": "I"}[dtype]
        self.first, self.others = (
            _Words(self.tokenizer, code, space, remembered) for space in ("", " ")
        )
        self.line_break = self.first.whole("\n")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = '"pre_tokenizer":{"type":"ByteLevel","add_prefix_space":false' in tokenizer
        self.by_word &= '"normalizer":null' in tokenizer

    def encode(self, text: str) -> bytes:
        doubtful = (
            text[-2:].isspace()
            or any(run not in ("\n\n", "\n ") for run in _RUN.findall(text))
            or any(token in text for token in self.special)
        )
        if doubtful or not self.by_word:
            return self.first.whole(text)
        lines = []
        for line in text.split("\n"):
            first, *others = line.split(" ")
            ids = b"".join(map(self.others.__getitem__, others))
            lines.append(self.first[first] + ids if first else ids)
        return self.line_break.join(lines)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, dtype: str, remembered: int) -> CachedEncoder:
    """The encoder that all tasks of a Python worker share."""
    return CachedEncoder(tokenizer, dtype, remembered)


SHARD = "shard long, name string, least long, most long, n_rows long, n_ids long, dtype string"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int | None = None,
    shards: int | None = None,
    remembered: int = 500_000,
) -> None:
    """Encode ``text`` of ``docs`` and write the ids in ascending ``doc_id`` order.

    ``end_id`` is added after every document. Null texts count as empty;
    documents without doc_id come first, under ``NO_KEY``; rows that repeat a
    doc_id are stored one after another, in order of their texts. ``path``
    must be a new folder that all machines share. ``tokenizer_file`` is read
    once by the driver. A Python worker keeps the ids of up to twice
    ``remembered`` words, about 200 bytes each; fewer take less memory and more
    time. Columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    size = max(Tokenizer.from_str(tokenizer).get_vocab_size(), 1 + (end_id or 0))
    dtype = "<u2" if size <= 2**16 else "<u4"
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()
    files, folder = open_folder(path)
    files.create_dir(folder, recursive=True)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex}"
        files, folder = open_folder(path)
        pa.default_memory_pool().release_unused()
        encoder = _encoder(tokenizer, dtype, remembered)
        keys, lengths = [], [np.zeros(1, np.int64)]
        with files.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                sizes = []
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py()) + end
                    out.write(ids)
                    sizes.append(len(ids) // int(dtype[-1]))
                keys.append(batch.column("key").to_numpy())
                lengths.append(np.array(sizes, np.int64))
        key = np.concatenate([np.zeros(0, np.int64), *keys])
        bounds = np.cumsum(np.concatenate(lengths))
        if not len(key):
            files.delete_file(f"{folder}/{name}.ids")
            return
        distinct, first, rows = np.unique(key, return_index=True, return_counts=True)
        hashed = PerfectHash.of(distinct)
        slot = np.argsort(hashed.slots(distinct))
        with files.open_output_stream(f"{folder}/{name}.index") as out:
            buffer = io.BytesIO()
            np.savez(
                buffer,
                bounds=bounds,
                fingerprint=fingerprints(distinct)[slot],
                first=first[slot],
                rows=rows[slot],
                **{f"level{i}": words for i, words in enumerate(hashed.levels)},
            )
            out.write(buffer.getbuffer())
        row = (number, name, int(key[0]), int(key[-1]), len(key), int(bounds[-1]), dtype)
        yield pa.RecordBatch.from_pylist(
            [dict(zip([c.split()[0] for c in SHARD.split(", ")], row, strict=True))]
        )

    ordered = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartitionByRange(shards or int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
    ordered.sortWithinPartitions("key", "text").mapInArrow(write_shard, SHARD).write.parquet(
        f"{path}/shards"
    )


class _Shard:
    """An opened shard."""

    def __init__(self, files: fs.FileSystem, folder: str, name: str, dtype: str):
        with files.open_input_file(f"{folder}/{name}.index") as f:
            stored = np.load(io.BytesIO(f.read()))
            self.bounds, self.fingerprint, self.first, self.rows = (
                stored[k] for k in ("bounds", "fingerprint", "first", "rows")
            )
            levels = sum(k.startswith("level") for k in stored.files)
            self.hash = PerfectHash([stored[f"level{i}"] for i in range(levels)])
        self.ids = files.open_input_file(f"{folder}/{name}.ids")
        self.dtype = np.dtype(dtype)

    def get(self, keys: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Key, first id's position and ids (as uint32) of every stored row of the keys."""
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.fingerprint[slots] == fingerprints(keys))
        for key, slot in zip(keys[known], slots[known], strict=True):
            for row in range(self.first[slot], self.first[slot] + self.rows[slot]):
                start, stop = self.bounds[row : row + 2]
                size = self.dtype.itemsize
                raw = self.ids.read_at(int(stop - start) * size, int(start) * size)
                yield key, start, np.frombuffer(raw, self.dtype).astype("<u4").tobytes()


def read_token_store(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, ids of the stored documents whose ids are in ``keys``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` the number
    of ids of all documents before. Keys that are not stored give no row, and
    a repeated doc_id gives all its rows. The keys are dealt out in order, so
    that a task reads about one shard, from front to back; the list of shards
    (one short row each) goes to every task.
    """
    rows = spark.read.parquet(f"{path}/shards").orderBy("shard").collect()
    most = np.array([r["most"] for r in rows], np.int64)
    starts = np.cumsum([0, *(r["n_ids"] for r in rows)])
    names = [(r["name"], r["dtype"]) for r in rows]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = open_folder(path)
        number, shard = -1, None
        for batch in batches:
            key = batch.column("key").to_numpy()
            home = np.searchsorted(most, key)
            for n in np.unique(home[home < len(names)]):
                if n != number:
                    number, shard = n, _Shard(files, folder, *names[n])
                wanted = key[home == n]
                for i in range(0, len(wanted), 1000):
                    found = list(shard.get(wanted[i : i + 1000]))
                    if found:
                        ids, start, payload = zip(*found, strict=True)
                        yield pa.record_batch(
                            {
                                "key": pa.array(ids, pa.int64()),
                                "start": pa.array(start + starts[n], pa.int64()),
                                "ids": pa.array(payload, pa.binary()),
                            }
                        )

    return (
        keys.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key"))
        .distinct()
        .repartitionByRange(max(1, len(names)), "key")
        .sortWithinPartitions("key")
        .mapInArrow(look_up, "key long, start long, ids binary")
        .select(
            F.when(F.col("key") != NO_KEY, F.col("key")).alias("doc_id"),
            "start",
            (F.length("ids") / 4).cast("long").alias("n_tokens"),
            "ids",
        )
    )
