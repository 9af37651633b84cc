"""Page identity of a title, as used by graph ranking.

The page key is the title lower-cased with the default Unicode case mapping,
with every U+0020 space deleted. The 32-bit page id is the classic
31-multiplier string hash of that key over UTF-16 code units, read as a
signed 32-bit integer. Distinct keys can share an id (``an`` and ``c0`` do).

Titles are encoded as UTF-16 by Spark; whole Arrow batches are hashed at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def page_key(title: Column) -> Column:
    """Lower-cased title with every U+0020 removed."""
    return F.replace(F.lower(title), F.lit(" "), F.lit(""))


def _hash_units(texts: pa.Array) -> pa.Array:
    """The hash of every UTF-16BE text: the sum of its units, each times 31 to the power of those after it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, "<i8")[texts.offset : texts.offset + len(texts) + 1] // 2
    units = np.frombuffer(data or b"", ">u2", count=bounds[-1])[bounds[0] :].astype("u4")
    bounds = bounds - bounds[0]
    lengths = np.diff(bounds)
    # Unsigned 32-bit numbers wrap around, as the hash does.
    powers = np.cumprod(np.r_[1, np.full(lengths.max(initial=0), 31)].astype("u4"), dtype="u4")
    after = np.repeat(bounds[1:], lengths) - 1 - np.arange(len(units))
    sums = np.r_[np.zeros(1, "u4"), np.cumsum(units * powers[after], dtype="u4")]
    hashes = (sums[bounds[1:]] - sums[bounds[:-1]]).view("i4").astype("i8")
    return pa.array(hashes, mask=texts.is_null().to_numpy(zero_copy_only=False))


@F.arrow_udf(LongType())
def _hash_utf16(texts: pa.Array) -> pa.Array:
    return _hash_units(texts)


# Equal texts have equal hashes, but Spark would move a deterministic function into filters and compute it again there.
_hash_once = _hash_utf16.asNondeterministic()


def string_hash32(s: Column) -> Column:
    """Signed 32-bit 31-multiplier hash over the UTF-16 units of ``s``."""
    return _hash_once(F.encode(s, "UTF-16BE"))


def page_id(title: Column) -> Column:
    """32-bit page id (bigint) of a title."""
    return string_hash32(page_key(title))
