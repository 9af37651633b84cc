"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it is at most this many rows and bytes.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def bounded_broadcast(
    side: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """``broadcast(side)`` when its measured size fits, else ``side`` unchanged.

    The size is measured with one aggregation over the side (rows and the
    bytes of its string columns); a side that is too large is left to a
    shuffle join.
    """
    string_cols = [f.name for f in side.schema.fields if f.dataType.simpleString() == "string"]
    width = F.lit(8)
    for c in string_cols:
        width = width + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    row = side.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("bytes")).first()
    n, nbytes = row["n"], row["bytes"] or 0
    if n <= max_rows and nbytes <= max_bytes:
        return F.broadcast(side)
    return side
