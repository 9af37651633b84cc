"""Text columns as UTF-8 bytes, and the two word definitions that the operators share.

Operators read texts as bytes: ``bytes.lower`` folds exactly A-Z, and
``bytes.split`` cuts exactly at space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.sources.tables import table_path

# Space, tab, LF, VT, FF and CR, as a regular expression.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NO_WHITE_SPACE = r"[^\x20\x09-\x0D]+"

# Lower-cases A-Z and blanks ASCII characters other than letters and digits.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """All columns of a table of the data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def utf8(text: Column | str) -> Column:
    """The text as bytes; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def letter_digit_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of all other non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()
