"""Column expressions that cut text into tokens.

Two tokenizers are kept apart on purpose:

* whitespace tokens: maximal runs of characters other than space, tab, LF,
  CR and form feed (the delimiter set of a classic string tokenizer).
  Vertical tab and no-break space are ordinary characters here.
* word-boundary tokens: runs of word characters (Unicode letters, decimal
  digits, non-spacing marks, underscore) and the runs between them, with
  whitespace trimmed where a between-run touches a word run.

Everything is a built-in Spark expression, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of whitespace tokens: space, tab, LF, CR, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# A word run, with the whitespace (space, tab, LF, VT, FF, CR) touching it.
WORD_RUN = r"[ \t\n\x0B\f\r]*([\p{L}\p{Nd}\p{Mn}_]+)[ \t\n\x0B\f\r]*"

# Line breaks of a line-oriented text reader: CR LF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def whitespace_tokens(line: Column) -> Column:
    """array<string> of the whitespace tokens of ``line``; null gives []."""
    return F.coalesce(
        F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN), 0),
        F.array().cast("array<string>"),
    )


def adjacent_pairs(tokens: Column) -> Column:
    """array<struct<first,second>> of adjacent token pairs within one array."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, n),
        F.slice(tokens, 2, n),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )


def bigrams(tokens: Column) -> Column:
    """array<string> of adjacent pairs written as ``first second``."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, n),
        F.slice(tokens, 2, n),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def boundary_tokens(line: Column) -> Column:
    """array<string> of word-boundary tokens of a single line.

    Each word run is isolated between LF marks (a line record holds no LF),
    swallowing the whitespace that touches it; splitting on LF then yields
    the word runs and the between-runs, and empty pieces are dropped.
    """
    marked = F.regexp_replace(line, WORD_RUN, "\n$1\n")
    pieces = F.split(marked, "\n")
    return F.coalesce(
        F.filter(pieces, lambda p: p != F.lit("")),
        F.array().cast("array<string>"),
    )


def word_runs(text: Column) -> Column:
    """array<string> of the runs of word characters in ``text``, each lower-cased; null gives []."""
    return F.coalesce(
        F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}\p{Mn}_]+"), 0), F.lower),
        F.array().cast("array<string>"),
    )


def split_lines(text: Column) -> Column:
    """array<string> of the lines of a stored text, as a line reader yields them.

    A final break does not start an extra empty line; null or empty text
    gives no lines.
    """
    n = F.length(text)
    body = (
        F.when(text.endswith("\r\n"), F.substring(text, F.lit(1), n - 2))
        .when(text.endswith("\n") | text.endswith("\r"), F.substring(text, F.lit(1), n - 1))
        .otherwise(text)
    )
    return F.when(
        text.isNull() | (text == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(body, LINE_BREAK, -1))
