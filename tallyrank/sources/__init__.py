"""Readers of raw tables and text, and writers of reports and tables."""

from tallyrank.sources.articles import (
    classify_dump_lines,
    line_validation,
    quarantine_of,
    read_articles,
)
from tallyrank.sources.sinks import write_counts, write_rank_report, write_table
from tallyrank.sources.tables import SCHEMAS, read_table
from tallyrank.sources.text import (
    dictionary_tokens,
    read_dictionary,
    read_text_lines,
    read_title_list,
    split_text_lines,
    title_set,
)

__all__ = [
    "SCHEMAS",
    "classify_dump_lines",
    "dictionary_tokens",
    "line_validation",
    "quarantine_of",
    "read_articles",
    "read_dictionary",
    "read_table",
    "read_text_lines",
    "read_title_list",
    "split_text_lines",
    "title_set",
    "write_counts",
    "write_rank_report",
    "write_table",
]
