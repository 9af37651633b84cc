"""Column expressions: tokenizers, dump-record parsing, link extraction and page ids."""

from tallyrank.functions.articles import dump_fields, link_targets, parsed_id, trim_control
from tallyrank.functions.pages import page_id, page_key, string_hash32
from tallyrank.functions.tokens import (
    adjacent_pairs,
    bigrams,
    boundary_tokens,
    split_lines,
    whitespace_tokens,
)

__all__ = [
    "adjacent_pairs",
    "bigrams",
    "boundary_tokens",
    "dump_fields",
    "link_targets",
    "page_id",
    "page_key",
    "parsed_id",
    "split_lines",
    "string_hash32",
    "trim_control",
    "whitespace_tokens",
]
