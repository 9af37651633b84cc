"""URL filter: allow and block rules in a trie over reversed host labels and path segments.

A rule names a host and the beginning of a path. It fits a URL of that host
or of a subdomain whose path starts with the rule's. The rule with the most
host labels wins, then the one with the longest path; between an allow and a
block entry for the same place, block wins.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class _Node:
    """A host label or path segment; ``ends`` has the rules that end inside the next segment."""

    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


class UrlTrie:
    """Rules as (verdict, host, path), looked up by host and path."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = _Node()
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule allows or blocks, not {verdict!r}")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.labels.setdefault(label, _Node())
            *segments, last = path.split("/")
            for segment in segments:
                node = node.segments.setdefault(segment, _Node())
            if node.ends.get(last, ("", "allow"))[1] == "allow":
                node.ends[last] = (host.lower() + path, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """Rule and verdict of the longest rule that fits, or None."""
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            # Rules of a longer host come later and replace those of a shorter one.
            best = self._on_path(node, segments) or best
        return best

    @staticmethod
    def _on_path(node: _Node, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            if node.ends:
                # The longest ending that this segment starts with.
                for n in range(min(max(map(len, node.ends)), len(segment)), -1, -1):
                    if segment[:n] in node.ends:
                        best = node.ends[segment[:n]]
                        break
            node = node.segments.get(segment)
            if node is None:
                break
        return best


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_verdict(
    spark: SparkSession,
    host: Column,
    path: Column,
    rules: Iterable[tuple[str, str, str]],
    default: str = "allow",
    max_rules: int = 2_000_000,
) -> Column:
    """rule and verdict of each URL, as a struct; ``default`` and no rule where none fits.

    The trie goes to every task. Its size follows the rule list, which the
    caller holds, not the data; longer lists than ``max_rules`` are refused.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules; at most {max_rules} are sent to every task")
    trie = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        find = trie.value.find
        found = [
            find(h, p) or (None, default)
            for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        ]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"]
        )

    return judge(host, path)
