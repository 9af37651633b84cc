"""License scan: ordered signature rules over the words of a text.

A text is reduced to its words (``texts.letter_digit_words``), one space
apart, so punctuation, case and line breaks don't matter. Each rule is a
regular expression with a keyword; only rules whose keyword occurs are run.
The wording of licenses and notices comes before their names. Detections of
higher priority suppress those that lie inside them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrank.llm.license_wording import WORDING
from tallyrank.llm.texts import letter_digit_words, utf8

# Licenses by label, with the names that texts use for them.
LICENSES = {
    "mit": "mit license, expat license, mit x11 license",
    "apache": "apache license, apache software license, asl 2 0",
    "gpl": "general public license, gnu gpl, gplv2, gplv3",
    "lgpl": "lesser general public license, library general public license, gnu lgpl, lgplv3",
    "agpl": "affero general public license, gnu agpl, agplv3",
    "gfdl": "free documentation license, gnu fdl",
    "bsd-2-clause": "simplified bsd license, bsd 2 clause license, freebsd license",
    "bsd-3-clause": "new bsd license, revised bsd license, bsd 3 clause license, modified bsd license",
    "bsd": "bsd license, berkeley software distribution license",
    "0bsd": "zero clause bsd license, 0bsd license",
    "isc": "isc license, internet systems consortium license",
    "mpl": "mozilla public license",
    "epl": "eclipse public license",
    "cpl": "common public license",
    "ipl": "ibm public license",
    "cddl": "common development and distribution license",
    "eupl": "european union public license, european union public licence",
    "osl": "open software license",
    "afl": "academic free license",
    "artistic": "artistic license, perl license",
    "zlib": "zlib license, zlib libpng license",
    "boost": "boost software license",
    "python": "python software foundation license, psf license",
    "php": "php license",
    "ruby": "ruby license",
    "openssl": "openssl license",
    "ofl": "open font license, sil open font license",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl, wtfpl license",
    "ms-pl": "microsoft public license",
    "ms-rl": "microsoft reciprocal license",
    "cc0": "cc0, creative commons zero, cc zero license",
    "cc-by-nc-nd": "cc by nc nd, creative commons attribution noncommercial noderivatives",
    "cc-by-nc-sa": "cc by nc sa, creative commons attribution noncommercial sharealike",
    "cc-by-nc": "cc by nc, creative commons attribution noncommercial",
    "cc-by-nd": "cc by nd, creative commons attribution noderivatives",
    "cc-by-sa": "cc by sa, creative commons attribution sharealike",
    "cc-by": "cc by, creative commons attribution",
    "odbl": "open database license",
    "pddl": "public domain dedication and license",
    "odc-by": "open data commons attribution license",
    "dl-de": "data licence germany, datenlizenz deutschland",
    "ogl": "open government licence, open government license",
    "etalab": "licence ouverte, open licence etalab",
    "cecill": "cecill license, licence cecill",
    "mulan": "mulan permissive software license, mulan psl",
    "sspl": "server side public license",
    "busl": "business source license",
    "elastic": "elastic license",
    "polyform": "polyform noncommercial license, polyform small business license",
    "openrail": "openrail license, responsible ai license",
    "llama": "llama community license",
    "public-domain": "public domain",
    "proprietary": "all rights reserved, proprietary license",
}
# How a text refers to a license, from the surest to the weakest: (priority, score, expression).
MENTIONS = (
    (4, 1.0, r"spdx licen[sc]e identifier {name}(?: [0-9]+)*"),
    (3, 0.95, r"(?:licen[sc]ed|released|distributed|published|available|covered|governed)"
              r"(?: [a-z]+)? (?:under|by)(?: the terms of)?(?: the| a| an)?(?: gnu)? {name}"
              r"(?: version)?(?: v?[0-9]+)*"),
    (2, 0.8, r"(?:the )?(?:gnu )?{name}(?: version)? v?[0-9]+(?: [0-9]+)*"),
    (1, 0.6, r"{name}"),
)
_WORDING_PRIORITY = 5
# A grant, from this priority on, overrules a reservation of all rights at most so many characters before it.
_GRANT_PRIORITY = 3
_GRANT_WITHIN = 500
_RESERVED = "all rights reserved"


@cache
def rules() -> dict[str, list[tuple[int, float, str, re.Pattern]]]:
    """Rules by keyword, the longest word that a match must hold: priority, score, label, expression."""
    found: dict[str, list[tuple[int, float, str, re.Pattern]]] = {}
    for label, wordings in WORDING.items():
        for wording in wordings:
            fixed = re.sub(r"\([^()]*\)\??|<[0-9]+>", "?", wording).split()
            keyword = max((w for w in fixed if w.isalnum()), key=len)
            gaps = re.sub(r" <([0-9]+)>", r"(?: [^ ]+){0,\1}?", wording)
            expression = re.compile(f"(?<= ){gaps}(?= )")
            found.setdefault(keyword, []).append((_WORDING_PRIORITY, 1.0, label, expression))
    for label, names in LICENSES.items():
        for name in names.split(", "):
            common = {"license", "licence", "public", "general", "software", "open", "creative", "commons"}
            keyword = max(name.split(), key=lambda w: (w not in common, len(w)))
            for priority, score, mention in MENTIONS:
                expression = re.compile(f"(?<= ){mention.format(name=name)}(?= )")
                found.setdefault(keyword, []).append((priority, score, label, expression))
    return found


def detections(line: str, words: set[str]) -> list[tuple[int, int, str, float]]:
    """start, end, label and score of what the rules find in space-separated words.

    A detection inside one of higher priority, or inside a longer one of the
    same priority, is suppressed. So is "all rights reserved" in a copyright
    line that a license follows.
    """
    found = [
        (-priority, m.start() - m.end(), m.start(), m.end(), label, score)
        for keyword, signatures in rules().items()
        if keyword in words
        for priority, score, label, expression in signatures
        for m in expression.finditer(line)
    ]
    grants = sorted(
        start for rank, _, start, _, label, _ in found if -rank >= _GRANT_PRIORITY and label != "proprietary"
    )
    kept: list[tuple[int, int, str, float]] = []
    # Kept detections that lie in no other one, so both their starts and their ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for _, _, start, end, label, score in sorted(found):
        if line[start:end] == _RESERVED:
            next_grant = bisect_left(grants, end)
            if next_grant < len(grants) and grants[next_grant] - end <= _GRANT_WITHIN:
                continue
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        inside = slice(bisect_left(starts, start), bisect_right(ends, end))
        starts[inside], ends[inside] = [start], [end]
        kept.append((start, end, label, score))
    return kept


def scan(text: bytes, phrases: Mapping[str, str]) -> dict:
    """What ``license_column`` returns for one text."""
    words = letter_digit_words(text)
    distinct = set(words)
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in phrases.items():
        parts = [w.encode() for w in phrase.split()]
        if distinct.issuperset(parts):
            at = -1
            while True:
                try:
                    at = words.index(parts[0], at + 1)
                except ValueError:
                    break
                if words[at : at + len(parts)] == parts:
                    places.append(at)
                    base.add(label)
    names = {w.decode("utf-8", "replace") for w in distinct & _keywords()}
    if names:
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        found = detections(line, names)
        labels = {label for _, _, label, _ in found}
        score = max((s for *_, s in found), default=0.0)
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": sorted(base),
        "labels": sorted(base | labels),
        "score": max(score, 0.6 if base else 0.0),
    }


@cache
def _keywords() -> frozenset[bytes]:
    return frozenset(k.encode() for k in rules())


FOUND = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint,"
    " base_labels: array<string>, labels: array<string>, score: double>"
)


def license_column(text: Column | str, phrases: Mapping[str, str]) -> Column:
    """Licenses named in each text, as a struct; null counts as empty.

    ``phrases`` maps fixed phrases to labels. All places where a phrase's
    words stand one after another are counted (``n_base``, with the first and
    last start, counted in words from 0) and never suppressed. ``labels`` adds
    those of the signature rules, ``score`` is the surest detection's, 0 to 1.
    """
    phrases = dict(phrases)

    @F.arrow_udf(FOUND)
    def licenses(texts: pa.Array) -> pa.Array:
        kind = pa.struct(
            [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
            + [(n, pa.list_(pa.string())) for n in ("base_labels", "labels")]
            + [("score", pa.float64())]
        )
        return pa.array([scan(t.as_py(), phrases) for t in texts], kind)

    return licenses(utf8(text))
