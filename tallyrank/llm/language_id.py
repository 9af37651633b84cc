"""Hierarchical language identification: the family first, then the language within it.

A text is a unit vector of its hashed byte trigrams. Linear support vector
machines separate every two families, and every two languages of a family;
the side with most votes wins, ties going to the larger total margin.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.texts import utf8

# Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "turkic": "tr az kk uz ky",
    "indic": "hi bn mr ne gu pa",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
UNKNOWN = "und"
FEATURES = 4096
# Steps of learning a separator, and how much each shrinks its weights.
_STEPS = 300
_SHRINK = 1e-4

# A-Z lower-cased; ASCII characters that are no letters become spaces.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
_BYTES_AT_ONCE = 4_000_000


def trigram_vector(text: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams of a whole text, scaled to length 1 (0 for no text)."""
    codes = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for i in range(0, len(codes) - 2, _BYTES_AT_ONCE):
        c = codes[i : i + _BYTES_AT_ONCE + 2].astype(np.uint32)
        hashed = (c[:-2] << 16 | c[1:-1] << 8 | c[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=FEATURES)
    counts[0x202020 * 2654435761 % 2**32 >> 20] = 0  # runs of other characters
    return counts / (np.sqrt(counts @ counts) or 1)


def _trigrams(texts: pa.Array) -> pa.Array:
    rows = [trigram_vector(t.as_py()).astype(np.float32) for t in texts]
    return pa.array(rows, pa.list_(pa.float32()))


def separator(features: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine; ``side`` is 0 or 1 for each row.

    Minimises the mean squared hinge loss by gradient steps with momentum.
    The rows have length 1 at most, which bounds the size of a safe step.
    """
    sign = np.where(side > 0.5, 1, -1).astype(np.float32)
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)]) * sign[:, None]
    best = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(_STEPS):
        lacking = np.maximum(0, 1 - rows @ ahead)
        following = ahead + (2 * (lacking @ rows) / len(rows) - _SHRINK * ahead) / (4 + _SHRINK)
        ahead = following + step / (step + 3) * (following - best)
        best = following
    return best[:-1].astype(float), float(best[-1])


def _separate(group: pd.DataFrame) -> pd.DataFrame:
    # Sums of floats depend a little on the order of the rows, and these arrive in any.
    group = group.sort_values("doc_id", ignore_index=True)
    weights, offset = separator(np.stack(group["features"].to_numpy()), group["side"].to_numpy())
    return pd.DataFrame({"pair": group["pair"].iloc[:1], "weights": [weights], "offset": [offset]})


class LanguageModel:
    """One linear separator for each pair of families and each pair of languages in a family."""

    def __init__(self, languages: list[str]):
        self.languages = sorted(languages)
        members: dict[str, list[str]] = {}
        for lang in self.languages:
            members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
        self.members = members
        self.pairs = [*combinations(members, 2)]
        self.pairs += [p for langs in members.values() for p in combinations(langs, 2)]
        self.weights = np.zeros((len(self.pairs), FEATURES))
        self.offsets = np.zeros(len(self.pairs))

    def sides(self, pair: tuple[str, str]) -> list[list[str]]:
        """The languages on either side of a pair of families or of languages."""
        families = self.pairs.index(pair) < len(self.members) * (len(self.members) - 1) // 2
        return [self.members[name] if families else [name] for name in pair]

    def _winner(self, names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        votes = dict.fromkeys(names, (0, 0.0))
        for (one, two), margin in margins.items():
            if one in votes and two in votes:
                for name, m in ((one, -margin), (two, margin)):
                    votes[name] = (votes[name][0] + (m > 0), votes[name][1] + m)
        best = max(names, key=votes.__getitem__)
        own = [abs(m) for pair, m in margins.items() if best in pair and set(pair) <= set(names)]
        return best, min(own, default=np.inf)

    def predict(self, text: bytes) -> tuple[str, float]:
        """Language of a text, and how clearly it won, from 0 to 1."""
        margins = self.weights @ trigram_vector(text) + self.offsets
        families = len(self.members) * (len(self.members) - 1) // 2
        between = dict(zip(self.pairs[:families], margins, strict=False))
        within = dict(zip(self.pairs[families:], margins[families:], strict=True))
        family, clear = self._winner([*self.members], between)
        language, clear2 = self._winner(self.members[family], within)
        return language, float(1 / (1 + np.exp(-2 * min(clear, clear2))))


def fit_languages(labelled: DataFrame, docs_per_language: int = 800) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    About ``docs_per_language`` texts of each language are used, those whose
    hashed doc_ids are smallest, so the sample is bounded at any size and the
    same in every run. Rows without text, language or doc_id are not used.
    """
    labelled = labelled.where("text is not null and lang is not null and doc_id is not null")
    counts = dict(labelled.groupBy("lang").count().collect())
    model = LanguageModel([*counts])
    if not model.pairs:
        return model
    share = F.create_map(
        *(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n)))
    )
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]
    # Which pairs each language helps to separate, and whether on the second side.
    uses = labelled.sparkSession.createDataFrame(
        [
            (lang, number, float(side))
            for number, pair in enumerate(model.pairs)
            for side, langs in enumerate(model.sides(pair))
            for lang in langs
        ],
        "lang string, pair int, side double",
    )
    features = F.arrow_udf(_trigrams, "array<float>")(utf8("text")).alias("features")
    sample = labelled.where(drawn).select("doc_id", "lang", features)
    fitted = (
        sample.join(F.broadcast(uses), "lang")
        .select("pair", "side", "doc_id", "features")
        .groupBy("pair")
        .applyInPandas(_separate, "pair int, weights array<double>, offset double")
    )
    for pair, weights, offset in fitted.collect():
        model.weights[pair], model.offsets[pair] = weights, offset
    return model


def language_column(text: Column | str, model: LanguageModel) -> Column:
    """lang and score of each text, as a struct.

    ``und`` and 0 for a text without letters, and for every text if the model
    knows no language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [
            model.predict(t.as_py()) if t.is_valid and model.languages else (UNKNOWN, 0.0)
            for t in texts
        ]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"],
        )

    column = F.col(text) if isinstance(text, str) else text
    return predict(F.when(column.rlike(r"\p{L}"), column.cast("binary")))


def with_known_language(
    docs: DataFrame, languages: Collection[str] | None = None, least_score: float = 0.0
) -> DataFrame:
    """``docs`` without the rows whose text is in none of ``languages``, by prediction.

    Learns from the rows that carry a ``lang``; ``languages`` are all that
    were learned unless given. Rows without a letter go, and those predicted
    with a score below ``least_score``, such as keys, codes and mixtures. The
    other rows stay unchanged. If no row carries a ``lang`` to learn from,
    all rows with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = language_column(docs["text"], model)
    wanted = model.languages if languages is None else [*languages]
    return docs.where(found["lang"].isin(wanted) & (found["score"] >= least_score))
