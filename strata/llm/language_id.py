"""Identify the language of texts: first the family, then the language within it.

A text's profile holds how often each hashed run of two and three bytes occurs.
One linear support vector machine for each pair of families votes on the family;
those for each pair of its languages, trained on these languages only, then tell
the close relatives apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import PIECE_BYTES, row_blocks, spread, utf8_rows
from strata.llm.linear import linear_svm

#: Families of related languages by their ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

UNDETERMINED = "und"
PROFILE_SIZE = 2048
#: How sure one vote is when a text lies as far from the boundary as the nearest training texts.
SLOPE = 4.0

# Letters keep their bytes in lower case, all other ASCII counts as a gap.
_FOLDED = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint32)


class Votes(NamedTuple):
    """Classes and the weights of one machine for each pair of them, in the order of ``combinations``."""

    classes: tuple[str, ...]
    weights: np.ndarray


class LanguageModel(NamedTuple):
    """A machine for the families and one for the languages of each family."""

    families: Votes
    languages: Mapping[str, Votes]


def profiles(texts: pa.Array) -> np.ndarray:
    """One row for each text: the square roots of the shares of its hashed byte runs."""
    data, offsets = utf8_rows(texts)
    found = np.zeros((len(texts), PROFILE_SIZE), np.float32)
    for first, last in row_blocks(offsets):
        ends = offsets[first + 1 : last + 1]
        for start in range(int(offsets[first]), int(offsets[last]), PIECE_BYTES):
            # A long text comes in pieces that share two bytes, so that no run is lost or counted twice.
            piece = _FOLDED[data[start : min(start + PIECE_BYTES + 2, int(offsets[last]))]]
            row = np.searchsorted(ends, np.arange(start, start + len(piece)), "right")
            for size, factors in ((2, (0x9E3779B1, 0x85EBCA6B)), (3, (0xC2B2AE35, 0x27D4EB2F, 0x165667B1))):
                count = min(len(piece) - size + 1, PIECE_BYTES)
                if count <= 0:
                    continue
                code = sum(piece[k : k + count] * np.uint32(f) for k, f in enumerate(factors))
                place = row[:count] * PROFILE_SIZE + (code >> np.uint32(32 - 11))
                inside = row[:count] == row[size - 1 : size - 1 + count]
                sums = np.bincount(place[inside], minlength=(last - first) * PROFILE_SIZE)
                found[first:last] += sums.reshape(-1, PROFILE_SIZE)
    return np.sqrt(found / np.maximum(1, found.sum(1, keepdims=True)))


def _fit_votes(x: np.ndarray, classes: np.ndarray) -> Votes:
    names = tuple(sorted(set(classes)))
    weights = []
    for a, b in combinations(names, 2):
        pair = (classes == a) | (classes == b)
        weights.append(linear_svm(x[pair], classes[pair] == a))
    return Votes(names, np.array(weights, np.float32).reshape(-1, x.shape[1] + 1))


def _shares(votes: Votes, x: np.ndarray) -> np.ndarray:
    """How much of the votes each class gets; a row adds up to 1."""
    count = len(votes.classes)
    if count == 1:
        return np.ones((len(x), 1))
    margins = x @ votes.weights[:, :-1].T + votes.weights[:, -1]
    wins = 1 / (1 + np.exp(-SLOPE * np.clip(margins.astype(float), -20, 20)))
    shares = np.ones((len(x), count))
    for k, (a, b) in enumerate(combinations(range(count), 2)):
        shares[:, a] *= wins[:, k]
        shares[:, b] *= 1 - wins[:, k]
    return shares / np.maximum(shares.sum(1, keepdims=True), 1e-300)


def train_language_model(
    docs: DataFrame, sample_rows: int = 3000, families: Mapping[str, Sequence[str]] = FAMILIES, seed: int = 3
) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of the documents where both are given.

    The classifiers see about ``sample_rows`` documents, as many of each
    language as there are, chosen by a hash of ``doc_id``.  Without any
    labelled text there is no model.
    """
    docs = docs.where("lang IS NOT NULL").where(has_letters("text"))
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    most = sample_rows / len(counts)
    chosen = F.lit(False)
    for lang, count in counts.items():
        under = int(min(1.0, most / count) * (1 << 60))
        chosen = chosen | ((F.col("lang") == lang) & (spread("doc_id", seed=seed) <= F.lit(under)))

    def profiled(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = profiles(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([row.tobytes() for row in rows], pa.binary())], ["lang", "profile"]
                )

    rows = docs.where(chosen).select("lang", "text").mapInArrow(profiled, "lang string, profile binary").toArrow()
    if not rows.num_rows:
        return None
    x = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float16).reshape(rows.num_rows, -1).astype(np.float32)
    order = np.lexsort([*x[:, :8].T, np.array(rows["lang"].to_pylist())])
    x, langs = x[order], np.array(rows["lang"].to_pylist(), object)[order]
    belongs = defaultdict(str, {lang: family for family, members in families.items() for lang in members})
    family = np.array([belongs[lang] or lang for lang in langs], object)
    return LanguageModel(
        _fit_votes(x, family), {name: _fit_votes(x[family == name], langs[family == name]) for name in set(family)}
    )


def has_letters(text: str) -> Column:
    """Whether a text has any letter of any script; false for NULL."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_language(model: LanguageModel | None, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text without a model.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(texts), 512):
            x = profiles(texts.slice(start, 512))
            family = _shares(model.families, x)
            best, sure = family.argmax(1), family.max(1)
            lang = np.full(len(x), "", object)
            for k in set(best.tolist()):
                inside, votes = best == k, model.languages[model.families.classes[k]]
                shares = _shares(votes, x[inside])
                lang[inside] = np.array(votes.classes, object)[shares.argmax(1)]
                sure[inside] *= shares.max(1)
            names += lang.tolist()
            scores += sure.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.when(has_letters(text), identified(text)).otherwise(unknown)
