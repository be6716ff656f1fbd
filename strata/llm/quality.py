"""Score the quality of documents by labelling their lines.

A conditional random field over the lines of a document decides which are good.
A line's evidence comes from its own form and that of the lines beside it, and
neighbouring lines tend to agree.  A document's score is the share of its text in
good lines, each line counted with its probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import row_blocks, spread, utf8_rows

#: Bytes by what they look like: lower case and letters beyond ASCII, upper case, digits, white
#: space and control characters, then each punctuation mark by itself.
_SHAPES = np.ones(256, np.int64)
_SHAPES[:33] = 4
_SHAPES[65:91], _SHAPES[48:58], _SHAPES[127] = 2, 3, 4
for _k, _mark in enumerate(string.punctuation):
    _SHAPES[ord(_mark)] = 5 + _k
SHAPES = 5 + len(string.punctuation)

#: Shares of the pairs of shapes, of words that repeat the one before, and the length.
FEATURES = SHAPES * SHAPES + 2
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


class LineModel(NamedTuple):
    """Weights of a line's own form, the line before and the line after; the constant; how much neighbours agree."""

    weights: np.ndarray
    constant: float
    agree: float


def _line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line ends, its line break included, and the number of lines up to the end of each text."""
    breaks = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(breaks, offsets[1:-1], "right")
    # Every text ends its last line, even if that is empty.
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    return ends, np.concatenate([before, [len(breaks)]]) + np.arange(1, len(offsets))


def _forms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The form of the lines that lie end to end in ``data``: one row of ``FEATURES`` numbers each."""
    lines, lengths = len(starts), ends - starts
    found = np.zeros((lines, FEATURES), np.float32)
    if not len(data):
        return found
    line, shape = np.repeat(np.arange(lines), lengths), _SHAPES[data]
    pair = line[:-1] * (SHAPES * SHAPES) + shape[:-1] * SHAPES + shape[1:]
    pair = pair[line[:-1] == line[1:]]
    counts = np.bincount(pair, minlength=lines * SHAPES * SHAPES).reshape(lines, -1)
    found[:, :-2] = np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))
    # Words as sums over their bytes and places, to see which repeat the word before.
    gap = shape == 4
    first = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1] | (line[1:] != line[:-1])]))
    if len(first):
        word = np.cumsum(np.bincount(first, minlength=len(data))) - 1
        place = np.arange(len(data)) - first[np.maximum(word, 0)]
        value = np.where(gap, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 63])
        words = np.add.reduceat(value, first)
        owner = line[first]
        repeats = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        found[:, -2] = np.bincount(owner[1:][repeats], minlength=lines) / np.maximum(1, np.bincount(owner, minlength=lines))
    found[:, -1] = np.log1p(lengths) / 10
    return found


def _pass_on(odds: np.ndarray, agree: float) -> np.ndarray:
    """What a line's log odds of being good say about its neighbour."""
    return np.logaddexp(odds + agree, -agree) - np.logaddexp(odds - agree, agree)


def chain_odds(evidence: np.ndarray, ends: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each line given the lines up to it, and given those from it on.

    ``ends`` has the number of lines up to the end of each text.  All texts take
    a step at a time, the longest ones longest.
    """
    starts = np.concatenate([[0], ends[:-1]])
    order = np.argsort(starts - ends, kind="stable")
    lengths = (ends - starts)[order]
    onward, back = evidence.copy(), evidence.copy()
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)), "left")
    for step, count in enumerate(active.tolist(), 1):
        at = starts[order[:count]] + step
        onward[at] += _pass_on(onward[at - 1], agree)
        at = ends[order[:count]] - 1 - step
        back[at] += _pass_on(back[at + 1], agree)
    return onward, back


def _evidence(parts: np.ndarray, ends: np.ndarray, constant: float) -> np.ndarray:
    """The sum of what a line, the one before it and the one after it say; ``parts`` has these as columns."""
    total = parts[:, 0] + constant
    follows = np.ones(len(total), bool)
    follows[0] = False
    follows[ends[:-1]] = False
    at = np.flatnonzero(follows)
    total[at] += parts[at - 1, 1]
    total[at - 1] += parts[at, 2]
    return total


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks of bounded size: their bytes, where lines end, and lines up to the end of each text."""
    data, offsets = utf8_rows(texts)
    for first, last in row_blocks(offsets):
        own = offsets[first : last + 1] - offsets[first]
        block = data[offsets[first] : offsets[last]]
        yield block, *_line_ends(block, own)


def _pieces(data: np.ndarray, ends: np.ndarray, lines: int = 512) -> Iterator[np.ndarray]:
    """The forms of many lines, a few hundred at a time."""
    starts = np.concatenate([[0], ends[:-1]])
    for k in range(0, len(ends), lines):
        low, high = starts[k : k + lines], ends[k : k + lines]
        yield _forms(data[low[0] : high[-1]], low - low[0], high - low[0])


def fit_line_model(texts: pa.Array, good: np.ndarray, steps: int = 500, decay: float = 1e-5) -> LineModel:
    """Learn from whole texts whose lines are all taken to be as good as their text is labelled.

    Follows the gradient of the likelihood, with step sizes adapted to each weight.
    """
    forms, ends = [], [np.zeros(1, np.int64)]
    for data, line_ends, text_ends in _blocks(texts):
        forms += _pieces(data, line_ends)
        ends.append(text_ends + ends[-1][-1])
    x, ends = np.concatenate(forms), np.concatenate(ends[1:])
    # Pairs of shapes that these texts never show keep weight 0.
    used = np.flatnonzero(x.any(axis=0))
    x = x[:, used]
    lengths = np.diff(ends, prepend=0)
    wanted = np.repeat(good.astype(float), lengths)
    inner = np.setdiff1d(np.arange(1, len(x)), ends)
    weights = np.zeros(3 * len(used) + 2)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        evidence = _evidence(x @ weights[:-2].reshape(3, -1).T.astype(np.float32), ends, weights[-2])
        agree = weights[-1]
        onward, back = chain_odds(evidence, ends, agree)
        miss = wanted - 1 / (1 + np.exp(-np.clip(onward + back - evidence, -50, 50)))
        shifted = np.zeros((3, len(x)), np.float32)
        shifted[0], shifted[1, inner - 1], shifted[2, inner] = miss, miss[inner], miss[inner - 1]
        a, b = onward[inner - 1], back[inner]
        apart = np.logaddexp(a, b) - agree
        differ = 1 / (1 + np.exp(np.clip(np.logaddexp(a + b, 0) + agree - apart, -50, 50)))
        slope = np.concatenate([(shifted @ x).ravel(), [miss.sum()], [2 * differ.sum()]]) / len(lengths) - decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    whole = np.zeros((3, FEATURES), np.float32)
    whole[:, used] = weights[:-2].reshape(3, -1)
    return LineModel(whole, float(weights[-2]), float(weights[-1]))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 2500, seed: int = 5) -> LineModel | None:
    """Learn from the documents that ``labels`` (``doc_id, quality``) marks 1 for good or 0 for bad.

    Uses about ``sample_rows`` of them, chosen by a hash of ``doc_id``, with their
    whole texts.  There is no model unless both marks occur.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    under = int(min(1.0, sample_rows / max(1, marked.count())) * (1 << 60))
    chosen = marked.where(spread("doc_id", seed=seed) <= F.lit(under))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text").toArrow()
    good = np.array(sample["quality"].to_pylist()) == 1
    if good.all() or not good.any():
        return None
    return fit_line_model(sample["text"].combine_chunks(), good)


def quality_score(model: LineModel | None, text: str = "text") -> Column:
    """The quality (0 to 1) of each whole text; NULL is scored as an empty text, and 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for data, line_ends, text_ends in _blocks(texts):
            parts = np.concatenate([form @ model.weights.T for form in _pieces(data, line_ends)])
            evidence = _evidence(parts.astype(float), text_ends, model.constant)
            onward, back = chain_odds(evidence, text_ends, model.agree)
            good = 1 / (1 + np.exp(-np.clip(onward + back - evidence, -50, 50)))
            length = np.diff(line_ends, prepend=0) + 1e-6
            starts = np.concatenate([[0], text_ends[:-1]])
            scores.append(np.add.reduceat(good * length, starts) / np.add.reduceat(length, starts))
        return pa.array(np.clip(np.concatenate(scores), 0, 1))

    return scored(text)
