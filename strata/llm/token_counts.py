"""Count the tokens of documents under a unigram vocabulary.

A text is cut into words with the blank before them, and each word into the
pieces with the highest total score.  The distinct words of many documents are
taken in sorted order, which walks the trie of their beginnings depth first: what
two words share is scored once, and each word's end stores its number of tokens.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.common import text_bytes

#: A word with the one blank before it, or blanks that stand before no word.
WORD = re.compile(rb"[\x09-\x0d\x20]?[^\x09-\x0d\x20]+|[\x09-\x0d\x20]+")

#: Words of texts to look at together, and distinct words to remember.
WORDS_AT_ONCE, WORDS_KEPT = 1 << 19, 1 << 20


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces and their scores from a local file with one base64 piece and its rank per line.

    The score is the logarithm of a probability that falls with the rank by
    Zipf's law.  All 256 single bytes get a score, so every text has tokens.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    ranks = {bytes([byte]): len(ranks) + byte for byte in range(256)} | ranks
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class UnigramCounter:
    """Numbers of tokens of words, for a vocabulary that has every single byte."""

    def __init__(self, scores: Mapping[bytes, float]) -> None:
        self.scores = scores
        ends: dict[bytes, set[int]] = {}
        for piece in scores:
            ends.setdefault(piece[-2:], set()).add(len(piece))
        # Which lengths a piece can have, by the last two bytes; a single byte always fits.
        self.lengths = {end: tuple(sorted(found | {1})) for end, found in ends.items()}

    def count(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
        """Each distinct word with the number of tokens in its best split."""
        scores, lengths, single = self.scores.get, self.lengths.get, (1,)
        # The score and the tokens of the best split of each beginning of the current word.
        best, tokens = [0.0], [0]
        before = b""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, cut = -math.inf, 0
                for length in lengths(word[max(0, end - 2) : end], single):
                    if length > end:
                        break
                    score = scores(word[end - length : end])
                    if score is not None and best[end - length] + score > top:
                        top, cut = best[end - length] + score, end - length
                best.append(top)
                tokens.append(tokens[cut] + 1)
            before = word
            yield word, tokens[-1]


def token_count(scores: Mapping[bytes, float], text: str = "text") -> Column:
    """The number of tokens of each whole text; 0 if it is NULL or empty."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, known = UnigramCounter(scores), {}
        for texts in batches:
            totals, waiting, words = np.zeros(len(texts), np.int64), [], 0

            def settle() -> None:
                if len(known) > WORDS_KEPT:
                    known.clear()
                new = set().union(*(found for _, found in waiting)).difference(known)
                known.update(counter.count(new))
                for row, found in waiting:
                    totals[row] += sum(map(known.__getitem__, found))
                waiting.clear()

            for row, text in enumerate(text_bytes(texts)):
                matches = WORD.finditer(text)
                while found := [match[0] for match in islice(matches, WORDS_AT_ONCE)]:
                    waiting.append((row, found))
                    words += len(found)
                    if words >= WORDS_AT_ONCE:
                        settle()
                        words = 0
            settle()
            yield pa.array(totals)

    return counted(text)
