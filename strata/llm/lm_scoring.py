"""Score texts with a language model trained on the corpus itself.

Texts are read as lower-cased words.  The model spells them in subword pieces and
gives each piece a probability from the pieces before it.  It is trained on every
window of all training texts: in each round the tasks train copies of the model, each
on its own texts, and the next round starts from their mean.  A word's probability is
mixed with its share in the counts over all training texts.  For comparison, every text also gets its
probability under the counts alone.  Counts of frequent words go to every task, and
rare words are looked up by a join.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.attention import SCORED, Attention, Trainer, new_attention, next_log_probs, pair_counts
from strata.llm.common import spread, stored, text_bytes, word_blocks

#: How the vocabulary cuts a text before it looks for pieces.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Frequent words make up at least this share of all tokens each, so there are a million at most.
FREQUENT, LONGEST_FREQUENT = 1e-6, 64
#: Common pieces that the model knows; it spells all others in bytes.
COMMON_PIECES = 1024
WORDS_KEPT, WORDS_AT_ONCE = 1 << 20, 1 << 17
#: Weight of the word counts in the probability of each word.
COUNTED = 0.2
#: Each text is trained on in one of the rounds; a corpus of fewer windows is read more than once.
ROUNDS, LEAST_WINDOWS = 4, 100_000
PIECES_AT_ONCE, WEIGHTS_AT_ONCE = 1 << 20, 1 << 12
#: White space inside a word, as the vocabulary sees it.
_INNER_SPACE = re.compile(r"[^\S ]")


class WordCounts(NamedTuple):
    """Words of the training texts with their counts, all tokens (words and ends of texts) and the distinct ones."""

    words: DataFrame
    texts: int
    tokens: int
    distinct: int


class LanguageModel(NamedTuple):
    """The vocabulary, the numbers of its common pieces and the trained weights."""

    vocabulary: tiktoken.Encoding
    numbers: Mapping[int, int]
    weights: Attention


def read_pieces(path: str) -> tiktoken.Encoding:
    """A byte-pair vocabulary from a local file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def word_pieces(vocabulary: tiktoken.Encoding, words: list[bytes]) -> list[int]:
    """The pieces of words, each word cut on its own with a space before it."""
    texts = [" " + word.decode("utf-8", "replace") for word in words]
    joined = "".join(texts)
    if _INNER_SPACE.search(joined):
        return [piece for text in texts for piece in vocabulary.encode_ordinary(text)]
    return vocabulary.encode_ordinary(joined)


def count_words(texts: DataFrame) -> WordCounts:
    """Count the lower-cased words between white space over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in text_bytes(batch.column(0)):
                for words in word_blocks(text):
                    found.update(words)
                if len(found) > WORDS_KEPT:
                    yield rows()
                    found.clear()
        yield rows()

    words = stored(
        texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count")),
        "word-counts",
    )
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    return WordCounts(words, ends, total + ends, distinct + (ends > 0))


class Speller:
    """Words as pieces.  Each distinct word is cut once and then known by its number; without a vocabulary it has no pieces."""

    def __init__(
        self, vocabulary: tiktoken.Encoding | None, numbers: Mapping[int, int], counts: Mapping[bytes, int]
    ) -> None:
        self.vocabulary, self.numbers, self.frequent = vocabulary, numbers, counts
        self.known: dict[bytes, int] = {}
        self.parts: dict[int, tuple[bool, list[int]]] = {}
        self.words: list[bytes] = []
        self.pieces, self.ends, self.counts = array("i"), array("q", [0]), array("q")

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """The number of each word."""
        new = list(set(words).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.words += new
            self.counts.extend([self.frequent.get(word, -1) for word in new])
            self.cut(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def cut(self, words: list[bytes]) -> None:
        """Append the pieces of new words."""
        if self.vocabulary is None:
            self.ends.extend([0] * len(words))
            return
        for piece in word_pieces(self.vocabulary, words):
            if piece not in self.parts:
                own = self.vocabulary.decode_single_token_bytes(piece)
                spelled = [self.numbers[piece]] if piece in self.numbers else [1 + byte for byte in own]
                self.parts[piece] = own.startswith(b" "), spelled
            leads, spelled = self.parts[piece]
            # A piece with a space before it starts a word, and so ends the one before.
            if leads:
                self.ends.append(len(self.pieces))
            self.pieces.extend(spelled)
        # The first of these words ended the last one before, whose end was known.
        del self.ends[-len(words)]
        self.ends.append(len(self.pieces))

    def sizes(self, words: np.ndarray) -> np.ndarray:
        """The number of pieces of each word."""
        ends = np.frombuffer(self.ends, np.int64)
        return ends[words + 1] - ends[words]

    def spell(self, words: np.ndarray) -> np.ndarray:
        """The pieces of a text, with the piece 0 before and after it."""
        ends, pieces = np.frombuffer(self.ends, np.int64), np.frombuffer(self.pieces or array("i", [0]), np.int32)
        lengths = ends[words + 1] - ends[words]
        upto = np.cumsum(lengths)
        places = np.arange(upto[-1] if len(words) else 0) + np.repeat(ends[words] - upto + lengths, lengths)
        return np.concatenate([[0], pieces[places], [0]]).astype(np.int32)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(text) for text in texts])
    return np.concatenate(texts), np.cumsum(lengths) - lengths, lengths


def common_pieces(words: DataFrame, vocabulary: tiktoken.Encoding) -> dict[int, int]:
    """The most frequent pieces of counted words, with the numbers that the model gives them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary.n_vocab, np.int64)
        for batch in batches:
            # Words of one count are cut together.
            batch = batch.sort_by("count")
            found, counts = batch.column("word").to_pylist(), batch.column("count").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), len(found)] if found else [0]
            for first, last in zip(edges, edges[1:]):
                pieces = np.array(word_pieces(vocabulary, found[first:last]), np.int64)
                if last - first > 1:
                    total += np.bincount(pieces, minlength=len(total)) * counts[first]
                else:
                    np.add.at(total, pieces, counts[first])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "n"])

    pieces = words.select("word", "count").mapInArrow(counted, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    common = pieces.orderBy(F.desc("n"), "piece").limit(COMMON_PIECES).collect()
    return {row.piece: 257 + k for k, row in enumerate(common)}


def spell_texts(texts: DataFrame, vocabulary: tiktoken.Encoding, numbers: Mapping[int, int], seed: int) -> DataFrame:
    """All texts as 16-bit pieces, dealt to the rounds of the training by ``doc_id``: ``round, pieces``."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, numbers))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(*shared.value, {})
        for batch in batches:
            first, size, found = 0, 0, []
            for row, text in enumerate(text_bytes(batch.column("text")), 1):
                if len(speller.words) > WORDS_KEPT:
                    speller = Speller(*shared.value, {})
                words = np.concatenate([np.zeros(0, np.int64), *map(speller.look_up, word_blocks(text))])
                found.append(speller.spell(words).astype(np.int16).tobytes())
                size += len(found[-1])
                if row == batch.num_rows or size > 16 * PIECES_AT_ONCE:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("round").slice(first, row - first), pa.array(found, pa.binary())], ["round", "pieces"]
                    )
                    first, size, found = row, 0, []

    dealt = texts.select((spread("doc_id", seed=seed) % ROUNDS).cast("int").alias("round"), "text")
    return stored(dealt.mapInArrow(spelled, "round int, pieces binary"), "spelled-texts")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Spelled texts in lists of about ``PIECES_AT_ONCE`` pieces."""
    waiting, size = [], 0
    for batch in batches:
        for pieces in batch.column("pieces"):
            waiting.append(np.frombuffer(pieces.as_buffer(), np.int16))
            size += len(waiting[-1])
            if size > PIECES_AT_ONCE:
                yield waiting
                waiting, size = [], 0
    if waiting:
        yield waiting


def count_pairs(spelled: DataFrame, size: int) -> np.ndarray:
    """How often each piece follows each other one in all spelled texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for texts in _sequences(batches):
            total += pair_counts(np.concatenate(texts), size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    found = spelled.select("pieces").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size, np.int64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs


def train_round(model: Attention, spelled: DataFrame, passes: int, rate: float) -> Attention:
    """The mean of the models that the tasks train, each on all windows of its own texts, weighted by their pieces."""
    shared = spelled.sparkSession.sparkContext.broadcast(model)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = None, 0
        for texts in _sequences(batches):
            trainer = trainer or Trainer(shared.value, rate)
            for _ in range(passes):
                trainer.train(*_joined(texts))
            seen += sum(map(len, texts))
        if trainer:
            weights = np.concatenate([w.ravel() for w in trainer.model[:-1]]).astype(np.float64) * seen
            parts = [weights[k : k + WEIGHTS_AT_ONCE].tobytes() for k in range(0, len(weights), WEIGHTS_AT_ONCE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()), pa.array([seen] * len(parts), pa.int64())],
                ["part", "weights", "n"],
            )

    def mean(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(w.as_buffer()) for w in rows["weights"]) / sum(rows["n"].to_pylist())
        return pa.table({"part": rows["part"][:1], "weights": pa.array([total.tobytes()], pa.binary())})

    copies = spelled.select("pieces").mapInArrow(trained, "part int, weights binary, n long")
    found = copies.groupBy("part").applyInArrow(mean, "part int, weights binary").toArrow().sort_by("part")
    if not found.num_rows:
        return model
    weights = np.frombuffer(b"".join(found["weights"].to_pylist())).astype(np.float32)
    ends = np.cumsum([w.size for w in model[:-1]])
    return Attention(*(w.reshape(old.shape) for w, old in zip(np.split(weights, ends[:-1]), model)), model.class_of)


def train_language_model(
    texts: DataFrame, vocabulary: tiktoken.Encoding, counts: WordCounts | None = None, seed: int = 9
) -> LanguageModel | None:
    """Train on all ``texts``, which have ``doc_id`` and ``text``; no model without words.

    ``counts`` are those of :func:`count_words` over the same texts, if they are known.
    """
    numbers = common_pieces((counts or count_words(texts)).words, vocabulary)
    if not numbers:
        return None
    spelled, size = spell_texts(texts, vocabulary, numbers, seed), 257 + COMMON_PIECES
    pairs = count_pairs(spelled, size)
    model, passes = new_attention(pairs, size), -(-LEAST_WINDOWS * SCORED // int(pairs.sum()))
    for k in range(ROUNDS):
        model = train_round(model, spelled.where(F.col("round") == k), passes, 0.01 * (1 - k / ROUNDS))
    return LanguageModel(vocabulary, numbers, model)


def score_texts(docs: DataFrame, counts: WordCounts, model: LanguageModel | None) -> DataFrame:
    """Log10 probabilities of whole texts: ``doc_id, n_tokens, n_known, base_score, score``.

    ``docs`` has ``doc_id`` and ``text``; NULL counts as empty.  The tokens are
    the words and one end; ``n_known`` of them occur in the training texts.
    ``base_score`` is the sum over tokens of log10((c + 1) / (N + V + 1)) for a
    count of c among N tokens, V of them distinct.  ``score`` mixes these shares
    with the model's probability of each word, at a weight of ``COUNTED``, and is
    NULL without a model.
    """
    often = counts.words.where(F.col("count") >= FREQUENT * counts.tokens)
    often = often.where(F.octet_length("word") <= LONGEST_FREQUENT).toArrow()
    frequent = dict(zip(often["word"].to_pylist(), often["count"].to_pylist()))
    total, ends = counts.tokens + counts.distinct + 1, counts.texts
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent = shared.value
        speller = None
        for batch in batches:
            waiting, first, words = [], 0, 0
            for row, text in enumerate(text_bytes(batch.column("text")), 1):
                if speller is None or len(speller.words) > WORDS_KEPT:
                    speller = Speller(model.vocabulary, model.numbers, frequent) if model else Speller(None, {}, frequent)
                numbers = np.concatenate([np.zeros(0, np.int64), *map(speller.look_up, word_blocks(text))])
                count = np.frombuffer(speller.counts, np.int64)[numbers] if len(numbers) else numbers
                rare = [speller.words[k] for k in numbers[count < 0].tolist()]
                # The end of the text is a token like the words.
                share = np.append(np.where(count < 0, np.nan, (count + 1) / total), (ends + 1) / total)
                spelled = (speller.spell(numbers), np.append(speller.sizes(numbers), 1)) if model else None
                waiting.append((int((count >= 0).sum()) + (ends > 0), share, spelled, rare))
                words += len(numbers) + 1
                if row == batch.num_rows or words > WORDS_AT_ONCE:
                    yield _rows(batch.column("doc_id").slice(first, row - first), waiting, model)
                    waiting, first, words = [], row, 0

    key = dict(docs.dtypes)["doc_id"]
    marked = stored(
        docs.select("doc_id", "text")
        .mapInArrow(scored, f"doc_id {key}, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, spelled: double>>")
        .withColumn("row", F.monotonically_increasing_id()),
        "text-scores",
    )
    # Rare words are too many to send around, but none of them is frequent enough to burden one task.
    count = F.coalesce("count", F.lit(0))
    share = (count + 1) / F.lit(total)
    looked_up = (
        marked.select("row", F.inline("rare"))
        .join(counts.words, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(share)).alias("base"), F.count(F.when(count > 0, True)).alias("known"),
            F.sum(F.log10((1 - COUNTED) * F.col("spelled") + COUNTED * share)).alias("mixed"),
        )
    )
    return marked.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("mixed", F.lit(0.0))).alias("score"),
    )


def _rows(ids: pa.Array, texts: list[tuple], model: LanguageModel | None) -> pa.RecordBatch:
    """The rows of some texts, whose pieces the model scores together; the scores leave out their rare words."""
    known, shares, spelled, rare = zip(*texts)
    tokens = np.array([len(share) for share in shares])
    share, first = np.concatenate(shares), np.cumsum(tokens) - tokens
    often = ~np.isnan(share)
    base = np.add.reduceat(np.where(often, np.log10(np.where(often, share, 1.0)), 0.0), first)
    scores, words = pa.nulls(len(texts), pa.float64()), np.full(int((~often).sum()), np.nan)
    if model:
        joined, starts, lengths = _joined([pieces for pieces, _ in spelled])
        found = next_log_probs(model.weights, joined, starts, lengths).astype(np.float64) / np.log(10)
        sizes = np.concatenate([sizes for _, sizes in spelled])
        # Before the pieces of each text stands one that has no probability.
        words = 10 ** np.add.reduceat(found, np.cumsum(sizes) - sizes + np.repeat(np.arange(1, len(texts) + 1), tokens))
        mixed = np.log10((1 - COUNTED) * words + COUNTED * np.where(often, share, 1.0))
        scores = pa.array(np.add.reduceat(np.where(often, mixed, 0.0), first))
        words = words[~often]
    names = pa.array([word for text in rare for word in text], pa.binary())
    ends = np.cumsum([0, *(len(text) for text in rare)])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(tokens), pa.array([int(k) for k in known], pa.int64()), pa.array(base), scores,
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([names, pa.array(words)], ["word", "spelled"]))],
        ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
    )
