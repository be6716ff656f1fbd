"""Pack tokenized documents into sequences of one length: concatenate, then cut.

All documents form one long row of tokens.  Every task tokenizes its documents and
keeps a running total; prefix sums over the totals of the tasks tell where each
task's tokens start in the whole.  From then on every document can be cut into its
sequences on its own, wherever it is read.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from strata.llm.common import stored, text_bytes, text_parts

#: Distinct words whose tokens a Python worker remembers, and tokens that it returns at once.
WORDS_KEPT, TOKENS_AT_ONCE = 1 << 19, 1 << 22


#: Small Latin letters: a word of them, perhaps with closing punctuation, only has to be looked up in the vocabulary.
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
_MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


class WordTokens:
    """The tokens of words between white space, each distinct word tokenized once.

    Only for byte-level vocabularies in lower case that drop white space, join no
    words across it, and keep letters apart from punctuation.  Plain words skip the
    tokenizer's normalization and splitting, and what stands before closing punctuation
    is tokenized once for all its endings.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer, self.plain = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The character that the vocabulary has for each byte of a small letter.
        letters = {letter.encode(): as_bytes.pre_tokenize_str(letter)[0][0] for letter in map(chr, range(0xDF, 0x100))}
        names = {byte: name for letter, both in letters.items() for byte, name in zip(letter, both)}
        self.names = "".join(names.get(byte, chr(byte)) for byte in range(256))
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The tokens of a text as little-endian 32-bit numbers."""
        found = []
        for part in text_parts(text):
            # The tokenizer ignores case too, but not in special tokens.
            lower = part.lower()
            words = (part if any(token in lower for token in self.special) else lower).split()
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
                self.marks.clear()
            ids = list(map(self.known.get, words))
            new = {word for word, tokens in zip(words, ids) if tokens is None}
            if new:
                self.learn(new)
                ids = map(self.known.__getitem__, words)
            found.append(b"".join(ids))
        return b"".join(found)

    def whole(self, word: bytes) -> bytes:
        """The tokens of any word, by all steps of the tokenizer."""
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: set[bytes]) -> None:
        """Tokenize new words."""
        stems, marked = {word for word in words if word.isalpha()}, []
        for word in words.difference(stems):
            stem = word.rstrip(_MARKS)
            if stem.isalpha() or _LETTERS.fullmatch(stem.decode().lower()):
                stems.add(stem)
                if len(stem) < len(word):
                    marked.append((word, stem, word[len(stem) :]))
            else:
                self.known[word] = self.whole(word)
        new = list(stems.difference(self.known))
        joined, _ = codecs.charmap_decode(b" ".join(new).decode().lower().encode(), "strict", self.names)
        # This form of the call leaves out where each token stands in the text.
        ids = np.array(self.plain.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        # Each stem has one token that can end it.
        edges, data = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()], ids.tobytes()
        self.known.update(zip(new, [data[first:last] for first, last in zip(edges, edges[1:])]))
        for word, stem, marks in marked:
            if marks not in self.marks:
                self.marks[marks] = self.whole(marks)
            self.known[word] = self.known[stem] + self.marks[marks]


_WORKER: dict[str, WordTokens] = {}


def worker_tokens(tokenizer: str) -> WordTokens:
    """The words this Python process knows, kept from one task to the next."""
    if tokenizer not in _WORKER:
        _WORKER.clear()
        _WORKER[tokenizer] = WordTokens(tokenizer)
    return _WORKER[tokenizer]


def token_stream(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """All documents with their place in one long row of tokens: ``doc_id, ids, n, at``.

    ``tokenizer`` is the text of a tokenizer file.  ``ids`` holds ``n``
    little-endian 32-bit numbers, the last one ``end``; the first stands at ``at``.
    """

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, before = worker_tokens(tokenizer), TaskContext.get().partitionId(), 0
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            first, ids, size = 0, [], 0
            for row, text in enumerate(text_bytes(batch.column("text")), 1):
                ids.append(words.encode(text) + last)
                size += len(ids[-1]) // 4
                if row == batch.num_rows or size > TOKENS_AT_ONCE:
                    n = np.array([len(i) // 4 for i in ids], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, row - first), pa.array(ids, pa.binary()), pa.array(n),
                         pa.array(np.full(len(n), task, np.int64)), pa.array(before + np.cumsum(n) - n)],
                        ["doc_id", "ids", "n", "task", "before"],
                    )
                    before += size
                    first, ids, size = row, [], 0

    key = dict(docs.dtypes)["doc_id"]
    rows = stored(
        docs.select("doc_id", "text").mapInArrow(tokenized, f"doc_id {key}, ids binary, n long, task long, before long"),
        "token-stream",
    )
    # One row for each task that wrote: a few bytes for every hundred megabytes of text.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("task").agg(F.sum("n").alias("total"))
    starts = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "task").select("doc_id", "ids", "n", (F.col("start") + F.col("before")).alias("at"))


def cut_batch(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Cut the rows of a token stream where sequences of ``size`` tokens end."""
    n, at = batch.column("n").to_numpy(), batch.column("at").to_numpy()
    pieces = (at + n - 1) // size - at // size + 1
    row = np.repeat(np.arange(len(n)), pieces)
    step = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    sequence = at[row] // size + step
    start = np.maximum(sequence * size, at[row])
    length = np.minimum((sequence + 1) * size, at[row] + n[row]) - start
    # The pieces lie one after the other in the memory of the rows.
    ids = batch.column("ids")
    _, offsets, data = ids.buffers()
    first = np.frombuffer(offsets, np.int32)[ids.offset]
    edges = (first + 4 * np.concatenate([[0], np.cumsum(length)])).astype(np.int32)
    cut = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), data])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(row)), pa.array(start - at[row]), pa.array(length), cut,
         pa.array(n[row]), pa.array(sequence), pa.array(start - sequence * size)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of ``size`` tokens, of which only the last one may be short.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``length``
    tokens of the document, after its first ``start``, stand in the sequence
    after ``offset`` others.  Every document ends with the token ``end``, so a
    NULL or empty text is that token alone.  Rows that share an id are packed one
    by one.  Without documents there are no pieces.
    """
    names = f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield cut_batch(batch, size)

    return token_stream(docs, tokenizer, end).mapInArrow(cut, names)


def packed_sequences(pieces: DataFrame, size: int = 2048, pad: int = 0) -> DataFrame:
    """Whole sequences from :func:`pack_documents`: ``sequence_id, tokens, n_tokens``.

    A sequence that lies inside one document is complete as it is.  Only the
    pieces at the borders of documents are gathered, at most ``size`` of them for
    a sequence.  The last sequence is filled up with ``pad``.
    """

    def joined(rows: pa.Table) -> pa.Table:
        ids = b"".join(rows.sort_by("offset")["ids"].to_pylist())
        return pa.table({"sequence_id": rows["sequence_id"][:1], "ids": pa.array([ids], pa.binary())})

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(i, "<u4").astype(np.int32) for i in batch.column("ids").to_pylist()]
            full = [np.concatenate([i, np.full(size - len(i), pad, np.int32)]) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), pa.array(full, pa.list_(pa.int32())), pa.array([len(i) for i in ids], pa.int32())],
                ["sequence_id", "tokens", "n_tokens"],
            )

    whole = F.col("length") == size
    borders = pieces.where(~whole).select("sequence_id", "offset", "ids").groupBy("sequence_id").applyInArrow(joined, "sequence_id long, ids binary")
    both = pieces.where(whole).select("sequence_id", "ids").unionAll(borders)
    return both.mapInArrow(numbers, "sequence_id long, tokens array<int>, n_tokens int")
