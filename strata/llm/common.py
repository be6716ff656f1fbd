"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import work_folder

#: Longest stretch of one text that is held as words or numbers at a time.
PIECE_BYTES = 1 << 20

WHITE_SPACE = re.compile(rb"[\x09-\x0d\x20]")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared storage and read back.

    The result no longer depends on the plan that made it, so a lost executor
    repeats only the work after this point.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(*columns: Column | str, seed: int) -> Column:
    """A 60-bit number that looks random but depends on the values and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 4)


def utf8_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; NULL counts as empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs ``[first, last)`` of about ``limit`` bytes; a longer row is a run of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text of a string column as UTF-8 bytes; NULL counts as empty."""
    data, offsets = utf8_rows(texts)
    whole = memoryview(data)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield bytes(whole[start:end])


def text_parts(text: bytes, limit: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text in parts of about ``limit`` bytes, cut at white space; a longer word stays whole."""
    start = 0
    while start < len(text):
        cut = WHITE_SPACE.search(text, start + limit) if len(text) - start > limit else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def word_blocks(text: bytes, carry: int = 0, limit: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The lower-cased words of a text between white space, in lists of bounded size.

    Only A-Z change case.  Each list but the first starts with the last
    ``carry`` words before it, and every list has more than ``carry`` words
    unless the text has no more, so that runs of ``carry + 1`` words appear
    whole and once.
    """
    words: list[bytes] = []
    fresh = False
    for part in text_parts(text, limit):
        found = part.lower().split()
        words, fresh = words + found, fresh or bool(found)
        if len(words) > carry and found:
            yield words
            words, fresh = words[len(words) - carry :], False
    if fresh:
        yield words


def key_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows equal in the first ``keys`` columns stay together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in range(keys))
        same = np.ones(batch.num_rows, bool)
        for k in range(keys):
            same &= batch.column(k).to_numpy(zero_copy_only=False) == last[k]
        start = int(np.argmin(same[::-1])) if not same.all() else batch.num_rows
        start = batch.num_rows - start
        if start:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
            waiting = [batch.slice(start)]
        elif waiting and tuple(waiting[0].column(k)[0].as_py() for k in range(keys)) != last:
            yield pa.Table.from_batches(waiting)
            waiting = [batch]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the number of rows at the end."""
    new = np.zeros(max(0, len(keys[0]) - 1), bool)
    for key in keys:
        new |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(keys[0])]]) if len(keys[0]) else np.zeros(1, int)
