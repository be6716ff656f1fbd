"""Find near-duplicate documents by their SimHash fingerprints.

A fingerprint holds 64 majority votes over the hashes of a text's shingles.
Documents whose fingerprints differ in a few bits are linked.  Candidates come
from a ring of segments: if two fingerprints differ in at most ``distance``
bits, then from some segment on, every chain of consecutive segments differs in
no more than its share of them.  So the first segment of the chain is equal,
which finds the candidates, and the longer chains rule most of them out before
whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import key_runs, run_starts, stored, text_bytes, word_blocks
from strata.llm.components import connected_components

HASH_SEED = 42
#: Fingerprints of one bucket that are compared in one place; larger buckets are cut into blocks.
BLOCK_PRINTS = 4096


def fingerprint(shingle_words: int) -> Column:
    """An Arrow function of a text column: its 64-bit SimHash as a BIGINT.

    Words lie between white space and are compared without the case of A-Z.  A
    text with fewer words than a shingle is one shingle; NULL and a text
    without words give 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(text, shingle_words) for text in text_bytes(texts)], pa.int64())

    return simhash


def _simhash(text: bytes, size: int) -> int:
    votes, total = np.zeros(64, np.int64), 0
    for words in word_blocks(text, size - 1):
        runs = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def segments(distance: int) -> list[tuple[int, int]]:
    """Shift and width of ``distance`` + 1 segments that make up the 64 bits."""
    edges = [round(64 * k / (distance + 1)) for k in range(distance + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def chains_hold(differ: np.ndarray, first: np.ndarray, distance: int) -> np.ndarray:
    """Which differences keep to the budget of every chain that starts at their ``first`` segment."""
    shifts, widths = np.array(segments(distance), np.uint64).T
    held, spent = np.ones(len(differ), bool), np.zeros(len(differ), np.int64)
    for length in range(1, len(shifts) + 1):
        part = (first + length - 1) % len(shifts)
        spent += np.bitwise_count((differ >> shifts[part]) & ((np.uint64(1) << widths[part]) - np.uint64(1)))
        held &= spent * len(shifts) <= length * distance
    return held


def bucket_keys(distance: int, chain: int) -> list[Column]:
    """The buckets in which a ``fingerprint`` looks for others, as structs of ``key`` and ``probe``.

    The key holds the first ``chain`` (1 or 2) segments of a chain.  The first
    is equal in both fingerprints of a pair; the second may differ in one bit,
    so each fingerprint also probes the buckets that are one bit away.
    """
    parts, found = segments(distance), []
    for first, (shift, width) in enumerate(parts):
        head = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
        head = head.bitwiseOR(F.lit(first << 58))
        if chain == 1:
            found.append(F.struct(head.alias("key"), F.lit(False).alias("probe")))
            continue
        shift, wide = parts[(first + 1) % len(parts)]
        second = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << wide) - 1))
        for flip in [0, *(1 << bit for bit in range(wide) if 2 * distance >= len(parts))]:
            tail = F.shiftleft(second.bitwiseXOR(F.lit(flip)), width)
            found.append(F.struct(head.bitwiseOR(tail).alias("key"), F.lit(flip != 0).alias("probe")))
    return found


def bucket_links(rows: pa.Table, distance: int) -> pa.RecordBatch:
    """Links within whole parts of buckets: ``key, part, probe, fingerprint, doc_id``, sorted by the first three.

    Only links that join two groups are returned, so a large group of
    near-copies gives no more links than it has members.
    """
    key, probe = rows["key"].to_numpy(), rows["probe"].to_numpy()
    prints, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
    starts = run_starts(key, rows["part"].to_numpy())
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(key))
    _, group = np.unique(ids, return_inverse=True)
    own, links = np.flatnonzero(~probe), []
    for step in range(1, int(left.max(initial=0))):
        own = own[left[own] > step]
        apart = own[group[own] != group[own + step]]
        differ = prints[apart] ^ prints[apart + step]
        near = chains_hold(differ, key[apart] >> 58, distance)
        near[near] = np.bitwise_count(differ[near]) <= distance
        for a in apart[near].tolist():
            if group[a] != group[a + step]:
                links.append((ids[a], ids[a + step]))
                group[group == group[a + step]] = group[a]
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def in_parts(rows: DataFrame, block: int) -> DataFrame:
    """Rows of ``key, probe, fingerprint, doc_id`` with a ``part``, such that any two of a bucket share one.

    A bucket of more than ``block`` rows is cut into blocks by a hash.  Each pair
    of blocks is one part, so a large group of near-copies is spread over many tasks.
    """
    large = rows.groupBy(F.col("key").alias("_key")).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    sized = rows.join(large, F.col("key") == F.col("_key"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint", "doc_id"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)
    )
    # A part of one block alone is only needed where the bucket has no other.
    wanted = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.filter(pairs, lambda part: part % (F.col("blocks") + 1) != 0))
    return sized.select("key", F.explode(wanted).alias("part"), "probe", "fingerprint", "doc_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, chain: int | None = None
) -> DataFrame:
    """The near-duplicate group of each document: ``doc_id, fingerprint, component_id``.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are not
    read.  Fingerprints that differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links reach, the
    document itself included.  Exact copies share a fingerprint and are
    compared once.  Texts without words are copies of each other.  A NULL
    ``doc_id`` never names a group.
    """
    marked = stored(docs.select("doc_id", fingerprint(shingle_words)("text").alias("fingerprint")), "fingerprints")
    distinct = stored(marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-prints")
    # With many fingerprints, longer keys keep the buckets small.
    chain = chain or (1 if distinct.count() < 1 << 22 else 2)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, 2):
            yield bucket_links(rows, distance)

    buckets = distinct.select("fingerprint", "doc_id", F.explode(F.array(*bucket_keys(distance, chain))).alias("bucket"))
    found = (
        in_parts(buckets.select("bucket.key", "bucket.probe", "fingerprint", "doc_id"), BLOCK_PRINTS)
        .repartition("key", "part")
        .sortWithinPartitions("key", "part", "probe")
        .mapInArrow(links, "a long, b long")
    )
    joined = connected_components(found)
    groups = distinct.join(joined, distinct["doc_id"] == joined["node"], "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(groups, marked["fingerprint"] == groups["_print"], "left").drop("_print")
