"""Find near-duplicate vectors with spherical k-means cells and blocked products.

Vectors are compared within cells.  A vector near the border of its cell also
visits the nearest of those cells whose vectors may lie close enough.  Large cells
are cut into blocks; the vectors at home meet each other and the visitors, one
matrix product for each pair of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import spread, stored
from strata.llm.components import connected_components

#: Vectors per cell and label to aim for, and per side of one matrix product.
CELL_VECTORS, BLOCK_VECTORS = 2048, 2048


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors in double precision, for each length of vector in the column.

    Rows that are NULL, empty or zero, or hold NULL, NaN or an infinity are left out.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)]
        largest = np.abs(found).max(1)
        fine = np.isfinite(largest) & (largest > 0)
        found = found[fine] / largest[fine, None]
        yield rows[fine], found / np.linalg.norm(found, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors; fewer if there are fewer vectors."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:cells]]
    for _ in range(rounds if len(x) else 0):
        cell = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def visited_cells(x: np.ndarray, centres: np.ndarray, least: float, nearest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The own cell of each vector, and which later cells it has to visit.

    A vector of another cell lies beyond the plane half-way between the two
    centres.  If the angle to that plane is larger than that of a cosine of
    ``least``, none of them can be a match.  Each pair of cells is looked at from
    the earlier cell only.  With ``nearest``, only that many cells closest to the
    vector count, its own included.
    """
    near = x @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[own] @ centres.T))
    visits = near[np.arange(len(x)), own][:, None] - near <= np.sqrt(1 - least * least) * apart + 1e-9
    if nearest is not None and nearest < len(centres):
        visits &= near >= np.partition(near, -nearest, axis=1)[:, -nearest][:, None]
    return own, visits & (np.arange(len(centres)) > own[:, None])


def block_links(rows: pa.Table, least: float) -> pa.Table:
    """Compare the vectors of one pair of blocks: for each linked one its links and the smallest of its group.

    ``rows`` has ``vec_id, copies, vector`` and ``side`` (0 or 1, or 2 if the block
    is paired with itself).
    """
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    side = rows["side"].to_numpy()
    x = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
    one, two = (np.flatnonzero(side != 1), np.flatnonzero(side != 0))
    near = x[one] @ x[two].T >= least
    near &= (one[:, None] != two) if side.max(initial=0) == 2 else True
    a, b = np.nonzero(near)
    a, b = one[a], two[b]
    if side.max(initial=0) != 2:
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
    links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
    linked = np.flatnonzero(links)
    return pa.table({"a": ids[linked], "b": group[linked], "links": links[linked]})


def near_vectors(
    vectors: DataFrame, least: float = 0.93, sample_rows: int = 20_000, cells: int | None = None,
    nearest_cells: int | None = 8, seed: int = 1,
) -> DataFrame:
    """Links between vectors of one label: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` and ``label``.
    Vectors link if their labels are equal and their cosine is at least
    ``least``; those without a label or a direction, and of another length, link
    with nothing.  ``component_id`` is the smallest ``vec_id`` that links reach,
    and only the vector of that id is ``kept``.  Equal vectors are compared once
    and counted as often as they occur.  The cells are fitted to about
    ``sample_rows`` vectors, and there is at most one for ten of these.

    A vector looks for matches in the ``nearest_cells`` closest to it, so the
    vectors sent around grow in proportion to the input.  This finds all links as
    long as there are no more cells, and about 98 in 100 of the weakest ones among
    hundreds of cells.  With None, every cell that may hold a match is visited and
    all links are found, at a cost that grows faster than the input.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in unit_vectors(batch.column("embedding")):
                data = [(row + 0.0).tobytes() for row in x]
                keys = [hashlib.blake2b(d, digest_size=16).digest() for d in data]
                part = batch.select(["vec_id", "label"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys), pa.array(data)], names=["vec_id", "label", "key", "vector"])

    label = dict(vectors.dtypes)["label"]
    units = stored(
        vectors.select("vec_id", "embedding", "label").where("vec_id IS NOT NULL AND label IS NOT NULL")
        .mapInArrow(packed, f"vec_id long, label {label}, key binary, vector binary"),
        "unit-vectors",
    )
    distinct = stored(
        units.groupBy("label", "key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    compared = stored(_compared(distinct, least, sample_rows, cells, nearest_cells, seed), "vector-links")
    reached = connected_components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = (
        distinct.drop("vector").join(links, "first_id", "left")
        .join(reached, F.col("first_id") == F.col("node"), "left")
        .select("label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    found = units.drop("vector").join(groups, ["label", "key"]).select(F.col("vec_id").alias("_id"), "n_links", "component_id")
    return vectors.select("vec_id").join(found, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _compared(distinct: DataFrame, least: float, sample_rows: int, cells: int | None, nearest: int | None, seed: int) -> DataFrame:
    """Links found in all cells: ``a, b, links``, where ``b`` is in the group of ``a``."""
    by_label = distinct.groupBy("label").count()
    count, largest = by_label.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    under = int(min(1.0, sample_rows / max(1, count)) * (1 << 60))
    sample = distinct.where(spread("key", seed=seed) <= F.lit(under)).select("key", "vector").orderBy("key").toArrow()
    data = sample["vector"].to_pylist()
    # Centres belong to the most common length; vectors of any other length share one cell.
    size = max({len(d) for d in data}, key=[len(d) for d in data].count, default=0)
    x = np.frombuffer(b"".join(d for d in data if len(d) == size), np.float64).reshape(-1, max(1, size // 8))
    centres = spherical_kmeans(x, cells or min(largest // CELL_VECTORS, len(x) // 10) + 1, seed=seed)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(d) for d in batch.column("vector").to_pylist()])
            fit = np.flatnonzero(sizes == size)
            cell, visitor = np.zeros((0, 2), int), np.zeros((0, 2), int)
            if len(fit):
                rows = np.frombuffer(b"".join(batch.column("vector").take(pa.array(fit)).to_pylist()), np.float64).reshape(len(fit), -1)
                own, visitor = np.zeros(len(fit), int), []
                for k in range(0, len(fit), BLOCK_VECTORS):
                    own[k : k + BLOCK_VECTORS], visits = visited_cells(rows[k : k + BLOCK_VECTORS], centres, least, nearest)
                    visitor.append(np.argwhere(visits) + [k, 0])
                cell, visitor = np.column_stack([fit, own]), np.concatenate(visitor)
                visitor[:, 0] = fit[visitor[:, 0]]
            other = np.flatnonzero(sizes != size)
            at = np.concatenate([cell, visitor, np.column_stack([other, -sizes[other]])])
            home = np.ones(len(at), bool)
            home[len(cell) : len(cell) + len(visitor)] = False
            part = batch.take(pa.array(at[:, 0]))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(at[:, 1]), pa.array(home)], names=[*part.schema.names, "cell", "home"])

    rows = distinct.select("label", F.col("first_id").alias("vec_id"), "copies", "vector")
    names = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    members = stored(rows.mapInArrow(placed, f"{names}, cell long, home boolean"), "cell-members")
    blocks = lambda home: F.ceil(F.count_if(F.col("home") == home) / BLOCK_VECTORS)
    sizes = stored(members.groupBy("label", "cell").agg(blocks(True).alias("homes"), blocks(False).alias("guests")), "cell-sizes")
    # Blocks of visitors are numbered after those at home and meet only these.
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.greatest(count, F.lit(1)))
    pairs = (
        members.join(sizes.where("homes > 0"), ["label", "cell"])
        .withColumn("own", F.when(F.col("home"), block("homes")).otherwise(F.col("homes") + block("guests")))
        .withColumn("others", F.col("homes") + F.when(F.col("home"), F.col("guests")).otherwise(0))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .withColumn("side", F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")))
        .select("label", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "vec_id", "copies", "vector", "side")
    )
    return pairs.groupBy("label", "cell", "low", "high").applyInArrow(lambda rows: block_links(rows, least), "a long, b long, links long")
