"""Count what conversations share from their start, with burst tries.

Every conversation is a path of turns from a common root.  Paths under one trie head
form containers of suffixes.  A head with too many paths bursts: paths move on by
their next turn, and where one turn leads too many of them on, the end of what they
all share becomes a head of its own.  What remains under a head is dealt by the next
turn over shards of bounded size.  Each shard is sorted and swept once, which turns
its suffixes into nodes; the heads themselves are few and are swept at the end.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

#: Characters of a turn's number: its MD5 digest in hexadecimal.
WIDTH = 32
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order: ``conv_id, turns``.

    A turn is a struct of ``id``, which is equal for equal role and text, and the
    ``bytes`` of its text.  NULL role and text count as empty.  Turns are ordered
    by ``turn``, NULL first, and those that share it by id.  Rows without a
    ``conv_id`` are left out.  The ids of one conversation have to fit in memory;
    its texts don't.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    marked = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"),
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
            F.octet_length(text).cast("long").alias("bytes"),
        ).alias("turn"),
    )
    ordered = F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes")))
    return marked.groupBy("conv_id").agg(ordered.alias("turns"))


def _merged(sequences: DataFrame) -> DataFrame:
    """Each distinct path once: ``conv_id`` (the smallest), ``path, sizes``, its copies ``n`` and a digest of their ids.

    Only ids are sorted by path, so many copies of one path pass through their
    task as a stream of small rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = None
        for batch in batches:
            done = []
            for key, conv_id in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                if key == path:
                    n += 1
                    digest.update(b",%d" % conv_id)
                else:
                    if path is not None:
                        done.append((first, n, digest.hexdigest()))
                    path, first, n, digest = key, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        if path is not None:
            yield rows([(first, n, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[k] for d in done], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["first", "n", "ends"]
        )

    ids = sequences.select(F.md5("path").alias("key"), "conv_id")
    ids = ids.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(counted, "first long, n long, ends string")
    return sequences.join(ids, F.col("conv_id") == F.col("first")).drop("first")


def _shared_turns(low: str, high: str) -> Column:
    """How many turns two different paths have in common from their start."""
    turn = lambda path, k: F.substring(path, k * WIDTH + 1, F.lit(WIDTH))
    last = F.floor(F.least(F.length(low), F.length(high)) / WIDTH).cast("int")
    same = F.transform(F.sequence(F.lit(0), last), lambda k: turn(low, k) == turn(high, k))
    return (F.array_position(same, False) - 1).cast("int")


def _under_heads(paths: DataFrame, container: int) -> DataFrame:
    """The paths with the ``depth`` of their head, after every turn that leads on more than ``container`` paths has burst."""
    following = F.substring("path", F.lit(1), (F.col("depth") + 1) * WIDTH)
    placed = paths.withColumns({"depth": F.lit(0), "burst": F.lit(0)})
    for turn in itertools.count(1):
        # Only paths that have just moved can be too many under their new head.
        moved = placed.where((F.col("burst") == turn - 1) & (F.length("path") > F.col("depth") * WIDTH))
        moved = moved.select(following.alias("led"), "path")
        large = stored(moved.groupBy("led").count().where(F.col("count") > container).select("led"), "burst-turns")
        if large.isEmpty():
            return placed.drop("burst")
        ends = moved.join(large, "led").groupBy("led").agg(F.min("path").alias("low"), F.max("path").alias("high"))
        heads = stored(ends.select("led", _shared_turns("low", "high").alias("deeper")), "burst-heads")
        placed = (
            placed.join(heads, following == heads["led"], "left")
            .withColumn("burst", F.when(F.col("deeper").isNotNull(), turn).otherwise(F.col("burst")))
            .withColumn("depth", F.coalesce("deeper", "depth"))
            .drop("led", "deeper")
        )


class _Node:
    """A node whose subtree is still being read; finished children wait for its smallest conversation."""

    __slots__ = ("conv_id", "n", "children", "leaves", "saved", "ends", "head", "waiting")

    def __init__(self) -> None:
        self.conv_id, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.head, self.waiting = NO_ENDS, None, []

    def add(self, conv_id: int, n: int, children: int, leaves: int, saved: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved


class _Sweep:
    """Turns sorted paths below one head into finished nodes, in the order of ``_ROW``."""

    def __init__(self, depth: int) -> None:
        self.depth, self.path, self.sizes = depth, "", []
        self.open, self.done = [_Node()], []

    def take(self, path: str, sizes: list[int], weights: tuple, ends: str, head: str | None = None) -> None:
        """Add what ends, or was summed up, at the end of a path."""
        depth, last = self.depth, len(path) // WIDTH
        if self.path:
            known = min(last, len(self.path) // WIDTH)
            while depth < known and path.startswith(self.path[depth * WIDTH : (depth + 1) * WIDTH], depth * WIDTH):
                depth += 1
        self.close(depth)
        self.path, self.sizes = path, sizes
        self.open += [_Node() for _ in range(last - depth)]
        node = self.open[-1]
        node.add(*weights)
        node.ends = ends if ends != NO_ENDS else node.ends
        node.head = head or node.head

    def close(self, depth: int) -> None:
        """Finish all open nodes below ``depth``."""
        while self.depth + len(self.open) - 1 > depth:
            at = self.depth + len(self.open) - 1
            node = self.open.pop()
            row = self.finish(node, at, self.sizes[at - 1], self.path[(at - 1) * WIDTH : at * WIDTH])
            self.open[-1].add(node.conv_id, node.n, 1, row[6], row[7])
            self.open[-1].waiting.append(row)

    def finish(self, node: _Node, depth: int, size: int, turn: str | None) -> list:
        for child in node.waiting:
            child[2] = node.conv_id
        self.done += node.waiting
        leaves = node.leaves if node.children else 1
        return [node.conv_id, depth, None, turn, node.n, node.children, leaves, node.saved + (node.n - 1) * size, node.ends, node.head]


_ROW = (
    "conv_id long, depth int, parent_conv_id long, turn_id string, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string, head string"
)
_KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.string(), *[pa.int64()] * 4, pa.string(), pa.string()]
_NAMES = [field.split()[0] for field in _ROW.split(", ")]


def _batch(rows: list, kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes below the heads of whole shards, and a row with ``path`` for each shard that sums it up for its head.

    Children of a head name it in ``head``, as its smallest conversation may be in another shard.
    """
    kinds, names = [*_KINDS, pa.string(), pa.list_(pa.int64())], [*_NAMES, "path", "sizes"]
    shard, sweep = None, None

    def closed() -> list:
        sweep.close(sweep.depth)
        head = sweep.open[0]
        for child in head.waiting:
            child[9] = shard[0]
        total = [head.conv_id, sweep.depth, None, None, head.n, head.children, head.leaves, head.saved, head.ends, shard[0]]
        rows = [[*row, None, None] for row in sweep.done + head.waiting]
        return [*rows, [*total, sweep.path[: sweep.depth * WIDTH], sweep.sizes[: sweep.depth]]]

    for batch in batches:
        done = []
        for head, part, depth, path, sizes, conv_id, n, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if (head, part) != shard:
                done += closed() if sweep else []
                shard, sweep = (head, part), _Sweep(depth)
            sweep.take(path, sizes, (conv_id, n, 0, 0, 0), ends)
            if len(sweep.done) > 1 << 14:
                done += [[*row, None, None] for row in sweep.done]
                sweep.done = []
        yield _batch(done, kinds, names)
    if sweep:
        yield _batch(closed(), kinds, names)


def _head_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The heads and all nodes above them, from the sums of their shards in the order of their paths."""
    sweep = _Sweep(0)
    for batch in batches:
        for path, sizes, head, ends, *weights in zip(*(column.to_pylist() for column in batch.columns)):
            sweep.take(path, sizes, tuple(weights), ends, head)
    sweep.close(0)
    if sweep.open[0].n:
        sweep.done.append(sweep.finish(sweep.open[0], 0, 0, None))
        yield _batch(sweep.done, _KINDS, _NAMES)


def prefix_trie(conversations: DataFrame, container: int = 1 << 15) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    ``conversations`` has ``conv_id`` and ``turns`` as from
    :func:`conversation_turns`; no turns (or NULL) end at the root.  Returns
    ``conv_id`` (the smallest with this beginning), ``depth`` (its turns),
    ``parent_conv_id`` (NULL for the root), ``turn_id`` (of its last turn),
    ``n_convs`` (with this beginning), ``n_children``, ``n_leaves`` (childless nodes
    below or at the node), ``saved_bytes`` (text that sharing saves there: all
    conversations of a node but one, times its last text) and ``ends_sha256`` (of
    the ids that end there, in order, joined by commas).  Heads burst when one turn
    leads more than ``container`` different paths on.  Without conversations there
    are no nodes.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<id: string, bytes: bigint>>"))
    sequences = stored(
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", F.array_join(turns["id"], "").alias("path"), turns["bytes"].alias("sizes")),
        "conversation-paths",
    )
    placed = _under_heads(stored(_merged(sequences), "distinct-paths"), container)
    placed = placed.withColumn("head", F.md5(F.substring("path", F.lit(1), F.col("depth") * WIDTH)))
    shards = stored(placed.groupBy("head").agg(F.ceil(F.count("*") / container).alias("shards")), "trie-heads")
    led = F.substring("path", F.col("depth") * WIDTH + 1, F.lit(WIDTH))
    swept = stored(
        placed.join(shards, "head")
        .select("head", F.pmod(F.xxhash64(led), "shards").alias("shard"), "depth", "path", "sizes", "conv_id", "n", "ends")
        .repartition("head", "shard")
        .sortWithinPartitions("head", "shard", "path")
        .mapInArrow(_shard_nodes, f"{_ROW}, path string, sizes array<long>"),
        "trie-nodes",
    )
    # A row for each shard, so one for every ``container`` paths.
    sums = swept.where("path IS NOT NULL").select(
        "path", "sizes", "head", "ends_sha256", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )
    top = stored(sums.repartition(1).sortWithinPartitions("path").mapInArrow(_head_nodes, _ROW), "trie-top")
    parents = top.where("head IS NOT NULL").select("head", F.col("conv_id").alias("head_conv_id"))
    below = swept.where("path IS NULL").join(F.broadcast(parents), "head", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "head_conv_id"))
    names = [name for name in _NAMES if name != "head"]
    return below.select(names).unionAll(top.select(names))
