"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has ``a`` and ``b``, of one orderable type.  Links are turned into
    stars by turns: each node hands the smallest node it knows first to its
    larger neighbours, then to its smaller ones.  The rounds needed grow with
    the logarithm of the longest path.  NULL and links from a node to itself
    are ignored; nodes without links are not returned.
    """
    links, before = stored(_ordered(links), "links"), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        links, before = stored(_towards_smallest(links), "links"), now
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.unionAll(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node first."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _towards_smallest(links: DataFrame) -> DataFrame:
    """The ordered links after one round of both steps, which keeps the components."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    wide = links.join(known, links["a"] == known["node"]).select(F.least("a", "least").alias("a"), "b").distinct()
    nearest = wide.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    inner = wide.join(nearest, wide["b"] == nearest["node"]).select(F.col("least").alias("a"), F.col("a").alias("b"))
    return _ordered(inner.unionAll(nearest.select(F.col("least").alias("a"), F.col("node").alias("b"))))
