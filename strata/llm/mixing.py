"""Mix the sources of a corpus to target weights without sorting the documents.

Every document has a fixed pseudo-random number.  A source takes the documents
whose numbers lie under its threshold, so a larger budget keeps all that a
smaller one took.  The threshold comes from histograms: sizes are summed by
source and leading bits of the number, and only the bucket in which the budget
runs out is looked at again, by its next bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import spread, stored

WORD = r"[^\x20\x09-\x0D]+"

#: Bits of the documents' numbers that one histogram tells apart, and the number of histograms.
LEVEL_BITS, LEVELS = 12, 5


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2
) -> DataFrame:
    """The size each source should give to the mix: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources, in code point order with
    NULL last, take the ``weights`` in turn and repeat them.  Together they
    give ``share`` times the size of the corpus, but none more than ``most``
    times its own; what it can't give, the others share by weight.  An empty
    table gives no rows, and an empty source has target 0.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    # Sources in the order in which a rising common level fills them up.
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    ).withColumns({"limit": F.col("source_size") * F.lit(float(most)), "all": F.sum("source_size").over(everything)})
    levels = weighed.withColumn("full_at", F.col("limit") / F.col("weight")).withColumn(
        "level",
        (F.col("all") * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def mix_limits(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 11,
) -> DataFrame:
    """What the mix takes of each source: its target, its rounds and the threshold for the rest.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  A source whose target is
    above its size repeats all its documents for some ``rounds`` and takes the
    rest by threshold.
    """
    rows = docs.select("source", "size", spread("doc_id", seed=seed).alias("number"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    limits = stored(
        source_targets(rows, weights, share, most)
        .withColumn("rounds", rounds)
        .withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mixing-targets",
    )
    for level in range(LEVELS):
        limits = _refined(rows, limits, 60 - LEVEL_BITS * level)
    return limits


def with_copies(docs: DataFrame, limits: DataFrame, size: Column, seed: int = 11) -> DataFrame:
    """``docs`` with a struct ``_mix`` of its source's size and target and of the ``copies`` the mix takes.

    The limits have one row per source and are small enough to send to every
    task; Spark checks that by their stored size.
    """
    number = spread(docs["doc_id"], seed=seed)
    extra = F.when(number == limits["prefix"], 2 * limits["left"] >= size).otherwise(number < limits["prefix"])
    mix = F.struct(limits["source_size"], limits["target"], (limits["rounds"] + extra.cast("long")).alias("copies"))
    return docs.join(limits, docs["source"].eqNullSafe(limits["source"])).select(
        *(docs[f"`{c}`"] for c in docs.columns), mix.alias("_mix")
    )


def word_count(text: Column | str = "text") -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are not
    read.  A source misses its target by at most half of one document (more
    only where rows share a ``doc_id``: they are taken together).  NULL is a
    source like any other.  Reruns take the same documents.
    """
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "mixing-sizes")
    return with_copies(sizes, mix_limits(sizes, **options), F.col("size")).select(
        "doc_id", "size", "_mix.source_size", "_mix.target", (F.col("size") * F.col("_mix.copies")).alias("taken")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "mixing-sizes")
    mixed = with_copies(docs, mix_limits(sizes, **options), word_count(docs["text"]))
    return mixed.where("_mix.copies > 0").withColumn(
        "_mix", F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))
    ).drop("_mix")


def _refined(rows: DataFrame, limits: DataFrame, bits: int) -> DataFrame:
    """Limits whose threshold prefix is longer by one histogram; ``bits`` of the numbers are still open."""
    inside = rows["source"].eqNullSafe(limits["source"]) & (
        F.shiftright(rows["number"], bits) == limits["prefix"]
    )
    bucket = F.shiftright(F.col("number"), bits - LEVEL_BITS)
    by_source = Window.partitionBy("source").orderBy("bucket")
    buckets = (
        rows.join(limits, inside)
        .groupBy(rows["source"], bucket.alias("bucket"))
        .agg(F.sum("size").alias("held"), F.first("left").alias("budget"))
        .withColumn("upto", F.sum("held").over(by_source))
        # The budget runs out in the first bucket that passes it, or never.
        .where("upto > budget")
        .groupBy("source")
        .agg(F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("held")).alias("left"))).alias("at"))
        .withColumnRenamed("source", "of")
    )
    # A source that its budget never fills keeps a threshold above all numbers.
    beyond = F.lit(1 << (60 - bits + LEVEL_BITS)).cast("long")
    return stored(
        limits.join(buckets, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "rounds",
            F.coalesce("at.left", F.lit(0.0)).alias("left"), F.coalesce("at.bucket", beyond).alias("prefix"),
        ),
        "mixing-limits",
    )
