"""Find benchmark passages in a training corpus with a positional inverted index.

The index holds the position of every benchmark term in every document.  Of each
benchmark phrase, the rarest terms are looked up first; their postings, moved by
the term's place in the phrase, agree where the phrase may start.  The other
terms are then checked at those places only.

Quotes with words replaced, put in or left out are found from what must survive
in them: two of the rarer words of the phrase, in order and close together.  The
words around such a place are then aligned with the phrase.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

#: Everything between words once A-Z are lower case: ASCII but for digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a document that are kept in one row while quotes are aligned.
STRETCH = 128
#: Words of a document whose postings are compared in one place.
BLOCK = 1 << 14


def split_words(text: str = "text") -> Column:
    """The words of a text, with one empty string before and one after them; NULL has no words."""
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return F.split(F.translate(padded, string.ascii_uppercase, string.ascii_lowercase), BETWEEN_WORDS)


class Matches(NamedTuple):
    """What :func:`find_passages` returns."""

    #: ``doc_id, n_words`` of every document.
    lengths: DataFrame
    #: Exact phrases: ``doc_id, item, first, last``, the run of document words (from 1) that they cover.
    phrases: DataFrame
    #: ``doc_id, item`` where as many words of the item as a window has stand close together; may repeat.
    near: DataFrame
    #: ``item, item_id``: the benchmark rows that ``item`` numbers.
    items: DataFrame


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 4) -> Matches:
    """Where windows of ``window`` consecutive benchmark words occur in the documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read.  An item shorter than a window is one
    window; one without words matches nothing.  A match is near if as many words
    as a window has stand in the same order in the item and in the document, with
    at most ``slack`` other words among them in either.  In another order, they
    match if they lie within ``window + slack`` document words and rare ones keep
    their distance.  Documents should have distinct ids:
    rows that share one are searched as versions of one document, and those
    without an id are not searched.
    """
    words = stored(
        benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", split_words().alias("words"))
        .withColumn("need", F.least(F.lit(window), F.size("words") - 2))
        .where("need > 0"),
        "benchmark-items",
    )
    places = words.select("item", "need", F.size("words").alias("size"), F.posexplode("words").alias("at", "term"))
    places = places.where("term != ''")
    # The empty term ends each document, so its posting tells the number of words.
    terms = places.select("term").unionAll(docs.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    terms = stored(terms.withColumn("term_id", F.monotonically_increasing_id()), "benchmark-terms")
    index = stored(
        docs.select("doc_id", F.posexplode(split_words()).alias("pos", "word"))
        .where("pos > 0")
        .join(terms, F.col("word") == F.col("term"))
        .select("doc_id", "pos", F.when(F.col("term") != "", F.col("term_id")).alias("term_id")),
        "positions",
    )
    postings = index.where("term_id IS NOT NULL AND doc_id IS NOT NULL")
    places = stored(
        places.join(terms, "term").join(postings.groupBy("term_id").count(), "term_id", "left").drop("term"),
        "benchmark-places",
    )
    found = _starts(postings, _rarest(places))
    matched = _matched(postings, found, places)
    run = Window.partitionBy("doc_id", "item", "shift").orderBy("at")
    phrases = (
        matched.withColumn("run", F.col("at") - F.row_number().over(run))
        .groupBy("doc_id", "item", "shift", "run")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.first("need").alias("need"))
        .where("last - first + 1 >= need")
        .select("doc_id", "item", "first", "last")
    )
    close = Window.partitionBy("doc_id", "item").orderBy("pos").rangeBetween(1 - window - slack, 0)
    near = matched.withColumn("close", F.size(F.collect_set("at").over(close))).where("close >= need")
    near = near.select("doc_id", "item").distinct()
    near = near.unionAll(_altered(docs, postings, words, places, near, window, slack))
    lengths = index.where("term_id IS NULL").select("doc_id", (F.col("pos") - 1).cast("long").alias("n_words"))
    return Matches(lengths, phrases, near, words.select("item", "item_id"))


def _rarest(places: DataFrame) -> DataFrame:
    """The two rarest places of each window whose terms all occur in the corpus."""
    first = F.greatest(F.lit(1), F.col("at") - F.col("need") + 1)
    last = F.least(F.col("at"), F.col("size") - 1 - F.col("need"))
    one = Window.partitionBy("item", "start")
    return (
        places.withColumn("start", F.explode(F.sequence(first, last)))
        .withColumns({"rank": F.row_number().over(one.orderBy("count", "at")), "known": F.count("count").over(one)})
        .where("rank <= 2 AND known = need")
        .select("item", "need", "at", "term_id")
        .distinct()
    )


def _starts(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """Where rare terms agree on the place of an item in a document: ``doc_id, item, shift``."""
    return stored(
        postings.join(stored(rare, "rare-terms"), "term_id")
        .groupBy("doc_id", "item", (F.col("pos") - F.col("at")).alias("shift"))
        .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.first("need").alias("need"))
        .where("low < high OR need = 1")
        .select("doc_id", "item", "shift"),
        "passage-starts",
    )


def _matched(postings: DataFrame, found: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the items that stand in the documents where they should."""
    expected = found.join(places, "item").select(
        "doc_id", "item", "need", "shift", "at", "term_id", (F.col("shift") + F.col("at")).alias("pos")
    )
    searched = stored(found.select("doc_id").distinct(), "searched-documents")
    inside = postings.join(searched, "doc_id", "left_semi")
    return stored(expected.join(inside, ["doc_id", "pos", "term_id"]).distinct(), "passage-words")


def _seeds(postings: DataFrame, places: DataFrame, window: int, slack: int) -> DataFrame:
    """Where two of an item's rarer words stand as they would in an altered quote: ``doc_id, item, pos, at``.

    A quote lies within ``need + slack`` neighbouring item words and leaves out at
    most ``slack`` of them.  So of the rarest places there, ``slack`` and two more,
    it holds at least two.  They keep their order, and their distance but for
    ``slack`` words.
    """
    reach = window + slack - 1
    span = F.least(F.col("need") + slack, F.col("size") - 2)
    one = Window.partitionBy("item", "start").orderBy(F.coalesce("count", F.lit(0)), "at")
    rare = stored(
        places.where("need > 1").withColumn("span", span)
        .withColumn("start", F.explode(F.sequence(F.greatest(F.lit(1), F.col("at") - F.col("span") + 1), F.least(F.col("at"), F.col("size") - 1 - F.col("span")))))
        .withColumn("rank", F.row_number().over(one))
        .where("rank <= span - need + 2 AND count IS NOT NULL")
        .select("item", "at", "term_id").distinct(),
        "rarer-places",
    )
    # Long documents are dealt in blocks; words near the end of one are also in the next.
    block = lambda pos: F.floor(pos / BLOCK)
    hits = (
        postings.join(rare.select("term_id").distinct(), "term_id", "left_semi")
        .withColumn("block", F.explode(F.array_distinct(F.array(block(F.col("pos")), block(F.col("pos") + reach)))))
        .repartition("doc_id", "block")
        .join(rare, "term_id")
    )
    order = Window.partitionBy("doc_id", "block", "item").orderBy("pos")
    alone = (F.coalesce(F.lead("pos").over(order) - F.col("pos") > reach, F.lit(True))) & (
        F.coalesce(F.col("pos") - F.lag("pos").over(order) > reach, F.lit(True))
    )
    paired = lambda other: (
        ((other["pos"] - F.col("pos")) * (other["at"] - F.col("at")) > 0)
        & (F.abs(other["at"] - F.col("at")) <= reach)
        & (F.abs(other["pos"] - other["at"] - F.col("pos") + F.col("at")) <= slack)
    )
    around = F.collect_list(F.struct("pos", "at")).over(order.rangeBetween(-reach, reach))
    return (
        hits.withColumn("alone", alone).where("NOT alone")
        .withColumn("around", around).where(F.exists("around", paired))
        .select("doc_id", "item", "pos", "at")
    )


def _altered(
    docs: DataFrame, postings: DataFrame, words: DataFrame, places: DataFrame, known_near: DataFrame, window: int, slack: int
) -> DataFrame:
    """Items quoted in order, but for up to ``slack`` words left out and as many put in: ``doc_id, item``.

    Those in ``known_near`` are left out, as they need no alignment.
    """
    reach = window + slack - 1
    seeds = stored(
        _seeds(postings, places, window, slack).join(known_near, ["doc_id", "item"], "left_anti")
        .withColumn("stretch", F.floor(F.col("pos") / STRETCH)).distinct(),
        "altered-seeds",
    )
    spoken = docs.join(seeds.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", split_words().alias("words"))
    margin = F.array_repeat(F.lit(""), reach)
    stretches = spoken.withColumn("words", F.concat(margin, "words")).select(
        "doc_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size("words") / STRETCH).cast("int")),
                # As text, which takes less than half the space of an array while it is moved.
                lambda k: F.concat_ws(" ", F.slice("words", k * STRETCH + 1, STRETCH + 2 * reach)),
            )
        ).alias("stretch", "said"),
    )
    # Blanks around the item are NULL, which equals no word.
    blank = F.lit(None).cast("string")
    items = stored(
        words.select("item", "need", F.transform(F.concat(margin, "words"), lambda w: F.when(w != "", w).otherwise(blank)).alias("words")),
        "padded-items",
    )
    around = lambda array, at: F.slice(array, (at + 1).cast("int"), 2 * reach + 1)
    return (
        seeds.join(stretches, ["doc_id", "stretch"])
        .select("doc_id", "item", "at", around(F.split("said", " "), F.col("pos") % STRETCH).alias("said"))
        .join(items, "item")
        # Inside the function, both arrays are values that were computed once.
        .where(
            F.exists(
                F.array(F.struct("said", around("words", F.col("at")).alias("item"))),
                lambda both: _aligned(both["said"], both["item"], F.col("need"), slack, reach),
            )
        )
        .select("doc_id", "item")
    )


def _aligned(said: Column, item: Column, need: Column, slack: int, reach: int) -> Column:
    """Whether ``need`` words stand in the same order in ``need + slack`` neighbours of both arrays.

    A number holds one bit for each word of the item.  Those that the longest
    common sequence uses are cleared, by one addition for each document word.
    Where 63 bits are too few, the words may stand in any order.
    """
    span = need + slack
    starts = F.sequence(F.lit(0), F.lit(reach))
    shared = lambda words: F.size(F.filter(words, lambda word: F.array_contains(item, word))) >= need
    if 2 * reach + 1 > 62:
        return F.exists(starts, lambda first: shared(F.slice(said, first + 1, span)))

    def common(masks: Column, full: Column) -> Column:
        def step(free: Column, mask: Column) -> Column:
            used = free.bitwiseAND(mask)
            return (free + used).bitwiseOR(free - used).bitwiseAND(full)

        return F.bit_count(full) - F.bit_count(F.aggregate(masks, full, step))

    def mask(word: Column) -> Column:
        return F.aggregate(F.reverse(item), F.lit(0).cast("long"), lambda bits, w: bits * 2 + F.when(w == word, 1).otherwise(0))

    full = F.call_function("shiftleft", F.lit(1).cast("long"), span) - 1
    close = lambda masks: F.exists(
        starts,
        lambda first: F.exists(
            starts,
            lambda low: common(
                F.transform(F.slice(masks, first + 1, span), lambda m: F.call_function("shiftright", m, low).bitwiseAND(full)), full
            ) >= need,
        ),
    )
    every = F.lit((1 << 2 * reach + 1) - 1).cast("long")
    aligned = F.exists(F.array(F.transform(said, mask)), lambda masks: F.when(common(masks, every) >= need, close(masks)).otherwise(False))
    return F.when(shared(said), aligned).otherwise(False)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 4) -> DataFrame:
    """What of each document occurs in a benchmark; see :func:`find_passages`.

    Returns ``doc_id, n_words, n_hit`` (words inside a phrase), ``item_ids``
    (of the items with phrases, sorted as strings; items without an id are left
    out) and ``n_near_items`` (items with phrases or near matches).
    """
    lengths, phrases, near, items = find_passages(docs, benchmark, window, slack)
    hit = phrases.select("doc_id", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
    listed = phrases.join(items, "item").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    counts = (
        hit.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
        .join(listed, "doc_id")
        .join(near.distinct().groupBy("doc_id").agg(F.count("*").alias("n_near_items")), "doc_id", "full")
        .withColumnRenamed("doc_id", "_id")
    )
    return lengths.join(counts, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )
