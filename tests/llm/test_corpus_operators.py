"""Near-duplicates, decontamination, mixing, sharding and page texts against plain versions."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import decontamination, embeddings, html_text, mixing, sharding, simhash
from strata.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups(nodes, links):
    """The smallest node that each node reaches."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(201, 200), (202, 201), (200, 202), (5, 5)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    want = groups({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in want.items() if n != 5}


def plain_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", (text or "").translate(LOWER)) if w]
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(documents, no_documents):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    prints = {r.doc_id: plain_simhash(r.text) for r in documents.collect()}
    assert {k: r.fingerprint % (1 << 64) for k, r in rows.items()} == prints
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {k: r.component_id for k, r in rows.items()} == groups(prints, links)
    assert rows[1006].component_id == rows[1007].component_id == 0
    assert simhash.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("words", [["a", "b", "x" * 1_200_000, "c", "d", "e", "f"], ["y" * 1_200_000] * 3, ["z" * 2_100_000, "q"]])
def test_fingerprints_of_texts_with_very_long_words(words):
    text = " ".join(words)
    assert simhash._simhash(text.encode(), 4) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("chain,block", [(1, 4096), (2, 4096), (1, 3), (2, 2)])
def test_no_near_fingerprint_is_missed(spark, monkeypatch, chain, block):
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", block)
    dice = random.Random(chain)
    prints = [dice.getrandbits(64) for _ in range(30)]
    for _ in range(170):
        prints.append(dice.choice(prints) ^ sum(1 << b for b in dice.sample(range(64), dice.randint(0, 5))))
    monkeypatch.setattr(simhash, "fingerprint", lambda words: lambda text: F.col(text).cast("long"))
    signed = [(k, str(p - (1 << 64) if p >> 63 else p)) for k, p in enumerate(prints)]
    found = simhash.near_duplicates(spark.createDataFrame(signed, "doc_id long, text string"), chain=chain)
    links = [(a, b) for a, b in combinations(range(200), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in found.collect()} == groups(range(200), links)


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    dice = np.random.default_rng(3)
    base = dice.normal(size=(20, 8))
    x = [(base[k % 20] + dice.normal(size=8) * 0.25).tolist() for k in range(160)]
    rows = [(k, v, k % 2) for k, v in enumerate(x)] + [(200 + k, x[0], 0) for k in range(5)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    rows += [(300 + k, v, 0) for k, v in enumerate(odd)] + [(400, x[0], None), (401, x[0][:4], 0), (402, x[0][:4], 0)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cells=5)
    links = []
    for (a, v, p), (b, w, q) in combinations([r for r in rows if not 300 <= r[0] < 400], 2):
        if p is not None and p == q and len(v) == len(w) and np.dot(v, w) >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w):
            links.append((a, b))
    want = groups([r[0] for r in rows], links)
    got = {r.vec_id: r for r in found.collect()}
    assert {k: r.component_id for k, r in got.items()} == want and len(links) > 200
    assert all(r.n_links == sum(k in link for link in links) and r.kept == (want[k] == k) for k, r in got.items())
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


@pytest.mark.parametrize("nearest,least_found", [(None, 1.0), (4, 0.9)])
def test_links_found_among_many_cells(spark, nearest, least_found):
    dice = np.random.default_rng(11)
    base = dice.normal(size=(1500, 32))
    x = np.concatenate([base, base + dice.normal(size=base.shape) * 0.3])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(x)]
    found = embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cells=40, nearest_cells=nearest
    ).collect()
    links = (x @ x.T >= 0.93).sum(1) - 1
    got = np.array([r.n_links for r in sorted(found, key=lambda r: r.vec_id)])
    assert links.sum() > 1000 and (got <= links).all() and got.sum() >= least_found * links.sum()


def test_benchmark_passages(spark, documents, no_documents):
    text = {r.doc_id: r.text for r in documents.collect()}
    items = [
        (1, " ".join(text[4].split()[3:15]) + " tail words here"), (2, "12, 345"), (3, None), (4, " ... "),
        (5, text[7].upper()), (6, "never seen anywhere at all in these made up texts of ours"), (None, text[9]), (5, "word"),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    got = {r.doc_id: r for r in decontamination.contamination(documents, benchmark).collect()}
    assert got.keys() == text.keys()
    for doc_id, t in text.items():
        words, hit, found = split(t), set(), set()
        for item, passage in items:
            passage = split(passage)
            size = min(10, len(passage))
            windows = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)} if size else set()
            places = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit |= {k + j for k in places for j in range(size)}
            found |= {str(item)} if places and item is not None else set()
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(found)), doc_id
    assert decontamination.contamination(no_documents, benchmark).count() == 0
    assert decontamination.contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def common_length(one, two):
    """The length of the longest common subsequence."""
    row = [0] * (len(two) + 1)
    for a in one:
        last, row = row, [0]
        for k, b in enumerate(two):
            row.append(last[k] + 1 if a == b else max(last[k + 1], row[k]))
    return row[-1]


def test_altered_quotes(spark):
    dice = random.Random(6)
    made_up = lambda n, kinds: [f"w{dice.randrange(kinds)}" for _ in range(n)]
    items = [made_up(size, 400) for size in (3, 6, 9, 10, 10, 12, 16, 16, 30, 50)]
    docs = [made_up(300, 30), items[6][:7] + ["unheard"] + items[6][8:], items[3][:5] + ["more"] + items[3][5:]]
    items[6][7] = "only-here"
    for _ in range(150):
        quote = list(dice.choice(items))
        for _ in range(dice.randrange(7)):
            at = dice.randrange(len(quote))
            quote[at : at + dice.randrange(2)] = made_up(dice.randrange(2), 400)
            quote = quote or ["none"]
        docs.append(made_up(dice.randrange(260), 400) + quote + made_up(dice.randrange(20), 400))

    def near(words, item):
        need = min(10, len(item))
        parts = lambda all_words: [all_words[k : k + need + 4] for k in range(max(1, len(all_words) - need - 3))]
        likely = [part for part in parts(words) if sum(word in item for word in part) >= need]
        return any(common_length(part, other) >= need for part in likely for other in parts(item))

    want = {k: sum(near(words, item) for item in items) for k, words in enumerate(docs)}
    texts = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(docs)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    got = {r.doc_id: r.n_near_items for r in decontamination.contamination(texts, benchmark).collect()}
    assert want[1] and want[2] and got == want


def test_source_targets_share_what_others_cannot_take(spark, no_documents):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 70, None: 0, "e": 400}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
    names = sorted(filter(None, sizes)) + [None]
    weights = dict(zip(names, (5, 2, 1) * 2))
    want, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while True:
        level = left / sum(weights[n] for n in free)
        over = {n for n in free if level * weights[n] > 2 * sizes[n]}
        if not over:
            break
        want |= {n: 2 * sizes[n] for n in over}
        left, free = left - sum(2 * sizes[n] for n in over), free - over
    want |= {n: level * weights[n] for n in free}
    assert {r.source: r.target for r in found.collect()} == pytest.approx(want)
    assert mixing.mix_report(no_documents).count() == 0


def test_mix_meets_targets_and_repeats_itself(documents):
    rows = mixing.mix_report(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == documents.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    assert sorted(mixing.mix_report(documents.repartition(3)).collect()) == sorted(r[:5] for r in rows)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.agg(F.sum(mixing.word_count())).first()[0] == sum(r.taken for r in rows)


def test_shards_hold_every_document_once(documents, no_documents):
    found = sharding.shard_documents(documents.withColumn("slot", F.lit("old")), shards=7, bucket_bytes=5000)
    rows = found.collect()
    assert found.columns == [*documents.columns, "shard", "slot"]
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents.collect())
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    again = sharding.shard_documents(documents.repartition(3), shards=7, bucket_bytes=5000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}
    assert sharding.shard_documents(no_documents).count() == 0


#: A made-up page with everything around its text that should go.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for everyone.</div>
<div id="content"><h2>A  title</h2><p>First &lt;part&gt;<br>of the text, with <a href="x>y">a link</a>.<p>Second &amp; last.
<script>var t = "</p>";</script><form><p>Your name</form></div><div class="comments"><article class="comment">Great text, thanks!</article></div>
<aside>Related texts that are quite long and full of words.</aside><footer>&copy; Nobody</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>Cut off in the mid"), (5, "<")], "page_id int, html string")
    found = {r.page_id: r.text for r in pages.select("page_id", html_text.extract_text().alias("text")).collect()}
    assert found[1] == "A title\n\nFirst <part> of the text, with a link.\n\nSecond & last."
    assert found[2] == found[3] == ""


def test_cut_is_the_cheapest():
    dice = random.Random(2)
    for _ in range(60):
        n = dice.randint(1, 7)
        odds = [dice.uniform(-3, 3) for _ in range(n)]
        tied = [(a, b, dice.uniform(0, 2)) for a, b in combinations(range(n), 2) if dice.random() < 0.5]

        def cost(side):
            parted = sum(c for a, b, c in tied if side[a] != side[b])
            return parted + sum(abs(v) for v, s in zip(odds, side) if s != (v > 0))

        best = min(cost([mask >> k & 1 for k in range(n)]) for mask in range(1 << n))
        assert cost(html_text.source_side(odds, tied)) == pytest.approx(best)
