"""Language, quality and probability of texts, measured on rows the models have not seen."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import attention, language_id, lm_scoring, quality, token_counts

#: A vocabulary of single bytes and a few longer pieces, made up for the tests.
PIECES = {bytes([b]): b for b in range(256)} | {p: 256 + k for k, p in enumerate([b"th", b"the", b" t", b" the", b"er", b"en"])}


def test_language_of_unseen_texts(documents):
    seen = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    model = language_id.train_language_model(documents.where(seen))
    found = documents.where(~seen & F.col("lang").isNotNull()).select(
        "lang", "text", language_id.identify_language(model).alias("found")
    ).collect()
    prose = [row for row in found if row.text and len(row.text) > 40]
    assert len(prose) > 30 and all(row.lang == row.found.lang and 0 < row.found.score <= 1 for row in prose)


def test_texts_without_letters_have_no_language(documents, no_documents):
    model = language_id.train_language_model(documents)
    odd = documents.where("doc_id IN (1000, 1001, 1002, 1003)").select(language_id.identify_language(model).alias("found"))
    assert {(row.found.lang, row.found.score) for row in odd.collect()} == {("und", 0.0)}
    assert language_id.train_language_model(no_documents) is None


def test_long_profiles_do_not_depend_on_pieces(monkeypatch):
    text = pa.array(["Some words, again and again. " * 40, None, "x"])
    whole = language_id.profiles(text)
    monkeypatch.setattr(language_id, "PIECE_BYTES", 100)
    assert np.allclose(language_id.profiles(text), whole)


def _brute_force_odds(evidence, agree):
    """Log odds of each line by summing over all labellings."""
    good, bad = np.zeros(len(evidence)), np.zeros(len(evidence))
    for mask in range(1 << len(evidence)):
        labels = [mask >> k & 1 for k in range(len(evidence))]
        weight = math.exp(sum(e for e, y in zip(evidence, labels) if y) + sum(agree if a == b else -agree for a, b in zip(labels, labels[1:])))
        for k, y in enumerate(labels):
            (good if y else bad)[k] += weight
    return np.log(good / bad)


def test_line_chain_matches_all_labellings():
    evidence, ends = np.array([0.3, -1.2, 2.0, 0.1, -0.4, 0.9]), np.array([3, 4, 6])
    onward, back = quality.chain_odds(evidence, ends, 0.7)
    want = np.concatenate([_brute_force_odds(part, 0.7) for part in np.split(evidence, ends[:-1])])
    assert np.allclose(onward + back - evidence, want)


def test_quality_of_unseen_texts(spark, documents):
    # Junk made up for the test: every word of half the texts gets a mark behind it.
    junk = documents.where("doc_id < 240").withColumn(
        "text", F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", " ", "*** ")).otherwise(F.col("text"))
    )
    labels = junk.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.train_quality_model(junk, labels.where("doc_id % 5 != 0"))
    scored = junk.where("doc_id % 5 = 0").select("doc_id", quality.quality_score(model).alias("score")).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 1) for row in scored)
    odd = documents.where("doc_id >= 1000").select(quality.quality_score(model).alias("score")).collect()
    assert len(odd) == 8 and all(0 <= row.score <= 1 for row in odd)


def test_attention_gradient_matches_differences():
    dice = np.random.default_rng(0)
    pieces = dice.integers(0, 40, 400)
    model = attention.train_attention(pieces, np.array([0]), np.array([400]), 40, steps=3)
    model = model._replace(**{n: getattr(model, n).astype(np.float64) for n in model._fields[:-1]})
    seen = dice.integers(0, 40, (3, attention.WINDOW))
    before = np.arange(attention.WINDOW) < np.array([[4], [0], [0]])
    right = dice.integers(0, 40, (3, attention.SCORED))
    inside = np.ones_like(right, bool)

    def loss(m):
        _, hidden = attention._attend(m, seen, before)
        active, y = np.maximum(hidden[inside], 0), right[inside]
        total = attention._chosen(active @ m.classes + m.class_bias, m.class_of[y])
        for k, piece in enumerate(y):
            members = np.flatnonzero(m.class_of == m.class_of[piece])
            logits = active[k : k + 1] @ m.piece[members].T + m.piece_bias[members]
            total[k] += attention._chosen(logits, np.searchsorted(members, [piece]))[0]
        return -total.mean()

    slopes = attention._slopes(model, seen, before, right, inside)
    for name, slope in zip(model._fields, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        up, down = getattr(model, name).copy(), getattr(model, name).copy()
        up[at] += 1e-5
        down[at] -= 1e-5
        assert (loss(model._replace(**{name: up})) - loss(model._replace(**{name: down}))) / 2e-5 == pytest.approx(slope[at], rel=1e-3), name


def test_every_place_is_scored_once():
    lengths = np.array([1, 16, 17, 40])
    starts = np.cumsum(lengths) - lengths
    first, owner = attention.windows(starts, lengths)
    scored = [f + k for f, o in zip(first, owner) for k in range(attention.WINDOW - attention.SCORED, attention.WINDOW) if f + k < starts[o] + lengths[o]]
    assert sorted(scored) == list(range(lengths.sum()))


def test_text_probabilities(documents, no_documents):
    vocabulary = tiktoken.Encoding("test", pat_str=lm_scoring.PATTERN, mergeable_ranks=PIECES, special_tokens={})
    seen = documents.where("doc_id % 7 != 2")
    counts = lm_scoring.count_words(seen)
    model = lm_scoring.train_language_model(seen.where("doc_id < 1000"), vocabulary)
    tokens = {r.doc_id: (r.text or "").encode().lower().split() + [0] for r in documents.collect()}
    known = Counter(t for k, words in tokens.items() if k % 7 != 2 for t in words)
    total = sum(known.values())
    assert (counts.tokens, counts.distinct) == (total, len(known))
    rows = lm_scoring.score_texts(documents, counts, model).collect()
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(known[w] > 0 for w in words))
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
    assert len(rows) == documents.count()
    assert lm_scoring.train_language_model(no_documents, vocabulary) is None
    assert lm_scoring.score_texts(no_documents, lm_scoring.count_words(no_documents), None).count() == 0


def test_every_training_text_shapes_the_scores(spark, documents):
    vocabulary = tiktoken.Encoding("test", pat_str=lm_scoring.PATTERN, mergeable_ranks=PIECES, special_tokens={})
    sample = documents.where("doc_id < 200")
    model = lm_scoring.train_language_model(sample, vocabulary)
    texts = spark.createDataFrame([(1, "The zebra of the zebra"), (2, ""), (3, "there that")], "doc_id long, text string")
    more = documents.where("doc_id < 240").select("doc_id", "text").unionAll(texts.where("doc_id = 1"))

    def scores(seen):
        counts = lm_scoring.count_words(seen)
        found = {r.doc_id: r.score for r in lm_scoring.score_texts(texts, counts, model).collect()}
        known = {bytes(r.word): r["count"] for r in counts.words.collect()}
        for doc_id, text in texts.collect():
            words, want = text.lower().encode().split(), 0.0
            speller = lm_scoring.Speller(vocabulary, model.numbers, {})
            pieces = speller.spell(speller.look_up(words))
            spelled = attention.next_log_probs(model.weights, pieces, np.array([0]), np.array([len(pieces)]))[1:] / math.log(10)
            for word in [*words, None]:
                size = len(speller.spell(speller.look_up([word]))) - 2 if word else 1
                share = ((known.get(word, 0) if word else counts.texts) + 1) / (counts.tokens + counts.distinct + 1)
                want += math.log10(0.8 * 10 ** float(spelled[:size].sum()) + 0.2 * share)
                spelled = spelled[size:]
            assert found[doc_id] == pytest.approx(want, rel=1e-4)
        return found

    before, after = scores(documents.where("doc_id < 240")), scores(more)
    assert after[1] > before[1] and all(after[k] != before[k] for k in (1, 2, 3))


def test_every_training_text_shapes_the_model(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "LEAST_WINDOWS", 1, raising=False)
    vocabulary = tiktoken.Encoding("test", pat_str=lm_scoring.PATTERN, mergeable_ranks=PIECES, special_tokens={})
    texts = spark.range(0, 9000, 1, 3).select(F.col("id").alias("doc_id"), F.concat(F.lit("then there are "), F.col("id")).alias("text"))
    before = lm_scoring.train_language_model(texts, vocabulary).weights
    again = lm_scoring.train_language_model(texts, vocabulary).weights
    assert all(np.array_equal(a, b) for a, b in zip(before, again))
    for changed in (1, 8000):
        text = F.when(F.col("doc_id") == changed, "other then the").otherwise(F.col("text"))
        after = lm_scoring.train_language_model(texts.withColumn("text", text), vocabulary).weights
        assert not np.array_equal(after.piece, before.piece)


def test_training_counts_all_pieces(documents):
    vocabulary = tiktoken.Encoding("test", pat_str=lm_scoring.PATTERN, mergeable_ranks=PIECES, special_tokens={})
    few = documents.where("doc_id < 60 OR doc_id BETWEEN 1000 AND 1004")
    numbers = lm_scoring.common_pieces(lm_scoring.count_words(few).words, vocabulary)
    speller, pieces, pairs = lm_scoring.Speller(vocabulary, numbers, {}), Counter(), Counter()
    for row in few.collect():
        words = (row.text or "").encode().lower().split()
        pieces.update(p for word in words for p in vocabulary.encode_ordinary(" " + word.decode()))
        spelled = speller.spell(speller.look_up(words)).tolist()
        pairs.update(zip(spelled, spelled[1:]))
    assert list(numbers) == sorted(pieces, key=lambda p: (-pieces[p], p))
    size = 257 + lm_scoring.COMMON_PIECES
    found = lm_scoring.count_pairs(lm_scoring.spell_texts(few, vocabulary, numbers, 9), size).reshape(size, size)
    # Texts of one task lie end to end, so the end of one is followed by the start of the next.
    found[0, 0] = pairs[0, 0]
    assert {(int(a), int(b)): int(found[a, b]) for a, b in np.argwhere(found)} == pairs


def test_words_cut_together_keep_their_pieces():
    vocabulary = tiktoken.Encoding("test", pat_str=lm_scoring.PATTERN, mergeable_ranks=PIECES, special_tokens={})
    words = ["then", "x\u00a0", "\u00a0then", "it's", "12the", "\u2003", "||", "the"]
    for some in (words, ["then", "it's", "'s", "12the", "||"]):
        speller = lm_scoring.Speller(vocabulary, {}, {})
        numbers = speller.look_up([word.encode() for word in some])
        for word, number in zip(some, numbers):
            assert bytes(speller.spell(np.array([number]))[1:-1].astype(np.uint8) - 1).decode() == " " + word


def test_token_counts_match_all_splits(documents):
    scores = {piece: -math.log(rank + 2) for piece, rank in PIECES.items()}

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            found.append(max((found[k][0] + scores[word[k:end]], found[k][1] + 1) for k in range(end) if word[k:end] in scores))
        return found[-1][1]

    dice = random.Random(1)
    words = {bytes(dice.choice(b" thern\xc3\xa9") for _ in range(dice.randint(1, 9))) for _ in range(400)}
    assert dict(token_counts.UnigramCounter(scores).count(words)) == {word: best(word) for word in words}
    rows = documents.select("text", token_counts.token_count(scores).alias("n")).collect()
    assert all(row.n == sum(map(best, token_counts.WORD.findall((row.text or "").encode()))) for row in rows if len(row.text or "") < 1e5)
