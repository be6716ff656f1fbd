"""Packing against plain concatenation, and whitening against a plain eigendecomposition."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing, whitening

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("size", [1, 7, 2048])
def test_pieces_are_the_cut_up_row_of_all_tokens(documents, tokenizer, size):
    docs = documents.where("doc_id != 1005 OR extra = 1").unionByName(documents.where("doc_id = 1006"))
    if size == 1:
        docs = docs.where("doc_id < 5 OR doc_id BETWEEN 1000 AND 1004")
    plain = Tokenizer.from_str(tokenizer)
    want = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    rows = packing.pack_documents(docs, tokenizer, size).collect()
    filled = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == want[r.doc_id][r.start : r.start + r.length] and len(ids) == r.length > 0
        assert r.doc_tokens == len(want[r.doc_id])
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = sum(len(want[r.doc_id]) for r in docs.select("doc_id").collect())
    assert sum(r.length for r in rows) == total
    assert sorted(filled) == list(range(-(-total // size)))
    for sequence, pieces in filled.items():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] == (size if sequence < total // size else total % size)


def test_whole_sequences_follow_the_pieces(documents, tokenizer):
    docs = documents.where("doc_id != 1005")
    pieces = packing.pack_documents(docs, tokenizer, 64)
    rows = packing.packed_sequences(pieces, 64, pad=9).collect()
    want = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        want.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert {r.sequence_id: r.tokens[: r.n_tokens] for r in rows} == want
    assert all(len(r.tokens) == 64 and set(r.tokens[r.n_tokens :]) <= {9} for r in rows)


def test_nothing_to_pack(no_documents, tokenizer):
    pieces = packing.pack_documents(no_documents, tokenizer)
    assert pieces.count() == 0 and packing.packed_sequences(pieces).count() == 0


def test_long_texts_and_odd_characters_tokenize_as_whole_texts(tokenizer):
    plain, words = Tokenizer.from_str(tokenizer), packing.WordTokens(tokenizer)
    for text in ["It's ΟΔΟΣ İ é ́x y z <|endoftext|> a\x1cb", "wörd don't " * 150_000, "x" * 5000, "Été, é... ß!? ÿ$%&*( don't) a-b Ab|c <b> x_y` ÷ µ ªº E=mc2 K {x} #tag"]:
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_words_are_learned_once_in_any_case(tokenizer):
    plain, words = Tokenizer.from_str(tokenizer), packing.WordTokens(tokenizer)
    for text in ["The the THE, the,", "<|ENDOFTEXT|> The <|endoftext|> THE"]:
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids
        if "|" not in text:
            assert set(words.known) == {b"the", b"the,"}


def test_stems_are_tokenized_once_for_all_their_endings(tokenizer):
    plain, words, learned = Tokenizer.from_str(tokenizer), packing.WordTokens(tokenizer), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            learned.extend(texts[0].split())
            return plain_words.encode_batch_fast(texts, **options)

    plain_words, words.plain = words.plain, Counted()
    for text in ["größer, größer", "größer... größer!? there, there.", "Größer; there? THERE_ été Å"]:
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids
    assert sum(word.endswith("er") for word in learned) == learned.count("there") == 1


def test_capitals_at_the_end_of_words_beside_special_tokens(tokenizer):
    plain, words = Tokenizer.from_str(tokenizer), packing.WordTokens(tokenizer)
    text = "<|endoftext|> fileX PDFs, thE."
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("kind", ["spread", "equal", "pairs", "low rank", "zero", "one"])
def test_components_match_a_plain_eigendecomposition(kind):
    dice = np.random.default_rng(8)
    turn, _ = np.linalg.qr(dice.normal(size=(40, 40)))
    values = {
        "spread": np.geomspace(1e4, 1e-3, 40), "equal": np.full(40, 3.0), "pairs": np.repeat(np.arange(20.0, 0, -1), 2),
        "low rank": np.concatenate([[5.0, 2.0], np.zeros(38)]), "zero": np.zeros(40), "one": np.array([2.0]),
    }[kind]
    turn = turn if len(values) > 1 else np.eye(1)
    a = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.leading_components(a, 6)
    count = min(6, len(values))
    assert np.allclose(found, values[:count], rtol=1e-12, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * max(1, values[0]))


def test_whitening_matches_a_plain_version(spark):
    dice = np.random.default_rng(5)
    x = dice.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + dice.normal(size=6)
    rows = [(k, [float(v) for v in row], 1) for k, row in enumerate(x.astype(np.float32))]
    rows += [(k, rows[7][1], None) for k in range(1000, 1200)]
    odd = [(2000, None, 1), (2001, [], 1), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (2003, [float("nan")] * 6, 1), (2004, [float("inf")] * 6, 1), (2005, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame(rows + odd, VECTORS).repartition(6)
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model).collect()
    cells = {k: np.floor(256 * np.array(row, np.float64)).astype(int) for k, row, _ in rows}
    fit = np.array(sorted({tuple(v.tolist()) for v in cells.values()}))
    assert model.n == len(fit) == 300 and model.sums == fit.sum(0).tolist()
    values, turned = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows) and model.identity_error < 1e-9
    for r in found:
        value, vector = values[-r.component], turned[:, -r.component]
        assert r.deviation == int(((len(fit) * cells[r.vec_id] - fit.sum(0)) ** 2).sum())
        assert abs(r.explained - value / values.sum()) < 1e-12
        assert abs(abs(r.whitened) - abs((cells[r.vec_id] - fit.mean(0)) @ vector / np.sqrt(value))) < 1e-8


def test_whitening_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], VECTORS)
    rows = whitening.whiten(same, whitening.fit_whitening(same)).collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in sorted(rows)] == [
        (v, c, 0, None, None) for v in (1, 2) for c in (1, 2)
    ]
    empty = same.where("vec_id = 9")
    assert whitening.fit_whitening(empty) is None and whitening.whiten(empty, None).count() == 0
    far = spark.createDataFrame([(1, [3e38, 0.0], 1), (2, [0.0, 1.0], 1), (3, [0.5, 1.0], 1)], VECTORS)
    assert all(r.deviation is None for r in whitening.whiten(far, whitening.fit_whitening(far)).collect())
