"""Piece encoding, whitening and the conversation tree on small inputs made up for the tests."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from herbarium.llm import conversation_tries, piece_encoding
from herbarium.llm.conversation_tries import DoubleArray, prefix_tree, turn_sequences
from herbarium.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces
from herbarium.llm.whitening import fit_whitening, quantized, usable_vector, whiten


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_librarys(model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        encoder = PieceEncoder(file.read())
    rng = random.Random(3)
    parts = ["a", "in", " ", "  ", "▁", "the", "é", "日", "𝔘", "\n", "\t", "==", "-", "0", "\x00", "er", "}", "//", "é"]
    parts += rng.sample(list(encoder.pieces.values()), 300)
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert encoder.encode(text) == library.encode(text), repr(text)


def test_a_word_is_encoded_once_whatever_surrounds_it(model):
    with open(model, "rb") as file:
        encoder = PieceEncoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    text = "an orchid, (an orchid) orchid. ### orchid!"
    assert encoder.encode(text) == library.encode(text)
    assert [word for word in encoder.known_words if "orchid" in word] == ["▁orchid"]
    assert encoder.encode("orchid日본Ж.-x²") == library.encode("orchid日본Ж.-x²")


def test_word_memory_keeps_words_in_use(model, monkeypatch):
    monkeypatch.setattr(piece_encoding, "MEMORY", 3)
    with open(model, "rb") as file:
        encoder = PieceEncoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    text = "one two three one four five six one two one"
    assert encoder.encode(text) == library.encode(text)
    assert len(encoder.known_words) <= 3 and len(encoder.known_words.older) <= 3


def test_missing_and_empty_id_lists_decode_to_empty_texts(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = library.encode("two words")
    frame = spark.createDataFrame([(1, None), (2, ids), (3, []), (4, None), (5, ids[:1])], "row int, ids array<int>").coalesce(1)
    decoded = {row.row: row.text for row in decode_pieces(frame, model).collect()}
    assert decoded == {1: "", 2: "two words", 3: "", 4: "", 5: library.decode(ids[:1])}


def test_rows_are_encoded_a_few_at_a_time(spark, model):
    batch = pa.record_batch({"row": range(2 * piece_encoding.ROWS + 1)})
    parts = list(piece_encoding._small(iter([batch, batch.slice(0, 0)])))
    assert [part.num_rows for part in parts] == [piece_encoding.ROWS, piece_encoding.ROWS, 1]
    frame = spark.range(2 * piece_encoding.ROWS + 1).select("id", F.concat(F.lit("row "), "id").alias("text")).coalesce(1)
    decoded = decode_pieces(encode_pieces(frame, model), model, text="decoded").collect()
    assert [(row.id, row.decoded) for row in decoded] == [(k, f"row {k}") for k in range(frame.count())]


def test_encoded_rows_decode_again(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [None, "", " ", "One  two\n", "one", "one", "x" * 200000, "a b " * 50000, " " * 3000]
    frame = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], "row int, text string, _text string, _ids int")
    encoded = encode_pieces(frame, model)
    assert encoded.columns == ["row", "text", "_text", "_ids", "ids"]
    for row in encoded.collect():
        assert row.ids == library.encode(row.text or "") and (row["_text"], row["_ids"]) == ("own", 7)
    for row in decode_pieces(encoded, model, text="decoded").collect():
        assert row.decoded == (texts[row.row] or "")
    assert encode_pieces(frame.limit(0), model).count() == 0


def whitened(frame, components=16):
    fitted = fit_whitening(frame, "x", components)
    rows = whiten(frame, fitted, "x").orderBy("id").collect()
    return fitted, np.array([r.whitened for r in rows])


@pytest.mark.parametrize("size", [3, 40])
def test_whitening_equals_a_dense_eigensolver(spark, size):
    rng = np.random.default_rng(size)
    x = (rng.standard_normal((300, size)) * np.linspace(40, 9, size)).astype(int) + 1000000
    x = np.vstack([x, np.repeat(x[:1], 200, axis=0)])  # one vector many times
    frame = spark.createDataFrame([(i, v.tolist(), "own") for i, v in enumerate(x)], "id int, x array<long>, _vector string")
    fitted, white = whitened(frame, 5)
    distinct = np.unique(x, axis=0)
    assert fitted.n == len(distinct) and fitted.sums == distinct.sum(axis=0).tolist()
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert np.allclose(fitted.eigenvalues, values, rtol=1e-10)
    assert np.isclose(fitted.variance, np.trace(np.cov(distinct.T, bias=True)))
    expected = (x - distinct.mean(axis=0)) @ vectors / np.sqrt(values)
    assert np.allclose(white, expected * np.sign((white * expected).sum(axis=0)), atol=1e-7)
    assert fitted.identity_error < 1e-9


def test_whitening_of_flat_single_and_missing_vectors(spark):
    schema = "id int, x array<long>"
    flat = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], schema)
    fitted, white = whitened(flat)
    assert len(fitted.eigenvalues) == 1 and white.shape == (9, 1)  # the others have no variance
    single = fit_whitening(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema), "x")
    assert single.n == 1 and len(single.eigenvalues) == 0
    assert fit_whitening(flat.limit(0), "x") is None


def test_unusable_vectors_and_quantizing(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [])]
    frame = spark.createDataFrame(rows, "id int, v array<float>").where(usable_vector(F.col("v")))
    assert [tuple(r) for r in frame.select("id", quantized(F.col("v"), 64, 100)).collect()] == [(1, [132, 99])]


def brute_force_tree(rows):
    """Every beginning of every conversation, by plain loops."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    children = defaultdict(list)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        own = (len(members[start]) - 1) * len(start[-1][1].split()) if start else 0
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        saved[start] = own + sum(saved[c] for c in children[start])
    ends = {s: ",".join(str(c) for c in m if len(whole[c]) == len(s)) for s, m in members.items()}
    return {
        (m[0], len(s), members[s[:-1]][0] if s else None, len(m), len(children[s]), leaves[s], saved[s], hashlib.sha256(ends[s].encode()).hexdigest())
        for s, m in members.items()
    }


@pytest.mark.parametrize("shard_size", [1, 4, 5000])
def test_conversation_tree_equals_brute_force(spark, shard_size, monkeypatch):
    monkeypatch.setattr(conversation_tries, "ID_RANGE", 10)
    rng = random.Random(8)
    # Made-up chat turns: a few texts, so that beginnings are shared and a third of all conversations are equal.
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, rng.choice(["user", None]), rng.choice(["hello there", "hello", "", None])))
    rows += [(1000 + k, t, "user", f"very common {t}") for k in range(60) for t in range(3)]
    rows += [(7, None, "user", "no number"), (7, None, "assistant", "no number"), (7, 0, "b", "tie"), (7, 0, "a", "tie"), (7, 0, "a", "tie")]
    rows += [(None, 0, "user", "nobody's"), (2000, 5, "user", "long " * 30000)] + [(2001, t, "user", "again") for t in range(700)]
    frame = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, ids string")
    found = prefix_tree(turn_sequences(frame), shard_size).collect()
    expected = brute_force_tree(rows)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_tree_without_turns_or_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, ids array<binary>, words array<long>")
    assert prefix_tree(empty).count() == 0
    bare = spark.createDataFrame([(4, [], []), (9, [], [])], empty.schema)
    row = prefix_tree(bare).collect()
    assert [tuple(r)[:-1] for r in row] == [(4, 0, None, 2, 0, 1, 0)]
    assert row[0].ends_sha256 == hashlib.sha256(b"4,9").hexdigest()


def test_double_array_keeps_children_apart():
    rng = np.random.default_rng(0)
    trie, nodes = DoubleArray(2), [0, 1]
    kept = {}
    for node in nodes:  # grows while children are added
        turns = np.unique(rng.integers(0, 50, rng.integers(1, 6)))
        for turn, place in zip(turns, trie.add_children(node, turns)):
            kept[node, turn] = place
        if len(nodes) < 400:
            nodes += trie.step(np.full(len(turns), node), turns).tolist()
    assert len(set(kept.values())) == len(kept)
    for (node, turn), place in kept.items():
        assert trie.step(np.array([node]), np.array([turn]))[0] == place
