"""The context-mixing model.  All texts are made up."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from quarry.llm import context_mixing
from quarry.llm.context_mixing import CONTEXTS, SLOTS, Mixer, _like_lengths, count_bits, huffman, learned_odds, read_running, score_texts
from quarry.llm.words import text_slices


def slice_of(texts):
    return next((data, offsets) for _, _, data, offsets in text_slices(pa.array(texts, pa.string())))


def model_of(texts):
    code = huffman(np.bincount(read_running(*slice_of(texts)).letters, minlength=256))
    counts = np.zeros((CONTEXTS, SLOTS * 2), np.float32)
    count_bits(code, counts, pa.array(texts, pa.string()))
    model = Mixer(code)
    model.use(counts)
    return model


def test_running_text_has_single_spaces_and_an_end():
    text = read_running(*slice_of(["  One\t\n two", None, "a ", " "]))
    assert bytes(text.letters) == b"one two \n\na \n\n" and text.cuts.tolist() == [0, 9, 10, 13, 14]


def test_word_order_counts():
    model = model_of(["green apples fall while small rivers run"] * 20)
    seen, mixed = model.read(*slice_of(["green apples fall while small rivers run", "rivers green while apples run small fall"]))
    assert seen > mixed + 5


def test_model_learns_while_it_reads():
    model = model_of(["plain words about rain and wind over the hills"] * 20)
    once, often = model.read(*slice_of(["qzx vkj wpy ", "qzx vkj wpy " * 40]))
    assert often > 40 * once * 0.5


def test_a_text_scores_alike_whatever_stands_beside_it():
    model = model_of(["one text here", "and another there"] * 9)
    texts = ["one text there " * 30, "", "another", "and here " * 9]
    alone = [model.read(*slice_of([t]))[0] for t in texts]
    assert np.allclose(model.read(*slice_of(texts)), alone, rtol=1e-4)


def test_texts_of_like_length_are_read_together(monkeypatch):
    monkeypatch.setattr(context_mixing, "SLICE_BYTES", 50)
    texts = ["a" * (7 * k % 20) for k in range(40)] + [None, "b" * 300]
    batch = pa.RecordBatch.from_arrays([pa.array(range(42)), pa.array(texts)], ["row", "text"])
    slices = [part.to_pydict() for part in _like_lengths(batch, 1)]
    assert sorted(row for part in slices for row in part["row"]) == list(range(42))
    assert all(texts[row] == text for part in slices for row, text in zip(part["row"], part["text"], strict=True))
    sizes = [len(text or "") for part in slices for text in part["text"]]
    assert sizes == sorted(sizes) and all(sum(len(text or "") for text in part["text"]) <= 50 for part in slices[:-1])


def test_texts_beyond_those_read_side_by_side_score_alike(monkeypatch):
    texts = ["one text there " * (k % 5) + "another"[: k % 8] for k in range(30)]
    model = model_of(texts)
    whole = model.read(*slice_of(texts))
    monkeypatch.setattr(context_mixing, "TOGETHER", 4)
    assert np.allclose(model.read(*slice_of(texts)), whole, rtol=1e-6)


def test_each_row_gets_the_score_of_its_own_text(spark):
    texts = ["short", None, "", "a much longer text about rain " * 30, "short", "words of middle length here"]
    rows = [(k // 2 if k % 7 else None, texts[k % 6]) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = lambda text: len((text or "").split()) + 1
    for order in (docs.coalesce(1), docs.repartition(5)):
        found = score_texts(order).toPandas()
        assert sorted(zip(found["doc_id"].fillna(-1), found["n_tokens"], strict=True)) == sorted((-1 if k is None else k, tokens(t)) for k, t in rows)
        # texts of one length in words here are one text, or are both empty
        assert (found.groupby("n_tokens")["score"].agg(np.ptp) < 1e-6).all()


def test_scores_do_not_depend_on_the_dictionary_size(spark, monkeypatch):
    rows = [(k, f"common words and rare{k % 40} ones like odd{k % 25} here") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = score_texts(docs).orderBy("doc_id").toPandas()
    monkeypatch.setattr(context_mixing, "DICTIONARY", 3)
    small = score_texts(docs).orderBy("doc_id").toPandas()
    assert (whole["n_known"] == small["n_known"]).all()
    for name in ("base_score", "score"):
        assert np.allclose(whole[name], small[name])


def test_code_counts_the_bytes_of_every_training_text(spark, monkeypatch):
    rows = [(k, f"Text {k}\t of\n\nits own " + "~^"[k % 2] * k) for k in range(60)] + [(60, None), (61, " "), (62, "long " * 5000)]
    found = []
    monkeypatch.setattr(context_mixing, "huffman", lambda counts: found.append(counts) or huffman(counts))
    score_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    training = [text for k, text in rows if zlib.crc32(str(k).encode()) % 7 != 2]
    assert found[0].tolist() == np.bincount(read_running(*slice_of(training)).letters, minlength=256).tolist()


def test_odds_of_few_counts_come_from_what_followed_them():
    def once_seen(pure, even):
        zero, one = np.repeat([[2, 1, 1], [0, 1, 0]], [pure, even, 1], axis=1).astype(np.float32)
        return learned_odds(zero, one)[-1]

    assert once_seen(1000, 10) < -4  # a zero nearly always followed a zero
    assert abs(once_seen(500, 500)) < 1
