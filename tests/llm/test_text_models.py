"""The numpy cores of the text operators, without Spark.  All texts are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from quarry.llm.balance import difference
from quarry.llm.benchmark_leaks import ItemIndex
from quarry.llm.fm_index import FmIndex
from quarry.llm.language import fit, predict
from quarry.llm.passages import repeated_windows, stretches
from quarry.llm.set_join import PointTree, group_keys
from quarry.llm.toxicity import Network, read_words, train
from quarry.llm.words import lower_ascii, text_slices, word_hashes


def slice_of(texts):
    return next((data, offsets) for _, _, data, offsets in text_slices(pa.array(texts, pa.string())))


def test_equal_words_hash_alike_wherever_they_stand():
    data, offsets = slice_of(["One two\x0bone", None, "", " two ", "é x one"])
    hashes, ranges = word_hashes(lower_ascii(data), offsets)
    assert np.diff(ranges).tolist() == [3, 0, 0, 1, 2]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3


def test_sets_that_differ_little_share_a_group():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 10, 57, 400, 3000):
        whole = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        # the most changes that keep 90 percent of the union
        less = whole[rng.permutation(size)[: -(-size * 9 // 10)]]
        assert set(group_keys(whole, 90).tolist()) & set(group_keys(np.sort(less), 90).tolist())


def test_tree_keeps_every_pair_within_the_bound():
    rng = np.random.default_rng(2)
    points = rng.poisson(3, (150, 16)).astype(np.int32)
    points[75:] = np.maximum(points[:75] + rng.integers(-1, 2, (75, 16)) * (rng.random((75, 16)) < 0.1), 0)
    sizes = points.sum(1)
    found = {tuple(sorted(p)) for i, j in PointTree(points, sizes).join(90) for p in zip(i.tolist(), j.tolist(), strict=True)}
    shared = np.minimum(points[:, None], points[None]).sum(2)
    fits = 190 * shared >= 90 * (sizes[:, None] + sizes[None])
    assert found == {(i, j) for i in range(150) for j in range(i + 1, 150) if fits[i, j]} and found


def test_differencing_balances_and_places_everything():
    weights = np.random.default_rng(3).integers(1, 10_000, 500)
    parts = np.zeros((500, 8), np.int64)
    parts[:, 0] = weights
    sums = np.bincount(difference(parts)[:, 0], weights, 8)
    assert sums.sum() == weights.sum() and np.ptp(sums) <= 100
    assert difference(np.zeros((0, 8), np.int64)).shape == (0, 8)


def test_backward_search_finds_all_places():
    rng = np.random.default_rng(4)
    body = rng.integers(1, 5, 300)
    text = np.append(body, 0)
    index = FmIndex(text, 301)
    runs = np.stack([body[k : k + 4] for k in range(296)])
    for run, low, high in zip(runs, *index.search(runs), strict=True):
        places = sorted(index.places[low:high].tolist())
        assert places == [k for k in range(297) if (body[k : k + 4] == run).all()]


def test_repeated_windows_match_a_plain_scan():
    rng = np.random.default_rng(5)
    texts = [rng.integers(1, 1 << 63, 120, dtype=np.uint64) for _ in range(4)]
    texts[2][30:70] = texts[0][10:50]
    texts[3][:100] = np.tile(texts[3][:10], 10)
    rows = []
    for doc, words in enumerate(texts):
        for anchor, first, last in zip(*stretches(words, 20), strict=True):
            rows.append((int(anchor.view(np.int64)), doc, int(first), words[first : last + 20].astype(np.uint32).tobytes()))
    found = repeated_windows(pd.DataFrame(rows, columns=["anchor", "doc", "start", "words"]), 20)
    found = {(d, k) for d, a, b in found.itertuples(index=False) for k in range(int(a), int(b) + 1)}
    seen, expected = set(), set()
    for doc, words in enumerate(texts):
        for k in range(101):
            run = tuple(words[k : k + 20].tolist())
            expected |= {(doc, k)} if run in seen else set()
            seen.add(run)
    assert found == expected and expected


def test_leaks_need_question_and_answer():
    question, answer = "which of the nine rivers runs north past the old mill at dawn", "the grey river near tarn does so"
    index = ItemIndex([7, 8], [question, "an unrelated item about tides and moons in winter months"], [answer, "nobody knows why it is"])
    filler = "plain words of no interest here " * 60
    texts = [filler + question.upper() + "? " + answer + filler, filler + question, None, filler]
    hits = index.matches(*slice_of(texts), 0.6, 0.8)
    assert [(row, index.ids[item]) for row, item, *_ in hits] == [(0, 7)]


def test_leaks_of_items_without_a_rare_word():
    equal = "which of the nine rivers runs north past the old mill"
    sums = [f"if a farmer has {k} apples and sells {k // 2} of them then how many are left" for k in range(60)]
    filler = "plain words of no interest here " * 60
    texts = [filler + equal + " the grey one near tarn does so " + filler, sums[7] + " the answer is surely 4", None, filler]
    index = ItemIndex([1, 2], [equal] * 2, ["the grey one near tarn does so"] * 2)
    assert [(row, index.ids[item]) for row, item, *_ in index.matches(*slice_of(texts), 0.6, 0.8)] == [(0, 1), (0, 2)]
    # the sums share all words but their numbers, and only one of them stands there
    index = ItemIndex(list(range(60)), sums, ["the answer is surely"] * 60)
    assert [(row, item) for row, item, *_ in index.matches(*slice_of(texts), 0.6, 0.8)] == [(1, 7)]


def test_leaks_of_items_with_short_answers():
    questions = ["What is the capital of the country France?", "What is the capital of the country Chad?", "How many legs do seven spiders have in all?"]
    index = ItemIndex([1, 2, 3], questions, ["Paris", "N'Djamena", "56"])
    filler = "plain words of no interest here " * 60
    texts = [
        filler + "what is the capital of the country France? Answer: Paris." + filler,
        filler + "what is the capital of the country France? Nobody knows." + filler,
        filler + "How many legs do seven spiders have in all? (a) 56. " + filler,
        filler + "How many legs do seven spiders have in all? (a) 48. " + filler,
    ]
    assert [(row, index.ids[item]) for row, item, *_ in index.matches(*slice_of(texts), 0.6, 0.8)] == [(0, 1), (2, 3)]


def test_languages():
    model = fit({"en": "the cat sat on the mat and the dog ran to the house " * 20, "de": "der hund und die katze sind nicht in dem haus " * 20})
    names, scores = predict(model, ["the dog and the cat", "DIE KATZE und der Hund", None, "", "123 !?", "x" * 5000])
    assert names[:5] == ["en", "de", "und", "und", "und"] and names[5] in ("en", "de")
    assert ((scores >= 0) & (scores <= 1)).all()
    assert predict(fit({}), ["some text"])[0] == ["und"]


def test_network_gradients_match_differences():
    net = Network(1)
    words = read_words(*slice_of(["some words in a short text", "other words"]))
    ids = np.array([np.append(words.ids[:6], [len(words.cuts)] * 26), np.append(words.ids[6:], [len(words.cuts)] * 30)])
    target, weight = np.array([1.0, 0.0]), np.ones(2)
    grads = net.gradients(words, ids, target, weight)

    def loss():
        p = 1 / (1 + np.exp(-net.logits(net.inputs(words), ids).astype(float)))
        return -np.log(np.where(target == 1, p, 1 - p)).mean()

    for name in ("uf", "wb", "af", "ob", "cf"):
        at = (0,) * net.p[name].ndim
        value, step = net.p[name][at], 1e-2
        net.p[name][at] = value + step
        high = loss()
        net.p[name][at] = value - step
        low = loss()
        net.p[name][at] = value
        assert abs((high - low) / (2 * step) - grads[name][at]) < 2e-3


def test_network_learns_marked_words():
    rng = np.random.default_rng(6)
    plain = ["tree", "river", "stone", "cloud", "bread", "light", "paper", "chair"]
    labels = (np.arange(160) % 4 == 0).astype(int)
    texts = [" ".join([*rng.choice(plain, 40), *(["zzgrumble"] * y), *rng.choice(plain, 40)]) for y in labels]
    net = train(texts, labels, 0.25)
    scores = net.scores(read_words(*slice_of([*texts[:40], "", "river zzgrumbled stone"])))
    assert scores[:40][labels[:40] == 1].min() > scores[:40][labels[:40] == 0].max() and scores[40] == 0
