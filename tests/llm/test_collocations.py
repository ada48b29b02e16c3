"""Phrase counts and scores against plain counting.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.collocations import find_collocations
from quarry.llm.quotient_filter import decode, encode, merge, permute, restore


@pytest.mark.parametrize("bits", [3, 21, 40, 63])
def test_filters_give_back_what_they_hold(bits):
    rng = np.random.default_rng(bits)
    whole = Counter()
    parts = []
    for n in (0, 1, 5, 3000):
        keys = np.unique(rng.integers(0, 1 << bits, n, dtype=np.uint64))
        counts = rng.integers(1, 600, len(keys))
        assert (restore(permute(keys, bits), bits) == keys).all()
        parts.append(decode(encode(keys, counts, bits), bits))
        assert (parts[-1][0] == keys).all() and (parts[-1][1] == counts).all()
        whole.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    keys, counts = merge(parts)
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == whole and (np.diff(keys.astype(object)) > 0).all()


def plain_collocations(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, counts in f.items():
        ranked = []
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 2 * b >= a for q, b in frequent.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most_words", [1 << 20, 8, 0])
def test_equal_to_plain_counting(spark, most_words):
    rng = random.Random(9)
    words = ["the", "The", "of", "new", "york", "city", "été", "\U0001f600", "ÉTÉ", "a", "b", "c", *[f"w{k}" for k in range(40)]]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ; "]
    rows = []
    for k in range(120):
        text = "".join(w + rng.choice(gaps) for w in rng.choices(words, [200 // (i + 3) for i in range(len(words))], k=rng.randint(0, 120)))
        rows.append((rng.choice(["en", "fr", None, "und"]), text))
    rows += [("en", None), ("en", ""), ("de", "only once"), ("fr", "new york city " * 30), ("fr", "new york city " * 30)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, rank int")
    found = find_collocations(docs, top=50, most_words=most_words).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 10, 50)


def test_no_rows_and_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert find_collocations(docs).collect() == []
    assert find_collocations(docs.limit(0)).collect() == []
