"""Periodic runs against a search of all periods.  All texts are made up."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np

from quarry.llm.periodic_runs import find_runs, run_report, runs_of_words


def plain_runs(words, copies=4, least=6):
    """Every maximal stretch by trying all periods, the smallest of each stretch."""
    found = {}
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, copies * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def some_texts(rng, number):
    for _ in range(number):
        words = []
        while len(words) < rng.randint(0, 90):
            part = rng.choices("abcd", k=rng.randint(1, 7))
            words += part * rng.randint(1, 7) + part[: rng.randint(0, len(part))]
        yield words


def test_runs_of_many_texts_at_once():
    rng = random.Random(3)
    texts = [*some_texts(rng, 1500), [], ["a"] * 6, ["a"] * 5, ["b"], list("abab" * 30), ["a"] * 6]
    letters = np.array([ord(w) for words in texts for w in words], np.uint64)
    ranges = np.cumsum([0, *map(len, texts)])
    for copies, least in [(4, 6), (2, 2), (3, 10)]:
        found = runs_of_words(letters, ranges, copies, least)
        expected = [(start + int(at), length, period) for at, words in zip(ranges, texts) for start, length, period in plain_runs(words, copies, least)]
        assert [tuple(map(int, run)) for run in found] == expected


def test_report(spark):
    rng = random.Random(4)
    texts = [" \t".join(words) + rng.choice(["", "\n"]) for words in some_texts(rng, 60)]
    texts += [None, "", " \n", "é \U0001f600 " * 9, "all different words here", "ha " * 40000, "ha " * 7, "ha " * 7]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {row.doc_id: row for row in run_report(docs).collect()}
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        row = rows[k]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (best[0] is not None and 1000 * best[1] // best[2] or None)
        assert row.runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(kept.encode()).hexdigest()
    assert find_runs(docs.limit(0)).collect() == []
    assert find_runs(docs).columns == ["doc_id", "text", "runs", "collapsed_text"]
