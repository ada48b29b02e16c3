"""Shards of equal bytes.  All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from quarry.llm.balance import balanced_shards

SCHEMA = "doc_id long, text string, _text string, _row int, rows string, shard string"


def check(rows, docs, shards):
    """Every row comes back once, measured right, with slots from 0 in each shard."""
    assert Counter((r.doc_id, r.text, r._text, r._row, r.rows) for r in rows) == Counter(d[:5] for d in docs)
    slots = defaultdict(list)
    for r in rows:
        data = None if r.text is None else r.text.encode()
        assert r.size == len(data or b"") + 1 and r.text_crc32 == (None if data is None else zlib.crc32(data))
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    return [sizes[k] for k in range(shards)]


def test_equal_texts_stay_together_in_equal_shards(spark):
    rng = random.Random(8)
    texts = ["é" * rng.randint(1, 300) + str(k) for k in range(700)]
    docs = [(k, rng.choice(texts), "kept", k, None, "replaced") for k in range(2000)]
    docs += [(None, None, None, None, "x", None), (5, "", None, None, "y", None), docs[0], docs[0], (3000, "long " * 4000, None, 1, None, None)]
    rows = balanced_shards(spark.createDataFrame(docs, SCHEMA), 8).collect()
    sizes = check(rows, docs, 8)
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 8
    homes = defaultdict(set)
    for r in rows:
        homes[r.text].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_one_text_with_most_rows(spark):
    docs = [(k, None if k % 3 else f"text {k} " * 40, "", k, "", "") for k in range(3000)]
    sizes = check(balanced_shards(spark.createDataFrame(docs, SCHEMA), 4).collect(), docs, 4)
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 4
    assert balanced_shards(spark.createDataFrame([], SCHEMA), 4).isEmpty()
