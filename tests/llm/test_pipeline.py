"""The stages from documents to shards.  All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"word{k}" for k in range(4000)]


def documents(spark, texts, sources="a"):
    return spark.createDataFrame([(k, t, "en", sources[n % len(sources)], len(t or "")) for n, (k, t) in enumerate(texts)], COLUMNS)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    plain = [(k, " ".join(rng.choices(WORDS, k=60))) for k in range(20)]
    near = plain[3][1].split()
    near[30] = "changed"
    odd = [(30, " ".join(near)), (31, plain[4][1]), (5, plain[5][1]), (None, "no id"), (32, None), (33, ""), (34, None)]
    kept = corpus_pipeline.remove_near_duplicates(spark, documents(spark, plain + odd), "")
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, [*range(20), None, 32, 33, 34]))


def test_mix_takes_all_kinds_of_rows(spark):
    rng = random.Random(2)
    texts = [(k, " ".join(rng.choices(WORDS, k=rng.randint(5, 40)))) for k in range(400)] + [(None, "a b c"), (None, "d e f g"), (401, None), (402, "")]
    docs = documents(spark, texts, ["a", "a", "b", "c"])
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("doc_id is null").count() >= 1
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert abs(words / sum(len((t or "").split()) for _, t in texts) - 1.5) < 0.1
    assert mixed.subtract(docs).isEmpty()


def test_shards_hold_every_row_once(spark):
    texts = [(k % 50, "x " * (k % 97)) for k in range(300)] + [(None, None)]
    docs = documents(spark, texts)
    shards = corpus_pipeline.shard(spark, docs, "").collect()
    assert len(shards) == 301 and {r.shard for r in shards} == set(range(8))
    sizes = [sum(len((r.text or "").encode()) + 1 for r in shards if r.shard == k) for k in range(8)]
    assert max(sizes) - min(sizes) < 400
    for k in range(8):
        assert sorted(r.slot for r in shards if r.shard == k) == list(range(sum(r.shard == k for r in shards)))


def test_stages_in_a_chain(spark, small_dir):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "benchmark_leaks", "mix", "shard"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.select("doc_id").subtract(docs.select("doc_id")).isEmpty() and result.count() > docs.count() / 2
