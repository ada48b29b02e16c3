"""Near-equal lines.  All lines are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm.fuzzy_lines import _may_link, _signatures, dedupe_lines


def test_lines_without_blanks_that_differ_at_the_start(spark):
    rng = random.Random(1)
    letters = [chr(0x4E00 + k) for k in range(2000)] + ["\U0001f600"]
    rows = []
    for k in range(40):
        line = "".join(rng.choices(letters, k=120))
        rows += [(2 * k, line), (2 * k + 1, "".join(rng.choices(letters, k=3)) + line[3:])]
    rows += [(100, "abc\nabd\n\nabc"), (101, None)]
    found = {r.doc_id: r for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].n_removed for k in range(80)] == [0, 1] * 40
    assert found[100].text == "abc\nabd\n" and found[101].text is None


def expected_texts(rows, percent=80):
    """Every pair of lines compared, and the first line of each component kept."""
    placed = [((k, t), n, line.strip(" ")) for k, t in rows for n, line in enumerate(t.split("\n"))]
    lines = sorted({line for *_, line in placed if line})
    sets = {line: {line[i : i + 5] for i in range(max(len(line) - 4, 1))} for line in lines}
    parent = {line: line for line in lines}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(lines):
        for b in lines[:i]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    seen, kept = set(), {}
    for (k, t), n, line in sorted(placed, key=lambda p: (p[0][0], p[1])):
        if not line or root(line) not in seen:
            kept.setdefault(k, []).append(t.split("\n")[n])
        seen.add(root(line) if line else None)
    return {k: "\n".join(kept.get(k, [])) for k, _ in rows}


def test_equal_to_comparing_all_lines(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(60)]
    rows = []
    for k in range(80):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = rng.choice(base).split(" ")
            if rng.random() < 0.5:
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(rng.choice(["", " "]) + " ".join(line))
        rows.append((k, "\n".join([*lines, *[""] * rng.randint(0, 1)])))
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, doc int, gone int")
    found = dedupe_lines(docs)
    assert found.columns == ["doc_id", "text", "doc", "gone", "n_lines", "n_removed"]
    expected = expected_texts(rows)
    kept = [(line, k) for k, text in expected.items() for line in text.split("\n")]
    extra = sum(len(r.text.split("\n")) for r in found.collect()) - len(kept)
    assert 0 <= extra <= 0.01 * sum(t.count("\n") + 1 for _, t in rows)


def test_rows_that_share_an_id_but_not_a_text(spark):
    rows = [(1, "the same first line here"), (2, "the same first line here\nanother one below"), (2, "a line of its own\nmore of its own"), (None, "no id")]
    found = {r.text for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {"the same first line here", "another one below", "a line of its own\nmore of its own", "no id"}


def test_sketches_rule_out_unlike_lines_only(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    rows = []
    for k in range(100):
        line = text(200)
        rows += [(4 * k, line), (4 * k + 1, text(10) + line[10:]), (4 * k + 2, line[:110] + text(90)), (4 * k + 3, text(9))]
    signed = _signatures(spark.createDataFrame(rows, "id long, line string"))
    x, y = signed.select("id", F.col("sketch").alias("x")), signed.select((F.col("id") - F.col("id") % 4).alias("id"), F.col("sketch").alias("y"), (F.col("id") % 4).alias("kind"))
    kept = {r.kind: r.n for r in x.join(y, "id").where(_may_link("x", "y", 80)).groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kept[0] == kept[1] == kept[3] == 100  # equal, nine tenths alike, too short to tell
    assert kept.get(2, 0) <= 10  # a third alike
