"""Secrets in texts, found through a trigram index, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bitmap import mark_likely, unused_name
from quarry.llm.trigrams import evaluate, trigram_query, trigrams_of

#: Texts whose postings are intersected together.
BLOCK_TEXTS = 4096

SPANS = "array<struct<start:int,rule:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----"),
)


def _find(text: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule's matches, from the lengths of matches and of what lies
    between them."""
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )

    def add(found: Column, step: Column) -> Column:
        start = found["at"] + step["gap"]
        end = start + F.coalesce(step["match"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(step["value"] >= rule.least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda end: end["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def _suspects(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Hashes of the texts that hold the trigrams some rule demands.

    The inverted index holds the trigrams that the rules ask for, each with the
    texts that have it, in blocks of about ``BLOCK_TEXTS`` texts.  So no list
    grows with the corpus, and each block answers all queries by itself.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    asked = F.array(*[F.lit(t) for t in sorted(set().union(*map(trigrams_of, queries)))])
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(asked, lambda trigram: F.contains(text, trigram)))[0]
    blocks = texts.count() // BLOCK_TEXTS + 1
    postings = (
        texts.select(F.xxhash64("text").alias("id"), F.explode(held).alias("trigram"))
        .withColumn("block", F.pmod("id", F.lit(blocks)))
        .repartition("block")
        .groupBy("block", "trigram")
        .agg(F.collect_set("id").alias("ids"))
    )
    lists = postings.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("lists"))

    def look_up(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("lists", F.lit(trigram)), F.array().cast("array<long>"))

    hits = [evaluate(query, look_up, F.array_intersect, F.array_union) for query in queries]
    return lists.select(F.explode(F.array_distinct(F.concat(*hits))).alias("id"))


def find_secrets(docs: DataFrame, *, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``, the spans ``(kind, start, end)`` of all secrets in each text.

    Positions count characters from 0, ``end`` is excluded.  Each rule finds its
    matches from left to right without overlaps, then drops those with too short
    a value; spans of different rules may overlap.  Spans are sorted by start, then
    by the order of the rules.  Texts that lack the trigrams a rule demands are
    not searched for it; rules that demand none search every text.

    Null and empty texts have no secrets.  Every row is kept as it is, repeated
    rows and ids included; a column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    indexed = [rule for rule in rules if trigram_query(rule.pattern) is not None]
    text = F.coalesce(F.col(text_col), F.lit(""))
    suspect = unused_name(docs, "suspect")
    if indexed:
        marked = mark_likely(docs, F.xxhash64(text), _suspects(docs.select(text.alias("text")), indexed), suspect)
    else:
        marked = docs.withColumn(suspect, F.lit(False))

    found = []
    for number, rule in enumerate(rules):
        spans = _find(text, number, rule)
        found.append(F.when(F.col(suspect), spans).otherwise(F.array().cast(SPANS)) if rule in indexed else spans)
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return marked.withColumn("secrets", spans.cast("array<struct<kind:string,start:int,end:int>>")).drop(suspect)


def secret_report(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the numbers of assigned passwords, access keys and hex
    strings, a digest of their spans, and the spans of all rules as one string."""
    base = ("assign", "access", "hex")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return find_secrets(docs).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written(of(*base)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
