"""Phrases of two and three words that occur together more often than their parts
explain, counted exactly with counting quotient filters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.quotient_filter import decode, encode, merge, permute, restore
from quarry.llm.words import lower_ascii, mix, text_slices, word_hashes, word_starts
from quarry.session import materialise, ship_package

#: Most words that every task gets as a dictionary.
MOST_WORDS = 1 << 20
#: Phrases counted in memory before they become a filter, and phrases in a range.
FILTER_PHRASES = 1 << 22
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_BREAK = np.zeros(256, np.int32)
_BREAK[[*b".,;:!?\n\v\f\r"]] = 1
_COUNTS = "lang string, phrase string, f long"


@dataclass
class Dictionary:
    """Words of all languages; a word's number is its place among the sorted hashes."""

    langs: pa.Array
    hashes: np.ndarray
    lang: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Dictionary:
        langs = rows["lang"].combine_chunks().dictionary_encode()
        codes = langs.indices.to_numpy().astype(np.int64)
        words = rows["phrase"].combine_chunks()
        parts = [word_hashes(data, offsets)[0] for _, _, data, offsets in text_slices(words)]
        hashes = _in_language(np.concatenate([np.zeros(0, np.uint64), *parts]), codes)
        order = np.argsort(hashes)
        return cls(langs.dictionary, hashes[order], codes[order], words.take(order))

    @property
    def bits(self) -> int:
        return max(len(self.hashes).bit_length(), 1)


def _in_language(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mix(hashes + codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _numbered_words(batch: pa.RecordBatch, dictionary: Dictionary) -> Iterator[tuple]:
    """For slices of texts: each word's number from 1 (0: not in the dictionary),
    whether the next word follows in the same piece, and what spells the words."""
    codes = pc.fill_null(pc.index_in(batch.column(0), dictionary.langs), -1).to_numpy()
    for first, last, data, offsets in text_slices(batch.column(1)):
        breaks = np.cumsum(_BREAK[data])
        data = np.where(_BREAK[data] > 0, np.uint8(32), lower_ascii(data))
        hashes, ranges = word_hashes(data, offsets)
        rows = np.repeat(np.arange(first, last), np.diff(ranges))
        hashes = _in_language(hashes, codes[rows])
        places = np.minimum(np.searchsorted(dictionary.hashes, hashes), len(dictionary.hashes) - 1)
        numbers = np.where(dictionary.hashes[places] == hashes, places + 1, 0).astype(np.uint64)
        starts, _ = word_starts(data, offsets)
        follows = np.append((rows[1:] == rows[:-1]) & (breaks[starts[1:]] == breaks[starts[:-1]]), False)[: len(rows)]
        yield numbers, follows, rows, data, starts


def _count_phrases(shared, ranges_bits: int):
    """Filters of the phrases whose words are all in the dictionary, by range."""

    def close(parts: list[np.ndarray], bits: int) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        rest = bits - ranges_bits
        cuts = np.searchsorted(keys, np.arange(1, 1 << ranges_bits, dtype=np.uint64) << np.uint64(rest))
        inner = keys & np.uint64((1 << rest) - 1)
        cuts = [0, *cuts.tolist(), len(keys)]
        held = [k for k in range(1 << ranges_bits) if cuts[k] < cuts[k + 1]]
        filters = [encode(inner[cuts[k] : cuts[k + 1]], counts[cuts[k] : cuts[k + 1]], rest) for k in held]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(filters, pa.binary())], ["range", "filter"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = shared.value
        width = np.uint64(dictionary.bits)
        parts, held = [], 0
        for batch in batches:
            for numbers, follows, *_ in _numbered_words(batch, dictionary):
                pairs = follows[:-1] & (numbers[:-1] > 0) & (numbers[1:] > 0)
                packed = (numbers[:-1] << width | numbers[1:]) << width
                triples = pairs[:-1] & pairs[1:]
                keys = np.concatenate([packed[pairs], packed[:-1][triples] | numbers[2:][triples]])
                parts.append(permute(keys, 3 * dictionary.bits))
                held += len(keys)
                if held >= FILTER_PHRASES:
                    yield close(parts, 3 * dictionary.bits)
                    parts, held = [], 0
        if held:
            yield close(parts, 3 * dictionary.bits)

    return run


def _merge_filters(shared, ranges_bits: int, least: int):
    """Phrases that occur ``least`` times, from filters that come range by range."""

    def phrases(part: int, filters: list[tuple[np.ndarray, np.ndarray]], dictionary: Dictionary) -> pa.RecordBatch:
        bits = dictionary.bits
        keys, counts = merge(filters)
        keys, counts = keys[counts >= least], counts[counts >= least]
        keys = restore(keys | np.uint64(part << (3 * bits - ranges_bits)), 3 * bits).astype(np.int64)
        numbers = [(keys >> shift & (1 << bits) - 1) - 1 for shift in (2 * bits, bits, 0)]
        words = [dictionary.words.take(pa.array(n, mask=n < 0)) for n in numbers]
        joined = pc.binary_join_element_wise(*words, " ", null_handling="skip")
        return pa.RecordBatch.from_arrays([dictionary.langs.take(pa.array(dictionary.lang[numbers[0]])), joined, pa.array(counts)], ["lang", "phrase", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = shared.value
        part, filters, held = None, [], 0
        for batch in batches:
            for k, row in enumerate(batch.column(0).to_pylist()):
                if row != part and filters:
                    yield phrases(part, filters, dictionary)
                    filters, held = [], 0
                part = row
                filters.append(decode(batch.column(1)[k].as_buffer(), 3 * dictionary.bits - ranges_bits))
                held += len(filters[-1][0])
                if held > 2 * FILTER_PHRASES and held > 2 * len(filters[0][0]):
                    filters = [merge(filters)]
                    held = len(filters[0][0])
        if filters:
            yield phrases(part, filters, dictionary)

    return run


def _spell_phrases(shared):
    """Counts of the phrases with a word outside the dictionary, spelled out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            langs = batch.column(0).to_pylist()
            for numbers, follows, rows, data, starts in _numbered_words(batch, shared.value):
                raw = data.tobytes()
                other = numbers == 0
                for n in (2, 3):
                    size = max(len(numbers) - n + 1, 0)
                    whole = np.logical_and.reduce([follows[k : k + size] for k in range(n - 1)])
                    unknown = np.logical_or.reduce([other[k : k + size] for k in range(n)])
                    for k in np.flatnonzero(whole & unknown).tolist():
                        end = starts[k + n] if k + n < len(starts) else len(raw)
                        found[langs[rows[k]], b" ".join(raw[starts[k] : end].split(None, n)[:n])] += 1
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                ["lang", "phrase", "f"],
            )

    return run


def count_phrases(texts: DataFrame, least: int, most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """Words, and phrases of two or three words that occur ``least`` times, of rows
    ``(lang, text)``; both as ``lang, phrase, f``.

    A phrase is only as frequent as its rarest word, so only words that occur
    ``least`` times get a number.  Beyond ``most_words`` of them the rarest get none,
    and phrases that hold one of those are counted as text, just as exactly.
    """
    spark = texts.sparkSession
    ship_package(spark)
    spelled = texts.select("lang", F.explode(F.split("text", r"[\x20\x09.,;:!?\x0A-\x0D]+")).alias("phrase")).where("phrase <> ''")
    spelled = spelled.groupBy("lang", "phrase").agg(F.count("*").alias("f"))
    words = spelled.groupBy("lang", F.translate("phrase", UPPER, LOWER).alias("phrase")).agg(F.sum("f").alias("f"))
    words = materialise(words, "word_counts")

    frequent = words.where(F.col("f") >= least)
    # at most 64 rows: how many words have a count of k binary digits
    digits = {r.k: r.n for r in frequent.groupBy(F.length(F.bin("f")).alias("k")).agg(F.count("*").alias("n")).collect()}
    numbered, lowest = 0, least
    for k in sorted(digits, reverse=True):
        numbered += digits[k]
        if numbered > most_words:
            lowest = 1 << k
            break
    total = words.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    dictionary = Dictionary.of(frequent.where(F.col("f") >= lowest).select("lang", "phrase").toArrow())
    if not len(dictionary.hashes):
        counted = spark.createDataFrame([], _COUNTS)
    else:
        shared = spark.sparkContext.broadcast(dictionary)
        ranges_bits = min(max((2 * total // FILTER_PHRASES).bit_length(), 6), 3 * dictionary.bits)
        filters = texts.mapInArrow(_count_phrases(shared, ranges_bits), "range int, filter binary")
        filters = filters.repartition("range").sortWithinPartitions("range")
        counted = filters.mapInArrow(_merge_filters(shared, ranges_bits, least), _COUNTS)
    if lowest > least:
        if not len(dictionary.hashes):
            dictionary = Dictionary(pa.array([], pa.string()), np.zeros(1, np.uint64), np.zeros(1, np.int64), pa.array([""]))
        spelled = texts.mapInArrow(_spell_phrases(spark.sparkContext.broadcast(dictionary)), _COUNTS)
        counted = counted.unionByName(spelled.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    return words, materialise(counted, "phrase_counts")


def find_collocations(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    most_words: int = MOST_WORDS,
) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    Texts are split at punctuation and line ends, A-Z count as a-z.  A phrase of two
    or three words that occurs ``a >= least`` times is cut where its parts, with ``l``
    and ``r`` occurrences, give the lowest ``score = floor(1000000 a a / (l r))``, the
    first cut if equal.  A pair goes if a triple holding it has ``covered_percent`` of
    its occurrences.  Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all
    words of the language; ties go to the more frequent, then to the phrase that
    sorts first by its bytes.

    A null language is ``und``; null and empty texts hold no words.  Repeated rows
    count each time, other columns are ignored, and no rows give no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words, phrases = count_phrases(texts, least, most_words)
    counts = words.where(F.col("f") >= least).unionByName(phrases)

    parts = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)))
    cuts = cuts.select(
        "lang",
        "phrase",
        F.col("f").alias("a"),
        "k",
        F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.size(parts)), " ").alias("tail"),
    )
    scored = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    scored = scored.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    exact = "cast({} as decimal(19, 0))"
    score = F.expr(f"1000000 * ({exact.format('a')} * {exact.format('a')}) div ({exact.format('l')} * {exact.format('r')})")
    lowest = scored.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = cuts.select("lang", F.col("a").alias("longer"), F.explode(F.array("head", "tail")).alias("phrase")).where("phrase like '% %'")
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("f").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
