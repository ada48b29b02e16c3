"""Finding benchmark items in training text with BM25 and block-max WAND.

The items, not the corpus, are indexed.  Every passage of every document is a
query; an item is retrieved when the passage reaches a share of the score that
the item's own text would get.  Rare terms alone bound most items below that
share; the rest, and items that common terms alone can reach, are ranked by WAND
over posting blocks, and retrieved items are checked word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import letters_and_digits, shingle_hashes, text_slices, word_hashes
from quarry.session import ship_package

K1, B = 1.2, 0.75
BLOCK = 64
RUN = 5  # words that must agree in a row
PASSAGE = 128
ITEMS_PER_INDEX = 50_000


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return word_hashes(letters_and_digits(data), np.array([0, len(data)]))[0]


def _numbers(text: str) -> np.ndarray:
    """Which words hold a digit."""
    data = letters_and_digits(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))
    return np.array([any(48 <= byte < 58 for byte in word) for word in data.tobytes().split()], bool)


def _in_runs(text: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Which words of ``text`` lie in runs of ``size`` words (all of a shorter
    text) that ``words`` holds too."""
    size, seen = min(size, len(text)), np.zeros(len(text), bool)
    if 0 < size <= len(words):
        at = np.flatnonzero(np.isin(shingle_hashes(text, size), shingle_hashes(words, size)))
        seen[(at[:, None] + np.arange(size)).ravel()] = True
    return seen


class ItemIndex:
    """An inverted index whose weights add up to 1 for an item's own text."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str]):
        self.ids = ids
        self.texts = [_words(f"{q} {a}") for q, a in zip(questions, answers, strict=True)]
        self.answer_at = [len(_words(q)) for q in questions]
        self.numbers = [_numbers(f"{q} {a}") for q, a in zip(questions, answers, strict=True)]
        count = len(ids)
        sizes = np.array([len(t) for t in self.texts], np.float64)
        self.passage = max([PASSAGE, *(2 * len(t) for t in self.texts)])
        terms = [np.unique(t, return_counts=True) for t in self.texts]
        item = np.repeat(np.arange(count), [len(t) for t, _ in terms])
        term, freq = (np.concatenate([np.zeros(0, kind), *(t[k] for t in terms)]) for k, kind in ((0, np.uint64), (1, np.int64)))
        order = np.lexsort((item, term))
        self.item, term, freq = item[order], term[order], freq[order]
        self.terms, self.start = np.unique(term, return_index=True)
        self.end = np.append(self.start[1:], len(term))
        held = np.repeat(self.end - self.start, self.end - self.start)
        weight = np.log(1 + (count - held + 0.5) / (held + 0.5)) * freq * (K1 + 1)
        weight /= freq + K1 * (1 - B + B * sizes[self.item] / max(sizes.mean() if count else 1, 1))
        self.weight = weight / np.bincount(self.item, weight, count)[self.item]
        # terms of few items score first; what all others can add is known per item
        self.rare = self.end - self.start <= max(count // 50, 1)
        common = ~np.repeat(self.rare, self.end - self.start)
        self.rest = np.bincount(self.item[common], self.weight[common], count)

    def block_max(self, postings: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(postings, np.arange(0, len(postings), BLOCK))

    def search(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Items that these distinct terms score at ``least`` or more (WAND)."""
        lists = []
        for t in terms:
            own = slice(self.start[t], self.end[t])
            lists.append([0, self.item[own], self.weight[own], self.block_max(self.weight[own]), float(self.weight[own].max())])
        found = []
        while lists:
            lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, -1
            for k, x in enumerate(lists):
                bound += x[4]
                if bound >= least:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = int(lists[pivot][1][lists[pivot][0]])
            while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]] == item:
                pivot += 1
            head = lists[: pivot + 1]
            for x in head:
                x[0] += int(np.searchsorted(x[1][x[0] :], item))
            in_blocks = sum(x[3][x[0] // BLOCK] for x in head if x[0] < len(x[1]))
            if in_blocks >= least:
                score = sum(float(x[2][x[0]]) for x in head if x[0] < len(x[1]) and x[1][x[0]] == item)
                if score >= least:
                    found.append((item, score))
            for x in head:
                x[0] += int(x[0] < len(x[1]) and x[1][x[0]] == item)
            lists = [x for x in lists if x[0] < len(x[1])]
        return found

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's words that lie in runs of
        ``RUN`` words found among ``words``.  A shorter question or answer is one
        run.  Items whose numbers stand beside other words there share nothing."""
        text, cut = self.texts[item], self.answer_at[item]
        parts, numbers = (slice(cut), slice(cut, None)), self.numbers[item]
        if numbers.any():
            beside = np.concatenate([_in_runs(text[part], words, 2) for part in parts])
            if not beside[numbers].all():
                return 0.0, 0.0
        seen = _in_runs(text, words, RUN)
        for part in parts:
            if len(text[part]) < RUN:
                seen[part] |= _in_runs(text[part], words, RUN)
        return tuple(float(seen[part].mean()) if len(text[part]) else 1.0 for part in parts)

    def matches(self, data: np.ndarray, offsets: np.ndarray, least: float, share: float) -> list[tuple[int, int, float, float, float]]:
        """(text, item, best score, question share, answer share) of every leak."""
        words, ranges = word_hashes(letters_and_digits(data), offsets)
        if not len(words) or not len(self.terms):
            return []
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        term = np.where(self.terms[term] == words, term, -1)
        stride = self.passage // 2
        first = np.concatenate([[0], np.cumsum(-(-np.diff(ranges) // stride) + 1)])

        def held(wanted: np.ndarray) -> np.ndarray:
            """Distinct (passage, term) of the wanted terms."""
            at = np.flatnonzero((term >= 0) & wanted[term])
            text = np.searchsorted(ranges, at, "right") - 1
            # passages start every half length, so a word lies in two of them
            half = (at - ranges[text]) // stride
            passage = np.concatenate([first[text] + half, first[text] + half + 1])
            return np.unique(np.column_stack([passage, np.tile(term[at], 2)]), axis=0)

        hits = held(self.rare)
        size = (self.end - self.start)[hits[:, 1]]
        places = np.repeat(self.start[hits[:, 1]] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
        keys, inverse = np.unique(np.repeat(hits[:, 0], size) * np.int64(len(self.ids)) + self.item[places], return_inverse=True)
        bound = np.bincount(inverse, self.weight[places], len(keys)) + self.rest[keys % len(self.ids)]
        passages = keys[bound >= least] // len(self.ids)
        plain = self.rest >= least
        if plain.any():
            # common terms alone can reach these items
            most = np.maximum.reduceat(np.where(plain[self.item], self.weight, 0.0), self.start)
            hits = held(most > 0)
            passages = np.append(passages, np.flatnonzero(np.bincount(hits[:, 0], most[hits[:, 1]]) >= least))
        best: dict[tuple[int, int], tuple[int, float, float, float]] = {}
        for p in np.unique(passages):
            row = int(np.searchsorted(first, p, "right")) - 1
            start = int(ranges[row] + (p - first[row] - 1) * stride)
            low, high = max(start, int(ranges[row])), min(start + self.passage, int(ranges[row + 1]))
            terms = np.unique(term[low:high])
            for item, score in self.search(terms[terms >= 0], least):
                question, answer = self.overlap(item, words[low:high])
                if min(question, answer) >= share:
                    best[row, item] = max(best.get((row, item), (0.0, 0.0, 0.0)), (score, question, answer))
        return [(row, item, *values) for (row, item), values in sorted(best.items())]


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most about ``ITEMS_PER_INDEX`` items each.

    Items are ``item_id`` with ``question`` and ``answer``, or ``text``, whose
    last quarter of words then counts as the answer.
    """
    if "question" not in items.columns:
        words = F.split(F.trim("text"), r"\s+")
        cut = F.ceil(F.size(words) * 0.75).cast("int")
        join = lambda part: F.array_join(part, " ")
        items = items.select("item_id", join(F.slice(words, 1, cut)).alias("question"), join(F.slice(words, cut + 1, F.size(words))).alias("answer"))
    items = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    items = items.where("item_id is not null").distinct()
    parts = items.count() // ITEMS_PER_INDEX + 1
    for part in range(parts):
        rows: dict[str, list] = defaultdict(list)
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "question").collect():
            if len(_words(f"{row.question} {row.answer}")):
                for name in items.columns:
                    rows[name].append(row[name])
        yield ItemIndex(rows["item_id"], rows["question"], rows["answer"])


def find_leaks(docs: DataFrame, items: DataFrame, *, least: float = 0.6, share: float = 0.8) -> DataFrame:
    """Benchmark items found in documents, whole texts searched.

    An item is retrieved where a passage reaches ``least`` of its own BM25 score
    and reported if ``share`` of its question's and of its answer's words lie in
    runs of five words that the passage holds too, anywhere in it; a question or
    answer of fewer words must stand there whole.  All its numbers must stand beside
    the same words.  Case and punctuation don't count.  Returns ``doc_id, item_id, score, question_share,
    answer_share``, one row per document row and item.

    Null and blank texts and items match nothing.  Repeated document rows each
    report their items, repeated items count once; items with equal texts are all
    reported.  Large benchmarks are searched in parts of bounded size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows, found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), None
    names = ["doc_id", "item_id", "score", "question_share", "answer_share"]
    for index in _indexes(items):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, _, data, offsets in text_slices(batch.column(1)):
                    hits = shared.value.matches(data, offsets, least, share)
                    frame = pd.DataFrame(hits, columns=names)
                    frame["item_id"] = [shared.value.ids[i] for i in frame["item_id"]]
                    ids = batch.column(0).take(pa.array(frame["doc_id"].to_numpy(np.int64) + start))
                    rest = [pa.array(frame[n].to_numpy(kind)) for n, kind in zip(names[1:], [np.int64, *[np.float64] * 3], strict=True)]
                    yield pa.RecordBatch.from_arrays([ids, *rest], names)

        part = rows.mapInArrow(run, "doc_id long, item_id long, score double, question_share double, answer_share double")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaking(docs: DataFrame, items: DataFrame, *, least: float = 0.6, share: float = 0.8) -> DataFrame:
    """The documents without those that :func:`find_leaks` reports, unchanged
    and in one pass."""
    ship_package(docs.sparkSession)
    text_at = docs.columns.index("text")
    for index in _indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for start, _, data, offsets in text_slices(batch.column(text_at)):
                    keep[[start + hit[0] for hit in shared.value.matches(data, offsets, least, share)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
