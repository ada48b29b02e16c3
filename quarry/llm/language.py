"""Language identification by cross-parsing.

A suffix automaton of sample text per language finds, from any position of a
new text, the longest phrase that the sample contains.  The text is parsed into
such phrases greedily; the language whose sample needs the fewest phrases, each
priced at the logarithm of the sample's length, describes it best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import fold, per_class
from quarry.session import ship_package

PAD, SPACE = 0, 1
FREQUENT, SHARED = 64, 14  # letters with a code of their own; codes that all others share
SEGMENT = 128
BATCH_CHARS = 1 << 20
RESTART = np.int32(1 << 30)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
    return moves


@dataclass
class LanguageModel:
    languages: list[str]
    letter_codes: np.ndarray  # by code point
    moves: np.ndarray  # by state and code; RESTART marks the start of a new phrase
    starts: np.ndarray  # each language's first state
    price: np.ndarray  # of one phrase, in nats


def fit(samples: dict[str, str]) -> LanguageModel:
    """A model of one sample text per language."""
    seen = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    codes = np.full(0x110000, SPACE, np.uint8)
    letters = np.array([p for p in range(0x110000) if chr(p).isalpha()])
    codes[letters] = 2 + FREQUENT + letters % SHARED
    for k, (letter, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:FREQUENT]):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                codes[ord(form)] = 2 + k
    languages, tables, starts, price, total = sorted(samples), [], [], [], 0
    for name in languages:
        text = squeeze(encode(samples[name], codes))
        automaton = suffix_automaton(text.tolist())
        table = np.full((len(automaton), 2 + FREQUENT + SHARED), -1, np.int32)
        for state, moves in enumerate(automaton):
            table[state, list(moves)] = list(moves.values())
        fresh = np.where(table[0] >= 0, table[0], 0)
        table = np.where(table >= 0, table + total, (fresh + total) | RESTART)
        table[:, PAD] = np.arange(len(automaton)) + total
        tables.append(table.astype(np.int32))
        starts.append(total)
        price.append(log(len(text) + 1))
        total += len(automaton)
    moves = np.concatenate(tables) if tables else np.zeros((0, 2 + FREQUENT + SHARED), np.int32)
    return LanguageModel(languages, codes, moves, np.array(starts, np.int32), np.array(price))


def encode(text: str, letter_codes: np.ndarray) -> np.ndarray:
    return letter_codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def squeeze(codes: np.ndarray) -> np.ndarray:
    """Runs of anything but letters become one space."""
    keep = codes != SPACE
    keep[1:] |= codes[:-1] != SPACE
    return codes[keep]


def phrases(model: LanguageModel, segments: np.ndarray) -> np.ndarray:
    """Phrases that each language's sample needs for each row of codes."""
    width = model.moves.shape[1]
    table = model.moves.ravel()
    state = np.repeat(model.starts[:, None], len(segments), 1)
    count = np.zeros(state.shape, np.int32)
    for codes in np.ascontiguousarray(segments.T).astype(np.int32):
        step = table[state * width + codes]
        count += step >> 30
        state = step & (RESTART - 1)
    return count


def _padded(codes: np.ndarray) -> np.ndarray:
    short = -len(codes) % SEGMENT
    return np.concatenate([codes, np.zeros(short, np.uint8)]).reshape(-1, SEGMENT)


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its posterior probability."""
    coded = [squeeze(encode(t or "", model.letter_codes)) for t in texts]
    parts = [_padded(c) for c in coded]
    rows = np.cumsum([0] + [len(p) for p in parts])
    known = np.array([bool(len(c)) and bool((c > SPACE).any()) for c in coded], bool)
    names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
    if known.any() and model.languages:
        count = phrases(model, np.concatenate(parts))
        sums = np.concatenate([np.zeros((len(count), 1), np.int64), np.cumsum(count, 1)], 1)
        cost = (sums[:, rows[1:]] - sums[:, rows[:-1]] + 1) * model.price[:, None]
        best = cost.argmin(0)
        posterior = 1 / np.exp(cost.min(0) - cost).sum(0)
        names[known] = np.array(model.languages, object)[best[known]]
        scores[known] = posterior[known]
    return names.tolist(), scores


def _groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BATCH_CHARS`` characters."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "") + SEGMENT
        if size >= BATCH_CHARS:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def identify_languages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    held_out_fold: int = 2,
    folds: int = 4,
    sample_docs: int = 64,
    sample_chars: int = 16_000,
) -> DataFrame:
    """Predict the language of every whole text.

    The model learns from up to ``sample_docs`` labelled texts per language and
    ``sample_chars`` characters of them, never from rows of the held-out fold.
    Returns ``doc_id, held_out, lang_pred, score`` for every input row; ``score``
    is the posterior of the predicted language.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when no row is labelled.  Ties go to the first language by name.
    Repeated rows are scored alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    held_out = (fold(id_col, folds) == held_out_fold).alias("held_out")
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out).select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.substring(text_col, 1, sample_chars).alias("text")
    )
    samples: dict[str, str] = {}
    for row in per_class(labelled, "lang", "id", sample_docs).orderBy("lang", F.xxhash64("id"), "text").toLocalIterator():
        share = max(sample_chars // 16, 1)
        samples[row.lang] = (samples.get(row.lang, "") + " " + row.text[:share])[:sample_chars]
    model = docs.sparkSession.sparkContext.broadcast(fit(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, end in _groups(texts):
                names, scores = predict(model.value, texts[start:end])
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "held_out", "lang_pred", "score"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
