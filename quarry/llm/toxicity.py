"""Toxicity scores from a small recurrent network written in numpy.

Words enter as the sum of trained vectors for the word itself and for its
character trigrams.  Two gated recurrent passes, one from each end, read windows
of ``WINDOW`` words; attention pools them to one logit.  Windows overlap and
cover the whole text, and the worst one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import fold, per_class
from quarry.llm.words import SLICE_BYTES, letters_only, mix, text_slices, word_hashes, word_starts
from quarry.session import ship_package

WINDOW, STRIDE = 32, 24
WORD_ROWS, GRAM_ROWS = 1 << 14, 1 << 14
INPUT, HIDDEN = 12, 12


@dataclass
class Words:
    """Distinct words with their input rows, and all texts as lists of them."""

    ids: np.ndarray  # one per word of the texts
    ranges: np.ndarray  # each text's range in ids
    rows: np.ndarray  # rows of the input table, word by word
    cuts: np.ndarray  # where each distinct word's rows start


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = letters_only(data)
    starts, ranges = word_starts(data, offsets)
    parts, row = [np.zeros(0, np.uint64)], 0
    while row < len(offsets) - 1:  # hashing takes much memory for each byte
        end = max(int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1, row + 1)
        parts.append(word_hashes(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])[0])
        row = end
    hashes = np.concatenate(parts)
    known, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
    if not len(known):
        return Words(ids, ranges, np.zeros(0, np.int64), np.zeros(0, np.int64))
    ends = np.append(data, np.uint8(32)) == 32
    ends[offsets[1:]] = True
    ends = np.flatnonzero(ends)
    start = starts[first]
    size = ends[np.searchsorted(ends, start, "right")] - start
    # each word as <word>, so that its n trigrams tell its ends apart
    cuts = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
    place = np.arange(int((size + 1).sum())) - np.repeat(cuts, size + 1)
    at, size = np.repeat(start, size + 1), np.repeat(size, size + 1)
    grams = np.zeros(len(at), np.uint64)
    for k in place, place + 1, place + 2:
        letter = np.where((k > 0) & (k <= size), data[np.clip(at + k - 1, 0, len(data) - 1)], 1)
        grams = grams << np.uint64(8) | letter.astype(np.uint64)
    rows = (mix(grams) % np.uint64(GRAM_ROWS)).astype(np.int64) + WORD_ROWS
    rows[cuts] = (known % np.uint64(WORD_ROWS)).astype(np.int64)
    return Words(ids, ranges, rows, cuts)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window (-1: none), and each text's first window."""
    size = np.diff(words.ranges)
    count = np.maximum(-(-(size - WINDOW) // STRIDE), 0) + 1
    first = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(size)), count)
    start = (np.arange(first[-1]) - first[text]) * STRIDE
    start = np.maximum(np.minimum(start, size[text] - WINDOW), 0)  # the last one ends with the text
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < size[text][:, None], place + words.ranges[text][:, None], -1), first[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Embedding bag, two gated recurrent passes and attention pooling."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.p = {"table": draw(WORD_ROWS + GRAM_ROWS, INPUT, scale=0.1), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {
                f"w{side}": draw(INPUT, 3 * HIDDEN, scale=INPUT**-0.5),
                f"c{side}": np.zeros(3 * HIDDEN, np.float32),
                f"u{side}": draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
                f"a{side}": draw(HIDDEN, scale=0.3),
                f"o{side}": draw(HIDDEN, scale=0.3),
            }
        self.slope, self.shift = 1.0, 0.0

    def inputs(self, words: Words) -> np.ndarray:
        """One vector per distinct word, and a last one of zeros for padding."""
        if not len(words.cuts):
            return np.zeros((1, INPUT), np.float32)
        sums = np.add.reduceat(self.p["table"][words.rows], words.cuts, axis=0)
        return np.concatenate([sums, np.zeros((1, INPUT), np.float32)])

    def _pass(self, side: str, inputs: np.ndarray, ids: np.ndarray, keep: list | None) -> tuple[np.ndarray, np.ndarray]:
        """Attention and output terms of one direction, by step and window."""
        p, h2 = self.p, 2 * HIDDEN
        ready = inputs @ p[f"w{side}"] + p[f"c{side}"]
        both = np.stack([p[f"a{side}"], p[f"o{side}"]], 1)
        state = np.zeros((len(ids), HIDDEN), np.float32)
        terms = np.empty((WINDOW, len(ids), 2), np.float32)
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            x, u = ready[ids[:, t]], state @ p[f"u{side}"]
            gates = 1 / (1 + np.exp(-(x[:, :h2] + u[:, :h2])))
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, h2:] + reset * u[:, h2:])
            if keep is not None:
                keep.append((t, state, reset, update, new, u[:, h2:]))
            state = new + update * (state - new)
            terms[t] = state @ both
        return terms[..., 0], terms[..., 1]

    def logits(self, inputs: np.ndarray, ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per window of distinct-word ids; padding is the last id."""
        attention, output = 0, 0
        for side in "fb":
            steps = None if keep is None else keep.setdefault(side, [])
            a, o = self._pass(side, inputs, ids, steps)
            attention, output = attention + a, output + o
        attention = np.where(ids.T == len(inputs) - 1, -1e9, attention)
        weight = np.exp(attention - attention.max(0))
        weight /= weight.sum(0)
        if keep is not None:
            keep |= {"weight": weight, "output": output}
        return (weight * output).sum(0) + self.p["bias"][0]

    def gradients(self, words: Words, ids: np.ndarray, target: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted cross entropy over a batch of windows."""
        keep: dict = {}
        inputs = self.inputs(words)
        logits = self.logits(inputs, ids, keep)
        error = ((_sigmoid(logits) - target) * importance / importance.sum()).astype(np.float32)
        weight, output = keep["weight"], keep["output"]
        d_out = weight * error
        d_att = d_out * (output - (weight * output).sum(0))
        g = {"bias": np.array([error.sum()])}
        d_inputs = np.zeros_like(inputs)
        for side in "fb":
            u, a, o = self.p[f"u{side}"], self.p[f"a{side}"], self.p[f"o{side}"]
            g |= {f"{k}{side}": np.zeros_like(self.p[f"{k}{side}"]) for k in "ucao"}
            d_ready = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
            d_state = np.zeros((len(ids), HIDDEN), np.float32)
            for t, before, reset, update, new, gated in reversed(keep[side]):
                state = new + update * (before - new)
                g[f"a{side}"] += d_att[t] @ state
                g[f"o{side}"] += d_out[t] @ state
                d_state = d_state + d_att[t][:, None] * a + d_out[t][:, None] * o
                d_new = d_state * (1 - update) * (1 - new * new)
                d_update = d_state * (before - new) * update * (1 - update)
                d_reset = d_new * gated * reset * (1 - reset)
                d_u = np.concatenate([d_reset, d_update, d_new * reset], 1)
                np.add.at(d_ready, ids[:, t], np.concatenate([d_reset, d_update, d_new], 1))
                g[f"u{side}"] += before.T @ d_u
                d_state = d_state * update + d_u @ u.T
            g[f"w{side}"] = inputs.T @ d_ready
            g[f"c{side}"] = d_ready.sum(0)
            d_inputs += d_ready @ self.p[f"w{side}"].T
        g["table"] = np.zeros_like(self.p["table"])
        size = np.diff(np.append(words.cuts, len(words.rows)))
        np.add.at(g["table"], words.rows, np.repeat(d_inputs[:-1], size, axis=0))
        return g

    def worst(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's highest window logit, and all windows with their logits."""
        places, first = windows(words)
        ids = np.append(words.ids, len(words.cuts))[places]
        logits = self.logits(self.inputs(words), ids)
        return np.maximum.reduceat(logits, first), ids, logits

    def scores(self, words: Words) -> np.ndarray:
        """Calibrated probabilities; a text without words scores 0."""
        worst, _, _ = self.worst(words)
        return np.where(np.diff(words.ranges) > 0, _sigmoid(self.slope * worst + self.shift), 0.0)


def _batch(words: Words, ids: np.ndarray) -> tuple[Words, np.ndarray]:
    """Windows with only the distinct words that they use."""
    used, inverse = np.unique(ids, return_inverse=True)
    real = used[used < len(words.cuts)]
    ends = np.append(words.cuts[1:], len(words.rows))
    size = ends[real] - words.cuts[real]
    cuts = np.concatenate([[0], np.cumsum(size)])[:-1]
    rows = words.rows[np.repeat(words.cuts[real] - cuts, size) + np.arange(int(size.sum()))]
    return Words(real, words.ranges, rows, cuts), inverse.reshape(ids.shape)


def _evidence(words: Words, labels: np.ndarray) -> np.ndarray:
    """Log odds of each distinct word from the texts that use its input rows."""
    size = np.diff(np.append(words.cuts, len(words.rows)))
    toxic, clean = np.zeros(WORD_ROWS + GRAM_ROWS), np.zeros(WORD_ROWS + GRAM_ROWS)
    for first in range(0, len(labels), 100):  # rows take much memory for each word
        ranges = words.ranges[first : first + 101]
        text = np.repeat(np.arange(first, first + len(ranges) - 1), np.diff(ranges))
        pairs = np.unique(text * np.int64(len(words.cuts)) + words.ids[ranges[0] : ranges[-1]])
        text, word = pairs // len(words.cuts), pairs % len(words.cuts)
        offsets = np.repeat(words.cuts[word] - np.concatenate([[0], np.cumsum(size[word])])[:-1], size[word])
        seen = np.unique(np.repeat(text, size[word]) * np.int64(WORD_ROWS + GRAM_ROWS) + words.rows[offsets + np.arange(int(size[word].sum()))])
        text, row = seen // (WORD_ROWS + GRAM_ROWS), seen % (WORD_ROWS + GRAM_ROWS)
        toxic += np.bincount(row, labels[text], WORD_ROWS + GRAM_ROWS)
        clean += np.bincount(row, 1 - labels[text], WORD_ROWS + GRAM_ROWS)
    odds = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    return np.maximum.reduceat(odds[words.rows], words.cuts)


def train(texts: list[str], labels: np.ndarray, toxic_share: float, *, rounds: int = 4, epochs: int = 5, seed: int = 7) -> Network:
    """Fit a network on labelled texts.

    Labels belong to whole texts, so each round trains on the most suspicious
    window of every text, found by word statistics first and by the network
    later, and on random windows of clean texts.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float64)
    if len(labels) == 0 or labels.min() == labels.max():
        net.slope, net.shift = 0.0, -20.0 if not labels.sum() else 20.0
        return net
    column = pa.array(texts, pa.large_string())
    data = np.frombuffer(column.buffers()[2], np.uint8)
    words = read_words(data, np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1])
    places, first = windows(words)
    ids = np.append(words.ids, len(words.cuts))[places]
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(ids))))
    suspicion = np.append(_evidence(words, labels), -99.0)[ids].max(1)
    kept_back = np.arange(len(texts)) % 5 == 4  # to calibrate the scores on
    if len(set(labels[kept_back])) < 2 or len(set(labels[~kept_back])) < 2:
        kept_back[:] = False
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-suspicion, text))
        worst = order[np.searchsorted(text[order], np.arange(len(texts)))]
        extra = rng.choice(np.flatnonzero((labels[text] == 0) & ~kept_back[text]), len(texts))
        chosen = np.concatenate([worst[~kept_back], extra])
        target = labels[text[chosen]]
        importance = np.where(target == 1, (1 - target).sum() / max(target.sum(), 1) / 2, 1.0)
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(chosen)), max(len(chosen) // 192, 1)):
                part, own = _batch(words, ids[chosen[batch]])
                step += 1
                for k, g in net.gradients(part, own, target[batch], importance[batch]).items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    net.p[k] -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        inputs = net.inputs(words)
        suspicion = np.concatenate([net.logits(inputs, part) for part in np.array_split(ids, len(ids) // 8192 + 1)])
    worst = np.maximum.reduceat(suspicion, first)
    share = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    fair = kept_back if kept_back.any() else ~kept_back
    net.slope, net.shift = _calibrate(worst[fair], labels[fair], share[fair])
    return net


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a lightly damped logistic fit, by Newton steps."""
    design = np.column_stack([x, np.ones(len(x))])
    beta, damp = np.array([0.5, 0.0]), np.diag([1.0, 0.01])
    for _ in range(30):
        p = _sigmoid(design @ beta)
        slope = design.T @ (weight * (y - p)) - damp @ (beta - [0.5, 0.0])
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + damp
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(beta[0], 0.05)), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, held_out_fold: int = 2, folds: int = 4, sample_docs: int = 1500, sample_chars: int = 20_000) -> Network:
    """Train on up to ``sample_docs`` labelled texts of each class that are no
    longer than ``sample_chars``, none of them from the held-out fold."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(fold("doc_id", folds) != held_out_fold)
    rates = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = docs.where(F.length("text").between(1, sample_chars)).select("doc_id", "text")
    chosen = per_class(known, "toxic", "doc_id", 2 * sample_docs)
    sample = per_class(texts.join(F.broadcast(chosen), "doc_id"), "toxic", "doc_id", sample_docs).toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(), rates.get(1, 0) / max(sum(rates.values()), 1))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, held_out_fold: int = 2, folds: int = 4, threshold: float = 0.3) -> DataFrame:
    """Score every whole text for toxicity.

    ``labels`` (``doc_id``, ``toxic``) marks some documents 0 or 1; see
    :func:`fit_toxicity` for what is learned from them.  Returns ``doc_id,
    held_out, score, predicted`` for every input row.

    Null texts and texts without words score 0.  Without labels of both classes
    every text with words gets the one known class (0 if none).  Repeated rows
    are scored alike; null labels and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, held_out_fold=held_out_fold, folds=folds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(2)):
                scores = model.value.scores(read_words(data, offsets))
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(scores.astype(np.float64)), pa.array((scores >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    held_out = F.coalesce(fold("doc_id", folds) == held_out_fold, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, unchanged and in one pass."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(text_at)):
                keep = model.value.scores(read_words(data, offsets)) < threshold
                yield batch.slice(start, end - start).filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
