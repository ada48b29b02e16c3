"""Scoring text with a context-mixing language model.

Texts are coded byte by byte with a Huffman code.  Each code bit is predicted
from hashed contexts of the running text: the last bytes, the word so far, and
that word with the one before it.  One more guess is the byte that followed the
same bytes earlier in the text.  The log odds are added with weights that a gate
selects, and a last table refines the sum.  Code and contexts are counted over all
training texts; weights and table start alike and learn while each text is read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.slices import cuts
from quarry.llm.sampling import fold
from quarry.llm.words import SLICE_BYTES, lower_ascii, mix, powers_to, text_slices, word_hashes
from quarry.session import materialise, ship_package

BACK = (1, 2, 3, 5)  # bytes that a context reaches back
CONTEXTS, SLOT_BITS, PART_BITS = len(BACK) + 2, 21, 16
SLOTS = 1 << SLOT_BITS
GATES, STEPS = 16, 49
BLOCK = 32  # bytes of each text between two updates
TOGETHER = 256  # texts read side by side
START, RATE = 0.25, 0.08  # weight of every guess at a text's start, and how fast it learns
ODDS = 16  # steps of the log odds in a table
SMALL = 12  # counts below this are read as what followed them in all texts
PART = 1 << 18  # bytes of text whose contexts are hashed at once
DICTIONARY = 1 << 20
WORDS_PER_TASK = 20_000_000
END = 10
END_HASH = np.int64(-1)
NO_GUESS = 256


@dataclass
class Code:
    """A Huffman code: how each byte's bits are read from the root of its tree.

    The bits of many bytes are handled step by step: first the first bit of each.
    """

    length: np.ndarray  # code length of each byte
    bits: np.ndarray  # (step, byte)
    places: np.ndarray  # (step, byte): what tells a tree node's slot from others of its context
    common: np.ndarray  # (byte, guess): steps that two codes share, -1 without a guess

    def longest_first(self, letters: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """An order of the bytes in which those with a bit at some step are the first
        ones, and how many these are at each step."""
        length = self.length[letters]
        having = len(letters) - np.cumsum(np.bincount(length))[:-1]
        return np.argsort(-length, kind="stable"), having.tolist()


def each_bit(values: np.ndarray, having: list[int]) -> np.ndarray:
    """What is known of each byte, the longest codes first, repeated for its bits."""
    return np.concatenate([values[..., :n] for n in having], -1)


def huffman(counts: np.ndarray) -> Code:
    """The code of bytes that occur so often."""
    heap = [(int(c) + 1, k, k) for k, c in enumerate(counts)]
    heapq.heapify(heap)
    children = {}
    for node in range(256, 511):
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        children[node] = a[2], b[2]
        heapq.heappush(heap, (a[0] + b[0], node, node))
    # four levels of the tree lie within 16 slots, which are fetched together
    paths, stack = {}, [(510, [], 0, 1)]
    while stack:
        node, path, base, near = stack.pop()
        if node < 256:
            paths[node] = path
            continue
        if near > 15:
            base, near = int(mix(np.array([node], np.uint64))[0]) % SLOTS & ~15, 1
        stack += [(child, [*path, (base | near, bit)], base, 2 * near + bit) for bit, child in enumerate(children[node])]
    length = np.array([len(paths[k]) for k in range(256)])
    places, bits = np.zeros((2, 256, length.max()), np.int64)
    for k, path in paths.items():
        places[k, : len(path)], bits[k, : len(path)] = zip(*path, strict=True)
    steps = np.arange(length.max())
    common = np.full((256, 257), -1, np.int8)
    for k in range(256):
        same = (bits == bits[k]) & (steps < np.minimum(length, length[k])[:, None])
        common[k, :256] = np.cumprod(same, 1).sum(1)
    by_step = lambda values, kind: np.ascontiguousarray(values.T, kind)
    return Code(length.astype(np.int8), by_step(bits, np.int8), by_step(places, np.int32), common)


@dataclass
class Running:
    """Texts as words with one space after each, and an end."""

    letters: np.ndarray
    cuts: np.ndarray  # where each text starts, and the end of the last
    contexts: np.ndarray  # (context, byte): table places of what stands before each byte
    guess: np.ndarray  # what followed the same bytes earlier in the text


def _place(hashes: np.ndarray) -> np.ndarray:
    """Where the slots of a context are in its table."""
    return (hashes * _SPREAD >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def read_running(data: np.ndarray, offsets: np.ndarray) -> Running:
    """Texts are read some at a time, so that little is held beside the result."""
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[cuts[-1]] + PART, "right")) - 1
        cuts.append(min(max(end, cuts[-1] + 1), len(offsets) - 1))
    parts = [_read_part(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pairwise(cuts)]
    if len(parts) == 1:
        return parts[0]
    lengths = np.concatenate([np.diff(p.cuts) for p in parts])
    contexts = np.concatenate([p.contexts for p in parts], 1)
    return Running(np.concatenate([p.letters for p in parts]), np.append(0, np.cumsum(lengths)), contexts, np.concatenate([p.guess for p in parts]))


def _read_part(data: np.ndarray, offsets: np.ndarray) -> Running:
    count = len(offsets) - 1
    letters = np.insert(_RUNNING[data], np.repeat(offsets[1:], 2), np.tile(np.array([32, END], np.uint8), count))
    ends = offsets[1:] + 2 * np.arange(1, count + 1) - 1
    space = letters == 32
    after = np.append(True, space[:-1])
    after[ends[:-1] + 1] = True
    keep = ~(space & after)
    kept = np.cumsum(keep, dtype=np.int32)
    letters, cuts = letters[keep], np.append(0, kept[ends]).astype(np.int64)

    # the eight bytes before each, the last one highest; before a text stand ends
    padded = np.concatenate([np.full(8, END, np.uint8), letters])
    recent = np.ndarray(len(letters), "<u8", padded, strides=(1,)).copy()
    for place in range(min(8, max(BACK))):
        at = cuts[:-1][np.diff(cuts) > place] + place
        own = np.uint64((1 << 64) - (1 << (64 - 8 * place)))
        recent[at] = recent[at] & own | _ENDS & ~own
    contexts = [_place((recent >> np.uint64(64 - 8 * back)) + np.uint64(1)) for back in BACK]

    # the same longest context in the same text, the latest place before
    text = np.repeat(np.arange(count, dtype=np.uint64) << np.uint64(8 * max(BACK)), np.diff(cuts))
    low = np.uint64(len(letters).bit_length())
    keys = ((recent >> np.uint64(64 - 8 * max(BACK))) + text) * _SPREAD >> low << low
    keys |= np.arange(len(letters), dtype=np.uint64)
    keys.sort()
    at = (keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    keys >>= low
    same = np.flatnonzero(keys[1:] == keys[:-1])
    guess = np.full(len(letters), NO_GUESS, np.int16)
    guess[at[same + 1]] = letters[at[same]]

    first = np.append(True, letters[:-1] == 32)
    first[cuts[:-1]] = True
    starts = np.flatnonzero(first)
    size = np.diff(np.append(starts, len(letters)))
    power, inverse = powers_to(len(letters))
    sums = np.cumsum(_LETTER[letters] * power[: len(letters)], dtype=np.uint64)
    before = np.append(np.uint64(0), sums)[starts]
    whole = (np.append(before[1:], sums[-1:]) - before) * inverse[starts]
    previous = np.append(np.uint64(0), mix(whole + np.uint64(1))[:-1])
    previous[np.isin(starts, cuts[:-1])] = 0
    word = np.append(np.uint64(0), sums[:-1]) - np.repeat(before, size)
    word *= np.repeat(inverse[starts], size)
    word ^= word >> np.uint64(32)
    contexts += [_place(word), _place(word + np.repeat(previous, size))]
    return Running(letters, cuts, np.stack(contexts), guess)


_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ENDS = np.uint64(int.from_bytes(bytes([END] * 8), "little"))
_LETTER = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_RUNNING = lower_ascii(np.arange(256, dtype=np.uint8))
_RUNNING[9:14] = 32


def count_bits(code: Code, counts: np.ndarray, column: pa.Array) -> None:
    """Add a column's texts to ``counts``, which is (context, slot and bit)."""
    cells = code.places * 2 + code.bits
    for _, _, data, offsets in text_slices(column):
        text = read_running(data, offsets)
        for k, context in enumerate(text.contexts):
            # bytes that follow the same context are counted together
            keys = context << 8 | text.letters
            keys.sort()
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            times = np.diff(np.append(first, len(keys))).astype(counts.dtype)
            keys = keys[first]
            for start in range(0, len(keys), 1 << 14):
                part, often = keys[start : start + (1 << 14)], times[start : start + (1 << 14)]
                order, having = code.longest_first(part & 255)
                part, often = part[order], often[order]
                slot, letters = part >> 8 << 1, part & 255
                cell = np.concatenate([slot[:n] ^ own.take(letters[:n], mode="clip") for n, own in zip(having, cells, strict=False)])
                np.add.at(counts[k], cell, each_bit(often, having))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def learned_odds(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Log odds of a one in slots that counted so many zeros and ones.

    A slot's counts less one of its bits are the counts before which that bit stood.
    So the slots of all texts tell how often a one follows each pair of small counts.
    """
    few = SMALL + 1
    seen = np.bincount(np.minimum(zero, few).astype(np.int64) * (few + 1) + np.minimum(one, few).astype(np.int64), minlength=(few + 1) ** 2)
    seen = seen.reshape(few + 1, few + 1)
    seen = (seen + seen.T).astype(float)
    n = np.arange(SMALL)
    follows = seen[:SMALL, 1:few] * (n + 1)  # a one after (zeros, ones)
    guess = (n + 0.2) / (n[:, None] + n + 0.4)
    small = np.log((follows + 4 * guess) / (follows.T + 4 * guess.T))
    odds = np.log((one + np.float32(0.2)) / (zero + np.float32(0.2))).astype(np.float32)
    both = np.flatnonzero((zero < SMALL) & (one < SMALL))
    odds[both] = small[zero[both].astype(np.int64), one[both].astype(np.int64)]
    return odds


class Mixer:
    """Combines the contexts' predictions."""

    def __init__(self, code: Code):
        self.code = code

    def use(self, counts: np.ndarray) -> None:
        """Predict from these counts, (context, slot and bit)."""
        # in one byte, so that the tables stay in the processor's cache
        self.odds = [np.clip(np.rint(learned_odds(c[::2], c[1::2]) * ODDS), -127, 127).astype(np.int8) for c in counts]
        # how often the word so far was seen, alone and after the word before
        self.seen = [np.minimum(np.log2(c[::2] + c[1::2] + 1) / 2, 3).astype(np.int8) for c in counts[-2:]]

    def read(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each text's probability.

        Texts of like length are read side by side, ``TOGETHER`` of them at a time, so
        that what they learn stays in the processor's cache.
        """
        text = read_running(data, offsets)
        length = np.diff(text.cuts)
        order = np.argsort(-length, kind="stable")
        total = np.zeros(len(order))
        root = self.code.places[0, 0]
        gates = self.seen[0][text.contexts[-2] ^ root] * np.int8(4) + self.seen[1][text.contexts[-1] ^ root]
        common = self.code.common[text.letters, text.guess]
        for first in range(0, len(order), TOGETHER):
            some = order[first : first + TOGETHER]
            total[some] = self._read_together(text, gates, common, text.cuts[some], length[some])
        return total

    def _read_together(self, text: Running, gates: np.ndarray, common: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Log probabilities of the texts at ``starts``, the longest first.

        They are read ``BLOCK`` bytes at a time.  Each block is predicted with what its
        text taught before.
        """
        weights = np.full((CONTEXTS + 1, len(starts) * GATES), START, np.float32)
        refined = _squash((np.arange(STEPS) - STEPS // 2) / 2).astype(np.float32)
        hits, tries = np.tile(refined * 50, len(starts)), np.full(len(starts) * STEPS, 50, np.float32)
        total = np.zeros(len(starts))
        for start in range(0, int(length[0]), BLOCK):
            states = np.count_nonzero(length > start)
            used, cells = states * GATES, states * STEPS
            size = np.minimum(length[:states] - start, BLOCK)
            at = np.arange(int(size.sum())) + np.repeat(starts[:states] + start - np.cumsum(size) + size, size)
            state = np.repeat(np.arange(states), size)

            order, having = self.code.longest_first(text.letters[at])
            at, state = at[order], state[order]
            letters = text.letters[at].astype(np.int64)
            path = np.concatenate([letters[:n] + 256 * k for k, n in enumerate(having)])
            bit, place = self.code.bits.take(path, mode="clip"), self.code.places.take(path, mode="clip")
            slots = each_bit(text.contexts.take(at, 1, mode="clip"), having)
            odds = np.empty((CONTEXTS + 1, len(bit)), np.float32)
            for own, slot, table in zip(odds, slots, self.odds, strict=False):
                np.multiply(table.take(slot ^ place, mode="clip"), np.float32(1 / ODDS), out=own)
            # the guessed byte's code is right up to the step where the codes part
            agree = common[at]
            left = np.concatenate([agree[:n] - np.int8(k) for k, n in enumerate(having)])
            odds[-1] = (2 * bit - 1) * ((left > 0).view(np.int8) - (left == 0).view(np.int8))

            gate = state * GATES + gates[at]
            mixed = each_bit(weights.take(gate, 1, mode="clip"), having)
            mixed *= odds
            mixed = mixed.sum(0)
            cell = np.clip(np.rint(mixed * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64) + each_bit(state * STEPS, having)
            plain = _squash(mixed)
            one = np.clip((plain + (hits[:cells] / tries[:cells]).take(cell, mode="clip")) / 2, 1e-6, 1 - 1e-6)
            total[:states] += np.bincount(each_bit(state, having), np.log(np.abs(1 - bit - one)), states)

            odds *= bit - plain
            pace = RATE / np.sqrt(np.bincount(gate, self.code.length[letters], used) + 1)
            gate = each_bit(gate, having)
            for k, change in enumerate(odds):
                weights[k, :used] += pace * np.bincount(gate, change, used)
            np.clip(weights[:, :used], -1, 3, out=weights[:, :used])
            seen = np.bincount(2 * cell + bit, minlength=2 * cells)
            hits[:cells] += seen[1::2]
            tries[:cells] += seen[::2] + seen[1::2]
        return total


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and, with ``letter`` set, each byte of running text occurs."""
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column(0)):
            words = word_hashes(lower_ascii(data), offsets)[0].view(np.int64)
            letters = np.bincount(_RUNNING[data], minlength=256)
            letters[[32, END]] = len(words), end - start
            known, n = np.unique(words, return_counts=True)
            used = np.flatnonzero(letters)
            letter = pa.array(np.append(np.zeros(len(known) + 1, np.int64), used), pa.int32(), mask=np.arange(len(known) + 1 + len(used)) <= len(known))
            hashes, times = np.concatenate([known, [END_HASH], used]), np.concatenate([n, [end - start], letters[used]])
            yield pa.RecordBatch.from_arrays([letter, pa.array(hashes), pa.array(times)], ["letter", "hash", "n"])


def _count_texts(code):
    """Partial tables of a task's texts, in parts that can be added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((CONTEXTS, SLOTS * 2), np.int32)
        for batch in batches:
            count_bits(code.value, counts, batch.column(0))
        for k, part in enumerate(counts.reshape(-1, 1 << PART_BITS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.astype(np.float32).tobytes()], pa.binary())], ["part", "counts"])

    return run


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.float32).astype(np.float64) for c in rows["counts"])
    return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.astype(np.float32).tobytes()]})


def _like_lengths(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch by the size of their texts, a few megabytes of text at a time."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    order = np.argsort(size, kind="stable")
    for first, end in cuts(size[order].tolist(), SLICE_BYTES):
        yield batch.take(pa.array(order[first:end]))


def _known_words(known: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """Per text: words, words in the dictionary, their summed log10 (count + 1),
    and words outside."""
    hashes, ranges = word_hashes(lower_ascii(data), offsets)
    hashes = hashes.view(np.int64)
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    listed = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
    share = np.where(listed, np.log10(counts[at] + 1.0), 0.0) if len(known) else np.zeros(len(hashes))
    add = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ranges])
    outside = [hashes[a:b][~listed[a:b]] for a, b in zip(ranges, ranges[1:], strict=False)]
    return np.diff(ranges), add(listed), add(share), outside


def score_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", held_out_fold: int = 2, folds: int = 7) -> DataFrame:
    """Log10 probability of every whole text under two models of the corpus.

    Tokens are a text's words, A-Z in lower case, and one end.  Both models learn
    from all texts outside the held-out fold.  Returns ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens, base_score`` (add-one
    unigrams), ``score`` (context mixing) and ``bits_per_byte``.

    Null texts count as empty: one end.  Repeated rows are scored alike and count
    each time in training.  Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held_out = F.coalesce(fold(id_col, folds) == held_out_fold, F.lit(False))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    counted = texts.where("not held_out").select("text").mapInArrow(_vocabulary, "letter int, hash long, n long")
    counted = materialise(counted.groupBy("letter", "hash").agg(F.sum("n").alias("n")), "vocabulary")
    words = counted.where("letter is null").select("hash", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # the most frequent words, DICTIONARY at most, go to every task; others are joined
    by_count = words.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    fits = by_count["n"][by_count["count"].cumsum() <= DICTIONARY]
    least = int(fits.min()) if len(fits) else total + 1
    frequent = words.where(F.col("n") >= least).select("hash", "n").toArrow().sort_by("hash")
    known, counts = frequent["hash"].to_numpy(), frequent["n"].to_numpy()

    letters = np.zeros(256)
    for row in counted.where("letter is not null").collect():
        letters[row.letter] = row.n
    code = huffman(letters)
    shared = spark.sparkContext.broadcast(code)
    tasks = max(total // WORDS_PER_TASK + 1, spark.sparkContext.defaultParallelism)
    parts = texts.where("not held_out").select("text").coalesce(tasks).mapInArrow(_count_texts(shared), "part int, counts binary")
    table = np.zeros((CONTEXTS * SLOTS * 2 >> PART_BITS, 1 << PART_BITS), np.float32)
    for row in parts.groupBy("part").applyInPandas(_add, "part int, counts binary").toLocalIterator():
        table[row.part] = np.frombuffer(row.counts, np.float32)
    model = Mixer(code)
    model.use(table.reshape(CONTEXTS, SLOTS * 2))
    del table
    ends = int(words.where(F.col("hash") == int(END_HASH)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    ready = spark.sparkContext.broadcast((model, known, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "held_out", "row", "size", "listed", "base", "score", "bytes", "outside"]
        for part in (part for batch in batches for part in _like_lengths(batch, 3)):
            for _, _, data, offsets in text_slices(part.column(3)):
                model, known, counts = ready.value
                size, listed, base, outside = _known_words(known, counts, data, offsets)
                score = model.read(data, offsets) / np.log(10)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(o) for o in outside]), pa.int32()), pa.array(np.concatenate(outside)))
                columns = [pa.array(c) for c in (size, listed.astype(np.int64), base.astype(float), score.astype(float), np.diff(offsets))]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *columns, lists], names)

    rows = texts.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text")
    schema = "doc_id long, held_out boolean, row long, size long, listed long, base double, score double, bytes long, outside array<long>"
    rows = materialise(rows.mapInArrow(run, schema), "scored_texts")
    outside = rows.select("row", F.explode("outside").alias("hash")).join(words.where(F.col("n") < least).select("hash", "n"), "hash")
    outside = outside.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("rest"))
    tokens, zero = F.col("size") + 1, F.lit(0)
    return rows.join(outside, "row", "left").select(
        "doc_id",
        "held_out",
        tokens.alias("n_tokens"),
        (F.col("listed") + F.coalesce("more", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) + float(np.log10(ends + 1)) - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )
