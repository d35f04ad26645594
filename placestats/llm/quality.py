"""Text quality by boosted trees over document statistics.

The statistics are counted exactly for every text.  Trees are grown on binned
ratios of labelled texts with logistic loss; where more of something can only
be worse, splits that would say otherwise are refused.  A finished model is
three flat arrays, one entry per node, so a batch of texts goes down all trees
in a few array steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.words import BLANK, hash_windows, hash_words, slices, split_words, text_bytes, window_starts

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
# Ratios the trees see, and whether more of one may only lower the quality (-1).
FEATURES = {"symbols per word": -1, "repeated lines per word": -1, "share of repeated words": -1,
            "share of capitals": -1, "exclamation and question marks per word": -1, "characters per word": 0,
            "words": 0}
# Labelled texts a model is fitted on at most, those with the least hash of their id.
SAMPLE = 20_000
TREES, DEPTH, RATE, BINS, LEAST_LEAF = 60, 3, 0.2, 64, 10


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeated_lines(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line of it."""
    breaks = data == 0x0A
    starts = np.union1d(begins[:-1], np.flatnonzero(breaks) + 1)
    starts = starts[starts < len(data)]
    text = np.searchsorted(begins, starts, side="right") - 1
    kept = np.concatenate([[0], np.cumsum(~breaks)])
    offsets = kept[np.append(starts, len(data))]
    filled = _per_text(~BLANK[data], np.append(starts, len(data))) > 0
    lines = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[~breaks])]).dictionary_encode()
    keys = (text * (len(lines.dictionary) + 1) + lines.indices.to_numpy())[filled]
    _, first = np.unique(keys, return_index=True)
    every, distinct = text[filled], text[filled][first]
    return np.bincount(every, minlength=len(begins) - 1) - np.bincount(distinct, minlength=len(begins) - 1)


def _repeated_words(words, width: int = 3) -> np.ndarray:
    """Per text, its words inside windows that occur more than once in it."""
    starts = window_starts(words.bounds, width)
    text = words.text_of_word()
    # The text's number is hashed along with the window, so texts don't mix.
    windows = hash_windows(hash_words(words.words), width)[starts]
    keys = windows ^ (text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(text), bool)
    for i in range(width):
        covered[starts[again] + i] = True
    return _per_text(covered, words.bounds)


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row per text with the statistics named in ``COUNTS``."""
    data, begins = text_bytes(texts)
    words = split_words(texts)
    symbol, mark = (np.isin(np.arange(256), list(s)) for s in (SYMBOLS, b"!?"))
    starts_char = ~BLANK[data] & ((data & 0xC0) != 0x80)
    return np.stack([
        np.diff(words.bounds), _per_text(starts_char, begins), _per_text(symbol[data], begins),
        _repeated_lines(data, begins), _repeated_words(words),
        _per_text((data >= 0x41) & (data <= 0x5A), begins), _per_text(mark[data], begins)], axis=1)


def features(counts: np.ndarray) -> np.ndarray:
    """The ratios named in ``FEATURES`` from rows of ``COUNTS``."""
    words, chars, symbols, lines, repeats, capitals, marks = counts.T
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([symbols / per_word, lines / per_word, repeats / per_word, capitals / per_char,
                     marks / per_word, chars / per_word, words], axis=1)


@dataclass
class Trees:
    """Complete trees in heap order: inner nodes ask, the last row answers."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for rows of features."""
        total = np.full(len(x), self.start)
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(bins: np.ndarray, pull: np.ndarray, weight: np.ndarray, low: float, high: float):
    """(gain, feature, bin, left value, right value) of a node's best split."""
    best = None
    value = lambda g, h: np.clip(g / (h + 1), low, high)
    gain = lambda g, h, v: g * v - (h + 1) * v * v / 2
    for f, direction in enumerate(FEATURES.values()):
        g, h, n = (np.cumsum(np.bincount(bins[:, f], w, BINS)) for w in (pull, weight, np.ones(len(pull))))
        left, right = value(g[:-1], h[:-1]), value(g[-1] - g[:-1], h[-1] - h[:-1])
        gains = gain(g[:-1], h[:-1], left) + gain(g[-1] - g[:-1], h[-1] - h[:-1], right)
        gains[(n[:-1] < LEAST_LEAF) | (n[-1] - n[:-1] < LEAST_LEAF) | (direction * (right - left) < 0)] = -np.inf
        at = int(np.argmax(gains))
        if gains[at] > (best[0] if best else gain(g[-1], h[-1], value(g[-1], h[-1])) + 1e-6):
            best = gains[at], f, at, left[at], right[at]
    return best


def fit(x: np.ndarray, good: np.ndarray) -> Trees:
    """Boost trees on features ``x`` and labels ``good`` (0 or 1)."""
    share = (good.sum() + 1) / (len(good) + 2)
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    trees = Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), float(np.log(share / (1 - share))))
    if good.min(initial=1) == good.max(initial=0) or len(good) < 2 * LEAST_LEAF:
        return trees
    limits = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    bins = np.stack([np.searchsorted(limits[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    score, built = np.full(len(x), trees.start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        pull, weight = good - chance, chance * (1 - chance)
        feature, limit = np.zeros(inner, int), np.full(inner, np.inf)
        value, bounds = np.zeros(inner + leaves), [(-4.0, 4.0)] * (inner + leaves)
        node = np.zeros(len(x), int)
        for i in range(inner):
            mine = node == i
            split = _best_split(bins[mine], pull[mine], weight[mine], *bounds[i]) if mine.any() else None
            value[2 * i + 1: 2 * i + 3], bounds[2 * i + 1], bounds[2 * i + 2] = value[i], bounds[i], bounds[i]
            if split:
                _, feature[i], at, *value[2 * i + 1: 2 * i + 3] = split
                limit[i], middle = limits[at, feature[i]], sum(split[3:]) / 2
                if direction := list(FEATURES.values())[feature[i]]:
                    below, above = (bounds[i][0], middle), (middle, bounds[i][1])
                    bounds[2 * i + 1], bounds[2 * i + 2] = (below, above) if direction > 0 else (above, below)
            node[mine] = 2 * i + 1 + (x[mine, feature[i]] > limit[i])
        score += RATE * value[node]
        built.append((feature, limit, RATE * value[inner:]))
    return Trees(*map(np.array, zip(*built)), trees.start)


def _rate(trees: Trees | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = count_texts(batch.column("text"))
            chance = trees.predict(features(counts)) if trees else np.zeros(len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, pa.int64()) for c in counts.T), pa.array(chance)],
                ["row", *COUNTS, "quality"])

    return run


def rate(docs: DataFrame, trees: Trees | None, text: str = "text") -> DataFrame:
    """``docs`` without the text but with its ``COUNTS`` and ``quality``, the
    chance that it is good (0 without a model).

    Null texts count as empty; columns of these names are replaced.
    """
    docs = docs.drop(*COUNTS, "quality")
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
                       F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_rate(trees), f"row {kind}, {columns}, quality double").select(
        *[F.col(f"row.`{c}`") for c in others], *COUNTS, "quality")


def train(examples: DataFrame, text: str = "text", label: str = "quality") -> Trees:
    """Fit trees on ``examples``, label 1 good and 0 bad; others don't count.

    The caller bounds their number (see ``SAMPLE``): the statistics of all of
    them reach the driver.  With labels of one kind, or hardly any, every text
    gets the share of good ones.
    """
    known = examples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("good")).where("good in (0, 1)")
    rows = rate(known, None).toPandas()
    return fit(features(rows[COUNTS].to_numpy(float)), rows["good"].to_numpy(float))
