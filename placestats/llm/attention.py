"""Text quality from the passages that matter, found by attention.

A text is a bag of passages of about a hundred words.  Each passage is encoded
by how kinds of characters follow each other and how often words repeat, which
means the same in every language.  A small network turns the encoding into a
vector, gated attention weighs the passages against each other, and the
weighted mean of their vectors gives the probability that the text is good.
Labels are only needed for whole texts: which passages speak for or against
one is learnt with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.words import BLANK, hash_words, slices, split_words, text_bytes

# Words of a passage; texts of more than MOST times as many have longer passages.
PASSAGE, MOST = 100, 32
# Labelled texts a model is fitted on at most, those with the least hash of their id.
SAMPLE = 10_000
HIDDEN, GATES, EPOCHS, BATCH, RATE, DECAY = 24, 12, 40, 64, 0.01, 1e-3

# Kinds of bytes: small letters, capitals, digits, blanks, line breaks, marks
# within sentences, other signs, and bytes of characters beyond ASCII.
KINDS = 8
_KIND = np.full(256, 6)
_KIND[ord("a"): ord("z") + 1] = 0
_KIND[ord("A"): ord("Z") + 1] = 1
_KIND[ord("0"): ord("9") + 1] = 2
_KIND[BLANK] = 3
_KIND[ord("\n")] = 4
_KIND[list(b".,;:'\"()-")] = 5
_KIND[128:] = 7
FEATURES = KINDS * KINDS + 3


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, one row each, and where each text's begin.

    A text without words has one passage.  Null counts as empty."""
    data, begins = text_bytes(texts)
    words = split_words(texts)
    length = np.diff(words.bounds)
    count = np.clip(-(-length // PASSAGE), 1, MOST)
    bounds = np.append(0, np.cumsum(count))
    text = np.repeat(np.arange(len(count)), count)
    order = np.arange(bounds[-1]) - bounds[text]
    first_word = words.bounds[text] + order * length[text] // count[text]
    starts = np.where(order == 0, begins[text], np.append(words.starts, len(data))[first_word])
    passage = np.repeat(np.arange(len(text)), np.diff(np.append(starts, len(data))))
    kind = _KIND[data]
    same = passage[1:] == passage[:-1]
    pairs = (passage[1:] * KINDS + kind[:-1]) * KINDS + kind[1:]
    follow = np.bincount(pairs[same], minlength=len(text) * KINDS ** 2).reshape(-1, KINDS ** 2)
    n_words = np.diff(np.append(first_word, len(words.words)))
    of_word, hashes = np.repeat(np.arange(len(text)), n_words), hash_words(words.words)
    again = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    repeated = np.bincount(of_word[1:][again], minlength=len(text))
    sort = np.lexsort((hashes, of_word))
    new = np.append(True, (np.diff(of_word[sort]) != 0) | (np.diff(hashes[sort]) != 0))[: len(sort)]
    distinct = np.bincount(of_word[sort][new], minlength=len(text))
    per_word = np.maximum(n_words, 1)
    features = np.column_stack([np.sqrt(follow / np.maximum(follow.sum(1, keepdims=True), 1)), repeated / per_word,
                                distinct / per_word, np.log1p(n_words)])
    return features.astype(np.float32), bounds


@dataclass
class Network:
    """Weights by name, and the mean and spread of the features."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x`` of texts with the given ``bounds``."""
        w, starts, count = self.weights, bounds[:-1], np.diff(bounds)
        x = (x - self.mean) / self.spread
        vector = np.tanh(x @ w["encode"] + w["encode_0"])
        content, gate = np.tanh(vector @ w["content"]), 1 / (1 + np.exp(-vector @ w["gate"]))
        raw = (content * gate) @ w["attend"]
        power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), count))
        share = power / np.repeat(np.add.reduceat(power, starts), count)
        text = np.add.reduceat(share[:, None] * vector, starts)
        good = 1 / (1 + np.exp(-(text @ w["judge"] + w["judge_0"])))
        return {"x": x, "vector": vector, "content": content, "gate": gate, "share": share, "text": text, "good": good}

    def slopes(self, x: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """How the logistic loss against labels ``good`` changes with each weight."""
        w, f, count = self.weights, self.forward(x, bounds), np.diff(bounds)
        error = (f["good"] - good) / len(good)
        pull = np.repeat(error, count)[:, None] * w["judge"]
        gain = (pull * f["vector"]).sum(1)
        rival = np.repeat(np.add.reduceat(f["share"] * gain, bounds[:-1]), count)
        raw = (f["share"] * (gain - rival))[:, None]
        content = raw * w["attend"] * f["gate"] * (1 - f["content"] ** 2)
        gate = raw * w["attend"] * f["content"] * f["gate"] * (1 - f["gate"])
        vector = (f["share"][:, None] * pull + content @ w["content"].T + gate @ w["gate"].T) * (1 - f["vector"] ** 2)
        return {"encode": f["x"].T @ vector, "encode_0": vector.sum(0), "content": f["vector"].T @ content,
                "gate": f["vector"].T @ gate, "attend": ((f["content"] * f["gate"]) * raw).sum(0),
                "judge": f["text"].T @ error, "judge_0": error.sum()}


def fit(x: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> Network:
    """Learn a network from texts' passages and their labels (0 or 1), by Adam."""
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    share = (good.sum() + 1) / (len(good) + 2)
    weights = {"encode": draw(FEATURES, HIDDEN), "encode_0": np.zeros(HIDDEN), "content": draw(HIDDEN, GATES),
               "gate": draw(HIDDEN, GATES), "attend": draw(GATES), "judge": np.zeros(HIDDEN),
               "judge_0": np.log(share / (1 - share))}
    if len(np.unique(good)) < 2:
        return Network(weights, np.zeros(FEATURES), np.ones(FEATURES))
    network = Network(weights, x.mean(0), x.std(0) + 0.01)
    count, moment, square, step = np.diff(bounds), dict.fromkeys(weights, 0.0), dict.fromkeys(weights, 0.0), 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(good))
        for at in range(0, len(order), BATCH):
            chosen, step = order[at: at + BATCH], step + 1
            ends = np.append(0, np.cumsum(count[chosen]))
            rows = np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], count[chosen])
            for name, slope in network.slopes(x[rows], ends, good[chosen]).items():
                moment[name] = 0.9 * moment[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                change = moment[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                rate = RATE * (1 - epoch / EPOCHS)
                weights[name] = weights[name] - rate * (change + DECAY * weights[name])
    return network


def _rate(network: Network) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, bounds = encode(batch.column("text"))
            layers = network.forward(x, bounds)
            weights = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(layers["share"], pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(layers["good"]), weights],
                                             ["row", "quality", "attention"])

    return run


def rate(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` without the text but with ``quality``, the chance that it is good,
    and ``attention``, the weight of each of its passages (they add up to 1).

    Null texts count as empty and have one passage; columns of these names are
    replaced.
    """
    others = [c for c in docs.columns if c not in (text, "quality", "attention")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
                       F.col(f"`{text}`").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_rate(network), f"row {kind}, quality double, attention array<float>").select(
        *[F.col(f"row.`{c}`") for c in others], "quality", "attention")


def _encode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        x, bounds = encode(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            ["good", "passages"])


def train(examples: DataFrame, text: str = "text", label: str = "quality") -> Network:
    """Learn from ``examples``, label 1 good and 0 bad; others don't count.

    The caller bounds their number (see ``SAMPLE``): the features of at most
    ``MOST`` passages of each reach the driver.  With labels of one kind every
    text gets the share of good ones, one half without any labels.
    """
    known = examples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("good")).where("good in (0, 1)")
    rows = known.mapInArrow(_encode_examples, "good int, passages binary").orderBy("passages", "good").toArrow()
    passages = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in rows.column("passages").to_pylist()]
    bounds = np.append(0, np.cumsum([len(p) for p in passages], dtype=int))
    return fit(np.concatenate([np.zeros((0, FEATURES), np.float32), *passages]), bounds, rows.column("good").to_numpy().astype(float))
