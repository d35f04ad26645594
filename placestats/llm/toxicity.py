"""Toxic passages as maximum-scoring segments of token log-odds.

Words and word stems found in more toxic examples than chance allows get the
log of their frequency ratio as a score, smoothed by a Dirichlet prior in
proportion to their overall frequency; frequencies count texts, so that one
repetitive text has no weight.  All other words share the (slightly negative)
log ratio of the rest.  A linear scan finds every maximal segment
with a positive sum.

Scores made this way are log-likelihood ratios, for which the best segment of
an unrelated text of n words exceeds ln(n) + x with a chance that falls as
exp(-x), an extreme-value law.  A text's evidence is therefore the total of
its significant segments less ln(n); a logistic curve over that evidence gives
the probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.words import slices, split_words

NOT_LETTERS = re.compile(r"[\W\d_]+")
# Letters of a stem, which stands in for words too rare to have a score.
STEM = 4
# Strength of the Dirichlet prior, as a share of the counts.
PRIOR = 0.05
# Least log-likelihood ratio (G squared) at which a term counts as toxic.
LEAST_G2 = 20.0
# Evidence is counted in steps of this size, between the limits, to fit the curve.
STEP, LIMITS = 0.25, (-20.0, 60.0)

_PASSAGES = "array<struct<start: int, end: int, score: double>>"


@dataclass
class Model:
    """Term scores, the score of any other word, and the curve's two numbers."""

    terms: dict[str, float] = field(default_factory=dict)
    other: float = 0.0
    slope: float = 0.0
    offset: float = 0.0


def terms(word: bytes) -> tuple[str, str]:
    """A word's letters without case (so that marks inside don't hide it), and
    its stem, the first letters followed by an asterisk."""
    letters = NOT_LETTERS.sub("", word.decode().casefold())
    return letters, letters[:STEM] + "*" if len(letters) > STEM else ""


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term of a slice, the toxic and the other texts that hold it."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        coded = words.words.dictionary_encode()
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        text, codes = words.text_of_word(), coded.indices.to_numpy()
        for names in zip(*map(terms, coded.dictionary.to_pylist())):
            term = pa.array(names, pa.string()).dictionary_encode()
            size = len(term.dictionary)
            once = np.unique(text * size + term.indices.to_numpy()[codes])
            counts = [np.bincount(once[toxic[once // size] == kind] % size, minlength=size) for kind in (True, False)]
            yield pa.RecordBatch.from_arrays([term.dictionary, *map(pa.array, counts)], ["term", "toxic", "other"])


def segments(at: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a text.

    ``at`` has the positions of the words with a positive score; every other
    word scores ``other`` <= 0.  Each segment keeps a link to the nearest one
    before it that starts from a lower total, which makes the scan linear.
    """
    found: list[tuple[float, float, int, int, int]] = []
    gained = 0.0
    for order, (place, score) in enumerate(zip(at, scores)):
        low = gained + other * (place - order)
        gained += score
        high, start, back = low + score, place, len(found) - 1
        while True:
            while back >= 0 and found[back][0] >= low:
                back = found[back][4]
            if back < 0 or found[back][1] >= high:
                break
            low, _, start, _, before = found[back]
            del found[back:]
            back = before
        found.append((low, high, start, place + 1, back))
    return [(start, end, high - low) for low, high, start, end, _ in found]


def _scan(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            coded = words.words.dictionary_encode()
            known = model.terms.get
            table = np.fromiter((known(word) or known(stem, 0.0) for word, stem in
                                 map(terms, coded.dictionary.to_pylist())), float, len(coded.dictionary))
            scores = table[coded.indices.to_numpy()] if len(table) else table
            places = np.flatnonzero(scores > 0)
            cuts = np.searchsorted(places, words.bounds)
            length = np.diff(words.bounds)
            evidence = -np.log1p(length)
            passages: list[list[dict]] = [[] for _ in length]
            for i in np.flatnonzero(np.diff(cuts)):
                mine = places[cuts[i]: cuts[i + 1]]
                every = segments((mine - words.bounds[i]).tolist(), scores[mine].tolist(), model.other)
                least = math.log1p(length[i])
                passages[i] = [{"start": a, "end": b, "score": s} for a, b, s in every if s > least]
                total = sum(p["score"] for p in passages[i]) or max(s for _, _, s in every)
                evidence[i] += total
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(evidence), pa.array(passages, pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                ["row", "evidence", "passages"])

    return run


def _with_evidence(docs: DataFrame, text: str, model: Model) -> DataFrame:
    """(row, evidence, passages), row holding all of the input's columns."""
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_scan(model), f"row {kind}, evidence double, passages {_PASSAGES}")


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, other: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature with counts per value, by Newton steps.

    A weak pull on the slope keeps it finite for classes that never overlap."""
    weights = np.zeros(2)
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    pull = np.diag([0.1, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - (toxic + other) * p) - pull @ weights
        bend = (x * ((toxic + other) * p * (1 - p))[:, None]).T @ x + pull
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def train(examples: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Learn a model from all ``examples``; label 1 is toxic, 0 is not.

    Copies of a text count once and rows without a label don't count, nor does
    a null text add words.  Without examples of both kinds the model has no
    terms and rates every text by the share of toxic examples (one half if
    there are none).  Only counts per step of evidence and the
    toxic terms reach the driver.
    """
    known = examples.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic")
                            ).where("toxic in (0, 1)").distinct().checkpoint()
    counts = (known.mapInArrow(_count, "term string, toxic long, other long").where("term != ''")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).checkpoint())
    n_toxic, n_other = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("other")).first())
    model = Model()
    if n_toxic and n_other:
        total = n_toxic + n_other
        both = F.col("toxic") + F.col("other")
        part = lambda n, size: F.when(n > 0, n * F.log(n * total / (both * size))).otherwise(0.0)
        top = (counts.where(F.col("toxic") * n_other > F.col("other") * n_toxic)
               .withColumn("g2", 2 * (part(F.col("toxic"), n_toxic) + part(F.col("other"), n_other)))
               .where(F.col("g2") >= LEAST_G2).select("term", "toxic", "other").collect())
        share = lambda n, size, every: (n + PRIOR * every) / (size + PRIOR * total)
        ratio = lambda a, b: math.log(share(a, n_toxic, a + b) / share(b, n_other, a + b))
        model.terms = {r.term: ratio(r.toxic, r.other) for r in top}
        model.other = min(0.0, ratio(n_toxic - sum(r.toxic for r in top), n_other - sum(r.other for r in top)))
    step = F.round(F.least(F.greatest(F.col("evidence"), F.lit(LIMITS[0])), F.lit(LIMITS[1])) / STEP) * STEP
    rows = (_with_evidence(known, "text", model).groupBy(step.alias("evidence"))
            .agg(F.sum("row.toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect())
    x, toxic, n = (np.array([r[i] for r in rows], float) for i in range(3))
    if model.terms:
        model.slope, model.offset = _fit_curve(x, toxic, n - toxic)
    else:
        model.offset = math.log((toxic.sum() + 0.5) / ((n - toxic).sum() + 0.5))
    return model


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and its significant ``passages``.

    Passages are word ranges with their summed log ratios.  Columns of those
    names are replaced.  Empty and null texts have no passages and are rated
    like a text without toxic words.
    """
    docs = docs.drop("toxicity", "passages")
    curve = 1 / (1 + F.exp(-(model.slope * F.col("evidence") + model.offset)))
    return _with_evidence(docs, text, model).select(
        *[F.col(f"row.`{c}`") for c in docs.columns], curve.alias("toxicity"), "passages")
