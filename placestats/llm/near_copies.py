"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is mapped to a grid of bit counts: 32 segments of two bits, each
with a count from 0 to 2.  Between two fingerprints the Manhattan distance of
these counts never exceeds the number of differing bits.  With the segments
in ``max_distance + 3`` groups, two fingerprints within that distance agree in
all counts of at least three groups, so they meet in a grid cell made of three
groups.  Only fingerprints of one cell whose total bit counts are close enough
are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.words import joined_words, slices, split_words
from placestats.operators.graphs import connected_components

SEED = 42
# Fingerprints of one cell that a task compares at once; larger cells are cut
# into parts of this size and every pair of parts is compared on its own.
PART = 20_000
_SLICE_BYTES = 1 << 20


def _fingerprints(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = split_words(batch.column("text"))
            joined, offsets = joined_words(words.words)
            joined = joined.tobytes()
            ones = np.zeros((batch.num_rows, 64), np.int64)
            count = np.maximum(np.diff(words.bounds) - shingle + 1, np.minimum(np.diff(words.bounds), 1))
            for i in np.flatnonzero(count):
                first, last = words.bounds[i], words.bounds[i + 1]
                # A bounded number of shingles at a time, however long the text.
                for at in range(first, first + count[i], 1 << 16):
                    starts = np.arange(at, min(at + (1 << 16), first + count[i]))
                    ends = offsets[np.minimum(starts + shingle, last)] - 1
                    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                                          zip(offsets[starts].tolist(), ends.tolist())), np.uint64, len(starts))
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    ones[i] += bits.sum(axis=0, dtype=np.int64)
            bits = np.packbits(2 * ones > count[:, None], axis=1, bitorder="little")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64).ravel())],
                                             ["id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) per row: a 64-bit SimHash over ``shingle``-word shingles.

    Words are runs of characters other than white space with A-Z lower-cased,
    shingles count as often as they occur, and each is hashed with XXH64.  A
    bit is set if it is set in over half of the hashes.  A text with fewer
    words is one shingle; an empty or null text has fingerprint 0.
    """
    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _fingerprints(shingle), f"id {kind}, fingerprint long")


def _cells(max_distance: int) -> list[int]:
    """Bit masks of the grid cells: three groups of two-bit segments each."""
    groups = [sum(3 << 2 * i for i in range(g, 32, max_distance + 3)) for g in range(max_distance + 3)]
    return [sum(three) for three in combinations(groups, 3)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _link(values: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is within the distance, one per value at most.

    A breadth-first search takes every value once and compares it with those
    not reached yet, so a dense group needs few comparisons.
    """
    left = values[np.argsort(np.bitwise_count(values), kind="stable")]
    links, queue = [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        value = queue.pop()
        counts = np.bitwise_count(left)
        total = int(np.bitwise_count(value))
        low, high = np.searchsorted(counts, [max(total - max_distance, 0), total + max_distance + 1])
        near = np.zeros(len(left), bool)
        near[low:high] = np.bitwise_count(left[low:high] ^ value) <= max_distance
        if near.any():
            links.append((np.full(near.sum(), value), left[near]))
            queue.extend(left[near])
            left = left[~near]
    return links


def _compare(max_distance: int) -> Callable:
    """Task that links the fingerprints of each cell, given sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["grid", "cell", "low", "high"]
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                part = [batch.column(n).to_numpy() for n in (*names, "fingerprint")]
                rest = part if rest is None else [np.concatenate(x) for x in zip(rest, part)]
            if rest is None:
                return
            new = np.flatnonzero(np.any([np.diff(x) != 0 for x in rest[:4]], axis=0)) + 1
            cuts = [0, *new.tolist()] + ([len(rest[0])] if batch is None else [])
            links = [x for a, b in zip(cuts, cuts[1:]) if b > a + 1
                     for x in _link(rest[4][a:b].view(np.uint64), max_distance)]
            rest = [x[cuts[-1]:] for x in rest]
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links)], ["src", "dst"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def linked(values: DataFrame, max_distance: int = 3) -> DataFrame:
    """(src, dst) links that connect all distinct ``fingerprint`` values of at
    most ``max_distance`` differing bits, through others or directly."""
    value = F.col("fingerprint")
    # Bit counts of the two-bit segments, side by side in one number: one of the
    # two bits set counts 1, both count 2.
    shifted, odd = F.shiftrightunsigned(value, 1), F.lit(0x5555555555555555)
    counts = value.bitwiseXOR(shifted).bitwiseAND(odd).bitwiseOR(
        F.shiftleft(value.bitwiseAND(shifted).bitwiseAND(odd), 1))
    cells = values.select("fingerprint", counts.alias("counts")).select("fingerprint", F.posexplode(F.array(*[
        F.col("counts").bitwiseAND(F.lit(_signed(m)).cast("long")) for m in _cells(max_distance)])).alias("grid", "cell"))
    shared = (cells.groupBy("grid", "cell").count().where("count > 1")
              .select("grid", "cell", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(part, other).alias("low"), F.greatest(part, other).alias("high"))))
    keys = ["grid", "cell", "low", "high"]
    return (cells.join(shared, ["grid", "cell"]).select("grid", "cell", "fingerprint", meetings.alias("m"))
            .select("grid", "cell", "m.*", "fingerprint")
            .repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_compare(max_distance), "src long, dst long").distinct())


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) per row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the least id reachable over links, the row's own
    included.  Rows with equal fingerprints are always together, so repeated
    rows and empty texts share a component.  Null ids count last: a component
    of them alone has a null ``component_id``.
    """
    marked = fingerprints(docs, id, text, shingle).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(linked(values, max_distance)).withColumnRenamed("node", "fingerprint")
    least = values.join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("least"))
    ids = (values.join(groups.join(least, "component"), "fingerprint", "left")
           .select("fingerprint", F.coalesce("least", "first").alias("component_id")))
    return marked.join(ids, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                     max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` with one of each group of near copies, that of the
    least id.

    Rows without an id count last.  Ids may repeat: rows are told apart by
    their texts as well, and of rows equal in both one is kept.
    """
    key = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"),
                   F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("digest"))
    marked = fingerprints(docs.select(key.alias("key"), F.col(text).alias("text")), "key", "text", shingle).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(linked(values, max_distance)).withColumnRenamed("node", "fingerprint")
    least = (values.join(groups, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
             .agg(F.min("first").alias("_chosen")).select("_chosen"))
    chosen = (marked.join(least, marked["id"] == least["_chosen"]).groupBy("_chosen")
              .agg((F.count(F.lit(1)) > 1).alias("_repeated")).checkpoint())
    repeated = chosen.agg(F.max("_repeated")).first()[0]
    kept = docs.withColumn("_key", key).join(chosen, F.col("_key") == F.col("_chosen"))
    if repeated:
        kept = kept.where(~F.col("_repeated")).unionByName(kept.where("_repeated").dropDuplicates(["_key"]))
    return kept.drop("_key", "_chosen", "_repeated")
