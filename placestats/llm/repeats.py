"""Removal of long passages that also occur elsewhere in a collection.

A passage is a window of ``width`` consecutive words.  The search indexes
fixed anchors: every text is cut into blocks of half a window, so that each
window contains exactly one whole block of its own text.  The blocks are
probed with every rolling window of the same length, which finds the blocks
that occur a second time at any alignment.  Only windows around such blocks
are then compared, by 64-bit hashes, and the union of the repeated ones gives the
maximal repeats.

Hashes travel packed: a task sends one row per hash bucket with the distinct
hashes of a slice of texts.  A passage shared by a third of all texts thus
reaches a bucket once per slice, not once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.words import SLICE_BYTES, hash_windows, hash_words, slices, split_words, text_bytes, window_starts
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast

# Bytes kept of a hash inside its bucket: a block found by chance only costs
# time, but the windows' hashes decide what is cut.
BLOCK_BYTES, WINDOW_BYTES = 6, 8
# Text bytes whose hashes one bucket takes on average.
BUCKET_BYTES = 8 << 20
# Slices and buckets grow by their first size for every so many bytes of input,
# up to four times, as rows from a slice to a bucket get short with many buckets.
GROWTH_BYTES = 1 << 38

_SENT = "bucket int, slice long, hashes binary, located binary, known binary, keys binary, bounds binary"
_FOUND = "slice long, found binary, keys binary, bounds binary"
_COVERED = "key binary, starts array<int>, ends array<int>"


def _block(width: int) -> int:
    """The longest block of which every window holds a whole aligned one."""
    return (width + 1) // 2


def _pack(hashes: np.ndarray, size: int) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    wide = np.zeros((len(data) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return wide.view(np.uint64).ravel()


def _binary(data: bytes, cuts: np.ndarray) -> pa.Array:
    """``data`` in pieces, cut in proportion to ``cuts``, the last of which is its end."""
    offsets = (cuts * (len(data) // max(int(cuts[-1]), 1))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _covered_words(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Whether each word of a slice lies in its text's ranges (no ranges: none)."""
    change = np.zeros(bounds[-1] + 1, np.int32)
    for name, sign in (("starts", 1), ("ends", -1)):
        lists = batch.column(name)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        np.add.at(change, np.repeat(bounds[:-1], sizes) + lists.flatten().to_numpy(), sign)
    return np.cumsum(change[:-1]) > 0


def _growth(size: int) -> int:
    return min(4, 1 + size // GROWTH_BYTES)


def _send(width: int, step: int, size: int, narrowed: bool) -> Callable:
    """Task that sends the hashes of all windows and locates every ``step``-th,
    for ``size`` bytes of texts.

    With ``narrowed`` only windows count whose aligned block is covered by the
    text's ranges.
    """

    buckets = 1 + size // (BUCKET_BYTES * _growth(size))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", SLICE_BYTES * _growth(size))):
            words = split_words(batch.column("text"))
            starts = window_starts(words.bounds, width)
            place = starts - np.repeat(words.bounds[:-1], np.diff(words.bounds))[starts]
            if narrowed:
                block = _block(width)
                anchor = starts - place + -(-place // block) * block
                kept = _covered_words(batch, words.bounds)[anchor]
                starts, place = starts[kept], place[kept]
            hashes = hash_windows(hash_words(words.words), width)[starts]
            order = np.argsort(hashes)
            sorted_ = hashes[order]
            new = np.append(True, sorted_[1:] != sorted_[:-1]) if len(order) else np.zeros(0, bool)
            alone = new & np.append(new[1:], True) if len(order) else new
            wanted = (place % step == 0)[order]
            # Repeats inside the slice are settled here.
            known = starts[order[wanted & ~alone]].astype(np.uint32)
            distinct, located = sorted_[new], (wanted & alone)[new]
            at = starts[order[new]].astype(np.uint32)
            bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            # One row for each bucket with hashes, located ones first, and for one
            # more bucket, which takes what the slice needs to get back.
            home = number % buckets
            filled = np.union1d(np.flatnonzero(np.diff(cuts)), home)
            before, index = np.append(0, np.cumsum(located)), np.arange(len(distinct))
            size_of = np.diff(cuts)
            start = np.repeat(cuts[:-1], size_of)
            earlier = before[:-1] - before[start]
            place = np.where(located, start + earlier, index + np.repeat(np.diff(before[cuts]), size_of) - earlier)
            first = np.empty_like(index)
            first[place] = index
            cuts = np.append(cuts[filled], len(distinct))
            extra = known.tobytes(), b"".join(batch.column("key").to_pylist()), words.bounds.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), task << 32 | number)),
                 _binary(_pack(distinct[first], WINDOW_BYTES if narrowed else BLOCK_BYTES), cuts),
                 _binary(at[located].tobytes(), before[cuts]),
                 *[pa.array([x if i == home else None for i in filled.tolist()], pa.binary()) for x in extra]],
                ["bucket", "slice", "hashes", "located", "known", "keys", "bounds"])

    return send


def _meet(size: int) -> Callable[[pa.Table], pa.Table]:
    """Of one bucket: the located windows whose hash another slice sent too."""

    def meet(table: pa.Table) -> pa.Table:
        sent = [_unpack(x, size) for x in table["hashes"].to_pylist()]
        every = np.sort(np.concatenate(sent))
        twice = every[1:][every[1:] == every[:-1]]
        found = []
        for hashes, located, known in zip(sent, table["located"].to_pylist(), table["known"].to_pylist()):
            at = np.frombuffer(located, np.uint32)
            spot = np.searchsorted(twice, hashes[: len(at)])
            hit = spot < len(twice)
            hit[hit] = twice[spot[hit]] == hashes[: len(at)][hit]
            found.append(at[hit].tobytes() + (known or b""))
        return pa.table({"slice": table["slice"], "found": pa.array(found, pa.binary()),
                         "keys": table["keys"], "bounds": table["bounds"]})

    return meet


def _cover(width: int) -> Callable[[pa.Table], pa.Table]:
    """Of one slice: per text, the word ranges that its found windows cover."""

    def cover(table: pa.Table) -> pa.Table:
        keys, bounds = next((k, b) for k, b in zip(table["keys"].to_pylist(), table["bounds"].to_pylist()) if b)
        bounds = np.frombuffer(bounds, np.int64)
        at = np.sort(np.frombuffer(b"".join(table["found"].to_pylist()), np.uint32)).astype(np.int64)
        text = np.searchsorted(bounds, at, side="right") - 1
        apart = (np.diff(at) > width) | (np.diff(text) > 0)
        starts = at[np.append(True, apart)] if len(at) else at
        ends = at[np.append(apart, True)] + width if len(at) else at
        text = text[np.append(True, apart)] if len(at) else text
        which, first = np.unique(text, return_index=True)
        offsets = pa.array(np.append(first, len(text)), pa.int32())
        return pa.table({
            "key": pa.array([keys[16 * i: 16 * i + 16] for i in which], pa.binary()),
            "starts": pa.ListArray.from_arrays(offsets, pa.array(starts - bounds[text], pa.int32())),
            "ends": pa.ListArray.from_arrays(offsets, pa.array(ends - bounds[text], pa.int32()))})

    return cover


def _find(texts: DataFrame, width: int, step: int, size: int, narrowed: bool = False) -> DataFrame:
    """(key, starts, ends): word ranges covered by located windows found elsewhere."""
    return (texts.mapInArrow(_send(width, step, size, narrowed), _SENT)
            .groupBy("bucket").applyInArrow(_meet(WINDOW_BYTES if narrowed else BLOCK_BYTES), _FOUND)
            .where(F.col("keys").isNotNull() | (F.length("found") > 0))
            .groupBy("slice").applyInArrow(_cover(width), _COVERED)
            # Equal texts have equal ranges, so one row stands for all copies.
            .dropDuplicates(["key"]))


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str, limit: int) -> DataFrame:
    return texts.join(F.broadcast(ranges) if fits_broadcast(ranges, limit) else ranges, "key", how)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered words with the white space after them; count both."""
    for batch in slices(batches, "text"):
        texts = batch.column("text")
        data, begins = text_bytes(texts)
        words = split_words(texts)
        covered = _covered_words(batch, words.bounds)
        ends = np.append(words.starts[1:], len(data))
        filled = np.diff(words.bounds) > 0
        ends[words.bounds[1:][filled] - 1] = begins[1:][filled]
        change = np.zeros(len(data) + 1, np.int8)
        change[words.starts[covered]] += 1
        change[ends[covered]] -= 1
        kept = np.cumsum(change[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(kept)])[begins]
        text = pa.Array.from_buffers(pa.large_string(), batch.num_rows,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
        removed = np.concatenate([[0], np.cumsum(covered)])[words.bounds]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pc.if_else(texts.is_null(), None, text.cast(pa.string())),
             pa.array(np.diff(words.bounds)), pa.array(np.diff(removed))],
            ["row", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, text: str = "text", width: int = 35,
                   broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Cut every word covered by a ``width``-word window that occurs elsewhere.

    Elsewhere means at any other place, in the same text too; all occurrences
    go, the first included.  Windows are judged on the input.  Returns one row
    per input row with its columns, ``text`` without the repeats, and
    ``n_words`` and ``n_removed`` counted before the cut (replacing columns of
    those names).  A null text stays null and has no words; repeated rows are
    copies of each other, so their long passages go from all of them.

    Read ``docs`` from a table or checkpoint: a lost task is computed anew and
    must then find the same rows in the same order.
    """
    docs = docs.drop("n_words", "n_removed")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    texts = docs.select(F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("key"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    block = _block(width)
    anchors = _find(texts, block, block, size).checkpoint()
    repeats = _find(_with_ranges(texts, anchors, "inner", broadcast_limit), width, 1, size, True).checkpoint()
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(text).alias("text"),
                       F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("key"))
    cut = _with_ranges(rows, repeats, "left", broadcast_limit).drop("key")
    kind = cut.schema["row"].dataType.simpleString()
    done = cut.mapInArrow(_cut, f"row {kind}, text string, n_words long, n_removed long")
    return done.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns],
                       "n_words", "n_removed")
