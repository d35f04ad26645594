"""Benchmark passages inside texts, found by shared q-grams and verified.

An item is cut into one piece more than it may have edits, so a passage within
the budget keeps at least one piece whole.  The rarest q-gram of each piece is
looked up in the texts; what many items share, such as a common preamble, is
therefore hardly ever looked up.  Around every hit, short q-grams are counted in
a band of diagonals (place in the text less place in the item), bands are
dropped that share fewer than the budget must leave, and the rest are aligned
within the band, many at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from placestats.llm.words import hash_windows, hash_words, joined_words, slices, split_words, window_starts

Q = 12
# Edits allowed per character of an item.
ERRORS = 0.05
# Bytes of items that are indexed at once; more take further passes.
INDEX_BYTES = 8 << 20
# Characters from which an item is long enough to drop the texts that hold it.
LEAST_DROP = 20
_SIEVE_BITS = 22
_SLICE_BYTES = 2 << 20
# Length of the q-grams counted in a band, and cells of a batch of bands.
_SHORT, _CELLS = 4, 2 << 20
# Bytes of letters and digits; all beyond ASCII count as such.
_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _fours(data: np.ndarray) -> np.ndarray:
    """The four bytes from each position on, as one number."""
    return np.lib.stride_tricks.as_strided(data, (max(len(data) - 3, 0), 4), (1, 1)).copy().view("<u4").ravel()


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    four = _fours(data).astype(np.uint64)
    count = len(data) - Q + 1
    mixed = four[:count] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= four[4: 4 + count] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed += four[8: 8 + count]
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def budget(length: int) -> int:
    """Edits allowed in an item, few enough for at least one shared q-gram."""
    return min(int(length * ERRORS), (length - Q) // Q)


def _letters(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a letter or digit."""
    letter = _LETTER[data]
    # General punctuation, such as curly quotes and dashes.
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] | 1 == 0x81))
    letter[marks[:, None] + np.arange(3)] = False
    return letter


def _batches(size: np.ndarray) -> Iterator[slice]:
    """Cut rows of the given sizes into runs of about ``_CELLS``."""
    part = np.cumsum(size) // _CELLS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


class Index:
    """One q-gram of every piece of some items, sorted, with a sieve in front."""

    def __init__(self, items: list[bytes]):
        self.length = np.array([len(i) for i in items])
        self.budget = np.array([budget(len(i)) for i in items])
        self.begin = np.append(0, np.cumsum(self.length))
        self.data = np.frombuffer(b"".join(items), np.uint8)
        grams = _grams(self.data)
        item = np.repeat(np.arange(len(items)), self.length)[: len(grams)]
        place = np.arange(len(grams)) - self.begin[item]
        piece = lambda at: at * (self.budget[item] + 1) // self.length[item]
        inside = np.flatnonzero((place + Q <= self.length[item]) & (piece(place) == piece(place + Q - 1)))
        item, place, pieces = item[inside], place[inside], piece(place)[inside]
        _, same, count = np.unique(grams[inside], return_inverse=True, return_counts=True)
        starts = np.flatnonzero(np.append(True, (np.diff(item) != 0) | (np.diff(pieces) != 0)))
        rarest = np.minimum.reduceat(count[same] * len(inside) + np.arange(len(inside)), starts) % len(inside)
        order = rarest[np.argsort(grams[inside][rarest], kind="stable")]
        self.grams, self.item, self.place = grams[inside][order], item[order], place[order]
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.grams >> np.uint64(64 - _SIEVE_BITS)] = True

    def bands(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows of text, item and first diagonal for all bands with a hit.

        A band has one diagonal more than the item's budget; a passage that
        starts in it strays by at most the budget to either side."""
        grams = _grams(data)
        at = np.flatnonzero(self.sieve[grams >> np.uint64(64 - _SIEVE_BITS)])
        low = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], side="right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, item = np.repeat(at, count), self.item[entry]
        width = self.budget[item] + 1
        rows = np.stack([np.searchsorted(bounds, at, side="right") - 1, item, (at - self.place[entry]) // width * width])
        rows = rows[:, np.lexsort((rows[2], rows[0], item, width))]
        return rows[:, np.append(True, (np.diff(rows) != 0).any(axis=0))[: rows.shape[1]]]

    def promising(self, bands: np.ndarray, padded: np.ndarray, pad: int) -> np.ndarray:
        """The bands that share enough short q-grams.  As these don't overlap in
        the item, each edit costs one at most."""
        fours, own = _fours(padded), _fours(np.append(self.data, np.zeros(3, np.uint8)))
        count, kept = self.length[bands[1]] // _SHORT, []
        for part in _batches(count):
            item, n = bands[1, part], count[part]
            starts = np.cumsum(n) - n
            place = (np.arange(n.sum()) - np.repeat(starts, n)) * _SHORT
            wanted, most = own[np.repeat(self.begin[item], n) + place], int(self.budget[item].max())
            at, shared = np.repeat(bands[2, part] + pad - most, n) + place, np.zeros(len(place), bool)
            for shift in range(3 * most + 1):
                shared |= fours[at + shift] == wanted
            kept.append(np.add.reduceat(shared, starts, dtype=np.int64) >= n - self.budget[item])
        return bands[:, np.concatenate([np.zeros(0, bool), *kept])]

    def align(self, bands: np.ndarray, padded: np.ndarray, edge: np.ndarray, pad: int, bounds: np.ndarray) -> np.ndarray:
        """The fewest edits between each band's item and whole words of its text,
        or more than the budget."""
        result, far = [], 1 << 14
        for part in _batches((self.length + 3 * self.budget + 1)[bands[1]]):
            text, item, first = bands[:, part]
            most, longest = int(self.budget[item].max()), int(self.length[item].max())
            width = 3 * most + 1
            at = (first - most)[:, None] + np.arange(longest + width + 1)
            out = (at < bounds[text][:, None]) | (at >= bounds[text + 1][:, None])
            letters, edges = padded[at + pad], edge[at + pad] & ~out
            letters[out] = 0
            own = self.data[np.minimum(self.begin[item][:, None] + np.arange(longest), len(self.data) - 1)]
            best, steps = np.full(len(item), far), np.arange(width, dtype=np.int32)
            live, costs = np.arange(len(item)), np.where(edges[:, :width], 0, far).astype(np.int32)
            for i in range(longest):
                below = np.full_like(costs, far)
                below[:, :-1] = costs[:, 1:] + 1
                costs = np.minimum(costs + (letters[live, i: i + width] != own[live, i: i + 1]), below)
                costs = np.minimum.accumulate(costs - steps, axis=1) + steps
                done = self.length[item[live]] == i + 1
                if done.any():
                    ends = np.where(edges[live[done], i + 1: i + 1 + width], costs[done], far)
                    best[live[done]] = ends.min(axis=1)
                going = ~done & (costs.min(axis=1) <= most) if i % 8 == 7 or done.any() else None
                if going is not None and not going.all():
                    live, costs = live[going], costs[going]
                    if not len(live):
                        break
            result.append(best)
        return np.concatenate([np.zeros(0, int), *result])

    def found(self, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """{(text, item): edits} of texts that start at ``bounds`` in data."""
        bands = self.bands(data, bounds)
        if not bands.shape[1]:
            return {}
        pad = int(self.length.max() + 4 * self.budget.max()) + 8
        padded = np.pad(data, pad)
        letter = _letters(padded)
        edge = np.append(True, ~(letter[1:] & letter[:-1]))
        bands = self.promising(bands, padded, pad)
        edits = self.align(bands, padded, edge, pad, bounds)
        result: dict[tuple[int, int], int] = {}
        for n, t, i in sorted(zip(edits.tolist(), bands[0].tolist(), bands[1].tolist()), reverse=True):
            if n <= self.budget[i]:
                result[t, i] = n
        return result


def _units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the runs of letters and digits, every other
    mark being one on its own."""
    letter, inside = _letters(data), data != 0x20
    first = inside.copy()
    first[1:] &= ~(letter[1:] & letter[:-1])
    kept = data[inside]
    offsets = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int64)
    return hash_words(pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(kept)])), np.flatnonzero(first)


class ShortItems:
    """Items too short for a q-gram, found unedited between word bounds."""

    def __init__(self, items: list[bytes]):
        self.items = items
        hashes = [_units(np.frombuffer(i, np.uint8))[0] for i in items]
        self.windows: dict[int, dict[int, list[int]]] = {}
        for i, mine in enumerate(hashes):
            self.windows.setdefault(len(mine), {}).setdefault(int(hash_windows(mine, len(mine))[0]), []).append(i)

    def found(self, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """{(text, item): 0} of texts that start at ``bounds`` in data."""
        hashes, starts = _units(data)
        firsts = np.searchsorted(starts, bounds)
        result: dict[tuple[int, int], int] = {}
        for size, known in self.windows.items():
            at = window_starts(firsts, size)
            windows = hash_windows(hashes, size)[at]
            hits = np.flatnonzero(np.isin(windows, np.array(list(known), np.uint64)))
            places = starts[at[hits]]
            texts = np.searchsorted(bounds, places, side="right") - 1
            for text, place, window in zip(texts.tolist(), places.tolist(), windows[hits].tolist()):
                for i in known[window]:
                    # The same words may be spaced in another way.
                    if (text, i) not in result and data[place: place + len(self.items[i])].tobytes() == self.items[i]:
                        result[text, i] = 0
        return result


def _found(finders: list[tuple[Index | ShortItems, list]], texts: pa.Array) -> list[tuple]:
    """(text, item's id, edits) for every item in one of the texts."""
    words = split_words(texts)
    data, starts = joined_words(words.words)
    return [(t, number, n) for finder, numbers in finders
            for (t, i), n in finder.found(data, starts[words.bounds]).items() for number in numbers[i]]


def _search(finders: list, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            found = _found(finders, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([t for t, _, _ in found], pa.int64())),
                 pa.array([i for _, i, _ in found], kind), pa.array([n for _, _, n in found], pa.int32())],
                ["id", "item", "edits"])

    return run


def _without(finders: list, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, _SLICE_BYTES):
            clean = np.ones(batch.num_rows, bool)
            clean[[t for t, _, _ in _found(finders, batch.column(text))]] = False
            yield batch.filter(pa.array(clean))

    return run


def _blocks(benchmark: DataFrame, item: str, item_text: str, least: int = 1) -> Iterator[list[tuple[Index | ShortItems, list]]]:
    """Finders of the items of at least ``least`` characters and the ids of each
    distinct text, in blocks of bounded size."""
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where(
        "text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // INDEX_BYTES
    for block in range(blocks):
        known: dict[bytes, list] = {}
        for row in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("text", "item").collect():
            text = joined_words(split_words(pa.array([row.text])).words)[0].tobytes().rstrip()
            if len(text.decode()) >= least:
                known.setdefault(text, []).append(row.item)
        parts = [(Index, [t for t in known if len(t) >= Q]), (ShortItems, [t for t in known if len(t) < Q])]
        if finders := [(kind(part), [known[t] for t in part]) for kind, part in parts if part]:
            yield finders


def find_benchmarks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item_id, edits) for every benchmark item that a text contains whole
    with at most ``ERRORS`` edits per character, case and white space aside.

    An item is compared with whole words of the text, and one below ``Q`` bytes
    must stand there unedited.  Null and empty texts contain nothing, and null and empty items are in no text.
    Repeated rows of ``docs`` are reported each.  The items are indexed in
    blocks of bounded size, each matched with all texts.
    """
    schema = f"id {docs.schema[id].dataType.simpleString()}, item {benchmark.schema[item].dataType.simpleString()}, edits int"
    kind = to_arrow_type(benchmark.schema[item].dataType)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    passes = [texts.mapInArrow(_search(finders, kind), schema) for finders in _blocks(benchmark, item, item_text)]
    found = reduce(DataFrame.unionByName, passes) if passes else docs.sparkSession.createDataFrame([], schema)
    return found.select(F.col("id").alias(id), F.col("item").alias("item_id"), "edits")


def drop_benchmarks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                    item: str = "item_id", item_text: str = "text", least: int = LEAST_DROP) -> DataFrame:
    """The rows of ``docs`` whose own text contains no benchmark item, as
    :func:`find_benchmarks` finds them, whatever their ids.

    Items under ``least`` characters, such as one-word answers, drop nothing."""
    for finders in _blocks(benchmark, item, item_text, least):
        docs = docs.mapInArrow(_without(finders, text), docs.schema)
    return docs
