"""Word splitting and window hashing over Arrow batches of texts.

These helpers run inside Spark tasks.  They work on slices of bounded size, so
a task's memory depends on its longest text and not on its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Space, and the control characters from tab to carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """The words of several texts: text i has words bounds[i] to bounds[i + 1].

    ``starts`` holds the byte at which each word starts in the joined texts.
    """

    words: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` text bytes, never inside a row.

    Arrow's allocator keeps what earlier slices used; a worker outlives its
    tasks, so that memory is given back before each slice and at the end.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            pa.default_memory_pool().release_unused()
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in a row, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[starts[0]: starts[-1]]
    return data, starts - starts[0]


def split_words(texts: pa.Array) -> Words:
    """The maximal runs of bytes other than white space, text by text."""
    data, starts = text_bytes(texts)
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(data)]
    first[heads] = inside[heads]
    begins = np.flatnonzero(first)
    bounds = np.searchsorted(begins, starts)
    kept = data[inside]
    offsets = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return Words(words, bounds, begins)


def joined_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with A-Z in lower case and a space after each word, and
    where each word starts (with the total length at the end)."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    starts = offsets + np.arange(len(words) + 1)
    spaced = np.full(starts[-1], 0x20, np.uint8)
    is_word = np.ones(len(spaced), bool)
    is_word[starts[1:] - 1] = False
    spaced[is_word] = data
    spaced[(spaced >= 0x41) & (spaced <= 0x5A)] += 0x20
    return spaced, starts


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64,
                        len(coded.dictionary))
    return table[coded.indices.to_numpy()] if len(table) else np.zeros(0, np.uint64)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, built by doubling spans."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    span, size, done, covered = hashes, 1, None, 0
    while True:
        if width & size:
            piece = span[covered: covered + count]
            done = piece if done is None else _join(done, piece)
            covered += size
        if covered == width:
            return done
        span = _join(span[:-size], span[size:])
        size *= 2


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words at which a window starts that ends in the same text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(len(ends)) + width <= ends)
