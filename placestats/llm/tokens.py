"""Token ids of texts, with each distinct chunk of text encoded once.

Tokens of these vocabularies never reach from a visible character into the
white space after it.  A text is therefore cut before its white space, each
distinct chunk is encoded by the tokenizer's own library once, and the results
are joined back by position.  The table of chunks is kept between batches.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.words import BLANK, slices, text_bytes

# Chunks a worker remembers; once there are so many new ones, those not used
# since the last time are forgotten.
TABLE_SIZE = 300_000
BEGIN, END = 1, 2


LETTER, STOP = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
STOP[[*b",.!?;:"]] = True


def chunk_starts(data: np.ndarray, begins: np.ndarray, white: np.ndarray = BLANK, stops: bool = False) -> np.ndarray:
    """Where chunks start: at each text and at white space after a visible character.

    With ``stops`` also at punctuation after a letter, for tokenizers that keep
    letters apart from it.

    After bytes that may end a white space character beyond ASCII there is no
    cut, as its run could go on."""
    cut = np.zeros(len(data), bool)
    cut[1:] = white[data[1:]] & (data[:-1] > 0x20)
    wide = np.flatnonzero(cut[3:] & (data[2:-1] >= 0x80)) + 3
    before, lead = data[wide - 2], data[wide - 3]
    cut[wide[((before == 0xC2) & (data[wide - 1] <= 0xA0)) | ((lead >= 0xE1) & (lead <= 0xE3))]] = False
    if len(data) > 2 and cut[2] and data[0] == 0xC2:
        cut[2] = False
    if stops:
        cut[1:] |= LETTER[data[:-1]] & STOP[data[1:]]
    cut[begins[:-1][np.diff(begins) > 0]] = True
    return np.flatnonzero(cut)


class ChunkTable:
    """Remembers what ``encode`` makes of each distinct chunk."""

    def __init__(self, encode: Callable[[list[bytes]], list[tuple[bytes, ...]]], size: int = TABLE_SIZE):
        self.encode, self.size = encode, size
        self.known: dict[bytes, tuple[bytes, ...]] = {}
        self.older: dict[bytes, tuple[bytes, ...]] = {}

    def look_up(self, chunks: list[bytes]) -> list[tuple[bytes, ...]]:
        if len(self.known) > self.size:
            self.known, self.older = {}, self.known
        missing = [c for c in chunks if c not in self.known]
        self.known.update((c, self.older[c]) for c in missing if c in self.older)
        new = [c for c in missing if c not in self.older]
        self.known.update(zip(new, self.encode(new)))
        return [self.known[c] for c in chunks]


def _distinct(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    offsets = np.append(starts, len(data)).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _spell_out(values: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coded values one after the other, and where each starts and ends."""
    every = pa.array(values, pa.large_binary()).take(pa.array(codes))
    _, offsets, data = every.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[: len(codes) + 1]


@lru_cache(maxsize=2)
def byte_tokenizer(path: str):
    """A tokenizers file's encoder, on one thread as Spark spreads the work."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def byte_table(path: str) -> ChunkTable:
    tokenizer = byte_tokenizer(path)
    return ChunkTable(lambda chunks: [(array("I", e.ids).tobytes(),) for e in tokenizer.encode_batch_fast(
        [c.decode() for c in chunks], add_special_tokens=False)])


def encode_bytes(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids start."""
    data, begins = text_bytes(texts)
    starts = chunk_starts(data, begins, stops=True)
    codes, chunks = _distinct(data, starts)
    ids, offsets = _spell_out([v for v, in byte_table(path).look_up(chunks)], codes)
    return ids.view(np.uint32), offsets[np.searchsorted(starts, begins)] // 4


def piece_table(path: str) -> ChunkTable:
    """A new table of SentencePiece chunks; its memory is free again after the task."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())):
        raise ValueError(f"{path}: pieces cross white space, so words can't be encoded on their own")
    space = model.piece_to_id("▁")

    def encode(chunks: list[bytes]) -> list[tuple[bytes, bytes]]:
        texts = [c.decode() for c in chunks]
        # A chunk that is only the space in front of it is that space's piece.
        ids = [i if t else [space] for t, i in zip(texts, model.encode(texts, num_threads=1))]
        return [(array("I", i).tobytes(), b" " + t.encode()) for i, t in zip(ids, model.decode(ids))]

    # Its entries hold the decoded text too, and are quick to make again.
    return ChunkTable(encode, TABLE_SIZE // 3)


def _pieces(path: str) -> Callable:
    only_space = np.zeros(256, bool)
    only_space[0x20] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(path)
        for batch in slices(batches, "text"):
            data, begins = text_bytes(batch.column("text"))
            starts = chunk_starts(data, begins, only_space)
            first = np.searchsorted(starts, begins)
            # The library puts a space before every text, so chunks inside a
            # text are looked up without theirs.
            inner = np.ones(len(starts), bool)
            inner[first[:-1][np.diff(begins) > 0]] = False
            kept = np.ones(len(data), bool)
            kept[starts[inner]] = False
            codes, chunks = _distinct(data[kept], starts - np.concatenate([[0], np.cumsum(inner)])[:-1])
            values = table.look_up(chunks)
            ids, id_at = _spell_out([v[0] for v in values], codes)
            text, text_at = _spell_out([v[1] for v in values], codes)
            id_at, text_at = id_at[first], text_at[first]
            begin, end = (np.uint32(x).tobytes() for x in (BEGIN, END))
            ids, text = ids.tobytes(), text.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"),
                 pa.array([begin + ids[a:b] + end for a, b in zip(id_at, id_at[1:])], pa.binary()),
                 pa.array([text[a + 1:b].decode() for a, b in zip(text_at, text_at[1:])], pa.string())],
                ["row", "ids", "decoded"])

    return run


def encode_pieces(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the SentencePiece ids of each text from the begin
    to the end id as little-endian 32-bit integers, and ``decoded``, the text
    that those ids stand for.

    ``path`` names a model file that every executor can read.  A null or empty
    text has the begin and end ids only and decodes to an empty text.  Columns
    named ids and decoded are replaced.
    """
    docs = docs.drop("ids", "decoded")
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    done = rows.mapInArrow(_pieces(path), f"row {kind}, ids binary, decoded string")
    return done.select(*[F.col(f"row.`{c}`") for c in docs.columns], "ids", "decoded")
