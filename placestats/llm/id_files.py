"""Token ids in files of compressed planes.

A file row holds a chunk of whole texts in id order.  Its ids are cut into
blocks of fixed size; each block is transposed, so that the lowest bytes (or
bits) of all its ids come first, then the next ones, and every such plane is
compressed on its own.  High planes are nearly constant and take no space.
The other columns are the chunk's index, which can be read without the planes.
Spark writes the files, so they can be in any store, and a lost task leaves
nothing behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestats.llm.tokens import encode_bytes
from placestats.llm.words import slices

BLOCK = 1 << 16
# Text bytes whose ids make up a chunk.
CHUNK_BYTES = 8 << 20


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of up to ``BLOCK`` ids: 4 of bytes or 32 of bits."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1) if bits else rows.T
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _write(path: str, end: int, bits: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", CHUNK_BYTES):
            ids, at = encode_bytes(batch.column("text"), path)
            ids = np.insert(ids, at[1:], end)
            sizes = np.diff(at) + 1
            planes = [p for i in range(0, len(ids), BLOCK) for p in to_planes(ids[i: i + BLOCK], bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([before]), pa.array([len(ids)]),
                 pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), batch.column("id")),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([planes], pa.list_(pa.binary()))],
                ["shard", "before", "n_ids", "ids", "sizes", "planes"])
            before += len(ids)

    return run


def write_ids(docs: DataFrame, out: str, path: str, id: str = "doc_id", text: str = "text", end: int = 2,
              bits: bool = False) -> None:
    """Encode all texts with the byte-level tokenizer at ``path``, put ``end``
    after each and write them to folder ``out`` in ascending order of ``id``.

    Null and empty texts have the end id only; null ids come first and rows
    with equal ids in the order of their texts.
    """
    kind = docs.schema[id].dataType.simpleString()
    (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(_write(path, end, bits), "shard int, before long, n_ids long, "
                 f"ids array<{kind}>, sizes array<long>, planes array<binary>")
     .write.parquet(out))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            start, count = batch.column("start")[i].as_py(), batch.column("n_ids")[i].as_py()
            planes = batch.column("planes")[i].as_py()
            each = len(planes) // -(-count // BLOCK)
            data = b"".join(from_planes(planes[j: j + each], min(BLOCK, count - j // each * BLOCK)).tobytes()
                            for j in range(0, len(planes), each))
            at = np.concatenate([[0], np.cumsum(batch.column("sizes")[i].values.to_numpy())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids")[i].values, pa.array(at[:-1] + start),
                 pa.array([data[4 * a: 4 * b] for a, b in zip(at, at[1:])], pa.binary())],
                ["id", "start", "ids"])


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, ids) per text of a folder written by :func:`write_ids`.

    ``start`` counts the ids of all texts before it; ``ids`` holds the text's
    own, the end id included, as little-endian 32-bit integers.
    """
    chunks = spark.read.parquet(folder)
    # One row per file, so this window is small.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size")).select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("offset"))
    kind = chunks.schema["ids"].dataType.elementType.simpleString()
    return (chunks.join(F.broadcast(shards), "shard")
            .select((F.col("offset") + F.col("before")).alias("start"), "n_ids", "ids", "sizes", "planes")
            .mapInArrow(_read, f"id {kind}, start long, ids binary"))
