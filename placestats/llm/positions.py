"""Positions of rows in an order, for groups of any size.

Rows are sorted over all partitions and counted where they lie.  Only groups
that cross from one partition into the next need a correction, and there are
fewer of those than partitions, so no task ever has to hold a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.operators.joins import join_dimension
from placestats.session import scratch_path


def _count_up(group: str) -> Callable:
    """Number sorted rows from 0 within each run of equal ``group`` values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(group)
            codes = keys.dictionary_encode().indices.to_numpy()
            heads = np.append(0, np.flatnonzero(np.diff(codes)) + 1)
            place = np.arange(len(codes)) - np.repeat(heads, np.diff(np.append(heads, len(codes))))
            if keys[0].as_py() == last:
                place[: heads[1] if len(heads) > 1 else None] += seen
            last, seen = keys[-1].as_py(), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(codes), part)), pa.array(place)],
                [*batch.schema.names, "part", "position"])

    return run


def number_rows(rows: DataFrame, group: str, spread: list, order: list, kept: list | None = None) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within each ``group``, and the
    group's ``size``.

    ``group`` must not be null.  Rows are dealt to partitions by the group and
    ``spread`` and sorted by the group and ``order``, of which ``spread`` must be
    a coarser form.  Columns other than the group and those in ``kept`` (default:
    all) go after sorting.  What is left is written to the shared folder once, so
    that positions stay as they are when tasks are repeated.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "numbered")
    ordered = rows.repartitionByRange(group, *spread).sortWithinPartitions(group, *order)
    if kept is not None:
        ordered = ordered.select(group, *kept)
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    ordered.mapInArrow(_count_up(group), f"{kind}, part long, position long").write.parquet(path)
    numbered = spark.read.parquet(path)
    runs = numbered.groupBy(group, "part").agg((F.max("position") + 1).alias("n"))
    split = runs.groupBy(group).agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select(group)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most two rows for each border between partitions.
    shift = runs.join(F.broadcast(split), group).select(group, "part", F.sum("n").over(earlier).alias("before"))
    placed = numbered.join(F.broadcast(shift), [group, "part"], "left").select(
        *ordered.columns, (F.col("position") + F.coalesce("before", F.lit(0))).alias("position"))
    return join_dimension(placed, runs.groupBy(group).agg(F.sum("n").alias("size")), group)
