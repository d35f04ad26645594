"""Sorts, global ranks and top-k.

A top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k merged on one task (k rows each).  A rank over a whole table uses a
range-partitioned sort and per-partition offsets, so no single task ever
holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placestats.session import checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``; with ``rank_col`` their 1-based rank.

    ``order`` must be a total order (end with a unique key) for ties to be
    deterministic.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window sees at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order``, for any table size.

    The table is range-partitioned and sorted on ``order``; each row's rank
    is its position inside its partition plus the row count of all earlier
    partitions (a table with one row per partition).
    """
    checkpoint_dir(df.sparkSession)
    part = "_part"
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(part, F.spark_partition_id())
                   # position within the sorted partition, from the row's id
                   .withColumn("_pos", F.monotonically_increasing_id()
                               - F.shiftleft(F.col(part).cast("bigint"), 33) + 1))
    # Saved once: a second evaluation could place rows of equal order differently.
    sorted_df = sorted_df.checkpoint()
    sizes = sorted_df.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window is small.
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .select(part, "_offset")
    return (sorted_df.join(F.broadcast(offsets), part)
                     .withColumn(rank_col, (F.col("_pos") + F.col("_offset")).cast("bigint"))
                     .drop(part, "_pos", "_offset"))
