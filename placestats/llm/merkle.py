"""A Merkle manifest of a table: one digest that vouches for every row.

Each group of rows (say, a language) is a binary tree over the digests of its
rows, and the groups' roots are the leaves of one more tree.  Only every tenth
level is stored.  To prove a row, the levels between two stored ones are
computed again, subtree by subtree, the siblings on the row's way up are noted
and the rest is dropped.  A subtree between two stored levels has at most 1024
stored nodes at its foot, so tasks stay small however large a group is.

A digest is the lowercase hex SHA-256 of its inputs' concatenated text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.llm.positions import number_rows

# Levels from one stored level to the next.
STEP = 10

_PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """The digest of a row's values: each is its length in UTF-8 bytes, a colon
    and its text; nulls are a hyphen, so they differ from empty texts."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(nodes: list[str], width: int, step: int = STEP) -> list[list[str]]:
    """The given nodes and the levels above them, up to the next stored level or
    the top of the tree.

    ``nodes`` are a whole subtree's foot and ``width`` is the number of nodes on
    their level of the tree.  A node without a partner gets a parent of its own.
    """
    levels = [nodes]
    while width > 1 and len(levels) <= step:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i: i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
        width = (width + 1) // 2
    return levels


def _levels(width: int, step: int) -> int:
    """Stored levels above the lowest in a tree of ``width`` leaves."""
    count = 0
    while width > 1:
        width, count = -(-width // 2 ** step), count + 1
    return count


def _top(step: int) -> Callable:
    def run(key: tuple, nodes: pa.Table) -> pa.Table:
        tree, width, block = (k.as_py() for k in key)
        levels = climb(nodes.sort_by("position").column("hash").to_pylist(), width, step)
        return pa.table({"tree": [tree], "width": [-(-width // 2 ** step)], "position": [block], "hash": levels[-1]})

    return run


def _store(leaves: DataFrame, path: str, step: int) -> DataFrame:
    """Write a level of ``leaves`` (tree, width, position, hash, row) and every
    ``step``-th level above it; returns the highest, one node a tree."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/level=0")
    nodes = spark.read.parquet(f"{path}/level=0")
    for level in range(1, _levels(nodes.agg(F.max("width")).first()[0] or 0, step) + 1):
        (nodes.select("tree", "width", "position", "hash")
         .groupBy("tree", "width", F.shiftright("position", step).alias("block"))
         .applyInArrow(_top(step), "tree string, width long, position long, hash string")
         .write.parquet(f"{path}/level={level}"))
        nodes = spark.read.parquet(f"{path}/level={level}")
    return nodes.select("tree", "hash")


def _as_leaves(rows: DataFrame) -> DataFrame:
    """(tree, width, position, hash, row) from (tree, key, hash, row)."""
    placed = number_rows(rows, "tree", spread=["key", "hash"], order=["key", "hash"])
    return placed.select("tree", F.col("size").alias("width"), "position", "hash", "row")


def write_manifest(rows: DataFrame, path: str, group: str, key: str, digest: str = "digest",
                   step: int = STEP) -> None:
    """Store the manifest of ``rows`` in folder ``path``, every ``step``-th level of it.

    ``digest`` holds each row's digest (see :func:`row_digest`).  Rows of a
    ``group`` are ordered by ``key``, then digest; null groups and keys come first,
    and repeated rows are leaves of their own.  All columns of ``rows`` are kept
    with the leaves, but for those named like columns of a proof.  A table without
    rows has a manifest without leaves.
    """
    rows = rows.drop("path", "group_root", "root")
    spark = rows.sparkSession
    # The mark before a name puts null first and keeps the names' own order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    # Written first, so that looking for borders to sort by doesn't hash texts again.
    rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("hash"),
                F.struct(*columns).alias("row")).write.parquet(f"{path}/digests")
    tops = _store(_as_leaves(spark.read.parquet(f"{path}/digests")), f"{path}/rows", step)
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree").alias("row"))
    _store(_as_leaves(groups), f"{path}/groups", step)


def _siblings(step: int) -> Callable:
    """Adds the way to the root to the nodes at a subtree's foot."""
    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        levels = climb(nodes.column("hash").to_pylist(), nodes.column("width")[0].as_py(), step)
        count, rest = nodes.num_rows, above.column("path")[0].as_py()
        sides = np.full((2, count, len(levels) - 1 + len(rest)), "", object)
        for i, level in enumerate(levels[:-1]):
            at = np.arange(count) >> i
            odd = at % 2 == 1
            padded = np.array([*level, ""], object)
            sides[0, odd, i] = padded[at[odd] - 1]
            sides[1, ~odd, i] = padded[at[~odd] + 1]
        for i, pair in enumerate(rest, len(levels) - 1):
            sides[0, :, i], sides[1, :, i] = pair["left"], pair["right"]
        steps = pa.StructArray.from_arrays([pa.array(s.ravel(), pa.string()) for s in sides], ["left", "right"])
        path = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * sides.shape[2], pa.int32()), steps)
        same = {name: pa.repeat(above.column(name)[0], count) for name in ("group_root", "root")}
        return pa.table({"tree": nodes.column("tree"), "position": nodes.column("position"), "hash": nodes.column("hash"),
                         "row": nodes.column("row"), "path": path, **same})

    return run


def _descend(spark: SparkSession, path: str, tops: DataFrame, step: int) -> DataFrame:
    """The leaves under ``path`` with their ways to the root, level by level
    from those of the trees' own roots (tree, position, path, group_root, root)."""
    leaves = spark.read.parquet(f"{path}/level=0")
    row = leaves.schema["row"].dataType.simpleString()
    for level in reversed(range(max(1, _levels(leaves.agg(F.max("width")).first()[0] or 0, step)))):
        nodes = leaves if level == 0 else spark.read.parquet(f"{path}/level={level}").withColumn(
            "row", F.lit(None).cast(row))
        tops = (nodes.groupBy("tree", F.shiftright("position", step).alias("block"))
                .cogroup(tops.select("tree", "position", "path", "group_root", "root").groupBy("tree", "position"))
                .applyInArrow(_siblings(step), f"tree string, position long, hash string, row {row}, path {_PATH}, "
                                         "group_root string, root string"))
    return tops


def read_proofs(spark: SparkSession, path: str, step: int = STEP) -> DataFrame:
    """All rows of a manifest with their proofs: the columns given to
    :func:`write_manifest` (of the same ``step``), then ``path``, ``group_root`` and
    ``root``.

    ``path`` lists a row's siblings from the leaf to the root.  Each is on the
    left or on the right; both are empty where a node has no partner.
    """
    groups = f"{path}/groups/level="
    width = spark.read.parquet(f"{groups}0").agg(F.max("width")).first()[0] or 0
    root = spark.read.parquet(f"{groups}{_levels(width, step)}").select(
        "tree", F.lit(0).cast("long").alias("position"), F.array().cast(_PATH).alias("path"),
        F.col("hash").alias("group_root"), F.col("hash").alias("root"))
    tops = _descend(spark, f"{path}/groups", root, step).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
        F.col("hash").alias("group_root"), "root")
    return _descend(spark, f"{path}/rows", tops, step).select("row.*", "path", "group_root", "root")


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
