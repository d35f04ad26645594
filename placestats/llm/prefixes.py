"""The tree of all conversations' first turns, with totals over its subtrees.

Conversations that start with the same turns share a node for each of them; a
node is named by its least conversation and its depth.  Totals over subtrees
are summed by centroid decomposition: every large part of the tree is cut at a
node that leaves no piece with more than half of the turns, the pieces' totals
are added to the nodes between the cut and the part's top, and the pieces are
cut again.  Deep trees therefore take as few rounds as flat ones, and no task
needs more than one small part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.llm.positions import number_rows
from placestats.operators.joins import join_dimension
from placestats.session import scratch_path

# Turns of a conversation whose hashes are combined in one task.
BLOCK = 10_000
# Turns of all conversations in a part of the tree that need no further cut.
SMALL = 5_000
# Nodes summed by one task, small parts together.
TASK_NODES = 100_000


def _saved(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _beginnings(turns: DataFrame, block: int) -> DataFrame:
    """Every beginning of every conversation: (conv_id, depth, size, chars) and
    two hashes each of all its turns (a, b) and of those before the last one.

    Turns are hashed with their position, so hashes can be combined in any
    grouping: within blocks first, then over the blocks before.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    numbered = number_rows(
        turns.where("conv_id is not null").select("conv_id", "turn", role, text), "conv_id",
        spread=["turn", F.substring("role", 1, 50), F.substring("text", 1, 50)], order=["turn", "role", "text"],
        kept=[F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"), F.length("text").alias("chars")])
    place = F.floor(F.col("position") / block)
    hashed = numbered.select("conv_id", "position", "size", "chars", place.alias("block"),
                             F.xxhash64("position", "a").alias("a"), F.xxhash64("b", "position").alias("b"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("position")
    within = _saved(hashed.select("*", *[F.bit_xor(c).over(so_far).alias(f"{c}_all") for c in "ab"]), "turns")
    blocks = Window.partitionBy("conv_id").orderBy("block")
    # Only conversations longer than a block have rows here.
    before = within.where(F.col("position") % block == block - 1).select(
        "conv_id", (F.col("block") + 1).alias("block"), *[F.bit_xor(f"{c}_all").over(blocks).alias(f"{c}_old") for c in "ab"])
    whole = lambda c: F.col(f"{c}_all").bitwiseXOR(F.coalesce(f"{c}_old", F.lit(0)))
    return join_dimension(within, before, ["conv_id", "block"], "left").select(
        "conv_id", (F.col("position") + 1).alias("depth"), "size", "chars", whole("a").alias("a"), whole("b").alias("b"),
        whole("a").bitwiseXOR(F.col("a")).alias("a_up"), whole("b").bitwiseXOR(F.col("b")).alias("b_up"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL,
                block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has (conv_id, turn, role, text).  Turns are ordered by number,
    null first, then role and text; null roles and texts are empty, and
    repeated rows are turns of their own.  Rows without a conv_id don't count.
    ``conversations`` may name conversations in column ``conv_id``, so that those
    without any turn count as well.

    Nodes are (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_chars): the number of conversations that pass or end there, of nodes
    right below, of nodes in its subtree without any below, and, over its
    subtree, the characters of turns that need not be stored again for each
    further conversation.  The root has depth 0.  Ends are (member, conv_id,
    depth).  Without conversations both are empty.
    """
    steps = _beginnings(turns, block)
    ids = steps.where("depth = 1").select("conv_id", "size")
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id is not null").distinct()
        ids = named.join(ids, "conv_id", "full").select("conv_id", F.coalesce("size", F.lit(0)).alias("size"))
    ids = _saved(ids, "conversations")
    first, count, total = ids.agg(F.min("conv_id"), F.count(F.lit(1)), F.sum(F.col("size") + 1)).first()
    key = ["depth", "a", "b"]
    groups = _saved(steps.groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
        F.sum(F.col("size") - F.col("depth") + 1).alias("weight"), F.min("a_up").alias("a_up"), F.min("b_up").alias("b_up")),
        "prefixes")
    above = groups.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("a_up"), F.col("b").alias("b_up"),
                          F.col("node").alias("parent"))
    nodes = _saved(groups.join(above, ["depth", "a_up", "b_up"], "left").withColumn(
        "parent", F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("parent"))), "nodes")
    root = ids.sparkSession.range(1 if count else 0).select(
        F.lit(first).cast("long").alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"),
        F.lit(count).alias("n_convs"), F.lit(0).alias("chars"), F.lit(total).cast("long").alias("weight"))
    # Where each conversation passes: the node at each depth and the one above it.
    passes = _saved(steps.select("conv_id", "size", *key).join(nodes.select(*key, "node", "parent"), key)
                    .select("conv_id", "depth", "size", "node", "parent")
                    .unionByName(ids.select("conv_id", F.lit(0).cast("long").alias("depth"), "size",
                                            F.lit(first).cast("long").alias("node"), F.lit(None).cast("long").alias("parent"))),
                    "passes")
    tree = nodes.select(*root.columns).unionByName(root)
    children = tree.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    tree = _saved(tree.join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", "weight", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).cast("long").alias("saved")), "tree")
    sums = sum_subtrees(tree, passes, small)
    named = {"node": "conv_id", "parent": "parent_conv_id", "leaves_sum": "n_leaves", "saved_sum": "saved_chars"}
    return (tree.drop("leaves", "saved", "weight").join(sums, ["node", "depth"]).withColumnsRenamed(named),
            passes.where("depth = size").select(F.col("conv_id").alias("member"), F.col("node").alias("conv_id"), "depth"))


def sum_subtrees(tree: DataFrame, passes: DataFrame, small: int = SMALL) -> DataFrame:
    """(node, depth, leaves_sum, saved_sum): ``leaves`` and ``saved`` of ``tree``,
    summed over each node's subtree.

    ``weight`` is the number of turns in a node's subtree over all conversations.
    As it is known at the start, the centroid of a part is simply its deepest
    node with more than half of the weight at the part's top.
    """
    top, here = ["top", "top_depth"], ["node", "depth"]
    got = [F.lit(0).cast("long").alias(f"{c}_got") for c in ("leaves", "saved")]
    root = tree.where("depth = 0").agg(F.min("node")).first()[0]
    # Written, so that the planner sees a column to join by and not one constant.
    live = _saved(tree.select(*here, "parent", "n_convs", "weight", "leaves", "saved", *got, F.lit(root).cast("long").alias("top"),
                              F.lit(0).cast("long").alias("top_depth")), "parts")
    calm = []
    while True:
        large = live.where((F.col("node") == F.col("top")) & (F.col("depth") == F.col("top_depth"))
                           & (F.col("weight") > small)).select(*top, F.col("weight").alias("whole"))
        calm.append(join_dimension(live, large.select(*top), top, "left_anti"))
        if large.isEmpty():
            return _sum_parts(calm)
        busy = join_dimension(live, large, top)
        cuts = busy.where(2 * F.col("weight") > F.col("whole")).groupBy(*top).agg(
            F.max(F.struct("depth", "node", "weight")).alias("cut"))
        busy = join_dimension(busy.drop("whole"), cuts, top)
        # The node below the cut on the way to each node, if it lies below.
        below = passes.select(F.col("conv_id").alias("node"), (F.col("depth") - 1).alias("cut_depth"),
                              F.col("node").alias("next"), F.col("parent").alias("next_parent"))
        split = _saved(busy.withColumn("cut_depth", F.when(F.col("depth") > F.col("cut.depth"), F.col("cut.depth")))
                       .join(below, ["node", "cut_depth"], "left")
                       .withColumn("under", F.coalesce(F.col("next_parent") == F.col("cut.node"), F.lit(False)))
                       .withColumn("is_cut", (F.col("node") == F.col("cut.node")) & (F.col("depth") == F.col("cut.depth")))
                       .drop("next_parent", "cut_depth"), "split")
        totals = split.where("under or is_cut").groupBy(*top, "cut").agg(
            *[F.sum(c).alias(f"{c}_add") for c in ("leaves", "saved")])
        # From each cut up to its part's top, along a conversation that passes it.
        ways = join_dimension(passes.select("conv_id", F.col("depth").alias("d"), F.col("node").alias("n")),
                              totals.withColumn("conv_id", F.col("cut.node")), "conv_id").where(
            (F.col("d") <= F.col("cut.depth")) & (F.col("d") >= F.col("top_depth"))).select(
            F.col("n").alias("node"), F.col("d").alias("depth"), "leaves_add", "saved_add")
        added = lambda c: (F.col(f"{c}_got") + F.coalesce(f"{c}_add", F.lit(0))
                           - F.when(F.col("is_cut"), F.col(c)).otherwise(0)).alias(f"{c}_got")
        # A node that was cut out is a part of its own, without weight.
        apart = F.col("under") | F.col("is_cut")
        live = _saved(split.join(ways, here, "left").select(
            *here, "parent", "n_convs",
            F.when(F.col("is_cut"), 0).when(F.col("leaves_add").isNotNull(), F.col("weight") - F.col("cut.weight"))
            .otherwise(F.col("weight")).alias("weight"), "leaves", "saved", added("leaves"), added("saved"),
            F.when(F.col("under"), F.col("next")).when(F.col("is_cut"), F.col("node")).otherwise(F.col("top")).alias("top"),
            F.when(apart, F.col("cut.depth") + F.col("under").cast("long")).otherwise(F.col("top_depth")).alias("top_depth")),
            "parts")


def _sum_part(parts: pa.Table) -> pa.Table:
    """Subtree totals of small parts, from the deepest nodes up."""
    rows = parts.sort_by([("depth", "descending")])
    node, depth, parent, top, top_depth = (rows.column(c).to_pylist() for c in ("node", "depth", "parent", "top", "top_depth"))
    leaves, saved = rows.column("leaves").to_pylist(), rows.column("saved").to_pylist()
    index = {key: i for i, key in enumerate(zip(node, depth))}
    for i in range(len(node)):
        if (node[i], depth[i]) != (top[i], top_depth[i]):
            up = index[parent[i], depth[i] - 1]
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    more = [rows.column(f"{c}_got").to_pylist() for c in ("leaves", "saved")]
    return pa.table({"node": pa.array(node, pa.int64()), "depth": pa.array(depth, pa.int64()),
                     "leaves_sum": pa.array(map(sum, zip(leaves, more[0])), pa.int64()),
                     "saved_sum": pa.array(map(sum, zip(saved, more[1])), pa.int64())})


def _sum_parts(calm: list[DataFrame]) -> DataFrame:
    parts = calm[0]
    for more in calm[1:]:
        parts = parts.unionByName(more)
    parts = _saved(parts, "small-parts")
    tasks = 1 + parts.count() // TASK_NODES
    return parts.groupBy(F.pmod(F.xxhash64("top", "top_depth"), F.lit(tasks)).alias("task")).applyInArrow(
        _sum_part, "node long, depth long, leaves_sum long, saved_sum long")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node, over pieces of its list that follow each other."""
    last, state = None, hashlib.sha256()
    pack = lambda rows: pa.RecordBatch.from_pylist([{"conv_id": n, "depth": d, "sha256": s} for (n, d), s in rows],
                                                   pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("sha256", pa.string())]))
    for batch in batches:
        done = []
        for key, piece in zip(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth"))), batch.column("piece").to_pylist()):
            if key != last:
                if last:
                    done.append((last, state.hexdigest()))
                last, state = key, hashlib.sha256(piece.encode())
            else:
                state.update(f",{piece}".encode())
        yield pack(done)
    if last:
        yield pack([(last, state.hexdigest())])


def member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, sha256) per node with ends: the digest of the members that
    end there, as decimal numbers in ascending order, joined by commas.

    Lists are put together in pieces of at most 65,536 ids and hashed piece
    after piece, so a node with very many members needs no more memory.
    """
    piece = F.shiftright("member", 16).alias("piece_no")
    return (ends.groupBy("conv_id", "depth", piece)
            .agg(F.array_join(F.array_sort(F.collect_list("member")), ",").alias("piece"))
            .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece_no")
            .select("conv_id", "depth", "piece").mapInArrow(_hash_lists, "conv_id long, depth long, sha256 string"))
