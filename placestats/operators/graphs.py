"""Hierarchies and graphs: URL ancestors, tag co-occurrence, connected
components and PageRank.

Iterative algorithms keep their state in DataFrames and cut the lineage each
round with a reliable checkpoint in the cluster's shared checkpoint folder,
so a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from placestats.functions.tags import tag_list
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, join_dimension
from placestats.operators.places import latest_version
from placestats.operators.shared_visitors import PART, SharedVisitors
from placestats.session import remove_scratch, scratch_path


# URL hierarchy ----------------------------------------------------------------

def listed_urls(places: DataFrame) -> DataFrame:
    """(place_id, url) of every distinct place_id (all types), from its
    greatest (place_url, place_name, place_type_id) row, outer ``/`` removed;
    empty URLs are left out."""
    return (latest_version(places)
            .select("place_id", F.regexp_replace("place_url", r"\A/+|/+\z", "").alias("url"))
            .where(F.col("url") != ""))


def listed_prefixes(places: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(place_id, depth, ancestor_id, ancestor_url) for every proper
    whole-segment prefix of a place's URL that is some place's URL.

    ``depth`` is the number of segments dropped; when several places share a
    URL the least place_id stands for it.  Each place explodes only its own
    prefixes (bounded by its URL depth), then one equi-join finds the listed
    ones.
    """
    urls = listed_urls(places)
    index = urls.groupBy(F.col("url").alias("ancestor_url")).agg(F.min("place_id").alias("ancestor_id"))
    seg = F.split("url", "/")
    cands = (urls.withColumn("_n", F.size(seg))
                 .where(F.col("_n") >= 2)
                 .select("place_id", "_n", F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("_i"),
                         seg.alias("_seg"))
                 .select("place_id", (F.col("_n") - F.col("_i")).cast("int").alias("depth"),
                         F.array_join(F.slice("_seg", 1, F.col("_i")), "/").alias("ancestor_url")))
    return join_dimension(cands, index, "ancestor_url", limit=limit) \
        .select("place_id", "depth", "ancestor_id", "ancestor_url")


def nearest_listed_ancestor(places: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """For each place with a URL, its nearest ancestor that has its own row
    (nulls when none)."""
    nearest = (listed_prefixes(places, limit).groupBy("place_id")
               .agg(F.min(F.struct("depth", "ancestor_id", "ancestor_url")).alias("_a")))
    return (listed_urls(places).select("place_id").join(nearest, "place_id", "left")
            .select("place_id", F.col("_a.ancestor_id").alias("ancestor_id"),
                    F.col("_a.ancestor_url").alias("ancestor_url"), F.col("_a.depth").alias("depth")))


def place_ancestor_closure(places: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """All (place, ancestor) pairs of the parent links, with their distance.

    A place's parent is its nearest listed prefix, and that ancestor's own
    parent is the next listed prefix of the same URL; so the ancestors are
    exactly the listed prefixes, and the distance is the prefix's position,
    longest first.  No iteration is needed.
    """
    pre = listed_prefixes(places, limit)
    w = Window.partitionBy("place_id").orderBy("depth")
    return pre.withColumn("distance", F.row_number().over(w).cast("int")) \
              .select("place_id", "ancestor_id", "distance")


# Tag co-occurrence ----------------------------------------------------------------

def tag_sets(photos: DataFrame) -> DataFrame:
    """One sorted array of distinct tags per photo row (repeated rows stay)."""
    return photos.select(F.array_sort(F.array_distinct(tag_list("tags"))).alias("tag_set"))


def tag_pair_counts(photos: DataFrame, min_photos: int, block: int = 256) -> DataFrame:
    """(tag_a, tag_b, photo_count) for tag pairs used together on at least
    ``min_photos`` photo rows, tag_a < tag_b.

    Rows with the same tag set are counted together first (a hot set is
    combined map-side), then each distinct set emits its pairs weighted by
    its number of rows; long sets are split into blocks of pairs spread over
    the cluster (:func:`_block_pairs`).
    """
    sets = (tag_sets(photos).where(F.size("tag_set") >= 2)
            .groupBy("tag_set").agg(F.count(F.lit(1)).alias("copies")))
    pairs = _block_pairs(sets, "tag_set", "tag_set", block, carry=("copies",))
    return (pairs.groupBy(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"))
                 .agg(F.sum("copies").cast("bigint").alias("photo_count"))
                 .where(F.col("photo_count") >= min_photos))


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """(a, b, least) with the least of a and its b's on every row (a, b)."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the least node of its connected
    component, over an undirected edge list; edges with a null end are left out.

    Each round rewires the links in two steps: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows.  The links
    end up as one star per component, after a number of rounds that grows with
    the logarithm of the longest path.  Rounds stop only when no link changes;
    each is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    run = scratch_path(spark, "components")
    known = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().checkpoint()
    links, before, round_no = known, None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = _smallest_neighbour(both if round_no else both.distinct()).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        stars = _smallest_neighbour(down)
        rewired = (stars.select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .unionByName(stars.select("a", F.col("least").alias("b")))
                        .where("a > b").distinct())
        # One job per round: the links are written (cutting the lineage) and
        # summed up during the write, to see whether any has changed.
        seen, path = Observation("links"), f"{run}/round={round_no}"
        rewired.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")
                        ).write.parquet(path)
        links, after = spark.read.schema(rewired.schema).parquet(path), (seen.get["n"], seen.get["sum"])
        if round_no > 0:
            remove_scratch(spark, f"{run}/round={round_no - 1}")
        if after == before or not after[0]:
            break
        before, round_no = after, round_no + 1
    alone = known.where("a = b").select(F.col("a").alias("node")).distinct().join(
        links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))), "node", "left_anti")
    roots = links.select(F.col("b").alias("node")).distinct().unionByName(alone)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def tag_graph_components(photos: DataFrame, min_photos: int = 20) -> DataFrame:
    """Tags linked by co-use on at least ``min_photos`` rows, grouped into
    connected components named by their least tag, with the component size."""
    edges = tag_pair_counts(photos, min_photos).select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


# Locality graph ----------------------------------------------------------------

def _block_pairs(lists: DataFrame, key: str, items: str, block: int,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """(a, b, *carry) for every pair a < b of each sorted, distinct ``items`` list.

    A long list is cut into blocks of ``block`` items and every pair of
    blocks becomes its own row, which holds only those two blocks and is sent
    to a task of its own before the pairs are formed, so one owner with a very long list is many small tasks instead of
    one huge one.
    """
    n_blocks = F.ceil(F.size(items) / F.lit(block)).cast("int")
    ids = F.sequence(F.lit(0), n_blocks - 1)
    block_pairs = F.flatten(F.transform(ids, lambda i: F.transform(
        F.filter(ids, lambda j: j >= i), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    rows = (lists.select(*dict.fromkeys([key, items]), *carry, F.explode(block_pairs).alias("bp"))
                 .select(*carry, F.xxhash64(key, "bp").alias("spread"),
                         F.slice(items, F.col("bp.i") * block + 1, block).alias("x"),
                         F.slice(items, F.col("bp.j") * block + 1, block).alias("y"),
                         (F.col("bp.i") == F.col("bp.j")).alias("same"))
                 .repartition("spread"))
    within = F.flatten(F.transform(F.col("x"), lambda a, k: F.transform(
        F.slice(F.col("x"), k + 2, F.size(F.col("x"))), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    across = F.flatten(F.transform(F.col("x"), lambda a: F.transform(
        F.col("y"), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = rows.select(*carry, F.explode(F.when(F.col("same"), within).otherwise(across)).alias("p"))
    return pairs.select(F.col("p.a").alias("a"), F.col("p.b").alias("b"), *carry)


def shared_visitor_edges(visits: DataFrame, min_shared: int = 3, block: int = PART) -> DataFrame:
    """(src, dst, weight): ordered pairs of different locality URLs sharing at
    least ``min_shared`` distinct photographers, counted in blocks of about
    ``block`` times ``block`` localities."""
    shared = SharedVisitors(visits, min_shared, block)
    name = lambda end: shared.numbers.select(F.col("node").alias(f"_{end}"), F.col("locality_url").alias(end))
    edges = shared.edges().withColumnsRenamed({"src": "_src", "dst": "_dst"})
    return join_dimension(join_dimension(edges, name("src"), "_src"), name("dst"), "_dst").select("src", "dst", "weight")


def _write_round(ranks: DataFrame, path: str) -> tuple[DataFrame, float]:
    """Write one round's ranks to ``path`` and read them back.

    The write cuts the lineage (a lost executor costs at most one round), and
    the rank held by nodes without out-edges is observed while writing, in the
    same job; the write is the job's final stage, so each task counts once.
    """
    seen = Observation("dangling")
    held = F.coalesce(F.sum(F.when(F.col("_W") == 0, F.col("rank_score"))), F.lit(0.0)).alias("D")
    ranks.observe(seen, held).write.parquet(path)
    return ranks.sparkSession.read.parquet(path), float(seen.get["D"])


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 30,
             node: str = "node") -> DataFrame:
    """Weighted PageRank: r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/W(a) + D/N),
    with D the rank held by nodes without out-edges; start 1/N.

    ``nodes`` has column ``node``; ``edges`` has src, dst, weight.
    """
    links = edges.select("src", "dst", "weight").checkpoint()

    def flow(sent: DataFrame) -> DataFrame:
        return links.join(sent.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("amount") * F.col("weight")).alias("flow"))

    weights = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").cast("double").alias("_W"))
    return _ranked(nodes.select(F.col(node).alias("node")).distinct(), weights, flow, damping, iterations)


def _ranked(nodes: DataFrame, weights: DataFrame, flow: Callable[[DataFrame], DataFrame],
            damping: float, iterations: int) -> DataFrame:
    """PageRank of ``nodes``, whose out-edges weigh ``weights`` (node, _W) in all.

    ``flow`` takes (node, amount) and returns (node, flow): the amounts sent along
    the edges, times their weights.  Each round is one job: the flow is unioned with
    the current rank table and summed per node in a single (map-side combined)
    shuffle, and the result is written to the shared checkpoint folder.
    """
    spark = nodes.sparkSession
    run = scratch_path(spark, "pagerank")
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank_score"))
    start = join_dimension(nodes, weights, "node", "left").select(
        "node", F.coalesce("_W", F.lit(0.0)).alias("_W"), F.lit(1.0 / n).alias("rank_score"))
    ranks, dangling = _write_round(start, f"{run}/round=0")
    # The ranks (one row per node) are the side that is copied to every executor;
    # the links stay where their files are.
    near = F.broadcast if fits_broadcast(ranks) else lambda rows: rows
    for round_no in range(1, iterations + 1):
        sent = near(ranks.where("_W > 0").select("node", (F.col("rank_score") / F.col("_W")).alias("amount")))
        summed = (ranks.select("node", "_W", F.lit(0.0).alias("_c"))
                       .unionByName(flow(sent).select("node", F.lit(None).cast("double").alias("_W"), F.col("flow").alias("_c")))
                       .groupBy("node").agg(F.max("_W").alias("_W"), F.sum("_c").alias("_in"))
                       .where(F.col("_W").isNotNull()))
        step = summed.select("node", "_W",
                             (F.lit((1 - damping) / n) + damping * (F.col("_in") + F.lit(dangling / n)))
                             .alias("rank_score"))
        ranks, dangling = _write_round(step, f"{run}/round={round_no}")
        # The new round was read back; nothing reads the one before it.
        remove_scratch(spark, f"{run}/round={round_no - 1}")
    return ranks.select("node", "rank_score")


def locality_shared_visitor_rank(visits: DataFrame, min_shared: int = 3, iterations: int = 30) -> DataFrame:
    """PageRank of locality URLs over the shared-photographer graph."""
    shared = SharedVisitors(visits.where(F.col("owner") != ""), min_shared)
    weights = shared.flow(shared.numbers.select("node", F.lit(1.0).alias("amount"))).groupBy("node").agg(F.sum("flow").alias("_W"))
    ranks = _ranked(shared.numbers.select("node"), weights, shared.flow, 0.85, iterations)
    return join_dimension(ranks, shared.numbers, "node").select("locality_url", "rank_score")
