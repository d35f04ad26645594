"""Global ranks over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from placestats.operators.ranking import global_rank


def test_ranks_are_complete_with_further_columns(spark):
    rows = spark.range(1_000_000).select((F.col("id") % 1000).alias("size"), F.col("id"), F.rand(3).alias("other"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        ranked = global_rank(rows, [F.col("size").desc()])
        seen = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(seen) == (1_000_000, 1, 1_000_000)
    spark.conf.unset("spark.sql.exchange.reuse")
