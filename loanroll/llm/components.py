"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanroll.llm.checkpoints import checkpointed


def _has_chains(edges: DataFrame) -> bool:
    """Whether some node hangs below two others, or below one that hangs itself; ``a`` hangs below ``b``."""
    ends = edges.selectExpr("inline(array(struct(a as node, 1 as hangs, 0 as holds), struct(b as node, 0 as hangs, 1 as holds)))")
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.agg(F.coalesce(F.max(F.col("hangs") + F.least("hangs", "holds")), F.lit(0))).first()[0] > 1


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for all nodes of edges ``a``, ``b``.

    Each step hangs every larger neighbour of a node, then every smaller one,
    below the smallest node around it. Components become stars after a number of
    steps that grows with the logarithm of their width. Only minima are computed
    per node, before rows are shuffled, so a node may have any number of edges.
    The steps end as soon as all components are stars: each one costs Spark's
    driver memory for its stages and tasks, however few edges there are.
    """
    edges = checkpointed(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    while _has_chains(edges):
        both = edges.selectExpr("inline(array(struct(a as a, b as b), struct(b as a, a as b)))")
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = checkpointed(
            small.selectExpr("inline(array(struct(a as a, m as b), struct(b as a, m as b)))").where("a <> b").distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
