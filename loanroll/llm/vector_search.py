"""Exact top-k search by inner product with cover trees of queries and vectors.

Vectors are dealt to cells around pivots, the top level of the cover tree, and
large cells are cut into blocks. Each task builds a tree of one block's vectors
and one of the queries sent there, and searches both together. Queries first
visit the cell that promises the largest products. The k-th best score found
there rules out all cells whose radius is too small for a better one; queries
then visit only the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanroll.llm.checkpoints import checkpointed
from loanroll.llm.cover_tree import dual_search, farthest_first, nearest
from loanroll.llm.samples import hash_sample

PIVOTS = 64
#: About how many vectors are read to choose the pivots. Any choice gives exact results.
PIVOT_SAMPLE = 10_000
BLOCK_VECTORS = 20_000

HITS = "query_id bigint, vec_id bigint, score bigint"


def quantised(embedding: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    parts = F.transform(embedding, lambda x: x.cast("double"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(parts, odd), F.transform(parts, lambda x: F.floor(x * scale).cast("double")))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors count as ending in zeros."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(rows), width))
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row, the k other rows of largest inner product.

    ``vectors`` has ``vec_id`` (unique) and ``vector``, an array of whole numbers as
    doubles; rows where it is null or empty take no part. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties going to the smaller id; fewer
    than k rows for a query if there are fewer others.
    """
    vectors = vectors.where(F.size("vector") > 0).select("vec_id", "vector", is_query.alias("asks"))
    width = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    sample = hash_sample(vectors, "vec_id", PIVOT_SAMPLE).select("vector").toArrow()["vector"]
    if not len(sample):
        return vectors.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")
        )
    points = _matrix(sample, width)
    pivots = points[farthest_first(points, PIVOTS)]

    def place(rows: pa.Array) -> pa.Array:
        own = _matrix(rows, width)
        cell = nearest(own, pivots)
        distance = np.sqrt(((own - pivots[cell]) ** 2).sum(1))
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(distance)], ["cell", "distance"])

    place.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    placed = checkpointed(
        vectors.withColumn("at", F.arrow_udf(place, "cell int, distance double")("vector")).select(
            "vec_id", "vector", "asks", "at.cell", "at.distance"
        )
    )
    # One row per pivot.
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).orderBy("cell").collect()
    at = np.array([c.cell for c in cells])
    centers, radii = pivots[at], np.array([c.radius for c in cells])
    blocks = F.create_map(*(F.lit(int(x)) for c in cells for x in (c.cell, -(-c.n // BLOCK_VECTORS))))
    stored = placed.select(
        F.col("vec_id").alias("id"),
        F.col("vector").alias("stored"),
        F.col("cell").alias("stored_cell"),
        F.pmod(F.xxhash64("vec_id"), blocks[F.col("cell")]).cast("int").alias("stored_block"),
    )

    def promising(rows: pa.Array, least: pa.Array) -> pa.Array:
        """The best cell of queries without a score yet; for the others, all further cells that can reach theirs."""
        own = _matrix(rows, width)
        most = own @ centers.T + np.sqrt((own**2).sum(1))[:, None] * radii
        first = most.argmax(1)
        known = least.to_numpy(zero_copy_only=False).astype(float)
        return pa.array(
            [at[[f]] if np.isnan(s) else at[(m + 1e-3 >= s) & (np.arange(len(at)) != f)] for m, f, s in zip(most, first, known)],
            pa.list_(pa.int32()),
        )

    promising.__annotations__ = {"rows": pa.Array, "least": pa.Array, "return": pa.Array}
    visit = F.arrow_udf(promising, "array<int>")

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        ids = asked["vec_id"].to_numpy()
        least = np.nan_to_num(asked["least"].to_numpy().astype(float), nan=-np.inf)
        scores, found, _ = dual_search(
            _matrix(asked["vector"], width), ids, _matrix(block["stored"], width), block["id"].to_numpy(), k, least
        )
        real = ~np.isneginf(scores)
        return pa.table(
            {"query_id": np.repeat(ids, real.sum(1)), "vec_id": found[real], "score": scores[real].astype(np.int64)}
        )

    def visits(queries: DataFrame) -> DataFrame:
        """Hits of each query in the blocks of the cells it has to see."""
        sent = (
            queries.withColumn("cell", F.explode(visit("vector", "least")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), (blocks[F.col("cell")] - 1).cast("int"))))
        )
        return sent.groupBy("cell", "block").cogroup(stored.groupBy("stored_cell", "stored_block")).applyInArrow(search, HITS)

    queries = placed.where("asks").select("vec_id", "vector")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = checkpointed(visits(queries.withColumn("least", F.lit(None).cast("double"))))
    kth = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    again = queries.join(kth.select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least")), "vec_id", "left")
    # A query whose first cell held fewer than k others has to see every cell.
    rest = visits(again.withColumn("least", F.coalesce("least", F.lit(float("-inf")))))
    return (
        first.union(rest)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
