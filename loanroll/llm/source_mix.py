"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source takes each of its documents as often
as its target holds its whole size, and once more those whose hash lies under a
threshold. The thresholds come from histograms: sizes are summed by source and
hash bucket, the bucket in which a source's budget ends is found by a running
sum, and only that bucket is split further. Documents are then filtered by
their hash, without sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanroll.llm.checkpoints import checkpointed

#: Each level splits a bucket into 2 ** BITS.
BITS = 10
LEVELS = 3
WEIGHTS = (3, 1, 2)
#: With more sources than this, their table is joined without a broadcast.
BROADCAST_SOURCES = 10_000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_percent: int = 150, most_copies: int = 2
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of ``source`` and ``size``.

    Sources in code point order, null last, have the weights in turn. They share
    the budget, a percentage of all sizes, by weight. No target exceeds
    ``most_copies`` times its source's size; what is cut goes to the others by
    weight. That is water filling: with sources ordered by size for a unit of
    weight, the full ones are those before the first that can hold its share of
    what the earlier ones leave.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Rows of these windows are sources, not documents.
    order = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("room", F.col("source").isNull(), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.array(*map(F.lit, weights))[((F.row_number().over(order) - 1) % len(weights)).cast("int")]
    cap = F.col("source_size") * F.lit(most_copies)
    shared = (
        by_source.withColumn("weight", weight)
        .withColumn("room", cap / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) * (budget_percent / 100) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.greatest(F.lit(0.0), F.col("left") / F.col("weight_left")))
        .withColumn("level", F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(every))
    )
    target = F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap.cast("double")))
    return shared.select("source", "source_size", target.alias("target"))


def _digit(level: int) -> Column:
    """The hash's bucket at a level: its next BITS bits from the top."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND(F.lit((1 << BITS) - 1))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source``, ``copies`` (taken of every document) and ``threshold``.

    One more copy is taken of documents whose leading hash bits are below the
    threshold. Whole documents are taken, so a source misses its target by up to
    the documents of one smallest bucket, which is nearly always one document;
    that bucket is taken if this comes nearer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.select(
        "source",
        whole.cast("long").alias("copies"),
        (F.col("target") - whole * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("threshold"),
    )
    for level in range(LEVELS):
        rows, bounds = sizes.alias("s"), found.select("source", "threshold").alias("f")
        if level:
            inside = F.shiftrightunsigned("hash", 64 - BITS * level) == F.col("f.threshold")
            rows = rows.join(bounds, F.col("s.source").eqNullSafe(F.col("f.source")) & inside)
        buckets = rows.groupBy(F.col("s.source").alias("source"), _digit(level).alias("bucket")).agg(F.sum("size").alias("size"))
        running = Window.partitionBy("source").orderBy("bucket")
        ends = (
            buckets.withColumn("upto", F.sum("size").over(running))
            .withColumn("before", F.col("upto") - F.col("size"))
            .alias("b")
            .join(found.alias("f"), F.col("b.source").eqNullSafe(F.col("f.source")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("upto")))
            .select(F.col("f.source").alias("source"), "copies", F.col("rest") - F.col("before"), "b.size", "threshold", "bucket")
            .toDF("source", "copies", "rest", "size", "threshold", "bucket")
        )
        last = level == LEVELS - 1
        nearer = F.when(F.lit(last) & (F.col("rest") * 2 > F.col("size")), 1).otherwise(0)
        found = ends.select(
            "source", "copies", "rest",
            (F.shiftleft("threshold", BITS) + F.col("bucket") + nearer).alias("threshold"),
        )
    return found


def document_sizes(documents: DataFrame, size: Column, id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """``id``, ``source``, ``size`` and ``hash`` of each document, kept because every level reads them."""
    return checkpointed(
        documents.select(
            F.col(id_column).alias("id"), F.col(source).alias("source"), size.cast("long").alias("size"),
            F.xxhash64(F.col(id_column)).alias("hash"),
        )
    )


def source_shares(sizes: DataFrame, **targets) -> DataFrame:
    """One row per source: its ``source_targets`` and ``hash_thresholds``."""
    goals = checkpointed(source_targets(sizes, **targets))
    bounds = hash_thresholds(sizes, goals)
    same = F.col("g.source").eqNullSafe(F.col("b.source"))
    return checkpointed(goals.alias("g").join(bounds.alias("b"), same, "left").select("g.*", "copies", "threshold"))


def take_shares(rows: DataFrame, shares: DataFrame, id_column: str, source: str = "source") -> DataFrame:
    """Struct columns ``row`` and ``share`` and the ``copies`` that the mix takes of each row.

    Rows of a source without any words are taken once.
    """
    shares = shares.select(F.struct("*").alias("share"))
    if shares.count() <= BROADCAST_SOURCES:
        shares = F.broadcast(shares)
    leading = F.shiftrightunsigned(F.xxhash64(F.col(f"row.{id_column}")), 64 - BITS * LEVELS)
    return (
        rows.select(F.struct("*").alias("row"))
        .join(shares, F.col(f"row.{source}").eqNullSafe(F.col("share.source")))
        .withColumn(
            "copies", F.coalesce(F.col("share.copies") + (leading < F.col("share.threshold")).cast("long"), F.lit(1))
        )
    )


def mix_sources(documents: DataFrame, size: Column, id_column: str = "doc_id", source: str = "source", **targets) -> DataFrame:
    """One row per document: its id, ``size``, ``source_size``, ``target`` and ``copies`` to take of it.

    Targets are those of ``source_targets``. Documents without words have size 0
    and are taken as often as their hash says, which changes no total. An empty
    table gives no rows. Reruns agree, since hashes depend on the ids alone.
    """
    sizes = document_sizes(documents, size, id_column, source)
    return take_shares(sizes, source_shares(sizes, **targets), "id").select(
        F.col("row.id").alias(id_column), "row.size", "share.source_size", "share.target", "copies"
    )


def mixed_rows(documents: DataFrame, size: Column, id_column: str = "doc_id", source: str = "source", **targets) -> DataFrame:
    """The documents of the mix: all their columns, each row as often as the mix takes it."""
    shares = source_shares(document_sizes(documents, size, id_column, source), **targets)
    taken = take_shares(documents, shares, id_column, source).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
