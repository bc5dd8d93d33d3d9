"""Compact codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors of whole numbers are cut into equal parts, and every part position gets a
codebook by k-means. Tasks build metric trees over the parts of a block of vectors
once (see ``anchor_balls``) and keep them in the checkpoint folder. In each round,
tasks return the number and sum of the parts nearest to every entry; only these
totals, a fixed number of rows, reach the driver, which sets the new entries.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanroll.llm.anchor_balls import assign, build_tree, entry_sums
from loanroll.llm.checkpoints import checkpointed


@dataclass(frozen=True)
class VectorCodes:
    """Coded rows, and the codebooks as an array of part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray

    @property
    def codebooks_sha256(self) -> str:
        """Digest of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Part, vector and component; short vectors count as ending in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), parts * width), np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out.reshape(len(column), parts, width).swapaxes(0, 1)


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id", vector: str = "vector"
) -> VectorCodes:
    """Codes of all vectors, with codebooks trained on all of them.

    ``vector`` is an array of whole numbers; rows where it or the id is null are left
    out. Each codebook starts with the parts of the vectors of the ``entries`` smallest
    ids. In each round, every entry moves to the mean of the parts nearest to it,
    rounded down; ties go to the first entry, and entries without parts stay.

    The rows have the id and all other columns but the vector, ``codes`` (an entry
    number per part) and ``code_error``, the squared distance between the vector and its
    entries. Without vectors there are no rows and the codebooks are empty.
    """
    vectors = vectors.where(F.col(vector).isNotNull() & F.col(id_column).isNotNull())
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // parts))
    kept = [f for f in vectors.schema if f.name != vector]
    names = [f.name for f in kept]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch as one row: its columns as arrays, and a tree for each part."""
        for batch in batches:
            if len(batch):
                trees = pickle.dumps([build_tree(p) for p in _parts(batch[vector], parts, width)])
                whole = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch[n]) for n in names]
                yield pa.RecordBatch.from_arrays([*whole, pa.array([trees], pa.binary())], [*(f"c{i}" for i in range(len(names))), "trees"])

    columns = [f"c{i} array<{f.dataType.simpleString()}>" for i, f in enumerate(kept)]
    planted = checkpointed(vectors.select(*names, vector).mapInArrow(plant, ", ".join([*columns, "trees binary"])))

    # Gathered by a task, so that one row reaches the driver.
    first = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("v")).orderBy("id").limit(entries)
    start = first.agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("all")).first()["all"]
    books = _parts(pa.array([list(r.v) for r in start], pa.list_(pa.float64())), parts, width).copy()

    if len(start):
        for _ in range(rounds):
            books = _moved(planted, books)
    return VectorCodes(_coded(planted, books, names), books)


def _moved(planted: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded means of the parts nearest to them."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    n, sums = entry_sums(tree, books[part])
                    count[part] += n
                    total[part] += sums
        place = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(p, pa.int32()) for p in place), pa.array(np.repeat(count.ravel(), width)), pa.array(total.ravel())],
            ["part", "entry", "at", "n", "total"],
        )

    found = (
        planted.select("trees")
        .mapInArrow(totals, "part int, entry int, at int, n bigint, total bigint")
        .groupBy("part", "entry", "at")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .where("n > 0")
        .toArrow()
    )
    moved = books.copy()
    moved[tuple(found[c].to_numpy() for c in ("part", "entry", "at"))] = found["total"].to_numpy() // found["n"].to_numpy()
    return moved


def _coded(planted: DataFrame, books: np.ndarray, names: list[str]) -> DataFrame:
    def code(column: pa.Array) -> pa.Array:
        codes, errors = [], []
        for trees in column:
            found = [assign(tree, book) for tree, book in zip(pickle.loads(trees.as_py()), books)]
            codes.append(np.stack([nearest for nearest, _ in found], 1).tolist())
            errors.append(sum(square for _, square in found))
        kinds = [pa.list_(pa.list_(pa.int32())), pa.list_(pa.int64())]
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip((codes, errors), kinds)], ["codes", "errors"])

    code.__annotations__ = {"column": pa.Array, "return": pa.Array}
    coded = planted.withColumn("coded", F.arrow_udf(code, "codes array<array<int>>, errors array<bigint>").asNondeterministic()("trees"))
    rows = F.inline(F.arrays_zip(*(f"c{i}" for i in range(len(names))), "coded.codes", "coded.errors"))
    return coded.select(rows).toDF(*names, "codes", "code_error")
