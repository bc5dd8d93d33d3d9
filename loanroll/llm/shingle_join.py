"""Similarity join of documents by the Jaccard similarity of their word n-grams.

The join finds all pairs of documents at or over the threshold, and returns the
groups they form:

1. Every text becomes the set of its hashed n-grams. Documents with equal sets
   are represented by one of them from here on.
2. Candidates. If two sets of a size class are similar enough, they differ in
   fewer than k elements. Their elements are dealt to k parts by hash, so at
   least one part is the same in both. Short texts at lower thresholds share
   two of their lowest n-gram hashes instead. Documents that share a part or
   such a pair are connected into neighbourhoods.
3. Inside a neighbourhood, a count-vector R-tree finds the sets whose overlap
   may suffice, and the sets themselves decide. Large neighbourhoods are worked
   on in pairs of blocks, and only links that connect something new are kept.
4. Linked documents are grouped by connected components.

An R-tree alone would have to spread over tasks by ranges of counts. Counts of
unrelated documents lie as close together as those of similar ones in any few
coordinates, so every range would need nearly all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanroll.llm.checkpoints import checkpointed
from loanroll.llm.components import connected_components
from loanroll.llm.count_rtree import CountRTree, count_vector

#: Words whose hash each Python worker remembers.
MEMO = 200_000
#: N-grams in a block of a neighbourhood; a task holds two blocks at a time.
BLOCK_NGRAMS = 1_000_000
#: Similarity from which equal parts alone are certain to lead to every pair.
EXACT_FROM = Fraction(7, 8)
#: Below that, sets of up to so many n-grams are found by pairs of n-grams.
SHORT = 40

U = np.uint64


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(29))


def ngram_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, ASCII letters in lower case.

    A text with fewer words is one n-gram; one without words has none.
    """
    found = text.lower().split()
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    n = min(words, len(hashes))
    if not n:
        return hashes
    value = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        value = _mix(value * U(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(value)


def _digest(ngrams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(ngrams.tobytes())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        columns = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in batch.columns]
        yield list(zip(*(c.to_pylist() for c in columns)))


def _fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_ngrams`` and ``digest`` of the set; a null digest for an empty one."""

    def run(batches):
        for rows in _rows(batches):
            sets = [ngram_set(text or b"", words) for _, text in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _ in rows], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n_ngrams", "digest"],
            )

    return texts.mapInArrow(run, "id bigint, n_ngrams bigint, digest binary")


@lru_cache(maxsize=100_000)
def size_classes(similarity: Fraction, size: int) -> tuple[tuple[int, int], ...]:
    """(class, number of parts) under which a set of this size meets all similar sets.

    Each class reaches up to a limit, and the next one from there to the largest
    set that can be similar to one at the limit. A pair meets in the class of its
    larger set. With both sizes up to the limit, similar sets differ in at most
    2 * limit * (1 - s) / (1 + s) elements; there is one part more.
    """
    limit, number = 1, 0
    while limit < size:
        limit, number = max(limit + 1, int(limit / similarity)), number + 1
    found = []
    for _ in range(2):
        found.append((number, int(2 * limit * (1 - similarity) / (1 + similarity)) + 1))
        limit, number = max(limit + 1, int(limit / similarity)), number + 1
    return tuple(found)


def _parts(ngrams: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Hashes of the set's parts, for each class it takes part in.

    From EXACT_FROM on, all parts count, and no similar pair is missed. Below,
    parts are so small that unrelated sets would share empty ones; those with
    fewer than two n-grams are left out. Of two long sets just at the threshold,
    a third of the parts still agree, and one is enough.
    """
    keys = []
    for number, k in size_classes(similarity, len(ngrams)):
        part = _mix(ngrams) % U(k)
        sums = np.zeros(k, np.uint64)
        np.add.at(sums, part.astype(np.int64), _mix(ngrams + U(1)))
        hashes = _mix(sums + _mix(np.arange(k, dtype=np.uint64) + U(number << 32)))
        if similarity < EXACT_FROM:
            hashes = hashes[np.bincount(part.astype(np.int64), minlength=k) > 1]
        keys.append(hashes)
    return np.concatenate(keys)


def _lowest_pairs(ngrams: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Hashes of all pairs among the set's lowest n-grams.

    Similar sets share at least ``similarity`` of the larger one. The two lowest
    n-grams that they share can't come after the first ``n - similarity * n + 2``
    of either, so they have a pair in common for every similarity over a half.
    """
    lowest = ngrams[: int(len(ngrams) * (1 - similarity)) + 2]
    first, second = np.triu_indices(len(lowest), 1)
    return _mix(lowest[first] * U(0x9E3779B97F4A7C15) + lowest[second])


def _meeting_keys(ngrams: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Keys of which similar sets have at least one in common."""
    if similarity >= EXACT_FROM:
        return _parts(ngrams, similarity)
    keys = []
    if len(ngrams) > SHORT:
        keys.append(_parts(ngrams, similarity))
    if len(ngrams) * similarity <= SHORT:
        keys.append(_lowest_pairs(ngrams, similarity))
    return np.concatenate(keys)


def _shared_parts(texts: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """``key`` and ``id`` of all keys by which sets meet; copies within a task are passed on once."""
    #: Sets of equal size only link if they are equal, up to this size.
    least = int(similarity / (1 - similarity))

    def run(batches):
        seen = set()
        for rows in _rows(batches):
            keys, ids = [], []
            for i, text in rows:
                ngrams = ngram_set(text or b"", words)
                if len(ngrams) < least or (digest := _digest(ngrams)) in seen:
                    continue
                if len(seen) >= MEMO:
                    seen.clear()
                seen.add(digest)
                keys.append(_meeting_keys(ngrams, similarity))
                ids.append(np.full(len(keys[-1]), i, np.int64))
                if len(keys) >= 500:
                    yield _key_batch(keys, ids)
            if keys:
                yield _key_batch(keys, ids)

    return texts.mapInArrow(run, "key bigint, id bigint")


def _key_batch(keys: list, ids: list) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))]
    keys.clear()
    ids.clear()
    return pa.RecordBatch.from_arrays(columns, ["key", "id"])


def _links(ids: list[int], sets: list[np.ndarray], sides: list[int], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect all sets linked to each other; with two sides, only those between the sides count."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([count_vector(s) for s in sets])
    tree = CountRTree(points, sizes)
    group = np.arange(len(ids))
    side = np.array(sides)
    two = side.min() != side.max()
    links = []
    top, under = similarity.numerator, similarity.denominator
    for i in np.argsort(sizes, kind="stable"):
        near = tree.search(points[i], sizes[i], float(similarity))
        if two:
            near = near[side[near] != side[i]]
        for j in near:
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if under * common >= top * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def similar_documents(
    documents: DataFrame, words: int = 5, similarity: str = "0.8", id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_ngrams`` and ``component_id``.

    The component is the smallest id that is reached through pairs of documents
    whose n-gram sets have at least the given Jaccard similarity. Ids are unique
    whole numbers. A document without words has no n-grams and stays by itself.
    Rows without an id are left out.
    """
    share = Fraction(similarity)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where(
        "id is not null"
    )
    prints = checkpointed(_fingerprints(texts, words))
    firsts = prints.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    same = checkpointed(
        prints.join(firsts, "digest", "left").select("id", "n_ngrams", F.coalesce("first", "id").alias("first"))
    )

    by_key = Window.partitionBy("key").orderBy("id")
    shared = (
        _shared_parts(texts, words, share)
        .select("id", F.first("id").over(by_key).alias("other"))
        .where("id <> other")
        .distinct()
    )
    firsts = same.select("id", "first")
    pairs = (
        shared.join(firsts, "id")
        .select("other", F.col("first").alias("a"))
        .join(firsts.withColumnRenamed("id", "other"), "other")
        .select("a", F.col("first").alias("b"))
    )
    near = connected_components(pairs)
    links = checkpointed(_verified(texts, same, near, words, share))
    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    return same.join(groups, "first", "left").select(
        F.col("id").alias(id_column), "n_ngrams", F.coalesce("component", "first").alias("component_id")
    )


def _verified(texts: DataFrame, same: DataFrame, near: DataFrame, words: int, share: Fraction) -> DataFrame:
    """Links ``a``, ``b`` within neighbourhoods, enough to connect all that are linked."""
    members = near.join(same, near["node"] == same["id"]).select("id", "n_ngrams", "component")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_ngrams") / F.lit(BLOCK_NGRAMS)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A member goes to every pair of blocks that its own is part of.
    placed = (
        members.join(blocks, "component")
        .withColumn("own", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "component", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    )

    def verify(table: pa.Table) -> pa.Table:
        ids, sides = table["id"].to_pylist(), table["own"].to_pylist()
        sets = [ngram_set(t or b"", words) for t in table["text"].cast(pa.binary()).to_pylist()]
        links = _links(ids, sets, sides, share)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return texts.join(placed, "id").groupBy("component", "low", "high").applyInArrow(verify, "a bigint, b bigint")


def one_of_each_group(
    documents: DataFrame, words: int = 5, similarity: str = "0.8", id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents without those that are similar to one of a smaller id, directly or through others.

    All columns stay. Documents without words or id are kept.
    """
    groups = similar_documents(documents, words, similarity, id_column, text)
    gone = groups.where(F.col("component_id") < F.col(id_column)).select(F.col(id_column).alias("gone"))
    return documents.join(gone, documents[id_column].cast("long") == gone["gone"], "left_anti")
