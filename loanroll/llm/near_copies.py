"""Near copies found by SuperMinHash signatures, and confirmed on their whole word n-gram sets.

1. Every text gets the set of its n-grams and the set's signature (see
   ``super_minhash``). Of texts with equal sets, one stands for all from here on.
2. Banding. Four positions of a signature form a band, and texts with an equal band
   share a bucket. Each is first compared with the bucket's smallest id. That links
   large groups of near copies without comparing all of their pairs.
3. Buckets whose texts still belong to different groups are looked at again. Texts of
   different groups whose signatures agree often enough are connected into
   neighbourhoods, and compared there. Large buckets and neighbourhoods are worked on
   in pairs of blocks.
4. Every comparison is made on the whole sets. Tasks join what they link by union-find
   and pass on a spanning forest; the forests are merged into connected components.

Of pairs just at a similarity of 0.8, fewer than one in ten million share no band, and
about one in a million, if looked at again, has signatures that agree too rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanroll.llm.checkpoints import broadcast_if_few, checkpointed
from loanroll.llm.components import connected_components
from loanroll.llm.shingle_join import ngram_set
from loanroll.llm.super_minhash import POSITIONS, equal_positions, signatures

#: Texts of a bucket in one block.
BLOCK_TEXTS = 4_000
#: N-grams of a neighbourhood in one block; a task holds two blocks.
BLOCK_NGRAMS = 1_000_000
#: Texts compared with the same one in one task.
TASK_TEXTS = 5_000
#: Signatures made at once, by number of n-grams.
SIGNED_NGRAMS = 500_000
#: Standard deviations that a signature may fall short of the threshold.
DEVIATIONS = 5


class UnionFind:
    """Disjoint groups of ids."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, i: int) -> int:
        """The id that stands for the group of ``i``."""
        parent = self.parent
        while (above := parent.setdefault(i, i)) != i:
            parent[i] = parent[above]
            i = parent[i]
        return i

    def union(self, a: int, b: int) -> bool:
        """Join two groups; False if they were one already."""
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _signed(texts: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_ngrams``, ``digest`` of the set and the signature's ``bands``; the last two are null for empty sets."""

    def rows(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        there = [s for s in sets if len(s)]
        bands = iter(signatures(there).view(np.int64).tolist() if there else [])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "n_ngrams", "digest", "bands"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for i, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids.append(i)
                sets.append(ngram_set(text.as_py() or b"", words))
                held += len(sets[-1])
                if held >= SIGNED_NGRAMS:
                    yield rows(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield rows(ids, sets)

    return texts.mapInArrow(run, "id bigint, n_ngrams bigint, digest binary, bands array<bigint>")


def _confirmed(texts: DataFrame, pairs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Links ``a``, ``b`` that connect all pairs whose whole sets are similar enough.

    Rows come sorted, each ``a`` before the texts it is compared with, so a task holds
    two sets at a time however many there are.
    """
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / F.lit(TASK_TEXTS)).alias("tasks"))
    dealt = pairs.join(tasks, "a").select("a", "b", F.pmod(F.xxhash64("b"), "tasks").alias("task"))
    firsts = dealt.select("a", F.lit(None).cast("bigint").alias("b"), "task").distinct()
    asked = checkpointed(dealt.union(firsts).withColumn("id", F.coalesce("b", "a")))
    rows = (
        texts.join(broadcast_if_few(asked), "id")
        .select("a", "task", "b", "text")
        .repartition("a", "task")
        .sortWithinPartitions("a", "task", F.asc_nulls_first("b"))
    )
    top, under = similarity.numerator, similarity.denominator

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, one = UnionFind(), None
        for batch in batches:
            links = []
            for a, b, text in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text"].cast(pa.binary())):
                if b is None:
                    one = ngram_set(text.as_py() or b"", words)
                elif groups.find(a) != groups.find(b):
                    other = ngram_set(text.as_py() or b"", words)
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    if under * common >= top * (len(one) + len(other) - common) and groups.union(a, b):
                        links.append((a, b))
            yield from _link_table(links).to_batches()

    return rows.mapInArrow(compare, "a bigint, b bigint")


def _cut(rows: DataFrame, key: list[str], blocks: DataFrame) -> DataFrame:
    """Rows dealt to the ``blocks`` of their key, once for every pair of blocks that has their own."""
    return (
        rows.join(blocks, key)
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("with", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns({"low": F.least("own", "with"), "high": F.greatest("own", "with")})
        .drop("with", "blocks")
    )


def _alike(i: int, signs: np.ndarray, size: np.ndarray, far: np.ndarray, share: float) -> np.ndarray:
    """Rows after row ``i``, out of those marked in ``far``, that may be similar enough by size and signature."""
    near = far & (size >= share * size[i]) & (size * share <= size[i])
    near[: i + 1] = False
    near = np.flatnonzero(near)
    least = POSITIONS * share - DEVIATIONS * (POSITIONS * share * (1 - share)) ** 0.5
    return near[equal_positions(signs[i], signs[near]) >= least]


def _elsewhere(own: np.ndarray, i: int) -> np.ndarray:
    """Rows to compare with row ``i``: if there are two blocks, those of the other one."""
    return own != own[i] if own.min() != own.max() else np.ones(len(own), bool)


def _link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table([pa.array(side, pa.int64()) for side in (zip(*links) if links else ([], []))], ["a", "b"])


def _suspects(buckets: DataFrame, signed: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all texts of different groups in one bucket with signatures much alike.

    ``buckets`` has ``band``, ``key``, ``id`` and ``group``.
    """
    bucket = ["band", "key"]
    open_ = (
        buckets.groupBy(*bucket)
        .agg(F.min("group").alias("least"), F.max("group").alias("most"), F.ceil(F.count("*") / F.lit(BLOCK_TEXTS)).cast("int").alias("blocks"))
        .where("least <> most")
        .select(*bucket, "blocks")
    )
    placed = _cut(buckets, bucket, open_).join(signed.select("id", "n_ngrams", "bands"), "id")
    share = float(similarity)

    def connect(table: pa.Table) -> pa.Table:
        ids, group, own, size = (table[c].to_numpy() for c in ("id", "group", "own", "n_ngrams"))
        signs = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).view(np.uint16)
        joined, links = np.arange(len(ids)), []
        for i in range(len(ids)):
            far = _elsewhere(own, i) & (group != group[i]) & (joined != joined[i])
            near = _alike(i, signs, size, far, share)
            if len(near):
                others, first = np.unique(joined[near], return_index=True)
                links += [(ids[i], j) for j in ids[near[first]]]
                joined[np.isin(joined, others)] = joined[i]
        return _link_table(links)

    return placed.groupBy(*bucket, "low", "high").applyInArrow(connect, "a bigint, b bigint")


def _links_across(texts: DataFrame, members: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts of different groups in one neighbourhood.

    ``members`` has ``id``, ``n_ngrams``, ``group`` and ``component``, the neighbourhood.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_ngrams") / F.lit(BLOCK_NGRAMS)).cast("int").alias("blocks"))
    share, top, under = float(similarity), similarity.numerator, similarity.denominator

    def link(table: pa.Table) -> pa.Table:
        ids, group, own = table["id"].to_numpy(), table["group"].to_numpy().copy(), table["own"].to_numpy()
        sets = [ngram_set(t or b"", words) for t in table["text"].cast(pa.binary()).to_pylist()]
        signs, size, links = signatures(sets), np.array([len(s) for s in sets]), []
        # N-grams as small numbers, so that a table tells which ones a set holds.
        known, sets = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(sets, np.cumsum(size)[:-1])
        held = np.zeros(len(known), bool)
        for i in range(len(ids)):
            near = _alike(i, signs, size, _elsewhere(own, i) & (group != group[i]), share)
            if not len(near):
                continue
            held[sets[i]] = True
            common = np.add.reduceat(held[np.concatenate([sets[j] for j in near])], np.cumsum(size[near]) - size[near], dtype=np.int64)
            held[sets[i]] = False
            for j in near[under * common >= top * (size[i] + size[near] - common)]:
                if group[i] != group[j]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return _link_table(links)

    placed = checkpointed(_cut(members.select("id", "group", "component"), ["component"], blocks))
    return texts.join(broadcast_if_few(placed), "id").groupBy("component", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_copies(
    documents: DataFrame, words: int = 2, similarity: str = "0.8", id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_ngrams`` and ``component_id``.

    The component is the smallest id that is reached through pairs of documents whose
    sets of lower-cased word n-grams have at least the given Jaccard similarity, which
    should be 0.8 or more: below, more pairs share no band. A text with fewer words is
    one n-gram. One without words, or null, has none and stays by itself. Ids are unique
    whole numbers; rows without one are left out.
    """
    share = Fraction(similarity)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = checkpointed(_signed(texts, words))
    firsts = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    same = checkpointed(signed.join(firsts, "digest", "left").select("id", "n_ngrams", "bands", F.coalesce("first", "id").alias("first")))

    one_each = same.where("id = first and bands is not null")
    keys = one_each.select("id", F.posexplode("bands").alias("band", "key"))
    leads = keys.groupBy("band", "key").agg(F.min("id").alias("lead"), F.count("*").alias("texts")).where("texts > 1")
    shared = checkpointed(keys.join(leads, ["band", "key"]))
    led = shared.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    links = checkpointed(_confirmed(texts, led, words, share))

    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    # A bucket of two has been compared.
    buckets = (
        shared.where("texts > 2").join(groups, "id", "left").select("band", "key", "id", F.coalesce("group", "id").alias("group"))
    )
    near = connected_components(_suspects(buckets, one_each, share)).withColumnRenamed("node", "id")
    members = near.join(one_each.select("id", "n_ngrams"), "id").join(groups, "id", "left")
    across = _links_across(texts, members.withColumn("group", F.coalesce("group", "id")), words, share)
    links = checkpointed(links.union(across))
    components = connected_components(links).select(F.col("node").alias("first"), "component")
    return same.join(components, "first", "left").select(
        F.col("id").alias(id_column), "n_ngrams", F.coalesce("component", "first").alias("component_id")
    )
