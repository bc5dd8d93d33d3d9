"""SuperMinHash signatures, and near copies against brute force, on rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from loanroll.llm.near_copies import UnionFind, near_copies
from loanroll.llm.super_minhash import POSITIONS, equal_positions, signatures
from tests.llm.test_search_and_groups import groups_by_hand

SCHEMA = "doc_id bigint, text string"


def test_signatures_estimate_similarity_better_than_independent_ranks():
    rng = np.random.default_rng(0)
    for size in (1, 10, 100, 1000):
        sets = []
        for _ in range(500):
            union = rng.integers(0, 2**63, size, dtype=np.uint64)
            shared, own = round(size * 0.8), round(size * 0.1)
            sets += [union[: shared + own], np.delete(union, slice(shared, shared + own))]
        true = np.mean([len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in zip(sets[::2], sets[1::2])])
        found = signatures(sets)
        share = equal_positions(found[::2], found[1::2]) / POSITIONS
        assert abs(share.mean() - true) < 0.01
        assert share.std() < 1.05 * (0.8 * 0.2 / POSITIONS) ** 0.5
        assert size > 100 or share.std() < 0.8 * (0.8 * 0.2 / POSITIONS) ** 0.5
        assert (signatures(sets[3:4]) == found[3]).all()  # whatever sets come along


def test_union_find():
    groups = UnionFind()
    assert groups.union(5, 3) and groups.union(9, 5) and not groups.union(3, 9)
    assert groups.find(9) == 3 and groups.find(4) == 4


def copies_of_texts():
    """Texts whose copies differ by up to a fifth of their words, next to odd ones."""
    rng = random.Random(11)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "two words"), (6, "Two\tWORDS"), (7, "word " * 5000)]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice((6, 12, 40, 150, 600)))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 9)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append((len(texts), " ".join(copy)))
        texts.append((len(texts), " ".join(words)))
    return texts


def found_groups(spark, texts):
    documents = spark.createDataFrame(texts, SCHEMA).withColumn("component_id", F.lit("other"))
    return {r.doc_id: (r.n_ngrams, r.component_id) for r in near_copies(documents).collect()}


def test_near_copies_equal_brute_force(spark):
    texts = copies_of_texts()
    assert found_groups(spark, texts + [(None, "no id")]) == groups_by_hand(texts, 2, 80)


def test_groups_cut_into_blocks_stay_whole(spark, monkeypatch):
    for name, value in (("BLOCK_TEXTS", 3), ("BLOCK_NGRAMS", 500), ("TASK_TEXTS", 2), ("SIGNED_NGRAMS", 300)):
        monkeypatch.setattr(f"loanroll.llm.near_copies.{name}", value)
    monkeypatch.setattr("loanroll.llm.checkpoints.BROADCAST_ROWS", 0)
    texts = copies_of_texts()[100:220]
    assert found_groups(spark, texts) == groups_by_hand(texts, 2, 80)


def test_no_documents(spark):
    assert found_groups(spark, []) == {}
