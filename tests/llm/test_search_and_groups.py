"""Vector search and the similarity join against brute force, on rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from loanroll.llm.checkpoints import checkpointed
from loanroll.llm.components import connected_components
from loanroll.llm.shingle_join import one_of_each_group, similar_documents
from loanroll.llm.vector_search import quantised, top_products

VECTORS = "vec_id bigint, embedding array<float>"


def search(spark, rows, k=10):
    vectors = spark.createDataFrame(rows, VECTORS).select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return sorted(tuple(r) for r in top_products(vectors, F.col("vec_id") % 10 == 0, k).collect())


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6) + (i % 3) * 2]) for i in range(400)]
    rows += [(1000 + i, rows[5][1]) for i in range(15)]  # equal vectors tie
    good = {i: np.floor(1024 * np.array(v, np.float32).astype(float)) for i, v in rows}
    rows += [(2000, None), (2010, [1.0, None]), (2020, [float("nan")] * 6), (2030, [float("inf")] * 6), (2040, [])]
    expected = []
    for q in (i for i in good if i % 10 == 0):
        ranked = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert search(spark, rows) == sorted(expected)


def test_search_with_few_or_no_vectors(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, [(0, [1.0]), (1, [0.5])]) == [(0, 1, 1, 1024 * 512)]


def groups_by_hand(texts, words, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies():
    rng = random.Random(7)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "Two  WORDS"), (5, "x"), (6, "word " * 5000)]
    for base in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((12, 40, 150, 600)))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append((len(texts), " ".join(copy)))
        texts.append((len(texts), " ".join(words)))
    return texts


def test_groups_equal_brute_force(spark):
    texts = near_copies()
    documents = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("component_id", F.lit("other"))
    found = similar_documents(documents, words=3, similarity="0.9")
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in found.collect()} == groups_by_hand(texts, 3, 90)


def test_short_and_long_sets_at_the_threshold_are_grouped(spark):
    """Made-up words: in each pair, texts differ in as many five-word shingles as 0.8 allows."""
    texts = []
    for size in [*range(5, 60)] * 3 + [90, 200, 500]:
        words = [f"w{len(texts)}-{i}" for i in range(size + 4)]
        cut = size // 5  # the shorter text has four fifths of the shingles
        texts += [(len(texts), " ".join(words)), (len(texts) + 1, " ".join(words[cut:]))]
        either = size // 9  # both have shingles of their own
        texts += [(len(texts), " ".join(words[either:] + ["tail"])), (len(texts) + 1, " ".join(["head"] + words[either:]))]
    found = similar_documents(spark.createDataFrame(texts, "doc_id bigint, text string"))
    # Only texts of one size have words in common, so each size is compared by itself.
    expected = {}
    for at in range(0, len(texts), 4):
        expected |= groups_by_hand(texts[at : at + 4], 5, 80)
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in found.collect()} == expected


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(3, text, "a"), (1, text, None), (2, text + " more", "b"), (9, None, "c"), (8, "", "d"), (None, text, "e")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, first string")
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 9, 8, None}
    assert one_of_each_group(documents.limit(0)).count() == 0


def test_components_of_a_long_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(7, 7)]
    random.Random(3).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}


def test_components_that_are_stars_take_no_further_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr("loanroll.llm.components.checkpointed", lambda rows: written.append(rows) or checkpointed(rows))
    edges = [(10 * i, 10 * i + j) for i in range(20) for j in range(1, 5)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {10 * i + j: 10 * i for i in range(20) for j in range(5)}
    assert len(written) == 1
