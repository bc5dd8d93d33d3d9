"""Term counts and divergence of sources against plain Python, on rows made for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np

from loanroll.llm.source_divergence import source_divergence
from loanroll.llm.term_runs import term_runs

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, value string, term int"


def terms_of(text):
    return TERM.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def made_up_texts(rng, size):
    words = [
        "a", "Bcd", "exactly8", "EIGHTplus", "sixteen" + "x" * 9, "seventeen" + "y" * 8, "straße", "ÉCOLE", "日本語のとても長い文章",
        "z" * 40, "z" * 300, "tie", "Tie", "q1q", "don't",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) + rng.choice(["", "\n", ".", "\0"]) for _ in range(size)]
    return texts + ["", None, "12 - 3", "w" * 100_000]


def test_runs_of_terms_equal_a_count_by_hand():
    texts = [(t or "").encode() for t in made_up_texts(random.Random(1), 200)]
    groups = np.arange(len(texts)) % 7
    count, spans = Counter(), Counter()
    for text, group in zip(texts, groups):
        found = [(group, t.encode()) for t in terms_of(text.decode())]
        count.update(found)
        spans.update(set(found))
    rows = [row for g, terms, n, s in term_runs(texts, groups) for row in zip(g.tolist(), terms, n.tolist(), s.tolist())]
    assert sorted(rows) == sorted((g, t, n, spans[g, t]) for (g, t), n in count.items())
    assert list(term_runs([b"", b"1"], np.zeros(2, int))) == []


def divergence_by_hand(rows, least=10, top=10):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        counts[lang, source].update(terms_of(text))
        documents[lang].update(set(terms_of(text)))
    out = []
    for lang, source in groups:
        vocabulary = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in vocabulary) + 2 * len(vocabulary)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in vocabulary}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        own = shares(counts[lang, source])
        pairs = []
        for other in (s for g, s in groups if g == lang and s != source):
            q = shares(counts[lang, other])
            pairs.append((-sum(f(own[t], q[t]) for t in vocabulary), other.encode()))
        whole = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        marks = [(-f(own[t], whole[t]), t.encode()) for t in vocabulary if counts[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
            out += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (i, text, rng.choice(["en", "en", "de", None]), rng.choice(["hot", "hot", "hot", "s1", "s2", "", None]), "other", 1)
        for i, text in enumerate(made_up_texts(rng, 300))
    ]
    rows += [(1000, "only here", "xx", "a", None, None), (1001, None, "xx", "b", None, None), (1002, "alone", "yy", "c", None, None)]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == divergence_by_hand(rows)


def test_blocks_of_the_vocabulary_add_up(spark, monkeypatch):
    monkeypatch.setattr("loanroll.llm.source_divergence.BLOCK_SHARES", 5)
    monkeypatch.setattr("loanroll.llm.checkpoints.BROADCAST_ROWS", 0)
    rng = random.Random(3)
    rows = [(i, text, "en", f"s{i % 4}", None, None) for i, text in enumerate(made_up_texts(rng, 100))]
    assert sorted(tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()) == divergence_by_hand(rows)


def test_no_documents_have_no_divergence(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
