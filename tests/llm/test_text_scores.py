"""Operations that score texts one by one: encoding, notices, lengths, toxicity and language model."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from loanroll.llm.byte_bpe import encode_text, encoding_digests, open_bpe
from loanroll.llm.class_ngrams import _tokens, score_documents, train_class_model
from loanroll.llm.license_notices import license_notices
from loanroll.llm.token_lengths import SPLIT, length_histogram, length_quantile, read_ranks, token_count, totals_at
from loanroll.llm.toxicity import toxicity, train_toxicity

RANKS = "byte_bpe_multi_50k.tiktoken"
TEXTS = [None, "", " ", "a" * 50_000, " " * 3000 + "x", "Ünï 中文 😀😀 don't\r\n\t12345 <|endoftext|>", "the same", "the same"]

needs_ranks = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of rank files")


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})


@needs_ranks
def test_transducer_equals_tiktoken_on_random_text(encoding):
    rng, bpe = random.Random(5), open_bpe(RANKS)
    parts = ["a", "aa", "é", "中", "😀", " ", "\n", "0", "the", "THE", "ing", "__", "--", "'s", "न", "م", "​"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(40)))
        ids = bpe.encode(text)
        assert ids == encoding.encode_ordinary(text)
        assert "".join(bpe.decode(ids)) == text


@needs_ranks
def test_encoder_states_are_small():
    rng, bpe = random.Random(6), open_bpe(RANKS)
    pieces = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)).encode() for _ in range(6000)]
    for piece in pieces[:1000]:
        bpe.encode_piece(piece)
    before = len(bpe.states)
    tracemalloc.start()
    for piece in pieces[1000:]:
        bpe.encode_piece(piece)
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert used / (len(bpe.states) - before) < 680


@needs_ranks
def test_encoding_of_odd_texts(spark, encoding):
    rows = documents(spark, TEXTS).select("doc_id", encoding_digests("text", RANKS).alias("e")).collect()
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        sha = lambda b: hashlib.sha256(b).hexdigest()
        assert tuple(r.e) == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))
    encoded = documents(spark, TEXTS).select(encode_text("text", RANKS).alias("e")).select("e.*").collect()
    assert all(r.lossless and len(r.ids) == r.n_tokens for r in encoded)


@needs_ranks
def test_length_histogram_answers_every_limit(spark, encoding):
    lengths = [len(encoding.encode_ordinary(t or "")) for t in TEXTS]
    table = length_histogram(documents(spark, TEXTS).select(token_count("text", RANKS).alias("n_tokens"))).persist()
    for r in table.collect():
        limit = r.context_limit
        assert r.documents == lengths.count(limit)
        assert r.fitting_documents == sum(n <= limit for n in lengths)
        assert r.longer_tokens == sum(n for n in lengths if n > limit)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
    assert totals_at(table, 2).first() == (len(lengths), sum(lengths), sum(min(n, 2) for n in lengths))
    assert length_quantile(table, 0.5).first()[0] == sorted(lengths)[len(lengths) // 2 - 1]
    assert length_histogram(table.limit(0).selectExpr("context_limit n_tokens")).count() == 0


def test_notices_given_in_full_and_misspelt(spark):
    texts = [
        None, "", "Under the MIT License; see MIT-license.", "GNU Genral Public Licence v3", "CC BY-NC 4.0",
        "permit license", "apache\nlicense " * 3000,
    ]
    found = {r.doc_id: r.n for r in documents(spark, texts).select("doc_id", license_notices("text").alias("n")).collect()}
    brief = {i: (n.n_words, n.n_base, n.first_word, n.last_word, n.base_labels, n.labels) for i, n in found.items()}
    assert brief == {
        0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""), 2: (7, 2, 2, 5, "mit", "mit"),
        3: (5, 0, None, None, "", "gpl"), 4: (5, 1, 0, 0, "cc-by", "cc-by"), 5: (2, 0, None, None, "", ""),
        6: (6000, 3000, 0, 5998, "apache", "apache"),
    }
    assert found[2].score == 1 and 0.8 < found[3].score < 1 and found[5].score == 0
    assert [(s.first_word, s.n_words, s.edits) for s in found[3].spans] == [(0, 4, 2)]


def test_notices_with_exchanged_letters(spark):
    texts = [
        "MIT Lisence", "the Apache Lisence, 2.0", "a BSD lisence", "apache licesne", "apach elicense", "MIT Licens",
        "mit Linse und Licht", "mit incense", "mit silence", "apache lantern", "bsd absence", "mit mit license",
    ]
    found = documents(spark, texts).select("doc_id", license_notices("text").alias("n")).orderBy("doc_id").collect()
    assert [r.n.labels for r in found] == ["mit", "apache", "bsd", "apache", "apache", "mit", "", "", "", "", "", "mit"]
    assert [r.n.n_base for r in found] == [0] * 11 + [1]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    syllables = ["an", "ther", "ing", "ou", "st", "re", "ion", "ble", "ed", "wh"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4)))
    insults = ["zkragg", "vulpfex", "qwimblo"]  # made up for the test

    def text(toxic):
        words = [word() for _ in range(rng.randrange(20, 150))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    kinds = [int(i % 4 == 0) for i in range(600)]
    rows = documents(spark, [text(k) for k in kinds])
    labels = spark.createDataFrame([(i, k) for i, k in enumerate(kinds) if i < 400] + [(7, None), (None, 1)], "doc_id bigint, toxic int")
    model = train_toxicity(rows, labels)
    found = {r.doc_id: r.t for r in rows.where("doc_id >= 400").select("doc_id", toxicity("text", model).alias("t")).collect()}
    assert sum(found[i].predicted == kinds[i] for i in found) >= 0.97 * len(found)
    odd = documents(spark, TEXTS).select(toxicity("text", model).alias("t")).select("t.*").collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[0] == odd[1]
    untrained = train_toxicity(rows, labels.limit(0))
    assert rows.where(toxicity("text", untrained)["predicted"] == 0).count() == 600


def test_toxicity_by_hundreds_of_rare_words(spark):
    rng = random.Random(3)
    made_up = lambda letters: "".join(rng.choice(letters) for _ in range(8))  # no real words
    insults, common = [made_up("bcdfgjkquvwxz") for _ in range(300)], [made_up("aeilmnoprst") for _ in range(500)]
    kinds = [int(i % 4 == 0) for i in range(3000)]
    texts = [" ".join(rng.sample(rng.choices(common, k=60) + rng.choices(insults, k=4 * k), 60 + 4 * k)) for k in kinds]
    rows = documents(spark, texts)
    model = train_toxicity(rows, spark.createDataFrame(list(enumerate(kinds[:2400])), "doc_id bigint, toxic int"))
    found = rows.where("doc_id >= 2400").select("doc_id", toxicity("text", model)["predicted"].alias("p")).collect()
    assert sum(r.p == kinds[r.doc_id] for r in found) >= 0.98 * len(found)


def _share_right(spark, texts, kinds, trained):
    """Share of the texts after the first ``trained`` whose kind is told right, for each kind."""
    rows = documents(spark, texts)
    model = train_toxicity(rows, spark.createDataFrame(list(enumerate(kinds[:trained])), "doc_id bigint, toxic int"))
    found = rows.where(f"doc_id >= {trained}").select("doc_id", toxicity("text", model)["predicted"].alias("p")).collect()
    return [
        sum(r.p == kind for r in found if kinds[r.doc_id] == kind) / sum(kinds[r.doc_id] == kind for r in found)
        for kind in (0, 1)
    ]


def test_toxicity_by_the_order_of_common_words(spark):
    rng = random.Random(7)
    made_up = lambda: "".join(rng.choice("aeilmnoprst") for _ in range(6))  # no real words
    common = [made_up() for _ in range(300)]
    phrases = [(common[i], common[i + 1]) for i in range(0, 20, 2)]

    def text(toxic):
        parts = [[w] for w in rng.choices(common, k=80)]
        for a, b in rng.choices(phrases, k=5):
            parts += [[a, b]] if toxic else [[a], [b]]
        rng.shuffle(parts)
        return " ".join(w for part in parts for w in part)

    kinds = [int(i % 4 == 0) for i in range(1200)]
    clean, toxic = _share_right(spark, [text(k) for k in kinds], kinds, 800)
    assert clean >= 0.97 and toxic >= 0.9


def test_toxicity_in_text_without_spaces(spark):
    rng = random.Random(8)
    insults = ["zkraggu", "vulpfex", "qwimblo"]  # made up for the test

    def text(toxic):
        parts = ["".join(rng.choice("abcdefghijklmnop") for _ in range(9)) for _ in range(40)]
        for _ in range(4 * toxic):
            parts.insert(rng.randrange(len(parts)), rng.choice(insults))
        return "".join(parts)

    kinds = [int(i % 4 == 0) for i in range(900)]
    clean, toxic = _share_right(spark, [text(k) for k in kinds], kinds, 600)
    assert clean >= 0.97 and toxic >= 0.95


def test_class_model_counts_and_beats_word_frequencies(spark):
    rng = random.Random(4)
    names, verbs = [f"name{i}" for i in range(30)], [f"verb{i}" for i in range(30)]
    texts = [" ".join(x for _ in range(20) for x in (rng.choice(names), rng.choice(verbs))) for _ in range(300)]
    texts += [None, "", "NAME1 unseen\tunseen"]
    train = documents(spark, texts[:200])
    model = train_class_model(train, classes=6)
    rows = {r.doc_id: r for r in score_documents(documents(spark, texts), model).collect()}
    counts = Counter(w for t in texts[:200] for w in [*t.split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    for i, t in enumerate(texts):
        words = [*(t or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert rows[i].base_score == pytest.approx(base)
    held_out = range(200, 300)
    assert sum(rows[i].score for i in held_out) > sum(rows[i].base_score for i in held_out) + 20 * len(held_out) * 0.2


def test_class_model_learns_classes_of_words_that_are_not_clustered(spark):
    rng = random.Random(6)
    made_up = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(9))  # endings tell nothing
    kinds = [[made_up() for _ in range(1600)] for _ in "ab"]  # the first hundred of each are frequent

    def text(frequent):
        words = lambda kind: kind[:100] if rng.random() < frequent else kind[100:]
        return " ".join(rng.choice(words(kind)) for _ in range(60) for kind in kinds)

    texts = [text(0.7) for _ in range(600)] + [text(0) for _ in range(50)]
    model = train_class_model(documents(spark, texts[:600]), classes=4)
    rows = score_documents(documents(spark, texts[600:]), model).collect()
    assert sum(r.score - r.base_score for r in rows) > 0.2 * sum(r.n_tokens for r in rows)


def test_class_model_writes_less_than_the_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("loanroll.llm.class_ngrams.FREQUENT", 3)
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(2000)]
    folder = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        train_class_model(documents(spark, texts))
    finally:
        spark.sparkContext.setCheckpointDir(folder)
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < sum(map(len, texts))


def test_class_model_scores_texts_given_for_training_without_reading_them_again(spark, monkeypatch):
    monkeypatch.setattr("loanroll.llm.class_ngrams.FREQUENT", 3)
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(90)}" for _ in range(rng.randrange(40))) for _ in range(60)]
    given = documents(spark, [*texts, None, "", " only\there w1 w1\n"])
    trains = F.col("doc_id") % 3 != 2
    model = train_class_model(given, classes=4, trains=trains)
    apart = train_class_model(given.where(trains), classes=4)
    assert model.transitions == pytest.approx(apart.transitions)
    kept = score_documents(given, model)
    assert "MapInArrow" not in kept._jdf.queryExecution().toString()
    found, expected = ({r.doc_id: tuple(r) for r in rows.collect()} for rows in (kept, score_documents(given, apart)))
    assert len(found) == 63 and found.keys() == expected.keys()
    for doc, row in found.items():
        assert row == pytest.approx(expected[doc])


def test_tokens_of_slices_are_the_words_and_ends_of_whole_texts(monkeypatch):
    monkeypatch.setattr("loanroll.llm.class_ngrams.SLICE", 12)
    texts = ["A b  a", None, "", " \t", "\x0bÉa\x0c c\x1cd\u00a0e\r\n", "long " * 9, "x", " y"]
    found, firsts = [], []
    for t in _tokens(pa.array(texts)):
        words = [t.words[i].as_py() for i in t.ids.tolist()]
        firsts.append(t.first)
        for n in t.lengths.tolist():
            found.append(words[:n])
            words = words[n:]
        assert not words
    assert len(firsts) > 2 and firsts[0] == 0
    assert found == [[*(t or "").encode().lower().split(), b""] for t in texts]


def test_class_transitions_count_rare_words(spark, monkeypatch):
    texts = ["a b x1 x2 a", "a x3 b", "x4", "", None, "b a x1 x5 x6 b a"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = train_class_model(documents, classes=4)
    assert len(whole.frequent) == 9
    # All words but the end and the two most frequent ones are left to the join.
    monkeypatch.setattr("loanroll.llm.class_ngrams.FREQUENT", 3)
    cut = train_class_model(documents, classes=4)
    assert len(cut.frequent) == 3
    of = {bytes(r["word"]): r["class"] for r in cut.vocabulary.collect()}
    pairs = Counter()
    for t in texts:
        words = [b"", *(t or "").encode().split(), b""]
        pairs.update((of[v], of[w]) for v, w in zip(words, words[1:]))
    for v in range(4):
        total = sum(pairs[v, w] for w in range(4))
        for w in range(4):
            assert cut.transitions[v, w] == pytest.approx(math.log10((pairs[v, w] + 0.1) / (total + 0.4)))
