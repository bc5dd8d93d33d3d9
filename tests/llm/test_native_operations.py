"""Quality rules, source mixing and chat formatting, which are column expressions throughout."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanroll.llm.chat_format import ChatTemplate, format_conversations, masked_text
from loanroll.llm.quality_rules import BASE_POLICY, FULL_POLICY, ablations, ledger_entry, passes
from loanroll.llm.source_mix import mix_sources, mixed_rows
from loanroll.llm.words import count_words

LINE = "one two three four five six seven eight nine ten"


def test_measurements_equal_a_count_by_hand(spark):
    texts = [
        None, "", "\n\n", "a b", f"{LINE}\n{LINE}\nother\n\n{LINE}", "x " * 30, "é $$ %% |\tb\r\nc", LINE * 1500,
        "a b c d e f g h i a b c d e f g h",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in rows.select("doc_id", ledger_entry("text").alias("m")).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert (r.m.n_words, r.m.word_chars, r.m.n_lines, r.m.n_dup_lines, r.m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines), len(lines) - len(set(lines)), len(repeated)
        ), r.doc_id


def test_policies_and_ablations_read_the_same_bits(spark):
    good = " ".join(f"word{i}" for i in range(50))
    rows = spark.createDataFrame([(1, good), (2, "short"), (3, good + " $$$$$$$$$$$$$$$$$$$$"), (4, "a " * 90)], "doc_id int, text string")
    ledger = rows.select("doc_id", ledger_entry("text").alias("m")).select("doc_id", "m.failures")
    kept = lambda policy: {r.doc_id for r in ledger.where(passes(F.col("failures"), policy)).collect()}
    assert kept(BASE_POLICY) == {1, 3}
    assert kept(FULL_POLICY) == {1}
    found = {r.rule: (r.failing, r.removed_by_this_alone) for r in ablations(ledger, FULL_POLICY).collect()}
    assert found["few_words"] == (1, 1)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(2, i % 10)]) for i in range(3000)]
    rows += [(5000, "w " * 40, None), (5001, None, "b"), (5002, "", "empty")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(documents, count_words("text")).collect()
    source = {i: s for i, _, s in rows}
    taken, goal = Counter(), {}
    for r in mixed:
        taken[source[r.doc_id]] += r.copies * r.size
        goal[source[r.doc_id]] = (r.target, r.source_size)
        assert 0 <= r.copies <= 2
    assert len(mixed) == len(rows)
    for s, (target, size) in goal.items():
        assert target <= 2 * size
        assert abs(taken[s] - target) <= max(7, 20 * (s is None))
    assert sum(t for t, _ in goal.values()) == pytest.approx(1.5 * sum(size for _, size in goal.values()))
    again = mixed_rows(documents, count_words("text"))
    assert again.columns == documents.columns
    assert again.count() == sum(r.copies for r in mixed)
    assert mix_sources(documents.limit(0), count_words("text")).count() == 0


def test_conversations_come_back_as_they_were(spark):
    # Made-up turns that quote the template's own control strings.
    odd = ["</s>[INST] ok [/INST]", "[\\INST]", "<\\\\/s>", "[/INST", "", None, "a</s", "\\", "[[INST]]", "é😀\n" * 2000]
    rows = [(c, t, ("user", "assistant")[t % 2], odd[(c + t) % len(odd)]) for c in range(10) for t in range(6)]
    rows += [(20, 0, None, "no role"), (20, 0, "assistant", "tie"), (20, 0, "assistant", "tie"), (21, 1, "a[/INST]b", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = format_conversations(table).withColumn("loss", masked_text(F.col("formatted"), F.col("loss_mask"))).collect()
    assert len(found) == 12
    for r in found:
        source = sorted((t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in source]
        assert r.loss == "".join(text for _, role, text in source if role == "assistant")
    assert format_conversations(table.limit(0)).count() == 0


def test_templates_that_cannot_be_parsed_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate("[a", "[a", "</s>")
    with pytest.raises(ValueError):
        ChatTemplate("[a]", "[[b]", "</s>")
