"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores the
measurements and one integer whose bits name the rules that failed. A policy is
a named set of rules, that is a bit mask: applying another version, or asking
what a policy would let through without one of its rules, needs no second look
at the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanroll.llm.words import SPACES, WORD, words_of

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A condition on the struct of measurements that is true where a document fails."""

    name: str
    fails: Callable[[Column], Column]


#: A rule's place gives its bit, so new rules go to the end.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("duplicate_lines", lambda m: (m["n_lines"] >= 4) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"])),
)


@dataclass(frozen=True)
class Policy:
    """A version of the rules that decide whether a document is kept."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        places = {rule.name: place for place, rule in enumerate(rules)}
        return sum(1 << places[name] for name in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_windows"))
FULL_POLICY = Policy("full", tuple(rule.name for rule in RULES))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where lambdas refer to it for every element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words stand in a window of ``size`` words that the text holds twice or more.

    Windows are compared by 64-bit hash. Positions are sorted by hash, so that
    repeated windows are neighbours, which takes n log n steps for n words.
    """
    windows = lambda w: F.when(
        F.size(w) >= size,
        F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda i: F.xxhash64(F.slice(w, i, size))),
    ).otherwise(F.array().cast("array<bigint>"))
    by_hash = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    places = lambda s: F.sort_array(
        F.transform(
            F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])),
            lambda x: x["at"],
        )
    )
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - x, F.lit(size)))),
        F.lit(0), lambda total, n: total + n,
    )
    return _let(
        _let(words, windows),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            _let(_let(by_hash(h), places), covered)
        ),
    ).cast("long")


def measurements(text: Column | str) -> Column:
    """Struct of what the rules look at, for each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words``. A null text counts as empty: all are 0.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    whole = lambda n: n.cast("long")
    of_words = lambda w: F.struct(F.size(w).alias("all"), repeated_words(w).alias("repeated"))
    of_lines = lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))
    parts = F.struct(
        _let(words_of(text), of_words).alias("words"),
        _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), of_lines).alias("lines"),
    )
    return _let(
        parts,
        lambda p: F.struct(
            whole(p["words"]["all"]).alias("n_words"),
            whole(F.length(F.translate(text, " " + SPACES, ""))).alias("word_chars"),
            whole(F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))).alias("n_symbols"),
            whole(p["lines"]["all"]).alias("n_lines"),
            whole(p["lines"]["all"] - p["lines"]["distinct"]).alias("n_dup_lines"),
            p["words"]["repeated"].alias("n_repeat_words"),
        ),
    )


MEASURED = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def ledger_entry(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Struct of the measurements and ``failures``, whose bit n is set if rule n fails."""

    def entry(m: Column) -> Column:
        bits = [F.when(rule.fails(m), F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, rule in enumerate(rules)]
        failures = reduce(Column.bitwiseOR, bits, F.lit(0).cast("long"))
        return F.struct(*(m[name].alias(name) for name in MEASURED), failures.alias("failures"))

    return _let(measurements(text), entry)


def passes(failures: Column, policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether failure bits hold none of the policy's rules."""
    return failures.bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablations(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule removes.

    The ledger is first counted by its failure bits, so the rest works on as
    many rows as there are combinations.
    """
    counts = (
        ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask(rules))).alias("bits"))
        .agg(F.count("*").alias("documents"))
        .withColumn(
            "rule",
            F.explode(F.array(*(
                F.struct(F.lit(rule.name).alias("name"), F.lit(1 << place).cast("long").alias("bit"))
                for place, rule in enumerate(rules) if rule.name in policy.rules
            ))),
        )
    )
    fails, alone = F.col("bits").bitwiseAND(F.col("rule.bit")) != 0, F.col("bits") == F.col("rule.bit")
    return counts.groupBy(F.col("rule.name").alias("rule")).agg(
        F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(alone, F.col("documents")).otherwise(0)).alias("removed_by_this_alone"),
    )
