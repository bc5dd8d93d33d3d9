"""Toxic text found by comparing compressed lengths under two zstandard dictionaries.

The ordinary dictionary holds the words of ordinary documents. The toxic one
holds the same and, before them, what toxic documents have in common: words,
pairs of neighbouring words and, from text without spaces, pieces of it. The
text runs past in overlapping windows of several words. A window that is shorter
with the toxic dictionary repeats such a passage; the shared part makes
all other windows come out equal. How many windows save how many bytes
becomes a probability through a logistic curve. The curve is fitted by cross-validation:
every labelled document is scored with a dictionary that it took no part in.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanroll.llm.samples import hash_sample
from loanroll.llm.text_udf import score_texts
from loanroll.llm.words import lower_ascii, words_of

#: Both dictionaries end with this, and so does each window: without it, zstandard stores so short an input as it is.
CARRIER = b" = window carrier\n"
WINDOW_BYTES = 48
#: Windows are counted by whether they save at least so many bytes.
SAVINGS = (1, 2, 3, 4)

#: Longer words count as text without spaces and are learnt in pieces of so many characters.
WORD_BYTES = 48
PIECES = (3, 5, 7)
#: zstandard refers to nothing shorter.
LEAST_BYTES = 5
#: Passages in fewer training documents can't show that they are toxic.
LEAST_DOCUMENTS = 3
#: Share of the passages taken for toxic that may be so by chance.
FALSE_SHARE = 0.05
#: Parts of the labelled documents in the cross-validation.
PARTS = 4

EVIDENCE = {"windows": pa.int64()} | {f"saved_{n}": pa.int64() for n in SAVINGS}


@dataclass(frozen=True)
class ToxicityModel:
    """What the dictionaries hold, and the logistic curve over a document's windows."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def probability(self, evidence: tuple[int, ...]) -> float:
        z = self.weights[0] + sum(w * math.log1p(n) for w, n in zip(self.weights[1:], evidence))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _compressor(content: bytes):
    dictionary = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    log = max(15, len(content).bit_length())  # the tables hold every place of the dictionary
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=LEAST_BYTES, hash_log=log + 1, chain_log=log,
        search_log=6, window_log=log + 2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params).compress


def _open_evidence(ordinary: bytes, toxic: bytes):
    plain, marked = _compressor(ordinary), _compressor(toxic + ordinary)
    step = WINDOW_BYTES // 2

    def evidence(text: bytes) -> tuple[int, ...]:
        text = b" ".join([b"", *text.lower().split(), b""])
        starts = range(0, max(1, len(text) - step), step)
        saved = [0] * (SAVINGS[-1] + 1)
        for at in starts:
            window = text[at : at + WINDOW_BYTES] + CARRIER
            less = len(plain(window)) - len(marked(window))
            if less > 0:
                saved[min(less, SAVINGS[-1])] += 1
        return len(starts), *(sum(saved[n:]) for n in SAVINGS)

    return evidence


def _open_scorer(model: ToxicityModel, threshold: float):
    evidence = _open_evidence(model.ordinary, model.toxic)

    def score(text: bytes) -> tuple[float, int]:
        p = model.probability(evidence(text))
        return p, int(p >= threshold)

    return score


def toxicity(text: Column | str, model: ToxicityModel, threshold: float = 0.7) -> Column:
    """Struct ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) of each whole text.

    Null and empty texts get the score of a document without any words.
    """
    return score_texts(text, {"score": pa.float64(), "predicted": pa.int32()}, _open_scorer, model, threshold)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    toxic_documents: int = 5_000,
    ordinary_documents: int = 15_000,
) -> ToxicityModel:
    """Fit the dictionaries and the curve on a bounded sample of labelled documents.

    About ``toxic_documents`` and ``ordinary_documents`` labelled rows at most take
    part, picked by a hash of their id; equal texts count once. Rows whose id or
    label is null are ignored. Without labels of both kinds, every document gets the
    share of toxic labels as its score.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)"
    )
    picked = None
    for kind, most in ((1, toxic_documents), (0, ordinary_documents)):
        rows = hash_sample(known.where(F.col("toxic") == kind), "id", most)
        picked = rows if picked is None else picked.union(rows)
    # The sample's row bound bounds this broadcast.
    sample = (
        documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .where("text is not null")
        .join(F.broadcast(picked), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("id").alias("id"))
        .withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(PARTS)))
        .persist()
    )
    try:
        return _fit(sample)
    finally:
        sample.unpersist()


def _fit(sample: DataFrame) -> ToxicityModel:
    totals = {(r.part, r.toxic): r["count"] for r in sample.groupBy("part", "toxic").count().collect()}
    toxic, ordinary = (sum(n for (_, kind), n in totals.items() if kind == k) for k in (1, 0))
    if not toxic or not ordinary:
        share = (toxic + 0.5) / (toxic + ordinary + 1)
        return ToxicityModel(b"", b"", (math.log(share / (1 - share)),))
    # Documents of each kind and part that hold a passage, as one column each.
    held = [
        F.count_if((F.col("part") == part) & (F.col("toxic") == kind)).alias(f"{name}{part}")
        for part in range(PARTS)
        for kind, name in ((1, "t"), (0, "o"))
    ]
    counts = (
        _passages(sample)
        .groupBy("passage")
        .agg(F.count("*").alias("documents"), *held)
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .persist()
    )
    try:
        plain = _ordinary_words(counts)
        rows = []
        for part in range(PARTS):
            others = [p for p in range(PARTS) if p != part]
            marked = _toxic_passages(counts, others, totals)
            scored = sample.where(F.col("part") == part).select(
                "toxic", score_texts("text", EVIDENCE, _open_evidence, plain, marked).alias("e")
            )
            rows += scored.select("toxic", "e.*").collect()
        return ToxicityModel(plain, _toxic_passages(counts, list(range(PARTS)), totals), _logistic(rows))
    finally:
        counts.unpersist()


def _passages(sample: DataFrame) -> DataFrame:
    """Each document's distinct words, pairs of neighbouring words and pieces of very long words."""
    words = sample.select("part", "toxic", words_of(lower_ascii("text")).alias("words"))
    short = F.filter("words", lambda w: F.octet_length(w) <= WORD_BYTES)
    singles = F.transform(short, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    following = F.slice("words", F.lit(2), F.size("words"))
    pairs = F.filter(
        F.zip_with("words", following, lambda a, b: F.concat(F.lit(" "), a, F.lit(" "), b, F.lit(" "))),
        lambda pair: F.octet_length(pair) <= WORD_BYTES,
    )
    # Stretches of 40 characters, each with the start of the next: a place far into a long string is slow to reach.
    stretch = f"(?s)(?=(.{{1,{39 + PIECES[-1]}}})).{{1,40}}"
    long = F.filter("words", lambda w: F.octet_length(w) > WORD_BYTES)
    stretches = F.flatten(F.transform(long, lambda w: F.regexp_extract_all(w, F.lit(stretch), F.lit(1))))
    pieces = F.flatten(
        F.transform(
            stretches,
            lambda s: F.flatten(
                F.array(*[F.transform(F.sequence(F.lit(1), F.lit(40)), lambda at, n=n: F.substring(s, at, F.lit(n))) for n in PIECES])
            ),
        )
    )
    found = F.array_distinct(F.concat(singles, pairs, F.filter(pieces, lambda p: F.octet_length(p) >= LEAST_BYTES)))
    return words.select("part", "toxic", F.explode(found).alias("passage"))


def _ordinary_words(counts: DataFrame) -> bytes:
    """Words of ordinary documents, the most frequent last: the nearest are the cheapest to refer to."""
    documents = sum((F.col(f"o{part}") for part in range(PARTS)), F.lit(0))
    words = counts.select("passage", documents.alias("o")).where(
        (F.col("o") >= LEAST_DOCUMENTS) & F.col("passage").rlike(r"^ [^ ]+ $")
    )
    # The sample's row bound bounds these words.
    found = sorted((r.o, r.passage) for r in words.collect())
    return b"".join(word.rstrip(" ").encode() for _, word in found) + b" "


def _toxic_passages(counts: DataFrame, parts: list[int], totals: dict[tuple[int, int], int]) -> bytes:
    """Passages that more toxic documents of these parts hold than chance explains, the surest last."""
    toxic, ordinary = (sum(totals.get((part, kind), 0) for part in parts) for kind in (1, 0))
    if not toxic or not ordinary:
        return b""
    t, o = (sum((F.col(f"{name}{part}") for part in parts), F.lit(0)).alias(name) for name in "to")
    tested = counts.select("passage", t, o).where(F.col("t") + F.col("o") >= LEAST_DOCUMENTS)
    chance = _log_chance(toxic / (toxic + ordinary))
    # One row per pair of document counts.
    pairs = tested.groupBy("t", "o").count().select(chance.alias("p"), "count").collect()
    limit = _significant([(r.p, r["count"]) for r in pairs], sum(r["count"] for r in pairs))
    # The sample's row bound bounds these passages.
    found = tested.select("passage", chance.alias("p")).where(F.col("p") <= limit).collect()
    marked = sorted(((r.p, r.passage) for r in found), reverse=True)
    # A pair with a toxic word tells nothing more, and its other word would match ordinary text.
    toxic_words = {passage.strip(" ") for _, passage in marked}
    return b"".join(passage.encode() for _, passage in marked if len(w := passage.split()) < 2 or toxic_words.isdisjoint(w))


def _log_chance(share: float) -> Column:
    """Log of a bound on how likely ``t`` or more of a passage's ``t + o`` documents are toxic by chance.

    ``share`` is that of toxic documents among all. The bound is Chernoff's.
    """
    t, o = F.col("t").cast("double"), F.col("o").cast("double")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (t + o) / expected)).otherwise(0.0)
    return F.when(t > share * (t + o), -part(t, share) - part(o, 1 - share)).otherwise(0.0)


def _significant(found: list[tuple[float, int]], tested: int) -> float:
    """The largest log chance at which no more than FALSE_SHARE of what is taken is expected to be false.

    ``found`` has log chances and how many passages have each (Benjamini and Hochberg's procedure).
    """
    limit, taken = -math.inf, 0
    for p, count in sorted(found):
        taken += count
        if p <= math.log(FALSE_SHARE * taken / tested):
            limit = p
    return limit


def _logistic(rows) -> tuple[float, ...]:
    """Ridge logistic regression of the label on the log counts of windows, by Newton steps."""
    x = np.array([[1.0, *(math.log1p(r[name]) for name in EVIDENCE)] for r in rows])
    y = np.array([r.toxic for r in rows], dtype=float)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [1e-1] * len(EVIDENCE))

    def loss(w):
        return np.logaddexp(0, x @ w).sum() - y @ (x @ w) + w @ ridge @ w / 2

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        # Where windows tell the labels apart without error, a whole step can overshoot.
        while np.abs(step).max() >= 1e-6 and loss(w + step) > loss(w):
            step /= 2
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)
