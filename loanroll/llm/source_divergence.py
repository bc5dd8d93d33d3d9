"""How far the sources of each language differ in the words they use, and which words set a source apart.

Every source's word frequencies are compared with those of the other sources of
its language by a triangular divergence: the squared difference of two smoothed
shares over their sum, added up over the vocabulary. The same measure against the
whole language finds the words that mark a source. Shares are whole billionths and
all arithmetic is exact, so results don't depend on how rows are dealt to tasks.

Tasks count terms in numpy (see ``term_runs``); Spark adds the counts up. Sources
are compared block by block of the vocabulary, and the blocks' sums added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanroll.llm.checkpoints import broadcast_if_few, checkpointed
from loanroll.llm.term_runs import term_runs

#: Bytes of text that are counted at once.
CHUNK_BYTES = 6_000_000
#: Shares, terms times sources, in one block of the vocabulary.
BLOCK_SHARES = 100_000
UNIT = 1_000_000_000

COUNTS = "lang string, source string, term string, n bigint, documents bigint"


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of rows whose sizes add up to CHUNK_BYTES at most, or that hold one row."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > CHUNK_BYTES:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
        codes = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        texts = batch["text"].cast(pa.binary())
        for rows in _chunks(np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1])):
            there, groups = np.unique(codes[rows], return_inverse=True)
            for group, terms, count, spans in term_runs(texts[rows].to_pylist(), groups):
                code = there[group]
                yield pa.RecordBatch.from_arrays(
                    [
                        lang.dictionary.take(pa.array(code // len(source.dictionary))),
                        source.dictionary.take(pa.array(code % len(source.dictionary))),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array(count, pa.int64()),
                        pa.array(spans, pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "documents"],
                )


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share in whole billionths; 0 without a vocabulary."""
    share = f"1 + cast({UNIT} as decimal(38,0)) * ({count} + 2) div ({total} + 2 * {terms})"
    return F.when(F.col(terms) > 0, F.expr(share)).otherwise(F.lit(0)).cast("long")


def _compare(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of all pairs of a language's sources over one block of the vocabulary."""
    sources = sources.sort_by("source")
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    terms = shares["term"].combine_chunks().dictionary_encode()
    p = np.tile(sources["unused"].to_numpy(), (len(terms.dictionary), 1))
    p[terms.indices.to_numpy(), [place[s] for s in shares["source"].to_pylist()]] = shares["p"].to_numpy()
    left, right, value = [], [], []
    for i in range(len(names) - 1):
        one, others = p[:, i : i + 1], p[:, i + 1 :]
        left += [names[i]] * (len(names) - i - 1)
        right += names[i + 1 :]
        value.append(((one - others) ** 2 // (one + others)).sum(0))
    return pa.table(
        {
            "lang": pa.array([sources["lang"][0].as_py()] * len(left), pa.string()),
            "source": pa.array(left, pa.string()),
            "item": pa.array(right, pa.string()),
            "value": pa.array(np.concatenate(value) if value else [], pa.int64()),
        }
    )


def source_divergence(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1) of what is compared.

    ``documents`` has ``text``, ``lang`` and ``source``; null counts as empty, and an
    empty language or source is one of its own. A language's vocabulary are the terms
    in ``least_documents`` of its rows or more. Part ``pair`` has the divergence of a
    source from every other one (0 where there is no vocabulary), part ``term`` the
    ``top_terms`` terms that are most over-represented in it. The largest value comes
    first, ties in the order of the items' bytes. No rows give no rows.
    """
    rows = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    same_term = Window.partitionBy("lang", "term")
    kept = checkpointed(
        rows.mapInArrow(_count_terms, COUNTS)
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "in_lang": F.sum("n").over(same_term),
                "documents": F.sum("documents").over(same_term),
                "new": F.col("source") == F.min("source").over(same_term),
            }
        )
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("new").alias("new"))
    of_lang = Window.partitionBy("lang")
    sources = checkpointed(
        rows.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .fillna(0)
        # One row per source and language.
        .withColumns(
            {
                "lang_total": F.sum("total").over(of_lang),
                "terms": F.sum("new").over(of_lang),
                "sources": F.count("*").over(of_lang),
            }
        )
        .drop("new")
        .withColumn("blocks", F.ceil((F.col("terms") * F.col("sources") + 1) / F.lit(BLOCK_SHARES)).cast("int"))
    )
    shares = kept.join(broadcast_if_few(sources), ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    placed = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    everywhere = sources.select(
        "lang", "source", F.expr("explode(sequence(0, blocks - 1))").alias("block"), _share("0", "total", "terms").alias("unused")
    )
    compared = (
        placed.groupBy("lang", "block")
        .cogroup(everywhere.groupBy("lang", "block"))
        .applyInArrow(_compare, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    both_ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = compared.select("lang", both_ways.alias("of"), "value").select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value")

    terms = (
        shares.withColumn("q", _share("in_lang", "lang_total", "terms"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
