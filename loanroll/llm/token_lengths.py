"""Exact histogram of document lengths in tokens, and what follows from it.

Documents of equal encoded length are counted together. The histogram has at
most as many rows as the longest document has tokens, however many documents
there are, and running sums from its long end answer totals, quantiles and
truncated totals for every context limit without another look at the texts.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanroll.llm.text_udf import score_texts

#: How texts are split before merging, for all rank files of the tokenizer folder.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file; the folder defaults to ``$TOKENIZER_DIR`` of this process."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _open_counter(name: str, folder: str | None):
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(name, folder), special_tokens={})
    return lambda text: (len(encoding.encode_ordinary(text.decode())),)


def token_count(text: Column | str, ranks: str, folder: str | None = None) -> Column:
    """The number of tokens of each whole text, special tokens being ordinary text; 0 for null."""
    return score_texts(text, {"n": pa.int64()}, _open_counter, ranks, folder)["n"]


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """For each length that occurs, what a context limit of that length means for the corpus.

    ``documents``: documents of just that length; ``fitting_documents`` and
    ``fitting_tokens``: those no longer than the limit; ``longer_documents`` and
    ``longer_tokens``: the rest; ``truncated_tokens``: tokens left if every
    document is cut at the limit; ``quantile``: share of documents that fit.
    Null lengths are ignored; an empty table gives no rows.
    """
    counts = (
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("context_limit"))
        .agg(F.count("*").alias("documents"))
    )
    # One task: its rows are distinct lengths, which the longest document bounds.
    longer = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("documents") * F.col("context_limit")
    return (
        counts.withColumn("longer_documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .withColumn("fitting_documents", F.sum("documents").over(every) - F.col("longer_documents"))
        .withColumn("fitting_tokens", F.sum(tokens).over(every) - F.col("longer_tokens"))
        .withColumn("truncated_tokens", F.col("fitting_tokens") + F.col("longer_documents") * F.col("context_limit"))
        .withColumn("quantile", F.col("fitting_documents") / (F.col("fitting_documents") + F.col("longer_documents")))
    )


def totals_at(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: documents and tokens in all, and tokens left when documents are cut at any ``limit``."""
    length = F.col("context_limit")
    return histogram.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum(F.col("documents") * length), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.col("documents") * F.least(length, F.lit(limit))), F.lit(0)).alias("truncated_tokens"),
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row: the smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("context_limit").alias("length"))
