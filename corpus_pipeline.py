"""Turns raw documents into token ids for training, in five stages.

Toxic documents go, then those that fail the quality rules. Of each group of
similar documents one stays. Sources are mixed to target weights, and the
result is encoded. Every stage works on all that the one before kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanroll.llm.byte_bpe import encode_text
from loanroll.llm.checkpoints import checkpoint_folder
from loanroll.llm.quality_rules import FULL_POLICY, ledger_entry, passes
from loanroll.llm.shingle_join import one_of_each_group
from loanroll.llm.source_mix import mixed_rows
from loanroll.llm.toxicity import toxicity, train_toxicity
from loanroll.llm.words import count_words
from loanroll.sources.folders import remove_folder

RANKS = "byte_bpe_multi_50k.tiktoken"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, doesn't take for toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity("text", model)["predicted"] == 0)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return docs.where(passes(ledger_entry("text")["failures"], FULL_POLICY))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group linked by five-word shingles."""
    return one_of_each_group(docs, words=5, similarity="0.8")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixed_rows(docs, count_words("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    return docs.select("doc_id", "lang", "source", encode_text("text", RANKS).alias("e")).select(
        "doc_id", "lang", "source", "e.*"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("similar documents", drop_similar),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's rows are written as Parquet for the next.

    What a stage wrote is removed once the next one is done. The last one's rows stay.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
