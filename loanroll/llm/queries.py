"""The corpus operations applied to the tables of a folder.

Each function takes (spark, tables_dir) and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanroll.llm.byte_bpe import encoding_digests
from loanroll.llm.chat_format import format_conversations, masked_text
from loanroll.llm.checkpoints import checkpointed
from loanroll.llm.class_ngrams import score_documents, train_class_model
from loanroll.llm.license_notices import license_notices
from loanroll.llm.near_copies import near_copies
from loanroll.llm.quality_rules import BASE_POLICY, FULL_POLICY, ledger_entry, passes
from loanroll.llm.shingle_join import similar_documents
from loanroll.llm.source_divergence import source_divergence
from loanroll.llm.source_mix import mix_sources
from loanroll.llm.token_lengths import length_histogram, token_count
from loanroll.llm.toxicity import toxicity, train_toxicity
from loanroll.llm.vector_codes import compress_vectors
from loanroll.llm.vector_search import quantised, top_products
from loanroll.llm.words import count_words

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    documents = _table(spark, tables_dir, "documents")
    return documents.select("doc_id", encoding_digests("text", RANKS).alias("e")).select("doc_id", "e.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more over three-word shingles."""
    groups = similar_documents(_table(spark, tables_dir, "documents"), words=3, similarity="0.9")
    return groups.withColumnRenamed("n_ngrams", "n_shingles")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from what is read back of them."""
    loss = masked_text(F.col("formatted"), F.col("loss_mask"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return format_conversations(conversations).withColumn("loss", loss).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), count_words("text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every context limit means for the corpus, from the exact histogram of token counts."""
    documents = _table(spark, tables_dir, "documents")
    return length_histogram(documents.select(token_count("text", RANKS).alias("n_tokens")))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents, misspelt ones included."""
    documents = _table(spark, tables_dir, "documents")
    return documents.select("doc_id", license_notices("text").alias("n")).select("doc_id", "n.*")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under word frequencies and a class model learned from four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    model = train_class_model(documents, trains=_fold(5) != 1)
    return score_documents(documents, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of all documents, the rules they fail and whether they are kept."""
    ledger = _table(spark, tables_dir, "documents").select("doc_id", ledger_entry("text").alias("entry"))
    failures = F.col("entry.failures")
    return ledger.select(
        "doc_id", "entry.n_words", "entry.word_chars", "entry.n_symbols", "entry.n_dup_lines", "entry.n_repeat_words",
        (~passes(failures, BASE_POLICY)).alias("base_failed"), passes(failures, FULL_POLICY).alias("kept"), "entry.failures",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = train_toxicity(documents, labels.where(_fold(3) != 1))
    scored = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity("text", model).alias("t"))
    return scored.select("doc_id", "held_out", "t.*")


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the ten terms that mark each source."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings in 16 parts of 64 entries, with the error of each vector and of its label."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "label", quantised(F.col("embedding"), 256).alias("vector"))
    found = compress_vectors(vectors)
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    coded = checkpointed(found.rows.select("vec_id", "label", F.array_join(digits, "").alias("code"), F.col("code_error").alias("error")))
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(found.codebooks_sha256).alias("codebooks_sha256")
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more over two-word shingles; the first of each is kept."""
    groups = near_copies(_table(spark, tables_dir, "documents"), words=2, similarity="0.8")
    return groups.withColumnRenamed("n_ngrams", "n_shingles").withColumn("kept", F.col("doc_id") == F.col("component_id"))
