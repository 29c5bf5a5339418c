"""From raw documents to packed training sequences, one operator a stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents that stay,
with their columns; the last one returns the place of every piece in the training
sequences.  ``folder`` holds the tables that a stage reads besides its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, ngram_join, packing, substring_dedup
from tessera.llm.queries import PACKING_VOCABULARY
from tessera.llm.storage import bound_batches, store
from tessera.llm.tokenization import vocabulary, vocabulary_path
from tessera.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a determinable language: null texts, and texts without a letter."""
    bound_batches(spark)
    network = language_id.fit_language_network(docs)
    if not network.languages:  # no document is labelled, so only the letters can tell
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), language_id.predicted(network, "text").alias("found"))
    return found.where(F.col("found.lang_pred") != language_id.UNDETERMINED).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return ngram_join.keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    bound_batches(spark)
    return substring_dedup.remove_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    bound_batches(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs, vocabulary(spark, vocabulary_path(PACKING_VOCABULARY)))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
