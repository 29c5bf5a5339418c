"""Reports of the corpus operators over the tables of one folder.

Every function takes a session and a folder and works on whole tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import collocations, decontamination, language_id, ngram_join, packing, quality, sharding, spelling, token_counts, warc
from tessera.llm.storage import bound_batches, store
from tessera.llm.tokenization import vocabulary, vocabulary_path
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table

SHARDS = 40
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
GOOD_SCORE = 0.3


def _fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id, the same in every run."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, folder, "documents")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of at most 2048 tokens."""
    words = vocabulary(spark, vocabulary_path(PACKING_VOCABULARY))
    return packing.pack_documents(_documents(spark, folder), words).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated quality of every document, learnt from four fifths of the labelled ones."""
    documents = _documents(spark, folder)
    scored = store(documents.select("doc_id", quality.text_statistics("text").alias("statistics")), "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(scored.where(_fold(5) != 0).join(labels, "doc_id"))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(model, "statistics").alias("score")).select(
        "*", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added."""
    rows = _documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of("doc_id", [1.0] * SHARDS).alias("shard"),
        sharding.shard_of("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.number_within_shards(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 4096 tokens."""
    pieces = vocabulary(spark, vocabulary_path(COUNTING_VOCABULARY))
    counted = token_counts.count_tokens(_documents(spark, folder), pieces)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.with_benchmark_hits(_documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits")).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    documents = _documents(spark, folder)
    network = language_id.fit_language_network(documents.where(_fold(3) != 1))
    return language_id.identify(documents.select("doc_id", "text"), network).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts of every document, and its number of links."""
    return ngram_join.duplicate_classes(_documents(spark, folder))


def ranked_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose parts meet most often beyond chance."""
    return collocations.collocations(_documents(spark, folder))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of all documents with the more frequent words one edit away."""
    words = spelling.word_counts(_documents(spark, folder), spelling.without_marked_letter)
    return spelling.spelling_forms(words)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, copies as revisits, and report what the archives hold."""
    warc.register(spark)
    bound_batches(spark)
    archive = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    warc.with_revisits(pages).write.format("warc").mode("append").save(archive)
    stored = F.col("record_type") == "response"
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return spark.read.format("warc").load(archive).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
