"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks.

A token sequence is what byte-pair encoding gives exactly if each two neighbours
in it are what the encoding gives for their joint text.  All neighbours inside an
encoded chunk are.  So where two overlapping chunks both hold the same token at
the same place, the sequence may pass from one chunk to the next at that token.
If an overlap holds no such token, the text is cut anew in larger chunks with
wider overlaps, in the end as one chunk.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.llm.storage import store
from tessera.llm.tokenization import piece_processor

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
TEXTS_AT_ONCE = 200


def _whole_counts(model: Broadcast) -> Column:
    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        processor = piece_processor(model.value)
        values = texts.fill_null("").to_pylist()
        found: list[int] = []
        for at in range(0, len(values), TEXTS_AT_ONCE):
            found += map(len, processor.encode(values[at : at + TEXTS_AT_ONCE], num_threads=1))
        return pa.array(found, pa.int64())

    return count


def _encoded(model: Broadcast, chunk: int, overlap: int) -> Column:
    """Token count of a chunk, and its tokens in the overlaps at its head and tail.

    A token is named by its id and its bytes from the start of the overlap.  The first
    token of a chunk stands next to an added space, so it is never offered as common.
    """
    strings = ArrayType(StringType())
    kind = StructType([StructField("n", LongType()), StructField("head", strings), StructField("tail", strings)])

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        processor = piece_processor(model.value)
        counts, heads, tails = [], [], []
        for text in texts.to_pylist():
            tokens = [(p.begin, p.end, p.id) for p in processor.encode(text, return_type="proto").pieces]
            head_end, tail_start = len(text[:overlap].encode()), len(text[:chunk].encode())
            named = lambda first: [
                f"{begin - first}:{end - first}:{token}" if end > begin > 0 else f"{first}:{k}"
                for k, (begin, end, token) in enumerate(tokens)
                if (begin >= first if first else begin < head_end)
            ]
            counts.append(len(tokens))
            heads.append(named(0))
            tails.append(named(tail_start))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(heads, pa.list_(pa.string())), pa.array(tails, pa.list_(pa.string()))], ["n", "head", "tail"]
        )

    return encode


def _spliced(long_texts: DataFrame, model: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """Counts of long texts; null where two chunks have no token in common."""
    # One pass cuts the text; each part then takes the overlap from the head of the next.  A last
    # part no longer than the overlap is already inside the chunk before it.
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    with_overlap = F.zip_with("parts", F.slice("parts", F.lit(2), F.size("parts")), lambda part, following: F.concat(part, F.coalesce(F.substring(following, 1, overlap), F.lit(""))))
    chunks = (
        long_texts.select("doc_id", parts.alias("parts"))
        .select("doc_id", F.posexplode(with_overlap).alias("chunk", "text"))
        .where((F.col("chunk") == 0) | (F.length("text") > overlap))
        .repartition("doc_id", "chunk")
    )
    encoded = store(
        chunks.select("doc_id", "chunk", _encoded(model, chunk, overlap)("text").alias("e")).select("doc_id", "chunk", "e.*"),
        "chunks",
    )
    following = encoded.select("doc_id", (F.col("chunk") - 1).alias("chunk"), F.col("head").alias("next_head"))
    common = F.try_element_at(F.array_intersect("tail", "next_head"), F.lit(1))
    surplus = F.size("tail") - F.array_position("tail", common) + F.array_position("next_head", common)
    return (
        encoded.join(following, ["doc_id", "chunk"], "left")
        .select("doc_id", "n", F.when(F.col("next_head").isNull(), 0).otherwise(surplus).alias("surplus"))
        .groupBy("doc_id")
        .agg(F.when(F.count("surplus") == F.count("*"), F.sum("n") - F.sum("surplus")).alias("n_tokens"))
    )


def count_tokens(documents: DataFrame, model: Broadcast, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Tokens of every text as sentencepiece counts them for the whole text.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens``, one row per document with a unique
    ``doc_id``; a null or empty text has no tokens.  The chunks of a text longer
    than ``chunk`` characters are spread over the cluster.
    """
    if not 0 < overlap < chunk:
        raise ValueError("the overlap must be shorter than the chunk")
    own = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    result = own.where(~is_long).select("doc_id", "n_bytes", _whole_counts(model)("text").alias("n_tokens"))
    waiting = store(own.where(is_long), "long-texts")
    while not waiting.isEmpty():
        counted = store(_spliced(waiting.dropDuplicates(["doc_id"]), model, chunk, overlap), "spliced")
        result = result.unionByName(waiting.select("doc_id", "n_bytes").join(counted.dropna(), "doc_id"))
        waiting = waiting.join(counted.where("n_tokens IS NULL").select("doc_id"), "doc_id", "left_semi")
        chunk, overlap = 8 * chunk, 8 * overlap
    return result
