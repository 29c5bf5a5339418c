"""SimHash fingerprints of texts, and search within a Hamming radius.

Every run of ``TERM_WORDS`` words votes on the signed bits of the fingerprint,
with the weight of the letters it holds, so long and therefore rare words count
more than short common ones.  Texts that share most terms get fingerprints that
differ in few bits.

The search splits fingerprints into blocks.  Two fingerprints that differ in at
most ``radius`` bits agree in all but ``radius`` blocks, so one table per choice
of blocks that agree finds every such pair by an equality join.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.words import mix, shingles, sums_by_text, word_blocks

BITS = 128
TERM_WORDS = 2
#: Weight of a term whose first word has twelve letters or more; shorter ones weigh less.
MAX_WEIGHT = 5
#: A text is split in smaller blocks here, as every word takes BITS bytes.
BLOCK_BYTES = 1 << 19


def _majorities(terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Packed bits that hold over half of the weight of each text's terms.

    Votes are summed eight bits at a time, as bytes of one 64-bit word; runs of
    terms short enough to stay below 256 are summed first.
    """
    halves = np.stack([terms, mix(terms ^ np.uint64(0xA5A5A5A5A5A5A5A5))], axis=1)
    votes = np.unpackbits(halves.view(np.uint8), axis=1).view(np.uint64)
    votes *= weights[:, None]
    runs = np.union1d(np.arange(0, len(terms) + 1, 255 // MAX_WEIGHT), bounds)
    partial = np.add.reduceat(votes, runs[:-1], axis=0).view(np.uint8) if len(terms) else votes.view(np.uint8)
    ones = sums_by_text(partial, np.searchsorted(runs, bounds), np.add, 0, np.int64)
    total = sums_by_text(weights, bounds, np.add, 0)
    return np.packbits(2 * ones > total[:, None].astype(np.int64), axis=1)


def fingerprint_array(texts: pa.Array) -> pa.Array:
    """Fingerprint each text as ``BITS / 4`` hex digits; a text without words gets zeros."""
    found = []
    for _, _, words in word_blocks(texts, BLOCK_BYTES):
        terms, bounds = shingles(words, TERM_WORDS)
        letters = (words.ends - words.starts).astype(np.uint64)
        first = np.repeat(words.bounds[:-1] - bounds[:-1], np.diff(bounds)) + np.arange(len(terms))
        weights = np.minimum(1 + letters[first] // 3, MAX_WEIGHT).astype(np.uint64)
        found += [row.tobytes().hex() for row in _majorities(terms, weights, bounds)]
    return pa.array(found, pa.string())


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return fingerprint_array(texts)


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column.

    Equal texts have equal fingerprints.  Null and empty texts, and texts without
    a word, get the fingerprint of only zeros.
    """
    return _fingerprint(text)


def _halves(fingerprint: Column) -> list[Column]:
    return [F.conv(F.substring(fingerprint, at, 16), 16, -10).cast("long") for at in range(1, BITS // 4, 16)]


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def _tables(fingerprint: Column, radius: int) -> Column:
    """Keys of the block tables: one per choice of blocks that must agree."""
    blocks = radius + 2
    width = -(-BITS // blocks)
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        bits = np.zeros(BITS, dtype=np.uint8)
        for block in chosen:
            bits[block * width : (block + 1) * width] = 1
        masks = np.packbits(bits).view(">i8")
        kept = [half.bitwiseAND(F.lit(int(mask))) for half, mask in zip(_halves(fingerprint), masks)]
        keys.append(F.xxhash64(F.lit(number), *kept))
    return F.array(*keys)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query.

    Both inputs have the columns ``doc_id`` and ``fingerprint``.  Returns
    ``query_id``, ``doc_id`` and ``bits`` (the distance), without the pairs of a
    document with itself.  Copies are searched once: both sides are first reduced
    to distinct fingerprints.  Null fingerprints match nothing.
    """
    wanted = queries.select(F.col("fingerprint").alias("wanted")).dropna().distinct()
    present = fingerprints.select(F.col("fingerprint").alias("present")).dropna().distinct()
    near = (
        wanted.select("wanted", F.explode(_tables(F.col("wanted"), radius)).alias("key"))
        .join(present.select("present", F.explode(_tables(F.col("present"), radius)).alias("key")), "key")
        .select("wanted", "present", distance(F.col("wanted"), F.col("present")).cast("int").alias("bits"))
        .where(F.col("bits") <= radius)
        .distinct()
    )
    return (
        near.join(queries.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("wanted")), "wanted")
        .join(fingerprints.select("doc_id", F.col("fingerprint").alias("present")), "present")
        .where(~F.col("query_id").eqNullSafe(F.col("doc_id")))
        .select("query_id", "doc_id", "bits")
    )
