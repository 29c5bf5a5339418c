"""Near-duplicate documents: n-gram Jaccard join with Bayesian candidate pruning.

Texts are sets of runs of SHINGLE_WORDS words.  MinHash values grouped in bands
propose candidates: all pairs of texts that agree in a band.  Each pair compares its
MinHash values a few at a time and is dropped as soon as the posterior probability
that it reaches the threshold falls below TOLERANCE.  What is left is verified on the
exact sets.

The texts of a band's group are compared block by block, each pair in the first band
that it shares.  A block returns the number of links of each text and how its texts
hang together, so a large group makes no row for each of its pairs.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tessera.llm.components import connected_components
from tessera.llm.storage import store
from tessera.llm.words import hash_words, shingles, sums_by_text, word_blocks

SHINGLE_WORDS = 5
THRESHOLD = 0.8
HASHES = 64
#: MinHash values that must agree for a pair to become a candidate.  Of pairs at the
#: threshold, fewer than one in a million agree in no band.
BAND = 3
BANDS = HASHES // BAND
#: MinHash values compared between two looks at the posterior.
STEP = 8
TOLERANCE = 1e-6
#: Texts of a band's group in one block.
BLOCK = 512
#: Shingles looked up at once when the sets of a block are compared.
COLUMNS = 4096

_rng = np.random.default_rng(1)
_FACTORS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def minhash_array(texts: pa.Array) -> tuple[list[bytes | None], list[bytes | None]]:
    """Digest and MinHash values (little-endian unsigned 32-bit) of each text.

    Null texts have neither; texts without a word have no MinHash values.
    """
    digests = [hashlib.blake2b(t.as_buffer(), digest_size=16).digest() if t.is_valid else None for t in texts]
    signatures: list[bytes | None] = []
    for _, _, words in word_blocks(texts):
        sets, bounds = shingles(words, SHINGLE_WORDS)
        values = np.empty((len(bounds) - 1, HASHES), dtype="<u4")
        for k, factor in enumerate(_FACTORS):
            values[:, k] = sums_by_text(((sets * factor) >> np.uint64(32)).astype(np.uint32), bounds, np.minimum, 0)
        signatures += [row.tobytes() if size else None for row, size in zip(values, np.diff(bounds))]
    return digests, signatures


@F.arrow_udf(StructType([StructField("digest", BinaryType()), StructField("minhashes", BinaryType())]))
def _signed(texts: pa.Array) -> pa.Array:
    digests, signatures = minhash_array(texts)
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())], ["digest", "minhashes"])


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With a uniform prior, the similarity after ``m`` matches of ``n`` has a Beta
    posterior; its tail above the threshold is a binomial sum.
    """
    tail = lambda m, n: sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))
    return {n: next(m for m in range(n + 1) if tail(m, n) >= tolerance) for n in range(STEP, HASHES + 1, STEP)}


_FEWEST = fewest_matches()


def likely_pairs(values: np.ndarray, sides: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of MinHash values that may reach the threshold and first agree in this band.

    Rows of two sides pair across the sides only.
    """
    if (sides == sides[0]).all():
        a, b = np.triu_indices(len(values), 1)
    else:
        a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(sides == sides.min()), np.flatnonzero(sides != sides.min())))
    for number in range(band + 1):
        own = slice(number * BAND, (number + 1) * BAND)
        keep = (values[a, own] == values[b, own]).all(axis=1) == (number == band)
        a, b = a[keep], b[keep]
        if not len(a):
            return a, b
    matches = np.zeros(len(a), dtype=np.int64)
    for compared, fewest in _FEWEST.items():
        own = slice(compared - STEP, compared)
        matches += (values[a, own] == values[b, own]).sum(axis=1)
        keep = matches >= fewest
        a, b, matches = a[keep], b[keep], matches[keep]
    return a, b


def common_shingles(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's shingle set, and the number of shingles that each two texts share."""
    texts = range(len(bounds) - 1)
    known, column = np.unique(sets, return_inverse=True)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    cells = np.unique(column * len(texts) + text)
    column, text = np.divmod(cells, len(texts))
    sizes = np.bincount(text, minlength=len(texts))
    shared = np.bincount(column, minlength=len(known)) > 1
    column, text = (np.cumsum(shared) - 1)[column[shared[column]]], text[shared[column]]
    common = np.zeros((len(texts), len(texts)), dtype=np.int64)
    for first in range(0, int(shared.sum()), COLUMNS):
        own = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        held = np.zeros((len(texts), min(COLUMNS, int(shared.sum()) - first)), dtype=np.float32)
        held[text[own], column[own] - first] = 1
        common += (held @ held.T).astype(np.int64)
    return sizes, common


def _blocks(members: pa.Array, bands: pa.Array):
    """For each block its rows, their MinHash values and sides, and its band."""
    rows = members.flatten()
    values = np.frombuffer(b"".join(rows.field("minhashes").to_pylist()), dtype="<u4").reshape(-1, HASHES)
    sides = rows.field("side").to_numpy(zero_copy_only=False)
    ends = np.cumsum([len(m) for m in members])
    for first, last, band in zip([0, *ends[:-1]], ends, bands.to_pylist()):
        yield rows.slice(first, last - first), values[first:last], sides[first:last], band


@F.arrow_udf(ArrayType(IntegerType()))
def _likely(members: pa.Array, bands: pa.Array) -> pa.Array:
    """Places of the texts of each block that have a likely pair there."""
    found = [np.unique(np.concatenate(likely_pairs(values, sides, band))) for _, values, sides, band in _blocks(members, bands)]
    return pa.array(found, pa.list_(pa.int32()))


_LINKED = ["place", "root", "n"]


def _linked(threshold: float):
    """Function that gives the texts of each block that have links there: place, place of a text they hang together with, number of links."""

    @F.arrow_udf(ArrayType(StructType([StructField(name, IntegerType()) for name in _LINKED])))
    def linked(members: pa.Array, bands: pa.Array) -> pa.Array:
        found = []
        for rows, values, sides, band in _blocks(members, bands):
            a, b = likely_pairs(values, sides, band)
            sizes, common = common_shingles(*shingles(hash_words(rows.field("text")), SHINGLE_WORDS))
            keep = common[a, b] / np.maximum(1, sizes[a] + sizes[b] - common[a, b]) >= threshold
            a, b = a[keep], b[keep]
            counts = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
            roots, before = np.arange(len(rows)), None
            while before is None or (roots != before).any():
                before = roots.copy()
                np.minimum.at(roots, a, before[b])
                np.minimum.at(roots, b, before[a])
            found.append([dict(zip(_LINKED, (int(k), int(roots[k]), int(counts[k])))) for k in np.flatnonzero(counts)])
        return pa.array(found, pa.list_(pa.struct([(name, pa.int32()) for name in _LINKED])))

    return linked


_CELL = ["band", "value", "low", "high"]


def _candidates(texts: DataFrame) -> DataFrame:
    """Texts with a likely pair, in each block where they have one.

    A group of texts that agree in a band is dealt to sides of about BLOCK texts, and
    each two sides meet in a block of their own, so every pair of the group meets once.
    """
    bands = [F.xxhash64(F.lit(k), F.substring("minhashes", 4 * BAND * k + 1, 4 * BAND)) for k in range(BANDS)]
    rows = texts.where("minhashes IS NOT NULL").select("id", F.posexplode(F.array(*bands)).alias("band", "value"))
    groups = rows.groupBy("band", "value").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("sides"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = rows.join(groups, ["band", "value"]).select(
        "id", "band", "value", F.pmod(F.xxhash64("id"), "sides").cast("int").alias("side"), F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other")
    )
    placed = placed.select("id", "band", "value", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    blocks = placed.join(texts, "id").groupBy(*_CELL).agg(F.collect_set(F.struct("id", "side", "minhashes")).alias("members")).where(F.size("members") > 1)
    likely = blocks.select(*_CELL, "members", _likely("members", "band").alias("places"))
    return likely.select(*_CELL, F.explode(F.expr("transform(places, k -> members[k])")).alias("m")).select(*_CELL, "m.*")


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Classes of equal texts, and how these classes are linked.

    The first table has one row per document: ``doc_id`` and ``copy_of``, the smallest
    id with the same text.  Two such smallest ids are linked if their texts have at
    least the threshold in common.  The second table has rows of ``a``, an id with
    links, ``b``, an id that it hangs together with, and ``n``; the ``n`` of all rows of
    an id add up to the number of its links.  Null texts equal nothing; texts without
    words link to nothing but their copies.
    """
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    signed = store(texts.select("id", _signed("text").alias("s")).select("id", "s.*"), "minhashes")
    firsts = store(signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first"), F.min_by("minhashes", "id").alias("minhashes")), "texts")
    copies = signed.join(firsts.select("digest", "first"), "digest", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("first", "id").alias("copy_of")
    )
    likely = store(_candidates(firsts.select(F.col("first").alias("id"), "minhashes")), "candidates")
    blocks = likely.join(texts, "id").groupBy(*_CELL).agg(F.collect_set(F.struct("id", "side", "minhashes", "text")).alias("members"))
    found = blocks.select(F.col("members.id").alias("ids"), _linked(threshold)("members", "band").alias("links"))
    links = found.select(F.explode(F.expr("transform(links, l -> struct(ids[l.place] AS a, ids[l.root] AS b, l.n AS n))")).alias("l")).select("l.*")
    return copies, store(links, "near-links")


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of its group) and ``n_links`` for every document.

    ``n_links`` counts the different texts that its text is linked to.
    """
    copies, links = near_duplicates(documents)
    classes = connected_components(links)
    degrees = links.groupBy(F.col("a").alias("copy_of")).agg(F.sum("n").alias("n_links"))
    return (
        copies.join(classes.withColumnRenamed("id", "copy_of"), "copy_of", "left")
        .join(degrees, "copy_of", "left")
        .select("doc_id", F.coalesce("component", "copy_of").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of their class; the columns stay.

    Null texts are all kept, as nothing is known to equal them.  Rows that repeat a
    ``doc_id`` stay or go together, and rows without a ``doc_id`` go.
    """
    kept = duplicate_classes(documents).where("doc_id = class_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
