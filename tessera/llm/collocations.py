"""Phrases whose words stand together more often than chance, by the stripes pattern.

A stripe belongs to a prefix and counts the words that follow it.  Every task makes
the stripes of its texts; those of a prefix then meet in one task, which adds them up
before they are taken apart.  A phrase's count is the element of its last word in the
stripe of the words before it, so the same elements give the extensions of a phrase,
the totals of its parts, and the largest count of the phrases around it.

A phrase is frequent only if the phrases are that it holds.  So phrases are counted size
by size, and each task first looks up the two next smaller ones of a phrase in a bitmap
of fixed size.  Most phrases that pass are still rare.  So they are first tallied in a
table of fixed size, where several may share a place, and only those get into stripes
whose place reaches the fewest occurrences.  Where the bitmaps are crowded, more rare
phrases are counted, and dropped afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.storage import store
from tessera.llm.words import hash_words, mix, word_blocks

LONGEST_PHRASE = 5
FEWEST = 100
TOP = 2000
#: Bits of a bitmap of phrases of a size; 4 MB reach the driver and every task.
FILTER_BITS = 1 << 25
#: Tallies of phrases that travel together.
TALLIES = 1 << 16
#: Tallies stop here, so each takes a byte.
MOST_TALLIED = 255
#: Elements of stripes that a task gathers before it hands them on.
GATHERED = 1 << 20
#: Columns of stripes.
STRIPES = "lang string, prefix array<long>, next array<long>, n array<long>"

#: Characters that end a piece of text.  No phrase goes across them.
PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
_END = "\n"
#: Byte to word byte: all but space and tab belong to words, and only A to Z are lower-cased.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[ord("A") : ord("Z") + 1] += 32
#: A zero byte is a letter here, and no other letter has the code of a space.
LETTERS[0] = 32
LETTERS[[32, 9]] = 0
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_END_HASH = hash_words(pa.array([_END]), LETTERS).hashes[0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of blocks of texts with a mark after each piece, the number of each word's language, and the languages."""
    for batch in batches:
        texts = pc.replace_substring_regex(pc.fill_null(batch["text"], ""), PIECE_ENDS, f" {_END} ")
        texts = pc.binary_join_element_wise(texts, pa.scalar(_END, texts.type), pa.scalar(" ", texts.type))
        for first, last, words in word_blocks(texts, letters=LETTERS):
            langs = batch["lang"].slice(first, last - first).dictionary_encode()
            yield texts.slice(first, last - first), words, np.repeat(langs.indices.to_numpy(), words.counts), langs.dictionary


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, words, lang, langs in _blocks(batches):
        text = np.repeat(np.arange(len(texts)), words.counts)
        _, at, counts = np.unique(words.hashes + lang.astype(np.uint64), return_index=True, return_counts=True)
        keep = words.hashes[at] != _END_HASH
        at, counts = at[keep], counts[keep]
        at, counts = at[order := np.argsort(at)], counts[order]
        found, row, data = [], -1, b""
        for t, a, b in zip(text[at].tolist(), words.starts[at].tolist(), words.ends[at].tolist()):
            if t != row:
                row, data = t, texts[t].as_buffer().to_pybytes().translate(_LOWER)
            found.append(data[a:b])
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(lang[at])), pa.array(found, pa.binary()).cast(pa.string()), pa.array(words.hashes[at].view(np.int64)), pa.array(counts)], ["lang", "word", "code", "n"]
        )


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _known(codes: np.ndarray, bitmap: bytes) -> np.ndarray:
    """Whether the bitmap has the codes."""
    place = (codes % np.uint64(FILTER_BITS)).astype(np.int64)
    return (np.frombuffer(bitmap, dtype=np.uint8)[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of each run of ``size`` words."""
    runs = codes
    for k in range(1, size):
        runs = _pair_codes(runs[:-1], codes[k:])
    return runs


def _starts(codes: np.ndarray, size: int, smaller: bytes) -> np.ndarray:
    """Where phrases of a size begin that hold only phrases of ``smaller``, the bitmap of those with one word less."""
    if len(codes) < size:
        return np.zeros(0, dtype=np.int64)
    known = _known(_runs(codes, size - 1), smaller)
    inside = np.lib.stride_tricks.sliding_window_view(codes != _END_HASH, size).all(axis=1)
    return np.flatnonzero(known[:-1] & known[1:] & inside)


def _codes_by_language(codes: np.ndarray, size: int, at: np.ndarray, lang: np.ndarray, langs: pa.Array) -> np.ndarray:
    """Codes of the phrases of a size that begin at ``at``, others in each language, as phrases are frequent in one."""
    names = np.array([zlib.crc32(name.encode()) for name in langs.to_pylist()], dtype=np.uint64)
    return _pair_codes(_runs(codes, size)[at], names[lang[at]])


def _add(tallies: np.ndarray, places: np.ndarray, n: np.ndarray) -> None:
    """Add to different places of a table of bytes."""
    tallies[places] = np.minimum(tallies[places] + n.astype(np.int64), MOST_TALLIED)


def _tallied(size: int, smaller: bytes):
    """Function that tallies phrases of a size by their place in a bitmap, and gives the places it met."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = np.zeros(FILTER_BITS, dtype=np.uint8)
        for _, words, lang, langs in _blocks(batches):
            codes = _codes_by_language(words.hashes, size, _starts(words.hashes, size, smaller), lang, langs)
            _add(tallies, *np.unique((codes % np.uint64(FILTER_BITS)).astype(np.int64), return_counts=True))
        for part, own in enumerate(tallies.reshape(-1, TALLIES)):
            places = np.flatnonzero(own)
            if len(places):
                yield pa.RecordBatch.from_pydict({"part": [part], "places": [places.astype("<u2").tobytes()], "n": [own[places].tobytes()]})

    return tally


def _reached(fewest: int):
    """Function that adds up the tallies of each part, and gives a bitmap of those that reach ``fewest``."""

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                tallies = parts.setdefault(row["part"], np.zeros(TALLIES, dtype=np.uint8))
                _add(tallies, np.frombuffer(row["places"], dtype="<u2"), np.frombuffer(row["n"], dtype=np.uint8))
        for part, tallies in parts.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(tallies >= min(fewest, MOST_TALLIED), bitorder="little").tobytes()]})

    return reached


def _likely(texts: DataFrame, size: int, smaller: bytes, fewest: int) -> bytes:
    """Bitmap that has all phrases of a size with at least ``fewest`` occurrences in a language, and few others."""
    tallies = texts.mapInArrow(_tallied(size, smaller), "part long, places binary, n binary")
    bitmap = bytearray(FILTER_BITS // 8)
    for row in tallies.repartition("part").mapInArrow(_reached(fewest), "part long, bits binary").collect():  # at most 512 rows of 8 KB
        at = row["part"] * TALLIES // 8
        bitmap[at : at + TALLIES // 8] = row["bits"]
    return bytes(bitmap)


def _as_stripes(gathered: list[tuple]) -> pa.RecordBatch:
    """Stripes of phrases of one size, given as languages, codes of the words and counts; equal phrases are added up."""
    langs = pa.chunked_array([g[0] for g in gathered]).combine_chunks().dictionary_encode()
    codes, n = np.concatenate([g[1] for g in gathered]), np.concatenate([g[2] for g in gathered])
    order = np.lexsort((*codes.T[::-1], langs.indices.to_numpy()))
    codes, n, lang = codes[order], n[order], langs.indices.to_numpy()[order]
    new = np.ones((len(n), 2), dtype=bool)
    new[1:, 0] = (lang[1:] != lang[:-1]) | (codes[1:, :-1] != codes[:-1, :-1]).any(axis=1)
    new[1:, 1] = new[1:, 0] | (codes[1:, -1] != codes[:-1, -1])
    element = np.flatnonzero(new[:, 1])
    codes, lang, begins, n = codes[element], lang[element], np.flatnonzero(new[element, 0]), np.add.reduceat(n, element)
    ends = pa.array(np.append(begins, len(n)).astype(np.int32))
    prefixes = pa.ListArray.from_arrays(pa.array(np.arange(len(begins) + 1, dtype=np.int32) * (codes.shape[1] - 1)), pa.array(codes[begins, :-1].ravel().view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang[begins])), prefixes, pa.ListArray.from_arrays(ends, pa.array(codes[:, -1].copy().view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(n))],
        ["lang", "prefix", "next", "n"],
    )


def _stripes(size: int, smaller: bytes, likely: bytes):
    """Function that makes the stripes of phrases of a size: a prefix, and the words after it with their counts.

    ``smaller`` is the bitmap of the frequent phrases with one word less, ``likely`` that of
    the phrases to count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple] = []
        for _, words, lang, langs in _blocks(batches):
            codes = words.hashes
            at = _starts(codes, size, smaller)
            at = at[_known(_codes_by_language(codes, size, at, lang, langs), likely)]
            if len(at):
                phrases = codes[at[:, None] + np.arange(size)]
                whole = phrases[:, 0] + lang[at].astype(np.uint64)
                for k in range(1, size):
                    whole = _pair_codes(whole, phrases[:, k])
                _, first, n = np.unique(whole, return_index=True, return_counts=True)
                gathered.append((langs.take(pa.array(lang[at[first]])), phrases[first], n))
            if sum(len(g[2]) for g in gathered) > GATHERED:
                yield _as_stripes(gathered)
                gathered = []
        if gathered:
            yield _as_stripes(gathered)

    return count


def _merged(size: int):
    """Function that adds up the stripes of a prefix which different tasks made of phrases of a size."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple] = []
        for batch in batches:
            counts = pc.list_value_length(batch["next"]).to_numpy()
            prefixes = batch["prefix"].flatten().to_numpy().view(np.uint64).reshape(-1, size - 1)
            codes = np.column_stack([np.repeat(prefixes, counts, axis=0), batch["next"].flatten().to_numpy().view(np.uint64)])
            gathered.append((batch["lang"].take(pa.array(np.repeat(np.arange(len(counts)), counts))), codes, batch["n"].flatten().to_numpy()))
            if sum(len(g[2]) for g in gathered) > GATHERED:
                yield _as_stripes(gathered)
                gathered = []
        if gathered:
            yield _as_stripes(gathered)

    return merge


def _bitmap(codes: DataFrame) -> bytes:
    """Bitmap of FILTER_BITS bits that has the ``code`` of every row."""
    place = F.expr(f"CAST(CAST(code AS DECIMAL(20,0)) + IF(code < 0, 18446744073709551616, 0) AS DECIMAL(20,0)) % {FILTER_BITS}").cast("long") + 1
    rows = codes.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bitmap = bytearray(FILTER_BITS // 8)
    for row in rows.collect():  # at most 1,024 rows of 4 KB
        at = (row["bucket"] - 1) * 4096
        bitmap[at : at + 4096] = row["bits"]
    return bytes(bitmap)


@F.arrow_udf(LongType())
def _phrase_code(phrases: pa.Array) -> pa.Array:
    """Code of each phrase as ``_runs`` gives it.  All phrases are equally long."""
    codes = phrases.flatten().to_numpy().view(np.uint64).reshape(len(phrases), -1)
    whole = codes[:, 0]
    for k in range(1, codes.shape[1]):
        whole = _pair_codes(whole, codes[:, k])
    return pa.array(whole.view(np.int64))


def phrase_counts(documents: DataFrame, fewest: int = FEWEST) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of 1 to LONGEST_PHRASE words per language, and the number of all words.

    The first table has ``lang``, ``words`` and ``f``, the second ``lang`` and ``n``.  A null
    language is ``und``; null texts have no words.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(_word_counts, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("f"))
    words = store(words, "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= fewest)
    smaller, found = frequent.select("code"), []
    for size in range(2, LONGEST_PHRASE + 1):
        known = _bitmap(smaller)
        parts = texts.mapInArrow(_stripes(size, known, _likely(texts, size, known, fewest)), STRIPES)
        parts = parts.repartition("lang", "prefix").mapInArrow(_merged(size), STRIPES)
        elements = parts.select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("e")).groupBy("lang", "prefix", "e.next").agg(F.sum("e.n").alias("f"))
        found.append(store(elements.where(F.col("f") >= fewest).select("lang", F.concat("prefix", F.array("next")).alias("codes"), "f"), f"phrases-of-{size}"))
        smaller = found[-1].select(_phrase_code("codes").alias("code"))
    phrases = reduce(DataFrame.union, found).select("lang", "codes", "f", F.posexplode("codes").alias("place", "code"))
    spelt = phrases.join(frequent.select("lang", "code", "word"), ["lang", "code"]).groupBy("lang", "codes", "f").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("w"))
    every = spelt.select("lang", F.col("w.word").alias("words"), "f").union(frequent.select("lang", F.array("word"), "f"))
    return store(every, "phrase-counts"), totals


def collocations(documents: DataFrame, fewest: int = FEWEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than chance their parts meet.

    A phrase of 2 words or more counts with its weakest cut into two parts: ``a`` is its
    own count, ``l`` and ``r`` are those of the parts, ``n`` counts all words, and ``score`` is
    1000 a n / (l r), rounded down.  Phrases that always stand inside a longer frequent
    one are left out.  Ties go to the larger ``a``, then the smaller phrase.  An empty
    table gives no rows.
    """
    counts, totals = phrase_counts(documents, fewest)
    size = F.size("words")
    candidates = counts.where(size > 1)
    cuts = candidates.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("words").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("words").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(F.broadcast(totals), "lang")
    exact = "CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) * 1000 div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"
    weakest = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("c"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda at: F.slice("words", at, k))))
    around = candidates.where(size > 2).select("lang", F.explode(inner).alias("words"), "f").groupBy("lang", "words").agg(F.max("f").alias("around"))
    left = weakest.join(around, ["lang", "words"], "left").where("around IS NULL OR around < a")
    rows = left.select("lang", F.array_join("words", " ").alias("phrase"), "a", "c.l", "c.r", "n", "c.score")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
