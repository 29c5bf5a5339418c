"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

A window is a run of WINDOW_WORDS words of a benchmark item; a shorter item is one
window.  The search looks at two words at a time.  A table tells for each pair of
words how far the search may move on without missing a window, which for most
pairs is nearly a whole window.  Where a pair ends a window, the window's first
words and then all its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tessera.llm.storage import store
from tessera.llm.words import WORD_TRANSLATION

WINDOW_WORDS = 13
#: Bytes of benchmark text searched for in one pass over the documents.
PATTERN_BYTES = 8 << 20


class WuManber:
    """Search for many windows of one length in lists of words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str | None]], length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block : end]
                self.shifts[pair] = min(length - end, self.shifts.get(pair, self.farthest))
            bucket = self.buckets.setdefault(window[-self.block :], {})
            bucket.setdefault(window[: self.block], []).append((window, items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """Yield the first word of every occurrence, and the items that hold its window."""
        shifts, farthest, block, length = self.shifts, self.farthest, self.block, self.length
        at = length
        while at <= len(words):
            pair = tuple(words[at - block : at])
            shift = shifts.get(pair, farthest)
            if shift:
                at += shift
                continue
            first = at - length
            for window, items in self.buckets[pair].get(tuple(words[first : first + block]), ()):
                if window == tuple(words[first:at]):
                    yield first, items
            at += 1


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; a null text has none."""
    return (text or "").encode().translate(WORD_TRANSLATION).split()


@lru_cache(maxsize=1)
def _searchers(items: tuple[tuple[str | None, str], ...]) -> list[WuManber]:
    windows: dict[int, dict[tuple[bytes, ...], set[str | None]]] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(WINDOW_WORDS, len(words))
        for first in range(len(words) - length + 1 if words else 0):
            windows.setdefault(length, {}).setdefault(words[first : first + length], set()).add(item)
    return [WuManber(own, length) for length, own in sorted(windows.items())]


_FOUND = StructType(
    [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())), StructField("marks", BinaryType())]
)


def _search(block: Broadcast):
    """Function that adds what the texts share with one block of the benchmark to what earlier blocks gave."""

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        searchers = _searchers(block.value)
        found = []
        for text, earlier in zip(texts, before.to_pylist()):
            words = words_of(text.as_py())
            marks = bytearray(earlier and earlier["marks"] or b"")
            items = set(earlier["items"]) if earlier else set()
            for searcher in searchers:
                for first, own in searcher.search(words):
                    marks = marks or bytearray(len(words))
                    marks[first : first + searcher.length] = b"\1" * searcher.length
                    items |= own
            found.append({"n_words": len(words), "n_hit": marks.count(1), "items": sorted(items - {None}), "marks": bytes(marks) or None})
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("marks", pa.binary())]))

    return search


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """Add a struct ``hits`` to documents: ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` and ``marks``.

    ``items`` are the sorted ids of the benchmark items with a window in the text; ``marks``
    has a byte for each word, 1 where it is hit, and is null without hits.  Items without
    a text have no windows; items without an id count as hits, but are not listed.

    The search tables hold about ``pattern_bytes`` of benchmark text.  A larger benchmark is
    searched in several passes over the documents, so the driver and each task only ever
    hold one part of it.
    """
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // pattern_bytes + 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = documents.withColumn("hits", F.lit(None).cast(_FOUND))
    for block in range(blocks):
        if block:
            found = store(found, "benchmark-hits")
        items = documents.sparkSession.sparkContext.broadcast(tuple(map(tuple, rows.where(block_of == block).collect())))
        found = found.withColumn("hits", _search(items)("text", "hits"))
    return found


def is_contaminated(hits: Column) -> Column:
    """True where benchmark windows cover at least a twentieth of the words."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated, with their columns unchanged."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text")
    return with_benchmark_hits(rows, benchmark).where(~is_contaminated(F.col("hits"))).select("row.*")
