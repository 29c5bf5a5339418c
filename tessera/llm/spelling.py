"""Spelling variants: words that differ by one character, found with frequency-vector tries.

The vector of a word counts its letters by groups of letters.  One inserted character
makes one count larger, one deleted character makes one smaller, and a replaced one
does both.  The first counts deal the words into cells; only cells that are that
close meet, in blocks of bounded size.  In a block, a trie arranges the words by
their other counts, and a depth-first search follows all words of the other side at once,
each branch with what is left of its budget of one surplus and one deficit.  The words in
a leaf are compared character by character.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.llm.storage import store

FEWEST_LETTERS = 5
FEWEST = 3
#: A form is at least this many times as frequent as its variant.
DOMINANCE = 2
#: Words of a cell in one block.
BLOCK = 4096
#: Words that a task counts before it hands them on.
GATHERED = 1 << 19
#: Branches of the search that are followed at once.
BRANCHES = 1 << 16
#: Above every count of letters that a word can have, and one less than none.
COUNTS = 1 << 31

#: Letter groups whose counts make a cell; all other letters make one more.
CELL_GROUPS = ("aeiouy", "nrstl")
#: Letter groups of the trie; again, all other letters make one more.
TRIE_GROUPS = ("e", "a", "n", "t", "r", "i", "o", "hd", "sc")

#: Shorter runs are no words, and only cost time.
_RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{FEWEST_LETTERS},}}")
_LOWER = {k: k + 32 for k in range(65, 91)}

#: Changes of the counts of a cell that one edit can make, each pair of cells in one direction only.
_STEPS = [s for s in product((-1, 0, 1), repeat=len(CELL_GROUPS) + 1) if s >= (0,) * len(s) and s.count(1) < 2 and s.count(-1) < 2]


def lower_runs(text: str | None) -> Counter:
    """Runs of enough letters in a text, with A to Z in lower case, and how often each occurs."""
    found: Counter = Counter()
    for run, n in Counter(_RUN.findall(text or "")).items():
        found[run if run.islower() and run.isascii() else run.translate(_LOWER)] += n
    return found


def word_counts(documents: DataFrame, alter: Callable[[object, str], str] | None = None) -> DataFrame:
    """``word`` and ``n`` for all words of all texts that are long and frequent enough.

    ``alter`` may shorten a word, given the ``doc_id`` and the word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for word, n in lower_runs(text.as_py()).items():
                    word = alter(doc_id, word) if alter else word
                    if len(word) >= FEWEST_LETTERS:
                        found[word] += n
                if len(found) > GATHERED:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def without_marked_letter(doc_id: object, word: str) -> str:
    """The word without one letter, if the checksum of document and word marks it as misspelt."""
    mark = crc32(f"{doc_id}:{word}".encode())
    if mark % 97:
        return word
    place = mark % len(word)
    return word[:place] + word[place + 1 :]


def _one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in rows of character codes are one edit apart; those of ``b`` have as many letters as those of ``a``, or one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def _vectors(letters: np.ndarray) -> np.ndarray:
    groups = [np.isin(letters, np.frombuffer(g.encode("latin-1"), dtype=np.uint8)).sum(axis=1) for g in TRIE_GROUPS]
    return np.stack([*groups, letters.shape[1] - sum(groups)], axis=1)


def _trie(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Trie over the rows of ``vectors``: their order, the sorted keys of each level's nodes, and where each leaf begins in that order.

    The key of a node is made of the number of its parent and its own count.
    """
    order = np.lexsort(vectors.T[::-1])
    node, levels = np.zeros(len(vectors), dtype=np.int64), []
    for counts in vectors[order].T:
        keys, node = np.unique(node * COUNTS + counts, return_inverse=True)
        levels.append(keys)
    return order, levels, np.searchsorted(node, np.arange(len(levels[-1]) + 1))


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of words and others that are one edit apart.  All words are equally long, and so are all others."""
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    if not words or not others or abs(len(words[0]) - len(others[0])) > 1:
        return found[0]
    if len(words[0]) > len(others[0]):
        return near_pairs(others, words)[::-1]
    own, other = _letters(words), _letters(others)
    vectors = _vectors(own)
    order, levels, leaves = _trie(_vectors(other))
    # Branches wait on a stack: the level, the words that follow it, their nodes, and the budgets that are left.
    ones = np.ones(len(own), dtype=np.int64)
    stack = [(0, np.arange(len(own)), 0 * ones, ones, ones * (own.shape[1] == other.shape[1]))]
    while stack:
        level, mine, node, surplus, deficit = stack.pop()
        if len(mine) > BRANCHES:
            half = len(mine) // 2
            stack += [(level, *(x[part] for x in (mine, node, surplus, deficit))) for part in (slice(half), slice(half, None))]
        elif level < len(levels):
            keys, deeper = levels[level], []
            for step in (0, 1, -1):
                left = surplus - (step == 1), deficit - (step == -1)
                key = node * COUNTS + vectors[mine, level] + step
                child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                going = (keys[child] == key) & (left[0] >= 0) & (left[1] >= 0)
                deeper.append((mine[going], child[going], left[0][going], left[1][going]))
            stack.append((level + 1, *map(np.concatenate, zip(*deeper))))
        elif len(mine):
            sizes = leaves[node + 1] - leaves[node]
            ends = np.cumsum(sizes)
            for first in range(0, int(ends[-1]), BRANCHES):
                pair = np.arange(first, min(first + BRANCHES, int(ends[-1])))
                branch = np.searchsorted(ends, pair, side="right")
                a, b = mine[branch], order[leaves[node[branch]] + pair - ends[branch] + sizes[branch]]
                near = _one_edit_apart(own[a], other[b])
                found.append((a[near], b[near]))
    return tuple(map(np.concatenate, zip(*found)))


@F.arrow_udf(ArrayType(StructType([StructField("word", StringType()), StructField("other", StringType()), StructField("other_n", LongType())])))
def _near(members: pa.Array) -> pa.Array:
    """Near words in each block, in both directions; a member is visiting or at home."""
    found = []
    for rows in members:
        rows = rows.values
        words, n, role = rows.field("word").to_pylist(), rows.field("n").to_pylist(), rows.field("role").to_numpy()
        home, visiting = np.flatnonzero(role != 1), np.flatnonzero(role != 0)
        a, b = near_pairs([words[k] for k in visiting], [words[k] for k in home])
        a, b = visiting[a].tolist(), home[b].tolist()
        both = zip(a, b) if role[0] == 2 else [*zip(a, b), *zip(b, a)]
        found.append([{"word": words[x], "other": words[y], "other_n": n[y]} for x, y in both])
    return pa.array(found, pa.list_(pa.struct([("word", pa.string()), ("other", pa.string()), ("other_n", pa.int64())])))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all words that are one edit apart, from ``word`` and ``n``."""
    counts = [F.length(F.regexp_replace("word", f"[^{g}]", "")) for g in CELL_GROUPS]
    cells = words.select("word", "n", F.array(*counts, F.length("word") - sum(counts)).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("sides"))
    homes = store(cells.join(sizes, "cell").withColumn("side", F.pmod(F.xxhash64("word"), "sides").cast("int")), "words-in-cells")
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _STEPS])
    # A block is a part of a cell and a part of the same or a close cell; each word goes to all blocks of its part.
    close = sizes.select("cell", F.col("sides").alias("own_sides"), F.explode(steps).alias("step")).select(
        "cell", "own_sides", F.zip_with("cell", "step", lambda c, s: c + s).alias("target")
    )
    meetings = close.join(sizes.select(F.col("cell").alias("target"), F.col("sides").alias("target_sides")), "target")
    meetings = meetings.select("*", F.explode(F.sequence(F.lit(0), F.col("own_sides") - 1)).alias("own_side")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("target_sides") - 1)).alias("target_side")
    )
    meetings = meetings.where("cell <> target OR own_side <= target_side")
    alone = (F.col("cell") == F.col("target")) & (F.col("own_side") == F.col("target_side"))
    block = F.struct("cell", "own_side", "target", "target_side").alias("block")
    roles = store(
        meetings.select(F.col("cell").alias("c"), F.col("own_side").alias("s"), F.when(alone, 2).otherwise(1).alias("role"), block).union(
            meetings.where(~alone).select("target", "target_side", F.lit(0), block)
        ),
        "blocks-of-cells",
    )
    members = homes.join(roles, (F.col("cell") == F.col("c")) & (F.col("side") == F.col("s"))).groupBy("block").agg(
        F.collect_list(F.struct("word", "n", F.col("role").cast("int").alias("role"))).alias("members")
    )
    return members.where(F.size("members") > 1).select(F.explode(_near("members")).alias("p")).select("p.*")


def spelling_forms(words: DataFrame) -> DataFrame:
    """Each word with its more frequent form, and the last form that this leads to.

    Of the words one edit apart, the most frequent one is the form, ties going to the
    first in code-point order, if it is at least DOMINANCE times as frequent.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; a word without a form is
    its own root.  ``words`` has each ``word`` once, in letters up to U+00FF, with its ``n``.
    """
    words = store(words.select("word", "n"), "spelt-words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("m"), "other")).alias("best"))
    formed = F.coalesce(-F.col("best.m") >= DOMINANCE * F.col("n"), F.lit(False))
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.other")).alias("form"), F.when(formed, -F.col("best.m")).alias("form_n")
    )
    forms = store(forms, "spelling-forms")
    # Each round doubles the steps taken.  Counts double with every step, so rounds are few.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = store(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return forms.join(links.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
