"""Word and shingle hashes of whole batches of texts, computed with numpy.

A word is a run of ASCII letters and digits and of non-ASCII characters; ASCII
letters are lower-cased first.  Words are hashed straight from the UTF-8 bytes
of an Arrow column: a running polynomial sum over the bytes gives the hash of
every word by one subtraction, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about so many bytes, which bounds the memory of a task.
BLOCK_BYTES = 2 << 20
#: Bytes hashed at once inside a block; only a single longer word makes a longer step.
STEP_BYTES = 1 << 19

#: Byte to lower-cased word byte, 0 for every byte that separates words.
WORD_BYTES = np.zeros(256, dtype=np.uint8)
WORD_BYTES[128:] = np.arange(128, 256)
WORD_BYTES[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
WORD_BYTES[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
WORD_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

#: The same table for ``bytes.translate``: separators become spaces.
WORD_TRANSLATION = bytes(int(b) or 32 for b in WORD_BYTES)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of several texts: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    #: First byte of each word and the byte after it, counted from the start of its text.
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < size:
        factors = np.full(max(size, STEP_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        if size <= STEP_BYTES + 1:
            _powers[name] = known
    return known


def _hash_step(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in ``data``."""
    letters = table[data]
    inside = np.zeros(len(letters) + 2, dtype=np.int8)
    inside[1:-1] = letters != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(letters * _power_table("power", _BASE, len(letters))[: len(letters)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table("inverse", _BASE_INVERSE, len(letters))[starts]
    return mix(hashes), starts, ends


def _whole_words(data: np.ndarray, at: int, letters: np.ndarray) -> np.ndarray:
    """About ``STEP_BYTES`` of ``data`` from ``at`` on, ended after a separator."""
    size = STEP_BYTES
    while at + size < len(data):
        gaps = np.flatnonzero(letters[data[at + size - min(size, 4096) : at + size]] == 0)
        if len(gaps):
            return data[at : at + size - min(size, 4096) + gaps[-1] + 1]
        size += 4096
    return data[at:]


def hash_words(texts: pa.Array, letters: np.ndarray = WORD_BYTES) -> Words:
    """Hash every word of a column of texts; null texts have no words.

    ``letters`` gives each byte its code in a word, and 0 to those between words.
    """
    end = pa.scalar(bytes([int(np.flatnonzero(letters == 0)[0])]).decode(), pa.large_string())
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(filled, end, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(ended.buffers()[1], dtype=np.int64)[: len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]]
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        step = _whole_words(data, at, letters)
        h, s, e = _hash_step(step, letters)
        hashes.append(h)
        starts.append(s + at)
        ends.append(e + at)
        at += len(step)
    if not hashes:
        nothing = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), nothing, nothing)
    first = np.concatenate(starts)
    bounds = np.searchsorted(first, offsets)
    begin = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(np.concatenate(hashes), bounds, first - begin, np.concatenate(ends) - begin)


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, letters: np.ndarray = WORD_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(first row, row after the last, words)`` for blocks of about ``block_bytes``."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = filled[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(filled, before + block_bytes, side="right")))
        yield first, last, hash_words(texts.slice(first, last - first), letters)
        first = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds per text.

    A text of fewer words, but not none, has one shingle made of all its words.
    Shingle ``k`` of a text starts at its word ``k``.
    """
    n = len(words.hashes)
    counts = words.counts
    left = np.repeat(words.bounds[1:], counts) - np.arange(n)
    total = words.hashes.copy()
    factor = 1
    for k in range(1, min(size, n)):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total[: n - k] += np.where(left[: n - k] > k, words.hashes[k:] * np.uint64(factor), np.uint64(0))
    keep = left >= size
    keep[words.bounds[:-1][counts > 0]] = True
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(per_text)])


def sums_by_text(values: np.ndarray, bounds: np.ndarray, reduce: np.ufunc, empty, dtype=None) -> np.ndarray:
    """Reduce ``values`` over each text's range; texts without values get ``empty``."""
    filled = np.flatnonzero(np.diff(bounds) > 0)
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, dtype=dtype or values.dtype)
    if len(filled):
        out[filled] = reduce.reduceat(values, bounds[:-1][filled], axis=0, dtype=dtype)
    return out
