"""Document quality scores: a Gaussian-kernel ridge classifier over text statistics.

Random Fourier features turn the statistics of a text into coordinates whose
inner products approximate a Gaussian kernel.  Ridge regression on them needs
only the sums of the normal equations, which every partition adds up for its own
rows.  Isotonic regression over binned scores makes the result a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tessera.llm.words import mix, shingles, sums_by_text, word_blocks

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_BINS = 1000

#: Kinds of bytes whose shares are measured.
_KINDS = {
    "upper": range(ord("A"), ord("Z") + 1),
    "lower": range(ord("a"), ord("z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "space": b" \t\r",
    "line": b"\n",
    "mark": b".,;:!?'\"()-",
    "beyond_ascii": range(128, 256),
}
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _number, _members in enumerate(_KINDS.values()):
    _KIND[list(_members)] = _number

STATISTICS = (
    "log_bytes", *(f"{kind}_share" for kind in _KINDS), "symbol_share",
    "capitals", "word_length", "distinct_words", "distinct_pairs", "marks_per_word",
)  # fmt: off


def statistics_array(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for every text; a null text counts as empty."""
    blocks = [np.zeros((0, len(STATISTICS)))]
    for first, last, words in word_blocks(texts):
        own = texts.slice(first, last - first).fill_null("")
        data = [value.as_buffer() for value in own]
        kinds = np.stack([_count_kinds(np.frombuffer(buffer, dtype=np.uint8)) for buffer in data])
        size = np.maximum(kinds.sum(axis=1), 1)
        n_words = np.maximum(words.counts, 1)
        letters = sums_by_text(words.ends - words.starts, words.bounds, np.add, 0)
        pairs, pair_bounds = shingles(words, 2)
        blocks.append(
            np.column_stack(
                [
                    np.log1p(kinds.sum(axis=1)),
                    kinds / size[:, None],
                    kinds[:, 0] / np.maximum(kinds[:, 0] + kinds[:, 1], 1),
                    np.minimum(letters / n_words, 40),
                    _distinct(words.hashes, words.bounds) / n_words**0.9,
                    _distinct(pairs, pair_bounds) / n_words,
                    np.minimum((kinds[:, 5] + kinds[:, -1]) / n_words, 10),
                ]
            )
        )
    return np.concatenate(blocks)


def _count_kinds(data: np.ndarray) -> np.ndarray:
    return _KIND_SUMS @ np.bincount(data, minlength=256)


_KIND_SUMS = np.equal.outer(np.arange(len(_KINDS) + 1), _KIND).astype(np.int64)


def _distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of distinct values of each text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = np.unique(mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return np.bincount(text[found], minlength=len(bounds) - 1)


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return _rows(statistics_array(texts))


def _rows(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def text_statistics(text: str | Column) -> Column:
    """The STATISTICS of a text column, as an array of doubles."""
    return _statistics(text)


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        standard = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.curve), 0, 1)


def isotonic(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing rate of positives over ascending scores, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for score, positive, count in zip(scores, positives, counts):
        pools.append([positive, count, score * count])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    pooled = np.array(pools)
    return pooled[:, 2] / pooled[:, 1], pooled[:, 0] / pooled[:, 1]


def fit_quality(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on all rows of ``labelled``: ``statistics`` (array) and ``label`` (0 or 1).

    Rows with a null are left out.  Without any labelled row every score is 0.5.
    """
    rows = labelled.select("statistics", F.col("label").cast("double").alias("label")).dropna()
    rng = np.random.default_rng(seed)
    width = len(STATISTICS)
    model = QualityModel(
        np.zeros(width),
        np.ones(width),
        rng.normal(0, 1 / KERNEL_WIDTH, (width, FEATURES)),
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        (np.array([0.0]), np.array([0.5])),
    )
    if rows.isEmpty():
        return model
    summary = rows.agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics")).alias("s")
    ).first()["s"]
    model.mean = summary["mean"].toArray()
    deviation = summary["std"].toArray()
    model.scale = np.where(deviation > 1e-9, deviation, 1)

    def normal_equations(batches):
        """Rows of (features, label) products, summed over the partition."""
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch["statistics"]))
            label = batch["label"].to_numpy(zero_copy_only=False)
            total += features.T @ np.column_stack([features, label])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), _rows(total)], ["row", "sums"])

    equation = StructType([StructField("row", IntegerType()), StructField("sums", ArrayType(DoubleType()))])
    sums = (
        rows.mapInArrow(normal_equations, equation)
        .groupBy("row")
        .agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias("sums"))
        .orderBy("row")
        .collect()
    )
    total = np.array([r["sums"] for r in sums])
    count = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * count * np.eye(len(total)) / FEATURES, total[:, -1])

    @F.arrow_udf(DoubleType())
    def raw(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(statistics)))

    binned = (
        rows.select(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("statistics"))) * CALIBRATION_BINS).alias("bin"), "label")
        .groupBy("bin")
        .agg(F.sum("label").alias("positive"), F.count("*").alias("n"))
        .orderBy("bin")
        .toPandas()
    )
    model.curve = isotonic(binned["bin"].to_numpy() / CALIBRATION_BINS, binned["positive"].to_numpy(), binned["n"].to_numpy(float))
    return model


def quality_score(model: QualityModel, statistics: str | Column) -> Column:
    """Calibrated probability of good quality from the statistics of a text."""

    @F.arrow_udf(DoubleType())
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(values)))

    return score(statistics)
