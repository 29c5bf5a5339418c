"""Language identification with a small byte convolutional network.

The network reads fixed-length windows of UTF-8 bytes.  Every byte becomes a
short learned vector; filters of several widths slide over the window, the
largest response of each filter is kept, and a softmax turns these into language
probabilities.  It is trained with numpy on the driver from a bounded number of
labelled windows; prediction runs in batches on the executors over all windows
of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 6
#: Labelled windows for training, per language and in all.  With very many languages, each gets fewer.
WINDOWS_PER_LANGUAGE = 1500
TRAINING_WINDOWS = 750_000
EPOCHS = 6
BATCH = 64
#: Windows scored at once, which bounds the memory of a task.
WINDOWS_AT_ONCE = 256

UNDETERMINED = "und"
_HAS_LETTER = r"\p{L}"


#: Filters of all widths stand side by side in one kernel; a narrow one has zeros in its last rows.
_REACH = max(WIDTHS)
_SHAPE = np.concatenate(
    [np.repeat(np.arange(_REACH) < w, EMBEDDING)[:, None].repeat(FILTERS, axis=1) for w in WIDTHS], axis=1
).astype(np.float32)


@dataclass
class ByteNetwork:
    """Weights of the network; every column of ``kernel`` is a filter."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 0) -> "ByteNetwork":
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 0.5, (256, EMBEDDING))
        embedding[0] = 0
        kernel = rng.normal(0, 1, _SHAPE.shape) * _SHAPE * np.sqrt(2 / _SHAPE.sum(axis=0))
        output = rng.normal(0, 0.1, (_SHAPE.shape[1], len(languages)))
        weights = embedding, kernel, np.zeros(_SHAPE.shape[1]), output, np.zeros(len(languages))
        return cls(languages, *(w.astype(np.float32) for w in weights))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.kernel, self.bias, self.output, self.output_bias]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded bytes under every filter position, and the response of each filter there."""
        embedded = self.embedding[windows].reshape(len(windows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(embedded, _REACH * EMBEDDING, axis=1)[:, ::EMBEDDING]
        flat = seen.reshape(-1, _REACH * EMBEDDING)
        return seen, (flat @ self.kernel).reshape(len(windows), -1, self.kernel.shape[1])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        hidden = self._responses(windows)[1].max(axis=1) + self.bias
        return _softmax(np.maximum(hidden, 0) @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the cross-entropy, in the order of ``parameters()``."""
        rows = np.arange(len(windows))
        seen, responses = self._responses(windows)
        best = responses.argmax(axis=1)
        hidden = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + self.bias
        active = np.maximum(hidden, 0)
        error = _softmax(active @ self.output + self.output_bias)
        error[rows, labels] -= 1
        error /= len(windows)
        back = (error @ self.output.T) * (hidden > 0)
        kernel = np.einsum("nfe,nf->ef", seen[rows[:, None], best], back) * _SHAPE
        to_bytes = (back[:, :, None] * self.kernel.T[None]).reshape(-1, EMBEDDING)
        read = windows[rows[:, None, None], best[:, :, None] + np.arange(_REACH)]
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, read.reshape(-1), to_bytes)
        embedding[0] = 0
        return [embedding, kernel, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam; ``labels`` are positions in ``languages``."""
    network = ByteNetwork.fresh(languages, seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    rng, step = np.random.default_rng(seed), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            step += 1
            chosen = order[at : at + BATCH]
            for value, gradient, (mean, square) in zip(
                network.parameters(), network.gradients(windows[chosen], labels[chosen]), moments
            ):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= 0.004 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts in windows of WINDOW bytes, zero-padded, and count them per text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    padded = b"".join(t + bytes(-len(t) % WINDOW) for t in texts)
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), counts


def fit_language_network(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ByteNetwork:
    """Train on about WINDOWS_PER_LANGUAGE windows of each language of ``labelled``.

    Each sampled row gives one window from a random place of its text, so a long
    text is never sent to the driver.  Rows without a text, letters or a language
    are left out; without any labelled row the network predicts nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return ByteNetwork.fresh([])
    most = max(1, min(WINDOWS_PER_LANGUAGE, TRAINING_WINDOWS // len(languages)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, 1.2 * most / r["count"]))])
    dealt = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    place = F.pmod(F.xxhash64("text", F.lit(2)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    sampled = (
        rows.where(dealt < share[F.col("lang")])
        .select("lang", dealt.alias("dealt"), F.substring(F.col("text"), place.cast("int"), F.lit(WINDOW)).alias("text"))
        .where(F.col("text").rlike(_HAS_LETTER))
    )
    limit = most * len(languages) * 2
    taken = sampled.orderBy("dealt", "text").limit(limit).toPandas()
    windows = np.zeros((len(taken), WINDOW), dtype=np.uint8)
    for row, value in enumerate(taken["text"]):
        data = value.encode()[:WINDOW]
        windows[row, : len(data)] = np.frombuffer(data, dtype=np.uint8)
    labels = np.searchsorted(languages, taken["lang"].to_numpy(dtype=str)) if len(taken) else np.zeros(0, int)
    return train_network(windows, labels, languages)


def predict_array(network: ByteNetwork, texts: pa.Array) -> tuple[list[str], list[float]]:
    """Language and its probability for each text, from all its windows."""
    languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if not network.languages:
        return languages, scores
    readable = pc.fill_null(pc.match_substring_regex(texts, _HAS_LETTER), False)
    rows = np.flatnonzero(readable.to_numpy(zero_copy_only=False))
    pending: list[bytes] = []
    held: list[int] = []
    size = 0

    def score() -> None:
        windows, counts = windows_of(pending)
        found = np.concatenate(
            [network.probabilities(windows[at : at + WINDOWS_AT_ONCE]) for at in range(0, len(windows), WINDOWS_AT_ONCE)]
        )
        means = np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        for row, best, value in zip(held, means.argmax(axis=1), means.max(axis=1)):
            languages[row], scores[row] = network.languages[best], min(1.0, float(value))

    for row in rows:
        data = texts[int(row)].as_buffer().to_pybytes()
        pending.append(data)
        held.append(int(row))
        size += len(data)
        if size >= WINDOW * WINDOWS_AT_ONCE:
            score()
            pending, held, size = [], [], 0
    if pending:
        score()
    return languages, scores


def predicted(network: ByteNetwork, text: str | Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    Null texts and texts without a letter get ``und`` and 0.
    """
    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = predict_array(network, texts)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def identify(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, replacing columns of these names."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    return documents.select(*kept, predicted(network, F.col("text")).alias("_found")).select(
        *kept, "_found.lang_pred", "_found.score"
    )
