"""Packing documents into training sequences by vector best-fit.

Each sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths).  Pieces are placed longest first; a piece goes to
the open sequence that fits it under every capacity and suits it best.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tessera.llm.storage import store
from tessera.llm.tokenization import word_encoder

END_ID = 0
#: Pieces packed together in one task; more groups than one cost part of a sequence each.
PIECES_PER_GROUP = 32_768


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, how much each capacity counts, and how bins are ranked.

    ``norm`` picks the sequence with the smallest weighted residual norm after the
    piece is placed; ``dot`` the largest weighted product of residual and piece.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: float = 2048.0**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"


def token_pieces(documents: DataFrame, vocabulary: Broadcast, tokens: int) -> DataFrame:
    """Tokenize texts, end each with END_ID and cut those of more than ``tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers).  A null or empty text is one
    piece that holds only END_ID.
    """
    kind = documents.schema["doc_id"]

    def cut(batches):
        encoder = word_encoder(vocabulary.value)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at : at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size > 1 << 22:
                    yield _batch(rows, batch.schema.field("doc_id").type)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, batch.schema.field("doc_id").type)
        # The words it remembers go with the task, so idle workers stay small.
        word_encoder.cache_clear()

    schema = StructType(
        [kind, StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())]
    )
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows))
    types = [key, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    values = [[x.as_py() for x in columns[0]], *columns[1:]]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["doc_id", "piece", "start", "length", "ids"])


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, the same for the same lengths."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    if len(lengths) and (lengths.max() > capacity.tokens or float(lengths.max()) ** 2 > capacity.attention or capacity.documents < 1):
        raise ValueError("a piece alone exceeds a capacity")
    weights = np.array(capacity.weights)[:, None]
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min() if len(lengths) else 0
    left, numbers, used = np.zeros((3, 64)), np.zeros(64, dtype=np.int64), 0
    opened = 0
    for step, item in enumerate(order):
        need = np.array([lengths[item], 1, float(lengths[item]) ** 2]) / limits
        after = left[:, :used] - need[:, None]
        fits = after.min(axis=0) >= -1e-12 if used else np.zeros(0, dtype=bool)
        if fits.any():
            rank = (weights * after**2).sum(axis=0) if capacity.rule == "norm" else -(weights * left[:, :used] * need[:, None]).sum(axis=0)
            place = int(np.where(fits, rank, np.inf).argmin())
        else:
            if used == left.shape[1]:
                left, numbers = np.concatenate([left, np.zeros_like(left)], axis=1), np.concatenate([numbers, np.zeros_like(numbers)])
            place, used = used, used + 1
            left[:, place], numbers[place] = 1, opened
            opened += 1
        sequence[item] = numbers[place]
        offset[item] = round((1 - left[0, place]) * capacity.tokens)
        left[:, place] -= need
        if left[0, place] * capacity.tokens < smallest - 1e-6 or left[1, place] * capacity.documents < 1 - 1e-6:
            used -= 1
            left[:, place], numbers[place] = left[:, used], numbers[used]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with the columns doc_id, piece and length.

    Pieces are dealt by a hash into groups of about PIECES_PER_GROUP, each packed by
    one task.  Every piece is placed once; offsets are gapless from 0.  Columns
    named ``sequence_id`` or ``offset`` are replaced.  ``pieces`` is read twice.
    """
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    dealt = pieces.select(*[F.col(f"`{c}`") for c in kept], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group"))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        number = (group["_group"][0].as_py() << 32) + sequence
        return group.drop_columns(["_group"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    schema = StructType([*dealt.schema.fields[:-1], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_documents(documents: DataFrame, vocabulary: Broadcast, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize and pack documents; one row per piece.

    Token ids stay out of the shuffle: a piece carries ``ids_crc32``, the checksum of
    its ids, and ``sequences`` assembles the ids where they are wanted.
    """
    pieces = token_pieces(documents, vocabulary, capacity.tokens)
    return pack(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """Assemble the token ids of every packed sequence, from ``token_pieces`` and ``pack``."""
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    return parts.groupBy("sequence_id").agg(
        F.aggregate(F.sort_array(F.collect_list(F.struct("offset", "ids"))), F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids")
    )
