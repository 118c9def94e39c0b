"""Packing tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full pieces, the first taking
what is left over. Pieces are then placed one by one, longest first, by the
sum-of-squares rule: among the open sequences with room, choose the one after
which the squared counts of open sequences per residual gap sum to the least.
That keeps gaps of all sizes rare, so that later pieces find one they fill
exactly. A new sequence is opened only when no open one has room.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cadence.llm.common import read_table, slices, stage_table
from cadence.llm.tokens import ENCODE_ROWS, piece_encoder, tokenizer_file

PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut what exceeds ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length and ids (little-endian unsigned 32-bit). Only the first
    piece of a document may be shorter than ``capacity``. A null text is empty
    and gives the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in slices(batches, ENCODE_ROWS):
            rows = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                n = len(ids) // 4
                first = n % capacity or min(n, capacity)
                bounds = [0, *range(first, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECE_FIELDS)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order; return each one's sequence number and its offset there."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences per residual gap
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1);
        # a full sequence is closed, so filling one exactly changes it by 1 - 2 * count[g].
        change = 2 * (count[: capacity + 1 - size] - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        gap = best + size
        if count[gap]:
            where = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, where = capacity, made
            made += 1
        sequence[i], offset[i] = where, capacity - gap
        if left := gap - size:
            open_at[left].append(where)
            count[left] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = 8192) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length of 1 to ``capacity``, any others).

    Pieces are dealt at random into groups of about ``group_pieces``, and each
    group is packed in one task, longest first, which is where the rule wastes
    least. A group leaves a few part-filled sequences however many pieces it
    has, so the loss doesn't grow with the corpus. ``pieces`` is read twice:
    pass a table, not a computation. Existing columns named sequence_id or
    offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)[schema.names]

    spread = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups))
    return pieces.withColumn("_group", spread).groupBy("_group").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece with its place."""
    return pack_corpus(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def pack_corpus(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut and pack ``docs``; each piece keeps a CRC-32 of its ids in place of the ids."""
    pieces = cut_documents(docs, tokenizer, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stage_table(pieces, "pieces"), capacity)


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: pack the documents into sequences of 1024 tokens."""
    return pack_corpus(docs, tokenizer_file("byte_bpe_50k.json"))
