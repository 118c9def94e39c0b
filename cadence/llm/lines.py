"""Dropping lines that many documents repeat, such as menus, banners and licences.

The hashes of repeated lines are split over shards. A minimal perfect hash
numbers the lines of a shard without storing them, and arrays hold each
line's fingerprint, document count and keeper under that number. Documents
look their lines up in the arrays, so no text is shuffled or joined.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, slices, stage_table

BLANKS = b" \t\n\v\f\r"
NO_ID = -(2**63)
_GOLDEN = 0x9E3779B97F4A7C15


def line_keys(text: str, min_chars: int) -> Iterator[tuple[int, int, int]]:
    """Line number and two 64-bit hashes of each line that is long enough once stripped and in lower case."""
    for number, line in enumerate(text.encode().lower().split(b"\n")):
        key = line.strip(BLANKS)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            both = xxhash.xxh3_128_intdigest(key)
            yield number, both >> 64, both & 0xFFFFFFFFFFFFFFFF


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A pseudo-random slot below ``size`` for each key, another one at each level."""
    x = keys ^ (np.uint64((level + 1) * _GOLDEN & 0xFFFFFFFFFFFFFFFF))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return ((x ^ (x >> np.uint64(33))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Numbers a fixed set of distinct keys 0, 1, 2, ... in about four bits each.

    Every level maps the keys still open to twice as many slots; those alone in
    theirs are settled by a set bit, the rest go on to the next level. A key's
    number is the count of bits set before its own.
    """

    sizes: list[int]
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, parts = [], [np.zeros(0, bool)]
        while len(keys):
            size = 64 * -(-2 * len(keys) // 64)
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            keys = keys[~alone[slots]]
            sizes.append(size)
            parts.append(alone)
        bits = np.packbits(np.concatenate(parts), bitorder="little").view(np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(sizes, bits, (np.cumsum(counts) - counts).astype(np.uint32))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; some number or -1 for a key outside the set."""
        out, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + _slots(keys[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = self.before[at[hit] >> 6] + below[hit]
            left, base = left[~hit], base + size
        return out


@dataclass
class LineShard:
    """The repeated lines of one shard: document counts and keepers, found by hash."""

    order: PerfectHash
    prints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineShard:
        order = PerfectHash.build(low)
        at = order.numbers(low)
        columns = [np.empty(len(low), t) for t in (np.uint64, np.int64, np.int64)]
        for column, values in zip(columns, (high, counts, keepers), strict=True):
            column[at] = values
        return cls(order, *columns)

    def repeated(self, high: np.ndarray, low: np.ndarray, docs: np.ndarray, min_docs: int) -> np.ndarray:
        """Whether each line is repeated and kept by another document than its own."""
        if not len(self.prints):
            return np.zeros(len(low), bool)
        at = self.order.numbers(low)
        return (at >= 0) & (self.prints[at] == high) & (self.counts[at] >= min_docs) & (self.keepers[at] != docs)


def count_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Per line of at least ``min_chars``: its hashes, the rows that hold it and the largest doc_id among them."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(high, low, doc_id) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for high, low in {k[1:] for k in line_keys(text or "", min_chars)}]
            columns = np.array(rows, dtype=object).reshape(-1, 3).T
            words = [pa.array(c.astype(np.uint64).view(np.int64)) for c in columns[:2]]
            yield pa.RecordBatch.from_arrays([*words, pa.array(columns[2].astype(np.int64))], ["high", "low", "doc_id"])

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)), "text")
    return keyed.mapInArrow(hashes, "high bigint, low bigint, doc_id bigint").groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))


def line_shards(lines: DataFrame, shards: int) -> DataFrame:
    """Build each shard's arrays from ``lines`` in a task of its own: shard and content."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("low")  # two lines that share 64 bits: one is left alone
        high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        return pd.DataFrame({"shard": [key[0]], "content": [pickle.dumps(LineShard.build(high, low, rows["n"].to_numpy(), rows["keeper"].to_numpy()))]})

    return lines.withColumn("shard", F.pmod("high", F.lit(shards))).groupBy("shard").applyInPandas(build, "shard bigint, content binary")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, shard_lines: int = 100_000, block_shards: int = 16) -> DataFrame:
    """Drop from ``text`` the lines that at least ``min_docs`` documents hold, but for those in the largest doc_id.

    Lines are compared stripped of white space and with A-Z in lower case, and
    only from ``min_chars`` characters on. Adds n_lines and n_dropped; columns
    of these names are replaced. Every row counts as a document: where rows
    share the largest doc_id, all keep the line. A null text is one empty line
    and stays null; a row without doc_id ranks below all others.

    At most ``block_shards * shard_lines`` lines are broadcast at once, about
    40 MB. A larger index is applied block after block, each pass written to
    the shared folder, so memory doesn't grow with the corpus.
    """
    docs = docs.drop("n_lines", "n_dropped")
    counted = stage_table(count_lines(docs, min_chars).where(F.col("n") >= min_docs), "repeated-lines")
    shards = max(1, math.ceil(counted.count() / shard_lines))
    index = stage_table(line_shards(counted, shards), "line-shards")
    spark, text_at, id_at = docs.sparkSession, docs.columns.index("text"), docs.columns.index("doc_id")
    marked = docs.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint"), "_dropped": F.array().cast("array<int>")})
    schema = marked.schema

    def marker(block: range, last: bool):
        found = {r["shard"]: pickle.loads(r["content"]) for r in index.where(F.col("shard").between(block[0], block[-1])).collect()}
        shared = spark.sparkContext.broadcast(found)

        def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                texts, dropped = batch.column(text_at).to_pylist(), batch.column(len(schema) - 1).to_pylist()
                ids = [NO_ID if i is None else i for i in batch.column(id_at).to_pylist()]
                keys = [(row, *key) for row, text in enumerate(texts) for key in line_keys(text or "", min_chars)]
                row, number, high, low = np.array(keys, dtype=object).reshape(-1, 4).T
                high, low, docs_of = high.astype(np.uint64), low.astype(np.uint64), np.array(ids, np.int64)[row.astype(np.int64)]
                shard = high.view(np.int64) % shards
                for s in np.unique(shard):
                    if s in shared.value:
                        mine = np.flatnonzero(shard == s)
                        for i in mine[shared.value[s].repeated(high[mine], low[mine], docs_of[mine], min_docs)]:
                            dropped[row[i]].append(number[i])
                n_lines = [(t or "").count("\n") + 1 for t in texts]
                n_dropped = [len(d) for d in dropped]
                if last:
                    texts = [t if not d else "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone) for t, d in zip(texts, dropped, strict=True) for gone in [set(d)]]
                columns = [*batch.columns[:-3], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(dropped, pa.list_(pa.int32()))]
                columns[text_at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        return mark

    for first in range(0, shards, block_shards):
        block = range(first, min(shards, first + block_shards))
        last = block[-1] == shards - 1
        marked = marked.mapInArrow(marker(block, last), schema)
        if not last:
            marked = stage_table(marked, "marked-lines")
    return marked.drop("_dropped")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that others repeat: line counts and a SHA-256 of what is left."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: drop repeated lines from the texts; n_chars follows the new text."""
    rest = [c for c in docs.columns if c != "text"]
    cleaned = drop_repeated_lines(docs.select(F.struct(*rest).alias("row"), "doc_id", "text"))
    now = {c: F.col(f"row.{c}") for c in rest} | {"text": F.col("text")}
    if "n_chars" in rest:
        now["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return cleaned.select(*[now[c].alias(c) for c in docs.columns])
