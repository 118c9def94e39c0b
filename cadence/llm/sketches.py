"""Fingerprints of texts that tell how much of one text another contains.

A text's shingles are all its runs of ``SHINGLE`` bytes; where one occurs again, each
occurrence counts as a shingle of its own, so a text that loops weighs as much as any
other of its length. Its sketch keeps every
shingle hash below a fixed fraction of the hash range, so longer texts keep
more, two sketches can be merged into that of both texts together, and the
share of one sketch found in another estimates the share of the text, however
unequal the two are. Short texts have few hashes below it, so every sketch holds
its text's ``SMALLEST`` smallest hashes too. Two sketches are compared on the range
of hashes that both hold in full.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, slices

SHINGLE = 16
# One hash in KEEP_ONE_IN is kept, and the SMALLEST smallest: from 2,000 characters on, a tenth of the text's size at most.
KEEP_ONE_IN = 96
SMALLEST = 36
NO_ID = -(2**63)


def _mix(x: np.ndarray) -> np.ndarray:
    """The upper half of 64 well-mixed bits."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(32)).astype(np.uint32)


def shingle_hashes(text: bytes) -> np.ndarray:
    """Sorted distinct 32-bit hashes of every run of SHINGLE bytes and its number among equal runs.

    A shorter text is filled up with zeros.
    """
    if not text:
        return np.zeros(0, np.uint32)
    word = np.frombuffer(text.ljust(SHINGLE, b"\0"), np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        word = word[:-width] | (word[width:] << np.uint64(8 * width))
    # word[i] now holds bytes i to i + 7.
    found = np.sort(_mix((word[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ word[8:]))
    again = np.flatnonzero(found[1:] == found[:-1]) + 1
    if not len(again):
        return found
    first = np.searchsorted(found, found[again])
    found[again] = _mix((found[again].astype(np.uint64) << np.uint64(32)) + (again - first).astype(np.uint64))
    return np.unique(found)


def sketch(text: str) -> np.ndarray:
    """The sorted distinct shingle hashes below the threshold, and the smallest in any case."""
    return _lowest(shingle_hashes(text.encode()))


def _lowest(hashes: np.ndarray) -> np.ndarray:
    return hashes[: max(SMALLEST, np.searchsorted(hashes, 2**32 // KEEP_ONE_IN))]


def _covered(found: np.ndarray) -> int:
    """The hash up to which a sketch holds all of its text's hashes."""
    if len(found) < SMALLEST:
        return 2**32 - 1
    return max(int(found[-1]), 2**32 // KEEP_ONE_IN - 1)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of all shingles of two texts."""
    # What is missing in one of them lies beyond the smallest hashes of both.
    return _lowest(np.union1d(a, b))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the text of ``a`` that the text of ``b`` contains; 1 for two empty texts.

    A text of a few words against a very long one may have no hash in the range
    that both sketches cover; it then counts as not contained.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = a[a <= min(_covered(a), _covered(b))]
    return len(np.intersect1d(shared, b, assume_unique=True)) / max(1, len(shared))


def as_text(found: np.ndarray) -> str:
    """A sketch as base64 of its hashes."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def with_next_text(docs: DataFrame, rows_per_part: int = 2000) -> DataFrame:
    """Order ``docs`` (doc_id, text) by descending doc_id so that every row stands before its successor.

    Returns part, carried, doc_id and text, sorted within each partition. The
    ids are cut into parts; the first row of each part is also carried to the
    end of the part before it (and that of the first part to the last), so a
    task meets every row's successor without any other task. Rows with equal
    ids follow each other by text; those without id come last.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, min(100_000, keyed.count() // rows_per_part))
    cuts = keyed.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [1.0], 10 * parts)).first()[0] or []
    cuts = sorted(set(cuts)) if parts > 1 else []

    def part_of(ids: np.ndarray) -> np.ndarray:
        return len(cuts) - np.searchsorted(cuts, ids)  # ids up to cuts[0] make the last part

    def heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(part_of(ids).astype(np.int64)), batch.column(0)], ["part", "doc_id"])

    first = sorted(map(tuple, keyed.select("doc_id").mapInArrow(heads, "part bigint, doc_id bigint").groupBy("part").agg(F.max("doc_id")).collect()))
    head_ids, filled = {doc_id for _, doc_id in first}, [p for p, _ in first]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "carried", "doc_id", "text"]
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.num_rows
            part = part_of(ids).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.zeros(n, bool)), *batch.columns], names)
            carried = np.array([i for i, doc_id in enumerate(ids.tolist()) if doc_id in head_ids], np.int64)
            if len(carried):
                before = [filled[bisect_left(filled, p) - 1] for p in part[carried].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(before, pa.int64()), pa.array(np.ones(len(carried), bool)), *batch.take(pa.array(carried)).columns], names)

    dealt = keyed.mapInArrow(deal, "part bigint, carried boolean, doc_id bigint, text string")
    # A task takes about eight parts, however large the table.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), parts // 8)
    return dealt.repartition(tasks, "part").sortWithinPartitions("part", "carried", F.desc("doc_id"), "text")


def edited(text: str, donor: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``donor``."""
    half = len(text) // 2
    return text[: len(text) - half] + donor[:half]


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how much of each an edit of it and the next document contain.

    A null text counts as empty, and an empty text has an empty fingerprint.
    """
    fields = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches):
            rows = []
            for part, carried, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = sketch(text)
                if last and last[0] == part:
                    _, last_id, before, found = last
                    changed = edited(before, text)
                    other = sketch(changed)
                    rows.append((None if last_id == NO_ID else last_id, len(before), hashlib.sha256(changed.encode()).hexdigest(), as_text(found), as_text(other), containment(found, other), containment(found, own)))
                # Only the first carried row is the successor; what follows it starts another part.
                last = None if carried else (part, doc_id, text, own)
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], [f.split()[0] for f in fields.split(", ")])

    return with_next_text(read_table(spark, folder, "documents")).mapInArrow(compare, fields)
