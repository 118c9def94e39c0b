"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint's 32 pairs of bits are mapped to their bit counts. The Manhattan
distance between two such vectors is at most the number of differing bits, so
fingerprints that differ in at most ``max_bits`` bits agree exactly on most of
the vector: cut into ``max_bits + n`` ranges, on n of them at least. Those
ranges are the grid cell in which such a pair must meet. Of the pairs that
meet, those within ``max_bits`` by Manhattan distance are verified on the
fingerprints themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadence.llm.common import read_table, slices, stage_table
from cadence.llm.components import connected_components

SEED = 42
EVEN_BITS = 0x5555555555555555
# Cells up to this size are compared pair by pair; larger ones by following links from member to member.
SMALL_CELL = 64
# Work of comparing two fingerprints of a cell, as a part of that of moving one into its cell.
PAIR_WORK = 1 / 16


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit majority vote over the hashes of all word shingles; 0 without any word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - n + 1)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed integer) of each row; a null text has no words."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([simhash(t or "", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(mark, "doc_id bigint, fingerprint bigint")


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """The bit count of each pair of bits, kept in its place as 00, 01 or 11.

    So written, two vectors differ in as many bits as their Manhattan distance.
    """
    even, odd = prints & np.uint64(EVEN_BITS), (prints >> np.uint64(1)) & np.uint64(EVEN_BITS)
    return even | odd | ((even & odd) << np.uint64(1))


def agreeing_ranges(prints: int, max_bits: int) -> int:
    """How many ranges a cell should cover so that ``prints`` fingerprints take the least work.

    More of them make more cells, in which fewer unrelated fingerprints meet:
    two random bit counts are equal in 3 of 8 cases.
    """
    def work(n: int) -> float:
        return math.comb(max_bits + n, n) * (1 + PAIR_WORK * prints * 0.375 ** (32 * n / (max_bits + n)))

    return min(range(2, 8), key=work)


def cell_masks(max_bits: int, agreeing: int) -> list[int]:
    """Signed 64-bit masks of the vector, each covering ``agreeing`` of ``max_bits + agreeing`` ranges of the 32 bit counts."""
    ranges = max_bits + agreeing
    cuts = [32 * i // ranges for i in range(ranges + 1)]
    bits = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(sum(some)).view(np.int64)) for some in combinations(bits, agreeing)]


def links_within(cell: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of a cell as all close pairs would, at most one per member."""
    left, counts = cell, bit_counts(cell)
    while len(left) > 1:
        queue, left, counts = [(left[0], counts[0])], left[1:], counts[1:]
        while queue and len(left):
            at, at_counts = queue.pop()
            near = np.flatnonzero(np.bitwise_count(counts ^ at_counts) <= max_bits)
            near = near[np.bitwise_count(left[near] ^ at) <= max_bits]
            if len(near):
                found = left[near]
                yield np.full(len(found), at), found
                queue.extend(zip(found, counts[near]))
                left, counts = np.delete(left, near), np.delete(counts, near)


def close_links(prints: DataFrame, max_bits: int, cell_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect distinct ``prints`` (fingerprint) as all pairs within ``max_bits`` bits would.

    A cell of more than ``cell_rows`` fingerprints is cut into blocks, and
    every two blocks meet in a group of their own, so no task holds more than
    two blocks and no pair is lost.
    """
    even, odd = (b.bitwiseAND(F.lit(EVEN_BITS)) for b in (F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)))
    counts = even.bitwiseOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))  # as bit_counts has them
    masks = cell_masks(max_bits, agreeing_ranges(prints.count(), max_bits))
    cells = F.array(*[F.struct(F.lit(i).alias("mask"), counts.bitwiseAND(F.lit(m)).alias("counts")) for i, m in enumerate(masks)])
    members = prints.select("fingerprint", F.explode(cells).alias("cell")).select("fingerprint", "cell.*")
    large = members.groupBy("mask", "counts").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > cell_rows)
    large = stage_table(large.select("mask", "counts", F.ceil(F.col("_n") / cell_rows).alias("blocks")), "large-cells")
    if large.isEmpty():
        groups = members.withColumns({"low": F.lit(0).cast("bigint"), "high": F.lit(0).cast("bigint")})
    else:
        block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
        split = members.join(large, ["mask", "counts"], "left").withColumn("block", block)
        met = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("blocks", F.lit(1)) - 1)))
        groups = met.select("fingerprint", "mask", "counts", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    key = ["mask", "counts", "low", "high"]

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.append(True, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)))
            sizes = np.diff(np.append(starts, rows.shape[1]))
            prints, found = rows[0].view(np.uint64), []
            for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
                found += links_within(prints[start : start + size], max_bits)
            small = np.repeat(sizes <= SMALL_CELL, sizes)
            member, cell = prints[small], np.repeat(np.arange(len(sizes)), sizes)[small]
            vectors = bit_counts(member)
            for apart in range(1, min(SMALL_CELL, len(member))):
                near = np.flatnonzero((cell[apart:] == cell[:-apart]) & (np.bitwise_count(vectors[apart:] ^ vectors[:-apart]) <= max_bits))
                near = near[np.bitwise_count(member[near + apart] ^ member[near]) <= max_bits]
                if len(near):
                    found.append((member[near], member[near + apart]))
            if found:
                ends = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

        for batch in batches:
            held = np.hstack([held, np.array([c.to_numpy() for c in batch.columns])])
            # The last group may go on in the next batch.
            last = np.flatnonzero((held[1:] != held[1:, -1:]).any(axis=0))
            if len(last):
                yield from links(held[:, : last[-1] + 1])
                held = held[:, last[-1] + 1 :]
        if held.shape[1]:
            yield from links(held)

    ordered = groups.repartition(*key).sortWithinPartitions(*key).select("fingerprint", F.col("mask").cast("bigint"), "counts", "low", "high")
    return ordered.mapInArrow(link, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and component_id of every row of ``docs`` (doc_id, text).

    Rows belong together if a chain of fingerprints, each at most ``max_bits``
    bits from the last, leads from one to the other; component_id is the
    smallest doc_id among them, null if none has one. Texts without any word
    have fingerprint zero and link like others. Repeated rows each stay.
    """
    marked = stage_table(fingerprints(docs, shingle_words), "fingerprints")
    prints = stage_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("keeper")), "distinct-fingerprints")
    roots = connected_components(close_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select("fingerprint", "keeper", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("keeper").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, fingerprints at most four bits apart."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: of each group of near-duplicate documents, keep the one with the smallest doc_id.

    Every group keeps exactly one row, also if it has no doc_id or shares its doc_ids with others.
    """
    # Ids may be missing or repeated, so groups are formed over row numbers; writing the rows fixes these.
    rows = stage_table(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    found = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "doc.text"), shingle_words=4, max_bits=4)
    ids = rows.select("_row", F.col("doc.doc_id").cast("bigint").alias("_id"))
    grouped = found.select(F.col("doc_id").alias("_row"), "component_id").join(ids, "_row")
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.isnull("_id"), "_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select("doc.*")
