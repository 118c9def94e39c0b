"""Binary files of token ids, packed with Simple-8b, for training readers that want whole corpora in order.

A file holds the ids of consecutive documents. Its layout, in 64-bit words,
big-endian in the first line and little-endian after it:

    magic, shard, section, documents, ids, words, escapes
    document id per document, then ids per document
    first word of each block of BLOCK ids
    words, then escaped ids
    seven zero bytes and a line feed

A word's top four bits select how many ids it holds and how wide they are
(``COUNTS`` and ``WIDTHS``); an id too wide for any selector is kept whole
among the escapes and its word holds its place there. Blocks start at known
words and never share one, so readers decode any block alone, or all at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import read_table, slices, stage_table
from cadence.llm.tokens import ENCODE_ROWS, piece_encoder, tokenizer_file
from cadence.plans.workspace import job_folder

MAGIC = 0x3842544B4E494453
BLOCK = 1024
# Ids per word and bits per id, by selector; the last selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 60], np.uint64)
ESCAPE = 15
_PAYLOAD = np.uint64((1 << 60) - 1)
_PAD = b"\0" * 7


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For each place of each block, the selector with most ids such that all of them fit it."""
    chosen = np.zeros((len(widths), BLOCK), np.uint8)
    # widest[j] holds the greatest width among 2**j ids from each place on.
    widest = [widths]
    for j in range(5):
        last = widest[-1]
        widest.append(np.maximum(last[:, : -(1 << j)], last[:, 1 << j :]))
    # Later selectors hold fewer and wider ids, so all after the first that fits do too: count those that don't.
    for s in range(ESCAPE - 1):
        n = int(COUNTS[s])
        j = n.bit_length() - 1
        first, second = widest[j][:, :BLOCK], widest[j][:, n - (1 << j) :][:, :BLOCK]
        chosen += np.maximum(first, second) > np.uint8(WIDTHS[s])
    chosen[chosen == ESCAPE - 1] = ESCAPE
    return chosen


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned 64-bit ids; return the first word of each block, the words and the escapes."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[: len(ids)] = ids
    stride = BLOCK + int(COUNTS[0])
    padded = np.zeros((blocks, stride), np.uint64)  # zeros beyond a block's end fit anywhere
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    # Bits per id; rounding may add a bit to large ids, which is harmless.
    exponents = padded.astype(np.float32).view(np.uint32) >> np.uint32(23)
    widths = (np.maximum(exponents, np.uint32(126)) - np.uint32(126)).astype(np.uint8)
    selector, flat = _selectors(widths), padded.reshape(-1)
    # Walk all blocks in step: word i of every block that still has ids.
    at, live, begins = np.zeros(blocks, np.int64), np.arange(blocks), np.zeros((blocks, BLOCK), bool)
    while len(live):
        here = at[live]
        begins[live, here] = True
        at[live] = here = here + COUNTS[selector[live, here]]
        live = live[here < BLOCK]
    row, col = np.nonzero(begins)
    kind, place = selector[row, col], row * stride + col
    words, escapes = kind.astype(np.uint64) << np.uint64(60), np.zeros(0, np.uint64)
    for s in np.unique(kind):
        mine = np.flatnonzero(kind == s)
        if s == ESCAPE:
            escapes = flat[place[mine]]
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        packed, from_ = words[mine], place[mine]
        for j in range(COUNTS[s]):
            packed |= flat[from_ + j] << (np.uint64(j) * WIDTHS[s])
        words[mine] = packed
    return np.searchsorted(row, np.arange(blocks)), words, escapes


def decode_ids(first: np.ndarray, words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids packed by :func:`encode_ids`."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    # Where each word's ids go: those of its block before it, from the block's start.
    counts = COUNTS[kind]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
    start = before - before[first][block]
    out = np.zeros((len(first), BLOCK + int(COUNTS[0])), np.uint64)
    for s in np.unique(kind):
        mine = np.flatnonzero(kind == s)
        payload = words[mine] & _PAYLOAD
        if s == ESCAPE:
            out[block[mine], start[mine]] = escapes[payload.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            out[block[mine], start[mine] + j] = (payload >> (np.uint64(j) * WIDTHS[s])) & mask
    return out[:, :BLOCK].reshape(-1)[:n]


def section_bytes(shard: int, section: int, doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One file's content, without the closing line feed that the writer adds."""
    first, words, escapes = encode_ids(ids.astype(np.uint64))
    head = np.array([MAGIC, shard, section, len(doc_ids), len(ids), len(words), len(escapes)], ">i8")
    parts = (head, np.array(doc_ids, np.int64), np.array(lengths, np.int64), first.astype(np.int64), words, escapes)
    return b"".join(p.tobytes() for p in parts) + _PAD


def read_section(content: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """Shard, section, document ids, lengths and all ids of one file."""
    words = np.frombuffer(content, np.int64, len(content) // 8)
    magic, shard, section, docs, n, packed, escaped = np.frombuffer(content, ">i8", 7).tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    sizes = [docs, docs, -(-n // BLOCK), packed, escaped]
    doc_ids, lengths, first, body, escapes = np.split(words[7 : 7 + sum(sizes)], np.cumsum(sizes)[:-1])
    return shard, section, doc_ids, lengths, decode_ids(first, body.view(np.uint64), escapes.view(np.uint64), n)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, section_ids: int = 4_000_000) -> None:
    """Tokenise every text and write the ids, each document closed by ``end_id``, in ascending doc_id order.

    Files are written by Spark to the new ``folder``, on any file system, each
    with about ``section_ids`` ids. A null text is empty; rows with equal
    doc_id follow each other in the order of their texts; rows without doc_id
    come first, under the smallest 64-bit integer.
    """
    end = np.array([end_id], "<u4").tobytes()

    def sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, section, held, parts, doc_ids, lengths, shard = piece_encoder(tokenizer), 0, 0, [], [], [], 0

        def full() -> pa.RecordBatch:
            content = section_bytes(shard, section, doc_ids, lengths, np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in slices(batches, ENCODE_ROWS):
            shard = batch.column(2)[0].as_py()
            doc_ids += batch.column(0).to_pylist()
            for ids in encoder.encode(batch.column(1).to_pylist()):
                parts += (ids, end)
                lengths.append(len(ids) // 4 + 1)
                held += lengths[-1]
            if held >= section_ids:
                yield full()
                section, held, parts, doc_ids, lengths = section + 1, 0, [], [], []
        if doc_ids:
            yield full()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(sections, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files of :func:`write_token_files`.

    Returns the documents: shard, section, doc_id, local_start (ids before it
    in its file), n_tokens and ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            shard, section, doc_ids, lengths, ids = read_section(batch.column(0)[0].as_py())
            ends = np.cumsum(lengths)
            offsets = np.concatenate(([0], ends)).astype(np.int64)
            flat = ids.astype("<u4")
            for a in range(0, len(doc_ids), 4096):
                b = min(len(doc_ids), a + 4096)
                body = flat[offsets[a] : offsets[b]].tobytes()
                binary = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer((offsets[a : b + 1] - offsets[a]) * 4), pa.py_buffer(body)])
                columns = [np.full(b - a, shard), np.full(b - a, section), doc_ids[a:b], offsets[a:b], lengths[a:b]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), binary.cast(pa.binary())], ["shard", "section", "doc_id", "local_start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    schema = "shard bigint, section bigint, doc_id bigint, local_start bigint, n_tokens bigint, ids binary"
    return files.select("content").mapInArrow(documents, schema)


def with_starts(documents: DataFrame) -> DataFrame:
    """Turn each document's place in its file into start, its place in the whole corpus.

    ``documents`` is read twice: pass a table, not the reading of files.
    """
    files = documents.groupBy("shard", "section").agg(F.sum("n_tokens").alias("_n"))
    # Ids before each file: those of earlier shards, then those of earlier sections of its shard.
    shards = files.groupBy("shard").agg(F.sum("_n").alias("_n"))
    earlier = shards.select("shard", (F.sum("_n").over(Window.orderBy("shard")) - F.col("_n")).alias("_earlier"))
    own = F.sum("_n").over(Window.partitionBy("shard").orderBy("section")) - F.col("_n")
    begins = files.withColumn("_own", own).join(earlier, "shard").select("shard", "section", (F.col("_earlier") + F.col("_own")).alias("_begin"))
    return documents.join(begins, ["shard", "section"]).withColumn("start", F.col("_begin") + F.col("local_start")).drop("_begin", "local_start")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files and report each document as read back from them."""
    out = job_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    sums = stage_table(read_token_files(spark, out).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-sums")
    doc_id = F.when(F.col("doc_id") != -(2**63), F.col("doc_id"))
    return with_starts(sums).select(doc_id.alias("doc_id"), "start", "n_tokens", "ids_crc32")
