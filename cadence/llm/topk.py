"""Exact search for the vectors with the greatest inner product with each query.

Vectors are stored in blocks, one dimension after another. A block is scored a
few dimensions at a time; after each step, the candidates whose score could
not reach the query's k-th best even if their remaining dimensions pointed the
same way as the query's are left out, and the rest are moved together.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.ranking import top_k_per_group
from cadence.llm.common import read_table, stage_table

# Dimensions scored between two looks at the bounds.
STEP = 16


class Best:
    """The k best (score, id) of every query of a block; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64) for _ in range(queries)]
        self.ids = [np.zeros(0, np.int64) for _ in range(queries)]

    def bar(self, query: int) -> float:
        """The score that a further candidate must reach."""
        return self.scores[query][-1] if len(self.scores[query]) == self.k else -math.inf

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores[query], scores)), np.concatenate((self.ids[query], ids))
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Score a block of candidates (dimensions x vectors) for each query (queries x dimensions)."""
    dims = len(columns)
    steps = [slice(a, min(dims, a + STEP)) for a in range(0, dims, STEP)]
    rest = lambda m: np.sqrt(np.cumsum((m.astype(np.float64) ** 2)[::-1], axis=0)[::-1])
    left, query_left = rest(columns), rest(queries.T)
    opening = queries[:, steps[0]] @ columns[steps[0]]
    for q in range(len(queries)):
        score, alive = opening[q], None
        for step in steps[1:]:
            bar = best.bar(q)
            reach = left[step.start] if alive is None else left[step.start, alive]
            # The margin covers the rounding of the bound; scores themselves are exact.
            keep = np.flatnonzero(score + query_left[step.start, q] * reach * (1 + 1e-9) + 1e-6 >= bar)
            alive = keep if alive is None else alive[keep]
            score = score[keep] + queries[q, step] @ columns[step][:, alive]
        found = slice(None) if alive is None else alive
        chosen = (ids[found] != query_ids[q]) & (score >= best.bar(q))
        best.add(q, score[chosen].astype(np.int64), ids[found][chosen])


def pack_vectors(vectors: DataFrame, group: str, rows: int) -> DataFrame:
    """Pack vectors (vec_id, vector) of each ``group`` into blocks of up to ``rows``: group, ids, dims and values."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list[int]]]] = {}

        def block(key: int) -> pa.RecordBatch:
            ids, found = zip(*held.pop(key), strict=True)
            dims = max(1, *map(len, found))  # vectors without components count as zeros too
            values = np.zeros((dims, len(ids)), np.int64)
            for i, v in enumerate(found):
                values[: len(v), i] = v
            return pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([dims], pa.int32()), pa.array([values.tobytes()])], names)

        for batch in batches:
            for key, vec_id, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for other in [k for k in held if k != key]:  # rows are sorted by group
                    yield block(other)
                held.setdefault(key, []).append((vec_id, vector))
                if len(held[key]) == rows:
                    yield block(key)
        for key in list(held):
            yield block(key)

    names = [group, "ids", "dims", "values"]
    return vectors.repartition(group).sortWithinPartitions(group).select(group, "vec_id", "vector").mapInArrow(pack, f"{group} bigint, ids binary, dims int, values binary")


def top_inner_products(vectors: DataFrame, is_query: object, k: int, query_rows: int = 1024, block_rows: int = 4096, part_rows: int = 1 << 17) -> DataFrame:
    """For each vector where ``is_query`` holds, the ``k`` others with the greatest inner product.

    ``vectors`` has vec_id and vector (array<bigint>, of which products and
    sums must fit 53 bits); shorter vectors count as filled up with zeros. Of rows
    that share a vec_id, the one with the smallest vector takes part; rows
    without id or vector don't. Returns query_id, rank, vec_id and score, ties
    in score by smaller vec_id.

    Queries are cut into blocks and candidates into parts; each block meets
    each part in one task, which keeps one block of either in memory.
    """
    clean = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    clean = stage_table(clean.withColumn("_query", is_query), "vectors")
    total, asked = clean.agg(F.count(F.lit(1)), F.count_if("_query")).first()
    blocks, parts = max(1, math.ceil(asked / query_rows)), max(1, math.ceil(total / part_rows))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    asking = pack_vectors(clean.where("_query").withColumn("query_block", deal(blocks)), "query_block", 2 * query_rows)
    given = pack_vectors(clean.withColumn("part", deal(parts)), "part", block_rows)
    asking = asking.select("query_block", F.col("ids").alias("query_ids"), F.col("dims").alias("query_dims"), F.col("values").alias("queries"), spread(parts).alias("part"))
    met = given.withColumn("query_block", spread(blocks)).join(asking, ["query_block", "part"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = best = query_ids = queries = None

        def results() -> pa.RecordBatch:
            sizes = [len(s) for s in best.scores]
            columns = (np.repeat(query_ids, sizes), np.concatenate(best.ids), np.concatenate(best.scores))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                ids, dims, values, asked_ids, asked_dims, asked = (batch.column(c)[i].as_py() for c in range(6))
                if asked_ids != key:
                    if best:
                        yield results()
                    key, query_ids = asked_ids, np.frombuffer(asked_ids, np.int64)
                    queries = np.frombuffer(asked, np.int64).reshape(asked_dims, -1).T.astype(np.float64)
                    best = Best(len(query_ids), k)
                columns = np.frombuffer(values, np.int64).reshape(dims, -1).astype(np.float64)
                shared = min(dims, asked_dims)
                search_block(np.ascontiguousarray(queries[:, :shared]), query_ids, columns[:shared], np.frombuffer(ids, np.int64), best)
        if best:
            yield results()

    ordered = met.sortWithinPartitions("query_block", "query_ids").select("ids", "dims", "values", "query_ids", "query_dims", "queries")
    found = ordered.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings, in units of 1/64, for every twentieth vec_id."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = read_table(spark, folder, "embeddings").where(F.forall("embedding", component))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("bigint"))
    return top_inner_products(rows.select(F.col("vec_id").cast("bigint"), whole.alias("vector")), F.col("vec_id") % 20 == 0, k=20)
