"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Rows are grouped, every group has a tree of its own, and a last tree joins the
groups' roots. Only every ``height``-th level of a tree is stored. A proof
takes one digest per level; the levels in between are computed again, subtree
by subtree, from the stored digests below, and dropped once the proofs of the
subtree are out. So no task holds more than one subtree, and storage stays
near one digest per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.joins import bounded_broadcast
from cadence.llm.common import stage_table

# Each step up a tree: what stands to the left and to the right of the node within its parent.
PROOF = "array<struct<left: string, right: string>>"
HEIGHT = 10


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values in hex; each is written as its size in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the digests of its proof lead to; another one if the leaf was changed."""
    return F.reduce(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def _levels(nodes: list[str], height: int, whole: bool) -> list[list[str]]:
    """The levels over ``nodes``, two nodes to a parent: ``height`` of them, or up to the root if they are the ``whole`` level."""
    levels = [nodes]
    while len(levels) <= height and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, digest, row) with at, their place in the tree by key, and size, the tree's number of leaves.

    Leaves are sorted over all tasks, so a tree may be larger than any of
    them. Equal keys are ordered by digest.
    """
    order = ["tree", "key", "digest"]
    # Ids ascend by one within a task and start anew far above in the next.
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    placed = stage_table(placed, "ordered-leaves")
    parts = placed.groupBy("tree", "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    by_task = Window.partitionBy("tree").orderBy("_task")
    before = F.coalesce(F.sum("_n").over(by_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = F.sum("_n").over(Window.partitionBy("tree"))
    # A tree has a row for each task that holds some of it.
    shifts = parts.select("tree", "_task", (before - F.col("_first")).alias("_shift"), size.alias("size"))
    return placed.join(bounded_broadcast(shifts), ["tree", "_task"]).select("tree", (F.col("_id") + F.col("_shift")).alias("at"), "size", "digest", "row")


def _stored_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves and every ``height``-th level above, up to that of the roots: tree, at, size, digest."""

    def top(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        size = nodes["size"][0].as_py()
        digest = _levels(nodes["digest"].to_pylist(), height, size <= 1 << height)[-1][0]
        return pa.table({"tree": [nodes["tree"][0].as_py()], "at": [nodes["at"][0].as_py() >> height], "size": [-(-size >> height)], "digest": [digest]})

    levels = [leaves]
    while len(levels) == 1 or levels[-1].where("size > 1").limit(1).count():
        nodes = levels[-1].select("tree", "at", "size", "digest", F.shiftright("at", height).alias("block"))
        above = nodes.groupBy("tree", "block").applyInArrow(top, "tree string, at bigint, size bigint, digest string")
        levels.append(stage_table(above, "tree-level"))
    return levels


def _prove(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Add to ``nodes`` the proof that leads each to its root, given the proofs of the next stored level (tree, at, proof)."""

    def prove(mine: pa.Table, parent: pa.Table) -> pa.Table:
        mine = mine.sort_by("at")
        digests = mine["digest"].to_pylist()
        levels = _levels(digests, height, bool(len(digests)) and mine["size"][0].as_py() <= 1 << height)
        upper = parent["proof"][0].as_py()
        offsets, left, right = [0], [], []
        for i in range(len(digests)):
            for step, level in enumerate(levels[:-1]):
                place = i >> step
                other = level[place ^ 1] if place ^ 1 < len(level) else ""
                left.append(other if place & 1 else "")
                right.append("" if place & 1 else other)
            left.extend(s["left"] for s in upper)
            right.extend(s["right"] for s in upper)
            offsets.append(len(left))
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        return mine.drop_columns(["block"]).append_column("proof", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps))

    schema = nodes.schema.simpleString()[len("struct<") : -1]
    blocks = nodes.withColumn("block", F.shiftright("at", height)).groupBy("tree", "block")
    return blocks.cogroup(above.select("tree", F.col("at").alias("block"), "proof").groupBy("tree", "block")).applyInArrow(prove, f"{schema},proof:{PROOF}")


def _proofs(levels: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """The lowest of ``levels`` with each node's proof, from the highest down; ``roots`` holds those of the roots."""
    above = roots
    for nodes in levels[-2:0:-1]:
        above = stage_table(_prove(nodes, above, height), "proofs")
    return _prove(levels[0], above, height)


def prove_rows(rows: DataFrame, group: str, key: str, leaf: str = "leaf", height: int = HEIGHT) -> DataFrame:
    """Add subroot, root and proof to ``rows``, whose column ``leaf`` holds their digests.

    Rows with equal ``group`` form a tree in ascending order of ``key``, nulls
    first and equal keys by digest; groups are ordered by the bytes of their
    text, null first. A parent is the SHA-256 of its one or two children, in
    hex. ``subroot`` is the root of the group's tree, ``root`` that of the
    whole dataset, and ``proof`` leads from a row to it. Existing columns of
    these names are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    # A null group comes before all others, the empty text included.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")))
    levels = _stored_levels(leaves, height)
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))
    group_levels = _stored_levels(_numbered(groups), height)
    top = group_levels[-1].select("tree", "at", F.array().cast(PROOF).alias("proof"))
    subroots = stage_table(_proofs(group_levels, top, height), "subroots")
    proved = _proofs(levels, subroots.select("row.tree", F.lit(0).cast("bigint").alias("at"), "proof"), height)
    roots = subroots.select("row.tree", F.col("digest").alias("subroot"), folded_root(F.col("digest"), F.col("proof")).alias("root"))
    return proved.join(bounded_broadcast(roots), "tree").select("row.*", "subroot", "root", "proof")


def check_delivery(docs: DataFrame, columns: Sequence[str], group: str, key: str, delivered: dict[str, str], height: int = HEIGHT) -> DataFrame:
    """Check every row as delivered against the manifest of the original rows.

    ``delivered`` maps columns to those that hold their delivered values.
    Returns ``key``, leaf, subroot, root, proof_sha256 (of the proof's digests
    from the row up, each level from left to right), folded_root (what the
    delivered row and the proof lead to) and verified, whether that is the root.
    """
    leaves = docs.select(key, group, row_digest(columns).alias("leaf"), row_digest([delivered.get(c, c) for c in columns]).alias("delivered"))
    proof = F.concat_ws("", F.transform("proof", lambda s: F.concat(s["left"], s["right"])))
    proved = prove_rows(leaves, group, key, "leaf", height).withColumn("folded_root", folded_root(F.col("delivered"), F.col("proof")))
    return proved.select(key, "leaf", "subroot", "root", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
