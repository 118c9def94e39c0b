"""Ordering helpers: per-group top-k and a distributed consecutive index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.joins import bounded_broadcast


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    The rank filter sits directly above the window, so Spark plans a
    per-partition group limit before the shuffle: each task ships at most
    ``k`` rows per group, however large the group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def consecutive_index(df: DataFrame, order_col: str, index_col: str = "idx", group_col: str | None = None) -> DataFrame:
    """Number the rows of ``df`` 1, 2, 3, ... in ascending ``order_col`` without one global task.

    With ``group_col`` the numbering restarts at 1 in every group. Rows are
    range-partitioned on (group, order), each partition numbers its own rows
    per group, and a prefix sum over the small table of (partition, group)
    sizes turns local numbers into global ones. The range-partitioned frame
    is checkpointed to the session's checkpoint folder so that the partition
    assignment used for the sizes and for the numbering is the same, even
    after a lost executor. ``order_col`` must be unique (within a group) and
    non-null.
    """
    groups = [group_col] if group_col else []
    tagged = (
        df.repartitionByRange(*groups, order_col)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part", *groups).agg(F.count("*").alias("_n"))
    # Range partitioning keeps a group's rows in consecutive partitions, so there are at most
    # partitions + groups rows; they are broadcast only when provably within the bound.
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part", *groups).orderBy(order_col))
    return (
        tagged.withColumn("_local", local)
        .join(bounded_broadcast(offsets), ["_part", *groups])
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
