"""Splitting a corpus into training shards that all carry the corpus's mixture of sources.

Rows of each source are put in seeded random order and given a fractional
rank between 0 and 1. Sorting the whole corpus by that fraction interleaves
the sources in proportion to their sizes, and cutting the sorted corpus into
equal runs gives shards whose row counts differ by at most one and whose
mixtures differ by a row or two per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import read_table, stage_table


def _cell(unit: Column, cells: int) -> Column:
    """Which of ``cells`` equal ranges a 63-bit value lies in; ascending with the value."""
    return F.shiftright(F.shiftright(unit, 32) * F.lit(cells), 31)


def _numbered(rows: DataFrame, groups: list[str], cell: str, order: list[str]) -> DataFrame:
    """Add ``_rank``, the place of each row from 0 within its group, and ``_of``, the group's row count.

    ``cell`` cuts a group into consecutive ranges. Each range is numbered on
    its own and shifted by the rows in earlier ranges, so no task sorts a
    whole group however large it is.
    """
    before = Window.partitionBy(*groups).orderBy(cell)
    whole = Window.partitionBy(*groups)
    sizes = (
        rows.groupBy(*groups, cell).agg(F.count(F.lit(1)).alias("_n"))
        .select(*groups, cell, (F.sum("_n").over(before) - F.col("_n")).alias("_before"), F.sum("_n").over(whole).alias("_of"))
    )
    local = F.row_number().over(Window.partitionBy(*groups, cell).orderBy(*order)) - 1
    return rows.withColumn("_local", local).join(sizes, [*groups, cell]).withColumn("_rank", F.col("_before") + F.col("_local")).drop("_local", "_before")


def interleave_shards(docs: DataFrame, shards: int, stratum: str = "source", seed: int = 17) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text and ``stratum``) to a shard with the corpus's mixture.

    Returns doc_id, the stratum, size (UTF-8 bytes of the text plus 1),
    text_crc32, shard (from 0) and slot (place in the shard, gapless from 0).
    Rows without a stratum form one of their own. A null text counts as
    empty. Repeated rows each take a slot. An empty table gives no rows.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("_mix", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"), 1))
    rows = stage_table(rows, "shard-rows")
    total = rows.count()
    # Cells and the rows in each grow with the square root of the corpus.
    cells = max(1, math.isqrt(total))
    ranked = _numbered(rows.withColumn("_cell", _cell(F.col("_mix"), cells)), ["_stratum"], "_cell", ["_mix", "doc_id", "size", "text_crc32"])
    # Each stratum starts at a phase of its own; otherwise all small ones would meet at the same fractions.
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_stratum"), 11) / F.lit(float(2**53))
    ranked = ranked.withColumn("_fraction", (F.col("_rank") + phase) / F.col("_of")).drop("_cell", "_rank", "_of")
    ranked = stage_table(ranked, "shard-ranks")
    sliced = ranked.withColumn("_slice", F.least(F.floor(F.col("_fraction") * cells), F.lit(cells - 1)).cast("bigint")).withColumn("_all", F.lit(0))
    placed = _numbered(sliced, ["_all"], "_slice", ["_fraction", "_stratum", "_mix", "doc_id", "size", "text_crc32"])
    rank = F.col("_rank")
    shard = F.expr(f"_rank * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {max(1, total)} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (rank - first).cast("bigint"))
        .select("doc_id", F.when(F.col("_stratum") != "", F.substring("_stratum", 2, 2**31 - 1)).alias(stratum), "size", "text_crc32", "shard", "slot")
    )


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts and equal source mixture."""
    placed = interleave_shards(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
