"""Durable copies of the play log: a date-partitioned Parquet archive and a CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.schemas import PLAY_COLUMNS, PLAYS_SCHEMA
from cadence.sources.csv_files import read_logs, write_csv


def write_play_archive(plays: DataFrame, path: str) -> None:
    """Write plays under ``path/play_date=<date>``, replacing only the dates present in ``plays``.

    Dynamic partition overwrite leaves every other date's files untouched, so
    a rerun over some days is cheap and safe. Null times go to the null
    (default) partition.
    """
    (
        plays.select(*PLAY_COLUMNS, F.to_date("timestamp").alias("play_date"))
        .hint("rebalance", "play_date")  # few files per date, and busy dates split
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("play_date")
        .parquet(path)
    )


def read_play_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its play_date partition column."""
    return spark.read.parquet(path).withColumn("play_date", F.col("play_date").cast("date"))


def archive_plays(spark: SparkSession, plays: DataFrame, path: str) -> DataFrame:
    """Archive ``plays`` and return play_date, rows read back for each date the input touches."""
    write_play_archive(plays, path)
    touched = plays.select(F.to_date("timestamp").alias("play_date")).distinct()
    written = read_play_archive(spark, path).groupBy("play_date").agg(F.count(F.lit(1)).alias("rows"))
    return written.join(touched, written["play_date"].eqNullSafe(touched["play_date"]), "left_semi")


def erase_from_archive(spark: SparkSession, path: str, user_ids: Sequence[int]) -> DataFrame:
    """Remove every archived play of ``user_ids``: play_date, rows_removed and rows_left per date held before.

    Only dates with such plays are rewritten; the files of all others stay as
    they are. Plays without a listener and repeated rows stay. A date that
    loses all its plays keeps one file without rows. Erasing the same
    listeners again finds nothing and rewrites nothing.
    """
    archive = read_play_archive(spark, path)
    erased = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    held = archive.groupBy("play_date").agg(F.count_if(erased).alias("rows_removed"), F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    # One row per date that held them: as many as the calendar has at most.
    touched = held.where(F.col("rows_removed") > 0).collect()
    if touched:
        dates = F.col("play_date").isin([r["play_date"] for r in touched if r["play_date"]])
        if any(r["play_date"] is None for r in touched):
            dates = dates | F.col("play_date").isNull()
        write_play_archive(archive.where(dates & ~erased), path)
    for row in touched:
        if row["rows_removed"] == row["rows"]:  # writing no rows leaves a date as it was, so it is replaced by itself
            name = row["play_date"] or "__HIVE_DEFAULT_PARTITION__"
            spark.createDataFrame([], PLAYS_SCHEMA).write.mode("overwrite").parquet(f"{path}/play_date={name}")
    left = read_play_archive(spark, path).groupBy("play_date").agg(F.count(F.lit(1)).alias("rows_left"))
    return held.join(left, held["play_date"].eqNullSafe(left["play_date"]), "left").select(
        held["play_date"], "rows_removed", F.coalesce("rows_left", F.lit(0)).alias("rows_left")
    )


def export_plays_csv(spark: SparkSession, plays: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the plays as CSV in the exchange layout and read them back."""
    write_csv(plays.select(*PLAY_COLUMNS), path)
    return read_logs(spark, path)
