"""Streaming ingest of play-file CSV lines, exactly once across restarts.

Lines of one file may arrive in any batches, and a line can only be judged
against its file's header. Every batch first stores its lines (one version
per batch); a line is then judged in the batch where both it and its
file's header have arrived, so each line is emitted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.schemas import CSV_LINES_SCHEMA
from cadence.sources import versioned
from cadence.sources.csv_lines import PLAY_PREFIX, classify_play_lines, quarantine, valid_plays
from cadence.streaming.common import file_stream, run_until_caught_up


def stream_play_csv_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Ingest arriving csv_lines rows of play files into ``out/valid`` and ``out/quarantine``."""
    lines = file_stream(spark, source, CSV_LINES_SCHEMA, files_per_batch)
    staged = f"{out}/staged"

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        versioned.write_version(batch.where(F.col("file").startswith(PLAY_PREFIX)), staged, batch_id)
        seen = versioned.read_versions(session, staged, upto=batch_id, column="batch")
        headers = seen.where(F.col("line_no") == 1).select("file", F.col("batch").alias("_header_batch"))
        touched = seen.where(F.col("batch") == batch_id).select("file").union(
            headers.where(F.col("_header_batch") == batch_id).select("file")
        ).distinct()
        lines_of_touched = seen.join(touched, "file", "left_semi")
        classified = classify_play_lines(lines_of_touched.drop("batch")).join(
            lines_of_touched.select("file", "line_no", "batch"), ["file", "line_no"]
        ).join(headers, "file", "left")
        # A line waits until its file's header has arrived; it is judged once, in the later of the two batches.
        due = classified.where(
            F.col("_header_batch").isNotNull() & (F.greatest("batch", "_header_batch") == batch_id)
        ).drop("batch", "_header_batch")
        versioned.write_version(due, f"{out}/classified", batch_id)

    run_until_caught_up(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each))


def read_classified(spark: SparkSession, out: str) -> DataFrame:
    """Every judged line: file, line_no, line, status, reason and the typed fields."""
    return versioned.read_versions(spark, f"{out}/classified", column="batch").drop("batch")


def read_valid(spark: SparkSession, out: str) -> DataFrame:
    return valid_plays(read_classified(spark, out))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines, among them those of files whose header has not arrived so far."""
    last = versioned.latest_version(spark, f"{out}/classified")
    judged = versioned.read_versions(spark, f"{out}/classified", upto=last, column="batch")
    staged = versioned.read_versions(spark, f"{out}/staged", upto=last, column="batch")
    headers = staged.where(F.col("line_no") == 1).select("file")
    waiting = classify_play_lines(staged.join(headers, "file", "left_anti"))
    return quarantine(judged).unionByName(quarantine(waiting))
