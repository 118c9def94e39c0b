"""Keeping the listening report current while play files keep arriving.

One streaming query takes every batch of plays through all seven folders. It
writes the batch's enriched plays as a folder of their own, ``batch=<id>``,
inside enriched_logs, and folds the batch into the six small aggregate tables
of ``report_aggregates`` (per user and genre, per user Sad plays, (user, song)
pairs of heard Happy songs, per song duration sums, per song and week plays, per user night
plays). Weeks are kept apart, so a later run may report another week than an
earlier one. The tables are written as version ``batch_id`` and the other six
report folders follow from them, so the work per batch follows the aggregates,
not the whole log. Progress is kept in a checkpoint. A batch redone after a
stop replaces its own folder, finds its aggregate versions committed and
writes the report folders from them, so no play is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.joins import bounded_broadcast
from cadence.functions.time import week_start, week_start_timestamp
from cadence.operators.recommend import indexed_candidates
from cadence.plans.report import REPORT_COMPRESSION, REPORTS
from cadence.plans.report_aggregates import AGGREGATE_KEYS, RECOMMENDED_MOOD, aggregates_from_pairs, merge_aggregate, pair_statistics, results_from_aggregates
from cadence.schemas import ENRICHED_COLUMNS, PLAYS_SCHEMA, SONG_COLUMNS
from cadence.sources import versioned
from cadence.sources.csv_files import read_csv, write_csv
from cadence.streaming.common import file_stream, previous_version, run_until_caught_up


def refresh_report(spark: SparkSession, source: str, songs: DataFrame, out_dir: str, state_dir: str,
                   as_of: dt.date | str | None = None, files_per_batch: int | None = None) -> None:
    """Bring the seven report folders under ``out_dir`` up to date with the plays in ``source`` and with ``as_of``."""
    report_week = week_start_timestamp(as_of)
    catalog = bounded_broadcast(songs.select(*SONG_COLUMNS))
    candidates = indexed_candidates(songs, RECOMMENDED_MOOD).checkpoint(eager=True)

    published = []

    def publish(session: SparkSession, version: int) -> None:
        aggs = {name: versioned.read_version(session, f"{state_dir}/{name}", version) for name in AGGREGATE_KEYS}
        since = aggs["song_week"].where(F.col("week") >= report_week.cast("date"))
        aggs["song_week"] = since.groupBy("song_id").agg(F.sum("n").cast("bigint").alias("n"))
        for name, frame in results_from_aggregates(aggs, songs, candidates=candidates).items():
            write_csv(frame, f"{out_dir}/{name}", REPORT_COMPRESSION)
        published.append(version)

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_csv(batch.join(catalog, "song_id").select(*ENRICHED_COLUMNS), f"{out_dir}/enriched_logs/batch={batch_id}", REPORT_COMPRESSION)
        pairs = pair_statistics(batch, report_week).checkpoint(eager=True)
        dated = batch.where(F.col("song_id").isNotNull() & F.col("timestamp").isNotNull())
        weekly = dated.groupBy("song_id", week_start(F.col("timestamp")).alias("week")).agg(F.count(F.lit(1)).alias("n"))
        for name, agg in (aggregates_from_pairs(pairs, songs) | {"song_week": weekly}).items():
            table = f"{state_dir}/{name}"
            prev = previous_version(session, table, batch_id)
            old = versioned.read_version(session, table, prev) if prev is not None else None
            versioned.write_version(merge_aggregate(name, old, agg), table, batch_id)
        publish(session, batch_id)

    plays = file_stream(spark, source, PLAYS_SCHEMA, files_per_batch)
    run_until_caught_up(
        plays.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(each)
    )
    # Without new plays the folders may still be those of another week.
    last = versioned.latest_version(spark, f"{state_dir}/song_week")
    if not published and last is not None:
        publish(spark, last)


def report_row_counts(spark: SparkSession, out_dir: str, schemas: dict) -> DataFrame:
    """report, row_count read back from each report folder."""
    frames = []
    for name in REPORTS:
        count = read_csv(spark, f"{out_dir}/{name}", schemas[name]).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(count.select(F.lit(name).alias("report"), "row_count"))
    return reduce(DataFrame.unionByName, frames)
