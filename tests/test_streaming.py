"""Streaming jobs: results after a stop and restart equal the batch answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cadence.operators.enrich import enrich
from cadence.operators.listeners import night_owls
from cadence.plans.catalog_table import read_catalog_table
from cadence.plans.incremental import refresh_report
from cadence.plans.report import report_frames
from cadence.sources import csv_files
from cadence.sources.tables import read_plays, read_songs
from tests.conftest import  rows_of


def _arrivals(df, folder: str, parts: int) -> list:
    """Split ``df`` into ``parts`` chunks (by a hash of all columns) as separate frames."""
    keyed = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [keyed.where(F.col("_k") == i).drop("_k") for i in range(parts)]


def _run_in_two_sessions(chunks, source: str, run) -> None:
    for chunk in chunks[:2]:
        chunk.write.mode("append").parquet(source)
    run()
    for chunk in chunks[2:]:
        chunk.write.mode("append").parquet(source)
    run()
    run()  # nothing new: a third start must change nothing


def test_incremental_report_ends_equal_to_full_report(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    plays, songs = read_plays(spark, folder), read_songs(spark, folder)
    base = os.path.join(scratch, "incremental")

    def run():
        refresh_report(spark, f"{base}/source", songs, f"{base}/report", f"{base}/state", as_of="2026-04-20",
                       files_per_batch=1)

    _run_in_two_sessions(_arrivals(plays, base, 3), f"{base}/source", run)
    for name, frame in report_frames(plays, songs, as_of="2026-04-20").items():
        back = csv_files.read_csv(spark, f"{base}/report/{name}", frame.schema)
        assert rows_of(back) == rows_of(frame), name
    # A stop after a batch wrote its results, but before its progress was saved, has the batch done again.
    commits = f"{base}/state/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    run()
    assert str(last) in os.listdir(commits)
    for name, frame in report_frames(plays, songs, as_of="2026-04-20").items():
        back = csv_files.read_csv(spark, f"{base}/report/{name}", frame.schema)
        assert rows_of(back) == rows_of(frame), name
    # The next week is reported without any new play.
    refresh_report(spark, f"{base}/source", songs, f"{base}/report", f"{base}/state", as_of="2026-04-27")
    top = report_frames(plays, songs, as_of="2026-04-27")["top_songs_this_week"]
    assert rows_of(csv_files.read_csv(spark, f"{base}/report/top_songs_this_week", top.schema)) == rows_of(top)
