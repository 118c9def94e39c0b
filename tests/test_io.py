"""CSV folders, raw-line ingest, the report job and the archive."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from cadence.plans.report import REPORTS, report_frames, write_report
from cadence.schemas import CSV_LINES_SCHEMA, PLAYS_SCHEMA, SONGS_SCHEMA
from cadence.sources import archive, csv_files
from cadence.sources.tables import read_plays, read_songs
from tests.conftest import rows_of


def fresh(scratch: str, name: str) -> str:
    path = os.path.join(scratch, name)
    assert not os.path.exists(path)
    return path


def test_csv_round_trip_keeps_text_nulls_and_times(spark, scratch):
    # Made-up songs with commas, quotes, line breaks, padding, Unicode and an empty string.
    rows = [
        (1, 'Say "hi", then go', " Artist ", "Pop", None),
        (2, "two\nlines", "", "R&B", "Sad"),
        (3, "Ünïcödé 🎵 曲", None, None, "Happy"),
    ]
    df = spark.createDataFrame(rows, SONGS_SCHEMA)
    path = fresh(scratch, "roundtrip")
    csv_files.write_csv(df, path)
    assert rows_of(csv_files.read_songs(spark, path)) == rows_of(df)


def test_plays_round_trip_with_timestamp_format(spark, scratch):
    rows = [(1, 2, dt.datetime(2026, 3, 2, 0, 1, 25), 30), (None, 3, None, None)]
    df = spark.createDataFrame(rows, PLAYS_SCHEMA)
    path = fresh(scratch, "plays_csv")
    csv_files.write_csv(df, path)
    text = "".join(r.value + "\n" for r in spark.read.text(path).collect())
    assert "2026-03-02 00:01:25" in text and "T00:01:25" not in text
    assert rows_of(csv_files.read_logs(spark, path)) == rows_of(df)


def test_empty_result_writes_header_only_file(spark, scratch):
    path = fresh(scratch, "empty")
    csv_files.write_csv(spark.createDataFrame([], SONGS_SCHEMA), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["song_id,title,artist,genre,mood"]
    assert csv_files.read_songs(spark, path).count() == 0


def test_overwrite_replaces_previous_content(spark, scratch):
    path = fresh(scratch, "overwrite")
    csv_files.write_csv(spark.createDataFrame([(i, "t", "a", "g", "m") for i in range(5)], SONGS_SCHEMA), path)
    csv_files.write_csv(spark.createDataFrame([(9, "t", "a", "g", "m")], SONGS_SCHEMA), path)
    assert [r.song_id for r in csv_files.read_songs(spark, path).collect()] == [9]


def _write_text(path: str, text: str) -> None:
    os.makedirs(path)
    with open(os.path.join(path, "part-00000.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_swapped_columns_and_bad_timestamp_fail_the_typed_read(spark, scratch):
    swapped = fresh(scratch, "swapped")
    _write_text(swapped, "song_id,user_id,timestamp,duration_sec\r\n1,2,2024-01-01 00:00:00,3\r\n")
    with pytest.raises(Exception):
        csv_files.read_logs(spark, swapped).collect()
    bad = fresh(scratch, "badts")
    _write_text(bad, "user_id,song_id,timestamp,duration_sec\r\n1,2,01/02/2024 00:00,3\r\n")
    with pytest.raises(Exception):
        csv_files.read_logs(spark, bad).collect()


def _lines(spark, file: str, texts: list[str], start_id: int = 0):
    return spark.createDataFrame(
        [(start_id + i, file, i + 1, t) for i, t in enumerate(texts)], CSV_LINES_SCHEMA
    )


def test_report_folders_read_back_to_the_query_rows(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    plays, songs = read_plays(spark, folder), read_songs(spark, folder)
    out = fresh(scratch, "report")
    counts = {r.report: r.row_count for r in write_report(spark, plays, songs, out, as_of="2026-04-20").collect()}
    frames = report_frames(plays, songs, as_of="2026-04-20")
    assert set(counts) == set(REPORTS)
    for name, frame in frames.items():
        back = csv_files.read_csv(spark, f"{out}/{name}", frame.schema)
        assert rows_of(back) == rows_of(frame), name
        assert counts[name] == frame.count()
        assert all(f.endswith(".csv.gz") for f in os.listdir(f"{out}/{name}") if f.startswith("part-")), name
    # A rerun replaces every folder.
    write_report(spark, plays.limit(0), songs, out, as_of="2026-04-20").collect()
    assert csv_files.read_csv(spark, f"{out}/enriched_logs", frames["enriched_logs"].schema).count() == 0


def test_archive_replaces_only_touched_dates(spark, scratch, data_root):
    plays = read_plays(spark, f"{data_root}/sf0.001")
    path = fresh(scratch, "archive")
    first = archive.archive_plays(spark, plays, path)
    assert sum(r.rows for r in first.collect()) == plays.count()
    one_day = plays.where(F.to_date("timestamp") == F.lit("2026-03-02").cast("date"))
    archive.archive_plays(spark, one_day.limit(3), path)
    back = archive.read_play_archive(spark, path)
    assert back.where("play_date = DATE'2026-03-02'").count() == 3
    assert back.count() == plays.count() - one_day.count() + 3


def test_compressed_csv_favours_speed_over_size(spark, scratch):
    rows = spark.range(0, 50_000, 1, 1).selectExpr("id", "concat('title ', id % 977) AS title")
    csv_files.write_csv(rows, f"{scratch}/fast-csv", "gzip")
    rows.write.option("compression", "gzip").option("header", "true").csv(f"{scratch}/small-csv")
    size = lambda name: sum(f.stat().st_size for f in Path(f"{scratch}/{name}").glob("*.csv.gz"))
    assert size("fast-csv") > size("small-csv") > 0
