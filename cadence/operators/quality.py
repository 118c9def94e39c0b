"""Data-quality reports of the play log and the catalog.

Each report is one aggregation over rows grouped by all of their columns:
that single shuffle both finds exact copies and carries per-row weights for
every other count, and the checks are unpivoted into (check, value) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cadence.functions.labels import is_canonical
from cadence.functions.time import ntz_literal
from cadence.schemas import GENRES, MOODS, PLAY_COLUMNS, SONG_COLUMNS



def _weighted(cond, weight: str = "_n"):
    return F.sum(F.when(cond, F.col(weight)).otherwise(0)).cast("bigint")


def _as_checks(row: DataFrame, names: list[str]) -> DataFrame:
    return row.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot(
        [], names, "check", "value"
    )


def catalog_data_quality(songs: DataFrame) -> DataFrame:
    """Counts of repeated and conflicting song ids, nulls and non-canonical labels."""
    distinct_rows = songs.groupBy(*SONG_COLUMNS).agg(F.count("*").alias("_n"))
    row_checks = distinct_rows.agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count("*")).alias("extra_copies"),
        _weighted(F.col("title").isNull()).alias("null_title"),
        _weighted(F.col("artist").isNull()).alias("null_artist"),
        _weighted(F.col("genre").isNull()).alias("null_genre"),
        _weighted(F.col("mood").isNull()).alias("null_mood"),
        _weighted(F.col("genre").isNotNull() & ~is_canonical(F.col("genre"), GENRES)).alias("noncanonical_genre"),
        _weighted(F.col("mood").isNotNull() & ~is_canonical(F.col("mood"), MOODS)).alias("noncanonical_mood"),
    )
    per_id = distinct_rows.groupBy("song_id").agg(F.sum("_n").alias("_rows"), F.count("*").alias("_versions"))
    id_checks = per_id.agg(
        F.count("*").alias("song_ids"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_ids"),
    )
    row_names = ["rows", "extra_copies", "null_title", "null_artist", "null_genre", "null_mood",
                 "noncanonical_genre", "noncanonical_mood"]
    id_names = ["song_ids", "repeated_ids", "conflicting_ids"]
    return _as_checks(row_checks, row_names).unionByName(_as_checks(id_checks, id_names))


def _in_list_sql(labels) -> str:
    return ", ".join("'" + x.replace("'", "''") + "'" for x in labels)


CATALOG_DATA_QUALITY_SQL = f"""
WITH d AS (SELECT song_id, title, artist, genre, mood, count(*) AS n FROM songs GROUP BY ALL),
i AS (SELECT song_id, sum(n) AS r, count(*) AS v FROM d GROUP BY song_id)
SELECT * FROM (
  SELECT 'rows' AS "check", CAST(sum(n) AS BIGINT) AS value FROM d
  UNION ALL SELECT 'song_ids', count(*) FROM i
  UNION ALL SELECT 'repeated_ids', count_if(r > 1) FROM i
  UNION ALL SELECT 'extra_copies', CAST(sum(n) - count(*) AS BIGINT) FROM d
  UNION ALL SELECT 'conflicting_ids', count_if(v > 1) FROM i
  UNION ALL SELECT 'null_title', CAST(coalesce(sum(n) FILTER (WHERE title IS NULL), 0) AS BIGINT) FROM d
  UNION ALL SELECT 'null_artist', CAST(coalesce(sum(n) FILTER (WHERE artist IS NULL), 0) AS BIGINT) FROM d
  UNION ALL SELECT 'null_genre', CAST(coalesce(sum(n) FILTER (WHERE genre IS NULL), 0) AS BIGINT) FROM d
  UNION ALL SELECT 'null_mood', CAST(coalesce(sum(n) FILTER (WHERE mood IS NULL), 0) AS BIGINT) FROM d
  UNION ALL SELECT 'noncanonical_genre', CAST(coalesce(sum(n) FILTER (
    WHERE genre IS NOT NULL AND genre NOT IN ({_in_list_sql(GENRES)})), 0) AS BIGINT) FROM d
  UNION ALL SELECT 'noncanonical_mood', CAST(coalesce(sum(n) FILTER (
    WHERE mood IS NOT NULL AND mood NOT IN ({_in_list_sql(MOODS)})), 0) AS BIGINT) FROM d)
"""


def play_data_quality(plays: DataFrame, songs: DataFrame, span_start: dt.datetime | str = "2026-03-02 00:00:00",
                      span_end: dt.datetime | str = "2026-04-27 00:00:00",
                      broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Counts of nulls, unknown songs, exact copies, odd durations and out-of-span times."""
    distinct_rows = plays.groupBy(*PLAY_COLUMNS).agg(F.count("*").alias("_n"))
    known = bounded_broadcast(songs.select("song_id").distinct().withColumn("_known", F.lit(True)), broadcast_rows)
    ts, dur = F.col("timestamp"), F.col("duration_sec")
    checks = distinct_rows.join(known, "song_id", "left").agg(
        F.sum("_n").alias("rows"),
        _weighted(F.col("user_id").isNull()).alias("null_user_id"),
        _weighted(F.col("song_id").isNull()).alias("null_song_id"),
        _weighted(ts.isNull()).alias("null_timestamp"),
        _weighted(dur.isNull()).alias("null_duration"),
        _weighted(F.col("song_id").isNotNull() & F.col("_known").isNull()).alias("unknown_song"),
        F.sum(F.col("_n") - 1).alias("extra_copies"),
        _weighted(dur <= 0).alias("nonpositive_duration"),
        _weighted(dur > 3600).alias("over_hour_duration"),
        _weighted((ts < ntz_literal(span_start)) | (ts >= ntz_literal(span_end))).alias("out_of_span"),
    )
    names = ["rows", "null_user_id", "null_song_id", "null_timestamp", "null_duration", "unknown_song",
             "extra_copies", "nonpositive_duration", "over_hour_duration", "out_of_span"]
    return _as_checks(checks, names)


PLAY_DATA_QUALITY_SQL = """
SELECT * FROM (
  SELECT 'rows' AS "check", count(*) AS value FROM plays
  UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM plays
  UNION ALL SELECT 'null_song_id', count(*) FILTER (WHERE song_id IS NULL) FROM plays
  UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM plays
  UNION ALL SELECT 'null_duration', count(*) FILTER (WHERE duration_sec IS NULL) FROM plays
  UNION ALL SELECT 'unknown_song', count(*) FILTER (
    WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)) FROM plays
  UNION ALL SELECT 'extra_copies', (SELECT count(*) FROM plays) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plays))
  UNION ALL SELECT 'nonpositive_duration', count(*) FILTER (WHERE duration_sec <= 0) FROM plays
  UNION ALL SELECT 'over_hour_duration', count(*) FILTER (WHERE duration_sec > 3600) FROM plays
  UNION ALL SELECT 'out_of_span', count(*) FILTER (
    WHERE timestamp < TIMESTAMP '2026-03-02 00:00:00' OR timestamp >= TIMESTAMP '2026-04-27 00:00:00') FROM plays)
"""


def duplicate_play_rows(plays: DataFrame) -> DataFrame:
    """Every play row occurring at least twice, with its number of copies (nulls equal nulls)."""
    return (
        plays.groupBy(*PLAY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_PLAY_ROWS_SQL = """
SELECT user_id, song_id, timestamp, duration_sec, count(*) AS copies FROM plays
GROUP BY ALL HAVING count(*) > 1
"""


def orphan_plays(plays: DataFrame, songs: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per song id missing from the catalog: plays, listeners, first and last play.

    Plays are aggregated per song first, so the anti-join sees one row per song.
    """
    per_song = (
        plays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.min("timestamp").alias("first_played"),
            F.max("timestamp").alias("last_played"),
        )
    )
    return per_song.join(bounded_broadcast(songs.select("song_id"), broadcast_rows), "song_id", "left_anti")


ORPHAN_PLAYS_SQL = """
SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       min(timestamp) AS first_played, max(timestamp) AS last_played
FROM plays WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)
GROUP BY song_id
"""


def unplayed_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct catalog song ids that no play names."""
    played = plays.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    return songs.select("song_id").distinct().join(played, "song_id", "left_anti")


UNPLAYED_SONGS_SQL = """
SELECT DISTINCT song_id FROM songs
WHERE song_id NOT IN (SELECT song_id FROM plays WHERE song_id IS NOT NULL)
"""
