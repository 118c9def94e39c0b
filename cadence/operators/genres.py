"""Genre-level views: when genres are played, weekly trends and weekly favourites.

Counts are taken per song first and multiplied by the number of catalog rows
of each (song, genre), which equals counting enriched plays while joining one
row per song instead of one per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import week_start
from cadence.operators.enrich import play_count
from cadence.operators.songs import attach_catalog_counts



def genre_hour_heatmap(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Enriched plays per (genre, hour of day) with the share of the genre's plays."""
    per_song = (
        plays.where(F.col("song_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("song_id", F.hour("timestamp").alias("hour"))
        .agg(F.count("*").alias("plays"))
    )
    counts = (
        attach_catalog_counts(per_song, songs, ["genre"], "plays")
        .groupBy("genre", "hour")
        .agg(F.sum("plays").cast("bigint").alias("plays"))
    )
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("genre"))
    return counts.select("genre", "hour", "plays", share.alias("share"))


GENRE_HOUR_HEATMAP_SQL = """
WITH c AS (
  SELECT s.genre, CAST(hour(p.timestamp) AS INTEGER) AS hour, count(*) AS plays
  FROM plays p JOIN songs s ON p.song_id = s.song_id WHERE p.timestamp IS NOT NULL GROUP BY 1, 2)
SELECT genre, hour, plays, plays / sum(plays) OVER (PARTITION BY genre) AS share FROM c
"""


def genre_weekly_trend(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Weekly plays per genre, their share of the week and the genre's plays the week before."""
    per_song = (
        plays.where(F.col("song_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(week_start("timestamp").alias("week_start"), "song_id")
        .agg(F.count("*").alias("plays"))
    )
    counts = (
        attach_catalog_counts(per_song, songs, ["genre"], "plays")
        .groupBy("week_start", "genre")
        .agg(F.sum("plays").cast("bigint").alias("plays"))
    )
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("week_start"))
    cur = counts.select("week_start", "genre", "plays", share.alias("share"))
    prev = counts.select(
        F.date_add("week_start", 7).alias("_next_week"), F.col("genre").alias("_g"), F.col("plays").alias("_prev")
    )
    cond = (cur["week_start"] == prev["_next_week"]) & cur["genre"].eqNullSafe(prev["_g"])
    return cur.join(prev, cond, "left").select(
        "week_start", "genre", "plays", "share", F.coalesce("_prev", F.lit(0)).cast("bigint").alias("prev_plays")
    )


GENRE_WEEKLY_TREND_SQL = """
WITH c AS (
  SELECT date_trunc('week', p.timestamp)::DATE AS week_start, s.genre, count(*) AS plays
  FROM plays p JOIN songs s ON p.song_id = s.song_id WHERE p.timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.week_start, a.genre, a.plays, a.plays / sum(a.plays) OVER (PARTITION BY a.week_start) AS share,
       coalesce(b.plays, 0) AS prev_plays
FROM c a LEFT JOIN c b ON b.week_start = a.week_start - INTERVAL 7 DAY AND b.genre IS NOT DISTINCT FROM a.genre
"""


def weekly_favorite_genre(enriched: DataFrame) -> DataFrame:
    """Each listener's most-played genres in every week, keeping ties."""
    counts = (
        enriched.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", week_start("timestamp").alias("week_start"), "genre")
        .agg(play_count(enriched).alias("play_count"))
    )
    top = F.max("play_count").over(Window.partitionBy("user_id", "week_start"))
    return counts.withColumn("_top", top).where(F.col("play_count") == F.col("_top")).drop("_top")


WEEKLY_FAVORITE_GENRE_SQL = """
WITH c AS (
  SELECT p.user_id, date_trunc('week', p.timestamp)::DATE AS week_start, s.genre, count(*) AS play_count
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  WHERE p.user_id IS NOT NULL AND p.timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, week_start, genre, play_count FROM (
  SELECT *, max(play_count) OVER (PARTITION BY user_id, week_start) AS top FROM c)
WHERE play_count = top
"""
