"""Artist-level reach and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from cadence.functions.parts import dealt_by
from cadence.functions.ranking import top_k_per_group
from cadence.operators.songs import attach_catalog_counts



def artist_play_stats(plays: DataFrame, songs: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per artist (exactly as stored): enriched plays, distinct listeners and distinct songs.

    Plays are first counted per (song, listener), so the catalog join sees
    one row per pair rather than per play. A listener's rows stay in one task,
    which sends each artist's plays and listeners as two sums; the distinct
    songs come from the list of played songs.
    """
    heard = plays.where(F.col("song_id").isNotNull())
    per_pair = dealt_by(heard.select("song_id", "user_id"), "user_id").groupBy("song_id", "user_id").agg(F.count("*").alias("n"))
    catalog = songs.where(F.col("artist").isNotNull()).groupBy("song_id", "artist").agg(F.count("*").alias("_copies"))
    per_listener = join_dimension(per_pair, catalog, "song_id", broadcast_rows, computed=True).groupBy("artist", "user_id").agg(
        F.sum(F.col("n") * F.col("_copies")).alias("n"))
    reach = per_listener.groupBy("artist").agg(F.sum("n").cast("bigint").alias("plays"), F.count("user_id").alias("listeners"))
    songs_played = catalog.join(heard.select("song_id").distinct(), "song_id").groupBy("artist").agg(F.count(F.lit(1)).alias("songs"))
    return reach.join(songs_played, "artist")


ARTIST_PLAY_STATS_SQL = """
SELECT s.artist, count(*) AS plays, count(DISTINCT p.user_id) AS listeners, count(DISTINCT p.song_id) AS songs
FROM plays p JOIN songs s ON p.song_id = s.song_id WHERE s.artist IS NOT NULL GROUP BY s.artist
"""


def artist_top_songs(plays: DataFrame, songs: DataFrame, k: int = 3) -> DataFrame:
    """Each artist's ``k`` most-played songs, ties to the lower song_id, ranked 1..k."""
    per_song = plays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count("*").alias("plays"))
    counts = attach_catalog_counts(per_song, songs.where(F.col("artist").isNotNull()), ["artist"], "plays")
    ranked = top_k_per_group(counts, ["artist"], [F.desc("plays"), F.asc("song_id")], k)
    return ranked.select("artist", F.col("rank").cast("int"), "song_id", "plays")


ARTIST_TOP_SONGS_SQL = """
WITH c AS (
  SELECT s.artist, p.song_id, count(*) AS plays
  FROM plays p JOIN songs s ON p.song_id = s.song_id WHERE s.artist IS NOT NULL GROUP BY 1, 2)
SELECT artist, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY artist ORDER BY plays DESC, song_id) AS rank FROM c)
WHERE rank <= 3
"""


def artist_royalty_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Each artist's monthly part of all plays, and the mean of their part of every listener's own plays.

    Counted are plays with a listener, a time and a song that has an artist;
    a song's distinct artists share each play equally. Plays are counted per
    month, listener and song before they meet the catalog, so a hot song or a
    busy listener sends few rows. Columns: month, artist, plays, play_share,
    listener_share; both shares sum to 1 in every month.
    """
    credits = songs.where(F.col("song_id").isNotNull() & F.col("artist").isNotNull()).groupBy("song_id").agg(F.collect_set("artist").alias("artists"))
    timed = plays.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    counted = (
        dealt_by(timed.select(F.trunc("timestamp", "month").alias("month"), "user_id", "song_id"), "user_id")
        .groupBy("month", "user_id", "song_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parts = join_dimension(counted, credits, "song_id", computed=True).select(
        "month", "user_id", F.explode("artists").alias("artist"), (F.col("n") / F.size("artists")).alias("n"))
    own = parts.groupBy("month", "user_id", "artist").agg(F.sum("n").alias("n"))
    of_listener = F.col("n") / F.sum("n").over(Window.partitionBy("month", "user_id"))
    artists = own.withColumn("part", of_listener).groupBy("month", "artist").agg(F.sum("n").alias("plays"), F.sum("part").alias("part"))
    month = Window.partitionBy("month")
    # Every listener's parts sum to 1, so those of a month sum to its number of listeners.
    return artists.select("month", "artist", "plays", (F.col("plays") / F.sum("plays").over(month)).alias("play_share"),
                          (F.col("part") / F.sum("part").over(month)).alias("listener_share"))


ARTIST_ROYALTY_SHARES_SQL = """
WITH a AS (
  SELECT song_id, artist, 1e0 / count(*) OVER (PARTITION BY song_id) AS part
  FROM (SELECT DISTINCT song_id, artist FROM songs WHERE artist IS NOT NULL)),
c AS (
  SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, user_id, artist, part
  FROM plays JOIN a USING (song_id) WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT month, sum(part) AS plays, count(DISTINCT user_id) AS listeners FROM c GROUP BY month),
t AS (SELECT month, user_id, sum(part) AS total FROM c GROUP BY month, user_id)
SELECT month, artist, sum(part) AS plays, sum(part) / any_value(m.plays) AS play_share,
       sum(part / total) / any_value(listeners) AS listener_share
FROM c JOIN m USING (month) JOIN t USING (month, user_id) GROUP BY month, artist
"""
