"""Royalty shares with the plays of scripted accounts taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.joins import join_dimension


def _counted(plays: DataFrame) -> DataFrame:
    return plays.dropna(subset=["user_id", "song_id", "timestamp"])


def scripted_plays(plays: DataFrame, songs: DataFrame, accounts: DataFrame) -> DataFrame:
    """The plays that would earn royalties but come from ``accounts`` (user_id, group_id), with the account's group."""
    paid = songs.where(F.col("artist").isNotNull()).select("song_id").distinct()
    found = join_dimension(_counted(plays), accounts.select("user_id", "group_id"), "user_id")
    return join_dimension(found, paid, "song_id", computed=True).select("user_id", "song_id", "timestamp", "duration_sec", "group_id")


def royalties_without_fraud(plays: DataFrame, songs: DataFrame, removed: DataFrame) -> DataFrame:
    """Each artist's monthly share of all plays, and of those left without the ``removed`` plays.

    Counted are plays with a listener, a time and a song that has an artist;
    a song's distinct artists share each play equally. ``removed`` holds some
    of these plays. Columns: month, artist, plays, removed_plays, share and
    clean_share, null in a month of which no play is left.
    """
    month, one, none = F.trunc("timestamp", "month").alias("month"), F.lit(1).alias("n"), F.lit(0)
    both = _counted(plays).select(month, "song_id", one, none.alias("removed")).unionAll(removed.select(month, "song_id", none, one))
    per_song = both.groupBy("month", "song_id").agg(F.sum("n").alias("n"), F.sum("removed").alias("removed"))
    credits = songs.where(F.col("artist").isNotNull()).groupBy("song_id").agg(F.collect_set("artist").alias("artists"))
    paid = join_dimension(per_song, credits, "song_id", computed=True).checkpoint(eager=True)
    # One row per calendar month.
    months = paid.groupBy("month").agg(F.sum("n").alias("all"), F.sum(F.col("n") - F.col("removed")).alias("left"))
    part = lambda count: F.sum(count / F.size("artists"))
    artists = paid.withColumn("artist", F.explode("artists")).groupBy("month", "artist").agg(
        part(F.col("n")).alias("plays"), part(F.col("removed")).alias("removed_plays"), part(F.col("n") - F.col("removed")).alias("clean"))
    return artists.join(F.broadcast(months), "month").select(
        "month", "artist", "plays", "removed_plays", (F.col("plays") / F.col("all")).alias("share"), F.try_divide("clean", "left").alias("clean_share"))


# Reads the log from ``all_plays`` and the scripted accounts from ``accounts``.
ROYALTIES_WITHOUT_FRAUD_SQL = """
WITH a AS (
  SELECT song_id, artist, 1e0 / count(*) OVER (PARTITION BY song_id) AS part
  FROM (SELECT DISTINCT song_id, artist FROM songs WHERE artist IS NOT NULL)),
c AS (
  SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, artist, part,
         user_id IN (SELECT user_id FROM accounts) AS scripted
  FROM all_plays JOIN a USING (song_id) WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT month, sum(part) AS total, sum(part) FILTER (NOT scripted) AS rest FROM c GROUP BY month)
SELECT month, artist, sum(part) AS plays, coalesce(sum(part) FILTER (scripted), 0) AS removed_plays,
       sum(part) / any_value(total) AS share,
       coalesce(sum(part) FILTER (NOT scripted), 0) / any_value(rest) AS clean_share
FROM c JOIN m USING (month) GROUP BY month, artist
"""
