"""Every listener's personal review of the log: favourites, active days, streaks and standing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, join_dimension
from cadence.functions.ranking import top_k_per_group


def active_streaks(plays: DataFrame) -> DataFrame:
    """Per listener with a dated play: active_days and longest_streak, the most consecutive dates with a play."""
    days = plays.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select("user_id", F.to_date("timestamp").alias("day")).distinct()
    # Consecutive dates less their running number fall on one date, which names the streak.
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = days.select("user_id", F.date_sub("day", number).alias("streak")).groupBy("user_id", "streak").agg(F.count(F.lit(1)).alias("n"))
    return streaks.groupBy("user_id").agg(F.sum("n").cast("int").alias("active_days"), F.max("n").cast("int").alias("longest_streak"))


def standing(totals: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add to ``totals`` (one row per listener, with plays) ahead_of: the share of listeners with strictly fewer plays.

    Listeners are counted per number of plays. That histogram has few rows,
    as n different numbers of plays take at least n²/2 plays, so running sums
    over it replace a sort of all listeners.
    """
    histogram = totals.groupBy("plays").agg(F.count(F.lit(1)).alias("_n"))
    fewer = F.sum("_n").over(Window.orderBy("plays").rowsBetween(Window.unboundedPreceding, -1))
    everyone = F.sum("_n").over(Window.orderBy("plays").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    shares = histogram.select("plays", (F.coalesce(fewer, F.lit(0)) / everyone).alias("ahead_of"))
    return totals.join(bounded_broadcast(shares, broadcast_rows), "plays")


def _favourites(counts: DataFrame, item: str, k: int) -> DataFrame:
    """user_id and top, the ``k`` items with the largest n, ties to the smaller item."""
    ranked = top_k_per_group(counts.where(F.col(item).isNotNull()), ["user_id"], [F.desc("n"), F.asc(item)], k)
    listed = F.sort_array(F.collect_list(F.struct("rank", item)))
    return ranked.groupBy("user_id").agg(F.transform(listed, lambda x: x[item]).alias("top"))


def listener_recap(plays: DataFrame, songs: DataFrame, k: int = 5, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per non-null listener: plays, active_days, longest_streak, top_songs, top_artists and ahead_of.

    ``top_songs`` and ``top_artists`` hold up to ``k`` items from most to
    fewest plays, ties to the smaller one, and are never null. A play counts
    once for every different artist that the catalog gives its song, however
    often the catalog repeats it. Plays without a time count everywhere but in
    active_days and longest_streak. All favourites come from one aggregation of
    the log to listener-song pairs, checkpointed once.
    """
    pairs = plays.where(F.col("user_id").isNotNull()).groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    totals = standing(pairs.groupBy("user_id").agg(F.sum("n").alias("plays")), broadcast_rows)
    credits = songs.where(F.col("artist").isNotNull()).select("song_id", "artist").distinct()
    by_artist = join_dimension(pairs, credits, "song_id", broadcast_rows).groupBy("user_id", "artist").agg(F.sum("n").alias("n"))
    return (
        totals.join(active_streaks(plays), "user_id", "left")
        .join(_favourites(pairs, "song_id", k).withColumnRenamed("top", "top_songs"), "user_id", "left")
        .join(_favourites(by_artist, "artist", k).withColumnRenamed("top", "top_artists"), "user_id", "left")
        .select(
            "user_id", "plays",
            F.coalesce("active_days", F.lit(0)).alias("active_days"),
            F.coalesce("longest_streak", F.lit(0)).alias("longest_streak"),
            F.coalesce("top_songs", F.array().cast("array<bigint>")).alias("top_songs"),
            F.coalesce("top_artists", F.array().cast("array<string>")).alias("top_artists"),
            "ahead_of",
        )
    )


LISTENER_RECAP_SQL = """
WITH p AS (SELECT user_id, song_id, CAST(timestamp AS DATE) AS day FROM plays WHERE user_id IS NOT NULL),
t AS (SELECT user_id, count(*) AS plays FROM p GROUP BY 1),
r AS (SELECT *, (rank() OVER (ORDER BY plays) - 1) / count(*) OVER () AS ahead_of FROM t),
d AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS streak
      FROM (SELECT DISTINCT user_id, day FROM p WHERE day IS NOT NULL)),
s AS (SELECT user_id, sum(n) AS active_days, max(n) AS longest_streak
      FROM (SELECT user_id, streak, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1),
ts AS (SELECT user_id, list(song_id ORDER BY n DESC, song_id)[:5] AS top_songs
       FROM (SELECT user_id, song_id, count(*) AS n FROM p WHERE song_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
ta AS (SELECT user_id, list(artist ORDER BY n DESC, artist)[:5] AS top_artists
       FROM (SELECT user_id, artist, count(*) AS n FROM p
             JOIN (SELECT DISTINCT song_id, artist FROM songs WHERE artist IS NOT NULL) USING (song_id) GROUP BY 1, 2) GROUP BY 1)
SELECT user_id, plays, CAST(coalesce(active_days, 0) AS INTEGER) AS active_days,
       CAST(coalesce(longest_streak, 0) AS INTEGER) AS longest_streak,
       coalesce(top_songs, []) AS top_songs, coalesce(top_artists, []) AS top_artists, ahead_of
FROM r LEFT JOIN s USING (user_id) LEFT JOIN ts USING (user_id) LEFT JOIN ta USING (user_id)
"""
