"""Per-listener analyses: favourite genres, mood shares, loyalty and night-time listening.

Every aggregation here groups by the listener first, so Spark combines rows
map-side before the shuffle: a listener with a huge history sends one partial
row per task and genre, never their raw plays, through the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.enrich import play_count


def user_genre_plays(enriched: DataFrame) -> DataFrame:
    """Enriched plays per (user_id, genre); null user and null genre are groups of their own."""
    return enriched.groupBy("user_id", "genre").agg(play_count(enriched).alias("genre_plays"))


USER_GENRE_PLAYS_SQL = """
SELECT p.user_id, s.genre, count(*) AS genre_plays
FROM plays p JOIN songs s ON p.song_id = s.song_id
GROUP BY p.user_id, s.genre
"""


def user_max_genre_plays(enriched: DataFrame) -> DataFrame:
    """Each user's largest per-genre play count."""
    return user_genre_plays(enriched).groupBy("user_id").agg(F.max("genre_plays").alias("max_genre_plays"))


USER_MAX_GENRE_PLAYS_SQL = """
SELECT user_id, max(genre_plays) AS max_genre_plays FROM (
  SELECT p.user_id, s.genre, count(*) AS genre_plays
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  GROUP BY p.user_id, s.genre)
GROUP BY user_id
"""


def favorite_genres(enriched: DataFrame) -> DataFrame:
    """Each user's most-played genres, keeping every genre tied for first.

    Sorted by user_id (nulls first), then genre.
    """
    return favorite_genres_from_counts(enriched.groupBy("user_id", "genre").agg(play_count(enriched).alias("play_count")))


def favorite_genres_from_counts(counts: DataFrame) -> DataFrame:
    """Favourite genres from (user_id, genre, play_count) rows."""
    top = F.max("play_count").over(Window.partitionBy("user_id"))
    return (
        counts.withColumn("_top", top)
        .where(F.col("play_count") == F.col("_top"))
        .select("user_id", "genre", "play_count")
        .orderBy(F.asc_nulls_first("user_id"), F.asc_nulls_first("genre"))
    )


FAVORITE_GENRES_SQL = """
WITH g AS (
  SELECT p.user_id, s.genre, count(*) AS play_count
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  GROUP BY p.user_id, s.genre)
SELECT user_id, genre, play_count FROM (
  SELECT *, max(play_count) OVER (PARTITION BY user_id) AS top FROM g)
WHERE play_count = top
ORDER BY user_id NULLS FIRST, genre NULLS FIRST
"""


def user_total_plays(enriched: DataFrame) -> DataFrame:
    """Enriched plays per user_id; null user_id is one group."""
    return enriched.groupBy("user_id").agg(play_count(enriched).alias("total_plays"))


USER_TOTAL_PLAYS_SQL = """
SELECT p.user_id, count(*) AS total_plays
FROM plays p JOIN songs s ON p.song_id = s.song_id
GROUP BY p.user_id
"""


def user_mood_plays(enriched: DataFrame, mood: str = "Sad") -> DataFrame:
    """Enriched plays per user of songs whose mood equals ``mood`` exactly."""
    return (
        enriched.where(F.col("mood") == mood)
        .groupBy("user_id")
        .agg(play_count(enriched).alias("sad_song_count" if mood == "Sad" else "mood_song_count"))
    )


USER_SAD_PLAYS_SQL = """
SELECT p.user_id, count(*) AS sad_song_count
FROM plays p JOIN songs s ON p.song_id = s.song_id
WHERE s.mood = 'Sad'
GROUP BY p.user_id
"""


def mood_listeners(enriched: DataFrame, mood: str = "Sad", threshold: float = 0.3) -> DataFrame:
    """Users whose share of enriched plays in ``mood`` is strictly above ``threshold``.

    The numerator and denominator come from one aggregation, so the enriched
    plays are scanned once. A null mood counts in the denominator only.
    """
    share = play_count(enriched, F.col("mood") == mood) / play_count(enriched)
    return (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(share.alias("_share"))
        .where(F.col("_share") > F.lit(threshold))
        .select("user_id")
    )


SAD_LISTENERS_SQL = """
SELECT p.user_id
FROM plays p JOIN songs s ON p.song_id = s.song_id
WHERE p.user_id IS NOT NULL
GROUP BY p.user_id
HAVING CAST(count_if(s.mood = 'Sad') AS DOUBLE) / count(*) > 0.3
"""


def mood_share_by_user(enriched: DataFrame) -> DataFrame:
    """Plays and share of plays per (user, mood); a user's shares sum to 1."""
    counts = (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "mood")
        .agg(play_count(enriched).alias("plays"))
    )
    total = F.sum("plays").over(Window.partitionBy("user_id"))
    return counts.select("user_id", "mood", "plays", (F.col("plays") / total).alias("share"))


MOOD_SHARE_BY_USER_SQL = """
WITH m AS (
  SELECT p.user_id, s.mood, count(*) AS plays
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  WHERE p.user_id IS NOT NULL
  GROUP BY p.user_id, s.mood)
SELECT user_id, mood, plays, plays / sum(plays) OVER (PARTITION BY user_id) AS share FROM m
"""


def genre_loyalty(enriched: DataFrame, top: int | None = None) -> DataFrame:
    """Every user's plays in their top genre divided by all their enriched plays.

    Sorted by loyalty_score descending, then user_id; ``top`` keeps only the
    first rows, as a quick look at the most loyal listeners.
    """
    per_genre = (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "genre")
        .agg(play_count(enriched).alias("n"))
    )
    scores = loyalty_from_counts(per_genre)
    return scores.limit(top) if top is not None else scores


def loyalty_from_counts(per_genre: DataFrame) -> DataFrame:
    """Loyalty from (user_id, genre, n) rows of non-null users."""
    return (
        per_genre.groupBy("user_id")
        .agg((F.max("n") / F.sum("n")).alias("loyalty_score"))
        .orderBy(F.desc("loyalty_score"), F.asc("user_id"))
    )


LOYALTY_DISTRIBUTION_SQL = """
WITH g AS (
  SELECT p.user_id, s.genre, count(*) AS n
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  WHERE p.user_id IS NOT NULL
  GROUP BY p.user_id, s.genre)
SELECT user_id, max(n) / sum(n) AS loyalty_score FROM g
GROUP BY user_id
ORDER BY loyalty_score DESC, user_id
"""


def loyal_users(enriched: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Users whose genre loyalty is strictly above ``threshold``."""
    return (
        genre_loyalty(enriched)
        .where(F.col("loyalty_score") > F.lit(threshold))
        .orderBy(F.desc("loyalty_score"), F.asc("user_id"))
    )


GENRE_LOYALTY_SCORES_SQL = """
WITH g AS (
  SELECT p.user_id, s.genre, count(*) AS n
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  WHERE p.user_id IS NOT NULL
  GROUP BY p.user_id, s.genre)
SELECT user_id, max(n) / sum(n) AS loyalty_score FROM g
GROUP BY user_id
HAVING max(n) / sum(n) > 0.6
ORDER BY loyalty_score DESC, user_id
"""


def night_owls(plays: DataFrame, start_hour: int = 0, end_hour: int = 5) -> DataFrame:
    """Plays per user whose wall-clock hour h satisfies start_hour <= h < end_hour.

    Reads the raw log, so plays of unknown songs count. Sorted by
    night_listens descending, then user_id.
    """
    h = F.hour("timestamp")
    return (
        plays.where((h >= start_hour) & (h < end_hour))
        .groupBy("user_id")
        .agg(F.count("*").alias("night_listens"))
        .orderBy(F.desc("night_listens"), F.asc_nulls_first("user_id"))
    )


NIGHT_OWL_USERS_SQL = """
SELECT user_id, count(*) AS night_listens FROM plays
WHERE hour(timestamp) >= 0 AND hour(timestamp) < 5
GROUP BY user_id
ORDER BY night_listens DESC, user_id NULLS FIRST
"""


def user_song_history(enriched: DataFrame) -> DataFrame:
    """Distinct (user_id, song_id) pairs of enriched plays with a non-null user."""
    return enriched.where(F.col("user_id").isNotNull()).select("user_id", "song_id").distinct()


USER_SONG_HISTORY_SQL = """
SELECT DISTINCT p.user_id, p.song_id
FROM plays p JOIN songs s ON p.song_id = s.song_id
WHERE p.user_id IS NOT NULL
"""


def user_profile(plays: DataFrame, enriched: DataFrame, night_end_hour: int = 5) -> DataFrame:
    """One row per non-null listener joining raw-log volume with catalog-based taste.

    Both sides are aggregated to one row per user before the join, and both
    are hash-partitioned by user_id, so the join adds no shuffle of raw plays.
    """
    raw = (
        plays.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_plays"),
            F.countDistinct("song_id").alias("distinct_songs"),
            F.sum("duration_sec").cast("bigint").alias("listened_sec"),
            F.count_if(F.hour("timestamp") < night_end_hour).alias("night_plays"),
            F.min("timestamp").alias("first_play"),
            F.max("timestamp").alias("last_play"),
        )
    )
    per_genre = (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n"), F.count_if(F.col("mood") == "Sad").alias("sad"))
    )
    # Most rows first, then the smallest genre string, with a null genre last.
    pick = F.struct((-F.col("n")).alias("neg_n"), F.col("genre").isNull().alias("null_genre"), F.col("genre"))
    taste = per_genre.groupBy("user_id").agg(
        F.sum("n").alias("known_plays"),
        F.min(pick).getField("genre").alias("favorite_genre"),
        (F.max("n") / F.sum("n")).alias("loyalty_score"),
        (F.sum("sad") / F.sum("n")).alias("sad_share"),
    )
    return raw.join(taste, "user_id", "left").select(
        "user_id", "total_plays", "distinct_songs", "listened_sec", "night_plays", "first_play", "last_play",
        F.coalesce(F.col("known_plays"), F.lit(0)).cast("bigint").alias("known_plays"),
        "favorite_genre", "loyalty_score", "sad_share",
    )


USER_PROFILE_SQL = """
WITH raw AS (
  SELECT user_id, count(*) AS total_plays, count(DISTINCT song_id) AS distinct_songs,
         CAST(sum(duration_sec) AS BIGINT) AS listened_sec,
         CAST(count_if(hour(timestamp) < 5) AS BIGINT) AS night_plays,
         min(timestamp) AS first_play, max(timestamp) AS last_play
  FROM plays WHERE user_id IS NOT NULL GROUP BY user_id),
g AS (
  SELECT p.user_id, s.genre, count(*) AS n, count_if(s.mood = 'Sad') AS sad
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  WHERE p.user_id IS NOT NULL GROUP BY p.user_id, s.genre),
fav AS (
  SELECT user_id, genre AS favorite_genre FROM (
    SELECT user_id, genre, row_number() OVER (
      PARTITION BY user_id ORDER BY n DESC, genre ASC NULLS LAST) AS rn FROM g)
  WHERE rn = 1),
t AS (
  SELECT user_id, sum(n) AS known_plays, max(n) / sum(n) AS loyalty_score,
         CAST(sum(sad) AS DOUBLE) / sum(n) AS sad_share
  FROM g GROUP BY user_id)
SELECT r.user_id, r.total_plays, r.distinct_songs, r.listened_sec, r.night_plays, r.first_play, r.last_play,
       CAST(coalesce(t.known_plays, 0) AS BIGINT) AS known_plays, f.favorite_genre, t.loyalty_score, t.sad_share
FROM raw r LEFT JOIN t ON r.user_id = t.user_id LEFT JOIN fav f ON r.user_id = f.user_id
"""
