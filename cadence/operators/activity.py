"""Listener activity over time: daily volume, rolling reach, retention and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.parts import dealt_by
from cadence.functions.time import week_start



def _known(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def daily_plays(plays: DataFrame) -> DataFrame:
    """Per calendar date: plays, distinct listeners, distinct songs and seconds listened."""
    return (
        plays.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.countDistinct("song_id").alias("songs"),
            F.sum("duration_sec").cast("bigint").alias("listened_sec"),
        )
    )


DAILY_PLAYS_SQL = """
SELECT CAST(timestamp AS DATE) AS play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs, CAST(sum(duration_sec) AS BIGINT) AS listened_sec
FROM plays WHERE timestamp IS NOT NULL GROUP BY 1
"""


def hourly_listening_profile(plays: DataFrame) -> DataFrame:
    """Plays per listener and hour of day (0..23)."""
    return (
        plays.where(_known("user_id", "timestamp"))
        .groupBy("user_id", F.hour("timestamp").alias("hour"))
        .agg(F.count("*").alias("plays"))
    )


HOURLY_LISTENING_PROFILE_SQL = """
SELECT user_id, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS plays FROM plays
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
"""


def rolling_active_listeners(plays: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily distinct listeners and distinct listeners over the trailing ``window_days`` dates.

    Each distinct (listener, date) is spread to the dates it counts for, so the
    trailing count is a plain distinct count per date: linear in the active
    (listener, date) pairs, with no per-date list of users.
    """
    active = plays.where(_known("user_id", "timestamp")).select("user_id", F.to_date("timestamp").alias("d")).distinct()
    dau = active.groupBy(F.col("d").alias("day_date")).agg(F.count("*").alias("dau"))
    spread = active.select(
        "user_id", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), window_days - 1))).alias("day_date")
    )
    wau = spread.groupBy("day_date").agg(F.countDistinct("user_id").alias("wau"))
    return dau.join(wau, "day_date").select("day_date", "dau", "wau")


ROLLING_ACTIVE_LISTENERS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS d FROM plays
           WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
days AS (SELECT DISTINCT d FROM a)
SELECT days.d AS day_date,
  (SELECT count(*) FROM a WHERE a.d = days.d) AS dau,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.d BETWEEN days.d - INTERVAL 6 DAY AND days.d) AS wau
FROM days
"""


def first_play_cohort_retention(plays: DataFrame) -> DataFrame:
    """Of the listeners whose first play fell in a week, how many play in each later week."""
    p = plays.where(_known("user_id", "timestamp"))
    cohorts = p.groupBy("user_id").agg(week_start(F.min("timestamp")).alias("cohort_week"))
    weeks = p.select("user_id", week_start("timestamp").alias("week")).distinct()
    return (
        weeks.join(cohorts, "user_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
    )


FIRST_PLAY_COHORT_RETENTION_SQL = """
WITH p AS (SELECT user_id, timestamp FROM plays WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT user_id, date_trunc('week', min(timestamp))::DATE AS cohort_week FROM p GROUP BY user_id),
w AS (SELECT DISTINCT user_id, date_trunc('week', timestamp)::DATE AS week FROM p)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
FROM w JOIN c ON w.user_id = c.user_id GROUP BY 1, 2
"""


def plays_per_user_histogram(plays: DataFrame) -> DataFrame:
    """Listeners per power-of-two bucket of their play count (1, 2, 4, 8, ...).

    The bucket is the highest set bit of the count, taken from its binary
    digits, so it is exact for every count.
    """
    per_user = plays.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n"))
    bucket = F.expr("shiftleft(CAST(1 AS BIGINT), length(conv(CAST(n AS STRING), 10, 2)) - 1)")
    return per_user.groupBy(bucket.alias("bucket_low")).agg(F.count("*").alias("users"))


PLAYS_PER_USER_HISTOGRAM_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM plays WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(1 AS BIGINT) << (length(bin(n)) - 1) AS bucket_low,
       count(*) AS users
FROM u GROUP BY 1
"""


def top_listeners(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` listeners with most plays, ties to the lower user_id."""
    return (
        plays.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("plays"))
        .orderBy(F.desc("plays"), F.asc("user_id"))
        .limit(k)
    )


TOP_LISTENERS_SQL = """
SELECT user_id, count(*) AS plays FROM plays WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY plays DESC, user_id LIMIT 100
"""


def most_replayed_song(plays: DataFrame) -> DataFrame:
    """Each listener's most-played song (ties to the lower song_id) and their distinct songs."""
    per_song = (
        dealt_by(plays.where(_known("user_id", "song_id")).select("user_id", "song_id"), "user_id")
        .groupBy("user_id", "song_id")
        .agg(F.count("*").alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("song_id").alias("song")))
    return per_song.groupBy("user_id").agg(best.alias("_b"), F.count("*").alias("distinct_songs")).select(
        "user_id", F.col("_b.song").alias("song_id"), (-F.col("_b.neg")).alias("plays"), "distinct_songs"
    )


MOST_REPLAYED_SONG_SQL = """
WITH s AS (SELECT user_id, song_id, count(*) AS n FROM plays
           WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, arg_min(song_id, (-n, song_id)) AS song_id, max(n) AS plays, count(*) AS distinct_songs
FROM s GROUP BY user_id
"""
