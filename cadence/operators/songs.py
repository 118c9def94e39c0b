"""Per-song analyses: listen times, weekly charts, popularity and discovery.

Plays are aggregated per song before the catalog is attached, so the join
works on one row per song and week instead of one row per play, and the hot
songs are combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cadence.functions.ranking import top_k_per_group
from cadence.functions.time import date_literal, week_start, week_start_timestamp



def catalog_multiplicity(songs: DataFrame, attrs: list[str]) -> DataFrame:
    """Catalog rows per (song_id, *attrs): how often each enriched play repeats in that group."""
    return songs.groupBy("song_id", *attrs).agg(F.count("*").alias("_copies"))


def attach_catalog_counts(counts: DataFrame, songs: DataFrame, attrs: list[str], count_col: str,
                          broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Turn per-song play counts into per-(song, attrs) enriched play counts.

    Counting plays per song and then multiplying by the number of catalog rows
    of each (song, attrs) group gives exactly the counts over the inner join,
    while joining only one row per song.
    """
    catalog = bounded_broadcast(catalog_multiplicity(songs, attrs), broadcast_rows)
    return counts.join(catalog, "song_id").withColumn(count_col, F.col(count_col) * F.col("_copies")).drop("_copies")


def avg_listen_time(plays: DataFrame, songs: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Unrounded mean duration_sec of every played, catalogued song with its title and artist.

    One row per catalog row of a played song; sorted by the mean descending
    (nulls last), then song_id.
    """
    means = plays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.avg("duration_sec").alias("avg_duration_sec"))
    catalog = bounded_broadcast(songs.select("song_id", "title", "artist"), broadcast_rows)
    return (
        means.join(catalog, "song_id")
        .select("song_id", "title", "artist", "avg_duration_sec")
        .orderBy(F.desc_nulls_last("avg_duration_sec"), F.asc("song_id"))
    )


AVG_LISTEN_TIME_PER_SONG_SQL = """
SELECT a.song_id, s.title, s.artist, a.avg_duration_sec FROM (
  SELECT song_id, avg(duration_sec) AS avg_duration_sec FROM plays
  WHERE song_id IS NOT NULL GROUP BY song_id) a
JOIN songs s ON a.song_id = s.song_id
ORDER BY avg_duration_sec DESC NULLS LAST, song_id
"""

def _tie_break() -> list:
    """Lower song_id, then title, then artist, nulls first."""
    return [F.asc_nulls_first("song_id"), F.asc_nulls_first("title"), F.asc_nulls_first("artist")]


def top_songs_since(plays: DataFrame, songs: DataFrame, start, k: int = 10) -> DataFrame:
    """The ``k`` most-played (song_id, title, artist) groups of enriched plays at or after ``start``."""
    counts = (
        plays.where(F.col("song_id").isNotNull() & (F.col("timestamp") >= start))
        .groupBy("song_id")
        .agg(F.count("*").alias("plays"))
    )
    return (
        attach_catalog_counts(counts, songs, ["title", "artist"], "plays")
        .select("song_id", "title", "artist", "plays")
        .orderBy(F.desc("plays"), *_tie_break())
        .limit(k)
    )


def top_songs_this_week(plays: DataFrame, songs: DataFrame, as_of: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most-played songs since Monday 00:00 of the week containing ``as_of`` (default today).

    There is no upper time bound; ties go to the lower song_id, then title,
    then artist.
    """
    return top_songs_since(plays, songs, week_start_timestamp(as_of), k)


def top_songs_this_week_sql(as_of: str | None = None, k: int = 10) -> str:
    """DuckDB statement of :func:`top_songs_this_week`; ``None`` means the current date."""
    day = "current_date" if as_of is None else f"DATE '{as_of}'"
    return f"""
SELECT p.song_id, s.title, s.artist, count(*) AS plays
FROM plays p JOIN songs s ON p.song_id = s.song_id
WHERE p.timestamp >= date_trunc('week', {day})::TIMESTAMP
GROUP BY p.song_id, s.title, s.artist
ORDER BY plays DESC, p.song_id NULLS FIRST, s.title NULLS FIRST, s.artist NULLS FIRST
LIMIT {k}
"""


def weekly_top_songs(plays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played songs of every Monday-to-Sunday week, ranked 1..k."""
    counts = (
        plays.where(F.col("song_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(week_start("timestamp").alias("week_start"), "song_id")
        .agg(F.count("*").alias("plays"))
    )
    enriched_counts = attach_catalog_counts(counts, songs, ["title", "artist"], "plays")
    ranked = top_k_per_group(enriched_counts, ["week_start"], [F.desc("plays"), *_tie_break()], k)
    return ranked.select("week_start", F.col("rank").cast("int"), "song_id", "title", "artist", "plays")


WEEKLY_TOP_SONGS_SQL = """
WITH c AS (
  SELECT date_trunc('week', p.timestamp)::DATE AS week_start, p.song_id, s.title, s.artist, count(*) AS plays
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  WHERE p.timestamp IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT week_start, CAST(rank AS INTEGER) AS rank, song_id, title, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start
    ORDER BY plays DESC, song_id NULLS FIRST, title NULLS FIRST, artist NULLS FIRST) AS rank FROM c)
WHERE rank <= 10
"""


def song_popularity(plays: DataFrame) -> DataFrame:
    """Per-song plays, listeners, first and last play and seconds listened from the raw log."""
    return (
        plays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.min("timestamp").alias("first_played"),
            F.max("timestamp").alias("last_played"),
            F.sum("duration_sec").cast("bigint").alias("listened_sec"),
        )
    )


SONG_POPULARITY_SQL = """
SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       min(timestamp) AS first_played, max(timestamp) AS last_played,
       CAST(sum(duration_sec) AS BIGINT) AS listened_sec
FROM plays WHERE song_id IS NOT NULL GROUP BY song_id
"""


def listen_time_percentiles(plays: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of duration_sec per song, linearly interpolated.

    Spark's exact percentile keeps a value-to-count map per group and merges
    the maps map-side, so a hot song costs one entry per distinct duration.
    """
    q = F.percentile(F.col("duration_sec"), F.array(F.lit(0.5), F.lit(0.9)))
    return (
        plays.where(F.col("song_id").isNotNull() & F.col("duration_sec").isNotNull())
        .groupBy("song_id")
        .agg(F.count("*").alias("samples"), q.alias("_q"))
        .select("song_id", "samples", F.col("_q")[0].alias("median_sec"), F.col("_q")[1].alias("p90_sec"))
    )


LISTEN_TIME_PERCENTILES_BY_SONG_SQL = """
SELECT song_id, count(*) AS samples,
       quantile_cont(duration_sec, 0.5) AS median_sec, quantile_cont(duration_sec, 0.9) AS p90_sec
FROM plays WHERE song_id IS NOT NULL AND duration_sec IS NOT NULL GROUP BY song_id
"""


def rising_songs(plays: DataFrame, week: dt.date | str = "2026-04-20", k: int = 20) -> DataFrame:
    """Songs whose plays grew most from the week before ``week`` to the week starting at ``week``.

    Only the two weeks are read: the time-range filter reaches the Parquet scan.
    """
    start = date_literal(week).cast("timestamp_ntz")
    prev_start = F.date_sub(date_literal(week), 7).cast("timestamp_ntz")
    end = F.date_add(date_literal(week), 7).cast("timestamp_ntz")
    ts = F.col("timestamp")
    return (
        plays.where(F.col("song_id").isNotNull() & (ts >= prev_start) & (ts < end))
        .groupBy("song_id")
        .agg(F.count_if(ts >= start).alias("plays"), F.count_if(ts < start).alias("prev_plays"))
        .where(F.col("plays") > 0)
        .withColumn("increase", F.col("plays") - F.col("prev_plays"))
        .orderBy(F.desc("increase"), F.asc("song_id"))
        .limit(k)
    )


def rising_songs_sql(week: str = "2026-04-20", k: int = 20) -> str:
    """DuckDB statement of :func:`rising_songs`."""
    return f"""
WITH w AS (
  SELECT song_id,
    CAST(count_if(timestamp >= TIMESTAMP '{week} 00:00:00') AS BIGINT) AS plays,
    CAST(count_if(timestamp < TIMESTAMP '{week} 00:00:00') AS BIGINT) AS prev_plays
  FROM plays
  WHERE song_id IS NOT NULL
    AND timestamp >= TIMESTAMP '{week} 00:00:00' - INTERVAL 7 DAY
    AND timestamp < TIMESTAMP '{week} 00:00:00' + INTERVAL 7 DAY
  GROUP BY song_id)
SELECT song_id, plays, prev_plays, plays - prev_plays AS increase FROM w
WHERE plays > 0 ORDER BY increase DESC, song_id LIMIT {k}
"""


def song_discovery_by_week(plays: DataFrame) -> DataFrame:
    """Listeners per song and week counted in the week of their first play of that song."""
    first = (
        plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.min("timestamp").alias("_first"))
    )
    return first.groupBy("song_id", week_start("_first").alias("week_start")).agg(F.count("*").alias("new_listeners"))


SONG_DISCOVERY_BY_WEEK_SQL = """
SELECT song_id, date_trunc('week', f)::DATE AS week_start, count(*) AS new_listeners FROM (
  SELECT user_id, song_id, min(timestamp) AS f FROM plays
  WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY user_id, song_id)
GROUP BY 1, 2
"""


def mood_songs(songs: DataFrame, mood: str = "Happy") -> DataFrame:
    """Catalog rows whose mood equals ``mood`` exactly: song_id, title, artist."""
    return songs.where(F.col("mood") == mood).select("song_id", "title", "artist")


HAPPY_SONGS_SQL = "SELECT song_id, title, artist FROM songs WHERE mood = 'Happy'"


def next_song_suggestions(plays: DataFrame, gap_minutes: int = 30, k: int = 10) -> DataFrame:
    """For every song, the ``k`` songs that listeners most often play right after it.

    A play is followed by its listener's next play, by time and then song_id,
    if that starts within ``gap_minutes`` (at most 60) and is of another song.
    Plays equal in listener, song and time count once. Columns: song_id, rank,
    next_song_id, times, share (of all followed plays of the song).

    The next play within an hour starts in the same clock hour or the next
    one, so each hour of a listener is ordered alone, with the first play of
    the hour after it appended. No window grows with a listener's history.
    """
    if not 0 <= gap_minutes <= 60:
        raise ValueError("gap_minutes must be between 0 and 60")
    known = plays.dropna(subset=["user_id", "song_id", "timestamp"]).select("user_id", "song_id", "timestamp").distinct()
    own = known.select("user_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"),
                       F.struct("timestamp", "song_id").alias("play"), F.lit(True).alias("own"))
    first = own.groupBy("user_id", "hour").agg(F.min("play").alias("play"))
    carried = first.select("user_id", (F.col("hour") - F.expr("INTERVAL '1' HOUR")).alias("hour"), "play", F.lit(False).alias("own"))
    following = F.lead("play").over(Window.partitionBy("user_id", "hour").orderBy("play"))
    followed = own.unionByName(carried).withColumn("next", following).where(
        F.col("own") & (F.col("next.song_id") != F.col("play.song_id"))
        & (F.col("next.timestamp") <= F.col("play.timestamp") + F.make_dt_interval(mins=F.lit(gap_minutes))))
    times = followed.groupBy(F.col("play.song_id").alias("song_id"), F.col("next.song_id").alias("next_song_id")).agg(F.count(F.lit(1)).alias("times"))
    shares = times.withColumn("share", F.col("times") / F.sum("times").over(Window.partitionBy("song_id")))
    return top_k_per_group(shares, ["song_id"], [F.desc("times"), F.asc("next_song_id")], k).select(
        "song_id", "rank", "next_song_id", "times", "share")


NEXT_SONG_SUGGESTIONS_SQL = """
WITH p AS (
  SELECT DISTINCT user_id, song_id, timestamp FROM plays
  WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND timestamp IS NOT NULL),
n AS (
  SELECT song_id, timestamp, lead(song_id) OVER w AS next_song_id, lead(timestamp) OVER w AS next_time
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, song_id)),
t AS (
  SELECT song_id, next_song_id, count(*) AS times FROM n
  WHERE next_song_id <> song_id AND next_time <= timestamp + INTERVAL 30 MINUTE GROUP BY ALL)
SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY times DESC, next_song_id) AS rank,
       next_song_id, times, times / sum(times) OVER (PARTITION BY song_id) AS share
FROM t QUALIFY rank <= 10
"""

# What marks a version of a work at the end of its title, in lower case.
VERSION_ENDINGS = r"( +(- live|- remastered [0-9]{4}|\(feat\. [^()]+\)))+\z"


def recording_versions(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Works that the catalog holds in several versions: their song_ids, ascending, and all their plays.

    Songs are versions of one work if artist and title agree, ignoring letter
    case, surrounding spaces and version endings (live, remastered, guests).
    Plays are counted per song first. A song whose rows name different works
    belongs to each of them.
    """
    title = F.trim(F.regexp_replace(F.trim(F.lower("title")), VERSION_ENDINGS, ""))
    members = songs.dropna(subset=["song_id", "title", "artist"]).select("song_id", title.alias("work"), F.trim(F.lower("artist")).alias("by")).distinct()
    counts = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    works = members.join(counts, "song_id", "left").groupBy("by", "work").agg(
        F.sort_array(F.collect_list("song_id")).alias("song_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("plays"))
    return works.where(F.size("song_ids") > 1).select("song_ids", "plays")
