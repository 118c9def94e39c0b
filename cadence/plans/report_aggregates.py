"""The aggregates behind the listening report and the listeners' profiles.

Six of the seven report results follow from six small aggregates. The batch
report counts them where the plays are, so what is shuffled follows the number
of listeners and songs. The incremental refresh gets the same aggregates from
per-(listener, song) figures of each batch and folds them batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, join_dimension
from cadence.functions.parts import dealt_by
from cadence.operators.enrich import listened_songs, play_count
from cadence.operators.listeners import favorite_genres_from_counts, loyalty_from_counts
from cadence.operators.recommend import recommend_for
from cadence.operators.songs import attach_catalog_counts

RECOMMENDED_MOOD = "Happy"

AGGREGATE_KEYS = {
    "user_genre": ["user_id", "genre"],
    "user_sad": ["user_id"],
    "heard": ["user_id", "song_id"],
    "song_duration": ["song_id"],
    "song_week": ["song_id", "week"],
    "night": ["user_id"],
}


def pair_statistics(plays: DataFrame, week_start: Column, night_start: int = 0, night_end: int = 5) -> DataFrame:
    """Per (user_id, song_id), nulls included: plays, night plays, plays since week_start, duration sum
    and count, and the first and last play time."""
    h = F.hour("timestamp")
    return plays.groupBy("user_id", "song_id").agg(
        F.count("*").alias("n"),
        F.count_if((h >= night_start) & (h < night_end)).alias("night_n"),
        F.count_if(F.col("timestamp") >= week_start).alias("week_n"),
        F.sum("duration_sec").cast("bigint").alias("dur_sum"),
        F.count("duration_sec").alias("dur_n"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def aggregates_from_pairs(pairs: DataFrame, songs: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> dict:
    """The six report aggregates from pair statistics."""
    known = join_dimension(pairs, songs.select("song_id", "genre", "mood"), "song_id", broadcast_rows)
    with_song = pairs.where(F.col("song_id").isNotNull())
    return {
        "user_genre": known.groupBy("user_id", "genre").agg(F.sum("n").cast("bigint").alias("n")),
        "user_sad": known.where(F.col("mood") == "Sad").groupBy("user_id").agg(F.sum("n").cast("bigint").alias("n")),
        # Only songs that can be recommended, so that the rest of the history is neither shuffled nor stored again.
        "heard": known.where(F.col("user_id").isNotNull() & (F.col("mood") == RECOMMENDED_MOOD)).select("user_id", "song_id").distinct(),
        "song_duration": with_song.groupBy("song_id").agg(
            F.sum("dur_sum").cast("bigint").alias("dur_sum"), F.sum("dur_n").cast("bigint").alias("dur_n"),
            F.sum("n").cast("bigint").alias("n")),
        "song_week": with_song.where(F.col("week_n") > 0).groupBy("song_id").agg(
            F.sum("week_n").cast("bigint").alias("n")),
        "night": pairs.where(F.col("night_n") > 0).groupBy("user_id").agg(F.sum("night_n").cast("bigint").alias("n")),
    }


def aggregates_from_plays(plays: DataFrame, songs: DataFrame, week_start: Column, night_start: int = 0, night_end: int = 5,
                          mood_threshold: float = 0.3, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> dict:
    """The six report aggregates from the whole log, with ``heard`` only for listeners of :func:`mood_cohort`.

    The log is read once for each of listeners' tastes, heard songs, songs and
    nights, since reading costs less than shuffling its listener-song pairs.
    """
    known = listened_songs(plays, songs, broadcast_rows)
    sad = play_count(known, F.col("mood") == "Sad")
    taste = known.groupBy("user_id", "genre").agg(play_count(known).alias("n"), sad.alias("sad")).checkpoint(eager=True)
    of_song = plays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.sum("duration_sec").cast("bigint").alias("dur_sum"), F.count("duration_sec").alias("dur_n"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("timestamp") >= week_start).alias("week_n"),
    ).checkpoint(eager=True)
    h = F.hour("timestamp")
    aggs = {
        "user_genre": taste.drop("sad"),
        "user_sad": taste.where(F.col("sad") > 0).groupBy("user_id").agg(F.sum("sad").cast("bigint").alias("n")),
        "song_duration": of_song.drop("week_n"),
        "song_week": of_song.where(F.col("week_n") > 0).select("song_id", F.col("week_n").alias("n")),
        "night": plays.where((h >= night_start) & (h < night_end)).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")),
    }
    cohort = bounded_broadcast(mood_cohort(aggs, mood_threshold).checkpoint(eager=True), broadcast_rows)
    liked = known.where(F.col("mood") == RECOMMENDED_MOOD).select("user_id", "song_id")
    return aggs | {"heard": liked.join(cohort, "user_id", "left_semi").distinct().checkpoint(eager=True)}


def merge_aggregate(name: str, old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Fold a batch's aggregate into the running one: sums add up, heard pairs unite."""
    if old is None:
        return new
    both = old.unionByName(new)
    if name == "heard":
        return both.distinct()
    keys = AGGREGATE_KEYS[name]
    values = [c for c in new.columns if c not in keys]
    return both.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])


def mood_cohort(aggs: dict, threshold: float = 0.3) -> DataFrame:
    """Listeners whose share of enriched plays in Sad songs is above ``threshold``."""
    totals = aggs["user_genre"].where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("n").alias("total"))
    return (
        totals.join(aggs["user_sad"].withColumnRenamed("n", "sad"), "user_id", "left")
        .where(F.coalesce(F.col("sad"), F.lit(0)) / F.col("total") > F.lit(threshold))
        .select("user_id")
    )


def results_from_aggregates(aggs: dict, songs: DataFrame, mood_threshold: float = 0.3, loyalty_threshold: float = 0.6,
                            k: int = 10, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                            candidates: DataFrame | None = None) -> dict:
    """The six aggregated report results, with the same columns and order as their own queries.

    ``candidates`` may pass the Happy songs already numbered, when many
    reports share one catalog.
    """
    ug = aggs["user_genre"]
    cohort = mood_cohort(aggs, mood_threshold)
    durations = aggs["song_duration"].where(F.col("n") > 0).select(
        "song_id", F.try_divide(F.col("dur_sum").cast("double"), F.col("dur_n")).alias("avg_duration_sec")
    )
    catalog = bounded_broadcast(songs.select("song_id", "title", "artist"), broadcast_rows)
    loyalty = loyalty_from_counts(ug.where(F.col("user_id").isNotNull()))
    return {
        "user_favorite_genres": favorite_genres_from_counts(ug.withColumnRenamed("n", "play_count")),
        "avg_listen_time_per_song": durations.join(catalog, "song_id")
        .select("song_id", "title", "artist", "avg_duration_sec")
        .orderBy(F.desc_nulls_last("avg_duration_sec"), F.asc("song_id")),
        "top_songs_this_week": attach_catalog_counts(
            aggs["song_week"].withColumnRenamed("n", "plays"), songs, ["title", "artist"], "plays", broadcast_rows)
        .select("song_id", "title", "artist", "plays")
        .orderBy(F.desc("plays"), F.asc_nulls_first("song_id"), F.asc_nulls_first("title"), F.asc_nulls_first("artist"))
        .limit(k),
        "happy_recommendations": recommend_for(cohort, aggs["heard"], songs, RECOMMENDED_MOOD, 3, broadcast_rows,
                                               indexed=candidates),
        "genre_loyalty_scores": loyalty.where(F.col("loyalty_score") > F.lit(loyalty_threshold))
        .orderBy(F.desc("loyalty_score"), F.asc("user_id")),
        "night_owl_users": aggs["night"].select("user_id", F.col("n").alias("night_listens"))
        .orderBy(F.desc("night_listens"), F.asc_nulls_first("user_id")),
    }


def listener_profiles(plays: DataFrame, songs: DataFrame, night_end: int = 5,
                      broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS, part_rows: int | None = None) -> DataFrame:
    """One row per non-null listener: the columns of ``listeners.user_profile``.

    Of each play only listener and song are shuffled, once; volumes and times
    are added up where the plays are.
    """
    by_users = plays.where(F.col("user_id").isNotNull())
    raw = by_users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.sum("duration_sec").cast("bigint").alias("listened_sec"),
        F.count_if(F.hour("timestamp") < night_end).alias("night_plays"),
        F.min("timestamp").alias("first_play"),
        F.max("timestamp").alias("last_play"),
    )
    pairs = dealt_by(by_users.select("user_id", "song_id"), "user_id", part_rows=part_rows).groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n"))
    reach = pairs.groupBy("user_id").agg(F.count("song_id").alias("distinct_songs"))
    per_genre = (
        join_dimension(pairs, songs.select("song_id", "genre", "mood"), "song_id", broadcast_rows, computed=True)
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("mood") == "Sad", F.col("n")).otherwise(0)).alias("sad"))
    )
    pick = F.struct((-F.col("n")).alias("neg_n"), F.col("genre").isNull().alias("null_genre"), F.col("genre"))
    taste = per_genre.groupBy("user_id").agg(
        F.sum("n").alias("known_plays"),
        F.min(pick).getField("genre").alias("favorite_genre"),
        (F.max("n") / F.sum("n")).alias("loyalty_score"),
        (F.sum("sad") / F.sum("n")).alias("sad_share"),
    )
    return reach.join(taste, "user_id", "left").join(raw, "user_id").select(
        "user_id", "total_plays", "distinct_songs", "listened_sec", "night_plays", "first_play", "last_play",
        F.coalesce(F.col("known_plays"), F.lit(0)).cast("bigint").alias("known_plays"),
        "favorite_genre", "loyalty_score", "sad_share",
    )
