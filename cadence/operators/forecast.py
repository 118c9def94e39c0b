"""Expected plays of every genre for the coming days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.joins import join_dimension
from cadence.functions.time import date_literal, ntz_literal
from cadence.schemas import GENRES


def genre_demand_forecast(plays: DataFrame, songs: DataFrame, as_of: dt.date | str = "2026-04-20", genres: Sequence[str] = GENRES) -> DataFrame:
    """genre, play_date and plays_est: expected plays of each genre on each of the seven dates from ``as_of`` on.

    Learned from the four weeks before ``as_of`` alone. All plays together give
    the level, its weekly growth and the share of each weekday, which are too
    noisy to learn for a small genre; a genre adds its share of the plays.
    A play counts once per catalog row of its song, as in the enriched log.
    Genres without plays are expected to have none.
    """
    start, day = date_literal(as_of), F.to_date("timestamp")
    recent = plays.where((F.col("timestamp") < ntz_literal(as_of)) & (F.col("timestamp") >= F.date_sub(start, 28).cast("timestamp_ntz")))
    per_song = recent.where(F.col("song_id").isNotNull()).groupBy("song_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    catalog = songs.where(F.col("genre").isin(list(genres))).groupBy("song_id", "genre").agg(F.count(F.lit(1)).alias("copies"))
    # At most 28 rows per genre.
    daily = join_dimension(per_song, catalog, "song_id", computed=True).groupBy("genre", "day").agg(F.sum(F.col("n") * F.col("copies")).alias("n")).checkpoint(eager=True)
    ago = F.date_diff(start, F.col("day"))

    def per_week(first: int, last: int):
        """Mean plays a week among the weeks ``first`` to ``last`` ago that have plays."""
        within = ago.between(7 * first - 6, 7 * last)
        return F.sum(F.when(within, F.col("n"))) / F.count_distinct(F.when(within, F.ceil(ago / 7)))

    late, early = per_week(1, 2), per_week(3, 4)
    # The two halves are two weeks apart, and the coming week is one and a half after the middle of the later one.
    level = daily.select(F.coalesce(late * F.pow(late / early, F.lit(0.75)), late, early)).scalar()
    total = daily.select(F.sum("n")).scalar()
    by_genre = daily.groupBy("genre").agg((F.sum("n") / total).alias("share"))
    by_weekday = daily.groupBy(F.weekday("day").alias("weekday")).agg((F.sum("n") / total).alias("part"))
    coming = plays.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, genres))).alias("genre"), F.sequence(start, F.date_add(start, 6)).alias("dates"))
    coming = coming.select("genre", F.explode("dates").alias("play_date")).withColumn("weekday", F.weekday("play_date"))
    found = coming.join(F.broadcast(by_genre), "genre", "left").join(F.broadcast(by_weekday), "weekday", "left")
    return found.select("genre", "play_date", F.coalesce(level * F.col("share") * F.col("part"), F.lit(0.0)).alias("plays_est"))
