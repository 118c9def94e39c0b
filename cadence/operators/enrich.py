"""Joining plays to the catalog: the base of every song-level result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, has_at_most, join_dimension
from cadence.schemas import ENRICHED_COLUMNS, SONG_COLUMNS

ENRICHED_LOGS_SQL = """
SELECT p.song_id, p.user_id, p.timestamp, p.duration_sec, s.title, s.artist, s.genre, s.mood
FROM plays p JOIN songs s ON p.song_id = s.song_id
"""


def enrich(plays: DataFrame, songs: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join of plays and catalog on ``song_id``.

    Plays of null or unknown songs drop out; repeated plays and repeated
    catalog rows multiply as an inner join does. A catalog within
    ``broadcast_rows`` rows is broadcast, so the play log is never shuffled for
    the join; a larger catalog is joined by shuffle, with the hot songs' plays
    joined in place by broadcast (see ``join_dimension``).
    """
    return join_dimension(plays, songs.select(*SONG_COLUMNS), "song_id", broadcast_rows).select(*ENRICHED_COLUMNS)


def listened_songs(plays: DataFrame, songs: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   also: tuple[str, ...] = ()) -> DataFrame:
    """Enriched plays for results per listener, made so that no play is shuffled to its song.

    A catalog within ``broadcast_rows`` rows is joined to the plays in place, as
    in :func:`enrich`. A larger one meets play counts: one row per listener, song
    and value of the columns in ``also``, standing for ``plays`` plays each. Count
    either with :func:`play_count`. Columns: user_id, song_id, those in ``also``,
    title, artist, genre, mood and, if counted, plays.
    """
    catalog, keys = songs.select(*SONG_COLUMNS), ["user_id", "song_id", *also]
    if broadcast_rows and has_at_most(catalog, broadcast_rows):
        return plays.select(*keys).join(F.broadcast(catalog), "song_id")
    counted = plays.where(F.col("song_id").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))
    return join_dimension(counted, catalog, "song_id", broadcast_rows, computed=True)


def play_count(enriched: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate counting the plays that rows of ``enriched`` stand for, or those that meet ``condition``.

    A row of :func:`listened_songs` may stand for several plays; any other row is one.
    """
    if "plays" not in enriched.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return F.sum("plays" if condition is None else F.when(condition, F.col("plays")).otherwise(0)).cast("bigint")
