"""Seeded synthetic catalogs and play logs, generated on Spark at any size.

Every random choice is a hash of (seed, purpose, row id), so the same
parameters give the same rows at any partitioning and on any cluster; there
is no driver-side list and no per-row Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cadence.functions.ranking import consecutive_index
from cadence.functions.time import ntz_literal
from cadence.schemas import GENRES, MOODS

# The first ten genres and first eight moods of the canonical lists make up
# the synthetic catalog, with fifteen invented artists.
SYNTH_GENRES = GENRES[:10]
SYNTH_MOODS = MOODS[:8]
SYNTH_ARTISTS = [f"Artist {i:02d}" for i in range(1, 16)]

# Planted listeners: users 1-4 lean to the catalog's Sad songs; users 5-8
# stay loyal to one genre each.
SAD_USERS = (1, 4)
SAD_MOOD = "Sad"
SAD_PROBABILITY = 0.7
LOYAL_GENRES = {5: "Pop", 6: "Rock", 7: "Jazz", 8: "Hip-Hop"}
LOYAL_PROBABILITY = 0.9
_ALL = "*all*"


def uniform(seed: int, tag: str, row_id: Column) -> Column:
    """A draw in [0, 1) from the first 32 bits of md5(seed:tag:id)."""
    bits = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string"))), 1, 8), 16, 10)
    return bits.cast("double") / F.lit(4294967296.0)


def pick(values: list[str], draw: Column) -> Column:
    """Element of ``values`` at position floor(draw * len(values))."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(draw * len(values)) + 1).cast("int"))


def synth_songs(spark: SparkSession, n: int = 100, n_happy: int = 20, n_sad: int = 20, seed: int = 42) -> DataFrame:
    """A catalog of ``n`` songs: ids 1..n_happy Happy, the next n_sad Sad, the rest any mood.

    Titles read "Happy Song k", "Sad Song k" (numbered within the block) or
    "Song id"; artist and genre are uniform.
    """
    sid = F.col("id") + 1
    happy = sid <= n_happy
    sad = (sid > n_happy) & (sid <= n_happy + n_sad)
    return spark.range(n).select(
        sid.alias("song_id"),
        F.when(happy, F.format_string("Happy Song %d", sid))
        .when(sad, F.format_string("Sad Song %d", sid - n_happy))
        .otherwise(F.format_string("Song %d", sid)).alias("title"),
        pick(SYNTH_ARTISTS, uniform(seed, "artist", sid)).alias("artist"),
        pick(SYNTH_GENRES, uniform(seed, "genre", sid)).alias("genre"),
        F.when(happy, F.lit("Happy")).when(sad, F.lit("Sad"))
        .otherwise(pick(SYNTH_MOODS, uniform(seed, "mood", sid))).alias("mood"),
    )


def _song_index(songs: DataFrame) -> DataFrame:
    """(pool, idx, song_id): songs numbered 1.. within the whole catalog, each planted genre and the Sad songs."""
    known = songs.where(F.col("song_id").isNotNull())
    whole = consecutive_index(known.select("song_id").distinct().withColumn("pool", F.lit(_ALL)), "song_id", "idx")
    by_genre = known.where(F.col("genre").isin(*LOYAL_GENRES.values())).select(F.col("genre").alias("pool"), "song_id")
    sad = known.where(F.col("mood") == SAD_MOOD).select(F.col("mood").alias("pool"), "song_id")
    planted = consecutive_index(by_genre.unionByName(sad).distinct(), "song_id", "idx", group_col="pool")
    return whole.select("pool", "idx", "song_id").unionByName(planted.select("pool", "idx", "song_id"))


def synth_logs(spark: SparkSession, songs: DataFrame, end: dt.datetime | str, n: int = 5000, n_users: int = 20,
               days: int = 30, seed: int = 42, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
               num_partitions: int | None = None) -> DataFrame:
    """``n`` plays over ``songs`` in the ``days`` before ``end``, with planted listeners.

    user_id is uniform in 1..n_users, the time uniform at whole seconds in
    [end - days, end] and duration_sec uniform in 30..300. The song follows
    the first rule that applies: users 1-4, with probability 0.7, a uniform
    Sad song; users 5-8, with probability 0.9, a uniform song of their genre
    (Pop, Rock, Jazz, Hip-Hop); otherwise, or if the catalog has no such
    song, a uniform song of the whole catalog.
    """
    index = _song_index(songs)
    pool_sizes = bounded_broadcast(index.groupBy("pool").agg(F.count("*").alias("_size")), broadcast_rows)
    rid = F.col("id")
    user = (F.floor(uniform(seed, "user", rid) * n_users) + 1).cast("bigint")
    span = days * 86400
    start = ntz_literal(end) - F.expr(f"INTERVAL {days} DAYS")
    offset = F.floor(uniform(seed, "time", rid) * (span + 1)).cast("long")
    rule_draw = uniform(seed, "rule", rid)
    song_draw = uniform(seed, "song", rid)
    loyal_genre = F.element_at(F.create_map(*[F.lit(x) for kv in LOYAL_GENRES.items() for x in kv]), user)

    base = spark.range(0, n, 1, num_partitions).select(
        "id",
        user.alias("user_id"),
        F.timestamp_add("SECOND", offset, start).alias("timestamp"),
        (F.floor(uniform(seed, "duration", rid) * 271) + 30).cast("int").alias("duration_sec"),
        rule_draw.alias("_rule"),
        song_draw.alias("_u"),
    )
    sad_rule = F.col("user_id").between(*SAD_USERS) & (F.col("_rule") < SAD_PROBABILITY)
    wants_genre = loyal_genre.isNotNull() & (F.col("_rule") < LOYAL_PROBABILITY)
    pool = F.when(sad_rule, F.lit(SAD_MOOD)).when(wants_genre, loyal_genre).otherwise(F.lit(_ALL))
    with_pool = base.withColumn("_pool", pool)
    # A pool with no songs falls back to the whole catalog.
    sized = with_pool.join(pool_sizes.withColumnRenamed("pool", "_pool"), "_pool", "left").withColumn(
        "_pool", F.when(F.col("_size").isNull(), F.lit(_ALL)).otherwise(F.col("_pool"))
    ).drop("_size").join(pool_sizes.withColumnRenamed("pool", "_pool"), "_pool", "left")
    targeted = sized.withColumn("_idx", (F.floor(F.col("_u") * F.col("_size")) + 1).cast("bigint"))
    picked = targeted.join(
        bounded_broadcast(index.withColumnRenamed("pool", "_pool").withColumnRenamed("idx", "_idx"), broadcast_rows),
        ["_pool", "_idx"], "left",
    )
    return picked.select("user_id", "song_id", "timestamp", "duration_sec")
