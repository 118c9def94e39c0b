"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches that list small sets value by value
(``hll_sketch_agg``) and quantiles Greenwald-Khanna summaries
(``percentile_approx``): both are merged map-side, so a hot song or a busy
listener ships a bounded sketch instead of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's size. At 14 the relative standard deviation is
# below 1%, so the 5% allowed error is over five standard deviations.
DISTINCT_LG_K = 14
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_listeners_per_song(plays: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null listeners per played song."""
    return (
        plays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("listeners_est"))
    )


def approx_daily_listeners(plays: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null listeners per calendar date."""
    return (
        plays.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("play_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("listeners_est"))
    )


def approx_distinct_songs_per_user(plays: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null songs per listener."""
    return (
        plays.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("song_id", lg_k)).cast("double").alias("songs_est"))
    )


def approx_duration_quantiles(plays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of duration_sec per song; each is a value of the song."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return (
        plays.where(F.col("song_id").isNotNull() & F.col("duration_sec").isNotNull())
        .groupBy("song_id")
        .agg(q.alias("_q"))
        .select("song_id", F.col("_q")[0].cast("int").alias("median_sec"), F.col("_q")[1].cast("int").alias("p90_sec"))
    )


def heavy_hitter_songs(plays: DataFrame, phi: float = 0.01) -> DataFrame:
    """Songs holding at least ``phi`` of all plays with a non-null song, with their play counts.

    Per-song counts are combined map-side, so the shuffle carries one row per
    song and task; the total is a scalar subquery over the same scan.
    """
    known = plays.where(F.col("song_id").isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    counts = known.groupBy("song_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(phi) * total).select(
        "song_id", F.col("_n").cast("double").alias("plays_est")
    )
