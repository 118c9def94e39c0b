"""A weighted sample of plays that estimates the seconds listened of any group of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.schemas import PLAY_COLUMNS


def play_sample(plays: DataFrame, k: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``k`` plays without replacement, longer ones likelier: the play's columns and seconds_est.

    Every play gets the priority duration / u, where u is a uniform random
    number made from the play's values, ``seed`` and, for repeated rows, the
    number of the copy; so the draw depends on neither order nor partitioning.
    The ``k`` highest priorities are drawn, and each stands for its own
    duration or the first priority left out, whichever is larger. The sum of
    seconds_est over any group of plays then has the group's true seconds as
    its mean. Plays without a positive duration take no part. With ``k`` plays
    or fewer all are returned, each standing for itself.
    """
    timed = plays.select(*PLAY_COLUMNS).where(F.col("duration_sec") > 0)
    rows, seconds = timed.agg(F.count(F.lit(1)), F.sum("duration_sec")).first()
    if rows <= k:
        return timed.withColumn("seconds_est", F.col("duration_sec").cast("double"))
    # Nulls have a number of their own in the hash, which would else skip them.
    values = [v for c in PLAY_COLUMNS for v in (F.isnull(c), F.col(c))]
    copies = timed.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.select(*PLAY_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")).alias("_copy"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *values), 11) + 0.5) / float(2**53)
    ranked = numbered.withColumn("_priority", F.col("duration_sec") / uniform)
    # At most seconds / bound plays are expected above a bound, so this keeps about 2k of them for the
    # final sort. Should too few be found, a lower bound finds more.
    bound = seconds / (2 * k + 100)
    while (top := ranked.where(F.col("_priority") >= bound).checkpoint(eager=True)).count() <= k:
        bound /= 4
    order = [F.desc("_priority"), *PLAY_COLUMNS, "_copy"]
    left_out = top.orderBy(*order).offset(k).limit(1).first()["_priority"]
    return top.orderBy(*order).limit(k).select(*PLAY_COLUMNS, F.greatest(F.col("duration_sec").cast("double"), F.lit(left_out)).alias("seconds_est"))
