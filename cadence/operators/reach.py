"""Distinct listeners of any range of dates, answered from small stored daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A summary keeps 2^14 counters, at most 16 KB a day, for a standard error of 0.8%.
SKETCH_BITS = 14


def write_daily_listeners(plays: DataFrame, path: str) -> None:
    """Store one summary of listeners per calendar date under ``path``: play_date, listeners.

    A summary is a HyperLogLog sketch, whose size is bounded however many
    listeners the date has; tasks build their own and only sketches are
    shuffled. Plays without a listener or a time are left out.
    """
    known = plays.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    known.groupBy(F.to_date("timestamp").alias("play_date")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("listeners")).write.parquet(path)


def listeners_by_range(spark: SparkSession, path: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """from_date, to_date and listeners_est for each range, both dates included, from stored summaries alone.

    A range without any summary has 0.
    """
    wanted = spark.createDataFrame(list(ranges), "from_date date, to_date date").distinct()
    days = wanted.where("from_date <= to_date").select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("play_date"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double")
    met = days.join(spark.read.parquet(path), "play_date").groupBy("from_date", "to_date").agg(estimate.alias("listeners_est"))
    return wanted.join(met, ["from_date", "to_date"], "left").select("from_date", "to_date", F.coalesce("listeners_est", F.lit(0.0)).alias("listeners_est"))


def weekly_ranges(first_monday: dt.date, weeks: int) -> list[tuple[dt.date, dt.date]]:
    """Every range from a Monday to a Sunday within ``weeks`` weeks from ``first_monday`` on."""
    day = dt.timedelta(days=1)
    return [(first_monday + 7 * a * day, first_monday + (7 * b + 6) * day) for a in range(weeks) for b in range(a, weeks)]
