"""How many plays run at the same moment, hour by hour, for planning streaming capacity.

Every play adds one at its start and takes one away at its end. Changes at the
same moment are summed first, so the work is bounded by distinct moments, not
by plays. Running sums are taken inside each hour; what still runs when an
hour begins is carried in by sums over one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import hour_start

HOUR = "INTERVAL 1 HOUR"


def _changes(plays: DataFrame) -> DataFrame:
    """moment, change: by how much the number of running plays changes at each moment."""

    def at(moment: str, change: int) -> Column:
        return F.struct(F.expr(moment).alias("moment"), F.lit(change).alias("change"))

    ends = F.explode(F.array(at("timestamp", 1), at("timestampadd(SECOND, duration_sec, timestamp)", -1)))
    running = plays.where(F.col("timestamp").isNotNull() & (F.col("duration_sec") > 0))
    return running.select(ends.alias("at")).groupBy("at.moment").agg(F.sum("at.change").alias("change"))


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Per hour in which any play runs: hour_start, peak_plays and peak_at, the earliest moment of the peak.

    A play runs from its start until ``duration_sec`` seconds later, that
    moment excluded. Plays without a start or a positive duration don't count;
    repeated rows do.
    """
    in_hour = Window.partitionBy("hour").orderBy("moment")
    level = F.sum("change").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    per_hour = (
        _changes(plays).withColumn("hour", hour_start(F.col("moment")))
        .select("hour", "moment", "change", level.alias("level"))
        .groupBy("hour")
        .agg(F.sum("change").alias("net"), F.min("moment").alias("first"), F.min(F.struct(-F.col("level"), "moment")).alias("top"))
    )
    # One row per hour with a change: as many as the calendar has, whatever the size of the log.
    hours = Window.orderBy("hour")
    carried = F.coalesce(F.sum("net").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    following = F.lead("hour").over(hours)
    level_in_hour = F.col("carried") - F.col("top.col1")
    # Plays from before make the peak if no change comes at the hour's first moment and none goes higher.
    from_before = (F.col("first") > F.col("hour")) & (F.col("carried") >= level_in_hour)
    # Hours without any change, between two with changes, have what runs on as their level.
    unchanged = F.sequence("hour", F.col("following") - F.expr(HOUR), F.expr(HOUR))
    return (
        per_hour.withColumns({"carried": carried, "following": following})
        .withColumn("left", F.col("carried") + F.col("net"))
        .withColumn("hour_start", F.explode(F.when(F.col("left") > 0, unchanged).otherwise(F.array("hour"))))
        .withColumn("own", F.col("hour_start") == F.col("hour"))
        .select(
            "hour_start",
            F.when(~F.col("own"), F.col("left")).when(from_before, F.col("carried")).otherwise(level_in_hour).alias("peak_plays"),
            F.when(~F.col("own") | from_before, F.col("hour_start")).otherwise(F.col("top.moment")).alias("peak_at"),
        )
        .where(F.col("peak_plays") > 0)
    )


PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT timestamp AS s, timestamp + duration_sec * INTERVAL 1 SECOND AS e FROM plays
           WHERE timestamp IS NOT NULL AND duration_sec > 0),
c AS (SELECT m, sum(d) AS d FROM (SELECT s AS m, 1 AS d FROM p UNION ALL SELECT e, -1 FROM p) GROUP BY m),
l AS (SELECT m, sum(d) OVER (ORDER BY m) AS n, lead(m) OVER (ORDER BY m) AS until FROM c),
h AS (SELECT m, n, unnest(generate_series(date_trunc('hour', m), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
      FROM l WHERE n > 0)
SELECT hour_start, CAST(n AS BIGINT) AS peak_plays, greatest(m, hour_start) AS peak_at
FROM h QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, m) = 1
"""
