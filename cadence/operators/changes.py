"""Songs whose daily plays suddenly rose or fell for good, and the day it happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import date_literal


def daily_series(plays: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """song_id, day, n: the plays of every song on every day of the span, 0 where it has none.

    Songs are those with a play in the span. Plays are counted per song and
    day first; a song then has one row per day at most.
    """
    day = F.to_date("timestamp")
    counted = (
        plays.where(F.col("song_id").isNotNull() & day.between(date_literal(first_day), date_literal(last_day)))
        .groupBy("song_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("song_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("found"))
    )
    days = F.explode(F.sequence(date_literal(first_day), date_literal(last_day)))
    return counted.select("song_id", "found", days.alias("day")).select("song_id", "day", F.coalesce(F.col("found")[F.col("day")], F.lit(0)).alias("n"))


def song_play_changes(plays: DataFrame, first_day: dt.date | str = "2026-03-02", last_day: dt.date | str = "2026-04-26",
                      min_days: int = 7, min_score: float = 15, min_ratio: float = 2) -> DataFrame:
    """Songs whose mean daily plays changed by ``min_ratio`` or more from one day on: song_id, change_day, before, after, score.

    Every split of the span with at least ``min_days`` days on both sides is
    scored by how much likelier two levels of plays are than one (the
    log-likelihood ratio of Poisson counts). The best split is the change day,
    the earliest of several; a song is listed if its score reaches
    ``min_score``. Plays without a song or outside the span don't count,
    repeated rows do.
    """
    by_day = Window.partitionBy("song_id").orderBy("day")
    earlier, whole = by_day.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("song_id")
    split = daily_series(plays, first_day, last_day).select(
        "song_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("plays1"), F.sum("n").over(whole).alias("plays"),
        (F.row_number().over(by_day) - 1).alias("days1"), F.count(F.lit(1)).over(whole).alias("days"),
    )

    def gain(count: Column, mean: Column) -> Column:
        return F.when(count > 0, count * F.ln(mean / (F.col("plays") / F.col("days")))).otherwise(0.0)

    plays2, days2 = F.col("plays") - F.col("plays1"), F.col("days") - F.col("days1")
    before, after = F.col("plays1") / F.col("days1"), plays2 / days2
    scored = split.where((F.col("days1") >= min_days) & (days2 >= min_days)).select(
        "song_id", "day", before.alias("before"), after.alias("after"), (gain(F.col("plays1"), before) + gain(plays2, after)).alias("score")
    )
    best = scored.groupBy("song_id").agg(F.min(F.struct((-F.col("score")).alias("cost"), "day", "before", "after")).alias("best"))
    larger, smaller = F.greatest("best.before", "best.after"), F.least("best.before", "best.after")
    return best.where((-F.col("best.cost") >= min_score) & (larger >= min_ratio * smaller)).select(
        "song_id", F.col("best.day").alias("change_day"), "best.before", "best.after", (-F.col("best.cost")).alias("score")
    )


SONG_PLAY_CHANGES_SQL = """
WITH p AS (SELECT song_id, CAST(timestamp AS DATE) AS day FROM (SELECT song_id, timestamp FROM plays UNION ALL SELECT song_id, timestamp FROM partner_plays)
           WHERE song_id IS NOT NULL AND CAST(timestamp AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-04-26'),
g AS (SELECT song_id, CAST(d AS DATE) AS day FROM (SELECT DISTINCT song_id FROM p), generate_series(DATE '2026-03-02', DATE '2026-04-26', INTERVAL 1 DAY) t(d)),
c AS (SELECT g.song_id, g.day, count(p.song_id) AS n FROM g LEFT JOIN p ON p.song_id = g.song_id AND p.day = g.day GROUP BY 1, 2),
s AS (SELECT song_id, day, coalesce(sum(n) OVER (PARTITION BY song_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c1,
             sum(n) OVER (PARTITION BY song_id) AS c, row_number() OVER (PARTITION BY song_id ORDER BY day) - 1 AS n1, 56 AS n FROM c),
m AS (SELECT *, c1 / n1 AS m1, (c - c1) / (n - n1) AS m2, c / n AS m FROM s WHERE n1 BETWEEN 7 AND 49),
l AS (SELECT *, CASE WHEN c1 > 0 THEN c1 * ln(m1 / m) ELSE 0 END + CASE WHEN c > c1 THEN (c - c1) * ln(m2 / m) ELSE 0 END AS score FROM m)
SELECT song_id, day AS change_day, m1 AS before, m2 AS after, score
FROM (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY score DESC, day) = 1)
WHERE score >= 15 AND greatest(m1, m2) >= 2 * least(m1, m2)
"""
