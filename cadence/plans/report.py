"""The batch listening report: seven results, each written to its own CSV folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.enrich import enrich
from cadence.operators.listeners import favorite_genres, loyal_users, night_owls
from cadence.operators.recommend import recommend_unheard
from cadence.functions.time import week_start_timestamp
from cadence.operators.songs import avg_listen_time, mood_songs, top_songs_this_week
from cadence.plans.report_aggregates import aggregates_from_plays, mood_cohort, results_from_aggregates
from cadence.sources.csv_files import read_csv, write_csv

REPORTS = [
    "enriched_logs",
    "user_favorite_genres",
    "avg_listen_time_per_song",
    "top_songs_this_week",
    "happy_recommendations",
    "genre_loyalty_scores",
    "night_owl_users",
]
REPORT_COMPRESSION = "gzip"


def report_frames(plays: DataFrame, songs: DataFrame, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The seven report results as lazy frames, keyed by folder name."""
    enriched = enrich(plays, songs)
    return {
        "enriched_logs": enriched,
        "user_favorite_genres": favorite_genres(enriched),
        "avg_listen_time_per_song": avg_listen_time(plays, songs),
        "top_songs_this_week": top_songs_this_week(plays, songs, as_of),
        "happy_recommendations": recommend_unheard(enriched, songs),
        "genre_loyalty_scores": loyal_users(enriched),
        "night_owl_users": night_owls(plays),
    }


def read_back(spark: SparkSession, out_dir: str, frames: dict[str, DataFrame]) -> DataFrame:
    """report, row_count: the data rows read back from each written folder."""
    counts = [
        read_csv(spark, f"{out_dir}/{name}", frame.schema).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name, frame in frames.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def write_report(spark: SparkSession, plays: DataFrame, songs: DataFrame, out_dir: str,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Compute the seven results and replace each folder ``out_dir/<name>`` with it.

    The enriched plays are written straight from the log; the other six
    results follow from small aggregates of it. The files are compressed,
    because the enriched plays repeat titles and artists. Returns the row
    counts read back from the folders.
    """
    enriched = enrich(plays, songs)
    write_csv(enriched, f"{out_dir}/enriched_logs", REPORT_COMPRESSION)
    results = results_from_aggregates(aggregates_from_plays(plays, songs, week_start_timestamp(as_of)), songs)
    for name, frame in results.items():
        write_csv(frame, f"{out_dir}/{name}", REPORT_COMPRESSION)
    frames = {"enriched_logs": enriched, **results}
    return read_back(spark, out_dir, {name: frames[name] for name in REPORTS})


def run_summary(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """metric, value: cohort users, candidate songs, recommendations and loyal users.

    All four figures come from the report's own aggregates.
    """
    aggs = aggregates_from_plays(plays, songs, week_start_timestamp(None))
    results = results_from_aggregates(aggs, songs)
    parts = {
        "sad_listeners": mood_cohort(aggs),
        "happy_songs": mood_songs(songs, "Happy"),
        "recommendations": results["happy_recommendations"],
        "loyal_users": results["genre_loyalty_scores"],
    }
    rows = [
        df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")
        for name, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, rows)
