"""SQL access: the play log, the catalog and their join as named views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.enrich import enrich

VIEW_NAMES = ["listening_logs", "songs_metadata", "enriched_logs"]


def register_views(plays: DataFrame, songs: DataFrame) -> list[str]:
    """Register listening_logs, songs_metadata and enriched_logs as temporary views."""
    plays.createOrReplaceTempView("listening_logs")
    songs.createOrReplaceTempView("songs_metadata")
    enrich(plays, songs).createOrReplaceTempView("enriched_logs")
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, plays: DataFrame, songs: DataFrame) -> DataFrame:
    """view_name, row_count of each registered view, counted through SQL."""
    names = register_views(plays, songs)
    return reduce(
        DataFrame.unionByName,
        [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names],
    )
