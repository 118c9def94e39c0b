"""Typed access to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schemas import CSV_LINES_SCHEMA, PLAY_ARRIVALS_SCHEMA, PLAYS_SCHEMA, SONG_UPDATES_SCHEMA, SONGS_SCHEMA

_SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "partner_plays": PLAYS_SCHEMA,
    "play_arrivals": PLAY_ARRIVALS_SCHEMA,
    "songs": SONGS_SCHEMA,
    "song_updates": SONG_UPDATES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables are conformed to their schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = _SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_plays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plays")


def read_all_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The plays of the service's own apps and of partner apps together."""
    return read_plays(spark, folder).unionByName(read_table(spark, folder, "partner_plays"))


def read_songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "songs")


def read_song_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_updates")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")
