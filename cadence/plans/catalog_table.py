"""The catalog as a table that change batches are merged into.

The table keeps the merge state (catalog rows plus delete tombstones and
the change that decided each song) as numbered, write-once Parquet
versions: merging batch N writes version N from the latest earlier
version, so a stop at any point leaves a consistent table, and redoing a
batch whose version is already committed changes nothing. Unknown change
ops go to a quarantine table, versioned the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.catalog import catalog_state, catalog_view, merge_changes, quarantined_changes
from cadence.sources import versioned


def create_catalog_table(spark: SparkSession, songs: DataFrame, path: str) -> None:
    """Write version 0 of the table from the base catalog unless a version exists."""
    if versioned.latest_version(spark, path) is None:
        versioned.write_version(catalog_state(songs), path, 0)


def merge_into_catalog_table(spark: SparkSession, path: str, updates: DataFrame, version: int | None = None,
                             quarantine_path: str | None = None) -> int:
    """Merge ``updates`` into the table as ``version`` (default: the next one); returns it.

    The new version reads the latest version below it, so a batch that is
    redone after a stop starts from the same state.
    """
    earlier = versioned.committed_versions(spark, path)
    if version is None:
        version = (earlier[-1] + 1) if earlier else 1
    base = max(v for v in earlier if v < version)
    merged = merge_changes(versioned.read_version(spark, path, base), updates)
    if quarantine_path is not None:
        versioned.write_version(quarantined_changes(updates), quarantine_path, version)
    versioned.write_version(merged, path, version)
    return version


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """Current catalog rows of the table: song_id, title, artist, genre, mood, updated_at."""
    return catalog_view(versioned.read_version(spark, path))


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame | None:
    """Every quarantined change with the table version whose merge rejected it; None if none was written."""
    return versioned.read_versions(spark, quarantine_path, column="version")
