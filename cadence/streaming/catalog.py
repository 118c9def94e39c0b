"""Streaming merge of the catalog change feed into the catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.plans.catalog_table import create_catalog_table, merge_into_catalog_table
from cadence.schemas import SONG_UPDATES_SCHEMA
from cadence.streaming.common import file_stream, run_until_caught_up


def stream_catalog_upsert(spark: SparkSession, source: str, songs: DataFrame, table: str, quarantine: str,
                          checkpoint: str, files_per_batch: int | None = None) -> None:
    """Merge each arriving batch of changes into the catalog table at ``table``.

    Batch N becomes table version N + 1 (version 0 is the base catalog), so
    a batch redone after a stop finds its version already committed. The merge rule
    (latest updated_at, then highest update_id, wins) makes late and
    redelivered changes harmless; unknown ops go to ``quarantine``.
    """
    create_catalog_table(spark, songs, table)
    changes = file_stream(spark, source, SONG_UPDATES_SCHEMA, files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_into_catalog_table(batch.sparkSession, table, batch, version=batch_id + 1, quarantine_path=quarantine)

    run_until_caught_up(changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each))
