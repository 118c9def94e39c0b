"""Erasing listeners on request from the play archive and from everything reported over it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cadence.plans.report import write_report
from cadence.schemas import PLAY_COLUMNS
from cadence.sources.archive import erase_from_archive, read_play_archive


def erase_listeners(spark: SparkSession, archive: str, report: str, songs: DataFrame, user_ids: Sequence[int],
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Remove ``user_ids`` from the archive, then replace the report folders by a report over the plays left.

    No file of either names an erased listener afterwards. Returns play_date,
    rows_removed and rows_left for every date that the archive held before.
    If a run stops halfway, running it again completes it.
    """
    removed = erase_from_archive(spark, archive, user_ids)
    write_report(spark, read_play_archive(spark, archive).select(*PLAY_COLUMNS), songs, report, as_of)
    return removed
