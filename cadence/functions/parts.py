"""Dealing rows to tasks so that a task's memory doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task gets, about.
PART_ROWS = 1_000_000


def dealt_by(df: DataFrame, *keys: str, part_rows: int | None = None) -> DataFrame:
    """``df`` with all rows of a key in one task, and as many tasks as there are times ``part_rows`` rows, however few the session is set to use.

    Groupings and windows by these and any other columns then need no further
    shuffle. The rows are counted first: pass a table or what a scan gives.
    No single key should hold much more than ``part_rows`` rows.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // (part_rows or PART_ROWS)))
    return df.repartition(parts, *keys)
