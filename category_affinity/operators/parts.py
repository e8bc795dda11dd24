"""How many parts to divide rows into, so that no task's share grows with the table.

A session's shuffle width is one number for all queries.  On a table that
outgrows it, each task sorts and groups ever more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 250_000


def parts_for(rows: DataFrame) -> int:
    """Parts of about ``ROWS_PER_PART`` rows each, and at least one for each core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_PART))
