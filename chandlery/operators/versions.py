"""Reducing change-log exports to current rows and collapsing replayed rows.

Exports repeat rows verbatim (replayed notifications, doubled files) and carry
later versions of a row under the same id. Both reductions are
aggregations with map-side partial aggregation, so a hot key is collapsed in
every map task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "id", version_col: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    Rows equal in key and version are copies. Every column is an aggregate of its own, so Spark reads
    and shuffles only the columns that a job goes on to use.
    """
    latest = [(F.max(c) if c == version_col else F.max_by(c, version_col)).alias(c) for c in df.columns if c != key]
    return df.groupBy(key).agg(*latest).select(*df.columns)


def distinct_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse exact repeats of rows that are promised equal whenever ``key`` is equal."""
    return df.dropDuplicates([key])
