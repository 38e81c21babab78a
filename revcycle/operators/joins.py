"""Joins against lookups whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it has at most this many rows.
LOOKUP_MAX_ROWS = 100_000


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Join a code lookup, broadcasting it only after counting its rows.

    Beyond `max_rows` the join is left to the planner (sort-merge, or a
    broadcast that adaptive execution picks from measured sizes).
    """
    if lookup.count() <= max_rows:
        return df.join(F.broadcast(lookup), on, how)
    return df.join(lookup, on, how)
