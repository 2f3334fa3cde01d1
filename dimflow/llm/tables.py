"""Helpers for tables of ids and numbers beside large tables of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of ids and numbers that may be sent to every executor (some 20 MB).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A checkpointed table of a few numbers a row, marked for broadcast only if its counted rows are few."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
