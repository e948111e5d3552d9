"""Bounded reads of a topic dump: from given offsets to given ends, each record once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.sources.topics import decoded_records


def offset_bounds(bounds: Mapping[int, tuple[int | None, int | None]] | None):
    """A filter for per-partition [start, end) bounds; partitions not named are read whole."""
    if not bounds:
        return None
    named = list(bounds)
    cond = ~F.col("partition").isin(*named)
    for p, (start, end) in bounds.items():
        c = F.col("partition") == p
        if start is not None:
            c = c & (F.col("offset") >= start)
        if end is not None:
            c = c & (F.col("offset") < end)
        cond = cond | c
    return cond


def bounded_scan(topic: DataFrame, bounds: Mapping[int, tuple[int | None, int | None]] | None = None) -> DataFrame:
    """partition, offset, timestamp, key, value for each record within the bounds.

    The bounds are a filter on (partition, offset) applied before de-duplication,
    so they reach the Parquet scan as pushed filters (row-group skipping).
    """
    cond = offset_bounds(bounds)
    t = topic if cond is None else topic.where(cond)
    return decoded_records(t, ("partition", "offset", "timestamp", "key", "value"))
