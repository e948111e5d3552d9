"""Placing records into the partitions of an output topic and numbering them.

Offsets must run 0, 1, 2, ... within each output partition in publish order.
They come from :func:`keyedflow.operators.ordering.running_count`, which splits
every output partition into chunks so that no partition's records are numbered
by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.ordering import offset_chunk, running_count, time_chunk
from keyedflow.operators.partitioning import hash_target

# 2^54: dividing a signed 64-bit hash by it gives one of 1024 chunks, in hash order.
HASH_CHUNK = 2 ** 54


def number_by_hash(df: DataFrame, partition: str, text: str) -> DataFrame:
    """Add ``offset`` 0.. per ``partition``, in the order of a hash of ``text`` (then the text)."""
    h = F.xxhash64(F.col(text))
    d = df.withColumn("_h", h)
    out = running_count(d, [partition], ["_h", text], [F.floor(F.col("_h") / F.lit(HASH_CHUNK))], "offset")
    return out.select(*df.columns, (F.col("offset") - 1).alias("offset"))


def assign_partitions(records: DataFrame, n: int, key: str = "key",
                      spread: tuple[str, str] = ("partition", "offset"), name: str = "target") -> DataFrame:
    """Add ``name``: a partition 0..n-1 by hash of the key bytes; keyless records spread by position."""
    return records.withColumn(name, hash_target(key, [F.col(spread[0]), F.col(spread[1])], n))


def number_in_order(df: DataFrame, group: list[str], order: list[str | Column], chunks: list[Column],
                    name: str = "new_offset") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... per group in ``order``."""
    out = running_count(df, group, order, chunks, "_n")
    return out.withColumn(name, F.col("_n") - 1).drop("_n")


def time_order_chunks(ts: str = "timestamp", seconds: int = 60) -> list[Column]:
    return [time_chunk(ts, seconds)]


def position_chunks(partition: str = "partition", offset: str = "offset", size: int = 100_000) -> list[Column]:
    return [F.col(partition), offset_chunk(offset, size)]
