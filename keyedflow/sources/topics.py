"""Topic dumps in the wire schema: one Parquet table per topic.

A record is named by (topic, partition, offset). A dump may hold a record more
than once (redelivery); every job that counts records first reduces the dump
to one row per record with :func:`distinct_records`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.text import utf8_text

# The fixed wire schema of a topic record, as Spark's Kafka source produces it.
WIRE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_ID = ("topic", "partition", "offset")

# Topic names of the record tables, used where a job must map a topic back to its table.
TOPIC_TABLES = {
    "text-lines": "text_lines",
    "pairs-left": "pairs_left",
    "pairs-right": "pairs_right",
    "vocab-a": "vocab_a",
    "vocab-b": "vocab_b",
    "word-counts": "count_updates",
    "objects": "object_records",
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump (file or folder) with the wire schema given, not inferred."""
    return spark.read.schema(WIRE_SCHEMA).parquet(path)


def distinct_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record (topic, partition, offset), keeping only ``columns``.

    Redelivered copies are identical rows, so keeping any one is exact. Pruning
    to the needed columns first keeps the de-duplicating shuffle narrow; the
    partial aggregate drops copies that share a map task before the exchange.
    """
    keep = list(RECORD_ID) + [c for c in (columns or []) if c not in RECORD_ID]
    return df.select(*keep).dropDuplicates(list(RECORD_ID))


def decoded(c: str) -> Column:
    """A binary wire column decoded as UTF-8 text under its own name."""
    return utf8_text(c).alias(c)


def decoded_records(df: DataFrame, columns: Sequence[str] = ("partition", "offset", "timestamp", "key", "value")) -> DataFrame:
    """Distinct records with key and value decoded as UTF-8 (invalid bytes to U+FFFD)."""
    recs = distinct_records(df, [c for c in columns])
    return recs.select(*[decoded(c) if c in ("key", "value") else F.col(c) for c in columns])
