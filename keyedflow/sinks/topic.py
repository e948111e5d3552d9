"""Topic folders: Parquet in the wire schema, one sub-folder per partition.

A folder written by :func:`write_topic` can be read back with
:func:`keyedflow.sources.topics.read_topic`. Writes replace the folder, so a
retried write leaves no duplicate records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.payloads import long_to_bytes
from keyedflow.functions.text import utf8_bytes
from keyedflow.sources.topics import WIRE_SCHEMA


def wire_rows(df: DataFrame, topic: str | Column, key: Column, value: Column, partition: Column,
              offset: Column, timestamp: Column | None = None) -> DataFrame:
    """Project rows onto the wire schema."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"), t.alias("topic"),
                     partition.cast("int").alias("partition"), offset.cast("long").alias("offset"),
                     ts.cast("timestamp").alias("timestamp"))


def counts_as_wire(df: DataFrame, topic: str, word: str, count: str, partition: Column, offset: Column) -> DataFrame:
    """(word, count) rows as records with a UTF-8 word key and an 8-byte big-endian count."""
    return wire_rows(df, topic, utf8_bytes(F.col(word)), long_to_bytes(F.col(count)), partition, offset)


def write_topic(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write wire-schema records below ``path``, one folder per topic and partition."""
    records.select(*[f.name for f in WIRE_SCHEMA.fields]).write.mode(mode) \
        .partitionBy("topic", "partition").parquet(path)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_topic` back in the wire schema."""
    return spark.read.schema(WIRE_SCHEMA).parquet(path)
