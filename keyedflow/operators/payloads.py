"""Payload jobs: text and 64-bit count values, console rendering, record reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.payloads import long_error, long_from_bytes, long_hex
from keyedflow.functions.text import is_utf8, utf8_text
from keyedflow.sources.topics import distinct_records


def text_payloads(topic: DataFrame) -> DataFrame:
    """partition, offset, valid, value_text, round_hex for every distinct record."""
    recs = distinct_records(topic, ["value"])
    text = utf8_text("value")
    return recs.select("partition", "offset", is_utf8("value").alias("valid"), text.alias("value_text"),
                       F.hex(F.encode(text, "UTF-8")).alias("round_hex"))


def long_payloads(topic: DataFrame) -> DataFrame:
    """partition, offset, count, error, hex for every distinct record of a counts topic."""
    recs = distinct_records(topic, ["value"])
    count = long_from_bytes("value")
    return recs.select("partition", "offset", count.alias("count"), long_error("value").alias("error"),
                       F.when(count.isNotNull(), long_hex(count)).alias("hex"))


def counts_read_back(topic: DataFrame) -> DataFrame:
    """key, value, partition, offset, error: a counts topic read from its start to its end."""
    recs = distinct_records(topic, ["key", "value"])
    return recs.select(utf8_text("key").alias("key"), long_from_bytes("value").alias("value"),
                       "partition", "offset", long_error("value").alias("error"))


def console_line(label: str, key, value) -> F.Column:
    """'[label]: key, value' with null printed as 'null'."""
    return F.concat(F.lit(f"[{label}]: "), F.coalesce(key.cast("string"), F.lit("null")), F.lit(", "),
                    F.coalesce(value.cast("string"), F.lit("null")))


def console_lines(topic: DataFrame, label: str = "word-counts") -> DataFrame:
    """partition, offset, line: counts-topic records as the console prints them."""
    recs = distinct_records(topic, ["key", "value"])
    return recs.select("partition", "offset",
                       console_line(label, utf8_text("key"), long_from_bytes("value")).alias("line"))


def swap_key_value(topic: DataFrame) -> DataFrame:
    """partition, offset, timestamp, key = old value, value = old key (decoded)."""
    recs = distinct_records(topic, ["timestamp", "key", "value"])
    return recs.select("partition", "offset", "timestamp", utf8_text("value").alias("key"),
                       utf8_text("key").alias("value"))


def drop_null_records(topic: DataFrame) -> DataFrame:
    """Distinct records whose key and value bytes are both present, decoded."""
    present = topic.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return distinct_records(present, ["timestamp", "key", "value"]).select("partition", "offset", "timestamp", utf8_text("key").alias("key"), utf8_text("value").alias("value"))
