"""Jobs that count and reshape keyed records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import utf8_text
from keyedflow.operators import counting, partitioning, payloads
from keyedflow.session import new_run_dir
from keyedflow.sinks.console import print_lines
from keyedflow.sinks.tables import write_and_read, write_table
from keyedflow.sources.topics import distinct_records, read_table


def count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per key of the left pair topic, skipping null keys and values."""
    return counting.count_per_key(read_table(spark, tables_dir, "pairs_left"))


def count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key counting replayed as one row per record with the running count."""
    return counting.count_changelog(read_table(spark, tables_dir, "pairs_left"))


def count_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current count per word described by the counts changelog topic."""
    return counting.count_snapshot(read_table(spark, tables_dir, "count_updates"))


def word_count_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored counts (the snapshot of the counts changelog) plus the counts of
    the text lines, written back as the new store; one update per changed word
    is published to a counts topic folder."""
    from keyedflow.plans.writes import write_counts_topic

    out_dir = out_dir or new_run_dir(spark, "word-count-store")
    stored = counting.count_snapshot(read_table(spark, tables_dir, "count_updates"))
    new = counting.word_count(read_table(spark, tables_dir, "text_lines"))
    merged = write_and_read(spark, counting.word_count_upsert(stored, new), os.path.join(out_dir, "store"))
    write_counts_topic(merged.where(F.col("changed")).select("word", "count"), os.path.join(out_dir, "updates"))
    return merged


def swap_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every left-pair record exchanged."""
    return payloads.swap_key_value(read_table(spark, tables_dir, "pairs_left"))


def drop_null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-pair records whose key and value are both present."""
    return payloads.drop_null_records(read_table(spark, tables_dir, "pairs_left"))


def text_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-line values decoded with replacement and encoded again."""
    return payloads.text_payloads(read_table(spark, tables_dir, "text_lines"))


def long_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count payloads decoded from 8 big-endian bytes and encoded again."""
    return payloads.long_payloads(read_table(spark, tables_dir, "count_updates"))


def shared_vocabulary_read_back(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                group_id: str = "count-reader") -> DataFrame:
    """A word-counts topic read from its earliest offsets until exhausted; the
    read positions (last offset + 1 per partition) are then committed under a
    consumer group, in the commit-log schema."""
    out_dir = out_dir or new_run_dir(spark, "read-back")
    rows = write_and_read(spark, payloads.counts_read_back(read_table(spark, tables_dir, "count_updates")),
                          os.path.join(out_dir, "records"))
    commits = rows.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), F.lit("word-counts").alias("topic"), "partition", "committed_offset",
        F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata"))
    write_table(commits, os.path.join(out_dir, "commits"))
    return rows


def console_lines(spark: SparkSession, tables_dir: str, label: str = "word-counts") -> DataFrame:
    """Counts-topic records rendered and printed as console lines."""
    lines = payloads.console_lines(read_table(spark, tables_dir, "count_updates"), label)
    print_lines(lines)
    return lines


def modulo_partition(spark: SparkSession, tables_dir: str, n: int = 50, out_dir: str | None = None) -> DataFrame:
    """Object records routed to key mod n, written in one pass into one folder per
    target partition; unroutable records are set aside, with their error, in the
    folder for a null target (``target=__HIVE_DEFAULT_PARTITION__``)."""
    out_dir = out_dir or new_run_dir(spark, "modulo-routing")
    recs = distinct_records(read_table(spark, tables_dir, "object_records"), ["key", "value", "timestamp"])
    target, error = partitioning.modulo_route(utf8_text("key"), n)
    routed = write_and_read(spark, recs.select("*", target.alias("target"), error.alias("error")),
                            os.path.join(out_dir, "routed"), ["target"])
    return routed.select("partition", "offset", utf8_text("key").alias("key"),
                         F.col("target").cast("int").alias("target"), "error")


def partition_balance(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Records per modulo target, zeros included, and the unroutable share."""
    return partitioning.partition_balance(
        spark, partitioning.modulo_partition(read_table(spark, tables_dir, "object_records"), n), n)


def key_partition(spark: SparkSession, tables_dir: str, n: int = 4, out_dir: str | None = None) -> DataFrame:
    """Text-line records assigned to n partitions by key hash, written one folder per target."""
    out_dir = out_dir or new_run_dir(spark, "key-routing")
    recs = distinct_records(read_table(spark, tables_dir, "text_lines"), ["key", "value", "timestamp"])
    placed = recs.withColumn("target", partitioning.hash_target("key", [F.col("partition"), F.col("offset")], n))
    back = write_and_read(spark, placed, os.path.join(out_dir, "routed"), ["target"])
    return back.select("partition", "offset", utf8_text("key").alias("key"),
                       F.col("target").cast("int").alias("target"))


def counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's true total from a counts topic whose counter was restarted, and how often it was."""
    return counting.counter_totals(read_table(spark, tables_dir, "count_updates"))
