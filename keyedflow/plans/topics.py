"""Jobs about topics themselves: bounded scans, partition summaries, hot keys,
line classes, producer retries and consumer-group progress."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import commits, diagnostics
from keyedflow.session import new_run_dir
from keyedflow.sinks.tables import write_and_read, write_table
from keyedflow.sources.scans import bounded_scan
from keyedflow.sources.topics import read_table

RECORD_TABLES = ["text_lines", "pairs_left", "pairs_right", "vocab_a", "vocab_b", "count_updates", "object_records"]
COMMITTED_TABLES = ["text_lines", "count_updates"]
# Payload classes set aside before counting words: no payload, or bytes that are not UTF-8.
QUARANTINED_CLASSES = ("null", "invalid")


def bounded_topic_scan(spark: SparkSession, tables_dir: str, bounds=None) -> DataFrame:
    """The text-line topic from its earliest offsets (or given bounds) to its end."""
    return bounded_scan(read_table(spark, tables_dir, "text_lines"), bounds)


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, counts and time range of every partition of the record topics."""
    return diagnostics.partition_offsets([read_table(spark, tables_dir, t) for t in RECORD_TABLES])


def hot_keys(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Text-line keys holding at least the threshold share of records."""
    return diagnostics.hot_keys(read_table(spark, tables_dir, "text_lines"), threshold)


def line_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text-line payload classes per partition; records of the classes 'null'
    and 'invalid' are written to a quarantine folder."""
    out_dir = out_dir or new_run_dir(spark, "line-quality")
    classified = diagnostics.classified_lines(read_table(spark, tables_dir, "text_lines"))
    # Classify once into a narrow stored table; payload bytes are kept only for
    # the quarantined classes, so the text is scanned a single time.
    bad = F.col("class").isin(*QUARANTINED_CLASSES)
    stored = write_and_read(spark, classified.select(
        "topic", "partition", "offset", "timestamp", F.when(bad, F.col("key")).alias("key"),
        F.when(bad, F.col("value")).alias("value"), "class"), os.path.join(out_dir, "classified"))
    write_table(stored.where(F.col("class").isin(*QUARANTINED_CLASSES)), os.path.join(out_dir, "quarantine"))
    return stored.groupBy("partition", "class").agg(F.count(F.lit(1)).alias("records"))


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-line records that repeat an earlier record of their partition."""
    return diagnostics.retry_duplicates(read_table(spark, tables_dir, "text_lines"))


def _positions(spark: SparkSession, tables_dir: str):
    topics = [read_table(spark, tables_dir, t) for t in COMMITTED_TABLES]
    return commits.resume_positions(read_table(spark, tables_dir, "commit_log"), topics), topics


def resume_from_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each consumer group reads next after a restart."""
    positions, topics = _positions(spark, tables_dir)
    return commits.unread_records(positions, topics)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume position, offset range and unread records per group and partition."""
    positions, topics = _positions(spark, tables_dir)
    return commits.consumer_lag(positions, topics)


def commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return commits.commit_regressions(read_table(spark, tables_dir, "commit_log"))


def commit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and offsets between successive commits of each consumer group and partition."""
    return commits.commit_gaps(read_table(spark, tables_dir, "commit_log"))


def read_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each day's records waited until each consumer group had read them, and how many still wait."""
    topics = [read_table(spark, tables_dir, t) for t in COMMITTED_TABLES]
    return commits.read_delay(read_table(spark, tables_dir, "commit_log"), topics)
