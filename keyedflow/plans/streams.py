"""Streaming jobs over a tables folder: each topic table is read as a file
stream, processed until caught up, and the published output read back.

Every call uses a fresh run folder under the session's scratch root; the
``keyedflow.streaming.jobs`` functions take an explicit run folder for
resuming on the same checkpoint. ``max_files_per_trigger`` bounds the files
read per micro-batch (all available files in one batch when not given).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.objects import STRICT_JSON
from keyedflow.functions.text import unicode_words
from keyedflow.operators.objects import merge_current
from keyedflow.session import new_run_dir
from keyedflow.sources.topics import read_table, table_path
from keyedflow.streaming import jobs, live
from keyedflow.streaming.runner import finish, table_stream


def _glob(table: str) -> str:
    return f"{table}.parquet"


def word_count_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word count of the text-line topic stream; the final counts."""
    return jobs.word_count(spark, tables_dir, _glob("text_lines"), new_run_dir(spark, "word-count-stream"),
                           max_files_per_trigger=max_files_per_trigger)


def count_per_key_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running record count per key of the left pair topic stream."""
    return jobs.count_per_key(spark, tables_dir, _glob("pairs_left"), new_run_dir(spark, "key-count-stream"),
                              max_files_per_trigger=max_files_per_trigger)


def count_snapshot_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current count per word, maintained from the counts changelog stream."""
    return jobs.count_snapshot(spark, tables_dir, _glob("count_updates"), new_run_dir(spark, "snapshot-stream"),
                               max_files_per_trigger=max_files_per_trigger)


def shared_vocabulary_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shared-vocabulary sums maintained over both vocabulary streams."""
    return jobs.shared_vocabulary(spark, tables_dir, _glob("vocab_a"), _glob("vocab_b"),
                                  new_run_dir(spark, "shared-vocabulary-stream"),
                                  max_files_per_trigger=max_files_per_trigger)


def windowed_pair_join_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The 30-second pairing over both pair streams with the grace period."""
    return jobs.windowed_pair_join(spark, tables_dir, _glob("pairs_left"), _glob("pairs_right"),
                                   new_run_dir(spark, "pair-join-stream"),
                                   max_files_per_trigger=max_files_per_trigger)


def json_ingest_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Strict JSON ingest of the object topic stream, with a quarantine."""
    return jobs.json_ingest(spark, tables_dir, _glob("object_records"), new_run_dir(spark, "json-ingest-stream"),
                            max_files_per_trigger=max_files_per_trigger)


def topic_stream_scan(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text-line topic read as a stream and decoded."""
    return jobs.topic_scan(spark, tables_dir, _glob("text_lines"), new_run_dir(spark, "topic-scan"),
                           max_files_per_trigger=max_files_per_trigger)


# Records per step of the resumable scan. Each step commits its own positions, so a step of
# one record (the poll size of a plain consumer) would commit after every record.
SCAN_STEP_RECORDS = 5_000


def resumable_scan(spark: SparkSession, tables_dir: str, max_records: int = SCAN_STEP_RECORDS) -> DataFrame:
    """The text-line topic consumed in committed steps of at most max_records."""
    return jobs.resumable_scan(spark, table_path(tables_dir, "text_lines"), new_run_dir(spark, "resumable-scan"),
                               max_records)


def language_word_count_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole words of any script counted per language over a running text stream."""
    run = new_run_dir(spark, "language-words")
    texts = table_stream(spark, tables_dir, "documents", max_files_per_trigger)
    finish(live.count_words(texts, run, unicode_words("text"), {"lang": F.col("lang")}))
    return live.current_word_counts(spark, run)


def purchase_attribution_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each purchase with the user's latest click of the day before it, over running event streams."""
    run = new_run_dir(spark, "attribution")
    events = [table_stream(spark, tables_dir, "events", max_files_per_trigger) for _ in range(2)]
    purchases = events[0].where("event_type = 'purchase'").select("event_id", "user_id", "ts")
    field = F.from_json("props", "k BIGINT", {k: v for k, v in STRICT_JSON.items() if not k.startswith("column")})["k"]
    clicks = events[1].where("event_type = 'click'").select("event_id", "user_id", "ts", field.alias("k"))
    finish(live.attribute(purchases, clicks, run, "user_id", "ts", ["event_id", "k"]))
    return live.attributed(spark, run, lambda purchase, click: [
        purchase["event_id"].alias("purchase_id"), purchase["user_id"].alias("user_id"), click["event_id"].alias("click_id"),
        ((F.unix_micros(purchase["ts"].cast("timestamp")) - F.unix_micros(click["ts"].cast("timestamp"))) / 1e6).alias("seconds"),
        click["k"].alias("k")])


def event_names_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every event with the current name of the object that its user id names."""
    run = new_run_dir(spark, "event-names")
    table = os.path.join(run, "current-objects")
    merge_current(spark, read_table(spark, tables_dir, "object_records"), table)
    events = table_stream(spark, tables_dir, "events", max_files_per_trigger).select("event_id", "user_id", "event_type")
    finish(live.look_up(events, os.path.join(table, "objects", "version=0"), run, F.col("user_id").cast("string"),
                        {"object_name": F.col("name"), "known": F.col("known")}))
    return live.looked_up(spark, run)


def topic_archive(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text-line topic archived by day as it arrives; what each day and partition of the archive holds."""
    run = new_run_dir(spark, "text-line-archive")
    finish(live.archive(table_stream(spark, tables_dir, "text_lines", max_files_per_trigger), run))
    return live.archive_report(live.archived(spark, run))
