"""Streaming jobs over any stream the caller passes in: files, Kafka or another source.

Each job takes streaming DataFrames, the caller's own expressions and a run folder, and returns the
running query. Without ``every`` the query processes what is there and ends; with an interval it
keeps running and takes up what arrives until it is stopped. Starting a job again on its run folder
goes on from the checkpoint. The functions beside the jobs read the results so far, once the first
step is done, also while a job runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.joins import latest_before
from keyedflow.sources.topics import RECORD_ID, WIRE_SCHEMA
from keyedflow.streaming.runner import batch_folder, start


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows below ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# Word counts under the caller's rules

def count_words(texts: DataFrame, run_dir: str, words: Column, by: Mapping[str, Column], every: str | None = None) -> StreamingQuery:
    """Running counts of the elements of ``words`` per group of ``by`` (column name to expression).

    Each step publishes the counts that it changed. Null arrays and elements count nothing.
    """
    counts = (texts.select(*[c.alias(name) for name, c in by.items()], F.explode(words).alias("word"))
              .where("word is not null").groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))
    out = os.path.join(run_dir, "out")
    return start(counts, "word_counts_by_group", os.path.join(run_dir, "checkpoint"), "update",
                 lambda batch, i: _overwrite(batch, batch_folder(out, i)), every)


def current_word_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The latest published count of each group and word. Counts only rise, so the greatest is the latest."""
    rows = spark.read.parquet(os.path.join(run_dir, "out"))
    return rows.groupBy(*[c for c in rows.columns if c not in ("batch", "count")]).agg(F.max("count").alias("count"))


# The latest earlier event

def attribute(left: DataFrame, right: DataFrame, run_dir: str, key: str, time: str, tie: Sequence[str],
              window_seconds: int = 86_400, grace_seconds: int = 86_340, every: str | None = None) -> StreamingQuery:
    """Match each left event with the latest right event of its key in the ``window_seconds`` before it.

    Both streams have the columns ``key`` and ``time``; ``tie`` names right columns that decide
    between equal times, the greatest first. Every left row gives one row, matched or not.

    Events may arrive up to ``grace_seconds`` later than the latest event of earlier steps. Until then a
    left row is open and its match can still change; then it is settled. A step reads and rewrites
    only the open rows and the right events they may still need, never the whole history.
    """
    def side(df: DataFrame, is_left: bool) -> DataFrame:
        row, none = F.struct(*df.columns), F.lit(None)
        return df.select(F.lit(is_left).alias("is_left"), F.col(key).alias("key"), F.col(time).cast("timestamp").alias("at"),
                         (none.cast(tie_type) if is_left else F.struct(*tie)).alias("tie"),
                         (row if is_left else none.cast(left.schema)).alias("left"), (none.cast(right.schema) if is_left else row).alias("right"))

    tie_type = right.select(*tie).schema
    grace, window = (F.make_dt_interval(secs=F.lit(s)) for s in (grace_seconds, window_seconds))
    slots = [os.path.join(run_dir, "open", f"slot={k}") for k in (0, 1)]

    def on_batch(batch: DataFrame, i: int) -> None:
        spark = batch.sparkSession
        _overwrite(batch, os.path.join(run_dir, "arrived", f"slot={i % 2}"))
        rows = spark.read.schema(batch.schema).parquet(os.path.join(run_dir, "arrived", f"slot={i % 2}"))
        if i:
            rows = rows.unionByName(spark.read.parquet(slots[(i - 1) % 2]).where("step is null").select(*batch.columns))
        latest = F.timestamp_micros(F.lit(rows.agg(F.max(F.unix_micros("at"))).first()[0]).cast("long"))
        timed = F.col("key").isNotNull() & F.col("at").isNotNull()
        lefts = latest_before(rows.where(timed), window_seconds)
        still = F.coalesce(F.col("at") >= latest - grace, F.lit(False))
        untimed = rows.where(~timed & F.col("is_left")).select("key", "at", "left", "right")
        _overwrite(lefts.where(~still).unionByName(untimed).select("left", "right"), batch_folder(os.path.join(run_dir, "settled"), i))
        # Open left rows keep their match for readers; the next step looks it up anew.
        keep = lefts.where(still).select(F.lit(True).alias("is_left"), "key", "at", F.lit(None).cast(tie_type).alias("tie"), "left", "right")
        needed = rows.where(timed & ~F.col("is_left") & (F.col("at") >= latest - grace - window))
        step = spark.range(1).select(F.lit(i).cast("long").alias("step"))
        _overwrite(keep.unionByName(needed).unionByName(step, allowMissingColumns=True), slots[i % 2])

    return start(side(left, True).unionByName(side(right, False)), "latest_before", os.path.join(run_dir, "checkpoint"), "append",
                 on_batch, every)


def attributed(spark: SparkSession, run_dir: str, joiner: Callable[[Column, Column], Sequence[Column]]) -> DataFrame:
    """One row per left event so far; ``joiner`` makes its columns from the left and right event (null if unmatched)."""
    held = spark.read.parquet(os.path.join(run_dir, "open"))
    last = held.agg(F.max("step")).first()[0]
    rows = spark.read.parquet(os.path.join(run_dir, "settled")).where(F.col("batch") <= last).select("left", "right")
    open_rows = held.where((F.col("slot") == last % 2) & F.col("is_left")).select("left", "right")
    return rows.unionByName(open_rows).select(*joiner(F.col("left"), F.col("right")))


# Events looked up in a pinned table

def look_up(events: DataFrame, table_path: str, run_dir: str, on: Column, columns: Mapping[str, Column],
            every: str | None = None) -> StreamingQuery:
    """Add columns of a stored table to every event: ``on`` is looked up among the table's ids.

    ``columns`` are expressions over the table's columns and ``known`` (whether the id exists). The
    table's path is pinned in the run folder at the first start, so a restart goes on with the same
    version even when ``table_path`` has moved on. The table's ids are unique; every event gives one row.
    """
    spark = events.sparkSession
    pin = os.path.join(run_dir, "pinned")
    if _written(spark, pin) is None:
        _overwrite(spark.createDataFrame([(table_path,)], "path string"), pin)
    table = spark.read.parquet(spark.read.parquet(pin).first()["path"])

    def on_batch(batch: DataFrame, i: int) -> None:
        looked = batch.select(F.struct("*").alias("event"), on.alias("wanted")).join(
            table.withColumn("found", F.lit(True)), F.col("wanted") == F.col("id"), "left").withColumn("known", F.coalesce("found", F.lit(False)))
        _overwrite(looked.select("event.*", *[c.alias(name) for name, c in columns.items()]), batch_folder(os.path.join(run_dir, "out"), i))

    return start(events, "look_up", os.path.join(run_dir, "checkpoint"), "append", on_batch, every)


def looked_up(spark: SparkSession, run_dir: str) -> DataFrame:
    """All events so far with their looked-up columns."""
    return spark.read.parquet(os.path.join(run_dir, "out")).drop("batch")


# Archive by day

def archive(records: DataFrame, run_dir: str, every: str | None = None) -> StreamingQuery:
    """Archive a topic's records by the UTC day of their timestamp, each record once.

    The archive lies in ``records/day=<day>/batch=<step>/`` in the wire schema. A late record joins its own
    day. Copies of a record are equal rows, so a step compares its records only with the days it
    adds to. A step counts once it is in ``commits/``; a retried step replaces its own files.
    """
    folder = os.path.join(run_dir, "records")

    def on_batch(batch: DataFrame, i: int) -> None:
        spark = batch.sparkSession
        arrived = os.path.join(run_dir, "arrived", f"slot={i % 2}")
        _overwrite(batch.dropDuplicates(list(RECORD_ID)).withColumn("day", F.to_date("timestamp")), arrived)
        new = spark.read.parquet(arrived)
        if i and _written(spark, folder) is not None:
            days = [r["day"] for r in new.select("day").distinct().collect()]
            known = archived(spark, run_dir).where(F.col("day").isin(days)).select("day", *RECORD_ID)
            new = new.join(known, ["day", *RECORD_ID], "left_anti")
        rows = new.select(*WIRE_SCHEMA.names, "day", F.lit(i).cast("long").alias("batch"))
        (rows.repartitionByRange("day", "partition", "offset").sortWithinPartitions("day", "partition", "offset")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(folder))
        _overwrite(spark.range(1).select(F.lit(i).cast("long").alias("step")), batch_folder(os.path.join(run_dir, "commits"), i))

    return start(records, "archive", os.path.join(run_dir, "checkpoint"), "append", on_batch, every)


def archived(spark: SparkSession, run_dir: str) -> DataFrame:
    """The archive's committed records in the wire schema, with their ``day``."""
    steps = spark.read.parquet(os.path.join(run_dir, "commits")).select("step")
    schema = WIRE_SCHEMA.fromJson(WIRE_SCHEMA.jsonValue()).add("day", "date").add("batch", "long")
    rows = spark.read.schema(schema).parquet(os.path.join(run_dir, "records"))
    return rows.where(F.col("batch") <= steps.agg(F.max("step")).first()[0]).drop("batch")


def archive_report(rows: DataFrame) -> DataFrame:
    """day, partition, records, first_offset, last_offset, keyless, tombstones, value_bytes of an archive."""
    return rows.groupBy("day", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if(F.col("key").isNull()).alias("keyless"), F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"))
