"""Jobs over the object topic.

Parsing runs once per job: the parsed records are written below the job's
output folder and every later step (quarantine, clean topic, returned rows)
reads the stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import objects as obj
from keyedflow.functions.text import utf8_text
from keyedflow.operators import objects
from keyedflow.session import new_run_dir
from keyedflow.sinks.tables import write_and_read, write_table
from keyedflow.sinks.topic import wire_rows, write_topic
from keyedflow.sources.topics import distinct_records, read_table


def _parsed(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Distinct object records with the ingest result, stored once."""
    recs = distinct_records(read_table(spark, tables_dir, "object_records"), ["key", "value", "timestamp"])
    return write_and_read(spark, objects.parsed_records(recs), os.path.join(out_dir, "parsed"))


def json_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Object payloads parsed strictly into (id, name); rejected payloads, with
    their raw bytes and error, go to a quarantine folder."""
    out_dir = out_dir or new_run_dir(spark, "json-ingest")
    parsed = _parsed(spark, tables_dir, out_dir)
    write_table(objects.quarantine(parsed), os.path.join(out_dir, "quarantine"))
    return parsed.select(*objects.INGEST_COLUMNS)


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested objects written back as canonical JSON text ('null' for rejected payloads)."""
    return objects.json_export(objects.json_ingest(read_table(spark, tables_dir, "object_records")))


def json_normalize(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted records rewritten with canonical payloads into a clean object
    topic folder; rejected records to a quarantine folder."""
    out_dir = out_dir or new_run_dir(spark, "json-normalize")
    parsed = _parsed(spark, tables_dir, out_dir)
    clean = parsed.where(F.col("accepted")).select(
        "partition", "offset", "key", "timestamp", obj.export(F.struct("id", "name")).alias("payload"))
    write_topic(wire_rows(clean, "objects-clean", F.col("key"), F.encode("payload", "UTF-8"),
                          F.col("partition"), F.col("offset"), F.col("timestamp")),
                os.path.join(out_dir, "clean"))
    write_table(objects.quarantine(parsed), os.path.join(out_dir, "quarantine"))
    return clean.withColumn("key", utf8_text("key"))


def object_latest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The newest accepted version of every object id, merged into a
    current-objects table (a new version of the table per merge). Merging the
    same records again changes nothing."""
    table_dir = table_dir or new_run_dir(spark, "current-objects")
    return objects.merge_current(spark, read_table(spark, tables_dir, "object_records"), table_dir)


def key_id_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted object records whose key differs from their payload id."""
    return objects.key_id_mismatch(read_table(spark, tables_dir, "object_records"))


def object_history(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The names every object id had and from when until when, kept as a history table.
    Processing the same records again leaves the table unchanged."""
    table_dir = table_dir or new_run_dir(spark, "object-history")
    return objects.merge_history(spark, read_table(spark, tables_dir, "object_records"), table_dir)
