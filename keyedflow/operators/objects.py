"""Jobs over the object topic: strict ingest, canonical export, normalisation,
latest version per id and key/id consistency."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions import objects as obj
from keyedflow.functions.text import utf8_text
from keyedflow.operators.ordering import time_chunk
from keyedflow.sources.topics import distinct_records

INGEST_COLUMNS = ["partition", "offset", "accepted", "id", "name", "error"]


def parsed_records(records: DataFrame) -> DataFrame:
    """Records (any columns incl. value) with the ingest result added as columns."""
    return records.select("*", obj.ingest("value").alias("_o")).select(
        *records.columns, "_o.accepted", "_o.id", "_o.name", "_o.error")


def json_ingest(topic: DataFrame) -> DataFrame:
    """partition, offset, accepted, id, name, error for every distinct record."""
    return parsed_records(distinct_records(topic, ["value"])).select(*INGEST_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected records with their raw bytes and error, in the wire schema plus ``error``."""
    return parsed.where(~F.col("accepted")).select(
        *[c for c in ("key", "value", "topic", "partition", "offset", "timestamp") if c in parsed.columns], "error")


def json_export(ingested: DataFrame) -> DataFrame:
    """partition, offset, payload, payload_hex: accepted rows as objects, rejected as null."""
    o = F.when(F.col("accepted"), F.struct("id", "name"))
    payload = obj.export(o)
    return ingested.select("partition", "offset", payload.alias("payload"),
                           F.hex(F.encode(payload, "UTF-8")).alias("payload_hex"))


def json_normalize(topic: DataFrame) -> DataFrame:
    """partition, offset, key, timestamp, payload for accepted records, payload canonical."""
    p = parsed_records(distinct_records(topic, ["key", "value", "timestamp"]))
    return p.where(F.col("accepted")).select(
        "partition", "offset", utf8_text("key").alias("key"), "timestamp",
        obj.export(F.struct("id", "name")).alias("payload"))


def object_latest(topic: DataFrame) -> DataFrame:
    """id, name, versions, partition, offset, timestamp of the newest accepted
    version per id (greatest timestamp, then partition, then offset).

    One ``max_by`` aggregate: partial per task, so a frequently updated id is
    combined map-side rather than gathered whole.
    """
    p = parsed_records(distinct_records(topic, ["value", "timestamp"])) \
        .where(F.col("accepted") & F.col("id").isNotNull())
    g = p.groupBy("id").agg(
        F.max_by(F.struct("name", "partition", "offset", "timestamp"),
                 F.struct("timestamp", "partition", "offset")).alias("n"),
        F.count(F.lit(1)).alias("versions"))
    return g.select("id", "n.name", "versions", "n.partition", "n.offset", "n.timestamp")


def key_id_mismatch(topic: DataFrame) -> DataFrame:
    """partition, offset, key, id of accepted records whose key differs from the payload id."""
    p = parsed_records(distinct_records(topic, ["key", "value"])).where(F.col("accepted"))
    k = utf8_text("key")
    return p.where(~k.eqNullSafe(F.col("id"))).select("partition", "offset", k.alias("key"), "id")


def object_history(topic: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """id, name, valid_from, valid_to, partition, offset, versions: the names each object had, and when.

    An id's accepted versions are ordered by timestamp, partition and offset. Neighbours with equal
    names (null equals null) form one interval, which starts with its first version and ends where the
    next begins. Runs of equal names are found within a day of each id and then joined across days, so an
    id with very many versions is spread over many tasks.
    """
    versions = parsed_records(distinct_records(topic, ["value", "timestamp"])).where(F.col("accepted") & F.col("id").isNotNull()).select(
        "id", "name", F.struct("timestamp", "partition", "offset").alias("start"), time_chunk("timestamp", chunk_seconds).alias("chunk"))

    def runs(rows: DataFrame, group: list[str]) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("start")
        before = F.lag(F.struct("name")).over(order)
        opens = (before.isNull() | ~F.col("name").eqNullSafe(before["name"])).cast("int")
        return (rows.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order)).groupBy(*group, "run")
                .agg(F.min(F.struct("start", "name")).alias("first"), F.sum("versions").alias("versions"))
                .select(*group, "first.start", "first.name", "versions"))

    found = runs(runs(versions.withColumn("versions", F.lit(1)), ["id", "chunk"]), ["id"])
    end = F.lead("start.timestamp").over(Window.partitionBy("id").orderBy("start"))
    return found.select("id", "name", F.col("start.timestamp").alias("valid_from"), end.alias("valid_to"), "start.partition",
                        "start.offset", "versions")


def merge_history(spark: SparkSession, topic: DataFrame, table_dir: str) -> DataFrame:
    """Bring the history table in ``table_dir`` up to date with the topic and return it.

    The table is stored as numbered versions, each beside the end offset it covers per partition. Only the
    ids of records past these offsets are worked out anew, since a late version can split an old
    interval; all other rows are taken over. Without such records nothing is written.
    """
    rows, covered = os.path.join(table_dir, "history"), os.path.join(table_dir, "covered")
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    try:
        done = spark.read.parquet(covered)
        version = done.agg(F.max("version")).first()[0]
    except AnalysisException as err:  # a missing folder means there is no table yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        version = None
    if version is None:
        version, table = -1, object_history(topic)
    else:
        current = spark.read.parquet(os.path.join(rows, f"version={version}"))
        last = done.where(F.col("version") == version).select("partition", F.col("end").alias("known"))
        fresh = topic.join(F.broadcast(last), "partition", "left").where("known is null or offset >= known").drop("known")
        if fresh.isEmpty():
            return current
        changed = parsed_records(fresh).where("accepted and id is not null").select("id").distinct()
        # Parsing every payload again is needed to find the old versions of the changed ids.
        theirs = parsed_records(topic).join(changed, "id", "left_semi").select(*topic.columns)
        table = current.join(changed, "id", "left_anti").unionByName(object_history(theirs))
    path = os.path.join(rows, f"version={version + 1}")
    table.write.mode("overwrite").parquet(path)
    ends.write.mode("overwrite").parquet(os.path.join(covered, f"version={version + 1}"))
    return spark.read.parquet(path)


def merge_current(spark: SparkSession, topic: DataFrame, table_dir: str) -> DataFrame:
    """Merge a topic's new object versions into the current-objects table kept in ``table_dir``.

    The table is stored as numbered versions (``objects/version=N``). Beside each lies the end
    offset merged per partition (``merged/version=N``), and a merge reads only records past it.
    It keeps per id the newer of the stored and the incoming row (version counts add up), writes
    version N+1 and returns it. The offsets are written last, and a version without them does not
    count, so a failed merge leaves the current table as it was.
    """
    objects, merged = os.path.join(table_dir, "objects"), os.path.join(table_dir, "merged")
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    try:
        done = spark.read.parquet(merged)
        version = done.agg(F.max("version")).first()[0]
    except AnalysisException as err:  # a missing folder means nothing was merged yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        version = None
    if version is None:
        rows, version = object_latest(topic), -1
    else:
        last = done.where(F.col("version") == version).select("partition", "end")
        # One end offset per partition, turned into bounds that reach the scan.
        bounds = {r["partition"]: r["end"] for r in last.collect()}
        new = ~F.col("partition").isin(*bounds)
        for partition, end in bounds.items():
            new = new | ((F.col("partition") == partition) & (F.col("offset") >= end))
        stored = spark.read.parquet(os.path.join(objects, f"version={version}"))
        rows = stored.unionByName(object_latest(topic.where(new))).groupBy("id").agg(
            F.max_by(F.struct("name", "partition", "offset", "timestamp"),
                     F.struct("timestamp", "partition", "offset")).alias("n"),
            F.sum("versions").alias("versions")) \
            .select("id", "n.name", "versions", "n.partition", "n.offset", "n.timestamp")
        ends = last.unionByName(ends).groupBy("partition").agg(F.max("end").alias("end"))
    path = os.path.join(objects, f"version={version + 1}")
    rows.write.mode("overwrite").parquet(path)
    ends.write.mode("overwrite").parquet(os.path.join(merged, f"version={version + 1}"))
    return spark.read.parquet(path)
