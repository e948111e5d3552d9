"""Kafka topics as sources and sinks, through Spark's Kafka connector.

These are the same readers and writers the jobs use on Parquet topic folders,
pointed at a broker instead. The connector (spark-sql-kafka) must be on the
classpath. The batch operators and the jobs in ``keyedflow.streaming.live`` accept any DataFrame
in the wire schema, so a Kafka table or stream can replace a file one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as an unbounded stream in the wire schema (key, value, topic, partition, offset, timestamp, ...)."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load()


def kafka_table(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                ending_offsets: str = "latest") -> DataFrame:
    """A topic from the given offsets (JSON per partition, or earliest) to the given end, as a batch table."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", starting_offsets).option("endingOffsets", ending_offsets).load())


def write_kafka(records: DataFrame, servers: str) -> None:
    """Publish records (binary key and value, a topic column per record, optional partition)."""
    cols = [c for c in ("key", "value", "topic", "partition") if c in records.columns]
    records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def write_kafka_stream(records: DataFrame, servers: str, checkpoint: str, output_mode: str = "update"):
    """Publish a stream of records to the topics they name; returns the running query."""
    cols = [c for c in ("key", "value", "topic", "partition") if c in records.columns]
    return (records.select(*cols).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).outputMode(output_mode).start())
