"""Jobs that publish records to topic folders and report where they landed.

Each writes below a fresh folder under the session's scratch root
(``spark.checkpoint.dir``) unless an output path is given, and returns the
folder read back, so the result shows what a consumer would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.payloads import long_from_bytes
from keyedflow.functions.text import utf8_text
from keyedflow.operators import counting, publishing
from keyedflow.operators.joins import pair_console_lines
from keyedflow.operators.ordering import materialize
from keyedflow.operators.payloads import console_line
from keyedflow.session import new_run_dir
from keyedflow.sinks.console import print_lines
from keyedflow.sinks.topic import counts_as_wire, read_topic_folder, wire_rows, write_topic
from keyedflow.sources.topics import distinct_records, read_table


def write_counts_topic(counts: DataFrame, path: str, topic: str = "word-counts", partitions: int = 4) -> None:
    """Write (word, count) rows as a counts topic: one record per word, a word's
    partition from the hash of its bytes, offsets 0.. per partition."""
    placed = counts.withColumn("_p", F.pmod(F.xxhash64(F.encode("word", "UTF-8")), F.lit(partitions)).cast("int"))
    numbered = publishing.number_by_hash(placed, "_p", "word")
    write_topic(counts_as_wire(numbered, topic, "word", "count", F.col("_p"), F.col("offset")), path)


def counts_topic_write(spark: SparkSession, tables_dir: str, path: str | None = None,
                       partitions: int = 4) -> DataFrame:
    """Write the word counts to a topic folder; return key_hex, value_hex, partition, offset read back."""
    path = path or new_run_dir(spark, "word-counts")
    write_counts_topic(counting.word_count(read_table(spark, tables_dir, "text_lines")), path, partitions=partitions)
    back = read_topic_folder(spark, path)
    return back.select(F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"), "partition", "offset")


def batch_publish(spark: SparkSession, tables_dir: str, path: str | None = None, partitions: int = 2) -> DataFrame:
    """Publish both pair topics' records to the topics they name, n partitions each.

    The topic folder holds the wire columns; where each record came from is kept apart from it.
    """
    path = path or new_run_dir(spark, "publish")
    recs = None
    for t in ("pairs_left", "pairs_right"):
        r = distinct_records(read_table(spark, tables_dir, t), ["key", "value", "timestamp"])
        recs = r if recs is None else recs.unionByName(r)
    placed = publishing.assign_partitions(recs, partitions, name="_p")
    numbered = publishing.number_in_order(placed, ["topic", "_p"], ["partition", "offset"],
                                          publishing.position_chunks(), "_o")
    placed = materialize(numbered, "published")
    write_topic(placed.select("key", "value", "topic", F.col("_p").alias("partition"), F.col("_o").alias("offset"),
                              "timestamp"), path)
    sources = placed.select("topic", F.col("_p").alias("partition"), F.col("_o").alias("new_offset"),
                            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    back = read_topic_folder(spark, path).withColumnRenamed("offset", "new_offset")
    return back.join(sources, ["topic", "partition", "new_offset"]).select(
        "topic", "partition", F.col("new_offset").alias("offset"), F.hex("key").alias("key_hex"),
        F.hex("value").alias("value_hex"), "source_partition", "source_offset")


def delivery_report(spark: SparkSession, tables_dir: str, path: str | None = None, partitions: int = 4) -> DataFrame:
    """Republish the text-line topic into n partitions, in (timestamp, partition,
    offset) order; return each record's source position and new position."""
    path = path or new_run_dir(spark, "republish")
    recs = distinct_records(read_table(spark, tables_dir, "text_lines"), ["key", "value", "timestamp"])
    placed = publishing.assign_partitions(recs, partitions, name="_p")
    numbered = publishing.number_in_order(placed, ["_p"], ["timestamp", "partition", "offset"],
                                          publishing.time_order_chunks(), "_o")
    out = numbered.select(
        F.col("key"), F.col("value"), F.lit("text-lines-republished").alias("topic"),
        F.col("_p").alias("partition"), F.col("_o").alias("offset"), "timestamp",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    out.write.mode("overwrite").partitionBy("topic", "partition").parquet(path)
    back = spark.read.parquet(path)
    return back.select("source_partition", "source_offset", F.col("partition").cast("int").alias("partition"),
                       "offset")


def sink_fan_out(spark: SparkSession, tables_dir: str, path: str | None = None, label: str = "vocab-shared",
                 console: bool = True) -> DataFrame:
    """Compute the shared vocabulary once, write it to a topic folder, print it,
    and return word, count, line. The console lines and returned rows are read
    from the written folder, so both sinks carry the same rows."""
    path = path or new_run_dir(spark, "vocab-shared")
    shared = counting.shared_vocabulary(read_table(spark, tables_dir, "vocab_a"), read_table(spark, tables_dir, "vocab_b"))
    write_counts_topic(shared, path, topic=label, partitions=2)
    back = read_topic_folder(spark, path)
    rows = back.select(utf8_text("key").alias("word"), long_from_bytes("value").alias("count"))
    rows = rows.select("word", "count", console_line(label, F.col("word"), F.col("count")).alias("line"))
    if console:
        print_lines(rows)
    return rows


def publish_pairs(pairs: DataFrame, path: str, topic: str = "pairs-output", label: str = "pairs",
                  console: bool = True) -> None:
    """Print each pair before the swap and write the swapped pairs (key 'left-right',
    value the join key) to an output topic folder with UTF-8 key and value."""
    if console:
        print_lines(pair_console_lines(pairs, label))
    placed = pairs.withColumn("_p", F.pmod(F.xxhash64(F.col("key")), F.lit(2)).cast("int"))
    numbered = publishing.number_in_order(placed, ["_p"], ["timestamp", "left_partition", "left_offset",
                                                           "right_partition", "right_offset"],
                                          publishing.time_order_chunks(), "_o")
    write_topic(wire_rows(numbered, topic, F.encode("key", "UTF-8"), F.encode("value", "UTF-8"),
                          F.col("_p"), F.col("_o"), F.col("timestamp")), path)
