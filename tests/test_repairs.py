"""Edge cases of jobs that run repeatedly, on empty topics or on unusual text."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.conftest import wire
from keyedflow.functions.text import is_blank, tokenize
from keyedflow.operators import counting, objects, partitioning, sketches
from keyedflow.plans import writes


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_tokenizer_reads_long_separator_runs_once(spark):
    df = spark.createDataFrame([("ж" * 100_000 + "a",), ("b" + "ж" * 100_000,), ("a\n",)], "t string")
    start = time.perf_counter()
    assert [r[0] for r in df.select(tokenize("t")).collect()] == [["", "a"], ["b"], ["a"]]
    assert time.perf_counter() - start < 5


def test_line_separator_is_not_blank(spark):
    df = spark.createDataFrame([("  ",), ("  \n",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [False, True]


def test_empty_topic_has_balanced_shares(spark):
    routed = spark.createDataFrame([], "target int")
    assert {r["share"] for r in partitioning.partition_balance(spark, routed, 3).collect()} == {0.0}


def test_empty_word_is_a_distinct_word(spark):
    df = spark.createDataFrame([(0, ""), (1, ""), (1, "a")], "partition int, word string")
    got = {r["partition"]: r["distinct_words"] for r in sketches.distinct_words(df).collect()}
    assert got == {0: 1, 1: 2, None: 2}


def test_long_numbers_keep_their_digits(spark):
    digits = "1234567890123456789012345678901234567890"
    got = objects.json_ingest(wire(spark, [("k", '{"id": %s, "name": true}' % digits, 0, 0)])).first()
    assert (got["accepted"], got["id"], got["name"]) == (True, digits, "true")


def test_merging_again_adds_only_new_records(spark):
    table = folder()
    first = [("1", '{"id": "1", "name": "a"}', 0, 0, 1), ("1", '{"id": "1", "name": "b"}', 0, 1, 2)]
    more = [("1", '{"id": "1", "name": "c"}', 0, 2, 3), ("2", '{"id": "2", "name": "d"}', 1, 0, 1)]
    rows = lambda df: sorted((r["id"], r["name"], r["versions"]) for r in df.collect())
    assert rows(objects.merge_current(spark, wire(spark, first), table)) == [("1", "b", 2)]
    assert rows(objects.merge_current(spark, wire(spark, first), table)) == [("1", "b", 2)]
    assert rows(objects.merge_current(spark, wire(spark, first + more), table)) == [("1", "c", 3), ("2", "d", 1)]


def test_source_activity_sums_to_the_word_count(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "text_lines.parquet"))
    total = counting.source_activity(lines).agg(F.sum("records"), F.sum("tokens")).first()
    assert total[0] == lines.select("topic", "partition", "offset").distinct().count()
    assert total[1] == counting.word_count(lines).agg(F.sum("count")).first()[0]
    small = wire(spark, [("a", "B b, c", 0, 0), ("a", None, 0, 1), (None, "", 0, 2), ("a", "c", 0, 3, 90_000_000)])
    got = sorted((r["key"] or "", r["day"].day, r["records"], r["tokens"], r["distinct_words"])
                 for r in counting.source_activity(small).collect())
    assert got == [("", 1, 1, 1, 1), ("a", 1, 2, 3, 2), ("a", 2, 1, 1, 1)]


def test_published_topics_hold_wire_columns(spark, data_root):
    out = folder()
    writes.batch_publish(spark, os.path.join(data_root, "sf0.001"), out).collect()
    assert set(spark.read.parquet(out).columns) == {"key", "value", "topic", "partition", "offset", "timestamp"}
