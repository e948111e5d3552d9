"""Publishing jobs: what lands in the topic folders, read back."""

import collections
import os
import struct
import tempfile

from pyspark.sql import functions as F

from keyedflow.plans import records, words, writes
from keyedflow.sinks.topic import read_topic_folder
from tests.conftest import rows_of


def dense_per_partition(rows, part, off):
    by = collections.defaultdict(list)
    for r in rows:
        by[r[part]].append(r[off])
    return all(sorted(v) == list(range(len(v))) for v in by.values())


def test_counts_topic_round_trip_and_retry(spark, data_root):
    d = os.path.join(data_root, "odd")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = writes.counts_topic_write(spark, d, path).collect()
    again = writes.counts_topic_write(spark, d, path).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    decoded = {bytes.fromhex(r["key_hex"]).decode("utf-8"): struct.unpack(">q", bytes.fromhex(r["value_hex"]))[0]
               for r in first}
    assert decoded == {r["word"]: r["count"] for r in words.word_count(spark, d).collect()}
    assert dense_per_partition(first, "partition", "offset")


def test_batch_publish_routes_by_topic_and_key(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = writes.batch_publish(spark, d, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    src = spark.read.parquet(os.path.join(d, "pairs_left.parquet")).unionByName(
        spark.read.parquet(os.path.join(d, "pairs_right.parquet")))
    assert len(rows) == src.select("topic", "partition", "offset").distinct().count()
    where = collections.defaultdict(set)
    for r in rows:
        assert 0 <= r["partition"] < 2
        if r["key_hex"] is not None:
            where[(r["topic"], r["key_hex"])].add(r["partition"])
    assert all(len(p) == 1 for p in where.values())
    by_tp = collections.defaultdict(list)
    for r in rows:
        by_tp[(r["topic"], r["partition"])].append(r["offset"])
    assert all(sorted(v) == list(range(len(v))) for v in by_tp.values())


def test_delivery_report_follows_publish_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = writes.delivery_report(spark, d, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    src = {(r["partition"], r["offset"]): r for r in spark.read.parquet(os.path.join(d, "text_lines.parquet"))
           .select("partition", "offset", "timestamp", "key").distinct().collect()}
    assert len(rows) == len(src)
    assert dense_per_partition(rows, "partition", "offset")
    by_part = collections.defaultdict(list)
    for r in rows:
        s = src[(r["source_partition"], r["source_offset"])]
        by_part[r["partition"]].append(((s["timestamp"], r["source_partition"], r["source_offset"]), r["offset"]))
    for recs in by_part.values():
        recs.sort()
        assert [o for _, o in recs] == list(range(len(recs)))
    keyless = collections.Counter(r["partition"] for r in rows
                                  if src[(r["source_partition"], r["source_offset"])]["key"] is None)
    total = sum(keyless.values())
    assert total >= 400 and max(keyless.values()) <= 2 * total / 4
    keyed = collections.defaultdict(set)
    for r in rows:
        key = src[(r["source_partition"], r["source_offset"])]["key"]
        if key is not None:
            keyed[bytes(key)].add(r["partition"])
    assert all(len(p) == 1 for p in keyed.values())


def test_sink_fan_out_same_rows_everywhere(spark, data_root):
    d = os.path.join(data_root, "odd")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = writes.sink_fan_out(spark, d, path, console=False)
    want = rows_of(words.shared_vocabulary(spark, d), "word", "count")
    assert rows_of(got, "word", "count") == want
    assert all(r["line"] == f"[vocab-shared]: {r['word']}, {r['count']}" for r in got.collect())
    folder = read_topic_folder(spark, path).select(F.col("key").cast("string").alias("word"),
                                                     F.conv(F.hex("value"), 16, 10).cast("long").alias("count"))
    assert rows_of(folder, "word", "count") == want


def test_update_feed_laws(spark, data_root):
    d = os.path.join(data_root, "odd")
    feed = words.word_count_update_feed(spark, d).collect()
    final = {r["word"]: r["count"] for r in words.word_count(spark, d).collect()}
    per = collections.defaultdict(list)
    for r in feed:
        per[r["word"]].append((r["flushed_at"], r["count"], r["merged"]))
    assert per.keys() == final.keys()
    for w, ups in per.items():
        ups.sort()
        counts = [c for _, c, _ in ups]
        assert counts == sorted(set(counts)) and counts[-1] == final[w]
        assert sum(m for _, _, m in ups) == final[w]


def test_upsert_writes_store_and_updates(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merged = records.word_count_upsert(spark, d, out)
    changed = merged.where("changed").count()
    assert read_topic_folder(spark, os.path.join(out, "updates")).count() == changed
    assert spark.read.parquet(os.path.join(out, "store")).count() == merged.count()
