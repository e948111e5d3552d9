"""Object history, counter totals and word bursts on small rows and the odd tables."""

import datetime as dt
import os
import tempfile
from itertools import groupby

from keyedflow.functions.payloads import long_to_bytes
from keyedflow.operators import counting, objects
from tests.conftest import wire

DAY = 86_400_000


def test_history_equals_plain_python_and_merges_in_steps(spark, data_root):
    topic = spark.read.parquet(os.path.join(data_root, "odd", "object_records.parquet"))
    parsed = objects.json_ingest(topic).where("accepted and id is not null").collect()
    times = {(r["partition"], r["offset"]): r["timestamp"] for r in topic.select("partition", "offset", "timestamp").collect()}
    versions = sorted((r["id"], times[r["partition"], r["offset"]], r["partition"], r["offset"], r["name"]) for r in parsed)
    expected = []
    for _, rows in groupby(versions, key=lambda v: v[0]):
        runs = [list(run) for _, run in groupby(rows, key=lambda v: (v[4] is None, v[4]))]
        for run, after in zip(runs, [*runs[1:], None]):
            expected.append((run[0][0], run[0][4], run[0][1], after and after[0][1], run[0][2], run[0][3], len(run)))
    expected.sort(key=str)
    for steps in ([None], [200, None]):
        table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for end in steps:
            got = objects.merge_history(spark, topic.where(f"offset < {end}") if end else topic, table)
        assert sorted((tuple(r) for r in got.collect()), key=str) == expected
        again = objects.merge_history(spark, topic, table)
        assert again.inputFiles() == got.inputFiles()


def test_a_late_version_splits_an_interval(spark):
    name = lambda n: f'{{"id": "a", "name": "{n}"}}'
    rows = [("a", name("x"), 0, 0, 0), ("a", name("x"), 0, 1, 3 * DAY), ("a", name("y"), 0, 2, DAY)]
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert [r["versions"] for r in objects.merge_history(spark, wire(spark, rows[:2]), table).collect()] == [2]
    got = objects.merge_history(spark, wire(spark, rows), table).orderBy("valid_from").collect()
    assert [(r["name"], r["versions"], r["valid_to"] is None) for r in got] == [("x", 1, False), ("y", 1, False), ("x", 1, True)]


def test_counter_totals_join_blocks_in_order(spark):
    counts = [("a", c, 0, n) for n, c in enumerate([3, 5, 2, 4])] + [("a", 7, 1, 0), ("b", 4, 0, 9), ("b", None, 0, 10), ("", 1, 0, 20)]
    rows = spark.createDataFrame([(k, c) for k, c, _, _ in counts], "k string, c long").select(long_to_bytes("c").alias("v")).collect()
    topic = wire(spark, [(k, None if c is None else bytes(r["v"]), p, o, o) for (k, c, p, o), r in zip(counts, rows)]
                 # A producer's retry of the last count, and a value that is no count.
                 + [("a", bytes(rows[3]["v"]), 0, 4, 3), ("a", b"12", 0, 5, 5)])
    for chunk in (1, 2, 3, 100):
        got = {r["word"]: (r["total"], r["restarts"]) for r in counting.counter_totals(topic, chunk).collect()}
        assert got == {"a": (9 + 7, 1), "b": (4, 0), "": (1, 0)}


def test_bursts_count_days_without_the_word_and_skip_gaps(spark):
    lines = [("k", "old " * 10, 0, d, d * DAY) for d in range(9)] + [("k", "NEW " * 10 + "old " * 10, 0, 20, 7 * DAY)]
    lines += [("k", "new " * 30, 0, 21, 8 * DAY), ("k", "gap " * 50, 0, 22, 10 * DAY)]
    got = {(r["day"].day, r["word"]): (r["count"], r["baseline_count"], r["lift"] and round(r["lift"], 3))
           for r in counting.word_bursts(wire(spark, lines)).collect()}
    # Day 8 of the data is the first with a full week before it; the day after the gap is not judged.
    assert got == {(8, "new"): (10, 0, None), (9, "new"): (30, 10, round((30 / 40) / (10 / 90), 3))}
    assert isinstance(counting.word_bursts(wire(spark, lines)).first()["day"], dt.date)
