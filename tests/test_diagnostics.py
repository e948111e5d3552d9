import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyedflow.operators import commits, diagnostics
from keyedflow.plans import topics
from tests.conftest import EPOCH, rows_of, wire

# Milliseconds from the test epoch to 1969-12-31 23:59:59.999 UTC, the no-time marker.
NO_TIME_MS = -int(EPOCH.timestamp() * 1000) - 1


def test_late_records_against_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    recs = {}
    for t in ("pairs_left", "pairs_right"):
        for r in pq.read_table(os.path.join(d, f"{t}.parquet")).to_pylist():
            recs[(r["topic"], r["partition"], r["offset"])] = r["timestamp"]
    expected = []
    by_part = collections.defaultdict(list)
    for (topic, p, o), ts in recs.items():
        by_part[(topic, p)].append((o, ts))
    for (topic, p), rows in by_part.items():
        high = None
        for o, ts in sorted(rows):
            if high is not None and (high - ts).total_seconds() > 86_340:
                expected.append((topic, p, o))
            high = ts if high is None else max(high, ts)
    got = rows_of(diagnostics.late_records([spark.read.parquet(os.path.join(d, f"{t}.parquet"))
                                            for t in ("pairs_left", "pairs_right")], chunk_size=50),
                  "topic", "partition", "offset")
    assert got == sorted(expected)


def test_retries_and_partition_summary(spark):
    t = wire(spark, [("k", "v", 0, 3, 5), ("k", "v", 0, 3, 5), ("k", "v", 0, 7, 5), (None, None, 0, 9, 5),
                     (None, None, 0, 10, 5), ("k", "v", 1, 8, 5), ("k", "w", 0, 12, NO_TIME_MS)])
    assert rows_of(diagnostics.retry_duplicates(t), "partition", "offset", "first_offset", "copies") == [
        (0, 7, 3, 2), (0, 10, 9, 2)]
    s = {r["partition"]: r for r in diagnostics.partition_offsets([t]).collect()}
    assert (s[0]["first_offset"], s[0]["last_offset"], s[0]["records"], s[0]["gaps"], s[0]["redelivered"],
            s[0]["untimed"]) == (3, 12, 5, 5, 1, 1)


def test_line_classes(spark):
    # Made-up payloads, one deliberately invalid UTF-8.
    t = wire(spark, [(None, None, 0, 0), (None, b"", 0, 1), (None, b"\xff", 0, 2), (None, " \t ", 0, 3),
                     (None, "!!", 0, 4), (None, "ok", 0, 5)])
    assert rows_of(diagnostics.classified_lines(t), "offset", "class") == [
        (0, "null"), (1, "empty"), (2, "invalid"), (3, "blank"), (4, "no_words"), (5, "ok")]


def test_commit_positions_and_regressions(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([
        ("g", "t", 0, 12, t0, None), ("g", "t", 0, 11, t0 + dt.timedelta(hours=1), None),
        ("g", "t", 0, 11, t0 + dt.timedelta(hours=1), None), ("h", "t", 0, -1, t0, None),
        ("g", "t", 1, 99, t0, ""),
    ], "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string")
    topic = wire(spark, [("k", "v", 0, o) for o in range(10, 15)] + [("k", "v", 1, o) for o in range(3)], "t")
    pos = commits.resume_positions(log, [topic])
    lag = {(r["group_id"], r["partition"]): (r["position"], r["reset"], r["lag"], r["commits"])
           for r in commits.consumer_lag(pos, [topic], block=3).collect()}
    assert lag == {("g", 0): (11, False, 4, 2), ("h", 0): (10, True, 5, 1), ("g", 1): (0, True, 3, 1)}
    reg = rows_of(commits.commit_regressions(log), "group_id", "partition", "committed_offset", "high")
    assert reg == [("g", 0, 11, 12)]


def test_hot_keys_on_dirty_topic(spark, data_root):
    rows = topics.hot_keys(spark, os.path.join(data_root, "odd"), 0.05).collect()
    assert rows and sum(r["share"] for r in rows) <= 1 and len(rows) <= 20


def test_bounded_scan_respects_offsets(spark):
    from keyedflow.sources.scans import bounded_scan

    t = wire(spark, [("k", "v", p, o) for p in (0, 1) for o in range(10)] + [("k", "v", 0, 3)])
    got = rows_of(bounded_scan(t, {0: (3, 6)}), "partition", "offset")
    assert got == [(0, 3), (0, 4), (0, 5)] + [(1, o) for o in range(10)]
    assert len(rows_of(bounded_scan(t), "partition", "offset")) == 20


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_read_delay_matches_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    log = {tuple(r) for r in spark.read.parquet(os.path.join(folder, "commit_log.parquet"))
           .select("group_id", "topic", "partition", "committed_offset", F.unix_micros("commit_time")).collect()}
    records = {}
    for table in topics.COMMITTED_TABLES:
        for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(
                "topic", "partition", "offset", F.unix_micros("timestamp"), F.to_date("timestamp").cast("string")).distinct().collect():
            records[tuple(r)[:3]] = tuple(r)[3:]
    ends = {}
    for topic, partition, offset in records:
        low, high = ends.get((topic, partition), (offset, offset))
        ends[topic, partition] = min(low, offset), max(high, offset)
    commits_of = {}
    for group, topic, partition, offset, at in log:
        if (topic, partition) in ends and ends[topic, partition][0] <= offset <= ends[topic, partition][1] + 1:
            commits_of.setdefault((group, topic, partition), []).append((at, offset))
    want = {}
    for group, topic in {(g, t) for g, t, *_ in log}:
        for (t, partition, offset), (at, day) in records.items():
            if t == topic:
                times = [c for c, end in commits_of.get((group, topic, partition), []) if end > offset]
                want.setdefault((group, topic, day), []).append(min(times) - at if times else None)

    def row(delays):
        read = sorted(d for d in delays if d is not None)
        least = [read[-(-len(read) * q // 100) - 1] / 1e6 if read else None for q in (50, 95, 100)]
        return (len(delays), len(delays) - len(read), *least)

    got = {(r["group_id"], r["topic"], str(r["day"])): tuple(r)[3:] for r in topics.read_delay(spark, folder).collect()}
    assert got == {k: row(v) for k, v in want.items()}
