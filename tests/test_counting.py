import collections
import os

import pyarrow.parquet as pq

from keyedflow.operators import counting
from keyedflow.plans import records, words
from tests.conftest import EPOCH, rows_of, wire


def test_counts_and_their_join(spark):
    # Two deliveries of made-up lines on each side.
    a = wire(spark, [(None, "x x y", 0, 0, 0), (None, "y z", 0, 1, 10)])
    b = wire(spark, [(None, "x z", 0, 0, 5)])
    assert rows_of(counting.word_count(a), "word", "count") == [("x", 2), ("y", 2), ("z", 1)]
    assert rows_of(counting.shared_vocabulary(a, b), "word", "count") == [("x", 3), ("z", 2)]
    log = counting.word_count_changelog(a)
    assert rows_of(log, "word", "count") == [("x", 1), ("x", 2), ("y", 1), ("y", 2), ("z", 1)]
    shared_log = counting.shared_vocabulary_changelog(a, b)
    assert rows_of(shared_log, "side", "offset", "position", "word", "count") == [
        ("a", 1, 1, "z", 2), ("b", 0, 0, "x", 3)]


def test_repeated_rows_count_once(spark):
    t = wire(spark, [(None, "a b", 0, 0), (None, "a b", 0, 0), (None, "a b", 0, 1)])
    assert rows_of(counting.word_count(t), "word", "count") == [("a", 2), ("b", 2)]


def test_changelog_laws_on_dirty_topic(spark, data_root):
    d = os.path.join(data_root, "odd")
    log = words.word_count_changelog(spark, d).collect()
    final = {r["word"]: r["count"] for r in words.word_count(spark, d).collect()}
    per_word = collections.defaultdict(list)
    for r in log:
        per_word[r["word"]].append(r["count"])
    assert {w: max(c) for w, c in per_word.items()} == final
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in per_word.values())


def test_count_changelog_order(spark):
    t = wire(spark, [("k", "v", 0, 5, 100), ("k", "v", 1, 0, 50), ("k", None, 0, 6, 10), ("j", "v", 0, 7, 100)])
    assert rows_of(counting.count_changelog(t), "partition", "offset", "key", "count") == [
        (0, 5, "k", 2), (0, 7, "j", 1), (1, 0, "k", 1)]


def test_snapshot_matches_brute_force(spark, data_root):
    path = os.path.join(data_root, "odd", "count_updates.parquet")
    decide = {}
    for r in pq.read_table(path).to_pylist():
        v = r["value"]
        if r["key"] is None or (v is not None and len(v) != 8):
            continue
        k = (r["key"].decode("utf-8", "replace"), r["partition"])
        if k not in decide or r["offset"] > decide[k][0]:
            decide[k] = (r["offset"], None if v is None else int.from_bytes(v, "big", signed=True), r["timestamp"])
    best = {}
    for (w, p), (off, cnt, ts) in decide.items():
        if w not in best or (ts, p) > (best[w][3], best[w][1]):
            best[w] = (cnt, p, off, ts)
    expected = sorted((w, c, p, o) for w, (c, p, o, _) in best.items() if c is not None)
    got = rows_of(records.count_snapshot(spark, os.path.join(data_root, "odd")), "word", "count", "partition", "offset")
    assert got == expected


def test_upsert_adds_new_counts(spark):
    stored = spark.createDataFrame([("a", 5), ("b", 1)], "word string, count long")
    new = spark.createDataFrame([("b", 2), ("c", 3)], "word string, count long")
    assert rows_of(counting.word_count_upsert(stored, new), "word", "count", "changed") == [
        ("a", 5, False), ("b", 3, True), ("c", 3, True)]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, count long")
    assert rows_of(counting.top_words(counts, 3), "rank", "word", "count") == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_sketches_meet_their_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    exact = {r["word"]: r["count"] for r in words.word_count(spark, d).collect()}
    n = sum(exact.values())
    est = {r["word"]: r["estimate"] for r in words.approx_word_count(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(est[w] >= c for w, c in exact.items())
    assert sum(est[w] - c > 0.001 * n for w, c in exact.items()) <= 0.01 * len(exact)
    top = {r["word"]: r["estimate"] for r in words.approx_top_words(spark, d).collect()}
    assert len(top) <= 100
    assert all(w in top for w, c in exact.items() if c > n / 100)
    assert all(abs(top[w] - exact[w]) <= 0.001 * n for w in top)
    distinct = {r["partition"]: r["distinct_words"] for r in words.approx_distinct_words(spark, d).collect()}
    assert abs(distinct[None] - len(exact)) <= 0.02 * len(exact)


def test_chunked_replay_equals_whole_groups(spark, data_root):
    """Replays in 60-second chunks equal replays in one chunk."""
    d = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(d, "text_lines.parquet"))
    cols = ("partition", "offset", "position", "word", "count")
    assert rows_of(counting.word_count_changelog(lines, chunk_seconds=10**9), *cols) == \
        rows_of(counting.word_count_changelog(lines), *cols)
    pairs = spark.read.parquet(os.path.join(d, "pairs_left.parquet"))
    cols = ("partition", "offset", "key", "count")
    assert rows_of(counting.count_changelog(pairs, chunk_seconds=10**9), *cols) == \
        rows_of(counting.count_changelog(pairs), *cols)
    a, b = (spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in ("vocab_a", "vocab_b"))
    cols = ("side", "partition", "offset", "position", "word", "count")
    assert rows_of(counting.shared_vocabulary_changelog(a, b, chunk_seconds=10**9), *cols) == \
        rows_of(counting.shared_vocabulary_changelog(a, b), *cols)


def test_table_wide_numbering(spark):
    from pyspark.sql import functions as F

    from keyedflow.operators.ordering import offset_chunk, running_sums

    df = spark.range(0, 5000).select((F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"))
    order, chunks = ["partition", "offset"], [F.col("partition"), offset_chunk("offset", 700)]
    expected = sorted(range(1, 5001))
    rows = running_sums(df, [], order, chunks, {"n": F.lit(1)}).collect()
    ranked = sorted(rows, key=lambda r: (r["partition"], r["offset"]))
    assert [r["n"] for r in ranked] == expected


def test_distinct_words_sketch_is_close(spark, data_root):
    from keyedflow.operators import sketches

    d = os.path.join(data_root, "odd")
    toks = words._tokens(spark, d)
    exact = {r["partition"]: r["distinct_words"] for r in sketches.distinct_words(toks, exact=True).collect()}
    approx = {r["partition"]: r["distinct_words"] for r in sketches.distinct_words(toks).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.02 * exact[p] for p in exact)


def test_common_phrases_match_brute_force(spark, data_root):
    from collections import Counter

    import regex

    lines = spark.read.parquet(os.path.join(data_root, "odd", "text_lines.parquet"))
    records = {(r["partition"], r["offset"]): r["value"] for r in lines.collect() if r["value"] is not None}
    pairs = Counter()
    for value in records.values():
        found = regex.findall(r"[\p{L}\p{M}\p{N}_]+", value.decode("utf-8", "replace").lower())
        pairs.update(zip(found, found[1:]))
    total, begins, ends = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        begins[a] += n
        ends[b] += n
    for min_count, min_lift in ((10, 10), (2, 1.5)):
        want = sorted((a, b, n) for (a, b), n in pairs.items()
                      if n >= min_count and n * total >= min_lift * begins[a] * ends[b])
        got = counting.common_phrases(lines, min_count, min_lift)
        assert rows_of(got, "first_word", "second_word", "count") == want
    assert want
    for r in got.collect():
        assert abs(r["lift"] - r["count"] * total / (begins[r["first_word"]] * ends[r["second_word"]])) < 1e-9 * r["lift"]


def test_phrases_of_few_words(spark):
    lines = wire(spark, [(None, t, 0, i) for i, t in enumerate(["Go, go on", "", "one", None, "..."])])
    got = rows_of(counting.common_phrases(lines, 1, 0), "first_word", "second_word", "count")
    assert got == [("go", "go", 1), ("go", "on", 1)]
    assert counting.common_phrases(lines.where("false")).count() == 0


def test_records_without_time_are_counted_in_blocks(spark):
    """Untimed records share one timestamp; their running count still follows partition and offset."""
    from pyspark.sql import functions as F

    from keyedflow.operators.ordering import record_chunks, running_sums

    no_time = -int(EPOCH.timestamp() * 1000) - 1
    rows = [("k", "v", p, o, no_time + (0 if o % 5 else o - 10)) for p in range(3) for o in range(40)]
    records = counting.kept_records(wire(spark, rows))
    order = ["timestamp", "partition", "offset"]
    got = running_sums(records, ["key"], order, record_chunks(size=7), {"count": F.lit(1)}).orderBy(*order).collect()
    assert [r["count"] for r in got] == list(range(1, 121))


def test_chunks_are_as_long_as_the_records_allow(spark):
    from keyedflow.operators.ordering import chunk_length

    # A record a minute for 64 minutes, and 20 without a time.
    no_time = -int(EPOCH.timestamp() * 1000) - 1
    lines = wire(spark, [(None, "a b a", 0, i, i * 60_000) for i in range(64)] + [(None, "b", 1, i, no_time) for i in range(20)])
    assert chunk_length(lines, most=1) == 60
    assert chunk_length(lines, most=4) == 240
    assert chunk_length(lines, most=15) == 240
    assert chunk_length(lines.limit(0)) == 60
    cols = ("partition", "offset", "position", "word", "count")
    whole = rows_of(counting.word_count_changelog(lines), *cols)
    assert whole == rows_of(counting.word_count_changelog(lines, chunk_seconds=60), *cols)
    assert max(r[-1] for r in whole) == 128
    cols = ("side", *cols)
    assert rows_of(counting.shared_vocabulary_changelog(lines, lines), *cols) == \
        rows_of(counting.shared_vocabulary_changelog(lines, lines, chunk_seconds=60), *cols)
