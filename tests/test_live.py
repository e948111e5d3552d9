"""Jobs over streams the caller passes in: running on, restarted and retried, against plain Python."""

import datetime as dt
import os
import random
import re
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from keyedflow.functions.text import unicode_words
from keyedflow.streaming import live
from keyedflow.streaming.runner import finish
from tests.conftest import wire

START = dt.datetime(2024, 1, 1)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def deliver(df, into):
    """Add the rows to a source folder as one file."""
    df.coalesce(1).write.mode("append").parquet(into)


def stream(spark, source, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)


def test_words_are_counted_while_texts_arrive_and_after_a_restart(spark):
    schema, source, run = "lang string, text string", folder(), folder()
    rows = [("fr", "Café, l'été 4x!"), ("fr", "CAFÉ café"), (None, "été"), ("en", None), ("en", "?!"), ("ru", "Привет_мир привет")]

    def job(every=None):
        return live.count_words(stream(spark, source, schema), run, unicode_words("text"), {"lang": F.col("lang")}, every)

    deliver(spark.createDataFrame(rows[:2], schema), source)
    running = job("200 milliseconds")
    deadline = time.time() + 120
    for part in (rows[2:4], rows[4:5]):
        deliver(spark.createDataFrame(part, schema), source)
    while time.time() < deadline and not (os.path.exists(f"{run}/out/batch={0:012d}/_SUCCESS") and live.current_word_counts(spark, run).where("lang is null").count()):
        time.sleep(0.5)
    assert running.isActive
    running.stop()
    deliver(spark.createDataFrame(rows[5:], schema), source)
    finish(job())
    got = {(r["lang"], r["word"]): r["count"] for r in live.current_word_counts(spark, run).collect()}
    assert got == {("fr", "café"): 2, ("fr", "l"): 1, ("fr", "été"): 1, ("fr", "4x"): 1, ("fr", "café"): 1, (None, "été"): 1,
                   ("ru", "привет_мир"): 1, ("ru", "привет"): 1}


def test_purchases_get_the_latest_click_whatever_the_steps(spark):
    schema = "side string, id long, user long, ts timestamp, k long"
    rng = random.Random(8)
    events = [(rng.choice("pc"), n, rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(minutes=rng.randrange(600) + n * 20), rng.choice([None, 5, 6]))
              for n in range(160)]
    events += [("p", 900, 1, None, None), ("c", 901, 1, None, 1), events[5], events[6], ("c", 7, 1, START + dt.timedelta(minutes=500), 9),
               ("c", 8, 1, START + dt.timedelta(minutes=500), 1), ("p", 950, 1, START + dt.timedelta(minutes=500), None)]
    expected = []
    for side, purchase, user, ts, _ in events:
        if side == "p":
            clicks = [(t, n, -1 if k is None else k) for s, n, u, t, k in events if s == "c" and u == user and u is not None
                      and t is not None and ts is not None and ts - dt.timedelta(hours=3) <= t <= ts]
            best = max(clicks, default=(None, None, None))
            expected.append((purchase, best[1], None if best[2] == -1 else best[2]))
    # Arrival in order of time, shuffled within the grace of ten hours; the last events come in a step of their own.
    late = sorted(events, key=lambda e: (e[3] or START) + dt.timedelta(minutes=rng.randrange(590)))
    for steps in (1, 4):
        source, run = folder(), folder()
        for k in range(steps):
            deliver(spark.createDataFrame(late[k::1] if steps == 1 else late[k * len(late) // steps:(k + 1) * len(late) // steps], schema), source)
            both = [stream(spark, source, schema).where(f"side = '{side}'").select("id", "user", "ts", "k") for side in "pc"]
            finish(live.attribute(*both, run, "user", "ts", ["id", "k"], window_seconds=3 * 3600, grace_seconds=10 * 3600))
        got = live.attributed(spark, run, lambda p, c: [p["id"].alias("p"), c["id"].alias("c"), c["k"].alias("k")]).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str), steps


def test_a_restart_looks_up_the_pinned_table(spark):
    source, run, old, new = folder(), folder(), folder() + "/t", folder() + "/t"
    spark.createDataFrame([("7", "seven"), ("-1", None)], "id string, name string").write.parquet(old)
    spark.createDataFrame([("7", "changed"), ("8", "new")], "id string, name string").write.parquet(new)
    for table, users in ((old, [7, None, 7]), (new, [8, 7, -1])):
        deliver(spark.createDataFrame([(u,) for u in users], "user long"), source)
        finish(live.look_up(stream(spark, source, "user long"), table, run, F.col("user").cast("string"),
                            {"name": F.col("name"), "known": F.col("known")}))
    got = sorted((tuple(r) for r in live.looked_up(spark, run).collect()), key=str)
    assert got == sorted([(7, "seven", True)] * 3 + [(None, None, False), (8, None, False), (-1, None, True)], key=str)


def test_archive_keeps_each_record_once_over_steps_restart_and_retry(spark):
    source, run, day = folder(), folder(), 86_400_000
    steps = [[("a", "xy", 0, 0, 0), (None, None, 0, 1, day)], [("a", "xy", 0, 0, 0), ("b", "late", 0, 2, 10), ("b", "late", 0, 2, 10)], [("c", "z", 1, 0, -day)]]
    for rows in steps:
        df = wire(spark, rows)
        deliver(df, source)
        finish(live.archive(stream(spark, source, df.schema), run))
    expected = [("2023-12-31", 1, 1, 0, 0, 0, 0, 1), ("2024-01-01", 0, 2, 0, 2, 0, 0, 6), ("2024-01-02", 0, 1, 1, 1, 1, 1, 0)]

    def report():
        return sorted((str(r[0]), *tuple(r)[1:]) for r in live.archive_report(live.archived(spark, run)).collect())

    assert report() == expected
    # Without the mark of its end the last step counts as failed and runs again.
    for name in ("2", ".2.crc"):
        path = os.path.join(run, "checkpoint", "commits", name)
        if os.path.exists(path):
            os.remove(path)
    finish(live.archive(stream(spark, source, df.schema), run))
    assert report() == expected


def test_unicode_words_follow_the_categories(spark):
    texts = ["Ünï—çødé x_1 ½ Ⅷ", "हिन्दी शब्द", "a b\tc", "", "ß’s"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", unicode_words("t").alias("w")).collect()
    import regex
    for r in rows:
        assert Counter(r["w"]) == Counter(regex.findall(r"[\p{L}\p{M}\p{N}_]+", r["t"].lower())), re.escape(r["t"])
