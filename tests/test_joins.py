import os

import pyarrow.parquet as pq

from keyedflow.operators.joins import pair_count_per_key, windowed_pair_join
from keyedflow.plans import pairs
from tests.conftest import rows_of, wire


def test_bounds_and_nulls(spark):
    left = wire(spark, [("G", "l0", 0, 0, 0), ("G", "l1", 0, 1, 1000), (None, "ln", 0, 2, 0), ("N", None, 0, 3, 0)])
    right = wire(spark, [("G", "lo", 0, 0, -30000), ("G", "out", 0, 1, -30001), ("G", "hi", 0, 2, 31000),
                         ("G", "far", 0, 3, 31001), (None, "rn", 0, 4, 0), ("N", "rv", 0, 5, 0)])
    assert rows_of(windowed_pair_join(left, right), "key", "value") == [("l0-lo", "G"), ("l1-hi", "G")]


def test_only_equal_keys_pair(spark):
    left = wire(spark, [("G", "qwe", 0, 0, 0), ("J", "rty", 0, 1, 0)])
    right = wire(spark, [("Y", "vcz", 0, 0, 0), ("G", "yui", 0, 1, 0)])
    assert rows_of(windowed_pair_join(left, right), "key", "value") == [("qwe-yui", "G")]


def brute_force_pairs(left_path, right_path):
    def side(path):
        recs = {}
        for r in pq.read_table(path).to_pylist():
            if r["key"] is not None and r["value"] is not None:
                recs[(r["partition"], r["offset"])] = (r["key"].decode("utf-8", "replace"),
                                                       r["value"].decode("utf-8", "replace"), r["timestamp"])
        return recs
    left, right = side(left_path), side(right_path)
    by_key = {}
    for pos, (k, v, ts) in right.items():
        by_key.setdefault(k, []).append((pos, v, ts))
    out = []
    for lpos, (k, lv, lts) in left.items():
        for rpos, rv, rts in by_key.get(k, []):
            if abs((lts - rts).total_seconds()) <= 30:
                out.append((lpos[0], lpos[1], rpos[0], rpos[1], f"{lv}-{rv}", k))
    return sorted(out)


def test_join_matches_brute_force_on_dirty_topics(spark, data_root):
    d = os.path.join(data_root, "odd")
    expected = brute_force_pairs(os.path.join(d, "pairs_left.parquet"), os.path.join(d, "pairs_right.parquet"))
    got = rows_of(pairs.windowed_pair_join(spark, d), "left_partition", "left_offset", "right_partition",
                  "right_offset", "key", "value")
    assert got == expected
    by_key = {}
    for lp, lo, rp, ro, _, key in expected:
        by_key.setdefault(key, []).append(((lp, lo), (rp, ro)))
    counts = sorted((k, len(p), len({x for x, _ in p}), len({y for _, y in p})) for k, p in by_key.items())
    columns = ("key", "pairs", "left_records", "right_records")
    sides = [spark.read.parquet(os.path.join(d, f"pairs_{side}.parquet")) for side in ("left", "right")]
    for chunk_seconds in (7, 3_600):
        assert rows_of(pair_count_per_key(*sides, chunk_seconds=chunk_seconds), *columns) == counts


def test_plan_has_no_cartesian_product_or_python(spark, data_root):
    plan = pairs.windowed_pair_join(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
