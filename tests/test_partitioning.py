from keyedflow.operators.partitioning import key_partition, modulo_partition, partition_balance
from tests.conftest import wire

# Made-up keys for the test, many deliberately unroutable.
CASES = [("0", 0, None), ("50", 0, None), ("-50", 0, None), ("49", 49, None), ("123", 23, None),
         ("+7", 7, None), ("007", 7, None), ("-7", None, "negative partition"), (" 7", None, "not an integer"),
         ("1.5", None, "not an integer"), ("G", None, "not an integer"), ("", None, "not an integer"),
         ("2147483648", None, "out of range"), ("-2147483648", None, "negative partition"),
         ("2147483647", 2147483647 % 50, None), ("7\n", None, "not an integer"), (None, None, "null key")]


def test_modulo_golden(spark):
    t = wire(spark, [(k, "v", 0, i) for i, (k, _, _) in enumerate(CASES)])
    got = {r["offset"]: (r["target"], r["error"]) for r in modulo_partition(t).collect()}
    for i, (k, target, err) in enumerate(CASES):
        assert got[i] == (target, err), k


def test_balance_covers_every_target(spark):
    t = wire(spark, [(str(i), "v", 0, i) for i in range(120)] + [("x", "v", 1, 0)])
    rows = {r["target"]: (r["records"], r["share"]) for r in partition_balance(spark, modulo_partition(t)).collect()}
    assert len(rows) == 51 and rows[None][0] == 1
    assert sum(r[0] for r in rows.values()) == 121 and abs(sum(r[1] for r in rows.values()) - 1) < 1e-9
    assert rows[0][0] == 3 and rows[49][0] == 2


def test_key_partition_groups_keys_and_spreads_keyless(spark):
    rows = [("k%d" % (i % 7), "v", i % 3, i) for i in range(300)] + [(None, "v", 0, 1000 + i) for i in range(800)]
    got = key_partition(wire(spark, rows), 4).collect()
    by_key = {}
    for r in got:
        if r["key"] is not None:
            by_key.setdefault(r["key"], set()).add(r["target"])
    assert all(len(v) == 1 for v in by_key.values())
    keyless = [r["target"] for r in got if r["key"] is None]
    assert max(keyless.count(t) for t in range(4)) <= 2 * len(keyless) / 4


def test_strict_routing_fails_on_unroutable_keys(spark):
    import pytest

    ok = wire(spark, [("7", "v", 0, 0), ("123", "v", 0, 1)])
    assert sorted(r["target"] for r in modulo_partition(ok, strict=True).collect()) == [7, 23]
    bad = wire(spark, [("7", "v", 0, 0), ("-7", "v", 0, 1)])
    with pytest.raises(Exception, match="cannot route key -7: negative partition"):
        modulo_partition(bad, strict=True).collect()
