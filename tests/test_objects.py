import json
import os

import pyarrow.parquet as pq

from keyedflow.operators.objects import json_export, json_ingest, key_id_mismatch, object_latest
from tests.conftest import wire

# Made-up payloads for the test; REJECTED holds deliberately malformed ones.
GOLDEN = [
    ('{"id":"1","name":"a"}', ("1", "a")),
    ('{"id":"1"}', ("1", None)),
    ("{}", (None, None)),
    ('{"id":7,"name":true}', ("7", "true")),
    ('{"id":"1","id":"2"}', ("2", None)),
    ('{"id":"1"} x', ("1", None)),
]
REJECTED = ['{"id":"1","x":2}', '{"id":{"a":1}}', '{"id":[1]}', '{"id":', "{'id':'1'}", '[{"id":"1"}]',
            "null", "", None, b"\xff{}", "5"]


class Reject(Exception):
    pass


def strict_reader(payload: bytes | None):
    """Brute-force model of a strict object reader: the (id, name) it returns for a payload."""
    if not payload:
        raise Reject()
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        raise Reject()

    def no_constants(_):
        raise Reject()

    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=no_constants)
    try:
        value, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        raise Reject()
    if not (isinstance(value, tuple) and value[0] == "obj"):
        raise Reject()
    fields = {}
    for k, v in value[1]:
        if k not in ("id", "name") or isinstance(v, (tuple, list)):
            raise Reject()
        fields[k] = v
    out = []
    for k in ("id", "name"):
        v = fields.get(k)
        out.append(None if v is None else ("true" if v is True else "false" if v is False else
                                           v if isinstance(v, str) else repr(v)))
    return tuple(out)


def test_ingest_golden(spark):
    rows = [(None, p, 0, i) for i, (p, _) in enumerate(GOLDEN)] + \
           [(None, p, 1, i) for i, p in enumerate(REJECTED)]
    got = {(r["partition"], r["offset"]): r for r in json_ingest(wire(spark, rows)).collect()}
    for i, (_, expected) in enumerate(GOLDEN):
        r = got[(0, i)]
        assert r["accepted"] and (r["id"], r["name"]) == expected and r["error"] is None
    for i, p in enumerate(REJECTED):
        r = got[(1, i)]
        assert r["accepted"] is False and r["id"] is None and r["name"] is None and r["error"], p


def test_ingest_matches_strict_reader_on_dirty_topic(spark, data_root):
    path = os.path.join(data_root, "odd", "object_records.parquet")
    table = pq.read_table(path).to_pylist()
    expected = {}
    for r in table:
        try:
            expected[(r["partition"], r["offset"])] = (True,) + strict_reader(r["value"])
        except Reject:
            expected[(r["partition"], r["offset"])] = (False, None, None)
    got = {(r["partition"], r["offset"]): (r["accepted"], r["id"], r["name"])
           for r in json_ingest(spark.read.parquet(path)).collect()}
    assert got.keys() == expected.keys()
    bad = []
    for k, e in expected.items():
        g = got[k]
        if g[0] != e[0]:
            bad.append((k, g, e))
        elif e[0]:
            for gv, ev in zip(g[1:], e[1:]):
                if gv != ev and not _same_number(gv, ev):
                    bad.append((k, g, e))
    assert not bad, bad[:5]


def _same_number(a, b):
    try:
        return float(a) == float(b)
    except (TypeError, ValueError):
        return False


def test_export_is_canonical_and_ingests_back(spark):
    names = ['plain', 'quote " and \\ back', "ctl \n\t\r\b\f \x01 end", "é ✓", None]
    rows = [(None, json.dumps({"id": str(i), "name": n}), 0, i) for i, n in enumerate(names)] + [(None, "bad", 0, 99)]
    ingested = json_ingest(wire(spark, rows))
    out = {r["offset"]: r["payload"] for r in json_export(ingested).collect()}
    assert out[99] == "null"
    assert out[0] == '{"id":"0","name":"plain"}'
    assert out[2] == '{"id":"2","name":"ctl \\n\\t\\r\\b\\f \\u0001 end"}'
    assert out[4] == '{"id":"4","name":null}'
    again = {r["offset"]: (r["id"], r["name"]) for r in
             json_ingest(wire(spark, [(None, out[i], 0, i) for i in range(len(names))])).collect()}
    assert again == {i: (str(i), n) for i, n in enumerate(names)}


def test_latest_version_and_mismatch(spark):
    # Made-up object versions for the test.
    rows = [("1", '{"id":"1","name":"old"}', 0, 0, 1000), ("1", '{"id":"1","name":"new"}', 0, 1, 2000),
            ("07", '{"id":"7","name":"x"}', 1, 0, 500), (None, '{"id":"9"}', 1, 1, 0), ("2", "oops", 1, 2, 9)]
    t = wire(spark, rows)
    latest = {r["id"]: (r["name"], r["versions"], r["offset"]) for r in object_latest(t).collect()}
    assert latest == {"1": ("new", 2, 1), "7": ("x", 1, 0), "9": (None, 1, 1)}
    mism = sorted((r["partition"], r["offset"], r["key"], r["id"]) for r in key_id_mismatch(t).collect())
    assert mism == [(1, 0, "07", "7"), (1, 1, None, "9")]


def test_latest_versions_match_brute_force(spark, data_root):
    path = os.path.join(data_root, "odd", "object_records.parquet")
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["partition"], r["offset"])] = r
    latest = {}
    for (p, o), r in seen.items():
        try:
            oid, name = strict_reader(r["value"])
        except Reject:
            continue
        if oid is None:
            continue
        rank = (r["timestamp"], p, o)
        versions = latest.get(oid, (None, None, 0))[2] + 1
        if oid not in latest or rank > latest[oid][0]:
            latest[oid] = (rank, name, versions)
        else:
            latest[oid] = (latest[oid][0], latest[oid][1], versions)
    got = {r["id"]: ((r["timestamp"], r["partition"], r["offset"]), r["name"], r["versions"])
           for r in object_latest(spark.read.parquet(path)).collect()}
    assert got.keys() == latest.keys()
    for oid, (rank, name, versions) in latest.items():
        g = got[oid]
        assert g[0][1:] == rank[1:] and g[2] == versions and (g[1] == name or _same_number(g[1], name)), oid


def test_normalise_laws(spark, data_root):
    from keyedflow.operators.objects import json_normalize

    path = os.path.join(data_root, "odd", "object_records.parquet")
    src = spark.read.parquet(path)
    clean = json_normalize(src)
    original = {(r["partition"], r["offset"]): (r["id"], r["name"]) for r in json_ingest(src).collect() if r["accepted"]}
    rows = clean.collect()
    assert {(r["partition"], r["offset"]) for r in rows} == original.keys()
    again = wire(spark, [(r["key"], r["payload"], r["partition"], r["offset"]) for r in rows])
    reingested = {(r["partition"], r["offset"]): (r["id"], r["name"]) for r in json_ingest(again).collect()}
    assert reingested == original
    twice = {(r["partition"], r["offset"]): r["payload"] for r in json_normalize(again).collect()}
    assert twice == {(r["partition"], r["offset"]): r["payload"] for r in rows}


def test_mismatches_match_brute_force(spark, data_root):
    path = os.path.join(data_root, "odd", "object_records.parquet")
    expected = set()
    for r in pq.read_table(path).to_pylist():
        try:
            oid, _ = strict_reader(r["value"])
        except Reject:
            continue
        key = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        if key != oid:
            expected.add((r["partition"], r["offset"], key, oid))
    got = {(r["partition"], r["offset"], r["key"], r["id"]) for r in key_id_mismatch(spark.read.parquet(path)).collect()}
    assert got == expected


def test_numbers_keep_their_text(spark):
    payloads = ['{"id": -0, "name": 1e999}', '{"id": 0, "name": "Infinity"}', '{"id": 5, "id": -0, "name": -1e999}', '{"id": 12345678901234567890123, "name": "0"}']
    rows = json_ingest(wire(spark, [("k", p, 0, n) for n, p in enumerate(payloads)])).orderBy("offset").collect()
    assert [(r["id"], r["name"]) for r in rows] == [("-0", "1e999"), ("0", "Infinity"), ("-0", "-1e999"), ("12345678901234567890123", "0")]
