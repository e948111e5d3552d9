"""Randomised round trips of the payload codecs."""

import json
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyedflow.functions.payloads import long_from_bytes, long_hex, long_to_bytes
from keyedflow.operators.objects import json_export, json_ingest
from tests.conftest import wire


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=50))
def test_long_codec_round_trip(spark, values):
    df = spark.createDataFrame([(i, struct.pack(">q", v)) for i, v in enumerate(values)], "i int, b binary")
    rows = df.select("i", long_from_bytes("b").alias("n"), long_hex(long_from_bytes("b")).alias("h"),
                     F.hex(long_to_bytes(long_from_bytes("b"))).alias("back")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["n"] == v and r["h"] == struct.pack(">q", v).hex().upper() == r["back"]


# Text drawn from all of Unicode except surrogates, plus the characters JSON must escape.
TEXT = st.text(alphabet=st.one_of(st.characters(blacklist_categories=("Cs",)),
                                  st.sampled_from(['"', "\\", "\n", "\t", "\x00", "\x1f", "\x7f"])), max_size=20)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=30))
def test_json_export_then_ingest_round_trip(spark, objects):
    # Made-up objects for the test, written with Python's own JSON encoder.
    rows = [(None, json.dumps({"id": i, "name": n}), 0, k) for k, (i, n) in enumerate(objects)]
    exported = json_export(json_ingest(wire(spark, rows))).collect()
    for r in exported:
        i, n = objects[r["offset"]]
        assert json.loads(r["payload"]) == {"id": i, "name": n}
    again = wire(spark, [(None, r["payload"], 0, r["offset"]) for r in exported])
    got = {r["offset"]: (r["id"], r["name"]) for r in json_ingest(again).collect()}
    assert got == dict(enumerate(objects))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.binary(max_size=12), st.text(max_size=8).map(lambda s: s.encode("utf-8", "surrogatepass"))),
                min_size=1, max_size=40))
def test_text_payload_decoding_matches_replacement_rule(spark, values):
    from keyedflow.operators.payloads import text_payloads

    # Made-up byte strings for the test, many deliberately invalid UTF-8.
    rows = text_payloads(wire(spark, [(None, v, 0, i) for i, v in enumerate(values)])).collect()
    for r in rows:
        raw = values[r["offset"]]
        expected = raw.decode("utf-8", "replace")
        assert r["value_text"] == expected
        assert r["round_hex"] == expected.encode("utf-8").hex().upper()
        try:
            raw.decode("utf-8")
            assert r["valid"] is True and r["round_hex"] == raw.hex().upper()
        except UnicodeDecodeError:
            assert r["valid"] is False
