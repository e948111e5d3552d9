import struct

from pyspark.sql import functions as F

from keyedflow.functions.payloads import long_error, long_from_bytes, long_hex, long_to_bytes
from keyedflow.operators.payloads import console_lines, text_payloads
from tests.conftest import wire

VALUES = [0, 258, -1, 9223372036854775807, -9223372036854775808]
HEXES = ["0000000000000000", "0000000000000102", "FFFFFFFFFFFFFFFF", "7FFFFFFFFFFFFFFF", "8000000000000000"]


def test_long_codec_golden(spark):
    df = spark.createDataFrame([(struct.pack(">q", v),) for v in VALUES] + [(None,), (b"\x01\x02\x03\x04",), (b"",)],
                               "b binary")
    rows = df.select(long_from_bytes("b").alias("n"), long_error("b").alias("e"),
                     long_hex(long_from_bytes("b")).alias("h"),
                     F.hex(long_to_bytes(long_from_bytes("b"))).alias("back")).collect()
    for r, v, h in zip(rows, VALUES, HEXES):
        assert (r["n"], r["e"], r["h"], r["back"]) == (v, None, h, h)
    assert (rows[5]["n"], rows[5]["e"]) == (None, None)
    assert (rows[6]["n"], rows[6]["e"]) == (None, "bad length")
    assert (rows[7]["n"], rows[7]["e"]) == (None, "bad length")


def test_text_payload_round_trip(spark):
    # Made-up values, one deliberately invalid UTF-8.
    t = wire(spark, [(None, b"a\xff", 0, 0), (None, "héllo", 0, 1), (None, None, 0, 2), (None, b"", 0, 3)])
    rows = {r["offset"]: r for r in text_payloads(t).collect()}
    assert rows[0]["value_text"] == "a�" and rows[0]["round_hex"] == "61EFBFBD" and rows[0]["valid"] is False
    assert rows[1]["round_hex"] == "héllo".encode().hex().upper() and rows[1]["valid"] is True
    assert rows[2]["value_text"] is None and rows[2]["valid"] is None
    assert rows[3]["value_text"] == "" and rows[3]["round_hex"] == ""


def test_console_lines(spark):
    t = wire(spark, [("x", struct.pack(">q", -5), 0, 0), (None, struct.pack(">q", 7), 0, 1),
                     ("y", b"12", 0, 2), ("z", None, 0, 3)])
    got = {r["offset"]: r["line"] for r in console_lines(t, "wc").collect()}
    assert got == {0: "[wc]: x, -5", 1: "[wc]: null, 7", 2: "[wc]: y, null", 3: "[wc]: z, null"}
