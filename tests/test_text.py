import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyedflow.functions.text import tokenize, utf8_text, is_utf8

GOLDEN = [
    ("Hello hello, WORLD", ["hello", "hello", "world"]),
    (" lead", ["", "lead"]),
    ("trail!", ["trail"]),
    ("", [""]),
    ("!!!", []),
    ("a_b 4x-y", ["a_b", "4x", "y"]),
    ("don't", ["don", "t"]),
    ("Café été", ["caf", "t"]),
    ("Élan", ["", "lan"]),
    ("a\nb\n", ["a", "b"]),
]


def split_like_java(line: str) -> list[str]:
    """Lower-case, split on runs of non-[A-Za-z0-9_], keep a leading empty
    token, drop trailing ones; an empty line gives one empty token."""
    if line == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", line.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_of(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    return {r["i"]: r["t"] for r in df.select("i", tokenize("s").alias("t")).collect()}


def test_golden_tokens(spark):
    got = tokens_of(spark, [g[0] for g in GOLDEN])
    for i, (_, expected) in enumerate(GOLDEN):
        assert got[i] == expected, GOLDEN[i]


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(F.explode(tokenize("s"))).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aBz09_ -,.!'\t\n\réÉ", max_size=12), min_size=1, max_size=20))
def test_tokens_match_java_split(spark, lines):
    got = tokens_of(spark, lines)
    for i, line in enumerate(lines):
        assert got[i] == split_like_java(line), line


def test_utf8_decoding_replaces_invalid_bytes(spark):
    # Made-up bytes, one value deliberately invalid UTF-8.
    df = spark.createDataFrame([(b"a\xff",), (b"ok",), (b"",), (None,)], "v binary")
    rows = df.select(utf8_text("v").alias("t"), is_utf8("v").alias("ok")).collect()
    assert rows[0]["t"] == "a�" and rows[0]["ok"] is False
    assert rows[1]["t"] == "ok" and rows[1]["ok"] is True
    assert rows[2]["t"] == "" and rows[2]["ok"] is True
    assert rows[3]["t"] is None and rows[3]["ok"] is None
