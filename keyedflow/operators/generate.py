"""Synthetic record tables: numbered records and random words.

Every value is a function of (seed, row number, letter position) through a
64-bit hash, so the output does not depend on how the rows are partitioned
or on which executor computes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_PREFIX = "This is record "
ALPHABET = 26


def _letter(seed: int, parts: list[Column], position: int, upper: bool) -> Column:
    """One letter, uniform over its 26 choices, from a hash of (seed, parts, position)."""
    h = F.xxhash64(F.lit(seed), *parts, F.lit(position))
    base = 65 if upper else 97
    return F.char(F.lit(base) + F.pmod(h, F.lit(ALPHABET)))


def random_word(seed: int, parts: list[Column], length: int) -> Column:
    """A word of ``length`` letters: the first upper case, the others lower case."""
    if length < 1:
        raise ValueError("length must be at least 1")
    return F.concat(*[_letter(seed, parts, p, p == 0) for p in range(length)])


def numbered_records(ids: DataFrame, i: str = "i") -> DataFrame:
    """i, key (always null), value = 'This is record i'."""
    return ids.select(F.col(i).cast("long").alias("i"), F.lit(None).cast("long").alias("key"),
                      F.concat(F.lit(RECORD_PREFIX), F.col(i).cast("string")).alias("value"))


def random_words(ids: DataFrame, length: int = 5, seed: int = 0, i: str = "i") -> DataFrame:
    """i, word: one random capitalised word of ``length`` letters per row number."""
    return ids.select(F.col(i).cast("long").alias("i"), random_word(seed, [F.col(i)], length).alias("word"))


SEND_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def random_keyed_pairs(ids: DataFrame, value_length: int = 5, seed: int = 0, side: str = "side", i: str = "i",
                       step_ms: int = 10, right_lag_ms: int = 1) -> DataFrame:
    """side, i, key, value, timestamp: one-letter keys with random capitalised
    values; record i of a side is sent at start + i * step, the right record
    ``right_lag_ms`` after the left one."""
    side_no = F.when(F.col(side) == "left", F.lit(0)).otherwise(F.lit(1))
    parts = [side_no, F.col(i)]
    key = _letter(seed, [*parts, F.lit(-1)], 0, True)
    sent_ms = F.lit(int(SEND_START.timestamp() * 1000)) + F.col(i) * step_ms \
        + F.when(side_no == 1, F.lit(right_lag_ms)).otherwise(F.lit(0))
    return ids.select(F.col(side).alias("side"), F.col(i).cast("long").alias("i"), key.alias("key"),
                      random_word(seed, parts, value_length).alias("value"),
                      F.timestamp_millis(sent_ms).alias("timestamp"))
