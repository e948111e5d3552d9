"""Routing records to partitions: the modulo partitioner and key hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import utf8_text
from keyedflow.sources.topics import distinct_records

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# An optionally signed run of ASCII digits, anchored at both ends of the text
# (\A and \z, so a trailing newline does not match).
DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"


def modulo_route(key_text: Column, n: int = 50) -> tuple[Column, Column]:
    """(target, error) of the modulo partitioner for a decoded key.

    A routable key is an optionally signed decimal integer that fits 32 bits and
    whose remainder (sign of the dividend, as Java's %) is not negative.
    """
    is_int = key_text.rlike(DECIMAL_INTEGER)
    digits = F.regexp_replace(key_text, r"^[+-]?0*", "")
    negative = key_text.startswith("-")
    small = F.length(digits) <= 10
    magnitude = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("long"))
    v = F.when(negative, -magnitude).otherwise(magnitude)
    in_range = small & (v >= INT_MIN) & (v <= INT_MAX)
    rem = (v % F.lit(n)).cast("int")
    error = (F.when(key_text.isNull(), F.lit("null key"))
             .when(~is_int, F.lit("not an integer"))
             .when(~in_range, F.lit("out of range"))
             .when(rem < 0, F.lit("negative partition")))
    target = F.when(error.isNull(), rem)
    return target, error


def modulo_partition(topic: DataFrame, n: int = 50, strict: bool = False) -> DataFrame:
    """partition, offset, key, target, error for every distinct record.

    With ``strict`` an unroutable key fails the job (through ``raise_error``
    in the routing expression, so no extra pass is needed) instead of being
    set aside with its error.
    """
    recs = distinct_records(topic, ["key"]).select("partition", "offset", utf8_text("key").alias("key"))
    target, error = modulo_route(F.col("key"), n)
    if strict:
        message = F.concat(F.lit("cannot route key "), F.coalesce(F.col("key"), F.lit("null")), F.lit(": "), error)
        target = F.when(error.isNull(), target).otherwise(F.raise_error(message).cast("int"))
    return recs.select("partition", "offset", "key", target.alias("target"), error.alias("error"))


def partition_balance(spark: SparkSession, routed: DataFrame, n: int = 50) -> DataFrame:
    """target, records, share for targets 0..n-1 (zeros included) and null (unroutable).

    The n targets are a generated dimension; the total is a scalar subquery,
    so no row of the data passes through the driver. Without records every share is 0.
    """
    counts = routed.groupBy("target").agg(F.count(F.lit(1)).alias("records"))
    targets = spark.range(n).select(F.col("id").cast("int").alias("target")) \
        .unionByName(spark.range(1).select(F.lit(None).cast("int").alias("target")))
    joined = targets.join(counts, targets["target"].eqNullSafe(counts["target"]), "left") \
        .select(targets["target"], F.coalesce(counts["records"], F.lit(0)).cast("long").alias("records"))
    total = routed.agg(F.count(F.lit(1))).scalar()
    return joined.select("target", "records", F.coalesce(F.try_divide("records", total), F.lit(0)).cast("double").alias("share"))


def hash_target(key: Column | str, spread: list[Column], n: int) -> Column:
    """Partition for a record: hash of the key bytes, or of ``spread`` when keyless."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.isNotNull(), F.pmod(F.xxhash64(k), F.lit(n))) \
        .otherwise(F.pmod(F.xxhash64(*spread), F.lit(n))).cast("int")


def key_partition(topic: DataFrame, n: int = 4) -> DataFrame:
    """partition, offset, key, target: equal keys share a target, keyless records spread by position."""
    recs = distinct_records(topic, ["key"])
    return recs.select("partition", "offset", utf8_text("key").alias("key"),
                       hash_target("key", [F.col("partition"), F.col("offset")], n).alias("target"))
