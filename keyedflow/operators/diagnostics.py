"""Topic health checks: partition summaries, hot keys, late records, producer
retries and line classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import has_word_char, is_blank, is_utf8, utf8_text
from keyedflow.operators.ordering import NO_TIME_MICROS, offset_chunk
from keyedflow.sources.topics import distinct_records


def no_time(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c) == NO_TIME_MICROS


def partition_offsets(topics: Sequence[DataFrame]) -> DataFrame:
    """One row per (topic, partition): offset range, records, gaps, redelivered
    rows, time range without the no-time marker, and untimed records."""
    rows = None
    for t in topics:
        part = t.select("topic", "partition", "offset", "timestamp")
        rows = part if rows is None else rows.unionByName(part)
    per_offset = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("timestamp").alias("timestamp"))
    timed = F.when(~no_time("timestamp"), F.col("timestamp"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.min(timed).alias("min_time"), F.max(timed).alias("max_time"),
        F.count_if(no_time("timestamp")).alias("untimed"),
    ).select("topic", "partition", "first_offset", "last_offset", "records",
             (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
             "redelivered", "min_time", "max_time", "untimed")


def hot_keys(topic: DataFrame, threshold: float = 0.01) -> DataFrame:
    """key, records, share, partitions for key groups (null key = keyless records)
    holding at least ``threshold`` of all records."""
    recs = distinct_records(topic, ["key"])
    per_key = recs.groupBy("key").agg(F.count(F.lit(1)).alias("records"),
                                      F.count_distinct("partition").alias("partitions"))
    total = recs.agg(F.count(F.lit(1))).scalar()
    share = (F.col("records") / total).cast("double")
    return per_key.where(share >= threshold) \
        .select(utf8_text("key").alias("key"), "records", share.alias("share"), "partitions")


def running_max_before(df: DataFrame, group: Sequence[str], order: Sequence[str], chunks: Sequence[Column],
                       value: str, name: str) -> DataFrame:
    """Add ``name`` = max of ``value`` over the rows of the same group strictly
    before this one in ``order``; chunked like the running sums, so one large
    group (a whole topic partition) is spread over many tasks."""
    group = list(group)
    cn = [f"_chunk{i}" for i in range(len(chunks))]
    d = df.select("*", *[c.alias(n) for c, n in zip(chunks, cn)])
    w_in = Window.partitionBy(*group, *cn).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.select("*", F.max(value).over(w_in).alias("_in"))
    chunk_max = inner.groupBy(*group, *cn).agg(F.max(value).alias("_cm"))
    w_b = Window.partitionBy(*group).orderBy(*cn).rowsBetween(Window.unboundedPreceding, -1)
    base = chunk_max.select(*group, *cn, F.max("_cm").over(w_b).alias("_base"))
    cond = [inner[k].eqNullSafe(base[k]) for k in group + cn]
    j = inner.join(base, cond, "inner").select(inner["*"], base["_base"])
    return j.select(*df.columns, F.greatest("_in", "_base").alias(name))


def record_lateness(topics: Sequence[DataFrame], chunk_size: int = 100_000) -> DataFrame:
    """topic, partition, offset, timestamp, lateness: seconds by which each record's
    time trails the greatest time of earlier offsets in its partition (null for a
    partition's first record, negative when it is the newest so far)."""
    rows = None
    for t in topics:
        r = distinct_records(t, ["timestamp"])
        rows = r if rows is None else rows.unionByName(r)
    rows = rows.withColumn("_us", F.unix_micros("timestamp"))
    hi = running_max_before(rows, ["topic", "partition"], ["offset"], [offset_chunk("offset", chunk_size)],
                            "_us", "_high")
    return hi.select("topic", "partition", "offset", "timestamp",
                     ((F.col("_high") - F.col("_us")) / F.lit(1e6)).cast("double").alias("lateness"))


def late_records(topics: Sequence[DataFrame], grace_seconds: int = 86_340, chunk_size: int = 100_000) -> DataFrame:
    """topic, partition, offset, timestamp, lateness for records whose time trails
    the greatest earlier time of their partition by more than the grace period."""
    return record_lateness(topics, chunk_size).where(F.col("lateness") > grace_seconds)


def retry_duplicates(topic: DataFrame) -> DataFrame:
    """partition, offset, first_offset, copies for records repeating an earlier
    record of their partition (equal key, value and timestamp; null equals null).

    Key, value and timestamp are compared by their SHA-256 digest, so no payload is shuffled.
    Groups are found by an aggregate (partial per task, so a large group is
    combined before the shuffle), and only groups of two or more are joined back.
    """
    # The lengths keep null apart from empty, and tell where the key ends.
    head = F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("null"))
                              for c in (F.octet_length("key"), F.octet_length("value"), F.unix_micros("timestamp"))], F.lit(""))
    content = F.concat(F.encode(head, "UTF-8"), *[F.coalesce(c, F.lit(b"")) for c in (F.col("key"), F.col("value"))])
    recs = distinct_records(topic.select("topic", "partition", "offset", F.sha2(content, 256).alias("digest")), ["digest"])
    groups = recs.groupBy("partition", "digest").agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)
    return recs.join(groups, ["partition", "digest"]).where(F.col("offset") != F.col("first_offset")) \
        .select("partition", "offset", "first_offset", "copies")


def line_class(value: Column | str) -> Column:
    """Class of a text-line payload: null, empty, invalid, blank, no_words or ok."""
    v = F.col(value) if isinstance(value, str) else value
    text = utf8_text(v)
    return (F.when(v.isNull(), F.lit("null"))
            .when(F.octet_length(v) == 0, F.lit("empty"))
            .when(~is_utf8(v), F.lit("invalid"))
            .when(is_blank(text), F.lit("blank"))
            .when(~has_word_char(text), F.lit("no_words"))
            .otherwise(F.lit("ok")))


def classified_lines(topic: DataFrame) -> DataFrame:
    """Distinct records with their payload class: partition, offset, key, value, class."""
    recs = distinct_records(topic, ["key", "value", "timestamp"])
    return recs.select("topic", "partition", "offset", "timestamp", "key", "value", line_class("value").alias("class"))


def line_quality(topic: DataFrame) -> DataFrame:
    """partition, class, records: payload classes counted per partition."""
    return classified_lines(topic).groupBy("partition", "class").agg(F.count(F.lit(1)).alias("records"))
