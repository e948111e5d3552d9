"""Counting: words of text lines, records per key, the join of two word counts,
their changelog replays, top-k, and the table a counts changelog describes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.payloads import long_from_bytes
from keyedflow.functions.text import lowered_line, split_lowered, unicode_words, utf8_text
from keyedflow.operators.ordering import chunk_length, materialize, offset_chunk, record_chunks, running_sums
from keyedflow.sources.topics import distinct_records


def line_words(records: DataFrame, keep: tuple[str, ...] = (), value: str = "value",
               with_position: bool = False) -> DataFrame:
    """One row per token of each record's value: ``keep`` columns, [position,] word.

    The decoded, lower-cased line is projected first and split in the generator,
    so decoding and lower-casing run once per record.
    """
    lines = records.select(*keep, lowered_line(value).alias("_line"))
    toks = split_lowered("_line")
    if with_position:
        return lines.select(*keep, F.posexplode(toks).alias("position", "word")) \
            .withColumn("position", F.col("position").cast("int"))
    return lines.select(*keep, F.explode(toks).alias("word"))


def word_count(topic: DataFrame) -> DataFrame:
    """word, count over all distinct records of a text-line topic.

    Plan: de-duplicate records (one narrow shuffle on the record id), tokenize
    and explode in the same stage, then a partial + final hash aggregate on the
    word; the partial aggregate absorbs frequent words before the exchange.
    """
    words = line_words(distinct_records(topic.where(F.col("value").isNotNull()), ["value"]))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize_lines(topic: DataFrame) -> DataFrame:
    """partition, offset, position, token for every token of every distinct record."""
    recs = distinct_records(topic, ["value"])
    return line_words(recs, ("partition", "offset"), with_position=True) \
        .withColumnRenamed("word", "token")


def word_count_per_key(topic: DataFrame) -> DataFrame:
    """key, word, count over keyed distinct records."""
    recs = distinct_records(topic.where(F.col("key").isNotNull() & F.col("value").isNotNull()), ["key", "value"])
    words = line_words(recs.select(utf8_text("key").alias("key"), "value"), ("key",))
    return words.groupBy("key", "word").agg(F.count(F.lit(1)).alias("count"))


def kept_records(topic: DataFrame, columns: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Distinct records with a non-null key and value; key decoded as text."""
    present = topic.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return distinct_records(present, [*columns, "key"]).select(*columns, utf8_text("key").alias("key"))


def count_per_key(topic: DataFrame) -> DataFrame:
    """key, count of distinct records with non-null key and value."""
    return kept_records(topic, ()).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def count_changelog(topic: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """partition, offset, key, count: the key's running record count in
    (timestamp, partition, offset) order, one row per kept record."""
    order = ["timestamp", "partition", "offset"]
    out = running_sums(kept_records(topic), ["key"], order, record_chunks(chunk_seconds), {"count": F.lit(1)})
    return out.select("partition", "offset", "key", "count")


def stored_tokens(topic: DataFrame) -> DataFrame:
    """timestamp, partition, offset, tokens of each record, stored."""
    keep = ("timestamp", "partition", "offset")
    lines = distinct_records(topic, ["timestamp", "value"]).select(*keep, lowered_line("value").alias("_line"))
    return materialize(lines.select(*keep, split_lowered("_line").alias("tokens")), "record-tokens")


def each_token(records: DataFrame, keep: tuple[str, ...] = ("timestamp", "partition", "offset")) -> DataFrame:
    """``keep`` columns, position, word: one row per token of the stored records."""
    return records.select(*keep, F.posexplode("tokens").alias("position", "word"))


def word_count_changelog(topic: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """partition, offset, position, word, count: one update per token with the
    word's running count in (timestamp, partition, offset, position) order.

    The order is cut into chunks of ``chunk_seconds``, if not given as long as the records allow.
    """
    order = ["timestamp", "partition", "offset", "position"]
    records = stored_tokens(topic)
    chunks = record_chunks(chunk_seconds or chunk_length(records))
    out = running_sums(each_token(records), ["word"], order, chunks, {"count": F.lit(1)}, store=False)
    return out.select("partition", "offset", "position", "word", "count")


def both_sides(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of two tables in one, tagged side 'a' or 'b'."""
    return a.withColumn("side", F.lit("a")).unionByName(b.withColumn("side", F.lit("b")))


def shared_vocabulary(a: DataFrame, b: DataFrame) -> DataFrame:
    """word, count = count in a + count in b, for words present on both sides.

    Union form: both sides' tokens go through one partial + final aggregate with
    a per-side count, so there is a single exchange and no join of aggregates.
    """
    both = both_sides(line_words(distinct_records(a, ["value"])), line_words(distinct_records(b, ["value"])))
    per = both.groupBy("word").agg(F.count_if(F.col("side") == "a").alias("ca"),
                                   F.count_if(F.col("side") == "b").alias("cb"))
    return per.where((F.col("ca") > 0) & (F.col("cb") > 0)) \
        .select("word", (F.col("ca") + F.col("cb")).alias("count"))


def shared_vocabulary_changelog(a: DataFrame, b: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """side, partition, offset, position, word, count: after each token (in
    timestamp, side, partition, offset, position order) the sum of both running
    counts of its word, once both are positive."""
    records = both_sides(stored_tokens(a), stored_tokens(b))
    toks = each_token(records, ("timestamp", "side", "partition", "offset"))
    order = ["timestamp", "side", "partition", "offset", "position"]
    run = running_sums(toks, ["word"], order, record_chunks(chunk_seconds or chunk_length(records), "side"),
                       {"total": F.lit(1), "from_a": (F.col("side") == "a").cast("long")}, store=False)
    from_b = F.col("total") - F.col("from_a")
    return run.where((F.col("from_a") > 0) & (from_b > 0)) \
        .select("side", "partition", "offset", "position", "word", F.col("total").alias("count"))


def source_activity(topic: DataFrame) -> DataFrame:
    """key, day, records, tokens, distinct_words per source key and UTC day; keyless records form one source.

    Each record gives its tokens and one null, so one count per (key, day, token) holds all three
    numbers, and a busy source is spread over its tokens.
    """
    recs = distinct_records(topic, ["key", "timestamp", "value"])
    lines = recs.select(utf8_text("key").alias("key"), F.to_date("timestamp").alias("day"),
                        lowered_line("value").alias("line"))
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(split_lowered("line"), F.array().cast("array<string>")))
    per_word = lines.select("key", "day", F.explode(marked).alias("word")).groupBy("key", "day", "word") \
        .agg(F.count(F.lit(1)).alias("n"))
    in_text = F.col("word").isNotNull()
    return per_word.groupBy("key", "day").agg(
        F.sum(F.when(~in_text, F.col("n")).otherwise(0)).alias("records"),
        F.sum(F.when(in_text, F.col("n")).otherwise(0)).alias("tokens"), F.count("word").alias("distinct_words"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """rank, word, count of the k most frequent words (ties by word, code-point order).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a k-row merge;
    the rank window then runs over those k rows only.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def usable_count_updates(topic: DataFrame) -> DataFrame:
    """Records of a counts changelog that decide a word: non-null key, and a value
    that is a tombstone (null) or exactly 8 bytes. Columns: word, count
    (null for a tombstone), partition, offset, timestamp."""
    usable = distinct_records(topic.where(F.col("key").isNotNull()
                                          & (F.col("value").isNull() | (F.octet_length("value") == 8))),
                              ["timestamp", "key", "value"])
    return usable.select(utf8_text("key").alias("word"), long_from_bytes("value").alias("count"),
                         "partition", "offset", "timestamp")


def count_snapshot(topic: DataFrame) -> DataFrame:
    """word, count, partition, offset: the current table a counts changelog describes.

    Per (word, partition) the greatest offset decides; across partitions the
    latest deciding timestamp wins (ties: higher partition); a tombstone deletes.
    Both steps are ``max_by`` aggregates over structs, so a hot word is combined
    map-side and never gathered in one task.
    """
    u = usable_count_updates(topic)
    per_part = u.groupBy("word", "partition").agg(
        F.max_by(F.struct("count", "timestamp", "offset"), "offset").alias("d"))
    best = per_part.groupBy("word").agg(
        F.max_by(F.struct(F.col("d.count").alias("count"), F.col("partition"), F.col("d.offset").alias("offset")),
                 F.struct(F.col("d.timestamp"), F.col("partition"))).alias("w"))
    return best.where(F.col("w.count").isNotNull()) \
        .select("word", "w.count", "w.partition", "w.offset")


def word_count_upsert(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """word, count = stored + new, changed = word occurs in the new counts.

    A full outer join of two per-word tables that are both hash-partitioned on
    the word by their own aggregates, so neither side is shuffled again.
    """
    s = stored.select("word", F.col("count").alias("old"))
    n = new_counts.select("word", F.col("count").alias("new"))
    j = s.join(n, on="word", how="full_outer")
    return j.select("word", (F.coalesce("old", F.lit(0)) + F.coalesce("new", F.lit(0))).cast("long").alias("count"),
                    F.col("new").isNotNull().alias("changed"))


def update_feed(topic: DataFrame, commit_seconds: int = 30) -> DataFrame:
    """word, flushed_at, count, merged: the published changelog of a running
    word count whose updates are cached and flushed every ``commit_seconds`` of
    record time. ``merged`` is the number of token updates folded into the row.

    Tokens are counted per (word, interval) by a partial aggregate; the running
    total per word then runs over intervals, which are few per word (bounded by
    the time span, not the data volume).
    """
    recs = distinct_records(topic, ["timestamp", "value"])
    width = commit_seconds * 1_000_000
    toks = line_words(recs, ("timestamp",)).select(
        "word", F.floor(F.unix_micros("timestamp") / width).cast("long").alias("interval"))
    per = toks.groupBy("word", "interval").agg(F.count(F.lit(1)).alias("merged"))
    w = Window.partitionBy("word").orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("word", F.timestamp_micros((F.col("interval") + 1) * width).alias("flushed_at"),
                      F.sum("merged").over(w).alias("count"), "merged")


def counter_totals(topic: DataFrame, chunk_offsets: int = 100_000) -> DataFrame:
    """word, total, restarts of a counts topic whose counters lost their state from time to time.

    Per word and partition, in offset order, a count at or above the one before adds the difference; a lower
    one is a restart and adds itself. Producer retries, tombstones and values of other than 8 bytes are
    ignored. Each offset block is summed up as its first and last count, the rises and the restarts
    in between; the blocks are then joined in order, so no task holds a whole partition.
    """
    usable = distinct_records(topic.where(F.col("key").isNotNull() & (F.octet_length("value") == 8)), ["key", "value", "timestamp"])
    once = usable.groupBy("topic", "partition", "key", "value", "timestamp").agg(F.min("offset").alias("offset"))
    counts = once.select(utf8_text("key").alias("word"), "partition", "offset", long_from_bytes("value").alias("count"),
                         offset_chunk("offset", chunk_offsets).alias("chunk"))
    wide = lambda c: F.col(c).cast("decimal(38,0)")

    def rise(before: str, now: str) -> Column:
        return F.when(F.col(now) >= F.col(before), wide(now) - wide(before)).otherwise(wide(now))

    inside = Window.partitionBy("word", "partition", "chunk").orderBy("offset")
    steps = counts.withColumn("before", F.lag("count").over(inside))
    blocks = steps.groupBy("word", "partition", "chunk").agg(
        F.min_by("count", "offset").alias("first"), F.max_by("count", "offset").alias("last"),
        F.coalesce(F.sum(F.when(F.col("before").isNotNull(), rise("before", "count"))), F.lit(0)).alias("rises"),
        F.count_if(F.col("count") < F.col("before")).alias("restarts"))
    joined = blocks.withColumn("before", F.lag("last").over(Window.partitionBy("word", "partition").orderBy("chunk")))
    entry = F.when(F.col("before").isNull(), wide("first")).otherwise(rise("before", "first"))
    return joined.groupBy("word").agg(F.sum(F.col("rises") + entry).cast("long").alias("total"),
                                      (F.sum("restarts") + F.count_if(F.col("first") < F.col("before"))).alias("restarts"))


def word_bursts(topic: DataFrame, min_count: int = 10, min_lift: float = 2, baseline_days: int = 7) -> DataFrame:
    """day, word, count, baseline_count, lift of words whose share of a day's tokens jumped.

    The baseline is the calendar days before, all of which must have tokens. A word bursts with at least
    ``min_count`` tokens and ``min_lift`` times its share of the baseline; lift is null for new words.
    """
    recs = distinct_records(topic.where(F.col("value").isNotNull()), ["timestamp", "value"])
    daily = line_words(recs.select(F.to_date("timestamp").alias("day"), "value"), ("day",)).groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("count"))
    number = F.unix_date("day")
    before = Window.partitionBy("word").orderBy(number).rangeBetween(-baseline_days, -1)
    words = daily.withColumn("baseline_count", F.coalesce(F.sum("count").over(before), F.lit(0))).where(F.col("count") >= min_count)
    totals = daily.groupBy("day").agg(F.sum("count").alias("tokens"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(baseline_days)), lambda k: F.date_add(F.col("day"), k)))
    baselines = totals.select(later.alias("day"), F.col("tokens").alias("t")).groupBy("day").agg(
        F.sum("t").alias("baseline_tokens"), F.count(F.lit(1)).alias("days")).where(F.col("days") == baseline_days)
    judged = words.join(totals.join(baselines, "day"), "day")
    share = F.col("count").cast("double") * F.col("baseline_tokens")
    usual = F.col("baseline_count").cast("double") * F.col("tokens")
    lift = (F.col("count") / F.col("tokens")) / F.nullif(F.col("baseline_count") / F.col("baseline_tokens"), F.lit(0.0))
    return judged.where(share >= min_lift * usual).select("day", "word", "count", "baseline_count", lift.alias("lift"))


def common_phrases(topic: DataFrame, min_count: int = 10, min_lift: float = 10) -> DataFrame:
    """first_word, second_word, count, lift of neighbouring words that occur together more often than by chance.

    ``lift`` is a pair's share of all pairs, divided by the share of pairs that begin with its first
    word times the share of those that end with its second. All of it comes from one stored table of
    pair counts, and only pairs found ``min_count`` times are joined with the totals of their words.
    """
    recs = distinct_records(topic.where(F.col("value").isNotNull()), ["value"])
    words = recs.select(unicode_words(utf8_text("value")).alias("words")).where(F.size("words") > 1)
    neighbours = F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))
    counts = materialize(words.select(F.inline(neighbours).alias("first_word", "second_word"))
                         .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")), "neighbours")
    total = counts.agg(F.sum("count").cast("double")).scalar()
    begins = counts.groupBy("first_word").agg(F.sum("count").cast("double").alias("begins"))
    ends = counts.groupBy("second_word").agg(F.sum("count").cast("double").alias("ends"))
    together, chance = F.col("count") * total, F.col("begins") * F.col("ends")
    return (counts.where(F.col("count") >= min_count).join(begins, "first_word").join(ends, "second_word")
            .where(together >= min_lift * chance)
            .select("first_word", "second_word", "count", (together / chance).alias("lift")))
