"""Consumer-group progress from a log of committed offsets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.diagnostics import running_max_before
from keyedflow.operators.ordering import materialize, time_chunk
from keyedflow.sources.topics import distinct_records

GROUP = ["group_id", "topic", "partition"]


def distinct_commits(log: DataFrame) -> DataFrame:
    """The commit log with identical repeated rows counted once."""
    return log.select("group_id", "topic", "partition", "committed_offset", "commit_time", "metadata").distinct()


def offset_ranges(topics: Sequence[DataFrame]) -> DataFrame:
    """topic, partition, first_offset, end_offset (last + 1) of record topics."""
    rows = None
    for t in topics:
        r = t.select("topic", "partition", "offset")
        rows = r if rows is None else rows.unionByName(r)
    return rows.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"),
                                                 (F.max("offset") + 1).alias("end_offset"))


def resume_positions(log: DataFrame, topics: Sequence[DataFrame]) -> DataFrame:
    """Per (group_id, topic, partition): the position a restarted consumer reads
    from, whether it was reset, the partition's offset range, the number of
    distinct commits and the last commit time.

    The latest commit by time (ties: larger offset) gives the position; -1 or a
    position outside [first, end] resets to the first offset.
    """
    commits = distinct_commits(log)
    latest = commits.groupBy(*GROUP).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed"),
        F.count(F.lit(1)).alias("commits"), F.max("commit_time").alias("last_commit_time"))
    ranges = offset_ranges(topics)
    j = latest.join(ranges, ["topic", "partition"], "left")
    reset = ((F.col("committed") == -1) | F.col("first_offset").isNull()
             | (F.col("committed") < F.col("first_offset")) | (F.col("committed") > F.col("end_offset")))
    return j.select(*GROUP, F.when(reset, F.col("first_offset")).otherwise(F.col("committed")).alias("position"),
                    reset.alias("reset"), "first_offset", "end_offset", "commits", "last_commit_time")


def unread_records(positions: DataFrame, topics: Sequence[DataFrame], block: int = 100_000) -> DataFrame:
    """group_id, topic, partition, offset of every distinct record at or after its group's position.

    Records meet the positions by offset block: each position is repeated for the blocks from
    its own to the partition's last, so a whole topic partition never meets in a single task.
    """
    rows = None
    for t in topics:
        r = distinct_records(t)
        rows = r if rows is None else rows.unionByName(r)
    rows = rows.withColumn("_block", F.floor(F.col("offset") / block))
    blocks = F.sequence(F.floor(F.col("position") / block), F.floor(F.greatest("end_offset", "position") / block))
    p = positions.select(*GROUP, "position", F.explode(blocks).alias("_block"))
    return rows.join(p, ["topic", "partition", "_block"]).where("offset >= position") \
        .select("group_id", "topic", "partition", "offset")


def consumer_lag(positions: DataFrame, topics: Sequence[DataFrame], block: int = 100_000) -> DataFrame:
    """The positions table with lag = number of unread distinct records.

    Records are counted per offset block. The blocks after a position's own are added up whole;
    single records are looked at only in its own block.
    """
    place = ["topic", "partition"]
    records = reduce(DataFrame.unionByName, [distinct_records(t) for t in topics]).withColumn("_block", F.floor(F.col("offset") / block))
    p = positions.select(*GROUP, "position", F.floor(F.col("position") / block).alias("_own"))
    later = (records.groupBy(*place, "_block").agg(F.count(F.lit(1)).alias("n"))
             .join(p, place).where("_block > _own").select(*GROUP, "n"))
    own = (records.join(p.withColumnRenamed("_own", "_block"), [*place, "_block"])
           .where("offset >= position").select(*GROUP, F.lit(1).cast("long").alias("n")))
    lag = later.unionByName(own).groupBy(*GROUP).agg(F.sum("n").alias("lag"))
    j = positions.join(lag, GROUP, "left")
    return j.select(*GROUP, "position", "reset", "first_offset", "end_offset",
                    F.coalesce("lag", F.lit(0)).cast("long").alias("lag"), "commits", "last_commit_time")


def commit_regressions(log: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """Commits whose offset is below the greatest offset of an earlier commit of
    the same group and partition (order: commit_time, committed_offset; -1 left out)."""
    c = distinct_commits(log).where(F.col("committed_offset") != -1) \
        .select(*GROUP, "commit_time", "committed_offset").distinct()
    hi = running_max_before(c, GROUP, ["commit_time", "committed_offset"],
                            [time_chunk("commit_time", chunk_seconds)], "committed_offset", "high")
    return hi.where(F.col("committed_offset") < F.col("high")) \
        .select(*GROUP, "commit_time", "committed_offset", "high")


def commit_gaps(log: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """For each commit after the first of its group and partition (order:
    commit_time, committed_offset; commits at -1 left out, identical rows once):
    the previous commit's time and offset, the seconds between them, and how
    far the position advanced (negative when it moved back).

    The previous commit comes from a lag within daily chunks; a chunk's first
    commit takes the last commit of the nearest earlier chunk from a small
    per-chunk table, so a busy group and partition is spread over its days.
    """
    point = F.struct("commit_time", "committed_offset")
    c = distinct_commits(log).where(F.col("committed_offset") != -1) \
        .select(*GROUP, "commit_time", "committed_offset").distinct() \
        .withColumn("_chunk", time_chunk("commit_time", chunk_seconds))
    inner = c.select("*", F.lag(point).over(
        Window.partitionBy(*GROUP, "_chunk").orderBy("commit_time", "committed_offset")).alias("_prev"))
    last = c.groupBy(*GROUP, "_chunk").agg(F.max_by(point, point).alias("_last"))
    before = last.select(*GROUP, "_chunk", F.lag("_last").over(
        Window.partitionBy(*GROUP).orderBy("_chunk")).alias("_before"))
    j = inner.join(before, GROUP + ["_chunk"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return j.where(prev.isNotNull()).select(
        *GROUP, "commit_time", "committed_offset",
        prev["commit_time"].alias("previous_time"), prev["committed_offset"].alias("previous_offset"),
        ((F.unix_micros("commit_time") - F.unix_micros(prev["commit_time"])) / F.lit(1e6)).alias("gap_seconds"),
        (F.col("committed_offset") - prev["committed_offset"]).alias("advanced"))


def reads(log: DataFrame, topics: Sequence[DataFrame], chunk_seconds: int = 86_400) -> DataFrame:
    """group_id, topic, partition, start, end, read_at: when a group had first read the offsets from start to end.

    Only commits that go beyond all earlier ones of their group and partition read something new:
    the offsets between the greatest earlier commit and their own.
    """
    ranges = offset_ranges(topics)
    valid = (distinct_commits(log).select(*GROUP, "commit_time", "committed_offset").distinct()
             .join(ranges, ["topic", "partition"]).where("committed_offset between first_offset and end_offset"))
    ahead = running_max_before(valid, GROUP, ["commit_time", "committed_offset"],
                               [time_chunk("commit_time", chunk_seconds)], "committed_offset", "high")
    start = F.coalesce("high", "first_offset")
    return ahead.where(F.col("committed_offset") > start).select(
        *GROUP, start.alias("start"), F.col("committed_offset").alias("end"), F.col("commit_time").alias("read_at"))


def read_delay(log: DataFrame, topics: Sequence[DataFrame], block: int = 1_000) -> DataFrame:
    """group_id, topic, day, records, unread, median_delay, p95_delay, max_delay in seconds, by the records' UTC day.

    Records meet the offset ranges that each commit read by small offset blocks. The delays are
    counted per second; these counts show in which second each percentile lies, and only the delays of
    that second are put in order. So neither a busy partition nor a day of equal delays is ordered in
    one task, and the percentiles are exact.
    """
    records = reduce(DataFrame.unionByName, [distinct_records(t, ["timestamp"]) for t in topics]) \
        .withColumn("day", F.to_date("timestamp"))
    blocks = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))
    ranges = reads(log, topics).withColumn("_block", F.explode(blocks))
    micros = F.unix_micros("read_at") - F.unix_micros("timestamp")
    per_day = ["group_id", "topic", "day"]
    delays = (records.withColumn("_block", F.floor(F.col("offset") / block)).join(ranges, ["topic", "partition", "_block"])
              .where("offset >= start and offset < end").select(*per_day, micros.alias("delay")))
    delays = materialize(delays, "read-delays").withColumn("second", F.floor(F.col("delay") / 1_000_000))
    day = Window.partitionBy(*per_day)
    seconds = materialize(delays.groupBy(*per_day, "second").agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("longest"))
                          .withColumn("read", F.sum("n").over(day))
                          .withColumn("upto", F.sum("n").over(day.orderBy("second"))), "delay-seconds")

    def reaches(percent: Column | int) -> Column:
        return F.col("upto") * 100 >= F.col("read") * percent

    # The second in which the day's count first reaches the percentage, and the count before it.
    percents = seconds.withColumn("percent", F.explode(F.array(F.lit(50), F.lit(95))))
    inside = percents.where(reaches(F.col("percent")) & ((F.col("upto") - F.col("n")) * 100 < F.col("read") * F.col("percent"))) \
        .select(*per_day, "second", "percent", "read", (F.col("upto") - F.col("n")).alias("before"))
    near = delays.join(inside, [*per_day, "second"]).groupBy(*per_day, "percent", "read", "before", "delay") \
        .agg(F.count(F.lit(1)).alias("n"))
    placed = near.withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy(*per_day, "percent").orderBy("delay")))
    least = lambda percent: F.min(F.when((F.col("percent") == percent) & reaches(percent), F.col("delay"))) / 1e6
    found = placed.groupBy(*per_day).agg(least(50).alias("median_delay"), least(95).alias("p95_delay"))
    longest = seconds.groupBy(*per_day).agg(F.max("read").alias("read"), (F.max("longest") / 1e6).alias("max_delay"))
    days = records.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("records"))
    return (log.select("group_id", "topic").distinct().join(days, "topic").join(longest.join(found, per_day), per_day, "left")
            .select(*per_day, "records", (F.col("records") - F.coalesce("read", F.lit(0))).alias("unread"),
                    "median_delay", "p95_delay", "max_delay"))
