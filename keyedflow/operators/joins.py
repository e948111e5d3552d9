"""Windowed stream-stream pairing of two keyed topics, in batch form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import utf8_text
from keyedflow.operators.counting import kept_records
from keyedflow.operators.ordering import time_chunk
from keyedflow.sources.topics import distinct_records

PAIR_COLUMNS = ["left_partition", "left_offset", "right_partition", "right_offset", "key", "value", "timestamp"]


def join_side(topic: DataFrame) -> DataFrame:
    """Distinct records with non-null key and value, decoded: partition, offset, timestamp, key, value.

    Copies of a record are identical rows, so the null filter is applied before
    de-duplication, where it reaches the Parquet scan.
    """
    present = topic.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    recs = distinct_records(present, ["timestamp", "key", "value"])
    return recs.select("partition", "offset", "timestamp", utf8_text("key").alias("key"),
                       utf8_text("value").alias("value"))


def windowed_pairs(left: DataFrame, right: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Every (left, right) pair of decoded join sides with equal keys and
    timestamps at most ``within_seconds`` apart, both bounds inclusive.

    The equi-join key is (key, time bucket one window wide): the right side is
    bucketed once and the left side is repeated into its buckets -1, 0, +1, so
    each qualifying pair meets in exactly one bucket. A hot key is therefore
    spread over many buckets instead of forming one all-pairs group.
    """
    width = within_seconds * 1_000_000
    lus, rus = F.unix_micros("l.timestamp"), F.unix_micros("r.timestamp")
    lb = left.alias("l").select("*", F.explode(F.array(
        *[F.floor(F.unix_micros("timestamp") / width).cast("long") + d for d in (-1, 0, 1)])).alias("bucket"))
    rb = right.alias("r").select("*", F.floor(F.unix_micros("timestamp") / width).cast("long").alias("bucket"))
    j = lb.alias("l").join(rb.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.bucket") == F.col("r.bucket"))
                           & (F.abs(lus - rus) <= width), "inner")
    return j.select(F.col("l.partition").alias("left_partition"), F.col("l.offset").alias("left_offset"),
                    F.col("r.partition").alias("right_partition"), F.col("r.offset").alias("right_offset"),
                    F.col("l.value").alias("left_value"), F.col("r.value").alias("right_value"),
                    F.col("l.key").alias("join_key"),
                    F.greatest(F.col("l.timestamp"), F.col("r.timestamp")).alias("timestamp"))


def windowed_pair_join(left_topic: DataFrame, right_topic: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Pairs keyed by 'left-right' with the join key as value (the swap after the join)."""
    p = windowed_pairs(join_side(left_topic), join_side(right_topic), within_seconds)
    return p.select("left_partition", "left_offset", "right_partition", "right_offset",
                    F.concat(F.col("left_value"), F.lit("-"), F.col("right_value")).alias("key"),
                    F.col("join_key").alias("value"), "timestamp")


def pair_console_lines(pairs: DataFrame, label: str = "pairs") -> DataFrame:
    """Console form of each pair before the swap: '[label]: joinkey, left-right'."""
    return pairs.select(F.concat(F.lit(f"[{label}]: "), F.col("value"), F.lit(", "), F.col("key")).alias("line"))


def _near_sums(times: DataFrame, names: Sequence[str], within_seconds: int, chunk_seconds: int = 3_600) -> DataFrame:
    """Add ``near_<name>``: the sum of each named column over the rows of the same key at most ``within_seconds`` away.

    ``times`` has one row per ``key`` and ``at`` (microseconds). The times are cut into chunks, so a hot
    key is spread over many tasks; a row near a chunk's border is seen by the next chunk as well.
    """
    width, length = within_seconds * 1_000_000, chunk_seconds * 1_000_000

    def chunk(micros: Column) -> Column:
        return F.floor(micros / length)

    near = Window.partitionBy("key", "chunk").orderBy("at").rangeBetween(-width, width)
    seen = times.withColumn("chunk", F.explode(F.sequence(chunk(F.col("at") - width), chunk(F.col("at") + width))))
    return (seen.select("*", *[F.sum(n).over(near).alias(f"near_{n}") for n in names])
            .where(F.col("chunk") == chunk(F.col("at"))).drop("chunk"))


def pair_count_per_key(left_topic: DataFrame, right_topic: DataFrame, within_seconds: int = 30,
                       chunk_seconds: int = 3_600) -> DataFrame:
    """key, pairs, left_records, right_records: what the windowed join gives per key, without building a pair.

    Records are counted per key and time; each time's partners are a sum over the times near it.
    """
    sides = [kept_records(t).select("key", F.unix_micros("timestamp").alias("at"), F.lit(is_left).alias("l"), F.lit(1 - is_left).alias("r"))
             for t, is_left in ((left_topic, 1), (right_topic, 0))]
    times = sides[0].unionByName(sides[1]).groupBy("key", "at").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    return _near_sums(times, ["l", "r"], within_seconds, chunk_seconds).groupBy("key").agg(
        F.sum(F.col("l") * F.col("near_r")).alias("pairs"),
        F.sum(F.when(F.col("near_r") > 0, F.col("l")).otherwise(0)).alias("left_records"),
        F.sum(F.when(F.col("near_l") > 0, F.col("r")).otherwise(0)).alias("right_records")).where("pairs > 0")


# Grace periods compared by :func:`pair_grace_sweep`, in seconds: one minute, ten
# minutes, one hour, six hours, one day, and a day less the 60 s join window.
GRACE_STEPS = (60, 600, 3_600, 21_600, 86_400, 86_340)


def pair_grace_sweep(left_topic: DataFrame, right_topic: DataFrame, lateness: DataFrame, graces=GRACE_STEPS,
                     within_seconds: int = 30) -> DataFrame:
    """grace_seconds, pairs, pairs_lost, share_lost: for each grace period, how many
    pairs include a record that trails its partition's newest earlier time by more
    than that grace (a record a stream with that grace could drop as late).

    A pair survives a grace if both its records do. So the surviving records are counted per key, time
    and grace, and the pairs follow from these counts, as in :func:`pair_count_per_key`.
    """
    late = lateness.select("topic", "partition", "offset", "lateness")
    columns = ("topic", "partition", "offset", "timestamp")
    records = kept_records(left_topic, columns).withColumn("is_left", F.lit(True)).unionByName(
        kept_records(right_topic, columns).withColumn("is_left", F.lit(False))).join(late, ["topic", "partition", "offset"])
    in_time = {"all": F.lit(True), **{str(g): F.coalesce(F.col("lateness") <= g, F.lit(True)) for g in graces}}
    times = records.groupBy("key", F.unix_micros("timestamp").alias("at")).agg(
        *[F.count_if(F.col("is_left") & c).alias(f"l_{n}") for n, c in in_time.items()],
        *[F.count_if(~F.col("is_left") & c).alias(f"r_{n}") for n, c in in_time.items()])
    counts = _near_sums(times, [f"r_{n}" for n in in_time], within_seconds).agg(
        *[F.coalesce(F.sum(F.col(f"l_{n}") * F.col(f"near_r_{n}")), F.lit(0)).alias(f"pairs_{n}") for n in in_time])
    rows = F.array(*[F.struct(F.lit(g).alias("grace_seconds"), (F.col("pairs_all") - F.col(f"pairs_{g}")).alias("pairs_lost"))
                     for g in graces])
    out = counts.select(F.col("pairs_all").alias("pairs"), F.inline(rows))
    return out.select("grace_seconds", "pairs", "pairs_lost",
                      F.when(F.col("pairs") > 0, F.col("pairs_lost") / F.col("pairs")).cast("double").alias("share_lost"))


def latest_before(rows: DataFrame, window_seconds: int, chunk_seconds: int = 3_600) -> DataFrame:
    """For each left row the latest right row of its key that is at most ``window_seconds`` older.

    ``rows`` holds both sides: ``is_left``, ``key`` and ``at`` (not null), ``tie`` (an orderable
    value; at equal times the greatest wins), and the structs ``left`` and ``right``. A right row at the
    left row's own time counts. Returns ``key``, ``at``, ``left`` and ``right``, null where there is none.

    The order is cut into time chunks, so a hot key is spread over many tasks: a window looks back
    within the chunk, and each chunk's latest right row is handed on to the chunks after it.
    """
    mine = rows.withColumn("chunk", time_chunk("at", chunk_seconds)).withColumn(
        "seen", F.when(~F.col("is_left"), F.struct("at", "tie", "right")))
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    handed = mine.groupBy("key", "chunk").agg(F.max("seen").alias("top")).select(
        "key", "chunk", F.last("top", ignorenulls=True).over(earlier).alias("handed"))
    so_far = Window.partitionBy("key", "chunk").orderBy("at", "is_left", "tie").rowsBetween(Window.unboundedPreceding, 0)
    best = F.coalesce(F.last("seen", ignorenulls=True).over(so_far), F.col("handed"))
    found = mine.join(handed, ["key", "chunk"]).withColumn("best", best).where("is_left")
    near = F.col("best.at") >= F.col("at") - F.make_dt_interval(secs=F.lit(window_seconds))
    return found.select("key", "at", "left", F.when(near, F.col("best.right")).alias("right"))
