"""Running sums in a total order without putting a large group in one task.

A changelog replay (one row per update with the running count at that update)
is a window ``partitionBy(group).orderBy(order)``. A hot group, such as the most
frequent word, would sit in a single task of that window. :func:`running_sums`
cuts the order into chunks by columns that are monotone in it (a time bucket, an
offset block), runs the window per (group, chunk), prefix-sums each chunk's
totals per group in a much smaller table, and adds the prefix to the rows.

Chunk length trades task size against the size of the per-chunk table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import new_run_dir

# Microseconds since the epoch of 1969-12-31 23:59:59.999 UTC, the time a
# producer writes on a record it sent without a time.
NO_TIME_MICROS = -1000


def time_chunk(ts: Column | str, seconds: int = 60) -> Column:
    """Chunk number of a timestamp: floor(microseconds / chunk length). Monotone in time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def offset_chunk(offset: Column | str, size: int = 100_000) -> Column:
    """Chunk number of an offset: floor(offset / size). Monotone in the offset."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(size)).cast("long")


def record_chunks(seconds: int = 60, side: str | None = None, size: int = 100_000) -> list[Column]:
    """Chunks of records ordered by timestamp, [``side``,] partition and offset.

    Records without a time all share one timestamp, so no time chunk can divide them; they are
    cut by side, partition and offset block instead.
    """
    ts = F.unix_micros("timestamp")
    untimed = ts == NO_TIME_MICROS
    parts = [F.when(untimed, F.col("partition")).otherwise(0), F.when(untimed, offset_chunk("offset", size)).otherwise(0)]
    if side:
        parts.insert(0, F.when(untimed, F.col(side)).otherwise(""))
    return [time_chunk("timestamp", seconds), F.when(untimed, 0).when(ts < NO_TIME_MICROS, -1).otherwise(1), *parts]


def chunk_length(records: DataFrame, shortest: int = 60, most: int = 500_000) -> int:
    """The longest chunk in seconds, ``shortest`` times a power of four, with at most ``most`` records in any chunk.

    Long chunks keep the per-chunk table small. Records without a time are cut by offset and do not
    count; if even the shortest chunks are fuller, their length is returned.
    """
    timed = records.where(F.unix_micros("timestamp") != NO_TIME_MICROS)
    counts = timed.groupBy(time_chunk("timestamp", shortest).alias("chunk")).agg(F.count(F.lit(1)).alias("n"))
    factors = F.explode(F.array(*[F.lit(4 ** i).cast("long") for i in range(12) if not i or shortest * 4 ** i < 10 ** 9]))
    fullest = (counts.select("chunk", "n", factors.alias("factor"))
               .groupBy("factor", F.floor(F.col("chunk") / F.col("factor"))).agg(F.sum("n").alias("n"))
               .groupBy("factor").agg(F.max("n").alias("n")))
    return shortest * (fullest.where(F.col("n") <= most).agg(F.max("factor")).first()[0] or 1)


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                 chunks: Sequence[Column], sums: Mapping[str, Column], store: bool = True) -> DataFrame:
    """Add, for each ``name -> value`` in ``sums``, the running sum of ``value``
    over the rows of the same ``group`` up to and including this row in ``order``.

    ``order`` must be a total order, ``group`` columns must not be null, and
    ``chunks`` must be non-null columns whose tuple never decreases along the
    order. Plan: per-chunk totals come from a partial aggregate,
    their prefix over earlier chunks is a window over that small table, and the
    prefix is joined to the rows after the per-chunk window, whose order the join
    can use, so the rows are shuffled and sorted once (by group and chunk). With
    ``group`` empty the prefix window orders only the per-chunk totals.

    The totals and the window both read the rows, so they are computed once and stored. Pass
    ``store=False`` where ``df`` is cheap to derive from a stored table.
    """
    group = list(group)
    chunk_names = [f"_chunk{i}" for i in range(len(chunks))]
    d = df.select("*", *[c.alias(n) for c, n in zip(chunks, chunk_names)], *[v.alias(f"_v_{n}") for n, v in sums.items()])
    if store:
        d = materialize(d, "ordered-rows")
    keys = group + chunk_names
    totals = d.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(*chunk_names) \
        .rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_b_{n}")
                                  for n in sums])
    in_chunk = (Window.partitionBy(*keys).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = d.select(*df.columns, *chunk_names, *[F.sum(f"_v_{n}").over(in_chunk).alias(f"_s_{n}") for n in sums])
    # Plain equality on the key columns, so the join's hash partitioning on
    # (group, chunk) is the one the window has and no second shuffle follows.
    joined = summed.join(base, on=keys, how="inner")
    return joined.select(*[F.col(c) for c in df.columns],
                         *[(F.col(f"_s_{n}") + F.col(f"_b_{n}")).cast("long").alias(n) for n in sums])


def running_count(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                  chunks: Sequence[Column], name: str = "count") -> DataFrame:
    """Add ``name`` = 1, 2, ... per group in ``order`` (see :func:`running_sums`)."""
    return running_sums(df, group, order, chunks, {name: F.lit(1)})


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the session's scratch folder and return the stored rows.

    For an intermediate table that feeds several branches of a plan: each
    branch then reads the stored rows, with column pruning, instead of
    recomputing the scan, de-duplication and tokenizing. The folder is the
    shared one named by ``spark.checkpoint.dir``, so the stored rows survive
    the loss of an executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
