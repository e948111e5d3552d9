"""Bounded-memory word statistics: count-min estimates, distinct counts and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def count_min_estimates(words: DataFrame, epsilon: float = 0.001, delta: float = 0.001, seed: int = 17) -> DataFrame:
    """word, estimate for every distinct word of a ``word`` column, from a count-min sketch.

    The sketch is ``depth x width`` counters (width = ceil(e / epsilon), depth =
    ceil(ln(1 / delta))), built by one aggregate whose size depends only on the
    parameters. Each estimate is at least the true count and exceeds it by more
    than epsilon * N with probability at most delta.
    """
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1 / delta))
    rows = F.array(*[F.struct(F.lit(j).alias("row"),
                              F.pmod(F.xxhash64(F.lit(seed + j), F.col("word")), F.lit(width)).alias("cell"))
                     for j in range(depth)])
    cells = words.select(F.explode(rows).alias("c")).groupBy("c.row", "c.cell") \
        .agg(F.count(F.lit(1)).alias("n"))
    probes = words.select("word").distinct().select("word", F.explode(rows).alias("c")) \
        .select("word", "c.row", "c.cell")
    # The cell table has at most depth x width rows by construction, so it is
    # broadcast on that bound without a counting pass over the tokens.
    est = probes.join(F.broadcast(cells), ["row", "cell"], "inner")
    return est.groupBy("word").agg(F.min("n").alias("estimate"))


def distinct_words(words: DataFrame, lg_k: int = 16, exact: bool = False) -> DataFrame:
    """partition, distinct_words per partition and (partition null) overall.

    One pass builds a HyperLogLog sketch per partition (2^``lg_k`` buckets,
    relative standard error about 1.04 / 2^(lg_k/2), 0.4 % at 16); the overall
    estimate is the union of the partition sketches, so the words are not
    read again. The sketch takes hashes, since it would skip the empty word. ``exact=True`` counts distinct (partition, word) pairs instead.
    """
    if exact:
        pairs = words.select("partition", "word").distinct()
        per_partition = pairs.groupBy("partition").agg(F.count(F.lit(1)).alias("distinct_words"))
        overall = words.agg(F.count_distinct("word").alias("distinct_words")) \
            .select(F.lit(None).cast("int").alias("partition"), "distinct_words")
        return per_partition.unionByName(overall)
    sketches = words.groupBy("partition").agg(F.hll_sketch_agg(F.xxhash64("word"), lg_k).alias("_sketch"))
    per_partition = sketches.select("partition", F.hll_sketch_estimate("_sketch").alias("distinct_words"))
    overall = sketches.agg(F.hll_union_agg("_sketch").alias("_sketch")) \
        .select(F.lit(None).cast("int").alias("partition"), F.hll_sketch_estimate("_sketch").alias("distinct_words"))
    return per_partition.unionByName(overall)


def heavy_hitters(words: DataFrame, k: int = 100, max_tracked: int = 10_000) -> DataFrame:
    """word, estimate for at most k heavy words, from a frequent-items sketch.

    Each task keeps a sketch of at most ``max_tracked`` items whatever its
    input; the task sketches merge into one. Every estimate is within about
    3.5 N / ``max_tracked`` of the true count (0.00035 N at the default), so
    each word above N / k is among the k heaviest reported.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_tracked)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("word"), F.col("count").alias("estimate"))
