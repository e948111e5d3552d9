"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

The n-grams of a text are hashed once. The top bits of a hash name a bin, and each bin keeps
its smallest hash. An empty bin takes the value of the first filled bin in an order of its own
(optimal densification). The lowest four bits of each bin make up the fingerprint, as hex.
Equal texts have equal fingerprints; a null text counts as empty, and a text without words has
an empty fingerprint.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
BIN_SHIFT = 63 - 8
SEARCH_ORDERS = 16
FIRST_STEPS = 8


def _search_orders() -> list[list[int]]:
    """Orders in which empty bins look for a filled one; a bin shifts one of them by its number."""
    draw = random.Random(1)
    return [draw.sample(range(BINS), BINS) for _ in range(SEARCH_ORDERS)]


def add_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint", words: int = 5) -> DataFrame:
    """Add the fingerprint of ``text_column``; the similarity it keeps is that of word n-grams.

    A text of fewer than ``words`` words has one n-gram, its whole word sequence. Each step is a
    column of its own, so that Spark computes it once per row.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    hashed = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    grams = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - words, F.lit(0))),
                        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get("_words", i + k) for k in range(words)]), 1))
    # One mark per bin, larger than any hash in it: sorted in, it leaves every bin with a first entry.
    marks = F.array(*[F.lit(((b + 1) << BIN_SHIFT) - 1) for b in range(BINS)])
    in_bin = lambda x: F.shiftright(x, BIN_SHIFT).cast("int")
    lowest = F.filter("_sorted", lambda x, i: (i == 0) | (in_bin(x) != in_bin(F.get("_sorted", i - 1))))
    bins = F.transform("_lowest", lambda x, b: F.when(x != F.get(marks, b), x.bitwiseAND(15).cast("int")))
    filled = F.filter(F.transform("_bins", lambda x, b: F.when(x.isNotNull(), b)), lambda b: b.isNotNull())
    orders = _search_orders()
    ranks = F.array(*[F.array(*[F.lit(order.index(j)) for j in range(BINS)]) for order in orders])
    orders = F.array(*[F.array(*[F.lit(j) for j in order[:FIRST_STEPS]]) for order in orders])

    def densify(x: Column, b: Column) -> Column:
        order, rank = F.get(orders, b % SEARCH_ORDERS), F.get(ranks, b % SEARCH_ORDERS)
        # Most empty bins find a filled one within a few steps; the others rank all filled bins.
        first = [F.get("_bins", (F.get(order, F.lit(k)) + b) % BINS) for k in range(FIRST_STEPS)]
        ranked = F.array_min(F.transform("_filled", lambda j: F.get(rank, (j - b + BINS) % BINS) * 16 + F.get("_bins", j)))
        return F.lower(F.hex(F.coalesce(x, *first, ranked.bitwiseAND(15))))

    steps = [("_words", hashed), ("_sorted", F.sort_array(F.concat(grams, marks))), ("_lowest", lowest), ("_bins", bins),
             ("_filled", filled)]
    out = docs.drop(name)
    for column, value in steps:
        out = out.withColumn(column, value)
    packed = F.array_join(F.transform("_bins", densify), "")
    return out.withColumn(name, F.when(F.size("_words") == 0, "").otherwise(packed)).drop(*[c for c, _ in steps])


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of the texts of two fingerprints.

    Four stored bits also agree by chance, once in 16 times; the estimate takes that off.
    """
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda equal: equal))
    estimate = F.greatest((same / BINS - 1 / 16) / (1 - 1 / 16), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)
