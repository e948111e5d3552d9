"""Interleaving sources in proportion to target weights.

Each source's documents are cut into blocks. Block j of a source with share k out of h may
start at slot floor(j h / k) and must be done by slot ceil((j + 1) h / k); running the block
with the earliest deadline first meets all of these, so at every slot each source has run
less than one block more or less than its weight asks for. Shares are whole numbers, so the
order repeats after h slots: one such frame is worked out once, and Spark places every
document from its number within its source.

Every document appears exactly once. Once a source has run out its slots are passed over, so
the weights hold up to that point and the rest follows in the same order. A null source
counts as the source named by the empty text.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frame_slots(shares: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks within one frame of ``sum(shares)`` slots."""
    length = sum(shares.values())
    waiting = [(0, -(-length // k), name, 0) for name, k in shares.items() if k > 0]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {name: [] for name in shares}
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, j))
        _, name, j = heapq.heappop(ready)
        slots[name].append(slot)
        if (j := j + 1) < (k := shares[name]):
            heapq.heappush(waiting, (j * length // k, -(-(j + 1) * length // k), name, j))
    return slots


def softened_shares(sizes: Mapping[str, int], exponent: float = 0.5, slots: int = 1000) -> dict[str, int]:
    """Shares in proportion to size ** exponent: small sources weigh more than their size."""
    total = sum(n ** exponent for n in sizes.values())
    return {name: max(1, round(slots * n ** exponent / total)) for name, n in sizes.items()}


def mix_sources(docs: DataFrame, shares: Mapping[str, int] | None = None, block_docs: int = 100,
                id_column: str = "doc_id", source_column: str = "source", bucket_docs: int = 5_000) -> DataFrame:
    """Add ``mix_slot`` and ``mix_position`` to the documents; ascending positions are the mixture.

    ``shares`` gives each source its whole-number share; sources left out get a share of 1.
    The default softens the sources' sizes. One row per source reaches the driver.
    """
    docs = docs.drop("mix_slot", "mix_position")
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    sizes = {r["name"]: r["count"] for r in docs.groupBy(source.alias("name")).count().collect()}
    shares = {**dict.fromkeys(sizes, 1), **shares} if shares else softened_shares(sizes)
    shares = {name: k for name, k in shares.items() if name in sizes}
    length = sum(shares.values())

    # Number the documents of a source: within hash buckets, after the sizes of earlier buckets.
    buckets = max(1, sum(sizes.values()) // bucket_docs)
    rows = docs.withColumn("_name", source).withColumn("_bucket", F.pmod(F.xxhash64(id_column), F.lit(buckets)))
    before = Window.partitionBy("_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_name", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_name", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_name", "_bucket").orderBy(id_column)
    number = F.row_number().over(within) - 1 + F.col("_start")

    frame = [(name, shares[name], slots) for name, slots in frame_slots(shares).items()]
    # One row per source, with as many slots in all as the frame has.
    plan = docs.sparkSession.createDataFrame(frame, "_name string, _share int, _slots array<int>")
    block = F.floor(F.col("_number") / block_docs)
    slot = F.floor(block / F.col("_share")) * length + F.get("_slots", (block % F.col("_share")).cast("int"))
    return (rows.join(starts, ["_name", "_bucket"]).withColumn("_number", number)
            .join(F.broadcast(plan), "_name")
            .withColumn("mix_slot", slot.cast("long"))
            .withColumn("mix_position", F.col("mix_slot") * block_docs + F.col("_number") % block_docs)
            .select(*docs.columns, "mix_slot", "mix_position"))


def mixed_order(docs: DataFrame, keep_position: bool = False, **options) -> DataFrame:
    """The documents themselves in mixture order: written files, read in order of their names, are the mixture.

    Spark reads files by size, so ``mix_position`` must be kept for readers that need the order.
    """
    mixed = mix_sources(docs, **options).drop("mix_slot")
    ordered = mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return ordered if keep_position else ordered.drop("mix_position")


def document_mixture(spark, tables_dir: str) -> DataFrame:
    """Place of every document in the mixture of all sources."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs)
