"""Exact top-k search by inner product with one KD-tree per shard of the vectors.

A shard's vectors are split at medians down to small leaves, and every node keeps the tight
bounding box of its vectors. The largest inner product that a box
allows bounds all vectors in it, so a query skips every node whose box cannot reach its k-th best
score. Each block of queries first searches one shard; the k-th scores
found there prune the search of all others.

Components are turned into floor(scale x), so scores are exact integers. Vectors that are null,
empty or hold a null or non-finite component take no part. An id that repeats counts once, with
its smallest vector. Vectors are only compared with vectors of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.stored import Stored

LEAF = 128
RESULT = "query_id long, vec_id long, score long"


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(order of the points, node ranges, lower corners, upper corners); children of i: 2i+1, 2i+2."""
    order = np.arange(len(points))
    nodes = [(0, len(points))]
    depth = max(0, int(np.ceil(np.log2(max(1, len(points) / LEAF)))))
    for i in range(2 ** depth - 1):
        start, end = nodes[i]
        part = points[order[start:end]]
        middle = (end - start) // 2
        if len(part) > 1:
            axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            order[start:end] = order[start:end][np.argpartition(part[:, axis], middle)]
        nodes += [(start, start + middle), (start + middle, end)]
    boxes = [(points[order[a:b]].min(axis=0), points[order[a:b]].max(axis=0)) if b > a
             else (np.zeros(points.shape[1], np.int64),) * 2 for a, b in nodes]
    return order, np.array(nodes), np.stack([x for x, _ in boxes]), np.stack([x for _, x in boxes])


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the integer rows of a and b; as doubles, which are much faster, where these hold every sum."""
    largest = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0))
    if largest * a.shape[1] < 1 << 52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search_tree(tree: tuple, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                known: np.ndarray, k: int) -> np.ndarray:
    """Rows (query id, vector id, score) of each query's best vectors that reach its known k-th score.

    All queries that a node's box still allows go down the tree together.
    """
    order, nodes, low, high = tree
    bounds = exact_products(np.maximum(queries, 0), high) + exact_products(np.minimum(queries, 0), low)
    none = np.iinfo(np.int64).min
    scores, found = np.full((len(queries), k), none), np.zeros((len(queries), k), np.int64)
    waiting = [0]
    while waiting:
        node = waiting.pop()
        asked = np.flatnonzero(bounds[:, node] >= np.maximum(known, scores[:, -1]))
        if not len(asked):
            continue
        if 2 * node + 2 < len(nodes):
            waiting += sorted((2 * node + 1, 2 * node + 2), key=lambda child: bounds[asked, child].max())
            continue
        members = order[nodes[node][0]:nodes[node][1]]
        new = exact_products(queries[asked], points[members])
        new[(new < known[asked, None]) | (ids[members] == query_ids[asked, None])] = none
        better = (new >= np.maximum(scores[asked, -1:], none + 1)).any(axis=1)
        asked, new = asked[better], new[better]
        both = np.hstack([scores[asked], new])
        both_ids = np.hstack([found[asked], np.broadcast_to(ids[members], new.shape)])
        best = np.lexsort((both_ids, ~both), axis=1)[:, :k]
        scores[asked], found[asked] = np.take_along_axis(both, best, 1), np.take_along_axis(both_ids, best, 1)
    query, place = np.nonzero(scores > none)
    return np.column_stack([query_ids[query], found[query, place], scores[query, place]])


def _narrow(values: np.ndarray) -> bytes:
    """The integers in the smallest type that holds them all."""
    kinds = (np.int16, np.int32, np.int64)
    return values.astype(next(t for t in kinds if np.iinfo(t).min <= values.min() and values.max() <= np.iinfo(t).max)).tobytes()


def _vectors(data: bytes, rows: int, size: int) -> np.ndarray:
    """The vectors that :func:`_narrow` has packed."""
    return np.frombuffer(data, f"i{len(data) // (rows * size)}").astype(np.int64).reshape(rows, size)


def _pack(key: str):
    """One row (key, size, ids, vectors) per group of vectors."""
    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy().astype(np.int64)
        known = table.column("known").to_numpy().astype(np.int64)
        return pa.table({key: table.column(key).slice(0, 1), "size": table.column("size").slice(0, 1),
                         "ids": pa.array([ids.tobytes()]), "known": pa.array([known.tobytes()]),
                         "vectors": pa.array([_narrow(table.column("v").combine_chunks().flatten().to_numpy())])})
    return pack


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                points = _vectors(row["vectors"], len(ids), row["size"])
                if last != (row["shard"], row["size"]):
                    last, tree = (row["shard"], row["size"]), build_tree(points)
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = _vectors(row["queries"], len(query_ids), row["size"])
                found = search_tree(tree, points, ids, queries, query_ids, np.frombuffer(row["known"], np.int64), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["query_id", "vec_id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding", scale: int = 256, shard_rows: int = 8_192,
                    block_queries: int = 512) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k best other vectors of each query.

    Queries are the rows for which ``is_query`` holds. Equal scores rank by the smaller id.
    """
    stored = Stored(vectors.sparkSession, "vector-search")
    v = F.col(vector_column)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col(id_column).isNotNull() & (F.size(v) > 0) & sound)
                  .select(F.col(id_column).cast("long").alias("id"), is_query.alias("query"),
                          F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
                  .groupBy("id").agg(F.max("query").alias("query"), F.min("v").alias("v"))
                  .select("*", F.size("v").alias("size"), F.lit(-(1 << 62)).alias("known")))
    count = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("query"), 1))).first()
    shards, blocks = -(-count[0] // shard_rows) or 1, -(-count[1] // block_queries) or 1
    packed = "{} int, size int, ids binary, known binary, vectors binary"
    deal = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    trees = stored(rows.select(deal(shards, "shard"), "size", "id", "known", "v")
                   .groupBy("shard", "size").applyInArrow(_pack("shard"), packed.format("shard"))).drop("known")
    queries = rows.where("query").select(deal(blocks, "block"), "size", "id", "known", "v")

    def search(asked: DataFrame, where: Column) -> DataFrame:
        """Send each block of queries to the shards ``where`` names and search their trees."""
        sent = (asked.groupBy("block", "size").applyInArrow(_pack("block"), packed.format("block"))
                .select(F.explode(where).alias("shard"), "size", F.col("ids").alias("query_ids"), "known",
                        F.col("vectors").alias("queries")))
        # Each block goes to many shards, so what is sent outgrows a broadcast long before its estimated size does.
        return stored(trees.join(sent.hint("merge"), ["shard", "size"]).select("shard", "size", "ids", "vectors", "query_ids", "known", "queries")
                      .mapInArrow(_search(k), RESULT))

    home = F.col("block") % shards
    first = search(queries, F.array(home))
    kth = (first.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth"))
           .where(F.col("n") == k).select("id", "kth"))
    pruned = queries.join(kth, "id", "left").withColumn("known", F.coalesce("kth", "known")).drop("kth")
    rest = search(pruned.select("block", "size", "id", "known", "v"),
                  F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
