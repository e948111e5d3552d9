"""Ranked search of texts by words, with Block-Max MaxScore over an inverted index.

``build_index`` cuts the documents into segments of bounded size. A segment is one row that
holds, for every term, its postings in compressed blocks of 128 with each block's highest term
frequency and shortest document. ``search`` scores queries against every segment:

1. Upper bounds of the terms' scores split them into essential lists and others that together
   cannot reach the k-th score so far. Only documents of essential lists are candidates.
2. The other lists' block maxima reject candidates before any of their blocks is decompressed.
3. Each task hands its k-th scores on from segment to segment and returns one short list per
   query; these lists are merged.

A document scores the sum over the query's terms, repeats included, of a weight that falls with
the number of documents that hold the term, times a part that rises with the term's frequency in
the document and falls with the document's length (BM25 in whole numbers, see ``part``).

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased, and
are compared by 64-bit hashes. Null texts have no terms. Rows without an id are left out; rows
that repeat an id are documents of their own. Equal scores rank by ascending id. A query that
matches nothing, and any query on an empty table, has no rows in the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.stored import Stored
from keyedflow.llm.wordhash import LOWER, span_hashes, text_chunks, word_spans

BLOCK = 128
SEPARATOR = np.ones(256, dtype=bool)
SEPARATOR[48:58] = SEPARATOR[65:91] = SEPARATOR[97:123] = SEPARATOR[128:] = False

INDEX_SCHEMA = """docs array<long>, lengths array<int>, terms array<long>, found array<int>, first_block array<int>,
    block_last array<int>, block_end array<int>, block_tf array<int>, block_length array<int>, postings binary"""


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, and the number of terms of every text."""
    starts, ends = word_spans(data, offsets, SEPARATOR)
    return span_hashes(LOWER[data], starts, ends).view(np.int64), np.diff(np.searchsorted(starts, offsets))


def compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2^35 as bytes of seven bits, the last byte of each marked; and the sizes."""
    sizes = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        here = sizes > k
        out[ends[here] - 1 - k] = (values[here] >> 7 * k) & 127
    out[ends - 1] |= 128
    return out, sizes


def decompress(data: np.ndarray) -> np.ndarray:
    """The numbers that ``compress`` packed."""
    last = data >= 128
    low = (data & 127).astype(np.int64)
    if last.all():
        return low
    ends = np.flatnonzero(last)
    starts = np.concatenate(([0], ends[:-1] + 1))
    out = low[ends]
    for k in range(1, 5):
        here = ends - k >= starts
        out[here] += low[ends[here] - k] << 7 * k
    return out


def segment(ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray) -> list:
    """One row of the index: the documents' ids and numbers of terms, and the terms of all in order."""
    row = np.repeat(np.arange(len(ids)), lengths)
    order = np.argsort(terms, kind="stable")  # stable, so the rows of a term stay ascending
    terms, row = terms[order], row[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    tf = np.diff(np.append(at, len(terms)))
    terms, row = terms[at], row[at]
    heads = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))) if len(terms) else np.zeros(0, np.int64)
    found = np.diff(np.append(heads, len(terms)))
    blocks = -(-found // BLOCK)
    first_block = np.concatenate(([0], np.cumsum(blocks)))
    nth = np.arange(first_block[-1]) - np.repeat(first_block[:-1], blocks)
    starts = np.repeat(heads, blocks) + nth * BLOCK
    ends = np.append(starts[1:], len(terms))
    gaps = np.diff(row, prepend=0)
    gaps[heads] = row[heads]
    packed, sizes = compress(np.stack([gaps, tf], axis=1).ravel())
    size_sums = np.cumsum(sizes)
    some = len(terms) > 0
    return [ids, lengths, terms[heads], found, first_block, row[ends - 1] if some else row,
            size_sums[2 * ends - 1] if some else row, np.maximum.reduceat(tf, starts) if some else row,
            np.minimum.reduceat(lengths[row], starts) if some else row, packed.tobytes()]


def build_index(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                segment_bytes: int = 8 << 20, segment_docs: int = 50_000) -> DataFrame:
    """The index of all documents, one row per segment, stored below ``spark.checkpoint.dir``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, terms, size, rows = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            values = segment(np.concatenate(ids), np.concatenate(lengths), np.concatenate(terms))
            kinds = [pa.int64(), pa.int32(), pa.int64(), *[pa.int32()] * 6]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, kind))
                       for v, kind in zip(values, kinds)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([values[-1]], pa.binary())], schema=None,
                                              names=[c.split()[0] for c in INDEX_SCHEMA.split(",")])

        for batch in batches:
            doc = batch.column(0).to_numpy(zero_copy_only=False)
            for start, end, data, offsets in text_chunks(batch.column(1)):
                if rows and (size + len(data) > segment_bytes or rows + end - start > segment_docs):
                    yield row()
                    ids, lengths, terms, size, rows = [], [], [], 0, 0
                hashes, counts = term_hashes(data, offsets)
                ids.append(doc[start:end])
                lengths.append(counts)
                terms.append(hashes)
                size, rows = size + len(data), rows + end - start
        if rows:
            yield row()

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"),
                                                            F.col(text_column).cast("string").alias("t"))
    # Readers and writers hold a whole row group in memory, so each segment gets its own.
    return Stored(docs.sparkSession, "text-index", {"parquet.block.row.count.limit": 1})(texts.mapInArrow(index, INDEX_SCHEMA))


def part(tf: np.ndarray, length: np.ndarray, total_docs: int, total_terms: int) -> np.ndarray:
    """A term's part of a document's score before its weight, up to a million; rises with ``tf`` only."""
    size = 100 - 25 + 25 * length.astype(np.int64) * total_docs // total_terms
    return 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * size)


class Segment:
    """One row of the index, opened for the corpus it belongs to."""

    def __init__(self, row: dict, total_docs: int, total_terms: int):
        self.__dict__.update(row)
        self.totals = total_docs, total_terms
        self.bounds = part(self.block_tf, self.block_length, *self.totals)
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, first: int, last: int, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and score parts of the blocks from ``first`` to before ``last`` of a list that starts at ``start``."""
        values = decompress(self.postings[self.block_end[first - 1] if first else 0:self.block_end[last - 1]])
        docs = np.cumsum(values[::2]) + (self.block_last[first - 1] if first > start else 0)
        return docs, part(values[1::2], self.lengths[docs], *self.totals)

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents and score parts of a term."""
        if term not in self.opened:
            first, last = self.first_block[term], self.first_block[term + 1]
            self.opened[term] = self.block(first, last, first)
        return self.opened[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (positions) that may score ``least`` or more, and their whole scores."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        at, weights = at[here], weights[here]
        if not len(at):
            return at, at
        firsts, lasts = self.first_block[at], self.first_block[at + 1]
        bounds = weights * np.array([self.bounds[a:b].max() for a, b in zip(firsts, lasts)])
        order = np.argsort(bounds, kind="stable")
        sums = np.cumsum(bounds[order])
        essential, others = order[sums >= least], order[sums < least][::-1]
        scores = np.zeros(len(self.docs), np.int64)
        for k in essential:
            docs, parts = self.whole(at[k])
            scores[docs] += weights[k] * parts
        found = np.flatnonzero(scores)
        found = found[scores[found] + (sums[len(others) - 1] if len(others) else 0) >= least]
        # What each of the other lists can still add, by the block that would hold the document.
        blocks, tops = [], []
        for k in others if len(found) else ():
            block = firsts[k] + np.searchsorted(self.block_last[firsts[k]:lasts[k]], found)
            inside = block < lasts[k]
            blocks.append(np.where(inside, block, -1))
            tops.append(np.where(inside, weights[k] * self.bounds[np.minimum(block, lasts[k] - 1)], 0))
        if blocks:
            blocks, tops, total = np.array(blocks), np.array(tops), scores[found]
            rest = tops.sum(axis=0)
            alive = np.flatnonzero(total + rest >= least)
            for k, block, top in zip(others, blocks, tops):
                if not len(alive):
                    break
                rest[alive] -= top[alive]
                for b in np.unique(block[alive]):
                    if b >= 0:
                        key = -1 - int(b)
                        if key not in self.opened:
                            self.opened[key] = self.block(b, b + 1, firsts[k])
                        docs, parts = self.opened[key]
                        mine = alive[block[alive] == b]
                        place = np.minimum(np.searchsorted(docs, found[mine]), len(docs) - 1)
                        total[mine] += np.where(docs[place] == found[mine], weights[k] * parts[place], 0)
                alive = alive[total[alive] + rest[alive] >= least]
            return found[alive], total[alive]
        return found, scores[found]


def search(index: DataFrame, queries: DataFrame, text_column: str = "text", id_column: str = "item_id", k: int = 20,
           query_block: int = 2_000) -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank (from 1), doc_id, score.

    Queries are searched in blocks of about ``query_block``, so what is sent to each task has a bound.
    """
    spark = index.sparkSession
    stored = Stored(spark, "text-search")
    totals = index.select(F.size(F.filter("lengths", lambda n: n > 0)).alias("docs"),
                          F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms")) \
        .agg(F.sum("docs"), F.sum("terms")).first()
    total_docs, total_terms = totals[0] or 0, totals[1] or 0

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column(1)):
                hashes, counts = term_hashes(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start).take(
                    pa.array(np.repeat(np.arange(end - start), counts))), pa.array(hashes)], names=["query", "term"])

    asked = stored(queries.select(F.col(id_column).alias("item_id"), F.col(text_column).cast("string").alias("t"))
                   .withColumn("query", F.monotonically_increasing_id()))
    terms = asked.select("query", "t").mapInArrow(terms_of, "query long, term long").groupBy("query", "term").count()
    lists = index.select(F.explode(F.arrays_zip("terms", "found")).alias("l")).select(F.col("l.terms").alias("term"), "l.found")
    held = lists.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("found").alias("df"))
    weight = F.floor(1000 * F.ln((2 * F.lit(total_docs) + 2).cast("double") / (2 * F.col("df") + 1).cast("double")))
    weighted = stored(terms.join(held, "term").select("query", F.struct("term", (weight * F.col("count")).alias("weight")).alias("w"))
                      .groupBy("query").agg(F.collect_list("w").alias("terms")))

    blocks = max(1, -(-weighted.count() // query_block))
    best = [_search_block(index, weighted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == b), total_docs, total_terms, k)
            for b in range(blocks)]
    found = best[0]
    for more in best[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(asked.select("query", "item_id"), "query")
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(index: DataFrame, weighted: DataFrame, total_docs: int, total_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of each query of one block of queries."""
    asked = [(r["query"], np.array([t["term"] for t in r["terms"]], np.int64), np.array([t["weight"] for t in r["terms"]], np.int64))
             for r in weighted.collect()]
    shared = index.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per query a heap of (score, -id): its first entry is the k-th best so far.
        heaps: list[list[tuple[int, int]]] = [[] for _ in shared.value]
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: np.frombuffer(batch.column(name)[n].as_buffer(), np.uint8) if name == "postings"
                       else batch.column(name)[n].values.to_numpy() for name in batch.schema.names}
                if not len(row["terms"]):
                    continue
                opened = Segment(row, total_docs, total_terms)
                for heap, (_, terms, weights) in zip(heaps, shared.value):
                    docs, scores = opened.search(terms, weights, heap[0][0] if len(heap) == k else 1)
                    if len(docs) > k:
                        order = np.lexsort((opened.docs[docs], -scores))[:k]
                        docs, scores = docs[order], scores[order]
                    for score, doc in zip(scores.tolist(), opened.docs[docs].tolist()):
                        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -doc))
        out = [(query, -doc, score) for heap, (query, _, _) in zip(heaps, shared.value) for score, doc in heap]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def best_documents_of_benchmark(spark, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
