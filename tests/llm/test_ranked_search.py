"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from keyedflow.llm.ranked_search import build_index, compress, decompress, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def best(docs, queries, k):
    found = [(d, terms(t)) for d, t in docs if d is not None]
    sizes = [sum(c.values()) for _, c in found]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in found for t in c)
    out = []
    for query, text in queries:
        scores = []
        for (doc, held), size in zip(found, sizes):
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * held[t] // (1000 * held[t] + 12 * (75 + 25 * size * n // total)))
                        for t, times in terms(text).items() if held[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def run(spark, docs, queries, k, **sizes):
    index = build_index(spark.createDataFrame([(*d, 1, b"x") for d in docs], "doc_id long, text string, terms int, postings binary"), **sizes)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return sorted((tuple(r) for r in search(index, asked, k=k, query_block=7).collect()), key=str)


def test_search_equals_scoring_all_documents(spark):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(n, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for n in range(3000)]
    docs += [(4000 + n, "same Text, same text") for n in range(40)]
    docs += [(5000, None), (5001, ""), (5002, "?! --"), (5003, "Ünï ünï ÜNÏ z9" + " w1" * 50_000), (None, "w1 w2"), (7, "w1 w1 repeated id")]
    queries = [(n, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for n in range(20)]
    queries += [(50, "same TEXT"), (51, None), (52, "nowhere"), (None, "w1 w2 w3"), (53, "Ünï w1 w1")]
    expected = best(docs, queries, 5)
    assert run(spark, docs, queries, 5) == expected
    assert run(spark, docs, queries, 5, segment_bytes=20_000, segment_docs=150) == expected


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")], 5) == [] and run(spark, [(1, "a")], [], 5) == [] and run(spark, [(1, None)], [(1, "a")], 5) == []


def test_numbers_survive_compression():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2_097_151, 2_097_152, 2 ** 31 - 1, 2 ** 34, 0], np.int64)
    packed, sizes = compress(values)
    assert (decompress(packed) == values).all() and sizes.sum() == len(packed)


def test_memory_for_the_index_does_not_grow_with_the_segments_of_a_task(spark):
    docs = spark.createDataFrame([(i, f"word{i} common") for i in range(60)], "doc_id long, text string").coalesce(1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5")
    try:
        index = build_index(docs, segment_bytes=100)
    finally:
        spark.conf.set(setting, before)
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in index.inputFiles()]
    sizes = [f.metadata.row_group(g).num_rows for f in files for g in range(f.num_row_groups)]
    assert len(sizes) > 5 and max(sizes) == 1
