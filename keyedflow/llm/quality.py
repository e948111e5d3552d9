"""Quality classifier trained without labels, from heuristics that vote.

1. Seven heuristics look at every document and vote good, bad or nothing.
2. Expectation-maximisation over the counts of vote patterns estimates how often each
   heuristic is right and gives every pattern a probability of being good. There are at most
   3^7 patterns, so only their counts reach the driver, whatever the corpus size.
3. A linear scorer over hashed word features learns those probabilities and scores all
   documents, also those on which few heuristics vote.

The scorer is fitted on about ``fit_texts`` different texts chosen by their hash (all, if there are
fewer), so copies have no say in the sample; vote counts and scores cover every document. Null and empty texts, and texts without words, score
0 and are not kept. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.stored import Stored
from keyedflow.llm.wordhash import SPACE, mix, shingle_hashes, text_chunks, word_hashes

HEURISTICS = 7
BUCKETS = 1024
UPPER, SYMBOL, STOP, LETTER = (np.zeros(256, dtype=bool) for _ in range(4))
UPPER[65:91] = True
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
SYMBOL[list(b"#$%&*|=<>{}[]\\^~_+@/!")] = True
STOP[list(b".!?")] = True
# Character classes for word features: lower, upper, digit, sentence mark, other marks, non-ASCII.
KIND = np.full(256, 4, dtype=np.uint64)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[list(b".,!?;:")], KIND[128:] = 0, 1, 2, 3, 5


def _repeats(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each value occurred earlier in the same row."""
    keys = mix(values + mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(keys), dtype=bool)
    seen[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return seen


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows small enough that their feature table takes a few megabytes."""
    return text_chunks(column, 1 << 18, 1_000)


def describe(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes (rows x heuristics, -1 bad, 1 good), hashed features (rows x buckets), word counts."""
    rows = len(offsets) - 1
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    row = np.repeat(np.arange(rows), counts)

    def per_row(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(mask)))
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    inside = ~SPACE[data]
    chars, letters = np.maximum(per_row(inside), 1), np.maximum(per_row(LETTER[data]), 1)
    n = np.maximum(counts, 1)
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside & (np.concatenate(([True], ~inside[:-1])) | breaks[:-1])) if len(data) else np.zeros(0, int)
    ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | breaks[1:])) if len(data) else starts
    lengths = ends - starts + 1
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    grams, gram_first = shingle_hashes(words, first, 3)
    gram_row = np.repeat(np.arange(rows), np.diff(gram_first))
    again = _repeats(grams, gram_row)
    gram_n = np.maximum(np.diff(gram_first), 1)

    def share(mask: np.ndarray, of: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.bincount(at, weights=mask, minlength=rows) / of

    spelled = LETTER[data[starts]]
    short = share((lengths <= 3) & spelled, np.maximum(share(spelled, 1, row), 1), row)
    # (signal, bad above, good below, fewest words). The first five look for one fault each, and
    # its absence says nothing.
    signals = [
        (per_row(SYMBOL[data]) / chars, 0.08, -1, 4),
        (per_row(UPPER[data]) / letters, 0.4, -1, 4),
        (share(same, n, row), 0.2, -1, 8),
        (share(again, gram_n, gram_row), 0.3, -1, 20),
        (share(~spelled & (lengths == 1), n, row), 0.2, -1, 8),
        (0.5 - short, 0.42, 0.3, 20),
        (np.abs(per_row(STOP[data]) / n - 0.08), 0.3, 0.08, 20),
    ]
    votes = np.zeros((rows, HEURISTICS), dtype=np.int8)
    for k, (value, bad, good, least) in enumerate(signals):
        votes[:, k] = np.where(counts < least, 0, np.where(value > bad, -1, np.where(value < good, 1, 0)))

    features = np.zeros(rows * BUCKETS)
    if len(words):
        shape = KIND[data[starts]] * np.uint64(6) + KIND[data[ends]]
        length = np.minimum(lengths, 15).astype(np.uint64)
        for tag, value, at, total in ((1, shape * np.uint64(16) + length, row, n), (2, same.astype(np.uint64), row, n),
                                      (3, again.astype(np.uint64), gram_row, gram_n)):
            slot = mix(value + np.uint64(tag << 32)) % np.uint64(BUCKETS)
            features += np.bincount(at * BUCKETS + slot.astype(np.int64), weights=1 / total[at], minlength=len(features))
    return votes, np.sqrt(features.reshape(rows, BUCKETS)), counts


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(probability of good per pattern, accuracy per heuristic) by expectation-maximisation.

    ``patterns`` holds votes -1, 0, 1. Heuristics are taken as independent given the class. The
    estimate starts from taking one bad vote as bad, since each looks for another kind of fault.
    """
    good = np.where((patterns < 0).any(axis=1), 0.05, 0.95)
    given = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        for vote in (-1, 0, 1):
            given[:, :, vote + 1] = weight @ (patterns == vote) + 0.5
        given /= given.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        log = np.log(prior)[:, None] + np.stack([
            np.log(given[c][np.arange(patterns.shape[1]), patterns + 1]).sum(axis=1) for c in (0, 1)])
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    right = prior[0] * given[0, :, 0] + prior[1] * given[1, :, 2]
    voted = right + prior[0] * given[0, :, 2] + prior[1] * given[1, :, 0]
    return good, right / voted


def fit_scorer(features: np.ndarray, target: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model, by accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead, rate = w, 4 / max(1e-9, float((x ** 2).sum(axis=1).mean()))
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50)))
        new = ahead - rate * (x.T @ (p - target) / len(x) + penalty * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def score_quality(docs: DataFrame, text_column: str = "text", fit_texts: int = 10_000) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``quality_keep`` (score of 0.5 or more) to the documents."""
    stored = Stored(docs.sparkSession, "quality")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(HEURISTICS)
        for batch in batches:
            chosen = batch.schema.names == ["t", "chosen"]
            for _, _, data, offsets in chunks(batch.column(0)):
                votes, features, counts = describe(data, offsets)
                codes = np.where(counts > 0, (votes + 1) @ powers, -1)
                if chosen:
                    yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array([f.tobytes() for f in features.astype(np.float32)])],
                                                     names=["pattern", "features"])
                else:
                    values, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()), pa.array(n, pa.int64())], names=["pattern", "count"])

    text = F.col(text_column).cast("string")
    table = (docs.select(text.alias("t")).mapInArrow(vote, "pattern long, count long").where("pattern >= 0")
             .groupBy("pattern").agg(F.sum("count").alias("count")).collect())
    place = F.xxhash64(text)
    texts = docs.agg(F.approx_count_distinct(place)).first()[0]
    part = F.pmod(place, F.lit(1_000_003)) < F.lit(int(1_000_003 * min(1.0, fit_texts / max(1, texts))) + 1)
    drawn = docs.where(part & text.isNotNull()).select(text.alias("t"), place.alias("chosen")).dropDuplicates(["chosen"])
    sample = stored(drawn.mapInArrow(vote, "pattern long, features binary")).where("pattern >= 0").collect()
    weights, usual = None, 0.0
    if table and sample:
        digits = lambda codes: np.array(codes)[:, None] // 3 ** np.arange(HEURISTICS) % 3 - 1
        codes = [r["pattern"] for r in table]
        good, _ = estimate_accuracies(digits(codes), np.array([r["count"] for r in table], float))
        by_code = dict(zip(codes, good))
        share = np.average(good, weights=[r["count"] for r in table])
        usual = float(np.log((share + 0.01) / (1.01 - share)))
        weights = fit_scorer(np.stack([np.frombuffer(r["features"], np.float32) for r in sample]),
                             np.array([by_code[r["pattern"]] for r in sample], np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for start, end, data, offsets in chunks(batch.column(place_of_text)):
                _, features, counts = describe(data, offsets)
                if weights is not None:
                    # Few words say little: their score leans towards the share of good texts.
                    trust = counts / (counts + 10)
                    logit = trust * (features @ weights[:-1] + weights[-1]) + (1 - trust) * usual
                    value = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
                    scores[start:end] = np.where(counts > 0, value, 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(scores >= 0.5)],
                                             names=[*batch.schema.names, "quality_score", "quality_keep"])

    own = docs.drop("quality_score", "quality_keep")
    place_of_text = own.columns.index(text_column)
    schema = T.StructType([*own.schema.fields, T.StructField("quality_score", T.DoubleType()),
                           T.StructField("quality_keep", T.BooleanType())])
    return own.mapInArrow(score, schema)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs).select("doc_id", "quality_score", "quality_keep")
