"""Toxicity scores of texts whose insults may be disguised.

Disguised words (digits and symbols for letters, letters spelled apart, letters repeated) are
restored first: all readings of their characters form a lattice, and Viterbi decoding picks
the most likely one under a character trigram model counted over the whole corpus. The score
then comes from the beginnings of the words of the restored text: for each beginning that hardly
any but toxic texts hold, the share of toxic texts among the labelled ones that hold it. Some
beginnings are common in clean texts too, but seldom frequent in one; so a beginning that is
frequent in a text counts as a sign of its own.

Signs are learned from about ``fit_rows`` different labelled texts, chosen by a hash of the text;
copies count once, or the plain words of a text copied often would become signs. Null and empty
texts, and texts without a telling sign, get the small share of toxic texts among such texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.language import LETTER, TO_SPACE, padded
from keyedflow.llm.stored import Stored
from keyedflow.llm.wordhash import mix, text_chunks

# Bytes of a word's beginning, the space before it included.
BEGINNINGS = (5, 7)
# A beginning is frequent when it comes twice or more, and at least once in so many bytes.
FREQUENT = 800
LEAST_TOXIC = 8
TELLING = 0.9
# Texts are drawn by the remainder of their hash.
HASHES = 1_000_003
# Letters that a digit or symbol can stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
            "!": "i", "|": "il", "+": "t", "(": "c"}
MARKS = "".join(re.escape(c) for c in READINGS)
DISGUISED = re.compile(
    rf"(?<![^\s])(?:[a-z{MARKS}]*[a-z][{MARKS}]+[a-z][a-z{MARKS}]*|[{MARKS}][a-z{MARKS}]*[a-z]{{2}}[a-z{MARKS}]*"
    rf"|[a-z]*([a-z])\1\1[a-z]*|[a-z{MARKS}](?:[ ._*-][a-z{MARKS}]){{3,}})(?=[\s.,;:?!]|$)")
MAYBE = r"(?i)[a-z][0-9@$!|+(]+[a-z]|(?:^|\s)[0-9@$!|+(][a-z0-9@$!|+(]*[a-z]{2}|([a-z])\1\1|(?:^|\s)\S(?:[ ._*-]\S){3,}(?:\s|$)"

# Characters of the trigram model: space, a to z, anything else.
SYMBOL = np.full(256, 27, dtype=np.int64)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[[9, 10, 11, 12, 13, 32]] = 0
KINDS = 28


def count_trigrams(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Character trigram counts over all texts; at most 28^3 sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS ** 3, np.int64)
        for batch in batches:
            for _, _, data, _ in text_chunks(batch.column(0)):
                s = SYMBOL[data]
                total += np.bincount((s[:-2] * KINDS + s[1:-1]) * KINDS + s[2:], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["code", "n"])

    rows = (docs.select(padded(F.col(text_column)).alias("t")).mapInArrow(count, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(KINDS ** 3)
    for r in rows:
        counts[r["code"]] = r["n"]
    return counts


class Restorer:
    """Reads disguised words under a character trigram model."""

    def __init__(self, trigrams: np.ndarray):
        counts = trigrams.reshape(KINDS, KINDS, KINDS) + 0.05
        self.log = np.log(counts / counts.sum(axis=2, keepdims=True))
        self.restore = lru_cache(maxsize=1 << 17)(self._restore)

    def _restore(self, word: str) -> str:
        """The most likely reading of a disguised word."""
        letters = re.sub(r"[ ._*-]", "", word) if re.fullmatch(r".(?:[ ._*-].)+", word) else word
        # Steps of the lattice: (readings of a run); a run of letters may be one letter or two.
        steps = []
        for run in re.finditer(r"(.)\1*", letters):
            for reading in [READINGS.get(run[1], run[1])]:
                steps.append([c * n for c in reading for n in {1, min(2, len(run[0]))}])
        best = {(0, 0): (0.0, "")}
        for options in [*steps, [" "]]:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, read) in best.items():
                for option in options:
                    x, y, total = a, b, cost
                    for c in option:
                        k = int(SYMBOL[ord(c)]) if ord(c) < 128 else 27
                        total += self.log[x, y, k]
                        x, y = y, k
                    # Readings of different lengths compare by likelihood per letter.
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, read + option)
            best = reached
        return max(best.values())[1].rstrip()

    def text(self, text: str) -> str:
        return DISGUISED.sub(lambda m: self.restore(m[0]), text)


def _restored(column: pa.Array, maybe: pa.Array, restorer: Restorer) -> pa.Array:
    """Padded lower-case texts with the disguised words of some of them restored."""
    if not any(maybe.to_pylist()):
        return column
    return pa.array([restorer.text(t.as_py()) if m.as_py() else t.as_py() for t, m in zip(column, maybe)], pa.string())


def _signs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the word beginnings that each text holds, and of its frequent ones, and their rows."""
    letters = np.concatenate((TO_SPACE[data], np.full(max(BEGINNINGS), 32, np.uint8)))
    starts = np.flatnonzero((letters[:len(data)] == 32) & LETTER[letters[1:len(data) + 1]])
    codes, at = [], []
    for size in BEGINNINGS:
        code, whole = np.full(len(starts), size, np.uint64), np.ones(len(starts), bool)
        for k in range(size):
            step = letters[starts + k]
            code = (code << np.uint64(8)) | step
            whole &= (step != 32) | (k in (0, size - 1))
        codes.append(mix(code[whole]))
        at.append(np.searchsorted(offsets, starts[whole], side="right") - 1)
    codes, rows = np.concatenate(codes), np.concatenate(at)
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    first = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])))[:len(codes)])
    times = np.diff(np.append(first, len(codes)))
    codes, rows = codes[first], rows[first]
    frequent = (times > 1) & (times * FREQUENT >= np.diff(offsets)[rows])
    return np.concatenate((codes, mix(codes[frequent] + np.uint64(1)))), np.concatenate((rows, rows[frequent]))


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                   fit_rows: int = 20_000) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 for a score of 0.5 or more) to the documents.

    ``labelled`` holds texts and a 0/1 label; rows with a null label are left out.
    """
    spark = docs.sparkSession
    restorer = spark.sparkContext.broadcast(count_trigrams(docs, text_column))
    text = F.col(text_column).cast("string")
    maybe = F.coalesce(text.rlike(MAYBE), F.lit(False))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Restorer(restorer.value)
        for batch in batches:
            toxic = np.array(batch.column(2).to_pylist(), dtype=np.int64)
            for start, end, data, offsets in text_chunks(_restored(batch.column(0), batch.column(1), reader)):
                signs, rows = _signs(data, offsets)
                values, at = np.unique(signs, return_inverse=True)
                held = np.bincount(at, minlength=len(values))
                bad = np.bincount(at, weights=toxic[start:end][rows], minlength=len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(bad), pa.array(held)],
                                                 names=["sign", "bad", "n"])

    rows = labelled.where(F.col(label_column).isNotNull()).withColumn("_hash", F.xxhash64(text))
    part = max(1, int(HASHES * min(1.0, fit_rows / max(1, rows.count()))))
    while True:
        # Only the texts drawn are moved; where many are copies, more are drawn.
        drawn = rows.where(F.pmod("_hash", F.lit(HASHES)) < part)
        different, prior = (drawn.select("_hash", F.col(label_column).cast("double").alias("label")).distinct()
                            .agg(F.count(F.lit(1)), F.coalesce(F.avg("label"), F.lit(0.0))).first())
        if part == HASHES or 2 * different >= fit_rows:
            break
        part = min(HASHES, part * fit_rows // max(1, different))
    sample = (drawn.dropDuplicates(["_hash", label_column])
              .select(padded(text).alias("t"), maybe.alias("maybe"), F.col(label_column).cast("int").alias("label")))
    telling = (Stored(spark, "toxicity")(sample.mapInArrow(count, "sign long, bad long, n long")
                                         .groupBy("sign").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
                                         .where((F.col("bad") >= LEAST_TOXIC) & (F.col("bad") >= TELLING * F.col("n"))))
               .orderBy("sign").toPandas())
    signs = telling["sign"].to_numpy(np.int64)
    shares = ((telling["bad"] + prior) / (telling["n"] + 1)).to_numpy(float)
    rest = 0.02 + 0.3 * prior

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Restorer(restorer.value)
        for batch in batches:
            scores = np.full(batch.num_rows, min(rest, 0.49))
            for start, end, data, offsets in text_chunks(_restored(batch.column("t"), batch.column("maybe"), reader)):
                found, at = _signs(data, offsets)
                if len(signs) and len(found):
                    place = np.minimum(np.searchsorted(signs, found.view(np.int64)), len(signs) - 1)
                    hit = signs[place] == found.view(np.int64)
                    np.maximum.at(scores, start + at[hit], shares[place[hit]])
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             names=["own", "score", "predicted"])

    own = docs.drop("score", "predicted")
    rows = own.select(F.struct("*").alias("own"), padded(text).alias("t"), maybe.alias("maybe"))
    schema = T.StructType([rows.schema["own"], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return rows.mapInArrow(score, schema).select("own.*", "score", "predicted")


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labelled = docs.where(~held_out).join(labels, "doc_id")
    scored = score_toxicity(docs.withColumn("held_out", held_out), labelled)
    return scored.select("doc_id", "held_out", "score", "predicted")
