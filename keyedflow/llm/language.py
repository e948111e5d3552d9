"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of the filter holds one bit per language, so one lookup returns all languages that
contain an n-gram. A text's language is the one that most of its n-grams belong to, after
each count is corrected for the filter's false positives.

An n-gram belongs to a language when it is at least a quarter as frequent there as in the
language where it is most frequent. N-grams are learned from about ``fit_texts`` different labelled
texts per language (all, if there are fewer), chosen by a hash of the text. A null text, and one without a letter, gets
``und`` with score 0; a text with letters but no known n-gram gets the most frequent language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.stored import Stored
from keyedflow.llm.wordhash import mix, text_chunks

SIZES = (3, 5)
LETTER = np.zeros(256, dtype=bool)
LETTER[97:123] = LETTER[128:] = True
TO_SPACE = np.where(LETTER, np.arange(256), 32).astype(np.uint64)
UNKNOWN = "und"


def padded(text: Column) -> Column:
    """Lower-cased text between two spaces, so that word ends show in the n-grams."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(" "))


def ngrams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the byte n-grams of padded texts whose second byte is a letter, and their rows."""
    if len(data) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = TO_SPACE[data]
    codes = np.full(len(data) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        codes = (codes << np.uint64(8)) | values[k:len(data) - size + 1 + k]
    good = LETTER[data[1:len(data) - size + 2]].copy()
    for k in range(1, size):
        cut = offsets[1:-1] - k
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    at = np.flatnonzero(good)
    return mix(codes[at]), np.searchsorted(offsets, at, side="right") - 1


class LanguageFilter:
    """Bit-sliced Bloom filter: ``slots[w, i]`` has a bit for each of 64 languages of word w."""

    def __init__(self, languages: list[str], grams: np.ndarray, owners: np.ndarray):
        self.languages = languages
        self.bits = max(10, int(16 * len(grams)).bit_length())
        self.slots = np.zeros((-(-len(languages) // 64), 1 << self.bits), dtype=np.uint64)
        bit = np.uint64(1) << (owners % 64).astype(np.uint64)
        for slot in self._places(grams):
            np.bitwise_or.at(self.slots, (owners // 64, slot), bit)
        filled = [np.mean(self.slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
        self.false_rate = np.array(filled) ** 2

    def _places(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = np.uint64((1 << self.bits) - 1)
        return (grams & keep).astype(np.int64), (grams >> np.uint64(32) & keep).astype(np.int64)

    def counts(self, grams: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Corrected number of n-grams of each row that belong to each language."""
        a, b = self._places(grams)
        total = np.bincount(rows, minlength=n_rows)
        out = np.zeros((n_rows, len(self.languages)))
        for word in range(len(self.slots)):
            masks = self.slots[word][a] & self.slots[word][b]
            for k in range(word * 64, min(word * 64 + 64, len(self.languages))):
                held = np.bincount(rows[(masks >> np.uint64(k % 64) & np.uint64(1)).astype(bool)], minlength=n_rows)
                out[:, k] = (held - total * self.false_rate[k]) / (1 - self.false_rate[k])
        return np.maximum(out, 0)


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    fit_texts: int = 2_000) -> LanguageFilter | None:
    """A filter of the languages in the labelled texts; None when there are none."""
    rows = labelled.where(F.col(lang_column).isNotNull())
    place = F.xxhash64(text_column)
    found = rows.groupBy(lang_column).agg(F.count(F.lit(1)), F.approx_count_distinct(place)).collect()
    sizes, different = {r[0]: r[1] for r in found}, {r[0]: max(1, r[2]) for r in found}
    if not sizes:
        return None
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    spark = labelled.sparkSession
    plan = spark.createDataFrame([(name, k, min(1.0, fit_texts / different[name])) for k, name in enumerate(languages)],
                                 "_lang string, k int, part double")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.array(batch.column(0).to_pylist(), dtype=np.int64)
            for start, end, data, offsets in text_chunks(batch.column(1)):
                found = [ngrams(data, offsets, size) for size in SIZES]
                grams = np.concatenate([g for g, _ in found])
                langs = owner[start:end][np.concatenate([r for _, r in found])]
                for k in np.unique(langs):
                    values, n = np.unique(grams[langs == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), k)), pa.array(values.view(np.int64)),
                                                      pa.array(n)], names=["k", "gram", "n"])

    part = F.pmod(place, F.lit(1_000_003)) / 1_000_003
    chosen = (rows.select(F.col(lang_column).alias("_lang"), padded(F.col(text_column)).alias("t"), part.alias("at"), place.alias("place"))
              .join(F.broadcast(plan), "_lang").where("at < part").dropDuplicates(["k", "place"]).select("k", "t"))
    stored = Stored(spark, "languages")
    counted = stored(chosen.mapInArrow(count, "k long, gram long, n long").groupBy("k", "gram").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("k").agg(F.sum("n").alias("total"))
    rates = counted.join(F.broadcast(totals), "k").withColumn("rate", F.col("n") / F.col("total"))
    top = rates.groupBy("gram").agg(F.max("rate").alias("top"), F.sum("n").alias("all"))
    owned = rates.join(top, "gram").where("4 * rate >= top and all > 2").select("k", "gram").toPandas()
    return LanguageFilter(languages, owned["gram"].to_numpy(np.int64).view(np.uint64), owned["k"].to_numpy(np.int64))


def identify_languages(docs: DataFrame, known: LanguageFilter | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the counts) to the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            letters = np.array(batch.column("letters").to_pylist(), dtype=bool)
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for start, end, data, offsets in text_chunks(batch.column("t")) if known else ():
                counts = sum(known.counts(*ngrams(data, offsets, size), end - start) for size in SIZES)
                best[start:end] = counts.argmax(axis=1)
                score[start:end] = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
            names = [known.languages[k] if ok and known else UNKNOWN for k, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0))],
                                             names=["own", "lang_pred", "score"])

    own = docs.drop("lang_pred", "score")
    text = F.col(text_column).cast("string")
    rows = own.select(F.struct("*").alias("own"), padded(text).alias("t"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = T.StructType([rows.schema["own"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(identify, schema).select("own.*", "lang_pred", "score")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = learn_languages(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(rows, known).select("doc_id", "held_out", "lang_pred", "score")
