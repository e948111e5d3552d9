"""Quality rules of web text: broken texts, and lines that a whole host repeats.

Menus, notices and licence lines recur on most pages of a host. This operator hashes every
line after lower-casing A-Z and collapsing its white space, and counts on how many different texts
of the host it occurs. Lines above the limit are removed, and a document that keeps too little of its
text is rejected.

* Exact copies of a text count as one document, so a page that was captured often keeps its lines.
* A line is frequent when more than ``least`` different texts and more than ``share`` of all
  different texts of its host hold it, so the rule behaves alike at every size.
* A null text is an empty text, a null host is a host of its own, and repeated rows get equal results.
  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.stored import Stored
from keyedflow.llm.wordhash import LOWER, SPACE, list_column, mix, shingle_hashes, span_hashes, text_chunks, word_spans

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
LINE_FEED = np.zeros(256, dtype=bool)
LINE_FEED[10] = True
# A frequent line is repeated this many times in the join, so one line of a third of all documents
# is spread over as many tasks.
SALTS = 16
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def occurs_again(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its row holds it elsewhere too, and whether its row holds it earlier."""
    keys = mix(values + mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    later[order[1:]] = same
    return shared, later


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """The MEASURES of each text; hash, word count and number of each line with a word; lines per text."""
    rows = len(offsets) - 1
    starts, ends = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)

    def per_row(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(mask)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    line_starts, line_ends = word_spans(data, offsets, LINE_FEED)
    line_first, line_last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    spoken = line_last > line_first
    line_starts, line_ends, line_first, line_last = (x[spoken] for x in (line_starts, line_ends, line_first, line_last))
    line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
    feeds = np.concatenate(([0], np.cumsum(data == 10)))
    numbers = feeds[line_starts] - feeds[offsets[line_rows]]
    _, repeated = occurs_again(span_hashes(data, line_starts, line_ends), line_rows)

    windows, window_first = shingle_hashes(span_hashes(data, starts, ends), first, 3)
    window_rows = np.repeat(np.arange(rows), np.diff(window_first))
    shared, _ = occurs_again(windows, window_rows)
    at = (np.arange(len(windows)) - window_first[window_rows] + first[window_rows])[shared]
    covered = np.zeros(len(starts) + 2, dtype=bool)
    for k in range(3):
        covered[at + k] = True
    covered = np.concatenate(([0], np.cumsum(covered)))
    measures = [np.diff(first), per_row(~SPACE[data] & (data & 0xC0 != 0x80)), per_row(SYMBOL[data]),
                np.bincount(line_rows[repeated], minlength=rows), covered[first[1:]] - covered[first[:-1]]]
    folded = span_hashes(span_hashes(LOWER[data], starts, ends), line_first, line_last)
    return measures, [folded.view(np.int64), line_last - line_first, numbers], np.bincount(line_rows, minlength=rows)


def apply_line_rules(docs: DataFrame, text_column: str = "text", host_column: str = "source", least: int = 5,
                     share: float = 0.005, least_left: float = 0.5, clean_text: bool = False) -> DataFrame:
    """Add the MEASURES, ``base_failed``, ``removed_words`` and ``kept`` to the documents.

    ``base_failed`` marks texts of fewer than 50 words and texts with over half of their words in
    repeated three-word runs. ``kept`` is false for these, and for documents of whose words less
    than ``least_left`` is left without frequent lines. With ``clean_text`` the text column comes
    back without these lines; otherwise it is left out. Columns of these names are replaced.
    """
    stored = Stored(docs.sparkSession, "line-rules")
    added = [*MEASURES, "base_failed", "removed_words", "kept"]
    own = [c for c in docs.columns if c not in (text_column, *added)]
    text = F.col(text_column).cast("string")
    rows = docs.select(F.struct(F.lit(0).alias("row"), *[F.col(c).alias(f"c{k}") for k, c in enumerate(own)]).alias("own"),
                       F.xxhash64(host_column).alias("host"), F.xxhash64(text).alias("same"), text.alias("t"))
    kinds = [pa.int64(), pa.int32(), pa.int32()]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("t")):
                measures, lines, per_text = measure(data, offsets)
                kept = batch.slice(start, end - start)
                kept = kept if clean_text else kept.drop_columns(["t"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *[pa.array(m, pa.int64()) for m in measures],
                     *[list_column(x, per_text, kind) for x, kind in zip(lines, kinds)]],
                    names=[*kept.schema.names, *MEASURES, "line", "words", "number"])

    passed = rows if clean_text else rows.drop("t")
    schema = T.StructType([*passed.schema.fields, *[T.StructField(m, T.LongType()) for m in MEASURES],
                           *[T.StructField(n, T.ArrayType(k)) for n, k in
                             (("line", T.LongType()), ("words", T.IntegerType()), ("number", T.IntegerType()))]])
    texts = stored(rows.mapInArrow(describe, schema).withColumn("id", F.monotonically_increasing_id()))

    held = texts.select("host", "same", F.explode("line").alias("line")).distinct().groupBy("host", "line").count()
    hosts = texts.select("host", "same").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    frequent = (held.where(F.col("count") > least).join(hosts, "host").where(F.col("count") > share * F.col("texts"))
                .select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    lines = texts.select("id", "host", F.pmod("id", F.lit(SALTS)).cast("int").alias("salt"),
                         F.explode(F.arrays_zip("line", "words", "number")).alias("l")) \
        .select("id", "host", "salt", "l.*")
    removed = lines.join(frequent, ["host", "line", "salt"]).groupBy("id").agg(
        F.sum("words").alias("removed_words"), F.collect_list("number").alias("gone"))

    found = texts.join(removed, "id", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words") >= least_left * F.col("n_words")
    out = [F.col(f"own.c{k}").alias(c) for k, c in enumerate(own)]
    if clean_text:
        rest = F.filter(F.split("t", "\n"), lambda line, k: ~F.coalesce(F.array_contains("gone", k), F.lit(False)))
        out.append(F.array_join(rest, "\n").alias(text_column))
    return found.select(*out, *MEASURES, failed.alias("base_failed"), "removed_words", (~failed & left).alias("kept"))


def documents_without_boilerplate(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source stands for its host."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return apply_line_rules(docs).drop("source")
