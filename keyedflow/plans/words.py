"""Jobs over the text-line and vocabulary topics: word counts, their replays and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.operators import counting, sketches
from keyedflow.sources.topics import distinct_records, read_table


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every word of the text-line topic over all time."""
    return counting.word_count(read_table(spark, tables_dir, "text_lines"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every text line, with its position in the line."""
    return counting.tokenize_lines(read_table(spark, tables_dir, "text_lines"))


def word_count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words counted per record key (source), for comparing vocabularies."""
    return counting.word_count_per_key(read_table(spark, tables_dir, "text_lines"))


def word_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count replayed as one update per token."""
    return counting.word_count_changelog(read_table(spark, tables_dir, "text_lines"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with rank and count."""
    return counting.top_words(word_count(spark, tables_dir), k)


def shared_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of both vocabulary topics with the sum of their two counts."""
    return counting.shared_vocabulary(read_table(spark, tables_dir, "vocab_a"),
                                      read_table(spark, tables_dir, "vocab_b"))


def shared_vocabulary_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared-vocabulary join replayed as one update per token."""
    return counting.shared_vocabulary_changelog(read_table(spark, tables_dir, "vocab_a"),
                                                read_table(spark, tables_dir, "vocab_b"))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = distinct_records(read_table(spark, tables_dir, "text_lines"), ["value"])
    return counting.line_words(recs, ("partition",))


def approx_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimates of every word's count of the text-line topic."""
    return sketches.count_min_estimates(_tokens(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per text-line partition and overall."""
    return sketches.distinct_words(_tokens(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The heaviest words of the text-line topic from bounded-memory summaries."""
    return sketches.heavy_hitters(_tokens(spark, tables_dir), k)


def word_count_update_feed(spark: SparkSession, tables_dir: str, commit_seconds: int = 30) -> DataFrame:
    """The count updates a running word count publishes when it flushes once per
    commit interval: one update per word and interval with the word's count at
    the interval's end, consecutive updates inside an interval merged."""
    return counting.update_feed(read_table(spark, tables_dir, "text_lines"), commit_seconds)


def source_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, tokens and distinct words per text-line source and day."""
    return counting.source_activity(read_table(spark, tables_dir, "text_lines"))


def common_phrases(spark: SparkSession, tables_dir: str, min_count: int = 10, min_lift: float = 10) -> DataFrame:
    """Two-word phrases of the text-line topic whose words occur together far more often than by chance."""
    return counting.common_phrases(read_table(spark, tables_dir, "text_lines"), min_count, min_lift)


def word_bursts(spark: SparkSession, tables_dir: str, min_count: int = 10, min_lift: float = 2) -> DataFrame:
    """Words whose share of a day's tokens is at least ``min_lift`` times that of the week before."""
    return counting.word_bursts(read_table(spark, tables_dir, "text_lines"), min_count, min_lift)
