"""Jobs over the two pair topics: the 30-second windowed pairing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyedflow.operators import diagnostics, joins
from keyedflow.session import new_run_dir
from keyedflow.sinks.tables import write_and_read
from keyedflow.sources.topics import read_table


def windowed_pair_join(spark: SparkSession, tables_dir: str, within_seconds: int = 30,
                       out_dir: str | None = None) -> DataFrame:
    """Left and right records with equal keys at most 30 s apart, as 'left-right'
    pairs keyed by that text. The pairs are stored once; each is printed before
    the swap ('[pairs]: joinkey, left-right') and the swapped pairs are written
    to an output topic folder with UTF-8 key and value."""
    from keyedflow.plans.writes import publish_pairs

    out_dir = out_dir or new_run_dir(spark, "pairs")
    pairs = joins.windowed_pair_join(read_table(spark, tables_dir, "pairs_left"),
                                     read_table(spark, tables_dir, "pairs_right"), within_seconds)
    stored = write_and_read(spark, pairs, os.path.join(out_dir, "pairs"))
    publish_pairs(stored, os.path.join(out_dir, "topic"))
    return stored


def pair_count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed pairs counted per join key."""
    return joins.pair_count_per_key(read_table(spark, tables_dir, "pairs_left"), read_table(spark, tables_dir, "pairs_right"))


def late_records(spark: SparkSession, tables_dir: str, grace_seconds: int = 86_340,
                 out_dir: str | None = None) -> DataFrame:
    """Pair-topic records older than their partition's newest earlier time by
    more than the grace period, written to a quarantine folder."""
    out_dir = out_dir or new_run_dir(spark, "late-records")
    late = diagnostics.late_records([read_table(spark, tables_dir, "pairs_left"),
                                     read_table(spark, tables_dir, "pairs_right")], grace_seconds)
    return write_and_read(spark, late, os.path.join(out_dir, "quarantine"))


def pair_grace_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that each grace period would lose to late records, to choose the join's retention."""
    left, right = read_table(spark, tables_dir, "pairs_left"), read_table(spark, tables_dir, "pairs_right")
    return joins.pair_grace_sweep(left, right, diagnostics.record_lateness([left, right]))
