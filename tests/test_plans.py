"""Physical-plan checks over the batch jobs."""

import os

import pytest

from keyedflow.operators import counting
from keyedflow.plans import objects, pairs, records, topics, words

# Jobs that read tables only (no writes while planning).
JOBS = [
    words.word_count, words.tokenize_lines, words.word_count_per_key, words.word_count_changelog,
    words.word_count_update_feed, words.top_words, words.approx_word_count, words.approx_distinct_words,
    words.approx_top_words, words.shared_vocabulary, words.shared_vocabulary_changelog,
    records.count_per_key, records.count_changelog, records.count_snapshot, records.swap_key_value,
    records.drop_null_records, records.text_payloads, records.long_payloads, records.partition_balance,
    pairs.pair_count_per_key, pairs.pair_grace_sweep, objects.json_export, objects.key_id_mismatch,
    topics.bounded_topic_scan, topics.partition_offsets, topics.hot_keys, topics.retry_duplicates,
    topics.resume_from_commits, topics.consumer_lag, topics.commit_regressions, topics.commit_gaps,
]

# Jobs whose plan has a single-partition step, and the parameter that bounds its input.
SINGLE_TASK_BOUNDED = {
    "top_words": "ranks the k rows left after a per-task top-k",
    "partition_balance": "joins the n targets with their counts",
}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, data_root, job):
    plan = executed_plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if job.__name__ not in SINGLE_TASK_BOUNDED:
        assert not unbounded_single_partition_steps(plan), plan


def unbounded_single_partition_steps(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a keyless partial aggregate.

    A global total sends one partial row per task to one partition, which is
    bounded by the task count; any other single-partition exchange would
    gather data rows into one task.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = executed_plan(words.word_count(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in s
                         for s in scans)
    plan = executed_plan(pairs.pair_count_per_key(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value)]" in plan


def test_count_join_forms_agree(spark, data_root):
    """The union-and-count form of the count join equals joining the two word counts."""
    from pyspark.sql import functions as F

    d = os.path.join(data_root, "odd")
    a, b = (spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in ("vocab_a", "vocab_b"))
    ca, cb = counting.word_count(a).alias("a"), counting.word_count(b).alias("b")
    joined = ca.join(cb, "word").select("word", (F.col("a.count") + F.col("b.count")).alias("count"))
    assert sorted(counting.shared_vocabulary(a, b).collect()) == sorted(joined.collect())
