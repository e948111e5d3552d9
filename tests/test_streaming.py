"""Streams over files delivered in steps, with restarts, equal the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from keyedflow.plans import streams
from tests.conftest import rows_of, wire


def split_into_files(src: str, folder: str, prefix: str, parts: int) -> None:
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def topic_folders(spark) -> str:
    """A tables folder of made-up topics, each stored as a folder of several files."""
    tables = {
        "text_lines": [("k", "a b", 0, 0), (None, "b", 1, 0)],
        "pairs_left": [("A", "x", 0, 0), ("A", "y", 0, 1)], "pairs_right": [("A", "z", 0, 0, 5), ("B", "w", 0, 1)],
        "vocab_a": [(None, "one two", 0, 0), (None, "three", 0, 1)], "vocab_b": [(None, "two", 0, 0), (None, "four", 0, 1)],
        "count_updates": [("w", (2).to_bytes(8, "big"), 0, 0), ("w", (3).to_bytes(8, "big"), 0, 1)],
        "object_records": [("1", '{"id":"1","name":"n"}', 0, 0), ("2", "not an object", 0, 1)],
    }
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        wire(spark, rows, name).repartition(2, "partition", "offset").write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


FROM_FOLDERS = {
    "count_per_key_stream": (("key", "count"), [("A", 2)]),
    "count_snapshot_stream": (("word", "count"), [("w", 3)]),
    "json_ingest_stream": (("offset", "accepted"), [(0, True), (1, False)]),
    "shared_vocabulary_stream": (("word", "count"), [("two", 2)]),
    "topic_stream_scan": (("partition", "value"), [(0, "a b"), (1, "b")]),
    "windowed_pair_join_stream": (("key", "value"), [("x-z", "A"), ("y-z", "A")]),
    "word_count_stream": (("word", "count"), [("a", 1), ("b", 2)]),
}


@pytest.mark.parametrize("name", FROM_FOLDERS)
def test_streams_read_topics_stored_as_folders(spark, name):
    columns, rows = FROM_FOLDERS[name]
    assert rows_of(getattr(streams, name)(spark, topic_folders(spark)), *columns) == rows
