"""Running a streaming job over a folder of topic files.

Sources read Parquet topic files with the wire schema given. Sinks use
``foreachBatch`` and write each micro-batch to a folder named after its batch
id with mode overwrite, so a batch retried after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyedflow.sources.topics import WIRE_SCHEMA, table_path


def stream_path(path: str) -> str:
    """``path`` as file streams take it: a single name becomes a pattern that matches only itself.

    File streams take folders and patterns, not single files. A pattern finds a table stored as one
    file and a table stored as a folder of files alike.
    """
    return path if set(os.path.basename(path)) & set("*?[{") else f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic files, or folders of topic files, in ``folder`` whose names match ``glob``, as a stream of wire records."""
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(os.path.join(folder, glob)))


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch (sortable by batch id)."""
    return os.path.join(root, f"batch={batch_id:012d}")


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a tables folder (a file or a folder of files) as a stream with the table's own schema."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def start(df: DataFrame, name: str, checkpoint: str, output_mode: str, on_batch: Callable[[DataFrame, int], None],
          every: str | None = None) -> StreamingQuery:
    """Start a streaming job on its checkpoint and return the running query.

    Without ``every`` it processes what is available and ends. With an interval such as
    ``"10 seconds"`` it runs on and takes up new data until ``stop()`` is called.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(on_batch).trigger(**trigger).start())


def run_until_caught_up(df: DataFrame, name: str, checkpoint: str, output_mode: str,
                        on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in one or more micro-batches, then stop.

    Progress and operator state live in ``checkpoint``; calling again with the
    same checkpoint resumes where the last run stopped.
    """
    finish(start(df, name, checkpoint, output_mode, on_batch))


def finish(query: StreamingQuery) -> None:
    """Wait for a query to end; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
