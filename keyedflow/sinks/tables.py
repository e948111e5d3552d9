"""Plain Parquet outputs: quarantines, routed folders and stores.

Each write replaces its folder, so re-running a job (or a retried task) leaves
no duplicates. Reading a written folder back also cuts the lineage: later
steps start from the stored rows instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` below ``path`` and return the stored rows."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
