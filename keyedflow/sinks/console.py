"""Console output: each executor prints the lines of its own partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Session setting that turns console printing off (for example in timing runs).
CONSOLE_SETTING = "keyedflow.console"


def console_enabled(df: DataFrame) -> bool:
    return df.sparkSession.conf.get(CONSOLE_SETTING, "true").lower() != "false"


def print_lines(lines: DataFrame, column: str = "line") -> None:
    """Print one text column, one line per row, from the executors.

    Nothing is collected to the driver; on a cluster the lines land in the
    executors' standard output.
    """
    if not console_enabled(lines):
        return

    def emit(rows):
        for r in rows:
            print(r[0])

    lines.select(column).foreachPartition(emit)
