"""Results kept in the shared scratch folder between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.session import new_run_dir


class Stored:
    """Writes each step's rows once below ``spark.checkpoint.dir`` and reads them back.

    Later steps then start from stored rows: a lost executor repeats one step, not the job.
    """

    def __init__(self, spark: SparkSession, job: str, options: dict | None = None):
        self.spark = spark
        self.options = options or {}
        self.root = new_run_dir(spark, job)
        self.steps = 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.steps += 1
        path = f"{self.root}/step={self.steps}"
        df.write.options(**self.options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
