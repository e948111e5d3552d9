"""Reading a streaming job's materialized table straight from its checkpoint.

The running counts of a streaming aggregate live in the state store under the
checkpoint; Spark's ``statestore`` source reads them as a table, so the current
counts can be queried without replaying the published changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AGGREGATE_OPERATOR = "stateStoreSave"


def operator_id(spark: SparkSession, checkpoint: str, name: str = AGGREGATE_OPERATOR) -> int:
    """Id of the first stateful operator called ``name`` (from the checkpoint's operator metadata)."""
    meta = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == name)
    row = meta.agg(F.min("operatorId")).first()
    if row is None or row[0] is None:
        raise LookupError(f"no {name} operator in {checkpoint}")
    return int(row[0])


def materialized_table(spark: SparkSession, checkpoint: str, name: str = AGGREGATE_OPERATOR) -> DataFrame:
    """The current contents of a stateful operator's store: key fields, then value fields."""
    state = spark.read.format("statestore").option("operatorId", operator_id(spark, checkpoint, name)).load(checkpoint)
    return state.select("key.*", "value.*")
