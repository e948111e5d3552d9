"""keyedflow: keyed record topics as Spark DataFrames.

Topic dumps in the Kafka wire schema (key, value, topic, partition, offset,
timestamp) are read as batch or streaming DataFrames; word counts, windowed
pair joins, joins of running counts, payload codecs, partition routing and
topic diagnostics run as Spark jobs over them.
"""

from keyedflow.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
