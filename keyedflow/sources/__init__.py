"""Readers for topic dumps in the wire schema, as batch tables or streams."""

from keyedflow.sources.topics import (
    WIRE_SCHEMA, decoded_records, distinct_records, read_table, read_topic, table_path,
)

__all__ = ["WIRE_SCHEMA", "decoded_records", "distinct_records", "read_table", "read_topic", "table_path"]
