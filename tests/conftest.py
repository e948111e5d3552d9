import datetime as dt
import os
import tempfile

import pytest

from keyedflow.session import build_session
from keyedflow.sources.topics import WIRE_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def wire(spark, rows, topic="t"):
    """A topic DataFrame from (key, value, partition, offset[, ms after 2024-01-01]) tuples.

    Keys and values given as str are encoded as UTF-8; bytes are kept as they are.
    """
    out = []
    for r in rows:
        key, value, partition, offset = r[:4]
        ms = r[4] if len(r) > 4 else 0
        enc = [x.encode("utf-8") if isinstance(x, str) else x for x in (key, value)]
        out.append((enc[0], enc[1], topic, partition, offset, EPOCH + dt.timedelta(milliseconds=ms)))
    return spark.createDataFrame(out, WIRE_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
