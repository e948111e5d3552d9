"""Each query with reference SQL beside its code is compared with DuckDB running that SQL."""

import datetime as dt
import glob
import importlib
import math
import os

import duckdb
import pandas as pd
import pytest

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "keyedflow", "plans")
MODULES = ["words", "records", "pairs", "objects", "topics"]
TABLES = ["text_lines", "pairs_left", "pairs_right", "vocab_a", "vocab_b", "count_updates", "object_records",
          "commit_log"]


def plan_function(name):
    for m in MODULES:
        mod = importlib.import_module(f"keyedflow.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.date):
        return str(v)
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    return v


def normalise(df: pd.DataFrame, cols) -> list:
    """Rows as sorted tuples of plain Python values; timestamps as UTC text."""
    out = df[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            out[c] = (s.dt.tz_convert(None) if s.dt.tz is not None else s).astype("datetime64[us]").astype(str)
            out[c] = out[c].where(s.notna(), None)
    rows = [tuple(_value(v) for v in row) for row in out.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("sql_file", sorted(glob.glob(os.path.join(PLANS, "*.sql"))), ids=os.path.basename)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, sql_file, scale):
    name = os.path.basename(sql_file)[:-4]
    d = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    with open(sql_file) as f:
        expected = con.sql(f.read()).df()
    got = plan_function(name)(spark, d).toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns)
    assert normalise(got, cols) == normalise(expected, cols)
