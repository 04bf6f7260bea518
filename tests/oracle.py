"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tz else v).to_pydatetime()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return None if v is pd.NA or v is pd.NaT else v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(pdf):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir, sql):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(duck_frame(data_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
