"""Comparing Spark results with DuckDB reference SQL."""

import datetime
import decimal
import math

import duckdb
import pandas as pd

SOURCES = ["well_info", "well_header", "job", "job_phase", "traces", "wellbore", "bha",
           "bha_performance", "phase_depth", "traces_recovered"]


def duck(source_dir):
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):  # DuckDB's frames hold decimals as floats
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(pdf: pd.DataFrame):
    rows = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, sql, source_dir):
    got = sdf.toPandas()
    exp = duck(source_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(exp.columns)
    g, e = canonical(got), canonical(exp)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a == b
