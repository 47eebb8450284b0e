"""Loading the sources: typed copies hold every row, and NaN counts are exact."""

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from boreline.functions.columns import nan_count_deep
from boreline.plans.source_jobs import drilling_sources_load, read_typed_copy
from boreline.sources.schemas import SCHEMAS, SOURCE_TABLES
from helpers import duck


def _nan_walk(value) -> int:
    if isinstance(value, float):
        return int(math.isnan(value))
    if isinstance(value, dict):
        return sum(_nan_walk(v) for v in value.values())
    if isinstance(value, list):
        return sum(_nan_walk(v) for v in value)
    return 0


def test_sources_load_counts_and_copies(spark, odd_dir, scratch):
    out = f"{scratch}/copies"
    summary = {r.table_name: r for r in drilling_sources_load(spark, odd_dir, out_dir=out).collect()}
    con = duck(odd_dir)
    for name in SOURCE_TABLES:
        schema = SCHEMAS[name]
        rows = pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        assert summary[name].row_count == len(rows)
        assert summary[name].nan_to_null == sum(_nan_walk(r) for r in rows)
        copy = read_typed_copy(spark, out, name)
        assert copy.count() == len(rows)
        left = copy.agg(F.sum(sum(nan_count_deep(F.col(f.name), f.dataType) for f in schema.fields))).first()[0]
        assert (left or 0) == 0
    assert summary["traces"].nan_to_null == con.execute(
        "SELECT " + " + ".join(f"count(*) FILTER (WHERE isnan({c}))" for c in
                               ["hole_depth", "rop", "diff_press", "pressure", "pump_rate", "ctor",
                                "wt_on_bit", "rotary", "rsup", "rsub"]) + " FROM traces").fetchone()[0]
    assert summary["traces"].nan_to_null > 0
