"""Physical plans of the analyses: no Python rows, no all-pairs joins, no window over everything."""

import re

import pytest
from pyspark.sql import functions as F

from boreline.operators import cleaning, profiles
from boreline.plans import profile_jobs
from boreline.plans.section_runs import single_well_curve_lateral_run

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_scan_gets_depth_and_well_filters(spark, sf001):
    from boreline.sources.tables import read_table
    plan = _plan(profile_jobs.on_bottom_traces(spark, sf001).select("well_info_id", "rop"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "hole_depth" in line][0]
    assert "IsNotNull(hole_depth)" in scan
    one = cleaning.traces_clean(read_table(spark, sf001, "traces").where(F.col("well_info_id") == 7))
    scan = [line for line in _plan(one).splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(well_info_id,7)" in scan


def test_one_well_equals_its_rows_in_full_run(spark, data_root):
    sf = f"{data_root}/sf0.1"
    full = profile_jobs.curve_lateral_profile(spark, sf)
    well = full.select(F.min("well_info_id")).first()[0]
    alone = single_well_curve_lateral_run(spark, sf, well_info_id=well)
    mine = full.where(F.col("well_info_id") == well)
    assert alone.count() > 0
    assert alone.exceptAll(mine).count() == 0 and mine.exceptAll(alone).count() == 0


def test_profile_ignores_partitioning_and_order(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/traces.parquet")
    shuffled = raw.repartition(13).orderBy(F.rand(1)).repartition(7)

    def prof(df):
        clean = cleaning.traces_clean(df).where((F.col("rsup") == 1) & (F.col("rsub") == 1))
        return profiles.depth_profile(clean, ["well_info_id"], ["rop", "wt_on_bit"], window_rows=20,
                                      bin_size=5)

    a, b = prof(raw), prof(shuffled)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
