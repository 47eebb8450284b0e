"""The stored profile table is rewritten only for wells whose inputs changed."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from boreline.plans import profile_jobs, section_runs
from boreline.sources.schemas import SCHEMAS, TRACE_COLUMNS

TABLES = ["well_info", "well_header", "job", "job_phase", "traces", "wellbore", "bha", "bha_performance"]


def _files(table):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{table}/well_info_id=*/*.parquet")}


def test_refresh_replaces_only_changed_wells(spark, data_root, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    for t in TABLES:
        shutil.copy(os.path.join(data_root, "sf0.1", f"{t}.parquet"), f"{src}/{t}.parquet")
    table = f"{scratch}/profile_table"
    first = section_runs.profile_table_refresh(spark, src, table_dir=table)
    expected = profile_jobs.curve_lateral_profile(spark, src)
    assert first.count() > 0
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    before = _files(table)

    section_runs.profile_table_refresh(spark, src, table_dir=table)
    assert _files(table) == before

    wells = [r.well_info_id for r in first.select("well_info_id").distinct().collect()]
    target = sorted(wells)[0]
    traces = spark.read.parquet(f"{src}/traces.parquet")
    edited = traces.where(~((F.col("well_info_id") == target) & (F.second("timepoint") == 7)))
    edited.write.mode("overwrite").parquet(f"{scratch}/traces_edit")
    os.remove(f"{src}/traces.parquet")
    shutil.copytree(f"{scratch}/traces_edit", f"{src}/traces.parquet")

    after_rows = section_runs.profile_table_refresh(spark, src, table_dir=table)
    after = _files(table)
    changed = {p for p in after if before.get(p) != after[p]}
    assert changed and all(f"well_info_id={target}/" in p for p in changed)
    expected = profile_jobs.curve_lateral_profile(spark, src)
    assert after_rows.exceptAll(expected).count() == 0 and expected.exceptAll(after_rows).count() == 0


def _source(spark, folder, wells, drilled):
    """Tables of wells that all have a window, with 200 ft of readings for some."""
    day = dt.datetime(2024, 1, 1)
    start, end = day + dt.timedelta(days=1), day + dt.timedelta(days=9)
    reading = {"rsup": 1.0, "rsub": 1.0, "diff_press": 200.0}
    tables = {
        "well_info": [(f"a{w}", f"W{w}", w, day, None) for w in wells],
        "well_header": [(f"h{w}", f"a{w}", f"W{w}") for w in wells],
        "job": [(f"j{w}", f"h{w}", "DRILLING - ORIGINAL") for w in wells],
        "job_phase": [(f"{c}{w}", f"j{w}", c, "DRILL", "DRILL", start, end, end) for w in wells for c in ("CURVE", "LATERAL")],
        "traces": [tuple({"well_info_id": w, "timepoint": start + dt.timedelta(seconds=k), "hole_depth": k - 1.0, **reading}.get(c, 5.0)
                         for c in TRACE_COLUMNS) for w in drilled for k in range(1, 201)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_only_profiles_are_stored_and_by_many_tasks(spark, scratch):
    table = f"{scratch}/profile_table"
    wells = lambda rows: {r.well_info_id for r in rows.collect()}
    rows = section_runs.profile_table_refresh(spark, _source(spark, f"{scratch}/a", range(1, 41), range(1, 21)), table_dir=table)
    assert wells(rows) == {*range(1, 21)}
    before = _files(table)
    assert len(before) == 20
    assert len({os.path.basename(p).split("-")[1] for p in before}) > 2

    rows = section_runs.profile_table_refresh(spark, _source(spark, f"{scratch}/b", range(1, 41), range(2, 21)), table_dir=table)
    assert wells(rows) == {*range(2, 21)}
    after = _files(table)
    assert {os.path.basename(os.path.dirname(p)) for p in before.keys() ^ after.keys()} == {"well_info_id=1"}
