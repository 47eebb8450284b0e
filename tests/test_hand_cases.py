"""Worked cases for bins, smoothing, cumulative time, best day and phase windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boreline.operators import footage, phases, profiles

T0 = dt.datetime(2024, 1, 1)
INF = float("inf")


def _rows(spark, depths, rops):
    data = [(1, T0 + dt.timedelta(seconds=i), float(d), None if r is None else float(r))
            for i, (d, r) in enumerate(zip(depths, rops))]
    return spark.createDataFrame(data, "well_info_id long, timepoint timestamp_ntz, hole_depth double, rop double")


def _profile(spark, depths, rops):
    prof = profiles.depth_profile(_rows(spark, depths, rops), ["well_info_id"], ["rop"],
                                  window_rows=2, bin_size=10)
    out = profiles.cumulative_time(prof, ["well_info_id"], 10).orderBy("depth").collect()
    return [(r.depth, r.rop, None if r.time is None else round(r.time, 6)) for r in out]


def test_bin_edges(spark):
    got = _profile(spark, [100, 104, 110, 112, 135, 140, 143], [10, 20, 30, 50, 70, 90, 110])
    assert got == [(10, 20.0, 0.5), (20, 40.0, 0.75), (30, None, None), (40, 70.0, 0.892857)]


def test_missing_and_zero_readings(spark):
    got = _profile(spark, [100.5, 105, 110, 115, 125, 135, 145, 150], [10, None, 10, 10, 0, 0, 20, 20])
    assert got == [(10, None, None), (20, 10.0, 1.0), (30, 5.0, 3.0), (40, 0.0, INF), (50, 15.0, INF)]


@pytest.mark.parametrize("depths,expected", [
    ([0, 1, 5, 6, 10, 11], (5.0, 0.0, 5.0, 5.0, False)),
    ([0, 1, 2, 9, 10], (8.0, 1.0, 9.0, 1.0, True)),
    ([0, 4], None),
])
def test_best_and_next_day(spark, depths, expected):
    rows = _rows(spark, depths, [1.0] * len(depths))
    numbered = footage.numbered_depths(rows, ["well_info_id"])
    best = footage.best_footage(numbered, ["well_info_id"], lag_rows=2)
    out = footage.next_footage(numbered, best, ["well_info_id"], lag_rows=2).collect()
    if expected is None:
        assert out == []
    else:
        r = out[0]
        assert (r.best_footage, r.start_depth, r.end_depth, r.next_footage, r.next_is_partial) == expected


def _d(day):
    return dt.datetime(2024, 1, day)


def test_phase_windows(spark):
    spud = {1: 10, 2: 10, 3: 10, 4: 10, 5: None, 6: 10, 7: 10}
    cl = {1: [("C", 12, 14), ("L", 14, 20)], 2: [("C", 12, 14), ("L", 14, None)],
          3: [("C", 9, 14), ("L", 14, 20)], 4: [("C", 8, 9), ("C", 12, 14), ("L", 14, 20)],
          5: [("C", 1, 2), ("L", 2, 5)], 6: [("C", 12, 14)],
          7: [("C", 11, 12), ("C", 13, 14), ("L", 14, 20)]}
    names = {"C": "CURVE", "L": "LATERAL"}
    wi = spark.createDataFrame([(f"A{w}", f"n{w}", w, _d(s) if s else None, None) for w, s in spud.items()],
                               "api string, well_name string, well_info_id long, spud timestamp_ntz, release timestamp_ntz")
    rows = []
    for w, ph in cl.items():
        for i, (c, s, e) in enumerate(ph):
            rows.append(("h", f"A{w}", f"r{w}", f"J{w}", f"P{w}{i}", names[c], "DRILL", "DRILL", _d(s),
                         _d(e) if e else None))
    pr = spark.createDataFrame(rows, "idwell string, wellida string, wellname string, job_id string, "
                                     "phase_id string, hole_section string, interval string, category string, "
                                     "start_time timestamp_ntz, end_time timestamp_ntz")
    win = {r.well_info_id: (r.start_time.day, r.end_time.day)
           for r in phases.curve_lateral_window(phases.phase_catalog(wi, pr), _d(31)).collect()}
    assert win == {1: (12, 20), 2: (12, 31), 3: (9, 20), 5: (1, 5), 7: (11, 14)}
    row_scope = phases.curve_lateral_window(phases.phase_catalog(wi, pr, "row"), _d(31))
    assert {r.well_info_id: r.end_time.day for r in row_scope.collect()}[4] == 20


def test_intermediate_keeps_earliest(spark):
    wi = spark.createDataFrame([("A8", "n", 8, _d(10), None)],
                               "api string, well_name string, well_info_id long, spud timestamp_ntz, release timestamp_ntz")
    pr = spark.createDataFrame(
        [("h", "A8", "r", "J", "P1", "INTERMEDIATE", "DRILL", "DRILL", _d(13), _d(15)),
         ("h", "A8", "r", "J", "P2", "INTERMEDIATE", "DRILL", "DRILL", _d(11), _d(12))],
        "idwell string, wellida string, wellname string, job_id string, phase_id string, "
        "hole_section string, interval string, category string, start_time timestamp_ntz, end_time timestamp_ntz")
    r = phases.intermediate_window(phases.phase_catalog(wi, pr), _d(31)).collect()[0]
    assert (r.start_time.day, r.end_time.day) == (11, 12)


def test_bin_edge_precision(spark):
    depth_in = F.lit(100).cast("long")
    df = spark.createDataFrame([(190.0,), (190.00000000000003,), (100.0,), (280.0,)], "d double")
    got = [r.b for r in df.select(profiles.bin_of(F.col("d"), depth_in, F.lit(3), 90).alias("b")).collect()]
    assert got == [1, 2, None, 2]
