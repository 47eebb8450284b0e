"""Stored tables that take deliveries in any order, and readings matched with assembly runs."""

import datetime as dt

from boreline.operators import completed_record
from boreline.operators.cleaning import traces_clean
from boreline.plans import phase_jobs, record_jobs
from boreline.sources import trace_archive
from boreline.sources.schemas import SCHEMAS, TRACE_VALUE_COLUMNS

T0 = dt.datetime(2024, 1, 1)


def rows_of(df):
    return sorted(map(str, df.collect()))


def deliver(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def version(phase, day, code):
    return (phase, "J1", code, "DRILL", "DRILL", T0, None, T0 + dt.timedelta(days=day))


def test_phase_tables_take_versions_in_any_order(spark, tmp_path):
    old, new = [version("P1", 1, "CURVE"), version("P2", 1, "CURVE")], [version("P1", 3, "LATERAL"), version("P1", 3, "LATERAL")]
    a, b = deliver(spark, tmp_path / "a", job_phase=old), deliver(spark, tmp_path / "b", job_phase=new)
    whole = deliver(spark, tmp_path / "all", job_phase=old + new)
    for job in (phase_jobs.job_phase_current, phase_jobs.phase_version_history):
        table = str(tmp_path / job.__name__)
        for part in (b, a, a, b):
            got = job(spark, part, table_dir=table)
        assert rows_of(got) == rows_of(job(spark, whole))
        assert len(list((tmp_path / job.__name__).iterdir())) == 2  # repeated deliveries write nothing


def reading(well, second, depth, state=1.0):
    return (well, T0 + dt.timedelta(seconds=second), depth, *[state] * (len(TRACE_VALUE_COLUMNS) - 1))


def test_completed_record_takes_deliveries_in_any_order(spark, tmp_path):
    first = {"traces": [reading(1, 0, 10.0), reading(1, 90_000, 11.0)], "traces_recovered": [reading(1, 0, 99.0), reading(1, 1, 10.5)]}
    # The second delivery contradicts the only live reading of the second day, so that day loses it.
    second = {"traces": [reading(1, 90_000, 12.0)], "traces_recovered": [reading(2, 5, 7.0)]}
    a, b = deliver(spark, tmp_path / "a", **first), deliver(spark, tmp_path / "b", **second)
    for order in ("ab", "ba", "abab"):
        for part in order:
            got = record_jobs.trace_backfill_merge(spark, {"a": a, "b": b}[part], table_dir=str(tmp_path / f"table_{order}"))
        found = {(r.well_info_id, r.timepoint, r.hole_depth, r.source) for r in got.collect()}
        assert found == {(1, T0, 10.0, "live"), (1, T0 + dt.timedelta(seconds=1), 10.5, "recovered"),
                         (2, T0 + dt.timedelta(seconds=5), 7.0, "recovered")}


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_readings_move_once(spark):
    traces = spark.createDataFrame([reading(1, 0, 10.0)], SCHEMAS["traces"])
    assert exchanges(completed_record.completed_traces(traces, traces)) == 1
    marked = completed_record.completed_marks(traces.selectExpr("*", "'live' AS source", "to_date(timepoint) AS day", "true AS new"))
    assert exchanges(marked) == 1
    clean = traces_clean(traces)
    assert exchanges(clean) == 1
    assert "HashAggregate" not in clean._jdf.queryExecution().executedPlan().toString()  # it would hold every second in memory


def test_archive_opens_and_replaces_only_the_days_it_needs(spark, tmp_path):
    day = 86_400
    first = deliver(spark, tmp_path / "a", traces=[reading(1, k * day + 5, 10.0 + k) for k in range(4)] + [reading(2, 5, 3.0)], traces_recovered=[])
    # Adds a reading to the third day; the one for the second is covered by a live reading.
    second = deliver(spark, tmp_path / "b", traces=[], traces_recovered=[reading(1, 2 * day + 6, 12.5), reading(1, day + 5, 99.0)])
    table = tmp_path / "archive"
    files = lambda: {p.parent.name: p.name for p in table.glob("completed/day=*/*.parquet")}
    record_jobs.trace_day_archive(spark, first, str(table))
    before = files()
    got = record_jobs.trace_day_archive(spark, second, str(table))
    after = files()
    assert {d for d in after if before[d] != after[d]} == {"day=2024-01-03"}
    assert {(r.well_info_id, r.day.day): (r.readings, r.recovered) for r in got.collect()} == {
        (1, 1): (1, 0), (2, 1): (1, 0), (1, 2): (1, 0), (1, 3): (2, 1), (1, 4): (1, 0)}
    record_jobs.trace_day_archive(spark, second, str(table))
    assert files() == after
    # Made up for the test: a day whose file cannot be read shows whether it is opened.
    (table / "completed" / "day=2024-01-04" / "broken.parquet").write_bytes(b"not a table")
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    windows = spark.createDataFrame([(1, "curve_lateral", "W", at(day), at(2 * day + 6))],
                                    "well_info_id long, section string, well_name string, start_time timestamp_ntz, end_time timestamp_ntz")
    assert [r.hole_depth for r in trace_archive.read_windows(spark, str(table), windows).orderBy("timepoint").collect()] == [11.0, 12.0]
    assert [r.hole_depth for r in trace_archive.read_well(spark, str(table), 1, at(5), at(day + 5)).orderBy("timepoint").collect()] == [10.0, 11.0]


def test_readings_meet_all_runs_of_their_well(spark):
    runs = spark.createDataFrame([("U", "r1", 0.0, 250.0, 1.0, None, 3.0, 4.0), ("U", "r2", 200.0, 1e12, 1.0, 2.0, 3.0, 4.0),
                                  ("V", "r3", 0.0, 900.0, 1.0, 2.0, 3.0, 4.0)],
                                 "uid string, _id string, mdStart double, mdEnd double, stored_footage double, "
                                 "stored_rotating_rop double, stored_sliding_rop double, stored_slide_percentage double")
    clusters = spark.createDataFrame([("I:1", "sensor", "c"), ("W:b", "wellbore", "c"), ("I:2", "sensor", "d")],
                                     "member string, kind string, cluster string")
    bores = spark.createDataFrame([("b", "U", None, None)], SCHEMAS["wellbore"])
    depths = [0.0, 200.0, 200.1, 250.0, 250.1, 400.0]
    traces = spark.createDataFrame([reading(w, k, d, 1.0 if k < 5 else 2.0) for w in (1, 2) for k, d in enumerate(depths)], SCHEMAS["traces"])
    matched = completed_record.readings_of_runs(runs, clusters, bores, traces)
    got = {r._id: (r.well_info_id, r.readings, round(r.footage, 1), r.rotating_rop) for r in completed_record.run_summary(matched).collect()}
    assert got == {"r1": (1, 3, 50.0, 1.0), "r2": (1, 4, 199.9, 1.0)}
    sizes = spark.createDataFrame([("r1", "U", 254.0), ("r2", "U", None)], SCHEMAS["bha"])
    energy = completed_record.energy_profile(matched, sizes).collect()
    assert [(r._id, r.depth, r.readings) for r in energy] == [("r1", 270, 3)]
    assert abs(energy[0].energy_psi - (40 / 3.141592653589793 + 4800)) < 1e-6
