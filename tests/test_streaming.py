"""Streaming ingest equals batch cleaning, whatever the file split, and survives a restart."""

import shutil

from pyspark.sql import functions as F

from boreline.plans import profile_jobs, trace_jobs
from boreline.sources.published import read_published
from boreline.sources.schemas import SCHEMAS
from boreline.streaming import jobs as stream_jobs
from boreline.streaming.jobs import TraceIngest


def _split(spark, source_dir, folder, parts):
    raw = spark.read.parquet(f"{source_dir}/traces.parquet").withColumn("_p", (F.rand(11) * parts).cast("int"))
    for p in range(parts):
        raw.where(F.col("_p") == p).drop("_p").write.mode("overwrite").parquet(f"{folder}/in/part{p}")
    return [f"{folder}/in/part{p}" for p in range(parts)]


def test_ingest_with_restart_equals_batch(spark, odd_dir, scratch):
    parts = _split(spark, odd_dir, scratch, 3)
    feed = f"{scratch}/feed"
    import os
    os.makedirs(feed)
    ingest = TraceIngest(spark, f"{scratch}/state", hourly=True)
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(feed, f"{i}-{f}"))
        # A new ingest object on the same folder resumes from the checkpoint.
        ingest = TraceIngest(spark, f"{scratch}/state", hourly=True)
        ingest.run(feed)
    clean = profile_jobs.traces_clean(spark, odd_dir)
    got = ingest.clean()
    assert got.exceptAll(clean).count() == 0 and clean.exceptAll(got).count() == 0
    quarantined = profile_jobs.trace_quarantine(spark, odd_dir)
    assert ingest.quarantine().groupBy("reason").count().orderBy("reason").collect() == \
        quarantined.groupBy("reason").count().orderBy("reason").collect()
    hourly = trace_jobs.hourly_channel_stats(spark, odd_dir, digits=None)
    got_h = ingest.hourly_stats()
    assert got_h.count() == hourly.count()


def _feed(spark, source_dir, table, folder, parts, order_col=None):
    import os
    raw = spark.read.parquet(f"{source_dir}/{table}.parquet")
    if order_col:
        # Newest versions first: later batches bring older versions.
        ranked = raw.withColumn("_p", F.when(F.col(order_col) >= F.lit("2025-01-01").cast("timestamp_ntz"),
                                             0).otherwise(1))
    else:
        ranked = raw.withColumn("_p", (F.rand(3) * parts).cast("int"))
    os.makedirs(folder, exist_ok=True)
    paths = []
    for p in range(parts):
        part = f"{folder}/../stage-{table}-{p}"
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(part)
        paths.append(part)
    return paths


def _copy_in(part, feed, tag):
    import os
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(part, f), os.path.join(feed, f"{tag}-{f}"))


def test_phase_window_stream_ignores_late_old_versions(spark, sf001, scratch):
    import os
    from boreline.plans import phase_jobs
    from boreline.streaming import jobs
    feed = f"{scratch}/phases"
    os.makedirs(feed)
    parts = _feed(spark, sf001, "job_phase", feed, 2, order_col="sysmoddate")
    src = f"{scratch}/src"
    os.makedirs(src)
    for t in ["well_info", "well_header", "job"]:
        shutil.copy(f"{sf001}/{t}.parquet", f"{src}/{t}.parquet")
    os.makedirs(f"{src}/job_phase.parquet")
    out = f"{scratch}/win"
    for i, part in enumerate(parts):
        _copy_in(part, f"{src}/job_phase.parquet", i)
        got = jobs.stream_phase_window_refresh(spark, src, out_dir=out)
        assert read_published(spark, out)["windows"].exceptAll(got).isEmpty()
    exp = phase_jobs.section_window_table(spark, sf001)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_stall_alert_stream_equals_batch(spark, odd_dir, scratch):
    from boreline.plans import trace_jobs
    feed = f"{scratch}/feed"
    parts = _feed(spark, odd_dir, "traces", feed, 3)
    ingest = TraceIngest(spark, f"{scratch}/state", stalls_min_seconds=5)
    for i, part in enumerate(parts):
        _copy_in(part, feed, i)
        ingest.run(feed)
    got = ingest.alerts()
    exp = trace_jobs.stalled_drilling_alerts(spark, odd_dir, min_seconds=5)
    assert exp.count() > 0
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_stall_across_midnight_and_late_split(spark, scratch):
    import datetime as dt
    import os
    from boreline.operators import telemetry
    from boreline.operators.cleaning import traces_clean
    from boreline.sources.schemas import SCHEMAS

    # Made-up readings: a stall at 5000 ft from 23:40 to 00:20, arriving by day,
    # then a late reading at another depth inside it.
    def row(t, depth, rsub=1.0):
        return (9, t, depth, 50.0, 300.0, 3000.0, 500.0, 10.0, 20.0, 80.0, 1.0, rsub)

    start = dt.datetime(2024, 3, 1, 23, 30)
    day1 = [row(start + dt.timedelta(seconds=10 * i), 4990.0 + min(i, 60) / 6) for i in range(60)]
    stall = [row(dt.datetime(2024, 3, 1, 23, 40) + dt.timedelta(seconds=10 * i), 5000.0) for i in range(241)]
    first = day1 + [r for r in stall if r[1].day == 1]
    second = [r for r in stall if r[1].day == 2]
    late = [row(dt.datetime(2024, 3, 2, 0, 5, 5), 5000.5)]
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    ingest = TraceIngest(spark, f"{scratch}/state", stalls_min_seconds=300)
    batches = [first, second, late]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["traces"]).coalesce(1).write.parquet(f"{scratch}/b{i}")
        _copy_in(f"{scratch}/b{i}", feed, i)
        ingest.run(feed)
        seen = [r for b in batches[: i + 1] for r in b]
        exp = telemetry.stalled_drilling(traces_clean(spark.createDataFrame(seen, SCHEMAS["traces"])), 300)
        got = ingest.alerts()
        assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert ingest.alerts().count() == 2


def test_a_window_that_a_new_version_removes_leaves_the_stored_table(spark, tmp_path):
    import datetime as dt
    day = lambda n: dt.datetime(2024, 3, n)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    # Made up for the test: one well whose phase is later dated long before its spud.
    phase = lambda start, saved: ("P1", "J1", "INTERMEDIATE", "DRILL", "DRILL", start, day(9), saved)
    for name, rows in (("well_info", [("42-1", "Well", 7, day(5), None)]), ("well_header", [("W1", "42-1", "WELL")]),
                       ("job", [("J1", "W1", "DRILLING - ORIGINAL")]), ("job_phase", [phase(day(6), day(10))])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    first = stream_jobs.stream_phase_window_refresh(spark, source, out_dir=out)
    assert [(r.well_info_id, r.section) for r in first.collect()] == [(7, "intermediate")]
    spark.createDataFrame([phase(day(1), day(11))], SCHEMAS["job_phase"]).write.mode("append").parquet(f"{source}/job_phase.parquet")
    assert stream_jobs.stream_phase_window_refresh(spark, source, out_dir=out).isEmpty()
    assert read_published(spark, out)["windows"].isEmpty() and first.count() == 1


def test_well_board_equals_batch_in_any_order(spark, odd_dir, scratch):
    import os
    from boreline.plans import trace_jobs
    from helpers import assert_same
    parts = _feed(spark, odd_dir, "traces", f"{scratch}/source/traces.parquet", 3)
    for i, part in enumerate(parts):
        _copy_in(part, f"{scratch}/source/traces.parquet", i)
        got = stream_jobs.stream_well_status(spark, f"{scratch}/source", out_dir=f"{scratch}/state")
    assert got.count() > 0 and os.path.isdir(f"{scratch}/state/checkpoint")
    assert_same(got, trace_jobs.WELL_STATUS_SQL, odd_dir)


def test_a_late_conflict_takes_the_last_reading_back(spark, tmp_path):
    import datetime as dt
    # Made-up readings: the last one gets a conflicting copy later.
    row = lambda second, depth, rsub: (3, dt.datetime(2024, 5, 1, 23, 59) + dt.timedelta(seconds=second), depth, *[1.0] * 7, 1.0, rsub)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    boards = []
    for rows in ([row(0, 900.0, 1.0), row(80, 905.0, 0.0)], [row(80, 906.0, 0.0)], [row(0, 901.0, 1.0)]):
        spark.createDataFrame(rows, SCHEMAS["traces"]).write.mode("append").parquet(f"{source}/traces.parquet")
        boards.append([(r.hole_depth, r.state, r.footage_24h) for r in stream_jobs.stream_well_status(spark, source, out_dir=out).collect()])
    assert boards == [[(905.0, "off_bottom", 5.0)], [(900.0, "rotating", 0.0)], []]


def test_a_batch_writes_one_file_per_well_and_day(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/traces.parquet").limit(20_000).repartition(8)
    TraceIngest(spark, f"{scratch}/files").process(raw, 0)
    days = raw.select("well_info_id", F.to_date("timepoint")).distinct().count()
    for table in ("raw", "rows"):
        assert len(spark.read.parquet(f"{scratch}/files/{table}").inputFiles()) == days
