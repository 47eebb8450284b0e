"""Analyses of the completed rig record: live readings, with holes filled from the rig's own recorder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boreline.functions.columns import nan_to_null, on_bottom, truncate_ntz
from boreline.operators.bha import bha_elements
from boreline.operators.cleaning import HOUR, KEY, finite_readings, sole_rows
from boreline.operators.series import running_total, sequence_rows
from boreline.session import materialize
from boreline.sources.schemas import TRACE_VALUE_COLUMNS

WELL = "well_info_id"
RUN = ["uid", "_id", "mdStart", "mdEnd"]
# Depth buckets by which readings meet assembly runs.
BUCKET_FT = 100.0


def completed_traces(live: DataFrame, recovered: DataFrame) -> DataFrame:
    """Clean live readings, and clean recovered ones for the seconds that have no live reading.

    A live reading is never replaced or completed.  ``source`` says where each
    row comes from.  Both sides move together, once, and are cleaned side by
    side within each well and hour.
    """
    side = lambda traces, source: finite_readings(traces.where("hole_depth IS NOT NULL")).withColumn("source", F.lit(source))
    rows = side(live, "live").unionByName(side(recovered, "recovered")).where("hole_depth IS NOT NULL")
    clean = sole_rows(rows, [WELL], ["timepoint", "source"])
    # The live reading of a second comes before the recovered one.
    earlier = F.lag(F.struct("timepoint")).over(Window.partitionBy(WELL, HOUR).orderBy("timepoint", "source"))
    return (clean.withColumn("_before", earlier).where(~F.struct("timepoint").eqNullSafe(F.col("_before")))
            .select(*KEY, *TRACE_VALUE_COLUMNS, "source"))


def completed_marks(rows: DataFrame) -> DataFrame:
    """Every different row of finite readings once, ordered by day; ``kept`` says whether the completed record has it.

    Rows carry ``source``, ``day`` and ``new``; of equal rows, one that is not
    new stands for all.  The rules are those of ``completed_traces``.
    """
    hours = ["day", WELL, HOUR]
    ordered = rows.withColumn(HOUR, truncate_ntz("hour", "timepoint")).repartitionByRange(*hours)
    by_row = Window.partitionBy(*hours).orderBy("timepoint", "source", *TRACE_VALUE_COLUMNS, "new")
    row = F.struct("timepoint", "source", *TRACE_VALUE_COLUMNS)
    rows = ordered.withColumn("_before", F.lag(row).over(by_row)).where(~row.eqNullSafe(F.col("_before")))
    second = Window.partitionBy(*hours, "timepoint")
    sole = F.col("hole_depth").isNotNull() & (F.count("hole_depth").over(Window.partitionBy(*hours, "timepoint", "source")) == 1)
    live = F.max(F.col("sole") & (F.col("source") == "live")).over(second)
    return (rows.withColumn("sole", sole).withColumn("kept", F.col("sole") & ((F.col("source") == "live") | ~live))
            .drop("_before", "sole", HOUR))


def _micros(c):
    return F.unix_micros(F.col(c).cast("timestamp"))


def _seconds(start, end):
    return (_micros(end) - _micros(start)) / 1e6


def days_vs_depth(completed: DataFrame, well_info: DataFrame) -> DataFrame:
    """Each well's greatest depth by 24-hour day since spud, beside the median of all wells on that day.

    Days without readings keep the depth reached before.  Readings are reduced
    to a row per well and day first; the windows run over those rows.
    """
    spuds = well_info.where("spud IS NOT NULL").select(WELL, "spud").distinct()
    day = (F.floor((_micros("timepoint") - _micros("spud")) / 86_400e6) + 1).cast("long")
    deepest = (completed.select(WELL, "timepoint", "hole_depth").join(spuds, WELL).where("timepoint >= spud")
               .groupBy(WELL, day.alias("day")).agg(F.max("hole_depth").alias("_deepest")))
    deepest = materialize(deepest, "daily_depth")
    days = deepest.groupBy(WELL).agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy(WELL).orderBy("day")
    curve = (days.join(deepest, [WELL, "day"], "left").withColumn("depth", F.max("_deepest").over(so_far))
             .select(WELL, "day", "depth", (F.col("depth") - F.lag("depth").over(so_far)).alias("footage")))
    same_day = curve.groupBy("day").agg(F.count("*").alias("wells"), F.median("depth").alias("median_depth"))
    return (curve.join(same_day, "day")
            .select(WELL, "day", "depth", "footage", "wells", "median_depth",
                    (F.col("depth") - F.col("median_depth")).alias("ahead_ft")))


def connection_times(completed: DataFrame, max_seconds: int = 1800) -> DataFrame:
    """Drill-pipe connections, split into leaving bottom, in slips and returning to bottom.

    A connection is a stop between two on-bottom readings with the pipe in
    slips at least once.  Stops of over ``max_seconds`` are trips and left
    out.  Time lost is counted against the median of all wells' connections.
    """
    rows = completed.select(WELL, "timepoint", "hole_depth", on_bottom((1, 2)).alias("_on"), (F.col("rsup") == 0).alias("_slips"))
    seq = sequence_rows(rows, [WELL], pos_col=None, prev_cols=["timepoint", "hole_depth", "_on"])
    leaves = ~F.col("_on") & F.coalesce("prev__on", F.lit(False))
    seq = materialize(seq.withColumn("_leaves", leaves.cast("long")), "bottom_states")
    stops = (running_total(seq, [WELL], "_leaves", "_stop").where("_stop > 0").groupBy(WELL, "_stop").agg(
        F.min(F.when(F.col("_leaves") == 1, F.col("prev_timepoint"))).alias("start_time"),
        F.min(F.when(F.col("_on"), F.col("timepoint"))).alias("end_time"),
        F.min(F.when(F.col("_leaves") == 1, F.col("prev_hole_depth"))).alias("hole_depth"),
        F.min(F.when(F.col("_slips"), F.col("timepoint"))).alias("_first"),
        F.max(F.when(F.col("_slips"), F.col("timepoint"))).alias("_last")))
    found = (stops.where(F.col("_first").isNotNull() & (_seconds("start_time", "end_time") <= max_seconds))
             .select(WELL, "start_time", "end_time", "hole_depth", _seconds("start_time", "_first").alias("to_slips_seconds"),
                     _seconds("_first", "_last").alias("slips_seconds"), _seconds("_last", "end_time").alias("to_bottom_seconds"),
                     _seconds("start_time", "end_time").alias("total_seconds")))
    found = materialize(found, "connections")
    usual = found.agg(F.median("total_seconds")).first()[0]
    return found.withColumn("lost_seconds", F.greatest(F.col("total_seconds") - F.lit(usual).cast("double"), F.lit(0.0)))


def phase_time_breakdown(completed: DataFrame, phases: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Seconds of each phase by rig state, and those without readings; together they are its length.

    A reading holds its state until the well's next one, for ``max_seconds`` at
    most.  Overlapping phases both count the time they share.  Times are
    added up in whole microseconds.
    """
    on = lambda sub: (F.col("rsup") == 1) & (F.col("rsub") == sub)
    state = (F.when(on(1), "rotating").when(on(2), "sliding").when(on(0), "off_bottom").when(F.col("rsup") == 0, "slips").otherwise("unknown"))
    readings = materialize(completed.select(WELL, "timepoint", state.alias("state")), "rig_states")
    held = F.col("_from") + int(max_seconds * 1_000_000)
    spans = (sequence_rows(readings, [WELL], pos_col=None, prev_cols=["timepoint", "state"]).where("prev_timepoint IS NOT NULL")
             .select(WELL, _micros("prev_timepoint").alias("_from"), F.col("prev_state").alias("state"), _micros("timepoint").alias("_next")))
    last = (readings.groupBy(WELL).agg(F.max("timepoint").alias("_last"), F.max_by("state", "timepoint").alias("state"))
            .select(WELL, _micros("_last").alias("_from"), "state", F.lit(None).cast("long").alias("_next")))
    spans = spans.unionByName(last).withColumn("_to", F.least(held, "_next"))
    key = [WELL, "phase_id"]
    wanted = materialize(phases.where("start_time < end_time").select(*key, "hole_section", _micros("start_time").alias("_start"),
                                                                      _micros("end_time").alias("_end")).distinct(), "phase_spans")
    names = ["rotating", "sliding", "off_bottom", "slips", "unknown"]
    shared = F.least("_to", "_end") - F.greatest("_from", "_start")
    spent = (spans.join(wanted.drop("hole_section"), WELL).where("_from < _end AND _to > _start").groupBy(*key)
             .agg(*(F.sum(F.when(F.col("state") == n, shared)).alias(n) for n in names)))
    seconds = lambda micros, name: (micros.cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(20,6)").alias(f"{name}_seconds")
    parts = [F.coalesce(n, F.lit(0)) for n in names]
    length = F.col("_end") - F.col("_start")
    return (wanted.join(spent, key, "left")
            .select(*key, "hole_section", seconds(length, "phase"), *map(seconds, parts, names), seconds(length - sum(parts), "unrecorded")))


def depth_reconciliation(phase_pairs: DataFrame, phase_depth: DataFrame, completed: DataFrame,
                         tolerance_ft: float = 30.0, max_gap_hours: int = 1) -> DataFrame:
    """Sensor depth at the end of each phase against the depth typed into its record.

    The last reading up to ``max_gap_hours`` before the end counts.
    ``reached_time`` is when the well first was at the typed depth or below.
    Readings meet phases by well and hour, and by well and foot of depth.
    """
    key = [WELL, "phase_id"]
    typed = phase_depth.select(F.col("idrec").alias("phase_id"), nan_to_null("depthend").alias("recorded_depth"))
    ends = materialize(phase_pairs.where("end_time IS NOT NULL").select(*key, "hole_section", "end_time").distinct()
                       .join(typed, "phase_id", "left"), "phase_ends")
    hour = lambda c: F.floor(_micros(c) / 3600e6)
    rows = materialize(completed.select(WELL, "timepoint", "hole_depth", hour("timepoint").alias("_hour"),
                                        F.floor("hole_depth").alias("_foot")), "depth_readings")
    near = ends.select(*key, "end_time", F.explode(F.sequence(hour("end_time") - max_gap_hours, hour("end_time"))).alias("_hour"))
    gap = F.expr(f"INTERVAL {int(max_gap_hours)} HOUR")
    last = (rows.join(near, [WELL, "_hour"]).where((F.col("timepoint") > F.col("end_time") - gap) & (F.col("timepoint") <= F.col("end_time")))
            .groupBy(*key).agg(F.max("timepoint").alias("reading_time"), F.max_by("hole_depth", "timepoint").alias("sensor_depth")))
    sought = ends.where("recorded_depth IS NOT NULL").select(*key, "recorded_depth", F.floor("recorded_depth").alias("_foot"))
    feet = rows.groupBy(WELL, "_foot").agg(F.min("timepoint").alias("timepoint")).withColumnRenamed("_foot", "_below")
    reached = (sought.join(feet, WELL).where("_below > _foot").select(*key, "timepoint")
               .unionByName(sought.join(rows, [WELL, "_foot"]).where("hole_depth >= recorded_depth").select(*key, "timepoint"))
               .groupBy(*key).agg(F.min("timepoint").alias("reached_time")))
    apart = F.col("sensor_depth") - F.col("recorded_depth")
    status = (F.when(F.col("recorded_depth").isNull(), "no_recorded_depth").when(F.col("sensor_depth").isNull(), "no_reading")
              .when(F.abs(apart) > tolerance_ft, "mismatch").otherwise("match"))
    return (ends.join(last, key, "left").join(reached, key, "left")
            .select(*key, "hole_section", "end_time", "recorded_depth", "reading_time", "sensor_depth",
                    apart.alias("depth_difference"), "reached_time", status.alias("status")))


def stored_runs(bha_performance: DataFrame) -> DataFrame:
    """Distinct assembly runs of the documents with their measured depths and four stored results."""
    stored = {"stored_footage": "footageDrilled", "stored_rotating_rop": "rotatingROP",
              "stored_sliding_rop": "slidingROP", "stored_slide_percentage": "slidePercentage"}
    return (bha_elements(bha_performance)
            .select("uid", F.col("e._id").alias("_id"), *[nan_to_null(F.col(f"e.{c}")).alias(c) for c in ("mdStart", "mdEnd")],
                    *[nan_to_null(F.col(f"e.{metric}.section.all")).alias(c) for c, metric in stored.items()])
            .dropna(subset=RUN[1:]).distinct())


def readings_of_runs(runs: DataFrame, clusters: DataFrame, wellbore: DataFrame, completed: DataFrame) -> DataFrame:
    """Readings within each run's measured depths, on every sensor record of the run's well.

    ``clusters`` says which records of the three systems denote one well.
    Overlapping runs share readings.  Runs and readings meet in depth buckets,
    as far as the well's readings go.
    """
    bores = (wellbore.select(F.concat(F.lit("W:"), "uidwellbore").alias("member"), F.col("uidwell").alias("uid"))
             .join(clusters, "member").select("uid", "cluster").distinct())
    records = (clusters.where("kind = 'sensor'").select(F.substring("member", 3, 40).cast("long").alias(WELL), "cluster")
               .join(bores, "cluster").select(WELL, "uid").distinct())
    bucket = lambda c: F.ceil(F.col(c) / BUCKET_FT)
    rows = completed.withColumn("_bucket", bucket("hole_depth"))
    reach = rows.groupBy(WELL).agg(F.min("_bucket").alias("_top"), F.max("_bucket").alias("_bottom"))
    spans = (runs.join(records, "uid").join(reach, WELL)
             .withColumns({"_top": F.greatest(bucket("mdStart"), "_top"), "_bottom": F.least(bucket("mdEnd"), "_bottom")})
             .where("_top <= _bottom").withColumn("_bucket", F.explode(F.sequence("_top", "_bottom"))).drop("_top", "_bottom"))
    return rows.join(spans, [WELL, "_bucket"]).where("hole_depth > mdStart AND hole_depth <= mdEnd").drop("_bucket")


def run_summary(matched: DataFrame) -> DataFrame:
    """Each run's stored results beside those of the readings within its depths."""
    rotating, sliding = on_bottom((1,)), on_bottom((2,))
    stored = ["stored_footage", "stored_rotating_rop", "stored_sliding_rop", "stored_slide_percentage"]
    turning, both = F.count(F.when(sliding, 1)), F.count(F.when(rotating | sliding, 1))
    return (matched.groupBy(WELL, *RUN, *stored).agg(
        F.count("*").alias("readings"), F.min("timepoint").alias("first_time"), F.max("timepoint").alias("last_time"),
        (F.max("hole_depth") - F.min("hole_depth")).alias("footage"), F.avg(F.when(rotating, F.col("rop"))).alias("rotating_rop"),
        F.avg(F.when(sliding, F.col("rop"))).alias("sliding_rop"), F.when(both > 0, 100.0 * turning / both).alias("slide_percentage"))
        .select(WELL, *RUN, "readings", "first_time", "last_time", "footage", "stored_footage", "rotating_rop",
                "stored_rotating_rop", "sliding_rop", "stored_sliding_rop", "slide_percentage", "stored_slide_percentage"))


def energy_profile(matched: DataFrame, bha: DataFrame, bin_size: int = 90) -> DataFrame:
    """Energy per volume of rock for each run and depth bin, from rotating readings with all four channels.

    A hole size over 100 is in millimetres.
    """
    size = F.when(F.col("holesize") > 100, F.col("holesize") / 25.4).otherwise(F.col("holesize"))
    sizes = bha.select(F.col("id").alias("_id"), nan_to_null(size).alias("_d")).where("_d > 0")
    needed = ["wt_on_bit", "rotary", "ctor", "rop"]
    rows = matched.where(on_bottom((1,))).where(" AND ".join(f"{c} >= 0" for c in needed)).join(sizes, "_id")
    depth = (bin_size * F.ceil(F.col("hole_depth") / bin_size)).cast("long")
    energy = F.expr("4000 * wt_on_bit / (pi() * _d * _d) + 480000 * rotary * ctor / (_d * _d * nullif(rop, 0))")
    return (rows.groupBy(WELL, *RUN, depth.alias("depth"), "_d")
            .agg(F.count("*").alias("readings"), *[F.avg(c).alias(c) for c in needed])
            .select(WELL, *RUN, "depth", "readings", energy.alias("energy_psi")))
