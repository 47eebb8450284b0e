"""Summaries of the one-second rig record: downsampling, time buckets, gaps and rig states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boreline.functions.columns import exact_mean, on_bottom, seconds_between, truncate_ntz
from boreline.operators.series import running_total, sequence_rows
from boreline.sources.schemas import TRACE_VALUE_COLUMNS

WELL = ["well_info_id"]


def minute_downsample(clean: DataFrame) -> DataFrame:
    """The last reading of each well and minute, with the minute's reading count."""
    minute = clean.withColumn("minute", truncate_ntz("minute", "timepoint"))
    # One max_by per column keeps every buffer fixed-width, so the partial
    # aggregation is a hash aggregation; times are unique per well.
    last = minute.groupBy(*WELL, "minute").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timepoint").alias("timepoint"),
        *[F.max_by(c, "timepoint").alias(c) for c in TRACE_VALUE_COLUMNS])
    return last.select(*WELL, "minute", "timepoint", "readings", *TRACE_VALUE_COLUMNS)


def hourly_channel_stats(clean: DataFrame) -> DataFrame:
    """Per well and hour: readings, on-bottom readings, deepest depth, on-bottom means."""
    ob = on_bottom((1,))
    hour = clean.withColumn("hour", truncate_ntz("hour", "timepoint"))
    return hour.groupBy(*WELL, "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(ob, 1)).alias("on_bottom_readings"),
        F.max("hole_depth").alias("max_depth"),
        *[exact_mean(F.when(ob, F.col(c))).alias(f"avg_{c}") for c in ["rop", "wt_on_bit", "rotary", "diff_press"]])


def daily_drilling_summary(clean: DataFrame) -> DataFrame:
    """Per well and calendar day: readings, on-bottom readings, depth range and mean ROP."""
    ob = on_bottom((1,))
    day = clean.withColumn("day", F.to_date("timepoint"))
    return (day.groupBy(*WELL, "day").agg(
                F.count(F.lit(1)).alias("readings"), F.count(F.when(ob, 1)).alias("on_bottom_readings"),
                F.min("hole_depth").alias("min_depth"), F.max("hole_depth").alias("max_depth"),
                exact_mean(F.when(ob, F.col("rop"))).alias("avg_rop_on_bottom"))
            .select(*WELL, "day", "readings", "on_bottom_readings", "min_depth", "max_depth",
                    (F.col("max_depth") - F.col("min_depth")).alias("footage"), "avg_rop_on_bottom"))


def day_ends(clean: DataFrame) -> DataFrame:
    """Per well and calendar day: its last reading, and when the bit was last on bottom."""
    day = clean.withColumn("day", F.to_date("timepoint"))
    return day.groupBy(*WELL, "day").agg(
        F.max("timepoint").alias("last_time"), *[F.max_by(c, "timepoint").alias(c) for c in ("hole_depth", "rsup", "rsub")],
        F.max(F.when(on_bottom((1, 2)), F.col("timepoint"))).alias("last_on_bottom"))


def latest_ends(days: DataFrame) -> DataFrame:
    """Of each well's days, the last reading of all, and when the bit was last on bottom."""
    return days.groupBy(*WELL).agg(
        F.max("last_time").alias("last_time"), *[F.max_by(c, "last_time").alias(c) for c in ("hole_depth", "rsup", "rsub")],
        F.max("last_on_bottom").alias("last_on_bottom"))


def well_status(latest: DataFrame, recent: DataFrame) -> DataFrame:
    """What each well's rig does and what it drilled in the last 24 hours.

    ``recent`` needs the clean readings of these hours only; earlier ones change nothing.
    """
    state = (F.when(F.col("rsup") == 0, "slips")
             .when(F.col("rsup") == 1, F.when(F.col("rsub") == 1, "rotating").when(F.col("rsub") == 2, "sliding")
                   .when(F.col("rsub") == 0, "off_bottom")))
    day_before = F.col("last_time") - F.expr("INTERVAL 24 HOURS")
    first = (recent.select(*WELL, "timepoint", F.col("hole_depth").alias("_depth")).join(latest, WELL)
             .where(F.col("timepoint") >= day_before).groupBy(*WELL).agg(F.min_by("_depth", "timepoint").alias("_first")))
    return latest.join(first, WELL).select(
        *WELL, "last_time", "hole_depth", F.coalesce(state, F.lit("unknown")).alias("state"), "last_on_bottom",
        (F.col("hole_depth") - F.col("_first")).alias("footage_24h"))


def gap_report(clean: DataFrame, min_gap_seconds: int = 60) -> DataFrame:
    """Pairs of consecutive readings of a well more than ``min_gap_seconds`` apart."""
    seq = sequence_rows(clean.select(*WELL, "timepoint", "hole_depth"), WELL, "timepoint",
                        pos_col=None, prev_cols=["timepoint", "hole_depth"])
    gaps = seq.where(F.col("prev_timepoint").isNotNull()).withColumn(
        "gap_seconds", seconds_between("prev_timepoint", "timepoint"))
    return gaps.where(F.col("gap_seconds") > min_gap_seconds).select(
        *WELL, F.col("prev_timepoint").alias("gap_start"), F.col("timepoint").alias("gap_end"),
        "gap_seconds", F.col("prev_hole_depth").alias("depth_before"),
        F.col("hole_depth").alias("depth_after"))


def rig_state_segments(clean: DataFrame) -> DataFrame:
    """Maximal runs of readings with the same rig state per well.

    A change of state (NULL equal to NULL) starts a segment; a running count
    of changes numbers the segments, and one aggregation per segment gives
    its times, length and depth change.  A long segment is reduced in every
    task before its rows meet.
    """
    seq = sequence_rows(clean.select(*WELL, "timepoint", "hole_depth", "rsup", "rsub"), WELL,
                        "timepoint", pos_col="pos", prev_cols=["rsup", "rsub"])
    changed = ((F.col("pos") == 1) | ~F.col("rsup").eqNullSafe(F.col("prev_rsup"))
               | ~F.col("rsub").eqNullSafe(F.col("prev_rsub")))
    flagged = seq.withColumn("_start", changed.cast("long"))
    numbered = running_total(flagged, WELL, "_start", "segment")
    segs = numbered.groupBy(*WELL, "segment").agg(
        F.min("timepoint").alias("start_time"), F.max("timepoint").alias("end_time"),
        F.count(F.lit(1)).alias("readings"), F.first("rsup").alias("rsup"), F.first("rsub").alias("rsub"),
        F.min_by("hole_depth", "timepoint").alias("_d0"), F.max_by("hole_depth", "timepoint").alias("_d1"))
    return segs.select(*WELL, "start_time", "end_time", "readings", "rsup", "rsub",
                       (F.col("_d1") - F.col("_d0")).alias("depth_change"))


def stalled_drilling(clean: DataFrame, min_seconds: int = 300) -> DataFrame:
    """On-bottom runs of one depth lasting at least ``min_seconds``.

    A stall is a maximal run of consecutive on-bottom readings at the same
    depth; any other reading ends it.
    """
    seq = sequence_rows(clean.select(*WELL, "timepoint", "hole_depth", "rsup", "rsub")
                        .withColumn("_ob", on_bottom((1,))),
                        WELL, "timepoint", pos_col="pos", prev_cols=["hole_depth", "_ob"])
    starts = (F.col("_ob") & ((F.col("pos") == 1) | ~F.coalesce(F.col("prev__ob"), F.lit(False))
                              | (F.col("hole_depth") != F.col("prev_hole_depth"))))
    flagged = seq.withColumn("_start", F.when(starts, 1).otherwise(0).cast("long"))
    numbered = running_total(flagged, WELL, "_start", "stall").where(F.col("_ob"))
    stalls = numbered.groupBy(*WELL, "stall").agg(
        F.min("timepoint").alias("start_time"), F.max("timepoint").alias("end_time"),
        F.first("hole_depth").alias("hole_depth"), F.count(F.lit(1)).alias("readings"))
    return (stalls.where(seconds_between("start_time", "end_time") >= min_seconds)
            .select(*WELL, "start_time", "end_time", "hole_depth", "readings"))


def channel_quantiles(on_bottom_rows: DataFrame, channels=("rop", "wt_on_bit", "rotary"),
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per well.

    ``percentile_approx`` keeps a mergeable sketch per well and task, so no
    well's readings are gathered; rank error is at most rows / accuracy.
    """
    qs = [0.1, 0.5, 0.9]
    agg = on_bottom_rows.groupBy(*WELL).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.percentile_approx(c, qs, accuracy).alias(f"_{c}") for c in channels])
    cols = [*WELL, F.col("rows").cast("long").alias("rows")]
    for c in channels:
        for i, q in enumerate(qs):
            cols.append(F.col(f"_{c}")[i].alias(f"{c}_p{int(round(q * 100))}"))
    return agg.select(*cols)


def heavy_wells(traces: DataFrame, share: float = 0.05) -> DataFrame:
    """Wells holding at least ``share`` of all raw readings, with their counts.

    Counts come from one partial aggregation per well.  The grand total is a
    single number fetched first, so the per-well table is filtered by a
    literal rather than joined to a one-row table.
    """
    per_well = traces.groupBy(*WELL).agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_well.agg(F.sum("est_rows")).first()[0] or 0
    if total == 0:
        return per_well.where(F.lit(False)).select(
            *WELL, "est_rows", F.lit(None).cast("double").alias("est_share"))
    return (per_well.where(F.col("est_rows") >= F.lit(share * total))
            .select(*WELL, "est_rows", (F.col("est_rows") / F.lit(float(total))).alias("est_share")))
