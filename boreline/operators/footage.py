"""Best day of drilling: the largest depth gain over a day of readings or of clock time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boreline.functions.columns import on_bottom
from boreline.session import materialize
from boreline.operators.series import asof_previous, lag_by_rows, sequence_rows

LAG_ROWS = 86_400


def numbered_depths(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Readings of each key numbered 1..m by time, with depth and time only."""
    keys = list(keys)
    return sequence_rows(rows.select(*keys, "timepoint", "hole_depth"), keys, "timepoint", "pos")


def best_footage(numbered: DataFrame, keys: Sequence[str], lag_rows: int = LAG_ROWS) -> DataFrame:
    """Largest ``hole_depth[i] - hole_depth[i - lag_rows]`` per key, earliest row on ties.

    The row ``lag_rows`` positions earlier comes from position blocks with a
    halo (``series.lag_by_rows``), which spreads a long well over all tasks.
    Each block keeps only the rows reaching its largest gain, in the same
    partitions, and the earliest of the blocks' candidates wins.  Keys with
    ``lag_rows`` rows or fewer give none.
    """
    keys = list(keys)
    lagged = lag_by_rows(numbered, keys, ["hole_depth"], lag_rows, prefix="start_",
                         block_col="_blk")
    gains = (lagged.withColumnRenamed("start_hole_depth", "start_depth")
             .where(F.col("start_depth").isNotNull())
             .withColumn("gain", F.col("hole_depth") - F.col("start_depth")))
    # Inside the lag's own partitions, keep only each block's largest gains;
    # the earliest-row tie rule then runs on a handful of candidates.
    block_max = F.max("gain").over(Window.partitionBy(*keys, "_blk"))
    candidates = gains.withColumn("_bmax", block_max).where(F.col("gain") == F.col("_bmax"))
    best = candidates.groupBy(*keys).agg(
        F.min(F.struct((-F.col("gain")).alias("neg_gain"), "pos", "start_depth",
                       "hole_depth", "timepoint")).alias("_b"))
    return best.select(*keys, (-F.col("_b.neg_gain")).alias("best_footage"),
                       F.col("_b.start_depth").alias("start_depth"),
                       F.col("_b.hole_depth").alias("end_depth"),
                       F.col("_b.timepoint").alias("end_time"),
                       F.col("_b.pos").alias("best_pos"))


def next_footage(numbered: DataFrame, best: DataFrame, keys: Sequence[str],
                 lag_rows: int = LAG_ROWS) -> DataFrame:
    """Footage in the ``lag_rows`` readings after the best row.

    When fewer readings follow, the key's last depth is used and
    ``next_is_partial`` is true.
    """
    keys = list(keys)
    # Written once: both joins below read it, and its real size lets Spark broadcast it.
    best = materialize(best, "best_day")
    targets = best.select(*keys, (F.col("best_pos") + lag_rows).alias("pos"))
    after = (numbered.join(targets, [*keys, "pos"], "left_semi")
             .select(*keys, (F.col("pos") - lag_rows).alias("best_pos"),
                     F.col("hole_depth").alias("_next_depth")))
    last = numbered.groupBy(*keys).agg(F.max_by("hole_depth", "pos").alias("_last_depth"))
    joined = (best.join(after, [*keys, "best_pos"], "left").join(last, keys))
    nxt = F.coalesce("_next_depth", "_last_depth")
    return joined.select(*keys, "best_footage", "start_depth", "end_depth",
                         nxt.alias("next_end_depth"), (nxt - F.col("end_depth")).alias("next_footage"),
                         F.col("_next_depth").isNull().alias("next_is_partial"))


def best_footage_by_clock(rows: DataFrame, keys: Sequence[str], span_seconds: int = 86_400) -> DataFrame:
    """Largest depth gain over ``span_seconds`` of clock time per key.

    The base of a reading is the latest reading of its key at or before
    ``timepoint - span``; readings without one are skipped.  The earliest
    reading reaching the maximum wins.
    """
    keys = list(keys)
    r = rows.select(*keys, "timepoint", "hole_depth")
    probes = r.withColumn("_probe_t", F.col("timepoint") - F.expr(f"INTERVAL {int(span_seconds)} SECOND"))
    based = asof_previous(probes, r, keys, "_probe_t", "timepoint", ["hole_depth"], out_col="_base",
                          chunk_col="_chunk_of_probe")
    gains = (based.where(F.col("_base").isNotNull())
             .withColumn("gain", F.col("hole_depth") - F.col("_base.hole_depth")))
    # Keep each chunk's largest gains inside the as-of partitions first.
    chunk_max = F.max("gain").over(Window.partitionBy(*keys, "_chunk_of_probe"))
    gains = gains.withColumn("_cmax", chunk_max).where(F.col("gain") == F.col("_cmax"))
    best = gains.groupBy(*keys).agg(
        F.min(F.struct((-F.col("gain")).alias("neg_gain"), "timepoint",
                       F.col("_base.timepoint").alias("start_time"),
                       F.col("_base.hole_depth").alias("start_depth"), "hole_depth")).alias("_b"))
    return best.select(*keys, (-F.col("_b.neg_gain")).alias("best_footage"),
                       F.col("_b.start_time").alias("start_time"),
                       F.col("_b.start_depth").alias("start_depth"),
                       F.col("_b.timepoint").alias("end_time"),
                       F.col("_b.hole_depth").alias("end_depth"))


def slide_share(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share of on-bottom readings spent sliding, and footage made rotating and sliding.

    Footage is the positive depth increase between consecutive readings,
    credited to the later reading's rig state.
    """
    keys = list(keys)
    seq = sequence_rows(rows.select(*keys, "timepoint", "hole_depth", "rsup", "rsub"), keys,
                        "timepoint", pos_col=None, prev_cols=["hole_depth"])
    gain = F.greatest(F.col("hole_depth") - F.col("prev_hole_depth"), F.lit(0.0))
    rotating = on_bottom((1,))
    sliding = on_bottom((2,))
    agg = seq.groupBy(*keys).agg(
        F.count(F.when(rotating, 1)).alias("rotating_readings"),
        F.count(F.when(sliding, 1)).alias("sliding_readings"),
        F.coalesce(F.sum(F.when(rotating, gain)), F.lit(0.0)).alias("footage_rotating"),
        F.coalesce(F.sum(F.when(sliding, gain)), F.lit(0.0)).alias("footage_sliding"))
    total = F.col("rotating_readings") + F.col("sliding_readings")
    return agg.select(*keys, "rotating_readings", "sliding_readings",
                      F.when(total > 0, 100.0 * F.col("sliding_readings") / total).alias("slide_percentage"),
                      "footage_rotating", "footage_sliding")
