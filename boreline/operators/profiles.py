"""Depth profiles: smoothed on-bottom channels averaged per depth bin.

For each well (or well and section) the on-bottom readings are taken in time
order.  Each channel is smoothed with a trailing mean over ``window_rows``
on-bottom readings, NULL unless all of them are present.  ``d0`` and ``d1``
are the first and last on-bottom depths in time order, truncated to whole
feet, and ``n = floor((d1 - d0) / bin_size)``.  Bin ``b`` in ``1..n`` covers
``(d0 + bin_size (b - 1), d0 + bin_size b]`` and is labelled
``depth = bin_size b``; its value is the plain mean of the smoothed values of
the readings inside it.  Empty bins are kept with NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boreline.functions.columns import hours_per_bin
from boreline.session import materialize
from boreline.operators.series import sequence_rows, trailing_means

PROFILE_CHANNELS = ["wt_on_bit", "rotary", "diff_press", "pressure", "pump_rate", "ctor", "rop"]
INTERMEDIATE_CHANNELS = ["wt_on_bit", "rotary", "rop"]


def depth_bounds(on_bottom_rows: DataFrame, keys: Sequence[str], bin_size: int = 90) -> DataFrame:
    """First and last on-bottom depth by time, truncated, and the number of full bins.

    ``min_by``/``max_by`` on time are partial aggregates, so a long well is
    reduced in every task before the shuffle.
    """
    keys = list(keys)
    agg = on_bottom_rows.groupBy(*keys).agg(
        F.min_by("hole_depth", "timepoint").alias("_first"),
        F.max_by("hole_depth", "timepoint").alias("_last"),
        F.count(F.lit(1)).alias("on_bottom_rows"))
    return agg.select(
        *keys, F.col("_first").cast("long").alias("depth_in"),
        F.col("_last").cast("long").alias("depth_out"),
        F.floor((F.col("_last").cast("long") - F.col("_first").cast("long")) / F.lit(bin_size))
         .cast("long").alias("bins"),
        F.col("on_bottom_rows").cast("long").alias("on_bottom_rows"))


def bin_of(depth: Column, depth_in: Column, bins: Column, bin_size: int = 90) -> Column:
    """Right-closed bin number of a depth, or NULL outside bins 1..n.

    The quotient is corrected against the exact edges, so a depth a hair
    above an edge never falls into the bin below it.
    """
    rel = depth - depth_in
    b0 = F.ceil(rel / F.lit(float(bin_size))).cast("long")
    b = (F.when(depth > depth_in + b0 * bin_size, b0 + 1)
         .when(depth <= depth_in + (b0 - 1) * bin_size, b0 - 1)
         .otherwise(b0))
    return F.when((b >= 1) & (b <= bins), b)


def bin_grid(bounds: DataFrame, keys: Sequence[str], bin_size: int = 90) -> DataFrame:
    """Every bin of every key with at least one full bin, with its label and edges."""
    keys = list(keys)
    grid = bounds.where(F.col("bins") >= 1).select(
        *keys, "depth_in", F.explode(F.sequence(F.lit(1).cast("long"), F.col("bins"))).alias("bin"))
    return grid.select(*keys, "bin", (F.col("bin") * bin_size).cast("long").alias("depth"),
                       (F.col("depth_in") + bin_size * (F.col("bin") - 1)).cast("double").alias("lower_depth"),
                       (F.col("depth_in") + bin_size * F.col("bin")).cast("double").alias("upper_depth"))


def smooth_on_bottom(on_bottom_rows: DataFrame, keys: Sequence[str], channels: Sequence[str],
                     window_rows: int = 90, suffix: str = "", block_rows: int = 100_000,
                     keep_sums: bool = False) -> DataFrame:
    """Trailing ``window_rows`` means of the channels over each key's on-bottom readings."""
    numbered = sequence_rows(on_bottom_rows, keys, "timepoint", pos_col="pos")
    return trailing_means(numbered, keys, channels, window_rows, pos_col="pos",
                          block_rows=block_rows, suffix=suffix, keep_sums=keep_sums)


def depth_profile(on_bottom_rows: DataFrame, keys: Sequence[str],
                  channels: Sequence[str] = PROFILE_CHANNELS, window_rows: int = 90,
                  bin_size: int = 90, block_rows: int = 100_000) -> DataFrame:
    """Depth profile of the channels over already-filtered on-bottom readings.

    Returns ``keys``, ``depth`` and one mean per channel; no rows for keys
    with fewer than one full bin.
    """
    keys = list(keys)
    rows = on_bottom_rows.select(*keys, "timepoint", "hole_depth", *channels)
    smoothed = smooth_on_bottom(rows, keys, channels, window_rows, block_rows=block_rows,
                                keep_sums=True)
    # One row per key, written once: its real size lets Spark broadcast it to the readings.
    bounds = materialize(depth_bounds(rows, keys, bin_size).where(F.col("bins") >= 1), "depth_bounds")
    binned = (smoothed.join(bounds.select(*keys, "depth_in", "bins"), keys)
              .withColumn("bin", bin_of(F.col("hole_depth"), F.col("depth_in"), F.col("bins"),
                                        bin_size))
              .where(F.col("bin").isNotNull()))
    # A bin's mean of smoothed values is the sum of the exact frame sums over
    # window_rows times the number of smoothed values.
    means = binned.groupBy(*keys, "bin").agg(*[
        F.when(F.count(f"{c}_frame_sum") > 0,
               (F.sum(f"{c}_frame_sum").cast("double") + F.sum(f"{c}_frame_large"))
               / (F.count(f"{c}_frame_sum") * window_rows)).alias(c) for c in channels])
    grid = bin_grid(bounds, keys, bin_size).select(*keys, "bin", "depth")
    return grid.join(means, [*keys, "bin"], "left").select(*keys, "depth", *channels)


def trace_depth_bins(on_bottom_rows: DataFrame, keys: Sequence[str], bin_size: int = 90) -> DataFrame:
    """Each on-bottom reading with its right-closed bin, or NULL when in none."""
    keys = list(keys)
    bounds = materialize(depth_bounds(on_bottom_rows, keys, bin_size), "depth_bounds")
    return (on_bottom_rows.join(bounds.select(*keys, "depth_in", "bins"), keys)
            .withColumn("bin", bin_of(F.col("hole_depth"), F.col("depth_in"), F.col("bins"),
                                      bin_size))
            .select(*keys, "timepoint", "hole_depth", "bin"))


def cumulative_time(profile: DataFrame, keys: Sequence[str], bin_size: int = 90,
                    rop_col: str = "rop") -> DataFrame:
    """Hours per bin at its mean ROP and their running total down the profile.

    A bin without ROP has no hours and no time, and the total resumes after
    it; zero ROP makes the time infinite from there on.  The window runs over
    the profile, whose rows per well are bounded by the well's depth.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours_per_bin(F.col(rop_col), bin_size)
    return (profile.withColumn("hours", hours)
            .withColumn("time", F.when(F.col("hours").isNotNull(), F.sum("hours").over(w))))


def rank_wells_by_depth(profile: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rank wells by mean ROP within each depth label; ties share a rank.

    rank = 1 + the number of wells with a strictly larger ROP at the label.
    One label can hold a row for every well, so rows are range-partitioned
    by (depth, ROP descending), which splits a crowded label over many
    tasks.  Each row is ranked inside its range partition, and the rows of
    the same label in earlier partitions are added from a small table with
    one row per partition and label.  Rows in earlier partitions all have a
    ROP at least as large; those equal to the row's ROP (a tie crossing a
    partition boundary) sit at the tails of earlier partitions and are
    subtracted, so the rank is exact.
    """
    spark = profile.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    finite = profile.where(F.col("rop").isNotNull() & ~F.isnan("rop")
                           & (F.abs(F.col("rop")) != F.lit(float("inf"))))
    ranged = (finite.select("depth", "well_info_id", "well_name", "rop")
              .repartitionByRange(n, F.col("depth"), F.col("rop").desc())
              .withColumn("_pid", F.spark_partition_id()))
    # The partition number must stay fixed for both uses below.
    ranged = materialize(ranged, "ranked_rows")
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy("_pid", "depth").orderBy(F.col("rop").desc())))
    stats = ranged.groupBy("_pid", "depth").agg(
        F.count(F.lit(1)).alias("_n"), F.min("rop").alias("_min"), F.max("rop").alias("_max"))
    tails = ranged.join(stats.select("_pid", "depth", "_min"), ["_pid", "depth"]).where(
        F.col("rop") == F.col("_min")).groupBy("_pid", "depth").agg(F.count(F.lit(1)).alias("_tail"))
    stats = stats.join(tails, ["_pid", "depth"])
    before = Window.partitionBy("depth").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_pid", "depth", "_max",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"),
                           F.sum("_n").over(Window.partitionBy("depth")).alias("wells_at_depth"))
    earlier_ties = (offsets.alias("p")
                    .join(stats.alias("q"), (F.col("p.depth") == F.col("q.depth"))
                          & (F.col("q._min") == F.col("p._max")) & (F.col("q._pid") < F.col("p._pid")))
                    .groupBy(F.col("p._pid").alias("_pid"), F.col("p.depth").alias("depth"))
                    .agg(F.sum("q._tail").alias("_ties")))
    offsets = offsets.join(earlier_ties, ["_pid", "depth"], "left")
    ranked = local.join(offsets, ["_pid", "depth"]).withColumn(
        "rank", (F.col("_earlier") + F.col("_local")
                 - F.when(F.col("rop") == F.col("_max"), F.coalesce(F.col("_ties"), F.lit(0)))
                    .otherwise(F.lit(0))).cast("long"))
    return ranked.select("depth", "well_info_id", "well_name", "rop", "rank",
                         F.col("wells_at_depth").cast("long").alias("wells_at_depth"))
