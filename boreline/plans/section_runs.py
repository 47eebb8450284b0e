"""End-to-end section jobs for every well, exports and incremental profile refresh.

The section runs write their intermediate tables (windows, window readings)
to the output folder and read them back, which cuts the plan's lineage and
lets the profile and the best-day pass share one scan of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boreline.functions.columns import round_doubles
from boreline.operators import footage, phases, profiles
from boreline.operators.footage import LAG_ROWS
from boreline.operators.profiles import INTERMEDIATE_CHANNELS, PROFILE_CHANNELS
from boreline.plans import profile_jobs
from boreline.plans.inputs import REPORT_AS_OF, Inputs, section_on_bottom
from boreline.session import checkpoint_root, fresh_output_dir, materialize, path_exists
from boreline.sources import sinks

WELL = ["well_info_id"]
KEYS = ["well_info_id", "section"]
CL_COLUMNS = ["well_info_id", "depth", *PROFILE_CHANNELS, "time", "well_name"]
CSV_COLUMNS = ["depth", *PROFILE_CHANNELS, "time", "well_name"]


def _section_tables(inp: Inputs, section: str, out: str, well_filter=None):
    """Write the section's windows and window readings; return them read back."""
    spark = inp.spark
    windows = inp.windows(section)
    traces = inp.table("traces")
    if well_filter is not None:
        windows = windows.where(well_filter)
        traces = traces.where(well_filter)
    windows.write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows")
    phases.clean_rows_in_windows(traces, windows).write.mode("overwrite").parquet(f"{out}/window_rows")
    return windows, spark.read.parquet(f"{out}/window_rows")


def _profile(rows: DataFrame, windows: DataFrame, section: str, digits) -> DataFrame:
    channels = PROFILE_CHANNELS if section == "curve_lateral" else INTERMEDIATE_CHANNELS
    prof = profiles.depth_profile(rows.where(section_on_bottom(section)), WELL, channels)
    cols = list(channels)
    if section == "curve_lateral":
        prof = profiles.cumulative_time(prof, WELL).drop("hours")
        cols.append("time")
    prof = prof.join(windows.select(*WELL, "well_name"), WELL)
    return round_doubles(prof, cols, digits).select(*WELL, "depth", *cols, "well_name")


def intermediate_section_run(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                             out_dir: str | None = None, lag_rows: int = LAG_ROWS,
                             digits: int | None = None) -> DataFrame:
    """The intermediate job for all wells: windows, three-channel profile, best 24 hours.

    Writes ``windows``, ``profile`` and ``best_24h`` under ``out_dir`` and
    returns the stored profile.
    """
    out = out_dir or fresh_output_dir(spark, "intermediate_run")
    inp = Inputs(spark, source_dir, as_of)
    windows, rows = _section_tables(inp, "intermediate", out)
    _profile(rows, windows, "intermediate", digits).write.mode("overwrite").parquet(f"{out}/profile")
    best = footage.best_footage(footage.numbered_depths(rows, KEYS), KEYS, lag_rows).drop("best_pos")
    best.write.mode("overwrite").parquet(f"{out}/best_24h")
    return spark.read.parquet(f"{out}/profile")


def curve_lateral_section_run(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                              out_dir: str | None = None, lag_rows: int = LAG_ROWS,
                              digits: int | None = None) -> DataFrame:
    """The curve and lateral job for all wells: windows, profile with time, best and next day.

    Writes ``windows``, ``profile`` and ``next_24h`` under ``out_dir`` and
    returns the stored profile.
    """
    out = out_dir or fresh_output_dir(spark, "curve_lateral_run")
    inp = Inputs(spark, source_dir, as_of)
    windows, rows = _section_tables(inp, "curve_lateral", out)
    _profile(rows, windows, "curve_lateral", digits).write.mode("overwrite").parquet(f"{out}/profile")
    numbered = footage.numbered_depths(rows, KEYS)
    best = footage.best_footage(numbered, KEYS, lag_rows)
    footage.next_footage(numbered, best, KEYS, lag_rows).drop("section").write.mode(
        "overwrite").parquet(f"{out}/next_24h")
    return spark.read.parquet(f"{out}/profile")


def first_curve_lateral_well(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF):
    """The smallest well id with a curve-lateral window, or None."""
    row = Inputs(spark, source_dir, as_of).curve_lateral_window().agg(F.min("well_info_id")).first()
    return row[0] if row else None


def single_well_curve_lateral_run(spark: SparkSession, source_dir: str, well_info_id: int | None = None,
                                  as_of=REPORT_AS_OF, out_dir: str | None = None,
                                  lag_rows: int = LAG_ROWS,
                                  digits: int | None = None) -> DataFrame:
    """Curve-lateral profile of one well, with its best and next 24 hours written alongside.

    The well filter reaches the trace scan, so only that well's readings are
    read.  Results equal that well's rows of an all-well run.  Without an id
    the smallest well id with a window is taken.
    """
    if well_info_id is None:
        well_info_id = first_curve_lateral_well(spark, source_dir, as_of)
    out = out_dir or fresh_output_dir(spark, "single_well_run")
    inp = Inputs(spark, source_dir, as_of)
    only = F.col("well_info_id") == F.lit(well_info_id).cast("long")
    windows, rows = _section_tables(inp, "curve_lateral", out, only)
    numbered = footage.numbered_depths(rows, KEYS)
    best = footage.best_footage(numbered, KEYS, lag_rows)
    footage.next_footage(numbered, best, KEYS, lag_rows).drop("section").write.mode(
        "overwrite").parquet(f"{out}/next_24h")
    return _profile(rows, windows, "curve_lateral", digits)


def profile_csv_append(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Append the curve-lateral profile rows to a CSV folder, depth first and without header.

    Existing files are never touched, so repeated runs accumulate profiles.
    The default folder is fixed below the checkpoint root for that reason.
    """
    target = out_dir or f"{checkpoint_root(spark)}/profile_csv"
    rows = profile_jobs.curve_lateral_profile(spark, source_dir, as_of).select(*CSV_COLUMNS)
    sinks.append_csv(rows, target)
    return rows


def _fingerprints(windows: DataFrame, rows: DataFrame) -> DataFrame:
    """Per well, a digest of its window and its window readings, independent of row order."""
    cols = [F.col(c) for c in rows.columns if c != "section"]
    wide = "decimal(38,0)"
    per_well = rows.groupBy(*WELL).agg(F.count(F.lit(1)).alias("_n"),
                                       F.sum(F.xxhash64(*cols).cast(wide)).alias("_h"),
                                       F.sum(F.hash(*cols).cast(wide)).alias("_h2"))
    win = windows.select(*WELL, F.xxhash64("start_time", "end_time", "well_name").alias("_w"))
    return (win.join(per_well, WELL, "left")
            .select(*WELL, F.xxhash64("_w", "_n", "_h", "_h2").alias("fingerprint")))


def _stored_profiles(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of a stored profile table, without the markers of wells that lost their profile."""
    stored = spark.read.schema(schema).parquet(table).withColumn("well_info_id", F.col("well_info_id").cast("long"))
    return stored.where(F.col("depth").isNotNull()).select(*CL_COLUMNS)


def profile_table_refresh(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                          table_dir: str | None = None,
                          digits: int | None = None) -> DataFrame:
    """Bring a stored curve-lateral profile table up to date, rewriting only changed wells.

    The table is partitioned by well.  A per-well fingerprint of the window
    and its readings is kept beside it; wells whose fingerprint changed are
    recomputed and their partitions replaced with dynamic partition
    overwrite, stored wells that lost their profile get a marker row that readers
    skip, and all other partitions are left untouched.

    Each run adds a version of the fingerprints after the table is written, so
    a run that is stopped is made good by the next.  Without fingerprints all
    wells, stored ones too, count as changed.
    """
    table = table_dir or f"{checkpoint_root(spark)}/curve_lateral_profile_table"
    state_path = f"{table}_state"
    inp = Inputs(spark, source_dir, as_of)
    windows = inp.windows("curve_lateral")
    rows = inp.window_rows("curve_lateral")
    current = materialize(_fingerprints(windows, rows), "fingerprints")
    version = 0
    if path_exists(spark, state_path):
        states = spark.read.parquet(state_path)
        version = states.agg(F.max("version")).first()[0] or 0
        previous = states.where(F.col("version") == version).select(F.col("well_info_id").cast("long"), "fingerprint")
    elif path_exists(spark, table):  # wells that are stored, as they were in an unknown state
        previous = (spark.read.parquet(table).select(F.col("well_info_id").cast("long")).distinct()
                    .withColumn("fingerprint", F.lit(None).cast("long")))
    else:
        previous = current.limit(0)
    changed = (current.join(previous.select(*WELL, F.col("fingerprint").alias("_old"), F.lit(True).alias("_stored")), WELL, "full")
               .where(~F.col("fingerprint").eqNullSafe(F.col("_old")) | (F.col("_stored") & F.col("_old").isNull()))
               .select(*WELL))
    changed = materialize(changed, "changed_wells")
    fresh_rows = rows.join(changed, WELL, "left_semi")
    fresh_windows = windows.join(changed, WELL, "left_semi")
    update = prof = materialize(_profile(fresh_rows, fresh_windows, "curve_lateral", digits), "changed_profiles")
    if path_exists(spark, table):
        gone = (changed.join(_stored_profiles(spark, table, prof.schema), WELL, "left_semi")
                .join(prof, WELL, "left_anti"))
        update = prof.unionByName(gone, allowMissingColumns=True)
    # Every well is a file of its own, which takes longer than its few rows: a fixed number of tasks share them.
    (update.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *WELL)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("well_info_id").parquet(table))
    current.coalesce(1).write.parquet(f"{state_path}/version={version + 1}")
    return _stored_profiles(spark, table, prof.schema)


# Reference SQL (DuckDB over the source tables) stating what the jobs above return.
PROFILE_CSV_APPEND_SQL = profile_jobs.CURVE_LATERAL_PROFILE_SQL.replace(
    "SELECT c.well_info_id, c.depth,", "SELECT c.depth,")
