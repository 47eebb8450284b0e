"""Jobs on cleaned readings: on-bottom selection, smoothing, depth bins and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.functions.columns import on_bottom, round_doubles
from boreline.operators import cleaning, profiles
from boreline.operators.footage import LAG_ROWS, numbered_depths
from boreline.operators.profiles import INTERMEDIATE_CHANNELS, PROFILE_CHANNELS
from boreline.operators.series import lag_by_rows
from boreline.plans import sql_parts
from boreline.plans.inputs import REPORT_AS_OF, ROTATING_STATES, Inputs, section_on_bottom
from boreline.session import fresh_output_dir
from boreline.sources.schemas import TRACE_COLUMNS

WELL = ["well_info_id"]


def traces_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean reading per well and second."""
    return Inputs(spark, source_dir).clean_traces()


def trace_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw readings set aside by cleaning, each with its reason, to ``out_dir`` for review."""
    out = out_dir or fresh_output_dir(spark, "trace_quarantine")
    cleaning.trace_quarantine(Inputs(spark, source_dir).table("traces")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trace_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per well counts of repeated, conflicting, missing and no-data readings."""
    inp = Inputs(spark, source_dir)
    return cleaning.trace_quality_summary(inp.table("traces"), inp.table("well_info"))


def on_bottom_traces(spark: SparkSession, source_dir: str, states=ROTATING_STATES,
                     min_diff_press: float | None = None) -> DataFrame:
    """Clean readings taken on bottom by rig-state codes and an optional pressure floor."""
    clean = Inputs(spark, source_dir).clean_traces()
    return clean.where(on_bottom(states, min_diff_press)).select(*TRACE_COLUMNS)


def trace_rolling_mean(spark: SparkSession, source_dir: str, window_rows: int = 90,
                       digits: int | None = None) -> DataFrame:
    """Trailing means of ROP, weight on bit and rotary speed over on-bottom readings."""
    channels = ["rop", "wt_on_bit", "rotary"]
    rows = _on_bottom_rows(spark, source_dir, channels)
    smoothed = profiles.smooth_on_bottom(rows, WELL, channels, window_rows, suffix="_avg")
    out = smoothed.select(*WELL, "timepoint", "hole_depth", "rop_avg", "wt_on_bit_avg", "rotary_avg")
    return round_doubles(out, ["rop_avg", "wt_on_bit_avg", "rotary_avg"], digits)


def trace_depth_progress(spark: SparkSession, source_dir: str, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Depth gained at each reading since the reading ``lag_rows`` rows earlier."""
    numbered = numbered_depths(Inputs(spark, source_dir).stored_readings(["hole_depth"]), WELL)
    lagged = lag_by_rows(numbered, WELL, ["hole_depth"], lag_rows, prefix="earlier_")
    return lagged.select(*WELL, "timepoint", "hole_depth",
                         (F.col("hole_depth") - F.col("earlier_hole_depth")).alias("depth_progress"))


def hole_depth_monotone_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean reading with the closest never-decreasing depth series of its well."""
    from boreline.operators.monotone import monotone_fit
    return monotone_fit(Inputs(spark, source_dir).stored_readings(["hole_depth"]), WELL)


def _on_bottom_rows(spark, source_dir, columns=()):
    """Depth and ``columns`` of clean on-bottom readings, written once for jobs that read them more than once."""
    return Inputs(spark, source_dir).stored_readings(["hole_depth", *columns], on_bottom(ROTATING_STATES))


def _on_bottom_bounds(spark, source_dir, bin_size):
    rows = Inputs(spark, source_dir).clean_traces().where(on_bottom(ROTATING_STATES))
    return profiles.depth_bounds(rows, WELL, bin_size)


def on_bottom_depth_bounds(spark: SparkSession, source_dir: str, bin_size: int = 90) -> DataFrame:
    """Per well, first and last on-bottom depth in time order and the full bins between."""
    return _on_bottom_bounds(spark, source_dir, bin_size).select(
        *WELL, "depth_in", "depth_out", "bins", "on_bottom_rows")


def profile_bin_grid(spark: SparkSession, source_dir: str, bin_size: int = 90) -> DataFrame:
    """Every depth bin of every well's profile, empty ones included."""
    return profiles.bin_grid(_on_bottom_bounds(spark, source_dir, bin_size), WELL, bin_size)


def trace_depth_bins(spark: SparkSession, source_dir: str, bin_size: int = 90) -> DataFrame:
    """Each on-bottom reading with its right-closed depth bin, or NULL."""
    return profiles.trace_depth_bins(_on_bottom_rows(spark, source_dir), WELL, bin_size)


def depth_profile(spark: SparkSession, source_dir: str, window_rows: int = 90, bin_size: int = 90,
                  digits: int | None = None) -> DataFrame:
    """Depth profile of all seven channels over each well's whole on-bottom record."""
    out = profiles.depth_profile(_on_bottom_rows(spark, source_dir, PROFILE_CHANNELS), WELL, PROFILE_CHANNELS,
                                 window_rows, bin_size)
    return round_doubles(out, PROFILE_CHANNELS, digits)


def section_profile(inp: Inputs, section: str, window_rows: int = 90, bin_size: int = 90) -> DataFrame:
    """Unrounded profile of one section's window rows, with time for the curve and lateral."""
    channels = PROFILE_CHANNELS if section == "curve_lateral" else INTERMEDIATE_CHANNELS
    windows = inp.windows(section)
    rows = inp.window_rows(section, ["hole_depth", *channels], section_on_bottom(section))
    prof = profiles.depth_profile(rows, WELL, channels, window_rows, bin_size)
    if section == "curve_lateral":
        prof = profiles.cumulative_time(prof, WELL, bin_size).drop("hours")
    return prof.join(windows.select(*WELL, "well_name"), WELL)


def intermediate_profile(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                         window_rows: int = 90, bin_size: int = 90,
                         digits: int | None = None) -> DataFrame:
    """Weight on bit, rotary speed and ROP per 90 ft in each well's intermediate window."""
    prof = section_profile(Inputs(spark, source_dir, as_of), "intermediate", window_rows, bin_size)
    return round_doubles(prof, INTERMEDIATE_CHANNELS, digits).select(
        *WELL, "depth", *INTERMEDIATE_CHANNELS, "well_name")


def curve_lateral_profile(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                          window_rows: int = 90, bin_size: int = 90,
                          digits: int | None = None) -> DataFrame:
    """Seven channels per 90 ft in each curve-lateral window, with cumulative drilling hours."""
    prof = section_profile(Inputs(spark, source_dir, as_of), "curve_lateral", window_rows, bin_size)
    return round_doubles(prof, [*PROFILE_CHANNELS, "time"], digits).select(
        *WELL, "depth", *PROFILE_CHANNELS, "time", "well_name")


def cumulative_drilling_time(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                             bin_size: int = 90, digits: int | None = None) -> DataFrame:
    """Hours per bin at mean ROP and the running total down the curve-lateral profile."""
    inp = Inputs(spark, source_dir, as_of)
    rows = inp.window_rows("curve_lateral", ["hole_depth", "rop"], section_on_bottom("curve_lateral"))
    prof = profiles.depth_profile(rows, WELL, ["rop"], 90, bin_size)
    out = profiles.cumulative_time(prof, WELL, bin_size).select(*WELL, "depth", "rop", "hours", "time")
    return round_doubles(out, ["rop", "hours", "time"], digits)


def offset_well_rop_ranking(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                            digits: int | None = None) -> DataFrame:
    """Wells ranked by mean ROP at each depth label of the curve-lateral profile."""
    prof = section_profile(Inputs(spark, source_dir, as_of), "curve_lateral")
    ranked = profiles.rank_wells_by_depth(prof.select(*WELL, "depth", "rop", "well_name"))
    return round_doubles(ranked, ["rop"], digits)


# Reference SQL (DuckDB over the source tables) stating what the jobs above return.
_S = sql_parts
_OB = "rsup = 1 AND rsub = 1"
_OB_CL = "rsup = 1 AND rsub = 1 AND diff_press > 100"
_CH = PROFILE_CHANNELS
_ICH = INTERMEDIATE_CHANNELS

TRACES_CLEAN_SQL = _S.with_ctes(_S.CLEAN, body="SELECT * FROM clean")

TRACE_QUARANTINE_SQL = _S.with_ctes(
    _S.CLEAN,
    "g AS (SELECT *, count(*) AS copies FROM clean_src WHERE hole_depth IS NOT NULL GROUP BY ALL)",
    "v AS (SELECT *, count(*) OVER (PARTITION BY well_info_id, timepoint) AS variants FROM g)",
    body=f"""
SELECT *, 'null_depth' AS reason FROM clean_src WHERE hole_depth IS NULL
UNION ALL
SELECT {', '.join(TRACE_COLUMNS)}, 'conflict' FROM (
  SELECT *, unnest(range(copies)) AS i FROM v WHERE variants > 1)
UNION ALL
SELECT {', '.join(TRACE_COLUMNS)}, 'repeat' FROM (
  SELECT *, unnest(range(copies - 1)) AS i FROM v WHERE variants = 1 AND copies > 1)""")

_VALS = _S.VALUES
TRACE_QUALITY_SUMMARY_SQL = f"""
WITH raw AS (
  SELECT well_info_id, timepoint,
         {', '.join(f'CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}' for c in _VALS)},
         {' + '.join(f'COALESCE(isnan({c})::INT, 0)' for c in _VALS)} AS nanc,
         {' + '.join(f'COALESCE(({c} = -999.25)::INT, 0)' for c in _VALS)} AS nodata
  FROM traces),
per_row AS (
  SELECT well_info_id, timepoint, {', '.join(_VALS)}, count(*) AS copies, sum(nanc) AS nanc,
         sum(nodata) AS nodata
  FROM raw GROUP BY well_info_id, timepoint, {', '.join(_VALS)}),
per_key AS (
  SELECT well_info_id, timepoint, sum(copies) AS n, count(*) AS variants,
         sum(CASE WHEN hole_depth IS NULL THEN copies ELSE 0 END) AS nd, sum(nanc) AS nanc,
         sum(nodata) AS nodata,
         sum(CASE WHEN rsup IS NULL OR rsub IS NULL THEN copies ELSE 0 END) AS ns
  FROM per_row GROUP BY well_info_id, timepoint)
SELECT well_info_id, sum(n)::BIGINT AS readings, count(*) AS distinct_keys,
       (sum(n) - sum(variants))::BIGINT AS repeat_rows,
       count(*) FILTER (WHERE variants > 1) AS conflict_keys, sum(nd)::BIGINT AS null_depth_rows,
       sum(nanc)::BIGINT AS nan_values, sum(nodata)::BIGINT AS no_data_values,
       sum(ns)::BIGINT AS null_state_rows,
       well_info_id IN (SELECT well_info_id FROM well_info) AS known_well
FROM per_key GROUP BY well_info_id"""

ON_BOTTOM_TRACES_SQL = _S.with_ctes(_S.CLEAN, body=f"SELECT * FROM clean WHERE {_OB}")

TRACE_ROLLING_MEAN_SQL = _S.with_ctes(_S.CLEAN, body=f"""
SELECT well_info_id, timepoint, hole_depth,
       {', '.join(f'CASE WHEN count({c}) OVER w = 90 THEN (sum({c}::DECIMAL(38,12)) OVER w)::DOUBLE / 90 END' + f' AS {c}_avg'
                  for c in ['rop', 'wt_on_bit', 'rotary'])}
FROM clean WHERE {_OB}
WINDOW w AS (PARTITION BY well_info_id ORDER BY timepoint ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)""")

TRACE_DEPTH_PROGRESS_SQL = _S.with_ctes(_S.CLEAN, body=f"""
SELECT well_info_id, timepoint, hole_depth,
       hole_depth - lag(hole_depth, {LAG_ROWS}) OVER (PARTITION BY well_info_id ORDER BY timepoint)
         AS depth_progress
FROM clean""")

_BOUNDS = f"""
ob AS (SELECT * FROM clean WHERE {_OB}),
bounds AS (
  SELECT well_info_id, trunc(arg_min(hole_depth, timepoint))::BIGINT AS depth_in,
         trunc(arg_max(hole_depth, timepoint))::BIGINT AS depth_out, count(*) AS on_bottom_rows
  FROM ob GROUP BY well_info_id),
b2 AS (SELECT *, floor((depth_out - depth_in) / 90)::BIGINT AS bins FROM bounds)"""

ON_BOTTOM_DEPTH_BOUNDS_SQL = _S.with_ctes(_S.CLEAN, _BOUNDS, body="""
SELECT well_info_id, depth_in, depth_out, bins, on_bottom_rows FROM b2""")

PROFILE_BIN_GRID_SQL = _S.with_ctes(_S.CLEAN, _BOUNDS, body="""
SELECT well_info_id, b AS bin, b * 90 AS depth, (depth_in + 90 * (b - 1))::DOUBLE AS lower_depth,
       (depth_in + 90 * b)::DOUBLE AS upper_depth
FROM (SELECT *, unnest(range(1, bins + 1)) AS b FROM b2 WHERE bins >= 1)""")

TRACE_DEPTH_BINS_SQL = _S.with_ctes(_S.CLEAN, _BOUNDS, body="""
SELECT o.well_info_id, o.timepoint, o.hole_depth,
       CASE WHEN ceil((o.hole_depth - b.depth_in) / 90.0) BETWEEN 1 AND b.bins
            THEN ceil((o.hole_depth - b.depth_in) / 90.0)::BIGINT END AS bin
FROM ob o JOIN b2 b USING (well_info_id)""")

DEPTH_PROFILE_SQL = _S.with_ctes(_S.CLEAN, _S.profile("clean", _OB, _CH), body=f"""
SELECT well_info_id, depth, {', '.join(c + f' AS {c}' for c in _CH)} FROM p_out""")

INTERMEDIATE_PROFILE_SQL = _S.with_ctes(
    _S.WINDOW_ROWS, "irows AS (SELECT * FROM wrows WHERE section = 'intermediate')",
    _S.profile("irows", _OB, _ICH), body=f"""
SELECT p.well_info_id, p.depth, {', '.join('p.' + c + f' AS {c}' for c in _ICH)},
       w.well_name
FROM p_out p JOIN iw w USING (well_info_id)""")

_CL_PROFILE = [
    _S.WINDOW_ROWS, "crows AS (SELECT * FROM wrows WHERE section = 'curve_lateral')",
    _S.profile("crows", _OB_CL, _CH),
    """timed AS (
  SELECT *, CASE WHEN rop IS NULL THEN NULL WHEN rop = 0 THEN 'inf'::DOUBLE ELSE 90.0 / rop END
           AS hours FROM p_out),
cum AS (
  SELECT *, CASE WHEN hours IS NOT NULL THEN sum(hours) OVER (
           PARTITION BY well_info_id ORDER BY depth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           END AS time FROM timed)"""]

CURVE_LATERAL_PROFILE_SQL = _S.with_ctes(*_CL_PROFILE, body=f"""
SELECT c.well_info_id, c.depth, {', '.join('c.' + x + f' AS {x}' for x in [*_CH, 'time'])},
       w.well_name
FROM cum c JOIN cw w USING (well_info_id)""")

CUMULATIVE_DRILLING_TIME_SQL = _S.with_ctes(*_CL_PROFILE, body=f"""
SELECT well_info_id, depth, rop AS rop, hours AS hours,
       time AS time FROM cum""")

OFFSET_WELL_ROP_RANKING_SQL = _S.with_ctes(*_CL_PROFILE, body=f"""
SELECT depth, well_info_id, well_name, rop AS rop,
       rank() OVER (PARTITION BY depth ORDER BY rop DESC) AS rank,
       count(*) OVER (PARTITION BY depth) AS wells_at_depth
FROM (SELECT c.depth, c.well_info_id, w.well_name, c.rop
      FROM cum c JOIN cw w USING (well_info_id)
      WHERE c.rop IS NOT NULL AND NOT isnan(c.rop) AND NOT isinf(c.rop))""")
