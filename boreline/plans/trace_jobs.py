"""Jobs summarising the rig record for dashboards, data quality and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boreline.functions.columns import on_bottom, round_doubles
from boreline.operators import telemetry
from boreline.plans import sql_parts
from boreline.plans.inputs import ROTATING_STATES, Inputs

STATE_COLUMNS = ["hole_depth", "rsup", "rsub"]


def trace_minute_downsample(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reading per well and minute: the last of the minute."""
    return telemetry.minute_downsample(Inputs(spark, source_dir).clean_traces())


def hourly_channel_stats(spark: SparkSession, source_dir: str,
                         digits: int | None = None) -> DataFrame:
    """Per well and hour: counts, deepest depth and on-bottom means."""
    out = telemetry.hourly_channel_stats(Inputs(spark, source_dir).clean_traces())
    return round_doubles(out, ["avg_rop", "avg_wt_on_bit", "avg_rotary", "avg_diff_press"], digits)


def daily_drilling_summary(spark: SparkSession, source_dir: str,
                           digits: int | None = None) -> DataFrame:
    """Per well and calendar day: counts, depth range and mean on-bottom ROP."""
    out = telemetry.daily_drilling_summary(Inputs(spark, source_dir).clean_traces())
    return round_doubles(out, ["avg_rop_on_bottom"], digits)


def trace_gap_report(spark: SparkSession, source_dir: str, min_gap_seconds: int = 60) -> DataFrame:
    """Gaps in each well's record longer than ``min_gap_seconds``."""
    return telemetry.gap_report(Inputs(spark, source_dir).stored_readings(["hole_depth"]), min_gap_seconds)


def rig_state_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of constant rig state per well with their length and depth change."""
    return telemetry.rig_state_segments(Inputs(spark, source_dir).stored_readings(STATE_COLUMNS))


def stalled_drilling_alerts(spark: SparkSession, source_dir: str, min_seconds: int = 300) -> DataFrame:
    """On-bottom stretches without depth progress for at least ``min_seconds``."""
    return telemetry.stalled_drilling(Inputs(spark, source_dir).stored_readings(STATE_COLUMNS), min_seconds)


def approx_channel_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of on-bottom ROP, weight and rotary speed."""
    rows = Inputs(spark, source_dir).clean_traces().where(on_bottom(ROTATING_STATES))
    return telemetry.channel_quantiles(rows)


def trace_heavy_wells(spark: SparkSession, source_dir: str, share: float = 0.05) -> DataFrame:
    """Wells holding at least ``share`` of all raw readings."""
    return telemetry.heavy_wells(Inputs(spark, source_dir).table("traces"), share)


# Reference SQL (DuckDB over the source tables) stating what the jobs above return.
_S = sql_parts
_V = _S.VALUES

TRACE_MINUTE_DOWNSAMPLE_SQL = _S.with_ctes(_S.CLEAN, body=f"""
SELECT well_info_id, date_trunc('minute', timepoint) AS minute, max(timepoint) AS timepoint,
       count(*) AS readings, {', '.join(f'arg_max(struct_pack(v := {c}), timepoint).v AS {c}' for c in _V)}
FROM clean GROUP BY well_info_id, date_trunc('minute', timepoint)""")

HOURLY_CHANNEL_STATS_SQL = _S.with_ctes(_S.CLEAN, body=f"""
SELECT well_info_id, date_trunc('hour', timepoint) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE rsup = 1 AND rsub = 1) AS on_bottom_readings,
       max(hole_depth) AS max_depth,
       {', '.join(_S.exact_avg(f'CASE WHEN rsup = 1 AND rsub = 1 THEN {c} END') + f' AS avg_{c}'
                  for c in ['rop', 'wt_on_bit', 'rotary', 'diff_press'])}
FROM clean GROUP BY well_info_id, date_trunc('hour', timepoint)""")

DAILY_DRILLING_SUMMARY_SQL = _S.with_ctes(_S.CLEAN, body=f"""
SELECT well_info_id, timepoint::DATE AS day, count(*) AS readings,
       count(*) FILTER (WHERE rsup = 1 AND rsub = 1) AS on_bottom_readings,
       min(hole_depth) AS min_depth, max(hole_depth) AS max_depth,
       max(hole_depth) - min(hole_depth) AS footage,
       {_S.exact_avg('CASE WHEN rsup = 1 AND rsub = 1 THEN rop END')} AS avg_rop_on_bottom
FROM clean GROUP BY well_info_id, timepoint::DATE""")

TRACE_GAP_REPORT_SQL = _S.with_ctes(_S.CLEAN, """
p AS (
  SELECT well_info_id, timepoint, hole_depth,
         lag(timepoint) OVER w AS gap_start, lag(hole_depth) OVER w AS depth_before
  FROM clean WINDOW w AS (PARTITION BY well_info_id ORDER BY timepoint))""", body="""
SELECT well_info_id, gap_start, timepoint AS gap_end,
       trunc((epoch_us(timepoint) - epoch_us(gap_start)) / 1000000.0)::BIGINT AS gap_seconds,
       depth_before, hole_depth AS depth_after
FROM p WHERE gap_start IS NOT NULL
  AND trunc((epoch_us(timepoint) - epoch_us(gap_start)) / 1000000.0) > 60""")

RIG_STATE_SEGMENTS_SQL = _S.with_ctes(_S.CLEAN, """
f AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR rsup IS DISTINCT FROM lag(rsup) OVER w
                   OR rsub IS DISTINCT FROM lag(rsub) OVER w THEN 1 ELSE 0 END AS st
  FROM clean WINDOW w AS (PARTITION BY well_info_id ORDER BY timepoint)),
s AS (SELECT *, sum(st) OVER (PARTITION BY well_info_id ORDER BY timepoint) AS seg FROM f)""", body="""
SELECT well_info_id, min(timepoint) AS start_time, max(timepoint) AS end_time, count(*) AS readings,
       any_value(rsup) AS rsup, any_value(rsub) AS rsub,
       arg_max(hole_depth, timepoint) - arg_min(hole_depth, timepoint) AS depth_change
FROM s GROUP BY well_info_id, seg""")

STALLED_DRILLING_ALERTS_SQL = _S.with_ctes(_S.CLEAN, """
f AS (
  SELECT *, COALESCE(rsup = 1 AND rsub = 1, false) AS ob FROM clean),
g AS (
  SELECT *, CASE WHEN ob AND (row_number() OVER w = 1 OR NOT lag(ob) OVER w
                              OR hole_depth <> lag(hole_depth) OVER w) THEN 1 ELSE 0 END AS st
  FROM f WINDOW w AS (PARTITION BY well_info_id ORDER BY timepoint)),
s AS (SELECT *, sum(st) OVER (PARTITION BY well_info_id ORDER BY timepoint) AS k FROM g)""", body="""
SELECT well_info_id, min(timepoint) AS start_time, max(timepoint) AS end_time,
       any_value(hole_depth) AS hole_depth, count(*) AS readings
FROM s WHERE ob GROUP BY well_info_id, k
HAVING epoch_us(max(timepoint)) - epoch_us(min(timepoint)) >= 300 * 1000000""")

WELL_STATUS_SQL = _S.with_ctes(_S.CLEAN, """
l AS (SELECT well_info_id, max(timepoint) AS last_time, max(timepoint) FILTER (WHERE rsup = 1 AND rsub IN (1, 2)) AS last_on_bottom
      FROM clean GROUP BY 1)""", body="""
SELECT well_info_id, last_time, c.hole_depth,
       CASE WHEN c.rsup = 0 THEN 'slips' WHEN c.rsup = 1 AND c.rsub = 1 THEN 'rotating' WHEN c.rsup = 1 AND c.rsub = 2 THEN 'sliding'
            WHEN c.rsup = 1 AND c.rsub = 0 THEN 'off_bottom' ELSE 'unknown' END AS state, last_on_bottom,
       c.hole_depth - (SELECT arg_min(p.hole_depth, p.timepoint) FROM clean p
                       WHERE p.well_info_id = c.well_info_id AND p.timepoint >= l.last_time - INTERVAL 24 HOUR) AS footage_24h
FROM l JOIN clean c USING (well_info_id) WHERE c.timepoint = last_time""")

TRACE_HEAVY_WELLS_SQL = """
WITH c AS (SELECT well_info_id, count(*) AS est_rows FROM traces GROUP BY well_info_id),
t AS (SELECT sum(est_rows) AS n FROM c)
SELECT well_info_id, est_rows, est_rows / n AS est_share FROM c, t WHERE est_rows >= 0.05 * n"""
