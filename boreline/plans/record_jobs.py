"""Jobs on the completed rig record and what it says about phases, connections and assembly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.operators import breaks, completed_record, phases, wells
from boreline.plans import sql_parts
from boreline.plans.inputs import REPORT_AS_OF, Inputs
from boreline.plans.phase_jobs import ALL_DRILLED_SECTIONS
from boreline.session import fresh_output_dir, materialize
from boreline.sources import trace_archive


def _completed(inp: Inputs) -> DataFrame:
    return completed_record.completed_traces(inp.table("traces"), inp.table("traces_recovered"))


def trace_backfill_merge(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add a delivery of live and recovered readings to the completed record, and return the whole record."""
    table = table_dir or fresh_output_dir(spark, "completed_traces")
    inp = Inputs(spark, source_dir)
    trace_archive.add_readings(spark, table, inp.table("traces"), inp.table("traces_recovered"))
    return trace_archive.read_archive(spark, table).drop("day")


def trace_day_archive(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add a delivery to the completed record, and say what is archived for each well and day."""
    table = table_dir or fresh_output_dir(spark, "completed_traces")
    inp = Inputs(spark, source_dir)
    trace_archive.add_readings(spark, table, inp.table("traces"), inp.table("traces_recovered"))
    return trace_archive.archived_days(spark, table)


def phase_time_breakdown(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF, max_seconds: int = 60) -> DataFrame:
    """What the rig was doing during every drill phase, to see how much of the reported time was spent drilling."""
    inp = Inputs(spark, source_dir, as_of)
    catalog = inp.catalog(ALL_DRILLED_SECTIONS).withColumn("end_time", F.coalesce("end_time", phases.as_of_literal(as_of)))
    return completed_record.phase_time_breakdown(_completed(inp), catalog, max_seconds)


def days_vs_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each well's depth by day since spud beside the median of all wells."""
    inp = Inputs(spark, source_dir)
    return completed_record.days_vs_depth(_completed(inp), inp.table("well_info"))


def connection_times(spark: SparkSession, source_dir: str, max_seconds: int = 1800) -> DataFrame:
    """Every drill-pipe connection with its three parts and the time lost against the median."""
    return completed_record.connection_times(_completed(Inputs(spark, source_dir)), max_seconds)


def well_depth_reconciliation(spark: SparkSession, source_dir: str, tolerance_ft: float = 30.0) -> DataFrame:
    """Sensor depth at the end of every drill phase against the depth in the phase record."""
    inp = Inputs(spark, source_dir)
    pairs = phases.catalog_pairs(inp.table("well_info"), inp.phase_rows(ALL_DRILLED_SECTIONS))
    return completed_record.depth_reconciliation(pairs, inp.table("phase_depth"), _completed(inp), tolerance_ft)


def _run_readings(inp: Inputs, runs: DataFrame) -> DataFrame:
    clusters = wells.well_identity_clusters(inp.table("well_info"), inp.table("well_header"), inp.table("wellbore"))
    return completed_record.readings_of_runs(runs, clusters, inp.table("wellbore"), materialize(_completed(inp), "completed"))


def bha_run_trace_match(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the readings with the assembly run they belong to, and compare each run's stored results with them."""
    out = out_dir or fresh_output_dir(spark, "run_readings")
    inp = Inputs(spark, source_dir)
    _run_readings(inp, completed_record.stored_runs(inp.table("bha_performance"))).write.mode("overwrite").parquet(out)
    return completed_record.run_summary(spark.read.parquet(out))


def drilling_energy_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per volume of rock for each assembly run and 90 ft, to see where a bit was dull."""
    inp = Inputs(spark, source_dir)
    runs = completed_record.stored_runs(inp.table("bha_performance")).select(*completed_record.RUN).distinct()
    return completed_record.energy_profile(_run_readings(inp, runs), inp.table("bha"))


def rop_depth_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of steady drilling rate by depth, whose ends hint at formation changes and worn bits."""
    return breaks.rop_depth_breaks(_completed(Inputs(spark, source_dir)))


# Reference SQL (DuckDB over the source tables) stating what the jobs above return.
_S = sql_parts
COMPLETED = f"""
{_S.CLEAN.strip()},
{_S.CLEAN.replace("FROM traces", "FROM traces_recovered").replace("clean", "spare").strip()},
completed AS (
  SELECT *, 'live' AS source FROM clean
  UNION ALL
  SELECT *, 'recovered' FROM spare ANTI JOIN clean USING (well_info_id, timepoint))"""

TRACE_BACKFILL_MERGE_SQL = _S.with_ctes(COMPLETED, body="SELECT * FROM completed")

TRACE_DAY_ARCHIVE_SQL = _S.with_ctes(COMPLETED, body="""
SELECT well_info_id, timepoint::DATE AS day, count(*) AS readings, count(*) FILTER (source = 'recovered') AS recovered,
       min(timepoint) AS first_time, max(timepoint) AS last_time
FROM completed GROUP BY ALL""")

_STATES = {"rotating": "rsup = 1 AND rsub = 1", "sliding": "rsup = 1 AND rsub = 2", "off_bottom": "rsup = 1 AND rsub = 0", "slips": "rsup = 0"}
PHASE_TIME_BREAKDOWN_SQL = _S.with_ctes(
    COMPLETED, _S.CURRENT_PHASES, _S.phase_rows("prow", ALL_DRILLED_SECTIONS), _S.pairs("pr", "prow"), _S.catalog("cat", "pr"), f"""
p AS (SELECT DISTINCT well_info_id, phase_id, hole_section, start_time, coalesce(end_time, {_S.AS_OF}) AS end_time FROM cat
      WHERE start_time < coalesce(end_time, {_S.AS_OF})),
h AS (SELECT well_info_id, timepoint AS f, CASE {" ".join(f"WHEN {test} THEN '{name}'" for name, test in _STATES.items())} ELSE 'unknown' END AS state,
             least(timepoint + INTERVAL 60 SECOND, lead(timepoint) OVER (PARTITION BY well_info_id ORDER BY timepoint)) AS t FROM completed),
o AS (SELECT p.*, state, CASE WHEN f IS NOT NULL THEN epoch_us(least(t, end_time)) - epoch_us(greatest(f, start_time)) END AS us
      FROM p LEFT JOIN h ON h.well_info_id = p.well_info_id AND f < end_time AND t > start_time)""", body=f"""
SELECT well_info_id, phase_id, hole_section, ((epoch_us(end_time) - epoch_us(start_time)) * 0.000001)::DECIMAL(20,6) AS phase_seconds,
       {", ".join(f"(coalesce(sum(us) FILTER (state = '{s}'), 0)::DECIMAL(20,0) * 0.000001)::DECIMAL(20,6) AS {s}_seconds" for s in [*_STATES, "unknown"])},
       ((epoch_us(end_time) - epoch_us(start_time) - coalesce(sum(us), 0))::DECIMAL(20,0) * 0.000001)::DECIMAL(20,6) AS unrecorded_seconds
FROM o GROUP BY well_info_id, phase_id, hole_section, start_time, end_time""")

DAYS_VS_DEPTH_SQL = _S.with_ctes(COMPLETED, """
spuds AS (SELECT DISTINCT well_info_id, spud FROM well_info WHERE spud IS NOT NULL),
r AS (SELECT well_info_id, 1 + (epoch_us(timepoint) - epoch_us(spud)) // 86400000000 AS day, max(hole_depth) AS hole_depth
      FROM completed JOIN spuds USING (well_info_id) WHERE timepoint >= spud GROUP BY ALL),
g AS (SELECT well_info_id, unnest(range(min(day), max(day) + 1)) AS day FROM r GROUP BY 1),
c AS (SELECT g.well_info_id, g.day, (SELECT max(hole_depth) FROM r WHERE r.well_info_id = g.well_info_id AND r.day <= g.day) AS depth
      FROM g)""", body="""
SELECT well_info_id, day, depth, depth - lag(depth) OVER (PARTITION BY well_info_id ORDER BY day) AS footage,
       count(*) OVER (PARTITION BY day) AS wells, median(depth) OVER (PARTITION BY day) AS median_depth,
       depth - median(depth) OVER (PARTITION BY day) AS ahead_ft
FROM c""")

CONNECTION_TIMES_SQL = _S.with_ctes(COMPLETED, """
s AS (SELECT *, coalesce(rsup = 1 AND rsub IN (1, 2), false) AS bottom,
             row_number() OVER (PARTITION BY well_info_id ORDER BY timepoint) AS n FROM completed),
b AS (SELECT well_info_id, timepoint AS start_time, hole_depth,
             lead(timepoint) OVER (PARTITION BY well_info_id ORDER BY timepoint) AS end_time FROM s WHERE bottom
      QUALIFY lead(n) OVER (PARTITION BY well_info_id ORDER BY timepoint) > n + 1),
c AS (SELECT b.well_info_id, b.start_time, b.end_time, b.hole_depth, min(s.timepoint) AS f, max(s.timepoint) AS l
      FROM b JOIN s ON s.well_info_id = b.well_info_id AND s.timepoint > b.start_time AND s.timepoint < b.end_time AND s.rsup = 0
      WHERE b.end_time - b.start_time <= INTERVAL 1800 SECOND GROUP BY ALL),
d AS (SELECT well_info_id, start_time, end_time, hole_depth, (epoch_us(f) - epoch_us(start_time)) / 1e6 AS to_slips_seconds,
             (epoch_us(l) - epoch_us(f)) / 1e6 AS slips_seconds, (epoch_us(end_time) - epoch_us(l)) / 1e6 AS to_bottom_seconds,
             (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds FROM c)""", body="""
SELECT *, greatest(total_seconds - (SELECT median(total_seconds) FROM d), 0) AS lost_seconds FROM d""")

WELL_DEPTH_RECONCILIATION_SQL = _S.with_ctes(
    COMPLETED, _S.CURRENT_PHASES, _S.phase_rows("prow", ALL_DRILLED_SECTIONS), _S.pairs("pr", "prow"), """
e AS (SELECT DISTINCT p.well_info_id, p.phase_id, p.hole_section, p.end_time, CASE WHEN NOT isnan(d.depthend) THEN d.depthend END AS recorded_depth
      FROM pr p LEFT JOIN phase_depth d ON d.idrec = p.phase_id WHERE p.end_time IS NOT NULL),
l AS (SELECT e.well_info_id, e.phase_id, max(c.timepoint) AS reading_time, arg_max(c.hole_depth, c.timepoint) AS sensor_depth
      FROM e JOIN completed c ON c.well_info_id = e.well_info_id AND c.timepoint > e.end_time - INTERVAL 1 HOUR AND c.timepoint <= e.end_time
      GROUP BY ALL),
r AS (SELECT e.well_info_id, e.phase_id, min(c.timepoint) AS reached_time
      FROM e JOIN completed c ON c.well_info_id = e.well_info_id AND c.hole_depth >= e.recorded_depth GROUP BY ALL)""", body="""
SELECT well_info_id, phase_id, hole_section, end_time, recorded_depth, reading_time, sensor_depth,
       sensor_depth - recorded_depth AS depth_difference, reached_time,
       CASE WHEN recorded_depth IS NULL THEN 'no_recorded_depth' WHEN sensor_depth IS NULL THEN 'no_reading'
            WHEN abs(sensor_depth - recorded_depth) > 30 THEN 'mismatch' ELSE 'match' END AS status
FROM e LEFT JOIN l USING (well_info_id, phase_id) LEFT JOIN r USING (well_info_id, phase_id)""")
