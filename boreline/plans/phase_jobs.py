"""Jobs on well records, job phases and drilling windows.

Each job takes a session and the folder holding the source tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boreline.operators import cleaning, phases, wells
from boreline.plans import sql_parts
from boreline.plans.inputs import REPORT_AS_OF, Inputs
from boreline.session import fresh_output_dir
from boreline.sources.versions import update_table

ALL_DRILLED_SECTIONS = ["INTERMEDIATE", "CURVE", "LATERAL"]


def job_phase_current(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the delivered phase versions into the current-phase table: the latest save per phase id.

    With ``table_dir`` the table lives on between runs; an older version never replaces a newer one.
    """
    def merge(stored, delivered):
        return cleaning.job_phase_current(delivered if stored is None else stored.unionByName(delivered))

    table = table_dir or fresh_output_dir(spark, "current_phases")
    return update_table(spark, table, Inputs(spark, source_dir).table("job_phase"), merge)


def phase_version_history(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the delivered phase versions into the history table, so earlier windows and reports can be reproduced.

    A version that arrives late takes its place between its neighbours.
    """
    def merge(stored, delivered):
        if stored is not None:
            delivered = delivered.unionByName(stored.withColumnRenamed("valid_from", "sysmoddate").drop("valid_to", "changed"))
        return cleaning.phase_version_history(delivered)

    table = table_dir or fresh_output_dir(spark, "phase_history")
    return update_table(spark, table, Inputs(spark, source_dir).table("job_phase"), merge)


def phase_job_rows(spark: SparkSession, source_dir: str,
                   sections=tuple(ALL_DRILLED_SECTIONS)) -> DataFrame:
    """Header, job and current drill phase of original drilling jobs in ``sections``."""
    return Inputs(spark, source_dir).phase_rows(list(sections))


def phase_catalog(spark: SparkSession, source_dir: str, sections=tuple(ALL_DRILLED_SECTIONS),
                  stale_scope: str = "well") -> DataFrame:
    """Sensor records matched to qualifying phases by API, stale records removed."""
    return Inputs(spark, source_dir).catalog(list(sections), stale_scope)


def stale_phase_wells(spark: SparkSession, source_dir: str,
                      sections=tuple(ALL_DRILLED_SECTIONS)) -> DataFrame:
    """Sensor records that lose their phases to one phase dated over a day before spud."""
    inp = Inputs(spark, source_dir)
    return phases.stale_phase_wells(inp.table("well_info"), inp.phase_rows(list(sections)))


def intermediate_window(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """One intermediate drilling window per sensor well record."""
    return Inputs(spark, source_dir, as_of).intermediate_window()


def curve_lateral_window(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """One curve-and-lateral drilling window per sensor well record."""
    return Inputs(spark, source_dir, as_of).curve_lateral_window()


def headers_with_sensor_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well headers whose API number has a sensor well record."""
    inp = Inputs(spark, source_dir)
    return phases.headers_with_sensor_record(inp.table("well_header"), inp.table("well_info"))


def sensor_record_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor record and header pairs that share an API number."""
    inp = Inputs(spark, source_dir)
    return phases.sensor_record_matches(inp.table("well_info"), inp.table("well_header"))


def traces_in_phase_window(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                           section: str | None = None) -> DataFrame:
    """Clean readings strictly inside their well's drilling windows, with the section."""
    rows = Inputs(spark, source_dir, as_of).readings_in_windows(section)
    return rows.select("well_info_id", "section", "timepoint", "hole_depth", "rop", "diff_press",
                       "pressure", "pump_rate", "ctor", "wt_on_bit", "rotary", "rsup", "rsub")


def window_trace_coverage(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of each drilling window that the sensor record covers."""
    inp = Inputs(spark, source_dir, as_of)
    return phases.window_trace_coverage(inp.windows(), inp.readings_in_windows())


def wells_without_traces(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Drilling windows without a single sensor reading inside."""
    inp = Inputs(spark, source_dir, as_of)
    return phases.wells_without_traces(inp.windows(), inp.readings_in_windows())


def section_drilling_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drilling hours per well and hole section from current phases."""
    inp = Inputs(spark, source_dir)
    return phases.section_drilling_hours(inp.table("well_header"), inp.table("job"),
                                         inp.current_phases())


def phase_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phases of one job whose recorded time spans overlap."""
    return wells.phase_overlaps(Inputs(spark, source_dir).current_phases())


def well_record_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor records against headers by API, with format-only mismatches flagged."""
    inp = Inputs(spark, source_dir)
    return wells.well_record_reconciliation(inp.table("well_info"), inp.table("well_header"))


def well_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of one well across the sensor, record and tool systems, grouped."""
    inp = Inputs(spark, source_dir)
    return wells.well_identity_clusters(inp.table("well_info"), inp.table("well_header"),
                                        inp.table("wellbore"))


def section_window_table(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Both kinds of drilling window in one table with a section column."""
    return Inputs(spark, source_dir, as_of).windows().select(
        "well_info_id", "section", "well_name", "start_time", "end_time")



# Reference SQL (DuckDB over the source tables) stating what the jobs above return.
_S = sql_parts
_ALL = ALL_DRILLED_SECTIONS

JOB_PHASE_CURRENT_SQL = _S.with_ctes(_S.CURRENT_PHASES, body="SELECT * FROM phases_cur")

PHASE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM job_phase)
SELECT idrec, idrecparent, code1, code2, code3, dttmstartactual, dttmendactual, sysmoddate AS valid_from,
       lead(sysmoddate) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE [x FOR x IN [""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
    for c in ["idrecparent", "code1", "code2", "code3", "dttmstartactual", "dttmendactual"]) + """] IF x IS NOT NULL] END AS changed
FROM v WINDOW w AS (PARTITION BY idrec ORDER BY sysmoddate)"""

PHASE_JOB_ROWS_SQL = _S.with_ctes(_S.CURRENT_PHASES, _S.phase_rows("prow", _ALL),
                                  body="SELECT * FROM prow")

PHASE_CATALOG_SQL = _S.with_ctes(
    _S.CURRENT_PHASES, _S.phase_rows("prow", _ALL), _S.pairs("pr", "prow"), _S.catalog("cat", "pr"),
    body="SELECT * FROM cat")

STALE_PHASE_WELLS_SQL = _S.with_ctes(
    _S.CURRENT_PHASES, _S.phase_rows("prow", _ALL), _S.pairs("pr", "prow"),
    body="""
SELECT well_info_id, any_value(spud) AS spud, count(*) FILTER (WHERE stale) AS stale_phases,
       min(start_time) FILTER (WHERE stale) AS first_stale_start, count(*) AS removed_phases
FROM pr GROUP BY well_info_id HAVING count(*) FILTER (WHERE stale) > 0""")

INTERMEDIATE_WINDOW_SQL = _S.with_ctes(_S.INTERMEDIATE_WINDOW, body="SELECT * FROM iw")

CURVE_LATERAL_WINDOW_SQL = _S.with_ctes(_S.CURVE_LATERAL_WINDOW, body="SELECT * FROM cw")

HEADERS_WITH_SENSOR_RECORD_SQL = """
SELECT * FROM well_header h WHERE EXISTS (SELECT 1 FROM well_info w WHERE w.api = h.wellida)"""

SENSOR_RECORD_MATCHES_SQL = """
SELECT w.well_info_id, w.api, w.well_name, w.spud, h.idwell, h.wellname
FROM well_info w JOIN well_header h ON w.api = h.wellida"""

TRACES_IN_PHASE_WINDOW_SQL = _S.with_ctes(_S.WINDOW_ROWS, body="""
SELECT well_info_id, section, timepoint, hole_depth, rop, diff_press, pressure, pump_rate, ctor,
       wt_on_bit, rotary, rsup, rsub FROM wrows""")

_SECS = "trunc((epoch_us(w.end_time) - epoch_us(w.start_time)) / 1000000.0)::BIGINT"

WINDOW_TRACE_COVERAGE_SQL = _S.with_ctes(_S.WINDOW_ROWS, body=f"""
SELECT w.well_info_id, w.section, {_SECS} AS window_seconds, count(r.timepoint) AS readings,
       CASE WHEN {_SECS} > 1 THEN count(r.timepoint) / ({_SECS} - 1) END AS coverage,
       min(r.timepoint) AS first_reading, max(r.timepoint) AS last_reading
FROM windows w LEFT JOIN wrows r ON w.well_info_id = r.well_info_id AND w.section = r.section
GROUP BY w.well_info_id, w.section, w.start_time, w.end_time""")

WELLS_WITHOUT_TRACES_SQL = _S.with_ctes(_S.WINDOW_ROWS, body="""
SELECT w.well_info_id, w.section, w.well_name, w.start_time, w.end_time FROM windows w
WHERE NOT EXISTS (SELECT 1 FROM wrows r WHERE r.well_info_id = w.well_info_id
                  AND r.section = w.section)""")

SECTION_DRILLING_HOURS_SQL = _S.with_ctes(_S.CURRENT_PHASES, body="""
SELECT h.idwell, any_value(h.wellname) AS wellname, p.code1 AS hole_section, count(*) AS phases,
       count(*) FILTER (WHERE p.dttmstartactual IS NOT NULL AND p.dttmendactual IS NOT NULL)
         AS closed_phases,
       count(*) FILTER (WHERE p.dttmendactual IS NULL) AS open_phases,
       sum(epoch_us(p.dttmendactual) - epoch_us(p.dttmstartactual)) / 3600000000.0 AS drill_hours
FROM phases_cur p JOIN job j ON p.idrecparent = j.idrec JOIN well_header h ON j.idwell = h.idwell
WHERE j.jobtyp = 'DRILLING - ORIGINAL' AND p.code2 = 'DRILL' AND p.code3 = 'DRILL'
GROUP BY h.idwell, p.code1""")

PHASE_OVERLAPS_SQL = _S.with_ctes(_S.CURRENT_PHASES, body="""
SELECT a.idrecparent AS job_id, a.idrec AS phase_a, b.idrec AS phase_b, a.code1 AS code1_a,
       b.code1 AS code1_b, greatest(a.dttmstartactual, b.dttmstartactual) AS overlap_start,
       CASE WHEN a.dttmendactual IS NULL THEN b.dttmendactual
            WHEN b.dttmendactual IS NULL THEN a.dttmendactual
            ELSE least(a.dttmendactual, b.dttmendactual) END AS overlap_end
FROM phases_cur a JOIN phases_cur b ON a.idrecparent = b.idrecparent AND a.idrec < b.idrec
WHERE a.dttmstartactual IS NOT NULL AND b.dttmstartactual IS NOT NULL
  AND a.dttmstartactual < COALESCE(b.dttmendactual, 'infinity'::TIMESTAMP)
  AND b.dttmstartactual < COALESCE(a.dttmendactual, 'infinity'::TIMESTAMP)""")

_KEY10 = ("CASE WHEN length(regexp_replace({c}, '[^0-9]', '', 'g')) >= 10 "
          "THEN substr(regexp_replace({c}, '[^0-9]', '', 'g'), 1, 10) END")

WELL_RECORD_RECONCILIATION_SQL = f"""
WITH so AS (
  SELECT w.well_info_id, w.api, {_KEY10.format(c='w.api')} AS k FROM well_info w
  WHERE NOT EXISTS (SELECT 1 FROM well_header h WHERE h.wellida = w.api)),
ho AS (
  SELECT h.idwell, h.wellida, {_KEY10.format(c='h.wellida')} AS k FROM well_header h
  WHERE NOT EXISTS (SELECT 1 FROM well_info w WHERE w.api = h.wellida))
SELECT 'matched' AS status, w.api, w.well_info_id, h.idwell, NULL::BOOLEAN AS format_match
FROM well_info w JOIN well_header h ON w.api = h.wellida
UNION ALL
SELECT 'sensor_only', api, well_info_id, NULL::VARCHAR,
       k IS NOT NULL AND k IN (SELECT k FROM ho WHERE k IS NOT NULL) FROM so
UNION ALL
SELECT 'header_only', wellida, NULL::BIGINT, idwell,
       k IS NOT NULL AND k IN (SELECT k FROM so WHERE k IS NOT NULL) FROM ho"""

SECTION_WINDOW_TABLE_SQL = _S.with_ctes(_S.WINDOWS, body="SELECT * FROM windows")
