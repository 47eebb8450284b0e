"""Reference SQL building blocks over the source tables, for cross-checking the jobs.

Written for DuckDB with the eight source tables registered as views under
their own names.  Each block is a common table expression; the reference
queries beside the jobs compose them.
"""

from __future__ import annotations

from boreline.plans.inputs import REPORT_AS_OF

AS_OF = f"TIMESTAMP '{REPORT_AS_OF:%Y-%m-%d %H:%M:%S}'"
VALUES = ["hole_depth", "rop", "diff_press", "pressure", "pump_rate", "ctor", "wt_on_bit",
          "rotary", "rsup", "rsub"]


def _finite(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}"


CLEAN = f"""
clean_src AS (
  SELECT well_info_id, timepoint, {', '.join(_finite(c) for c in VALUES)} FROM traces),
clean_distinct AS (SELECT DISTINCT * FROM clean_src WHERE hole_depth IS NOT NULL),
clean AS (
  SELECT * FROM clean_distinct
  QUALIFY count(*) OVER (PARTITION BY well_info_id, timepoint) = 1)"""

CURRENT_PHASES = """
phases_cur AS (
  SELECT * FROM job_phase
  QUALIFY row_number() OVER (PARTITION BY idrec ORDER BY sysmoddate DESC) = 1)"""


def phase_rows(name: str, sections) -> str:
    codes = ", ".join(f"'{s}'" for s in sections)
    return f"""
{name} AS (
  SELECT h.idwell, h.wellida, h.wellname, j.idrec AS job_id, p.idrec AS phase_id,
         p.code1 AS hole_section, p.code2 AS interval, p.code3 AS category,
         p.dttmstartactual AS start_time, p.dttmendactual AS end_time
  FROM phases_cur p JOIN job j ON p.idrecparent = j.idrec JOIN well_header h ON j.idwell = h.idwell
  WHERE j.jobtyp = 'DRILLING - ORIGINAL' AND p.code2 = 'DRILL' AND p.code3 = 'DRILL'
    AND p.code1 IN ({codes}))"""


def pairs(name: str, rows: str) -> str:
    return f"""
{name} AS (
  SELECT w.well_info_id, w.well_name, r.wellname AS rig_well_name, w.spud, r.job_id, r.phase_id,
         r.hole_section, r.interval, r.category, r.start_time, r.end_time,
         COALESCE(r.start_time < w.spud - INTERVAL 1 DAY, false) AS stale
  FROM well_info w JOIN {rows} r ON w.api = r.wellida)"""


def catalog(name: str, pairs_name: str) -> str:
    return f"""
{name} AS (
  SELECT * EXCLUDE (stale) FROM {pairs_name}
  QUALIFY max(stale::INT) OVER (PARTITION BY well_info_id) = 0)"""


ORDER = "start_time NULLS LAST, end_time NULLS LAST, job_id NULLS LAST, phase_id NULLS LAST"

INTERMEDIATE_WINDOW = f"""
{CURRENT_PHASES.strip()},
{phase_rows('prow_i', ['INTERMEDIATE']).strip()},
{pairs('pairs_i', 'prow_i').strip()},
{catalog('cat_i', 'pairs_i').strip()},
iw AS (
  SELECT well_info_id, rig_well_name AS well_name, start_time,
         COALESCE(end_time, {AS_OF}) AS end_time
  FROM (SELECT *, row_number() OVER (PARTITION BY well_info_id ORDER BY {ORDER}) AS rn FROM cat_i)
  WHERE rn = 1 AND start_time IS NOT NULL)"""

_CURVE_LATERAL_BLOCKS = f"""
{phase_rows('prow_c', ['CURVE', 'LATERAL']).strip()},
{pairs('pairs_c', 'prow_c').strip()},
{catalog('cat_c', 'pairs_c').strip()},
cw_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY well_info_id
                               ORDER BY hole_section NULLS LAST, {ORDER}) AS rn FROM cat_c),
cw AS (
  SELECT well_info_id, max(CASE WHEN rn = 1 THEN rig_well_name END) AS well_name,
         max(CASE WHEN rn = 1 THEN start_time END) AS start_time,
         COALESCE(max(CASE WHEN rn = 2 THEN end_time END), {AS_OF}) AS end_time
  FROM cw_ranked WHERE rn <= 2 GROUP BY well_info_id
  HAVING count(*) = 2 AND max(CASE WHEN rn = 1 THEN start_time END) IS NOT NULL)"""

CURVE_LATERAL_WINDOW = CURRENT_PHASES.rstrip() + ",\n" + _CURVE_LATERAL_BLOCKS.strip()

WINDOWS = f"""
{INTERMEDIATE_WINDOW.strip()},
{_CURVE_LATERAL_BLOCKS.strip()},
windows AS (
  SELECT well_info_id, 'intermediate' AS section, well_name, start_time, end_time FROM iw
  UNION ALL
  SELECT well_info_id, 'curve_lateral' AS section, well_name, start_time, end_time FROM cw)"""

WINDOW_ROWS = f"""
{CLEAN.strip()},
{WINDOWS.strip()},
wrows AS (
  SELECT c.*, w.section FROM clean c JOIN windows w
    ON c.well_info_id = w.well_info_id AND c.timepoint > w.start_time AND c.timepoint < w.end_time)"""


def with_ctes(*blocks: str, body: str) -> str:
    return "WITH " + ",\n".join(b.strip().rstrip(",") for b in blocks) + "\n" + body.strip()


def profile(rows: str, on_bottom: str, channels, keys="well_info_id", prefix="p") -> str:
    """Depth-profile blocks over ``rows``: ``{prefix}_out`` holds key, depth, bin and means."""
    sm = ", ".join(
        f"CASE WHEN count({c}) OVER w = 90 THEN sum({c}::DECIMAL(38,12)) OVER w END AS {c}"
        for c in channels)
    means = ", ".join(
        f"CASE WHEN count({c}) > 0 THEN sum({c})::DOUBLE / (90 * count({c})) END AS {c}"
        for c in channels)
    picks = ", ".join(f"a.{c}" for c in channels)
    return f"""
{prefix}_ob AS (SELECT * FROM {rows} WHERE {on_bottom}),
{prefix}_sm AS (
  SELECT {keys}, timepoint, hole_depth, {sm} FROM {prefix}_ob
  WINDOW w AS (PARTITION BY {keys} ORDER BY timepoint ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)),
{prefix}_bounds AS (
  SELECT {keys}, trunc(arg_min(hole_depth, timepoint))::BIGINT AS d0,
         trunc(arg_max(hole_depth, timepoint))::BIGINT AS d1 FROM {prefix}_ob GROUP BY {keys}),
{prefix}_n AS (SELECT {keys}, d0, floor((d1 - d0) / 90)::BIGINT AS n FROM {prefix}_bounds),
{prefix}_binned AS (
  SELECT s.*, n.n, ceil((s.hole_depth - n.d0) / 90.0)::BIGINT AS b
  FROM {prefix}_sm s JOIN {prefix}_n n USING ({keys})),
{prefix}_agg AS (
  SELECT {keys}, b, {means} FROM {prefix}_binned WHERE b >= 1 AND b <= n GROUP BY {keys}, b),
{prefix}_grid AS (SELECT {keys}, unnest(range(1, n + 1)) AS b FROM {prefix}_n WHERE n >= 1),
{prefix}_out AS (
  SELECT g.{keys}, g.b, (g.b * 90)::BIGINT AS depth, {picks}
  FROM {prefix}_grid g LEFT JOIN {prefix}_agg a ON g.{keys} = a.{keys} AND g.b = a.b)"""


def numbered(rows: str, name: str, keys="well_info_id, section") -> str:
    return f"""
{name} AS (
  SELECT {keys}, timepoint, hole_depth,
         row_number() OVER (PARTITION BY {keys} ORDER BY timepoint) AS pos FROM {rows})"""


def best(num: str, name: str, lag: int, keys="well_info_id, section") -> str:
    on = " AND ".join(f"a.{k.strip()} = b.{k.strip()}" for k in keys.split(","))
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT a.{keys.replace(', ', ', a.')}, a.hole_depth - b.hole_depth AS best_footage,
           b.hole_depth AS start_depth, a.hole_depth AS end_depth, a.timepoint AS end_time,
           a.pos AS best_pos,
           row_number() OVER (PARTITION BY a.{keys.replace(', ', ', a.')}
                              ORDER BY a.hole_depth - b.hole_depth DESC, a.pos) AS rk
    FROM {num} a JOIN {num} b ON {on} AND b.pos = a.pos - {lag})
  WHERE rk = 1)"""


def exact_avg(expr: str) -> str:
    """Mean from an exact decimal sum, as the jobs compute it."""
    return (f"CASE WHEN count({expr}) > 0 "
            f"THEN sum(({expr})::DECIMAL(38,12))::DOUBLE / count({expr}) END")
