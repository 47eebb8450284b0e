"""Jobs on assembly runs and their performance documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.functions.columns import round_doubles
from boreline.operators import bha as ops
from boreline.plans.inputs import Inputs
from boreline.session import fresh_output_dir
from boreline.sources import sinks
from boreline.sources.queries import scan_query

# Hole-size range and row limit of the standard assembly report, in inches.
REPORT_LOWER = 6.125
REPORT_UPPER = 12.25
REPORT_LIMIT = 1000

# The reviewed query that assembly reports start from.
RECENT_ASSEMBLIES_QUERY = """
SELECT b.id AS bha_id, b.holesize, w.wb_namewell AS well_name, w.uidwell AS well_uid
FROM wellbore w JOIN bha b ON b.welluid = w.uidwell
WHERE b.holesize > :lower AND b.holesize < :upper
ORDER BY w.updated_at DESC NULLS LAST, b.id, w.wb_namewell NULLS LAST, w.uidwellbore
LIMIT :limit"""


def _candidates(inp: Inputs, lower, upper) -> DataFrame:
    return ops.wellbore_bha_rows(inp.table("wellbore"), inp.table("bha"), lower, upper)


def wellbore_bha_rows(spark: SparkSession, source_dir: str, lower: float = REPORT_LOWER,
                      upper: float = REPORT_UPPER) -> DataFrame:
    """Wellbores with their runs of a hole size strictly inside the range."""
    return _candidates(Inputs(spark, source_dir), lower, upper)


def recent_bha_top_k(spark: SparkSession, source_dir: str, lower: float = REPORT_LOWER,
                     upper: float = REPORT_UPPER, limit: int = REPORT_LIMIT) -> DataFrame:
    """The runs in the range on the most recently updated wellbores, at most ``limit``."""
    return ops.recent_bha_top_k(_candidates(Inputs(spark, source_dir), lower, upper), limit)


def recent_assemblies(spark: SparkSession, source_dir: str, lower: float = REPORT_LOWER,
                      upper: float = REPORT_UPPER, limit: int = REPORT_LIMIT) -> DataFrame:
    """The same runs without their rank, from the stored query text."""
    return scan_query(spark, source_dir, RECENT_ASSEMBLIES_QUERY, {"lower": lower, "upper": upper, "limit": limit},
                      "bha_id string, holesize double, well_name string, well_uid string")


def bha_selected_wells(spark: SparkSession, source_dir: str, lower: float = REPORT_LOWER,
                       upper: float = REPORT_UPPER, limit: int = REPORT_LIMIT) -> DataFrame:
    """Distinct wells of the selected runs."""
    top = ops.recent_bha_top_k(_candidates(Inputs(spark, source_dir), lower, upper), limit)
    return ops.bha_selected_wells(top)


def bha_documents_selected(spark: SparkSession, source_dir: str, lower: float = REPORT_LOWER,
                           upper: float = REPORT_UPPER, limit: int = REPORT_LIMIT) -> DataFrame:
    """Performance documents of the selected wells with their element ids."""
    inp = Inputs(spark, source_dir)
    top = ops.recent_bha_top_k(_candidates(inp, lower, upper), limit)
    return ops.bha_documents_selected(inp.table("bha_performance"), ops.bha_selected_wells(top))


def bha_element_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document element with its 30 stored metrics."""
    return ops.bha_element_metrics(Inputs(spark, source_dir).table("bha_performance"))


def bha_report(spark: SparkSession, source_dir: str, lower: float = REPORT_LOWER,
               upper: float = REPORT_UPPER, limit: int = REPORT_LIMIT) -> DataFrame:
    """37-column performance report of the assemblies in a hole-size range."""
    inp = Inputs(spark, source_dir)
    top = ops.recent_bha_top_k(_candidates(inp, lower, upper), limit)
    return ops.bha_report(top, inp.table("bha_performance"))


def bha_report_export(spark: SparkSession, source_dir: str, lower: float = REPORT_LOWER,
                      upper: float = REPORT_UPPER, limit: int = REPORT_LIMIT,
                      out_dir: str | None = None) -> DataFrame:
    """Write the report as one CSV file with a label header line and return its rows.

    The report is bounded by ``limit`` runs times their element repeats, so
    it is gathered into one file.  ``out_dir`` is replaced; by default a new
    folder below the checkpoint root is used.
    """
    report = bha_report(spark, source_dir, lower, upper, limit).withColumn(
        "sections_drilled", sinks.join_text(F.col("sections_drilled")))
    target = out_dir or fresh_output_dir(spark, "bha_report")
    sinks.write_single_csv(report, target, ops.REPORT_LABELS)
    return report


def bha_orphan_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document elements that no run explains."""
    inp = Inputs(spark, source_dir)
    return ops.bha_orphan_elements(inp.table("bha_performance"), inp.table("bha"))


def bha_runs_without_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs without any performance document element."""
    inp = Inputs(spark, source_dir)
    return ops.bha_runs_without_performance(inp.table("bha"), inp.table("bha_performance"),
                                            inp.table("wellbore"))


def bha_hole_size_summary(spark: SparkSession, source_dir: str,
                          digits: int | None = None) -> DataFrame:
    """Run-element matches, mean overall ROP and total footage per stored hole size."""
    inp = Inputs(spark, source_dir)
    out = ops.bha_hole_size_summary(inp.table("bha"), inp.table("bha_performance"))
    return round_doubles(out, ["avg_overall_rop", "total_footage"], digits)


def bha_run_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assemblies of one document with overlapping measured-depth intervals."""
    return ops.bha_run_overlaps(Inputs(spark, source_dir).table("bha_performance"))


def bha_peer_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs ranked by ROP per hole section among those of the same hole size, to choose assemblies for the next well."""
    inp = Inputs(spark, source_dir)
    return ops.peer_benchmark(inp.table("bha"), inp.table("bha_performance"))


# Reference SQL (DuckDB over the source tables) stating what the jobs above return.
_METRICS = ", ".join(f'e."{m}"."section"."{s}" AS {c}' for c, _, m, s in ops.metric_columns())
_CANDIDATES = f"""
cand AS (
  SELECT b.id AS bha_id, b.holesize, w.wb_namewell AS well_name, w.uidwell AS well_uid,
         w.uidwellbore, w.updated_at
  FROM wellbore w JOIN bha b ON w.uidwell = b.welluid
  WHERE b.holesize > {REPORT_LOWER} AND b.holesize < {REPORT_UPPER}),
top AS (
  SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, bha_id NULLS LAST,
                                     well_name NULLS LAST, uidwellbore NULLS LAST) AS rank, *
  FROM cand ORDER BY rank LIMIT {REPORT_LIMIT}),
sel AS (SELECT well_uid, count(*) AS runs_selected FROM top GROUP BY well_uid)"""
_ELEMENTS = "elements AS (SELECT uid, unnest(bha) AS e FROM bha_performance)"

WELLBORE_BHA_ROWS_SQL = "WITH " + _CANDIDATES.strip() + "\nSELECT * FROM cand"
RECENT_BHA_TOP_K_SQL = "WITH " + _CANDIDATES.strip() + "\nSELECT * FROM top"
BHA_SELECTED_WELLS_SQL = "WITH " + _CANDIDATES.strip() + "\nSELECT * FROM sel"
BHA_DOCUMENTS_SELECTED_SQL = "WITH " + _CANDIDATES.strip() + """
SELECT uid, len(bha)::INT AS element_count, list_transform(bha, lambda x: x._id) AS element_ids
FROM bha_performance WHERE uid IN (SELECT well_uid FROM sel)"""

BHA_ELEMENT_METRICS_SQL = f"""
WITH {_ELEMENTS}
SELECT uid, e._id AS _id, e.name AS name, e.mdStart AS mdStart, e.mdEnd AS mdEnd,
       e.sections AS sections, {_METRICS}
FROM elements"""

BHA_REPORT_SQL = "WITH " + _CANDIDATES.strip() + f""",
docs AS (SELECT uid, unnest(bha) AS e FROM bha_performance WHERE uid IN (SELECT well_uid FROM sel))
SELECT t.well_name, t.well_uid AS well_id, e.name AS bha_name, t.holesize AS hole_size,
       e.mdStart AS start_depth_md, e.mdEnd AS end_depth_md, e.sections AS sections_drilled,
       {_METRICS}
FROM docs JOIN top t ON docs.e._id = t.bha_id"""

BHA_ORPHAN_ELEMENTS_SQL = f"""
WITH {_ELEMENTS}
SELECT uid, e._id AS _id, e.name AS name, e.mdStart AS mdStart, e.mdEnd AS mdEnd FROM elements
WHERE e._id IS NULL OR e._id NOT IN (SELECT id FROM bha)"""

BHA_RUNS_WITHOUT_PERFORMANCE_SQL = f"""
WITH {_ELEMENTS}
SELECT id, welluid, holesize, welluid IN (SELECT uidwell FROM wellbore) AS has_wellbore FROM bha
WHERE id NOT IN (SELECT e._id FROM elements WHERE e._id IS NOT NULL)"""

BHA_HOLE_SIZE_SUMMARY_SQL = f"""
WITH {_ELEMENTS}
SELECT b.holesize, count(*) AS matches, count(DISTINCT b.id) AS runs,
       CASE WHEN isinf(avg(e.avgRop.section."all")) THEN avg(e.avgRop.section."all")
            ELSE round(avg(e.avgRop.section."all"), 6) END AS avg_overall_rop,
       CASE WHEN isinf(sum(e.footageDrilled.section."all")) THEN sum(e.footageDrilled.section."all")
            ELSE round(sum(e.footageDrilled.section."all"), 6) END AS total_footage
FROM bha b JOIN elements ON b.id = elements.e._id GROUP BY b.holesize"""

BHA_RUN_OVERLAPS_SQL = f"""
WITH {_ELEMENTS},
items AS (
  SELECT DISTINCT uid, e._id AS id, e.mdStart AS s, e.mdEnd AS en FROM elements
  WHERE e._id IS NOT NULL AND e.mdStart IS NOT NULL AND e.mdEnd IS NOT NULL
    AND NOT isnan(e.mdStart) AND NOT isnan(e.mdEnd))
SELECT a.uid, a.id AS id_a, b.id AS id_b, least(a.en, b.en) - greatest(a.s, b.s) AS overlap_ft
FROM items a JOIN items b ON a.uid = b.uid AND a.id < b.id AND a.s < b.en AND b.s < a.en"""

BHA_REPORT_EXPORT_SQL = BHA_REPORT_SQL.replace(
    "e.sections AS sections_drilled", "array_to_string(e.sections, ',') AS sections_drilled")

BHA_PEER_BENCHMARK_SQL = "WITH entries AS (" + " UNION ".join(f"""
  SELECT b.id, e.name, b.holesize, '{s}' AS section, e."avgRop".section.{s} AS rop,
         CASE WHEN NOT isnan(e."footageDrilled".section.{s}) THEN e."footageDrilled".section.{s} END AS footage
  FROM (SELECT unnest(bha) AS e FROM bha_performance) JOIN bha b ON b.id = e._id
  WHERE b.holesize IS NOT NULL AND NOT isnan(b.holesize) AND NOT isnan(e."avgRop".section.{s})"""
    for s in ["surface", "intermediate", "curve", "lateral"]) + """)
SELECT id, name, holesize, section, rop, footage, count(*) OVER p AS peers, median(rop) OVER p AS median_rop,
       rank() OVER (PARTITION BY holesize, section ORDER BY rop DESC) AS rank
FROM entries WINDOW p AS (PARTITION BY holesize, section)"""
