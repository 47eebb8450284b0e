"""Job phases, well matching and drilling windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boreline.functions.columns import seconds_between
from boreline.operators.cleaning import traces_clean

# Codes of a qualifying phase: drilling of the original hole.
ORIGINAL_DRILLING_JOB = "DRILLING - ORIGINAL"
DRILL = "DRILL"
INTERMEDIATE_SECTIONS = ["INTERMEDIATE"]
CURVE_LATERAL_SECTIONS = ["CURVE", "LATERAL"]
SECTION_NAMES = {"intermediate": INTERMEDIATE_SECTIONS, "curve_lateral": CURVE_LATERAL_SECTIONS}

CATALOG_COLUMNS = ["well_info_id", "well_name", "rig_well_name", "spud", "job_id", "phase_id",
                   "hole_section", "interval", "category", "start_time", "end_time"]
WINDOW_COLUMNS = ["well_info_id", "well_name", "start_time", "end_time"]


def as_of_literal(as_of: datetime | str | None):
    """Time that closes open phases; the current local time to the second when None."""
    if as_of is None:
        as_of = datetime.now().replace(microsecond=0)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def phase_job_rows(well_header: DataFrame, job: DataFrame, current_phases: DataFrame,
                   sections: Sequence[str]) -> DataFrame:
    """Drill phases of original drilling jobs in the given hole sections, with job and header.

    Codes compare exactly, case and blanks included.
    """
    phases = current_phases.where(
        (F.col("code2") == DRILL) & (F.col("code3") == DRILL) & F.col("code1").isin(list(sections)))
    jobs = job.where(F.col("jobtyp") == ORIGINAL_DRILLING_JOB).select(
        F.col("idrec").alias("job_id"), F.col("idwell").alias("_job_idwell"))
    return (phases.join(jobs, phases.idrecparent == jobs.job_id)
            .join(well_header, F.col("_job_idwell") == well_header.idwell)
            .select("idwell", "wellida", "wellname", "job_id",
                    F.col("idrec").alias("phase_id"), F.col("code1").alias("hole_section"),
                    F.col("code2").alias("interval"), F.col("code3").alias("category"),
                    F.col("dttmstartactual").alias("start_time"),
                    F.col("dttmendactual").alias("end_time")))


def headers_with_sensor_record(well_header: DataFrame, well_info: DataFrame) -> DataFrame:
    """Headers whose API number (exact text) has a sensor well record."""
    apis = well_info.where(F.col("api").isNotNull()).select("api")
    return well_header.join(apis, well_header.wellida == apis.api, "left_semi")


def sensor_record_matches(well_info: DataFrame, well_header: DataFrame) -> DataFrame:
    """Pairs of sensor record and header sharing an API number, both names kept."""
    return (well_info.join(well_header, well_info.api == well_header.wellida)
            .select("well_info_id", "api", "well_name", "spud", "idwell", "wellname"))


def _stale_flag(spud_tolerance_days: int):
    return F.coalesce(
        F.col("start_time") < F.col("spud") - F.expr(f"INTERVAL {int(spud_tolerance_days)} DAY"),
        F.lit(False))


def catalog_pairs(well_info: DataFrame, phase_rows: DataFrame,
                  spud_tolerance_days: int = 1) -> DataFrame:
    """Every sensor record paired with every qualifying phase of its API, flagged when stale."""
    wi = well_info.select("well_info_id", "api", "well_name", "spud")
    return (wi.join(phase_rows, wi.api == phase_rows.wellida)
            .select("well_info_id", "well_name", F.col("wellname").alias("rig_well_name"), "spud",
                    "job_id", "phase_id", "hole_section", "interval", "category", "start_time",
                    "end_time")
            .withColumn("stale", _stale_flag(spud_tolerance_days)))


def phase_catalog(well_info: DataFrame, phase_rows: DataFrame, stale_scope: str = "well",
                  spud_tolerance_days: int = 1) -> DataFrame:
    """Sensor records matched to qualifying phases, without stale phases.

    A phase is stale when it starts more than ``spud_tolerance_days`` before
    spud.  With ``stale_scope='well'`` one stale phase removes every phase of
    its well record; with ``'row'`` only the stale phase goes.
    """
    pairs = catalog_pairs(well_info, phase_rows, spud_tolerance_days)
    if stale_scope == "well":
        any_stale = F.max(F.col("stale").cast("int")).over(Window.partitionBy("well_info_id"))
        kept = pairs.withColumn("_any_stale", any_stale).where(F.col("_any_stale") == 0)
    elif stale_scope == "row":
        kept = pairs.where(~F.col("stale"))
    else:
        raise ValueError("stale_scope must be 'well' or 'row'")
    return kept.select(*CATALOG_COLUMNS)


def stale_phase_wells(well_info: DataFrame, phase_rows: DataFrame,
                      spud_tolerance_days: int = 1) -> DataFrame:
    """Sensor records with a stale phase, the phases involved and all phases they lose."""
    pairs = catalog_pairs(well_info, phase_rows, spud_tolerance_days)
    return (pairs.groupBy("well_info_id").agg(
                F.first("spud", ignorenulls=True).alias("spud"),
                F.count(F.when(F.col("stale"), 1)).alias("stale_phases"),
                F.min(F.when(F.col("stale"), F.col("start_time"))).alias("first_stale_start"),
                F.count(F.lit(1)).alias("removed_phases"))
            .where(F.col("stale_phases") > 0))


def _ordered(catalog: DataFrame, lead: Sequence[str]) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in
             [*lead, "start_time", "end_time", "job_id", "phase_id"]]
    w = Window.partitionBy("well_info_id").orderBy(*order)
    return catalog.withColumn("_rn", F.row_number().over(w))


def intermediate_window(catalog: DataFrame, as_of=None) -> DataFrame:
    """One window per well from its earliest qualifying phase; an open end closes at ``as_of``."""
    first = _ordered(catalog, []).where((F.col("_rn") == 1) & F.col("start_time").isNotNull())
    return first.select("well_info_id", F.col("rig_well_name").alias("well_name"), "start_time",
                        F.coalesce("end_time", as_of_literal(as_of)).alias("end_time"))


def curve_lateral_window(catalog: DataFrame, as_of=None) -> DataFrame:
    """One window per well from the first phase's start to the second phase's end.

    Phases are ordered by section name first, so a well with two curve rows
    gets a window that ends with the second curve row.  Wells with fewer than
    two rows or no first start are left out.
    """
    ranked = _ordered(catalog, ["hole_section"]).where(F.col("_rn") <= 2)
    per_well = ranked.groupBy("well_info_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(F.col("_rn") == 1, F.struct("start_time", "rig_well_name"))).alias("_first"),
        F.max(F.when(F.col("_rn") == 2, F.struct("end_time"))).alias("_second"))
    return (per_well.where((F.col("_rows") == 2) & F.col("_first.start_time").isNotNull())
            .select("well_info_id", F.col("_first.rig_well_name").alias("well_name"),
                    F.col("_first.start_time").alias("start_time"),
                    F.coalesce(F.col("_second.end_time"), as_of_literal(as_of)).alias("end_time")))


def section_windows(intermediate: DataFrame | None, curve_lateral: DataFrame | None) -> DataFrame:
    """Union of both kinds of window with a ``section`` column."""
    parts = []
    if intermediate is not None:
        parts.append(intermediate.withColumn("section", F.lit("intermediate")))
    if curve_lateral is not None:
        parts.append(curve_lateral.withColumn("section", F.lit("curve_lateral")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("well_info_id", "section", "well_name", "start_time", "end_time")


def rows_in_windows(clean: DataFrame, windows: DataFrame) -> DataFrame:
    """Readings strictly inside their well's windows, tagged with the window's section.

    An equi-join on the well with a range condition.  The windows table has
    one row per well and section; Spark broadcasts it while it is under the
    broadcast threshold, and otherwise adaptive execution splits the
    partition of a well with many readings.
    """
    w = windows.select(F.col("well_info_id").alias("_wid"), "section",
                       F.col("start_time").alias("_start"), F.col("end_time").alias("_end"))
    joined = clean.join(w, (clean.well_info_id == w._wid) & (clean.timepoint > w._start)
                        & (clean.timepoint < w._end))
    return joined.drop("_wid", "_start", "_end")


def clean_rows_in_windows(traces: DataFrame, windows: DataFrame) -> DataFrame:
    """Clean readings inside the windows, from raw ones.

    Readings outside all windows leave before the cleaning shuffle.  All
    copies of a reading share its time, so they are in a window together.
    """
    return traces_clean(rows_in_windows(traces, windows), ["well_info_id", "section", "timepoint"])


def window_trace_coverage(windows: DataFrame, inside: DataFrame) -> DataFrame:
    """How much of each window the readings inside it cover."""
    stats = inside.groupBy("well_info_id", "section").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timepoint").alias("first_reading"),
        F.max("timepoint").alias("last_reading"))
    secs = seconds_between("start_time", "end_time")
    return (windows.join(stats, ["well_info_id", "section"], "left")
            .select("well_info_id", "section", secs.alias("window_seconds"),
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                    "first_reading", "last_reading")
            .withColumn("coverage", F.when(F.col("window_seconds") > 1,
                                           F.col("readings") / (F.col("window_seconds") - 1)))
            .select("well_info_id", "section", "window_seconds", "readings", "coverage",
                    "first_reading", "last_reading"))


def wells_without_traces(windows: DataFrame, inside: DataFrame) -> DataFrame:
    """Windows with no reading of their well strictly inside."""
    has_rows = inside.select("well_info_id", "section").distinct()
    return (windows.join(has_rows, ["well_info_id", "section"], "left_anti")
            .select("well_info_id", "section", "well_name", "start_time", "end_time"))


def section_drilling_hours(well_header: DataFrame, job: DataFrame,
                           current_phases: DataFrame) -> DataFrame:
    """Drilling hours per well and hole section from current phases of original drilling jobs."""
    phases = current_phases.where((F.col("code2") == DRILL) & (F.col("code3") == DRILL))
    jobs = job.where(F.col("jobtyp") == ORIGINAL_DRILLING_JOB).select(
        F.col("idrec").alias("_job"), F.col("idwell").alias("idwell"))
    rows = (phases.join(jobs, phases.idrecparent == jobs._job)
            .join(well_header.select("idwell", "wellname"), "idwell"))
    closed = F.col("dttmstartactual").isNotNull() & F.col("dttmendactual").isNotNull()
    micros = (F.unix_micros(F.col("dttmendactual").cast("timestamp"))
              - F.unix_micros(F.col("dttmstartactual").cast("timestamp")))
    return (rows.groupBy("idwell", F.col("code1").alias("hole_section")).agg(
                F.first("wellname").alias("wellname"),
                F.count(F.lit(1)).alias("phases"),
                F.count(F.when(closed, 1)).alias("closed_phases"),
                F.count(F.when(F.col("dttmendactual").isNull(), 1)).alias("open_phases"),
                F.sum(F.when(closed, micros)).alias("_micros"))
            .select("idwell", "wellname", "hole_section", "phases", "closed_phases", "open_phases",
                    (F.col("_micros") / F.lit(3_600_000_000.0)).alias("drill_hours")))
