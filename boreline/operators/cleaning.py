"""Cleaning raw rig readings and merging phase versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boreline.functions.columns import finite_or_null, nan_to_null, truncate_ntz
from boreline.sources.schemas import TRACE_COLUMNS, TRACE_VALUE_COLUMNS

KEY = ["well_info_id", "timepoint"]
HOUR = "_hour"
PHASE_COLUMNS = ["idrec", "idrecparent", "code1", "code2", "code3", "dttmstartactual",
                 "dttmendactual", "sysmoddate"]


def finite_readings(traces: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The key columns and the ten channels with NaN and infinite readings turned into NULL."""
    return traces.select(*keys, *[finite_or_null(c).alias(c) for c in TRACE_VALUE_COLUMNS])


def different_rows(rows: DataFrame, groups: Sequence[str], order: Sequence[str] = ("timepoint",)) -> DataFrame:
    """Every different row once, with its ``_hour``; NULLs count as equal.

    Rows meet by ``groups`` and hour and are sorted by ``order`` and then all
    other columns, so equal rows are neighbours.  Neighbours in time are alike,
    which makes the shuffle small, and a task sorts its rows instead of holding
    a table of every second.  The result keeps that order.
    """
    rest = [c for c in rows.columns if c not in (*groups, *order)]
    sorted_hours = Window.partitionBy(*groups, HOUR).orderBy(*order, *rest)
    whole = F.struct(*order, *rest)
    if HOUR not in rows.columns:
        rows = rows.withColumn(HOUR, truncate_ntz("hour", "timepoint"))
    return rows.withColumn("_before", F.lag(whole).over(sorted_hours)).where(~whole.eqNullSafe(F.col("_before"))).drop("_before")


def sole_rows(rows: DataFrame, groups: Sequence[str], order: Sequence[str] = ("timepoint",)) -> DataFrame:
    """One row for every ``groups`` and ``order`` that all its rows agree on; the others leave."""
    place = F.struct(*order)
    hours = Window.partitionBy(*groups, HOUR).orderBy(*order)
    found = different_rows(rows, groups, order).select("*", F.lag(place).over(hours).alias("_before"), F.lead(place).over(hours).alias("_after"))
    return found.where(~place.eqNullSafe(F.col("_before")) & ~place.eqNullSafe(F.col("_after"))).drop("_before", "_after")


def traces_clean(traces: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One clean reading per well and second.

    NaN and infinite readings become NULL, rows without depth leave, exact
    repeats count once, and a (well, second) still carried by two different
    rows is dropped entirely.  Rows move once, by well and hour, so one busy
    well is spread over all tasks.  ``keys`` may add a column, such as the
    drilling section, within which readings are cleaned.
    """
    # A NULL raw depth stays NULL under the NaN rule, so that part of the
    # depth filter goes to the Parquet scan before the rule is applied.
    rows = finite_readings(traces.where(F.col("hole_depth").isNotNull()), keys).where(
        F.col("hole_depth").isNotNull())
    return sole_rows(rows, [k for k in keys if k != "timepoint"]).drop(HOUR)


def trace_quarantine(traces: DataFrame) -> DataFrame:
    """Every raw row that cleaning sets aside, with its reason.

    'null_depth' for rows without depth; else 'conflict' for every row of a
    (well, second) carried by two or more different rows; else 'repeat' for
    each copy of an exact repeat beyond the first.  Input rows = clean rows +
    quarantined rows.
    """
    rows = finite_readings(traces)
    null_depth = rows.where(F.col("hole_depth").isNull()).withColumn("reason", F.lit("null_depth"))
    distinct = (rows.where(F.col("hole_depth").isNotNull())
                .groupBy(*TRACE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    variants = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    tagged = distinct.withColumn("_variants", variants)
    conflict = (tagged.where(F.col("_variants") > 1)
                .withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
                .withColumn("reason", F.lit("conflict")))
    repeat = (tagged.where((F.col("_variants") == 1) & (F.col("_copies") > 1))
              .withColumn("_rep", F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))))
              .withColumn("reason", F.lit("repeat")))
    cols = [*TRACE_COLUMNS, "reason"]
    return null_depth.select(*cols).unionByName(conflict.select(*cols)).unionByName(repeat.select(*cols))


def trace_quality_summary(traces: DataFrame, well_info: DataFrame) -> DataFrame:
    """Per well: readings, distinct seconds, repeats, conflicts, missing and no-data values.

    Rows compare with NaN read as NULL and NULLs equal.  Two aggregations:
    distinct whole rows per (well, second), then per well.
    """
    vals = TRACE_VALUE_COLUMNS
    raw = traces.select(
        "well_info_id", "timepoint",
        *[nan_to_null(c).alias(c) for c in vals],
        sum(F.when(F.isnan(c), 1).otherwise(0) for c in vals).alias("_nan"),
        sum(F.when(F.col(c) == -999.25, 1).otherwise(0) for c in vals).alias("_nodata"))
    per_row = raw.groupBy("well_info_id", "timepoint", *vals).agg(
        F.count(F.lit(1)).alias("_copies"), F.sum("_nan").alias("_nan"),
        F.sum("_nodata").alias("_nodata"))
    per_key = per_row.groupBy("well_info_id", "timepoint").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"),
        F.sum(F.when(F.col("hole_depth").isNull(), F.col("_copies")).otherwise(0)).alias("_null_depth"),
        F.sum("_nan").alias("_nan"), F.sum("_nodata").alias("_nodata"),
        F.sum(F.when(F.col("rsup").isNull() | F.col("rsub").isNull(), F.col("_copies"))
              .otherwise(0)).alias("_null_state"))
    per_well = per_key.groupBy("well_info_id").agg(
        F.sum("_rows").alias("readings"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("_rows") - F.sum("_variants")).alias("repeat_rows"),
        F.count(F.when(F.col("_variants") > 1, 1)).alias("conflict_keys"),
        F.sum("_null_depth").alias("null_depth_rows"),
        F.sum("_nan").alias("nan_values"),
        F.sum("_nodata").alias("no_data_values"),
        F.sum("_null_state").alias("null_state_rows"))
    known = well_info.select("well_info_id").distinct().withColumn("known_well", F.lit(True))
    return (per_well.join(known, "well_info_id", "left")
            .select("well_info_id", *[F.col(c).cast("long").alias(c) for c in
                                      ["readings", "distinct_keys", "repeat_rows", "conflict_keys",
                                       "null_depth_rows", "nan_values", "no_data_values",
                                       "null_state_rows"]],
                    F.coalesce("known_well", F.lit(False)).alias("known_well")))


def job_phase_current(job_phase: DataFrame) -> DataFrame:
    """One row per phase id: its most recently saved version.

    A max over a struct led by ``sysmoddate`` picks the newest version, so
    repeats and older versions, in any order or batch, give the same table.
    """
    rest = [c for c in PHASE_COLUMNS if c not in ("idrec", "sysmoddate")]
    latest = job_phase.groupBy("idrec").agg(F.max(F.struct("sysmoddate", *rest)).alias("_v"))
    return latest.select("idrec", *[F.col(f"_v.{c}").alias(c) for c in rest],
                         F.col("_v.sysmoddate").alias("sysmoddate")).select(*PHASE_COLUMNS)


def phase_version_history(job_phase: DataFrame) -> DataFrame:
    """Every saved version of each phase with the period in which it was current and the columns it changed.

    NULL equals NULL and text compares exactly.  A phase has few versions, so
    the windows over one phase id are small.
    """
    compared = [c for c in PHASE_COLUMNS if c not in ("idrec", "sysmoddate")]
    turns = Window.partitionBy("idrec").orderBy("sysmoddate")
    versions = job_phase.select(*PHASE_COLUMNS).dropDuplicates(["idrec", "sysmoddate"])
    changed = F.filter(F.array(*[F.when(F.col("_turn") > 1, F.when(~F.col(c).eqNullSafe(F.col(f"_was_{c}")), F.lit(c)))
                                 for c in compared]), lambda c: c.isNotNull())
    return (versions.select("*", F.row_number().over(turns).alias("_turn"),
                            F.lead("sysmoddate").over(turns).alias("valid_to"),
                            *[F.lag(c).over(turns).alias(f"_was_{c}") for c in compared])
            .select("idrec", *compared, F.col("sysmoddate").alias("valid_from"), "valid_to", changed.alias("changed")))
