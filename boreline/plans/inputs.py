"""Shared inputs of the jobs: checked source reads, clean traces, current phases, windows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boreline.functions.columns import on_bottom
from boreline.operators import cleaning, phases
from boreline.session import materialize
from boreline.sources.schemas import TRACE_VALUE_COLUMNS
from boreline.sources.tables import read_table

# Time that closes open phases in scheduled reports, fixed so reruns agree.
REPORT_AS_OF = datetime(2026, 7, 1, 0, 0, 0)
# Rig-state codes and pressure threshold of the two sections' on-bottom rule.
ROTATING_STATES = (1,)
CURVE_LATERAL_MIN_DIFF_PRESS = 100.0


class Inputs:
    """Lazily built inputs of one job over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def clean_traces(self) -> DataFrame:
        if "_clean" not in self._cache:
            self._cache["_clean"] = cleaning.traces_clean(self.table("traces"))
        return self._cache["_clean"]

    def current_phases(self) -> DataFrame:
        if "_phases" not in self._cache:
            self._cache["_phases"] = cleaning.job_phase_current(self.table("job_phase"))
        return self._cache["_phases"]

    def phase_rows(self, sections) -> DataFrame:
        return phases.phase_job_rows(self.table("well_header"), self.table("job"),
                                     self.current_phases(), sections)

    def catalog(self, sections, stale_scope: str = "well") -> DataFrame:
        return phases.phase_catalog(self.table("well_info"), self.phase_rows(sections), stale_scope)

    def intermediate_window(self) -> DataFrame:
        return phases.intermediate_window(self.catalog(phases.INTERMEDIATE_SECTIONS), self.as_of)

    def curve_lateral_window(self) -> DataFrame:
        return phases.curve_lateral_window(self.catalog(phases.CURVE_LATERAL_SECTIONS), self.as_of)

    def windows(self, section: str | None = None) -> DataFrame:
        """Drilling windows, materialized once per job: they feed several branches."""
        key = f"_windows_{section}"
        if key not in self._cache:
            inter = self.intermediate_window() if section in (None, "intermediate") else None
            cl = self.curve_lateral_window() if section in (None, "curve_lateral") else None
            self._cache[key] = self._materialize(phases.section_windows(inter, cl))
        return self._cache[key]

    def readings_in_windows(self, section: str | None = None) -> DataFrame:
        """Clean readings inside the windows, for jobs that read them once."""
        return phases.clean_rows_in_windows(self.table("traces"), self.windows(section))

    def window_rows(self, section: str | None = None, columns=TRACE_VALUE_COLUMNS, condition=None) -> DataFrame:
        """Clean readings inside the windows, written once per job with the columns and rows it needs.

        Profiles and best-day passes read these rows several times.  Writing
        them below ``spark.checkpoint.dir`` computes the cleaning shuffle a
        single time, and a lost executor does not replay it.
        """
        return self._store(self.readings_in_windows(section), ["well_info_id", "section", "timepoint"], columns, condition)

    def stored_readings(self, columns=TRACE_VALUE_COLUMNS, condition=None) -> DataFrame:
        """Clean readings of whole wells, written once per job with the columns and rows it needs."""
        return self._store(self.clean_traces(), ["well_info_id", "timepoint"], columns, condition)

    def _store(self, rows: DataFrame, keys, columns, condition) -> DataFrame:
        if condition is not None:
            rows = rows.where(condition)
        return self._materialize(rows.select(*keys, *columns))

    def _materialize(self, df: DataFrame) -> DataFrame:
        return materialize(df, "job_input")


def section_on_bottom(section: str):
    """The on-bottom rule of a section's profile."""
    if section == "curve_lateral":
        return on_bottom(ROTATING_STATES, CURVE_LATERAL_MIN_DIFF_PRESS)
    return on_bottom(ROTATING_STATES)
