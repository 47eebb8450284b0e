"""The tables that drilling dashboards read, published as one set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.operators import bha, footage
from boreline.operators.footage import LAG_ROWS
from boreline.operators.profiles import INTERMEDIATE_CHANNELS, PROFILE_CHANNELS
from boreline.plans import bha_jobs, footage_jobs, phase_jobs, profile_jobs
from boreline.plans.inputs import REPORT_AS_OF, Inputs
from boreline.session import fresh_output_dir
from boreline.sources.published import publish, read_published


def dashboard_tables(inp: Inputs, lag_rows: int = LAG_ROWS) -> dict[str, DataFrame]:
    """The six dashboard tables, all from the same inputs and windows."""
    columns = {"intermediate": [*INTERMEDIATE_CHANNELS, "well_name"], "curve_lateral": [*PROFILE_CHANNELS, "time", "well_name"]}
    profile = lambda section: profile_jobs.section_profile(inp, section).select("well_info_id", "depth", *columns[section])
    numbered = footage.numbered_depths(inp.window_rows(columns=["hole_depth"]), footage_jobs.KEYS)
    return {
        "wells": inp.table("well_info").distinct(),
        "windows": inp.windows().select("well_info_id", "section", "well_name", "start_time", "end_time"),
        "intermediate_profile": profile("intermediate"),
        "curve_lateral_profile": profile("curve_lateral"),
        "best_24h_footage": footage.best_footage(numbered, footage_jobs.KEYS, lag_rows).drop("best_pos"),
        "assemblies": bha.bha_element_metrics(inp.table("bha_performance")),
    }


def dashboard_mart_publish(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF, mart_dir: str | None = None) -> DataFrame:
    """Publish all dashboard tables as one set, and say what each of them holds.

    Readers (``sources.published.read_published``) see the previous set until all six tables are written.
    """
    mart = mart_dir or fresh_output_dir(spark, "dashboard_mart")
    run = publish(spark, mart, dashboard_tables(Inputs(spark, source_dir, as_of)))
    counts = [table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                        F.countDistinct("uid" if name == "assemblies" else "well_info_id").alias("well_count"))
              for name, table in read_published(spark, mart, run).items()]
    return reduce(DataFrame.unionByName, counts)


def _counted(name: str, sql: str, well: str = "well_info_id") -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {well}) AS well_count FROM ({sql})"


# Reference SQL (DuckDB over the source tables) stating what the job above returns.
DASHBOARD_MART_PUBLISH_SQL = " UNION ALL ".join([
    _counted("wells", "SELECT DISTINCT * FROM well_info"),
    _counted("windows", phase_jobs.SECTION_WINDOW_TABLE_SQL),
    _counted("intermediate_profile", profile_jobs.INTERMEDIATE_PROFILE_SQL),
    _counted("curve_lateral_profile", profile_jobs.CURVE_LATERAL_PROFILE_SQL),
    _counted("best_24h_footage", footage_jobs.BEST_24H_FOOTAGE_SQL),
    _counted("assemblies", bha_jobs.BHA_ELEMENT_METRICS_SQL, "uid")])
