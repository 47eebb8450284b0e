"""Bottom-hole assembly runs joined to their stored performance documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boreline.functions.columns import nan_to_null
from boreline.operators.wells import overlapping_pairs
from boreline.sources.schemas import METRIC_NAMES, METRIC_SECTIONS

# Report label of each stored metric section and metric, in report order.
SECTION_LABELS = {"all": "Overall", "surface": "Surface", "intermediate": "Intermediate",
                  "curve": "Curve", "lateral": "Lateral"}
METRIC_LABELS = {"footageDrilled": "Footage Drilled", "avgRop": "Average ROP",
                 "rotatingROP": "Rotating ROP", "slidingROP": "Sliding ROP",
                 "effectiveROP": "Effective ROP", "slidePercentage": "Sliding Percentage"}
TOTAL_FOOTAGE_LABEL = "Total Footage Drilled"
HEAD_LABELS = ["Well Name", "Well ID", "BHA Name", "Hole Size", "Start Depth (MD)",
               "End Depth (MD)", "Sections Drilled"]


def _snake(label: str) -> str:
    return label.lower().replace(" ", "_")


def metric_columns() -> list[tuple[str, str, str, str]]:
    """(column, label, metric, section) of the 30 metric columns, sections outermost."""
    out = []
    for section in METRIC_SECTIONS:
        for metric in METRIC_NAMES:
            label = f"{SECTION_LABELS[section]} {METRIC_LABELS[metric]}"
            if section == "all" and metric == "footageDrilled":
                label = TOTAL_FOOTAGE_LABEL
            out.append((_snake(label), label, metric, section))
    return out


METRIC_COLUMNS = [c for c, _, _, _ in metric_columns()]
REPORT_HEAD = ["well_name", "well_id", "bha_name", "hole_size", "start_depth_md", "end_depth_md",
               "sections_drilled"]
REPORT_COLUMNS = REPORT_HEAD + METRIC_COLUMNS
REPORT_LABELS = HEAD_LABELS + [label for _, label, _, _ in metric_columns()]


def flat_metrics(element: str = "e") -> list:
    """The 30 stored metrics of an element struct as named columns."""
    return [F.col(f"{element}.{metric}.section.`{section}`").alias(name)
            for name, _, metric, section in metric_columns()]


def wellbore_bha_rows(wellbore: DataFrame, bha: DataFrame, lower: float, upper: float) -> DataFrame:
    """Wellbores paired with their runs whose hole size lies strictly between the bounds."""
    runs = bha.where((F.col("holesize") > F.lit(float(lower))) & (F.col("holesize") < F.lit(float(upper))))
    return (wellbore.join(runs, wellbore.uidwell == runs.welluid)
            .select(F.col("id").alias("bha_id"), "holesize", F.col("wb_namewell").alias("well_name"),
                    F.col("uidwell").alias("well_uid"), "uidwellbore", "updated_at"))


def recent_order() -> list:
    """Most recently updated wellbore first, then run id, well name and wellbore id."""
    return [F.col("updated_at").desc_nulls_last(), F.col("bha_id").asc_nulls_last(),
            F.col("well_name").asc_nulls_last(), F.col("uidwellbore").asc_nulls_last()]


def recent_bha_top_k(candidates: DataFrame, limit: int = 1000) -> DataFrame:
    """The ``limit`` runs on the most recently updated wellbores, ranked.

    ``orderBy().limit()`` plans as a top-k that keeps at most ``limit`` rows
    per task; the rank is numbered over those rows only.
    """
    top = candidates.orderBy(*recent_order()).limit(int(limit))
    return top.select(F.row_number().over(Window.orderBy(*recent_order())).cast("long").alias("rank"),
                      *candidates.columns)


def bha_selected_wells(top: DataFrame) -> DataFrame:
    """Distinct wells of the selected runs with the number of runs each."""
    return top.groupBy("well_uid").agg(F.count(F.lit(1)).alias("runs_selected"))


def bha_documents_selected(bha_performance: DataFrame, selected_wells: DataFrame) -> DataFrame:
    """Stored documents of the selected wells with their element ids in stored order."""
    docs = bha_performance.join(selected_wells, bha_performance.uid == selected_wells.well_uid,
                                "left_semi")
    return docs.select("uid",
                       F.when(F.col("bha").isNull(), F.lit(None)).otherwise(F.size("bha"))
                        .cast("int").alias("element_count"),
                       F.transform("bha", lambda e: e["_id"]).alias("element_ids"))


def bha_elements(bha_performance: DataFrame) -> DataFrame:
    """One row per element occurrence of every document, with the document uid."""
    return bha_performance.select("uid", F.explode("bha").alias("e"))


def bha_element_metrics(bha_performance: DataFrame) -> DataFrame:
    """Every element of every document with its 30 stored metrics as columns."""
    return bha_elements(bha_performance).select(
        "uid", F.col("e._id").alias("_id"), F.col("e.name").alias("name"),
        F.col("e.mdStart").alias("mdStart"), F.col("e.mdEnd").alias("mdEnd"),
        F.col("e.sections").alias("sections"), *flat_metrics("e"))


def bha_report(top: DataFrame, bha_performance: DataFrame) -> DataFrame:
    """The 37-column report: selected runs joined to their documents' elements.

    Documents are first narrowed to the selected wells, then their elements
    join the selected runs on the element id alone, so an element in another
    selected well's document still matches.  Repeated documents and elements
    repeat rows.  The selected runs are at most ``limit`` rows.
    """
    docs = bha_performance.join(bha_selected_wells(top), bha_performance.uid == F.col("well_uid"),
                                "left_semi")
    elements = bha_elements(docs)
    return (elements.join(top, elements.e["_id"] == top.bha_id)
            .select(F.col("well_name"), F.col("well_uid").alias("well_id"),
                    F.col("e.name").alias("bha_name"), F.col("holesize").alias("hole_size"),
                    F.col("e.mdStart").alias("start_depth_md"), F.col("e.mdEnd").alias("end_depth_md"),
                    F.col("e.sections").alias("sections_drilled"), *flat_metrics("e")))


def bha_orphan_elements(bha_performance: DataFrame, bha: DataFrame) -> DataFrame:
    """Element occurrences whose id is NULL or names no run."""
    elements = bha_elements(bha_performance).select(
        "uid", F.col("e._id").alias("_id"), F.col("e.name").alias("name"),
        F.col("e.mdStart").alias("mdStart"), F.col("e.mdEnd").alias("mdEnd"))
    ids = bha.select(F.col("id").alias("_run_id"))
    return elements.join(ids, elements._id == ids._run_id, "left_anti")


def bha_runs_without_performance(bha: DataFrame, bha_performance: DataFrame,
                                 wellbore: DataFrame) -> DataFrame:
    """Runs that no document element refers to, and whether their well has a wellbore."""
    ids = bha_elements(bha_performance).select(F.col("e._id").alias("_eid")).where(
        F.col("_eid").isNotNull()).distinct()
    bores = wellbore.select(F.col("uidwell").alias("_uw")).distinct()
    runs = bha.join(ids, bha.id == ids._eid, "left_anti")
    return (runs.join(bores, runs.welluid == bores._uw, "left")
            .select("id", "welluid", "holesize", F.col("_uw").isNotNull().alias("has_wellbore")))


def bha_hole_size_summary(bha: DataFrame, bha_performance: DataFrame) -> DataFrame:
    """Per stored hole size: run-element matches, distinct runs, mean ROP and total footage."""
    elements = bha_elements(bha_performance).select(
        F.col("e._id").alias("_eid"), F.col("e.avgRop.section.all").alias("_rop"),
        F.col("e.footageDrilled.section.all").alias("_footage"))
    pairs = bha.join(elements, bha.id == elements._eid)
    return pairs.groupBy("holesize").agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("id").alias("runs"),
        F.avg("_rop").alias("avg_overall_rop"), F.sum("_footage").alias("total_footage"))


def bha_run_overlaps(bha_performance: DataFrame, bucket_ft: float = 500.0) -> DataFrame:
    """Pairs of assemblies of one document whose measured-depth intervals overlap."""
    items = (bha_elements(bha_performance)
             .select("uid", F.col("e._id").alias("id"), F.col("e.mdStart").alias("md_start"),
                     F.col("e.mdEnd").alias("md_end"))
             .where(F.col("id").isNotNull() & F.col("md_start").isNotNull() & F.col("md_end").isNotNull()
                    & ~F.isnan("md_start") & ~F.isnan("md_end"))
             .distinct())
    pairs = overlapping_pairs(items, ["uid"], "md_start", "md_end", ["id", "md_end"], bucket_ft)
    pairs = pairs.where(F.col("a_id") != F.col("b_id"))
    a_first = F.col("a_id") < F.col("b_id")
    return pairs.select(
        "uid",
        F.when(a_first, F.col("a_id")).otherwise(F.col("b_id")).alias("id_a"),
        F.when(a_first, F.col("b_id")).otherwise(F.col("a_id")).alias("id_b"),
        (F.least("a_md_end", "b_md_end") - F.greatest("a_md_start", "b_md_start")).alias("overlap_ft"))


def peer_benchmark(bha: DataFrame, bha_performance: DataFrame) -> DataFrame:
    """Each run and hole section ranked by ROP among all runs of the same hole size there.

    Repeated documents and elements count once; runs without a hole size or a
    section's ROP take no part.  Equal ROPs share a rank.
    """
    runs = bha.select("id", nan_to_null("holesize").alias("holesize")).where("holesize IS NOT NULL")
    stored = lambda metric, section: nan_to_null(F.col(f"e.{metric}.section.{section}"))
    sections = F.inline(F.array(*[F.struct(F.lit(s).alias("section"), stored("avgRop", s).alias("rop"),
                                           stored("footageDrilled", s).alias("footage")) for s in METRIC_SECTIONS[1:]]))
    entries = (bha_elements(bha_performance).select(F.col("e._id").alias("id"), F.col("e.name").alias("name"), sections)
               .where("rop IS NOT NULL").join(runs, "id").select("id", "name", "holesize", "section", "rop", "footage").distinct())
    peers = ["holesize", "section"]
    # Ranks are taken over the different ROPs of a group, each with its number of runs.
    speeds = entries.groupBy(*peers, "rop").agg(F.count("*").alias("_n"))
    faster = Window.partitionBy(*peers).orderBy(F.desc("rop")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = speeds.select(*peers, "rop", (F.coalesce(F.sum("_n").over(faster), F.lit(0)) + 1).alias("rank"))
    groups = entries.groupBy(*peers).agg(F.count("*").alias("peers"), F.median("rop").alias("median_rop"))
    return (entries.join(ranks, [*peers, "rop"]).join(groups, peers)
            .select("id", "name", "holesize", "section", "rop", "footage", "peers", "median_rop", "rank"))
