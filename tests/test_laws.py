"""Laws the cleaning, BHA and export jobs must keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boreline.operators import bha, cleaning
from boreline.plans import bha_jobs, profile_jobs, section_runs
from boreline.sources import sinks
from boreline.sources.schemas import SCHEMAS
from boreline.sources.tables import SchemaMismatch, check_schema


def test_quarantine_plus_clean_is_input(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/traces.parquet")
    clean = profile_jobs.traces_clean(spark, odd_dir)
    quarantined = profile_jobs.trace_quarantine(spark, odd_dir)
    assert raw.count() == clean.count() + quarantined.count()
    assert clean.count() == clean.select("well_info_id", "timepoint").distinct().count()


def test_clean_ignores_order_and_repeats(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/traces.parquet")
    twice = raw.unionByName(raw).orderBy(F.rand(5))
    a = cleaning.traces_clean(raw).exceptAll(cleaning.traces_clean(twice)).count()
    b = cleaning.traces_clean(twice).exceptAll(cleaning.traces_clean(raw)).count()
    assert a == 0 and b == 0


def test_schema_mismatch_fails(spark):
    wrong = T.StructType(SCHEMAS["bha"].fields + [T.StructField("extra", T.StringType())])
    with pytest.raises(SchemaMismatch):
        check_schema("bha", wrong, SCHEMAS["bha"])


def test_report_selection_and_id_join(spark):
    # Made-up wellbores, runs and documents covering the bound, the limit and
    # an element matched on id alone from another selected well's document.
    wb = spark.createDataFrame(
        [("WB1", "U1", "one", dt.datetime(2024, 5, 1)), ("WB2", "U2", "two", dt.datetime(2024, 4, 1))],
        "uidwellbore string, uidwell string, wb_namewell string, updated_at timestamp_ntz")
    runs = spark.createDataFrame([("B1", "U1", 8.75), ("B2", "U1", 8.5), ("B3", "U2", 8.75), ("B4", "U1", 9.0)],
                                 "id string, welluid string, holesize double")
    el = "struct<_id:string,name:string,mdStart:double,mdEnd:double,sections:array<string>>"
    docs = spark.createDataFrame([("U1", [("B1", "b1", 0.0, 10.0, ["x"]), ("B2", "b2", 10.0, 20.0, [])]),
                                  ("U2", [("B3", "b3", 0.0, 5.0, None), ("B4", "b4", 5.0, 9.0, ["y"])])],
                                 f"uid string, bha array<{el}>")
    full = docs.select("uid", F.transform("bha", lambda e: e.withField(
        "avgRop", F.struct(F.struct(*[F.lit(1.0).alias(s) for s in
                                      ["all", "surface", "intermediate", "curve", "lateral"]]).alias("section")))
    ).alias("bha"))
    cand = bha.wellbore_bha_rows(wb, runs, 8.5, 12.25)
    for limit, expected in [(2, {"b1"}), (3, {"b1", "b3", "b4"})]:
        top = bha.recent_bha_top_k(cand, limit)
        docs_sel = full.join(bha.bha_selected_wells(top), full.uid == F.col("well_uid"), "left_semi")
        got = (bha.bha_elements(docs_sel).join(top, F.col("e._id") == F.col("bha_id"))
               .select("e.name").collect())
        assert {r.name for r in got} == expected


def test_export_round_trip(spark, sf001, scratch):
    out = f"{scratch}/report"
    rows = bha_jobs.bha_report_export(spark, sf001, out_dir=out)
    import glob
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        header = fh.readline().strip()
    assert header.startswith("Well Name,Well ID,BHA Name,Hole Size,Start Depth (MD)")
    assert "Total Footage Drilled,Overall Average ROP" in header
    back = sinks.read_csv(spark, out, rows.schema, header=True)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_csv_append_accumulates(spark, sf001, scratch):
    out = f"{scratch}/profiles"
    first = section_runs.profile_csv_append(spark, sf001, out_dir=out).count()
    section_runs.profile_csv_append(spark, sf001, out_dir=out)
    back = sinks.read_csv(spark, out, section_runs.profile_jobs.curve_lateral_profile(
        spark, sf001).select(*section_runs.CSV_COLUMNS).schema, header=False)
    assert back.count() == 2 * first
