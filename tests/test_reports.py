"""Stored queries, JSON documents, steady stretches of drilling rate, and published table sets."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from boreline.operators.breaks import steady_stretches
from boreline.plans import bha_jobs, record_jobs
from boreline.sources.documents import load_json_documents
from boreline.sources.published import publish, published_runs, read_published
from boreline.sources.queries import QueryRefused, scan_query
from boreline.sources.tables import SchemaMismatch, read_table
from helpers import duck


def test_stored_query_returns_the_recent_assemblies(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        got = bha_jobs.recent_assemblies(spark, folder, limit=50)
        expected = bha_jobs.recent_bha_top_k(spark, folder, limit=50).select(*got.columns)
        assert got.count() > 0 and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_stored_query_takes_values_as_values(spark, odd_dir):
    run = lambda text, values, columns="n bigint": scan_query(spark, odd_dir, text, values, columns)
    count = "SELECT count(*) AS n FROM wellbore WHERE wb_namewell = :name -- by name\n;"
    for name in ("x' OR 'a' = 'a", "x -- ", "*/ ; DROP TABLE wellbore", ":name", ""):
        assert run(count, {"name": name}).first().n == 0
    assert run("SELECT :name AS n", {"name": "it's; -- /*"}, "n string").first().n == "it's; -- /*"
    for values in ({}, {"other": 1}, {"name": "a", "other": 1}):
        with pytest.raises(QueryRefused):
            run(count, values)
    for text in ("", "SELECT 1; SELECT 2", "DROP TABLE wellbore", "CREATE TABLE t AS SELECT 1 AS n", "SELECT 1) x JOIN (SELECT 2",
                 "WITH w AS (SELECT 1 AS n) INSERT INTO t SELECT * FROM w", "SET a = b", "SELECT 1 AS n /* open"):
        with pytest.raises(QueryRefused):
            run(text, {})
    for columns in ("n int", "m bigint", "n bigint, m bigint"):
        with pytest.raises(SchemaMismatch):
            run("SELECT count(*) AS n FROM bha", {}, columns)
    with pytest.raises(AnalysisException):
        run("SELECT n FROM no_such_table", {})
    assert not spark.catalog.tableExists("wellbore")


def test_json_documents_equal_the_stored_ones(spark, sf001, scratch):
    stored = read_table(spark, sf001, "bha_performance")
    lines = stored.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
    # Made up for the test: lines that an export could have damaged.
    broken = ['{"uid": "a", "bha": [', '{"uid": "a", "bha": [{"mdStart": "deep"}]}', '["uid"]', "no json", '{"bha": null}']
    extra = ['{"uid": "b", "other": [1, 2]}', "", "  "]
    lines.unionByName(spark.createDataFrame([(x,) for x in broken + extra], "value string")).write.text(f"{scratch}/export")
    documents, aside = load_json_documents(spark, f"{scratch}/export", f"{scratch}/loaded")
    assert sorted(r.value for r in aside.collect()) == sorted(broken)
    assert {r.value: r.reason for r in aside.collect()}['{"bha": null}'] == "no uid"
    added = documents.where("uid = 'b'")
    assert [r.bha for r in added.collect()] == [None]
    assert documents.schema == stored.schema and documents.where("uid <> 'b'").exceptAll(stored).isEmpty()
    assert stored.exceptAll(documents).isEmpty()


def cost_of(values, ends):
    price = np.log(len(values)) * np.mean(np.diff(values) ** 2) if len(values) > 1 else 0
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip([0, *ends], ends))


def test_stretches_cost_no_more_than_a_full_search():
    rng = np.random.default_rng(7)
    for k in range(60):
        n = int(rng.integers(1, 200))
        values = np.repeat(rng.normal(100, 40, n), rng.integers(1, 30, n))[:n] + rng.normal(0, rng.choice([0, 1, 10]), n)
        price = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0
        best = [-price]
        for end in range(1, n + 1):
            best.append(min(best[a] + ((values[a:end] - values[a:end].mean()) ** 2).sum() + price for a in range(end)))
        ends = steady_stretches(values)
        assert ends[-1] == n and ends == sorted(set(ends))
        assert cost_of(values, ends) <= (best[n] + price) * (1 + 1e-6) + 1e-6
    assert steady_stretches(np.full(50, 3.0)) == [50] and steady_stretches(np.array([1.0])) == [1]


def test_stretches_cover_every_drilled_foot(spark, sf001):
    got = record_jobs.rop_depth_breaks(spark, sf001).toPandas().sort_values(["well_info_id", "top_foot"])
    con = duck(sf001)
    feet = con.execute(f"WITH r AS ({record_jobs.TRACE_BACKFILL_MERGE_SQL}) SELECT well_info_id, floor(hole_depth) AS foot, avg(rop) AS rop "
                       "FROM r WHERE rsup = 1 AND rsub = 1 AND rop >= 0 GROUP BY ALL ORDER BY ALL").fetchdf()
    assert len(feet) == got["feet"].sum() > 0
    for well, rows in feet.groupby("well_info_id"):
        parts = got[got["well_info_id"] == well]
        ends = parts["feet"].cumsum().to_numpy()
        assert (rows["foot"].to_numpy()[ends - 1] == parts["bottom_foot"]).all()
        values = rows["rop"].to_numpy()
        assert np.allclose([values[a:b].mean() for a, b in zip([0, *ends], ends)], parts["mean_rop"])
        assert cost_of(values, ends) <= cost_of(values, [len(values)]) * (1 + 1e-6)


def test_readers_see_whole_sets_only(spark, scratch):
    table = lambda n: spark.range(n)
    fails = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(FileNotFoundError):
        read_published(spark, scratch)
    publish(spark, scratch, {"a": table(1), "b": table(1)})
    before = read_published(spark, scratch)
    with pytest.raises(Exception, match="stopped"):
        publish(spark, scratch, {"a": table(2), "b": fails})
    assert {k: t.count() for k, t in read_published(spark, scratch).items()} == {"a": 1, "b": 1}
    second = publish(spark, scratch, {"a": table(3), "b": table(0)})
    assert {k: t.count() for k, t in read_published(spark, scratch).items()} == {"a": 3, "b": 0}
    assert {k: t.count() for k, t in before.items()} == {"a": 1, "b": 1}
    assert published_runs(spark, scratch)[-1] == second and len(published_runs(spark, scratch)) == 2
