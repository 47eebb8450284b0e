"""Ordered-series operators against brute-force pandas, with tiny chunks and blocks."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from boreline.operators.series import asof_previous, running_total, sequence_rows, trailing_means

T0 = dt.datetime(2024, 1, 1)


def _frame(spark, n=400, wells=3, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for w in range(wells):
        secs = np.sort(rng.choice(20_000, size=n if w else n * 2, replace=False))
        for s in secs:
            v = None if rng.random() < 0.05 else float(rng.normal(50, 10))
            rows.append((w, T0 + dt.timedelta(seconds=int(s)), v, float(rng.integers(0, 3))))
    return spark.createDataFrame(rows, "w long, t timestamp_ntz, v double, state double")


def test_sequence_rows_matches_pandas(spark):
    df = _frame(spark)
    got = sequence_rows(df, ["w"], "t", "pos", prev_cols=["v", "t"], chunk="minute").toPandas()
    pdf = df.toPandas().sort_values(["w", "t"])
    pdf["pos"] = pdf.groupby("w").cumcount() + 1
    pdf["prev_t"] = pdf.groupby("w")["t"].shift(1)
    merged = got.merge(pdf, on=["w", "t"], suffixes=("", "_exp"))
    assert len(merged) == len(pdf)
    assert (merged["pos"] == merged["pos_exp"]).all()
    assert ((merged["prev_t"] == merged["prev_t_exp"]) | merged["prev_t_exp"].isna()).all()
    assert merged["prev_t"].isna().sum() == df.select("w").distinct().count()


def test_trailing_means_exact_across_blocks(spark):
    df = sequence_rows(_frame(spark), ["w"], "t", "pos", chunk="minute")
    got = trailing_means(df, ["w"], ["v"], window_rows=7, block_rows=10).toPandas()
    pdf = df.toPandas().sort_values(["w", "pos"])
    full = pdf.groupby("w")["v"].transform(lambda s: s.rolling(7).mean())
    exp = dict(zip(zip(pdf["w"], pdf["pos"]), full))
    assert len(got) == len(pdf)
    for w, pos, v in zip(got["w"], got["pos"], got["v"]):
        e = exp[(w, pos)]
        assert (pd.isna(v) and pd.isna(e)) or abs(v - e) < 1e-9


def test_running_total(spark):
    df = _frame(spark).withColumn("one", F.lit(1))
    got = running_total(df, ["w"], "one", "n", "t", chunk="minute").toPandas()
    pdf = df.toPandas().sort_values(["w", "t"])
    pdf["n"] = pdf.groupby("w").cumcount() + 1
    merged = got.merge(pdf, on=["w", "t"], suffixes=("", "_exp"))
    assert (merged["n"] == merged["n_exp"]).all()


def test_asof_previous_matches_merge_asof(spark):
    df = _frame(spark).where(F.col("v").isNotNull())
    probes = df.select("w", "t", (F.col("t") - F.expr("INTERVAL 600 SECOND")).alias("pt"))
    got = asof_previous(probes, df, ["w"], "pt", "t", ["v"], chunk="minute").toPandas()
    pdf = df.toPandas().sort_values("t")
    pr = probes.toPandas().sort_values("pt")
    exp = pd.merge_asof(pr, pdf.rename(columns={"t": "bt"}), left_on="pt", right_on="bt", by="w",
                        allow_exact_matches=True)
    exp_map = {(w, t): bt for w, t, bt in zip(exp["w"], exp["t"], exp["bt"])}
    assert len(got) == len(pr)
    for w, t, base in zip(got["w"], got["t"], got["base"]):
        e = exp_map[(w, t)]
        if pd.isna(e):
            assert base is None
        else:
            assert base["t"] == e


def test_lag_by_rows_matches_shift(spark):
    from boreline.operators.series import lag_by_rows
    df = sequence_rows(_frame(spark), ["w"], "t", "pos", chunk="minute")
    pdf = df.toPandas().sort_values(["w", "pos"])
    for lag, block in [(7, 10), (25, 10), (3, 1000)]:
        got = lag_by_rows(df, ["w"], ["v", "t"], lag, block_rows=block).toPandas()
        exp = pdf.assign(lag_v=pdf.groupby("w")["v"].shift(lag), lag_t=pdf.groupby("w")["t"].shift(lag))
        merged = got.merge(exp, on=["w", "pos"], suffixes=("", "_exp"))
        assert len(merged) == len(pdf) == len(got)
        same_t = (merged["lag_t"] == merged["lag_t_exp"]) | (merged["lag_t"].isna() & merged["lag_t_exp"].isna())
        same_v = (merged["lag_v"] == merged["lag_v_exp"]) | (merged["lag_v"].isna() & merged["lag_v_exp"].isna())
        assert same_t.all() and same_v.all()


def test_rank_by_depth_with_crowded_label_and_ties(spark):
    from boreline.operators.profiles import rank_wells_by_depth
    rng = np.random.default_rng(4)
    rows = []
    for w in range(600):
        # Made-up profile rows: one crowded label, coarse values for many ties.
        rows.append((90, w, f"w{w}", float(rng.integers(0, 15))))
        if w % 7 == 0:
            rows.append((180, w, f"w{w}", float(rng.integers(0, 3))))
    rows.append((270, 1, "w1", float("inf")))
    df = spark.createDataFrame(rows, "depth long, well_info_id long, well_name string, rop double")
    got = rank_wells_by_depth(df, partitions=9).toPandas()
    pdf = pd.DataFrame([r for r in rows if r[3] != float("inf")],
                       columns=["depth", "well_info_id", "well_name", "rop"])
    pdf["rank"] = pdf.groupby("depth")["rop"].rank(method="min", ascending=False).astype(int)
    pdf["wells_at_depth"] = pdf.groupby("depth")["rop"].transform("size")
    merged = got.merge(pdf, on=["depth", "well_info_id"], suffixes=("", "_exp"))
    assert len(merged) == len(pdf) == len(got)
    assert (merged["rank"] == merged["rank_exp"]).all()
    assert (merged["wells_at_depth"] == merged["wells_at_depth_exp"]).all()
