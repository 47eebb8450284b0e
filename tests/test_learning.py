"""Held-out quality of the models and the fixed-point property of the clusters."""

import math

from pyspark.sql import functions as F

from boreline.operators import learning
from boreline.plans import learning_jobs


def test_clusters_are_stable(spark, sf001):
    pts = learning_jobs.bha_performance_clusters(spark, sf001).toPandas()
    cols = ["z_rop", "z_slide", "z_footage"]
    centers = pts.groupby("cluster")[cols].mean()
    assert len(centers) == 4
    for _, p in pts.iterrows():
        d = {c: math.dist(p[cols], centers.loc[c]) for c in centers.index}
        assert d[p["cluster"]] <= min(d.values()) + 1e-9


def test_on_bottom_classifier_beats_majority(spark, sf001):
    out = learning_jobs.on_bottom_classifier(spark, sf001).toPandas()
    rows = out["rows"].sum()
    acc = (out["accuracy"] * out["rows"]).sum() / rows
    pos = out["positives"].sum() / rows
    assert acc >= 0.95 and acc >= max(pos, 1 - pos) + 0.02


def test_anomaly_scores_cover_clean_rows(spark, sf001):
    scores = learning_jobs.channel_anomaly_scores(spark, sf001)
    assert scores.where(F.col("score").isNull()).count() == 0


def test_rop_model_beats_mean_on_held_out_wells(spark, data_root):
    out = learning_jobs.rop_model_by_section(spark, f"{data_root}/sf0.1").toPandas()
    assert len(out) > 1
    rows = out["rows"].sum()
    mae = (out["mae"] * out["rows"]).sum() / rows
    base = (out["baseline_mae"] * out["rows"]).sum() / rows
    assert mae < base


def test_anomaly_score_flags_injected_fault(spark):
    import datetime as dt

    import numpy as np

    from boreline.operators.learning import robust_scores
    rng = np.random.default_rng(2)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(2000):
        rows.append((1, t0 + dt.timedelta(seconds=i), float(rng.normal(60, 5)), float(rng.normal(24, 2)),
                     float(rng.normal(85, 4))))
    # A made-up sensor fault: weight on bit far off while the rest looks normal.
    rows[1234] = (1, t0 + dt.timedelta(seconds=1234), 60.0, 95.0, 85.0)
    df = spark.createDataFrame(rows, "well_info_id long, timepoint timestamp_ntz, rop double, "
                                     "wt_on_bit double, rotary double")
    top = robust_scores(df, ["rop", "wt_on_bit", "rotary"]).orderBy(F.col("score").desc()).first()
    assert top.timepoint == t0 + dt.timedelta(seconds=1234)
    assert top.top_channel == "wt_on_bit"


def test_large_training_tables_are_spread_over_tasks(spark):
    rows = spark.range(1000).coalesce(1)
    small = learning.spread(rows, most=100)
    assert small.rdd.getNumPartitions() == 10 and small.distinct().count() == small.count() == 1000
    assert learning.spread(rows, most=1000) is rows
