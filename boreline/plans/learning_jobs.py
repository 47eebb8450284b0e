"""Jobs that learn from the rig record and the assembly documents."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.operators import bha, learning
from boreline.plans.inputs import REPORT_AS_OF, Inputs, section_on_bottom
from boreline.session import checkpoint_root

ANOMALY_CHANNELS = ["rop", "wt_on_bit", "rotary", "diff_press", "pressure", "pump_rate", "ctor"]


def _all_present(columns):
    return reduce(and_, [F.col(c).isNotNull() for c in columns])


def rop_model_by_section(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Predict on-bottom curve-lateral ROP from six channels, evaluated on held-out wells."""
    columns = ["rop", *learning.DRILLING_FEATURES]
    rows = Inputs(spark, source_dir, as_of).window_rows(
        "curve_lateral", columns, section_on_bottom("curve_lateral") & _all_present(columns))
    return learning.rop_model(rows)


def on_bottom_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tell on-bottom readings from off-bottom ones by channels alone, evaluated on held-out wells."""
    columns = ["rsup", "rsub", *learning.DRILLING_FEATURES]
    rows = Inputs(spark, source_dir).stored_readings(columns, _all_present(columns))
    return learning.on_bottom_model(rows)


def bha_performance_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Four performance clusters of assembly runs by overall ROP, slide share and footage."""
    checkpoint_root(spark)
    elements = bha.bha_element_metrics(Inputs(spark, source_dir).table("bha_performance"))
    feats = {"overall_average_rop": "z_rop", "overall_sliding_percentage": "z_slide",
             "total_footage_drilled": "z_footage"}
    valid = elements.where(F.col("_id").isNotNull())
    for c in feats:
        valid = valid.where(F.col(c).isNotNull())
    points = valid.groupBy("_id").agg(
        F.min(F.struct(*[F.col(c) for c in feats])).alias("_p")).select(
        "_id", *[F.col(f"_p.{c}").alias(c) for c in feats])
    z = learning.standardize(points, feats).select("_id", *feats.values())
    return learning.kmeans_clusters(z, list(feats.values()), k).select(
        "_id", "cluster", "z_rop", "z_slide", "z_footage")


def channel_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each clean reading by how far its channels sit from its well's typical values."""
    rows = Inputs(spark, source_dir).stored_readings(ANOMALY_CHANNELS)
    return learning.robust_scores(rows, ANOMALY_CHANNELS)
