"""Models learned from the rig record and the assembly documents, trained with Spark ML.

Training and scoring run distributed: feature assembly, tree ensembles and
k-means are Spark ML estimators over DataFrames.  Only model parameters
(trees, k centroids) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boreline.session import materialize

DRILLING_FEATURES = ["wt_on_bit", "rotary", "diff_press", "pressure", "pump_rate", "ctor"]
TRAINING_ROWS = 500_000  # of one task


def held_out(well: str = "well_info_id", modulus: int = 5, remainder: int = 1):
    """Wells whose id leaves ``remainder`` modulo ``modulus`` are held out for testing."""
    return (F.col(well) % modulus) == remainder


def spread(rows: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """The same rows in tasks of about ``most`` at most; unchanged where they are that small already.

    Tree training holds each task's rows in memory, many times larger than they are stored.
    """
    tasks = -(-rows.count() // most)
    return rows.repartition(tasks) if tasks > rows.rdd.getNumPartitions() else rows


def _scored(estimator, assembler: VectorAssembler, train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows with a prediction; none if there is nothing to learn from."""
    test = assembler.transform(test)
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(None).cast("double")).limit(0)
    return estimator.fit(assembler.transform(spread(train))).transform(test)


def rop_model(rows: DataFrame, features=DRILLING_FEATURES, seed: int = 7) -> DataFrame:
    """Fit ROP from the drilling channels on training wells; score held-out wells.

    Returns per test well its row count, the model's mean absolute error and
    that of predicting the training wells' mean ROP.
    """
    data = rows.select("well_info_id", "rop", *features)
    train = data.where(~held_out())
    test = data.where(held_out())
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # Absolute loss fits the conditional median, which is what mean absolute
    # error rewards, and keeps no-data readings from pulling the trees.
    trees = GBTRegressor(featuresCol="features", labelCol="rop", lossType="absolute", maxIter=40, maxDepth=5, seed=seed)
    mean_rop = train.agg(F.avg("rop")).first()[0]
    scored = _scored(trees, assembler, train, test)
    return scored.groupBy("well_info_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("prediction") - F.col("rop"))).alias("mae"),
        F.avg(F.abs(F.lit(mean_rop) - F.col("rop"))).alias("baseline_mae"))


def on_bottom_model(rows: DataFrame, features=DRILLING_FEATURES, seed: int = 7) -> DataFrame:
    """Classify on-bottom readings from the drilling channels; score held-out wells."""
    label = ((F.col("rsup") == 1) & F.col("rsub").isin(1.0, 2.0)).cast("double")
    data = rows.select("well_info_id", label.alias("label"), *features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    trees = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, seed=seed)
    scored = _scored(trees, assembler, data.where(~held_out()), data.where(held_out()))
    return scored.groupBy("well_info_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def standardize(points: DataFrame, columns: dict[str, str]) -> DataFrame:
    """z-scores by mean and population standard deviation; 0 where a feature is constant."""
    stats = points.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                       *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns]).first()
    out = points
    for c, z in columns.items():
        m, s = stats[f"_m_{c}"], stats[f"_s_{c}"]
        out = out.withColumn(z, F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def _distance(center: list[float], cols: list[str]):
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center))


def _nearest(centers: list[list[float]], cols: list[str]):
    """Index of the nearest centre as a column expression, ties to the lower index."""
    dists = [_distance(center, cols) for center in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")


def kmeans_clusters(points: DataFrame, cols: list[str], k: int = 4, seed: int = 11,
                    max_rounds: int = 1000) -> DataFrame:
    """k-means assignment whose centroids are the means of their points.

    Spark ML's k-means gives the start.  Rounds then move each centroid to the
    mean of its points until no point changes its cluster.  A centroid without
    points moves to the point furthest from its own one, so no cluster stays
    empty unless there are fewer different points than clusters.  Only k
    centroids move to the driver.  Raises if points still move after
    ``max_rounds``.  No points give no rows.
    """
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(assembler.transform(points))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = materialize(points.withColumn("cluster", _nearest(centers, cols)), "clusters")
    for _ in range(max_rounds):
        means = {r["cluster"]: [r[c] for c in cols]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
        empty = [i for i in range(k) if i not in means]
        if empty:
            apart = F.array_min(F.array(*[_distance(m, cols) for m in means.values()])).alias("_apart")
            far = points.select(*cols, apart).where("_apart > 0").distinct().orderBy(F.desc("_apart"), *cols).limit(len(empty))
            means |= {i: [r[c] for c in cols] for i, r in zip(empty, far.collect())}
        centers = [means.get(i, [float("inf")] * len(cols)) for i in range(k)]
        moved = materialize(assigned.withColumnRenamed("cluster", "_was").withColumn("cluster", _nearest(centers, cols)),
                            "clusters")
        assigned = moved.drop("_was")
        if moved.where(F.col("cluster") != F.col("_was")).isEmpty():
            return assigned
    raise RuntimeError(f"points still change clusters after {max_rounds} rounds")


def robust_scores(rows: DataFrame, channels, accuracy: int = 1000) -> DataFrame:
    """Per reading, how far its channels sit from the well's typical values.

    Each channel is scaled by the well's median and median absolute
    deviation (approximate, from mergeable sketches); the score is the root
    mean square of the scaled values, and the channel with the largest one
    is named.
    """
    med = rows.groupBy("well_info_id").agg(
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"_med_{c}") for c in channels])
    med = materialize(med, "medians")  # a row per well: its real size lets Spark broadcast it
    dev = rows.join(med, "well_info_id")
    mad = dev.groupBy("well_info_id").agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"_med_{c}")), 0.5, accuracy).alias(f"_mad_{c}")
          for c in channels])
    scaled = dev.join(materialize(mad, "deviations"), "well_info_id")
    zs = []
    for c in channels:
        z = F.when(F.col(f"_mad_{c}") > 0,
                   (F.col(c) - F.col(f"_med_{c}")) / (1.4826 * F.col(f"_mad_{c}"))).otherwise(F.lit(0.0))
        scaled = scaled.withColumn(f"z_{c}", F.coalesce(z, F.lit(0.0)))
        zs.append(f"z_{c}")
    score = F.sqrt(sum(F.col(z) * F.col(z) for z in zs) / len(zs))
    top = F.lit(channels[0])
    top_val = F.abs(F.col(zs[0]))
    for c, z in zip(channels[1:], zs[1:]):
        top = F.when(F.abs(F.col(z)) > top_val, F.lit(c)).otherwise(top)
        top_val = F.greatest(top_val, F.abs(F.col(z)))
    return scaled.select("well_info_id", "timepoint", score.alias("score"), top.alias("top_channel"),
                         *zs)
