"""Classifiers and clustering over fixed-length vectors (``pyspark.ml``)."""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_fraction
from tessera.operators.relational import attach_totals

log = logging.getLogger(__name__)


def usable_vectors(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Rows whose vector is non-null and of the most common length.

    Vectors with a null component are not usable.  The length histogram is a
    grouped count over all non-null vectors; the winning length (ties to the
    greater) is a one-row table joined back by broadcast.
    """
    sized = df.filter(F.col(col).isNotNull()).withColumn("_len", F.size(col))
    top = (sized.groupBy("_len").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("_len").desc()).limit(1).select("_len"))
    whole = sized.filter(~F.exists(col, lambda x: x.isNull()))
    return whole.join(F.broadcast(top), "_len").drop("_len")


def binary_rows(df: DataFrame, key: str = "vec_id", seed: int = 11, train_share: float = 0.6) -> DataFrame:
    """Two-class rows (``label01`` = label < 5) with a repeatable key-hash split."""
    rows = usable_vectors(df).filter(F.col("label").isNotNull())
    return rows.select(
        key, F.when(F.col("label") < 5, 1.0).otherwise(0.0).alias("label01"),
        array_to_vector(F.col("embedding").cast("array<double>")).alias("features"),
        F.when(hash_fraction(seed, F.col(key)) < train_share, "train").otherwise("test").alias("part"),
    )


def _split(rows):
    return rows.filter(F.col("part") == "train"), rows.filter(F.col("part") == "test")


def _with_share(pred: DataFrame, name: str, expr) -> DataFrame:
    return attach_totals(pred, pred.agg(F.avg(expr.cast("double")).alias(name)))


def tree_classify(rows: DataFrame, depth: int = 5, bins: int = 32) -> DataFrame:
    """Gini decision tree; test rows with prediction and the test error."""
    train, test = _split(rows)
    model = DecisionTreeClassifier(labelCol="label01", featuresCol="features", maxDepth=depth,
                                   maxBins=bins, impurity="gini", seed=3).fit(train)
    log.info("tree:\n%s", model.toDebugString)
    pred = model.transform(test).select("vec_id", "label01", "prediction")
    return _with_share(pred, "test_error", F.col("label01") != F.col("prediction"))


def bucket_counts(rows: DataFrame, col: str = "embedding", levels: int = 10) -> DataFrame:
    """Each component as a count 0..levels-1 from its range over all rows.

    ``floor(levels * (x - lo) / (hi - lo))`` clipped, 0 where ``hi = lo``.
    Component ranges are one grouped aggregate per component index, folded
    into one row of arrays (bounded by the vector length) and broadcast.
    """
    comps = rows.select(F.posexplode(col).alias("_i", "_x"))
    ranges = comps.groupBy("_i").agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    folded = ranges.agg(F.array_sort(F.collect_list(F.struct("_i", "lo", "hi"))).alias("_r"))
    joined = attach_totals(rows, folded)

    def one(x, i):
        r = F.get(F.col("_r"), i)
        lo, hi = r["lo"].cast("double"), r["hi"].cast("double")
        v = F.floor(F.lit(levels) * (x.cast("double") - lo) / (hi - lo))
        return F.when(hi == lo, F.lit(0.0)).otherwise(F.least(F.greatest(v, F.lit(0)), F.lit(levels - 1)).cast("double"))

    return joined.withColumn("counts", F.transform(col, one)).drop("_r")


def naive_bayes_classify(df: DataFrame, key: str = "vec_id") -> DataFrame:
    """Multinomial naive Bayes (smoothing 1.0) on bucketed component counts."""
    rows = usable_vectors(df).filter(F.col("label").isNotNull())
    rows = bucket_counts(rows)
    rows = rows.select(
        key, F.when(F.col("label") < 5, 1.0).otherwise(0.0).alias("label01"),
        array_to_vector("counts").alias("features"),
        F.when(hash_fraction(11, F.col(key)) < 0.6, "train").otherwise("test").alias("part"))
    train, test = _split(rows)
    model = NaiveBayes(labelCol="label01", featuresCol="features", smoothing=1.0, modelType="multinomial").fit(train)
    pred = model.transform(test).select(key, "label01", "prediction")
    return _with_share(pred, "accuracy", F.col("label01") == F.col("prediction"))


def svm_classify(rows: DataFrame, max_iter: int = 100) -> DataFrame:
    """Linear SVM (hinge loss); test rows with prediction, margin and accuracy."""
    train, test = _split(rows)
    model = LinearSVC(labelCol="label01", featuresCol="features", maxIter=max_iter).fit(train)
    pred = model.transform(test).select(
        "vec_id", "label01", "prediction", F.get(vector_to_array("rawPrediction"), 1).alias("margin"))
    return _with_share(pred, "accuracy", F.col("label01") == F.col("prediction"))


def kmeans_fit(df: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1) -> tuple[KMeansModel, DataFrame]:
    """Fit k-means on usable vectors; returns the model and the feature rows."""
    rows = usable_vectors(df).select("vec_id", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(rows)
    log.info("centres: %s", [c.tolist() for c in model.clusterCenters()])
    return model, rows


def assign_clusters(model: KMeansModel, rows: DataFrame) -> DataFrame:
    """Nearest centre for every row, with the squared distance to it and the
    total cost.  Centres are a k-row table joined by broadcast."""
    spark = rows.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>")
    pred = model.transform(rows).withColumn("cluster", F.col("prediction").cast("int"))
    joined = pred.join(F.broadcast(centres), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)
    out = joined.select("vec_id", "cluster", dist.alias("dist"))
    return attach_totals(out, out.agg(F.sum("dist").alias("cost")))


def frequent_itemsets(baskets: DataFrame, items: str = "items", min_support: float = 0.4,
                      partitions: int | None = None) -> DataFrame:
    """Frequent itemsets (items sorted) with their basket counts; no rules."""
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets.select(F.array_distinct(items).alias(items)))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
