"""Vector model jobs over ``sample_vectors`` and ``embeddings``, and frequent event sets over the clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import vectors
from tessera.operators import logs
from tessera.sources.tables import read_table


def _embeddings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "embeddings")


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sample_vectors")


def tree_classify(spark: SparkSession, base: str) -> DataFrame:
    """Two-class Gini tree (depth 5, 32 bins) with test error."""
    return vectors.tree_classify(vectors.binary_rows(_labelled(spark, base)))


def naive_bayes_classify(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial naive Bayes on bucketed components, with test accuracy."""
    return vectors.naive_bayes_classify(_labelled(spark, base))


def svm_classify(spark: SparkSession, base: str) -> DataFrame:
    """Linear SVM (100 iterations) with margins and test accuracy."""
    return vectors.svm_classify(vectors.binary_rows(_labelled(spark, base)))


def kmeans_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Two-cluster k-means: cluster, squared distance and total cost per row."""
    model, rows = vectors.kmeans_fit(_embeddings(spark, base))
    return vectors.assign_clusters(model, rows)


def event_baskets(clicks: DataFrame) -> DataFrame:
    """Distinct events per logged-in app user and UTC day of the click."""
    kept = clicks.filter(F.col("app_user_id") != "")
    return kept.groupBy("app_user_id", F.substring("time", 1, 10).alias("day")).agg(
        F.collect_set("event").alias("items"))


def frequent_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Event sets done by at least 40% of user-days, with their counts."""
    clicks = logs.clean_log(read_table(spark, base, "log_lines"))
    return vectors.frequent_itemsets(event_baskets(clicks), min_support=0.4)
