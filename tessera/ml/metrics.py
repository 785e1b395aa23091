"""Classifier metrics computed as distributed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import attach_totals


def confusion_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Total, correct, wrong, accuracy, error rate and the four cells as shares
    of all rows, in one aggregation pass (churn = 1 is the positive class)."""
    l, p = F.col(label), F.col(prediction)
    agg = pred.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(l == p).alias("correct"),
        F.count_if(l != p).alias("wrong"),
        F.count_if((l == 1) & (p == 1)).alias("_tp"),
        F.count_if((l == 0) & (p == 0)).alias("_tn"),
        F.count_if((l == 0) & (p == 1)).alias("_fp"),
        F.count_if((l == 1) & (p == 0)).alias("_fn"),
    )
    t = F.col("total")
    return agg.select(
        "total", "correct", "wrong",
        F.try_divide("correct", t).alias("accuracy"),
        F.try_divide("wrong", t).alias("error_rate"),
        *[F.try_divide(F.col(f"_{c}"), t).alias(c) for c in ("tp", "tn", "fp", "fn")],
    )


def binary_curves(scored: DataFrame, score: str = "score", label: str = "label",
                  buckets: int | None = None) -> DataFrame:
    """Precision, recall and F1 at every distinct score, with ROC and PR areas.

    Rows with score >= threshold are predicted positive.  The cumulative
    counts over descending thresholds are a distributed prefix sum: distinct
    scores are cut into ``buckets`` ranges at approximate quantiles, each
    range is summed by a window partitioned by range, and the ranges' own
    totals (``buckets`` rows) give each range's starting offset.  No step
    moves all thresholds into one partition.

    ``auc_roc`` is the trapezoid area under (FPR, recall) from (0, 0) to
    (1, 1); ``auc_pr`` under (recall, precision) starting at (0, precision of
    the highest threshold).
    """
    s = scored.filter(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("threshold"), F.col(label).cast("double").alias("_l"))
    per = s.groupBy("threshold").agg(
        F.count_if(F.col("_l") == 1).alias("_pos"), F.count_if(F.col("_l") != 1).alias("_neg"))
    per = per.persist()
    if buckets is None:
        buckets = max(16, int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(per.approxQuantile("threshold", probs, 0.001)), reverse=True)
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda x: x > F.col("threshold"))) \
        if bounds else F.lit(0)
    per = per.withColumn("_b", bucket)
    w = Window.partitionBy("_b").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    within = per.withColumn("_cp", F.sum("_pos").over(w)).withColumn("_cn", F.sum("_neg").over(w))
    sizes = per.groupBy("_b").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_b",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(Window.partitionBy()).alias("_P"),
        F.sum("_bn").over(Window.partitionBy()).alias("_N"),
    )
    cum = within.join(F.broadcast(offsets), "_b")
    tp = F.col("_op") + F.col("_cp")
    fp = F.col("_on") + F.col("_cn")
    ptp = tp - F.col("_pos")
    pfp = fp - F.col("_neg")
    P, N = F.col("_P"), F.col("_N")
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, P)
    prev_recall = F.try_divide(ptp, P)
    prev_precision = F.when(ptp + pfp == 0, precision).otherwise(F.try_divide(ptp, ptp + pfp))
    fpr, prev_fpr = F.try_divide(fp, N), F.try_divide(pfp, N)
    pts = cum.select(
        "threshold",
        precision.alias("precision"),
        recall.alias("recall"),
        ((fpr - prev_fpr) * (recall + prev_recall) / 2).alias("_roc"),
        ((recall - prev_recall) * (precision + prev_precision) / 2).alias("_pr"),
    )
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    pts = pts.withColumn("f1", f1)
    areas = pts.agg(F.sum("_roc").alias("auc_roc"), F.sum("_pr").alias("auc_pr"))
    return attach_totals(pts, areas).select("threshold", "precision", "recall", "f1", "auc_roc", "auc_pr")


def area_under_roc(scored: DataFrame, score: str, label: str = "label") -> float:
    """Area under the ROC curve of a score (ties share a trapezoid)."""
    return binary_curves(scored, score, label).select("auc_roc").first()[0]
