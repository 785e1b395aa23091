"""Churn jobs over the ``accounts`` table."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import churn, metrics
from tessera.operators import relational
from tessera.session import new_path
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def _features(spark: SparkSession, base: str) -> DataFrame:
    return churn.churn_features(_accounts(spark, base))


def churn_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per churn value (NULL its own class) and in total."""
    return relational.class_counts(_accounts(spark, base), "churn")


def churn_features(spark: SparkSession, base: str) -> DataFrame:
    """Label, plan flag and the twelve churn features per usable account row."""
    return _features(spark, base).select("account_id", "label", *churn.FEATURES)


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable 60/40 split of the churn rows by a seeded hash of the account."""
    return churn.split_parts(_features(spark, base)).select("account_id", "part")


def _train_test(spark, base):
    parts = churn.split_parts(_features(spark, base))
    return parts.filter(F.col("part") == "train"), parts.filter(F.col("part") == "test")


def rebalance_churn(spark: SparkSession, base: str) -> DataFrame:
    """Training rows: every churner and about 17% of the others."""
    train, _ = _train_test(spark, base)
    return churn.rebalance(train).select("account_id", "label")


def _fit(spark, base):
    train, test = _train_test(spark, base)
    model, depth = churn.fit_churn_model(churn.rebalance(train))
    return model, depth, test


def churn_model(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated decision tree scored on the held-out accounts."""
    model, depth, test = _fit(spark, base)
    return churn.score(model, test).withColumn("depth", F.lit(depth).cast("int"))


def confusion_report(spark: SparkSession, base: str) -> DataFrame:
    """Confusion figures of the rule ``numcs >= 4`` predicts churn."""
    pred = _features(spark, base).withColumn("prediction", F.when(F.col("numcs") >= 4, 1.0).otherwise(0.0))
    return metrics.confusion_report(pred)


def binary_curves(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 per threshold of day minutes, with curve areas."""
    return metrics.binary_curves(_features(spark, base), score="tdmins")


def score_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Save the fitted churn pipeline, reload it and score the held-out accounts."""
    model, _, test = _fit(spark, base)
    path = new_path(spark, "churn_model")
    model.write().overwrite().save(path)
    return churn.score(PipelineModel.load(path), test)


def run_churn_analysis(spark: SparkSession, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Churn job: class counts, features, split, rebalance, cross-validated
    tree, held-out scores, confusion figures and curve areas.

    Reports are logged; the model and the predictions are written under
    ``out_dir`` and the predictions are returned from the written copy.
    """
    for row in relational.class_counts(accounts, "churn").collect():
        log.info("churn=%s: %d of %d", row["churn"], row["n"], row["total"])
    parts = churn.split_parts(churn.churn_features(accounts))
    train = churn.rebalance(parts.filter(F.col("part") == "train"))
    model, depth = churn.fit_churn_model(train)
    model.write().overwrite().save(f"{out_dir}/model")
    scored = churn.score(model, parts.filter(F.col("part") == "test"))
    flagged = scored.withColumn("flag", (F.col("prediction") == F.col("label")).cast("int"))
    flagged.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    result = spark.read.parquet(f"{out_dir}/predictions")
    log.info("confusion: %s", metrics.confusion_report(result).first().asDict())
    curves = metrics.binary_curves(result, score="probability")
    log.info("areas: %s", curves.select("auc_roc", "auc_pr").first().asDict())
    return result


def churn_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The churn job end to end over the accounts table."""
    return run_churn_analysis(spark, _accounts(spark, base), new_path(spark, "churn_job"))


CHURN_CLASS_COUNTS_SQL = """
SELECT churn, count(*) AS n, (SELECT count(*) FROM accounts) AS total FROM accounts GROUP BY churn
"""

CHURN_FEATURES_SQL = """
SELECT account_id,
  CAST(CASE churn WHEN 'True' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
  CAST(len AS DOUBLE) AS len,
  CAST(CASE lower(trim(intlplan)) WHEN 'yes' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS iplan,
  numvmail, tdmins, tdcalls, temins, tecalls, tnmins, tncalls, timins, ticalls, numcs
FROM accounts
WHERE churn IN ('True', 'False') AND lower(trim(intlplan)) IN ('yes', 'no')
  AND len IS NOT NULL AND numvmail IS NOT NULL AND tdmins IS NOT NULL AND tdcalls IS NOT NULL
  AND temins IS NOT NULL AND tecalls IS NOT NULL AND tnmins IS NOT NULL AND tncalls IS NOT NULL
  AND timins IS NOT NULL AND ticalls IS NOT NULL AND numcs IS NOT NULL
"""


def _hash_fraction_sql(seed, key):
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0"


TRAIN_TEST_SPLIT_SQL = f"""
SELECT account_id, CASE WHEN {_hash_fraction_sql(11, 'account_id')} < 0.6 THEN 'train' ELSE 'test' END AS part
FROM ({CHURN_FEATURES_SQL})
"""

REBALANCED_CHURN_SQL = f"""
SELECT account_id, label FROM ({CHURN_FEATURES_SQL})
WHERE {_hash_fraction_sql(11, 'account_id')} < 0.6
  AND (label = 1.0 OR {_hash_fraction_sql(36, 'account_id')} < 0.17)
"""

CONFUSION_REPORT_SQL = f"""
WITH p AS (SELECT label, CASE WHEN numcs >= 4 THEN 1.0 ELSE 0.0 END AS prediction FROM ({CHURN_FEATURES_SQL}))
SELECT count(*) AS total, count(*) FILTER (WHERE label = prediction) AS correct,
  count(*) FILTER (WHERE label <> prediction) AS wrong,
  (count(*) FILTER (WHERE label = prediction)) / count(*) AS accuracy,
  (count(*) FILTER (WHERE label <> prediction)) / count(*) AS error_rate,
  (count(*) FILTER (WHERE label = 1 AND prediction = 1)) / count(*) AS tp,
  (count(*) FILTER (WHERE label = 0 AND prediction = 0)) / count(*) AS tn,
  (count(*) FILTER (WHERE label = 0 AND prediction = 1)) / count(*) AS fp,
  (count(*) FILTER (WHERE label = 1 AND prediction = 0)) / count(*) AS fn
FROM p
"""

DAY_MINUTES_CURVES_SQL = f"""
WITH per AS (
  SELECT tdmins AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM ({CHURN_FEATURES_SQL}) GROUP BY tdmins
), cum AS (
  SELECT *, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per
), pts AS (
  SELECT threshold, tp / (tp + fp) AS precision, tp / P AS recall, fp / N AS fpr,
         (tp - pos) / P AS prev_recall, (fp - neg) / N AS prev_fpr,
         CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp) ELSE (tp - pos) / (tp - pos + fp - neg) END AS prev_precision
  FROM cum
), m AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    (fpr - prev_fpr) * (recall + prev_recall) / 2 AS roc, (recall - prev_recall) * (precision + prev_precision) / 2 AS pr
  FROM pts
)
SELECT threshold, precision, recall, f1, sum(roc) OVER () AS auc_roc, sum(pr) OVER () AS auc_pr FROM m
"""
