"""Churn model: features, repeatable split and sample, cross-validated tree.

Churn is always the positive class (label 1.0); the split and the
rebalancing sample are thresholds on a seeded MD5 of the account id, so they
repeat across runs and partitionings.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_fraction

log = logging.getLogger(__name__)

# The twelve churn features, in model order.
FEATURES = ("len", "iplan", "numvmail", "tdmins", "tdcalls", "temins", "tecalls",
            "tnmins", "tncalls", "timins", "ticalls", "numcs")
# Account measures read as doubles.
MEASURES = ("numvmail", "tdmins", "tdcalls", "tdcharge", "temins", "tecalls", "techarge",
            "tnmins", "tncalls", "tncharge", "timins", "ticalls", "ticharge", "numcs")
ACCOUNT_SCHEMA = (
    "account_id bigint, state string, len int, acode string, intlplan string, vplan string, "
    + ", ".join(f"{m} double" for m in MEASURES) + ", churn string"
)


def churn_features(accounts: DataFrame) -> DataFrame:
    """Label, plan flag and the twelve features as doubles, one row per usable account row.

    Rows whose churn is not ``True``/``False``, whose plan is not yes/no after
    trimming and lower-casing, or with any NULL feature are dropped.
    """
    plan = F.lower(F.trim(F.col("intlplan")))
    df = accounts.select(
        "account_id",
        F.when(F.col("churn") == "True", 1.0).when(F.col("churn") == "False", 0.0).alias("label"),
        F.col("len").cast("double").alias("len"),
        F.when(plan == "yes", 1.0).when(plan == "no", 0.0).alias("iplan"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES if c not in ("len", "iplan")],
    )
    return df.dropna(subset=["label", *FEATURES])


def split_parts(df: DataFrame, key: str = "account_id", seed: int = 11, train_share: float = 0.6) -> DataFrame:
    """Add ``part``: ``train`` when the key's seeded hash fraction is below the share."""
    frac = hash_fraction(seed, F.col(key))
    return df.withColumn("part", F.when(frac < train_share, "train").otherwise("test"))


def rebalance(df: DataFrame, key: str = "account_id", label: str = "label",
              keep_negative: float = 0.17, seed: int = 36) -> DataFrame:
    """Keep every positive row and a repeatable share of the negative rows."""
    frac = hash_fraction(seed, F.col(key))
    return df.filter((F.col(label) == 1.0) | (frac < keep_negative))


def churn_pipeline(depth: int = 5) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=depth, seed=7)
    return Pipeline(stages=[assembler, tree])


def fit_churn_model(train: DataFrame, depths=range(2, 8), folds: int = 3, seed: int = 5):
    """Cross-validate tree depth on area under ROC of the churn probability.

    Returns the refitted best pipeline and its depth.  The training rows are
    cached for the fold fits and released afterwards.
    """
    pipe = churn_pipeline()
    tree = pipe.getStages()[1]
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=seed, parallelism=4)
    train = train.persist()
    try:
        model = cv.fit(train)
    finally:
        train.unpersist()
    best: PipelineModel = model.bestModel
    depth = best.stages[-1].getOrDefault("maxDepth")
    log.info("chosen depth %d; tree:\n%s", depth, best.stages[-1].toDebugString)
    return best, depth


def score(model: PipelineModel, df: DataFrame, keep=("account_id", "label")) -> DataFrame:
    """Prediction and churn probability for each row."""
    out = model.transform(df)
    return out.select(*keep, F.col("prediction"),
                      F.get(vector_to_array(F.col("probability")), 1).alias("probability"))
