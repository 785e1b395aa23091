"""Review sentiment: hashed TF-IDF features and multinomial naive Bayes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_fraction


def sentiment_pipeline(num_features: int, smoothing: float = 1.0) -> Pipeline:
    """Hashed term counts, IDF weights (fitted on the training rows) and naive Bayes.

    Vectors stay sparse end to end.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def train_and_score(rows: DataFrame, key: str = "review_id", seed: int = 7, train_share: float = 0.7,
                    num_features: int | None = None) -> tuple[PipelineModel, DataFrame]:
    """Split by a seeded key hash, fit on the training part, score the rest.

    Without ``num_features`` the terms get at least twice as many slots as the
    training rows have distinct tokens: few collisions, and no empty slots
    whose smoothing would drown the counts.  Returns the model and the test rows
    with ``label`` and ``prediction``.
    """
    frac = hash_fraction(seed, F.col(key))
    train = rows.filter(frac < train_share)
    test = rows.filter(frac >= train_share)
    if num_features is None:
        tokens = train.select(F.explode("tokens").alias("t")).distinct().count()
        num_features = 1 << max(2 * tokens - 1, 1).bit_length()
    model = sentiment_pipeline(num_features).fit(train)
    return model, model.transform(test).select(key, "label", "prediction")


def accuracy(predicted: DataFrame) -> DataFrame:
    """Share of rows whose prediction is their label, as a table of one row."""
    return predicted.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def label_texts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` for their ``tokens``; NULL where there are none."""
    predicted = F.when(F.size("tokens") > 0, F.col("prediction"))
    return model.transform(rows).select(*rows.columns, predicted.alias("prediction"))
