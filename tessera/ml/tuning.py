"""Choice of the rating model's settings, and its error on ratings it never saw.

The model is a factorisation of what user and movie means leave of a rating.  Settings are
compared on training pairs held back for the choice; the chosen ones are fitted again
on all training pairs.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml import recommend as rec
from tessera.ml.churn import split_parts
from tessera.operators.relational import attach_totals
from tessera.sources.tables import written

log = logging.getLogger(__name__)

#: Rank and regularisation of each setting tried.
SETTINGS = ((50, 1e-4), (10, 0.03), (10, 0.1), (10, 0.3), (20, 1.0))
#: Ratings at the overall mean that every user's and movie's own ratings are averaged with.
PRIOR_RATINGS = 5
FITS = 4


def _means(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Overall mean, and how far movies and users lie from it; few ratings count for less."""
    mean = pairs.agg(F.avg("rating").alias("mean"))
    left = attach_totals(pairs, mean).withColumn("left", F.col("rating") - F.col("mean"))

    def offset(name: str):
        return (F.sum("left") / (F.count("*") + PRIOR_RATINGS)).alias(name)

    movies = left.groupBy("movie_id").agg(offset("movie_offset"))
    users = left.join(movies, "movie_id").withColumn("left", F.col("left") - F.col("movie_offset")).groupBy("code").agg(
        offset("user_offset"))
    return mean, movies, users


def _expected(pairs: DataFrame, means: tuple) -> DataFrame:
    """Add ``mean`` and ``expected``, the rating that means alone predict; null where one is unknown."""
    mean, movies, users = means
    known = attach_totals(pairs, mean).join(movies, "movie_id", "left").join(users, "code", "left")
    return known.withColumn("expected", F.col("mean") + F.col("movie_offset") + F.col("user_offset"))


def _fit(expected: DataFrame, rank: int, reg: float) -> ALSModel:
    left = expected.select("code", "movie_id", (F.col("rating") - F.col("expected")).alias("rating"))
    return rec.fit_als(left, rank=rank, reg=reg)


def _predict(model: ALSModel, expected: DataFrame) -> DataFrame:
    """The model's score of each pair, or the mean where its user or movie is unknown."""
    scored = rec.predict_pairs(model, expected)
    known = F.col("expected").isNotNull() & ~F.isnan("prediction")
    return scored.withColumn("prediction", F.when(known, F.col("expected") + F.col("prediction")).otherwise(F.col("mean")))


def _rmse(column: str):
    return F.sqrt(F.avg((F.col("rating") - F.col(column)) ** 2))


def tune_recommender(ratings: DataFrame, folder: str, settings: tuple = SETTINGS) -> DataFrame:
    """Test pairs with the chosen model's ``prediction``, the ``baseline`` and both errors.

    A pair is a distinct user and movie with the mean of its ratings; 60 % are for training, of
    which a quarter is held back for the choice.  The model, its means and user dictionary and
    the error of every setting are saved in ``folder``.
    """
    spark = ratings.sparkSession
    dictionary = written(rec.user_dictionary(ratings), "users")
    pairs = ratings.groupBy("user", "movie_id").agg(F.avg("rating").alias("rating")).join(dictionary, "user")
    key = F.concat_ws(",", "user", "movie_id")
    pairs = written(split_parts(pairs.withColumn("key", key), "key"), "rated_pairs")
    train, test = pairs.where("part = 'train'").drop("part"), pairs.where("part = 'test'").drop("part")

    parts = split_parts(train, "key", seed=12, train_share=0.75)
    means = tuple(written(m, "means") for m in _means(parts.where("part = 'train'")))
    fitted = written(_expected(parts.where("part = 'train'"), means), "fitted")
    held = written(_expected(parts.where("part = 'test'"), means), "held")

    def error(rank: int, reg: float) -> tuple:
        return rank, reg, _predict(_fit(fitted, rank, reg), held).agg(_rmse("prediction")).first()[0]

    with ThreadPoolExecutor(FITS) as pool:
        errors = list(pool.map(inheritable_thread_target(spark)(error), *zip(*settings)))
    for rank, reg, rmse in errors:
        log.info("rank %d, regularisation %g: error %s on held-back pairs", rank, reg, rmse)
    spark.createDataFrame(errors, "rank int, reg double, rmse double").write.parquet(f"{folder}/errors")
    rank, reg, _ = min(errors, key=lambda e: (e[2] is None, e[2]))

    means = tuple(written(m, "means") for m in _means(train))
    model = _fit(_expected(train, means), rank, reg)
    rec.save_model(model, dictionary, folder)
    for name, table in zip(("mean", "movie_offsets", "user_offsets"), means):
        table.write.parquet(f"{folder}/{name}")
    scored = written(_predict(model, _expected(test, means)).select(
        "user", "movie_id", "rating", "prediction", F.col("mean").alias("baseline")), "predictions")
    return attach_totals(scored, scored.agg(_rmse("prediction").alias("rmse"), _rmse("baseline").alias("baseline_rmse")))
