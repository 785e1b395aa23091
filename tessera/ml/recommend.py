"""Rating preparation and matrix-factorisation recommendations (``pyspark.ml`` ALS).

User ids are text; ALS needs integers, so users get dense codes from a
dictionary table (:func:`tessera.operators.relational.encode_ids`) that is
saved beside the model.  No id map is ever held on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import attach_totals, encode_ids, next_ids
from tessera.session import ship_package
from tessera.streaming.jobs import path_exists

NEUTRAL_RATING = 3.0
#: Greatest size of the movies' factors that every task may hold.
ITEM_BYTES = 128 << 20


def prepare_ratings(lines: DataFrame, col: str = "line") -> DataFrame:
    """``user,movie,rating`` lines to typed triples; rating -1 becomes 3.

    Lines need exactly 3 comma fields, a non-empty user and integer movie id
    and rating after trimming; other lines are dropped.
    """
    parts = F.split(F.col(col), ",", -1)
    f = [F.trim(F.get(parts, i)) for i in range(3)]
    movie = F.when(f[1].rlike(r"^[+-]?[0-9]+$"), f[1].try_cast("int"))
    rating = F.when(f[2].rlike(r"^[+-]?[0-9]+$"), f[2].try_cast("int"))
    typed = lines.select(
        F.size(parts).alias("_n"), f[0].alias("user"), movie.alias("movie_id"), rating.alias("_r"))
    kept = typed.filter((F.col("_n") == 3) & (F.col("user") != "") & F.col("movie_id").isNotNull()
                        & F.col("_r").isNotNull())
    return kept.select(
        "user", "movie_id",
        F.when(F.col("_r") == -1, F.lit(NEUTRAL_RATING)).otherwise(F.col("_r").cast("double")).alias("rating"),
    )


def user_dictionary(ratings: DataFrame) -> DataFrame:
    """Dense, repeatable integer code per distinct user text."""
    return encode_ids(ratings, "user", "code")


def saved_user_dictionary(ratings: DataFrame, path: str) -> DataFrame:
    """The user dictionary stored at ``path``, after giving codes to the users it lacks.

    A saved code never changes, so factors of earlier fits and later ones agree on
    their users; only rows of new users are written.
    """
    spark = ratings.sparkSession
    known = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], "user string, code int")
    next_ids(ratings, "user", known).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def extend_user_dictionary(ratings: DataFrame, path: str, run: int) -> DataFrame:
    """``user, code, run``: the dictionary at ``path`` with codes for the users that runs before ``run`` lack.

    New codes follow the earlier ones and are stored under their run, so repeating a run
    gives its users the same codes again.
    """
    spark = ratings.sparkSession
    schema = "user string, code int, run int"
    known = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    next_ids(ratings, "user", known.where(F.col("run") < run)).write.mode("overwrite").parquet(f"{path}/run={run}")
    return spark.read.schema(schema).parquet(path).where(F.col("run") <= run)


def encode_ratings(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Ratings with the user's integer ``code``."""
    return ratings.join(dictionary, "user")


def fit_als(coded: DataFrame, rank: int = 50, max_iter: int = 10, reg: float = 1e-4,
            implicit: bool = False, alpha: float = 1.0, seed: int = 42) -> ALSModel:
    """Fit ALS on ``code``, ``movie_id``, ``rating``.

    Lineage is cut every few iterations when the session has a checkpoint
    folder, so long fits do not grow an unbounded plan.
    """
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, alpha=alpha,
              userCol="code", itemCol="movie_id", ratingCol="rating", coldStartStrategy="nan",
              seed=seed, checkpointInterval=5, nonnegative=False)
    return als.fit(coded)


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Model score for each (code, movie_id) pair."""
    return model.transform(pairs)


def rated_pairs(coded: DataFrame) -> DataFrame:
    """One row per distinct (user, movie) with the mean of its ratings."""
    return coded.groupBy("user", "code", "movie_id").agg(F.avg("rating").alias("rating"))


def best_items(users: np.ndarray, items: np.ndarray, k: int, block: int = 256) -> tuple[np.ndarray, np.ndarray, int]:
    """For each row of ``users`` the ``k`` rows of ``items`` with the greatest dot products, best first.

    ``items`` must be in descending order of length.  No product can exceed the product of
    the two lengths, so a user's search ends at the first block whose longest item
    cannot beat the worst of the ``k`` found so far.  Also returns how many products
    were computed.
    """
    k = min(k, len(items))
    lengths, reach = np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1)
    best = np.full((len(users), k), -np.inf)
    rows = np.zeros((len(users), k), np.int64)
    active, computed = np.arange(len(users)), 0
    for low in range(0, len(items), block):
        active = active[best[active, -1] <= reach[active] * lengths[low] * (1 + 1e-9)]
        if not len(active):
            break
        part = items[low:low + block]
        scores = np.hstack([best[active], users[active] @ part.T])
        found = np.hstack([rows[active], np.broadcast_to(np.arange(low, low + len(part)), (len(active), len(part)))])
        computed += len(active) * len(part)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best[active], rows[active] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
    return rows, best, computed


def _factor_rows(features: pa.Array, rank: int) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), rank)


def top_k(model: ALSModel, dictionary: DataFrame, k: int = 5, users: DataFrame | None = None) -> DataFrame:
    """The ``k`` best-scored movies per user, ranked 1..k (rated ones included).

    Where the movies' factors take at most ``ITEM_BYTES``, every task holds them and
    searches them for its users with :func:`best_items`.  For a larger catalogue Spark's own
    blockwise product of all users and movies is used; both give the same rows.
    """
    spark = dictionary.sparkSession
    if model.itemFactors.count() * model.rank * 4 > ITEM_BYTES:
        recs = model.recommendForAllUsers(k) if users is None else model.recommendForUserSubset(users.select("code"), k)
        found = recs.select("code", F.posexplode("recommendations").alias("_p", "_r")).select(
            "code", (F.col("_p") + 1).cast("int").alias("rank"),
            F.col("_r.movie_id").alias("movie_id"), F.col("_r.rating").cast("double").alias("score"))
        return found.join(dictionary, "code").drop("code")
    catalogue, rank = model.itemFactors.orderBy("id").toArrow().combine_chunks(), model.rank
    items = _factor_rows(catalogue.column("features").combine_chunks(), rank)
    order = np.argsort(-np.linalg.norm(items, axis=1), kind="stable")
    held = spark.sparkContext.broadcast((catalogue.column("id").to_numpy()[order], items[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = held.value
        for batch in batches:
            rows, scores, _ = best_items(_factor_rows(batch.column("features"), rank), items, k)
            found = rows.shape[1]
            yield pa.RecordBatch.from_pydict({
                "code": np.repeat(batch.column("id").to_numpy(), found), "movie_id": ids[rows].ravel(),
                "rank": np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows)), "score": scores.ravel()})

    ship_package(spark)
    factors = model.userFactors
    if users is not None:
        factors = factors.join(users.select(F.col("code").alias("id")), "id", "left_semi")
    found = factors.mapInArrow(run, "code int, movie_id int, rank int, score double")
    return found.join(dictionary, "code").drop("code")


def cosine_to_one(factors: DataFrame, target: DataFrame, id_col: str = "id") -> DataFrame:
    """Cosine of one row's factor vector with every row's (itself included).

    ``target`` is a one-row table holding the chosen ``id_col``.  Its vector
    is fetched by a semi join and broadcast to the scan; the dot product and
    norms are array expressions, NULL when a norm is zero.
    """
    target = factors.join(target.select(id_col), id_col, "left_semi").select(F.col("features").alias("_t"))
    joined = attach_totals(factors, target)
    dot = F.aggregate(F.zip_with("features", "_t", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    n1 = F.sqrt(F.aggregate(F.transform("features", lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x))
    n2 = F.sqrt(F.aggregate(F.transform("_t", lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x))
    cos = F.when((n1 == 0) | (n2 == 0), F.lit(None)).otherwise(dot / (n1 * n2))
    return joined.select(F.col(id_col), cos.cast("double").alias("cosine"))


def save_model(model: ALSModel, dictionary: DataFrame, path: str) -> None:
    """Save the factorisation and its user dictionary together."""
    model.write().overwrite().save(f"{path}/als")
    dictionary.write.mode("overwrite").parquet(f"{path}/users")


def load_model(spark, path: str):
    """The saved factorisation and its user dictionary."""
    return ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users")


def rating_error(actual: DataFrame, predicted: DataFrame | None = None) -> DataFrame:
    """Matched pairs, MSE and RMSE of ``prediction`` against ``rating``.

    Every actual row whose (code, movie_id) is predicted counts once
    (repeated rating rows included); NaN scores of unknown pairs are skipped.
    Without ``predicted``, the ``actual`` rows already hold their ``prediction``.
    """
    m = actual if predicted is None else actual.join(predicted.select("code", "movie_id", "prediction"), ["code", "movie_id"])
    m = m.filter(~F.isnan("prediction"))
    err = (F.col("rating") - F.col("prediction")) ** 2
    return m.agg(F.count(F.lit(1)).alias("pairs"), F.avg(err).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))
