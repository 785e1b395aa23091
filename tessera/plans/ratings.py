"""Rating and recommendation jobs over ``rating_lines`` and ``movies``."""

from __future__ import annotations

import itertools
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import recommend as rec
from tessera.ml import tuning
from tessera.operators import movies, relational
from tessera.operators.reviews import filter_field_count
from tessera.session import new_path
from tessera.sources.tables import read_table, written

log = logging.getLogger(__name__)

CHOSEN_USERS = ("night_owl_reader", "amber_00000000", "nobody")
# Factorisation grid: ranks, regularisations and implicit confidences.
GRID_RANKS = (10, 50)
GRID_REGS = (1.0, 0.01, 0.0001)
GRID_ALPHAS = (1.0, 40.0)
#: Fits of a grid that run side by side; one alone leaves executors idle between its many small jobs.
GRID_FITS = 4


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return rec.prepare_ratings(read_table(spark, base, "rating_lines"))


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies")


def prepare_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Typed (user, movie_id, rating) triples; rating -1 becomes 3."""
    return _ratings(spark, base)


def encode_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense, repeatable integer code per distinct rating user, saved where a model's users are."""
    return rec.saved_user_dictionary(_ratings(spark, base), f"{new_path(spark, 'als_model')}/users")


def rating_id_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, population deviation, min and max of user codes and movie ids."""
    ratings = _ratings(spark, base)
    codes = relational.numeric_profile(rec.user_dictionary(ratings), "code", "user_code")
    movies = relational.numeric_profile(ratings, "movie_id", "movie_id")
    return codes.unionByName(movies)


def ratings_with_movies(spark: SparkSession, base: str) -> DataFrame:
    """Every prepared rating with its movie's title and score (NULLs if unknown)."""
    movies = _movies(spark, base).select("movie_id", "title", "score")
    return relational.left_join_padded(_ratings(spark, base), movies, "movie_id").select(
        "user", "movie_id", "rating", "title", "score")


def movie_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue with each movie's ratings, reviews, page rating and comments."""
    reviews = filter_field_count(read_table(spark, base, "review_lines"))
    pages = read_table(spark, base, "review_pages")
    return movies.movie_scorecard(_movies(spark, base), _ratings(spark, base), reviews, pages)


def user_history(spark: SparkSession, base: str, users=CHOSEN_USERS) -> DataFrame:
    """Distinct titles rated by the chosen users."""
    return relational.distinct_titles_of(_ratings(spark, base), list(users), _movies(spark, base))


def _fit(spark, base, **kw):
    ratings = _ratings(spark, base)
    dictionary = rec.user_dictionary(ratings).persist()
    coded = rec.encode_ratings(ratings, dictionary).persist()
    model = rec.fit_als(coded, **kw)
    return ratings, dictionary, coded, model


def als_train(spark: SparkSession, base: str) -> DataFrame:
    """Explicit factorisation (rank 50, 10 iterations, reg 1e-4) and its fitted
    scores on every rated (user, movie) pair; the model is saved with its
    user dictionary."""
    _, dictionary, coded, model = _fit(spark, base)
    rec.save_model(model, dictionary, new_path(spark, "als_model"))
    pairs = rec.rated_pairs(coded)
    return rec.predict_pairs(model, pairs).select("user", "movie_id", "rating", "prediction")


def recommend_top5(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Top five movies per user with titles ('' if unknown)."""
    _, dictionary, _, model = _fit(spark, base)
    top = rec.top_k(model, dictionary, k)
    titled = relational.lookup_titles(top, _movies(spark, base), "movie_id")
    return titled.select("user", "rank", "movie_id", "title", "score")


def export_ranked_lists(spark: SparkSession, base: str) -> DataFrame:
    """One line per user, ``user:title1,...,title5``, sorted by user and written as text."""
    return _write_lines(recommend_top5(spark, base), new_path(spark, "ranked_lists"))


def _write_lines(top: DataFrame, path: str) -> DataFrame:
    """Write the ranked lines of ``top`` as text to ``path`` and return them by user."""
    # scoring every user against every movie is the costly part, so it is done once
    lines = written(relational.export_ranked_lists(top), "ranked_lines").orderBy("user")
    lines.select("line").write.mode("overwrite").text(path)
    return lines


def export_ranked_tuples(spark: SparkSession, base: str) -> DataFrame:
    """One line per user, ``(user,id:title,...)`` in rank order, sorted by user."""
    top = recommend_top5(spark, base)
    return relational.export_ranked_lists(top, style=1, item_id="movie_id")


def rating_error(spark: SparkSession, base: str) -> DataFrame:
    """MSE and RMSE of model scores over the rating rows they match."""
    ratings, dictionary, coded, model = _fit(spark, base)
    pred = rec.predict_pairs(model, coded.select("code", "movie_id").distinct())
    return rec.rating_error(coded, pred)


def similar_items(spark: SparkSession, base: str) -> DataFrame:
    """Cosine of the most-rated movie's factors with every movie's."""
    ratings, _, _, model = _fit(spark, base)
    chosen = (ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("movie_id").asc()).limit(1)
              .select(F.col("movie_id").alias("id")))
    return rec.cosine_to_one(model.itemFactors, chosen).select(
        F.col("id").cast("int").alias("movie_id"), "cosine")


def _grid(spark, base, implicit):
    ratings = _ratings(spark, base)
    dictionary = rec.user_dictionary(ratings)
    coded = rec.encode_ratings(ratings, dictionary).select("code", "movie_id", "rating").persist()
    settings = list(itertools.product(GRID_RANKS, GRID_REGS, GRID_ALPHAS if implicit else (None,)))

    def error(rank: int, reg: float, alpha: float | None) -> tuple:
        model = rec.fit_als(coded, rank=rank, reg=reg, implicit=implicit, alpha=alpha or 1.0)
        return rank, reg, alpha, rec.rating_error(rec.predict_pairs(model, coded)).first()["mse"]

    try:
        coded.count()  # the table is cached before the fits share it
        with ThreadPoolExecutor(GRID_FITS) as pool:
            rows = list(pool.map(inheritable_thread_target(spark)(error), *zip(*settings)))
    finally:
        coded.unpersist()
    if implicit:
        return spark.createDataFrame(rows, "rank int, reg double, alpha double, mse double")
    return spark.createDataFrame([(r, g, m) for r, g, _, m in rows], "rank int, reg double, mse double")


def als_grid_explicit(spark: SparkSession, base: str) -> DataFrame:
    """Training MSE over rank {10, 50} and regularisation {1, 0.01, 0.0001}."""
    return _grid(spark, base, implicit=False)


def als_grid_implicit(spark: SparkSession, base: str) -> DataFrame:
    """The same grid with implicit feedback and alpha {1, 40}; MSE against raw ratings."""
    return _grid(spark, base, implicit=True)


def run_recommendations(spark: SparkSession, lines: DataFrame, movies: DataFrame, out_dir: str,
                        k: int = 5) -> DataFrame:
    """Recommendation job: prepare, encode, profile, fit, save, recommend, export.

    Recommendations come from the saved-and-reloaded model, so the exported
    lines are exactly what the stored model gives.
    """
    ratings = rec.prepare_ratings(lines).persist()
    dictionary = rec.user_dictionary(ratings).persist()
    for row in relational.numeric_profile(dictionary, "code", "user_code").unionByName(
            relational.numeric_profile(ratings, "movie_id", "movie_id")).collect():
        log.info("profile %s", row.asDict())
    model = rec.fit_als(rec.encode_ratings(ratings, dictionary))
    rec.save_model(model, dictionary, f"{out_dir}/model")
    model, dictionary = rec.load_model(spark, f"{out_dir}/model")
    top = relational.lookup_titles(rec.top_k(model, dictionary, k), movies, "movie_id")
    return _write_lines(top, f"{out_dir}/lists")


def refresh_recommendations(ratings: DataFrame, movies: DataFrame, folder: str, run: int, k: int = 5) -> DataFrame:
    """One run of the recommender over all ``ratings`` so far, its files in ``folder``.

    Users keep the codes that earlier runs gave them and new users get the next ones; the model
    is fitted anew and everyone's recommendations are replaced.  Returns them with each
    user's ``code`` and the ``run`` that gave it.
    """
    spark = ratings.sparkSession
    dictionary = rec.extend_user_dictionary(ratings, f"{folder}/users", run)
    coded = rec.encode_ratings(ratings, dictionary).select("code", "movie_id", "rating")
    rec.fit_als(coded).write().overwrite().save(f"{folder}/als")
    top = rec.top_k(ALSModel.load(f"{folder}/als"), dictionary, k)
    titled = relational.lookup_titles(top.select("user", "run", "rank", "movie_id", "score"), movies, "movie_id")
    rows = titled.join(dictionary.select("user", "code"), "user").select(
        "user", "run", "code", "rank", "movie_id", "title", "score")
    rows.write.mode("overwrite").parquet(f"{folder}/recommendations")
    return spark.read.parquet(f"{folder}/recommendations")


def recommend_for_users(spark: SparkSession, base: str) -> DataFrame:
    """The recommendation job end to end over the rating lines."""
    return run_recommendations(spark, read_table(spark, base, "rating_lines"), _movies(spark, base),
                               new_path(spark, "recommend_job"))


def recommender_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Choose the factorisation's settings on held-back ratings and score ratings it never saw."""
    return tuning.tune_recommender(_ratings(spark, base), new_path(spark, "tuned_recommender"))


PREPARED_RATINGS_SQL = """
WITH p AS (SELECT string_split(line, ',') AS f FROM rating_lines),
t AS (SELECT len(f) AS n, trim(f[1]) AS u, trim(f[2]) AS m, trim(f[3]) AS r FROM p)
SELECT u AS user, CAST(m AS INTEGER) AS movie_id,
       CASE WHEN CAST(r AS INTEGER) = -1 THEN 3.0 ELSE CAST(CAST(r AS INTEGER) AS DOUBLE) END AS rating
FROM t
WHERE n = 3 AND u <> '' AND regexp_full_match(m, '[+-]?[0-9]+') AND regexp_full_match(r, '[+-]?[0-9]+')
  AND TRY_CAST(m AS INTEGER) IS NOT NULL AND TRY_CAST(r AS INTEGER) IS NOT NULL
"""

RATING_ID_PROFILE_SQL = f"""
WITH r AS ({PREPARED_RATINGS_SQL}),
u AS (SELECT row_number() OVER (ORDER BY user) - 1 AS code FROM (SELECT DISTINCT user FROM r)),
m AS (SELECT DISTINCT movie_id FROM r)
SELECT 'user_code' AS what, count(*) AS n, avg(code) AS mean, stddev_pop(code) AS sd,
       CAST(min(code) AS BIGINT) AS lo, CAST(max(code) AS BIGINT) AS hi FROM u
UNION ALL
SELECT 'movie_id', count(*), avg(movie_id), stddev_pop(movie_id), min(movie_id), max(movie_id) FROM m
"""

RATINGS_WITH_MOVIES_SQL = f"""
SELECT r.user, r.movie_id, r.rating, m.title, m.score
FROM ({PREPARED_RATINGS_SQL}) r LEFT JOIN movies m ON m.movie_id = r.movie_id
"""

USER_HISTORY_SQL = f"""
SELECT DISTINCT r.user, m.title
FROM ({PREPARED_RATINGS_SQL}) r JOIN movies m ON m.movie_id = r.movie_id
WHERE r.user IN ('night_owl_reader', 'amber_00000000', 'nobody')
"""
