import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, multiset
from tessera.ml import recommend as rec
from tessera.ml import tuning
from tessera.operators import relational
from tessera.plans import ratings

ORACLES = [
    (ratings.prepare_ratings, ratings.PREPARED_RATINGS_SQL),
    (ratings.rating_id_profile, ratings.RATING_ID_PROFILE_SQL),
    (ratings.ratings_with_movies, ratings.RATINGS_WITH_MOVIES_SQL),
    (ratings.user_history, ratings.USER_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_rating_queries_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001).execute(sql).fetchall())


def test_prepare_edge_rows(spark):
    # made-up rating lines, including malformed ones
    lines = spark.createDataFrame([("u1, 7 ,-1",), ("u1,7",), ("u2,x,3",), ("u2,8,good",), (" ,9,4",), ("U1,7,5",)], "line string")
    out = sorted(tuple(r) for r in rec.prepare_ratings(lines).collect())
    assert out == [("U1", 7, 5.0), ("u1", 7, 3.0)]


def test_codes_are_dense_unique_and_repeatable(spark):
    users = spark.createDataFrame([(f"user{i % 300}",) for i in range(1000)] + [("Aa",), ("aA",)], "user string")
    d = relational.encode_ids(users, "user", "code", buckets=7).collect()
    codes = sorted(r.code for r in d)
    assert codes == list(range(302))
    again = {r.user: r.code for r in relational.encode_ids(users.repartition(3), "user", "code", buckets=7).collect()}
    assert {r.user: r.code for r in d} == again


def test_als_fit_beats_mean_baseline(spark, sf001):
    fit = ratings.als_train(spark, sf001).toPandas()
    rmse = math.sqrt(((fit.rating - fit.prediction) ** 2).mean())
    base = math.sqrt(((fit.rating - fit.rating.mean()) ** 2).mean())
    assert rmse < 1.0 and rmse < base
    assert not fit.duplicated(["user", "movie_id"]).any()


def test_top5_scores_are_factor_products(spark, sf001):
    rs, dictionary, coded, model = ratings._fit(spark, sf001)
    top = rec.top_k(model, dictionary, 5)
    per_user = top.groupBy("user").agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("rank", "score")).alias("l"))
    for row in per_user.collect():
        assert row.n == 5
        scores = [s for _, s in sorted((r["rank"], r["score"]) for r in row.l)]
        assert scores == sorted(scores, reverse=True)
    uf = model.userFactors.withColumnRenamed("id", "code").withColumnRenamed("features", "u")
    itf = model.itemFactors.withColumnRenamed("id", "movie_id").withColumnRenamed("features", "v")
    chk = top.join(dictionary, "user").join(uf, "code").join(itf, "movie_id").select(
        "score", F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x).alias("dot"))
    for r in chk.collect():
        assert r.score == pytest.approx(r.dot, rel=1e-4, abs=1e-4)


def test_similar_items_laws(spark, sf001):
    out = ratings.similar_items(spark, sf001).collect()
    vals = [r.cosine for r in out if r.cosine is not None]
    assert all(-1 - 1e-9 <= v <= 1 + 1e-9 for v in vals)
    assert max(vals) == pytest.approx(1.0)


def test_rating_error_law(spark, sf001):
    r = ratings.rating_error(spark, sf001).first()
    assert r.rmse ** 2 == pytest.approx(r.mse)
    assert r.pairs == ratings.prepare_ratings(spark, sf001).count()


def test_export_lines_sorted(spark, sf001):
    lines = [r.line for r in ratings.recommend_for_users(spark, sf001).collect()]
    users = [line.split(":", 1)[0] for line in lines]
    assert users == sorted(users) and len(set(users)) == len(users)


def test_recommended_titles_and_lines(spark):
    movies = spark.createDataFrame([(1, 0.5, "One, two"), (2, None, "Two")], "movie_id int, score double, title string")
    top = spark.createDataFrame([("b", 2, 1), ("b", 1, 2), ("a", 1, 9), ("a", 2, 1)], "user string, rank int, movie_id int")
    titled = relational.lookup_titles(top, movies, "movie_id")
    assert {(r.user, r["rank"]): r.title for r in titled.collect()} == {
        ("b", 2): "One, two", ("b", 1): "Two", ("a", 1): "", ("a", 2): "One, two"}
    assert [r.line for r in relational.export_ranked_lists(titled).collect()] == ["a:,One, two", "b:Two,One, two"]
    tuples = relational.export_ranked_lists(titled, style=1, item_id="movie_id")
    assert [r.line for r in tuples.collect()] == ["(a,9:,1:One, two)", "(b,2:Two,1:One, two)"]


def test_every_user_gets_five_titled_movies(spark, sf001):
    top = ratings.recommend_top5(spark, sf001).collect()
    titles = {r.movie_id: r.title for r in spark.read.parquet(f"{sf001}/movies.parquet").collect()}
    assert all(r.title == (titles.get(r.movie_id) or "") for r in top)
    users = ratings.prepare_ratings(spark, sf001).select("user").distinct().count()
    assert len(top) == 5 * users
    lines = [r.line for r in ratings.export_ranked_tuples(spark, sf001).collect()]
    assert len(lines) == users and all(line.startswith("(") and line.endswith(")") for line in lines)


def test_grids(spark, sf001):
    ex = {(r["rank"], r.reg): r.mse for r in ratings.als_grid_explicit(spark, sf001).collect()}
    assert len(ex) == 6
    for rank in (10, 50):
        assert ex[(rank, 0.0001)] < ex[(rank, 1.0)]
    im = ratings.als_grid_implicit(spark, sf001).collect()
    assert len(im) == 12 and all(math.isfinite(r.mse) for r in im)


def test_reloaded_factorisation_gives_same_top5(spark, sf001, tmp_path):
    _, dictionary, _, model = ratings._fit(spark, sf001)
    path = str(tmp_path / "model")
    rec.save_model(model, dictionary, path)
    loaded, loaded_dict = rec.load_model(spark, path)
    a = multiset((r.user, r["rank"], r.movie_id) for r in rec.top_k(model, dictionary, 5).collect())
    b = multiset((r.user, r["rank"], r.movie_id) for r in rec.top_k(loaded, loaded_dict, 5).collect())
    assert a == b


def test_best_items_are_exact_with_fewer_products():
    rng = np.random.default_rng(4)
    # lengths fall off as those of rarely rated movies do
    items = rng.normal(size=(5000, 8)) * np.sort(rng.pareto(2, 5000))[::-1, None]
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    users = np.vstack([rng.normal(size=(300, 8)), np.zeros((1, 8))])
    rows, scores, computed = rec.best_items(users, items, 5)
    expected = -np.sort(-(users @ items.T), axis=1)[:, :5]
    assert np.allclose(scores, expected) and np.allclose(np.take_along_axis(users @ items.T, rows, 1), expected)
    assert computed < 0.5 * len(users) * len(items)
    few, _, _ = rec.best_items(users, items[:3], 5)
    assert few.shape == (301, 3)


def test_top_k_equals_scoring_all_pairs(spark, sf001, monkeypatch):
    rated = ratings.prepare_ratings(spark, sf001)
    dictionary = rec.user_dictionary(rated).cache()
    model = rec.fit_als(rec.encode_ratings(rated, dictionary), rank=6, max_iter=2)
    searched = {(r.user, r.rank): r.score for r in rec.top_k(model, dictionary).collect()}
    monkeypatch.setattr(rec, "ITEM_BYTES", 0)
    scored = {(r.user, r.rank): r.score for r in rec.top_k(model, dictionary).collect()}
    assert searched.keys() == scored.keys() and searched == pytest.approx(scored, rel=1e-4, abs=1e-5)


def test_saved_user_codes_never_change(spark, tmp_path):
    path = str(tmp_path / "users")
    days = [["b", "a", "b"], ["c", "a"], ["a"], ["d", "e", "c"]]
    before = {}
    for day in days:
        rated = spark.createDataFrame([(u, 1, 3.0) for u in day], "user string, movie_id int, rating double")
        after = {r.user: r.code for r in rec.saved_user_dictionary(rated, path).collect()}
        assert before.items() <= after.items() and after.keys() == before.keys() | set(day)
        assert sorted(after.values()) == list(range(len(after)))
        before = after


def test_user_codes_last_over_runs(spark, tmp_path):
    def codes(users, run):
        ratings = spark.createDataFrame([(u,) for u in users], "user string")
        return {r.user: (r.code, r.run) for r in rec.extend_user_dictionary(ratings, str(tmp_path / "users"), run).collect()}

    first = codes(["a", "b", "a"], 1)
    assert sorted(first.values()) == [(0, 1), (1, 1)]
    second = codes(["a", "b", "c", "d"], 2)
    assert sorted(second.values()) == [(0, 1), (1, 1), (2, 2), (3, 2)] and first.items() <= second.items()
    assert codes(["a", "b", "c", "d"], 2) == second  # a run that is repeated
    assert codes(["a", "d"], 3) == second


def test_tuned_model_beats_the_mean_on_unseen_ratings(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.1", "rating_lines.parquet"))
    rows = tuning.tune_recommender(rec.prepare_ratings(lines), str(tmp_path), settings=((10, 0.1), (10, 0.3))).collect()
    assert len({(r.user, r.movie_id) for r in rows}) == len(rows) > 5000
    error = (sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows)) ** 0.5
    assert abs(error - rows[0].rmse) < 1e-9 and error < 0.97 * rows[0].baseline_rmse
    assert spark.read.parquet(str(tmp_path / "errors")).count() == 2
    model, users = rec.load_model(spark, str(tmp_path))
    assert model.rank == 10 and users.count() > 0


def test_rating_error_of_scored_rows_equals_that_of_matched_pairs(spark):
    rows = spark.createDataFrame([(1, 1, 3.0, 2.5), (1, 1, 5.0, 2.5), (1, 2, 4.0, 4.5), (2, 1, 1.0, float("nan"))],
                                 "code int, movie_id int, rating double, prediction double")
    pairs = rows.select("code", "movie_id", "prediction").distinct()
    alone = rec.rating_error(rows).first()
    assert alone == rec.rating_error(rows.drop("prediction"), pairs).first() and alone.pairs == 3
