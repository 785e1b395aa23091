import collections
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.ml import vectors
from tessera.operators import logs
from tessera.plans import vectors as plans


def _shares(df):
    n = df.count()
    pos = df.filter("label01 = 1.0").count()
    return min(pos, n - pos) / n, max(pos, n - pos) / n


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up vectors: labels below 5 sit around +0.5 on the first 8 components."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        label = int(rng.integers(0, 10))
        v = rng.normal(0, 1, 16)
        if label < 5:
            v[:8] += 1.0
        rows.append((i, [float(x) for x in v], label))
    rows += [(900, None, 1), (901, [0.0] * 3, 2), (902, [0.0] * 16, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_tree_error_below_minority_share(planted):
    out = vectors.tree_classify(vectors.binary_rows(planted)).cache()
    minority, _ = _shares(out)
    assert out.first().test_error < minority
    assert out.select("vec_id").distinct().count() == out.count()
    assert out.filter(F.col("vec_id") >= 900).count() == 0


def test_naive_bayes_beats_majority(planted):
    out = vectors.naive_bayes_classify(planted).cache()
    _, majority = _shares(out)
    assert out.first().accuracy > majority


def test_svm_beats_majority_and_margin_sign(planted):
    out = vectors.svm_classify(vectors.binary_rows(planted)).cache()
    _, majority = _shares(out)
    assert out.first().accuracy > majority
    assert out.filter((F.col("prediction") == 1.0) != (F.col("margin") > 0)).count() == 0


@pytest.mark.parametrize("job", [plans.tree_classify, plans.naive_bayes_classify, plans.svm_classify])
def test_vector_jobs_on_table_score_every_test_row(spark, sf001, job):
    out = job(spark, sf001)
    rows = vectors.binary_rows(plans._labelled(spark, sf001)).filter("part = 'test'")
    assert sorted(r.vec_id for r in out.collect()) == sorted(r.vec_id for r in rows.collect())
    minority, majority = _shares(rows)
    first = out.first().asDict()
    assert first["test_error"] < minority if "test_error" in first else first["accuracy"] > majority


def test_bucket_counts(spark):
    df = spark.createDataFrame([([0.0, 5.0],), ([1.0, 5.0],), ([0.5, 5.0],)], "embedding array<float>")
    out = sorted(tuple(r.counts) for r in vectors.bucket_counts(df).collect())
    assert out == [(0.0, 0.0), (5.0, 0.0), (9.0, 0.0)]


def test_kmeans_laws(spark, sf001):
    model, rows = vectors.kmeans_fit(plans._embeddings(spark, sf001))
    out = vectors.assign_clusters(model, rows).join(rows, "vec_id").collect()
    centres = [np.array(c) for c in model.clusterCenters()]
    cost = 0.0
    members = collections.defaultdict(list)
    for r in out:
        x = r.features.toArray()
        d = [float(((x - c) ** 2).sum()) for c in centres]
        assert r.cluster == int(np.argmin(d))
        assert r.dist == pytest.approx(d[r.cluster], rel=1e-6, abs=1e-9)
        cost += r.dist
        members[r.cluster].append(x)
    assert out[0].cost == pytest.approx(cost, rel=1e-9)
    if model.summary.numIter < 20:
        for k, xs in members.items():
            assert np.allclose(np.mean(xs, axis=0), centres[k], rtol=1e-4, atol=1e-4)


def test_frequent_itemsets_brute_force(spark, sf001):
    clicks = logs.clean_log(spark.read.parquet(f"{sf001}/log_lines.parquet"))
    baskets = [frozenset(r.items) for r in plans.event_baskets(clicks).collect()]
    got = {tuple(r["items"]): r.freq for r in plans.frequent_itemsets(spark, sf001).collect()}
    need = 0.4 * len(baskets)
    vocab = sorted(set().union(*baskets))
    exp = {}
    for k in range(1, len(vocab) + 1):
        found = False
        for combo in itertools.combinations(vocab, k):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c >= need:
                exp[combo] = c
                found = True
        if not found:
            break
    assert got == exp
