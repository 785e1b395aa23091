import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, multiset
from tessera.ml import churn as churn_ml
from tessera.ml import metrics
from tessera.plans import churn, visits

ORACLES = [
    (churn.churn_class_counts, churn.CHURN_CLASS_COUNTS_SQL),
    (churn.churn_features, churn.CHURN_FEATURES_SQL),
    (churn.split_train_test, churn.TRAIN_TEST_SPLIT_SQL),
    (churn.rebalance_churn, churn.REBALANCED_CHURN_SQL),
    (churn.confusion_report, churn.CONFUSION_REPORT_SQL),
    (churn.binary_curves, churn.DAY_MINUTES_CURVES_SQL),
    (visits.daily_amount, visits.DAILY_AMOUNT_SQL),
    (visits.daily_user_amount, visits.DAILY_USER_AMOUNT_SQL),
    (visits.daily_unique_users, visits.DAILY_UNIQUE_USERS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_queries_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001).execute(sql).fetchall())


def test_churn_model_beats_bar_and_reloads_identically(spark, sf001):
    model = churn.churn_model(spark, sf001).cache()
    auc = metrics.area_under_roc(model, "probability")
    assert auc >= 0.70
    assert model.select("depth").distinct().count() == 1
    assert 2 <= model.first().depth <= 7
    reloaded = churn.score_saved_model(spark, sf001)
    assert multiset(model.drop("depth").collect()) == multiset(reloaded.collect())


def test_churn_job_flags_right_predictions_and_keeps_its_outputs(spark, sf001, tmp_path, caplog):
    caplog.set_level("INFO", "tessera")
    out = str(tmp_path / "job")
    rows = churn.run_churn_analysis(spark, spark.read.parquet(f"{sf001}/accounts.parquet"), out).collect()
    assert rows and all(r.flag == int(r.prediction == r.label) for r in rows)
    held_out = churn.split_train_test(spark, sf001).filter("part = 'test'")
    assert multiset((r.account_id,) for r in rows) == multiset((r.account_id,) for r in held_out.collect())
    assert spark.read.parquet(f"{out}/predictions").count() == len(rows)
    assert {"label", "prediction"} <= set(PipelineModel.load(f"{out}/model").transform(
        churn_ml.churn_features(spark.read.parquet(f"{sf001}/accounts.parquet"))).columns)
    for report in ("churn=True", "confusion", "areas"):
        assert report in caplog.text


def test_binary_curves_against_brute_force(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.5, 0.0), (0.3, 1.0), (0.1, 0.0), (0.1, 0.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    got = {r.threshold: r for r in metrics.binary_curves(df, buckets=3).collect()}
    P = sum(1 for _, l in rows if l == 1)
    N = len(rows) - P
    pts = [(0.0, 0.0)]
    roc = pr = 0.0
    prev_r, prev_p = 0.0, None
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for s, l in rows if s >= t and l == 1)
        fp = sum(1 for s, l in rows if s >= t and l == 0)
        p, r = tp / (tp + fp), tp / P
        assert got[t].precision == pytest.approx(p) and got[t].recall == pytest.approx(r)
        fpr = fp / N
        roc += (fpr - pts[-1][0]) * (r + pts[-1][1]) / 2
        pts.append((fpr, r))
        pr += (r - prev_r) * (p + (p if prev_p is None else prev_p)) / 2
        prev_r, prev_p = r, p
    any_row = next(iter(got.values()))
    assert any_row.auc_roc == pytest.approx(roc)
    assert any_row.auc_pr == pytest.approx(pr)


def test_split_is_repeatable_and_keyed(spark):
    df = spark.createDataFrame([(i,) for i in range(2000)] + [(7,), (7,)], "account_id long")
    a = churn_ml.split_parts(df).collect()
    b = churn_ml.split_parts(df.repartition(5)).collect()
    assert multiset(a) == multiset(b)
    parts7 = {r.part for r in a if r.account_id == 7}
    assert len(parts7) == 1
    share = sum(1 for r in a if r.part == "train") / len(a)
    assert 0.55 < share < 0.65


def test_confusion_shares_sum_to_one(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0)], "label double, prediction double")
    r = metrics.confusion_report(df).first()
    assert r.tp + r.tn + r.fp + r.fn == pytest.approx(1.0)
    assert r.accuracy == pytest.approx(r.tp + r.tn)
    assert (r.total, r.correct, r.wrong) == (5, 3, 2)
