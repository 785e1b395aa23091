"""Purchase forecast: who pays in the days after a cut-off, from their clicks before it."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Events counted per user, by the name of the count.
COUNTED_EVENTS = {"browses": "page_view", "cart_adds": "add_cart", "payments": "pay", "searches": "search", "logins": "login"}
SIGNALS = (*COUNTED_EVENTS, "clicks", "active_days", "recent_clicks")


def purchase_candidates(clicks: DataFrame, cutoff: str, days: int = 7, recent_days: int = 2) -> DataFrame:
    """Users with a click before ``cutoff`` (a UTC date): their activity until then and the label.

    ``label`` is 1.0 for users who pay in the ``days`` days that start at the cut-off;
    nothing else after the cut-off is used.
    """
    day, start = F.substring("time", 1, 10).cast("date"), F.lit(cutoff).cast("date")
    ahead = F.date_diff(day, start)
    per_day = clicks.filter(ahead < days).groupBy("app_user_id", ahead.alias("ahead")).agg(
        F.count("*").alias("clicks"),
        *[F.count_if(F.col("event") == event).alias(name) for name, event in COUNTED_EVENTS.items()])
    before = F.col("ahead") < 0

    def total(name, when=before):
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))

    users = per_day.groupBy("app_user_id").agg(
        *[total(name).alias(name) for name in (*COUNTED_EVENTS, "clicks")],
        F.count_if(before).alias("active_days"),
        total("clicks", before & (F.col("ahead") >= -recent_days)).alias("recent_clicks"),
        (total("payments", ~before) > 0).cast("double").alias("label"))
    return users.filter("clicks > 0")


def _features(users: DataFrame) -> DataFrame:
    # counts are heavy-tailed, so their logarithms enter the linear model
    return users.withColumns({f"log_{name}": F.log1p(name) for name in SIGNALS})


def fit_forecast(train: DataFrame) -> PipelineModel:
    """Logistic regression on the logarithms of the users' counts."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{name}" for name in SIGNALS], outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.05),
    ]).fit(_features(train))


def forecast(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``users`` with the ``probability`` that they pay."""
    scored = model.transform(_features(users))
    return scored.select(*users.columns, F.get(vector_to_array("probability"), 1).alias("probability"))
