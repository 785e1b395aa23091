"""One row per movie from the catalogue, ratings, reviews and crawled comment pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import pages as html


def subject_id(url: Column) -> Column:
    """The digits between the first ``/subject/`` of a URL and the next slash; else NULL."""
    mark = "/subject/"
    rest = F.when(url.contains(mark), F.substring(url, F.instr(url, mark) + len(mark), F.length(url)))
    return F.regexp_extract(rest, r"^([0-9]+)/", 1).try_cast("bigint")


def movie_scorecard(movies: DataFrame, ratings: DataFrame, reviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Catalogue rows with counts and means of what the other tables say about each movie.

    Every source is reduced to one row per movie before it is joined.  The page
    rating is that of the latest page that shows a number; comments that several
    pages repeat count once.
    """
    rated = ratings.groupBy(F.col("movie_id").cast("bigint").alias("movie")).agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    reviewed = reviews.filter(F.col("label").isin("0", "1")).groupBy(
        F.col("movie_id").try_cast("bigint").alias("movie")).agg(
        F.count("*").alias("reviews"), F.avg(F.col("label").cast("double")).alias("positive_share"))
    owners = pages.select("page_id", "fetched_at", subject_id(F.col("url")).alias("movie")).filter("movie is not null")
    number = F.when(F.col("rating_num").rlike(r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"), F.col("rating_num").try_cast("double"))
    shown = html.extract_page_fields(pages).select("page_id", number.alias("shown")).filter("shown is not null")
    page_ratings = shown.join(owners, "page_id").groupBy("movie").agg(
        F.max_by("shown", F.struct("fetched_at", "page_id")).alias("page_rating"))
    comments = html.extract_page_comments(pages).join(owners, "page_id").select(
        "movie", "info", "time", "text").distinct().groupBy("movie").agg(F.count("*").alias("comments"))
    card = movies.withColumn("movie", F.col("movie_id").cast("bigint"))
    for part in (rated, reviewed, page_ratings, comments):
        card = card.join(part, "movie", "left")
    return card.select(
        "movie_id", "title", "score", F.coalesce("ratings", F.lit(0)).alias("ratings"), "mean_rating",
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "positive_share", "page_rating",
        F.coalesce("comments", F.lit(0)).alias("comments"))
