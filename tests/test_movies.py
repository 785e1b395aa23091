from datetime import datetime

from tessera.operators import movies

PAGE = ('<html><strong class="rating_num" id="rating_num">{}</strong><div class="article"><div id="comments-section">{}</div></div></html>')
COMMENT = ('<div class="comment-item"><span class="comment-info">{}</span><span class="comment-time">2026-03-01</span>'
           '<p>{}</p></div>')


def test_scorecard_of_small_tables(spark):
    """Made-up movies: one with everything, one with nothing, and data on an unknown one."""
    catalogue = spark.createDataFrame([(1, 4.0, "One"), (2, None, "Two")], "movie_id int, score double, title string")
    ratings = spark.createDataFrame([("u", 1, 5), ("v", 1, 2), ("u", 9, 1)], "user string, movie_id int, rating int")
    reviews = spark.createDataFrame([("1", "1"), ("01", "0"), ("1", "good"), ("x", "1")], "movie_id string, label string")
    ann, bob = COMMENT.format("ann", "fine"), COMMENT.format("bob", "dull")
    pages = spark.createDataFrame([
        (1, "http://x.test/subject/1/comments", PAGE.format("7.5", ann + bob), datetime(2026, 3, 1)),
        (2, "http://x.test/subject/1/comments", PAGE.format("8.0", ann), datetime(2026, 3, 1)),
        (3, "http://x.test/subject/1/comments", PAGE.format("none", ""), datetime(2026, 3, 2)),
        (4, "http://x.test/subject/a/subject/2/", PAGE.format("9.0", bob), datetime(2026, 3, 2)),
    ], "page_id bigint, url string, html string, fetched_at timestamp")
    got = movies.movie_scorecard(catalogue, ratings, reviews, pages).orderBy("movie_id").collect()
    assert [tuple(r) for r in got] == [
        (1, "One", 4.0, 2, 3.5, 2, 0.5, 8.0, 2), (2, "Two", None, 0, None, 0, None, None, 0)]
