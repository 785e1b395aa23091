"""Property tests: random inputs against plain-Python statements of the rules."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import reviews

from test_reviews import _py_tokens

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

alphabet = st.sampled_from(list("ab Z9\t中文é!,-") + ["一", " "])
texts = st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=40)


@SETTINGS
@given(texts)
def test_tokens_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(reviews.tokenize(F.col("t"))).collect()]
    assert got == [_py_tokens(v) for v in values]


def _py_fields(line, n=4):
    parts = re.sub("\t+$", "", line).split("\t")
    return parts if len(parts) == n else None


@SETTINGS
@given(texts)
def test_field_count_filter_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    got = sorted(tuple(r) for r in reviews.filter_field_count(df).collect())
    exp = sorted(tuple(p) for p in (_py_fields(v) for v in values) if p is not None)
    assert got == exp


def _py_valid(text):
    if text is None:
        return False
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text) or re.fullmatch(r"(\d{4})(\d{2})(\d{2})", text)
    if not m:
        return False
    try:
        datetime.date(*(int(g) for g in m.groups()))
        return True
    except ValueError:
        return False


dates = st.one_of(
    st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m}{sep}{d}" if sep else f"{y:04d}{m:02d}{d:02d}",
              st.integers(1, 2400), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", ""])),
    st.text(alphabet=st.sampled_from(list("0123456789- ")), max_size=11),
    st.none(),
)
