import collections
import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessera-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(base):
    import duckdb

    con = duckdb.connect()
    for p in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if not isinstance(v, (int, str, bool)):
        return str(v)
    return v


def multiset(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _coarse(v):
    v = _norm(v)
    if isinstance(v, float):
        return ("f", round(v, 4))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", "" if v is None else str(v), v is None)


def _close(a, b):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, expected_rows):
    got_rows = [tuple(r) for r in df.collect()]
    exp_rows = [tuple(r) for r in expected_rows]
    got, exp = multiset(got_rows), multiset(exp_rows)
    if got == exp:
        return
    only_got = list((got - exp).items())[:5]
    only_exp = list((exp - got).items())[:5]
    msg = f"only in query: {only_got}\nonly in SQL: {only_exp}"
    assert len(got_rows) == len(exp_rows), msg
    key = lambda r: tuple(_coarse(x) for x in r)
    for a, b in zip(sorted(got_rows, key=key), sorted(exp_rows, key=key)):
        assert _close(a, b), msg
