import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import  multiset
from tessera.operators import logs
from tessera.plans import clicks
from tessera.sources import datasets, text


def test_mixed_separators_and_trailing_empty_fields(spark, tmp_path):
    df = spark.createDataFrame([("a", "", ""), ("b", "x", None)], "p string, q string, r string")
    text.write_delimited(df.limit(1), str(tmp_path / "t"), text.TAB)
    text.write_delimited(df.filter("p = 'b'"), str(tmp_path / "s"), text.SOH)
    back = text.read_mixed_delimited(spark, str(tmp_path / "*"), ["p", "q", "r"]).collect()
    assert sorted(tuple(r) for r in back) == [("a", "", ""), ("b", "x", "")]


def test_compaction_keeps_rows_and_file_cap(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    df = spark.range(0, 2000).select((F.col("id") % 3).alias("dt"), F.col("id"), (F.col("id") % 7).alias("v"))
    df.union(df.limit(5)).repartition(50).write.partitionBy("dt").parquet(src)
    datasets.compact_dataset(spark, src, dst, 4, ["dt"])
    assert multiset(spark.read.parquet(src).collect()) == multiset(spark.read.parquet(dst).collect())
    for part in os.listdir(dst):
        if part.startswith("dt="):
            files = [f for f in os.listdir(os.path.join(dst, part)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 4
    inv = datasets.file_inventory(spark, dst).collect()
    total = sum(os.path.getsize(os.path.join(r, f)) for r, _, fs in os.walk(dst) for f in fs)
    assert sum(r.size for r in inv) == total
    assert any(os.path.basename(r.path).startswith(("_", ".")) for r in inv)


def test_read_daily_lines_skips_missing_day(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "app.log.2026-03-01").write_text("a\nb\n")
    got = text.read_daily_lines(spark, str(folder), "2026-03-01").collect()
    assert sorted(r.value for r in got) == ["a", "b"] and all(r.path.endswith("2026-03-01") for r in got)
    (folder / "other.2026-03-01").write_text("c\n")
    (folder / "app.log.2026-03-01.tmp").write_text("d\n")
    assert text.read_daily_lines(spark, str(folder), "2026-03-01").count() == 3
    assert text.read_daily_lines(spark, str(folder), "2026-03-02").count() == 0


def test_purge_by_table_keeps_nulls_and_duplicates(spark):
    from tessera.operators import relational
    users = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "user_id long, app_user_id string")
    drop = spark.createDataFrame([("b",), ("zz",), ("b",)], "v string")
    out = sorted((r.user_id, r.app_user_id) for r in relational.purge_rows_by_table(users, "app_user_id", drop).collect())
    assert out == [(1, "a"), (1, "a"), (2, None)]
