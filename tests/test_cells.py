import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, multiset
from tessera.operators import keyed
from tessera.plans import cells
from tessera.sources import celltables

ORACLES = [
    (cells.click_cells, cells.CLICK_CELLS_SQL),
    (cells.bulk_load_sorted, cells.SALTED_CLICK_CELLS_SQL),
    (cells.cells_to_click_rows, cells.CLICK_ROWS_FROM_CELLS_SQL),
    (cells.user_profile_upsert, cells.USER_PROFILE_UPSERT_SQL),
    (cells.get_click_rows, cells.GET_CLICK_ROWS_SQL),
    (cells.scan_range, cells.SCAN_RANGE_SQL),
    (cells.scan_regex, cells.SCAN_REGEX_SQL),
    (cells.scan_substring, cells.SCAN_SUBSTRING_SQL),
    (cells.keys_with_prefix, cells.KEYS_WITH_PREFIX_SQL),
    (cells.scan_page, cells.SCAN_PAGE_SQL),
    (cells.last_row, cells.LAST_ROW_SQL),
    (cells.increment_counters, cells.INCREMENT_COUNTERS_SQL),
    (cells.delete_rows, cells.DELETE_ROWS_SQL),
    (cells.delete_cells, cells.DELETE_CELLS_SQL),
    (cells.delete_matching, cells.DELETE_MATCHING_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_cell_queries_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("query", [cells.get_click_rows, cells.scan_page, cells.last_row, cells.increment_counters,
                                   cells.delete_rows, cells.delete_cells], ids=lambda q: q.__name__)
def test_jobs_that_use_cells_twice_read_a_written_copy(spark, sf001, query):
    files = query(spark, sf001).inputFiles()
    assert files and not any("log_lines" in f for f in files)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string")


def test_click_rowkey(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:09", "17", "8", "2024-01-01 00:00:07")], "a string, b string, c string, d string")
    key = df.select(keyed.click_rowkey(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert key == "20240101000009_17_8_20240101000007"


def test_range_and_last_row_use_byte_order(spark):
    c = _cells(spark, [(k, "f", "q", k) for k in ["1", "10", "2", "9"]])
    assert sorted(r.rowkey for r in keyed.scan_range(c, "1", "2").collect()) == ["1", "10"]
    assert [r.rowkey for r in keyed.last_row(c, ".").collect()] == ["9"]


def test_cells_round_trip(spark):
    wide = spark.createDataFrame([("k1", "a", ""), ("k2", "b", "x")], "rowkey string, p string, q string")
    c = keyed.unpivot_cells(wide, "rowkey", "f", ["p", "q"])
    back = keyed.from_cells(c, "f", ["p", "q"])
    assert multiset(back.collect()) == multiset(wide.collect())


def test_cells_per_day_are_the_newest_message_on_every_day(spark):
    # key "a" comes on two days, twice on one of them; "b" on one day, with null fields
    rows = spark.createDataFrame(
        [("a", "1", "u", "t", "old", 0, 1), ("a", "1", "u", "t", "new", 1, 2), ("a", "1", "u", "t", "new", 1, 2),
         ("b", None, "", "t", None, 0, 2)],
        "timestr string, offsetNum string, app_user_id string, time string, event string, pos int, day int")
    columns = ("timestr", "offsetNum", "app_user_id", "time", "event")
    cells = keyed.click_cells(rows, columns, per="day")
    assert cells.columns == ["rowkey", "family", "qualifier", "value", "day"]
    events = cells.filter("qualifier = 'event'").select("rowkey", "value", "day")
    assert sorted(tuple(r) for r in events.collect()) == [("a_1_u_t", "new", 1), ("a_1_u_t", "new", 2), ("b__t", "", 2)]
    assert cells.count() == 3 * len(columns)
    # a join would sort the cells, many for each message
    assert "Join" not in cells._jdf.queryExecution().optimizedPlan().toString()


def test_upsert_is_idempotent_and_keeps_other_cells(spark):
    snap = spark.createDataFrame(
        [("r", "f", "a", "old", 0), ("r", "f", "b", "keep", 0)],
        "rowkey string, family string, qualifier string, value string, o long")
    puts = spark.createDataFrame(
        [("r", "f", "a", "new", 5), ("r", "f", "a", "older", 3), ("r", "f", "c", None, 1)],
        "rowkey string, family string, qualifier string, value string, o long")
    once = keyed.upsert_cells(snap, puts, ["o"])
    expect = {("r", "f", "a", "new"), ("r", "f", "b", "keep"), ("r", "f", "c", "")}
    assert {tuple(r) for r in once.collect()} == expect
    snap2 = once.withColumn("o", F.lit(0).cast("long"))
    twice = keyed.upsert_cells(keyed.upsert_cells(snap, puts, ["o"]).withColumn("o", F.lit(5).cast("long")), puts, ["o"])
    assert {tuple(r) for r in twice.collect()} == expect
    assert snap2.count() == 3


def test_scan_page_limits_rows_not_cells(spark):
    c = _cells(spark, [(k, "f", q, "v") for k in ["a1", "a2", "a3", "b1"] for q in ["x", "y"]])
    out = keyed.scan_page(c, "a", 2)
    assert sorted({r.rowkey for r in out.collect()}) == ["a1", "a2"]
    assert out.count() == 4
    assert keyed.scan_page(c, "a", 0).count() == 6


def test_delete_cells_family_and_single(spark):
    c = _cells(spark, [("k", "f", "a", "1"), ("k", "f", "b", "2"), ("k", "g", "a", "3"), ("j", "f", "a", "4")])
    t = spark.createDataFrame([("k", "f", None), ("j", "f", "a"), ("zz", "f", "a")],
                              "rowkey string, family string, qualifier string")
    assert {tuple(r) for r in keyed.delete_cells(c, t).collect()} == {("k", "g", "a", "3")}


def test_delete_cells_shuffles_the_cells_once(spark):
    c = _cells(spark, [("k", "f", "a", "1"), ("k", "f", None, "2"), ("j", "f", "a", "3"), (None, "f", "a", "4")])
    t = spark.createDataFrame([("j", "f", None), ("k", "f", "a"), ("k", "f", "a"), (None, "f", None)],
                              "rowkey string, family string, qualifier string")
    kept = keyed.delete_cells(c, t)
    assert {tuple(r) for r in kept.collect()} == {("k", "f", None, "2"), (None, "f", "a", "4")}
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_increment_counters_absent_starts_at_zero(spark):
    old = spark.createDataFrame([("u", "count", "1", 4)], "rowkey string, family string, qualifier string, value long")
    d = spark.createDataFrame([("u", "count", "1", -1), ("v", "count", "2", 3), ("v", "count", "2", 1)],
                              "rowkey string, family string, qualifier string, amount long")
    assert {tuple(r) for r in keyed.increment_counters(old, d).collect()} == {("u", "count", "1", 3), ("v", "count", "2", 4)}


def test_bulk_load_files_cover_disjoint_sorted_ranges(spark, tmp_path):
    c = _cells(spark, [(f"k{i:04d}", "f", q, "v") for i in range(500) for q in ["b", "a"]])
    path = str(tmp_path / "bulk")
    keyed.bulk_load_sorted(c, path, n_files=4)
    df = spark.read.parquet(path).withColumn("file", F.input_file_name())
    ranges = sorted((r[1], r[2]) for r in df.groupBy("file").agg(F.min("rowkey"), F.max("rowkey")).collect())
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2
    for f in {r.file for r in df.select("file").distinct().collect()}:
        rows = [(r.rowkey, r.family, r.qualifier) for r in spark.read.parquet(f.replace("file://", "")).collect()]
        assert rows == sorted(rows)


def test_archive_rejects_keys_are_stable(spark):
    rej = spark.createDataFrame([("1", 0, "bad_json", "x"), ("1", 0, "bad_json", "x"), ("2", None, "bad_json", "y")],
                                "offsetNum string, pos int, reason string, raw string")
    a = keyed.archive_rejects(rej, "2026-03-15")
    assert a.count() == 4
    assert multiset(a.collect()) == multiset(keyed.archive_rejects(rej, "2026-03-15").collect())


def test_range_scan_pushes_key_bounds_to_parquet(spark, tmp_path):
    c = _cells(spark, [(f"k{i:04d}", "f", "q", "v") for i in range(100)])
    path = str(tmp_path / "cells")
    keyed.bulk_load_sorted(c, path, n_files=4)
    plan = keyed.scan_range(spark.read.parquet(path), "k0010", "k0020")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(rowkey,k0010)" in plan and "LessThan(rowkey,k0020)" in plan


def test_changes_to_a_stored_cell_table_move_only_the_changes(spark, tmp_path):
    rows = spark.range(2000).selectExpr(
        "concat('k', id % 200) as rowkey", "'info' as family", "cast(id div 200 as string) as qualifier", "'old' as value")
    name = f"cells_{tmp_path.name.replace('-', '_')}"
    table = celltables.save_cells(rows, name, str(tmp_path / "cells"), 8)
    puts = spark.createDataFrame([("k1", "info", "0", "a", 1), ("k1", "info", "0", "b", 2), ("new", "info", "0", None, 1)],
                                 "rowkey string, family string, qualifier string, value string, at int")
    keys = spark.createDataFrame([("k1",), ("k1",), ("nosuch",)], "rowkey string")
    targets = spark.createDataFrame([("k1", "info", "0"), ("k2", "info", None), ("k3", "other", None)],
                                    "rowkey string, family string, qualifier string")
    old = table.withColumn("at", F.lit(0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for new, expected in (
                (celltables.upsert(spark, name, puts, ["at"]), keyed.upsert_cells(old, puts, ["at"])),
                (celltables.delete_rows(spark, name, keys), keyed.delete_rows(table, keys)),
                (celltables.delete_cells(spark, name, targets), keyed.delete_cells(table, targets))):
            assert multiset(new.collect()) == multiset(expected.collect())
            plan = new._jdf.queryExecution().executedPlan().toString()
            stored = next(line for line in plan.splitlines() if "FileScan" in line and name in line)
            above = plan[:plan.index(stored)].splitlines()
            depth = stored.index("FileScan")
            # walk from the scan up to the root: no exchange may lie on the way
            for line in reversed(above):
                at = len(line) - len(line.lstrip(" :+-"))
                if at < depth:
                    assert "Exchange" not in line
                    depth = at
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    again = celltables.save_cells(celltables.upsert(spark, name, puts, ["at"]), f"{name}_2", str(tmp_path / "new"), 8, dealt=True)
    assert again.count() == 2001 and celltables.buckets_of(spark, f"{name}_2") == 8
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"DROP TABLE {name}_2")


def test_bulk_load_files_follow_the_number_of_cells(spark, tmp_path):
    assert [keyed.load_files(n, 8) for n in (0, 10, 120_000, 10**7, 16 * 10**9, 16 * 10**12)] == [1, 1, 2, 8, 8000, 8 * 10**6]
    rows = spark.range(150_000).selectExpr("cast(id as string) as rowkey", "'f' as family", "'q' as qualifier", "'v' as value")
    keyed.bulk_load_sorted(rows, str(tmp_path / "small"))
    keyed.bulk_load_sorted(rows, str(tmp_path / "five"), n_files=5)
    small = keyed.load_files(150_000, spark.sparkContext.defaultParallelism)
    assert [len(list((tmp_path / name).glob("part-*.parquet"))) for name in ("small", "five")] == [small, 5]


def test_filters_on_cells_do_not_parse_the_messages_again(spark, sf001):
    plan = cells.delete_matching(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter (" in line]
    assert any("_7777777_" in line for line in filters) and not any("variant" in line.lower() for line in filters)
