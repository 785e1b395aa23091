"""Keyed click-cell jobs over a folder of tables (``log_lines``, ``app_users``).

The click cells are derived from the cleaned clicks; every job below reads
them (or writes a new snapshot) and returns the resulting cells or rows.  Jobs
that use the cells more than once write them first, so the log is parsed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import text_to_instant
from tessera.operators import keyed, logs
from tessera.plans.clicks import CLICKS_WITH_POSITION_SQL, LOG_CLEAN_SQL
from tessera.session import new_path
from tessera.sources import celltables
from tessera.sources.tables import read_table, written

#: Buckets of the user profile table, a few cells for each user.
PROFILE_BUCKETS = 16
PATTERN_HOT_USER = "_7777777_"


def _clicks_with_pos(spark: SparkSession, base: str) -> DataFrame:
    return logs.clean_log_with_pos(read_table(spark, base, "log_lines"))


def click_cells(spark: SparkSession, base: str) -> DataFrame:
    """Clean clicks as cells under family ``info``, one per click column."""
    return keyed.click_cells(_clicks_with_pos(spark, base), logs.CLICK_COLUMNS)


def _stored_cells(spark: SparkSession, base: str) -> DataFrame:
    return written(click_cells(spark, base), "click_cells")


def bulk_load_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Click cells under salted keys, written range-partitioned and sorted."""
    path = new_path(spark, "click_cells_bulk")
    keyed.bulk_load_sorted(keyed.salt_keys(click_cells(spark, base)), path)
    return spark.read.parquet(path)


def cells_to_click_rows(spark: SparkSession, base: str) -> DataFrame:
    """Click cells back to rows of key, timestr, offsetNum and app user."""
    return keyed.from_cells(click_cells(spark, base), "info", ["timestr", "offsetNum", "app_user_id"])


def user_profile_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest click values per app user upserted into a user-id profile table.

    The snapshot holds each mapped app user's legacy ``user_id``; puts carry
    url, event, device_id, fromtype and last_time of every logged-in click,
    ordered by click time, offset and array position.  The new snapshot is
    written to a new path and read back.
    """
    users = read_table(spark, base, "app_users").filter(F.col("app_user_id").isNotNull())
    snapshot = users.select(
        F.col("app_user_id").alias("rowkey"), F.lit("info").alias("family"),
        F.lit("user_id").alias("qualifier"), F.col("user_id").cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("o1"), F.lit(0).cast("decimal(38,0)").alias("o2"),
        F.lit(0).cast("int").alias("o3"),
    )
    clicks = _clicks_with_pos(spark, base).filter(F.col("app_user_id") != "")
    clicks = clicks.withColumn("last_time", F.col("time"))
    puts = _puts_with_order(clicks)
    path, name = new_path(spark, "user_profile"), f"user_profile_{uuid.uuid4().hex[:12]}"
    cells = keyed.latest_puts(snapshot, ["o1", "o2", "o3"])
    celltables.save_cells(cells, f"{name}_old", f"{path}/old", PROFILE_BUCKETS)
    new = celltables.upsert(spark, f"{name}_old", puts, ["o1", "o2", "o3"])
    return celltables.save_cells(new, name, f"{path}/new", PROFILE_BUCKETS, dealt=True)


def _puts_with_order(clicks: DataFrame) -> DataFrame:
    quals, order = ["url", "event", "device_id", "fromtype", "last_time"], ["o1", "o2", "o3"]
    ordered = clicks.select(
        F.col("app_user_id").alias("rowkey"), *quals,
        F.unix_millis(text_to_instant(F.col("time"), "yyyy-MM-dd HH:mm:ss")).alias("o1"),
        F.col("offsetNum").try_cast("decimal(38,0)").alias("o2"),
        F.col("pos").cast("int").alias("o3"))
    # one row per click is reduced to one per user before it becomes five cells
    last = keyed.latest_values(ordered, "rowkey", quals, order)
    pairs = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).alias("value")) for q in quals])
    return last.select("rowkey", F.lit("info").alias("family"), *order, F.inline(pairs))


def get_click_rows(spark: SparkSession, base: str, prefix: str = "20260307") -> DataFrame:
    """Chosen columns for a table of keys: every key with the prefix plus one absent key."""
    cells = _stored_cells(spark, base)
    keys = keyed.keys_with_prefix(cells, prefix).unionByName(
        spark.createDataFrame([(f"{prefix}_missing",)], "rowkey string")
    )
    return keyed.get_rows(cells, keys, "info", ["url", "event", "extra_id", "nosuch"])


def scan_range(spark: SparkSession, base: str, start: str = "20260305", stop: str = "20260306") -> DataFrame:
    """Cells with keys in [start, stop) by byte order."""
    return keyed.scan_range(click_cells(spark, base), start, stop)


def scan_regex(spark: SparkSession, base: str) -> DataFrame:
    """Cells of keys matching a pattern anywhere, within a key range."""
    return keyed.scan_regex(click_cells(spark, base), "_7777777_2026030[12]", "20260301", "20260303")


def scan_substring(spark: SparkSession, base: str) -> DataFrame:
    """url values of keys containing a text, ignoring case."""
    return keyed.scan_substring(click_cells(spark, base), PATTERN_HOT_USER, "info", "url")


def keys_with_prefix(spark: SparkSession, base: str, prefix: str = "2026031012") -> DataFrame:
    """Distinct keys starting with a literal prefix."""
    return keyed.keys_with_prefix(click_cells(spark, base), prefix)


def scan_page(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """All cells of the first n matching rows in key order."""
    return keyed.scan_page(_stored_cells(spark, base), PATTERN_HOT_USER, n)


def last_row(spark: SparkSession, base: str) -> DataFrame:
    """All cells of the greatest matching key."""
    return keyed.last_row(_stored_cells(spark, base), PATTERN_HOT_USER)


def increment_counters(spark: SparkSession, base: str, cut: str = "2026-03-08") -> DataFrame:
    """Per-user item counters from clicks before ``cut``, incremented by later clicks.

    The counters and the +1 deltas come from the click table; one extra
    delta of -1 shows that signed amounts work.
    """
    clicks = written(logs.clean_log(read_table(spark, base, "log_lines")).select(
        "time", "app_user_id", "extra_id"), "item_clicks")
    before = clicks.filter(F.col("time") < cut)
    after = clicks.filter(F.col("time") >= cut)
    counters = logs.extra_id_counts(before).select(
        F.col("app_user_id").alias("rowkey"), F.lit("count").alias("family"),
        F.col("extra_id").alias("qualifier"), F.col("count").alias("value"),
    )
    kept = after.filter((F.col("app_user_id") != "") & (F.col("extra_id") != ""))
    deltas = kept.select(
        F.col("app_user_id").alias("rowkey"), F.lit("count").alias("family"),
        F.col("extra_id").alias("qualifier"), F.lit(1).cast("bigint").alias("amount"),
    ).unionByName(
        spark.createDataFrame([("7777777", "count", "1", -1)],
                              "rowkey string, family string, qualifier string, amount bigint")
    )
    return keyed.increment_counters(counters, deltas)


def delete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Click cells without the rows whose app user is empty, as a new snapshot."""
    cells = _stored_cells(spark, base)
    keys = cells.filter((F.col("qualifier") == "app_user_id") & (F.col("value") == ""))
    return written(keyed.delete_rows(cells, keys), "click_cells_deleted")


def delete_cells(spark: SparkSession, base: str) -> DataFrame:
    """Drop empty referrer cells, and the whole family of login rows."""
    cells = _stored_cells(spark, base)
    empty_ref = cells.filter((F.col("qualifier") == "referrer_url") & (F.col("value") == "")).select(
        "rowkey", "family", "qualifier")
    logins = cells.filter((F.col("qualifier") == "event") & (F.col("value") == "login")).select(
        "rowkey", "family", F.lit(None).cast("string").alias("qualifier"))
    return keyed.delete_cells(cells, empty_ref.unionByName(logins))


def delete_matching(spark: SparkSession, base: str) -> DataFrame:
    """Click cells without rows whose key contains a text, ignoring case."""
    return keyed.delete_matching(click_cells(spark, base), PATTERN_HOT_USER)


def archive_rejects(spark: SparkSession, base: str, as_of: str = "2026-03-15") -> DataFrame:
    """Rejected log records as keyed JSON cells with the archive date."""
    rejects = logs.log_rejects(read_table(spark, base, "log_lines"))
    return keyed.archive_rejects(rejects, as_of)


# Click cells in SQL: highest array position wins per key; 14 qualifiers.
CLICK_CELLS_SQL = f"""
WITH c AS ({CLICKS_WITH_POSITION_SQL}),
k AS (
  SELECT *, translate(concat_ws('_', timestr, offsetNum, app_user_id, time), '- :', '') AS rowkey FROM c
),
w AS (
  SELECT * FROM k QUALIFY row_number() OVER (
    PARTITION BY rowkey ORDER BY pos DESC, timestr DESC, offsetNum DESC, app_user_id DESC, vid DESC,
      time DESC, fromtype DESC, url DESC, referrer_url DESC, event DESC, type DESC, app_id DESC,
      channel_id DESC, device_id DESC, extra_id DESC) = 1
),
u AS (
  UNPIVOT (SELECT rowkey, timestr, offsetNum, app_user_id, vid, time, fromtype, url, referrer_url,
                  event, type, app_id, channel_id, device_id, extra_id FROM w)
  ON timestr, offsetNum, app_user_id, vid, time, fromtype, url, referrer_url, event, type,
     app_id, channel_id, device_id, extra_id
  INTO NAME qualifier VALUE value
)
SELECT rowkey, 'info' AS family,
       CASE qualifier WHEN 'time' THEN 'v_time' WHEN 'fromtype' THEN 'formtype' ELSE qualifier END AS qualifier,
       value
FROM u
"""

SALTED_CLICK_CELLS_SQL = f"""
SELECT substr(md5(rowkey), 1, 3) || rowkey AS rowkey, family, qualifier, value
FROM ({CLICK_CELLS_SQL})
"""

CLICK_ROWS_FROM_CELLS_SQL = f"""
SELECT rowkey,
  max(CASE WHEN qualifier = 'timestr' THEN value END) AS timestr,
  max(CASE WHEN qualifier = 'offsetNum' THEN value END) AS offsetNum,
  max(CASE WHEN qualifier = 'app_user_id' THEN value END) AS app_user_id
FROM ({CLICK_CELLS_SQL}) WHERE family = 'info' GROUP BY rowkey
"""

USER_PROFILE_UPSERT_SQL = f"""
WITH c AS ({CLICKS_WITH_POSITION_SQL}),
snap AS (
  SELECT app_user_id AS rowkey, 'info' AS family, 'user_id' AS qualifier,
         CAST(user_id AS VARCHAR) AS value, 0::BIGINT AS o1, 0::DECIMAL(38,0) AS o2, 0 AS o3
  FROM app_users WHERE app_user_id IS NOT NULL
),
p AS (
  SELECT app_user_id AS rowkey, 'info' AS family,
         epoch_ms(strptime(time, '%Y-%m-%d %H:%M:%S')) AS o1,
         TRY_CAST(offsetNum AS DECIMAL(38,0)) AS o2, pos AS o3,
         url, event, device_id, fromtype, time AS last_time
  FROM c WHERE app_user_id <> ''
),
puts AS (
  SELECT rowkey, family, qualifier, value, o1, o2, o3 FROM (
    UNPIVOT p ON url, event, device_id, fromtype, last_time INTO NAME qualifier VALUE value)
),
allc AS (SELECT * FROM snap UNION ALL SELECT * FROM puts)
SELECT rowkey, family, qualifier, coalesce(value, '') AS value FROM allc
QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier
  ORDER BY o1 DESC NULLS LAST, o2 DESC NULLS LAST, o3 DESC NULLS LAST, value DESC) = 1
"""

GET_CLICK_ROWS_SQL = f"""
WITH cells AS ({CLICK_CELLS_SQL}),
keys AS (SELECT DISTINCT rowkey FROM cells WHERE starts_with(rowkey, '20260307')
         UNION SELECT '20260307_missing')
SELECT k.rowkey,
  max(CASE WHEN qualifier = 'url' THEN value END) AS url,
  max(CASE WHEN qualifier = 'event' THEN value END) AS event,
  max(CASE WHEN qualifier = 'extra_id' THEN value END) AS extra_id,
  max(CASE WHEN qualifier = 'nosuch' THEN value END) AS nosuch
FROM keys k LEFT JOIN cells c ON c.rowkey = k.rowkey AND c.family = 'info'
GROUP BY k.rowkey
"""

SCAN_RANGE_SQL = f"""
SELECT * FROM ({CLICK_CELLS_SQL}) WHERE rowkey >= '20260305' AND rowkey < '20260306'
"""

SCAN_REGEX_SQL = f"""
SELECT * FROM ({CLICK_CELLS_SQL})
WHERE rowkey >= '20260301' AND rowkey < '20260303' AND regexp_matches(rowkey, '_7777777_2026030[12]')
"""

SCAN_SUBSTRING_SQL = f"""
SELECT rowkey, value FROM ({CLICK_CELLS_SQL})
WHERE contains(lower(rowkey), '_7777777_') AND family = 'info' AND qualifier = 'url'
"""

KEYS_WITH_PREFIX_SQL = f"""
SELECT DISTINCT rowkey FROM ({CLICK_CELLS_SQL}) WHERE starts_with(rowkey, '2026031012')
"""

SCAN_PAGE_SQL = f"""
WITH cells AS ({CLICK_CELLS_SQL}),
keys AS (SELECT DISTINCT rowkey FROM cells WHERE regexp_matches(rowkey, '_7777777_')
         ORDER BY rowkey LIMIT 100)
SELECT * FROM cells WHERE rowkey IN (SELECT rowkey FROM keys)
"""

LAST_ROW_SQL = f"""
WITH cells AS ({CLICK_CELLS_SQL})
SELECT * FROM cells WHERE rowkey = (SELECT max(rowkey) FROM cells WHERE regexp_matches(rowkey, '_7777777_'))
"""

INCREMENT_COUNTERS_SQL = f"""
WITH c AS ({LOG_CLEAN_SQL}),
k AS (SELECT app_user_id AS rowkey, 'count' AS family, extra_id AS qualifier, 1 AS amount
      FROM c WHERE app_user_id <> '' AND extra_id <> ''
      UNION ALL SELECT '7777777', 'count', '1', -1)
SELECT rowkey, family, qualifier, sum(amount)::BIGINT AS value FROM k GROUP BY ALL
"""

DELETE_ROWS_SQL = f"""
WITH cells AS ({CLICK_CELLS_SQL})
SELECT * FROM cells WHERE rowkey NOT IN (
  SELECT rowkey FROM cells WHERE qualifier = 'app_user_id' AND value = '')
"""

DELETE_CELLS_SQL = f"""
WITH cells AS ({CLICK_CELLS_SQL}),
logins AS (SELECT DISTINCT rowkey FROM cells WHERE qualifier = 'event' AND value = 'login'),
refs AS (SELECT DISTINCT rowkey FROM cells WHERE qualifier = 'referrer_url' AND value = '')
SELECT * FROM cells c
WHERE NOT (c.family = 'info' AND c.rowkey IN (SELECT rowkey FROM logins))
  AND NOT (c.family = 'info' AND c.qualifier = 'referrer_url' AND c.rowkey IN (SELECT rowkey FROM refs))
"""

DELETE_MATCHING_SQL = f"""
SELECT * FROM ({CLICK_CELLS_SQL}) WHERE NOT contains(lower(rowkey), '_7777777_')
"""
