"""Click-log jobs over a folder of tables (``log_lines``, ``app_users``).

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables, and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the raw tables (DuckDB dialect); the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import ntz_as_utc
from tessera.operators import logs
from tessera.operators.relational import purge_rows
from tessera.session import new_path
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_lines")


def log_clean(spark: SparkSession, base: str) -> DataFrame:
    """The 14-column click table from all log lines (time in UTC), with the reject table written beside it."""
    clicks, _ = logs.write_clean_log(_lines(spark, base), new_path(spark, "clean_log"))
    return clicks


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines and messages that could not become clicks, with the reason."""
    return logs.log_rejects(_lines(spark, base))


def hourly_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and distinct logged-in users per UTC hour and platform, with the hours missing before."""
    start = ntz_as_utc(F.to_timestamp_ntz(F.concat(F.substring("time", 1, 13), F.lit(":00:00"))))
    per_user = logs.clean_log(_lines(spark, base)).groupBy(start.alias("hour"), "fromtype", "app_user_id").agg(
        F.count("*").alias("n"))
    hours = per_user.groupBy("hour", "fromtype").agg(
        F.sum("n").alias("clicks"), F.count_if(F.col("app_user_id") != "").alias("users"))
    # one row per hour and platform is left, so the window is small
    before = F.lag("hour").over(Window.partitionBy("fromtype").orderBy("hour"))
    gap = F.expr("bigint((unix_seconds(hour) - unix_seconds(before)) / 3600) - 1")
    return hours.withColumn("before", before).withColumn("gap_hours", gap).drop("before")


def extra_id_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per logged-in app user and item (extra id)."""
    return logs.extra_id_counts(logs.clean_log(_lines(spark, base)))


def log_extract_embedded(spark: SparkSession, base: str) -> DataFrame:
    """Message rows of the msgs JSON found in any line containing prod."""
    return logs.extract_embedded(_lines(spark, base))


def log_route_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse layout of clean clicks, extra kept as raw JSON text."""
    return logs.route_warehouse(_lines(spark, base))


def log_route_keyed(spark: SparkSession, base: str) -> DataFrame:
    """Keyed layout of clean clicks: extra parsed to its id, fromtype last."""
    return logs.route_keyed(logs.clean_log(_lines(spark, base)))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per day file and reason, for monitoring log quality.

    The day comes from the file name (NULL for undated and temporary files).
    """
    lines = _lines(spark, base)
    day = F.try_to_date(F.regexp_extract("path", r"\.([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1), "yyyy-MM-dd")
    rejects = logs.rejects_of(logs.classified_messages(lines.withColumn("dt", day), keep=("dt",)), keep=("dt",))
    return rejects.groupBy("dt", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def backfill_user_id(spark: SparkSession, base: str) -> DataFrame:
    """Legacy iOS/Android messages get their app user id from app_users."""
    msgs = logs.messages_with_legacy_id(_lines(spark, base))
    out = logs.backfill_user_id(msgs, read_table(spark, base, "app_users"))
    return out.select("timestr", "offsetNum", "pos", "fromtype", "user_id", "app_user_id")


def lookback_clicks(spark: SparkSession, base: str, as_of: str = "2026-03-14", days: int = 7) -> DataFrame:
    """Clicks of the ``days`` days up to ``as_of`` (both ends included)."""
    kept = logs.lookback(logs.clean_log(_lines(spark, base)), as_of, days)
    return kept.select("timestr", "offsetNum", "app_user_id", "time", "event", "extra_id")


def preview_clicks(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` clicks by numeric offset, array position, then text.

    ``orderBy().limit()`` plans as a per-partition top-n merge
    (TakeOrderedAndProject), so no full sort or single-partition step runs
    over the whole table; only the ``n`` kept rows are numbered.
    """
    clicks = logs.clean_log_with_pos(_lines(spark, base))
    order = [F.col("offsetNum").try_cast("decimal(38,0)"), F.col("pos")] + [
        F.col(c) for c in logs.CLICK_COLUMNS
    ]
    top = clicks.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "offsetNum", "app_user_id", "time", "url", "event", "extra_id",
    )


def sql_over_views(spark: SparkSession, base: str) -> DataFrame:
    """SQL over a registered view of the clicks: clicks per day and platform."""
    view = f"clicks_{new_path(spark, 'v').rsplit('-', 1)[1]}"
    logs.clean_log(_lines(spark, base)).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT substr(time, 1, 10) AS day, fromtype,
               count(*) AS clicks,
               count_if(app_user_id <> '') AS logged_in,
               count(DISTINCT nullif(app_user_id, '')) AS users
        FROM {view}
        GROUP BY substr(time, 1, 10), fromtype
        """
    )


def purge_app_users(spark: SparkSession, base: str,
                    values=("7777777", "10000003", "10000004")) -> DataFrame:
    """app_users without the rows of the given app users, as a new snapshot."""
    users = read_table(spark, base, "app_users")
    kept = purge_rows(users, "app_user_id", list(values))
    path = new_path(spark, "app_users_snapshot")
    kept.write.parquet(path)
    return spark.read.parquet(path)


# Click rows with their 0-based array position, in SQL: same line test,
# envelope split and message rules as the Spark plan.
def clicks_sql(carry: str = "") -> str:
    """Click rows with position; ``carry`` names line-table columns to keep
    (as ``"path, "``)."""
    return _CLICKS_TEMPLATE.format(c=carry)


_CLICKS_TEMPLATE = r"""
WITH lines AS (
  SELECT {c}line FROM log_lines
  WHERE contains(line, '[ERROR]') AND contains(line, 'prod')
    AND regexp_matches(line, '\{{"msgs":.*\}}\]\}}')
), env AS (
  SELECT {c}line, strpos(line, ' [ERROR] ') AS at_pos,
         substr(line, strpos(line, ' [ERROR] ') + 9) AS rest
  FROM lines
), env2 AS (
  SELECT {c}substr(line, 1, at_pos - 1) AS timestr,
         substr(rest, 1, strpos(rest, '_{{') - 1) AS offsetNum,
         substr(rest, strpos(rest, '_{{') + 1) AS payload
  FROM env WHERE at_pos > 0 AND strpos(rest, '_{{') > 0
), parsed AS (
  SELECT {c}timestr, offsetNum, json_extract(payload, '$.msgs') AS msgs
  FROM env2
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.msgs') = 'ARRAY'
    AND json_array_length(payload, '$.msgs') > 0
), elems AS (
  SELECT {c}timestr, offsetNum, pos, json_extract(msgs, '$[' || pos || ']') AS e
  FROM (SELECT {c}timestr, offsetNum, msgs,
               unnest(range(CAST(json_array_length(msgs) AS BIGINT))) AS pos FROM parsed)
), typed AS (
  SELECT *, json_type(e, '$.time') AS tk, json_extract_string(e, '$.time') AS tt,
         json_type(e, '$.extra') AS xk,
         CASE WHEN json_type(e, '$.extra') IS NULL OR json_type(e, '$.extra') = 'NULL' THEN ''
              ELSE CAST(json_extract(e, '$.extra') AS VARCHAR) END AS xj
  FROM elems WHERE json_type(e) = 'OBJECT'
), timed AS (
  SELECT *, CASE WHEN tk IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(tt AS BIGINT)
                 WHEN tk = 'DOUBLE' THEN CAST(floor(CAST(tt AS DOUBLE)) AS BIGINT)
                 WHEN tk = 'VARCHAR' AND regexp_full_match(tt, '[0-9]+') THEN TRY_CAST(tt AS BIGINT)
            END AS ms
  FROM typed
)
SELECT {c}timestr, offsetNum, CAST(pos AS INTEGER) AS pos,
  coalesce(json_extract_string(e, '$.app_user_id'), '') AS app_user_id,
  coalesce(json_extract_string(e, '$.vid'), '') AS vid,
  strftime(epoch_ms(ms), '%Y-%m-%d %H:%M:%S') AS time,
  coalesce(json_extract_string(e, '$.fromtype'), '') AS fromtype,
  coalesce(json_extract_string(e, '$.url'), '') AS url,
  coalesce(json_extract_string(e, '$.referrer_url'), '') AS referrer_url,
  coalesce(json_extract_string(e, '$.event'), '') AS event,
  coalesce(json_extract_string(e, '$.type'), '') AS type,
  coalesce(json_extract_string(e, '$.app_id'), '') AS app_id,
  coalesce(json_extract_string(e, '$.channel_id'), '') AS channel_id,
  coalesce(json_extract_string(e, '$.device_id'), '') AS device_id,
  CASE WHEN length(xj) > 2 THEN coalesce(json_extract_string(e, '$.extra.id'), '') ELSE '' END AS extra_id,
  coalesce(json_extract_string(e, '$.user_id'), '') AS user_id
FROM timed
WHERE ms IS NOT NULL AND ms BETWEEN -62135596800000 AND 253402300799999
  AND NOT (length(xj) > 2 AND xk <> 'OBJECT')
"""

CLICKS_WITH_POSITION_SQL = clicks_sql()

# The 14-column click table.
LOG_CLEAN_SQL = f"""
SELECT timestr, offsetNum, app_user_id, vid, time, fromtype, url, referrer_url,
       event, type, app_id, channel_id, device_id, extra_id
FROM ({CLICKS_WITH_POSITION_SQL})
"""

HOURLY_ACTIVE_USERS_SQL = f"""
WITH hours AS (
    SELECT date_trunc('hour', CAST(time AS TIMESTAMP)) AS hour, fromtype, count(*) AS clicks,
           count(DISTINCT nullif(app_user_id, '')) AS users
    FROM ({LOG_CLEAN_SQL}) GROUP BY ALL)
SELECT *, date_diff('hour', lag(hour) OVER (PARTITION BY fromtype ORDER BY hour), hour) - 1 AS gap_hours FROM hours
"""

EXTRA_ID_COUNTS_SQL = f"""
WITH clicks AS ({LOG_CLEAN_SQL})
SELECT app_user_id, extra_id, count(*) AS count
FROM clicks WHERE app_user_id <> '' AND extra_id <> ''
GROUP BY app_user_id, extra_id
"""

LOOKBACK_CLICKS_SQL = f"""
WITH clicks AS ({LOG_CLEAN_SQL})
SELECT timestr, offsetNum, app_user_id, time, event, extra_id FROM clicks
WHERE CAST(substr(time, 1, 10) AS DATE) BETWEEN DATE '2026-03-07' AND DATE '2026-03-14'
"""

CLICKS_PER_DAY_PLATFORM_SQL = f"""
WITH clicks AS ({LOG_CLEAN_SQL})
SELECT substr(time, 1, 10) AS day, fromtype, count(*) AS clicks,
       count(*) FILTER (WHERE app_user_id <> '') AS logged_in,
       count(DISTINCT nullif(app_user_id, '')) AS users
FROM clicks GROUP BY 1, 2
"""

KEYED_CLICKS_SQL = f"""
SELECT timestr, offsetNum, app_user_id, vid, time, url, referrer_url, event, type, app_id,
       channel_id, device_id, extra_id, fromtype
FROM ({LOG_CLEAN_SQL})
"""

BACKFILLED_USERS_SQL = f"""
WITH c AS ({CLICKS_WITH_POSITION_SQL}),
m AS (SELECT CAST(user_id AS VARCHAR) AS uid, min(app_user_id) AS mapped FROM app_users
      WHERE app_user_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1)
SELECT c.timestr, c.offsetNum, c.pos, c.fromtype, c.user_id,
  CASE WHEN c.app_user_id <> '' THEN c.app_user_id
       WHEN c.fromtype IN ('ios', 'android') AND regexp_full_match(c.user_id, '[0-9]+') THEN coalesce(m.mapped, '')
       ELSE '' END AS app_user_id
FROM c LEFT JOIN m ON m.uid = CAST(TRY_CAST(c.user_id AS BIGINT) AS VARCHAR)
"""

PREVIEW_CLICKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(offsetNum AS DECIMAL(38,0)), pos, timestr, offsetNum,
         app_user_id, vid, time, fromtype, url, referrer_url, event, type, app_id, channel_id, device_id,
         extra_id) AS INTEGER) AS rank,
       offsetNum, app_user_id, time, url, event, extra_id
FROM ({CLICKS_WITH_POSITION_SQL})
ORDER BY rank LIMIT 20
"""


def _embedded_sql():
    head_end = CLICKS_WITH_POSITION_SQL.index("), parsed AS (")
    tail = CLICKS_WITH_POSITION_SQL[head_end:]
    head = r"""
WITH env2 AS (
  SELECT NULL AS timestr, NULL AS offsetNum, regexp_extract(line, '(\{"msgs":.*\}\]\})', 1) AS payload
  FROM log_lines WHERE contains(line, 'prod')
"""
    return head + tail


EMBEDDED_MESSAGES_SQL = f"""
SELECT app_user_id, vid, time, fromtype, url, referrer_url, event, type, app_id, channel_id, device_id, extra_id
FROM ({_embedded_sql()})
"""

WAREHOUSE_LAYOUT_SQL = f"""
WITH c AS ({clicks_sql().replace("AS extra_id,", "AS extra_id, xj AS extra_json,")})
SELECT timestr, offsetNum, app_user_id, vid, time, fromtype, url, referrer_url, event, type, app_id,
       channel_id, device_id, extra_json AS extra
FROM c
"""

PURGED_APP_USERS_SQL = """
SELECT user_id, app_user_id FROM app_users
WHERE app_user_id IS NULL OR app_user_id NOT IN ('7777777', '10000003', '10000004')
"""




def rejects_sql(carry: str = "") -> str:
    """Rejected records in SQL; ``carry`` names line-table columns to keep."""
    return _REJECTS_TEMPLATE.format(c=carry)


# Rejected lines and messages in SQL, with the same reasons in the same order.
_REJECTS_TEMPLATE = r"""
WITH lines AS (
  SELECT {c}line FROM log_lines
  WHERE contains(line, '[ERROR]') AND contains(line, 'prod')
    AND regexp_matches(line, '\{{"msgs":.*\}}\]\}}')
), env AS (
  SELECT {c}line, strpos(line, ' [ERROR] ') AS at_pos, substr(line, strpos(line, ' [ERROR] ') + 9) AS rest
  FROM lines
), env2 AS (
  SELECT {c}CASE WHEN at_pos > 0 AND strpos(rest, '_{{') > 0 THEN substr(rest, 1, strpos(rest, '_{{') - 1) END AS offsetNum,
         CASE WHEN at_pos > 0 AND strpos(rest, '_{{') > 0 THEN substr(rest, strpos(rest, '_{{') + 1) END AS payload
  FROM env
), checked AS (
  SELECT {c}offsetNum, payload,
    coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND coalesce(json_type(payload, '$.msgs') = 'ARRAY', false) END, false) AS valid_obj
  FROM env2
), checked2 AS (
  SELECT {c}offsetNum, payload,
    CASE WHEN valid_obj THEN json_array_length(payload, '$.msgs') > 0 ELSE false END AS ok
  FROM checked
), elems AS (
  SELECT {c}offsetNum, pos, json_extract(msgs, '$[' || pos || ']') AS e
  FROM (SELECT {c}offsetNum, json_extract(payload, '$.msgs') AS msgs,
               unnest(range(CAST(json_array_length(payload, '$.msgs') AS BIGINT))) AS pos FROM checked2 WHERE ok)
), typed AS (
  SELECT *, json_type(e) AS ek, json_type(e, '$.time') AS tk, json_extract_string(e, '$.time') AS tt,
         json_type(e, '$.extra') AS xk,
         CASE WHEN json_type(e, '$.extra') IS NULL OR json_type(e, '$.extra') = 'NULL' THEN ''
              ELSE CAST(json_extract(e, '$.extra') AS VARCHAR) END AS xj
  FROM elems
), timed AS (
  SELECT *, CASE WHEN tk IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(tt AS BIGINT)
                 WHEN tk = 'DOUBLE' THEN TRY_CAST(floor(CAST(tt AS DOUBLE)) AS BIGINT)
                 WHEN tk = 'VARCHAR' AND regexp_full_match(tt, '[0-9]+') THEN TRY_CAST(tt AS BIGINT) END AS ms
  FROM typed
), reasons AS (
  SELECT {c}offsetNum, CAST(pos AS INTEGER) AS pos, CAST(e AS VARCHAR) AS raw,
    CASE WHEN ek <> 'OBJECT' THEN 'bad_json'
         WHEN tk IS NULL OR tk = 'NULL' THEN 'missing_time'
         WHEN NOT (tk IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (tk = 'VARCHAR' AND regexp_full_match(tt, '[0-9]+')))
              OR ms IS NULL OR ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_time'
         WHEN length(xj) > 2 AND xk <> 'OBJECT' THEN 'bad_extra' END AS reason
  FROM timed
)
SELECT {c}offsetNum, CAST(NULL AS INTEGER) AS pos, 'bad_json' AS reason, payload AS raw FROM checked2 WHERE NOT ok
UNION ALL
SELECT {c}offsetNum, pos, reason, raw FROM reasons WHERE reason IS NOT NULL
"""

LOG_REJECTS_SQL = rejects_sql()

REJECT_REASON_COUNTS_SQL = f"""
SELECT TRY_CAST(regexp_extract(path, '\\.([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})$', 1) AS DATE) AS dt,
       reason, count(*) AS rejects
FROM ({rejects_sql('path, ')}) GROUP BY 1, 2
"""
