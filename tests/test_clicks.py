import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, multiset
from tessera.operators import logs
from tessera.plans import clicks

ORACLES = [
    (clicks.log_clean, clicks.LOG_CLEAN_SQL),
    (clicks.log_rejects, clicks.LOG_REJECTS_SQL),
    (clicks.reject_reason_counts, clicks.REJECT_REASON_COUNTS_SQL),
    (clicks.extra_id_counts, clicks.EXTRA_ID_COUNTS_SQL),
    (clicks.hourly_active_users, clicks.HOURLY_ACTIVE_USERS_SQL),
    (clicks.lookback_clicks, clicks.LOOKBACK_CLICKS_SQL),
    (clicks.sql_over_views, clicks.CLICKS_PER_DAY_PLATFORM_SQL),
    (clicks.purge_app_users, clicks.PURGED_APP_USERS_SQL),
    (clicks.backfill_user_id, clicks.BACKFILLED_USERS_SQL),
    (clicks.log_route_keyed, clicks.KEYED_CLICKS_SQL),
    (clicks.preview_clicks, clicks.PREVIEW_CLICKS_SQL),
    (clicks.log_extract_embedded, clicks.EMBEDDED_MESSAGES_SQL),
    (clicks.log_route_warehouse, clicks.WAREHOUSE_LAYOUT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_click_queries_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001).execute(sql).fetchall())


LINE = ('2024-01-01 00:00:09 [ERROR] 17_{"msgs":[{"app_user_id":"8","time":1704067207000,'
        '"app_id":"prod","extra":{"id":69}},{"time":"1704067208000","extra":{}}]}')


def _lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_two_messages_of_one_line(spark):
    out = logs.clean_log(_lines(spark, LINE)).select("app_user_id", "time", "extra_id").collect()
    assert [tuple(r) for r in out] == [("8", "2024-01-01 00:00:07", "69"), ("", "2024-01-01 00:00:08", "")]


@pytest.mark.parametrize("line", [
    LINE.replace("[ERROR]", "[INFO]"),
    LINE.replace('"prod"', '"test"'),
    LINE[:-3],
])
def test_lines_that_do_not_count(spark, line):
    assert logs.clean_log(_lines(spark, line)).count() == 0


def test_message_without_time_is_rejected_alone(spark):
    line = LINE.replace('"time":"1704067208000",', "")
    df = _lines(spark, line)
    assert logs.clean_log(df).count() == 1
    rej = logs.log_rejects(df).collect()
    assert [(r.pos, r.reason) for r in rej] == [(1, "missing_time")]


def test_reject_reasons_in_order(spark):
    # made-up messages covering each fault, in array order
    payload = ('{"msgs":["text",{"time":null,"app_id":"prod"},{"time":"2024-01-01"},'
               '{"extra":"long text"},{"time":5,"extra":"long text"},{"time":7,"extra":"ab"},'
               '{"time":8,"extra":[1,2]},{"time":9,"extra":"a"},{"time":10,"extra":[]}]}')
    df = _lines(
        spark,
        "2024-01-01 00:00:00 [ERROR] 3_" + payload,
        '2024-01-01 00:00:00 [ERROR] 4_{"msgs":[]} prod }]}',
        '2024-01-01 00:00:00 [ERROR] 5_{"msgs":[{"time":1}]}, prod }]}',
    )
    rej = sorted((r.offsetNum, -1 if r.pos is None else r.pos, r.reason)
                 for r in logs.log_rejects(df).collect())
    assert rej == [
        ("3", 0, "bad_json"), ("3", 1, "missing_time"), ("3", 2, "bad_time"),
        ("3", 3, "missing_time"), ("3", 4, "bad_extra"), ("3", 5, "bad_extra"),
        ("3", 6, "bad_extra"), ("3", 7, "bad_extra"),
        ("4", -1, "bad_json"), ("5", -1, "bad_json"),
    ]
    assert logs.clean_log(df).count() == 1


def test_repeated_lines_repeat_rows(spark):
    assert logs.clean_log(_lines(spark, LINE, LINE)).count() == 4


def test_json_with_blanks_after_colon(spark):
    line = LINE.replace('"app_user_id":"8"', '"app_user_id": "8"').replace('{"msgs":', '{"msgs": ')
    out = logs.clean_log(_lines(spark, line)).collect()
    assert out[0].app_user_id == "8"


def test_clean_plan_has_no_shuffle_or_python(spark, sf001):
    df = logs.clean_log(spark.read.parquet(f"{sf001}/log_lines.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_one_pass_writes_clicks_and_rejects(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    good, bad = logs.write_clean_log(lines, str(tmp_path / "log"))
    assert_same_rows(good, duck(sf001).execute(clicks.LOG_CLEAN_SQL).fetchall())
    assert bad.count() and multiset(bad.collect()) == multiset(logs.log_rejects(lines).collect())


def test_one_pass_over_an_empty_log(spark, tmp_path):
    good, bad = logs.write_clean_log(_lines(spark, "no message").limit(0), str(tmp_path / "log"))
    assert good.columns == list(logs.CLICK_COLUMNS) and not good.count() and not bad.count()


def test_extract_embedded_needs_no_envelope(spark):
    line = 'junk prod junk {"msgs":[{"time":1704067207000,"event":"x"}]} trailing'
    out = logs.extract_embedded(_lines(spark, line)).collect()
    assert [(r.time, r.event) for r in out] == [("2024-01-01 00:00:07", "x")]


def test_warehouse_extra_keeps_key_order(spark):
    line = LINE.replace('{"id":69}', '{"tag":"t","id":69}')
    out = logs.route_warehouse(_lines(spark, line)).collect()
    assert out[0].extra.replace(" ", "") == '{"tag":"t","id":69}'


def test_backfill_uses_smallest_mapping(spark):
    msgs = spark.createDataFrame(
        [("t", "1", 0, "ios", "42", ""), ("t", "1", 1, "H5", "42", ""), ("t", "1", 2, "android", "42", "9")],
        "timestr string, offsetNum string, pos int, fromtype string, user_id string, app_user_id string",
    )
    users = spark.createDataFrame([(42, "b"), (42, "a"), (42, "a"), (42, None)], "user_id bigint, app_user_id string")
    out = sorted((r.pos, r.app_user_id) for r in logs.backfill_user_id(msgs, users).collect())
    assert out == [(0, "a"), (1, ""), (2, "9")]


def test_reject_counts_add_up(spark, sf001):
    counts = clicks.reject_reason_counts(spark, sf001)
    assert counts.agg(F.sum("rejects")).first()[0] == clicks.log_rejects(spark, sf001).count()
    assert {r.reason for r in counts.collect()} <= set(logs.REJECT_REASONS)


def test_keyed_layout_moves_fromtype_last(spark, sf001):
    out = clicks.log_route_keyed(spark, sf001)
    assert out.columns[-1] == "fromtype" and len(out.columns) == 14


def test_reject_raw_keeps_original_text(spark):
    line = '2024-01-01 00:00:00 [ERROR] 9_{"msgs":[{"zeta":1,"alpha":2,"app_id":"prod"}]}'
    rej = logs.log_rejects(_lines(spark, line)).collect()
    assert [(r.reason, r.raw.replace(" ", "")) for r in rej] == [("missing_time", '{"zeta":1,"alpha":2,"app_id":"prod"}')]


def test_absurd_times_are_rejected_not_fatal(spark):
    # made-up messages with out-of-range times
    line = ('2024-01-01 00:00:00 [ERROR] 1_{"msgs":[{"time":99999999999999999999,"app_id":"prod"},'
            '{"time":"9999999999999999"},{"time":1e30},{"time":-5}]}')
    df = _lines(spark, line)
    rej = sorted((r.pos, r.reason) for r in logs.log_rejects(df).collect())
    assert rej == [(0, "bad_time"), (1, "bad_time"), (2, "bad_time")]
    assert [r.time for r in logs.clean_log(df).collect()] == ["1969-12-31 23:59:59"]


def test_click_times_ignore_session_zone_and_dst(spark):
    # 2026-03-08 02:30 UTC falls in New York's daylight-saving gap
    line = '2026-03-08 02:30:00 [ERROR] 1_{"msgs":[{"time":1772937000000,"app_id":"prod"}]}'
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = [r.time for r in logs.clean_log(_lines(spark, line)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == ["2026-03-08 02:30:00"]


def test_envelope_splits_at_first_marks_only(spark):
    # made-up line whose referrer repeats both envelope marks
    line = ('2024-01-01 00:00:09 [ERROR] 17_{"msgs":[{"app_user_id":"8","time":1704067207000,"app_id":"prod",'
            '"referrer_url":"https://x.test/a [ERROR] b_{c","extra":{"id":69}}]}')
    out = logs.clean_log(_lines(spark, line)).collect()
    assert [(r.timestr, r.offsetNum, r.referrer_url, r.extra_id) for r in out] == [
        ("2024-01-01 00:00:09", "17", "https://x.test/a [ERROR] b_{c", "69")]


def _line(message, tail=""):
    return '2026-03-01 10:00:00 [ERROR] 7_{"msgs":[' + message + "]}" + tail


# Made-up lines: text after the payload that happens to close the parser's own bracket.
@pytest.mark.parametrize("tail", ["] junk }]}", "} }]}", ', {"a":[{}]}', "]}]}"])
def test_text_after_the_payload_makes_a_reject(spark, tail):
    lines = spark.createDataFrame([(_line('{"time":1,"app_id":"prod"}', tail),)], "line string")
    assert logs.clean_log(lines).count() == 0
    assert [r.reason for r in logs.log_rejects(lines).collect()] == ["bad_json"]


def test_stream_filter_keeps_numbers_as_written(spark):
    message = '{"time":1e3,"vid":12.50,"type":3.0,"fromtype":"H5","app_id":"prod","url":null,"event":{"a":1}}'
    row = logs.stream_filter_raw(spark.createDataFrame([(_line(message),)], "line string")).first()
    assert (row.time, row.vid, row.type, row.url, row.event) == ("1e3", "12.50", "3.0", "", '{"a":1}')


def test_rejected_messages_are_dropped_after_their_fields_are_read(spark):
    # made-up messages: one of an old client, one without a time
    line = '2026-03-01 10:00:00 [ERROR] 7_{"msgs":[{"time":1772359200000,"app_id":"prod","user_id":5},{"app_id":"prod"}]}'
    msgs = logs.messages_with_legacy_id(spark.createDataFrame([(line,)], "line string"), fields=("time",))
    assert [(r.pos, r.user_id, r.app_user_id, r.time) for r in msgs.collect()] == [(0, "5", "", "2026-03-01 10:00:00")]
    # a filter on the message itself would read every field once more
    plan = msgs._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Filter " in x and "variant" in x.lower()]
