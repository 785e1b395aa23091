"""Click-log cleaning: raw log lines to the 14-column click table.

A counted line looks like::

    2026-03-01 15:25:17 [ERROR] 262_{"msgs":[{...}, {...}]}

The envelope gives ``timestr`` (before the first `` [ERROR] ``) and
``offsetNum`` (up to the first ``_{``); the payload's ``msgs`` array holds
one message object per click.  Everything here is a narrow, shuffle-free
plan: filter on cheap ``contains`` tests first, parse each payload once as a
VARIANT, explode the array, and project typed text columns.  Records that
cannot become clicks are kept aside with a reason instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import jsonv
from tessera.functions.times import epoch_ms_to_local, local_to_text, usable_epoch_ms

# Message fields copied to the click table as text, in click-table order.
MESSAGE_FIELDS = (
    "app_user_id", "vid", "time", "fromtype", "url", "referrer_url",
    "event", "type", "app_id", "channel_id", "device_id",
)
# The click table: envelope, message fields, and the parsed extra id.
CLICK_COLUMNS = ("timestr", "offsetNum") + MESSAGE_FIELDS + ("extra_id",)
# Warehouse layout: like the click table, but extra kept as raw JSON text.
WAREHOUSE_COLUMNS = ("timestr", "offsetNum") + MESSAGE_FIELDS + ("extra",)
# Reject reasons, in the order they are tested.
REJECT_REASONS = ("bad_json", "missing_time", "bad_time", "bad_extra")

ENVELOPE_MARK = " [ERROR] "
PAYLOAD_MARK = "_{"
_PAYLOAD_END = "end of payload"
MSGS_PATTERN = r'\{"msgs":.*\}\]\}'


def line_filter(lines: DataFrame, tokens=("[ERROR]", "prod"), col: str = "line") -> DataFrame:
    """Lines containing every token and a ``{"msgs": ... }]}`` payload.

    The literal ``contains`` tests run before the regular expression, so most
    noise is dropped by a cheap check.
    """
    c = F.col(col)
    cond = reduce(lambda a, b: a & b, [c.contains(t) for t in tokens])
    return lines.filter(cond & c.rlike(MSGS_PATTERN))


def with_envelope(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``timestr``, ``offsetNum`` and ``payload`` split at the first marks.

    A line without the envelope marks gets NULL payload (and is rejected).
    """
    c = F.col(col)
    at = F.instr(c, ENVELOPE_MARK)
    rest = F.substring(c, at + len(ENVELOPE_MARK), 1 << 30)
    cut = F.instr(rest, PAYLOAD_MARK)
    ok = (at > 0) & (cut > 0)
    return lines.select(
        "*",
        F.when(at > 0, F.substring(c, 1, at - 1)).alias("timestr"),
        F.when(ok, F.substring(rest, 1, cut - 1)).alias("offsetNum"),
        F.when(ok, F.substring(rest, cut + 1, 1 << 30)).alias("payload"),
    )


def _msgs_of(payload: Column) -> Column:
    """The ``msgs`` array of a payload as array<variant>; NULL when the
    payload is not a JSON object holding a non-empty array."""
    # The parser stops after the first complete value.  In an array with an end
    # mark behind the payload, any trailing text moves or hides the mark.
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f', "{_PAYLOAD_END}"]')))
    arr = F.try_variant_get(wrapped, "$[0].msgs", "array<variant>")
    single = F.try_variant_get(wrapped, "$[1]", "string") == _PAYLOAD_END
    return F.when(single & (F.size(arr) > 0), arr)


def _texts_of(payload: Column) -> Column:
    """The original JSON text of each element of ``msgs``."""
    return F.from_json(payload, "msgs array<string>").getField("msgs")


def _typed_messages(df: DataFrame, tz: str, keep: list) -> DataFrame:
    """Message columns from the exploded variant ``_e``, computed in stages.

    Each stage is its own projection, so every variant lookup and type probe
    runs once per message (Spark keeps projections apart when merging them
    would repeat expensive expressions).
    """
    e = F.col("_e")
    s1 = df.select(
        *keep,
        jsonv.json_path(e, "$.time").alias("_tv"),
        jsonv.json_path(e, "$.extra").alias("_extra_v"),
        F.try_variant_get(e, "$", "struct<__probe:int>").isNotNull().alias("_obj"),
        *[jsonv.json_text_or_empty(e, f"$.{f}").alias(f) for f in MESSAGE_FIELDS if f != "time"],
    )
    s2 = s1.select(
        "*",
        F.schema_of_variant("_tv").alias("_tk"),
        F.try_variant_get("_tv", "$", "string").alias("_tt"),
        F.when(~jsonv.is_json_null(F.col("_extra_v")), F.to_json("_extra_v")).otherwise(F.lit("")).alias("_xj"),
        F.try_variant_get("_extra_v", "$", "struct<__probe:int>").isNotNull().alias("_xobj"),
        F.try_variant_get("_extra_v", "$.id", "string").alias("_xid"),
    )
    kind, text = F.col("_tk"), F.col("_tt")
    digits = (kind == "STRING") & text.rlike(r"^[0-9]+$")
    is_number = kind.isin(*jsonv.INTEGER_KINDS, *jsonv.FRACTION_KINDS) | kind.startswith("DECIMAL")
    ms = (
        F.when(kind.isin(*jsonv.INTEGER_KINDS) | digits, text.try_cast("bigint"))
        .when(is_number, F.floor(F.try_variant_get("_tv", "$", "double")).try_cast("bigint"))
    )
    s3 = s2.select("*", ms.alias("_ms_raw"), F.coalesce(is_number | digits, F.lit(False)).alias("_numeric"))
    s3 = s3.select("*", usable_epoch_ms(F.col("_ms_raw")).alias("_ms"))
    s3 = s3.select("*", epoch_ms_to_local(F.col("_ms"), tz).alias("_local"))
    long_extra = F.length("_xj") > 2
    reason = (
        F.when(~F.col("_obj"), F.lit("bad_json"))
        .when(F.col("_tv").isNull() | F.is_variant_null(F.col("_tv")), F.lit("missing_time"))
        .when(~F.col("_numeric") | F.col("_ms").isNull(), F.lit("bad_time"))
        .when(long_extra & ~F.col("_xobj"), F.lit("bad_extra"))
    )
    return s3.select(
        *keep,
        *[F.col(f) for f in MESSAGE_FIELDS if f != "time"],
        F.coalesce(local_to_text(F.col("_local")), F.lit("")).alias("time"),
        F.when(long_extra, F.coalesce(F.col("_xid"), F.lit(""))).otherwise(F.lit("")).alias("extra_id"),
        "_extra_v",
        reason.alias("reason"),
    )


def classified_messages(lines: DataFrame, tz: str = "UTC", keep: tuple = ()) -> DataFrame:
    """One row per message of every counted line, with its reject reason.

    Lines whose payload is unusable give one row with ``pos`` NULL and reason
    ``bad_json``.  Columns: ``keep``, timestr, offsetNum, pos, the click
    columns, reason (NULL for good messages), raw (text of a rejected record)
    and ``_text``/``_e``, the message as written and as parsed, for later
    projections; ``_text`` is the whole payload for an unusable line.
    """
    env = with_envelope(line_filter(lines))
    payload = F.col("payload")
    parts = F.arrays_zip(_msgs_of(payload).alias("e"), _texts_of(payload).alias("text"))
    staged = env.select(*keep, "timestr", "offsetNum", payload, parts.alias("_parts"))
    exploded = staged.select(
        *keep, "timestr", "offsetNum",
        F.when(F.col("_parts").isNull(), payload).alias("_unusable"),
        F.posexplode_outer("_parts").alias("pos", "_m"),
    ).select(*keep, "timestr", "offsetNum", "pos", F.col("_m.e").alias("_e"),
             F.coalesce("_unusable", "_m.text").alias("_text"))
    carry = [*keep, "timestr", "offsetNum", "pos", "_text", "_e"]
    out = _typed_messages(exploded, tz, carry)
    line_bad = F.col("pos").isNull()
    return out.select(
        *keep, "timestr", "offsetNum", "pos",
        *[F.col(c) for c in MESSAGE_FIELDS], "extra_id",
        F.when(line_bad, F.lit("bad_json")).otherwise(F.col("reason")).alias("reason"),
        "_text", "_e", "_extra_v",
    )


def clean_log(lines: DataFrame, tz: str = "UTC", keep: tuple = ()) -> DataFrame:
    """The click table: one row per good message, in line and array order.

    ``keep`` names input columns (such as ``path``) to carry along in front.
    """
    msgs = classified_messages(lines, tz, keep)
    return msgs.filter(F.col("reason").isNull()).select(*keep, *CLICK_COLUMNS)


def flat_messages(lines: DataFrame, tz: str = "UTC", keep: tuple = ()) -> DataFrame:
    """:func:`classified_messages` in plain columns to be stored: ``keep``, the click columns, pos, reason and raw.

    ``raw`` is the text of a rejected record, NULL for a good message.
    """
    return classified_messages(lines, tz, keep).select(
        *keep, *CLICK_COLUMNS, F.col("pos").cast("int").alias("pos"), "reason",
        F.when(F.col("reason").isNotNull(), _raw_record()).alias("raw"))


def write_clean_log(lines: DataFrame, path: str, tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Write the click table and the reject table under ``path`` in one pass over the lines.

    Returns both as read back: the rows of :func:`clean_log` and of :func:`log_rejects`.
    """
    both = flat_messages(lines, tz).withColumn("rejected", F.col("reason").isNotNull())
    both.write.partitionBy("rejected").parquet(path)
    back = lines.sparkSession.read.schema(both.schema).parquet(path)
    return (back.filter(~F.col("rejected")).select(*CLICK_COLUMNS),
            back.filter("rejected").select("offsetNum", "pos", "reason", "raw"))


def clean_log_with_pos(lines: DataFrame, tz: str = "UTC", keep: tuple = ()) -> DataFrame:
    """:func:`clean_log` plus the message's 0-based array position ``pos``."""
    msgs = classified_messages(lines, tz, keep)
    # A filter on parsed columns would move below the parser and parse every message once
    # more.  It cannot pass the rows of an array, here of one row.
    row = F.struct(*keep, *CLICK_COLUMNS, "pos", "reason")
    return msgs.select(F.inline_outer(F.array(row))).filter(F.col("reason").isNull()).drop("reason")


def rejects_of(msgs: DataFrame, keep: tuple = ()) -> DataFrame:
    """Reject rows (offsetNum, pos, reason, raw) of :func:`classified_messages`.

    ``raw`` is the payload for a line-level reject; for a message it is the
    element's original JSON text (key order as written), read only for the
    rejected rows.
    """
    bad = msgs.filter(F.col("reason").isNotNull())
    return bad.select(*keep, "offsetNum", F.col("pos").cast("int").alias("pos"), "reason", _raw_record().alias("raw"))


def _raw_record() -> Column:
    kind = jsonv.json_kind(F.col("_e"))
    element = F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.col("_text")).otherwise(F.to_json(F.col("_e")))
    return F.when(F.col("pos").isNull(), F.col("_text")).otherwise(F.coalesce(element, F.to_json(F.col("_e"))))


def log_rejects(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every counted line or message that cannot become a click, with a reason."""
    return rejects_of(classified_messages(lines, tz))


def route_warehouse(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Warehouse layout: the click rows with ``extra`` as the message's raw JSON.

    The raw text keeps the line's key order: it is read from the element's
    original text (``from_json`` into strings copies the structure as written).
    """
    msgs = classified_messages(lines, tz).filter(F.col("reason").isNull())
    kind = jsonv.json_kind(F.col("_extra_v"))
    extra = (
        F.when(jsonv.is_json_null(F.col("_extra_v")), F.lit(""))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"),
              F.get_json_object("_text", "$.extra"))
        .otherwise(F.to_json(F.col("_extra_v")))
    )
    return msgs.select(*CLICK_COLUMNS[:-1], F.coalesce(extra, F.lit("")).alias("extra"))


def route_keyed(clicks: DataFrame) -> DataFrame:
    """Keyed layout: the click table with ``fromtype`` moved last."""
    cols = [c for c in CLICK_COLUMNS if c != "fromtype"] + ["fromtype"]
    return clicks.select(*cols)


def extract_embedded(lines: DataFrame, tz: str = "UTC", col: str = "line") -> DataFrame:
    """Messages of the ``msgs`` JSON found anywhere in lines containing ``prod``.

    No ``[ERROR]`` envelope is needed: the text from the first ``{"msgs":`` to
    the last ``}]}`` is parsed; the same message rules as :func:`clean_log`
    apply and no envelope columns are produced.
    """
    c = F.col(col)
    found = F.regexp_extract(c, r'(\{"msgs":.*\}\]\})', 1)
    staged = lines.filter(c.contains("prod")).select(
        _msgs_of(F.when(found != "", found)).alias("_msgs")
    )
    # the outer form keeps Spark from testing the array's size in a filter that parses once more
    exploded = staged.select(F.posexplode_outer("_msgs").alias("pos", "_e")).filter("pos is not null")
    out = _typed_messages(exploded, tz, [])
    return out.filter(F.col("reason").isNull()).select(*MESSAGE_FIELDS, "extra_id")


def stream_filter_raw(lines: DataFrame, col: str = "line") -> DataFrame:
    """H5 production error lines to the 11 raw message fields, as written.

    No time conversion, no extra and no rejection: every object element of a
    counted line gives one row.  Works on batch and streaming DataFrames.
    """
    env = with_envelope(line_filter(lines, tokens=("[ERROR]", "prod", "H5"), col=col), col)
    payload = F.col("payload")
    staged = env.select(F.arrays_zip(_msgs_of(payload).alias("e"), _texts_of(payload).alias("raw"),
                                     _texts_of(jsonv.quote_numbers(payload)).alias("quoted")).alias("_m"))
    out = staged.select(F.posexplode_outer("_m").alias("pos", "m")).filter("pos is not null").filter(jsonv.is_object(F.col("m.e")))
    schema = ", ".join(f"`{f}` string" for f in MESSAGE_FIELDS)
    fields = out.select(F.from_json("m.raw", schema).alias("raw"), F.from_json("m.quoted", schema).alias("quoted"))
    return fields.select(*[F.coalesce(jsonv.number_as_written(F.col("raw")[f], F.col("quoted")[f]), F.lit("")).alias(f)
                           for f in MESSAGE_FIELDS])


def backfill_user_id(msgs: DataFrame, app_users: DataFrame) -> DataFrame:
    """Give old iOS/Android messages without an app user the mapped one.

    ``msgs`` holds accepted messages with ``user_id`` (legacy id text) and
    ``app_user_id``.  The mapping keeps, per legacy id, the smallest non-null
    app user id; it is aggregated before the join, so repeated or conflicting
    mapping rows cannot multiply messages.
    """
    mapping = (
        app_users.filter(F.col("app_user_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").cast("string").alias("_uid"))
        .agg(F.min("app_user_id").alias("_mapped"))
    )
    # Canonical decimal text of the legacy id, so "007" finds user 7.
    legacy = F.when(
        (F.col("app_user_id") == "") & F.col("fromtype").isin("ios", "android") & F.col("user_id").rlike(r"^[0-9]+$"),
        F.col("user_id").try_cast("bigint").cast("string"))
    # Messages that need no lookup get keys that match nothing and spread over all partitions.
    spread = F.concat(F.lit("#"), F.xxhash64(*msgs.columns))
    found = msgs.withColumn("_uid", F.coalesce(legacy, spread)).join(mapping, "_uid", "left")
    return found.withColumn("app_user_id", F.coalesce("_mapped", "app_user_id")).drop("_uid", "_mapped")


def messages_with_legacy_id(lines: DataFrame, tz: str = "UTC", fields: tuple = ()) -> DataFrame:
    """Accepted messages with ``pos``, the legacy ``user_id`` text and further click ``fields``."""
    # The array of one row keeps the filter above the parser, as in clean_log_with_pos.
    row = F.struct(
        "timestr", "offsetNum", F.col("pos").cast("int").alias("pos"), "fromtype",
        jsonv.json_text_or_empty(F.col("_e"), "$.user_id").alias("user_id"),
        "app_user_id", *fields, "reason",
    )
    msgs = classified_messages(lines, tz).select(F.inline_outer(F.array(row)))
    return msgs.filter(F.col("reason").isNull()).drop("reason")


def lookback(clicks: DataFrame, as_of: str, days: int, time_col: str = "time") -> DataFrame:
    """Clicks whose time falls on a date from ``as_of - days`` to ``as_of``."""
    d = F.try_to_date(F.substring(F.col(time_col), 1, 10), "yyyy-MM-dd")
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return clicks.filter(d.between(start, F.lit(as_of).cast("date")))


def extra_id_counts(clicks: DataFrame) -> DataFrame:
    """Click rows per non-empty (app_user_id, extra_id).

    A plain grouped count: Spark aggregates partially before the shuffle, so
    a heavy user costs one row per map task, not one per click.
    """
    return (
        clicks.filter((F.col("app_user_id") != "") & (F.col("extra_id") != ""))
        .groupBy("app_user_id", "extra_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
