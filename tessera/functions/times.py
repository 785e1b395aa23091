"""Time conversions that do not depend on the session time zone.

Epoch values become wall-clock text through TIMESTAMP_NTZ arithmetic, and
wall-clock text becomes an instant by naming its zone in the parsed text, so
the same input gives the same output whatever ``spark.sql.session.timeZone``
is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Epoch milliseconds of 0001-01-01 and of the end of 9999-12-31: the range
# of calendar years a timestamp can show.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def usable_epoch_ms(ms: Column) -> Column:
    """``ms`` when it falls in years 1 to 9999, else NULL (never an error)."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def epoch_ms_to_local(ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock TIMESTAMP_NTZ in ``tz`` of epoch milliseconds."""
    utc = F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_to_text(local: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A TIMESTAMP_NTZ wall-clock value as text.

    The default pattern is assembled from the wall-clock fields, so no step
    passes through the session time zone (``date_format`` would, and shifts
    times inside a daylight-saving gap).
    """
    if fmt != "yyyy-MM-dd HH:mm:ss":
        return F.date_format(local, fmt)
    return F.when(local.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(local), F.month(local), F.dayofmonth(local),
        F.hour(local), F.minute(local), F.floor(F.date_part(F.lit("SECOND"), local)).cast("int"),
    ))


def epoch_ms_to_text(ms: Column, tz: str = "UTC", fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds shown as wall-clock text in ``tz`` (sub-seconds cut)."""
    return local_to_text(epoch_ms_to_local(ms, tz), fmt)


def text_to_instant(text: Column, fmt: str, tz: str = "UTC") -> Column:
    """Parse wall-clock text in ``tz`` into a TIMESTAMP; NULL if it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("|" + tz)), F.lit(fmt + "|VV"))


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of a TIMESTAMP."""
    return F.to_date(epoch_ms_to_local(F.unix_millis(ts), tz))


def ntz_as_utc(ts: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock value read as UTC, as a TIMESTAMP instant.

    Built from the wall-clock fields with an explicit zone, so the session
    time zone plays no part.
    """
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                            F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))
