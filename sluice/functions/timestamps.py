"""Parsing of the approval API's mixed time encodings into UTC instants.

A value may be epoch milliseconds as text, an ISO-8601 instant with 'Z' or an
offset, a zone-less wall-clock date-time (read in a given zone), a date alone
(midnight UTC), or junk.  Spark's own casts misread several of these (a bare
'10:00:00' becomes today, '1d' becomes a number), so every form is recognised
by a regular expression first and built with ``try_make_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"

# Epoch milliseconds: digits with an optional fraction.
_NUMBER = r"^[0-9]+(\.[0-9]+)?$"
# Date, then optional 'T' or space with hours and minutes, optional seconds and
# fraction, then an optional zone ('Z' or an offset).
_DATE_TIME = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})"
              r"(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$")
# JavaScript dates end at 8.64e15 ms from the epoch.
_MAX_MILLIS = 8_640_000_000_000_000


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, _DATE_TIME, group)


def parse_api_time(text: Column, zone: str = DEFAULT_ZONE) -> Column:
    """UTC timestamp (millisecond precision) for one encoded time value, or NULL."""
    t = text
    millis = F.floor(t.try_cast("decimal(38,6)")).cast("decimal(38,0)")
    from_number = F.when(millis > 0, F.when(millis < _MAX_MILLIS,
                                            F.timestamp_millis(millis.cast("long"))))

    year, month, day = (_part(t, i).cast("int") for i in (1, 2, 3))
    hour, minute = _part(t, 4), _part(t, 5)
    seconds_text = F.coalesce(F.nullif(_part(t, 6), F.lit("")), F.lit("00"))
    fraction = F.rpad(F.substring(_part(t, 7), 1, 3), 3, "0")
    seconds = F.concat(seconds_text, F.lit("."), fraction).cast("decimal(8,6)")
    offset = _part(t, 8)
    offset_zone = F.when(offset == "Z", F.lit("UTC")).otherwise(
        F.regexp_replace(offset, r"^([+-][0-9]{2}):?([0-9]{2})$", "$1:$2"))
    has_time = hour != ""
    zone_of_value = F.when(offset != "", offset_zone).otherwise(F.lit(zone))
    from_date_time = F.when(
        has_time,
        F.try_make_timestamp(year, month, day, hour.cast("int"), minute.cast("int"), seconds,
                             zone_of_value),
    ).otherwise(F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))

    # Fast path for the common 'yyyy-MM-dd HH:mm:ss' wall-clock form.  The text
    # is read as UTC (the session zone that ``sluice.session.configure`` sets)
    # and shifted from ``zone``.
    plain = (F.length(t) == 19) & (F.substring(t, 11, 1) == " ") & (F.substring(t, 5, 1) == "-")
    from_plain = F.to_utc_timestamp(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")), zone)

    return F.coalesce(F.when(plain, from_plain),
                      F.when(t.isNull() | (t == ""), F.lit(None).cast("timestamp"))
                      .when(t.rlike(_NUMBER), from_number)
                      .when(t.rlike(_DATE_TIME), from_date_time))
