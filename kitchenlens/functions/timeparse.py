"""Kitchen clock readings as native Column expressions.

The point-of-sale devices send kitchen ticket times as UTC text such as
``2025-09-03 08:05:00``. Every helper here is a plain Spark expression, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable clock text: four-digit year, then month and day of one or two digits,
# one or more white-space characters, then hour, minute and second of one or two digits.
KITCHEN_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[\s\p{IsWhite_Space}]+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)

# Zone whose wall clock the reports show.
DEFAULT_ZONE = "Asia/Riyadh"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kitchen_fields(text: Column | str) -> Column:
    """The six clock fields of a readable text as ARRAY<INT>, else null.

    Readable means: four-digit year, then month and day of one or two digits, white
    space, then hour, minute and second of one or two digits, nothing else around.
    """
    text = _col(text)
    parts = F.transform(F.split(text, r"[^0-9]+"), lambda p: p.try_cast("int"))
    return F.when(text.rlike(KITCHEN_TIME_PATTERN), parts)


def utc_from_fields(fields: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ from clock fields; null for impossible dates or second 60."""
    f = [F.element_at(fields, i) for i in range(1, 7)]
    stamp = F.try_make_timestamp_ntz(f[0], f[1], f[2], f[3], f[4], f[5].cast("decimal(16,6)"))
    return F.when(f[5] < 60, stamp)


def parse_kitchen_utc(text: Column | str) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of a readable text, else null.

    Accepts unpadded fields and runs of inner white space. Rejects anything else:
    a ``T`` separator, fractions, zone letters, outer spaces, impossible calendar
    dates and second 60. The result does not depend on the session time zone.
    For large inputs prefer staging ``kitchen_fields`` and ``utc_from_fields`` in
    two selects so the text is split once.
    """
    return utc_from_fields(kitchen_fields(text))


def kitchen_time_outcome(text: Column | str) -> Column:
    """'missing' for null or empty text, 'ok' when readable, otherwise 'bad'."""
    text = _col(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(parse_kitchen_utc(text).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def utc_to_local(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Shift a UTC wall-clock TIMESTAMP_NTZ to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def wall_clock(instant: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local wall-clock TIMESTAMP_NTZ of an instant-typed TIMESTAMP in ``zone``.

    The instant's microseconds since the epoch are added to the NTZ epoch (giving
    the UTC wall clock) and then shifted to ``zone``; the session time zone plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)
    return utc_to_local(utc, zone)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock reading.

    Built from the calendar day and the clock fields, so no session time zone (and
    no daylight-saving shift) enters the arithmetic.
    """
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("long")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock reading."""
    ts = _col(ts)
    whole_minutes = epoch_seconds(ts) - F.second(ts)
    return whole_minutes * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end as minutes rounded to 2 decimals.

    Null when either end is null; zero and negative durations are kept. Seconds
    times 5/3 never lands on a half, so the rounding is unambiguous.
    """
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return F.rint(seconds.cast("double") * 5 / 3) / 100


def previous_business_date(as_of: Column | str) -> Column:
    """The calendar day before ``as_of``: the day a daily run reports on."""
    return F.date_sub(_col(as_of), 1)


REPORT_NAME_PREFIX = "kitchen_performance_report_"


def report_name(business_date: Column | str) -> Column:
    """Report name for a business date, e.g. kitchen_performance_report_2024-02-29."""
    return F.concat(F.lit(REPORT_NAME_PREFIX), F.date_format(_col(business_date), "yyyy-MM-dd"))
