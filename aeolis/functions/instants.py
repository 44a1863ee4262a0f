"""Reading times: parsing, keys, parts and slot arithmetic.

Readings carry zone-less local times. They are parsed into ``timestamp_ntz``, so no
session time zone or daylight-saving rule can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeolis.functions.columns import as_column

# Accepted reading-time layouts: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS';
# 'YYYY-MM-DD HH:MM'; 'A/B/YYYY HH:MM', day first, or month first where B can only be a day.
ISO_ANY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}| [0-9]{2}:[0-9]{2})$"
DAY_FIRST = r"^([0-9]{1,2})/(0?[0-9]|1[0-2])/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})$"
MONTH_FIRST = r"^([0-9]{1,2})/(1[3-9]|[2-9][0-9])/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})$"

# Optional report bounds: a date alone (its midnight) or a date with a time.
BOUND_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
BOUND_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$"

SLOT_MINUTES = 30
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def _assemble(y, mo, d, h, mi, s) -> Column:
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, s)


def parse_instant(text) -> Column:
    """Parse a reading-time text to ``timestamp_ntz``; unreadable text fails the job.

    Slash dates are rewritten to the ISO layout, which nearly every row uses, and one plain cast (zone-free) reads
    them all. Filters make Spark repeat this expression, so it has to stay short: the JVM never
    compiles a scan whose code exceeds 8,000 bytes.
    """
    c = as_column(text)
    iso = (F.when(c.rlike(ISO_ANY), c)
           .when(c.rlike(DAY_FIRST), F.regexp_replace(c, DAY_FIRST, "$3-$2-$1 $4"))
           .when(c.rlike(MONTH_FIRST), F.regexp_replace(c, MONTH_FIRST, "$3-$1-$2 $4")))
    unreadable = F.raise_error(F.concat(F.lit("unreadable reading time: "), c)).cast("timestamp_ntz")
    return F.coalesce(iso.try_cast("timestamp_ntz"), F.when(c.isNotNull(), unreadable))


def parse_bound(text) -> Column:
    """Parse an optional report bound; a date alone means its midnight, null stays null."""
    c = as_column(text)
    date_only = _assemble(*(_part(c, BOUND_DATE, i) for i in range(1, 4)),
                          F.lit(0), F.lit(0), F.lit(0))
    seconds = F.regexp_extract(c, BOUND_DATE_TIME, 7)
    date_time = _assemble(*(_part(c, BOUND_DATE_TIME, i) for i in range(1, 6)),
                          F.when(seconds == "", F.lit(0)).otherwise(seconds.try_cast("int")))
    parsed = F.when(c.rlike(BOUND_DATE), date_only).when(c.rlike(BOUND_DATE_TIME), date_time)
    return (F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit("unreadable time bound: "), c)))
            .otherwise(parsed))


def time_key(ts) -> Column:
    """Integer key ``yyyyMMddHHmm`` of an instant; seconds are not part of it."""
    t = as_column(ts)
    return (F.year(t).cast("long") * 100000000 + F.month(t) * 1000000 + F.dayofmonth(t) * 10000
            + F.hour(t) * 100 + F.minute(t)).cast("long")


def month_label(ts) -> Column:
    """``yyyy-MM`` label of an instant, as used for month partitions."""
    return F.date_format(as_column(ts), "yyyy-MM")


def file_month_label(ts) -> Column:
    """``yyyy_MM`` label of an instant, as used in landed file names."""
    return F.date_format(as_column(ts), "yyyy_MM")


def date_parts(ts, names=("ano", "mes", "dia", "hora", "minuto")) -> list[Column]:
    """Year, month, day, hour and minute of an instant as integer columns."""
    t = as_column(ts)
    fns = (F.year, F.month, F.dayofmonth, F.hour, F.minute)
    return [fn(t).cast("int").alias(n) for fn, n in zip(fns, names)]


def expected_slots(first, last, step_minutes: int = SLOT_MINUTES) -> Column:
    """Number of ``step_minutes`` slots from ``first`` to ``last``, both ends included."""
    minutes = F.timestamp_diff("MINUTE", as_column(first), as_column(last))
    return (F.floor(minutes / F.lit(step_minutes)) + 1).cast("long")
