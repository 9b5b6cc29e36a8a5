"""Time expressions that do not depend on the session time zone.

Event days, hours and minutes are defined in UTC. ``to_date`` and
``date_trunc`` follow ``spark.sql.session.timeZone``, so these helpers work on
the epoch value instead: the results are the same on any cluster setting and
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_DAY = 86_400

# Epoch milliseconds of 0001-01-01 00:00:00.000 UTC and 9999-12-31 23:59:59.999 UTC,
# the range of instants a timestamp column can hold.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts: Column | str, unit_micros: int) -> Column:
    """Truncate an instant to a whole multiple of ``unit_micros`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_minute(ts: Column | str) -> Column:
    return floor_micros(ts, MICROS_PER_MINUTE)


def utc_hour(ts: Column | str) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    seconds = F.unix_seconds(_col(ts))
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, truncated toward negative infinity."""
    return F.unix_millis(_col(ts))


def millis_to_instant(millis: Column | str) -> Column:
    """Epoch milliseconds to an instant; NULL outside years 1 to 9999."""
    m = _col(millis)
    return F.when(m.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def parse_epoch_millis_text(text: Column | str) -> Column:
    """Epoch-millisecond text to an instant.

    Accepts an optional ``-`` followed by ASCII digits only, no blanks or plus
    sign, fitting a signed 64-bit integer and landing in years 1 to 9999;
    anything else gives NULL. ``try_cast`` keeps overflow from failing the job
    under ANSI mode.
    """
    t = _col(text)
    millis = F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))
    return millis_to_instant(millis)
