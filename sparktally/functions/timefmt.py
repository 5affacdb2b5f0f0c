"""Event-time helpers: epoch milliseconds, fixed windows and zoned labels.

Window arithmetic is done on epoch milliseconds (``BIGINT``) so that it is
exact and independent of the session time zone; labels are rendered from a
``TIMESTAMP_NTZ`` so that they do not depend on it either.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone in which times are shown and time-range parameters are read.
DISPLAY_ZONE = "America/Los_Angeles"
#: Format of shown times (window starts, processing times).
DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
#: Format of the time-range parameters (start and stop of a report).
RANGE_PARAM_FORMAT = "%Y-%m-%d-%H-%M"

MINUTE_MS = 60_000
# Largest magnitude of epoch milliseconds that a Spark timestamp can hold.
_MAX_TS_MS = 9_223_372_036_854_775
_DAY_MS = 86_400_000


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a ``TIMESTAMP``; null when out of range."""
    return F.when(ms.between(-_MAX_TS_MS, _MAX_TS_MS), F.timestamp_millis(ms))


def _utc_wall_clock(ms: Column) -> Column:
    return F.timestamp_add("MILLISECOND", ms, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def format_ms(ms: Column, zone: str = DISPLAY_ZONE, fmt: str = DISPLAY_FORMAT) -> Column:
    """Epoch milliseconds shown as local time in ``zone``; null where no timestamp exists."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _utc_wall_clock(ms))
    return F.when(ms.between(_DAY_MS - _MAX_TS_MS, _MAX_TS_MS - _DAY_MS), F.date_format(local, fmt))


def format_timestamp(ts: Column, zone: str = DISPLAY_ZONE, fmt: str = DISPLAY_FORMAT) -> Column:
    """A ``TIMESTAMP`` shown as local time in ``zone``."""
    return format_ms(F.unix_millis(ts), zone, fmt)


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned half-open window ``[s, s + size)`` holding ``ms``.

    Null where that start lies below the 64-bit range.
    """
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def processing_time(clock: Column | None = None, zone: str = DISPLAY_ZONE) -> Column:
    """Wall-clock time of emission, shown in ``zone``.

    Pass a fixed ``clock`` (a timestamp column or literal) to make output
    reproducible in tests.
    """
    ts = clock if clock is not None else F.current_timestamp()
    return format_timestamp(ts, zone)


def parse_zoned_minute(text: str, zone: str = DISPLAY_ZONE) -> int:
    """``yyyy-MM-dd-HH-mm`` local time in ``zone`` to epoch milliseconds.

    A time that does not exist locally (inside a spring clock change) is
    refused; an ambiguous one (autumn) takes the earlier instant.
    """
    try:
        naive = datetime.strptime(text, RANGE_PARAM_FORMAT)
    except ValueError as exc:
        raise ValueError(f"not a yyyy-MM-dd-HH-mm time: {text!r}") from exc
    tz = ZoneInfo(zone)
    local = naive.replace(tzinfo=tz, fold=0)
    instant = local.astimezone(timezone.utc)
    if instant.astimezone(tz).replace(tzinfo=None) != naive:
        raise ValueError(f"{text!r} does not exist in {zone} (clock change)")
    return int(instant.timestamp() * 1000)

