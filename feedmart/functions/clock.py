"""Two clocks: UTC instants for visibility, local wall-clock for reporting.

Feed instants arrive as ``TimestampType``. Outputs carry wall-clock values as
``TimestampNTZType``. The conversions below never depend on the session time
zone: an instant becomes UTC wall-clock by adding its epoch microseconds to
the NTZ epoch, and UTC wall-clock becomes local with ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_wall(instant: Column | str) -> Column:
    """UTC wall-clock (timestamp_ntz) of an instant."""
    micros = F.unix_micros(_c(instant))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_NTZ_EPOCH))


def local_wall(instant: Column | str, zone: str) -> Column:
    """Wall-clock time (timestamp_ntz) of an instant in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall(instant))


def fx_date(local: Column | str, fixing_hour: int) -> Column:
    """Date of the FX fixing in force at a local wall-clock time.

    Fixings are published at ``fixing_hour`` local time: from then on the
    day's own fixing applies, before it the previous day's. Only the
    wall-clock fields are read, so no time zone takes part.
    """
    hour = int(fixing_hour)
    if not 0 <= hour <= 23:
        raise ValueError(f"fixing hour out of range: {fixing_hour}")
    ts = _c(local)
    day = ts.cast("date")
    return F.when(F.hour(ts) >= hour, day).otherwise(F.date_sub(day, 1))


def minute_index(local: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock time, truncated to the minute.

    Built from the calendar fields (day number, hour, minute) so that no
    session time zone can shift a wall-clock time that does not exist there.
    """
    ts = _c(local)
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def local_hour(instant: Column | str, zone: str) -> Column:
    return F.hour(local_wall(instant, zone))


def local_date(instant: Column | str, zone: str) -> Column:
    return local_wall(instant, zone).cast("date")


def local_midnight_micros(dates_iso: list[str], zone: str) -> list[int]:
    """Epoch microseconds of local midnight starting each given ISO date."""
    from datetime import datetime
    from zoneinfo import ZoneInfo

    tz = ZoneInfo(zone)
    out = []
    for d in dates_iso:
        local = datetime.fromisoformat(d).replace(tzinfo=tz)
        out.append(int(local.timestamp()) * 1_000_000)
    return out
