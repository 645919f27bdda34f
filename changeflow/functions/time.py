"""Time conversions used in labels and zoned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch as a long."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def epoch_millis_text(ts: Column | str) -> Column:
    return epoch_millis(ts).cast("string")


def zoned_business_day(ts: Column | str, zone: str, start_hour: int) -> tuple[Column, Column]:
    """Bounds of the local business day holding ``ts``.

    The business day is the local date in ``zone``, one day earlier when the
    local hour is before ``start_hour``. It runs from ``start_hour``:00 local
    time on that date to the same local time on the next date, so it lasts
    23 or 25 hours across a clock change. Returns (start, end) as instants,
    independent of the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), col.cast("timestamp_ntz"))
    local_date = F.to_date(local)
    day = F.when(F.hour(local) < start_hour, F.date_sub(local_date, 1)).otherwise(local_date)

    def at_hour(d):
        return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(start_hour),
                                F.lit(0), F.lit(0), F.lit(zone))

    return at_hour(day), at_hour(F.date_add(day, 1))
