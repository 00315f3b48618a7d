"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return an interval literal in whole seconds; adding days this way keeps the time of day."""
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the midnight-aligned tumbling window that contains ``timestamp``."""
    seconds = (timestamp - wall_clock(datetime.min)).cast("long")
    return F.floor(seconds / int(duration.total_seconds()))


def slot_start(slot_index: Column, duration: timedelta) -> Column:
    """Return the start time of a window indexed by :func:`slot_number`."""
    return wall_clock(datetime.min) + interval(duration) * slot_index


def days_overdue(due_ts: Column | str, as_of: datetime) -> Column:
    """Return the calendar days from ``due_ts`` to ``as_of``; an entry due that day gives 0."""
    return F.datediff(date_of(wall_clock(as_of)), date_of(due_ts))


def aging_bucket_number(days: Column, bounds: Sequence[int]) -> Column:
    """Return the 1-based aging bucket of ``days``. Bounds are inclusive; null counts as oldest."""
    bucket = F.lit(len(bounds) + 1)
    for number, bound in reversed(list(enumerate(bounds, start=1))):
        bucket = F.when(days <= bound, number).otherwise(bucket)
    return bucket


def aging_bucket(days: Column, bounds: Sequence[int]) -> Column:
    """Return the report label for the aging bucket of ``days``."""
    ranges = [
        f"Até {bounds[0]}",
        *(f"{lower + 1} a {upper}" for lower, upper in pairwise(bounds)),
        f"Acima de {bounds[-1]}",
    ]
    labels = [
        f"{number}. {day_range} dias"
        for number, day_range in enumerate(ranges, start=1)
    ]
    return F.element_at(F.lit(labels), aging_bucket_number(days, bounds))
