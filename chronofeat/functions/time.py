"""Zone-safe time helpers.

Feature histories are usually stored as ``TIMESTAMP_NTZ`` (wall clock, no zone). These helpers keep
arithmetic on such columns zone-free, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Optional, Union

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

TimeLike = Union[str, datetime, date]

def ts_literal(value: TimeLike, dtype: DataType = TimestampNTZType()) -> Column:
    """A timestamp literal of the given type, parsed from text so no zone shift applies."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast(dtype.simpleString() if isinstance(dtype, TimestampNTZType) else "timestamp")


def micros(col: Union[Column, str], dtype: DataType) -> Column:
    """Microseconds since the epoch, monotone in the timestamp ``col``.

    For ``TIMESTAMP_NTZ`` this is built from the stored calendar fields, never through a zone
    conversion, so a daylight-saving gap in the session zone cannot reorder values. ``col`` may be a
    SQL reference such as ```_v`.`t``` -- then the whole expression is built in one call.
    """
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.expr(col) if isinstance(col, str) else col)
    if isinstance(col, str):
        x = f"CAST({col} AS TIMESTAMP_NTZ)"
        return F.expr(
            f"CAST(unix_date(CAST({x} AS DATE)) AS BIGINT) * 86400000000"
            f" + (CAST(hour({x}) AS BIGINT) * 3600 + CAST(minute({x}) AS BIGINT) * 60) * 1000000"
            f" + CAST(date_part('SECOND', {x}) * 1000000 AS BIGINT)"
        )
    c = col.cast("timestamp_ntz")
    day_us = F.unix_date(c.cast("date")).cast("bigint") * F.lit(86_400_000_000)
    clock_us = (F.hour(c).cast("bigint") * 3600 + F.minute(c).cast("bigint") * 60) * F.lit(1_000_000)
    sec_us = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    return day_us + clock_us + sec_us


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def interval(td: timedelta) -> Column:
    """A day-time interval literal."""
    return F.lit(td)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds between two zone-free times, whatever the session's zone does between them."""
    return micros(end, TimestampNTZType()) - micros(start, TimestampNTZType())


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative when end precedes start)."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def day_start(col: Column) -> Column:
    """Midnight of the calendar day of ``col``, without zone."""
    return col.cast("date").cast("timestamp_ntz")


def is_positive(td: Optional[timedelta]) -> bool:
    """A TTL is applied only when it is set and non-zero."""
    return bool(td) and td > timedelta(0)


def is_timestamp(dtype: DataType) -> bool:
    return isinstance(dtype, (TimestampType, TimestampNTZType))
