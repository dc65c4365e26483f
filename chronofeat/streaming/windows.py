"""Features over sliding event-time windows of a stream, kept in the serving snapshot."""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType

from chronofeat.functions.time import micros


def _one_form(df: DataFrame, name: str) -> Column:
    """The column with all NaN alike and no negative zero, so that equal values have equal bytes."""
    if not isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return F.col(name)
    kind = df.schema[name].dataType.simpleString()
    return F.when(F.isnan(name), F.lit(float("nan")).cast(kind)).otherwise(F.col(name) + F.lit(0).cast(kind)).alias(name)


def window_features(
    stream: DataFrame,
    keys: Sequence[str],
    event_time: str,
    arrival: str,
    values: Sequence[str],
    *,
    replay_columns: Sequence[str],
    hours: int = 24,
    lateness: timedelta = timedelta(hours=48),
) -> DataFrame:
    """(keys, window_end, n_updates, mean_...): each key's count and means over the last ``hours`` hours.

    Windows end at full hours and a key's current one is the first to end after its newest event. A row
    counts if its key and event time are known and it arrived within ``lateness`` of its event time, not
    before it. Rows that agree in ``replay_columns`` are replays and count once. Means leave out nulls and NaN.

    No later row can carry an event time more than ``lateness`` before the newest one seen, so that is the
    watermark: windows and replay marks that lie before it leave the state. Times are handled without zone.
    Write the result in update mode, newest window first, as with :func:`chronofeat.streaming.ingest.stream_into_snapshot`.
    """
    if arrival in replay_columns or not {*keys, event_time} <= set(replay_columns):
        raise ValueError("replays agree in keys and event time, and differ in their arrival")
    age = F.col(arrival) - F.col(event_time)
    known = stream.where(F.col(event_time).isNotNull() & (age >= F.lit(timedelta(0))) & (age <= F.lit(lateness)))
    for key in keys:
        known = known.where(F.col(key).isNotNull())
    plain = known.select(*(_one_form(known, c) for c in dict.fromkeys([*replay_columns, *values])))
    timed = plain.withColumn("_at", F.timestamp_micros(micros(event_time, TimestampNTZType())))
    once = timed.withWatermark("_at", f"{int(lateness.total_seconds())} seconds").dropDuplicates([*replay_columns, "_at"])

    def mean(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.avg(F.when(~F.isnan(value), value)).alias(f"mean_{name}")

    windows = once.groupBy(*keys, F.window("_at", f"{hours} hours", "1 hour").alias("_window"))
    counted = windows.agg(F.count("*").alias("n_updates"), *(mean(v) for v in values), F.max("_at").alias("_newest"))
    # Later windows hold the newest event too, but not in their last hour.
    current = counted.where(F.col("_newest") >= F.col("_window.end") - F.expr("INTERVAL 1 HOUR"))
    end = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, CAST(unix_seconds(_window.end) DIV 3600 AS INT), 0, 0)")
    return current.select(*keys, end.alias("window_end"), "n_updates", *(f"mean_{v}" for v in values))
