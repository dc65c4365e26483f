"""Spine time bounds and the history pruning they allow."""

from __future__ import annotations

from datetime import timedelta
from typing import Optional

from pyspark.sql import Column, DataFrame, functions as F

from pyspark.sql.types import TimestampNTZType

from chronofeat.functions.time import is_positive, ts_literal


def spine_time_bounds(spine: DataFrame, time_col: str) -> DataFrame:
    """One row: ``min_time``, ``max_time`` over non-null times and ``n_rows`` over all rows.

    A single aggregation with map-side partials; nothing is collected.
    """
    return spine.agg(
        F.min(time_col).alias("min_time"),
        F.max(time_col).alias("max_time"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def spine_bounds(spine: DataFrame, spine_time: str) -> tuple:
    """Earliest and latest non-null spine time, computed by one small aggregate job.

    Only the two values reach the driver. Both are None for an empty or all-null spine.
    """
    row = spine.agg(F.min(spine_time), F.max(spine_time)).first()
    return (row[0], row[1])


def _literal(value, dtype) -> Column:
    if isinstance(dtype, TimestampNTZType):
        return ts_literal(value)
    return F.lit(value).cast(dtype)


def reach_filters(
    event_time: str,
    dtype,
    spine: DataFrame,
    spine_time: str,
    ttl: Optional[timedelta] = None,
    *,
    eager: bool = False,
    bounds: Optional[tuple] = None,
    date_column: Optional[str] = None,
) -> list[Column]:
    """Conditions keeping history rows with event time in ``[min(spine) - ttl, max(spine)]``.

    Lazy form: each bound is an uncorrelated scalar subquery compared bare with the column. Spark
    pushes one such condition into a Parquet scan, so the most selective one comes first: the
    lower bound when a TTL applies (it cuts the long past), else the upper bound.

    Eager form: one small aggregate job computes both bounds as literals (or ``bounds`` passes
    them in, so several views share one job), which the scan pushes down together and which also
    prune partitions of a date-partitioned history. An empty or all-null spine gives a condition
    that keeps nothing. ``date_column`` holds the event time's date and gets the same bounds.
    """
    t = spine.select(F.col(spine_time).cast(dtype).alias("t"))
    col = F.col(event_time)
    use_ttl = is_positive(ttl)
    if eager or bounds is not None:
        lo, hi = bounds if bounds is not None else spine_bounds(t, "t")
        if hi is None:
            return [F.lit(False)]
        conds = [col <= _literal(hi, dtype)]
        if date_column:
            conds.append(F.col(date_column) <= _literal(hi, dtype).cast("date"))
        if use_ttl:
            low = _literal(lo, dtype) - F.lit(ttl)
            conds.insert(0, col >= low)
            if date_column:
                conds.append(F.col(date_column) >= low.cast("date"))
        return conds
    upper = col <= t.agg(F.max("t")).scalar()
    if not use_ttl:
        return [upper]
    return [col >= t.agg(F.min("t") - F.lit(ttl)).scalar(), upper]


def time_range_filter(
    history: DataFrame,
    event_time: str,
    spine: DataFrame,
    spine_time: str,
    ttl: Optional[timedelta] = None,
    *,
    eager: bool = True,
) -> DataFrame:
    """Keep history rows with event time in ``[min(spine) - ttl, max(spine)]``, both inclusive.

    Without a TTL (or a zero one) only the upper bound applies. Rows with a null event time are
    dropped, and an empty or all-null spine yields no rows. Pruning never changes an as-of result.
    By default the two bounds are computed first (one small aggregate job) so that both reach the
    scan as literals; ``eager=False`` keeps the plan lazy with scalar subqueries instead.
    """
    dtype = history.schema[event_time].dataType
    conds = reach_filters(event_time, dtype, spine, spine_time, ttl, eager=eager)
    out = history.where(F.col(event_time).isNotNull() & conds[0])
    for c in conds[1:]:
        out = out.where(c)
    return out
