"""Keep a snapshot current and tell which of its rows changed, with rows that were written late.

A row arrives when both its event time and its created time have passed. Every run takes what arrived since
the end that the last one recorded, however old its event time, so late rows need no backfill. Any number of
runs that are due are worked off in one pass, and the result is the same as if each had run on its own.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from typing import Optional, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from chronofeat.functions.time import ts_literal
from chronofeat.operators.latest import latest_per_key
from chronofeat.plans.snapshot import SnapshotStore, SnapshotVersion, _parse

RUN_END, IS_LATE = "run_end", "is_late"


def refresh_with_changes(
    store: SnapshotStore, history: DataFrame, ends: Sequence[datetime], start: Optional[datetime] = None
) -> Optional[SnapshotVersion]:
    """Run ``store`` up to each of ``ends`` that it has not reached yet, and keep the changes beside it.

    The run ending at ``E`` sees the rows with an event time in ``[start, E)`` that were created before ``E``;
    without a created time a row counts as created at its event time. A change is a key whose newest row is new
    or has another event or created time than before. Rows without a key or an event time are left out, and
    full ties change nothing. Returns the newest version; if no run is due, nothing is written.
    """
    if {RUN_END, IS_LATE} & set(history.columns):
        raise ValueError(f"the history has a column named {RUN_END!r} or {IS_LATE!r}")
    last = store.latest()
    reached = _parse(last.window_end) if last else None
    due = sorted({e for e in ends if reached is None or e > reached})
    if not due:
        return last

    kind = history.schema[store.event_time].dataType
    event = F.col(store.event_time)
    created = F.coalesce(F.col(store.created_time).cast(kind), event) if store.created_time else event
    # Plain comparisons reach the Parquet scan; the greatest of both times would not.
    rows = history.where((event < ts_literal(due[-1], kind)) & (created < ts_literal(due[-1], kind)))
    if start is not None:
        rows = rows.where(event >= ts_literal(start, kind))
    if reached is not None:
        rows = rows.where((event >= ts_literal(reached, kind)) | (created >= ts_literal(reached, kind)))

    ends_before = F.array(*(ts_literal(e, kind) for e in due))
    run = F.size(F.filter(ends_before, lambda e: e <= F.greatest(event, created)))
    newest = latest_per_key(rows.withColumn("_run", run), [*store.keys, "_run"], store.event_time, store.created_time)
    if last is not None:
        newest = newest.unionByName(store.read().withColumn("_run", F.lit(-1)))
    order = F.struct(event, F.col(store.created_time)) if store.created_time else F.struct(event)
    before = Window.partitionBy(*store.keys).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    changed = newest.withColumn("_best", F.max(order).over(before)).where((F.col("_run") >= 0) & (F.col("_best").isNull() | (order > F.col("_best"))))
    previous = F.array(F.lit(None).cast(kind) if reached is None else ts_literal(reached, kind), *(ts_literal(e, kind) for e in due[:-1]))
    late = F.coalesce(event < F.get(previous, F.col("_run")), F.lit(False))

    folder = f"{store.root}/changes/{uuid.uuid4().hex}"
    changed.select(F.get(ends_before, F.col("_run")).alias(RUN_END), *history.columns, late.alias(IS_LATE)).write.parquet(folder)
    written = store.spark.read.parquet(folder)
    return store.merge(written.drop(RUN_END, IS_LATE), window_start=reached or start, window_end=due[-1], changes=folder)


def read_changes(store: SnapshotStore) -> DataFrame:
    """All changes so far: the run's end, the row that is served from then on, and whether it came late.

    A row is late if its event time lies before the end of the run before; the first run has no late rows.
    """
    last = store.latest()
    if last is None or not last.changes:
        raise ValueError("the snapshot has no recorded changes")
    return store.spark.read.parquet(*last.changes)
