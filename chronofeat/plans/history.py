"""Compact a feature history: keep the versions that retrieval can return, stored by event date.

An as-of join only ever returns the last-written version of a key and event time. All others can go, as
can rows without a key or an event time. The result is a new version of a store whose earlier version
stays readable until the new one is complete.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.operators.latest import latest_per_key
from chronofeat.plans.snapshot import SnapshotStore, SnapshotVersion
from chronofeat.specs import Source

EVENT_DATE = "event_date"


def history_store(
    spark: SparkSession, root: str, keys: Sequence[str], event_time: str, created_time: Optional[str] = None
) -> SnapshotStore:
    """A store of one history, with a folder for each event date in every version."""
    return SnapshotStore(spark, root, [*keys, event_time], event_time, created_time, partition_by=[EVENT_DATE])


def compact_history(store: SnapshotStore, *histories: DataFrame) -> SnapshotVersion:
    """Fold ``histories`` into the stored one and switch over to the result as a whole.

    The first history sets the columns; the others are aligned to it by name and may have more. Among rows
    with the same key and event time the one created last stays, whole (a null created time ranks lowest).
    Doing the same again changes nothing. Days with many rows are written by several tasks.
    """
    columns = [c for c in (store.read() if store.latest() else histories[0]).columns if c != EVENT_DATE]
    rows = [h.select(*columns) for h in histories]
    if store.latest():
        rows.insert(0, store.read().select(*columns))
    every = rows[0]
    for more in rows[1:]:
        every = every.unionByName(more)
    kept = latest_per_key(every, store.keys, store.event_time, store.created_time)
    dated = kept.withColumn(EVENT_DATE, F.col(store.event_time).cast("date"))
    spread = dated.hint("rebalance", EVENT_DATE).sortWithinPartitions(EVENT_DATE, *store.keys)
    return store.write(spread)


def compacted_source(store: SnapshotStore) -> Source:
    """The newest version as a source of feature views, whose event dates prune what a retrieval reads."""
    latest = store.latest()
    if latest is None:
        raise ValueError("the history was never compacted")
    return Source(latest.path, store.event_time, store.created_time, date_column=EVENT_DATE)
