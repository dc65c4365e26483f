"""Bring a stored training set up to date after feature rows were pushed, without building it again.

The stored set keeps, for each view, which version every row got. A pushed version replaces it only if it is
newer and was current at the row's time, so the pushed rows alone decide; the history is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.operators.asof import asof_match
from chronofeat.plans.retrieval import get_historical_versions
from chronofeat.plans.snapshot import SnapshotStore, SnapshotVersion
from chronofeat.specs import FeatureView

CHANGED, REPLACED = "changed", "replaced"


def training_set_store(spark: SparkSession, root: str, event_time: str) -> SnapshotStore:
    """Versions of one training set; in each, the rows that changed lie in a folder of their own."""
    return SnapshotStore(spark, root, [], event_time, partition_by=[CHANGED])


def store_training_set(store: SnapshotStore, spine: DataFrame, views: list[FeatureView]) -> SnapshotVersion:
    """Write the training set of ``spine``: its columns and a struct ``{view}__version`` for each view."""
    taken = {CHANGED, REPLACED} & set(spine.columns)
    if taken:
        raise ValueError(f"the spine has columns of reserved names: {sorted(taken)}")
    rows = get_historical_versions(store.spark, spine, views, event_time_column=store.event_time)
    none = F.lit(None).cast("struct<t: timestamp_ntz, c: timestamp_ntz>")
    return store.write(rows.withColumns({REPLACED: none, CHANGED: F.lit(0)}))


def refresh_training_set(store: SnapshotStore, view: FeatureView, pushed: DataFrame) -> DataFrame:
    """Write the training set anew with ``pushed`` rows of ``view`` taken in, and return the rows that changed.

    ``replaced`` holds the times of the version that a changed row had before, null if it had none. The earlier
    training set stays readable. Refreshing with the same rows again changes nothing. Pushed rows without a
    key or an event time match nothing, and full ties keep the stored version.
    """
    source, version = view.source, f"{view.name}__version"
    stored = store.read().drop(CHANGED, REPLACED)
    first = pushed.agg(F.min(source.event_time)).first()[0]
    # No pushed row can reach a time before all of them, so those rows are copied without a shuffle.
    reached = F.coalesce(F.col(store.event_time) >= F.lit(first).cast(stored.schema[store.event_time].dataType), F.lit(False))
    matched = asof_match(
        stored.where(reached), pushed, spine_time=store.event_time, event_time=source.event_time, keys=view.join_keys,
        created_time=source.created_time, features=view.feature_names, ttl=view.ttl, prune=False, out="_pushed",
    )
    old, new = F.col(version), F.col("_pushed")
    newer = new.isNotNull() & (old.isNull() | (F.struct(new.t, new.c) > F.struct(old.t, old.c)))
    swept = matched.select(
        *(F.when(newer, new).otherwise(old).alias(c) if c == version else F.col(c) for c in stored.columns),
        F.when(newer & old.isNotNull(), F.struct(old.t.alias("t"), old.c.alias("c"))).alias(REPLACED),
        newer.cast("int").alias(CHANGED),
    )
    same = stored.where(~reached).withColumns({REPLACED: F.lit(None).cast(swept.schema[REPLACED].dataType), CHANGED: F.lit(0)})
    store.write(swept.unionByName(same))
    return store.read().where(F.col(CHANGED) == 1).drop(CHANGED)
