"""Serve the latest features of many views: one refresh for all snapshots, lookups by reference.

Every online view has its own snapshot store in a common folder, named after the view. A refresh brings
all of them up to one end time. Each store records the end it reached with the version it wrote, so a
refresh that stopped between two views goes on where each of them stood.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import Mapping, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.plans.retrieval import FeatureRefError, output_name, parse_feature_refs
from chronofeat.plans.snapshot import SnapshotStore, SnapshotVersion, lookup, materialize_incremental
from chronofeat.sources.parquet import read_source
from chronofeat.specs import FeatureView


def _stored_columns(view: FeatureView) -> list[str]:
    source = view.source
    times = [source.event_time, *([source.created_time] if source.created_time else [])]
    return list(dict.fromkeys([*view.join_keys, *times, *view.feature_names]))


def view_store(spark: SparkSession, root: str, view: FeatureView) -> SnapshotStore:
    """The snapshot store of one view under ``root``."""
    if not view.join_keys:
        raise ValueError(f"view {view.name!r} has no key to look up")
    source = view.source
    return SnapshotStore(spark, f"{root.rstrip('/')}/{view.name}", view.join_keys, source.event_time, source.created_time)


def refresh_online_views(
    spark: SparkSession, root: str, views: Sequence[FeatureView], end: datetime, *, at_once: int = 4
) -> dict[str, SnapshotVersion]:
    """Bring the snapshots of all online views up to ``end``; views that are not online are skipped.

    A view's first run covers ``[end - ttl, end)``, later ones start at the end it recorded. Up to
    ``at_once`` views run side by side. If one fails, the others still finish before its error is raised,
    and calling again with the same end only repeats what is missing.
    """
    online = [v for v in views if v.online]
    stores = {v.name: view_store(spark, root, v) for v in online}

    def refresh(view: FeatureView) -> SnapshotVersion:
        history = read_source(spark, view.source, columns=_stored_columns(view))
        return materialize_incremental(stores[view.name], history, end, ttl=view.ttl)

    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        runs = {v.name: pool.submit(refresh, v) for v in online}
    return {name: run.result() for name, run in runs.items()}


def get_online_features(
    spark: SparkSession,
    root: str,
    requests: DataFrame,
    views: Sequence[FeatureView],
    refs: Sequence[str],
    *,
    full_feature_names: bool = True,
    event_times: Optional[Mapping[str, str]] = None,
) -> DataFrame:
    """Each request row with the latest stored values of the features named by ``view:feature``.

    Requests carry the views' join keys. A null or unknown key gives nulls for that view only. Features keep
    the order of the references, grouped by view; ``event_times`` names a column for a view's event time,
    which stands before its features. References that are malformed, unknown or belong to a view that is
    not online, and names that collide, are refused before any job runs.
    """
    by_name, event_times = {v.name: v for v in views}, event_times or {}
    groups = parse_feature_refs(refs, by_name)
    taken = set(requests.columns)
    plans = []
    for name, features in groups.items():
        view = by_name[name]
        if not view.online:
            raise FeatureRefError(f"view {name!r} is not online")
        missing = [k for k in view.join_keys if k not in requests.columns]
        if missing:
            raise FeatureRefError(f"requests lack the keys {missing} of view {name!r}")
        names = {f: output_name(name, f, full_feature_names) for f in features}
        time = {event_times[name]: F.col(view.source.event_time)} if name in event_times else {}
        columns = {**time, **{names[f]: F.expr(f"try_cast(`{f}` AS {view.feature(f).dtype})") if view.feature(f).dtype else F.col(f) for f in features}}
        if len(columns) < len(time) + len(features) or taken & set(columns):
            raise FeatureRefError(f"columns of view {name!r} collide with others: {sorted(taken & set(columns))}")
        taken |= set(columns)
        plans.append((view, columns))
    unknown = set(event_times) - set(groups)
    if unknown:
        raise FeatureRefError(f"event times of views without a reference: {sorted(unknown)}")

    out = requests
    for view, columns in plans:
        store = view_store(spark, root, view)
        if store.latest() is None:
            raise ValueError(f"view {view.name!r} was never refreshed")
        keys = [F.col(k).alias(f"_key_{k}") for k in view.join_keys]
        snapshot = store.read().select(*keys, *(c.alias(n) for n, c in columns.items()))
        out = lookup(out, snapshot, [f"_key_{k}" for k in view.join_keys], list(columns), request_keys=view.join_keys)
    return out
