"""Training-set retrieval: spine + ``view:feature`` references -> one lazy DataFrame.

Every view is joined independently at the original spine time with the as-of sweep. All checks on
references and names run before any Spark job, and building the result runs no action: the
returned DataFrame is a plan that Catalyst optimizes and executes as a whole.
"""

from __future__ import annotations

from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Iterable, Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from chronofeat.functions.time import is_positive, quote
from chronofeat.operators.asof import asof_match, unique_name
from chronofeat.sources.parquet import read_source
from chronofeat.sources.spine import infer_event_time, spine_intake
from chronofeat.specs import FeatureView, OnDemandView


class FeatureRefError(ValueError):
    """A feature reference is malformed, unknown, or its output name collides."""


def parse_feature_refs(
    refs: Iterable[str],
    views: Mapping[str, FeatureView],
    on_demand: Optional[Mapping[str, OnDemandView]] = None,
) -> "OrderedDict[str, list[str]]":
    """Group ``view:feature`` references by view, in order of first appearance.

    Malformed references, unknown views and unknown features raise :class:`FeatureRefError`.
    """
    on_demand = on_demand or {}
    groups: "OrderedDict[str, list[str]]" = OrderedDict()
    for ref in refs:
        if not isinstance(ref, str) or ref.count(":") != 1:
            raise FeatureRefError(f"malformed feature reference {ref!r}; expected 'view:feature'")
        view, feat = ref.split(":")
        if not view or not feat:
            raise FeatureRefError(f"malformed feature reference {ref!r}")
        if view in views:
            if feat not in views[view].feature_names:
                raise FeatureRefError(f"view {view!r} has no feature {feat!r}")
        elif view in on_demand:
            if feat not in on_demand[view].columns:
                raise FeatureRefError(f"on-demand view {view!r} has no feature {feat!r}")
        else:
            raise FeatureRefError(f"unknown feature view {view!r}")
        feats = groups.setdefault(view, [])
        if feat not in feats:
            feats.append(feat)
    return groups


def output_name(view: str, feature: str, full_feature_names: bool) -> str:
    return f"{view}__{feature}" if full_feature_names else feature


def _sweep_key(view: FeatureView) -> tuple:
    """Views with equal sweep keys read the same rows with the same keys and can share one sweep."""
    src = view.source
    return (
        src.path, id(src.frame) if src.frame is not None else None, src.event_time, src.created_time,
        tuple(sorted(src.field_mapping.items())), tuple(view.join_keys), view.bucket,
    )


def collect_concurrently(frames: Sequence[DataFrame]) -> list[list]:
    """Collect several small results at once: their jobs run side by side instead of in turn."""
    if len(frames) <= 1:
        return [f.collect() for f in frames]
    with ThreadPoolExecutor(max_workers=min(8, len(frames))) as pool:
        return list(pool.map(lambda f: f.collect(), frames))


def _sweep_args(spark: SparkSession, members) -> dict:
    """The asof_match arguments of one shared sweep over ``members``."""
    first = members[0][0]
    src_spec = first.source
    keys = first.join_keys
    features = list(dict.fromkeys(f for _, feats, _ in members for f in feats))
    extra = [c for c in (src_spec.created_time, src_spec.date_column) if c]
    cols = list(dict.fromkeys([*keys, src_spec.event_time, *extra, *features]))
    ttls = [v.ttl if is_positive(v.ttl) else None for v, _, _ in members]
    return dict(
        source=read_source(spark, src_spec, columns=cols),
        event_time=src_spec.event_time,
        keys=keys,
        created_time=src_spec.created_time,
        features=features,
        ttl=None if any(t is None for t in ttls) else max(ttls),
        bucket=first.bucket,
        date_column=src_spec.date_column,
    )


def join_views(
    spark: SparkSession,
    spine: DataFrame,
    spine_time: str,
    members: Sequence[tuple[FeatureView, Sequence[str], Mapping[str, str]]],
    *,
    prune=True,
    base_spine: Optional[DataFrame] = None,
    args: Optional[dict] = None,
    hot: Optional[list] = None,
) -> DataFrame:
    """As-of join views that share a source and keys in one sweep.

    ``members`` lists (view, features, output names). The sweep picks the newest version once, with
    the widest TTL of the group; each view then applies its own TTL to that version, which is
    exactly its own as-of result because an expired newest version means every older one expired
    too. Full ties are broken by the group's features in order of first request.
    """
    args = args or _sweep_args(spark, members)
    ttls = [v.ttl if is_positive(v.ttl) else None for v, _, _ in members]
    sweep_ttl = args["ttl"]
    out = unique_name(spine.columns, "_version")
    matched = asof_match(
        spine, spine_time=spine_time, prune=prune, out=out, base_spine=base_spine, hot=hot, **args
    )
    exprs = []
    for (view, feats, names), ttl in zip(members, ttls):
        live = f"{quote(out)} IS NOT NULL"
        if ttl is not None and ttl != sweep_ttl:
            live += f" AND {quote(out)}.t >= {quote(spine_time)} - INTERVAL '{int(ttl.total_seconds() * 1_000_000)}' MICROSECOND"
        for f in feats:
            ref = f"{quote(out)}.f.{quote(f)}"
            dtype = view.feature(f).dtype
            # try_cast gives null where a value does not fit the declared type, e.g. bigint -> int.
            value = f"try_cast({ref} AS {dtype})" if dtype else ref
            exprs.append(f"CASE WHEN {live} THEN {value} END AS {quote(names[f])}")
    return matched.selectExpr(*[quote(c) for c in spine.columns], *exprs)


def _plan_jobs(spark: SparkSession, spine_df: DataFrame, time_col: str, prune, sweep_args: Sequence[dict]):
    """Run the small jobs a retrieval needs before its plan can be built, side by side.

    With ``prune="eager"`` one job finds the spine's (min, max) time first. For each sweep one job then
    finds its hot keys, reading only the history that the spine reaches. Returns the prune setting to
    use and the hot-key lists.
    """
    if prune == "eager" and isinstance(spine_df.schema[time_col].dataType, TimestampNTZType):
        prune = tuple(spine_df.agg(F.min(time_col), F.max(time_col)).first())
    frames = [asof_match(spine_df, spine_time=time_col, prune=prune, detect_only=True, **a) for a in sweep_args]
    return prune, collect_concurrently(frames)


def get_historical_features(
    spark: SparkSession,
    spine: Any,
    views: Sequence[FeatureView],
    refs: Sequence[str],
    *,
    full_feature_names: bool = True,
    event_time_column: Optional[str] = None,
    on_demand: Sequence[OnDemandView] = (),
    prune="eager",
    spine_schema: Optional[StructType] = None,
) -> DataFrame:
    """Build a training set.

    ``spine_schema`` fixes the column types of a spine given as a local frame.

    The result has the spine time column first, the other spine columns unchanged and in order,
    then one column per requested feature: ``view__feature`` when ``full_feature_names`` is set,
    else the bare feature name. Bare names that collide with each other or with a spine column
    are refused before any job runs.

    ``prune="eager"`` (the default) computes the spine's earliest and latest time once, in one small
    aggregate job, and prunes every view's history to its reach with literal bounds that the scans
    push down (and that prune date partitions). ``True`` keeps the plan fully lazy with per-view
    scalar subqueries; ``False`` reads whole histories.
    """
    by_name = {v.name: v for v in views}
    odv_by_name = {v.name: v for v in on_demand}
    groups = parse_feature_refs(refs, by_name, odv_by_name)
    spine_df = spine_intake(spark, spine, spine_schema)
    time_col = event_time_column or infer_event_time(spine_df.schema)
    if time_col not in spine_df.columns:
        raise FeatureRefError(f"spine has no column {time_col!r}")

    requested: list[tuple[str, str, str]] = []
    for view, feats in groups.items():
        for f in feats:
            requested.append((view, f, output_name(view, f, full_feature_names)))
    seen: dict[str, str] = {}
    for view, f, name in requested:
        if name in seen:
            raise FeatureRefError(f"output name {name!r} requested from {seen[name]!r} and {view!r}")
        if name in spine_df.columns:
            raise FeatureRefError(f"output name {name!r} collides with a spine column")
        seen[name] = view

    # On-demand views may read features that were not requested; retrieve those as hidden columns.
    hidden: dict[tuple[str, str], str] = {}
    plain_groups: "OrderedDict[str, list[str]]" = OrderedDict(
        (v, list(fs)) for v, fs in groups.items() if v in by_name
    )
    for odv_name in [v for v in groups if v in odv_by_name]:
        for src in odv_by_name[odv_name].sources:
            if src not in by_name:
                raise FeatureRefError(f"on-demand view {odv_name!r} reads unknown view {src!r}")
    all_names = set(spine_df.columns) | set(seen)

    def resolver_names(view: str, feat: str) -> str:
        if feat in plain_groups.get(view, []):
            return output_name(view, feat, full_feature_names)
        key = (view, feat)
        if key not in hidden:
            if feat not in by_name[view].feature_names:
                raise FeatureRefError(f"view {view!r} has no feature {feat!r}")
            hidden[key] = unique_name(all_names | set(hidden.values()), f"_{view}__{feat}")
        return hidden[key]

    odv_columns: list[tuple[str, Column]] = []
    for odv_name, feats in groups.items():
        if odv_name not in odv_by_name:
            continue
        odv = odv_by_name[odv_name]

        def resolve(name: str, _odv=odv) -> Column:
            if ":" in name:
                v, f = name.split(":", 1)
                if v not in _odv.sources:
                    raise FeatureRefError(f"on-demand view {_odv.name!r} does not read {v!r}")
                return F.col(resolver_names(v, f))
            if name not in spine_df.columns:
                raise FeatureRefError(f"on-demand view {_odv.name!r} reads missing spine column {name!r}")
            return F.col(name)

        for f in feats:
            odv_columns.append((output_name(odv_name, f, full_feature_names), odv.columns[f](resolve)))

    for (view, feat), _ in hidden.items():
        plain_groups.setdefault(view, [])
    result = spine_df
    feature_cols: list[str] = []
    sweeps: "OrderedDict[tuple, list]" = OrderedDict()
    for view, feats in plain_groups.items():
        extra = [f for (v, f) in hidden if v == view and f not in feats]
        wanted = feats + extra
        names = {f: output_name(view, f, full_feature_names) for f in feats}
        names.update({f: hidden[(view, f)] for f in extra})
        if wanted:
            sweeps.setdefault(_sweep_key(by_name[view]), []).append((by_name[view], wanted, names))
            feature_cols.extend(names[f] for f in feats)
    # Spine bounds and the hot keys of every sweep are found in jobs that run side by side.
    sweep_args = [_sweep_args(spark, members) for members in sweeps.values()]
    prune, hot_lists = _plan_jobs(spark, spine_df, time_col, prune, sweep_args)
    for members, a, hot in zip(sweeps.values(), sweep_args, hot_lists):
        result = join_views(spark, result, time_col, members, prune=prune, base_spine=spine_df, args=a, hot=hot)

    if odv_columns:
        result = result.withColumns(dict(odv_columns))
    final_features = []
    for view, f, name in requested:
        final_features.append(name)
    others = [c for c in spine_df.columns if c != time_col]
    return result.select(time_col, *others, *final_features)


def get_historical_versions(
    spark: SparkSession,
    spine: Any,
    views: Sequence[FeatureView],
    *,
    event_time_column: Optional[str] = None,
    prune="eager",
    tasks: bool = False,
    known_only: bool = False,
) -> DataFrame:
    """Like :func:`get_historical_features`, but one struct column ``{view}__version`` per view.

    The struct holds the chosen version's event time ``t``, created time ``c`` and values ``f``, and
    is null when no version qualifies -- which tells a miss apart from a match with null values.
    With ``tasks``, ``{view}__task`` is the number of the task that swept the row for the view.
    With ``known_only``, versions created after a row's time do not count for it.
    """
    spine_df = spine_intake(spark, spine)
    time_col = event_time_column or infer_event_time(spine_df.schema)
    result = spine_df
    all_args = []
    for view in views:
        args = _sweep_args(spark, [(view, view.feature_names, {})])
        args |= {"ttl": view.ttl, "known_only": known_only}
        all_args.append(args)
    prune, hot_lists = _plan_jobs(spark, spine_df, time_col, prune, all_args)
    for view, args, hot in zip(views, all_args, hot_lists):
        out = f"{view.name}__version"
        if out in result.columns:
            raise FeatureRefError(f"column {out!r} already exists")
        result = asof_match(result, spine_time=time_col, prune=prune, out=out, base_spine=spine_df, hot=hot, **args)
        if tasks:
            result = result.withColumn(f"{view.name}__task", F.spark_partition_id())
    return result


def task_balance(matched: DataFrame, views: Sequence[FeatureView]) -> DataFrame:
    """(view, tasks, rows, largest_task, times_mean): how evenly rows fell on the tasks of each sweep.

    ``matched`` comes from :func:`get_historical_versions` with ``tasks``, best read back from storage.
    """
    task = F.explode(F.array(*(F.struct(F.lit(v.name).alias("view"), F.col(f"{v.name}__task").alias("task")) for v in views))).alias("t")
    held = matched.select(task).groupBy("t").agg(F.count("*").alias("n"))
    total = held.groupBy("t.view").agg(F.count("*").alias("tasks"), F.sum("n").alias("rows"), F.max("n").alias("largest_task"))
    return total.withColumn("times_mean", F.col("largest_task") * F.col("tasks") / F.col("rows"))
