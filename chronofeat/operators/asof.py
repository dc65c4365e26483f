"""Backward as-of join by a sort-based sweep, partitioned by key and time bucket.

For every spine row at time ``t`` the join picks the source version with equal keys and the
greatest event time ``<= t``, then the greatest created time (null lowest). A TTL discards that
version when it is older than ``t - ttl``. Null keys or times never match; every spine row comes out
exactly once, duplicates included.

How it runs. A join followed by a top-1 window fans out to every qualifying version per spine row,
which is quadratic per key. The sweep instead unions source and spine rows, sorts them once by
(time, side, created) inside each partition group, and carries the last version forward with a
running ``last(..., ignorenulls)`` window -- one exchange, one sort, one window, linear work.

Skew. A key that holds a third of all rows, or a view with no key at all, must not land in one
task. Hot keys are found with partial aggregations over the key and time columns (a bounded set,
so it is broadcast); their rows -- and all rows of a keyless view -- are partitioned by (key, time
bucket) instead of by key, with buckets that each hold about a fair task's share. Each such group is seeded with the newest version from earlier buckets: a
partial-aggregated ``max_by`` per (key, bucket) followed by a small running window over buckets
per key. Ordinary keys are swept whole and cost no seed work.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType, TimestampNTZType

from chronofeat.functions.ordering import newest_key, orderable, tie_key
from chronofeat.functions.time import is_positive, micros, quote
from chronofeat.operators.bounds import reach_filters

SIDE_SOURCE = 0
SIDE_SPINE = 1

def unique_name(existing: Sequence[str], base: str) -> str:
    """A column name not in ``existing``, derived from ``base``."""
    taken = set(existing)
    name, i = base, 0
    while name in taken:
        i += 1
        name = f"{base}_{i}"
    return name


def _field_type(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def _partitions(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def hot_keys(key_rows: DataFrame, kcols: Sequence[str], time_type: DataType, max_group_rows: Optional[int] = None,
             width: Optional[timedelta] = None) -> DataFrame:
    """Keys whose rows would overload one task, each with the times that cut its rows into buckets.

    ``key_rows`` has the key columns and ``_t``. A key is hot when it holds at least a fair task's
    share of rows (all rows / shuffle partitions), so there are never more hot keys than partitions
    and the result is safe to broadcast; ``max_group_rows`` lowers that share. ``_cuts`` (ascending,
    microseconds) are quantiles of the key's own times, so a burst of rows is cut as finely as it is
    dense and an outlying time costs nothing. ``width`` gives buckets of a fixed width ``_w`` instead.
    With no key columns the single group is always returned.
    """
    parts = _partitions(key_rows)
    timed = key_rows.where(F.col("_t").isNotNull())
    counts = timed.groupBy(*kcols).agg(F.count(F.lit(1)).alias("_n"))
    # The total comes from the per-key counts, so the keys are aggregated once (the exchange is
    # reused) rather than the input being read again.
    share = F.ceil(counts.agg(F.sum("_n").alias("n")).scalar() / F.lit(parts))
    threshold = F.greatest(share if max_group_rows is None else F.least(share, F.lit(max_group_rows)), F.lit(1))
    hot = counts.where(F.col("_n") >= threshold)
    if width is not None:
        fixed = F.lit(int(width.total_seconds() * 1_000_000)).cast("bigint").alias("_w")
        no_cuts = F.lit(None).cast("array<bigint>").alias("_cuts")
        return hot.select(*kcols, fixed, no_cuts) if kcols else timed.agg(fixed, no_cuts)
    steps = [i / parts for i in range(1, parts)] or [0.5]
    quantiles = F.percentile_approx(micros("`_t`", time_type), steps, 10_000).alias("_q")
    fair = F.least(F.ceil(F.col("_n") / threshold), F.lit(parts)).cast("int").alias("_pieces")
    pieces = F.col("_pieces")
    chosen = F.transform(F.sequence(F.lit(1), pieces - 1), lambda i: F.get("_q", (F.ceil(i * parts / pieces) - 1).cast("int")))
    cuts = F.when(pieces > 1, F.array_distinct(chosen)).otherwise(F.array().cast("array<bigint>")).alias("_cuts")
    no_width = F.lit(None).cast("bigint").alias("_w")
    if not kcols:
        return timed.agg(F.count(F.lit(1)).alias("_n"), quantiles).select("_q", fair).select(no_width, cuts)
    spans = timed.join(F.broadcast(hot.select(*kcols)), kcols, "left_semi").groupBy(*kcols).agg(quantiles)
    heavy = hot.select(*kcols, "_n", fair).join(spans, kcols).orderBy(F.col("_n").desc(), *kcols)
    return heavy.select(*kcols, no_width, cuts)


def _seed_rows(src_b, aux_b, kcols, version_type, seed_order, no_spine, time_type, ttl, carried):
    """Seed rows for hot keys: the newest version from buckets before each (key, bucket) the spine
    touches. One row per (key, bucket) on both sides; the running window over buckets is small."""
    per_bucket = (
        src_b.where(F.col("_hot"))
        .groupBy(*kcols, "_b", "_lo")
        .agg(F.max_by("_v", seed_order).alias("_v"), F.lit(1).alias("_o"))
    )
    wanted = (
        aux_b.where(F.col("_hot"))
        .select(*kcols, "_b", "_lo")
        .distinct()
        .select(*kcols, "_b", "_lo", F.lit(None).cast(version_type).alias("_v"), F.lit(0).alias("_o"))
    )
    seed_window = Window.partitionBy(*kcols).orderBy("_b", "_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seed_ok = (F.col("_o") == 0) & F.col("_seed").isNotNull()
    if ttl is not None:
        ttl_us = int(ttl.total_seconds() * 1_000_000)
        young = micros("`_seed`.`t`", time_type) >= F.col("_lo") - F.lit(ttl_us)
        seed_ok = seed_ok & F.coalesce(young, F.lit(True))
    return (
        per_bucket.unionByName(wanted)
        .select(*kcols, "_b", "_lo", "_o", carried.over(seed_window).alias("_seed"))
        .where(seed_ok)
        .select(*kcols, "_b", F.col("_seed.t").alias("_t"), F.lit(SIDE_SOURCE).alias("_o"),
                F.col("_seed.c").alias("_c"), F.col("_seed").alias("_v"), no_spine)
    )


def asof_match(
    spine: DataFrame,
    source: DataFrame,
    *,
    spine_time: str,
    event_time: str,
    keys: Sequence[str] = (),
    spine_keys: Optional[Sequence[str]] = None,
    created_time: Optional[str] = None,
    features: Optional[Sequence[str]] = None,
    ttl: Optional[timedelta] = None,
    bucket: Optional[timedelta] = None,
    prune=True,
    out: str = "_version",
    base_spine: Optional[DataFrame] = None,
    max_group_rows: Optional[int] = None,
    hot: Optional[list] = None,
    detect_only: bool = False,
    date_column: Optional[str] = None,
    known_only: bool = False,
) -> DataFrame:
    """Attach to each spine row the chosen source version as one struct column ``out``.

    The struct has fields ``t`` (event time), ``c`` (created time) and ``f`` (a struct of the
    feature values, whole and as stored); it is null when no version qualifies. Among versions
    equal in event and created time, the one with the greatest values (in feature order, null
    lowest, NaN highest) is chosen. Spine columns are returned unchanged and in order, followed by
    ``out``.

    ``spine_keys`` name the spine's key columns when they differ from the source's ``keys``.
    ``prune`` first restricts the source to the spine's reach: ``t >= min(spine) - ttl`` with a TTL,
    else ``t <= max(spine)``, as a scalar subquery that the Parquet scan applies (it reads the spine's
    time column once more). ``prune="eager"`` computes the bounds first in one small job, so they
    also prune partitions; a ``(min, max)`` tuple of spine times passes them in. ``False`` reads
    the whole history.

    Skew: keys found by :func:`hot_keys` (``max_group_rows`` tunes it; 0 makes every key hot)
    and every row of a keyless view are swept in time buckets -- sized so that one bucket holds
    about a fair task's share of rows, or of width ``bucket`` when given -- seeded with the newest
    version of earlier buckets. Other keys are swept whole, with no seed work. Finding the
    hot keys runs one small aggregate job while the plan is built; when there are none, the plan is
    a single-shuffle sweep.

    ``base_spine`` is the original spine when ``spine`` is the output of earlier joins over it
    (same rows, same key and time columns). Time bounds and hot keys are then computed from
    ``base_spine``, so folding several views never re-evaluates earlier sweeps.

    ``detect_only`` returns the hot-key DataFrame (see :func:`hot_keys`) instead of the join, so a
    caller can collect several views' hot keys concurrently and pass each list back as ``hot``.

    ``date_column`` names a source column with the event time's date, by which the history is stored;
    literal bounds then also prune dates.

    With ``known_only`` a version counts only from its created time on, so nothing written after a spine
    row's time reaches that row. Versions without a created time count from their event time on.
    """
    keys = list(keys)
    spine_keys = list(spine_keys) if spine_keys is not None else keys
    if len(spine_keys) != len(keys):
        raise ValueError("spine_keys and keys must have the same length")
    if out in spine.columns:
        raise ValueError(f"output column {out!r} already exists in the spine")
    reserved = {event_time, created_time, date_column, *keys}
    if features is None:
        features = [c for c in source.columns if c not in reserved]
    features = list(features)

    time_type = _field_type(source, event_time)
    created_type = _field_type(source, created_time) if created_time else TimestampNTZType()
    use_ttl = is_positive(ttl)
    if bucket is not None and bucket <= timedelta(0):
        raise ValueError("bucket must be a positive duration")

    aux = base_spine if base_spine is not None else spine
    kcols = [f"_k{i}" for i in range(len(keys))]
    key_types = [_field_type(source, k) for k in keys]
    feature_types = [_field_type(source, f) for f in features]
    sortable = all(orderable(t) for t in feature_types)

    # The version struct sorts as (event time, created time, values): the newest sorts last and
    # full ties are broken by the values themselves; unsortable values go through the hash ``h``.
    created_col = F.col(created_time).cast(created_type) if created_time else F.lit(None).cast(created_type)
    values = F.expr("struct(" + ", ".join(quote(f) for f in features) + ")") if features else F.struct()
    fields = [F.col(event_time).alias("t"), created_col.alias("c"), values.alias("f")]
    if not sortable:
        fields.append(tie_key([F.col(f) for f in features], feature_types).alias("h"))
    version = F.struct(*fields)
    if sortable:
        version_order, seed_order = [F.col("_v")], F.col("_v")
    else:
        version_order = [F.col("_c"), F.col("_v.h")]
        seed_order = newest_key(F.col("_v.t"), F.col("_v.c"), tie=F.col("_v.h"))
    # Rows are swept in the order in which versions start to count. Usually that is version order, so the
    # last one is the newest; a version written late may be older than one before it.
    starts, carried = F.col(event_time), F.last("_v", ignorenulls=True)
    if known_only:
        if not created_time:
            raise ValueError("known_only needs a created time")
        starts, carried = F.greatest(event_time, F.col(created_time).cast(time_type)), F.max_by("_v", seed_order)

    def not_null(cols: Sequence[str], extra: Column) -> Column:
        cond = extra
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond

    # Source rows: null keys and times never match (R7); prune to the spine's reach.
    src = source.where(not_null(keys, F.col(event_time).isNotNull()))
    if prune:
        # The single most selective bound is pushed into the Parquet scan; the other bound only
        # saves rows that the sweep would never carry to a spine row anyway.
        given = prune if isinstance(prune, tuple) else None
        literal = prune == "eager" or given is not None
        conds = reach_filters(event_time, time_type, aux, spine_time, ttl, eager=prune == "eager", bounds=given, date_column=date_column)
        for c in conds if literal else conds[:1]:
            src = src.where(c)
    src_rows = src.select(
        *[F.col(k).alias(kc) for k, kc in zip(keys, kcols)], starts.alias("_t"), version.alias("_v")
    )
    version_type = src_rows.schema["_v"].dataType

    st = F.col(spine_time).cast(time_type)
    spine_keys_cast = [F.col(sk).cast(kt).alias(kc) for sk, kt, kc in zip(spine_keys, key_types, kcols)]
    spine_struct = F.expr("struct(" + ", ".join(quote(c) for c in spine.columns) + ")").alias("_s")
    spine_type = StructType([StructField(f.name, f.dataType, f.nullable) for f in spine.schema.fields])
    aux_keys = aux.where(not_null(spine_keys, F.col(spine_time).isNotNull())).select(*spine_keys_cast, st.alias("_t"))

    # One small job finds the hot keys and their buckets. There are at most as many as partitions,
    # so the list can come to the driver and go back out as a broadcast. Without hot keys the plan
    # is a plain one-shuffle sweep.
    key_rows = src_rows.select(*kcols, "_t").union(aux_keys.select(*kcols, "_t"))
    detect = hot_keys(key_rows, kcols, time_type, max_group_rows, width=bucket)
    if detect_only:
        return detect
    hot_rows = detect.collect() if hot is None else hot
    t_us = micros("`_t`", time_type)
    hot_schema = StructType(
        [StructField(kc, kt, True) for kc, kt in zip(kcols, key_types)]
        + [StructField("_w", LongType(), True), StructField("_cuts", ArrayType(LongType()), True)]
    )

    def bucketed(df: DataFrame) -> DataFrame:
        """Adds ``_hot``, the time bucket ``_b`` and its first microsecond ``_lo`` (null if open)."""
        if not hot_rows:  # every key is one group and needs no seed
            plain = [F.lit(not kcols).alias("_hot"), F.lit(0).cast("bigint").alias("_b"), F.lit(None).cast("bigint").alias("_lo")]
            return df.select("*", *plain)
        if kcols:
            hot = F.broadcast(source.sparkSession.createDataFrame([tuple(r) for r in hot_rows], hot_schema))
            tagged = df.join(hot, kcols, "left")
        else:
            cuts = hot_rows[0]["_cuts"]
            cuts = F.lit(None) if cuts is None else F.array(*map(F.lit, cuts))
            tagged = df.withColumns({"_w": F.lit(hot_rows[0]["_w"]).cast("bigint"), "_cuts": cuts.cast("array<bigint>")})
        w, cuts = F.col("_w"), F.col("_cuts")
        cut = tagged.withColumn("_us", t_us)
        place = F.size(F.filter(cuts, lambda c: c <= F.col("_us")))
        b = F.when(w.isNotNull(), F.floor(F.col("_us") / w)).when(cuts.isNotNull(), place).otherwise(0).cast("bigint")
        low = F.when(w.isNotNull(), F.col("_b") * w).when(F.col("_b") > 0, F.get(cuts, F.col("_b").cast("int") - 1))
        is_hot = (w.isNotNull() | cuts.isNotNull()).alias("_hot")
        return cut.withColumn("_b", b).select(*df.columns, is_hot, "_b", low.alias("_lo"))

    src_b = bucketed(src_rows)
    no_spine = F.lit(None).cast(spine_type).alias("_s")
    src_side = src_b.select(
        *kcols, "_b", "_t", F.lit(SIDE_SOURCE).alias("_o"), F.col("_v.c").alias("_c"), "_v", no_spine
    )
    # Spine rows with a null key or time match nothing; they are spread over all tasks.
    hashed = [F.col(quote(f.name)) for f in spine.schema.fields if "map<" not in f.dataType.simpleString()]
    spread = (-1 - F.pmod(F.xxhash64(*hashed), F.lit(4 * _partitions(spine)))).cast("bigint").alias("_spread")
    matchable = not_null(kcols, F.col("_t").isNotNull())
    spine_side = bucketed(spine.select(*spine_keys_cast, st.alias("_t"), spine_struct, spread)).select(
        *kcols, F.when(matchable, F.col("_b")).otherwise(F.col("_spread")).alias("_b"), "_t", F.lit(SIDE_SPINE).alias("_o"), F.lit(None).cast(created_type).alias("_c"),
        F.lit(None).cast(version_type).alias("_v"), "_s",
    )
    if kcols and not hot_rows:
        unioned = src_side.union(spine_side)
    else:
        seeds = _seed_rows(src_b, bucketed(aux_keys), kcols, version_type, seed_order, no_spine, time_type,
                           ttl if use_ttl else None, carried)
        unioned = src_side.union(seeds).union(spine_side)

    sweep = (
        Window.partitionBy(*kcols, "_b")
        .orderBy(F.col("_t"), F.col("_o"), *version_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    valid = " AND ".join(f"{c} IS NOT NULL" for c in ["_t", *kcols])
    if use_ttl:
        valid += f" AND _m.t >= _t - INTERVAL '{int(ttl.total_seconds() * 1_000_000)}' MICROSECOND"
    swept = unioned.select("*", carried.over(sweep).alias("_m")).where(F.col("_o") == SIDE_SPINE)
    return swept.selectExpr(
        *[f"_s.{quote(c)} AS {quote(c)}" for c in spine_type.fieldNames()],
        f"CASE WHEN {valid} THEN _m END AS {quote(out)}",
    )


def asof_join(
    spine: DataFrame,
    source: DataFrame,
    *,
    spine_time: str,
    event_time: str,
    keys: Sequence[str] = (),
    spine_keys: Optional[Sequence[str]] = None,
    created_time: Optional[str] = None,
    features: Optional[Sequence[str]] = None,
    ttl: Optional[timedelta] = None,
    bucket: Optional[timedelta] = None,
    prune: bool = True,
    prefix: Optional[str] = None,
    rename: Optional[Mapping[str, str]] = None,
    max_group_rows: Optional[int] = None,
) -> DataFrame:
    """As-of join returning spine columns followed by one column per feature.

    Feature columns are named ``{prefix}__{feature}`` when ``prefix`` is given, else by ``rename``
    or their bare names.
    """
    reserved = {event_time, created_time, *keys}
    if features is None:
        features = [c for c in source.columns if c not in reserved]
    out = unique_name(spine.columns, "_version")
    matched = asof_match(
        spine,
        source,
        spine_time=spine_time,
        event_time=event_time,
        keys=keys,
        spine_keys=spine_keys,
        created_time=created_time,
        features=features,
        ttl=ttl,
        bucket=bucket,
        prune=prune,
        out=out,
        max_group_rows=max_group_rows,
    )

    def name(f: str) -> str:
        if prefix:
            return f"{prefix}__{f}"
        return (rename or {}).get(f, f)

    return matched.select(
        *[F.col(c) for c in spine.columns],
        *[F.col(out).getField("f").getField(f).alias(name(f)) for f in features],
    )
