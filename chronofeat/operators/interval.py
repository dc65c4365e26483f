"""Left range join: every version within ``[t - width, t]`` of each spine row.

This is the candidate set the as-of join chooses from. Spark plans the key equality as a hash or
sort-merge join and applies the time range as a join condition. To keep a hot key from landing in
one task, the equality also includes a time bucket: each source version is replicated into the
(at most ``width / bucket + 1``) buckets whose spine rows can reach it, so output size, not a key's
whole history, bounds the work per task.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Optional, Sequence

from pyspark.sql import DataFrame, functions as F

from chronofeat.functions.time import micros
from chronofeat.operators.asof import unique_name
from chronofeat.operators.bounds import reach_filters


def interval_join(
    spine: DataFrame,
    source: DataFrame,
    *,
    spine_time: str,
    event_time: str,
    width: timedelta,
    keys: Sequence[str] = (),
    spine_keys: Optional[Sequence[str]] = None,
    columns: Optional[Sequence[str]] = None,
    rename: Optional[dict] = None,
    bucket: Optional[timedelta] = None,
) -> DataFrame:
    """One row per (spine row, qualifying version); a spine row without one appears once with nulls.

    ``columns`` are the source columns to return (default: all but the keys), named by ``rename``.
    Duplicate spine rows and duplicate versions both repeat.
    """
    keys = list(keys)
    spine_keys = list(spine_keys) if spine_keys is not None else keys
    if columns is None:
        columns = [c for c in source.columns if c not in keys]
    rename = rename or {}
    bucket = bucket or width
    width_us = int(bucket.total_seconds() * 1_000_000)
    span = -(-int(width.total_seconds() * 1_000_000) // width_us) + 1
    ttype = source.schema[event_time].dataType

    rid = unique_name(spine.columns, "_spine_bucket")
    sp = spine.withColumn(rid, F.floor(micros(F.col(spine_time).cast(ttype), ttype) / F.lit(width_us)).cast("bigint"))

    src = source.where(F.col(event_time).isNotNull())
    for reach in reach_filters(event_time, ttype, spine, spine_time, width, eager=True):
        src = src.where(reach)
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    vb = F.floor(micros(F.col(event_time), ttype) / F.lit(width_us)).cast("bigint")
    out_names = [rename.get(c, c) for c in columns]
    key_alias = [f"_jk{i}" for i in range(len(keys))]
    src = src.select(
        *[F.col(k).alias(a) for k, a in zip(keys, key_alias)],
        F.col(event_time).alias("_et"),
        F.explode(F.sequence(vb, vb + F.lit(span - 1))).alias("_jb"),
        *[F.col(c).alias(n) for c, n in zip(columns, out_names)],
    )
    st = F.col(spine_time).cast(ttype)
    cond = (sp[rid] == src["_jb"]) & (src["_et"] <= st) & (src["_et"] >= st - F.lit(width))
    for sk, a in zip(spine_keys, key_alias):
        cond = cond & (sp[sk] == src[a])
    joined = sp.join(src, cond, "left")
    return joined.select(*[sp[c] for c in spine.columns], *[src[n] for n in out_names])
