"""Newest version per key, and newest-wins merges of snapshots.

Both are one ``groupBy(keys).agg(max_by(row, order))``. ``max_by`` aggregates partially on the map
side, so a hot key is reduced to one row per task before the shuffle and skew never reaches the
reducers.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, functions as F

from chronofeat.functions.ordering import newest_key, tie_key


def _payload_tie(df, keys, event_time, created_time):
    # The non-key, non-time values in column order: the same tie-break the as-of sweep uses.
    skip = {*keys, event_time, created_time}
    vals = [f for f in df.schema.fields if f.name not in skip]
    return tie_key([F.col(f.name) for f in vals], [f.dataType for f in vals])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    created_time: Optional[str] = None,
    *,
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the newest row (greatest event time, then created, null created lowest).

    Rows with a null event time never win; with ``drop_null_keys`` rows with a null key part are
    dropped. Among full ties the row with the greatest values (column order, null lowest) wins,
    whole, as in the as-of join. Columns keep their order and values.
    """
    keys = list(keys)
    cols = df.columns
    src = df.where(F.col(event_time).isNotNull())
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    created = F.col(created_time) if created_time else None
    order = newest_key(F.col(event_time), created, tie=_payload_tie(df, keys, event_time, created_time))
    row = F.struct(*[F.col(c) for c in cols])
    if keys:
        agg = src.groupBy(*keys).agg(F.max_by(row, order).alias("_r"))
    else:
        agg = src.agg(F.max_by(row, order).alias("_r")).where(F.col("_r").isNotNull())
    return agg.select(*[F.col("_r").getField(c).alias(c) for c in cols])


def merge_newest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    event_time: str,
    created_time: Optional[str] = None,
) -> DataFrame:
    """Upsert ``incoming`` rows into ``stored``: per key the newest row wins, incoming on a full tie.

    ``incoming`` is aligned to the stored columns by name; extra columns are ignored. Applying the
    same batch again, or its parts in any order, gives the same result.
    """
    keys = list(keys)
    cols = stored.columns
    inc = incoming.select(*cols)
    for k in keys:
        inc = inc.where(F.col(k).isNotNull())
    inc = inc.where(F.col(event_time).isNotNull())
    both = stored.withColumn("_p", F.lit(0)).unionByName(inc.withColumn("_p", F.lit(1)))
    created = F.col(created_time) if created_time else None
    order = newest_key(F.col(event_time), created, F.col("_p"), tie=_payload_tie(stored, keys, event_time, created_time))
    row = F.struct(*[F.col(c) for c in cols])
    agg = both.groupBy(*keys).agg(F.max_by(row, order).alias("_r"))
    return agg.select(*[F.col("_r").getField(c).alias(c) for c in cols])
