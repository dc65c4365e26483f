"""Version ordering: newest means greatest event time, then greatest created time.

Spark orders struct values field by field with null lowest, so ``struct(event, created)`` is the
sort key of "newest" with a null created time ranking below any non-null one. An optional priority
field ranks incoming rows above stored ones on a full tie. A last field, the version's own values
in column order (null lowest, NaN highest, as Spark orders them), makes the pick among full ties
deterministic: a snapshot and an as-of join over the same rows always choose the same version,
reruns reproduce the same training set, and any SQL engine can state the same answer.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def orderable(t: DataType) -> bool:
    """Whether Spark can sort values of type ``t`` (maps and variants cannot be sorted)."""
    if isinstance(t, MapType):
        return False
    if isinstance(t, ArrayType):
        return orderable(t.elementType)
    if isinstance(t, StructType):
        return all(orderable(f.dataType) for f in t.fields)
    return t.typeName() != "variant"


def tie_key(cols: Sequence[Column], types: Sequence[DataType]) -> Column:
    """The full-tie key of a version: its values as a struct, in column order.

    Values of types Spark cannot sort enter through a 64-bit hash instead.
    """
    if not cols:
        return F.lit(0).cast("bigint")
    return F.struct(*[c if orderable(t) else F.xxhash64(c) for c, t in zip(cols, types)])


def newest_key(
    event_time: Column,
    created_time: Optional[Column] = None,
    priority: Optional[Column] = None,
    tie: Optional[Column] = None,
) -> Column:
    fields = [event_time.alias("t"), (created_time if created_time is not None else F.lit(None).cast("timestamp_ntz")).alias("c")]
    if priority is not None:
        fields.append(priority.alias("p"))
    if tie is not None:
        fields.append(tie.alias("h"))
    return F.struct(*fields)
