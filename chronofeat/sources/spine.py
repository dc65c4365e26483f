"""Spine intake: the caller's (entity keys, time) rows as a distributed DataFrame."""

from __future__ import annotations

from typing import Any, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from chronofeat.functions.time import is_timestamp

DEFAULT_TIME_COLUMN = "event_timestamp"


class SpineError(ValueError):
    """The spine cannot be used: wrong kind, or no unique time column."""


def _pandas_schema(spark: SparkSession, pdf: Any) -> StructType:
    """The local frame's own column types; only columns of Python objects are inferred from values."""
    import pandas as pd

    sizes = {1: ByteType(), 2: ShortType(), 4: IntegerType(), 8: LongType()}
    fields = []
    for name, dtype in pdf.dtypes.items():
        if isinstance(dtype, pd.DatetimeTZDtype):
            t = TimestampType()
        elif pd.api.types.is_datetime64_any_dtype(dtype):
            t = TimestampNTZType()
        elif pd.api.types.is_bool_dtype(dtype):
            t = BooleanType()
        elif pd.api.types.is_integer_dtype(dtype):
            t = sizes[dtype.itemsize]
        elif pd.api.types.is_float_dtype(dtype):
            t = FloatType() if dtype.itemsize == 4 else DoubleType()
        else:
            values = pdf[name].dropna()
            text = values.map(lambda v: isinstance(v, str)).all()
            t = StringType() if text else spark.createDataFrame(values.to_frame("c")).schema["c"].dataType
        fields.append(StructField(str(name), t, True))
    return StructType(fields)


def spine_intake(spark: SparkSession, spine: Any, schema: Optional[StructType] = None) -> DataFrame:
    """Return the spine as a Spark DataFrame, unchanged.

    Accepts a Spark DataFrame (passed through), a pandas DataFrame (naive datetimes stay without
    zone), a pandas-on-Spark DataFrame, or a SQL text (see :func:`spine_from_sql`). Anything else is
    rejected before any job runs. ``schema`` fixes the column types of a local frame.
    """
    if isinstance(spine, DataFrame):
        return spine
    if isinstance(spine, str):
        return spine_from_sql(spark, spine)
    if type(spine).__module__.startswith("pyspark.pandas"):
        return spine.to_spark()
    try:
        import pandas as pd
    except ImportError:
        pd = None
    if pd is not None and isinstance(spine, pd.DataFrame):
        if schema is None:
            schema = _pandas_schema(spark, spine)
        return spark.createDataFrame(spine, schema=schema)
    raise SpineError(f"unsupported spine kind {type(spine).__name__}")


def spine_from_sql(spark: SparkSession, text: str) -> DataFrame:
    """Use Spark SQL text as the spine; tables it names must be registered in the session."""
    if not text.strip():
        raise SpineError("empty SQL spine")
    return spark.sql(text)


def infer_event_time(schema: StructType, default: str = DEFAULT_TIME_COLUMN) -> str:
    """The spine's time column: ``default`` if present (exact name), else its only timestamp column.

    Both timestamp kinds count; dates and strings do not. None or several candidates is an error.
    """
    names = [f.name for f in schema.fields]
    if default in names:
        return default
    candidates = [f.name for f in schema.fields if is_timestamp(f.dataType)]
    if len(candidates) != 1:
        raise SpineError(
            f"cannot infer the spine time column: {len(candidates)} timestamp columns {candidates}"
        )
    return candidates[0]
