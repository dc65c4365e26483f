"""Scan a feature source: Parquet with a declared schema, or a DataFrame-producing function."""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DataType, StructType

from chronofeat.specs import Source


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def _type_of(text: str) -> DataType:
    return StructType.fromDDL(f"x {text}")["x"].dataType


def check_columns(schema: StructType, declared: Mapping[str, str], where: str = "source") -> None:
    """Fail on a declared column that is missing or has another type. Reads no rows."""
    fields = {f.name: f.dataType for f in schema.fields}
    for name, text in declared.items():
        if name not in fields:
            raise SchemaMismatch(f"{where}: declared column {name!r} is missing")
        want = _type_of(text)
        if fields[name] != want:
            raise SchemaMismatch(
                f"{where}: column {name!r} is {fields[name].simpleString()}, declared {want.simpleString()}"
            )


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``{view name: stored name}`` in one projection, so swaps work.

    A stored column may serve several names. Other columns keep theirs. A stored name that does not exist fails at once.
    """
    if not mapping:
        return df
    back: dict[str, list[str]] = {}
    for new, stored in mapping.items():
        if stored not in df.columns:
            raise ValueError(f"field mapping names a missing stored column {stored!r}")
        back.setdefault(stored, []).append(new)
    return df.select(*[F.col(c).alias(name) for c in df.columns for name in back.get(c, [c])])


def read_source(spark: SparkSession, source: Source, columns: Optional[Sequence[str]] = None) -> DataFrame:
    """Read a source's history, check its declared columns, apply its field mapping.

    ``columns`` (view names) keeps only those columns, so the Parquet scan reads no others.
    """
    if source.frame is not None:
        df = source.frame(spark)
    else:
        df = spark.read.parquet(source.path)
    if source.columns:
        check_columns(df.schema, source.columns, where=source.path or "source")
    df = map_columns(df, source.field_mapping)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise SchemaMismatch(f"source lacks columns {missing}")
        df = df.select(*columns)
    return df


def scan_declared(spark: SparkSession, path: str, declared: Mapping[str, str]) -> DataFrame:
    """Read Parquet at ``path`` after checking the declared columns; rows pass unchanged."""
    df = spark.read.parquet(path)
    check_columns(df.schema, declared, where=path)
    return df.select(*declared.keys())
