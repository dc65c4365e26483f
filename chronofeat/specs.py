"""Declarations of feature sources, entities and views.

A view names a group of features over one source. The declarations are plain frozen dataclasses;
every operation that uses them is a function from DataFrames to DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta
from typing import Callable, Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class Entity:
    """An entity resolves to a physical join-key column, which may differ from its name."""

    name: str
    join_key: Optional[str] = None
    dtype: Optional[str] = None
    description: str = ""

    @property
    def key(self) -> str:
        return self.join_key or self.name


@dataclass(frozen=True)
class Feature:
    """A feature column. When ``dtype`` is set, retrieval casts the stored value to it."""

    name: str
    dtype: Optional[str] = None


@dataclass(frozen=True)
class Source:
    """A history of versions: Parquet at ``path``, or a DataFrame built by ``frame(spark)``.

    ``event_time`` is when a version held, ``created_time`` (optional) when it was written.
    ``field_mapping`` maps view column names to stored names and is applied right after the read.
    ``columns`` optionally declares stored columns and Spark SQL types; the scan checks them.
    ``date_column`` names a column with the event time's date by which the history is stored, so that
    retrievals read only the dates they can reach.
    """

    path: Optional[str] = None
    event_time: str = "event_timestamp"
    created_time: Optional[str] = None
    field_mapping: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    frame: Optional[Callable[[SparkSession], DataFrame]] = field(default=None, compare=False)
    date_column: Optional[str] = None

    def __post_init__(self) -> None:
        if (self.path is None) == (self.frame is None):
            raise ValueError("a Source needs exactly one of path or frame")


@dataclass(frozen=True)
class FeatureView:
    """Features of one source joined on the keys of its entities.

    ``ttl``: a version older than this at the spine time is not used; None or zero means no bound.
    ``bucket``: width of the time buckets the as-of sweep splits a hot key (or a keyless view) into,
    so it spreads over many tasks; None sizes each hot key's buckets from its row count and time
    span so that one bucket holds about a fair task's share of rows.
    """

    name: str
    entities: Sequence[Entity]
    features: Sequence[Feature]
    source: Source
    ttl: Optional[timedelta] = None
    online: bool = True
    bucket: Optional[timedelta] = None

    @property
    def join_keys(self) -> list[str]:
        return [e.key for e in self.entities]

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise ValueError(f"view {self.name!r} has no feature {name!r}")


@dataclass(frozen=True)
class OnDemandView:
    """Row-wise features computed from retrieved features and spine columns.

    ``columns`` maps an output feature name to a function that receives a resolver and returns a
    Column. The resolver turns ``"view:feature"`` into the retrieved column and any other name into
    a spine column, so the expressions stay JVM-side and inside whole-stage code generation.
    """

    name: str
    sources: Sequence[str]
    columns: Mapping[str, Callable[[Callable[[str], Column]], Column]] = field(compare=False, default_factory=dict)
