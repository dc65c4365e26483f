"""Point-in-time feature engine on Spark.

Build training sets by attaching to every (entity, time) row the feature values that were current
at that moment, keep latest-value snapshots per entity from batches or streams, and look features up
from them in bulk -- all as ordinary DataFrame and Structured Streaming operations.
"""

from chronofeat.specs import Entity, Feature, FeatureView, OnDemandView, Source
from chronofeat.operators.asof import asof_join, asof_match
from chronofeat.operators.interval import interval_join
from chronofeat.operators.latest import latest_per_key, merge_newest
from chronofeat.operators.bounds import spine_time_bounds, time_range_filter
from chronofeat.plans.retrieval import get_historical_features, parse_feature_refs
from chronofeat.plans.snapshot import SnapshotStore

__all__ = [
    "Entity",
    "Feature",
    "FeatureView",
    "OnDemandView",
    "Source",
    "SnapshotStore",
    "asof_join",
    "asof_match",
    "get_historical_features",
    "interval_join",
    "latest_per_key",
    "merge_newest",
    "parse_feature_refs",
    "spine_time_bounds",
    "time_range_filter",
]
