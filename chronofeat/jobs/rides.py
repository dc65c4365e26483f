"""Feature definitions of a ride-hailing service.

Tables in one folder: ``driver_stats`` (driver features), ``customer_stats`` (customer features,
with its own time column names), ``driver_zone_stats`` (keyed by driver and zone),
``market_conditions`` (one city-wide series, no key), ``driver_updates`` (pushed driver rows),
``order_spine`` (training spine) and ``lookup_requests`` (keys to look up).
"""

from __future__ import annotations

from datetime import timedelta
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from chronofeat.specs import Entity, Feature, FeatureView, Source

DRIVER = Entity("driver", join_key="driver_id", dtype="bigint")
CUSTOMER = Entity("customer", join_key="customer_id", dtype="bigint")
ZONE = Entity("zone", join_key="zone", dtype="string")

# Declared stored columns of each table, checked against the Parquet footer before rows are read.
DRIVER_STATS_COLUMNS = {
    "driver_id": "bigint",
    "event_timestamp": "timestamp_ntz",
    "created": "timestamp_ntz",
    "conv_rate": "float",
    "acc_rate": "float",
    "avg_daily_trips": "bigint",
}
CUSTOMER_STATS_COLUMNS = {
    "customer_id": "bigint",
    "event_ts": "timestamp_ntz",
    "created_ts": "timestamp_ntz",
    "current_balance": "float",
    "avg_passenger_count": "float",
    "lifetime_trip_count": "bigint",
}
ZONE_STATS_COLUMNS = {
    "driver_id": "bigint",
    "zone": "string",
    "event_timestamp": "timestamp_ntz",
    "created": "timestamp_ntz",
    "trips_in_zone": "bigint",
    "avg_wait_minutes": "float",
}
MARKET_COLUMNS = {
    "event_timestamp": "timestamp_ntz",
    "created": "timestamp_ntz",
    "active_drivers": "bigint",
    "open_requests": "bigint",
    "surge_multiplier": "float",
    "weather": "string",
}
DRIVER_UPDATES_COLUMNS = {**DRIVER_STATS_COLUMNS, "ingested_at": "timestamp_ntz", "batch_id": "bigint"}
ORDER_SPINE_COLUMNS = {
    "order_id": "bigint",
    "driver_id": "bigint",
    "customer_id": "bigint",
    "zone": "string",
    "event_timestamp": "timestamp_ntz",
    "order_is_success": "int",
    "request_context": "string",
}
LOOKUP_COLUMNS = {
    "request_id": "bigint",
    "driver_id": "bigint",
    "customer_id": "bigint",
    "requested_at": "timestamp_ntz",
}

DRIVER_FEATURES = ("conv_rate", "acc_rate", "avg_daily_trips")
CUSTOMER_FEATURES = ("current_balance", "avg_passenger_count", "lifetime_trip_count")
ZONE_FEATURES = ("trips_in_zone", "avg_wait_minutes")
MARKET_FEATURES = ("active_drivers", "open_requests", "surge_multiplier", "weather")

YEAR = timedelta(days=365)


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def driver_source(folder: str) -> Source:
    return Source(table(folder, "driver_stats"), "event_timestamp", "created", columns=DRIVER_STATS_COLUMNS)


def customer_source(folder: str) -> Source:
    return Source(table(folder, "customer_stats"), "event_ts", "created_ts", columns=CUSTOMER_STATS_COLUMNS)


def zone_source(folder: str) -> Source:
    return Source(table(folder, "driver_zone_stats"), "event_timestamp", "created", columns=ZONE_STATS_COLUMNS)


def market_source(folder: str) -> Source:
    return Source(table(folder, "market_conditions"), "event_timestamp", "created", columns=MARKET_COLUMNS)


def driver_hourly_stats(folder: str, ttl: Optional[timedelta] = YEAR, name: str = "driver_hourly_stats") -> FeatureView:
    return FeatureView(name, [DRIVER], [Feature(f) for f in DRIVER_FEATURES], driver_source(folder), ttl=ttl)


def driver_recent_stats(folder: str) -> FeatureView:
    return driver_hourly_stats(folder, ttl=timedelta(hours=6), name="driver_recent_stats")


def customer_profile(
    folder: str, ttl: Optional[timedelta] = timedelta(days=7), entity: Entity = CUSTOMER, declared: Optional[dict] = None
) -> FeatureView:
    declared = declared or {}
    feats = [Feature(f, declared.get(f)) for f in CUSTOMER_FEATURES]
    return FeatureView("customer_profile", [entity], feats, customer_source(folder), ttl=ttl)


def driver_zone_hourly(folder: str, ttl: Optional[timedelta] = timedelta(days=7)) -> FeatureView:
    return FeatureView("driver_zone_hourly", [DRIVER, ZONE], [Feature(f) for f in ZONE_FEATURES], zone_source(folder), ttl=ttl)


def market(folder: str, ttl: Optional[timedelta] = timedelta(hours=3)) -> FeatureView:
    return FeatureView("market", [], [Feature(f) for f in MARKET_FEATURES], market_source(folder), ttl=ttl)


def driver_pushed_stats(folder: str, ttl: Optional[timedelta] = YEAR) -> FeatureView:
    src = Source(table(folder, "driver_updates"), "event_timestamp", "created", columns=DRIVER_UPDATES_COLUMNS)
    return FeatureView("driver_pushed_stats", [DRIVER], [Feature(f) for f in DRIVER_FEATURES], src, ttl=ttl)


def training_views(folder: str) -> list[FeatureView]:
    """The four views of the standard training set, each with its production TTL."""
    return [driver_hourly_stats(folder), customer_profile(folder), driver_zone_hourly(folder), market(folder)]


def training_refs() -> list[str]:
    return (
        [f"driver_hourly_stats:{f}" for f in DRIVER_FEATURES]
        + [f"customer_profile:{f}" for f in CUSTOMER_FEATURES]
        + [f"driver_zone_hourly:{f}" for f in ZONE_FEATURES]
        + [f"market:{f}" for f in MARKET_FEATURES]
    )


def read_table(spark: SparkSession, folder: str, name: str, declared: Optional[dict] = None) -> DataFrame:
    from chronofeat.sources.parquet import scan_declared

    if declared is None:
        return spark.read.parquet(table(folder, name))
    return scan_declared(spark, table(folder, name), declared)


def order_spine(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_spine", ORDER_SPINE_COLUMNS)


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests", LOOKUP_COLUMNS)
