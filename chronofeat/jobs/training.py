"""Training-set jobs of the ride-hailing service: as-of joins of its views onto the order spine."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.functions.time import ts_literal
from chronofeat.jobs import rides as R
from chronofeat.operators.asof import asof_match
from chronofeat.operators.bounds import spine_time_bounds as _bounds, time_range_filter as _prune
from chronofeat.operators.interval import interval_join as _interval
from chronofeat.plans.refresh import refresh_training_set, store_training_set, training_set_store
from chronofeat.plans.retrieval import get_historical_features, get_historical_versions
from chronofeat.plans.scoring import fit_outcome, log_loss, score_outcome
from chronofeat.sources.export import map_arrow_batches, read_training_set, write_training_set
from chronofeat.sources.parquet import map_columns, read_source, scan_declared
from chronofeat.sources.spine import spine_from_sql as _from_sql, spine_intake as _intake
from chronofeat.specs import Entity, OnDemandView
from chronofeat.workspace import job_folder


def _spine(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return R.order_spine(spark, folder).select(*cols)


def asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its customer's newest profile version at or before the order, any age."""
    spine = _spine(spark, folder, "order_id", "customer_id", "event_timestamp")
    view = R.customer_profile(folder, ttl=None)
    return get_historical_features(spark, spine, [view], [f"customer_profile:{f}" for f in R.CUSTOMER_FEATURES])


def asof_join_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the driver's newest stats, or nulls when they are over six hours old."""
    spine = _spine(spark, folder, "order_id", "driver_id", "event_timestamp")
    return get_historical_features(
        spark, spine, [R.driver_recent_stats(folder)], [f"driver_recent_stats:{f}" for f in R.DRIVER_FEATURES]
    )


def asof_join_created_tiebreak(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join where corrections share an event time; reports the chosen version's times."""
    spine = _spine(spark, folder, "order_id", "driver_id", "event_timestamp")
    view = R.driver_hourly_stats(folder)
    src = read_source(spark, view.source)
    m = asof_match(
        spine, src, spine_time="event_timestamp", event_time="event_timestamp", keys=["driver_id"],
        created_time="created", features=list(R.DRIVER_FEATURES), ttl=view.ttl, out="_v",
    )
    return m.select(
        "event_timestamp", "order_id", "driver_id",
        F.col("_v.t").alias("version_event_time"), F.col("_v.c").alias("version_created"),
        *[F.col("_v.f").getField(f).alias(f"driver_hourly_stats__{f}") for f in R.DRIVER_FEATURES],
    )


def asof_join_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the driver's newest hourly stats for the order's zone, within seven days."""
    spine = _spine(spark, folder, "order_id", "driver_id", "zone", "event_timestamp")
    return get_historical_features(
        spark, spine, [R.driver_zone_hourly(folder)], [f"driver_zone_hourly:{f}" for f in R.ZONE_FEATURES]
    )


def asof_join_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the city-wide market conditions current at its time."""
    spine = _spine(spark, folder, "order_id", "event_timestamp")
    return get_historical_features(spark, spine, [R.market(folder, ttl=None)], [f"market:{f}" for f in R.MARKET_FEATURES])


def interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver_stats version within one hour before each order (left join)."""
    spine = _spine(spark, folder, "event_timestamp", "order_id", "driver_id")
    src = read_source(spark, R.driver_source(folder))
    return _interval(
        spine, src, spine_time="event_timestamp", event_time="event_timestamp", width=timedelta(hours=1),
        keys=["driver_id"], columns=["event_timestamp", "created", "conv_rate"],
        rename={"event_timestamp": "version_event_time", "created": "version_created"},
    )


def asof_join_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Three views with their own keys and TTLs folded onto the full order spine."""
    views = [R.driver_hourly_stats(folder), R.driver_recent_stats(folder), R.customer_profile(folder)]
    refs = ["driver_hourly_stats:conv_rate", "driver_recent_stats:avg_daily_trips", "customer_profile:current_balance"]
    return get_historical_features(spark, R.order_spine(spark, folder), views, refs)


def spine_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest order time, and the number of spine rows."""
    return _bounds(R.order_spine(spark, folder), "event_timestamp")


def driver_quality_view() -> OnDemandView:
    """Row-wise features from retrieved driver stats and the order time."""
    return OnDemandView(
        "driver_quality",
        sources=["driver_hourly_stats"],
        columns={
            "conv_x_acc": lambda c: c("driver_hourly_stats:conv_rate").cast("double")
            * c("driver_hourly_stats:acc_rate").cast("double"),
            "weekend_order": lambda c: F.dayofweek(c("event_timestamp")).isin(1, 7),
        },
    )


def on_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Driver stats plus on-demand features: conversion times acceptance, and weekend orders."""
    spine = _spine(spark, folder, "order_id", "driver_id", "event_timestamp")
    refs = [
        "driver_hourly_stats:conv_rate", "driver_hourly_stats:acc_rate",
        "driver_quality:conv_x_acc", "driver_quality:weekend_order",
    ]
    return get_historical_features(
        spark, spine, [R.driver_hourly_stats(folder)], refs, on_demand=[driver_quality_view()]
    )


def declared_type_enforcement(spark: SparkSession, folder: str) -> DataFrame:
    """Customer features cast to the view's declared types (double and int)."""
    spine = _spine(spark, folder, "order_id", "customer_id", "event_timestamp")
    view = R.customer_profile(folder, declared={"current_balance": "double", "lifetime_trip_count": "int"})
    return get_historical_features(
        spark, spine, [view], ["customer_profile:current_balance", "customer_profile:lifetime_trip_count"]
    )


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The standard training set over the order spine, as a lazy plan."""
    return get_historical_features(spark, R.order_spine(spark, folder), R.training_views(folder), R.training_refs())


def historical_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the standard training set, write it to a new folder and return what was written."""
    out = write_training_set(training_set(spark, folder), job_folder(spark, "training_set"))
    return read_training_set(spark, out)


def training_set_export(spark: SparkSession, folder: str) -> DataFrame:
    """The training set written as Parquet, then delivered as Arrow batches on the executors."""
    out = write_training_set(training_set(spark, folder), job_folder(spark, "training_export"))
    return map_arrow_batches(read_training_set(spark, out))


def training_set_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose driver version changes once the pushed driver updates are taken into the stored training set."""
    view = R.driver_hourly_stats(folder)
    store = training_set_store(spark, job_folder(spark, "order_training_set"), "event_timestamp")
    store_training_set(store, R.order_spine(spark, folder).select("event_timestamp", "order_id", "driver_id"), [view])
    changed = refresh_training_set(store, view, R.read_table(spark, folder, "driver_updates", R.DRIVER_UPDATES_COLUMNS))
    version = F.col(f"{view.name}__version")
    return changed.select(
        "event_timestamp", "order_id", "driver_id",
        F.col("replaced.t").alias("old_version_time"), F.col("replaced.c").alias("old_version_created"),
        version.t.alias("new_version_time"), version.c.alias("new_version_created"),
        *(version.f[f].alias(f"{view.name}__{f}") for f in view.feature_names),
    )


def order_success_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each order from 2025-06-01 on succeeds, learned from the orders before and their features.

    The model is stored in the folder ``model``, and its log loss on the labelled scored orders in ``report``.
    """
    root, label = job_folder(spark, "order_success"), "order_is_success"
    features = get_historical_features(spark, R.order_spine(spark, folder), R.training_views(folder), R.training_refs())
    rows = read_training_set(spark, write_training_set(features, f"{root}/rows"))
    since = F.col("event_timestamp") >= ts_literal(datetime(2025, 6, 1))
    past, later = rows.where(~since), rows.where(since)
    names = [ref.replace(":", "__") for ref in R.training_refs()]
    model = fit_outcome(past, label, [n for n in names if n != "market__weather"], ["market__weather"])
    model.save(f"{root}/model")
    scored = read_training_set(spark, write_training_set(score_outcome(model, later), f"{root}/scores"))
    rate = past.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    log_loss(scored, label, rate).write.json(f"{root}/report")
    return scored.select("event_timestamp", "order_id", "driver_id", "customer_id", label, "score")


def training_set_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """The training set from only those versions that were already written at each order's time.

    A model in production never sees corrections that arrive later, so neither should its training.
    """
    views = R.training_views(folder)
    matched = get_historical_versions(spark, R.order_spine(spark, folder), views, known_only=True)
    columns = ["event_timestamp", *(c for c in R.ORDER_SPINE_COLUMNS if c != "event_timestamp")]
    short = {"driver_hourly_stats": "driver", "customer_profile": "customer", "driver_zone_hourly": "zone", "market": "market"}
    for view in views:
        version = f"{view.name}__version"
        columns.append(F.col(f"{version}.t").alias(f"{short[view.name]}_version_time"))
        columns += [F.col(f"{version}.f.{f}").alias(f"{view.name}__{f}") for f in view.feature_names]
    return read_training_set(spark, write_training_set(matched.select(*columns), job_folder(spark, "training_as_known")))


def spine_from_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A SQL text selects successful orders as the spine; driver stats are attached to them."""
    R.order_spine(spark, folder).createOrReplaceTempView("order_spine")
    spine = _from_sql(spark, "SELECT order_id, driver_id, event_timestamp FROM order_spine WHERE order_is_success = 1")
    return get_historical_features(
        spark, spine, [R.driver_hourly_stats(folder)], [f"driver_hourly_stats:{f}" for f in R.DRIVER_FEATURES]
    )


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Only the referenced features, grouped by view, over the full order spine."""
    refs = ["driver_hourly_stats:conv_rate", "customer_profile:current_balance", "driver_hourly_stats:avg_daily_trips"]
    views = [R.driver_hourly_stats(folder), R.customer_profile(folder)]
    return get_historical_features(spark, R.order_spine(spark, folder), views, refs)


def entity_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A view whose entity (rider) joins on a differently named key column (customer_id)."""
    spine = _spine(spark, folder, "order_id", "customer_id", "event_timestamp")
    view = R.customer_profile(folder, ttl=None, entity=Entity("rider", join_key="customer_id"))
    return get_historical_features(spark, spine, [view], [f"customer_profile:{f}" for f in R.CUSTOMER_FEATURES])


def full_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """The same feature name from two views, kept apart by view prefixes."""
    spine = _spine(spark, folder, "order_id", "driver_id", "event_timestamp")
    views = [R.driver_hourly_stats(folder), R.driver_pushed_stats(folder)]
    return get_historical_features(spark, spine, views, ["driver_hourly_stats:conv_rate", "driver_pushed_stats:conv_rate"])


def short_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Features under bare names; colliding bare names are refused before any job runs."""
    spine = _spine(spark, folder, "order_id", "driver_id", "customer_id", "event_timestamp")
    views = [R.driver_hourly_stats(folder), R.customer_profile(folder)]
    return get_historical_features(
        spark, spine, views, ["driver_hourly_stats:conv_rate", "customer_profile:current_balance"], full_feature_names=False
    )


def field_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """customer_stats with its columns renamed to the view's names right after the read."""
    df = scan_declared(spark, R.table(folder, "customer_stats"), R.CUSTOMER_STATS_COLUMNS)
    return map_columns(df, {"event_timestamp": "event_ts", "created": "created_ts", "balance": "current_balance"})


def time_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """driver_stats pruned to [min(order time) - 1 day, max(order time)]."""
    src = read_source(spark, R.driver_source(folder))
    return _prune(src, "event_timestamp", R.order_spine(spark, folder), "event_timestamp", ttl=timedelta(days=1))


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The driver history as stored, after checking its declared schema."""
    return scan_declared(spark, R.table(folder, "driver_stats"), R.DRIVER_STATS_COLUMNS)


def spine_intake(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order spine handed on as a distributed table, unchanged."""
    return _intake(spark, spark.read.parquet(R.table(folder, "order_spine")))


def keyless_time_bucketed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every pushed driver row, at its arrival time, with the market conditions of the last 3 hours."""
    spine = spark.read.parquet(R.table(folder, "driver_updates")).select("ingested_at", "driver_id", "batch_id")
    return get_historical_features(
        spark, spine, [R.market(folder)], [f"market:{f}" for f in R.MARKET_FEATURES], event_time_column="ingested_at"
    )


def request_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """For each lookup request, the driver and customer features current at its request time."""
    spine = R.lookup_requests(spark, folder)
    views = [R.driver_hourly_stats(folder), R.customer_profile(folder)]
    refs = ["driver_hourly_stats:conv_rate", "driver_hourly_stats:acc_rate", "customer_profile:current_balance"]
    return get_historical_features(spark, spine, views, refs)


# Reference SQL (DuckDB dialect, tables registered under their names) stating what each job above
# returns, written as join-then-rank so that it is independent of the sweep. ``rid`` tells duplicate
# spine rows apart. Full ties of event and created time go to the greatest feature values (views
# over the same source and keys share one sweep, so their ties follow their features together).

ASOF_JOIN_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine)
SELECT s.event_timestamp, s.order_id, s.customer_id,
       f.current_balance AS customer_profile__current_balance,
       f.avg_passenger_count AS customer_profile__avg_passenger_count,
       f.lifetime_trip_count AS customer_profile__lifetime_trip_count
FROM s LEFT JOIN customer_stats f ON f.customer_id = s.customer_id AND f.event_ts <= s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_ts DESC NULLS LAST, f.created_ts DESC NULLS LAST,
  f.current_balance DESC NULLS LAST, f.avg_passenger_count DESC NULLS LAST, f.lifetime_trip_count DESC NULLS LAST) = 1
"""

ENTITY_JOIN_KEYS_SQL = ASOF_JOIN_SQL

ASOF_JOIN_TTL_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine)
SELECT s.event_timestamp, s.order_id, s.driver_id,
       f.conv_rate AS driver_recent_stats__conv_rate, f.acc_rate AS driver_recent_stats__acc_rate,
       f.avg_daily_trips AS driver_recent_stats__avg_daily_trips
FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
  AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 6 HOUR AND s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) = 1
"""

ASOF_JOIN_CREATED_TIEBREAK_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine)
SELECT s.event_timestamp, s.order_id, s.driver_id,
       f.event_timestamp AS version_event_time, f.created AS version_created,
       f.conv_rate AS driver_hourly_stats__conv_rate, f.acc_rate AS driver_hourly_stats__acc_rate,
       f.avg_daily_trips AS driver_hourly_stats__avg_daily_trips
FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
  AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) = 1
"""

ASOF_JOIN_COMPOSITE_KEY_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine)
SELECT s.event_timestamp, s.order_id, s.driver_id, s.zone,
       f.trips_in_zone AS driver_zone_hourly__trips_in_zone, f.avg_wait_minutes AS driver_zone_hourly__avg_wait_minutes
FROM s LEFT JOIN driver_zone_stats f ON f.driver_id = s.driver_id AND f.zone = s.zone
  AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.trips_in_zone DESC NULLS LAST, f.avg_wait_minutes DESC NULLS LAST) = 1
"""

ASOF_JOIN_KEYLESS_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine)
SELECT s.event_timestamp, s.order_id,
       f.active_drivers AS market__active_drivers, f.open_requests AS market__open_requests,
       f.surge_multiplier AS market__surge_multiplier, f.weather AS market__weather
FROM s LEFT JOIN market_conditions f ON f.event_timestamp <= s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.active_drivers DESC NULLS LAST, f.open_requests DESC NULLS LAST, f.surge_multiplier DESC NULLS LAST,
  f.weather DESC NULLS LAST) = 1
"""

INTERVAL_JOIN_SQL = """
SELECT s.event_timestamp, s.order_id, s.driver_id,
       f.event_timestamp AS version_event_time, f.created AS version_created, f.conv_rate
FROM order_spine s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
  AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 1 HOUR AND s.event_timestamp
"""

_DRIVER_365 = """
  d AS (SELECT s.rid, f.conv_rate, f.acc_rate, f.avg_daily_trips FROM s LEFT JOIN driver_stats f
          ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST,
          f.avg_daily_trips DESC NULLS LAST) = 1)"""

_CUSTOMER_7 = """
  c AS (SELECT s.rid, f.current_balance, f.avg_passenger_count, f.lifetime_trip_count FROM s
          LEFT JOIN customer_stats f ON f.customer_id = s.customer_id
         AND f.event_ts BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_ts DESC NULLS LAST,
          f.created_ts DESC NULLS LAST, f.current_balance DESC NULLS LAST,
          f.avg_passenger_count DESC NULLS LAST, f.lifetime_trip_count DESC NULLS LAST) = 1)"""

ASOF_JOIN_MULTI_SQL = (
    """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),"""
    + _DRIVER_365.replace("f.conv_rate, f.acc_rate, f.avg_daily_trips", "f.conv_rate").replace(
        "f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST,\n          f.avg_daily_trips DESC NULLS LAST",
        "f.conv_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST",
    )
    + """,
  r AS (SELECT s.rid, f.avg_daily_trips FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 6 HOUR AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) = 1),
  c AS (SELECT s.rid, f.current_balance FROM s LEFT JOIN customer_stats f ON f.customer_id = s.customer_id
         AND f.event_ts BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_ts DESC NULLS LAST,
          f.created_ts DESC NULLS LAST, f.current_balance DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.order_id, s.driver_id, s.customer_id, s.zone, s.order_is_success, s.request_context,
       d.conv_rate AS driver_hourly_stats__conv_rate, r.avg_daily_trips AS driver_recent_stats__avg_daily_trips,
       c.current_balance AS customer_profile__current_balance
FROM s JOIN d USING (rid) JOIN r USING (rid) JOIN c USING (rid)
"""
)

SPINE_TIME_BOUNDS_SQL = """
SELECT min(event_timestamp) AS min_time, max(event_timestamp) AS max_time, count(*) AS n_rows FROM order_spine
"""

ON_DEMAND_FEATURES_SQL = (
    """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),"""
    + _DRIVER_365
    + """
SELECT s.event_timestamp, s.order_id, s.driver_id,
       d.conv_rate AS driver_hourly_stats__conv_rate, d.acc_rate AS driver_hourly_stats__acc_rate,
       CAST(d.conv_rate AS DOUBLE) * CAST(d.acc_rate AS DOUBLE) AS driver_quality__conv_x_acc,
       dayofweek(s.event_timestamp) IN (0, 6) AS driver_quality__weekend_order
FROM s JOIN d USING (rid)
"""
)

DECLARED_TYPE_ENFORCEMENT_SQL = (
    """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),"""
    + _CUSTOMER_7
    + """
SELECT s.event_timestamp, s.order_id, s.customer_id,
       CAST(c.current_balance AS DOUBLE) AS customer_profile__current_balance,
       TRY_CAST(c.lifetime_trip_count AS INTEGER) AS customer_profile__lifetime_trip_count
FROM s JOIN c USING (rid)
"""
)

HISTORICAL_FEATURES_SQL = (
    """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),"""
    + _DRIVER_365
    + ","
    + _CUSTOMER_7
    + """,
  z AS (SELECT s.rid, f.trips_in_zone, f.avg_wait_minutes FROM s LEFT JOIN driver_zone_stats f
          ON f.driver_id = s.driver_id AND f.zone = s.zone
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.trips_in_zone DESC NULLS LAST, f.avg_wait_minutes DESC NULLS LAST) = 1),
  m AS (SELECT s.rid, f.active_drivers, f.open_requests, f.surge_multiplier, f.weather FROM s
          LEFT JOIN market_conditions f
            ON f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 3 HOUR AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.active_drivers DESC NULLS LAST, f.open_requests DESC NULLS LAST,
          f.surge_multiplier DESC NULLS LAST, f.weather DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.order_id, s.driver_id, s.customer_id, s.zone, s.order_is_success, s.request_context,
       d.conv_rate AS driver_hourly_stats__conv_rate, d.acc_rate AS driver_hourly_stats__acc_rate,
       d.avg_daily_trips AS driver_hourly_stats__avg_daily_trips,
       c.current_balance AS customer_profile__current_balance,
       c.avg_passenger_count AS customer_profile__avg_passenger_count,
       c.lifetime_trip_count AS customer_profile__lifetime_trip_count,
       z.trips_in_zone AS driver_zone_hourly__trips_in_zone, z.avg_wait_minutes AS driver_zone_hourly__avg_wait_minutes,
       m.active_drivers AS market__active_drivers, m.open_requests AS market__open_requests,
       m.surge_multiplier AS market__surge_multiplier, m.weather AS market__weather
FROM s JOIN d USING (rid) JOIN c USING (rid) JOIN z USING (rid) JOIN m USING (rid)
"""
)

TRAINING_SET_EXPORT_SQL = HISTORICAL_FEATURES_SQL

TRAINING_SET_AS_KNOWN_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
  d AS (SELECT s.rid, f.* FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
         AND coalesce(f.created <= s.event_timestamp, true)
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST,
          f.avg_daily_trips DESC NULLS LAST) = 1),
  c AS (SELECT s.rid, f.* FROM s LEFT JOIN customer_stats f ON f.customer_id = s.customer_id
         AND f.event_ts BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
         AND coalesce(f.created_ts <= s.event_timestamp, true)
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_ts DESC NULLS LAST,
          f.created_ts DESC NULLS LAST, f.current_balance DESC NULLS LAST, f.avg_passenger_count DESC NULLS LAST,
          f.lifetime_trip_count DESC NULLS LAST) = 1),
  z AS (SELECT s.rid, f.* FROM s LEFT JOIN driver_zone_stats f ON f.driver_id = s.driver_id AND f.zone = s.zone
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
         AND coalesce(f.created <= s.event_timestamp, true)
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.trips_in_zone DESC NULLS LAST, f.avg_wait_minutes DESC NULLS LAST) = 1),
  m AS (SELECT s.rid, f.* FROM s LEFT JOIN market_conditions f
          ON f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 3 HOUR AND s.event_timestamp
         AND coalesce(f.created <= s.event_timestamp, true)
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.active_drivers DESC NULLS LAST, f.open_requests DESC NULLS LAST,
          f.surge_multiplier DESC NULLS LAST, f.weather DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.order_id, s.driver_id, s.customer_id, s.zone, s.order_is_success, s.request_context,
       d.event_timestamp AS driver_version_time, d.conv_rate AS driver_hourly_stats__conv_rate,
       d.acc_rate AS driver_hourly_stats__acc_rate, d.avg_daily_trips AS driver_hourly_stats__avg_daily_trips,
       c.event_ts AS customer_version_time, c.current_balance AS customer_profile__current_balance,
       c.avg_passenger_count AS customer_profile__avg_passenger_count,
       c.lifetime_trip_count AS customer_profile__lifetime_trip_count,
       z.event_timestamp AS zone_version_time, z.trips_in_zone AS driver_zone_hourly__trips_in_zone,
       z.avg_wait_minutes AS driver_zone_hourly__avg_wait_minutes,
       m.event_timestamp AS market_version_time, m.active_drivers AS market__active_drivers,
       m.open_requests AS market__open_requests, m.surge_multiplier AS market__surge_multiplier,
       m.weather AS market__weather
FROM s JOIN d USING (rid) JOIN c USING (rid) JOIN z USING (rid) JOIN m USING (rid)
"""

SPINE_FROM_SQL_SQL = """
WITH s AS (SELECT order_id, driver_id, event_timestamp, row_number() OVER () AS rid
           FROM order_spine WHERE order_is_success = 1)
SELECT s.event_timestamp, s.order_id, s.driver_id,
       f.conv_rate AS driver_hourly_stats__conv_rate, f.acc_rate AS driver_hourly_stats__acc_rate,
       f.avg_daily_trips AS driver_hourly_stats__avg_daily_trips
FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
  AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) = 1
"""

SELECT_FEATURES_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
  d AS (SELECT s.rid, f.conv_rate, f.avg_daily_trips FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) = 1),
  c AS (SELECT s.rid, f.current_balance FROM s LEFT JOIN customer_stats f ON f.customer_id = s.customer_id
         AND f.event_ts BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_ts DESC NULLS LAST,
          f.created_ts DESC NULLS LAST, f.current_balance DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.order_id, s.driver_id, s.customer_id, s.zone, s.order_is_success, s.request_context,
       d.conv_rate AS driver_hourly_stats__conv_rate, d.avg_daily_trips AS driver_hourly_stats__avg_daily_trips,
       c.current_balance AS customer_profile__current_balance
FROM s JOIN d USING (rid) JOIN c USING (rid)
"""

FULL_FEATURE_NAMES_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
  d AS (SELECT s.rid, f.conv_rate FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST) = 1),
  p AS (SELECT s.rid, f.conv_rate FROM s LEFT JOIN driver_updates f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.order_id, s.driver_id,
       d.conv_rate AS driver_hourly_stats__conv_rate, p.conv_rate AS driver_pushed_stats__conv_rate
FROM s JOIN d USING (rid) JOIN p USING (rid)
"""

SHORT_FEATURE_NAMES_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
  d AS (SELECT s.rid, f.conv_rate FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST) = 1),
  c AS (SELECT s.rid, f.current_balance FROM s LEFT JOIN customer_stats f ON f.customer_id = s.customer_id
         AND f.event_ts BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_ts DESC NULLS LAST,
          f.created_ts DESC NULLS LAST, f.current_balance DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.order_id, s.driver_id, s.customer_id, d.conv_rate, c.current_balance
FROM s JOIN d USING (rid) JOIN c USING (rid)
"""

FIELD_MAPPING_SQL = """
SELECT customer_id, event_ts AS event_timestamp, created_ts AS created, current_balance AS balance,
       avg_passenger_count, lifetime_trip_count
FROM customer_stats
"""

TIME_RANGE_FILTER_SQL = """
SELECT * FROM driver_stats
WHERE event_timestamp BETWEEN (SELECT min(event_timestamp) FROM order_spine) - INTERVAL 1 DAY
                          AND (SELECT max(event_timestamp) FROM order_spine)
"""

SOURCE_SCAN_SQL = "SELECT * FROM driver_stats"

SPINE_INTAKE_SQL = "SELECT * FROM order_spine"

KEYLESS_TIME_BUCKETED_JOIN_SQL = """
WITH s AS (SELECT ingested_at, driver_id, batch_id, row_number() OVER () AS rid FROM driver_updates)
SELECT s.ingested_at, s.driver_id, s.batch_id,
       f.active_drivers AS market__active_drivers, f.open_requests AS market__open_requests,
       f.surge_multiplier AS market__surge_multiplier, f.weather AS market__weather
FROM s LEFT JOIN market_conditions f
  ON f.event_timestamp BETWEEN s.ingested_at - INTERVAL 3 HOUR AND s.ingested_at
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.active_drivers DESC NULLS LAST, f.open_requests DESC NULLS LAST, f.surge_multiplier DESC NULLS LAST,
  f.weather DESC NULLS LAST) = 1
"""

REQUEST_TIME_FEATURES_SQL = """
WITH s AS (SELECT *, requested_at AS event_timestamp, row_number() OVER () AS rid FROM lookup_requests),
  d AS (SELECT s.rid, f.conv_rate, f.acc_rate FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST) = 1),
  c AS (SELECT s.rid, f.current_balance FROM s LEFT JOIN customer_stats f ON f.customer_id = s.customer_id
         AND f.event_ts BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_ts DESC NULLS LAST,
          f.created_ts DESC NULLS LAST, f.current_balance DESC NULLS LAST) = 1)
SELECT s.requested_at, s.request_id, s.driver_id, s.customer_id,
       d.conv_rate AS driver_hourly_stats__conv_rate, d.acc_rate AS driver_hourly_stats__acc_rate,
       c.current_balance AS customer_profile__current_balance
FROM s JOIN d USING (rid) JOIN c USING (rid)
"""

_ORDER_DRIVER_VERSION = """SELECT s.rid, f.* FROM s JOIN {rows} f ON f.driver_id = s.driver_id
             AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
           QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC, f.created DESC NULLS LAST,
             f.old DESC, f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) = 1"""

TRAINING_SET_REFRESH_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
     stats AS (SELECT *, 1 AS old FROM driver_stats),
     every AS (SELECT * FROM stats UNION ALL
               SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips, 0 FROM driver_updates),
     o AS ({_ORDER_DRIVER_VERSION.format(rows="stats")}),
     n AS ({_ORDER_DRIVER_VERSION.format(rows="every")})
SELECT s.event_timestamp, s.order_id, s.driver_id, o.event_timestamp AS old_version_time, o.created AS old_version_created,
       n.event_timestamp AS new_version_time, n.created AS new_version_created, n.conv_rate AS driver_hourly_stats__conv_rate,
       n.acc_rate AS driver_hourly_stats__acc_rate, n.avg_daily_trips AS driver_hourly_stats__avg_daily_trips
FROM s JOIN n ON n.rid = s.rid LEFT JOIN o ON o.rid = s.rid
WHERE o.rid IS NULL OR o.event_timestamp <> n.event_timestamp OR o.created IS DISTINCT FROM n.created
"""
