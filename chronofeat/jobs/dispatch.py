"""Jobs on dispatch offers: a feature source made of raw events, and a training set with a dominant driver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.functions.time import ts_literal
from chronofeat.jobs import rides as R
from chronofeat.plans.retrieval import get_historical_versions, task_balance
from chronofeat.sources.export import read_training_set, write_training_set
from chronofeat.specs import Feature, FeatureView, Source
from chronofeat.workspace import job_folder

OFFER_COLUMNS = {
    "offer_id": "bigint",
    "driver_id": "bigint",
    "zone": "string",
    "event_timestamp": "timestamp_ntz",
    "offer_accepted": "int",
}
LAST_MIDNIGHT = datetime(2025, 7, 1)
#: Days that a row of driver activity looks back.
WINDOW_DAYS = 7


def dispatch_offers(spark: SparkSession, folder: str) -> DataFrame:
    return R.read_table(spark, folder, "dispatch_offers", OFFER_COLUMNS)


def _daily(events: DataFrame, event_id: str, outcome: str, count: str) -> DataFrame:
    """Per driver and day: events, outcomes known and their sum. Repeated rows are one event."""
    known = events.where("driver_id IS NOT NULL AND event_timestamp IS NOT NULL")
    once = known.groupBy(event_id, "driver_id", "event_timestamp").agg(F.max(outcome).alias("outcome"))
    day = F.col("event_timestamp").cast("date").alias("day")
    return once.groupBy("driver_id", day).agg(
        F.count("*").alias(count), F.count("outcome").alias(f"{count}_known"), F.sum("outcome").alias(f"{count}_good")
    )


def driver_activity(orders: DataFrame, offers: DataFrame, last: datetime = LAST_MIDNIGHT) -> DataFrame:
    """Each driver's orders, offers and success rates of the last seven days, as of every midnight.

    Events are summed by driver and day first; each such sum then counts for the seven midnights after it.
    So a row depends on nothing at or after its own time, and a busy driver is small before the shuffle.
    Midnights without events in the seven days before them have no row.
    """
    daily = _daily(orders, "order_id", "order_is_success", "n_orders").unionByName(
        _daily(offers, "offer_id", "offer_accepted", "n_offers"), allowMissingColumns=True
    )
    midnights = F.sequence(F.date_add("day", 1), F.date_add("day", WINDOW_DAYS)).cast("array<timestamp_ntz>")
    weekly = (
        daily.withColumn("event_timestamp", F.explode(midnights))
        .where(F.col("event_timestamp") <= ts_literal(last))
        .groupBy("driver_id", "event_timestamp")
        .agg(*(F.coalesce(F.sum(f"{c}{part}"), F.lit(0)).alias(f"{c}{part}") for c in ("n_orders", "n_offers") for part in ("", "_known", "_good")))
    )

    def rate(count: str, name: str):
        return F.try_divide(f"{count}_good", f"{count}_known").cast("double").alias(name)

    return weekly.select("driver_id", "event_timestamp", "n_orders", rate("n_orders", "conv_rate"), "n_offers", rate("n_offers", "acc_rate"))


def driver_activity_view(path: str) -> FeatureView:
    """Weekly activity as features; a row serves until the next midnight's replaces it."""
    features = [Feature(c) for c in ("n_orders", "conv_rate", "n_offers", "acc_rate")]
    return FeatureView("driver_activity", [R.DRIVER], features, Source(path, "event_timestamp"), ttl=R.YEAR)


def driver_activity_source(spark: SparkSession, folder: str) -> DataFrame:
    """Driver activity computed from raw orders and offers, written as a feature source."""
    rows = driver_activity(R.order_spine(spark, folder), dispatch_offers(spark, folder))
    return read_training_set(spark, write_training_set(rows, job_folder(spark, "driver_activity")))


def training_set_point_in_time_join_skewed_spine(spark: SparkSession, folder: str) -> DataFrame:
    """All dispatch offers with the driver and zone features current at their time.

    One driver has a third of the offers, and many offers have none. The report of how evenly rows fell on
    the tasks is stored beside the training set, in the folder ``balance``.
    """
    views = [R.driver_hourly_stats(folder), R.driver_zone_hourly(folder)]
    root = job_folder(spark, "offer_training_set")
    matched = get_historical_versions(spark, dispatch_offers(spark, folder), views, tasks=True)
    columns = ["event_timestamp", *(c for c in OFFER_COLUMNS if c != "event_timestamp")]
    for view, time in zip(views, ("driver_version_time", "zone_version_time"), strict=True):
        version = F.col(f"{view.name}__version")
        columns += [version.t.alias(time), *(version.f[f].alias(f"{view.name}__{f}") for f in view.feature_names)]
    tasks = [f"{v.name}__task" for v in views]
    done = read_training_set(spark, write_training_set(matched.select(*columns, *tasks), f"{root}/rows"))
    task_balance(done, views).write.parquet(f"{root}/balance")
    return done.drop(*tasks)


# Reference SQL (DuckDB dialect, tables registered under their names).

DRIVER_ACTIVITY_SOURCE_SQL = """
WITH o AS (SELECT order_id, driver_id, event_timestamp AS t, max(order_is_success) AS good FROM order_spine
           WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL),
     f AS (SELECT offer_id, driver_id, event_timestamp AS t, max(offer_accepted) AS good FROM dispatch_offers
           WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL),
     e AS (SELECT driver_id, t, good, 1 AS is_order FROM o UNION ALL SELECT driver_id, t, good, 0 FROM f),
     m AS (SELECT unnest(generate_series((SELECT date_trunc('day', min(t)) FROM e), TIMESTAMP '2025-07-01', INTERVAL 1 DAY)) AS midnight)
SELECT driver_id, midnight AS event_timestamp, count(*) FILTER (is_order = 1) AS n_orders,
       avg(good) FILTER (is_order = 1) AS conv_rate, count(*) FILTER (is_order = 0) AS n_offers,
       avg(good) FILTER (is_order = 0) AS acc_rate
FROM m JOIN e ON e.t >= midnight - INTERVAL 7 DAY AND e.t < midnight
GROUP BY driver_id, midnight
"""

TRAINING_SET_POINT_IN_TIME_JOIN_SKEWED_SPINE_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM dispatch_offers),
     d AS (SELECT s.rid, f.* FROM s JOIN driver_stats f ON f.driver_id = s.driver_id
             AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
           QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC, f.created DESC NULLS LAST,
             f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) = 1),
     z AS (SELECT s.rid, f.* FROM s JOIN driver_zone_stats f ON f.driver_id = s.driver_id AND f.zone = s.zone
             AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
           QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC, f.created DESC NULLS LAST,
             f.trips_in_zone DESC NULLS LAST, f.avg_wait_minutes DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.offer_id, s.driver_id, s.zone, s.offer_accepted,
       d.event_timestamp AS driver_version_time, d.conv_rate AS driver_hourly_stats__conv_rate,
       d.acc_rate AS driver_hourly_stats__acc_rate, d.avg_daily_trips AS driver_hourly_stats__avg_daily_trips,
       z.event_timestamp AS zone_version_time, z.trips_in_zone AS driver_zone_hourly__trips_in_zone,
       z.avg_wait_minutes AS driver_zone_hourly__avg_wait_minutes
FROM s LEFT JOIN d ON d.rid = s.rid LEFT JOIN z ON z.rid = s.rid
"""
