"""Feature views over a click stream (``events``) and shipments (``lineitem``).

``events`` has one row per user action with ``ts``, ``user_id``, ``event_type`` and ``value``.
Purchases form the training spine; every other action is user activity, the feature source.
``lineitem`` gives a supplier-level view: quantity shipped per supplier and ship date.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.functions.time import day_start
from chronofeat.plans.retrieval import get_historical_features
from chronofeat.specs import Entity, Feature, FeatureView, Source

USER = Entity("user", join_key="user_id")
SUPPLIER = Entity("supplier", join_key="l_suppkey")
EVENT_TYPE = Entity("event_type", join_key="event_type")
PURCHASE = "purchase"


def events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/events.parquet")


def lineitem(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/lineitem.parquet")


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The training spine: one row per purchase event, repeated rows kept."""
    return (
        events(spark, folder)
        .where(F.col("event_type") == PURCHASE)
        .select("event_id", "user_id", F.col("ts").alias("event_timestamp"))
    )


def activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-purchase action with a known type."""
    ev = events(spark, folder)
    return ev.where(F.col("event_type").isNotNull() & (F.col("event_type") != PURCHASE))


def activity_view(folder: str, ttl: timedelta | None = timedelta(hours=12)) -> FeatureView:
    """Latest activity of a user: its value and type, keyed by user, at the action time."""
    src = Source(
        event_time="ts",
        frame=lambda spark: activity_rows(spark, folder).select("user_id", "ts", "value", "event_type"),
    )
    return FeatureView("activity", [USER], [Feature("value"), Feature("event_type")], src, ttl=ttl)


def daily_view(folder: str, ttl: timedelta | None = timedelta(days=2)) -> FeatureView:
    """Per user and day, the value of the last action of that day (event time: midnight)."""
    src = Source(
        event_time="day",
        created_time="ts",
        frame=lambda spark: activity_rows(spark, folder).select(
            "user_id", day_start(F.col("ts")).alias("day"), "ts", "value"
        ),
    )
    return FeatureView("daily", [USER], [Feature("value")], src, ttl=ttl)


def by_type_view(folder: str, ttl: timedelta | None = timedelta(days=3)) -> FeatureView:
    """Latest value of each (user, event type)."""
    src = Source(event_time="ts", frame=lambda spark: events(spark, folder).select("user_id", "event_type", "ts", "value"))
    return FeatureView("by_type", [USER, EVENT_TYPE], [Feature("value")], src, ttl=ttl)


def errors_view(folder: str) -> FeatureView:
    """City-wide error count per calendar day, valid from the day's last error; no key."""

    def frame(spark: SparkSession) -> DataFrame:
        ev = events(spark, folder).where((F.col("event_type") == "error") & F.col("ts").isNotNull())
        return ev.groupBy(F.col("ts").cast("date").alias("day")).agg(
            F.max("ts").alias("ts"), F.count(F.lit(1)).alias("error_count")
        ).select("ts", "error_count")

    return FeatureView("errors", [], [Feature("error_count")], Source(event_time="ts", frame=frame), ttl=None)


def supplier_daily_view(folder: str, ttl: timedelta | None = timedelta(days=365)) -> FeatureView:
    """Total quantity shipped per supplier and ship date."""

    def frame(spark: SparkSession) -> DataFrame:
        li = lineitem(spark, folder).where(F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull())
        return li.groupBy("l_suppkey", "l_shipdate").agg(F.sum("l_quantity").alias("total_quantity"))

    src = Source(event_time="l_shipdate", frame=frame)
    return FeatureView("supplier_daily", [SUPPLIER], [Feature("total_quantity")], src, ttl=ttl)


def purchase_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the user's latest non-purchase action of the previous 12 hours."""
    return get_historical_features(
        spark, purchases(spark, folder), [activity_view(folder)], ["activity:value", "activity:event_type"]
    )


def purchase_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the user's latest earlier-or-simultaneous non-purchase action, any age."""
    return get_historical_features(
        spark, purchases(spark, folder), [activity_view(folder, ttl=None)], ["activity:value", "activity:event_type"]
    )


def purchase_daily_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the last value of the user's newest active day, within two days."""
    return get_historical_features(spark, purchases(spark, folder), [daily_view(folder)], ["daily:value"])


def purchase_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the error count of the latest day whose last error preceded it."""
    return get_historical_features(spark, purchases(spark, folder), [errors_view(folder)], ["errors:error_count"])


def purchase_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with two views sharing the feature name ``value``, told apart by prefixes."""
    return get_historical_features(
        spark,
        purchases(spark, folder),
        [activity_view(folder), daily_view(folder)],
        ["activity:value", "activity:event_type", "daily:value"],
    )


def shipment_supplier_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Each line item with its supplier's quantity on the latest ship date at or before its own."""
    spine = lineitem(spark, folder).select("l_orderkey", "l_suppkey", F.col("l_shipdate").alias("event_timestamp"))
    return get_historical_features(spark, spine, [supplier_daily_view(folder)], ["supplier_daily:total_quantity"])


# Reference SQL (DuckDB dialect, tables registered under their names) stating what each job above
# returns, written as join-then-rank so that it is independent of the sweep. Full ties of event and
# created time are broken by the greatest feature values, as the engine does.

PURCHASE_RECENT_ACTIVITY_SQL = """
WITH s AS (SELECT event_id, user_id, ts AS event_timestamp, row_number() OVER () AS rid
           FROM events WHERE event_type = 'purchase'),
     f AS (SELECT user_id, ts, value, event_type FROM events
           WHERE event_type IS NOT NULL AND event_type <> 'purchase')
SELECT s.event_timestamp, s.event_id, s.user_id,
       f.value AS activity__value, f.event_type AS activity__event_type
FROM s LEFT JOIN f ON f.user_id = s.user_id
  AND f.ts BETWEEN s.event_timestamp - INTERVAL 12 HOUR AND s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid
  ORDER BY f.ts DESC NULLS LAST, f.value DESC NULLS LAST, f.event_type DESC NULLS LAST) = 1
"""

PURCHASE_LAST_ACTIVITY_SQL = """
WITH s AS (SELECT event_id, user_id, ts AS event_timestamp, row_number() OVER () AS rid
           FROM events WHERE event_type = 'purchase'),
     f AS (SELECT user_id, ts, value, event_type FROM events
           WHERE event_type IS NOT NULL AND event_type <> 'purchase')
SELECT s.event_timestamp, s.event_id, s.user_id,
       f.value AS activity__value, f.event_type AS activity__event_type
FROM s LEFT JOIN f ON f.user_id = s.user_id AND f.ts <= s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid
  ORDER BY f.ts DESC NULLS LAST, f.value DESC NULLS LAST, f.event_type DESC NULLS LAST) = 1
"""

PURCHASE_DAILY_VALUE_SQL = """
WITH s AS (SELECT event_id, user_id, ts AS event_timestamp, row_number() OVER () AS rid
           FROM events WHERE event_type = 'purchase'),
     f AS (SELECT user_id, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day, ts, value FROM events
           WHERE event_type IS NOT NULL AND event_type <> 'purchase')
SELECT s.event_timestamp, s.event_id, s.user_id, f.value AS daily__value
FROM s LEFT JOIN f ON f.user_id = s.user_id
  AND f.day BETWEEN s.event_timestamp - INTERVAL 2 DAY AND s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid
  ORDER BY f.day DESC NULLS LAST, f.ts DESC NULLS LAST, f.value DESC NULLS LAST) = 1
"""

PURCHASE_ERROR_COUNT_SQL = """
WITH s AS (SELECT event_id, user_id, ts AS event_timestamp, row_number() OVER () AS rid
           FROM events WHERE event_type = 'purchase'),
     f AS (SELECT max(ts) AS ts, count(*) AS error_count FROM events
           WHERE event_type = 'error' AND ts IS NOT NULL GROUP BY CAST(ts AS DATE))
SELECT s.event_timestamp, s.event_id, s.user_id, f.error_count AS errors__error_count
FROM s LEFT JOIN f ON f.ts <= s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.ts DESC NULLS LAST, f.error_count DESC NULLS LAST) = 1
"""

PURCHASE_TRAINING_SET_SQL = """
WITH s AS (SELECT event_id, user_id, ts AS event_timestamp, row_number() OVER () AS rid
           FROM events WHERE event_type = 'purchase'),
     f AS (SELECT user_id, ts, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day, value, event_type FROM events
           WHERE event_type IS NOT NULL AND event_type <> 'purchase'),
     a AS (SELECT s.rid, f.value, f.event_type FROM s LEFT JOIN f ON f.user_id = s.user_id
             AND f.ts BETWEEN s.event_timestamp - INTERVAL 12 HOUR AND s.event_timestamp
           QUALIFY row_number() OVER (PARTITION BY s.rid
             ORDER BY f.ts DESC NULLS LAST, f.value DESC NULLS LAST, f.event_type DESC NULLS LAST) = 1),
     d AS (SELECT s.rid, f.value FROM s LEFT JOIN f ON f.user_id = s.user_id
             AND f.day BETWEEN s.event_timestamp - INTERVAL 2 DAY AND s.event_timestamp
           QUALIFY row_number() OVER (PARTITION BY s.rid
             ORDER BY f.day DESC NULLS LAST, f.ts DESC NULLS LAST, f.value DESC NULLS LAST) = 1)
SELECT s.event_timestamp, s.event_id, s.user_id, a.value AS activity__value,
       a.event_type AS activity__event_type, d.value AS daily__value
FROM s JOIN a USING (rid) JOIN d USING (rid)
"""

SHIPMENT_SUPPLIER_QUANTITY_SQL = """
WITH s AS (SELECT l_orderkey, l_suppkey, l_shipdate AS event_timestamp, row_number() OVER () AS rid
           FROM lineitem),
     f AS (SELECT l_suppkey, l_shipdate, sum(l_quantity) AS total_quantity FROM lineitem
           WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY l_suppkey, l_shipdate)
SELECT s.event_timestamp, s.l_orderkey, s.l_suppkey, f.total_quantity AS supplier_daily__total_quantity
FROM s LEFT JOIN f ON f.l_suppkey = s.l_suppkey
  AND f.l_shipdate BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
QUALIFY row_number() OVER (PARTITION BY s.rid
  ORDER BY f.l_shipdate DESC NULLS LAST, f.total_quantity DESC NULLS LAST) = 1
"""
