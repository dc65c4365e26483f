"""Snapshot jobs: materialize, upsert, look up and audit latest-value snapshots of the views."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.functions.time import seconds_between, ts_literal
from chronofeat.jobs import clickstream as C
from chronofeat.jobs import rides as R
from chronofeat.operators.asof import asof_match
from chronofeat.operators.latest import latest_per_key
from chronofeat.plans.feed import read_changes, refresh_with_changes
from chronofeat.plans.history import compact_history, history_store
from chronofeat.plans.serving import get_online_features, refresh_online_views
from chronofeat.plans.snapshot import (
    SnapshotStore,
    lookup,
    materialize,
    materialize_incremental as _incremental,
    snapshot_diff as _diff,
    window_filter,
)
from chronofeat.sources.parquet import read_source
from chronofeat.workspace import job_folder

SPAN_START = datetime(2025, 1, 1)
SPAN_END = datetime(2025, 7, 1)


def driver_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, R.driver_source(folder))


def driver_store(spark: SparkSession, name: str) -> SnapshotStore:
    return SnapshotStore(spark, job_folder(spark, name), ["driver_id"], "event_timestamp", "created")


def materialize_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest driver version per driver with event time in [2025-03-01, 2025-06-01), as a new version."""
    store = driver_store(spark, "driver_snapshot")
    materialize(store, driver_history(spark, folder), datetime(2025, 3, 1), datetime(2025, 6, 1))
    return store.read()


def materialize_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental runs, to 2025-04-01 then 2025-06-01, each starting at the previous end."""
    store = driver_store(spark, "driver_snapshot")
    history = driver_history(spark, folder)
    for end in (datetime(2025, 4, 1), datetime(2025, 6, 1)):
        _incremental(store, history, end, ttl=R.YEAR)
    return store.read()


def materialize_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental run per day from 2025-01-02 to 2025-07-01; the final snapshot."""
    store = driver_store(spark, "driver_daily")
    history = driver_history(spark, folder)
    end = SPAN_START + timedelta(days=1)
    while end <= SPAN_END:
        _incremental(store, history, end, ttl=R.YEAR)
        end += timedelta(days=1)
    return store.read()


def snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot of [2025-01-01, 2025-06-01) with every pushed driver update merged in."""
    store = driver_store(spark, "driver_upsert")
    materialize(store, driver_history(spark, folder), SPAN_START, datetime(2025, 6, 1))
    updates = spark.read.parquet(R.table(folder, "driver_updates"))
    store.merge(updates)
    return store.read()


def _full_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = driver_store(spark, name)
    materialize(store, driver_history(spark, folder), None, None)
    return store.read()


def latest_feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup request with its driver's latest features and their event time."""
    snap = _full_snapshot(spark, folder, "driver_online")
    req = R.lookup_requests(spark, folder).select("request_id", "driver_id")
    return lookup(req, snap, ["driver_id"], ["event_timestamp", *R.DRIVER_FEATURES])


def multi_view_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup request with the latest driver and the latest customer features in one row."""
    drivers = _full_snapshot(spark, folder, "driver_online")
    cstore = SnapshotStore(spark, job_folder(spark, "customer_online"), ["customer_id"], "event_ts", "created_ts")
    materialize(cstore, read_source(spark, R.customer_source(folder)), None, None)
    req = R.lookup_requests(spark, folder).select("request_id", "driver_id", "customer_id")
    out = lookup(req, drivers, ["driver_id"], list(R.DRIVER_FEATURES))
    return lookup(out, cstore.read(), ["customer_id"], list(R.CUSTOMER_FEATURES))


def online_serving_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two refreshes of all online views, then every lookup request answered by feature references."""
    root = job_folder(spark, "serving")
    views = [R.driver_hourly_stats(folder), R.customer_profile(folder), replace(R.driver_zone_hourly(folder), online=False)]
    for end in (datetime(2025, 6, 1), SPAN_END):
        refresh_online_views(spark, root, views, end)
    refs = ["driver_hourly_stats:conv_rate", "driver_hourly_stats:avg_daily_trips", "customer_profile:current_balance"]
    times = {"driver_hourly_stats": "driver_event_time", "customer_profile": "customer_event_time"}
    requests = R.lookup_requests(spark, folder).select("request_id", "driver_id", "customer_id")
    return get_online_features(spark, root, requests, views, refs, full_feature_names=False, event_times=times)


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The driver history with all pushed updates folded in, one row per driver and event time, stored by date."""
    store = history_store(spark, job_folder(spark, "driver_history"), ["driver_id"], "event_timestamp", "created")
    compact_history(store, driver_history(spark, folder), R.read_table(spark, folder, "driver_updates", R.DRIVER_UPDATES_COLUMNS))
    return store.read().select(*R.DRIVER_STATS_COLUMNS)


def serving_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each daily run until 2025-07-01 changed in the driver snapshot, rows written late included.

    The runs are worked off in two passes, the second resuming where the first one ended.
    """
    store = SnapshotStore(spark, job_folder(spark, "driver_feed"), ["driver_id"], "event_timestamp", "created", parts=16)
    days = [SPAN_START + timedelta(days=d + 1) for d in range((SPAN_END - SPAN_START).days)]
    for due in (days[:90], days):
        refresh_with_changes(store, driver_history(spark, folder), due, start=datetime(2024, 1, 2))
        store.expire(keep=1)
    return read_changes(store)


def online_offline_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Online value (snapshot to 2025-07-01) next to the offline as-of value at that instant."""
    end = SPAN_END
    store = driver_store(spark, "driver_online")
    history = driver_history(spark, folder)
    _incremental(store, history, end, ttl=R.YEAR)
    req = R.lookup_requests(spark, folder).select("request_id", "driver_id")
    online = lookup(req, store.read(), ["driver_id"], ["conv_rate"], rename={"conv_rate": "online_conv_rate"})
    spine = online.withColumn("_at", ts_literal(end))
    offline = asof_match(
        spine, history, spine_time="_at", event_time="event_timestamp", keys=["driver_id"],
        created_time="created", features=list(R.DRIVER_FEATURES), ttl=R.YEAR, out="_v",
    )
    return offline.select("request_id", "driver_id", "online_conv_rate", F.col("_v.f.conv_rate").alias("offline_conv_rate"))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers added or updated between the snapshots of [2025-01-01, 2025-04-01) and [.., 2025-06-01)."""
    store = driver_store(spark, "driver_diff")
    history = driver_history(spark, folder)
    a = materialize(store, history, SPAN_START, datetime(2025, 4, 1))
    store_b = driver_store(spark, "driver_diff")
    b = materialize(store_b, history, SPAN_START, datetime(2025, 6, 1))
    return _diff(store.read(a.version), store_b.read(b.version), ["driver_id"], "event_timestamp", "created")


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The driver snapshot as it stood at 2025-05-01: newest version in [T - 365 days, T]."""
    t = datetime(2025, 5, 1)
    hist = driver_history(spark, folder)
    window = hist.where(
        (F.col("event_timestamp") >= ts_literal(t - R.YEAR)) & (F.col("event_timestamp") <= ts_literal(t))
    )
    return latest_per_key(window, ["driver_id"], "event_timestamp", "created")


def snapshot_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each driver's newest version at 2025-07-01, and whether it expired under the TTL."""
    ref = ts_literal(SPAN_END)
    hist = driver_history(spark, folder).where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull())
    latest = hist.groupBy("driver_id").agg(F.max("event_timestamp").alias("latest_event_time"))
    return latest.select(
        "driver_id",
        "latest_event_time",
        seconds_between(F.col("latest_event_time"), ref).alias("age_seconds"),
        (F.col("latest_event_time") < ref - F.lit(R.YEAR)).alias("expired"),
    )


def customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest customer profile per customer with event time in [2025-03-01, 2025-06-01)."""
    store = SnapshotStore(spark, job_folder(spark, "customer_snapshot"), ["customer_id"], "event_ts", "created_ts")
    materialize(store, read_source(spark, R.customer_source(folder)), datetime(2025, 3, 1), datetime(2025, 6, 1))
    return store.read()


def zone_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest hourly zone stats per (driver, zone) over the whole history."""
    store = SnapshotStore(spark, job_folder(spark, "zone_snapshot"), ["driver_id", "zone"], "event_timestamp", "created")
    materialize(store, read_source(spark, R.zone_source(folder)), None, None)
    return store.read()


def late_data_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers whose incremental snapshot missed rows written after its runs; their corrected rows.

    The incremental result sees, per run, only rows created before the run's end. The corrected
    rows are merged into a new snapshot version.
    """
    hist = driver_history(spark, folder)
    runs = [(datetime(2024, 4, 1), datetime(2025, 4, 1)), (datetime(2025, 4, 1), datetime(2025, 6, 1))]
    store = driver_store(spark, "driver_backfill")
    for start, end in runs:
        seen = window_filter(hist, "event_timestamp", start, end).where(
            F.col("created").isNotNull() & (F.col("created") < ts_literal(end))
        )
        store.merge(seen, window_start=start, window_end=end)
    incremental = store.read()
    full = latest_per_key(window_filter(hist, "event_timestamp", runs[0][0], runs[-1][1]), ["driver_id"], "event_timestamp", "created")
    inc = incremental.select(
        F.col("driver_id").alias("_id"), F.col("event_timestamp").alias("_t"), F.col("created").alias("_c")
    )
    joined = full.join(inc, full["driver_id"] == inc["_id"], "left")
    stale = (
        F.col("_id").isNull()
        | ~F.col("event_timestamp").eqNullSafe(F.col("_t"))
        | ~F.col("created").eqNullSafe(F.col("_c"))
    )
    corrected = joined.where(stale).select(*full.columns)
    store.merge(corrected, window_start=runs[0][0], window_end=runs[-1][1])
    return corrected


def activity_store(spark: SparkSession, name: str) -> SnapshotStore:
    return SnapshotStore(spark, job_folder(spark, name), ["user_id"], "event_timestamp")


def activity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Non-purchase activity in snapshot layout: user, time, value, type."""
    return C.activity_rows(spark, folder).select("user_id", F.col("ts").alias("event_timestamp"), "value", "event_type")


def activity_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest activity per user with time in [2024-01-10, 2024-01-20), as a new version."""
    store = activity_store(spark, "activity_snapshot")
    materialize(store, activity_history(spark, folder), datetime(2024, 1, 10), datetime(2024, 1, 20))
    return store.read()


def activity_incremental_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental runs of the activity view (TTL 12 h), ending 2024-01-10 and 2024-01-20."""
    store = activity_store(spark, "activity_incremental")
    history = activity_history(spark, folder)
    for end in (datetime(2024, 1, 10), datetime(2024, 1, 20)):
        _incremental(store, history, end, ttl=timedelta(hours=12))
    return store.read()


def activity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchasing user looked up in the activity snapshot of [2024-01-10, 2024-01-20)."""
    store = activity_store(spark, "activity_snapshot")
    materialize(store, activity_history(spark, folder), datetime(2024, 1, 10), datetime(2024, 1, 20))
    users = C.purchases(spark, folder).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return lookup(users, store.read(), ["user_id"], ["event_timestamp", "value", "event_type"])


def activity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Activity from 2024-01-20 on merged into the snapshot of [2024-01-10, 2024-01-20)."""
    store = activity_store(spark, "activity_upsert")
    history = activity_history(spark, folder)
    materialize(store, history, datetime(2024, 1, 10), datetime(2024, 1, 20))
    store.merge(window_filter(history, "event_timestamp", datetime(2024, 1, 20), None))
    return store.read()


# Reference SQL (DuckDB dialect, tables registered under their names) stating what each job above
# returns. "Newest" orders by event time, then created time (null lowest), then the row's values.

_DRIVER_NEWEST = (
    "ORDER BY event_timestamp DESC, created DESC NULLS LAST, conv_rate DESC NULLS LAST, "
    "acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST"
)

MATERIALIZE_LATEST_SQL = f"""
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats
WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2025-03-01' AND event_timestamp < TIMESTAMP '2025-06-01'
QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1
"""

MATERIALIZE_INCREMENTAL_SQL = f"""
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats
WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2024-04-01' AND event_timestamp < TIMESTAMP '2025-06-01'
QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1
"""

MATERIALIZE_DAILY_REPLAY_SQL = f"""
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats
WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2024-01-02' AND event_timestamp < TIMESTAMP '2025-07-01'
QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1
"""

SNAPSHOT_UPSERT_SQL = f"""
WITH old AS (SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips, 0 AS p
             FROM driver_stats
             WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2025-01-01'
               AND event_timestamp < TIMESTAMP '2025-06-01'
             QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1),
     batch AS (SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips, 1 AS p
               FROM driver_updates WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips
FROM (SELECT * FROM old UNION ALL SELECT * FROM batch)
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC NULLS LAST, p DESC,
  conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1
"""

_DRIVER_SNAPSHOT = f"""
  snap AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1)"""

LATEST_FEATURE_LOOKUP_SQL = f"""
WITH {_DRIVER_SNAPSHOT}
SELECT r.request_id, r.driver_id, snap.event_timestamp, snap.conv_rate, snap.acc_rate, snap.avg_daily_trips
FROM lookup_requests r LEFT JOIN snap ON snap.driver_id = r.driver_id
"""

MULTI_VIEW_LOOKUP_SQL = f"""
WITH {_DRIVER_SNAPSHOT},
  cs AS (SELECT * FROM customer_stats WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, created_ts DESC NULLS LAST,
           current_balance DESC NULLS LAST, avg_passenger_count DESC NULLS LAST,
           lifetime_trip_count DESC NULLS LAST) = 1)
SELECT r.request_id, r.driver_id, r.customer_id, snap.conv_rate, snap.acc_rate, snap.avg_daily_trips,
       cs.current_balance, cs.avg_passenger_count, cs.lifetime_trip_count
FROM lookup_requests r LEFT JOIN snap ON snap.driver_id = r.driver_id LEFT JOIN cs ON cs.customer_id = r.customer_id
"""

ONLINE_OFFLINE_CONSISTENCY_SQL = f"""
WITH online AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL
                  AND event_timestamp >= TIMESTAMP '2025-07-01' - INTERVAL 365 DAY
                  AND event_timestamp < TIMESTAMP '2025-07-01'
                QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1),
     offline AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL
                  AND event_timestamp BETWEEN TIMESTAMP '2025-07-01' - INTERVAL 365 DAY AND TIMESTAMP '2025-07-01'
                QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1)
SELECT r.request_id, r.driver_id, online.conv_rate AS online_conv_rate, offline.conv_rate AS offline_conv_rate
FROM lookup_requests r LEFT JOIN online ON online.driver_id = r.driver_id
LEFT JOIN offline ON offline.driver_id = r.driver_id
"""

SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2025-01-01'
             AND event_timestamp < TIMESTAMP '2025-04-01'
           QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1),
     b AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2025-01-01'
             AND event_timestamp < TIMESTAMP '2025-06-01'
           QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1)
SELECT b.driver_id,
       CASE WHEN a.driver_id IS NULL THEN 'added'
            WHEN b.event_timestamp > a.event_timestamp
              OR (b.event_timestamp = a.event_timestamp AND b.created IS NOT NULL
                  AND (a.created IS NULL OR b.created > a.created)) THEN 'updated'
            ELSE 'unchanged' END AS status,
       a.event_timestamp AS old_event_time, b.event_timestamp AS new_event_time
FROM b LEFT JOIN a ON a.driver_id = b.driver_id
"""

SNAPSHOT_AS_OF_SQL = f"""
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats
WHERE driver_id IS NOT NULL
  AND event_timestamp BETWEEN TIMESTAMP '2025-05-01' - INTERVAL 365 DAY AND TIMESTAMP '2025-05-01'
QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1
"""

SNAPSHOT_STALENESS_SQL = """
SELECT driver_id, max(event_timestamp) AS latest_event_time,
       CAST(floor(date_diff('microsecond', max(event_timestamp), TIMESTAMP '2025-07-01') / 1000000.0) AS BIGINT)
         AS age_seconds,
       max(event_timestamp) < TIMESTAMP '2025-07-01' - INTERVAL 365 DAY AS expired
FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY driver_id
"""

CUSTOMER_SNAPSHOT_SQL = """
SELECT * FROM customer_stats
WHERE customer_id IS NOT NULL AND event_ts >= TIMESTAMP '2025-03-01' AND event_ts < TIMESTAMP '2025-06-01'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, created_ts DESC NULLS LAST,
  current_balance DESC NULLS LAST, avg_passenger_count DESC NULLS LAST, lifetime_trip_count DESC NULLS LAST) = 1
"""

ZONE_SNAPSHOT_SQL = """
SELECT * FROM driver_zone_stats
WHERE driver_id IS NOT NULL AND zone IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id, zone ORDER BY event_timestamp DESC, created DESC NULLS LAST,
  trips_in_zone DESC NULLS LAST, avg_wait_minutes DESC NULLS LAST) = 1
"""

LATE_DATA_BACKFILL_SQL = f"""
WITH seen AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND created IS NOT NULL AND (
                (event_timestamp >= TIMESTAMP '2024-04-01' AND event_timestamp < TIMESTAMP '2025-04-01'
                 AND created < TIMESTAMP '2025-04-01')
             OR (event_timestamp >= TIMESTAMP '2025-04-01' AND event_timestamp < TIMESTAMP '2025-06-01'
                 AND created < TIMESTAMP '2025-06-01'))),
     i AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1),
     f AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2024-04-01'
             AND event_timestamp < TIMESTAMP '2025-06-01'
           QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1)
SELECT f.driver_id, f.event_timestamp, f.created, f.conv_rate, f.acc_rate, f.avg_daily_trips
FROM f LEFT JOIN i ON i.driver_id = f.driver_id
WHERE i.driver_id IS NULL OR f.event_timestamp IS DISTINCT FROM i.event_timestamp
   OR f.created IS DISTINCT FROM i.created
"""

_ACTIVITY_NEWEST = "ORDER BY ts DESC, value DESC NULLS LAST, event_type DESC NULLS LAST"

ACTIVITY_SNAPSHOT_SQL = f"""
SELECT user_id, ts AS event_timestamp, value, event_type FROM events
WHERE event_type IS NOT NULL AND event_type <> 'purchase' AND user_id IS NOT NULL
  AND ts >= TIMESTAMP '2024-01-10' AND ts < TIMESTAMP '2024-01-20'
QUALIFY row_number() OVER (PARTITION BY user_id {_ACTIVITY_NEWEST}) = 1
"""

ACTIVITY_INCREMENTAL_SNAPSHOT_SQL = f"""
SELECT user_id, ts AS event_timestamp, value, event_type FROM events
WHERE event_type IS NOT NULL AND event_type <> 'purchase' AND user_id IS NOT NULL
  AND ts >= TIMESTAMP '2024-01-09 12:00:00' AND ts < TIMESTAMP '2024-01-20'
QUALIFY row_number() OVER (PARTITION BY user_id {_ACTIVITY_NEWEST}) = 1
"""

ACTIVITY_LOOKUP_SQL = f"""
WITH snap AS (SELECT user_id, ts AS event_timestamp, value, event_type FROM events
              WHERE event_type IS NOT NULL AND event_type <> 'purchase' AND user_id IS NOT NULL
                AND ts >= TIMESTAMP '2024-01-10' AND ts < TIMESTAMP '2024-01-20'
              QUALIFY row_number() OVER (PARTITION BY user_id {_ACTIVITY_NEWEST}) = 1),
     k AS (SELECT DISTINCT user_id FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL)
SELECT k.user_id, snap.event_timestamp, snap.value, snap.event_type FROM k LEFT JOIN snap USING (user_id)
"""

ACTIVITY_UPSERT_SQL = """
WITH rows AS (SELECT user_id, ts, value, event_type FROM events
              WHERE event_type IS NOT NULL AND event_type <> 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL),
     old AS (SELECT *, 0 AS p FROM rows WHERE ts >= TIMESTAMP '2024-01-10' AND ts < TIMESTAMP '2024-01-20'
             QUALIFY row_number() OVER (PARTITION BY user_id
               ORDER BY ts DESC, value DESC NULLS LAST, event_type DESC NULLS LAST) = 1),
     batch AS (SELECT *, 1 AS p FROM rows WHERE ts >= TIMESTAMP '2024-01-20')
SELECT user_id, ts AS event_timestamp, value, event_type FROM (SELECT * FROM old UNION ALL SELECT * FROM batch)
QUALIFY row_number() OVER (PARTITION BY user_id
  ORDER BY ts DESC, p DESC, value DESC NULLS LAST, event_type DESC NULLS LAST) = 1
"""

ONLINE_SERVING_REFRESH_SQL = """
WITH d AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL
             AND event_timestamp >= TIMESTAMP '2024-06-01' AND event_timestamp < TIMESTAMP '2025-07-01'
           QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC NULLS LAST,
             conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1),
     c AS (SELECT * FROM customer_stats WHERE customer_id IS NOT NULL
             AND event_ts >= TIMESTAMP '2025-05-25' AND event_ts < TIMESTAMP '2025-07-01'
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, created_ts DESC NULLS LAST,
             current_balance DESC NULLS LAST, avg_passenger_count DESC NULLS LAST, lifetime_trip_count DESC NULLS LAST) = 1)
SELECT r.request_id, r.driver_id, r.customer_id, d.event_timestamp AS driver_event_time, d.conv_rate, d.avg_daily_trips,
       c.event_ts AS customer_event_time, c.current_balance
FROM lookup_requests r LEFT JOIN d ON d.driver_id = r.driver_id LEFT JOIN c ON c.customer_id = r.customer_id
"""

HISTORY_COMPACTION_SQL = """
SELECT * FROM (SELECT * FROM driver_stats UNION ALL
               SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_updates)
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id, event_timestamp ORDER BY created DESC NULLS LAST,
  conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1
"""

SERVING_CHANGE_FEED_SQL = f"""
WITH r AS (SELECT *, greatest(event_timestamp, coalesce(created, event_timestamp)) AS arrived FROM driver_stats
           WHERE driver_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2024-01-02'),
     n AS (SELECT *, greatest(TIMESTAMP '2025-01-02', date_trunc('day', arrived) + INTERVAL 1 DAY) AS run_end FROM r
           WHERE arrived < TIMESTAMP '2025-07-01'
           QUALIFY row_number() OVER (PARTITION BY driver_id, run_end {_DRIVER_NEWEST}) = 1),
     k AS (SELECT *, rank() OVER (PARTITION BY driver_id ORDER BY event_timestamp, created NULLS FIRST) AS age FROM n),
     b AS (SELECT *, max(age) OVER (PARTITION BY driver_id ORDER BY run_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM k)
SELECT run_end, driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips,
       run_end > TIMESTAMP '2025-01-02' AND event_timestamp < run_end - INTERVAL 1 DAY AS is_late
FROM b WHERE best IS NULL OR age > best
"""
