"""Streaming jobs of the ride-hailing service and the click stream.

Each job reads its table as a file stream, processes everything available (``availableNow``) and
returns what the sink holds afterwards. Checkpoints live next to the outputs in the job folder, so
rerunning the same query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from chronofeat.jobs import rides as R
from chronofeat.jobs.clickstream import PURCHASE
from chronofeat.plans.snapshot import SnapshotStore, materialize
from chronofeat.sources.parquet import read_source
from chronofeat.streaming.ingest import (
    entity_state,
    read_parquet_stream,
    stream_enrich,
    stream_entity_state,
    stream_into_snapshot,
)
from chronofeat.streaming.windows import window_features
from chronofeat.workspace import job_folder


def _schema(declared: dict) -> StructType:
    return StructType.fromDDL(", ".join(f"{k} {v}" for k, v in declared.items()))


def stream_ingest_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The driver snapshot kept current from pushed driver updates read as a stream."""
    root = job_folder(spark, "driver_stream")
    store = SnapshotStore(spark, f"{root}/snapshot", ["driver_id"], "event_timestamp", "created", schema=_schema(R.DRIVER_STATS_COLUMNS))
    stream = read_parquet_stream(spark, R.table(folder, "driver_updates"), _schema(R.DRIVER_UPDATES_COLUMNS))
    stream_into_snapshot(stream.select(*R.DRIVER_STATS_COLUMNS), store, f"{root}/checkpoint")
    return store.read()


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver: updates received, last arrival and newest version, from the update stream."""
    root = job_folder(spark, "driver_state")
    stream = read_parquet_stream(spark, R.table(folder, "driver_updates"), _schema(R.DRIVER_UPDATES_COLUMNS))
    state = entity_state(stream, ["driver_id"], "event_timestamp", "created", "ingested_at", list(R.DRIVER_FEATURES))
    store = SnapshotStore(spark, f"{root}/state", ["driver_id"], "event_timestamp", "created")
    stream_entity_state(state, store, f"{root}/checkpoint")
    return store.read()


def stream_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver: updates and feature means of the 24 hours to the first full hour after the newest update."""
    root = job_folder(spark, "driver_windows")
    stream = read_parquet_stream(spark, R.table(folder, "driver_updates"), _schema(R.DRIVER_UPDATES_COLUMNS))
    windows = window_features(
        stream, ["driver_id"], "event_timestamp", "ingested_at", R.DRIVER_FEATURES, replay_columns=list(R.DRIVER_STATS_COLUMNS)
    )
    store = SnapshotStore(spark, f"{root}/snapshot", ["driver_id"], "window_end", schema=windows.schema)
    stream_into_snapshot(windows, store, f"{root}/checkpoint", output_mode="update")
    return store.read()


def stream_lookup_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup requests arriving as a stream, logged with the driver's features from a fixed snapshot."""
    root = job_folder(spark, "lookup_log")
    store = SnapshotStore(spark, f"{root}/snapshot", ["driver_id"], "event_timestamp", "created")
    materialize(store, read_source(spark, R.driver_source(folder)), None, None)
    requests = read_parquet_stream(spark, R.table(folder, "lookup_requests"), _schema(R.LOOKUP_COLUMNS))
    requests = requests.select("request_id", "driver_id", "requested_at")
    stream_enrich(
        requests, store.read(), ["driver_id"], ["event_timestamp", *R.DRIVER_FEATURES], f"{root}/log", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/log")


EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def activity_stream_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The activity snapshot kept current from the events table read as a stream."""
    root = job_folder(spark, "activity_stream")
    schema = StructType.fromDDL("user_id bigint, event_timestamp timestamp_ntz, value double, event_type string")
    store = SnapshotStore(spark, f"{root}/snapshot", ["user_id"], "event_timestamp", schema=schema)
    ev = read_parquet_stream(spark, f"{folder.rstrip('/')}/events.parquet", StructType.fromDDL(EVENTS_SCHEMA))
    rows = ev.where(F.col("event_type").isNotNull() & (F.col("event_type") != PURCHASE)).select(
        "user_id", F.col("ts").alias("event_timestamp"), "value", "event_type"
    )
    stream_into_snapshot(rows, store, f"{root}/checkpoint")
    return store.read()


# Reference SQL (DuckDB dialect, tables registered under their names) for the state each stream
# leaves behind. "Newest" orders by event time, then created time (null lowest), then the values.

_DRIVER_NEWEST = (
    "ORDER BY event_timestamp DESC, created DESC NULLS LAST, conv_rate DESC NULLS LAST, "
    "acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST"
)

STREAM_INGEST_LATEST_SQL = f"""
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_updates
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1
"""

STREAM_LATEST_STATE_SQL = f"""
WITH r AS (SELECT * FROM driver_updates WHERE driver_id IS NOT NULL),
     agg AS (SELECT driver_id, count(*) AS n_received, max(ingested_at) AS last_ingested_at FROM r GROUP BY driver_id),
     newest AS (SELECT * FROM r WHERE event_timestamp IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1)
SELECT agg.driver_id, agg.n_received, agg.last_ingested_at, newest.event_timestamp, newest.created,
       newest.conv_rate, newest.acc_rate, newest.avg_daily_trips
FROM agg LEFT JOIN newest ON newest.driver_id = agg.driver_id
"""

STREAM_WINDOW_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_updates
           WHERE driver_id IS NOT NULL AND event_timestamp BETWEEN ingested_at - INTERVAL 48 HOUR AND ingested_at),
     w AS (SELECT driver_id, date_trunc('hour', max(event_timestamp)) + INTERVAL 1 HOUR AS window_end FROM r GROUP BY driver_id)
SELECT w.driver_id, w.window_end, count(*) AS n_updates,
       avg(conv_rate) FILTER (NOT isnan(conv_rate)) AS mean_conv_rate,
       avg(acc_rate) FILTER (NOT isnan(acc_rate)) AS mean_acc_rate, avg(avg_daily_trips) AS mean_avg_daily_trips
FROM w JOIN r ON r.driver_id = w.driver_id AND r.event_timestamp >= w.window_end - INTERVAL 24 HOUR
GROUP BY w.driver_id, w.window_end
"""

STREAM_LOOKUP_ENRICH_SQL = f"""
WITH snap AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY driver_id {_DRIVER_NEWEST}) = 1)
SELECT r.request_id, r.driver_id, r.requested_at, snap.event_timestamp, snap.conv_rate, snap.acc_rate,
       snap.avg_daily_trips
FROM lookup_requests r LEFT JOIN snap ON snap.driver_id = r.driver_id
"""

ACTIVITY_STREAM_SNAPSHOT_SQL = """
SELECT user_id, ts AS event_timestamp, value, event_type FROM events
WHERE event_type IS NOT NULL AND event_type <> 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, value DESC NULLS LAST, event_type DESC NULLS LAST) = 1
"""
