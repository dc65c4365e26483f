"""Monitoring and data-quality reports over the feature sources, spines and training sets."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.functions.time import micros_between, seconds_between
from chronofeat.jobs import rides as R
from chronofeat.operators.asof import asof_match
from chronofeat.operators.latest import latest_per_key
from chronofeat.plans.drift import distribution_shift, feature_values
from chronofeat.plans.quality import out_of_range, profile_columns, write_validated
from chronofeat.plans.retrieval import get_historical_features, get_historical_versions
from chronofeat.plans.snapshot import lookup
from chronofeat.sources.parquet import check_columns, read_source
from chronofeat.workspace import job_folder

def driver_rules():
    """Validation rules of driver rows, in priority order: the first failing rule is the reason."""
    return (
        ("null_key", F.col("driver_id").isNull()),
        ("null_event_time", F.col("event_timestamp").isNull()),
        ("rate_out_of_range", out_of_range(F.col("conv_rate"), 0, 1) | out_of_range(F.col("acc_rate"), 0, 1)),
        ("negative_trips", F.col("avg_daily_trips") < 0),
    )


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined driver rows with the first failing rule; clean rows go to their own table."""
    df = spark.read.parquet(R.table(folder, "driver_stats"))
    check_columns(df.schema, R.DRIVER_STATS_COLUMNS, where="driver_stats")
    _, quarantine = write_validated(df.select(*R.DRIVER_STATS_COLUMNS), driver_rules(), job_folder(spark, "driver_validation"))
    return quarantine


def source_version_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct driver rows over all columns (null equals null, NaN equals NaN)."""
    return read_source(spark, R.driver_source(folder)).distinct()


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """(driver, event time) pairs stored with more than one distinct row.

    The history is hash-partitioned once by (driver, event time); the three aggregations below group
    by supersets of those keys, so they reuse that partitioning and add no further shuffle.
    """
    hist = read_source(spark, R.driver_source(folder)).where(
        F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    distinct_rows = hist.repartition("driver_id", "event_timestamp").distinct()
    per_created = distinct_rows.groupBy("driver_id", "event_timestamp", "created").agg(F.count(F.lit(1)).alias("n"))
    newest_first = F.struct(F.col("created").isNotNull(), F.col("created"))
    groups = per_created.groupBy("driver_id", "event_timestamp").agg(
        F.sum("n").alias("n_versions"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
        F.max_by("n", newest_first).alias("n_top"),
    )
    return groups.where(F.col("n_versions") >= 2).select(
        "driver_id",
        "event_timestamp",
        F.col("n_versions").cast("bigint"),
        "first_created",
        "last_created",
        (F.col("n_top") >= 2).alias("full_tie"),
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows, rows written more than a day late, and the greatest lag in seconds."""
    hist = read_source(spark, R.driver_source(folder)).where(F.col("event_timestamp").isNotNull())
    late = F.col("created") > F.col("event_timestamp") + F.expr("INTERVAL 1 DAY")
    return hist.groupBy(F.col("event_timestamp").cast("date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(seconds_between(F.col("event_timestamp"), F.col("created"))).alias("max_lag_seconds"),
    )


def approx_distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: exact row count and an HLL estimate of distinct drivers.

    The sketch (lgConfigK 14, about 0.8% standard error) keeps an exact coupon list for small
    cardinalities and merges across partial aggregates, so no distinct set is ever shuffled.
    """
    hist = read_source(spark, R.driver_source(folder)).where(
        F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    return hist.groupBy(F.col("event_timestamp").cast("date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", 14)).alias("approx_drivers"),
    )


def feature_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaN, out-of-range counts, range and mean of each driver feature over all rows."""
    hist = read_source(spark, R.driver_source(folder))
    return profile_columns(hist, [("conv_rate", 0, 1), ("acc_rate", 0, 1), ("avg_daily_trips", 0, None)])


def _training_versions(spark: SparkSession, folder: str) -> DataFrame:
    return get_historical_versions(spark, R.order_spine(spark, folder), R.training_views(folder))


def training_set_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per view: spine rows, spine rows that found a version, and their ratio."""
    names = [v.name for v in R.training_views(folder)]
    versions = _training_versions(spark, folder)
    wide = versions.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(f"{n}__version").alias(f"m_{n}") for n in names]
    )
    rows = [
        F.struct(F.lit(n).alias("view"), F.col("n_rows").alias("n_rows"), F.col(f"m_{n}").alias("n_matched"))
        for n in names
    ]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    rate = F.when(F.col("n_rows") > 0, F.col("n_matched").cast("double") / F.col("n_rows"))
    return out.withColumn("match_rate", rate)


def feature_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of feature age (spine time minus version time, seconds) per view."""
    names = [v.name for v in R.training_views(folder)]
    versions = _training_versions(spark, folder)
    ages = F.array(
        *[
            F.struct(
                F.lit(n).alias("view"),
                (micros_between(F.col(f"{n}__version.t"), F.col("event_timestamp")) / F.lit(1e6)).alias("age"),
            )
            for n in names
        ]
    )
    long = versions.select(F.explode(ages).alias("a")).select("a.*").where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9, 0.99], 10000)
    return long.groupBy("view").agg(F.count(F.lit(1)).alias("n_matched"), q.alias("q")).select(
        "view", "n_matched", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def training_set_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows whose chosen driver version was created after the spine time."""
    spine = R.order_spine(spark, folder).select("order_id", "driver_id", "event_timestamp")
    v = get_historical_versions(spark, spine, [R.driver_hourly_stats(folder)])
    ver = F.col("driver_hourly_stats__version")
    return v.where(ver.c.isNotNull() & (ver.c > F.col("event_timestamp"))).select(
        "order_id",
        "driver_id",
        "event_timestamp",
        ver.t.alias("version_event_time"),
        ver.c.alias("version_created"),
        seconds_between(F.col("event_timestamp"), ver.c).alias("lag_seconds"),
    )


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each driver feature in the training set against the latest serving snapshot."""
    feats = list(R.DRIVER_FEATURES)
    train = get_historical_features(
        spark,
        R.order_spine(spark, folder).select("order_id", "driver_id", "event_timestamp"),
        [R.driver_hourly_stats(folder)],
        [f"driver_hourly_stats:{f}" for f in feats],
        full_feature_names=False,
    )
    serving = latest_per_key(read_source(spark, R.driver_source(folder)), ["driver_id"], "event_timestamp", "created")

    def stats(df: DataFrame, side: str) -> DataFrame:
        aggs = []
        for f in feats:
            v = F.col(f).cast("double")
            real = F.when(~F.isnan(v), v)
            aggs += [F.count(real).alias(f"{f}__n"), F.avg(real).alias(f"{f}__mean")]
        wide = df.agg(*aggs)
        rows = [
            F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias(f"n_{side}"), F.col(f"{f}__mean").alias(f"{side}_mean"))
            for f in feats
        ]
        return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    t = stats(train, "training")
    s = stats(serving, "serving")
    joined = t.join(s, "feature")
    return joined.select(
        "feature", "n_training", "training_mean", "n_serving", "serving_mean",
        (F.col("training_mean") - F.col("serving_mean")).alias("mean_difference"),
    )


def spine_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates, null keys and times, and keys unknown to every source, in one row."""
    spine = R.order_spine(spark, folder)
    # Known keys, deduplicated with a map-side partial aggregate before the anti-joins.
    drivers = spark.read.parquet(R.table(folder, "driver_stats")).select("driver_id").distinct()
    customers = spark.read.parquet(R.table(folder, "customer_stats")).select("customer_id").distinct()
    n_distinct = spine.distinct().agg(F.count(F.lit(1))).scalar()
    unknown_driver = (
        spine.where(F.col("driver_id").isNotNull()).join(drivers, "driver_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    )
    unknown_customer = (
        spine.where(F.col("customer_id").isNotNull())
        .join(customers, "customer_id", "left_anti")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    return spine.agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_distinct.alias("n_distinct_rows"),
        F.count_if(F.col("driver_id").isNull()).alias("n_null_driver"),
        F.count_if(F.col("customer_id").isNull()).alias("n_null_customer"),
        F.count_if(F.col("event_timestamp").isNull()).alias("n_null_time"),
        unknown_driver.alias("n_unknown_driver"),
        unknown_customer.alias("n_unknown_customer"),
    )


def source_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys, null keys and times, and the event-time range of each source."""
    specs = [
        ("driver_stats", ["driver_id"], "event_timestamp"),
        ("customer_stats", ["customer_id"], "event_ts"),
        ("driver_zone_stats", ["driver_id", "zone"], "event_timestamp"),
        ("market_conditions", [], "event_timestamp"),
    ]
    parts = []
    for name, keys, t in specs:
        df = spark.read.parquet(R.table(folder, name))
        any_null = None
        for k in keys:
            c = F.col(k).isNull()
            any_null = c if any_null is None else any_null | c
        parts.append(
            df.agg(
                F.lit(name).alias("source"),
                F.count(F.lit(1)).alias("n_rows"),
                (F.count_distinct(*[F.col(k) for k in keys]) if keys else F.lit(None).cast("bigint")).alias("n_keys"),
                (F.count_if(any_null) if keys else F.lit(None).cast("bigint")).alias("n_null_key"),
                F.count_if(F.col(t).isNull()).alias("n_null_time"),
                F.min(t).alias("min_event_time"),
                F.max(t).alias("max_event_time"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect, tables registered under their names) stating what each report
# above returns. The approximate reports have none: their answers are bounded, not exact.

SOURCE_VALIDATION_SQL = """
SELECT * FROM (
  SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips,
    CASE WHEN driver_id IS NULL THEN 'null_key'
         WHEN event_timestamp IS NULL THEN 'null_event_time'
         WHEN isnan(conv_rate) OR conv_rate < 0 OR conv_rate > 1
           OR isnan(acc_rate) OR acc_rate < 0 OR acc_rate > 1 THEN 'rate_out_of_range'
         WHEN avg_daily_trips < 0 THEN 'negative_trips' END AS reason
  FROM driver_stats) WHERE reason IS NOT NULL
"""

SOURCE_VERSION_DEDUP_SQL = "SELECT DISTINCT * FROM driver_stats"

CORRECTION_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL),
     g AS (SELECT driver_id, event_timestamp, count(*) AS n_versions, min(created) AS first_created,
                  max(created) AS last_created FROM d GROUP BY driver_id, event_timestamp),
     top AS (SELECT d.driver_id, d.event_timestamp, count(*) AS n_top FROM d JOIN g USING (driver_id, event_timestamp)
             WHERE d.created IS NOT DISTINCT FROM g.last_created GROUP BY d.driver_id, d.event_timestamp)
SELECT g.driver_id, g.event_timestamp, g.n_versions, g.first_created, g.last_created, top.n_top >= 2 AS full_tie
FROM g JOIN top USING (driver_id, event_timestamp) WHERE g.n_versions >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS n_rows,
       count(*) FILTER (WHERE created > event_timestamp + INTERVAL 1 DAY) AS n_late,
       max(CAST(floor(date_diff('microsecond', event_timestamp, created) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM driver_stats WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

FEATURE_VALUE_PROFILE_SQL = """
WITH v AS (SELECT 'conv_rate' AS feature, CAST(conv_rate AS DOUBLE) AS x, 1.0 AS hi FROM driver_stats
           UNION ALL SELECT 'acc_rate', CAST(acc_rate AS DOUBLE), 1.0 FROM driver_stats
           UNION ALL SELECT 'avg_daily_trips', CAST(avg_daily_trips AS DOUBLE), NULL FROM driver_stats)
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE x IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(x)) AS n_nan,
       count(*) FILTER (WHERE NOT isnan(x) AND (x < 0 OR x > hi)) AS n_out_of_range,
       min(x) FILTER (WHERE NOT isnan(x)) AS min_value, max(x) FILTER (WHERE NOT isnan(x)) AS max_value,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean_value
FROM v GROUP BY feature
"""

SPINE_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_spine)) AS n_distinct_rows,
       count(*) FILTER (WHERE driver_id IS NULL) AS n_null_driver,
       count(*) FILTER (WHERE customer_id IS NULL) AS n_null_customer,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS n_null_time,
       count(*) FILTER (WHERE driver_id IS NOT NULL
                          AND driver_id NOT IN (SELECT driver_id FROM driver_stats WHERE driver_id IS NOT NULL))
         AS n_unknown_driver,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                          AND customer_id NOT IN (SELECT customer_id FROM customer_stats WHERE customer_id IS NOT NULL))
         AS n_unknown_customer
FROM order_spine
"""

SOURCE_TIME_BOUNDS_SQL = """
SELECT 'driver_stats' AS source, count(*) AS n_rows, count(DISTINCT driver_id) AS n_keys,
       count(*) FILTER (WHERE driver_id IS NULL) AS n_null_key,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS n_null_time,
       min(event_timestamp) AS min_event_time, max(event_timestamp) AS max_event_time FROM driver_stats
UNION ALL
SELECT 'customer_stats', count(*), count(DISTINCT customer_id), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE event_ts IS NULL), min(event_ts), max(event_ts) FROM customer_stats
UNION ALL
SELECT 'driver_zone_stats', count(*),
       count(DISTINCT (driver_id, zone)) FILTER (WHERE driver_id IS NOT NULL AND zone IS NOT NULL),
       count(*) FILTER (WHERE driver_id IS NULL OR zone IS NULL),
       count(*) FILTER (WHERE event_timestamp IS NULL), min(event_timestamp), max(event_timestamp)
FROM driver_zone_stats
UNION ALL
SELECT 'market_conditions', count(*), NULL, NULL, count(*) FILTER (WHERE event_timestamp IS NULL),
       min(event_timestamp), max(event_timestamp) FROM market_conditions
"""

_LEAKAGE_CHOICE = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
  d AS (SELECT s.rid, s.order_id, s.driver_id, s.event_timestamp, f.event_timestamp AS vt, f.created AS vc,
               f.conv_rate, f.acc_rate, f.avg_daily_trips
        FROM s LEFT JOIN driver_stats f ON f.driver_id = s.driver_id
         AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST,
          f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST, f.acc_rate DESC NULLS LAST,
          f.avg_daily_trips DESC NULLS LAST) = 1)"""

TRAINING_SET_LEAKAGE_AUDIT_SQL = (
    _LEAKAGE_CHOICE
    + """
SELECT order_id, driver_id, event_timestamp, vt AS version_event_time, vc AS version_created,
       CAST(floor(date_diff('microsecond', event_timestamp, vc) / 1000000.0) AS BIGINT) AS lag_seconds
FROM d WHERE vc IS NOT NULL AND vc > event_timestamp
"""
)

TRAINING_SERVING_SKEW_SQL = (
    _LEAKAGE_CHOICE
    + """,
  snap AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC NULLS LAST,
             conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1),
  t AS (SELECT 'conv_rate' AS feature, CAST(conv_rate AS DOUBLE) AS x FROM d
        UNION ALL SELECT 'acc_rate', CAST(acc_rate AS DOUBLE) FROM d
        UNION ALL SELECT 'avg_daily_trips', CAST(avg_daily_trips AS DOUBLE) FROM d),
  v AS (SELECT 'conv_rate' AS feature, CAST(conv_rate AS DOUBLE) AS x FROM snap
        UNION ALL SELECT 'acc_rate', CAST(acc_rate AS DOUBLE) FROM snap
        UNION ALL SELECT 'avg_daily_trips', CAST(avg_daily_trips AS DOUBLE) FROM snap),
  ta AS (SELECT feature, count(x) FILTER (WHERE NOT isnan(x)) AS n_training,
                avg(x) FILTER (WHERE NOT isnan(x)) AS training_mean FROM t GROUP BY feature),
  va AS (SELECT feature, count(x) FILTER (WHERE NOT isnan(x)) AS n_serving,
                avg(x) FILTER (WHERE NOT isnan(x)) AS serving_mean FROM v GROUP BY feature)
SELECT feature, n_training, training_mean, n_serving, serving_mean, training_mean - serving_mean AS mean_difference
FROM ta JOIN va USING (feature)
"""
)

TRAINING_SET_MATCH_RATE_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
  n AS (SELECT count(*) AS n_rows FROM s),
  m AS (
    SELECT 'driver_hourly_stats' AS view, count(DISTINCT s.rid) AS n_matched FROM s JOIN driver_stats f
      ON f.driver_id = s.driver_id AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
    UNION ALL
    SELECT 'customer_profile', count(DISTINCT s.rid) FROM s JOIN customer_stats f
      ON f.customer_id = s.customer_id AND f.event_ts BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
    UNION ALL
    SELECT 'driver_zone_hourly', count(DISTINCT s.rid) FROM s JOIN driver_zone_stats f
      ON f.driver_id = s.driver_id AND f.zone = s.zone
     AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 7 DAY AND s.event_timestamp
    UNION ALL
    SELECT 'market', count(DISTINCT s.rid) FROM s JOIN market_conditions f
      ON f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 3 HOUR AND s.event_timestamp)
SELECT m.view, n.n_rows, m.n_matched,
       CASE WHEN n.n_rows > 0 THEN CAST(m.n_matched AS DOUBLE) / n.n_rows END AS match_rate
FROM m, n
"""


# Candidate TTLs for ttl_sensitivity; None means no expiry.
CANDIDATE_TTLS = (
    timedelta(hours=1), timedelta(hours=6), timedelta(days=1), timedelta(days=7),
    timedelta(days=30), timedelta(days=365), None,
)


def ttl_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders would find a driver version under each candidate TTL.

    One sweep without expiry finds each order's newest version; a version is within TTL ``d`` when
    it is at most ``d`` old, so every candidate is answered from that one result.
    """
    spine = R.order_spine(spark, folder).select("order_id", "driver_id", "event_timestamp")
    hist = read_source(spark, R.driver_source(folder))
    m = asof_match(
        spine, hist, spine_time="event_timestamp", event_time="event_timestamp", keys=["driver_id"],
        created_time="created", features=list(R.DRIVER_FEATURES), ttl=None, out="_v",
    )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, ttl in enumerate(CANDIDATE_TTLS):
        within = F.col("_v").isNotNull()
        if ttl is not None:
            within = within & (F.col("_v.t") >= F.col("event_timestamp") - F.lit(ttl))
        aggs.append(F.count_if(within).alias(f"m{i}"))
    wide = m.agg(*aggs)
    rows = [
        F.struct(
            F.lit(int(ttl.total_seconds()) if ttl else None).cast("bigint").alias("ttl_seconds"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"m{i}").alias("n_matched"),
        )
        for i, ttl in enumerate(CANDIDATE_TTLS)
    ]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("match_rate", F.when(F.col("n_rows") > 0, F.col("n_matched") / F.col("n_rows")))


def lookup_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per request day: lookup requests, how many found their driver in the serving snapshot."""
    snap = latest_per_key(read_source(spark, R.driver_source(folder)), ["driver_id"], "event_timestamp", "created")
    req = R.lookup_requests(spark, folder).select("request_id", "driver_id", "requested_at")
    found = lookup(req, snap.select("driver_id", F.lit(True).alias("_found")), ["driver_id"], ["_found"])
    daily = found.groupBy(F.col("requested_at").cast("date").alias("request_date")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("_found")).alias("n_hits")
    )
    return daily.withColumn("hit_rate", F.col("n_hits") / F.col("n_requests"))


TTL_SENSITIVITY_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
  d AS (SELECT s.rid, s.event_timestamp AS t, f.event_timestamp AS vt FROM s LEFT JOIN driver_stats f
          ON f.driver_id = s.driver_id AND f.event_timestamp <= s.event_timestamp
        QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC NULLS LAST) = 1),
  c(ttl_seconds) AS (VALUES (3600), (21600), (86400), (604800), (2592000), (31536000), (NULL))
SELECT c.ttl_seconds, count(*) AS n_rows,
       count(*) FILTER (WHERE d.vt IS NOT NULL
                          AND (c.ttl_seconds IS NULL OR d.vt >= d.t - to_seconds(c.ttl_seconds))) AS n_matched,
       CAST(count(*) FILTER (WHERE d.vt IS NOT NULL
                          AND (c.ttl_seconds IS NULL OR d.vt >= d.t - to_seconds(c.ttl_seconds))) AS DOUBLE)
         / count(*) AS match_rate
FROM d, c GROUP BY c.ttl_seconds
"""

LOOKUP_HIT_RATE_SQL = """
WITH known AS (SELECT DISTINCT driver_id FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT CAST(r.requested_at AS DATE) AS request_date, count(*) AS n_requests,
       count(k.driver_id) AS n_hits, CAST(count(k.driver_id) AS DOUBLE) / count(*) AS hit_rate
FROM lookup_requests r LEFT JOIN known k ON k.driver_id = r.driver_id
GROUP BY 1
"""


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric feature and week from April on, how far its values have moved from the first quarter's."""
    start, weeks = date(2025, 4, 1), 13

    def span(time: str):
        day = F.col(time).cast("date")
        week = F.floor(F.date_diff(day, F.lit(start)) / 7).cast("int") + 1
        return F.when(day.between(date(2025, 1, 1), start - timedelta(days=1)), 0).when(week.between(1, weeks), week)

    parts = []
    for view in R.training_views(folder):
        numeric = [f for f in view.feature_names if f != "weather"]
        parts.append(feature_values(read_source(spark, view.source), view.name, numeric, span(view.source.event_time)))
    shift = distribution_shift(reduce(DataFrame.union, parts), weeks, job_folder(spark, "feature_drift"))
    return shift.select("feature", F.date_add(F.lit(start), (F.col("span") - 1) * 7).alias("week_start"), "n_rows", "missing_share", "distance")


FEATURE_DRIFT_REPORT_SQL = """
WITH v AS (
    SELECT 'driver_hourly_stats__conv_rate' AS feature, event_timestamp AS t, conv_rate::DOUBLE AS x FROM driver_stats
    UNION ALL SELECT 'driver_hourly_stats__acc_rate' AS feature, event_timestamp AS t, acc_rate::DOUBLE AS x FROM driver_stats
    UNION ALL SELECT 'driver_hourly_stats__avg_daily_trips' AS feature, event_timestamp AS t, avg_daily_trips::DOUBLE AS x FROM driver_stats
    UNION ALL SELECT 'customer_profile__current_balance' AS feature, event_ts AS t, current_balance::DOUBLE AS x FROM customer_stats
    UNION ALL SELECT 'customer_profile__avg_passenger_count' AS feature, event_ts AS t, avg_passenger_count::DOUBLE AS x FROM customer_stats
    UNION ALL SELECT 'customer_profile__lifetime_trip_count' AS feature, event_ts AS t, lifetime_trip_count::DOUBLE AS x FROM customer_stats
    UNION ALL SELECT 'driver_zone_hourly__trips_in_zone' AS feature, event_timestamp AS t, trips_in_zone::DOUBLE AS x FROM driver_zone_stats
    UNION ALL SELECT 'driver_zone_hourly__avg_wait_minutes' AS feature, event_timestamp AS t, avg_wait_minutes::DOUBLE AS x FROM driver_zone_stats
    UNION ALL SELECT 'market__active_drivers' AS feature, event_timestamp AS t, active_drivers::DOUBLE AS x FROM market_conditions
    UNION ALL SELECT 'market__open_requests' AS feature, event_timestamp AS t, open_requests::DOUBLE AS x FROM market_conditions
    UNION ALL SELECT 'market__surge_multiplier' AS feature, event_timestamp AS t, surge_multiplier::DOUBLE AS x FROM market_conditions),
  w AS (SELECT feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
               CASE WHEN t < TIMESTAMP '2025-04-01' THEN 0 ELSE 1 + date_diff('day', DATE '2025-04-01', t::DATE) // 7 END AS k
        FROM v WHERE t >= TIMESTAMP '2025-01-01' AND t < TIMESTAMP '2025-07-01'),
  n AS (SELECT feature, k, count(*) AS n, count(x) AS m FROM w GROUP BY ALL),
  p AS (SELECT n.feature, n.k, w.x, count_if(w.k = 0) AS b, count_if(w.k = n.k) AS c
        FROM n JOIN w ON w.feature = n.feature AND w.k IN (0, n.k) WHERE n.k > 0 AND w.x IS NOT NULL GROUP BY ALL),
  q AS (SELECT feature, k, sum(b) OVER o AS b, sum(c) OVER o AS c FROM p WINDOW o AS (PARTITION BY feature, k ORDER BY x)),
  d AS (SELECT q.feature, q.k, max(abs(q.c / nullif(n.m, 0) - q.b / nullif(z.m, 0))) AS distance
        FROM q JOIN n USING (feature, k) LEFT JOIN n z ON z.feature = q.feature AND z.k = 0 GROUP BY ALL)
SELECT n.feature, (DATE '2025-04-01' + (7 * (n.k - 1))::INTEGER)::DATE AS week_start, n.n AS n_rows,
       (n.n - n.m) / n.n AS missing_share, d.distance
FROM n LEFT JOIN d USING (feature, k) WHERE n.k > 0
"""
