"""Every job with reference SQL returns exactly the rows the SQL states, on two data sets."""

import math

import pytest

from chronofeat.jobs import clickstream, dispatch, reports, snapshots, streams, training
from tests.conftest import data_dir
from tests.frames import assert_matches, duck

MODULES = [training, clickstream, snapshots, reports, streams, dispatch]
# Jobs whose reference SQL is another job's, and one too slow to repeat here (tested separately).
SKIP = {"materialize_daily_replay"}


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[: -len("_SQL")].lower()
            if job in SKIP or not callable(getattr(mod, job, None)):
                continue
            out.append(pytest.param(mod, job, name, id=job))
    return out


@pytest.mark.parametrize("mod, job, const", _pairs())
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, mod, job, const, sf):
    folder = data_dir(sf)
    assert_matches(getattr(mod, job)(spark, folder), folder, getattr(mod, const))


def test_daily_replay_equals_one_full_window(spark):
    folder = data_dir("sf0.001")
    assert_matches(snapshots.materialize_daily_replay(spark, folder), folder, snapshots.MATERIALIZE_DAILY_REPLAY_SQL)


def test_feature_age_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r["view"]: r for r in reports.feature_age_quantiles(spark, folder).collect()}
    cols, rows = duck(folder, """
        WITH s AS (SELECT *, row_number() OVER () AS rid FROM order_spine),
        d AS (SELECT s.rid, date_diff('microsecond', f.event_timestamp, s.event_timestamp) / 1e6 AS age
              FROM s JOIN driver_stats f ON f.driver_id = s.driver_id
               AND f.event_timestamp BETWEEN s.event_timestamp - INTERVAL 365 DAY AND s.event_timestamp
              QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY f.event_timestamp DESC) = 1)
        SELECT age FROM d ORDER BY age""")
    ages = [r[0] for r in rows]
    n = len(ages)
    row = got["driver_hourly_stats"]
    assert row["n_matched"] == n
    for p, col in [(50, "p50"), (90, "p90"), (99, "p99")]:
        exact_rank = math.ceil(p / 100 * n)
        lo, hi = max(1, exact_rank - math.ceil(0.01 * n)), min(n, exact_rank + math.ceil(0.01 * n))
        assert ages[lo - 1] - 1e-6 <= row[col] <= ages[hi - 1] + 1e-6


def test_approx_distinct_entities_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r["event_date"]: (r["n_rows"], r["approx_drivers"]) for r in reports.approx_distinct_entities(spark, folder).collect()}
    _, rows = duck(folder, """
        SELECT CAST(event_timestamp AS DATE), count(*), count(DISTINCT driver_id) FROM driver_stats
        WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1""")
    assert len(got) == len(rows)
    for day, n, exact in rows:
        n_rows, approx = got[day]
        assert n_rows == n
        assert approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize(
    "mod, job",
    [(training, "historical_features"), (snapshots, "materialize_incremental"), (reports, "late_arrival_report"),
     (clickstream, "purchase_daily_value")],
)
def test_results_do_not_depend_on_session_zone_or_partitions(spark, mod, job):
    folder = data_dir("sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert_matches(getattr(mod, job)(spark, folder), folder, getattr(mod, job.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
