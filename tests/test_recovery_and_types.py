"""Stops at bad moments, odd inputs, and results that must not depend on the session's zone."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chronofeat.functions.time import seconds_between
from chronofeat.operators.bounds import time_range_filter
from chronofeat.plans.quality import write_validated
from chronofeat.plans.snapshot import SnapshotStore, materialize_incremental
from chronofeat.sources.parquet import map_columns
from chronofeat.sources.spine import spine_intake

SCHEMA = "k bigint, et timestamp_ntz, v double"


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _store(spark, path):
    schema = spark.createDataFrame([], SCHEMA).schema
    return SnapshotStore(spark, str(path), ["k"], "et", schema=schema)


def test_store_writes_again_after_a_stop_before_publishing(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path)
    rows = spark.createDataFrame([(1, datetime(2024, 1, 1), 1.0)], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(SnapshotStore, "_publish", lambda self, v: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.merge(rows)
    again = _store(spark, tmp_path)
    again.merge(rows)
    assert _store(spark, tmp_path).read().count() == 1


def test_window_end_survives_an_upsert(spark, tmp_path):
    store = _store(spark, tmp_path)
    history = spark.createDataFrame([(1, datetime(2024, 1, 20), 1.0)], SCHEMA)
    materialize_incremental(store, history, datetime(2024, 2, 1), timedelta(days=365))
    store.merge(spark.createDataFrame([(2, datetime(2024, 1, 5), 2.0)], SCHEMA))
    done = materialize_incremental(store, history, datetime(2024, 3, 1), timedelta(days=365))
    assert done.window_start.startswith("2024-02-01")


@pytest.mark.parametrize("values", [[1.0, 2.0], [-1.0, -2.0], []])
def test_either_outcome_of_validation_may_be_empty(spark, tmp_path, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    clean, bad = write_validated(df, [("negative", F.col("v") < 0)], str(tmp_path / "out"))
    assert clean.columns == ["v"] and bad.columns == ["v", "reason"]
    assert sorted(r.v for r in clean.collect()) == [v for v in values if v >= 0]
    assert {r.reason for r in bad.collect()} == ({"negative"} if min(values, default=0) < 0 else set())


def test_local_spine_keeps_types_and_times(new_york):
    frame = pd.DataFrame({"name": ["a", None], "ts": pd.to_datetime(["2025-03-09 02:30", "2025-03-09 04:30"])})
    frame["n"] = pd.Series([1, 2], dtype="int32")
    got = spine_intake(new_york, frame)
    assert [t for _, t in got.dtypes] == ["string", "timestamp_ntz", "int"]
    assert [r.ts for r in got.collect()] == [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 4, 30)]
    apart = got.agg(F.min("ts").alias("a"), F.max("ts").alias("b")).select(seconds_between(F.col("a"), F.col("b")))
    assert apart.first()[0] == 7200


def test_very_early_spine_time(spark):
    history = spark.createDataFrame([(1, datetime(2024, 1, 1), 1.0)], SCHEMA)
    spine = spark.createDataFrame([(datetime(1, 1, 1),), (datetime(2024, 1, 2),)], "ts timestamp_ntz")
    assert time_range_filter(history, "et", spine, "ts", timedelta(days=365)).count() == 1


def test_two_names_for_one_stored_column(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert map_columns(df, {"x": "a", "y": "a"}).columns == ["x", "y", "b"]
