"""Snapshots in parts, the feed of their changes, and training sets refreshed after a push."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chronofeat.operators.latest import latest_per_key
from chronofeat.plans.feed import read_changes, refresh_with_changes
from chronofeat.plans.refresh import refresh_training_set, store_training_set, training_set_store
from chronofeat.plans.retrieval import get_historical_versions
from chronofeat.plans.snapshot import SnapshotStore
from chronofeat.specs import Entity, Feature, FeatureView, Source

SCHEMA = "k bigint, et timestamp_ntz, c timestamp_ntz, v double"
D = datetime(2024, 1, 1)


def _rows(seed, n, keys=12):
    rng = random.Random(seed)
    out = [(None, D, D, 1.0), (1, None, D, 1.0)]
    for _ in range(n):
        et = D + timedelta(hours=rng.randrange(240))
        created = None if rng.random() < 0.2 else et + timedelta(hours=rng.choice([-3, 0, 1, 30, 100]))
        out.append((rng.randrange(keys), et, created, rng.random()))
    return out + out[:5]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _newest(rows):
    best = {}
    for r in rows:
        rank = (r[1], r[2] or datetime.min, r[3])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return {k: r for k, (_, r) in best.items()}


def test_parts_hold_the_same_rows_and_only_touched_ones_are_rewritten(spark, tmp_path):
    whole = SnapshotStore(spark, str(tmp_path / "whole"), ["k"], "et", "c")
    parts = SnapshotStore(spark, str(tmp_path / "parts"), ["k"], "et", "c", parts=8)
    for seed in (1, 2):
        batch = spark.createDataFrame(_rows(seed, 60, keys=100), SCHEMA)
        whole.merge(batch), parts.merge(batch)
    assert _sorted(whole.read()) == _sorted(parts.read())
    before = parts.latest().parts
    parts.merge(spark.createDataFrame([(7, D + timedelta(days=99), None, 0.0)], SCHEMA))
    after = parts.latest().parts
    assert sum(before.get(p) != after[p] for p in after) == 1
    parts.merge(spark.createDataFrame([], SCHEMA))
    assert parts.latest().parts == after
    reopened = SnapshotStore(spark, parts.root, ["k"], "et", "c", parts=8)
    assert reopened.read().where("k = 7").first().v == 0.0
    with pytest.raises(ValueError):
        parts.write(parts.read())


@pytest.mark.parametrize("n_parts", [0, 4])
def test_expired_versions_go_and_the_rest_stays_readable(spark, tmp_path, n_parts):
    first = SnapshotStore(spark, str(tmp_path / "s"), ["k"], "et", "c", parts=n_parts)
    first.merge(spark.createDataFrame(_rows(1, 30), SCHEMA))
    store = SnapshotStore(spark, first.root, ["k"], "et", "c", parts=n_parts)
    for day in range(3):
        store.merge(spark.createDataFrame([(day, D + timedelta(days=50), None, float(day))], SCHEMA))
    rows, old = _sorted(store.read()), store.versions()[1]
    assert store.expire(keep=1) == [2, 3]  # version 1 is another run's
    assert [v.version for v in store.refresh()] == [1, 4]
    assert _sorted(store.read()) == rows and first.read(1).count() == len({r[0] for r in _rows(1, 30) if r[0] is not None and r[1]})
    if not n_parts:
        assert not os.path.exists(old.path)


@pytest.mark.parametrize("passes", [[11], [1, 2, 3, 11], [4, 4, 11]])
def test_feed_equals_daily_runs_however_they_are_grouped(spark, tmp_path, passes):
    rows, ends = _rows(5, 200), [D + timedelta(days=d) for d in range(1, 12)]
    expected, served = [], {}
    for i, end in enumerate(ends):
        seen = [r for r in rows if r[0] is not None and r[1] and D <= r[1] < end and (r[2] or r[1]) < end]
        for k, r in _newest(seen).items():
            if k not in served or served[k][1:3] != r[1:3]:
                expected.append((end, *r, i > 0 and r[1] < ends[i - 1]))
                served[k] = r
    history = spark.createDataFrame(rows, SCHEMA)
    for upto in passes:  # each pass opens the store anew, as after a stop
        store = SnapshotStore(spark, str(tmp_path / "s"), ["k"], "et", "c", parts=4)
        refresh_with_changes(store, history, ends[:upto], start=D)
    assert _sorted(read_changes(store)) == sorted(expected, key=str)
    assert any(r[-1] for r in expected)
    assert _sorted(store.read()) == sorted(served.values(), key=str)


def test_refreshed_training_set_equals_a_full_rebuild(spark, tmp_path):
    def view(rows):
        return FeatureView("f", [Entity("k", "k")], [Feature("v")], Source(frame=lambda _: rows, event_time="et", created_time="c"), ttl=timedelta(days=2))

    base, pushed = (spark.createDataFrame(_rows(seed, n), SCHEMA) for seed, n in ((8, 80), (9, 25)))
    # Corrections written some minutes later, so that none ties with a stored version in both times.
    pushed = pushed.where("et IS NULL OR et > '2024-01-03'").withColumn("c", F.expr("coalesce(c, et) + INTERVAL 7 MINUTES"))
    times = [(k, D + timedelta(hours=h)) for k in (*range(13), None) for h in range(0, 300, 17)] + [(1, None), (1, D), (1, D)]
    spine = spark.createDataFrame(times, "k bigint, t timestamp_ntz")
    store = training_set_store(spark, str(tmp_path / "set"), "t")
    store_training_set(store, spine, [view(base)])
    changed = refresh_training_set(store, view(base), pushed)
    rebuilt = get_historical_versions(spark, spine, [view(base.union(pushed))], event_time_column="t")
    assert _sorted(store.read().select(*rebuilt.columns)) == _sorted(rebuilt)
    before = store.read(1).select("k", "t", F.col("f__version").alias("old")).distinct()
    differs = rebuilt.join(before, ["k", "t"]).where("NOT (struct(f__version.t, f__version.c) <=> struct(old.t, old.c))")
    assert changed.count() == differs.count() > 0
    assert refresh_training_set(store, view(base), pushed).count() == 0
    assert refresh_training_set(store, view(base), pushed.limit(0)).count() == 0
    assert latest_per_key(store.read(1), [], "t").count() == 1  # the first version is still there
