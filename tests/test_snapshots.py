"""Snapshot versions: materialize, incremental resume, upsert laws, and streams across restarts."""

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chronofeat.operators.latest import latest_per_key, merge_newest
from chronofeat.plans.snapshot import SnapshotStore, materialize, materialize_incremental, snapshot_diff
from chronofeat.streaming.ingest import read_parquet_stream, stream_into_snapshot

SCHEMA = "k bigint, et timestamp_ntz, c timestamp_ntz, v double"
D = datetime(2024, 1, 1)
ROWS = [
    (1, D, D, 1.0),
    (1, D + timedelta(days=2), D + timedelta(days=2), 2.0),
    (1, D + timedelta(days=2), D + timedelta(days=9), 3.0),
    (2, D + timedelta(days=5), None, 4.0),
    (2, D + timedelta(days=5), None, 5.0),
    (3, D + timedelta(days=8), D, None),
    (None, D, D, 9.0),
    (4, None, D, 9.0),
]


def store(spark, name="s"):
    root = tempfile.mkdtemp(prefix=f"snap-{name}-")
    return SnapshotStore(spark, root, ["k"], "et", "c")


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key(spark):
    hist = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["k"]: r["v"] for r in latest_per_key(hist, ["k"], "et", "c").collect()}
    assert got == {1: 3.0, 2: 5.0, 3: None}


def test_versions_are_new_folders_with_recorded_end(spark):
    hist = spark.createDataFrame(ROWS, SCHEMA)
    s = store(spark)
    v1 = materialize(s, hist, D, D + timedelta(days=3))
    v2 = materialize(s, hist, D + timedelta(days=3), D + timedelta(days=10))
    assert (v1.version, v2.version) == (1, 2) and v1.path != v2.path
    assert s.versions()[-1].window_end.startswith("2024-01-11")
    assert {r["k"] for r in s.read(1).collect()} == {1}
    assert {r["k"]: r["v"] for r in s.read().collect()} == {1: 3.0, 2: 5.0, 3: None}
    reopened = SnapshotStore(spark, s.root, ["k"], "et", "c")
    assert [v.version for v in reopened.versions()] == [1, 2]


def test_incremental_resumes_from_recorded_end(spark):
    hist = spark.createDataFrame(ROWS, SCHEMA)
    s = store(spark)
    materialize_incremental(s, hist, D + timedelta(days=3), ttl=timedelta(days=30))
    # A new store object (as after a restart) continues from the recorded end.
    again = SnapshotStore(spark, s.root, ["k"], "et", "c")
    materialize_incremental(again, hist, D + timedelta(days=10), ttl=timedelta(days=30))
    materialize_incremental(again, hist, D + timedelta(days=10), ttl=timedelta(days=30))
    full = latest_per_key(hist.where(F.col("et") < F.lit("2024-01-11").cast("timestamp_ntz")), ["k"], "et", "c")
    assert as_set(again.read()) == as_set(full)
    assert len(again.versions()) == 2


def test_upsert_is_idempotent_and_order_free(spark):
    hist = spark.createDataFrame(ROWS, SCHEMA)
    base = latest_per_key(hist.where(F.col("k") != 2), ["k"], "et", "c")
    batch = spark.createDataFrame(
        [(2, D + timedelta(days=5), None, 7.0), (1, D + timedelta(days=2), D + timedelta(days=9), 0.5), (1, D, D, 8.0)], SCHEMA
    )
    once = merge_newest(base, batch, ["k"], "et", "c")
    twice = merge_newest(once, batch, ["k"], "et", "c")
    parts = merge_newest(merge_newest(base, batch.where("v > 5"), ["k"], "et", "c"), batch.where("v <= 5"), ["k"], "et", "c")
    assert as_set(once) == as_set(twice) == as_set(parts)
    got = {r["k"]: r["v"] for r in once.collect()}
    assert got[1] == 0.5  # a full tie goes to the incoming row
    assert got[2] == 7.0


def test_snapshot_diff(spark):
    old = spark.createDataFrame([(1, D, D, 1.0), (2, D, None, 1.0)], SCHEMA)
    new = spark.createDataFrame([(1, D, D, 1.0), (2, D, D, 2.0), (3, D, D, 3.0)], SCHEMA)
    got = {r["k"]: r["status"] for r in snapshot_diff(old, new, ["k"], "et", "c").collect()}
    assert got == {1: "unchanged", 2: "updated", 3: "added"}


def test_stream_survives_restart_without_double_effects(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    inbox = tmp_path / "inbox"
    rows = spark.createDataFrame(ROWS, SCHEMA)
    rows.where("k = 1").write.parquet(str(inbox / "part1"))
    s = store(spark, "stream")
    ckpt = str(tmp_path / "ckpt")
    stream = read_parquet_stream(spark, str(inbox / "*"), schema)
    stream_into_snapshot(stream, s, ckpt)
    first = len(s.versions())
    # Restart: a new query on the same checkpoint sees only the new file.
    rows.where("k <> 1 OR k IS NULL").write.parquet(str(inbox / "part2"))
    stream_into_snapshot(read_parquet_stream(spark, str(inbox / "*"), schema), s, ckpt)
    assert len(s.versions()) == first + 1
    assert as_set(s.read()) == as_set(latest_per_key(rows, ["k"], "et", "c"))
    # A third run with no new input changes nothing.
    stream_into_snapshot(read_parquet_stream(spark, str(inbox / "*"), schema), s, ckpt)
    assert len(s.versions()) == first + 1


def test_stream_state_counts_each_row_once_across_restarts(spark, tmp_path):
    from chronofeat.streaming.ingest import entity_state, stream_entity_state

    schema = "k bigint, et timestamp_ntz, c timestamp_ntz, v double, arrived timestamp_ntz"
    inbox = tmp_path / "in"
    first = [(1, D, D, 1.0, D), (1, D + timedelta(days=1), D, 2.0, D), (2, None, None, 3.0, D), (None, D, D, 9.0, D)]
    second = [(1, D - timedelta(days=5), D, 0.5, D + timedelta(days=3)), (2, D, D, 4.0, D + timedelta(days=2))]
    spark.createDataFrame(first, schema).write.parquet(str(inbox / "a"))
    st = spark.createDataFrame([], schema).schema
    s = SnapshotStore(spark, tempfile.mkdtemp(prefix="state-"), ["k"], "et", "c")
    ckpt = str(tmp_path / "ckpt")

    def run():
        state = entity_state(read_parquet_stream(spark, str(inbox / "*"), st), ["k"], "et", "c", "arrived", ["v"])
        stream_entity_state(state, s, ckpt)

    run()
    spark.createDataFrame(second, schema).write.parquet(str(inbox / "b"))
    run()
    run()
    got = {r["k"]: (r["n_received"], r["last_arrived"], r["v"]) for r in s.read().collect()}
    assert got == {1: (3, D + timedelta(days=3), 2.0), 2: (2, D + timedelta(days=2), 4.0)}
