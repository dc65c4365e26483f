"""Window features of a stream: one result whatever the batches, and state that expires."""

import random
from datetime import datetime, timedelta

import pytest

from chronofeat.plans.snapshot import SnapshotStore
from chronofeat.streaming.ingest import read_parquet_stream, stream_into_snapshot
from chronofeat.streaming.windows import window_features
from tests.frames import normalize

D = datetime(2024, 3, 30, 20)
HOUR = timedelta(hours=1)
SCHEMA = "k bigint, et timestamp_ntz, v float, arrived timestamp_ntz"


def arrivals():
    rng = random.Random(6)
    rows = []
    for h in range(0, 300, 2):
        now = D + timedelta(hours=h, minutes=rng.randint(0, 59))
        event = rng.choice([now, now - rng.randint(0, 60) * HOUR, now + HOUR, now - 48 * HOUR, now.replace(minute=0), None])
        row = (rng.choice([1, 1, 2, None]), event, rng.choice([1.5, 2.5, None, float("nan"), -0.0]))
        rows.append((*row, now))
        if rng.random() < 0.3:
            rows.append((*row, now + timedelta(minutes=30)))
    return sorted(rows, key=lambda r: r[3])


def expected(rows):
    counted = {}
    for k, event, v, arrived in rows:
        if k is not None and event is not None and timedelta(0) <= arrived - event <= 48 * HOUR:
            counted.setdefault(k, {})[event, "nan" if v != v else v] = v
    out = []
    for k, events in counted.items():
        end = max(e for e, _ in events).replace(minute=0, second=0) + HOUR
        inside = [v for (e, _), v in events.items() if e >= end - 24 * HOUR]
        known = [v for v in inside if v is not None and v == v]
        out.append((k, end, len(inside), sum(known) / len(known) if known else None))
    return normalize(out)


def run(spark, folder, tmp_path):
    stream = read_parquet_stream(spark, f"{folder}/*", spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
    windows = window_features(stream, ["k"], "et", "arrived", ["v"], replay_columns=["k", "et", "v"])
    store = SnapshotStore(spark, str(tmp_path / "snapshot"), ["k"], "window_end", schema=windows.schema)
    query = stream_into_snapshot(windows, store, str(tmp_path / "checkpoint"), output_mode="update")
    return normalize(tuple(r) for r in store.read().collect()), query


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])  # Berlin's clocks change within these days
def test_restarts_change_nothing_and_old_state_goes(spark, tmp_path, zone):
    rows, inbox = arrivals(), tmp_path / "inbox"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for i in range(0, len(rows), 60):
            spark.createDataFrame(rows[i : i + 60], SCHEMA).coalesce(1).write.parquet(str(inbox / f"{i:04d}"))
            got, query = run(spark, inbox, tmp_path)
            assert got == expected(rows[: i + 60])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    marks = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"] if op["operatorName"] == "dedupe"]
    recent = [r for r in rows if r[1] is not None and r[1] >= rows[-1][3] - 120 * HOUR]
    assert marks and marks[0] <= len(recent) < len(rows) / 1.5
