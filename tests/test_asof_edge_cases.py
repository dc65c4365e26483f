"""As-of semantics on small hand-built histories: inclusive bounds, TTL, ties, nulls, duplicates."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from chronofeat.operators.asof import asof_join

D = datetime(2024, 1, 1)


def t(h, m=0, s=0, us=0):
    return D.replace(hour=h, minute=m, second=s, microsecond=us)


SOURCE_SCHEMA = StructType(
    [
        StructField("k", LongType()),
        StructField("et", TimestampNTZType()),
        StructField("created", TimestampNTZType()),
        StructField("v", LongType()),
    ]
)
SPINE_SCHEMA = StructType([StructField("row", LongType()), StructField("k", LongType()), StructField("ts", TimestampNTZType())])

SOURCE = [
    (1, t(10), t(10), 10),
    (1, t(11), t(11), 11),
    (1, t(11), t(15), 12),  # a correction created later wins
    (1, t(11), None, 13),  # a null created time ranks lowest
    (2, t(10), t(10), 20),
    (2, t(10, 30), t(10, 30), None),
    (None, t(10), t(10), 99),
    (3, None, t(10), 30),
]

# (row, key, spine time, expected without TTL, expected with a one-hour TTL)
CASES = [
    (1, 1, t(9, 59, 59), None, None),
    (2, 1, t(10), 10, 10),
    (3, 1, t(11, 30), 12, 12),
    (4, 1, t(12), 12, 12),
    (5, 1, t(12, 0, 0, 1), 12, None),
    (6, 2, t(10, 15), 20, 20),
    (7, 2, t(10, 15), 20, 20),
    (8, 2, t(10, 45), None, None),
    (9, None, t(10, 30), None, None),
    (10, 1, None, None, None),
    (11, 3, t(10, 30), None, None),
    (12, 4, t(10, 30), None, None),
]


@pytest.fixture(scope="module")
def frames(spark):
    src = spark.createDataFrame(SOURCE, SOURCE_SCHEMA)
    spine = spark.createDataFrame([c[:3] for c in CASES], SPINE_SCHEMA)
    return spine, src


@pytest.mark.parametrize("ttl, col", [(None, 3), (timedelta(0), 3), (timedelta(hours=1), 4)])
@pytest.mark.parametrize("bucket, hot", [(None, None), (timedelta(minutes=20), 0), (timedelta(hours=1), 0)])
def test_edge_cases(frames, ttl, col, bucket, hot):
    spine, src = frames
    out = asof_join(
        spine, src, spine_time="ts", event_time="et", keys=["k"], created_time="created",
        features=["v"], ttl=ttl, bucket=bucket, prefix="view", max_group_rows=hot,
    )
    assert out.columns == ["row", "k", "ts", "view__v"]
    got = sorted((r["row"], r["view__v"]) for r in out.collect())
    assert got == sorted((c[0], c[col]) for c in CASES)


def test_docstring_examples(spark):
    schema = "entity bigint, feature bigint, event_timestamp timestamp_ntz, created_timestamp timestamp_ntz"
    rows = [(10, 200, datetime(2020, 9, 1), datetime(2020, 9, 2)), (10, 400, datetime(2020, 9, 1), datetime(2020, 9, 1))]
    table = spark.createDataFrame(rows, schema)
    spine = spark.createDataFrame([(10, datetime(2020, 9, 2))], "entity bigint, event_timestamp timestamp_ntz")
    kw = dict(spine_time="event_timestamp", event_time="event_timestamp", keys=["entity"], created_time="created_timestamp")
    tie = asof_join(spine, table, prefix="table1", **kw).collect()[0]
    assert tie["table1__feature"] == 200
    expired = asof_join(spine, table, prefix="table2", ttl=timedelta(seconds=43200), **kw).collect()[0]
    assert expired["table2__feature"] is None


def test_spine_columns_with_internal_names_survive(spark):
    src = spark.createDataFrame([(1, t(10), 5)], "k bigint, et timestamp_ntz, v bigint")
    spine = spark.createDataFrame(
        [(1, t(11), 7, 8, 9)], "k bigint, ts timestamp_ntz, _row_nr bigint, _rank bigint, _version bigint"
    )
    out = asof_join(spine, src, spine_time="ts", event_time="et", keys=["k"], prefix="f").collect()[0]
    assert (out["_row_nr"], out["_rank"], out["_version"], out["f__v"]) == (7, 8, 9, 5)


def test_values_come_whole_from_one_version(spark):
    # The newest version has a null value; the older non-null value must not be used.
    src = spark.createDataFrame([(1, t(10), 1, 1), (1, t(11), None, 2)], "k bigint, et timestamp_ntz, a bigint, b bigint")
    spine = spark.createDataFrame([(1, t(12))], "k bigint, ts timestamp_ntz")
    out = asof_join(spine, src, spine_time="ts", event_time="et", keys=["k"], prefix="f").collect()[0]
    assert (out["f__a"], out["f__b"]) == (None, 2)


def test_keyless_and_composite_keys(spark):
    src = spark.createDataFrame(
        [("a", "x", t(10), 1), ("a", "X", t(10, 30), 2), ("b", "x", t(9), 3)], "k1 string, k2 string, et timestamp_ntz, v bigint"
    )
    spine = spark.createDataFrame([("a", "x", t(11)), ("a", "x ", t(11))], "k1 string, k2 string, ts timestamp_ntz")
    composite = asof_join(spine, src, spine_time="ts", event_time="et", keys=["k1", "k2"], features=["v"], prefix="f")
    assert sorted((r["k2"], r["f__v"]) for r in composite.collect()) == [("x", 1), ("x ", None)]
    keyless = asof_join(spine, src.select("et", "v"), spine_time="ts", event_time="et", prefix="m")
    assert [r["m__v"] for r in keyless.collect()] == [2, 2]
