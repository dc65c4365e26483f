"""The sweep equals a brute-force as-of join on random small histories.

Times are drawn from a few hours' range with many exact collisions, and bucket widths as small as
a few minutes; with ``max_group_rows=0`` every key is treated as hot, so versions routinely come
from earlier buckets through the seeds.
"""

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from chronofeat.operators.asof import asof_join, asof_match
from chronofeat.operators.bounds import time_range_filter

BASE = datetime(2024, 3, 1)
SRC_SCHEMA = "k bigint, et timestamp_ntz, c timestamp_ntz, v double"
SPINE_SCHEMA = "rid bigint, k bigint, ts timestamp_ntz"

def maybe(strategy):
    return st.one_of(st.none(), strategy)


minutes = st.integers(min_value=0, max_value=240).map(lambda m: BASE + timedelta(minutes=m))
value = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32), st.sampled_from([1.0, 2.0]))
source_rows = st.lists(st.tuples(maybe(st.integers(1, 3)), maybe(minutes), maybe(minutes), value), max_size=25)
spine_rows = st.lists(st.tuples(maybe(st.integers(1, 4)), maybe(minutes)), min_size=1, max_size=12)


def _key(v):
    # Sort order of values: null lowest, NaN highest.
    if v is None:
        return (0, 0.0)
    if v != v:
        return (2, 0.0)
    return (1, v)


def brute_force(spine, source, ttl, known_only=False):
    out = {}
    for rid, k, ts in spine:
        best = None
        if k is not None and ts is not None:
            for sk, et, c, v in source:
                if sk != k or et is None or et > ts:
                    continue
                if ttl and et < ts - ttl:
                    continue
                if known_only and c is not None and c > ts:
                    continue
                rank = (et, (0, BASE) if c is None else (1, c), _key(v))
                if best is None or rank > best[0]:
                    best = (rank, v)
        out[rid] = best[1] if best else None
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a != a or b != b:
        return a != a and b != b
    return abs(a - b) < 1e-6


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    source=source_rows,
    spine=spine_rows,
    ttl=st.sampled_from([None, timedelta(minutes=30), timedelta(hours=2)]),
    bucket=st.sampled_from([timedelta(minutes=7), timedelta(hours=1), timedelta(days=1)]),
    max_group_rows=st.sampled_from([0, None]),
)
def test_sweep_matches_brute_force(spark, source, spine, ttl, bucket, max_group_rows):
    spine = [(i, k, ts) for i, (k, ts) in enumerate(spine)]
    src = spark.createDataFrame(source, SRC_SCHEMA)
    sp = spark.createDataFrame(spine, SPINE_SCHEMA)
    out = asof_join(sp, src, spine_time="ts", event_time="et", keys=["k"], created_time="c", features=["v"],
                    ttl=ttl, bucket=bucket, prefix="f", max_group_rows=max_group_rows)
    got = {r["rid"]: r["f__v"] for r in out.collect()}
    want = brute_force(spine, source, ttl)
    assert len(got) == len(spine)
    assert all(same(got[i], want[i]) for i in want), (got, want)

    # Pruning the history to the spine's reach never changes the result.
    pruned = time_range_filter(src, "et", sp, "ts", ttl)
    again = asof_join(sp, pruned, spine_time="ts", event_time="et", keys=["k"], created_time="c", features=["v"],
                      ttl=ttl, bucket=bucket, prune=False, prefix="f", max_group_rows=max_group_rows)
    assert all(same(r["f__v"], want[r["rid"]]) for r in again.collect())


@pytest.mark.parametrize(
    "keyed, ttl, bucket, max_group_rows",
    [(True, None, None, None), (True, timedelta(minutes=30), timedelta(minutes=7), 0), (False, timedelta(hours=2), None, 0)],
)
def test_versions_written_later_do_not_count(spark, keyed, ttl, bucket, max_group_rows):
    rng = random.Random(3)

    def at(missing):
        return None if rng.random() < missing else BASE + timedelta(minutes=rng.randrange(240))

    # A keyless view sees every row as one group.
    source = [(rng.choice([None, 1, 2, 3]) if keyed else 1, at(0.1), at(0.2), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(200)]
    spine = [(i, rng.choice([None, 1, 2, 3, 4]) if keyed else 1, at(0.1)) for i in range(150)]
    out = asof_match(spark.createDataFrame(spine, SPINE_SCHEMA), spark.createDataFrame(source, SRC_SCHEMA), spine_time="ts",
                     event_time="et", keys=["k"] if keyed else [], created_time="c", features=["v"], ttl=ttl, bucket=bucket,
                     max_group_rows=max_group_rows, known_only=True)
    want = brute_force(spine, source, ttl, known_only=True)
    got = {r["rid"]: r["_version"] and r["_version"]["f"]["v"] for r in out.collect()}
    assert len(got) == len(spine)
    assert all(same(got[i], want[i]) for i in want)
