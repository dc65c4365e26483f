"""A compacted history serves the same versions, is stable, and reads only the dates that are needed."""

import random
from datetime import datetime, timedelta

from chronofeat.plans.history import compact_history, compacted_source, history_store
from chronofeat.plans.retrieval import get_historical_features
from chronofeat.specs import Entity, Feature, FeatureView, Source
from tests.frames import normalize

D = datetime(2024, 1, 1)
SCHEMA = "k bigint, et timestamp_ntz, c timestamp_ntz, v double"


def made_rows(seed, n):
    rng = random.Random(seed)
    hours = [None, *(D + timedelta(hours=h) for h in range(0, 240, 5)), datetime(1970, 1, 1)]
    # The value follows from the times, so that full ties are equal rows.
    return [(k, t, c, float(hash((k, t, c)) % 97)) for k, t, c in ((rng.choice([None, 1, 2, 2, 2, 3]), rng.choice(hours), rng.choice([None, D, D + timedelta(days=9)])) for _ in range(n))]


def test_retrieval_agrees_before_and_after(spark, tmp_path):
    old, new = (spark.createDataFrame(made_rows(i, 400), SCHEMA) for i in (1, 2))
    store = history_store(spark, str(tmp_path), ["k"], "et", "c")
    compact_history(store, old)
    earlier = store.read(1)
    compact_history(store, new.withColumn("arrived", new.c))
    spine = spark.createDataFrame([(k, D + timedelta(hours=h)) for k in (1, 2, 3, None) for h in range(-3, 300, 7)], "k bigint, event_timestamp timestamp_ntz")

    def training(source, ttl):
        view = FeatureView("s", [Entity("k")], [Feature("v")], source, ttl=ttl)
        return normalize(tuple(r) for r in get_historical_features(spark, spine, [view], ["s:v"]).collect())

    both = Source(event_time="et", created_time="c", frame=lambda s: old.union(new))
    for ttl in (None, timedelta(hours=30)):
        assert training(compacted_source(store), ttl) == training(both, ttl)
    assert earlier.count() > 0  # the version before is still there


def test_compacting_again_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame(made_rows(3, 500), SCHEMA)
    store = history_store(spark, str(tmp_path), ["k"], "et", "c")
    results = []
    for more in ([rows], [rows], []):
        compact_history(store, *more)
        results.append(normalize(tuple(r) for r in store.read().collect()))
    assert results[0] == results[1] == results[2]
    assert store.read().groupBy("k", "et").count().where("count > 1").count() == 0


def test_short_time_ranges_read_few_dates(spark, tmp_path):
    store = history_store(spark, str(tmp_path), ["k"], "et", "c")
    compact_history(store, spark.createDataFrame(made_rows(4, 500), SCHEMA))
    spine = spark.createDataFrame([(2, D + timedelta(days=5, hours=1))], "k bigint, event_timestamp timestamp_ntz")
    view = FeatureView("s", [Entity("k")], [Feature("v")], compacted_source(store), ttl=timedelta(hours=30))
    result = get_historical_features(spark, spine, [view], ["s:v"])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "event_date#" in plan and "2024-01-04" in plan.split("PartitionFilters")[1] and "2024-01-06" in plan.split("PartitionFilters")[1]
    assert result.first()[2] is not None
