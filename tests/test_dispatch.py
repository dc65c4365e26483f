"""Driver activity depends on the past alone; a dominant driver's offers spread over tasks."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from chronofeat.jobs.dispatch import driver_activity, driver_activity_view
from chronofeat.plans.retrieval import get_historical_features, get_historical_versions, task_balance
from chronofeat.specs import Entity, Feature, FeatureView, Source

D = datetime(2025, 2, 1)


def events(spark, kind, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 2, None]), D + timedelta(hours=rng.randint(0, 700)), rng.choice([0, 1, None])) for i in range(300)]
    name, outcome = {"order": ("order_id", "order_is_success"), "offer": ("offer_id", "offer_accepted")}[kind]
    return spark.createDataFrame(rows + rows[:20], f"{name} bigint, driver_id bigint, event_timestamp timestamp_ntz, {outcome} int")


def test_activity_depends_on_the_past_alone(spark, tmp_path):
    orders, offers = events(spark, "order", 1), events(spark, "offer", 2)
    whole = driver_activity(orders, offers)
    now = D + timedelta(days=12)
    past = [df.where(F.col("event_timestamp") < F.lit(now)) for df in (orders, offers)]
    upto = F.col("event_timestamp") <= F.lit(now)
    rows = sorted(map(tuple, whole.where(upto).collect()))
    assert rows == sorted(map(tuple, driver_activity(*past).where(upto).collect())) and len(rows) > 15
    whole.write.parquet(str(tmp_path / "source"))
    spine = spark.createDataFrame([(1, now + timedelta(hours=5))], "driver_id bigint, event_timestamp timestamp_ntz")
    view = driver_activity_view(str(tmp_path / "source"))
    got = get_historical_features(spark, spine, [view], ["driver_activity:n_orders", "driver_activity:acc_rate"]).first()
    row = next(r for r in rows if r[:2] == (1, now))
    assert tuple(got)[2:] == (row[2], row[5])


def test_a_dominant_key_and_rows_without_key_spread_over_tasks(spark, tmp_path):
    n = 20_000
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    time = (F.lit(D) + F.make_dt_interval(hours=(F.col("id") % 900).cast("int"))).cast("timestamp_ntz")
    spine = spark.range(n).select("id", key.alias("k"), time.alias("event_timestamp"))
    source = Source(event_time="event_timestamp", frame=lambda s: s.range(5000).select((F.col("id") % 500).alias("k"), time.alias("event_timestamp"), F.col("id").alias("v")))
    view = FeatureView("stats", [Entity("k")], [Feature("v")], source)
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        get_historical_versions(spark, spine, [view], tasks=True).write.parquet(str(tmp_path / "rows"))
    finally:
        for c, v in before.items():
            spark.conf.set(c, v)
    done = spark.read.parquet(str(tmp_path / "rows"))
    report = task_balance(done, [view]).first()
    assert (report["view"], report.tasks, report.rows) == ("stats", 16, n) and report.times_mean < 2.5
    assert done.where("k = 7").select("stats__task").distinct().count() >= 5  # a third of 16 fair shares
    assert done.where("k IS NULL").select("stats__task").distinct().count() >= 8
