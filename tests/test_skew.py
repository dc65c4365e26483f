"""Hot keys: found, bounded, swept in time buckets, and the result is unchanged."""

import contextlib
import io
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from chronofeat.operators.asof import asof_join, hot_keys

BASE = datetime(2024, 5, 1)


def _history(spark, n_hot=3000, n_cold=40):
    # Key 7 holds most rows (a fleet account); keys 100.. hold one row each.
    hot = spark.range(n_hot).select(
        F.lit(7).cast("bigint").alias("k"),
        (F.lit(BASE).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("et"),
        F.col("id").cast("double").alias("v"),
    )
    cold = spark.range(100, 100 + n_cold).select(
        F.col("id").alias("k"), F.lit(BASE).cast("timestamp_ntz").alias("et"), F.col("id").cast("double").alias("v")
    )
    return hot.union(cold)


def test_hot_keys_are_cut_into_fair_shares(spark):
    hist = _history(spark).select(F.col("k").alias("_k0"), F.col("et").alias("_t"))
    ntz = TimestampNTZType()
    rows = hot_keys(hist, ["_k0"], ntz).collect()
    assert [r["_k0"] for r in rows] == [7]
    # 3,040 rows over 8 partitions: a fair share is 380 rows, so key 7 is cut into 8 buckets.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(rows[0]["_cuts"]) == parts - 1
    assert len(hot_keys(hist, ["_k0"], ntz, max_group_rows=1).collect()) == 41


def _largest_share(joined):
    """Rows of the fullest sweep task over all rows, counted on the join's own partitions."""
    sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    return max(r["count"] for r in sizes) / sum(r["count"] for r in sizes)


def test_null_keys_are_spread_and_match_nothing(spark):
    spine = spark.range(8000).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"), F.lit(BASE + timedelta(days=1)).cast("timestamp_ntz").alias("ts"), "id"
    )
    out = asof_join(spine, _history(spark), spine_time="ts", event_time="et", keys=["k"], features=["v"], prefix="f")
    assert out.count() == 8000
    assert out.where("k IS NULL AND f__v IS NOT NULL").count() == 0
    assert _largest_share(out) < 0.3


def test_a_burst_is_cut_by_rows_not_by_time(spark):
    # Half of the key's rows fall within one hour of a year.
    burst = spark.range(20000).select(
        F.lit(7).cast("bigint").alias("_k0"),
        (
            F.lit(BASE).cast("timestamp_ntz")
            + F.make_dt_interval(
                mins=F.when(F.col("id") % 2 == 0, F.col("id") * 26).otherwise(0).cast("int"),
                secs=F.when(F.col("id") % 2 == 1, F.col("id") * 0.18).otherwise(0).cast("decimal(18,6)"),
            )
        ).alias("_t"),
    )
    cuts = hot_keys(burst, ["_k0"], TimestampNTZType()).collect()[0]["_cuts"]
    us = F.unix_micros(F.col("_t").cast("timestamp"))
    place = sum((F.when(us >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    sizes = [r["count"] for r in burst.groupBy(place.alias("b")).count().collect()]
    assert max(sizes) < 2 * 20000 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hot_key_is_bucketed_and_correct(spark):
    hist = _history(spark)
    spine = spark.range(0, 3000, 7).select(
        F.lit(7).cast("bigint").alias("k"),
        (F.lit(BASE).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"), secs=F.lit(30))).alias("ts"),
        F.col("id").alias("i"),
    ).union(spark.range(100, 140).select(F.col("id").alias("k"), F.lit(BASE + timedelta(days=1)).cast("timestamp_ntz").alias("ts"), F.col("id").alias("i")))
    out = asof_join(spine, hist, spine_time="ts", event_time="et", keys=["k"], features=["v"],
                    bucket=timedelta(hours=1), prefix="f")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain("formatted")
    assert "BroadcastHashJoin" in buf.getvalue()
    got = {(r["k"], r["i"]): r["f__v"] for r in out.collect()}
    for (k, i), v in got.items():
        assert v == (float(i) if k == 7 else float(k))


def test_outlying_default_times_do_not_widen_buckets(spark):
    hist = _history(spark)
    default = spark.createDataFrame([(7, datetime(1970, 1, 1), 0.0)], "k bigint, et timestamp_ntz, v double")
    rows = hot_keys(
        hist.union(default).select(F.col("k").alias("_k0"), F.col("et").alias("_t")), ["_k0"], TimestampNTZType()
    ).collect()
    # The 1970 row costs no bucket of its own: all cuts lie among the real rows.
    assert min(rows[0]["_cuts"]) > BASE.timestamp() * 1e6 - 24 * 3600 * 1_000_000
