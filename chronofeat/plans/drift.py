"""How far the distribution of features has moved, one time span at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def feature_values(df: DataFrame, view: str, features: Sequence[str], span: Column) -> DataFrame:
    """(feature, span, value) of every row whose ``span`` is not null; NaN counts as missing."""
    made = [F.struct(F.lit(f"{view}__{f}").alias("feature"), F.nullif(F.col(f).cast("double"), F.lit(float("nan"))).alias("value")) for f in features]
    return df.select(span.alias("span"), *features).where("span IS NOT NULL").select("span", F.inline(F.array(*made)))


def distribution_shift(values: DataFrame, spans: int, folder: str) -> DataFrame:
    """(feature, span, n_rows, missing_share, distance) for each span from 1 to ``spans`` that has rows.

    ``values`` comes from :func:`feature_values`; span 0 is the baseline. ``distance`` is the greatest
    difference between the cumulative shares of the span's and the baseline's values (Kolmogorov-Smirnov),
    exact, and null if either has no values.

    Equal values are counted before they are shuffled. The counts are then stored in ``folder`` in value order,
    so that every task adds up its own range and starts from the totals of the ranges before it. No task
    holds a whole feature, however many distinct values it has.
    """
    spark, numbers = values.sparkSession, range(spans + 1)
    names = [f"n{i}" for i in numbers]
    counts = values.groupBy("feature", "value").agg(*(F.count_if(F.col("span") == i).alias(n) for i, n in zip(numbers, names)))
    ranges = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    ranges.write.parquet(folder)
    stored = spark.read.schema(ranges.schema).parquet(folder)
    known = stored.where("value IS NOT NULL")

    # One row for each range and feature in it: at most as many as shuffle partitions and features together.
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = known.groupBy("feature", "part").agg(*(F.sum(n).alias(n) for n in names))
    begins = sums.select("feature", "part", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"begin_{n}") for n in names))
    totals = stored.groupBy("feature").agg(
        *(F.sum(n).alias(f"rows_{n}") for n in names), *(F.sum(F.when(F.col("value").isNotNull(), F.col(n))).alias(f"all_{n}") for n in names)
    )
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = known.select("feature", "part", *(F.sum(n).over(upto).alias(n) for n in names))
    placed = summed.join(F.broadcast(begins), ["feature", "part"]).join(F.broadcast(totals), "feature")

    def share(n: str) -> Column:
        return F.try_divide(F.col(n) + F.col(f"begin_{n}"), F.col(f"all_{n}"))

    furthest = placed.groupBy("feature").agg(*(F.max(F.abs(share(n) - share("n0"))).alias(f"distance_{n}") for n in names[1:]))
    rows = [
        F.struct(
            F.lit(i).alias("span"),
            F.col(f"rows_{n}").alias("n_rows"),
            F.try_divide(F.col(f"rows_{n}") - F.coalesce(f"all_{n}", F.lit(0)), F.col(f"rows_{n}")).alias("missing_share"),
            F.col(f"distance_{n}").alias("distance"),
        )
        for i, n in zip(numbers[1:], names[1:])
    ]
    return totals.join(furthest, "feature", "left").select("feature", F.inline(F.array(*rows))).where("n_rows > 0")
