"""Data-quality building blocks: row validation with quarantine, profiles and audits."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

CLEAN = "clean"
QUARANTINE = "quarantine"


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else null (null conditions pass)."""
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def write_validated(df: DataFrame, rules: Sequence[tuple[str, Column]], folder: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into a clean and a quarantined table under ``folder``, in one scan and one write.

    Returns both as stored. Clean rows have the input's columns only; quarantined rows also have the
    ``reason``. Together they equal the input as multisets, and either table may be empty.
    """
    tagged = df.withColumn("reason", first_failure(rules)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    # The reason names folders, so the stored files hold nothing but the input's columns.
    tagged.write.mode("errorifexists").partitionBy("outcome", "reason").parquet(folder)
    stored = df.sparkSession.read.schema(tagged.schema).parquet(folder)
    clean = stored.where(F.col("outcome") == CLEAN).select(*df.columns)
    return clean, stored.where(F.col("outcome") == QUARANTINE).select(*df.columns, "reason")


def out_of_range(col: Column, low=None, high=None) -> Column:
    """True when a value is NaN or outside ``[low, high]``; null values pass."""
    c = col.cast("double")
    cond = F.isnan(c)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return cond


def profile_columns(df: DataFrame, specs: Sequence[tuple[str, object, object]]) -> DataFrame:
    """One row per column: n_rows, n_null, n_nan, n_out_of_range, min/max/mean over real values.

    ``specs`` lists (column, low, high); NaN is neither in nor out of range. Computed in a single
    aggregation pass over ``df`` and then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, low, high in specs:
        v = F.col(name).cast("double")
        real = F.when(~F.isnan(v), v)
        oor = F.lit(False)
        if low is not None:
            oor = oor | (v < F.lit(low))
        if high is not None:
            oor = oor | (v > F.lit(high))
        aggs += [
            F.count_if(F.col(name).isNull()).alias(f"{name}__n_null"),
            F.count_if(F.isnan(v)).alias(f"{name}__n_nan"),
            F.count_if(~F.isnan(v) & oor).alias(f"{name}__n_oor"),
            F.min(real).alias(f"{name}__min"),
            F.max(real).alias(f"{name}__max"),
            F.avg(real).alias(f"{name}__mean"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"{name}__n_null").alias("n_null"),
            F.col(f"{name}__n_nan").alias("n_nan"),
            F.col(f"{name}__n_oor").alias("n_out_of_range"),
            F.col(f"{name}__min").alias("min_value"),
            F.col(f"{name}__max").alias("max_value"),
            F.col(f"{name}__mean").alias("mean_value"),
        )
        for name, _, _ in specs
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
