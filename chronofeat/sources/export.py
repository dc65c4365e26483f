"""Deliver a training set as a Parquet folder or as Arrow record batches, never via one machine.

The Parquet write uses Spark's commit protocol: task files are committed by the job commit and the
folder gets its ``_SUCCESS`` marker only after every task finished, so a reader that checks the
marker never takes part of a run for a finished result. Arrow consumers get the rows batch by
batch on the executors through ``mapInArrow``.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Optional

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def write_training_set(df: DataFrame, folder: str) -> str:
    """Write ``df`` to a new Parquet folder (never overwriting one) and return the folder."""
    spark = df.sparkSession
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    df.write.mode("errorifexists").parquet(folder)
    return folder


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when the folder carries the completion marker of a finished write."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{SUCCESS_MARKER}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Read a finished training-set folder; an unfinished one is refused."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} has no completion marker; the write did not finish")
    return spark.read.parquet(folder)


def map_arrow_batches(
    df: DataFrame,
    fn: Optional[Callable[[Iterator["object"]], Iterable["object"]]] = None,
    schema=None,
) -> DataFrame:
    """Hand the rows to ``fn`` as ``pyarrow.RecordBatch`` iterators, one per task.

    ``fn`` defaults to passing batches through unchanged, which gives the same rows and types as
    ``df``. The batches never leave the executors unless ``fn`` sends them somewhere.
    """

    def passthrough(batches):
        yield from batches

    return df.mapInArrow(fn or passthrough, schema or df.schema)
