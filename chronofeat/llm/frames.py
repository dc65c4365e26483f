"""Helpers shared by the corpus operators: Arrow column functions, checkpoints, text sizes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from chronofeat.workspace import shared_root

#: Text bytes that one call of a column function sees, apart from single longer texts.
SLICE_BYTES = 1 << 20
#: Rows in a file of a condensed table, where that makes at least as many files as there are cores.
FILE_ROWS = 1 << 18
#: Workers live on between tasks. These settings make them return what a task has freed, which they would otherwise hold.
WORKER_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_MMAP_THRESHOLD_": str(4 << 20), "MALLOC_TRIM_THRESHOLD_": str(4 << 20)}


def package_for_workers(spark: SparkSession) -> None:
    """Let Python workers find this package where the driver program found it, and return memory they have freed.

    On a cluster without that folder, the package comes as usual, by ``--py-files`` or installed. Settings of
    the session (``spark.executorEnv``) come first.
    """
    own, known = str(Path(__file__).parents[2]), spark.sparkContext.environment
    if own not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [known.get("PYTHONPATH"), own]))
    for name, value in WORKER_MEMORY.items():
        known.setdefault(name, value)


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``mapInArrow`` for functions of this package."""
    package_for_workers(df.sparkSession)
    return df.mapInArrow(run, schema)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string array into runs of at most ``most`` bytes (a longer single text stands alone)."""
    start = size = 0
    lengths = pc.binary_length(texts).fill_null(0).to_pylist()
    for i, n in enumerate(lengths):
        if size and size + n > most:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if len(lengths) > start:
        yield texts.slice(start)


def add_columns(
    df: DataFrame, text_col: str, fields: list[StructField], compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """Append columns that ``compute`` derives from one string column, a slice of rows at a time.

    Input columns with the name of a new one are replaced. Nulls reach ``compute`` as empty texts.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    source = df.select(*(F.col(f"`{f.name}`") for f in kept), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column(len(kept))):
                rows = batch.slice(start, len(part))
                start += len(part)
                made = compute(part)
                yield pa.RecordBatch.from_arrays(rows.columns[:-1] + made, names=[f.name for f in [*kept, *fields]])

    return map_arrow(source, run, StructType([*kept, *fields]))


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there.

    Lost executors then cost no recomputation, and what was decided once (row order, partition
    numbers) stays as it is.
    """
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def durable_in_few_files(df: DataFrame) -> DataFrame:
    """``durable`` for tables of few narrow rows, however many tasks it takes to make them.

    All tasks make their rows and hold them on the executors' disks; then few write them. Each file would cost
    a task in every later step, and on file systems without native calls for file modes also a process that
    the executor starts, which counts with all of the executor's memory for a moment.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        return durable(held.coalesce(max(held.count() // FILE_ROWS, df.sparkSession.sparkContext.defaultParallelism)))
    finally:
        held.unpersist()


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
