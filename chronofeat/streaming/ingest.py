"""Keep latest-value snapshots current from streams, with exactly-once effects across restarts.

Three patterns, all Structured Streaming with progress in a checkpoint folder:

* :func:`stream_into_snapshot` -- ``foreachBatch`` merges each micro-batch newest-wins into the
  versioned snapshot store and records the batch id with the version it wrote. A batch that is
  replayed after a crash (written but not yet committed to the checkpoint) is recognised by that id
  and skipped, so no row takes effect twice. Newest-wins makes late and replayed rows harmless, so
  no watermark is needed and the state is the snapshot itself.
* :func:`stream_entity_state` -- a streaming aggregation per key (count, last arrival, newest
  version via ``max_by``) kept in the state store; updated keys are written as snapshot versions.
* :func:`stream_enrich` -- a stream-static left join against a fixed snapshot, appended to a
  Parquet folder through the file sink, whose commit log makes every input row appear exactly once.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from chronofeat.functions.ordering import newest_key, tie_key
from chronofeat.plans.snapshot import SnapshotStore, lookup


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: Optional[int] = None
) -> DataFrame:
    """Read Parquet at ``path`` as a stream with a fixed schema.

    A file stream watches a folder; when ``path`` is a single file, its folder is watched with a
    filter on the file name, so other files there are ignored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run(writer, available_now: bool = True, timeout_s: Optional[float] = None):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def stream_into_snapshot(
    stream: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    *,
    available_now: bool = True,
    query_name: Optional[str] = None,
    output_mode: str = "append",
    keep: Optional[int] = None,
):
    """Merge every micro-batch of ``stream`` into ``store`` and write a version per batch.

    Aggregated streams come in ``output_mode`` "update": rows that changed replace equally new ones. Rows are aligned to the snapshot columns by name; other columns are not stored. With
    ``available_now`` the call processes all available input and returns once it is done. ``keep`` is how many
    versions to leave; older ones that this stream wrote are removed after each batch.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        last = store.latest()
        if last is not None and last.batch_id is not None and last.batch_id >= batch_id:
            return
        store.merge(batch, batch_id=batch_id)
        if keep:
            store.expire(keep)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _run(writer, available_now)


def entity_state(stream: DataFrame, keys: Sequence[str], event_time: str, created_time: Optional[str], arrival: str, values: Sequence[str]) -> DataFrame:
    """Streaming aggregation per key: rows received, last arrival and the newest version.

    Rows with a null key are dropped; rows with a null event time count as received but never
    become the newest version. The result columns are keys, ``n_received``, ``last_{arrival}`` and
    the newest version's ``event_time``, ``created_time`` and ``values``.
    """
    keys = list(keys)
    s = stream
    for k in keys:
        s = s.where(F.col(k).isNotNull())
    cols = [event_time, *([created_time] if created_time else []), *values]
    row = F.struct(*[F.col(c) for c in cols])
    order = F.when(
        F.col(event_time).isNotNull(),
        newest_key(F.col(event_time), F.col(created_time) if created_time else None, tie=tie_key([F.col(v) for v in values], [s.schema[v].dataType for v in values])),
    )
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_received"),
        F.max(arrival).alias(f"last_{arrival}"),
        F.max_by(row, order).alias("_r"),
    )
    return agg.select(*keys, "n_received", f"last_{arrival}", *[F.col("_r").getField(c).alias(c) for c in cols])


def stream_entity_state(
    state: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    *,
    available_now: bool = True,
):
    """Write the updated keys of a streaming aggregation into ``store`` after every micro-batch.

    The aggregate rows are authoritative for their keys, so each batch replaces those keys in the
    snapshot; a replayed batch id is skipped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        last = store.latest()
        if last is not None and last.batch_id is not None and last.batch_id >= batch_id:
            return
        if last is None and store.schema is None:
            store.schema = batch.schema
        stored = store.read()
        kept = stored.join(batch.select(*store.keys), store.keys, "left_anti")
        store.write(kept.unionByName(batch), batch_id=batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_enrich(
    requests: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output: str,
    checkpoint: str,
    *,
    available_now: bool = True,
):
    """Append each request with the snapshot's columns for its keys to the Parquet folder ``output``."""
    enriched = lookup(requests, snapshot, keys, columns)
    writer = enriched.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)
