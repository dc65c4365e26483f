"""Shards of nearly equal bytes, by Karmarkar-Karp differencing over indivisible groups.

Rows with equal text stay together. Their groups are hashed into a fixed number of cells, whose byte
sums are all that leaves the executors: a table of bounded size, however large the corpus. Differencing
then assigns the cells. It starts with one partial partition per cell, and again and again combines the
two of largest spread, the heaviest part of one with the lightest of the other.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chronofeat.llm.frames import durable, text_or_empty

#: Cells that groups are hashed into. More cells balance better; all of them fit a small table.
CELLS = 1 << 16


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each size, so that the shards' sums are nearly equal."""
    n = len(sizes)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    # A partial partition is its sums, ascending, less the smallest. Its slots are followed down a tree:
    # node -> (children, for each slot of the node the slot of each child).
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    first = np.zeros(shards, dtype=np.int64)
    sums: dict[int, np.ndarray] = {}
    joins: list[tuple[int, int, np.ndarray]] = []

    def take(size: int, node: int) -> np.ndarray:
        if node >= n:
            return sums.pop(node)
        alone = first.copy()
        alone[-1] = -size
        return alone

    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        total = take(*a) + take(*b)[::-1]
        order = np.argsort(total, kind="stable")
        total = total[order] - total[order[0]]
        node = n + len(joins)
        joins.append((a[1], b[1], order))
        sums[node] = total
        heapq.heappush(heap, (-int(total[-1]), node))
    shard_of_slot: dict[int, np.ndarray] = {heap[0][1]: np.arange(shards)}
    out = np.empty(n, dtype=np.int32)
    for node in range(n + len(joins) - 1, n - 1, -1):
        own = shard_of_slot.pop(node)
        a, b, order = joins[node - n]
        before = np.empty(shards, dtype=np.int64)
        before[order] = own  # shard of each slot before sorting
        for child, slots in ((a, before), (b, before[::-1])):
            if child >= n:
                shard_of_slot[child] = slots
            else:
                out[child] = slots[-1]
    if not joins:
        out[0] = shards - 1
    return out


def shard_by_bytes(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """(key, size, text_crc32, shard, slot) of every row; equal texts share a shard.

    ``size`` is the text's UTF-8 bytes plus 1, so null and empty texts count too. Slots number each
    shard's rows from 0 without gaps. Repeated rows each get a slot. An empty input gives no rows.
    """
    spark, text = docs.sparkSession, text_or_empty(text_col)
    rows = durable(
        docs.select(
            F.col(key_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
        ).withColumn("part", F.spark_partition_id())
    )
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").toPandas()
    placed = spark.createDataFrame(
        list(zip(cells["cell"].tolist(), difference(cells["size"].to_numpy(), shards).tolist(), strict=True)), "cell int, shard int"
    )
    placed_rows = rows.join(F.broadcast(placed), "cell")
    # Rows are numbered inside each (part, shard); earlier parts' counts give where a part begins.
    counts = placed_rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    within = Window.partitionBy("shard", "part").orderBy(key_col, "text_crc32")
    return (
        placed_rows.withColumn("place", F.row_number().over(within) - 1)
        .join(begins, ["shard", "part"])
        .select(key_col, "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
