"""Approximate nearest neighbours by largest inner product, on a graph built by NN-descent.

Distinct vectors are the nodes; each keeps its smallest row ids, so a vector that fills a third of the
table is one node. The first graph compares vectors that random projections put side by side. Every
round then joins each node's neighbours with each other, those that it has and those that have it: two
neighbours of one node are likely near. Rounds go on until few links change, however large the table. A
search starts from a query's own neighbours and keeps opening the best nodes it has found, all queries
at once, until none of them has an unopened one among its best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from chronofeat.llm.frames import durable, map_arrow
from chronofeat.llm.wordhash import mix

_EDGES = StructType([StructField("node", LongType()), StructField("other", LongType()), StructField("score", DoubleType())])


@dataclass(frozen=True)
class Graph:
    """Size and effort: neighbours per node (and as many reversed ones), rows compared at once, projections.

    One projection alone leaves blocks without links between them, which descent cannot join, so it takes two
    or more. Rounds of descent end when less than the share ``settled`` of all links is new.
    """

    degree: int = 32
    block: int = 4096
    projections: int = 6
    settled: float = 0.02
    beam: int = 144
    opened: int = 48


def _number_type(rows: DataFrame, vector_col: str) -> type:
    return np.float32 if rows.schema[vector_col].dataType.elementType.typeName() == "float" else np.float64


def _usable(rows: DataFrame, id_col: str, vector_col: str, most: int | None = None) -> DataFrame:
    """(node, ids, vector, coarse) of the usable vectors, equal ones of a batch together, with up to ``most`` ids."""
    kind = _number_type(rows, vector_col)
    schema = StructType([StructField("node", LongType()), StructField("ids", ArrayType(LongType())), StructField("vector", BinaryType()), StructField("coarse", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[int]] = {}
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i is None or not v.is_valid or v.values.null_count:
                    continue
                x = v.values.to_numpy(zero_copy_only=False).astype(kind) + kind(0)  # no negative zeros
                if len(x) and np.isfinite(x).all() and x.any():
                    found.setdefault(x.tobytes(), []).append(i)
            names = []
            for raw in found:
                words = np.frombuffer(raw.ljust(-(-len(raw) // 8) * 8, b"\0"), dtype=np.uint64)
                names.append(int(mix(np.bitwise_xor.reduce(mix(words + mix(np.arange(1, len(words) + 1, dtype=np.uint64)))).reshape(1)).view(np.int64)[0]))
            ids = [sorted(x)[:most] for x in found.values()]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(list(found), pa.binary()), pa.array([_coarse(np.frombuffer(raw, dtype=kind)) for raw in found], pa.binary())], names=schema.names)

    return map_arrow(rows.select(id_col, vector_col), run, schema)


def _nodes(rows: DataFrame, id_col: str, vector_col: str, top: int) -> DataFrame:
    """(node, ids, vector, coarse): distinct usable vectors with their ``top + 1`` smallest row ids."""
    parts = _usable(rows, id_col, vector_col, top + 1)
    ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, top + 1)
    return parts.groupBy("node").agg(ids.alias("ids"), F.any_value("vector").alias("vector"), F.any_value("coarse").alias("coarse"))


def _matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), dtype=kind).reshape(len(vectors), -1)


def _coarse(x: np.ndarray) -> bytes:
    """A vector in one byte a component after its scale. The graph needs no more; answers are scored anew."""
    scale = np.float32(np.abs(x).max() / 127)
    return scale.tobytes() + np.rint(x / max(scale, np.finfo(np.float32).tiny)).astype(np.int8).tobytes()


def _coarse_matrix(vectors: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(vectors.to_pylist()), dtype=np.uint8).reshape(len(vectors), -1)
    return raw[:, :4].copy().view(np.float32) * raw[:, 4:].view(np.int8)


def _coarse_parts(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scales and whole numbers of coarse vectors.

    Sums of products of such numbers are exact up to 1,000 components. So a pair scores the same wherever it is
    met, and links among near copies don't change from round to round by rounding.
    """
    raw = np.frombuffer(b"".join(vectors.to_pylist()), dtype=np.uint8).reshape(len(vectors), -1)
    return raw[:, :4].copy().view(np.float32).ravel().astype(np.float64), raw[:, 4:].view(np.int8).astype(np.float32)


def _best(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` highest-scored edges of each node. Each edge comes once."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other"))
    return edges.withColumn("rank", rank).where(F.col("rank") <= degree).drop("rank")


def _first_graph(nodes: DataFrame, graph: Graph) -> DataFrame:
    """Edges among nodes that stand close together in the order of some random projection's signs.

    Quantiles cut each order into blocks of about ``graph.block`` nodes, however many partitions there are. Nodes
    of equal signs are shuffled anew for each projection, so a large group of near copies is cut elsewhere each time.
    """
    names = [f"p{seed}" for seed in range(graph.projections)]
    pieces = max(1, round(nodes.count() / graph.block))

    def places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        name, x = batch.column(0).to_numpy().view(np.uint64), _coarse_matrix(batch.column(1))
        for seed in range(graph.projections):
            planes = np.random.default_rng(seed).standard_normal((x.shape[1], 24))
            signs = ((x @ planes > 0) << np.arange(24)[::-1]).sum(axis=1)
            yield (signs << 39) + (mix(name + np.uint64(seed + 1)) >> np.uint64(25)).astype(np.int64)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(p) for p in places(batch)], names=names)

    cuts = [[] for _ in names]
    if pieces > 1:
        ordered = map_arrow(nodes.select("node", "coarse"), order, StructType([StructField(c, LongType()) for c in names]))
        cuts = ordered.approxQuantile(names, [i / pieces for i in range(1, pieces)], 0.05 / pieces)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for seed, place in enumerate(places(batch)):
                    block = seed * pieces + np.searchsorted(cuts[seed], place)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block, pa.int64())], names=["node", "coarse", "block"])

    def compare(part: pa.Table) -> pa.Table:
        name, (scale, x) = part["node"].to_numpy(), _coarse_parts(part["coarse"])
        k = min(graph.degree, len(name) - 1)
        out = [pa.table([pa.array([], f) for f in (pa.int64(), pa.int64(), pa.float64())], names=_EDGES.names)]
        for at in range(0, len(name) if k else 0, 512):  # few rows at a time keep the score table small
            score = (x[at : at + 512] @ x.T) * (scale[at : at + 512, None] * scale)
            own = np.arange(len(score))
            score[own, at + own] = -np.inf
            near = np.argpartition(score, len(name) - k, axis=1)[:, len(name) - k :]
            values = np.take_along_axis(score, near, axis=1).astype(np.float64)
            columns = np.repeat(name[at : at + 512], k), name[near].ravel(), values.ravel()
            out.append(pa.table([pa.array(c) for c in columns], names=_EDGES.names))
        return pa.concat_tables(out)

    schema = StructType([*nodes.select("node", "coarse").schema.fields, StructField("block", LongType())])
    dealt = map_arrow(nodes.select("node", "coarse"), deal, schema)
    found = dealt.groupBy("block").applyInArrow(compare, _EDGES)
    return found.repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"))


def _reversed(edges: DataFrame, degree: int) -> DataFrame:
    """Each node's ``degree`` best links from others, turned around. Many may link to one that is very long."""
    return _best(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "score", "new"), degree)


def _neighbours_of_neighbours(edges: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    """``edges`` and the pairs of neighbours of one node that score better than what they have.

    Pairs of two old neighbours were compared in an earlier round, so one of them has to be new.
    """
    worst = edges.groupBy("node").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(float("-inf")).alias("worst"))
    ends = nodes.select("node", "coarse").join(worst, "node").withColumnRenamed("node", "other")
    around = edges.union(_reversed(edges, degree)).select("node", "other", "new").join(ends, "other").groupBy("node")
    lists = around.agg(F.collect_list(F.struct("other", "worst", "coarse", "new")).alias("near"), F.max("new").alias("new")).where("new").select("near")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(0)
            ends = near.offsets.to_numpy() - near.offsets[0].as_py()
            flat = near.flatten()
            name, least, (scale, x) = flat.field(0).to_numpy(), flat.field(1).to_numpy(), _coarse_parts(flat.field(2))
            new = flat.field(3).to_numpy(zero_copy_only=False)
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                score = (x[a:b] @ x[a:b].T) * (scale[a:b, None] * scale[a:b])
                fresh = new[a:b, None] | new[a:b]
                i, j = np.nonzero((score > least[a:b, None]) & fresh & (name[a:b, None] != name[a:b]))
                out.append((name[a + i], name[a + j], score[i, j]))
            if out:
                # One pair turns up around many nodes; rounding may differ, so keep one score each.
                one, two, score = (np.concatenate(c) for c in zip(*out, strict=True))
                _, first = np.unique(mix(one.view(np.uint64)) + two.view(np.uint64), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(c[first]) for c in (one, two, score)], names=_EDGES.names)

    found = map_arrow(lists, run, _EDGES).withColumn("new", F.lit(True))
    known = edges.withColumn("new", F.lit(False)).union(found)
    return known.repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new"))


def _scored(pairs: DataFrame, nodes: DataFrame, kind: type | None = None) -> DataFrame:
    """Inner products of (node, other): coarse ones, or with a number type, exact ones in double precision."""
    column = "vector" if kind else "coarse"
    one = nodes.select("node", F.col(column).alias("x"))
    two = nodes.select(F.col("node").alias("other"), F.col(column).alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (_matrix(v, kind).astype(np.float64) if kind else _coarse_matrix(v) for v in batch.columns[2:])
                score = np.einsum("ij,ij->i", x, y).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(score)], names=_EDGES.names)

    return map_arrow(pairs.join(one, "node").join(two, "other").select("node", "other", "x", "y"), run, _EDGES)


def nearest(rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", top: int = 20, graph: Graph = Graph()) -> DataFrame:
    """(query_id, rank, id, score): for each of ``queries`` (a column of ids) the ``top`` nearest rows found.

    Every usable row is indexed. Vectors that are null, empty, zero, or hold null or non-finite values
    take no part, as queries neither. All vectors must have one length. Ties go to the smaller id, and a
    query's own row is no neighbour of itself.
    """
    if graph.projections < 2:
        raise ValueError("the first graph needs at least two projections")
    kind = _number_type(rows, vector_col)
    nodes = durable(_nodes(rows, id_col, vector_col, top))
    edges = durable(_best(_first_graph(nodes, graph).withColumn("new", F.lit(True)), graph.degree))
    while (edges.agg(F.avg(F.col("new").cast("int"))).first()[0] or 0) > graph.settled:
        edges = durable(_best(_neighbours_of_neighbours(edges, nodes, graph.degree), graph.degree))

    asked = rows.select(F.col(id_col).alias("query_id"), vector_col).join(queries.select(F.col(id_col).alias("query_id")).distinct(), "query_id", "left_semi")
    asked = durable(_usable(asked, "query_id", vector_col).select("node", F.explode("ids").alias("query_id")))
    own = asked.select("node").distinct()
    links = durable(edges.union(_reversed(edges, graph.degree)).select("node", "other").distinct())
    start = links.join(own, "node", "left_semi").union(own.select("node", F.col("node").alias("other")))
    found = durable(_scored(start, nodes).withColumn("open", F.col("node") == F.col("other")))
    order = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    while True:
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= graph.beam)
        turn = F.row_number().over(Window.partitionBy("node", "open").orderBy("rank"))
        ranked = durable(ranked.withColumn("next", ~F.col("open") & (turn <= graph.opened)))
        frontier = ranked.where("next").select("node", F.col("other").alias("via"))
        if frontier.isEmpty():
            break
        reached = frontier.join(links.select(F.col("node").alias("via"), "other"), "via").select("node", "other").distinct()
        new = _scored(reached.join(ranked.select("node", "other"), ["node", "other"], "left_anti"), nodes)
        found = ranked.select("node", "other", "score", (F.col("open") | F.col("next")).alias("open")).union(new.withColumn("open", F.lit(False)))
    exact = _scored(ranked.select("node", "other"), nodes, kind)
    members = exact.join(nodes.select(F.col("node").alias("other"), "ids"), "other").select("node", "score", F.explode("ids").alias(id_col))
    best = Window.partitionBy("node").orderBy(F.desc("score"), id_col)
    lists = members.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top + 1).groupBy("node")
    lists = lists.agg(F.array_sort(F.collect_list(F.struct("rank", id_col, "score"))).alias("near"))
    near = asked.join(lists, "node").select("query_id", F.filter("near", lambda x: x[id_col] != F.col("query_id")).alias("near"))
    return near.select("query_id", F.posexplode(F.slice("near", 1, top)).alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("x")[id_col].alias(id_col), F.col("x")["score"].alias("score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by id, among all."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 20 = 0").select("vec_id"))
