"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures.

Every distinct shingle set is posted under the (coordinate, value) pairs of its signature, taken two at a
time: the coordinates form small groups, fewer than the coordinates that similar sets agree in, so such
sets agree twice in some group, while sets that only share a common passage seldom do. Similar sets even
meet in the rarest part of their postings: that prefix suffices, and the longest lists are skipped. Pairs
that agree in enough coordinates are confirmed on the full shingle sets.

Groups of copies may be huge, so pairs are never listed within a group. Equal sets are one node. Each
node is first confirmed against the best of its lists' hubs, the nodes whose values most others share:
the least edited copies, which the others resemble most. Only then are the lists that still hold several
components searched, in blocks. Of all pairs that agree in enough coordinates and whose sketches are close,
a block puts out only as many as join its components. Where one of these fails on the full sets, the list
is compared once more, and all pairs between components still apart are confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from chronofeat.llm.components import components
from chronofeat.llm.frames import add_columns, durable, durable_in_few_files, map_arrow
from chronofeat.llm.wordhash import mix, words_of

WIDTH = 5
COORDINATES = 24
#: 64-bit words of a set's parity sketch: every shingle flips one bit, so two sketches differ in at most
#: as many bits as the sets differ in shingles.
SKETCH = 16
#: How likely a pair just at the similarity threshold may be missed.
MISS = 1e-5
#: Nodes of a posting list that are compared with as many others at a time.
BLOCK = 512


def least_matches(percent: int) -> int:
    """The most coordinates one can ask for and still miss a pair at the threshold with chance ``MISS``."""
    p, missed = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        missed += comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if missed > MISS:
            return max(1, n)
    return COORDINATES


def coordinate_pairs(least: int) -> tuple[int, list[tuple[int, int]]]:
    """The number of groups of coordinates, fewer than ``least``, and all pairs of coordinates within one.

    Signatures that agree in ``least`` coordinates agree in at least ``least`` less that number of pairs.
    """
    size = next((n for n in range(2, COORDINATES + 1) if COORDINATES % n == 0 and COORDINATES // n < least), None)
    if size is None:
        raise ValueError("the similarity is too low for signatures of this length")
    starts = range(0, COORDINATES, size)
    return len(starts), [pair for start in starts for pair in combinations(range(start, start + size), 2)]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as the only one; without words, none.
    """
    words = words_of(texts, lower=True)
    counts = np.diff(words.first)
    at, hashes = words.windows(WIDTH)
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    hashes = np.concatenate([hashes, words.runs(words.first[short], words.first[short + 1])])
    owner = np.concatenate([np.searchsorted(words.first, at, side="right") - 1, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _node_ids(hashes: np.ndarray, begins: np.ndarray) -> pa.Array:
    sizes = np.diff(begins)
    filled = np.flatnonzero(sizes)
    node = np.zeros(len(sizes), dtype=np.uint64)
    if len(filled):
        total = np.add.reduceat(mix(hashes), begins[filled])
        node[filled] = mix(total ^ mix(sizes[filled].astype(np.uint64)))
    return pa.array(node.view(np.int64))


def _sketches(hashes: np.ndarray, begins: np.ndarray) -> pa.Array:
    bits = 64 * SKETCH
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    odd = np.bincount(owner * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=(len(begins) - 1) * bits) % 2
    words = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(begins)) * SKETCH, pa.int32()), pa.array(words))


def _profile(texts: pa.Array) -> list[pa.Array]:
    """Set size, a hash of the whole set, its MinHash signature and its parity sketch."""
    hashes, begins = shingle_sets(texts)
    sizes = np.diff(begins)
    filled = np.flatnonzero(sizes)
    signature = np.zeros((len(sizes), COORDINATES), dtype=np.uint32)
    if len(filled):
        starts = begins[filled]
        for i in range(COORDINATES):
            value = (hashes * np.uint64(2 * i + 3) + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
            signature[filled, i] = np.minimum.reduceat((value >> np.uint64(32)).astype(np.uint32), starts)
    offsets = pa.array(np.arange(len(sizes) + 1) * COORDINATES, pa.int32())
    values = pa.array(signature.reshape(-1).view(np.int32))
    return [pa.array(sizes, pa.int64()), _node_ids(hashes, begins), pa.ListArray.from_arrays(offsets, values), _sketches(hashes, begins)]


def _packed_sets(texts: pa.Array) -> list[pa.Array]:
    """A hash of the whole set, and the set itself as sorted 64-bit integers."""
    hashes, begins = shingle_sets(texts)
    return [_node_ids(hashes, begins), pa.array([hashes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)], pa.binary())]


def _matching(pairs: DataFrame, nodes: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) with ``n``, the coordinates they agree in, where there are at least ``least``."""
    one = nodes.select(F.col("node").alias("a"), F.col("signature").alias("x"))
    two = nodes.select(F.col("node").alias("b"), F.col("signature").alias("y"))
    equal = F.aggregate(F.zip_with("x", "y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    return pairs.join(one, "a").join(two, "b").select("a", "b", equal.alias("n")).where(F.col("n") >= least)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = _overlap(x, y)
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    schema = StructType([StructField("a", LongType()), StructField("b", LongType()), StructField("linked", BooleanType())])
    return map_arrow(pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y"), run, schema).where("linked").drop("linked")


def _posting_lists(nodes: DataFrame, least: int) -> DataFrame:
    """(node, weight, value) for the rarest postings of each node, as many as any similar pair must share one of.

    ``weight`` tells how many postings others have under the node's values.
    """
    groups, twos = coordinate_pairs(least)
    values = F.array(*(F.xxhash64(F.lit(i), F.lit(j), F.col("signature")[i], F.col("signature")[j]) for i, j in twos))
    postings = nodes.select("node", F.explode(values).alias("value"))
    lengths = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    listed = F.sort_array(F.collect_list(F.struct("n", "value"))).alias("p")
    shared = postings.join(lengths, "value").groupBy("node").agg(F.sum("n").alias("weight"), listed)
    # Values of a single node come first in the order, but nobody can be met there.
    room = F.greatest(F.size("p") - (least - groups) + 1, F.lit(0))
    return shared.select("node", "weight", F.explode(F.slice("p", 1, room)["value"]).alias("value"))


def _joining(component: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which pairs of components, best first, are needed to join all that the pairs connect (a spanning forest)."""
    ids, ends = np.unique(np.concatenate([component, other]), return_inverse=True)
    ends, left, chosen = ends.reshape(2, -1), np.arange(len(component)), []
    root = np.arange(len(ids))
    while len(left):
        # The best pair of each component always belongs to the forest.
        first = np.full(len(ids), len(component))
        np.minimum.at(first, ends.ravel(), np.tile(left, 2))
        picked = np.unique(first[first < len(component)])
        chosen.append(picked)
        for a, b in ends[:, np.searchsorted(left, picked)].T:
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        ends = root[ends]
        apart = ends[0] != ends[1]
        ends, left = ends[:, apart], left[apart]
    return np.concatenate(chosen) if chosen else left


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    """Common values of two sorted sets."""
    if len(x) > len(y):
        x, y = y, x
    return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())


def _links_within(members: DataFrame, nodes: DataFrame, least: int, percent: int, joining: bool = True) -> DataFrame:
    """Pairs (a, b) that join components within posting lists, each with its list's ``value``.

    ``members`` has (value, node, component). Lists are cut into blocks, and every two blocks of a list are one
    row of work, whatever its length. Pairs count that agree in ``least`` coordinates and whose sketches are
    close enough. With ``joining``, a row of work puts out only the closest pairs that it takes to join its
    components, so fewer than its nodes; otherwise all pairs.
    """
    parts = members.groupBy("value", "component").agg(F.count("*").alias("n")).groupBy("value")
    mixed = parts.agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"), F.count("*").alias("parts")).where("parts > 1")
    shape = nodes.select("node", F.col("n_shingles").alias("n"), "signature", "sketch")
    columns = ("node", "component", "n")
    lists = [*(F.collect_list(c).alias(c) for c in columns), *(F.flatten(F.collect_list(c)).alias(c) for c in ("signature", "sketch"))]
    names = [*columns, "signature", "sketch"]
    placed = members.join(mixed, "value").join(shape, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    blocks = placed.groupBy("value", "block", "blocks").agg(*lists)
    one = blocks.select("value", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"), F.struct(*names).alias("x"))
    two = blocks.select("value", "block", F.struct(*names).alias("y"))
    met = one.join(two, ["value", "block"]).select("value", *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "xy" for c in names))

    def compare(row: list) -> tuple[np.ndarray, np.ndarray]:
        (a, c, n, p, x), (b, d, m, q, y) = ([v.values.to_numpy() for v in side] for side in (row[: len(names)], row[len(names) :]))
        # Unsigned, since bits are counted in absolute values.
        x, y = (np.ascontiguousarray(s.view(np.uint64).reshape(-1, SKETCH).T) for s in (x, y))
        differ = np.zeros((len(a), len(b)), dtype=np.int64)
        for of_x, of_y in zip(x, y, strict=True):
            differ += np.bitwise_count(of_x[:, None] ^ of_y)
        close = (100 + percent) * differ <= (100 - percent) * (n[:, None] + m)
        i, j = np.nonzero(close & (c[:, None] != d))
        same = (p.reshape(-1, COORDINATES)[i] == q.reshape(-1, COORDINATES)[j]).sum(axis=1) >= least
        i, j = i[same], j[same]
        order = np.argsort(differ[i, j], kind="stable")
        i, j = i[order], j[order]
        if joining:
            forest = _joining(c[i], d[j])
            i, j = i[forest], j[forest]
        return a[i], b[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b = compare([column[row] for column in batch.columns[1:]])
                if len(a):
                    value = np.full(len(a), batch.column(0)[row].as_py())
                    yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (value, a, b)], names=["value", "a", "b"])

    return map_arrow(met, run, StructType([StructField(name, LongType()) for name in ("value", "a", "b")]))


def near_duplicates(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept, text_hash) of every row.

    Documents are linked if their sets of 5-word shingles have a Jaccard similarity of ``percent`` or
    more. ``component_id`` is the smallest key that links lead to, itself included, and that document is
    ``kept``. Texts that are null or have no words are linked with nothing. Repeated rows are reported as
    often as they occur. A null key is never kept for others: its component is named by the known keys.
    """
    least = least_matches(percent)
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    fields = [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("signature", ArrayType(IntegerType()))]
    fields.append(StructField("sketch", ArrayType(LongType())))
    rows = durable(add_columns(texts, "text", fields, _profile).drop("text"))
    nodes = durable(
        rows.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("key").alias("key"), *(F.any_value(c).alias(c) for c in ("n_shingles", "signature", "sketch")))
    )
    rows = rows.drop("signature", "sketch")
    lists = durable(_posting_lists(nodes, least))
    # Full sets are made again, only for the nodes that met another one, from one of their documents.
    met = nodes.join(lists.select("node").distinct(), "node", "left_semi").select("key").distinct()
    again = add_columns(texts.join(met, "key", "left_semi"), "text", fields[1:2] + [StructField("shingles", BinaryType())], _packed_sets)
    sets = durable(again.dropDuplicates(["node"]).select("node", "shingles"))

    hubs = lists.groupBy("value").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))
    pairs = lists.join(hubs, "value").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    best = _matching(pairs, nodes, least).groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    links = durable_in_few_files(_confirmed(best, sets, percent))

    def members(of: DataFrame) -> DataFrame:
        known = components(links)
        return durable_in_few_files(of.join(known, "node", "left").select("value", "node", F.coalesce("component", "node").alias("component")))

    # Most components are joined by the closest pairs between them. Where such a pair fails on the full sets,
    # others may still hold, so all pairs are confirmed that lie between components still apart.
    close = durable_in_few_files(_links_within(members(lists), nodes, least, percent))
    confirmed = durable_in_few_files(_confirmed(close.select("a", "b").distinct(), sets, percent))
    links = durable_in_few_files(links.union(confirmed))
    failed = close.join(confirmed, ["a", "b"], "left_anti").select("value").distinct()
    apart = members(lists.join(failed, "value", "left_semi"))
    rest = _links_within(apart, nodes, least, percent, joining=False)
    links = links.union(_confirmed(rest.select("a", "b").distinct(), sets, percent))

    named = nodes.select("node", "key").join(components(links), "node")
    smallest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    linked = named.join(smallest, "component").select("node", "component_id")
    alone = nodes.select("node", "key").join(linked, "node", "left").select("node", F.coalesce("component_id", "key").alias("component_id"))
    out = rows.join(alone, "node", "left").withColumn("component_id", F.coalesce("component_id", "key"))
    kept = F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    return out.select(F.col("key").alias(key_col), "n_shingles", "component_id", kept, "text_hash")


def keep_one(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; of repeated rows, one."""
    kept = near_duplicates(docs, key_col, text_col, percent).where("kept").select(F.col(key_col).alias("_key"), F.col("text_hash").alias("_hash"))
    marked = docs.withColumn("_hash", F.xxhash64(text_col))
    found = marked.join(kept.distinct(), marked["_hash"].eqNullSafe(kept["_hash"]) & marked[key_col].eqNullSafe(kept["_key"]), "left_semi")
    return found.dropDuplicates(["_hash", key_col]).drop("_hash")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 0.85."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, percent=85).drop("text_hash")
