"""Nearest vectors: recall against brute force from a poor first graph, a vector near to all, and odd tables."""

import numpy as np

from chronofeat.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"
POOR = neighbours.Graph(degree=16, block=40, projections=2, beam=80)


def _recall(spark, x, graph, top=10):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA)
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0").select("vec_id"), top=top, graph=graph).toPandas()
    found = 0
    for q, near in got.groupby("query_id"):
        score = x.astype(np.float64) @ x[q].astype(np.float64)
        best = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:top]
        found += len(set(best) & set(near.vec_id))
        assert np.allclose(near.sort_values("rank").score, score[near.sort_values("rank").vec_id])
    return found / (top * len(range(0, len(x), 20)))


def test_descent_mends_a_poor_first_graph(spark):
    x = np.random.default_rng(1).standard_normal((2000, 8)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert _recall(spark, x, POOR) >= 0.9


def test_a_vector_near_to_all_keeps_few_reversed_links(spark):
    rows = [(1000 + i, 7, float(i), True) for i in range(500)] + [(7, 1000, 1.0, True)]
    edges = spark.createDataFrame(rows, "node long, other long, score double, new boolean")
    back = neighbours._reversed(edges, 5).collect()
    assert sorted((r.node, r.other) for r in back) == [(7, 1495 + i) for i in range(5)] + [(1000, 7)]


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(0, None), (20, [0.0, 0.0]), (None, [1.0, 0.0])], [(0, [1.0, 0.0])]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert neighbours.nearest(df, df.select("vec_id")).count() == 0


def test_first_graph_does_not_depend_on_the_number_of_partitions(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 8))
    x[:200] = x[0] + 0.05 * x[:200]  # a large group of near copies
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA)
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # A share of 1 ends descent before its first round, and a beam of 10 opens little more than the first links.
        graph = neighbours.Graph(degree=10, settled=1.0, beam=10, opened=1)
        got = neighbours.nearest(df, df.where("vec_id % 20 = 0").select("vec_id"), top=5, graph=graph).toPandas()
        edges = neighbours._first_graph(neighbours._nodes(df, "vec_id", "embedding", 5), graph)
        assert edges.count() == 400 * 10
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    score = x.astype(np.float32).astype(np.float64) @ x.astype(np.float32).astype(np.float64).T
    np.fill_diagonal(score, -np.inf)
    found = sum(len(set(np.argsort(-score[q])[:5]) & set(near.vec_id)) for q, near in got.groupby("query_id"))
    assert found >= 0.95 * 5 * 20
