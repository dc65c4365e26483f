"""Connected components against a plain search, on chains, stars, rings and random graphs."""

import random

import pytest

from chronofeat.llm.components import components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [] if start in found else [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


def shuffled_chain(n, seed):
    names = random.Random(seed).sample(range(-5 * n, 5 * n), n)
    return list(zip(names, names[1:]))


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (None, 2), (3, None)],
        [(0, i) for i in range(1, 50)],
        [(99, i) for i in range(50)],
        [(i, i + 1) for i in range(60)],
        shuffled_chain(70, seed=1) + [(1000, 1001), (1001, 1000), (1000, 1001)],
        [(i, (i + 1) % 40) for i in range(40)],
        [tuple(random.Random(i).sample(range(150), 2)) for i in range(90)],
    ],
    ids=["none", "odd", "star", "star of the largest", "chain", "shuffled chain", "ring", "random"],
)
def test_components_equal_a_plain_search(spark, links):
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(links)


def test_many_tasks_leave_few_files(spark):
    held = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    links = shuffled_chain(50, seed=3)
    try:
        for key, value in held.items():
            spark.conf.set(key, value)
        found = components(spark.createDataFrame(links, "a long, b long"))
        assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert {r.node: r.component for r in found.collect()} == smallest_reachable(links)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
