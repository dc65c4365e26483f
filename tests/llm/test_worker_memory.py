"""What Python workers hold once a task is over."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chronofeat.llm.frames import map_arrow
from chronofeat.llm.wordhash import words_of


def test_workers_return_freed_memory(spark):
    def run(batches):
        def held():
            with open("/proc/self/statm") as f:
                _, resident, shared = map(int, f.read().split()[:3])
            return (resident - shared) * 4096

        for _ in batches:
            np.ones(30 << 17)
            before = held()
            np.ones(28 << 17)
            yield pa.RecordBatch.from_arrays([pa.array([held() - before]), pa.array([pa.default_memory_pool().backend_name])], names=["more", "pool"])

    schema = StructType([StructField("more", LongType()), StructField("pool", StringType())])
    (row,) = map_arrow(spark.range(1).coalesce(1), run, schema).collect()
    assert row.more < 4 << 20
    assert row.pool == "system"


def test_hashing_keeps_one_table_for_all_lengths():
    tracemalloc.start()
    try:
        for size in (700_000, 2_200_000, 1_200_000):
            words_of(pa.array(["word " * (size // 5)]))
        assert tracemalloc.get_traced_memory()[0] < 60 << 20
    finally:
        tracemalloc.stop()


def test_words_hash_alike_in_texts_of_any_length():
    alone = words_of(pa.array(["amber"])).hashes[0]
    for size in (10, 70_000, 5_000_000):
        found = words_of(pa.array(["x" * size + " amber", "amber"])).hashes
        assert found[1] == found[2] == alone != found[0]
