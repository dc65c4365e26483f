"""Training-set export: a folder is readable only when complete; Arrow batches carry the same rows."""

import os
from datetime import datetime

import pytest

from chronofeat.sources.export import is_complete, map_arrow_batches, read_training_set, write_training_set


def test_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), 0.5, None), (1, datetime(2024, 1, 1), 0.5, None), (2, None, float("nan"), "x")],
        "k bigint, t timestamp_ntz, v float, s string",
    ).repartition(3)
    folder = str(tmp_path / "out")
    write_training_set(df, folder)
    assert is_complete(spark, folder)
    back = read_training_set(spark, folder)
    assert back.dtypes == df.dtypes
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    arrow = map_arrow_batches(back)
    assert arrow.dtypes == df.dtypes
    assert arrow.count() == 3
    with pytest.raises(Exception):
        write_training_set(df, folder)


def test_unfinished_folder_is_refused(spark, tmp_path):
    folder = tmp_path / "partial"
    os.makedirs(folder)
    spark.range(3).write.parquet(str(folder / "part"))
    with pytest.raises(FileNotFoundError):
        read_training_set(spark, str(folder))


def test_arrow_batches_reach_a_function_on_executors(spark):
    import pyarrow as pa

    def count_rows(batches):
        n = sum(b.num_rows for b in batches)
        yield pa.RecordBatch.from_pydict({"n": [n]})

    df = spark.range(100).repartition(4)
    assert map_arrow_batches(df, count_rows, "n long").groupBy().sum("n").collect()[0][0] == 100
