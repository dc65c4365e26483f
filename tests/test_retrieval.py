"""Reference checks, naming, spine intake and time-column inference, all before any job runs."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chronofeat import Entity, Feature, FeatureView, OnDemandView, Source, get_historical_features
from chronofeat.plans.retrieval import FeatureRefError, parse_feature_refs
from chronofeat.sources.parquet import SchemaMismatch, map_columns, read_source
from chronofeat.sources.spine import SpineError, infer_event_time, spine_intake

T0 = datetime(2024, 1, 1, 12)


@pytest.fixture(scope="module")
def views(spark):
    a = spark.createDataFrame([(1, T0, 0.5, 7)], "id bigint, et timestamp_ntz, rate double, n bigint")
    b = spark.createDataFrame([(1, T0, 0.25)], "id bigint, et timestamp_ntz, rate double")
    va = FeatureView("a", [Entity("thing", join_key="id")], [Feature("rate"), Feature("n", "int")],
                     Source(event_time="et", frame=lambda s: a), ttl=timedelta(days=1))
    vb = FeatureView("b", [Entity("thing", join_key="id")], [Feature("rate")], Source(event_time="et", frame=lambda s: b))
    return va, vb


@pytest.fixture(scope="module")
def spine(spark):
    return spark.createDataFrame([(1, T0 + timedelta(hours=1), "x")], "id bigint, event_timestamp timestamp_ntz, note string")


@pytest.mark.parametrize("ref", ["a", "a:rate:x", ":rate", "a:", "zzz:rate", "a:missing"])
def test_bad_references_fail_early(views, ref):
    with pytest.raises(FeatureRefError):
        parse_feature_refs([ref], {v.name: v for v in views})


def test_full_names_keep_same_named_features_apart(spark, views, spine):
    out = get_historical_features(spark, spine, list(views), ["a:rate", "b:rate"])
    assert out.columns == ["event_timestamp", "id", "note", "a__rate", "b__rate"]
    assert out.collect()[0][3:] == (0.5, 0.25)


def test_short_names_and_collisions(spark, views, spine):
    out = get_historical_features(spark, spine, list(views), ["a:rate", "a:n"], full_feature_names=False)
    assert out.columns == ["event_timestamp", "id", "note", "rate", "n"]
    assert dict(out.dtypes)["n"] == "int"
    with pytest.raises(FeatureRefError):
        get_historical_features(spark, spine, list(views), ["a:rate", "b:rate"], full_feature_names=False)
    clash = spine.withColumnRenamed("note", "rate")
    with pytest.raises(FeatureRefError):
        get_historical_features(spark, clash, list(views), ["a:rate"], full_feature_names=False)


def test_on_demand_view_reads_unrequested_features(spark, views, spine):
    odv = OnDemandView("od", ["a"], {"double_rate": lambda c: c("a:rate") * 2, "has_note": lambda c: c("note").isNotNull()})
    out = get_historical_features(spark, spine, list(views), ["od:double_rate", "od:has_note"], on_demand=[odv])
    assert out.columns == ["event_timestamp", "id", "note", "od__double_rate", "od__has_note"]
    assert out.collect()[0][3:] == (1.0, True)


def test_spine_intake_kinds(spark):
    pdf = pd.DataFrame({"id": [1, 2], "event_timestamp": pd.to_datetime(["2024-01-01 10:00", "2024-01-01 11:00"])})
    df = spine_intake(spark, pdf)
    assert dict(df.dtypes) == {"id": "bigint", "event_timestamp": "timestamp_ntz"}
    assert df.collect()[0]["event_timestamp"] == datetime(2024, 1, 1, 10)
    assert spine_intake(spark, df) is df
    with pytest.raises(SpineError):
        spine_intake(spark, [(1, T0)])


def test_infer_event_time(spark):
    base = spark.createDataFrame([(1, T0, T0)], "id bigint, event_timestamp timestamp_ntz, other timestamp")
    assert infer_event_time(base.schema) == "event_timestamp"
    one = base.drop("event_timestamp")
    assert infer_event_time(one.schema) == "other"
    with pytest.raises(SpineError):
        infer_event_time(base.withColumnRenamed("event_timestamp", "Event_Timestamp").schema)
    with pytest.raises(SpineError):
        infer_event_time(base.select("id", F.lit("2024-01-01").alias("d"), F.current_date().alias("day")).schema)


def test_field_mapping_swaps_and_checks(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a bigint, b bigint, c bigint")
    swapped = map_columns(df, {"a": "b", "b": "a"})
    assert swapped.columns == ["b", "a", "c"] and swapped.collect()[0] == (1, 2, 3)
    with pytest.raises(ValueError):
        map_columns(df, {"x": "missing"})


def test_declared_schema_is_checked(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, T0)], "id int, et timestamp_ntz").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, Source(path, "et", columns={"id": "bigint", "et": "timestamp_ntz"}))
    with pytest.raises(SchemaMismatch):
        read_source(spark, Source(path, "et", columns={"id": "int", "missing": "double"}))
    assert read_source(spark, Source(path, "et", columns={"id": "int", "et": "timestamp_ntz"})).count() == 1


def test_on_demand_feature_as_pandas_udf(spark, views, spine):
    import pandas as pd

    @F.pandas_udf("double")
    def squared(rate: pd.Series) -> pd.Series:
        return rate * rate

    odv = OnDemandView("od", ["a"], {"rate_sq": lambda c: squared(c("a:rate"))})
    out = get_historical_features(spark, spine, list(views), ["a:rate", "od:rate_sq"], on_demand=[odv])
    assert out.collect()[0]["od__rate_sq"] == 0.25


def test_spine_given_as_sql_text(spark, views, spine):
    spine.createOrReplaceTempView("spine_for_sql")
    out = get_historical_features(spark, "SELECT id, event_timestamp FROM spine_for_sql", list(views), ["b:rate"])
    assert out.columns == ["event_timestamp", "id", "b__rate"] and out.collect()[0]["b__rate"] == 0.25
    with pytest.raises(SpineError):
        spine_intake(spark, "   ")
