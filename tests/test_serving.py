"""Refreshing many views in one call, and lookups by feature reference."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from chronofeat.plans.retrieval import FeatureRefError
from chronofeat.plans.serving import get_online_features, refresh_online_views, view_store
from chronofeat.specs import Entity, Feature, FeatureView, Source

D = datetime(2024, 1, 1)
DAY = timedelta(days=1)
ROWS = [(1, D, D, 1.0), (1, D + 4 * DAY, D, 2.0), (2, D + DAY, None, 3.0), (2, D + 8 * DAY, D, 4.0), (None, D, D, 5.0)]


def view(name, frame, ttl=None, online=True):
    source = Source(event_time="et", created_time="c", frame=frame)
    return FeatureView(name, [Entity("user", "k")], [Feature("v", "int"), Feature("w")], source, ttl=ttl, online=online)


def history(spark):
    return spark.createDataFrame([(*r, str(r[3])) for r in ROWS], "k bigint, et timestamp_ntz, c timestamp_ntz, v double, w string")


def broken(spark):
    raise OSError("the source cannot be reached")


@pytest.fixture
def requests(spark):
    return spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None), (14, 1)], "id bigint, k bigint")


def test_a_refresh_that_stopped_between_views_goes_on(spark, tmp_path, requests):
    one, two, off = view("one", history), view("two", history, ttl=2 * DAY), view("off", broken, online=False)
    root = str(tmp_path)
    first = refresh_online_views(spark, root, [one, two, off], D + 3 * DAY)
    assert sorted(first) == ["one", "two"]
    with pytest.raises(OSError):
        refresh_online_views(spark, root, [replace(two, source=Source(event_time="et", created_time="c", frame=broken)), one], D + 9 * DAY)
    assert [len(view_store(spark, root, v).versions()) for v in (one, two)] == [2, 1]
    for _ in range(2):
        ends = {n: v.window_end for n, v in refresh_online_views(spark, root, [one, two, off], D + 9 * DAY).items()}
    assert ends == dict.fromkeys(["one", "two"], "2024-01-10 00:00:00.000000")
    assert [len(view_store(spark, root, v).versions()) for v in (one, two)] == [2, 2]
    got = get_online_features(spark, root, requests, [one, two, off], ["two:v", "one:w", "two:w"], event_times={"two": "since"})
    assert got.columns == ["id", "k", "since", "two__v", "two__w", "one__w"]
    rows = {tuple(r) for r in got.collect()}
    newest = {1: (D + 4 * DAY, 2, "2.0", "2.0"), 2: (D + 8 * DAY, 4, "4.0", "4.0")}
    assert rows == {(i, k, *newest.get(k, (None,) * 4)) for i, k in [(10, 1), (11, 2), (12, 3), (13, None), (14, 1)]}


@pytest.mark.parametrize("refs", [["one"], ["one:"], ["nobody:v"], ["one:x"], ["off:v"], ["one:v", "two:v"]])
def test_bad_references_are_refused_before_any_job(spark, tmp_path, requests, refs):
    views = [view("one", broken), view("two", broken), view("off", broken, online=False)]
    with pytest.raises(FeatureRefError):
        get_online_features(spark, str(tmp_path), requests, views, refs, full_feature_names=False)


def test_names_that_collide_with_requests_are_refused(spark, tmp_path, requests):
    with pytest.raises(FeatureRefError):
        get_online_features(spark, str(tmp_path), requests.withColumnRenamed("id", "v"), [view("one", broken)], ["one:v"], full_feature_names=False)
    with pytest.raises(FeatureRefError):
        get_online_features(spark, str(tmp_path), requests.drop("k"), [view("one", broken)], ["one:v"])
