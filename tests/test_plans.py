"""Physical plan shape: pushdown, one sweep window and no join, no single-partition sweep."""

import contextlib
import io

from chronofeat.jobs import clickstream, rides, training
from chronofeat.plans.retrieval import get_historical_features
from tests.conftest import data_dir


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_keyed_sweep_has_no_shuffle_join_and_pushes_time_bounds(spark):
    text = formatted(clickstream.purchase_recent_activity(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    assert "Window" in text
    # Both bounds of the spine's reach arrive at the scan as literals.
    assert "GreaterThanOrEqual(ts,2023-12-31T12:" in text
    assert "LessThanOrEqual(ts,2024-01-" in text


def test_lazy_bounds_stay_subqueries(spark):
    from chronofeat.jobs.clickstream import activity_view, purchases

    folder = data_dir("sf0.01")
    df = get_historical_features(spark, purchases(spark, folder), [activity_view(folder)], ["activity:value"], prune=True)
    assert "GreaterThanOrEqual(ts,ScalarSubquery" in formatted(df)


def test_scan_reads_only_needed_columns(spark):
    text = formatted(training.asof_join_ttl(spark, data_dir("sf0.01")))
    spine_schemas = [l for l in text.splitlines() if "ReadSchema" in l and "request_context" in l]
    assert not spine_schemas
    assert "GreaterThanOrEqual(event_timestamp,2024-" in text


def test_keyless_sweep_is_partitioned_by_time_bucket(spark):
    folder = data_dir("sf0.01")
    spine = rides.order_spine(spark, folder).select("order_id", "event_timestamp")
    df = get_historical_features(spark, spine, [rides.market(folder, ttl=None)], ["market:weather"])
    text = formatted(df)
    sweep_exchanges = [l for l in text.splitlines() if "Arguments: hashpartitioning(_b" in l]
    assert sweep_exchanges
    assert "LessThanOrEqual(event_timestamp,2025-" in text
