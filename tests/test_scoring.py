"""Outcome scores: better than the base rate, always defined, and blind to the labels of scored rows."""

import json
import random
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chronofeat.jobs import training
from chronofeat.plans.scoring import fit_outcome, log_loss, score_outcome
from chronofeat.workspace import shared_root

SCHEMA = "x double, n bigint, w string, y int"


def _rows(seed, n):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        x, w = rng.random(), rng.choice(["sun", "rain", None])
        x = rng.choice([x] * 18 + [None, float("nan")])
        chance = 0.5 if x is None or x != x else 0.1 + 0.7 * x + 0.1 * (w == "sun")
        out.append((x, rng.choice([1, 2, None]), w, rng.choice([int(rng.random() < chance)] * 30 + [None])))
    return out


def test_scores_beat_the_rate_and_survive_saving(spark, tmp_path):
    model = fit_outcome(spark.createDataFrame(_rows(1, 3000), SCHEMA), "y", ["x", "n"], ["w"])
    model.save(str(tmp_path / "model"))
    odd = [(1e300, -5, "hail", None), (float("inf"), None, None, 0), (None, None, None, 7)]
    later = spark.createDataFrame(_rows(2, 1500) + odd, SCHEMA)
    scored = score_outcome(PipelineModel.load(str(tmp_path / "model")), later).cache()
    assert scored.count() == 1503 and scored.where("score > 0 AND score < 1").count() == 1503
    report = log_loss(scored, "y", 0.5).first()
    assert report["log_loss"] < 0.95 * report["log_loss_of_rate"]
    blind = score_outcome(model, later.withColumn("y", F.lit(None).cast("int")))
    assert sorted(r.score for r in blind.collect()) == sorted(r.score for r in scored.collect())
    with pytest.raises(ValueError):
        fit_outcome(later.where("y IS NULL"), "y", ["x"])


def test_order_scores_report_their_loss(spark, sf001):
    reports = Path(shared_root(spark)).glob
    before = set(reports("chronofeat/order_success-*/report/part-*.json"))
    scored = training.order_success_scores(spark, sf001)
    expected = spark.read.parquet(f"{sf001}/order_spine.parquet").where("event_timestamp >= '2025-06-01'").count()
    assert scored.count() == expected == scored.where("score > 0 AND score < 1").count()
    (new,) = set(reports("chronofeat/order_success-*/report/part-*.json")) - before
    report = json.loads(new.read_text())
    assert report["log_loss"] < 0.98 * report["log_loss_of_rate"]
