"""Learn from a training set how likely an outcome is, and score new rows by the same features.

A logistic regression over quantile bins: each feature's bin has a weight of its own, and so has a missing
value, so nulls, NaN and values out of range need no repair. Bins and weights come from the training rows only.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, QuantileDiscretizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from chronofeat.functions.time import quote

#: Scores stay this far from 0 and 1, so the log loss of a wrong one is finite.
MARGIN = 1e-6


def fit_outcome(
    rows: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str] = (), *, bins: int = 16, width: int = 4096, penalty: float = 0.003
) -> PipelineModel:
    """A model of ``label`` (0 or 1; other rows are left out) that can be saved and loaded as it is.

    ``width`` is the number of weights that bins and categories are hashed to, so no list of categories is
    kept. Raises ``ValueError`` if no row has a label.
    """
    known = rows.where(F.col(label).isin(0, 1))
    if known.isEmpty():
        raise ValueError(f"no row has a {label!r} of 0 or 1")
    plain, binned = [f"_value_{c}" for c in numeric], [f"_bin_{c}" for c in numeric]
    doubles = (f"coalesce(CAST({quote(c)} AS DOUBLE), DOUBLE('NaN')) AS {quote(v)}" for c, v in zip(numeric, plain, strict=True))
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(doubles)} FROM __THIS__"),
        QuantileDiscretizer(inputCols=plain, outputCols=binned, numBuckets=bins, handleInvalid="keep"),
        FeatureHasher(inputCols=[*binned, *categorical], categoricalCols=[*binned, *categorical], numFeatures=width, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol=label, probabilityCol="_probability", regParam=penalty, standardization=False),
    ]
    return Pipeline(stages=stages).fit(known)


def score_outcome(model: PipelineModel, rows: DataFrame, out: str = "score") -> DataFrame:
    """``rows`` with the probability that their outcome is 1, strictly between 0 and 1 and never null."""
    chance = vector_to_array("_probability")[1]
    return model.transform(rows).select(*rows.columns, F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias(out))


def log_loss(scored: DataFrame, label: str, rate: float, score: str = "score") -> DataFrame:
    """One row: labelled rows, mean log loss of the scores, and that of always predicting ``rate``."""

    def loss(p):
        return F.avg(-F.when(F.col(label) == 1, F.log(p)).otherwise(F.log(1 - p)))

    known = scored.where(F.col(label).isin(0, 1))
    return known.agg(F.count("*").alias("rows"), loss(F.col(score)).alias("log_loss"), loss(F.lit(rate)).alias("log_loss_of_rate"))
