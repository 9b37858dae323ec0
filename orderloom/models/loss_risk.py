"""Classifier that predicts whether an order line loses money, using features available at the time of sale."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

NUM_HASHED_FEATURES = 4096
# The penalty has the weight of this many order lines, so it stabilizes small samples and barely affects large ones.
REGULARIZATION_WEIGHT = 5.0

# A refund reverses the sale's profit, so a discount reduces its loss. Refunds therefore get separate discount features.
_IS_REFUND = "coalesce(sale_amt < 0, quantity < 0, false)"
_DISCOUNT_DEPTH = "round(least(greatest(coalesce(discount, 0), 0), 1), 3)"
_FEATURES = {
    "refund": _IS_REFUND,
    "sale_depth": f"IF({_IS_REFUND}, 0, {_DISCOUNT_DEPTH})",
    "refund_depth": f"IF({_IS_REFUND}, {_DISCOUNT_DEPTH}, 0)",
    "discount_level": f"concat_ws(':', {_IS_REFUND}, round(discount, 3))",
    "category": "category",
    "subcategory": "subcategory",
    "ship_mode": "ship_mode",
    "segment": "segment",
    "market": "market",
}


def _select_features(lines: DataFrame, *extra_exprs: str) -> DataFrame:
    return lines.selectExpr(
        *extra_exprs, *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    )


def train_loss_model(lines: DataFrame) -> PipelineModel:
    """Fit a logistic regression on all order lines with a non-null profit.

    Lines with the same features and label are first aggregated into one weighted row. This yields the same model
    while the solver iterates over distinct combinations only. Features are hashed, so null and unseen values need
    no vocabulary and the model has a fixed size.
    """
    labelled = _select_features(
        lines.filter("profit IS NOT NULL"), "double(profit < 0) AS label"
    )
    # One featureless row of weight 0.5 per class keeps the fit defined for single-class or empty input.
    prior = lines.sparkSession.sql(
        "VALUES (0D, 0.5D), (1D, 0.5D) AS prior (label, lines)"
    )
    weighted_df = labelled.groupBy(*labelled.columns).agg(
        F.expr("double(count(*)) AS lines")
    )
    weighted_df = materialize(
        weighted_df.unionByName(prior, allowMissingColumns=True), "cells"
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    reg_param = REGULARIZATION_WEIGHT / weighted_df.agg(F.sum("lines")).first()[0]
    regression = LogisticRegression(
        family="binomial", weightCol="lines", regParam=reg_param, maxIter=50, tol=1e-3
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def score_lines(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Return each line's id, actual is_loss label (null if profit is null) and predicted loss_probability."""
    scored = model.transform(_select_features(lines, "id", "profit < 0 AS is_loss"))
    return scored.select(
        "id", "is_loss", vector_to_array("probability")[1].alias("loss_probability")
    )
