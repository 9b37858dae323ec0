"""Queries that fit models on the sold order lines in a warehouse directory."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.periods import month_start
from orderloom.models.forecast import forecast_sales
from orderloom.models.loss_risk import score_lines, train_loss_model
from orderloom.models.margin import fit_margin_regression
from orderloom.reports.markets import to_line_sales
from orderloom.reports.views import sold_lines
from orderloom.sources.tables import output_store
from orderloom.warehouse.tables import Warehouse

LOSS_MODEL = "loss_model"


def forecast_market_sales(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Fit each market's trend and seasonality to its monthly sales, and forecast the coming months."""
    return forecast_sales(
        to_line_sales(sold_lines(Warehouse.open(spark, data_dir))), months
    )


def fit_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount for each subcategory and estimate the break-even discount."""
    return fit_margin_regression(sold_lines(Warehouse.open(spark, data_dir)))


def predict_loss_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_year: int = 2014,
) -> DataFrame:
    """Train the loss model on lines ordered before `from_year`, save it, and score the remaining lines.

    The store's `loss_model` mark points to the latest model directory. Earlier models are retained alongside it.
    """
    lines = sold_lines(Warehouse.open(spark, data_dir), with_line_id=True)
    in_scoring_period = F.col("order_date") >= month_start(from_year)
    with output_store(spark, output_dir).change() as txn:
        model_dir = txn.marks[LOSS_MODEL] = f"{LOSS_MODEL}/{uuid.uuid4().hex}"
        train_loss_model(lines.filter(~in_scoring_period)).save(
            f"{txn.root}/{model_dir}"
        )
    return score_lines(
        PipelineModel.load(f"{txn.root}/{model_dir}"), lines.filter(in_scoring_period)
    )
