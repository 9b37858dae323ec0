from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderloom.models.forecast import forecast_sales
from orderloom.models.loss_risk import score_lines
from orderloom.models.margin import fit_margin_regression
from orderloom.models.queries import LOSS_MODEL, predict_loss_lines
from orderloom.reports.duckdb_sql import SOLD_LINES_CTE
from orderloom.reports.views import sold_lines
from orderloom.warehouse.tables import Warehouse
from tests.builders import make_df
from tests.compare import query_duckdb_rows, collect_sorted_rows

MONTHLY_SALES_SCHEMA = (
    "market string, order_year int, order_month int, total_sales double"
)


def test_forecast_matches_least_squares_fit_with_missing_months_as_zero(spark):
    months = np.arange(2011 * 12 + 4, 2011 * 12 + 35)
    sales = np.random.default_rng(1).integers(-50, 500, len(months)) * (months % 5 != 0)
    rows = [(None, t // 12, t % 12 + 1, float(y)) for t, y in zip(months, sales) if y]
    rows += [("bounds", t // 12, t % 12 + 1, None) for t in months[[0, -1]]]

    def build_design_matrix(month_indices):
        return np.column_stack(
            [month_indices - months[0], np.eye(12)[month_indices % 12]]
        )

    coefficients = np.linalg.lstsq(build_design_matrix(months), sales)[0]
    future_months = months[-1] + np.arange(1, 13)
    forecast_df = (
        forecast_sales(make_df(spark, rows, MONTHLY_SALES_SCHEMA))
        .filter("market IS NULL")
        .drop("market")
    )
    expected = np.column_stack(
        [
            future_months // 12,
            future_months % 12 + 1,
            build_design_matrix(future_months) @ coefficients,
            np.full(12, coefficients[0]),
        ]
    )
    np.testing.assert_allclose(collect_sorted_rows(forecast_df), expected)


@pytest.mark.parametrize("last_month, rows", [(11, 0), (12, 12)])
def test_forecast_requires_two_years_of_history(spark, last_month, rows):
    sales_df = make_df(
        spark,
        [("US", 2011, 1, 1.0), ("US", 2012, last_month, 1.0)],
        MONTHLY_SALES_SCHEMA,
    )
    assert forecast_sales(sales_df).count() == rows


def test_margin_regression_returns_coefficients_and_break_even_discount(spark):
    lines = [
        ("falling", 100.0, 30.0, 0.0),
        ("falling", 10.0, -2.0, 0.5),
        ("falling", -10.0, 99.0, 0.1),
        ("one discount", 10.0, 1.0, 0.1),
        ("one discount", 10.0, 2.0, 0.1),
        ("rising", 10.0, 0.0, 0.0),
        ("rising", 10.0, 5.0, 0.5),
    ]
    regression_df = fit_margin_regression(
        make_df(
            spark,
            lines,
            "subcategory string, sale_amt double, profit double, discount double",
        )
    )
    expected = [
        ("falling", 2, -1, 0.3, 0.3),
        ("one discount", 2, None, None, None),
        ("rising", 2, 1, 0, None),
    ]
    assert collect_sorted_rows(regression_df) == [
        pytest.approx(row) for row in expected
    ]


def test_saved_loss_model_beats_per_discount_baseline_on_holdout_set(
    spark, sample_dir, store
):
    scores_df = predict_loss_lines(spark, sample_dir, store.root)
    lines = query_duckdb_rows(
        f"WITH {SOLD_LINES_CTE} SELECT *, profit < 0 AS loss FROM sold WHERE profit IS NOT NULL",
        sample_dir,
    )
    train_labels_by_discount = defaultdict(list)
    for line in lines:
        if line["order_year"] < 2014:
            for discount in {line["discount"], None}:
                train_labels_by_discount[discount].append(line["loss"])
    loss_rates = {
        discount: fmean(labels) for discount, labels in train_labels_by_discount.items()
    }
    holdout_lines = [line for line in lines if line["order_year"] >= 2014]
    baseline_brier_score = fmean(
        (loss_rates.get(line["discount"], loss_rates[None]) - line["loss"]) ** 2
        for line in holdout_lines
    )
    probability_by_id = dict(collect_sorted_rows(scores_df, "id", "loss_probability"))
    assert (
        fmean(
            (probability_by_id[line["id"]] - line["loss"]) ** 2
            for line in holdout_lines
        )
        < baseline_brier_score
    )

    model = PipelineModel.load(f"{store.root}/{store.current().marks[LOSS_MODEL]}")
    sold_df = sold_lines(Warehouse.open(spark, sample_dir), with_line_id=True).filter(
        "year(order_date) >= 2014"
    )
    rescored_df = score_lines(model, sold_df.withColumn("profit", -F.col("profit")))
    assert (
        dict(collect_sorted_rows(rescored_df, "id", "loss_probability"))
        == probability_by_id
    )


@pytest.mark.parametrize("from_year", [2014, 1900])
def test_all_edge_case_lines_are_scored_even_without_training_data(
    spark, odd_dir, from_year
):
    scores_df = predict_loss_lines(spark, odd_dir, from_year=from_year).filter(
        "loss_probability BETWEEN 0 AND 1"
    )
    lines = query_duckdb_rows(
        f"WITH {SOLD_LINES_CTE} SELECT id, profit < 0 FROM sold WHERE order_year >= {from_year}",
        odd_dir,
    )
    assert collect_sorted_rows(scores_df, "id", "is_loss") == sorted(
        tuple(line.values()) for line in lines
    )
