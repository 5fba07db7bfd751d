"""Tests that models beat simple baselines on holdout data, with no leakage into training."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from salesmart.plans.models import DEFAULT_CUTOFF
from salesmart.plans.models.categories import product_category_suggestion
from salesmart.plans.models.delivery import freight_estimate, late_shipment_risk
from salesmart.plans.models.forecast import category_revenue_forecast
from salesmart.plans.models.recommendations import product_recommendations
from salesmart.plans.models.segments import customer_segments
from tests.support.datasets import (
    copy_with_overrides,
    read_folder,
    dataset_path,
    write_folder,
)

CATEGORY_REVENUE = """
    SELECT category_id, strftime(order_date, '%Y-%m-01'),
           coalesce(sum(line.unit_price * (1 - discount) * quantity), 0)
    FROM order_details line JOIN order_headers USING (order_id) JOIN products USING (product_id)
    JOIN categories USING (category_id) WHERE order_date IS NOT NULL GROUP BY ALL"""


def is_before_cutoff(order):
    return order["order_date"] is not None and order["order_date"] < DEFAULT_CUTOFF


def lateness_auc(spark, folder):
    predictions = pd.DataFrame(
        map(tuple, late_shipment_risk(spark, folder).dropna().collect())
    )
    is_late = predictions[1]
    ranks = predictions[2].rank()
    return (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()


def unexplained_variance_ratio(spark, folder):
    rows = customer_segments(spark, folder).collect()
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    features = np.log(
        [
            (1 + row.recency_days, row.order_count, 1 + max(float(row.revenue), 0))
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    groups = [features[segments == segment] for segment in range(5)]
    return (
        sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)
        / (features**2).sum()
    )


def category_accuracy(spark, folder):
    holdout = (
        product_category_suggestion(spark, folder)
        .where("data_split = 'holdout'")
        .collect()
    )
    return np.mean([row.category_id == row.suggested_category_id for row in holdout])


def test_late_shipment_auc_meets_threshold(spark):
    assert lateness_auc(spark, dataset_path("sf0.01")) >= 0.8


def test_segments_explain_most_variance(spark):
    assert unexplained_variance_ratio(spark, dataset_path("sf0.01")) <= 0.35


def test_category_holdout_accuracy_meets_threshold(spark):
    assert category_accuracy(spark, dataset_path("sf0.01")) >= 0.75


def test_late_shipment_risk_scores_holdout_orders_without_target_leakage(
    spark, folder, tmp_path
):
    orders = read_folder(folder, "order_headers")
    holdout_ids = [
        order["order_id"]
        for order in orders
        if order["order_date"] and not is_before_cutoff(order)
    ]
    rows = late_shipment_risk(spark, folder).drop("was_late").collect()
    assert sorted(row.order_id for row in rows) == sorted(holdout_ids)
    assert all(0 <= row.late_probability <= 1 for row in rows)

    masked_orders = [
        order if is_before_cutoff(order) else {**order, "shipped_date": None}
        for order in orders
    ]
    rescored_df = late_shipment_risk(
        spark, copy_with_overrides(folder, tmp_path, order_headers=masked_orders)
    )
    assert dict(rescored_df.drop("was_late").collect()) == pytest.approx(
        dict(rows), abs=1e-6
    )


def test_freight_estimate_covers_unseen_orders_without_target_leakage(
    spark, folder, tmp_path
):
    orders = read_folder(folder, "order_headers")
    unseen_ids = [
        order["order_id"]
        for order in orders
        if not is_before_cutoff(order) or order["freight"] is None
    ]
    rows = freight_estimate(spark, folder).drop("freight").collect()
    assert sorted(row.order_id for row in rows) == sorted(unseen_ids)
    assert all(0 <= row.estimated_freight < np.inf for row in rows)

    masked_orders = [
        order if is_before_cutoff(order) else {**order, "freight": Decimal(9999)}
        for order in orders
    ]
    rescored_df = freight_estimate(
        spark, copy_with_overrides(folder, tmp_path, order_headers=masked_orders)
    )
    assert dict(rescored_df.drop("freight").collect()) == pytest.approx(
        dict(rows), abs=1e-4
    )


@pytest.mark.parametrize("days", [(1, 1, 1), (1, 1, 9)])
def test_identical_customers_share_segment_in_small_dataset(spark, tmp_path, days):
    customers = [{"customer_id": name} for name in "abc"]
    orders = [
        {"order_id": i, "order_date": date(2024, 1, day), **customers[i]}
        for i, day in enumerate(days)
    ]
    folder = write_folder(tmp_path, customers=customers, order_headers=orders)
    segments = dict(
        customer_segments(spark, folder).select("customer_id", "segment").collect()
    )
    assert segments["a"] == segments["b"]
    assert len(set(segments.values())) == len(set(days))
