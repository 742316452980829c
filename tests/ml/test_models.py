"""Test that each model beats a simple baseline on held-out sample data without target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwright.functions.times import DAY
from shopwright.ml import queries
from shopwright.ml.classifier import load_model, with_probability
from shopwright.ml.forecast import forecast_revenue
from shopwright.ml.purchases import (
    MODEL_NAME,
    fit_purchase_model,
    build_session_features,
)
from shopwright.ml.returns import ReturnModel, label_settled_orders
from shopwright.ml.segments import RFM_FEATURES
from shopwright.sources.shop import SALES_SOURCES, read_sources
from tests.support.compare import connect


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def fetch_rows(source_dir, sql):
    with connect(source_dir) as connection:
        return connection.sql(sql).fetchall()


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_return_model_beats_random_baseline(spark, sample):
    scored = queries.order_return_model(spark, sample).toPandas()
    assert scored.order_id.is_unique
    assert scored.return_probability.between(0, 1).all()
    assert area_under_roc(scored.returned, scored.return_probability) >= 0.66


def test_saved_return_model_scores_edge_case_orders_without_target_leakage(
    spark, warehouse, odd_shop
):
    orders, items, products = read_sources(spark, odd_shop, *SALES_SOURCES)
    settled = label_settled_orders(orders)
    ReturnModel.fit(warehouse, settled.where("order_id < 90"), items, products)
    model = ReturnModel.load(warehouse)
    held_out = settled.where("order_id >= 90")
    original_scores, flipped_label_scores = (
        dict(
            model.score(variant, items, products)
            .select("order_id", "return_probability")
            .collect()
        )
        for variant in (held_out, held_out.withColumn("returned", ~F.col("returned")))
    )
    assert len(original_scores) == held_out.count() > 0
    assert original_scores == pytest.approx(flipped_label_scores)


def test_purchase_model_meets_auc_and_calibration_targets(spark, sample):
    scored = queries.session_purchase_model(spark, sample).toPandas()
    assert area_under_roc(scored.purchased, scored.purchase_probability) >= 0.74
    assert scored.purchase_probability.mean() == pytest.approx(
        scored.purchased.mean(), abs=0.04
    )


def test_saved_purchase_model_scores_null_and_unseen_values(spark, warehouse, odd_shop):
    features = build_session_features(*read_sources(spark, odd_shop, "web_events"))
    fit_purchase_model(
        warehouse, features.where("traffic_source = 'Email' AND purchased")
    )
    scored = with_probability(
        load_model(warehouse, MODEL_NAME), features, "chance"
    ).toPandas()
    assert len(scored) == features.count()
    assert scored.chance.between(0, 1).all()


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, sample
):
    customers = queries.customer_segments(spark, sample).toPandas()
    log_features = np.log1p(customers[list(RFM_FEATURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), customers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.36 * (points**2).to_numpy().sum()


def test_forecast_beats_mean_baseline_without_target_leakage(spark, sample):
    mean_sql = """
        SELECT department, sum(sale_price) / (DATE '2025-03-04' - DATE '2023-10-01')
        FROM shop_orders JOIN order_items USING (order_id) JOIN products p ON p.id = product_id
        WHERE created_at < '2025-03-04' GROUP BY 1"""
    keys = ["department", "forecast_date"]
    daily = queries.daily_revenue_forecast(spark, sample).toPandas().sort_values(keys)
    baseline = daily.department.map(dict(fetch_rows(sample, mean_sql)))
    assert len(daily) == 56
    assert (daily.forecast_revenue - daily.actual_revenue).abs().sum() < (
        baseline - daily.actual_revenue
    ).abs().sum()

    orders, items, products = read_sources(spark, sample, *SALES_SOURCES)
    past_orders = orders.where(F.col("created_at") < queries.FORECAST_START)
    history_only = (
        forecast_revenue(past_orders, items, products, queries.FORECAST_START)
        .toPandas()
        .sort_values(keys)
    )
    assert list(history_only.forecast_revenue) == pytest.approx(
        list(daily.forecast_revenue)
    )


def test_three_year_old_orders_affect_forecast(source):
    def forecast_total(*days_ago):
        orders = [
            {"order_id": day, "created_at": queries.FORECAST_START - day * DAY}
            for day in days_ago
        ]
        items = source(
            "order_items",
            [
                {"order_id": day, "product_id": 1, "sale_price": 10.0}
                for day in days_ago
            ],
        )
        products = source("products", [{"id": 1, "department": "Men"}])
        daily = forecast_revenue(
            source("shop_orders", orders), items, products, queries.FORECAST_START
        )
        return daily.agg(F.sum("forecast_revenue")).first()[0]

    assert forecast_total(*range(1, 15)) == pytest.approx(280)
    assert forecast_total(*range(1, 15), 1100) < 100


def test_cost_estimates_beat_constant_margin_baseline(spark, sample):
    [(cost_ratio,)] = fetch_rows(
        sample,
        "SELECT sum(cost) / sum(retail_price + 0 * cost) FROM products WHERE id % 5 <> 0",
    )
    held_out = (
        queries.missing_cost_estimates(spark, sample).toPandas().dropna(subset="cost")
    )
    mae = (held_out.estimated_cost - held_out.cost).abs().mean()
    assert (
        mae <= 0.7 * (cost_ratio * held_out.retail_price - held_out.cost).abs().mean()
    )


def test_cost_estimates_are_finite_for_edge_case_products(spark, odd_shop):
    [(expected_count,)] = fetch_rows(
        odd_shop,
        "SELECT count(id + retail_price) FROM products WHERE cost IS NULL OR id % 5 = 0",
    )
    estimates = (
        queries.missing_cost_estimates(spark, odd_shop).toPandas().estimated_cost
    )
    assert len(estimates) == expected_count > 0
    assert np.isfinite(estimates).all()
