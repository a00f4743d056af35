"""Segmentation, prediction and forecasting jobs that read the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators.frames import select_columns, union_all
from tillhouse.predict import (
    conversion,
    customers,
    evaluation,
    forecasts,
    fraud,
    fraud_cases,
    recommendations,
    segments,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.export import ExportFolder
from tillhouse.sources.shop import open_shop

DEFAULT_DEMAND_HORIZON = date(2025, 1, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Segment customers by recency, frequency and spend (RFM) quintiles."""
    return segments.quintile_segments(open_shop(spark, data_dir).items, as_of)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend using k-means."""
    return segments.cluster_buyers(open_shop(spark, data_dir).items, as_of, clusters)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's probability of ordering within ``horizon_days``, and churn risk for past buyers."""
    return customers.purchase_propensity(
        open_shop(spark, data_dir), as_of, horizon_days
    )


def lifetime_value_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_days: int = 180,
) -> DataFrame:
    """Predict each customer's spend over the next ``horizon_days``."""
    return customers.lifetime_value(open_shop(spark, data_dir), as_of, horizon_days)


def conversion_model(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict each visit's conversion probability from its first event."""
    return conversion.visit_conversion(open_shop(spark, data_dir).events, as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, limit: int = 10
) -> DataFrame:
    """Recommend products that each buyer has not yet purchased."""
    shop = open_shop(spark, data_dir)
    return recommendations.recommend(shop.items, shop.products, as_of, limit)


def sales_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, months: int = 3
) -> DataFrame:
    """Forecast monthly units and revenue per category using a linear trend."""
    shop = open_shop(spark, data_dir)
    return forecasts.sales_trend(shop.items, shop.products, as_of, months)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: date = DEFAULT_DEMAND_HORIZON,
    window_months: int = 3,
) -> DataFrame:
    """Return a trailing-mean forecast of each product's monthly demand alongside actual demand."""
    shop = open_shop(spark, data_dir)
    return forecasts.trailing_demand(shop.products, shop.items, horizon, window_months)


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lead_days: int = 14,
) -> DataFrame:
    """Compute each product's reorder point and flag products whose stock is below it."""
    shop = open_shop(spark, data_dir)
    return forecasts.reorder_points(
        shop.products, shop.items, shop.units, as_of, lead_days=lead_days
    )


def order_anomalies(
    spark: SparkSession, data_dir: str, min_orders: int = 5, deviations: int = 5
) -> DataFrame:
    """Find orders whose value is an outlier for their customer."""
    shop = open_shop(spark, data_dir)
    return fraud.find_order_value_outliers(
        shop.orders, shop.items, min_orders, deviations
    )


def fraud_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order's risk with a model trained on value, return, account and browsing features."""
    return fraud.score_order_risk(open_shop(spark, data_dir))


def fraud_case_model(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict fraud probability for orders from ``as_of`` onward, training on cases closed before then."""
    shop = open_shop(spark, data_dir)
    return fraud_cases.predict_fraud_probability(shop, shop["fraud_cases"], as_of)


def model_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export metrics for the purchase, churn and conversion models, evaluated on outcomes from ``as_of`` onward."""
    customer_scores, visit_scores = run_in_parallel(
        spark,
        [
            partial(model, spark, data_dir, as_of)
            for model in (purchase_propensity, conversion_model)
        ],
    )
    customer_outcomes = customer_scores.selectExpr(
        "stack(2, 'purchase', bought, probability, 'churn', NOT bought, churn_risk) AS (model, outcome, probability)"
    )
    visit_outcomes = select_columns(
        visit_scores, "probability", model=lit("conversion"), outcome="converted"
    )
    predictions = union_all([customer_outcomes.dropna(), visit_outcomes])
    return ExportFolder(spark, output).publish(
        "model_dashboard", evaluation.evaluate_models(predictions)
    )
