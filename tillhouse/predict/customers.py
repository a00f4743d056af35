"""What customers will do next.

Both models learn from a step back in time: features as of one horizon before ``as_of``, outcomes over the horizon
that ends at ``as_of``. They then score every customer's features as of ``as_of``. What really happened afterwards is
reported beside the prediction and never reaches the model.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, expr, lit, log, when

from tillhouse.functions.measures import to_amount, damped, zero_if_null
from tillhouse.functions.retail import not_cancelled
from tillhouse.functions.times import is_before
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.silver import customer_features

_L2_REG_PARAM = 1e-3


def purchase_propensity(shop: Shop, as_of: datetime, horizon_days: int) -> DataFrame:
    """Each customer's chance of ordering within the horizon, by logistic regression, and past buyers' churn risk."""
    horizon = timedelta(days=horizon_days)

    def orders_from(start: datetime) -> DataFrame:
        return aggregate_by(
            _filter_uncancelled_in_window(shop.orders, start, horizon),
            "user_id",
            outcome=count("*"),
        )

    training = materialize(_build_customer_features(shop, as_of - horizon, orders_from))
    scored = _build_customer_features(shop, as_of, orders_from).withColumn(
        "probability", _fit_probability_model(training, _features())
    )
    past_buyer = col("order_count") > 0
    return select_columns(
        scored,
        "user_id",
        past_buyer=past_buyer,
        bought=col("outcome") > 0,
        probability="probability",
        churn_risk=when(past_buyer, 1 - col("probability")),
    )


def lifetime_value(shop: Shop, as_of: datetime, horizon_days: int) -> DataFrame:
    """Each customer's expected spend over the horizon: the chance that they spend at all, times how much if they do."""
    horizon = timedelta(days=horizon_days)

    def spend_from(start: datetime) -> DataFrame:
        return aggregate_by(
            _filter_uncancelled_in_window(shop.items, start, horizon),
            "user_id",
            outcome=F.sum("sale_price"),
        )

    expected_spend = _fit_amount_model(
        materialize(_build_customer_features(shop, as_of - horizon, spend_from)),
        _features(),
    )
    bought = shop.items.filter(is_before("created_at", as_of) & not_cancelled())
    past = aggregate_by(bought, "user_id", past_spend=F.sum("sale_price"))
    return select_columns(
        _build_customer_features(shop, as_of, spend_from).join(past, "user_id", "left"),
        "user_id",
        past_spend=to_amount("past_spend"),
        actual_spend=to_amount("outcome"),
        predicted_spend=expected_spend,
    )


def _filter_uncancelled_in_window(
    rows: DataFrame, start: datetime, length: timedelta
) -> DataFrame:
    return rows.filter(
        ~is_before("created_at", start)
        & is_before("created_at", start + length)
        & not_cancelled()
    )


def _build_customer_features(
    shop: Shop, moment: datetime, outcomes_from: Callable[[datetime], DataFrame]
) -> DataFrame:
    """The customers of that moment with their features, and their ``outcome`` from then on."""
    customers = customer_features(shop, moment).join(
        outcomes_from(moment), "user_id", "left"
    )
    return customers.withColumn("outcome", zero_if_null("outcome"))


def _features() -> list[Column]:
    amounts = (
        "tenure_days",
        "order_count",
        "spend",
        "returned_items",
        "visits",
        "recent_orders",
        "recent_visits",
    )
    silences = (
        coalesce(days, "tenure_days") for days in ("recency_days", "days_since_visit")
    )
    return [
        *map(damped, (*amounts, *silences)),
        (col("order_count") > 0).cast("double"),
    ]


def _fit_probability_model(training: DataFrame, features: list[Column]) -> Column:
    """An expression for the chance of a positive outcome. With only one kind of outcome to learn from, a constant."""
    labelled = select_columns(
        training,
        features=array_to_vector(array(*features)),
        label=expr("double(outcome > 0)"),
    )
    least, greatest = labelled.agg(F.min("label"), F.max("label")).first()
    if least == greatest:
        return lit(least or 0.0)
    model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4).fit(labelled)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _fit_amount_model(training: DataFrame, features: list[Column]) -> Column:
    """An expression for the expected outcome, scaled so that the training customers' total comes out right.

    The size of a positive outcome is regressed on a logarithmic scale, where a few huge accounts cannot bend the fit.
    """
    positive = training.filter("outcome > 0")
    if positive.isEmpty():
        return lit(0.0)
    labelled = select_columns(
        positive, features=array_to_vector(array(*features)), label=log("outcome")
    )
    size = GeneralizedLinearRegression(regParam=_L2_REG_PARAM).fit(labelled)
    unscaled = _fit_probability_model(training, features) * exp(
        _linear_predictor(size, features)
    )
    scale = training.agg(
        F.sum(F.greatest("outcome", lit(0))) / F.sum(unscaled)
    ).first()[0]
    return unscaled * scale


def _linear_predictor(model, features: list[Column]) -> Column:
    """A fitted linear model as a plain expression, which scores rows inside generated code."""
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
