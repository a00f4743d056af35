"""Supervised fraud prediction trained on the outcomes of closed investigations."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, lower, struct, trim

from tillhouse.functions.measures import damped
from tillhouse.functions.times import is_before
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.predict.fraud import SIGNALS, order_signals
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.silver import snapshot_before

_FRAUD_OUTCOMES = ("fraud", "chargeback")


def predict_fraud_probability(
    shop: Shop, cases: DataFrame, as_of: datetime, inquiry_days: int = 45
) -> DataFrame:
    """Return the fraud ``probability`` of each order at or after ``as_of``, and whether a case later ``confirmed`` it.

    A logistic regression is trained on order risk signals using only data available before ``as_of``. Orders without a
    fraud outcome are labelled legitimate once they are ``inquiry_days`` old. Newer orders may still be under
    investigation and are excluded from training. If an order has multiple cases, the last one closed sets the label.
    """
    mature_orders = shop.orders.filter(
        is_before("created_at", as_of - timedelta(days=inquiry_days))
    )
    training_df = materialize(
        _build_labelled_features(
            snapshot_before(shop, as_of),
            mature_orders,
            cases.filter(is_before("closed_at", as_of)),
        )
    )
    scoring_df = _build_labelled_features(
        shop, shop.orders.filter(~is_before("created_at", as_of)), cases
    )

    order_count, fraud_count = training_df.agg(
        count("*"), count_if("confirmed")
    ).first()
    if fraud_count in (0, order_count):
        predictions = scoring_df.withColumn("chance", lit(float(fraud_count > 0)))
    else:
        model = LogisticRegression(regParam=1 / order_count).fit(
            training_df.withColumn("label", col("confirmed").cast("double"))
        )
        predictions = model.transform(scoring_df).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    return select_columns(
        predictions,
        "order_id",
        "user_id",
        "order_value",
        "confirmed",
        probability="chance",
    )


def _build_labelled_features(
    shop: Shop, orders: DataFrame, cases: DataFrame
) -> DataFrame:
    resolved_cases = cases.filter("outcome IS NOT NULL").withColumn(
        "guilty", lower(trim("outcome")).isin(*_FRAUD_OUTCOMES)
    )
    labels = aggregate_by(
        resolved_cases,
        "order_id",
        confirmed=F.max(struct("closed_at", "guilty")).guilty,
    )
    labelled = (
        order_signals(shop)
        .join(orders, "order_id", "left_semi")
        .join(labels, "order_id", "left")
    )
    return labelled.fillna({"confirmed": False}).withColumn(
        "features", array_to_vector(array(*map(damped, SIGNALS)))
    )
