"""Rule-based and k-means customer segmentation by recency, frequency and spend (RFM)."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from tillhouse.functions.measures import damped, sum_money
from tillhouse.functions.retail import not_cancelled
from tillhouse.functions.times import is_before, calendar_days
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.quantiles import nearest_rank, order_statistics
from tillhouse.scratch import materialize

# Input expression for each score, signed so that higher is better.
_RFM_SCORE_INPUTS = {
    "recency_score": "-recency_days",
    "frequency_score": "frequency",
    "spend_score": "spend",
}


def compute_rfm_metrics(items: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each customer's days since last purchase, order count and spend from purchases before ``as_of``."""
    purchases = items.filter(
        col("user_id").isNotNull() & is_before("created_at", as_of) & not_cancelled()
    )
    return aggregate_by(
        purchases,
        "user_id",
        recency_days=calendar_days(F.max("created_at"), as_of),
        frequency=count_distinct("order_id"),
        spend=sum_money("sale_price"),
    )


def quintile_segments(items: DataFrame, as_of: datetime) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of customers ranked strictly lower, and assign a segment.

    A score is 1 plus the number of quintile boundaries exceeded, so twelve exact boundaries replace three sorts.
    """
    rfm = materialize(compute_rfm_metrics(items, as_of))
    score_inputs = rfm.selectExpr(
        *(
            f"CAST({expr} AS decimal(22,2)) AS {score}"
            for score, expr in _RFM_SCORE_INPUTS.items()
        )
    )
    quintiles = {
        f"bound_{quintile}": nearest_rank(Fraction(quintile, 5))
        for quintile in range(1, 5)
    }
    bounds = order_statistics(
        score_inputs.unpivot([], None, "score", "value"),
        ["score"],
        "value",
        **quintiles,
    )
    bounds_by_score = bounds.agg(
        map_from_entries(collect_list(struct("score", array(*quintiles))))
    ).scalar()
    scores = {
        score: F.expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({expr} > bounds['{score}'][{index}])"
                        for index in range(4)
                    ),
                ]
            )
        )
        for score, expr in _RFM_SCORE_INPUTS.items()
    }
    segment = (
        when(least(*scores) >= 4, "best")
        .when(col("recency_score") <= 2, "lapsed")
        .otherwise("regular")
    )
    return select_columns(
        rfm.withColumn("bounds", bounds_by_score), *rfm.columns, **scores
    ).withColumn("segment", segment)


def cluster_buyers(items: DataFrame, as_of: datetime, num_clusters: int) -> DataFrame:
    """Cluster customers with k-means on their log-transformed, standardized RFM metrics."""
    rfm = materialize(compute_rfm_metrics(items, as_of))
    log_features = array(*map(damped, ("recency_days", "frequency", "spend")))
    if not rfm.agg(F.min(log_features) != F.max(log_features)).first()[0]:
        return rfm.withColumn("cluster", lit(0))
    vectors = rfm.withColumn("point", array_to_vector(log_features))
    scaled = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=num_clusters, seed=1, maxIter=40, tol=0.01, predictionCol="cluster"
    ).fit(scaled)
    return model.transform(scaled).select(*rfm.columns, "cluster")
