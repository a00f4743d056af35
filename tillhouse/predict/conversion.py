"""Conversion prediction based on the first event of a visit."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, lit, lower, trim

from tillhouse.functions.measures import sum_counts
from tillhouse.functions.times import is_before
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.scratch import materialize
from tillhouse.warehouse import silver

_CATEGORICAL_COLUMNS = ("traffic_source", "browser", "landing_type")
_NUM_HASH_FEATURES = 1 << 14


def visit_conversion(events: DataFrame, as_of: datetime) -> DataFrame:
    """Score visits at or after ``as_of`` with a logistic regression trained on earlier visits.

    The features are the first event's traffic source, browser and type, and whether the visitor was signed in. Feature
    hashing avoids special handling of null and unseen categories. Visits with identical features and label are
    aggregated into one weighted training row.
    """
    visits = silver.visits(
        events,
        landed_at="created_at",
        landing_type="event_type",
        signed_in=isnotnull("user_id"),
    )
    visits = materialize(
        select_columns(
            visits,
            "session_id",
            "landed_at",
            *_CATEGORICAL_COLUMNS,
            "signed_in",
            converted="purchased",
        )
    )
    training_df = visits.filter(is_before("landed_at", as_of))
    scoring_df = visits.filter(~is_before("landed_at", as_of))
    weighted_df = materialize(
        aggregate_by(
            training_df,
            *_CATEGORICAL_COLUMNS,
            "signed_in",
            "converted",
            weight=count("*"),
        )
    )

    visit_count, conversion_count = weighted_df.agg(
        sum_counts("weight"), sum_counts(expr("IF(converted, weight, 0)"))
    ).first()
    if conversion_count in (0, visit_count):
        predictions = scoring_df.withColumn("chance", lit(float(conversion_count > 0)))
    else:
        # This L2 penalty is a standard normal prior on each coefficient, shrinking rare categories toward the mean.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / visit_count,
            standardization=False,
            tol=1e-4,
        )
        model = estimator.fit(
            _with_features(weighted_df).withColumn(
                "label", col("converted").cast("double")
            )
        )
        predictions = model.transform(_with_features(scoring_df)).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    return select_columns(
        predictions, "session_id", "traffic_source", "converted", probability="chance"
    )


def _with_features(visits: DataFrame) -> DataFrame:
    normalized = {f"_{column}": lower(trim(column)) for column in _CATEGORICAL_COLUMNS}
    hasher = FeatureHasher(
        inputCols=[*normalized, "signed_in"],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(visits.withColumns(normalized))
