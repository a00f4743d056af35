"""Evaluation metrics for predicted probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.ordering import with_running_total


def evaluate_models(predictions: DataFrame) -> DataFrame:
    """Compute calibration, Brier score and ROC AUC of ``probability`` against ``outcome`` for each ``model``.

    Only exactly equal probabilities count as ties.
    """
    stats_by_probability = aggregate_by(
        predictions,
        "model",
        col("probability").alias("level"),
        cases=count("*"),
        hits=count_if("outcome"),
        misses=count_if(~col("outcome")),
        expected=F.sum("probability"),
        squared_error=F.sum(expr("pow(probability - int(outcome), 2)")),
    )
    # The running total is not partitioned by model, so subtract the negatives accumulated from preceding models.
    mann_whitney_u = expr(
        "sum(hits * (so_far - misses / 2)) - double(sum(hits)) * min(so_far - misses)"
    )
    return aggregate_by(
        with_running_total(
            stats_by_probability, ["model", "level"], col("misses"), "so_far"
        ),
        "model",
        cases=F.sum("cases"),
        observed_rate=safe_divide(F.sum("hits"), F.sum("cases")),
        predicted_rate=safe_divide(F.sum("expected"), F.sum("cases")),
        brier_score=safe_divide(F.sum("squared_error"), F.sum("cases")),
        area_under_roc=safe_divide(
            mann_whitney_u, expr("double(sum(hits)) * sum(misses)")
        ),
    )
