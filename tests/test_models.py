"""Tests for the ML jobs: out-of-time accuracy, absence of data leakage, and edge-case handling."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    at,
    connect_duckdb,
    collect_sorted_rows,
    sample_shop_path,
    settings,
    write_shop,
)
from tillhouse import schema
from tillhouse.operators.frames import create_literal_frame
from tillhouse.predict import evaluation, jobs

NOT_CANCELLED_SQL = "lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def run_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def purchases(data_dir: str) -> tuple[dict, dict]:
    """Return the products each user bought before the reporting time, and those bought at or after it."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    sql = f"""SELECT user_id, product_id, created_at < '2024-07-01' FROM order_items WHERE {NOT_CANCELLED_SQL}
              AND user_id IS NOT NULL AND created_at IS NOT NULL AND product_id IN (SELECT id FROM products)"""
    for user, product, is_before_cutoff in run_query(data_dir, sql):
        (history if is_before_cutoff else holdout)[user].add(product)
    return history, holdout


def test_propensity_is_calibrated_and_beats_recency_baseline(spark):
    data_dir = sample_shop_path("sf0.1")
    scores = jobs.purchase_propensity(spark, data_dir).toPandas()
    sql = f"""SELECT user_id, epoch(max(created_at)) FROM shop_orders
              WHERE created_at < '2024-07-01' AND {NOT_CANCELLED_SQL} GROUP BY user_id"""
    recency = scores.user_id.map(dict(run_query(data_dir, sql))).fillna(0)
    assert (
        area_under_roc(scores.bought, scores.probability)
        > area_under_roc(scores.bought, recency) + 0.03
    )
    assert scores.probability.mean() == pytest.approx(scores.bought.mean(), rel=0.2)
    assert scores.churn_risk.notna().equals(scores.past_buyer)


def test_predicted_spend_approximates_total_and_identifies_top_spenders(spark):
    spend = (
        jobs.lifetime_value_model(spark, sample_shop_path("sf0.1"))
        .toPandas()
        .astype({"actual_spend": float})
    )
    assert spend.predicted_spend.sum() == pytest.approx(
        spend.actual_spend.sum(), rel=0.3
    )
    assert (
        spend.nlargest(len(spend) // 10, "predicted_spend").actual_spend.sum()
        > 0.35 * spend.actual_spend.sum()
    )


def test_conversion_is_calibrated_and_beats_traffic_source_baseline(spark):
    visits = jobs.conversion_model(spark, sample_shop_path("sf0.1")).toPandas()
    baseline = visits.groupby("traffic_source", dropna=False).converted.transform(
        "mean"
    )
    assert (
        area_under_roc(visits.converted, visits.probability)
        > area_under_roc(visits.converted, baseline) + 0.03
    )
    assert visits.probability.mean() == pytest.approx(visits.converted.mean(), abs=0.02)


def test_clustering_converges_with_low_inertia(spark):
    buyers = jobs.customer_clusters(spark, sample_shop_path("sf0.1")).toPandas()
    features = np.log1p(
        buyers[["recency_days", "frequency", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(buyers.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.cluster).mean() > 0.98
    assert (
        distances[np.arange(len(buyers)), buyers.cluster].sum()
        < 0.35 * (features**2).to_numpy().sum()
    )


def test_clustering_recovers_synthetic_segments(spark, tmp_path):
    segments = [
        ("2024-06-30", 1, "10"),
        ("2024-06-30", 6, "400"),
        ("2022-01-01", 1, "-3"),
        ("2022-01-01", 1, "900"),
    ]
    segments.append(("2022-01-01", 6, None))
    items = [
        {
            "id": user * 10 + order_idx,
            "order_id": order_idx,
            "user_id": user,
            "created_at": day,
            "sale_price": price,
        }
        for user, (day, num_orders, price) in enumerate(segments * 8)
        for order_idx in range(num_orders)
    ]
    incomplete_items = [
        {"id": -1, "user_id": 99},
        {"id": -2, "created_at": "2024-01-01"},
    ]
    clusters_df = jobs.customer_clusters(
        spark, write_shop(tmp_path, order_items=items + incomplete_items)
    )
    cluster_segments = collect_sorted_rows(
        clusters_df.selectExpr("cluster", "user_id % 5").distinct()
    )
    assert [cluster for cluster, _ in cluster_segments] == [0, 1, 2, 3, 4]
    assert clusters_df.count() == 40


def test_conversion_trains_only_on_past_visits_and_scores_unseen_categories(
    spark, tmp_path
):
    visits = [
        ("2024-06-01", source, source == "Email")
        for source in ("Email", "Display") * 20
    ]
    visits += [
        ("2024-07-01", source, source == "Display")
        for source in ("Email", "Display", "Pigeon", None) * 30
    ]
    events = [
        {"id": n, "session_id": str(n), "created_at": day, "traffic_source": source}
        for n, (day, source, _) in enumerate(visits)
    ]
    events += [
        {"id": 1000 + n, "session_id": str(n), "event_type": "purchase"}
        for n, v in enumerate(visits)
        if v[2]
    ]
    scored_df = jobs.conversion_model(spark, write_shop(tmp_path, web_events=events))
    probs = dict(collect_sorted_rows(scored_df, "traffic_source", "probability"))
    assert (
        0
        < probs["Display"]
        < 0.2
        < probs["Pigeon"]
        == probs[None]
        < 0.8
        < probs["Email"]
        < 1
    )


def test_recommendations_beat_popularity_baseline(spark):
    data_dir = sample_shop_path("sf0.1")
    history, holdout = purchases(data_dir)
    buyer_counts = pd.Series(
        [product for products in history.values() for product in products]
    ).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = (
        jobs.product_recommendations(spark, data_dir)
        .toPandas()
        .groupby("user_id")
        .product_id.agg(set)
    )
    hits = sum(bool(recommended[user] & holdout[user]) for user in history)
    baseline_hits = sum(
        not holdout[user].isdisjoint(
            [product for product in best_sellers if product not in purchased][:10]
        )
        for user, purchased in history.items()
    )
    assert hits > 1.1 * baseline_hits


def test_recommendations_rank_unpurchased_products_up_to_limit_for_every_user(
    spark, awkward_shop
):
    history, _ = purchases(awkward_shop)
    candidates = set().union(*history.values())
    with settings(spark, LARGE_DATA_CONF):
        rows = collect_sorted_rows(jobs.product_recommendations(spark, awkward_shop))
    assert {row[0] for row in rows} <= set(history)
    for user, purchased in history.items():
        user_recs = [row[1:] for row in rows if row[0] == user]
        assert [rank for rank, _, _ in user_recs] == list(
            range(1, min(10, len(candidates - purchased)) + 1)
        )
        assert len(
            {product for _, product, _ in user_recs} & (candidates - purchased)
        ) == len(user_recs)
        assert [score for *_, score in user_recs] == sorted(
            (score for *_, score in user_recs), reverse=True
        )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.purchase_propensity, "probability"),
        (jobs.lifetime_value_model, "predicted_spend"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_shop, tmp_path, job, column
):
    for table in schema.select_tables(schema.TRANSACTION):
        mask_expr = "if(returned_at < '2024-07-01', returned_at, NULL) AS returned_at"
        columns = f"* REPLACE ({mask_expr})" if "returned_at" in table.columns else "*"
        history_sql = (
            f"SELECT {columns} FROM {table.name} WHERE created_at < '2024-07-01'"
        )
        run_query(
            awkward_shop, f"COPY ({history_sql}) TO '{tmp_path}/{table.name}.parquet'"
        )
    full_preds, truncated_preds = (
        dict(collect_sorted_rows(job(spark, data_dir), "user_id", column))
        for data_dir in (awkward_shop, str(tmp_path))
    )
    assert full_preds == pytest.approx(truncated_preds, rel=1e-4)
    assert all(0 <= prediction < float("inf") for prediction in full_preds.values())


def test_models_return_default_scores_without_training_data(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        shop_users=[{"id": 1, "created_at": "2024-06-30"}],
        order_items=[
            {"id": key, "user_id": key, "created_at": "2024-06-30"} for key in (1, 2)
        ],
        web_events=[{"id": 1, "session_id": "s", "created_at": "2024-07-01"}],
    )
    assert collect_sorted_rows(jobs.purchase_propensity(spark, data_dir)) == [
        (1, False, False, 0.0, None)
    ]
    assert collect_sorted_rows(jobs.lifetime_value_model(spark, data_dir)) == [
        (1, 0, 0, 0.0)
    ]
    assert collect_sorted_rows(jobs.conversion_model(spark, data_dir)) == [
        ("s", None, False, 0.0)
    ]
    assert collect_sorted_rows(jobs.customer_clusters(spark, data_dir), "cluster") == [
        (0,),
        (0,),
    ]


def test_synthetic_fraud_gets_highest_risk_scores(spark, tmp_path):
    # Synthetic data: 60 established customers, plus 3 new accounts that share an email,
    # place high-value orders and return every item.
    tables = defaultdict(list)
    for user in range(63):
        is_fraud = user >= 60
        email = "ring@example.test" if is_fraud else f"{user}@example.test"
        signup_date = "2024-03-01" if is_fraud else "2022-01-01"
        tables["shop_users"].append(
            {"id": user, "email": email, "created_at": signup_date}
        )
        for order_idx in range(3):
            key = user * 3 + order_idx
            created_at = at("2024-03-01") + timedelta(
                days=0 if is_fraud else 20 * order_idx
            )
            price = "900" if is_fraud or key == 0 else str(20 + key % 30)
            returned_at = created_at if is_fraud or key % 17 == 1 else None
            tables["shop_orders"].append(
                {"order_id": key, "user_id": user, "created_at": created_at}
            )
            tables["order_items"].append(
                {
                    "id": key,
                    "order_id": key,
                    "sale_price": price,
                    "returned_at": returned_at,
                }
            )
            address = f"192.0.2.{key}"
            tables["web_events"].append(
                {
                    "id": key,
                    "user_id": user,
                    "created_at": created_at,
                    "ip_address": address,
                }
            )
    orders = (
        jobs.fraud_risk_model(spark, write_shop(tmp_path, **tables))
        .toPandas()
        .set_index("order_id")
    )
    assert set(orders.nlargest(9, "risk_score").user_id) == {60, 61, 62}
    assert orders.main_signal[0] == "value_over_usual"


def test_each_edge_case_order_gets_one_risk_score(spark, awkward_shop):
    orders = jobs.fraud_risk_model(spark, awkward_shop).toPandas()
    assert sorted(orders.order_id) == sorted(
        key for (key,) in run_query(awkward_shop, "SELECT order_id FROM shop_orders")
    )
    assert orders.risk_score.between(0, 1).all()


def test_supervised_fraud_model_beats_unsupervised_baseline(spark):
    orders = jobs.fraud_case_model(spark, sample_shop_path("sf0.1")).toPandas()
    orders = orders.merge(
        jobs.fraud_risk_model(spark, sample_shop_path("sf0.1")).toPandas(),
        on="order_id",
    )
    supervised_auc, unsupervised_auc = (
        area_under_roc(orders.confirmed, orders[score])
        for score in ("probability", "risk_score")
    )
    assert supervised_auc > max(0.7, unsupervised_auc)
    assert orders.probability.mean() == pytest.approx(orders.confirmed.mean(), rel=0.4)


def test_evaluation_metrics_match_reference_implementation(spark):
    rng = np.random.default_rng(1)
    scores = pd.Series(rng.integers(0, 21, 300) / 20)
    labels = pd.Series(rng.random(300)) < scores
    rows = [("m", bool(label), score) for label, score in zip(labels, scores)]
    scored_df = create_literal_frame(
        spark, rows, "model string, outcome boolean, probability double"
    )
    (metrics,) = evaluation.evaluate_models(scored_df).collect()
    brier_score = ((scores - labels) ** 2).mean()
    auc = area_under_roc(labels, scores)
    assert metrics[1:] == pytest.approx(
        (300, labels.mean(), scores.mean(), brier_score, auc)
    )


def test_auc_is_computed_per_model_and_distinguishes_tiny_probabilities(spark):
    rows = [
        ("right", False, 1e-6),
        ("right", True, 4e-6),
        ("wrong", True, 1e-6),
        ("wrong", False, 4e-6),
    ]
    metrics_df = evaluation.evaluate_models(
        create_literal_frame(
            spark, rows, "model string, outcome boolean, probability double"
        )
    )
    assert collect_sorted_rows(metrics_df, "model", "area_under_roc") == [
        ("right", 1.0),
        ("wrong", 0.0),
    ]


def test_model_dashboard_covers_three_models_on_edge_case_data(spark, awkward_shop):
    metrics = jobs.model_dashboard(spark, awkward_shop).toPandas()
    assert sorted(metrics.model) == ["churn", "conversion", "purchase"]
    assert metrics.brier_score.between(0, 1).all()
