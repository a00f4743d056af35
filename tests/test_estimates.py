"""Tests comparing sketch-based approximations with exact results from DuckDB."""

from __future__ import annotations

import math

import pytest

from tests.support import connect_duckdb, collect_sorted_rows, sample_shop_path
from tillhouse.analytics import jobs


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return (
        sample_shop_path("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_shop")
    )


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT CASE grouping(month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'total' END, coalesce(day, month),
               count(*), count(DISTINCT session_id), count(DISTINCT user_id), count(DISTINCT ip_address)
        FROM (SELECT *, created_at::DATE AS day, date_trunc('month', created_at)::DATE AS month FROM web_events)
        WHERE created_at IS NOT NULL GROUP BY ROLLUP (month, day) HAVING count(*) > 0 ORDER BY 1, 2"""
    exact_rows = connect_duckdb(data_dir).execute(sql).fetchall()
    for estimate, exact in zip(
        collect_sorted_rows(jobs.approx_visitors(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_delivery_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT country, list_sort(list((epoch_us(delivered_at) - epoch_us(i.created_at)) / 3.6e9))
        FROM order_items i LEFT JOIN shop_users u ON u.id = user_id WHERE delivered_at >= i.created_at GROUP BY 1"""
    durations = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    estimates = collect_sorted_rows(jobs.approx_delivery_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        country: len(hours) for country, hours in durations.items()
    }
    for country, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n), n)
            assert (
                durations[country][min_rank - 1]
                <= estimate
                <= durations[country][max_rank - 1]
            )


def test_popular_pages_include_all_heavy_hitters_and_exclude_rare_pages(
    spark, data_dir
):
    sql = "SELECT split_part(uri, '?', 1), count(*) FROM web_events WHERE uri IS NOT NULL GROUP BY 1"
    page_views = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    total_views = sum(page_views.values())
    estimates = collect_sorted_rows(jobs.approx_popular_pages(spark, data_dir))
    assert {
        page for page, count in page_views.items() if count >= 0.002 * total_views
    } <= {row[0] for row in estimates}
    for page, estimate, total_events in estimates:
        assert total_events == total_views
        assert (
            page_views[page] >= 0.001 * total_views >= abs(estimate - page_views[page])
        )
