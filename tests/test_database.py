"""Tests for JDBC transfers against an embedded database and for SQL queries on layers."""

from __future__ import annotations

import pytest

from tests.support import at, make_df, collect_sorted_rows
from tillhouse import schema
from tillhouse.plans import jobs
from tillhouse.sources.sql import run_sql


def test_sql_parameters_are_bound_as_literals(spark, layer):
    # Synthetic SQL injection payload.
    payload = "' OR '1'='1"
    layer.publish(
        "shop_users",
        make_df(
            spark, schema.USERS, {"id": 1, "city": payload}, {"id": 2, "city": "x"}
        ),
    )
    assert collect_sorted_rows(
        run_sql(
            spark, layer.path, "SELECT id FROM shop_users WHERE city = ?", [payload]
        )
    ) == [(1,)]
    statement = "SELECT id, city FROM SHOP_USERS WHERE created_at < :t"
    empty_result = run_sql(spark, layer.path, statement, {"t": at("2024-01-01")})
    assert (empty_result.columns, empty_result.count()) == (["id", "city"], 0)
    assert not spark.catalog.tableExists("shop_users")


def test_sql_job_accepts_arbitrary_sql_and_json_parameters(spark, layer):
    layer.publish("numbers", spark.range(3))
    assert collect_sorted_rows(
        jobs.sql(
            spark,
            layer.path,
            "SELECT id FROM numbers WHERE id > :n; -- all",
            '{"n": 1}',
        )
    ) == [(2,)]
    timezone_result = jobs.sql(
        spark, layer.path, "SELECT ?, current_timezone()", '["{}"]'
    )
    assert collect_sorted_rows(timezone_result) == [("{}", "America/New_York")]


def test_sql_supports_cte_and_order_by_and_preserves_temp_views(spark, layer):
    layer.publish("numbers", spark.range(3))
    spark.range(9).createTempView("numbers")
    try:
        statement = "WITH doubled AS (SELECT 2 * id AS n FROM numbers) SELECT n FROM doubled ORDER BY n DESC -- end;"
        assert [row.n for row in run_sql(spark, layer.path, statement).collect()] == [
            4,
            2,
            0,
        ]
        assert spark.table("numbers").count() == 9
    finally:
        spark.catalog.dropTempView("numbers")
