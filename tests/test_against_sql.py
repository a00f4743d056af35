"""Compare every job that produces an exact result against its reference SQL, executed in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import tillhouse
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    read_job_sql,
    sample_shop_path,
    settings,
)
from tillhouse.cli import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(
    JOBS.keys()
    & {path.stem for path in Path(tillhouse.__file__).parent.glob("*/sql/*.sql")}
)

# Jobs that use a different code path when a table or group is too large for a single task.
JOBS_WITH_LARGE_DATA_PATH = [
    "append_rows",
    "batch_extract",
    "category_brand_performance",
    "check_foreign_keys",
    "conversion_funnel",
    "customer_journeys",
    "customer_segments",
    "fulfillment_times",
    "gold_star_schema",
    "incremental_load",
    "insert_if_absent",
    "mark_inventory_sold",
    "order_anomalies",
    "page_purchase_chance",
    "selling_speed",
    "signup_by_source",
    "silver_sales",
    "stream_checkout_match",
    "validation_report",
]

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def assert_job_matches_sql(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
    assert_matches_sql(
        result_df.drop("batch_number") if name == "stream_customers" else result_df,
        read_job_sql(name),
        data_dir,
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_shop, name):
    assert_job_matches_sql(spark, name, awkward_shop)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    assert_job_matches_sql(spark, name, sample_shop_path("sf0.1"))


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_with_large_data_conf(spark, name):
    with settings(spark, LARGE_DATA_CONF):
        assert_job_matches_sql(spark, name, sample_shop_path("sf0.01"))


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_shop, name):
    assert_job_matches_sql(spark, name, empty_shop)
