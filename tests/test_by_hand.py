"""Edge case tests for each job, using small synthetic inputs and manually computed expected results.

Inline tables consist of a header followed by data rows, separated by ``;``. ``-`` is null, ``~`` is a space and
``""`` is an empty string. Omitted columns default to null, except for the key, which auto-increments from 1.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import LANDING_USER_FIELDS, ORDER_FEED_FIELDS
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_rows
from tillhouse import schema
from tillhouse.cli import discover_jobs

TABLES = {
    "warehouses": (schema.WAREHOUSES.name, schema.WAREHOUSES.fields),
    "products": (schema.PRODUCTS.name, schema.PRODUCTS.fields),
    "units": (schema.UNITS.name, schema.UNITS.fields),
    "users": (schema.USERS.name, schema.USERS.fields),
    "orders": (schema.ORDERS.name, schema.ORDERS.fields),
    "items": (schema.ITEMS.name, schema.ITEMS.fields),
    "events": (schema.EVENTS.name, schema.EVENTS.fields),
    "unit_feed": ("inventory_feed", schema.UNITS.fields),
    "order_feed": ("order_feed", ORDER_FEED_FIELDS),
    "landed": ("landing_users", LANDING_USER_FIELDS),
}
PARSERS = {
    "string": lambda token: token.replace("~", " ").replace('""', ""),
    "boolean": {"yes": True, "no": False}.__getitem__,
    "double": lambda token: float(Fraction(token)),
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}
BASKETS = "order_id product_id status; 1 9 -; 1 9 -; 1 10 -; 2 9 -; 2 10 -; 3 9 -; 3 10 ~CANCELLED; 4 7 -; - 9 -"


def make_case(job: str, expected: str, **given):
    """Build a pytest case for a job. ``given`` holds its input tables and options."""
    return pytest.param(job, expected, given, id=job)


CASES = [
    make_case(
        "user_batches",
        "id user_offset batch_number; 2 0 1; 3 1 1; 1 2 2",
        users="created_at; -; 2024-01-01; 2024-01-01",
        batch_size=2,
    ),
    make_case(
        "batch_ledger",
        "batch_number user_rows last_user_offset batch_max_created_at; 1 2 2 2024-01-01; 2 1 3 -",
        users="created_at; -; 2024-01-01; -",
        batch_size=2,
    ),
    make_case(
        "batch_extract",
        "table_name row_id row_position; shop_orders 2 1; shop_orders 1 2; order_items 1 1",
        users="id; 1",
        orders="user_id created_at; 1 -; 1 2024-01-01; 9 -",
        items="order_id user_id; 1 9; 3 1",
        events="user_id; -",
    ),
    make_case(
        "check_sold_once",
        "batch_number inventory_item_id violation item_rows first_item_id; 2 5 repeated 2 2; 1 - null_unit 1 4",
        users="id; 1; 2",
        orders="user_id; 1; 2",
        items="order_id inventory_item_id; 1 5; 2 5; 2 5; 1 -; 9 -",
        batch_size=1,
    ),
    make_case(
        "inventory_until",
        "id row_position; 4 1; 1 2",
        units="created_at; 2024-07-01; 2024-07-01T00:00:00.000001; -; 2020-01-01",
    ),
    make_case(
        "rows_left_behind",
        "table_name row_id reason; shop_orders 2 unknown_user; order_items 2 order_left_behind;"
        "order_items 3 unknown_order; order_items 4 null_order; web_events 1 null_user",
        users="id; 1",
        orders="user_id; 1; 9",
        items="order_id; 1; 2; 3; -",
        events="user_id; -; 1",
    ),
    make_case(
        "incremental_load",
        "batch_number item_rows inventory_rows quarantined_items; 1 1 2 2; 2 1 0 0",
        users="created_at; 2024-01-01; -",
        orders="user_id; 1; 2",
        units="created_at; 2024-01-01; 2024-01-02; -",
        items="order_id inventory_item_id user_id; 1 2 1; 1 2 1; 1 3 2; 2 2 1",
        batch_size=1,
    ),
    make_case(
        "incremental_inventory",
        "id loaded_batch sold_at sold_batch; 1 1 2024-05-01 1; 2 1 2024-02-01 2",
        users="id; 1; 2",
        orders="user_id; 1; 2",
        units="sold_at; 2020-01-01; -; -",
        items="order_id inventory_item_id created_at; 1 1 2024-05-01; 2 1 2024-02-01; 1 2 -; 2 2 2024-02-01",
        batch_size=1,
    ),
    make_case(
        "append_rows",
        "batch_no null_keys repeated_keys existing_keys unknown_users target_rows; 1 1 2 0 1 0; 2 0 0 0 0 1;"
        "3 0 0 1 0 1",
        order_feed="order_id user_id batch_no; 5 - 1; 5 - 1; - 9 1; 5 - 2; 5 - 3",
    ),
    make_case(
        "insert_if_absent",
        "id product_id inserted; 1 7 no; 2 3 yes",
        units="product_id; 7",
        unit_feed="id product_id created_at; 1 8 -; 2 1 -; 2 4 2024-01-01; 2 3 2024-01-01; - 1 -",
    ),
    make_case(
        "sql_query",
        "country order_count orders_until_cutoff marked_orders; IE 2 1 2; - 1 0 0",
        users="last_name country; O'Neil IE",
        orders="user_id created_at; 1 2024-07-01; 1 -; 9 2024-07-02",
    ),
    make_case(
        "stage_dedup",
        "order_id status copies; 1 c 4",
        order_feed="order_id batch_no shipped_at status; 1 1 2025-01-01 a; 1 2 - b; 1 2 2024-01-01 c;"
        "1 2 2024-01-01 -; - 3 - d",
    ),
    make_case(
        "stage_missing",
        "id city country filled_fields; 1 Unknown Unknown 4",
        users="email created_at city country; a 2024-01-01 ~ Unknown; ~ 2024-01-01 x x; a - x x",
    ),
    make_case(
        "stage_convert",
        'line_id id age bad_columns accepted; 1 12 - "" yes; 2 - - id,age no',
        landed="id age; 12.0 ~; 12.5 40000",
    ),
    make_case(
        "stage_standardize",
        "first_name email country city; a~B x@y SS -",
        landed="first_name email country city; ~a~~B X@Y ß ~",
    ),
    make_case(
        "conform_types",
        "line_id column_name reason; 1 id bad_text; 1 age out_of_range; 2 gender too_long",
        landed=f"id age gender; 12.0 40000 {'x' * 20}~; ~7~ - {'x' * 21}",
    ),
    make_case(
        "check_primary_key",
        "key_value violation feed_rows; 1 repeated 2; 1 exists 2; - null_key 2",
        orders="order_id; 1",
        order_feed="order_id; 1; 1; -; -; 2",
    ),
    make_case(
        "check_foreign_keys",
        "child_table column_name missing_key; shop_orders user_id 9; order_items user_id 8; order_items product_id 7",
        orders="user_id; 9",
        items="order_id user_id product_id; 1 8 7; - - -",
    ),
    make_case(
        "orphan_report",
        "child_rows null_rows orphan_rows missing_parents failed_share; 4 1 2 1 3/4"
        + "; 0 0 0 0 -" * 8,
        users="id; 1",
        events="user_id; 1; 9; 9; -",
    ),
    make_case(
        "cardinality_profile",
        "declared parents childless max_children mean_children violations; 1:0..1 2 1 3 3/2 1"
        + "; 1:N 0 0 - - 0" * 8,
        units="id; 1; 2",
        items="inventory_item_id; 1; 1; 1; 9; -",
    ),
    make_case(
        "invalid_values",
        "row_id rule_name; 2 age_range; 2 email_form; 1 unknown_status; 1 price_not_positive",
        users="age latitude email; 120 -90 @; 121 - x",
        items="status sale_price created_at shipped_at; shipped 0 2024-01-01 2024-01-01",
    ),
    make_case(
        "duplicate_report",
        "key_value row_count versions; a@b 3 2",
        users="email; a@b; a@b; ~A@B; ~; ~; -; -",
    ),
    make_case(
        "signup_trend",
        "grain period_start running_total user_change; day 2024-01-07 1 -; day 2024-01-09 3 2; week 2024-01-01 1 -;"
        "week 2024-01-08 3 1; month 2024-01-01 3 -",
        users="created_at; 2024-01-07T23:59; 2024-01-09; 2024-01-09; -",
    ),
    make_case(
        "signup_by_source",
        "traffic_source user_share source_rank; a 2/5 1; - 2/5 1; A 1/5 3",
        users="traffic_source; a; a; -; -; A",
    ),
    make_case(
        "signup_by_geography",
        "grain state city user_count; city a x 1; city - x 1; state a - 1; state - - 1; country - - 2; total - - 2",
        users="state city; a x; - x",
    ),
    make_case(
        "demographics",
        "grain age_band buyers revenue; both 120 1 5; both - 0 0; age 120 1 5; age - 0 0; gender - 1 5; total - 1 5",
        users="age; 120; 121",
        items="user_id sale_price returned_at; 1 5 -; 2 7 2024-01-01; 9 1 -",
    ),
    make_case(
        "repeat_buyers",
        "user_id order_count second_order_id days_to_second; 1 2 2 0; 2 2 3 1",
        orders="user_id created_at; 1 2024-01-01; 1 2024-01-01; 2 2024-01-02; 2 2024-01-01T23:59; 3 2024-01-01; 3 -",
    ),
    make_case(
        "inactive_customers",
        "user_id order_count days_inactive; 2 1 91",
        orders="user_id created_at; 1 2024-04-02; 2 2024-04-01T23:59; 2 2024-07-01",
    ),
    make_case(
        "retention_cohorts",
        "cohort_month months_since retention; 2023-12-01 0 1; 2023-12-01 2 1/2",
        orders="user_id created_at; 1 2023-12-31; 2 2023-12-01; 1 2024-02-01; 1 2024-02-02",
    ),
    make_case(
        "churn_rate",
        "month_start buyers churned; 2024-01-01 2 1; 2024-02-01 1 1",
        orders="user_id created_at; 1 2024-01-01; 2 2024-01-01; 1 2024-02-29; 1 2024-04-01; 2 2024-04-01",
    ),
    make_case(
        "customer_value",
        "user_id value_rank margin revenue_share; 1 1 0 1/4; 2 2 3 1/4",
        products="cost; 2",
        items="user_id product_id sale_price; 2 1 5; 1 9 5; - 1 10",
    ),
    make_case(
        "linked_accounts",
        "user_id group_id group_size; 1 1 3; 2 1 3; 3 1 3; 4 4 1",
        users="email street_address postal_code; a - -; ~A x 1; ~ X 1; ~ x -",
    ),
    make_case(
        "revenue_by_period",
        "grain period_start revenue; day 2023-01-01 -2; week 2022-12-26 -2; month 2023-01-01 -2; year 2023-01-01 -2;"
        "total - 3",
        items="created_at sale_price; 2023-01-01 -2; - 5",
    ),
    make_case(
        "revenue_growth",
        "month_start previous_month_revenue month_growth; 2024-01-01 - -; 2024-02-01 4 -1; 2024-03-01 0 -",
        items="created_at sale_price; 2024-01-31 4; 2024-03-01 6",
    ),
    make_case(
        "category_brand_performance",
        "dimension label margin revenue_share revenue_rank; category a 3 1/2 1; category - 0 1/2 1; brand - 3 1 1",
        products="category cost; a 2",
        items="product_id sale_price; 1 5; 9 5",
    ),
    make_case(
        "order_summary",
        "order_count mean_items largest_order_id smallest_order_id; 2 3/2 1 1",
        items="order_id sale_price; 2 5; 1 5; 1 -; 3 0; - 9",
    ),
    make_case(
        "rarely_sold",
        "product_id units never_sold; 2 2 no; 3 0 yes",
        products="id; 1; 2; 3",
        items="product_id; 1; 1; 1; 2; 2",
    ),
    make_case(
        "return_rates",
        "dimension label return_rate; overall - 1/2; product 9 1/2; category - 1/2; customer - 1/2; warehouse - 1/2",
        items="product_id status returned_at; 9 Returned -; 9 - 2024-01-01; 9 Cancelled 2024-01-01",
    ),
    make_case(
        "bought_together",
        "product_a product_b support confidence_ab confidence_ba lift; 9 10 1/2 2/3 1 4/3",
        items=BASKETS,
    ),
    make_case(
        "cross_sell",
        "product_id companion_rank companion_id confidence; 9 1 10 2/3; 10 1 9 1",
        items=BASKETS,
    ),
    make_case(
        "frequent_baskets",
        "product_ids order_count support; 9,10 5 5/6",
        items="order_id product_id"
        + "".join(f"; {order} 9; {order} 10; {order + 1} 11" for order in range(5)),
    ),
    make_case(
        "stock_on_hand",
        "grain units stock_cost; product 2 1; warehouse 2 1; total 2 1",
        units="created_at sold_at cost; 2024-06-30 2024-07-01 1; 2024-06-30 - -; 2024-07-01 - 4; - - 8",
    ),
    make_case(
        "inventory_aging",
        "age_bucket mean_age_days; 0-30 30; 31-90 31; 91-180 180; 181+ 181",
        units="created_at; 2024-06-01; 2024-05-31T23:59; 2024-01-03; 2024-01-02",
    ),
    make_case(
        "inventory_turnover",
        "month_start opening_cost sold_cost closing_cost turnover; 2024-01-01 0 0 4 0; 2024-02-01 4 0 4 0;"
        "2024-03-01 4 6 0 3",
        units="created_at sold_at cost; 2024-01-01 2024-03-01 4; 2024-03-01 2023-01-01 2; - 2020-01-01 9",
    ),
    make_case(
        "selling_speed",
        "product_id mean_days speed; 1 0 fast; 2 1 normal; 3 1 normal; 4 2 slow",
        units="product_id created_at sold_at; 1 2024-01-01 2024-01-01; 2 2024-01-01T23:59 2024-01-02;"
        "3 2024-01-01 2024-01-02; 4 2024-01-01 2024-01-03; 5 2024-01-02 2024-01-01",
    ),
    make_case(
        "dead_stock",
        "product_id units_on_hand old_units last_sold_at; 1 2 1 -",
        units="product_id created_at sold_at; 1 2024-01-02 -; 1 2024-01-03 2024-07-01; 2 2023-01-01 -; 2 - 2024-01-03",
    ),
    make_case(
        "warehouse_performance",
        "warehouse_id units_sold sell_through stock_share revenue; 1 1 1/2 1 10; 2 0 - 0 0",
        warehouses="id; 1; 2",
        units="product_distribution_center_id sold_at; 1 2024-01-01; 1 -; 9 -",
        items="inventory_item_id sale_price; 1 5; 1 5; 3 7",
    ),
    make_case(
        "warehouse_customers",
        "warehouse_id country customers item_count customer_share; 9 a 1 2 1/2; 9 - 1 1 1/2",
        users="country; a; -",
        units="product_distribution_center_id; 9; -",
        items="user_id inventory_item_id; 1 1; 1 1; 2 1; 7 1; 1 2",
    ),
    make_case(
        "fulfillment_times",
        "stage median_hours p90_hours within_target bottleneck; ship 60 69.6 1/2 yes",
        items="created_at shipped_at; 2024-03-09 2024-03-11; 2024-03-09 2024-03-12; 2024-03-09 2024-03-08",
    ),
    make_case(
        "completion_rates",
        "month_start delivery_success completion_rate; - 1/2 1/3",
        orders="shipped_at delivered_at returned_at; 2024-01-01 - -; - 2024-01-01 -; 2024-01-02 2024-01-01 2024-01-03",
    ),
    make_case(
        "order_backlog",
        "backlog_date waiting_items in_transit_items open_value oldest_wait_days; 2024-01-01 1 0 5 0;"
        "2024-01-02 1 0 5 1; 2024-01-03 0 1 5 -; 2024-01-05 1 0 0 0",
        items="created_at shipped_at delivered_at sale_price; 2024-01-01 2024-01-03T23:00 2024-01-04 5;"
        "2024-01-05 - - -; 2024-01-02 - 2024-01-01 7",
    ),
    make_case(
        "event_mix",
        "event_type event_share anonymous_events; a 2/3 1; a~ 1/3 0",
        events="event_type user_id; a 1; a -; a~ 1",
    ),
    make_case(
        "browser_usage",
        "browser event_count visits visitors; a 3 1 1; - 1 1 0",
        events="browser session_id user_id; a s 1; a s 1; a - -; - s -",
    ),
    make_case(
        "visitor_geography",
        "grain city visitors; city x 1; city - 1; state - 1; total - 1",
        events="city user_id; x 1; - 1; - -",
    ),
    make_case(
        "top_pages",
        "page page_rank event_count; /a 1 2; /B 2 1; /b 3 1",
        events="uri; /a?x?y; /a; /b; /B; -",
    ),
    make_case(
        "traffic_trend",
        "month_start new_visitors returning_visitors visitor_growth; 2024-01-01 1 0 -; 2024-02-01 1 1 1;"
        "2024-04-01 0 1 -",
        events="user_id created_at; 1 2024-01-01; 1 2024-02-01; 2 2024-02-01; 2 2024-04-01; 3 -",
    ),
    make_case(
        "source_effectiveness",
        "traffic_source visits conversion_rate; - 2 1/2",
        events="session_id sequence_number traffic_source event_type; s - a purchase; s 9 - home; t 1 - Purchase",
    ),
    make_case(
        "visit_frequency",
        "user_id visits active_days mean_gap_days; 1 2 2 3/2; 2 1 1 -",
        events="user_id session_id created_at; 1 s 2024-03-09; 1 s 2024-03-10; 1 t 2024-03-10T12:00; 2 s 2024-03-09",
    ),
    make_case(
        "conversion_funnel",
        "step_no visits dropped step_rate; 1 1 1 1/2; 2 0 1 0; 3 0 0 -",
        events="session_id sequence_number event_type; s - product; s 1 cart; s - purchase; t 1 cart; - 1 product",
    ),
    make_case(
        "customer_journeys",
        "scope path_rank path visit_share; whole 1 B 1/2; whole 2 a>purchase>purchase 1/2; to_purchase 1 a>purchase 1",
        events="session_id event_type; s a; s -; s purchase; s purchase; t B; u -",
    ),
    make_case(
        "sessions_before_purchase",
        "user_id purchase_session_id visits_before; 1 c 1",
        events="user_id session_id created_at event_type; 1 a 2024-01-01 -; 1 b 2024-01-02 -; 1 c 2024-01-02 -;"
        "1 c 2024-01-05 purchase; 1 a 2024-01-05 purchase",
    ),
    make_case(
        "page_purchase_chance",
        "page moves direct_chance purchase_chance; /a 1 0 1/2; /b 2 1/2 1/2",
        events="session_id uri event_type; s /a -; s /b?x -; t /b -; t /c purchase; t /a -",
    ),
    make_case(
        "customer_segments",
        "user_id recency_score frequency_score spend_score segment; 1 1 1 1 lapsed; 2 1 1 2 lapsed; 3 4 4 4 best",
        items="user_id order_id created_at sale_price; 1 - 2024-01-01 1; 2 - 2024-01-01 2; 3 1 2024-06-30 3;"
        "1 2 2024-07-01 9",
    ),
    make_case(
        "sales_forecast",
        "month_start history_months forecast_units forecast_revenue; 2024-07-01 2 1 2; 2024-08-01 2 1 0;"
        "2024-09-01 2 1 0",
        items="created_at sale_price; 2024-05-01 8; 2024-06-30 5; 2024-07-01 99",
    ),
    make_case(
        "demand_forecast",
        "month_start forecast_units actual_units; 2024-09-01 0 1; 2024-10-01 1/3 0; 2024-11-01 1/3 0;"
        "2024-12-01 1/3 0; 2025-01-01 0 0",
        products="id; 1; 2",
        items="product_id created_at; 1 2024-09-30; 9 2024-09-30",
    ),
    make_case(
        "reorder_points",
        "product_id mean_daily needs_reorder; 1 1/180 yes; 2 0 no",
        products="id; 1; 2",
        items="product_id created_at; 1 2024-01-03; 2 2024-01-02T23:59; 2 2024-07-01",
    ),
    make_case(
        "order_anomalies",
        "order_id median_value median_deviation score; 1 10 1 -5.01",
        orders="user_id; 1; 1; 1; 1; 1",
        items="order_id sale_price; 1 4.99; 2 9; 3 10; 4 11; 5 15",
    ),
    make_case(
        "silver_sales",
        "order_item_id country warehouse_id warehouse_name is_sale margin; 1 b 9 - no 3; 2 - - - yes -",
        users="country; a; b",
        orders="user_id; 1",
        products="cost; 2",
        units="product_distribution_center_id; 9",
        items="order_id user_id product_id inventory_item_id status sale_price; 1 2 1 1 cancelled 5; 1 - 9 9 - 5",
    ),
    make_case(
        "silver_visits",
        "user_id started_at landing_uri exit_uri carted; 2 2024-01-01 - /last no",
        events="session_id sequence_number user_id created_at uri; s - 1 2024-01-01 /last; s 1 - 2024-01-02 -;"
        "s 2 2 - /",
    ),
    make_case(
        "silver_inventory",
        "inventory_item_id claims order_item_id delivered_at stage; 1 2 2 - shipped; 2 0 - - available",
        units="created_at sold_at; 2024-01-01 -; 2024-01-01 2024-07-01; 2024-07-01 -",
        items="inventory_item_id created_at shipped_at delivered_at; 1 2024-02-01 - 2024-03-01;"
        "1 2024-02-01 2024-02-02 2024-07-01; 2 2024-07-01 - -",
    ),
    make_case(
        "customer_features",
        "user_id tenure_days recency_days item_count returned_items spend; 1 1 - 2 1 5",
        users="created_at; 2024-06-30T23:59; 2024-07-01",
        items="user_id created_at returned_at sale_price; 1 2024-01-01 2024-07-01 5; 1 2024-01-01 2024-06-30 7;"
        "1 - - 9",
    ),
    make_case(
        "gold_star_schema",
        "order_item_id user_id product_key date_key; 1 -1 -1 20240229; 2 - -1 -1",
        users="id; -1",
        items="user_id product_id created_at; -1 9 2024-02-29T23:59; 9 - -",
    ),
    make_case(
        "kpi_export",
        "grain category revenue margin buyers; category a 5 3 1; category - 7 0 1; month - 12 3 1; total - 12 3 1",
        products="category cost; a 2",
        items="user_id product_id created_at sale_price; 1 1 2024-01-01 5; 1 9 2024-01-31 7; 2 1 - 9",
    ),
    make_case(
        "executive_dashboard",
        "month_start visits units returned_items revenue_per_visit; 2024-01-01 1 1 0 5; 2024-03-01 0 0 1 -",
        events="session_id created_at; s 2024-01-01; s 2024-01-02",
        items="created_at returned_at sale_price; 2024-01-01 - 5; 2024-03-01 2024-04-01 7",
    ),
    make_case(
        "product_dashboard",
        "product_id page_views units_per_view; 1 2 1/2; 2 0 -",
        products="id; 1; 2",
        events="uri; /product/1; /product/1?a; /product/02; /product/2/",
        items="product_id; 1; 2",
    ),
    make_case("stream_event_dedup", "uri created_at; a -; A -", events="uri; a; a; A"),
    make_case(
        "stream_traffic",
        "hour_start event_count purchases; 2024-03-10T02:00 2 1; 2024-03-10T03:00 1 0",
        events="created_at event_type; 2024-03-10T02:00 purchase; 2024-03-10T02:59:59 -;"
        "2024-03-10T03:00 Purchase; - -",
    ),
    make_case(
        "stream_daily_revenue",
        "sale_date category units revenue; 2024-01-01 - 2 5",
        items="created_at sale_price status; 2024-01-01 5 -; 2024-01-01T23:59 - -; 2024-01-01 7 cancelled~; - 9 -",
    ),
    make_case(
        "stream_stock_levels",
        "units_received units_sold units_available; 2 1 1",
        units="sold_at; -; 2024-01-01",
        items="inventory_item_id status; 1 Cancelled; 1 -; 9 -",
    ),
]


def parse_table(table_text: str, column_types: dict[str, str]) -> list[dict]:
    columns, *rows = (line.split() for line in table_text.split(";"))
    parsers = [
        PARSERS.get(column_types[column].partition("(")[0], int) for column in columns
    ]
    cells = (zip(columns, parsers, row, strict=True) for row in rows)
    return [
        {column: None if token == "-" else parse(token) for column, parse, token in row}
        for row in cells
    ]


@pytest.mark.parametrize(("job", "expected", "given"), CASES)
def test_job_edge_cases(spark, tmp_path, job, expected, given):
    for alias, (table_name, fields) in TABLES.items():
        rows = parse_table(
            given.get(alias, ""), {field.name: field.type for field in fields}
        )
        rows_with_keys = [
            {fields[0].name: row_number} | row
            for row_number, row in enumerate(rows, start=1)
        ]
        pq.write_table(
            make_arrow_table(fields, rows_with_keys), tmp_path / f"{table_name}.parquet"
        )
    options = {name: value for name, value in given.items() if name not in TABLES}
    result = discover_jobs()[job](spark, str(tmp_path), **options)
    expected_rows = parse_table(expected, dict(result.dtypes))
    assert_same_rows(
        collect_sorted_rows(result, *expected_rows[0]),
        [tuple(row.values()) for row in expected_rows],
    )
