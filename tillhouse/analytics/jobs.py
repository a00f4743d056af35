"""Analytics job entry points. Each builds one report from the tables in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    backlog,
    baskets,
    customers,
    estimates,
    journeys,
    logistics,
    sales,
    stock,
    traffic,
)
from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import open_shop


def signup_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers per day, week and month, with the running total and period-over-period change."""
    return customers.signup_trend(open_shop(spark, data_dir).users)


def signup_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traffic sources by customers acquired."""
    return customers.signup_by_source(open_shop(spark, data_dir).users)


def signup_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by country, state and city, with subtotals."""
    return customers.signup_by_geography(open_shop(spark, data_dir).users)


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and revenue by age band, by gender and by both."""
    shop = open_shop(spark, data_dir)
    return customers.demographics(shop.users, shop.items)


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat customers and the days between their first and second order."""
    return customers.repeat_buyers(open_shop(spark, data_dir).orders)


def inactive_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Return past buyers with no orders in the ``days`` days before ``as_of``."""
    return customers.inactive_customers(open_shop(spark, data_dir).orders, as_of, days)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for buyer cohorts defined by first-order month."""
    return customers.retention_cohorts(open_shop(spark, data_dir).orders)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's buyers who do not order in the following month."""
    return customers.churn_rate(open_shop(spark, data_dir).orders)


def customer_value(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top customers by lifetime revenue."""
    shop = open_shop(spark, data_dir)
    return customers.customer_value(shop.items, shop.products, limit)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked, directly or transitively, by email or address."""
    return customers.linked_accounts(open_shop(spark, data_dir).users)


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day, week, month, year and overall."""
    return sales.revenue_by_period(open_shop(spark, data_dir).items)


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth."""
    return sales.revenue_growth(open_shop(spark, data_dir).items)


def category_brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories and brands by revenue, with units, margin and revenue share."""
    shop = open_shop(spark, data_dir)
    return sales.category_brand_performance(shop.items, shop.products)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order count, mean value and mean item count, with the largest and smallest orders."""
    return sales.order_summary(open_shop(spark, data_dir).items)


def rarely_sold(spark: SparkSession, data_dir: str, max_units: int = 2) -> DataFrame:
    """Return products with at most ``max_units`` units sold."""
    shop = open_shop(spark, data_dir)
    return sales.rarely_sold(shop.products, shop.items, max_units)


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate overall and by product, category, customer and warehouse."""
    shop = open_shop(spark, data_dir)
    return sales.return_rates(shop.items, shop.products, shop.units)


def bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find product pairs bought in the same order, with support, confidence and lift."""
    return baskets.bought_together(open_shop(spark, data_dir).items, min_orders)


def cross_sell(
    spark: SparkSession, data_dir: str, min_orders: int = 2, limit: int = 5
) -> DataFrame:
    """Return the top cross-sell recommendations for each product."""
    return baskets.cross_sell(open_shop(spark, data_dir).items, min_orders, limit)


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return baskets.frequent_baskets(open_shop(spark, data_dir).items, min_orders)


def stock_on_hand(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate stock on hand at ``as_of`` by warehouse and product."""
    return stock.stock_on_hand(open_shop(spark, data_dir).units, as_of)


def inventory_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate stock on hand by category and age bucket."""
    return stock.inventory_aging(open_shop(spark, data_dir).units, as_of)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inventory turnover per category."""
    return stock.inventory_turnover(open_shop(spark, data_dir).units)


def selling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean days to sell per product and label fast and slow movers."""
    return stock.selling_speed(open_shop(spark, data_dir).units)


def dead_stock(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Return products with aged stock on hand and no recent sales."""
    return stock.dead_stock(open_shop(spark, data_dir).units, as_of, days)


def warehouse_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouses by throughput, share of stock and revenue."""
    shop = open_shop(spark, data_dir)
    return logistics.warehouse_performance(shop.warehouses, shop.units, shop.items)


def warehouse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each warehouse's customers by country."""
    shop = open_shop(spark, data_dir)
    return logistics.warehouse_customers(shop.items, shop.units, shop.users)


def fulfillment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's shipping, delivery and return times with targets and flag its bottleneck."""
    shop = open_shop(spark, data_dir)
    return logistics.fulfillment_times(shop.items, shop.units)


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery success and order completion rates per month."""
    return logistics.completion_rates(open_shop(spark, data_dir).orders)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items awaiting shipment or in transit per warehouse and day, with the longest wait time."""
    shop = open_shop(spark, data_dir)
    return backlog.order_backlog(shop.items, shop.units)


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of website events by type."""
    return traffic.event_mix(open_shop(spark, data_dir).events)


def browser_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, visits and visitors per browser."""
    return traffic.browser_usage(open_shop(spark, data_dir).events)


def visitor_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and visitors by state and city, with subtotals."""
    return traffic.visitor_geography(open_shop(spark, data_dir).events)


def top_pages(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most visited pages."""
    return traffic.top_pages(open_shop(spark, data_dir).events, limit)


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly traffic, new and returning visitors, and visitor growth."""
    return traffic.traffic_trend(open_shop(spark, data_dir).events)


def source_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic sources by visit-to-purchase conversion rate."""
    return traffic.source_effectiveness(open_shop(spark, data_dir).events)


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit frequency per customer."""
    return traffic.visit_frequency(open_shop(spark, data_dir).events)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits that progress from product view to cart to purchase, with the drop-off at each step."""
    return journeys.conversion_funnel(open_shop(spark, data_dir).events)


def customer_journeys(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the most common event paths, both for whole visits and up to the first purchase."""
    return journeys.customer_journeys(open_shop(spark, data_dir).events, limit)


def sessions_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's visits before the visit containing their first purchase."""
    return journeys.sessions_before_purchase(open_shop(spark, data_dir).events)


def page_purchase_chance(
    spark: SparkSession, data_dir: str, max_moves: int = 20
) -> DataFrame:
    """Compute the probability of reaching a purchase from each page."""
    return journeys.page_purchase_chance(open_shop(spark, data_dir).events, max_moves)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery hours per customer country."""
    shop = open_shop(spark, data_dir)
    return estimates.delivery_quantiles(shop.items, shop.users)


def approx_popular_pages(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter pages by share of traffic, with estimated view counts."""
    return estimates.popular_pages(open_shop(spark, data_dir).events, share)


def approx_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily audience sketches to the ``output`` layer and return daily, monthly and overall estimates."""
    sketches = estimates.daily_audience_sketches(open_shop(spark, data_dir).events)
    return estimates.estimate_audience(
        Layer(spark, output).publish("daily_audience", sketches)
    )
