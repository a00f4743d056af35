"""Aggregated datasets for the dashboards."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    when,
)

from tillhouse.functions import retail
from tillhouse.functions.geography import haversine_km, position
from tillhouse.functions.measures import (
    to_amount,
    zero_if_null,
    safe_divide,
    sum_counts,
    sum_money,
)
from tillhouse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    is_before,
    calendar_days,
    day_of,
    elapsed_micros,
    month_of,
)
from tillhouse.operators.frames import (
    select_columns,
    aggregate_by,
    union_all,
    aggregate_with_subtotals,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.silver import margin, visits, with_product, with_warehouse

_PRODUCT_PAGE_PREFIX = "/product/"


def monthly_kpis(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue, margin, orders and buyers by month and category, with monthly subtotals and a grand total."""
    dated_sales = items.filter(retail.is_sale() & col("created_at").isNotNull())
    return aggregate_with_subtotals(
        with_product(dated_sales, products, "category", "cost").withColumn(
            "month_start", month_of("created_at")
        ),
        {
            "category": ["month_start", "category"],
            "month": ["month_start"],
            "total": [],
        },
        revenue=sum_money("sale_price"),
        margin=sum_money(margin()),
        order_count=count_distinct("order_id"),
        buyers=count_distinct("user_id"),
    )


def executive_summary(shop: Shop) -> DataFrame:
    """Aggregate signups, traffic, orders and revenue by the month of each source row's own ``created_at``."""
    is_sale = retail.is_sale()
    monthly_metrics = union_all(
        [
            _aggregate_monthly(shop.users, new_users=count("*")),
            _aggregate_monthly(shop.events, visits=count_distinct("session_id")),
            _aggregate_monthly(shop.orders, order_count=count("*")),
            _aggregate_monthly(
                shop.items,
                units=count_if(is_sale),
                buyers=count_distinct(when(is_sale, col("user_id"))),
                revenue=F.sum(when(is_sale, col("sale_price"))),
                returned_items=count("returned_at"),
            ),
        ]
    )
    totals = {
        name: sum_money(name) if name == "revenue" else sum_counts(name)
        for name in monthly_metrics.columns[1:]
    }
    return aggregate_by(monthly_metrics, "month_start", **totals).withColumn(
        "revenue_per_visit", safe_divide("revenue", "visits")
    )


def product_summary(shop: Shop) -> DataFrame:
    """Return all-time page views, sales, returns and unsold stock for every product."""
    is_sale = retail.is_sale()
    product_page_events = shop.events.filter(
        col("uri").startswith(_PRODUCT_PAGE_PREFIX)
    )
    views = aggregate_by(
        product_page_events, retail.page().alias("page"), views=count("*")
    )
    sales = aggregate_by(
        shop.items,
        "product_id",
        sold=count_if(is_sale),
        takings=F.sum(when(is_sale, col("sale_price"))),
        returns=count("returned_at"),
    )
    stock = aggregate_by(
        shop.units.filter("sold_at IS NULL"), "product_id", unsold=count("*")
    )
    products = select_columns(
        shop.products,
        product_id="id",
        category="category",
        page=concat(lit(_PRODUCT_PAGE_PREFIX), "id"),
    )
    return select_columns(
        products.join(views, "page", "left")
        .join(sales, "product_id", "left")
        .join(stock, "product_id", "left"),
        "product_id",
        "category",
        page_views=zero_if_null("views"),
        units=zero_if_null("sold"),
        revenue=to_amount("takings"),
        returned_items=zero_if_null("returns"),
        unsold_units=zero_if_null("unsold"),
        units_per_view=safe_divide(zero_if_null("sold"), "views"),
    )


def acquisition_summary(shop: Shop, activation_days: int = 30) -> DataFrame:
    """Aggregate signups, buyers, activations and revenue by signup month and traffic source.

    A customer is activated if their first purchase is within ``activation_days`` of signup.
    """
    sales = shop.items.filter(retail.is_sale())
    buyers = aggregate_by(
        sales,
        "user_id",
        first_sale_at=F.min("created_at"),
        spend=sum_money("sale_price"),
    )
    customers = select_columns(
        shop.users.filter("created_at IS NOT NULL"),
        "created_at",
        "traffic_source",
        user_id="id",
    )
    cohorts = aggregate_by(
        customers.join(buyers, "user_id", "left"),
        month_of("created_at").alias("signup_month"),
        "traffic_source",
        signups=count("*"),
        buyers=count("spend"),
        activated=count_if(
            calendar_days("created_at", "first_sale_at") <= activation_days
        ),
        revenue=sum_money("spend"),
    )
    rates = {
        "activation_rate": safe_divide("activated", "signups"),
        "revenue_per_signup": safe_divide("revenue", "signups"),
    }
    return cohorts.withColumns(rates)


def sales_bridge(shop: Shop) -> DataFrame:
    """Break down ordered value into cancellations, returns and net revenue by month and department."""
    items = with_product(
        shop.items.filter("created_at IS NOT NULL"), shop.products, "department", "cost"
    )
    price = col("sale_price")
    return aggregate_by(
        items,
        month_of("created_at").alias("month_start"),
        "department",
        ordered_value=sum_money(price),
        cancelled_value=sum_money(when(~retail.not_cancelled(), price)),
        returned_value=sum_money(
            when(retail.not_cancelled() & retail.is_returned(), price)
        ),
        revenue=sum_money(when(retail.is_sale(), price)),
        margin=sum_money(when(retail.is_sale(), margin())),
    )


def stock_cover(
    units: DataFrame, as_of: datetime, lookback_days: int = 90
) -> DataFrame:
    """Compute days of cover and sold-out product counts by warehouse and category.

    Cover uses the sales rate over the last ``lookback_days``. A product is sold out at a warehouse if it had sales
    there in that period and has no units on hand.
    """
    recently_sold = is_before("sold_at", as_of) & ~is_before(
        "sold_at", as_of - timedelta(days=lookback_days)
    )
    inventory = select_columns(
        units,
        "*",
        warehouse_id="product_distribution_center_id",
        category="product_category",
    )
    group_columns = ("warehouse_id", "category")
    product_stock = aggregate_by(
        inventory,
        *group_columns,
        "product_id",
        held=count_if(retail.on_hand(as_of)),
        sold=count_if(recently_sold),
    )
    return aggregate_by(
        product_stock.filter("held + sold > 0"),
        *group_columns,
        units_on_hand=F.sum("held"),
        units_sold=F.sum("sold"),
        days_of_cover=safe_divide(F.sum("held") * lookback_days, F.sum("sold")),
        sold_out_products=count(when(col("held") == 0, col("product_id"))),
    )


def shipping_by_distance(shop: Shop, band_km: int = 2500) -> DataFrame:
    """Aggregate shipped items by warehouse and customer distance band. The band is null without valid coordinates."""
    shipped = shop.items.filter("shipped_at IS NOT NULL")
    destinations = select_columns(
        shop.users, user_id="id", home=position("latitude", "longitude")
    )
    origins = select_columns(
        shop.warehouses, warehouse_id="id", origin=position("latitude", "longitude")
    )
    routes = with_warehouse(
        lookup_join(shipped, destinations, "user_id", spread_by="id"),
        shop.units,
        keys_from=shipped,
    )
    routes = lookup_join(routes, origins, "warehouse_id", "inner", spread_by="id")
    transit_micros = when(
        expr("delivered_at >= shipped_at"), elapsed_micros("shipped_at", "delivered_at")
    )
    return aggregate_by(
        routes.withColumn("km", haversine_km("origin", "home")),
        "warehouse_id",
        (floor(col("km") / band_km) * band_km).alias("from_km"),
        item_count=count("*"),
        mean_km=avg("km"),
        mean_transit_hours=avg(transit_micros) / MICROS_PER_HOUR,
        return_rate=safe_divide(count("returned_at"), count("*")),
    )


def visit_quality(events: DataFrame) -> DataFrame:
    """Compute visit count, mean duration, and bounce, cart abandonment and conversion rates by day and source."""
    return aggregate_by(
        visits(events).filter("started_at IS NOT NULL"),
        day_of("started_at").alias("visit_date"),
        "traffic_source",
        visits=count("*"),
        mean_minutes=avg(elapsed_micros("started_at", "ended_at")) / MICROS_PER_MINUTE,
        bounce_rate=safe_divide(count_if(col("event_count") == 1), count("*")),
        abandonment_rate=safe_divide(
            count_if(expr("carted AND NOT purchased")), count_if("carted")
        ),
        conversion_rate=safe_divide(count_if("purchased"), count("*")),
    )


def _aggregate_monthly(df: DataFrame, **measures: Column) -> DataFrame:
    return aggregate_by(
        df.filter("created_at IS NOT NULL"),
        month_of("created_at").alias("month_start"),
        **measures,
    )
