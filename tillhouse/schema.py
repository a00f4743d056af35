"""The shop's data model: seven tables with their types, length limits, keys and load order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tillhouse.errors import UnknownTableError

ID = "bigint"
MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"
TEXT = "string"

MASTER = "master"
TRANSACTION = "transaction"


@dataclass(frozen=True)
class Field:
    """A column definition. ``limit`` is the maximum string length in code points; ``parent`` is the referenced table."""

    name: str
    type: str
    limit: int | None = None
    parent: str | None = None
    one_per_parent: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` whose non-null values must be primary keys of ``parent``."""

    child: str
    column: str
    parent: str
    one_per_parent: bool


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key and the only non-nullable column."""

    name: str
    group: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.name, field.name, field.parent, field.one_per_parent)
            for field in self.fields
            if field.parent
        ]


# Schemas of the shop's exports: column names, order, types and string length limits.
WAREHOUSES = Table(
    "distribution_centers",
    MASTER,
    (
        Field("id", ID),
        Field("name", TEXT, 255),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
)
PRODUCTS = Table(
    "products",
    MASTER,
    (
        Field("id", ID),
        Field("cost", MONEY),
        Field("category", TEXT, 255),
        Field("name", TEXT, 255),
        Field("brand", TEXT, 255),
        Field("retail_price", MONEY),
        Field("department", TEXT, 255),
        Field("sku", TEXT, 100),
        Field("distribution_center_id", ID, parent=WAREHOUSES.name),
    ),
)
UNITS = Table(
    "inventory_items",
    MASTER,
    (
        Field("id", ID),
        Field("product_id", ID, parent=PRODUCTS.name),
        Field("created_at", TIME),
        Field("sold_at", TIME),
        Field("cost", MONEY),
        Field("product_category", TEXT, 255),
        Field("product_name", TEXT, 255),
        Field("product_brand", TEXT, 255),
        Field("product_retail_price", MONEY),
        Field("product_department", TEXT, 255),
        Field("product_sku", TEXT, 100),
        Field("product_distribution_center_id", ID, parent=WAREHOUSES.name),
    ),
)
USERS = Table(
    "shop_users",
    TRANSACTION,
    (
        Field("id", ID),
        Field("first_name", TEXT, 255),
        Field("last_name", TEXT, 255),
        Field("email", TEXT, 255),
        Field("age", "smallint"),
        Field("gender", TEXT, 20),
        Field("state", TEXT, 255),
        Field("street_address", TEXT, 255),
        Field("postal_code", TEXT, 20),
        Field("city", TEXT, 255),
        Field("country", TEXT, 100),
        Field("latitude", "double"),
        Field("longitude", "double"),
        Field("traffic_source", TEXT, 100),
        Field("created_at", TIME),
    ),
)
ORDERS = Table(
    "shop_orders",
    TRANSACTION,
    (
        Field("order_id", ID),
        Field("user_id", ID, parent=USERS.name),
        Field("status", TEXT, 50),
        Field("gender", TEXT, 20),
        Field("created_at", TIME),
        Field("returned_at", TIME),
        Field("shipped_at", TIME),
        Field("delivered_at", TIME),
        Field("num_of_item", "int"),
    ),
)
ITEMS = Table(
    "order_items",
    TRANSACTION,
    (
        Field("id", ID),
        Field("order_id", ID, parent=ORDERS.name),
        Field("user_id", ID, parent=USERS.name),
        Field("product_id", ID, parent=PRODUCTS.name),
        Field("inventory_item_id", ID, parent=UNITS.name, one_per_parent=True),
        Field("status", TEXT, 50),
        Field("created_at", TIME),
        Field("shipped_at", TIME),
        Field("delivered_at", TIME),
        Field("returned_at", TIME),
        Field("sale_price", MONEY),
    ),
)
EVENTS = Table(
    "web_events",
    TRANSACTION,
    (
        Field("id", ID),
        Field("user_id", ID, parent=USERS.name),
        Field("sequence_number", "int"),
        Field("session_id", TEXT, 255),
        Field("created_at", TIME),
        Field("ip_address", TEXT, 50),
        Field("city", TEXT, 255),
        Field("state", TEXT, 255),
        Field("postal_code", TEXT, 20),
        Field("browser", TEXT, 100),
        Field("traffic_source", TEXT, 100),
        Field("uri", TEXT),
        Field("event_type", TEXT, 100),
    ),
)

# Load order: every table comes after the tables it references.
TABLES = (WAREHOUSES, PRODUCTS, UNITS, USERS, ORDERS, ITEMS, EVENTS)
TABLES_BY_NAME = {table.name: table for table in TABLES}
FOREIGN_KEYS = tuple(fk for table in TABLES for fk in table.foreign_keys)


def table_named(name: str) -> Table:
    """Look up a table definition by name."""
    if name not in TABLES_BY_NAME:
        raise UnknownTableError(
            f"unknown table {name!r}; the tables are {', '.join(TABLES_BY_NAME)}"
        )
    return TABLES_BY_NAME[name]


def select_tables(selection: str | Sequence[str]) -> list[Table]:
    """Return a group's tables in load order, or the named tables in the order given."""
    if isinstance(selection, str):
        return [table for table in TABLES if table.group == selection] or [
            table_named(selection)
        ]
    return [table_named(name) for name in dict.fromkeys(selection)]
