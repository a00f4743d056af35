"""Access to a shop's tables, independent of the storage layout."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import schema
from tillhouse.errors import TillhouseError, UnknownTableError
from tillhouse.files import literal_path
from tillhouse.sources.layer import Layer, TableFiles
from tillhouse.sources.revised import RECENT, SETTLED, merge_latest_rows

DELIVERY_COLUMN = "delivery"


class Shop:
    """A catalog of tables by name, each opened lazily on first access.

    ``scope`` lists columns, present in every table, that namespace its IDs. With the scope ``["delivery"]``, one job
    can process several unrelated datasets without mixing their rows.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], scope: Sequence[str] = ()
    ):
        self._read = cache(read_table)
        self.scope = list(scope)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    @property
    def warehouses(self) -> DataFrame:
        return self[schema.WAREHOUSES.name]

    @property
    def products(self) -> DataFrame:
        return self[schema.PRODUCTS.name]

    @property
    def units(self) -> DataFrame:
        return self[schema.UNITS.name]

    @property
    def users(self) -> DataFrame:
        return self[schema.USERS.name]

    @property
    def orders(self) -> DataFrame:
        return self[schema.ORDERS.name]

    @property
    def items(self) -> DataFrame:
        return self[schema.ITEMS.name]

    @property
    def events(self) -> DataFrame:
        return self[schema.EVENTS.name]


def open_shop(spark: SparkSession, location: str, delivery: str | None = None) -> Shop:
    """Open a layer as of its latest commit, or a plain folder containing ``<table>.parquet`` for each table.

    The seven shop tables are returned with exactly their declared columns. IDs are unrelated across deliveries, so if
    a layer contains several, select one with ``delivery`` or the ``spark.tillhouse.delivery`` setting.
    """
    layer = Layer(spark, location)
    snapshot = layer.snapshot()
    delivery = resolve_delivery(layer, snapshot.tables, delivery)

    def read_parquet(table: str) -> DataFrame:
        if not layer.folder.exists(f"{table}.parquet"):
            raise UnknownTableError(f"{layer.path} holds no table {table!r}")
        table_schema = schema.TABLES_BY_NAME.get(table)
        reader = spark.read.schema(table_schema.ddl) if table_schema else spark.read
        return reader.parquet(literal_path(f"{layer.path}/{table}.parquet"))

    def read_committed(table: str) -> DataFrame:
        if table + SETTLED in snapshot.tables:
            delta_df = (
                read_committed(table + RECENT)
                if table + RECENT in snapshot.tables
                else None
            )
            return merge_latest_rows(read_committed(table + SETTLED), delta_df)
        if table not in snapshot.tables:
            raise UnknownTableError(f"{layer.path} holds no table {table!r}")
        files = snapshot.tables[table]
        df = layer.scan(
            files.only([delivery])
            if delivery and files.label_column == DELIVERY_COLUMN
            else files
        )
        if delivery and DELIVERY_COLUMN in files.columns:
            df = df.filter(col(DELIVERY_COLUMN) == delivery)
        table_schema = schema.TABLES_BY_NAME.get(table)
        return df.select(*table_schema.columns) if table_schema else df

    return Shop(read_committed if snapshot.version else read_parquet)


def resolve_delivery(
    layer: Layer, tables: Mapping[str, TableFiles], delivery: str | None = None
) -> str | None:
    """The delivery that is named, here or in ``spark.tillhouse.delivery``, or else the only one that a layer holds."""
    delivery = delivery or layer.spark.conf.get("spark.tillhouse.delivery", None)
    available = {
        label
        for files in tables.values()
        if files.label_column == DELIVERY_COLUMN
        for label in files.partitions
    }
    if delivery not in available and (len(available) > 1 or (available and delivery)):
        raise TillhouseError(
            f"{layer.path} holds the deliveries {sorted(available)}; name one of them"
        )
    return delivery or min(available, default=None)


def list_table_names(spark: SparkSession, location: str) -> list[str]:
    """List the tables that ``open_shop`` can read at a location."""
    layer = Layer(spark, location)
    parquet_tables = (
        name.removesuffix(".parquet")
        for name in layer.folder.children()
        if name.endswith(".parquet")
    )
    committed_tables = [name.removesuffix(SETTLED) for name in layer.snapshot().tables]
    return sorted(committed_tables or parquet_tables)
