"""A small shop dataset with ties, nulls, orphaned foreign keys, skewed keys, boundary timestamps and adversarial text.

All names, addresses and emails are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, write_shop
from tillhouse import schema
from tillhouse.schema import Field

LABELS = [
    "a",
    "A",
    "a ",
    "",
    " ",
    "b,c",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf\r",
    "\\",
    "#",
]
LABELS += ["Ünknown", "O'Neil", "😀", "～"]
STATUSES = [
    "Complete",
    "Complete",
    "Shipped",
    "Returned",
    "Cancelled",
    " cancelled ",
    "cancelled\t",
    "",
]
EVENT_TYPES = [
    "home",
    "product",
    "product",
    "cart",
    "cart",
    "purchase",
    "Purchase",
    "",
    "home>cart",
]
URIS = [
    "/",
    "/?x",
    "/cart",
    "/product/1",
    "/product/1?a?b",
    "/product/01",
    "/product/-1",
    "/product/2 ",
    "",
    "?",
]
PRICES = ["0.00", "-5.00", "0.01", "10.00", "10.00", "19.99", "250.00", "9999.99"]
NUMBER_TEXTS = ["1", " +7 ", "-0", "12.0", "12.5", "12.", ".5"]
NUMBER_TEXTS += ["1e3", "1E999", "40000", "9" * 19, "1,5", "", "  ", "\t1"]
TIME_TEXTS = [
    "2024-02-29",
    "2023-02-29",
    "2024-03-10 02:30:00",
    " 2024-03-10T02:30:00.5-05:00 ",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:00.1234567",
    "2024-01-01 10:00:00 UTC",
    "2024-01-01Z",
    "0000-01-01",
    "2024",
    "",
]
ANCHOR_TIMES = [
    datetime(2023, 1, 31, 23, 58),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 3),
    datetime(2024, 2, 29, 23, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 2),
    datetime(2024, 7, 1),
    datetime(2024, 8, 15),
    datetime(2025, 2, 1),
]
OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 5, -5, 30, 60, 48 * 60)
] + [
    timedelta(microseconds=-1),
    timedelta(minutes=30, microseconds=1),
]

ORDER_FEED_FIELDS = [
    *(schema.ORDERS.fields[index] for index in (0, 4, 2, 8, 1, 6)),
    Field("batch_no", "int"),
]
LANDING_USER_FIELDS = [
    Field("line_id", "bigint"),
    *(Field(name, schema.TEXT) for name in schema.USERS.columns),
]


def write_edge_case_shop(output_dir: Path, size: int = 10, seed: int = 1) -> str:
    """Write the shop tables and the three feeds. Row counts scale with ``size``; 0 produces empty tables."""
    generator = _ShopDataGenerator(size, seed)
    tables = {table.name: generator.rows(table) for table in schema.TABLES}
    feeds = {
        "inventory_feed": (schema.UNITS.fields, generator.inventory_feed()),
        "order_feed": (ORDER_FEED_FIELDS, generator.order_feed()),
        "landing_users": (LANDING_USER_FIELDS, generator.landing_users()),
    }
    shop_path = write_shop(output_dir, **tables)
    for name, (fields, rows) in feeds.items():
        pq.write_table(make_arrow_table(fields, rows), output_dir / f"{name}.parquet")
    return shop_path


class _ShopDataGenerator:
    def __init__(self, size: int, seed: int):
        self.random = random.Random(seed)
        self.size = size
        row_multipliers = (0.4, 2, 25, 7, 12, 40, 60)
        self.counts = {
            name: int(size * factor)
            for name, factor in zip(schema.TABLES_BY_NAME, row_multipliers)
        }

    def rows(self, table: schema.Table) -> list[dict]:
        """Generate rows for ``table``. IDs start at -2 so they include the key of the unknown dimension member."""
        rows = [
            self.row(table) | {table.key: key}
            for key in range(-2, self.counts[table.name] - 2)
        ]
        self.random.shuffle(rows)
        if table is schema.EVENTS:
            rows += [
                row | {"id": row["id"] + (1 << 40)} for row in rows[: self.size * 3]
            ]
        return rows

    def row(self, table: schema.Table) -> dict:
        return {
            field.name: None if self.random.random() < 0.1 else self.value(field)
            for field in table.fields
        }

    def value(self, field: Field):
        choose = self.random.choice
        if field.parent:
            return (
                1
                if self.random.random() < 1 / 3
                else self.random.randrange(-2, self.counts[field.parent])
            )
        if field.name == "session_id":
            return (
                "hot"
                if self.random.random() < 1 / 3
                else "s" * self.random.randrange(self.size * 8)
            )
        if field.name == "email":
            pattern = choose(["", "no-at", " U{}@Example.test", "u{}@example.test"])
            return pattern.format(self.random.randrange(self.size))
        if field.name in ("sold_at", "returned_at") and self.random.random() < 0.6:
            return None
        values_by_name = {"status": STATUSES, "event_type": EVENT_TYPES, "uri": URIS}
        values_by_type = {
            schema.TEXT: LABELS,
            schema.MONEY: PRICES,
            schema.TIME: [choose(ANCHOR_TIMES) + choose(OFFSETS)],
            "double": [0.0, 45.5, -90.0, 90.5, 181.0, float("nan")],
            "smallint": [-1, 0, 9, 10, 120, 121],
        }
        return choose(
            values_by_name.get(field.name)
            or values_by_type.get(field.type)
            or [-1, 0, 1, 2, 3, 2**31 - 1]
        )

    def inventory_feed(self) -> list[dict]:
        ids = [None, 0, 1, 5000, 5001, 5002, 1 << 40]
        rows = [
            self.row(schema.UNITS) | {"id": self.random.choice(ids)}
            for _ in range(self.size * 6)
        ]
        return rows + rows[: self.size]

    def order_feed(self) -> list[dict]:
        """Generate order batches: 3 has a key conflict with accepted batch 1, and 4 only with rejected batch 3."""
        order_ids_by_batch = {
            -1: [None, None, 1],
            1: [900, 901],
            3: [901, 902],
            4: [902],
            5: [902, 902],
            7: [903],
            8: [904],
        }
        rows = [
            self.row(schema.ORDERS)
            | {
                "order_id": order_id,
                "batch_no": batch,
                "user_id": 999 if batch == 7 else None,
            }
            for batch, order_ids in order_ids_by_batch.items()
            for order_id in order_ids
            if self.size
        ]
        return rows[::-1]

    def landing_users(self) -> list[dict]:
        def generate_raw_value(field: Field) -> str | None:
            if field.type != schema.TEXT:
                return self.random.choice(
                    [None, *(TIME_TEXTS if field.type == schema.TIME else NUMBER_TEXTS)]
                )
            max_length_text = "😀" * field.limit
            return self.random.choice(
                [
                    None,
                    *LABELS,
                    "  Mixed \t CASE ",
                    max_length_text,
                    max_length_text + "  ",
                    max_length_text + " x",
                ]
            )

        return [
            {field.name: generate_raw_value(field) for field in schema.USERS.fields}
            | {"line_id": line_id}
            for line_id in range(self.size * 10)
        ]
