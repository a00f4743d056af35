"""Tests for reading CSV files from the landing zone. The malformed records are synthetic."""

from __future__ import annotations

import gzip
import random
from decimal import Decimal

import pytest

from tests.support import at, collect_sorted_rows, settings
from tillhouse import schema
from tillhouse.schema import Field
from tillhouse.sources.landing import open_landing

HEADER = "any,header,will,do\n"


@pytest.mark.parametrize("split_bytes", ["8", "1m"])
def test_skips_only_first_record_of_each_file(spark, tmp_path, split_bytes):
    files = {
        "usual.csv": ["id", "9", "n/a,8", "7", "6", "5"],
        "blank line.csv": ["id", "", "1"],
        "numeric header.csv": ["1", "1", "2"],
        "header's twin.csv": ["id", "3", "id"],
        "letters later.csv": ["4", "n/a"],
    }
    (tmp_path / "products").mkdir()
    for name, lines in files.items():
        (tmp_path / "products" / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records = (
            open_landing(spark, str(tmp_path))
            .records()
            .orderBy("file_name", "place")
            .collect()
        )
    expected = [(name, line) for name in sorted(files) for line in files[name][1:]]
    assert [(row.file_name, row.record_text) for row in records] == expected


def test_reads_typical_files_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "products.csv").write_text(
        HEADER + '1,,"quoted, on one line",,,,,,\n2,,"two\nlines",,,,,,\n'
    )
    open_landing(spark, str(tmp_path)).records().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_derives_delivery_table_and_file_name_from_path(spark, tmp_path):
    root = tmp_path / "in box [1]"
    for path in (
        "week 1+2/users.csv",
        "50%/shop_users/a b.csv",
        "50%/shop_users/_SUCCESS",
        "50%/notes.csv",
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("header\nrecord\n")
    assert collect_sorted_rows(
        open_landing(spark, str(root)).records(), "delivery", "table_name", "file_name"
    ) == [
        ("50%", "shop_users", "a b.csv"),
        ("week 1+2", "shop_users", "users.csv"),
    ]


CONVERSIONS = {
    Field("n", "smallint"): {
        " +007 ": 7,
        "-32768": -32768,
        "32768": None,
        "1.0": None,
        "1\n": None,
        "": None,
    },
    Field("n", "bigint"): {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "٣": None,
        "\t1": None,
    },
    Field("n", "double"): {
        "-1.5E+2": -150.0,
        "1e999": None,
        "NaN": None,
        "1.5f": None,
        ".5": None,
        "5.": None,
    },
    Field("n", schema.MONEY): {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "0.005": Decimal("0.01"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e-99999999": Decimal("0.00"),
        "0e99999999": Decimal("0.00"),
        "1e99999999": None,
    },
    Field("n", schema.TIME): {
        "2024-02-29": at("2024-02-29"),
        "2024-03-10T02:30:00.25+02:00": at("2024-03-10 02:30:00.250"),
        " 2022-01-01 10:00:00 UTC ": at("2022-01-01 10:00"),
        "2023-02-29": None,
        "0000-01-01": None,
        "2022-01-01 10:00": None,
        "2022-01-01 23:59:60": None,
        "2022-01-01+02": None,
    },
    Field("n", schema.TEXT, 2): {
        "😀😀": "😀😀",
        "ab   ": "ab",
        "a  ": "a ",
        "abc": None,
        "ab\t": None,
        "": "",
    },
}
