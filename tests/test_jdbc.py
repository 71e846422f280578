"""JDBC reader options (no database runs in the tests, so only the options are checked)."""

from __future__ import annotations

import datetime as dt

from sellermargin.operators.filters import Filters
from sellermargin.sources.jdbc import RangeSplit, custom_schema, jdbc_options


def test_declared_types_are_requested():
    assert custom_schema("refunds") == (
        "order_id STRING, marketplace_code STRING, line_id STRING, created_at TIMESTAMP_NTZ, "
        "amount_tax_excl DECIMAL(18,4), tax_amount DECIMAL(18,4)"
    )


def test_time_ranges_follow_the_window():
    window = Filters(dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    split = RangeSplit("created_at", window.start, window.end_exclusive, 4)
    options = jdbc_options("jdbc:example://db", "shop_orders", "shop.shop_orders", split)
    assert options["dbtable"] == "shop.shop_orders"
    assert (options["partitionColumn"], options["lowerBound"], options["upperBound"], options["numPartitions"]) == (
        "created_at",
        "2024-01-01 00:00:00",
        "2024-02-01 00:00:00",
        "4",
    )
    assert options["preferTimestampNTZ"] == "true"


def test_no_split_means_one_connection():
    options = jdbc_options("jdbc:example://db", "order_lines")
    assert "partitionColumn" not in options and options["dbtable"] == "order_lines"
