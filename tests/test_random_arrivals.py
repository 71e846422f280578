"""Streams fed in random arrival orders must end where a full batch run ends.

All rows are made up by the test: the golden rows plus repeats, dealt into increments
in a random order, so lines and refunds often arrive before their orders and copies of
one row arrive in different increments.
"""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows_of, sort_key
from golden import LINES, ORDERS, REFUNDS, golden_tables
from sellermargin.operators.ledger import order_ledger
from sellermargin.plans import reports
from sellermargin.sources import schemas
from sellermargin.streaming import streams

_counter = itertools.count()


def deal(rows, increments, choices):
    dealt = [[] for _ in range(increments)]
    for row, choice in zip(rows, choices):
        dealt[choice % increments].append(row)
    return dealt


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    increments=st.integers(min_value=1, max_value=3),
    order_choices=st.lists(st.integers(0, 2), min_size=len(ORDERS) + 2, max_size=len(ORDERS) + 2),
    line_choices=st.lists(st.integers(0, 2), min_size=len(LINES) + 2, max_size=len(LINES) + 2),
    refund_choices=st.lists(st.integers(0, 2), min_size=len(REFUNDS) + 1, max_size=len(REFUNDS) + 1),
)
def test_any_arrival_order_matches_a_full_run(spark, tmp_path_factory, increments, order_choices, line_choices, refund_choices):
    orders = ORDERS + [ORDERS[0], ORDERS[2]]
    lines = LINES + [LINES[0], LINES[3]]
    refunds = REFUNDS + [REFUNDS[0]]
    folder = str(tmp_path_factory.mktemp(f"arrivals{next(_counter)}"))
    dealt = zip(deal(orders, increments, order_choices), deal(lines, increments, line_choices), deal(refunds, increments, refund_choices))
    for o, l, r in dealt:
        for table, rows in (("shop_orders", o), ("order_lines", l), ("refunds", r)):
            spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(
                f"{folder}/source/{table}.parquet"
            )
    full = golden_tables(spark, orders=orders, lines=lines, refunds=refunds)
    source = f"{folder}/source"
    daily = streams.streaming_daily_profitability(spark, source, f"{folder}/daily", max_files=1)
    assert sorted(rows_of(daily), key=sort_key) == sorted(rows_of(reports.daily_all_time(full)), key=sort_key)
    skus = streams.streaming_sku_profitability(spark, source, f"{folder}/sku", max_files=1)
    assert sorted(rows_of(skus), key=sort_key) == sorted(rows_of(reports.sku_all_time(full)), key=sort_key)
    ledger = streams.streaming_order_ledger(spark, source, f"{folder}/ledger", max_files=1)
    assert sorted(rows_of(ledger), key=sort_key) == sorted(rows_of(order_ledger(full, None)), key=sort_key)
