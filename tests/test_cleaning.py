"""Clean seller tables: a hand-worked cascade, and what must hold for any input."""

from __future__ import annotations

import datetime as dt

from golden import _line, _refund, golden_tables
from sellermargin.plans import cleaning, jobs
from sellermargin.sources.tables import read_parquet_tables

T = dt.datetime(2024, 3, 1, 9)

ORDERS = [
    ("A", "M", T), ("A", "M", T),  # an exact repeat: one row stays
    ("B", "M", T), ("B", "M", T.replace(hour=10)), ("B", "M", T),  # one key at two times: all leave
    ("b", "M", T), ("B", "N", T),  # other keys: case and marketplace tell them apart
]
LINES = [
    _line("A", "M", "1", "S", 1, 1, 1, 1, 0, 0), _line("A", "M", "1", "S", 1, 1, 1, 1, 0, 0),
    _line("A", "M", "2", None, 1, 1, None, 1, 0, 0), _line("A", "M", "2", None, 2, 1, None, 1, 0, 0),  # conflict
    _line("B", "M", "1", "S", 1, 1, 1, 1, 0, 0),  # its order left
    _line("B", "N", "1", "S", 1, 1, 1, 1, 0, 0), _line("C", "M", "1", "S", 1, 1, 1, 1, 0, 0),  # one with, one without an order
]
REFUNDS = [
    _refund("A", "M", "1", T, 5, 1), _refund("A", "M", "1", T, 5, 1), _refund("A", "M", "1", T, 6, 1),  # both stay
    _refund("A", "M", "2", T, 5, 1), _refund("B", "M", "1", T, 5, 1),  # their lines left
    _refund("A", "M", None, T, 5, 1), _refund("A", "M", None, T, 5, 1),
]
LEFT_OUT = [
    ("order_lines", "A", "M", "2", "line_conflict", 1),
    ("order_lines", "A", "M", "2", "line_conflict", 1),
    ("order_lines", "B", "M", "1", "no_order", 1),
    ("order_lines", "C", "M", "1", "no_order", 1),
    ("refunds", "A", "M", "2", "no_line", 1),
    ("refunds", "A", "M", None, "no_line", 2),
    ("refunds", "B", "M", "1", "no_line", 1),
    ("shop_orders", "B", "M", None, "order_conflict", 1),
    ("shop_orders", "B", "M", None, "order_conflict", 2),
]


def test_hand_worked_cascade(spark, scratch):
    run = cleaning.clean_seller_tables(golden_tables(spark, ORDERS, LINES, REFUNDS), f"{scratch}/clean")
    assert sorted(map(tuple, run.quarantined.collect()), key=str) == sorted(LEFT_OUT, key=str)
    clean = read_parquet_tables(spark, run.tables_dir, lookups=False)
    assert sorted(r[:2] for r in clean.shop_orders.collect()) == [("A", "M"), ("B", "N"), ("b", "M")]
    assert sorted(r[:3] for r in clean.order_lines.collect()) == [("A", "M", "1"), ("B", "N", "1")]
    assert sorted((r.line_id, int(r.amount_tax_excl)) for r in clean.refunds.collect()) == [("1", 5), ("1", 6)]


def test_clean_tables_stay_as_they_are(spark, data_dir, scratch):
    first = cleaning.clean_seller_tables(read_parquet_tables(spark, f"{data_dir}/odd", lookups=False), f"{scratch}/first")
    assert first.quarantined.count() > 0
    again = cleaning.clean_seller_tables(read_parquet_tables(spark, first.tables_dir, lookups=False), f"{scratch}/again")
    assert again.quarantined.count() == 0
    for name in ("shop_orders", "order_lines", "refunds"):
        one, other = (spark.read.parquet(f"{run.tables_dir}/{name}.parquet") for run in (first, again))
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0
    # No report multiplies anything any more: every line has exactly one order.
    lines = spark.read.parquet(f"{first.tables_dir}/order_lines.parquet").count()
    assert jobs.line_facts(spark, first.tables_dir, "2000-01-01", "2100-01-01").count() == lines


def test_empty_tables(spark, scratch):
    tables = golden_tables(spark, [], [], [])
    assert cleaning.clean_seller_tables(tables, f"{scratch}/clean").quarantined.count() == 0


def test_rows_and_their_keys_share_one_shuffle_of_the_table(spark):
    rows = cleaning._distinct(golden_tables(spark, ORDERS, LINES, REFUNDS).order_lines)
    key = ["order_id", "marketplace_code", "line_id"]
    marked = cleaning._with(rows, cleaning._keys(rows, key), key, "repeats", nulls_match=True)
    assert sorted(r.line_id for r in marked.collect() if r.repeats) == ["2", "2"]
    assert "ReusedExchange" in marked._jdf.queryExecution().executedPlan().toString()
