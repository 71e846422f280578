"""Exact group medians against plain Python, with one group on half of all rows."""

from __future__ import annotations

import random
import statistics

import pytest

from golden import _line, golden_tables
from sellermargin.operators.filters import Filters
from sellermargin.operators.medians import with_group_median
from sellermargin.plans.fee_checks import fee_overcharges


def test_equals_plain_medians(spark):
    draw, groups = random.Random(8), {}
    rows = [("M", "hot" if i % 2 else f"s{draw.randrange(300)}", draw.choice([draw.random(), 0.5, -1.0])) for i in range(6000)]
    for code, sku, value in rows:
        groups.setdefault((code, sku), []).append(value)
    found = with_group_median(spark.createDataFrame(rows, "code string, sku string, v double").repartition(7), ["code", "sku"], "v", "mid")
    got = found.collect()
    assert sorted((r.code, r.sku, r.v) for r in got) == sorted(rows)
    assert all(r.mid == pytest.approx(statistics.median(groups[r.code, r.sku])) for r in got)


def test_hand_worked_overcharges(spark):
    import datetime as dt

    orders = [("O", "M", dt.datetime(2024, 3, 1)), ("O", "M", dt.datetime(2024, 3, 2)), ("P", "N", dt.datetime(2024, 3, 1))]
    lines = [
        _line("O", "M", "1", "S", 1, 0, 100, 0, 0, 10), _line("O", "M", "2", "S", 1, 0, 100, 0, 0, 10),
        _line("O", "M", "3", "S", 2, 0, 100, 0, 0, 25),  # usual: 10 % of 200
        _line("O", "M", "4", "S", 1, None, None, 1, 0, 99), _line("O", "M", "5", "S", -1, 0, 100, 0, 0, 99),  # no GMV to compare
        _line("O", "M", "6", None, 1, 0, 100, 0, 0, 99), _line("O", "M", "7", "S", 1, 0, 100, 0, 0, None),
        _line("P", "N", "1", "S", 1, 0, 100, 0, 0, 50),  # usual on its own marketplace
    ]
    found = fee_overcharges(golden_tables(spark, orders, lines), Filters("2024-03-01", "2024-03-02"), 4.5).collect()
    assert sorted((r.line_id, r.day.day, r.usual_rate, r.overcharge) for r in found) == [("3", 1, 0.1, 5.0), ("3", 2, 0.1, 5.0)]
    with pytest.raises(ValueError):
        fee_overcharges(golden_tables(spark), Filters("2024-03-01", "2024-03-02"), 0)
