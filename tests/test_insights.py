"""The refund-lag profile against exact lags computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from conftest import run_duckdb
from sellermargin.plans import jobs

LAGS = """
    SELECT r.marketplace_code,
           (EPOCH_US(r.created_at) - EPOCH_US(o.created_at)) / 86400000000.0 AS lag_days
    FROM refunds r
    JOIN shop_orders o ON o.order_id = r.order_id AND o.marketplace_code = r.marketplace_code
"""


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_refund_lag_profile(spark, data_dir, data_set):
    folder = f"{data_dir}/{data_set}"
    _, rows = run_duckdb(LAGS, folder)
    lags: dict[str, list[float]] = {}
    for code, lag in rows:
        lags.setdefault(code, []).append(float(lag))
    got = {r["marketplace_code"]: r for r in jobs.refund_lag_profile(spark, folder).collect()}
    assert set(got) == set(lags)
    for code, values in lags.items():
        values.sort()
        n = len(values)
        row = got[code]
        assert row["refunds"] == n
        for q, name in [(0.5, "p50_lag_days"), (0.9, "p90_lag_days"), (0.99, "p99_lag_days")]:
            rank = values.index(min(values, key=lambda v: abs(v - row[name]))) + 1
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1
        assert row["share_after_30d"] == pytest.approx(sum(v > 30 for v in values) / n)
        assert row["share_before_order"] == pytest.approx(sum(v < 0 for v in values) / n)
