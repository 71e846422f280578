"""Sketch-based queries against exact brute-force answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from conftest import run_duckdb
from sellermargin.plans import jobs

LINES_2024 = """
    SELECT o.marketplace_code, CAST(o.created_at AS DATE) AS day, l.sku, l.qty,
           l.qty * COALESCE(l.price_tax_incl, COALESCE(l.price_tax_excl, 0) + COALESCE(l.tax_amount, 0)) AS line_gmv
    FROM shop_orders o
    JOIN order_lines l ON l.order_id = o.order_id AND l.marketplace_code = o.marketplace_code
    WHERE o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2025-01-01'
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_skus_within_bounds(spark, folder):
    _, exact = run_duckdb(
        f"SELECT marketplace_code, day, COUNT(DISTINCT sku) FROM ({LINES_2024}) GROUP BY 1, 2", folder
    )
    exact = {(r[0], r[1]): r[2] for r in exact}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_skus_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, v in exact.items() if abs(got[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact)
    assert all(got[k] >= 1 for k, v in exact.items() if v >= 1)


def test_quantiles_are_actual_values_near_the_exact_rank(spark, folder):
    _, values = run_duckdb(
        f"SELECT marketplace_code, line_gmv FROM ({LINES_2024}) WHERE line_gmv IS NOT NULL", folder
    )
    per_code: dict[str, list] = {}
    for code, gmv in values:
        per_code.setdefault(code, []).append(float(gmv))
    for row in jobs.approx_line_gmv_quantiles(spark, folder).collect():
        sorted_values = sorted(per_code[row["marketplace_code"]])
        n = len(sorted_values)
        assert row["lines"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            target = math.ceil(q * n)
            value = row[name]
            assert value in sorted_values
            lo = sorted_values.index(value) + 1
            hi = n - sorted_values[::-1].index(value)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_skus_by_units(spark, folder):
    k = 20
    _, units = run_duckdb(
        f"SELECT sku, SUM(COALESCE(qty, 0)) FROM ({LINES_2024}) WHERE sku IS NOT NULL GROUP BY sku", folder
    )
    exact = {sku: float(u) for sku, u in units}
    total = sum(exact.values())
    got = {r["sku"]: float(r["units_estimate"]) for r in jobs.approx_top_skus_by_units(spark, folder, k=k).collect()}
    assert len(got) <= k
    for sku, u in exact.items():
        if u > total / k:
            assert sku in got
    for sku, estimate in got.items():
        assert abs(estimate - exact[sku]) <= total * 0.001
        assert exact[sku] >= total / k - total * 0.002
