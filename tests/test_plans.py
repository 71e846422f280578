"""Physical plans: filters reach the scans, columns are pruned, and nothing runs in Python
or in a single-partition window."""

from __future__ import annotations

import pytest

from sellermargin.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_window_and_marketplaces_reach_the_scans(spark, folder):
    text = plan_text(jobs.daily_by_marketplaces(spark, folder))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2024-01-01T00:00)" in text
    assert "In(marketplace_code, [HBX,KLN])" in text


def test_unused_columns_are_not_read(spark, folder):
    physical = jobs.daily_profitability(spark, folder)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in physical.splitlines() if "ReadSchema" in line]
    assert schemas and not any("shipping_price" in line for line in schemas)


def test_sku_filter_reaches_the_line_scan(spark, folder):
    text = plan_text(jobs.daily_by_sku(spark, folder))
    assert "EqualTo(sku,SHF-179595)" in text


@pytest.mark.parametrize(
    "job",
    [
        "daily_profitability",
        "sku_profitability",
        "order_ledger",
        "ledger_page",
        "contribution_trend",
        "top_skus_per_marketplace",
        "data_quality_summary",
        "monthly_profitability",
        "daily_profitability_batch",
        "sku_variants",
    ],
)
def test_no_python_and_no_single_partition_window(spark, folder, job):
    text = plan_text(getattr(jobs, job)(spark, folder))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text
    assert "SinglePartition" not in text or "Window" not in text


def test_top_k_per_marketplace_is_limited_before_the_shuffle(spark, folder):
    df = jobs.top_skus_per_marketplace(spark, folder)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["ledger_page", "ledger_page_clamped"])
def test_a_page_is_found_without_sorting_whole_days(spark, folder, job):
    text = getattr(jobs, job)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text and "ExistingRDD" not in text
