"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pathlib

import pytest

from conftest import rows_of, run_duckdb, sort_key
from sellermargin.plans import jobs

SQL_DIR = pathlib.Path(jobs.__file__).parent
JOBS_WITH_SQL = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))
# Jobs that store or stream their result, with the reference SQL of what they return.
STATEFUL = {
    "daily_snapshot": ("daily_profitability", "store"),
    "sku_snapshot": ("sku_profitability", "store"),
    "ledger_bulk_export": ("ledger_with_links", "out"),
    "profitability_dashboard_refresh": ("default_window_daily_profitability", "out"),
    "streaming_daily_profitability": ("daily_profitability_all_time", "state_root"),
    "streaming_sku_profitability": ("sku_profitability_all_time", "state_root"),
    "streaming_marketplace_summary": ("marketplace_summary_all_time", "state_root"),
    "streaming_line_refunds": ("line_refund_totals", "state_root"),
    "streaming_order_ledger": ("order_ledger_all_time", "state_root"),
}
DATA_SETS = ["sf0.01", "odd"]


def assert_same(df, sql: str, tables_dir: str) -> None:
    columns, expected = run_duckdb(sql, tables_dir)
    assert df.columns == columns
    got = sorted(rows_of(df), key=sort_key)
    assert len(got) == len(expected)
    for row, wanted in zip(got, sorted(expected, key=sort_key), strict=True):
        # Sums of doubles depend on their order in the last digits.
        assert all(a == b or (isinstance(a, float) and a == pytest.approx(b, rel=1e-9, abs=1e-9)) for a, b in zip(row, wanted, strict=True)), (row, wanted)


def tables_dir(data_dir: str, name: str) -> str:
    path = pathlib.Path(data_dir) / name
    if not path.exists():
        pytest.skip(f"{path} is not there")
    return str(path)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job, data_set):
    folder = tables_dir(data_dir, data_set)
    assert_same(getattr(jobs, job)(spark, folder), jobs.reference_sql(job), folder)


def test_ordered_reports_come_sorted(spark, data_dir):
    folder = tables_dir(data_dir, "sf0.01")
    days = [(r[1], r[0]) for r in jobs.daily_profitability(spark, folder).collect()]
    assert days == sorted(days)
    ranking = jobs.sku_profitability(spark, folder).collect()
    keys = [(r["contribution"] is not None, -(r["contribution"] or 0), r["marketplace_code"]) for r in ranking]
    assert keys == sorted(keys)
