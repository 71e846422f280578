"""The command-line runner."""

from __future__ import annotations

from sellermargin.__main__ import job_names, main


def test_every_registered_style_job_is_listed():
    names = job_names()
    assert "daily_profitability" in names and "ledger_page" in names and "streaming_order_ledger" in names
    assert "reference_sql" not in names


def test_runs_a_job_into_a_new_folder(spark, data_dir, scratch):
    out = f"{scratch}/headline"
    code = main(["headline_totals", f"{data_dir}/sf0.001", "--start", "2024-01-01", "--end", "2024-01-31", "--out", out])
    assert code == 0
    assert spark.read.parquet(out).count() == 1


def test_rejects_options_a_job_does_not_take(data_dir, capsys):
    assert main(["ledger_page", f"{data_dir}/sf0.001", "--zone", "UTC"]) == 2
    assert "zone" in capsys.readouterr().err
