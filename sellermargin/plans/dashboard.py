"""Write a whole dashboard, or the whole ledger, to storage for readers outside Spark.

The daily rows are written first and read back; the summary, headline totals and trend
are then derived from the stored rows, so the joins run once and the lineage is cut at
the shared storage rather than kept in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sellermargin.operators import ledger as ledger_ops
from sellermargin.operators import rollups
from sellermargin.operators.filters import Filters
from sellermargin.operators.links import with_order_links
from sellermargin.plans import reports
from sellermargin.session import case_sensitive
from sellermargin.sources import storage
from sellermargin.sources.tables import SellerTables

DASHBOARD_REPORTS = (
    "daily_profitability",
    "marketplace_summary",
    "headline_totals",
    "contribution_trend",
    "sku_profitability",
    "ledger_first_page",
)


@dataclass(frozen=True)
class DashboardRun:
    """Where one refresh wrote its reports, and the daily rows it wrote."""

    folder: str
    daily: DataFrame

    def report(self, name: str) -> DataFrame:
        return self.daily.sparkSession.read.parquet(f"{self.folder}/{name}")


def dashboard_filters(
    tables: SellerTables,
    start=None,
    end=None,
    marketplaces: tuple[str, ...] = (),
    sku: str | None = None,
) -> Filters | None:
    """The dashboard's filters, by default over its opening window. No marketplaces means no
    filter (see `reports.only_listed` for the listed ones). None without orders."""
    if start is None or end is None:
        window = reports.resolve_default_window(tables)
        if window is None:
            return None
        start = window[0] if start is None else start
        end = window[1] if end is None else end
    return Filters(start, end, tuple(marketplaces), sku)


def refresh_dashboard(tables: SellerTables, f: Filters, out_root: str, page_size: int = 100) -> DashboardRun:
    """Compute and write every report of one filter set below a new version folder,
    committed in ``<out_root>/catalog`` once every report is written."""
    spark = tables.shop_orders.sparkSession
    folder = f"{out_root.rstrip('/')}/{storage.new_version_name()}"
    reports.daily_profitability(tables, f).write.mode("errorifexists").parquet(f"{folder}/daily_profitability")
    daily = spark.read.parquet(f"{folder}/daily_profitability")
    rollups.marketplace_summary(daily).write.parquet(f"{folder}/marketplace_summary")
    rollups.headline_totals(daily).write.parquet(f"{folder}/headline_totals")
    # Marketplace codes that differ only in case are columns of their own.
    exact = case_sensitive(spark)
    trend = rollups.contribution_trend(exact.read.parquet(f"{folder}/daily_profitability"))
    trend.write.parquet(f"{folder}/contribution_trend")
    reports.sku_profitability(tables, f).write.parquet(f"{folder}/sku_profitability")
    ledger_ops.ledger_page(tables, f, 1, page_size).write.parquet(f"{folder}/ledger_first_page")
    storage.commit_entry(spark, f"{out_root.rstrip('/')}/catalog", 0, folder)
    return DashboardRun(folder, daily.orderBy("day", "marketplace_code"))


def export_ledger(tables: SellerTables, f: Filters, out_root: str) -> DataFrame:
    """Write every ledger row of the window, with its order link, to a new folder.

    Returns the rows as written (read back), so callers see exactly what bulk readers
    will. The portal table is broadcast only after a size check.
    """
    spark = tables.shop_orders.sparkSession
    folder = f"{out_root.rstrip('/')}/{storage.new_version_name()}"
    rows = with_order_links(ledger_ops.order_ledger(tables, f), tables.portals).select(
        *ledger_ops.LEDGER_COLUMNS, "order_url"
    )
    rows.write.mode("errorifexists").parquet(folder)
    storage.commit_entry(spark, f"{out_root.rstrip('/')}/catalog", 0, folder)
    return spark.read.parquet(folder).select(*ledger_ops.LEDGER_COLUMNS, "order_url")


def stored_trend(run: DashboardRun) -> DataFrame:
    """The stored contribution trend, a column for each marketplace code."""
    return case_sensitive(run.daily.sparkSession).read.parquet(f"{run.folder}/contribution_trend").orderBy("day")


def ledger_export(tables: SellerTables, f: Filters, page: int = 1, page_size: int = 100) -> DataFrame:
    """One ledger page as the dashboard's grid shows it: display headings, the order
    link, and an ``Open`` column repeating the link; newest first."""
    from sellermargin.operators.links import ledger_export_labels

    rows = ledger_ops.ledger_page(tables, f, page, page_size)
    linked = with_order_links(rows, tables.portals)
    return ledger_export_labels(linked.orderBy(*ledger_ops.ledger_order()))
