"""Stored reports: build a report once per filter set and reuse it until asked to refresh.

A refund counts only inside its window, so a stored result is valid only for the
exact filters that made it; each filter set gets its own folder. Every build writes a
new version folder below it and then commits it in the folder's catalog; readers take
the newest committed version. A run stopped midway leaves nothing that a later run
reuses, and a refresh replaces the stored result as a whole. Earlier versions stay on
disk for the operator to expire.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from sellermargin.operators.filters import Filters
from sellermargin.sources import storage


def filter_folder(f: Filters) -> str:
    """A folder name for a filter set: readable dates, then a hash of the whole set."""
    digest = hashlib.sha256(f.key().encode("utf-8")).hexdigest()[:16]
    readable = re.sub(r"[^0-9A-Za-z_-]", "", f"{f.start}_{f.end}")
    return f"{readable}-{digest}"


def stored_report(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    refresh: bool = False,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """The stored result at ``path``, building a new version first when there is none
    finished or ``refresh`` is set. ``order`` re-sorts the rows read back."""
    catalog = f"{path.rstrip('/')}/catalog"
    version = None if refresh else storage.latest_folder(spark, catalog)
    if version is None:
        version = f"{path.rstrip('/')}/{storage.new_version_name()}"
        build().write.mode("errorifexists").parquet(version)
        storage.commit_entry(spark, catalog, 0, version)
    stored = spark.read.parquet(version)
    return stored.orderBy(*order) if order else stored


def daily_snapshot(tables, f: Filters, store: str, refresh: bool = False) -> DataFrame:
    """Daily profitability for ``f``, stored below ``store`` and reused unless refreshed."""
    from sellermargin.plans import reports

    spark = tables.shop_orders.sparkSession
    path = f"{store.rstrip('/')}/daily_profitability/{filter_folder(f)}"
    return stored_report(spark, lambda: reports.daily_profitability(tables, f), path, refresh, ["day", "marketplace_code"])


def sku_snapshot(tables, f: Filters, store: str, refresh: bool = False) -> DataFrame:
    """The SKU ranking for ``f``, stored below ``store`` and reused unless refreshed."""
    from pyspark.sql import functions as F

    from sellermargin.plans import reports

    spark = tables.shop_orders.sparkSession
    path = f"{store.rstrip('/')}/sku_profitability/{filter_folder(f)}"
    order = [
        F.col("contribution").desc_nulls_first(),
        F.col("marketplace_code").asc_nulls_last(),
        F.col("sku").asc_nulls_last(),
    ]
    return stored_report(spark, lambda: reports.sku_profitability(tables, f), path, refresh, order)
