"""The bundle of seller tables every report reads, and the Parquet loader."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sellermargin.sources import schemas
from sellermargin.sources.conform import check_unique_keys, conform


@dataclass(frozen=True)
class SellerTables:
    """Conformed seller tables. The lookups are optional for reports that skip them."""

    shop_orders: DataFrame
    order_lines: DataFrame
    refunds: DataFrame
    marketplaces: DataFrame | None = None
    portals: DataFrame | None = None


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives below ``base``: one Parquet file or folder per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table below ``base`` and conform it to its declared schema."""
    raw = spark.read.parquet(table_path(base, name))
    return conform(raw, schemas.TABLE_SCHEMAS[name], name)


def read_lookups(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Read the marketplace list and portal table, checking that codes are unique."""
    marketplaces = read_table(spark, base, "marketplaces")
    portals = read_table(spark, base, "portals")
    check_unique_keys([(marketplaces, "code", "marketplaces"), (portals, "code", "portals")])
    return marketplaces, portals


def read_parquet_tables(spark: SparkSession, base: str, lookups: bool = True) -> SellerTables:
    """Read the seller tables stored as Parquet below ``base``.

    The fact tables are lazy scans; filters and column choices of a report reach the
    Parquet reader. The lookups are tiny and checked for repeated codes on load.
    """
    marketplaces = portals = None
    if lookups:
        marketplaces, portals = read_lookups(spark, base)
    return SellerTables(
        shop_orders=read_table(spark, base, "shop_orders"),
        order_lines=read_table(spark, base, "order_lines"),
        refunds=read_table(spark, base, "refunds"),
        marketplaces=marketplaces,
        portals=portals,
    )
