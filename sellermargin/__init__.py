"""Marketplace profitability on Spark.

A seller's orders, order lines and refunds from several online marketplaces go in;
gross merchandise value (GMV), refunds, fees and contribution (GMV - refunds - fees)
come out, by day, marketplace, SKU and order line. Every report is a lazy Spark
DataFrame built from the same few operators, with exact decimal arithmetic.
"""

from sellermargin.operators.filters import Filters
from sellermargin.sources.tables import SellerTables, read_parquet_tables

__all__ = ["Filters", "SellerTables", "read_parquet_tables"]
