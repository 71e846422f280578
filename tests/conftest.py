"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB runner."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from sellermargin.session import build_session

TABLES = ["shop_orders", "order_lines", "refunds", "marketplaces", "portals"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(app_name="sellermargin-tests", master="local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sellermargin-checkpoints-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def run_duckdb(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(normalise(v) for v in row) for row in result.fetchall()]
