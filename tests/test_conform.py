"""Loading with a declared schema: what passes untouched, what is cast, what fails."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sellermargin.sources import schemas
from sellermargin.sources.conform import SchemaError, check_unique, conform
from sellermargin.sources.tables import read_lookups, read_table
from sellermargin.streaming.streams import table_stream


def test_declared_types_pass_and_extra_columns_drop(spark):
    raw = spark.createDataFrame(
        [("O1", "AAA", dt.datetime(2024, 1, 1), "extra")],
        "order_id string, marketplace_code string, created_at timestamp_ntz, note string",
    )
    out = conform(raw, schemas.SHOP_ORDERS, "shop_orders")
    assert out.columns == ["order_id", "marketplace_code", "created_at"]
    assert out.collect()[0]["order_id"] == "O1"


def test_missing_column_names_it(spark):
    raw = spark.createDataFrame([("O1", "AAA")], "order_id string, marketplace_code string")
    with pytest.raises(SchemaError, match="created_at"):
        conform(raw, schemas.SHOP_ORDERS, "shop_orders")


def test_uncastable_type_names_the_column(spark):
    raw = spark.createDataFrame([("O1", "AAA", [1])], "order_id string, marketplace_code string, created_at array<int>")
    with pytest.raises(SchemaError, match="created_at"):
        conform(raw, schemas.SHOP_ORDERS, "shop_orders")


def _lines(spark, qty_type: str, qty):
    columns = ", ".join(
        f"{f.name} {qty_type if f.name == 'qty' else f.dataType.simpleString()}" for f in schemas.ORDER_LINES.fields
    )
    row = ("O1", "AAA", "L1", "S1", qty, None, None, None, None, None)
    return spark.createDataFrame([row], columns)


def test_exact_widening_casts_are_kept(spark):
    out = conform(_lines(spark, "decimal(10,1)", D("3.5")), schemas.ORDER_LINES, "order_lines")
    assert out.schema["qty"].dataType == schemas.QTY
    assert out.collect()[0]["qty"] == D("3.50")


def test_lossy_values_fail_when_read(spark):
    out = conform(_lines(spark, "decimal(12,4)", D("1.2345")), schemas.ORDER_LINES, "order_lines")
    with pytest.raises(Exception, match="order_lines.qty"):
        out.collect()
    text = conform(_lines(spark, "string", "abc"), schemas.ORDER_LINES, "order_lines")
    with pytest.raises(Exception, match="order_lines.qty"):
        text.collect()


@pytest.mark.parametrize("text", ["2024-01-01 00:00:00+05:00", "2024-01-01T10:00Z", "2024-01-01 10:00:00.5 Europe/London"])
def test_zoned_text_is_no_wall_clock_time(spark, text):
    columns = "order_id string, marketplace_code string, created_at string"
    out = conform(spark.createDataFrame([("O1", "AAA", text)], columns), schemas.SHOP_ORDERS, "shop_orders")
    with pytest.raises(Exception, match="shop_orders.created_at"):
        out.collect()
    plain = conform(spark.createDataFrame([("O1", "AAA", text[:10])], columns), schemas.SHOP_ORDERS, "shop_orders")
    assert plain.collect()[0]["created_at"] == dt.datetime(2024, 1, 1)


def test_stream_of_files_without_a_column_fails(spark, tmp_path):
    spark.createDataFrame([("O1", "AAA")], "order_id string, marketplace_code string").write.parquet(f"{tmp_path}/shop_orders.parquet")
    with pytest.raises(SchemaError, match="created_at"):
        table_stream(spark, str(tmp_path), "shop_orders")


def test_integral_ids_stay_integral(spark):
    raw = spark.createDataFrame(
        [(12, "AAA", dt.datetime(2024, 1, 1))], "order_id bigint, marketplace_code string, created_at timestamp_ntz"
    )
    out = conform(raw, schemas.SHOP_ORDERS, "shop_orders")
    assert out.schema["order_id"].dataType.simpleString() == "bigint"


def test_repeated_lookup_codes_fail(spark):
    df = spark.createDataFrame([("AAA", "x"), ("AAA", "y")], schemas.MARKETPLACES)
    with pytest.raises(SchemaError, match="AAA"):
        check_unique(df, "code", "marketplaces")


def test_real_tables_conform(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for table in ("shop_orders", "order_lines", "refunds"):
        df = read_table(spark, folder, table)
        assert df.schema == schemas.TABLE_SCHEMAS[table]
        assert df.count() == spark.read.parquet(f"{folder}/{table}.parquet").count()
    marketplaces, portals = read_lookups(spark, folder)
    assert marketplaces.where(F.col("code").isNull()).count() == 0
    assert portals.count() > 0
