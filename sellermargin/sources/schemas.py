"""Declared schemas of the seller tables.

Money is exact decimal: quantities carry two decimals, prices, taxes, fees and
refund amounts four. Times are wall-clock timestamps without a zone.
"""

from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(12, 2)
MONEY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", StringType()),
    ("marketplace_code", StringType()),
    ("created_at", TimestampNTZType()),
)

ORDER_LINES = _schema(
    ("order_id", StringType()),
    ("marketplace_code", StringType()),
    ("line_id", StringType()),
    ("sku", StringType()),
    ("qty", QTY),
    ("price_tax_excl", MONEY),
    ("price_tax_incl", MONEY),
    ("tax_amount", MONEY),
    ("shipping_price", MONEY),
    ("fees_total", MONEY),
)

REFUNDS = _schema(
    ("order_id", StringType()),
    ("marketplace_code", StringType()),
    ("line_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("amount_tax_excl", MONEY),
    ("tax_amount", MONEY),
)

MARKETPLACES = _schema(("code", StringType()), ("name", StringType()))

PORTALS = _schema(("code", StringType()), ("base_url", StringType()))

TABLE_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "refunds": REFUNDS,
    "marketplaces": MARKETPLACES,
    "portals": PORTALS,
}

ORDER_KEY = ["order_id", "marketplace_code"]
LINE_KEY = ["order_id", "marketplace_code", "line_id"]
