"""Links from an order to the seller portal of its marketplace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of an order page below a portal's base URL.
ORDER_PATH = "/mmp/shop/order/"


def order_url(base_url: Column | str, order_id: Column | str, path: str = ORDER_PATH) -> Column:
    """Base URL, path and order id, concatenated as they are.

    NULL when the base URL or the order id is missing or empty. Nothing is escaped, so a
    base URL ending in ``/`` gives a double slash.
    """
    base = F.col(base_url) if isinstance(base_url, str) else base_url
    oid = F.col(order_id) if isinstance(order_id, str) else order_id
    oid = oid.cast("string")
    usable = base.isNotNull() & (base != "") & oid.isNotNull() & (oid != "")
    return F.when(usable, F.concat(base, F.lit(path), oid))


def portal_code(marketplace_code: Column | str) -> Column:
    """The portal lookup key: the marketplace code as upper-case text."""
    column = F.col(marketplace_code) if isinstance(marketplace_code, str) else marketplace_code
    return F.upper(column.cast("string"))
