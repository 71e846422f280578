"""Money expressions on order lines and refunds, all exact decimals.

Two definitions of a unit's gross price exist on purpose. The reports use the lenient
one, where a missing net price or tax counts as 0; the order-line ledger uses the strict
one, which stays NULL when the gross price is missing and the fallback lacks a part.
So a line priced only net shows GMV in the reports and none in the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Output types of the reports.
AMOUNT = DecimalType(38, 6)  # summed GMV, refunds, fees and contribution
UNITS = DecimalType(38, 2)  # summed quantities
UNIT_GROSS = DecimalType(19, 4)  # gross price of one unit
LINE_GMV = DecimalType(32, 6)  # quantity times unit gross
LINE_REFUNDS = DecimalType(38, 4)  # refunds summed per line
MONEY = DecimalType(18, 4)


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def zero_if_null(column: Column | str, dtype: DecimalType = MONEY) -> Column:
    """The value, or 0 of the same type when it is NULL."""
    return F.coalesce(_c(column), F.lit(0).cast(dtype))


def unit_gross_lenient(
    incl: Column | str = "price_tax_incl",
    excl: Column | str = "price_tax_excl",
    tax: Column | str = "tax_amount",
) -> Column:
    """Gross unit price; falls back to net + tax with missing parts as 0. Never NULL."""
    return F.coalesce(_c(incl), zero_if_null(excl) + zero_if_null(tax)).cast(UNIT_GROSS)


def unit_gross_strict(
    incl: Column | str = "price_tax_incl",
    excl: Column | str = "price_tax_excl",
    tax: Column | str = "tax_amount",
) -> Column:
    """Gross unit price; falls back to net + tax, NULL if either part is missing."""
    return F.coalesce(_c(incl), _c(excl) + _c(tax)).cast(UNIT_GROSS)


def line_gmv(unit_gross: Column, qty: Column | str = "qty") -> Column:
    """Line GMV: quantity times unit gross, tax included, shipping excluded."""
    return (_c(qty) * unit_gross).cast(LINE_GMV)


def refund_gross(amount: Column | str = "amount_tax_excl", tax: Column | str = "tax_amount") -> Column:
    """Gross value of one refund: net amount plus tax, missing parts as 0."""
    return (zero_if_null(amount) + zero_if_null(tax)).cast(UNIT_GROSS)


def line_fees(fees_total: Column | str = "fees_total") -> Column:
    """Marketplace fees of a whole line (not per unit); missing fees are 0."""
    return zero_if_null(fees_total)


def contribution(gmv: Column | str = "gmv", refunds: Column | str = "refunds", fees: Column | str = "fees") -> Column:
    """What is left of GMV after refunds and fees. Taken after summing, so NULL GMV gives NULL."""
    return (_c(gmv) - _c(refunds) - _c(fees)).cast(AMOUNT)


def sum_or_zero(column: Column | str) -> Column:
    """A sum that reads 0 instead of NULL when every value is NULL or there are none."""
    return F.coalesce(F.sum(_c(column)), F.lit(0).cast(AMOUNT)).cast(AMOUNT)
