"""Currency labels for headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The currency sign the labels carry.
CURRENCY_SIGN = "£"


def currency_label(amount: Column | str, sign: str = CURRENCY_SIGN) -> Column:
    """Sign, then the amount rounded half up to pennies with comma thousands separators.

    The minus sign follows the currency sign: -1234.5 reads ``£-1,234.50``. Rounding
    happens first with ``round`` (half up), so the formatter only pads.
    """
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.lit(sign), F.format_number(F.round(column, 2), 2))
